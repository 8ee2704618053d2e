"""Tests for the ordinal severity model, including its accuracy on held-out documents."""

import numpy as np
import pytest
from pyspark.sql.functions import avg, col, lit, pmod, xxhash64

from faultcast.llm.ordinal import fit_cumulative_link
from faultcast.llm.queries import read_corpus, severity_grades
from faultcast.llm.toxicity import (
    SeverityModel,
    SeveritySettings,
    load_severity_model,
    train_severity_model,
)
from tests.llm import plain

# Synthetic insults, indexed by severity grade.
INSULTS = (
    "",
    "grumbletoad",
    "Snarkwit, you SNARKWITTED grumbletoad",
    "blightmaw! blightmaws, snarkwit grumbletoad",
)


def create_grades_df(spark, rows):
    return spark.createDataFrame(list(rows), "doc_id bigint, grade int")


def test_fit_recovers_shared_weights_and_thresholds():
    rng = np.random.default_rng(1)
    matrix = rng.random((20_000, 3)) < 0.3
    weights = [2.0, 0.0, 1.0]
    thresholds = [0.5, 1.5, 3.0]
    grades = np.searchsorted(
        thresholds, matrix @ weights + rng.logistic(size=len(matrix))
    )
    rows, columns = np.nonzero(matrix)
    fitted = fit_cumulative_link(
        rows, columns, np.ones(len(rows)), grades, 3, 4, penalty=0.1
    )
    np.testing.assert_allclose(np.concatenate(fitted), weights + thresholds, atol=0.1)


def test_held_out_accuracy_on_corpus(spark, data_dir):
    corpus_dir = str(data_dir / "sf0.1")
    documents_df = read_corpus(spark, corpus_dir)
    grades_df = severity_grades(read_corpus(spark, corpus_dir, "labels"))
    # Split by text hash so that duplicates of held-out documents cannot leak into the training set.
    is_held_out = pmod(xxhash64("text"), lit(4)) == 0
    model = train_severity_model(documents_df.filter(~is_held_out), grades_df)
    predictions_df = model.with_severity(documents_df.filter(is_held_out)).join(
        grades_df.toDF("doc_id", "truth"), "doc_id"
    )
    toxic_rate_by_label = dict(
        predictions_df.groupBy(col("truth") > 0)
        .agg(avg(col("toxic").cast("int")))
        .collect()
    )
    assert toxic_rate_by_label[True] >= 0.9 and toxic_rate_by_label[False] <= 0.01


def test_predicts_grades_for_unseen_and_edge_case_texts(spark):
    texts = [
        f"{plain.generate_text(n, 5 ** (n % 5))} {INSULTS[n % 4]}" for n in range(400)
    ]
    documents_df = plain.create_documents_df(
        spark, [*texts, *plain.EDGE_CASE_TEXTS * 2, "la " * 500_000 + INSULTS[3]]
    )
    grades_df = create_grades_df(
        spark,
        [
            *((n, n % 4) for n in range(300)),
            (1, 1),
            (None, 3),
            (4, None),
            (8, 9),
            (400, 0),
        ],
    )
    model = train_severity_model(
        documents_df, grades_df, SeveritySettings(n_grades=4, max_rows=250)
    )
    rows = (
        model.with_severity(documents_df)
        .filter("doc_id >= 300")
        .sort("doc_id")
        .collect()
    )
    assert [row.grade for row in rows] == [0, 1, 2, 3] * 25 + [0] * 2 * len(
        plain.EDGE_CASE_TEXTS
    ) + [3]
    assert all(
        abs(row.expected_severity - row.grade) < 0.3 and row.toxic == (row.grade > 0)
        for row in rows
    )

    non_toxic_df = model.drop_toxic(documents_df)
    assert non_toxic_df.columns == documents_df.columns
    assert non_toxic_df.filter("toxic = 'own'").count() == 100 + 2 * len(
        plain.EDGE_CASE_TEXTS
    )


@pytest.mark.parametrize(
    "texts, grades", [([], []), (["a b"], []), (["a b", None], [(0, 0), (1, 0)])]
)
def test_predicts_non_toxic_without_toxic_training_examples(spark, texts, grades):
    documents_df = plain.create_documents_df(spark, texts)
    predictions_df = train_severity_model(
        documents_df, create_grades_df(spark, grades)
    ).with_severity(documents_df)
    assert [row.toxic for row in predictions_df.collect()] == [False] * len(texts)


def test_latest_saved_model_round_trips_with_and_without_features(spark, tmp_path):
    trained = SeverityModel(
        np.array([-(2**63), 5]),
        np.array([[0.1, 0.2], [0.0, 1 / 3]]),
        np.array([1 / 7, 2.0]),
    )
    untrained = SeverityModel(
        np.zeros(0, np.int64), np.zeros((0, 2)), np.full(2, np.inf)
    )
    for model in (trained, untrained):
        model.save(spark, str(tmp_path))
        for name, loaded in vars(load_severity_model(spark, str(tmp_path))).items():
            np.testing.assert_array_equal(loaded, getattr(model, name), strict=True)
