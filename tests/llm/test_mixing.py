"""Test hash-threshold source mixing against a reference water-filling implementation."""

from collections import Counter, defaultdict

import pytest
from pyspark.sql.functions import col, expr

from faultcast.llm.mixing import (
    allocate_documents,
    sampling_hash,
    mix_documents,
    plan_mix,
)
from faultcast.llm.queries import source_mix
from tests.helpers import get_physical_plan
from tests.llm import plain


def assert_on_target(rows, budget_ratio=1.0):
    by_source = defaultdict(list)
    for row in rows:
        by_source[row.source].append(row)
    sizes = {
        source: sum(row.size for row in source_rows)
        for source, source_rows in by_source.items()
    }
    for source, target in plain.compute_mix_targets(sizes, budget_ratio).items():
        source_rows = by_source[source]
        assert {row.source_size for row in source_rows} == {sizes[source]}
        assert source_rows[0].target == pytest.approx(target, rel=1e-12)
        assert (
            abs(sum(row.taken for row in source_rows) - target)
            <= max(row.size for row in source_rows) / 2 + 1e-6
        )
        assert all(
            0 <= row.copies <= 3 and row.taken == row.copies * row.size
            for row in source_rows
        )


def test_corpus_mix_meets_targets_without_python_udfs_or_sorting(spark, corpus):
    mix_df = source_mix(spark, corpus)
    assert not any(
        node in get_physical_plan(mix_df) for node in ("Python", "Arrow", "Sort")
    )
    rows = mix_df.collect()
    assert {r.doc_id: r.size for r in rows} == {
        d["doc_id"]: len(plain.words(d["text"])) for d in plain.read_table(corpus)
    }
    assert_on_target(rows)


def test_mix_is_deterministic_with_edge_cases_and_skewed_duplicates(spark):
    texts = [
        *plain.EDGE_CASE_TEXTS,
        *(plain.generate_text(n, 10) for n in range(300)),
        *["same old row"] * 3000,
        None,
    ]
    ids = [*[None] * len(plain.EDGE_CASE_TEXTS), *range(300), *[7] * 3000, 8]
    sources = [
        *[None] * len(plain.EDGE_CASE_TEXTS),
        *["b", "é", "", "Z", "😀", "\uffff"] * 50,
        *["hot"] * 3000,
        "blank",
    ]
    docs_df = plain.create_documents_df(spark, texts, ids, sources)
    rows = allocate_documents(docs_df, (5, 2, 1)).collect()
    assert len(rows) == len(texts)
    assert_on_target(rows)

    mixed_df = mix_documents(docs_df.repartition(5), (5, 2, 1))
    assert mixed_df.columns == docs_df.columns
    expected_counts = Counter(
        (row.doc_id, row.source) for row in rows for _ in range(row.copies)
    )
    assert (
        Counter(
            (row.doc_id, row.source)
            for row in mixed_df.filter("copies = 'own'").collect()
        )
        == expected_counts
    )


def test_smaller_budget_samples_are_subsets_of_larger_ones(spark):
    sizes_df = spark.range(60_000).select(
        "id",
        expr("string(least(id % 9, 5))").alias("source"),
        expr("id % 7 AS size"),
        sampling_hash("id").alias("draw"),
    )
    budget_ratios = (0.01, 0.5, 1.7, 4.0)
    plan = plan_mix(sizes_df, (5, 2, 1), budget_ratios)
    previous_copies = Counter()
    for budget_ratio in budget_ratios:
        allocated_df = plan.with_copies(
            sizes_df, col("source"), col("draw"), budget_ratio
        )
        rows = allocated_df.selectExpr("*", "copies * size AS taken").collect()
        assert_on_target(rows, budget_ratio)
        copies = Counter({row.id: row.copies for row in rows})
        assert previous_copies <= copies
        previous_copies = copies


def test_named_weights_exclude_unlisted_sources(spark):
    docs_df = plain.create_documents_df(
        spark, ["a b"] * 300, sources=["web", None, "spam"] * 100
    )
    mixed_df = mix_documents(docs_df, {"web": 3, None: 1})
    assert Counter(row.source for row in mixed_df.collect()) == {"web": 225, None: 75}


@pytest.mark.parametrize("texts", [[], [None, ""]])
def test_handles_input_without_words(spark, texts):
    allocated_df = allocate_documents(
        plain.create_documents_df(spark, texts), (5, 2, 1)
    )
    assert [row.taken for row in allocated_df.collect()] == [0] * len(texts)
