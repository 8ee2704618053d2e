"""Test the corpus pipeline by validating each stage's output against its input."""

from collections import Counter

import pyarrow.parquet as pq
import pytest

import corpus_pipeline
from faultcast import workspace
from faultcast.llm.queries import read_corpus
from faultcast.sources.store import Store
from tests.helpers import SimulatedCrash, crash_at_call
from tests.llm import plain


def run_stages(spark, docs_df, data_dir):
    results = [docs_df.collect()]
    for name, stage in corpus_pipeline.STAGES:
        result_df = stage(spark, docs_df, data_dir)
        assert name == "byte_bpe" or result_df.dtypes == docs_df.dtypes
        docs_df = workspace.materialize(result_df)
        results.append(docs_df.collect())
    return results


def test_each_stage_produces_expected_output(spark, corpus, monkeypatch):
    raw, non_toxic, deduped, redacted, mixed, encoded = run_stages(
        spark, read_corpus(spark, corpus), corpus
    )

    labels = {row["doc_id"]: row["toxic"] for row in plain.read_table(corpus, "labels")}
    counts_before, counts_after = (
        Counter(labels.get(row.doc_id) for row in rows) for rows in (raw, non_toxic)
    )
    assert (
        counts_after[1] <= 0.2 * counts_before[1]
        and counts_after[0] >= 0.99 * counts_before[0]
    )

    non_toxic.sort()
    roots = plain.group_by_hamming_distance(
        [plain.simhash(row.text) for row in non_toxic], 4
    )
    assert sorted(deduped) == [non_toxic[root] for root in sorted(set(roots))]

    assert len(redacted) == len(deduped) and not any(
        plain.base_secrets(row.text) for row in redacted
    )
    assert (
        set(deduped) - set(redacted)
        == {row for row in deduped if plain.base_secrets(row.text)}
        != set()
    )
    assert all(row.n_chars == len(row.text) for row in redacted)

    n_words = [
        sum(len(plain.words(row.text)) for row in rows) for rows in (redacted, mixed)
    ]
    assert set(mixed) < set(redacted) and 1 < max(Counter(mixed).values()) <= 3
    assert n_words[1] == pytest.approx(n_words[0], rel=0.03)

    assert Counter(row.decoded_sha256 for row in encoded) == Counter(
        plain.sha256(row.text) for row in mixed
    )

    # Lookups too large to broadcast fall back to a shuffle join, which must give the same result.
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", -1)
    assert sorted(corpus_pipeline.run(spark, corpus).collect()) == sorted(encoded)


def test_resumes_after_crash_and_restarts_when_corpus_changes(
    spark, small_corpus, tmp_path
):
    corpus_dir = str(tmp_path)
    work_dir = str(tmp_path / "work")
    for name in ("documents", "labels"):
        pq.write_table(
            pq.read_table(f"{small_corpus}/{name}.parquet"),
            f"{corpus_dir}/{name}.parquet",
        )

    # Crash after the third stage writes its output but before it commits.
    with crash_at_call(Store, "commit", 3), pytest.raises(SimulatedCrash):
        corpus_pipeline.resume_pipeline(spark, corpus_dir, work_dir)
    resumed = sorted(
        corpus_pipeline.resume_pipeline(spark, corpus_dir, work_dir).collect()
    )
    assert resumed == sorted(corpus_pipeline.run(spark, corpus_dir).collect())
    assert Store(spark, work_dir).version == len(corpus_pipeline.STAGES)

    docs_subset = pq.read_table(f"{corpus_dir}/documents.parquet")[:20]
    pq.write_table(docs_subset, f"{corpus_dir}/documents.parquet")
    ids = {
        row.doc_id
        for row in corpus_pipeline.resume_pipeline(
            spark, corpus_dir, work_dir
        ).collect()
    }
    assert ids and ids <= set(docs_subset["doc_id"].to_pylist())


def test_handles_edge_case_rows(spark, small_corpus):
    texts = [
        *plain.EDGE_CASE_TEXTS,
        *(f"{n} {n + 1} {n * n} x{n} y" for n in range(10, 30)),
    ] * 2
    ids = [None if n % 5 == 0 else n % 29 for n in range(len(texts))]
    results = run_stages(
        spark,
        plain.create_documents_df(spark, texts, ids, [None] * len(texts)),
        small_corpus,
    )
    assert [len(rows) for rows in results] == [58, 58, 27, 27, 27, 27]


def test_handles_empty_input(spark, small_corpus):
    assert (
        run_stages(spark, plain.create_documents_df(spark, []), small_corpus)
        == [[]] * 6
    )
