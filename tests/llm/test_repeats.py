"""Test prefix doubling and repeated passage removal against brute-force sliding-window counts."""

import random
from collections import Counter, defaultdict

import pytest

from faultcast.llm import repeats
from faultcast.llm.doubling import rank_rows, find_tied_suffixes
from faultcast.llm.queries import repeated_passages
from faultcast.llm.scratch import ScratchSpace
from tests.llm import plain


@pytest.fixture
def many_ranges(setting):
    """Force runs of equal keys to cross partition and Arrow batch boundaries."""
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "97")


def assert_removed(spark, texts, length, ids=None):
    rows = repeats.remove_repeats(
        plain.create_documents_df(spark, texts, ids), length
    ).collect()
    assert Counter(
        (row.text, (row.kept_bytes, len(row.removed))) for row in rows
    ) == Counter(zip(texts, plain.remove_repeats(texts, length)))
    assert all(
        row.rank == "own" and row.n_bytes == len((row.text or "").encode())
        for row in rows
    )


def test_corpus_passage_removal_matches_reference(spark, small_corpus):
    documents = plain.read_table(small_corpus)
    expected = [
        (
            row["doc_id"],
            size := len(row["text"].encode()),
            size - len(remaining),
            n_spans,
            plain.sha256(remaining),
        )
        for row, (remaining, n_spans) in zip(
            documents, plain.remove_repeats([row["text"] for row in documents], 400)
        )
    ]
    assert sorted(
        map(tuple, repeated_passages(spark, small_corpus).collect())
    ) == sorted(expected)


def test_handles_boundary_lengths_overlaps_and_edge_cases(spark):
    source = plain.generate_text(1, 4000).encode("ascii", "ignore").decode()
    texts = [
        *plain.EDGE_CASE_TEXTS,
        "y" * 400,
        "z" * 401,
        source[-300:],
        source[-300:],
        source[-900:-300],
        source[-900:-300],
    ]
    for n, size in enumerate((399, 400, 401, 530)):
        passage = source[1000 * n : 1000 * n + size]
        texts += [
            f"{plain.generate_text(10 + n, 30)}<{passage}>{plain.generate_text(20 + n, 30)}",
            passage,
        ]
    long_text = plain.generate_text(2, 30_000)
    texts += [
        long_text,
        long_text[61_000:64_000],
        source[5000:5500] + "|" + source[5000:5500],
    ]
    assert_removed(spark, texts, 400, [None if n % 3 else 1 for n in range(len(texts))])


@pytest.mark.parametrize("max_task_tiles", [2, 256])
def test_removes_mixed_shared_and_periodic_substrings(
    spark, many_ranges, monkeypatch, max_task_tiles
):
    monkeypatch.setattr(repeats, "MAX_TASK_TILES", max_task_tiles)
    rng = random.Random(max_task_tiles)
    source = "".join(rng.choices("ab", k=30_000))

    def generate_segment():
        start = rng.randrange(len(source))
        shared = source[start : start + rng.randint(30, 70)]
        periodic = plain.generate_text(start, 2) * rng.randint(1, 6)
        return rng.choice([shared, shared, source[:45], periodic, "c" * (start % 43)])

    assert_removed(
        spark,
        [
            "".join(generate_segment() for _ in range(rng.randint(1, 6)))
            for _ in range(400)
        ],
        40,
    )


@pytest.mark.parametrize("texts", [[], [plain.generate_text(1, 500)]])
def test_input_without_repeats_is_unchanged(spark, texts):
    assert_removed(spark, texts, 400)


def test_doubling_groups_suffixes_by_prefix(spark, many_ranges):
    symbols = random.Random(1).choices([0, 0, 1], k=1500)
    depth = 11
    prefix_lengths = [min(depth, len(symbols) - pos) for pos in range(len(symbols))]
    rows = [
        (0, pos, symbols[pos], length, depth * (length == depth))
        for pos, length in enumerate(prefix_lengths)
    ]
    suffixes_df = spark.createDataFrame(
        rows, "text_no int, place int, symbol int, reach int, depth int"
    )
    positions_by_rank = defaultdict(set)
    positions_by_prefix = defaultdict(set)
    for row in find_tied_suffixes(suffixes_df, ScratchSpace(spark, "test")).collect():
        positions_by_rank[row.rank].add(row.place)
    for pos in range(len(symbols) - depth + 1):
        positions_by_prefix[tuple(symbols[pos : pos + depth])].add(pos)
    expected_ties = [
        positions
        for _, positions in sorted(positions_by_prefix.items())
        if len(positions) > 1
    ]
    assert [
        positions_by_rank[rank] for rank in sorted(positions_by_rank)
    ] == expected_ties


def test_hot_key_is_spread_across_partitions_with_same_rank(spark, many_ranges):
    df = spark.range(8000).selectExpr(
        "id AS text_no", "0 AS place", "IF(id % 2 = 0, 4000, id) AS key"
    )
    ranked_df = rank_rows(df, ["key"], ScratchSpace(spark, "test"))
    aggs = (
        "count(*)",
        "count(DISTINCT rank)",
        "count_if(leads)",
        "count(DISTINCT file) > 2",
    )
    assert tuple(
        ranked_df.selectExpr("*", "input_file_name() AS file").selectExpr(*aggs).first()
    ) == (4000, 1, 1, True)
