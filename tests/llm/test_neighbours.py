"""Test graph-based approximate nearest-neighbour search against brute-force search."""

import numpy as np
import pytest

from faultcast.errors import MissingInputError
from faultcast.llm.neighbours import build_index, load_index
from faultcast.llm.pruned_graph import prune_neighbours
from faultcast.llm.queries import nearest_neighbours
from faultcast.sources.store import Store
from tests.helpers import SimulatedCrash, crash_at_call
from tests.llm import plain


def create_embeddings_df(spark, rows):
    return spark.createDataFrame(
        list(rows), "vec_id bigint, embedding array<double>"
    ).selectExpr("*", "1 AS shard")


def compute_recall(rows, expected):
    ground_truth = {
        (query_id, vec_id): score
        for query_id, top_k in expected.items()
        for vec_id, score in top_k
    }
    assert len(rows) == len(ground_truth)
    hits = [row for row in rows if (row.query_id, row.vec_id) in ground_truth]
    assert all(
        row.score == pytest.approx(ground_truth[row.query_id, row.vec_id], abs=1e-14)
        for row in hits
    )
    return len(hits) / len(ground_truth)


def test_corpus_recall(spark, corpus):
    vectors = {
        row["vec_id"]: row["embedding"]
        for row in plain.read_table(corpus, "embeddings")
    }
    expected = plain.find_nearest_neighbours(
        vectors, [vec_id for vec_id in vectors if vec_id % 50 == 0], 5
    )
    assert compute_recall(nearest_neighbours(spark, corpus).collect(), expected) >= 0.95


def test_recall_across_shards_and_blocks_with_dense_cluster(spark):
    matrix = np.random.default_rng(1).normal(size=(6000, 48))
    matrix[::3] = matrix[0] + 0.01 * matrix[::3]
    vectors = dict(enumerate(matrix.tolist()))
    df = create_embeddings_df(spark, vectors.items())
    actual = (
        build_index(df, shard_rows=2000)
        .search(df.filter("vec_id % 20 = 0"), 5, block_rows=100)
        .collect()
    )
    assert (
        compute_recall(
            actual, plain.find_nearest_neighbours(vectors, range(0, 6000, 20), 5)
        )
        >= 0.95
    )


def test_handles_ties_duplicates_and_invalid_vectors(spark):
    invalid_vectors = [
        None,
        [],
        [0.0, 0.0],
        [1.0, None],
        [1.0, float("nan")],
        [float("-inf"), 1.0],
    ]
    rows = [
        *((n, [3.0, 4.0]) for n in range(10, 40)),
        (11, [3.0, 4.0]),
        (None, [3.0, 4.0]),
        *enumerate(invalid_vectors),
    ]
    rows += [
        (50, [1e300, 0.0, 0.0]),
        (51, [1e-300, 0.0, 0.0]),
        (52, [0.0, 1.0, 0.0]),
        (60, [1.0]),
    ]
    df = create_embeddings_df(spark, rows)
    result_df = build_index(df, shard_rows=10).search(
        df.filter("vec_id IN (0, 1, 2, 3, 4, 5, 12, 50, 60)"), 5
    )
    assert sorted(map(tuple, result_df.collect())) == [
        *(
            (12, rank, vec_id, 1.0)
            for rank, vec_id in enumerate((10, 11, 13, 14, 15), 1)
        ),
        (50, 1, 51, 1.0),
        (50, 2, 52, 0.0),
    ]


def test_relaxed_pruning_keeps_long_edge_that_strict_pruning_drops():
    points = np.array([[0.0], [1.0], [1.5], [-2.0], [10.0]], np.float32)

    def get_neighbours(relaxation):
        return prune_neighbours(
            points, np.array([0]), np.array([[4, 3, 2, 1, 1, 0]]), 4, relaxation
        )[0].tolist()

    assert (get_neighbours(1.0), get_neighbours(1.2)) == ([1, 3, 5, 5], [1, 3, 4, 5])


def test_handles_empty_input(spark):
    assert (
        build_index(create_embeddings_df(spark, []))
        .search(create_embeddings_df(spark, [(1, [1.0])]), 5)
        .collect()
        == []
    )


def test_saved_index_is_searchable_after_failed_overwrite(spark, tmp_path):
    with pytest.raises(MissingInputError):
        load_index(spark, str(tmp_path))
    circle_df = spark.range(0, 30, 1, 1).selectExpr(
        "id AS vec_id", "array(cos(id / 10), sin(id / 10)) AS embedding"
    )
    build_index(circle_df, shard_rows=15).save(str(tmp_path))
    with crash_at_call(Store, "commit"), pytest.raises(SimulatedCrash):
        build_index(circle_df.limit(0)).save(str(tmp_path))
    result_df = load_index(spark, str(tmp_path)).search(
        circle_df.filter("vec_id = 0"), 5
    )
    assert [row.vec_id for row in sorted(result_df.collect())] == [1, 2, 3, 4, 5]
