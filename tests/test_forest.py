"""Tests for isolation tree construction and traversal."""

from __future__ import annotations

import math
from dataclasses import replace

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from hypothesis.extra.numpy import arrays
from pyspark.sql import functions as F
from faultcast.forest import walking
from faultcast.forest.trees import LEAF, MIN_RANGE, average_path_length, build_trees
from faultcast.forest.walking import mean_paths, build_traversal_plan
from tests.helpers import bucket_start, collect_sorted_tuples
from tests.plain_forest import unsuccessful_search

VALUES = st.sampled_from([0.0, 1.0, 1.0 + 5e-8, 1.0 + 2e-7, -3e9]) | st.floats(-10, 10)


def create_vectors_df(spark, matrix):
    rows = [
        ("a", bucket_start(n), row)
        for n, row in enumerate(np.asarray(matrix, float).tolist())
    ]
    return spark.createDataFrame(
        rows, "instance string, t15 timestamp, features array<double>"
    )


def collect_scores(scored_df):
    return np.array(
        [score for _, score in collect_sorted_tuples(scored_df, "t15", "anomaly_score")]
    )


def test_average_path_lengths():
    assert average_path_length(np.array([0, 1, 2, 3, 4, 256])) == pytest.approx(
        [0, 0, 1, 1.207392, 1.851656, 10.244771]
    )


@given(
    arrays(float, st.tuples(st.integers(2, 40), st.integers(1, 4)), elements=VALUES),
    st.integers(0, 99),
)
@settings(deadline=None, database=None, derandomize=True)
def test_trees_satisfy_split_invariants(train_rows, seed):
    nodes = {
        (node["tree"], node["node"]): node
        for node in build_trees(train_rows, 2, 256, np.random.default_rng(seed))
    }
    stack = [(tree, 1, train_rows) for tree in range(2)]
    while stack:
        tree, node_id, rows = stack.pop()
        node = nodes.pop((tree, node_id))
        is_splittable = np.ptp(rows, axis=0) > MIN_RANGE
        assert node["n_rows"] == len(rows)
        assert (node["feature"] == LEAF) == (
            not is_splittable.any()
            or node_id.bit_length() - 1 == math.ceil(math.log2(len(train_rows)))
        )
        if node["feature"] != LEAF:
            assert is_splittable[node["feature"]]
            goes_left = rows[:, node["feature"]] <= node["cut"]
            stack += [
                (tree, 2 * node_id, rows[goes_left]),
                (tree, 2 * node_id + 1, rows[~goes_left]),
            ]
    assert not nodes


def test_split_features_and_thresholds_are_sampled_uniformly():
    # The last two features vary in the training set but are almost always constant in a tree's subsample.
    train_rows = np.zeros((4000, 4))
    train_rows[::2, :2], train_rows[0, 2:] = 1, 1
    roots = build_trees(train_rows, 3000, 16, np.random.default_rng(0))[:3000]
    assert np.bincount(roots["feature"], minlength=4) / 3000 == pytest.approx(
        [0.5, 0.5, 0, 0], abs=0.03
    )
    assert np.quantile(roots["cut"], [0.1, 0.5, 0.9]) == pytest.approx(
        [0.1, 0.5, 0.9], abs=0.03
    )


@pytest.mark.parametrize(
    ("n_rows", "tree_rows"), [(1, 256), (64, 2), (1700, 256), (130, 600)]
)
def test_vectorised_traversal_matches_per_row_traversal(n_rows, tree_rows):
    rng = np.random.default_rng(n_rows)
    nodes = build_trees(rng.normal(size=(700, 5)).round(1), 6, tree_rows, rng)
    # Include values that fall exactly on a split threshold.
    rows = rng.choice(
        np.r_[nodes["cut"], rng.normal(size=500), np.inf, -np.inf], (n_rows, 5)
    )
    nodes_by_id = {(node["tree"], node["node"]): node for node in nodes}

    def compute_path_length(row, tree, node_id=1):
        node = nodes_by_id[tree, node_id]
        if node["feature"] == LEAF:
            return unsuccessful_search(node["n_rows"])
        return 1 + compute_path_length(
            row, tree, 2 * node_id + int(row[node["feature"]] > node["cut"])
        )

    lengths = np.array(
        [[compute_path_length(row, tree) for tree in range(6)] for row in rows]
    )
    expected = np.c_[lengths[:, :2].mean(axis=1), lengths.mean(axis=1)]
    assert mean_paths(
        rows, build_traversal_plan(rng.permutation(nodes)), [2, 6]
    ) == pytest.approx(expected)


def test_path_lengths_are_independent_of_tree_and_row_batching(monkeypatch):
    rng = np.random.default_rng(5)
    rows = rng.normal(size=(700, 5)).round(1)
    nodes = build_trees(rows, 11, 64, rng)
    expected = mean_paths(rows, build_traversal_plan(nodes), [4, 11])
    monkeypatch.setattr(walking, "_GROVE_TREES", 3)
    monkeypatch.setattr(walking, "_MAX_PREFIX_BYTES", 1)
    assert (
        mean_paths(rows, build_traversal_plan(nodes), [4, 11]).tolist()
        == expected.tolist()
    )
