"""Vectorized forest traversal within a single task.

Sets of rows are stored as bitsets, 64 rows per machine word. Each split ANDs its input bitset with the
bitset of rows at or below its threshold. In NumPy this is more than twice as fast as traversing
each tree row by row, and reaches the same leaves.
"""

from __future__ import annotations

from collections.abc import Sequence
from math import isqrt

import numpy as np

from faultcast.forest.trees import LEAF, average_path_length

# Maximum rows per bitset. The prefix table is quadratic in the row count, so chunks shrink with many features.
_CHUNK_ROWS = 2560
_MAX_PREFIX_BYTES = 32 * 1024 * 1024
# Trees per traversal batch, small enough for their bitsets to stay in the CPU cache.
_GROVE_TREES = 128


def build_traversal_plan(nodes: np.ndarray) -> dict:
    """Convert node records to a plan for :func:`mean_paths`, using plain containers that can be broadcast.

    ``groves`` holds, per tree batch and depth, each split's index into the previous depth's outputs and the
    layout from :func:`_interleave_splits`. ``cuts`` maps each feature to its sorted thresholds, and ``cut_of``
    holds each split's index into the concatenated thresholds. ``paths`` holds path lengths indexed by tree
    and by the bit-encoded left/right path. Nodes below a leaf are unreachable and are omitted.
    """
    tree, node, feature, n_rows, threshold = (
        nodes[name].copy() for name in ("tree", "node", "feature", "n_rows", "cut")
    )
    n_trees = int(tree.max()) + 1
    max_depth = int(node.max()).bit_length() - 1
    record_index = np.zeros((n_trees, 2 << max_depth), np.intp)
    record_index[tree, node] = np.arange(len(nodes))

    path_lengths = np.zeros((n_trees, 1 << max_depth))
    tree_batches = []
    splits = []
    for batch_start in range(0, n_trees, _GROVE_TREES):
        # A level's records follow bitset order: all left children, then all right children.
        level = record_index[batch_start : batch_start + _GROVE_TREES, 1]
        levels = []
        batch_size = len(level)
        for depth in range(max_depth + 1):
            leaves = level[feature[level] == LEAF]
            split_positions = np.flatnonzero(feature[level] != LEAF)
            path_bits = (node[leaves] << (max_depth - depth)) - (1 << max_depth)
            path_lengths[tree[leaves], path_bits] = depth + average_path_length(
                n_rows[leaves]
            )
            order, *layout = _interleave_splits(
                tree[level[split_positions]] - batch_start, batch_size
            )
            parents = level[split_positions[order]]
            levels.append((split_positions[order], *layout))
            splits.append(parents)
            level = record_index[tree[parents], 2 * node[parents] + [[0], [1]]].ravel()
        tree_batches.append(levels[:max_depth])

    all_splits = np.concatenate(splits)
    threshold_order = np.lexsort((threshold[all_splits], feature[all_splits]))
    features, offsets = np.unique(
        feature[all_splits[threshold_order]], return_index=True
    )
    thresholds_by_feature = dict(
        zip(
            features.tolist(),
            np.split(threshold[all_splits[threshold_order]], offsets[1:]),
        )
    )
    return {
        "groves": tree_batches,
        "cuts": thresholds_by_feature,
        "cut_of": threshold_order.argsort(),
        "paths": path_lengths,
    }


def mean_paths(rows: np.ndarray, plan: dict, tree_counts: Sequence[int]) -> np.ndarray:
    """Return each row's mean path length over the first n trees, for each n in ascending ``tree_counts``."""
    max_chunk_rows = min(
        _CHUNK_ROWS, max(64, isqrt(8 * _MAX_PREFIX_BYTES // max(1, len(plan["cuts"]))))
    )
    path_bits = np.hstack(
        [
            _compute_path_bits(chunk, plan)
            for chunk in np.array_split(rows, -(-len(rows) // max_chunk_rows))
        ]
    )
    total, means = np.zeros(len(rows)), []
    for tree in range(tree_counts[-1]):
        total += plan["paths"][tree].take(path_bits[tree], mode="wrap")
        if tree + 1 in tree_counts:
            means.append(total / (tree + 1))
    return np.stack(means, axis=1)


def _interleave_splits(
    trees: np.ndarray, n_trees: int
) -> tuple[np.ndarray, list[int], np.ndarray]:
    """Interleave splits round-robin across trees, with trees ranked by descending split count.

    Each round forms a layer aligned with a prefix of the first, so whole layers can be ORed together.
    Returns the split order, the layer sizes, and each tree's rank within the layers.
    """
    split_counts = np.bincount(trees, minlength=n_trees)
    tree_ranks = (-split_counts).argsort().argsort()
    tree_order = trees.argsort()
    layers = np.arange(len(trees)) - (split_counts.cumsum() - split_counts).repeat(
        split_counts
    )
    return (
        tree_order[(layers * n_trees + tree_ranks[trees[tree_order]]).argsort()],
        np.bincount(layers).tolist(),
        tree_ranks,
    )


def _compute_path_bits(rows: np.ndarray, plan: dict) -> np.ndarray:
    """Return paths indexed by tree and row, encoded as one bit per depth with 1 for the right branch."""
    n_words = -(-len(rows) // 64)
    prefix_bitsets, bitset_indices = _build_prefix_bitsets(rows, plan, n_words)
    n_trees, n_leaves = plan["paths"].shape
    path_bits = np.zeros((n_trees, 64 * n_words), np.min_scalar_type(n_leaves - 1))
    split_offset = 0
    for batch_start, levels in zip(range(0, n_trees, _GROVE_TREES), plan["groves"]):
        batch_bits = path_bits[batch_start : batch_start + _GROVE_TREES]
        node_bitsets = np.full((len(batch_bits), n_words), ~np.uint64(0))
        for split_positions, layer_sizes, tree_ranks in levels:
            left, right = child_bitsets = np.empty(
                (2, len(split_positions), n_words), np.uint64
            )
            prefix_bitsets.take(
                bitset_indices[split_offset : split_offset + len(split_positions)],
                axis=0,
                out=left,
                mode="clip",
            )
            node_bitsets.take(split_positions, axis=0, out=right, mode="clip")
            left &= right
            right ^= left
            right_union = np.zeros((len(batch_bits), n_words), "<u8")
            layer_start = 0
            for layer_size in layer_sizes:
                union_view = right_union[:layer_size]
                union_view |= right[layer_start : layer_start + layer_size]
                layer_start += layer_size
            batch_bits += batch_bits
            batch_bits += np.unpackbits(
                right_union[tree_ranks].view(np.uint8), bitorder="little"
            ).reshape(batch_bits.shape)
            node_bitsets = child_bitsets.reshape(-1, n_words)
            split_offset = split_offset + len(split_positions)
    return path_bits[:, : len(rows)]


def _build_prefix_bitsets(
    rows: np.ndarray, plan: dict, n_words: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the bitsets of rows at or below each threshold, deduplicated per feature, and each split's bitset index."""
    feature_prefixes, n_bitsets = [], 0
    for feature, thresholds in plan["cuts"].items():
        column = np.ascontiguousarray(rows[:, feature])
        order = column.argsort()
        prefix_sizes = column[order].searchsorted(thresholds, side="right")
        is_new = np.ones(len(thresholds), bool)
        np.not_equal(prefix_sizes[1:], prefix_sizes[:-1], out=is_new[1:])
        feature_prefixes.append(
            (order, prefix_sizes[is_new], n_bitsets + is_new.cumsum() - 1)
        )
        n_bitsets += len(feature_prefixes[-1][1])
    prefix_bitsets = np.zeros((n_bitsets, n_words), np.uint64)
    for order, sizes, bitset_indices in feature_prefixes:
        bitsets = prefix_bitsets[bitset_indices[0] : bitset_indices[-1] + 1]
        row_indices = order[: sizes[-1]]
        first_bitset = np.bincount(sizes)[:-1].cumsum()
        np.add.at(
            bitsets.reshape(-1),
            first_bitset * n_words + (row_indices >> 6),
            1 << (row_indices & 63).astype(np.uint64),
        )
        bitsets.cumsum(axis=0, out=bitsets)
    return (
        prefix_bitsets,
        np.concatenate(
            [
                np.empty(0, np.intp),
                *(bitset_indices for *_, bitset_indices in feature_prefixes),
            ]
        )[plan["cut_of"]],
    )
