"""Isolation tree node records and tree construction within a single task."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

# One record per node. The root is node 1, node n has the children 2n and 2n + 1, and a leaf has no feature.
NODE = np.dtype(
    [
        ("tree", "<i4"),
        ("node", "<i4"),
        ("feature", "<i4"),
        ("n_rows", "<i4"),
        ("cut", "<f8"),
    ]
)
LEAF = -1

# A standardised feature must vary by more than this within a node to be split on.
MIN_RANGE = 1e-7
# Split thresholds are rounded to multiples of this so floating-point error in parallel sums cannot change a tree.
_CUT_STEP = 2.0**-26


def as_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert a non-empty Arrow column of equal-length lists to a matrix with one row per list."""
    if isinstance(vectors, pa.ChunkedArray):
        vectors = vectors.combine_chunks()
    return vectors.flatten().to_numpy(zero_copy_only=False).reshape(len(vectors), -1)


def as_scaled_matrix(
    vectors: pa.Array, centers: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Like :func:`as_matrix`, but fill nulls with 0 and then apply ``(x - center) / scale`` element-wise."""
    return scale_matrix(
        vectors.flatten().fill_null(0).to_numpy().reshape(len(vectors), -1),
        centers,
        scales,
    )


def scale_matrix(
    matrix: np.ndarray, centers: np.ndarray, scales: np.ndarray
) -> np.ndarray:
    """Apply ``(x - center) / scale`` element-wise."""
    if not scales.all():
        raise ZeroDivisionError("A feature's spread is 0.")
    with np.errstate(over="ignore", invalid="ignore"):
        return (matrix - centers) / scales


def average_path_length(n_rows: np.ndarray | int) -> np.ndarray:
    """Return the expected number of additional splits needed to isolate one of ``n_rows`` rows."""
    n = np.maximum(n_rows, 3).astype(float)
    return np.where(
        np.greater(n_rows, 2),
        2 * (np.log(n - 1) + np.euler_gamma) - 2 * (n - 1) / n,
        np.equal(n_rows, 2),
    )


def build_trees(
    matrix: np.ndarray, n_trees: int, subsample_size: int, rng: np.random.Generator
) -> np.ndarray:
    """Build all trees level by level, each on its own subsample of ``matrix`` drawn without replacement."""
    subsample_size = min(subsample_size, len(matrix))
    varying_features = np.flatnonzero(np.ptp(matrix, axis=0) > MIN_RANGE)
    matrix = np.ascontiguousarray(matrix[:, varying_features])
    # Row indices for the current level, grouped by node.
    row_indices = np.concatenate(
        [rng.choice(len(matrix), subsample_size, replace=False) for _ in range(n_trees)]
    )
    tree, node, sizes = (
        np.arange(n_trees),
        np.ones(n_trees, int),
        np.full(n_trees, subsample_size),
    )
    levels = []
    for _ in range((subsample_size - 1).bit_length() if len(varying_features) else 0):
        feature, threshold = _sample_splits(matrix, row_indices, sizes, rng)
        is_split = feature != LEAF
        levels.append(
            (
                tree,
                node,
                np.where(is_split, varying_features[feature], LEAF),
                sizes,
                np.where(is_split, threshold, 0),
            )
        )

        row_indices = row_indices.compress(is_split.repeat(sizes))
        tree, node, feature, sizes, threshold = (
            column.compress(is_split)
            for column in (tree, node, feature, sizes, threshold)
        )
        goes_right = _values(matrix, row_indices, feature, sizes) > threshold.repeat(
            sizes
        )
        n_right = np.add.reduceat(goes_right, sizes.cumsum() - sizes)
        row_indices = np.concatenate(
            [row_indices.compress(~goes_right), row_indices.compress(goes_right)]
        )
        tree, node, sizes = (
            np.r_[tree, tree],
            np.r_[2 * node, 2 * node + 1],
            np.r_[sizes - n_right, n_right],
        )
    levels.append((tree, node, np.full(len(tree), LEAF), sizes, np.zeros(len(tree))))
    return np.asarray(
        np.rec.fromarrays(
            [np.concatenate(column) for column in zip(*levels)], dtype=NODE
        )
    )


def _sample_splits(
    matrix: np.ndarray,
    row_indices: np.ndarray,
    sizes: np.ndarray,
    rng: np.random.Generator,
) -> tuple[np.ndarray, np.ndarray]:
    """For each node, uniformly sample a non-constant feature (LEAF if none) and a threshold within its range."""
    feature = rng.integers(matrix.shape[1], size=len(sizes))
    low, high = _segment_min_max(_values(matrix, row_indices, feature, sizes), sizes)
    # Scan all features only for nodes whose first sampled feature is constant. The result is still uniform.
    needs_resample = (high - low <= MIN_RANGE) & (sizes > 1)
    if needs_resample.any():
        lows, highs = _segment_min_max(
            matrix.take(row_indices[needs_resample.repeat(sizes)], axis=0),
            sizes[needs_resample],
        )
        resampled = np.where(
            highs - lows > MIN_RANGE, rng.random(lows.shape), -1.0
        ).argmax(axis=1)
        indices = np.arange(len(resampled))
        feature[needs_resample], low[needs_resample], high[needs_resample] = (
            resampled,
            lows[indices, resampled],
            highs[indices, resampled],
        )
    threshold = (
        np.round((low + rng.random(len(sizes)) * (high - low)) / _CUT_STEP) * _CUT_STEP
    )
    return np.where(high - low > MIN_RANGE, feature, LEAF), np.clip(
        threshold, low, np.nextafter(high, low)
    )


def _values(
    matrix: np.ndarray, row_indices: np.ndarray, feature: np.ndarray, sizes: np.ndarray
) -> np.ndarray:
    """Return each row's value for its node's split feature."""
    return matrix.take(row_indices * matrix.shape[1] + feature.repeat(sizes))


def _segment_min_max(
    values: np.ndarray, sizes: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    offsets = sizes.cumsum() - sizes
    return np.minimum.reduceat(values, offsets), np.maximum.reduceat(values, offsets)
