"""Reference isolation forest that follows the original paper, with one recursive call per node."""

from __future__ import annotations

import math

import numpy as np


def unsuccessful_search(n: int) -> float:
    return (
        2 * (math.log(n - 1) + 0.5772156649015329) - 2 * (n - 1) / n
        if n > 2
        else float(n == 2)
    )


def compute_reference_scores(
    train_rows: np.ndarray, rows: np.ndarray, n_trees: int, seed: int = 0
) -> np.ndarray:
    """Score ``rows`` with an independently sampled forest fitted on standardised ``train_rows``."""
    rng = np.random.default_rng(seed)
    mean = train_rows.mean(axis=0)
    std = train_rows.std(axis=0)
    std[std < 1e-9 * np.maximum(1, abs(mean))] = 1
    train_rows, rows = (train_rows - mean) / std, (rows - mean) / std
    sample_size = min(256, len(train_rows))
    path_length_sums = np.zeros(len(rows))

    def accumulate_path_lengths(
        sample: np.ndarray, row_indices: np.ndarray, depth: int
    ) -> None:
        can_split = depth < math.ceil(math.log2(sample_size)) and len(sample) > 1
        candidate_features = (
            np.flatnonzero(np.ptp(sample, axis=0) > 1e-7) if can_split else ()
        )
        if not len(candidate_features):
            path_length_sums[row_indices] += depth + unsuccessful_search(len(sample))
            return
        feature = candidate_features[rng.integers(len(candidate_features))]
        values = sample[:, feature]
        threshold = rng.uniform(values.min(), values.max())
        goes_left = rows[row_indices, feature] <= threshold
        accumulate_path_lengths(
            sample[values <= threshold], row_indices[goes_left], depth + 1
        )
        accumulate_path_lengths(
            sample[values > threshold], row_indices[~goes_left], depth + 1
        )

    for _ in range(n_trees):
        accumulate_path_lengths(
            train_rows[rng.choice(len(train_rows), sample_size, replace=False)],
            np.arange(len(rows)),
            0,
        )
    return 2 ** (-path_length_sums / n_trees / unsuccessful_search(sample_size))


def compute_reference_auc_ks(
    scores: np.ndarray, is_positive: np.ndarray
) -> tuple[float, float]:
    """Compute ROC AUC over all positive-negative pairs and the KS statistic over all thresholds."""
    positives = scores[is_positive, None]
    negatives = scores[~is_positive, None]
    auc = (positives > negatives.T).mean() + (positives == negatives.T).mean() / 2
    return (
        auc,
        abs(
            (positives <= scores).mean(axis=0) - (negatives <= scores).mean(axis=0)
        ).max(),
    )
