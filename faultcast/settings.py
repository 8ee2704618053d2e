"""Training and alerting parameters."""

from __future__ import annotations

from dataclasses import dataclass

from faultcast.errors import InvalidInputError

# Number of consecutive anomalous buckets required to trigger an alert (two hours).
SUSTAIN = 8
# Models are broadcast, so the total node count is capped. 500 trees of 256 rows use an eighth of this limit.
MAX_MODEL_ROWS = 2_048_000
# The same limit applies to the model's feature list, and each metric produces four features.
MAX_MODEL_METRICS = MAX_MODEL_ROWS // 4


@dataclass(frozen=True)
class TrainingSettings:
    """Hyperparameters for training a detector.

    Attributes:
        window: rolling feature window size in buckets; 32 buckets span eight hours.
        trees: number of trees in the isolation forest.
        tree_rows: subsample size per tree; all rows are used if fewer are available.
        percentile: percentile of the training scores used as the anomaly threshold.
        min_points: minimum number of buckets for an instance to be included in training.
        seed: seed for all random sampling.
    """

    window: int = 32
    trees: int = 500
    tree_rows: int = 256
    percentile: float = 97
    min_points: int = 1
    seed: int = 42

    def __post_init__(self) -> None:
        if self.window < 1 or self.trees < 1 or self.tree_rows < 2:
            raise InvalidInputError(
                "window and trees must be at least 1, and tree_rows at least 2"
            )
        if self.trees * (2 << (self.tree_rows - 1).bit_length()) > MAX_MODEL_ROWS:
            raise InvalidInputError(
                f"{self.trees} trees of {self.tree_rows} rows may exceed {MAX_MODEL_ROWS} nodes"
            )
        if not 0 <= self.percentile <= 100:
            raise InvalidInputError("percentile must lie between 0 and 100")
        if self.seed < 0:
            raise InvalidInputError("seed must not be negative")


VALIDATED = TrainingSettings()
LIGHT = TrainingSettings(window=8, trees=100, percentile=95, min_points=4)
PRESETS = {"validated": VALIDATED, "light": LIGHT}
