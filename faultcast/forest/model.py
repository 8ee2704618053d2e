"""The trained isolation forest, and the detector that combines it with a scaler and an anomaly threshold."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf, col, lit

from faultcast.forest import trees, walking
from faultcast.functions.labels import meets_threshold
from faultcast.operators.features import feature_names, window_features
from faultcast.operators.scaling import Scaler
from faultcast.operators.series import KEYS, Series
from faultcast.settings import TrainingSettings


@dataclass(frozen=True, eq=False)
class Forest:
    """Node records of a forest trained on standardised features, with the scaler used in training.

    Model size is determined by the settings rather than the data volume, so it is safe to broadcast.
    """

    scaler: Scaler
    nodes: np.ndarray
    tree_rows: int

    @property
    def n_trees(self) -> int:
        """The number of trees. Tree ids are contiguous and start at 0."""
        return int(self.nodes["tree"].max()) + 1

    def score_of(self, mean_path: Column) -> Column:
        """Convert a mean path length to an anomaly score in (0, 1]. Shorter paths score higher."""
        return F.pow(2.0, -mean_path / float(trees.average_path_length(self.tree_rows)))

    def with_mean_paths(
        self, vectors: DataFrame, tree_counts: Sequence[int]
    ) -> DataFrame:
        """Add the ``mean_paths`` array: mean path length over the first n trees, for n in ascending ``tree_counts``."""
        plan = vectors.sparkSession.sparkContext.broadcast(
            walking.build_traversal_plan(self.nodes)
        )
        tree_counts, centers, scales = (
            list(tree_counts),
            np.array(self.scaler.centers),
            np.array(self.scaler.spreads),
        )

        @arrow_udf("array<double>")
        def mean_paths(features: pa.Array) -> pa.Array:
            lengths = walking.mean_paths(
                trees.as_scaled_matrix(features, centers, scales),
                plan.value,
                tree_counts,
            )
            return pa.ListArray.from_arrays(
                np.arange(0, lengths.size + 1, len(tree_counts), dtype=np.int32),
                lengths.ravel(),
            )

        # Mark the UDF nondeterministic so the optimizer cannot inline it into a filter and evaluate it twice.
        return vectors.withColumn(
            "mean_paths", mean_paths.asNondeterministic()("features")
        )

    def with_scores(self, vectors: DataFrame) -> DataFrame:
        """Add ``mean_path`` and ``anomaly_score`` without a shuffle. Expects unscaled ``features``."""
        return (
            self.with_mean_paths(vectors, [self.n_trees])
            .withColumn("mean_path", col("mean_paths")[0])
            .withColumn("anomaly_score", self.score_of(col("mean_path")))
            .drop("mean_paths")
        )

    def score_windows(self, series: Series, window: int) -> DataFrame:
        """Return ``instance``, ``t15`` and ``anomaly_score`` for every row with a full window.

        If the series is in wide format with exactly this forest's metrics, scoring is fused with feature
        computation to avoid serializing the features to the JVM and back.
        """
        if series.is_tall or tuple(feature_names(series.metrics)) != self.scaler.names:
            vectors = (
                window_features(series, window).drop_warmup().vectors(self.scaler.names)
            )
            return self.with_scores(vectors).select(*KEYS, "anomaly_score")
        plan = series.rows.sparkSession.sparkContext.broadcast(
            walking.build_traversal_plan(self.nodes)
        )
        tree_counts = [self.n_trees]
        centers = np.array(self.scaler.centers)
        scales = np.array(self.scaler.spreads)

        def compute_mean_path(features: np.ndarray) -> np.ndarray:
            return walking.mean_paths(
                trees.scale_matrix(features, centers, scales), plan.value, tree_counts
            )[:, 0]

        path_lengths_df = (
            window_features(series, window, {"mean_path": compute_mean_path})
            .drop_warmup()
            .rows
        )
        return path_lengths_df.select(
            *KEYS, self.score_of(col("mean_path")).alias("anomaly_score")
        )


@dataclass(frozen=True)
class Detector:
    """The forest, anomaly threshold and training settings needed for scoring."""

    forest: Forest
    threshold: float
    settings: TrainingSettings

    @property
    def feature_names(self) -> tuple[str, ...]:
        """Feature names in the order the forest expects."""
        return self.forest.scaler.names

    def with_verdicts(self, scored_df: DataFrame) -> DataFrame:
        """Add ``threshold`` and ``is_anomaly`` to scored rows."""
        return scored_df.withColumns(
            {
                "threshold": lit(self.threshold),
                "is_anomaly": meets_threshold(col("anomaly_score"), self.threshold),
            }
        )
