"""Attribute an anomaly score to the feature that deviates most from its baseline."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import count, expr, get, posexplode, zip_with

from faultcast.functions.labels import resource_class
from faultcast.functions.literals import double_array, number_literal, string_array
from faultcast.workspace import materialize_with_stats

# One expression per feature is faster up to this limit. Above it, query planning takes longer than execution.
_MAX_INLINE_FEATURES = 128


def feature_name_at(feature_names: Sequence[str], feature_idx: Column | str) -> Column:
    """Return the feature name at a zero-based index, or null if the index is null."""
    return get(string_array(feature_names), feature_idx)


def batch_means(
    vectors: DataFrame, n_features: int
) -> tuple[DataFrame, int, list[float]]:
    """Return the materialized vectors, the row count and the per-feature means, treating nulls as 0."""
    if n_features <= _MAX_INLINE_FEATURES:
        sum_exprs = {f"total_{i}": f"sum(features[{i}])" for i in range(n_features)}
        materialized, stats = materialize_with_stats(
            vectors, n_rows=count("*"), **sum_exprs
        )
        totals = dict(enumerate(stats[name] for name in sum_exprs))
    else:
        materialized, stats = materialize_with_stats(vectors, n_rows=count("*"))
        totals = dict(
            materialized.select(posexplode("features"))
            .groupBy("pos")
            .sum("col")
            .collect()
        )
    return (
        materialized,
        stats["n_rows"],
        [(totals.get(i) or 0.0) / max(stats["n_rows"], 1) for i in range(n_features)],
    )


def with_dominant_feature(
    vectors: DataFrame, feature_names: Sequence[str], baselines: Sequence[float]
) -> DataFrame:
    """Add ``dominant_metric``, its signed ``deviation`` from the baseline and its ``resource``.

    Distances are in each feature's own units. Null features are skipped, and ties go to the lowest index.
    """
    return (
        vectors.withColumn("_distances", _distances(baselines))
        .selectExpr(
            "*",
            "CAST(array_position(_distances, array_max(_distances)) - 1 AS INT) AS _farthest",
        )
        .withColumns(
            {
                "dominant_metric": feature_name_at(feature_names, "_farthest"),
                "deviation": get("features", "_farthest")
                - get(double_array(baselines), "_farthest"),
            }
        )
        .withColumn("resource", resource_class("dominant_metric"))
        .drop("_distances", "_farthest")
    )


def _distances(baselines: Sequence[float]) -> Column:
    if len(baselines) > _MAX_INLINE_FEATURES:
        return zip_with(
            "features", double_array(baselines), lambda x, baseline: F.abs(x - baseline)
        )
    distances = (
        f"abs(features[{i}] - {number_literal(baseline)})"
        for i, baseline in enumerate(baselines)
    )
    return expr(f"array({', '.join(distances)})")
