"""Standardization of feature vectors.

MLlib's ``StandardScaler`` is unsuitable here: it divides by the sample standard deviation, and it always
maps a feature that was constant in training to 0, which would hide anomalies in that feature.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    avg,
    coalesce,
    col,
    collect_list,
    count,
    greatest,
    lit,
    posexplode,
    sort_array,
    stddev_pop,
    struct,
    transform,
    when,
)

from faultcast.functions.literals import double_array

# A feature is treated as constant if its standard deviation is below this fraction of max(1, abs(mean)).
_CONSTANT_FEATURE_TOLERANCE = 1e-9


@dataclass(frozen=True)
class Scaler:
    """A model's ordered feature names, with their training means and scales."""

    names: tuple[str, ...]
    centers: tuple[float, ...]
    spreads: tuple[float, ...]

    def scale(self) -> Column:
        """Standardize the ``features`` array using the fitted statistics."""
        return standardize(double_array(self.centers), double_array(self.spreads))


def standardize(means: Column, scales: Column) -> Column:
    """Compute ``(x - mean) / scale`` for each element of the ``features`` array, treating a null ``x`` as 0."""
    return transform(
        "features", lambda x, i: (coalesce(x, lit(0.0)) - means[i]) / scales[i]
    )


def compute_feature_statistics(
    features_df: DataFrame, keys: Sequence[str] = ()
) -> DataFrame:
    """Compute ``n_rows``, ``center`` and ``spread`` per group and ``feature_no``.

    ``center`` is the mean. ``spread`` is the population standard deviation, or 1 for a constant feature.
    """
    stats_df = (
        features_df.select(*keys, posexplode("features").alias("feature_no", "x"))
        .groupBy(*keys, "feature_no")
        .agg(
            count("x").alias("n_rows"),
            avg("x").alias("center"),
            stddev_pop("x").alias("spread"),
        )
    )
    is_constant = col("spread") < _CONSTANT_FEATURE_TOLERANCE * greatest(
        lit(1.0), F.abs("center")
    )
    return stats_df.withColumn(
        "spread", when(is_constant, 1.0).otherwise(col("spread"))
    )


def fit_scaler(
    features_df: DataFrame, feature_names: Sequence[str]
) -> tuple[Scaler, int]:
    """Fit a scaler on training vectors with no missing values, and return it with the training row count."""
    stats = sorted(
        compute_feature_statistics(features_df).collect(),
        key=lambda row: row.feature_no,
    )
    scaler = Scaler(
        tuple(feature_names),
        tuple(row.center for row in stats),
        tuple(row.spread for row in stats),
    )
    return scaler, stats[0].n_rows if stats else 0


def fit_group_scalers(features_df: DataFrame, key: str) -> DataFrame:
    """Fit one scaler per ``key`` value, returning ``n_train`` and the ``centers`` and ``spreads`` arrays."""
    sorted_stats = sort_array(collect_list(struct("feature_no", "center", "spread")))
    return (
        compute_feature_statistics(features_df, [key])
        .groupBy(key)
        .agg(
            F.max("n_rows").alias("n_train"),
            sorted_stats["center"].alias("centers"),
            sorted_stats["spread"].alias("spreads"),
        )
    )
