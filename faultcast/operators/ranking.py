"""Measure how well scores separate incident buckets from normal ones: ROC curve, AUC and KS statistic."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    count_if,
    desc,
    explode,
    lit,
    nullif,
    percentile_approx,
    spark_partition_id,
    struct,
    try_divide,
    when,
)

from faultcast.functions.literals import double_array
from faultcast.functions.parsing import nan_to_null
from faultcast.workspace import materialize

# Approximate metrics use this many quantiles per class, each with a rank error of at most 1 / _SKETCH_ACCURACY.
# This bounds the error of each class's CDF at 0.0006, and the error of AUC and KS at twice that.
_SKETCH_POINTS = 1000
_SKETCH_ACCURACY = 10_000


class RankingMetrics:
    """Exact ranking metrics for labelled scores. Rows with a null or NaN score are excluded.

    Class counts per distinct score are range-partitioned. Each task computes cumulative sums for
    its partition, offset by the totals of the partitions with higher scores.
    """

    def __init__(
        self,
        labelled_df: DataFrame,
        score: str = "anomaly_score",
        label: str = "is_positive",
    ) -> None:
        counts_df = materialize(
            labelled_df.groupBy(nan_to_null(col(score)).alias("cutoff"))
            .agg(
                count_if(label).alias("positives"),
                count_if(~col(label)).alias("negatives"),
            )
            .filter("cutoff IS NOT NULL")
            .repartitionByRange(desc("cutoff"))
            .withColumn("range_no", spark_partition_id())
        )
        increments = {
            "point_no": lit(1),
            "true_pos": col("positives"),
            "false_pos": col("negatives"),
        }
        # Collects only one row per partition.
        partition_totals = (
            counts_df.groupBy("range_no")
            .agg(*(F.sum(expr).alias(name) for name, expr in increments.items()))
            .collect()
        )
        cumulative_window = (
            Window.partitionBy("range_no")
            .orderBy(desc("cutoff"))
            .rowsBetween(Window.unboundedPreceding, 0)
        )
        self.n_positive: int = sum(row.true_pos for row in partition_totals)
        self.n_negative: int = sum(row.false_pos for row in partition_totals)
        self._points = counts_df.withColumns(
            {
                name: _partition_offset(partition_totals, name)
                + F.sum(expr).over(cumulative_window)
                for name, expr in increments.items()
            }
        )

    def curve(self) -> DataFrame:
        """Return one ROC point per distinct score, highest first, using that score as an inclusive alert threshold."""
        true_pos = col("true_pos")
        false_pos = col("false_pos")
        return self._points.select(
            "point_no",
            "cutoff",
            true_pos,
            false_pos,
            try_divide(true_pos, lit(self.n_positive)).alias("hit_rate"),
            try_divide(false_pos, lit(self.n_negative)).alias("false_alarm_rate"),
            (true_pos / (true_pos + false_pos)).alias("alert_precision"),
        )

    def summary(self) -> DataFrame:
        """Return one row with class counts, ``roc_auc``, ``ks`` and ``ks_score`` (the lowest score attaining ``ks``)."""
        n_positive = lit(self.n_positive).cast("long")
        n_negative = lit(self.n_negative).cast("long")
        roc_points_df = self._points.withColumns(
            {"all_pos": n_positive, "all_neg": n_negative}
        )
        return roc_points_df.agg(
            n_positive.alias("n_positive"),
            n_negative.alias("n_negative"),
            *_auc_ks_aggregates(),
        )


def approximate_auc_ks(labelled_df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Return exact class counts per group, with ``roc_auc`` and ``ks`` estimated from per-class quantile sketches."""
    probabilities = double_array(
        [(i + 0.5) / _SKETCH_POINTS for i in range(_SKETCH_POINTS)]
    )
    is_positive = col("is_positive")
    counts_df = (
        labelled_df.filter("anomaly_score IS NOT NULL")
        .groupBy(*keys, is_positive)
        .agg(
            count("*").alias("n_rows"),
            percentile_approx("anomaly_score", probabilities, _SKETCH_ACCURACY).alias(
                "sketch"
            ),
        )
        .withColumn("cutoff", explode("sketch"))
        .repartition(*keys)
        .groupBy(*keys, "cutoff")
        .agg(
            count_if(is_positive).alias("positives"),
            count_if(~is_positive).alias("negatives"),
            F.max(when(is_positive, col("n_rows")).otherwise(0)).alias("n_positive"),
            F.max(when(~is_positive, col("n_rows")).otherwise(0)).alias("n_negative"),
        )
    )
    group_window = Window.partitionBy(*keys)
    cumulative_window = group_window.orderBy(desc("cutoff"))
    roc_points_df = counts_df.withColumns(
        {
            "true_pos": F.sum("positives").over(cumulative_window),
            "false_pos": F.sum("negatives").over(cumulative_window),
            "all_pos": F.sum("positives").over(group_window),
            "all_neg": F.sum("negatives").over(group_window),
        }
    )
    class_counts = (F.max(name).alias(name) for name in ("n_positive", "n_negative"))
    return (
        roc_points_df.groupBy(*keys)
        .agg(*class_counts, *_auc_ks_aggregates())
        .drop("ks_score")
    )


def confusion_counts(alert_condition: str, label: str = "is_positive") -> list[Column]:
    """Return confusion matrix aggregates for an alert rule given as a SQL condition."""
    return [
        F.expr(f"count_if(({alert_condition}) AND {label}) AS true_pos"),
        F.expr(f"count_if(({alert_condition}) AND NOT {label}) AS false_pos"),
        F.expr(f"count_if(NOT ({alert_condition}) AND {label}) AS false_neg"),
        F.expr(f"count_if(NOT ({alert_condition}) AND NOT {label}) AS true_neg"),
    ]


def _partition_offset(partition_totals: Sequence[Row], column: str) -> Column:
    """Return the sum of ``column`` over all partitions preceding the current row's partition."""
    totals_by_id = {row.range_no: row[column] for row in partition_totals}
    offsets = accumulate(
        (
            totals_by_id.get(partition_id, 0)
            for partition_id in range(max(totals_by_id, default=0))
        ),
        initial=0,
    )
    return double_array(offsets)[col("range_no")].cast("long")


def _auc_ks_aggregates() -> list[Column]:
    """Return AUC and KS aggregates over ROC points with class totals in ``all_pos`` and ``all_neg``.

    Results are null if either class is empty. Counts are multiplied as decimals because the products
    can overflow a long, and floating-point rounding would make ties unreliable.
    """
    counts = {
        name: col(name).cast("decimal(18, 0)")
        for name in (
            "positives",
            "negatives",
            "true_pos",
            "false_pos",
            "all_pos",
            "all_neg",
        )
    }
    pos_above = counts["true_pos"] - counts["positives"]
    neg_above = counts["false_pos"] - counts["negatives"]
    n_pairs = nullif(
        F.max(counts["all_pos"] * counts["all_neg"]).cast("double"), lit(0.0)
    )
    twice_u_statistic = F.sum(counts["negatives"] * (pos_above + counts["true_pos"]))
    scaled_cdf_diff = F.abs(
        pos_above * counts["all_neg"] - neg_above * counts["all_pos"]
    )
    ks_point = F.min(struct((-scaled_cdf_diff).alias("rank"), "cutoff"))
    return [
        (twice_u_statistic.cast("double") / n_pairs / 2).alias("roc_auc"),
        (F.max(scaled_cdf_diff).cast("double") / n_pairs).alias("ks"),
        when(n_pairs > 0, ks_point["cutoff"]).alias("ks_score"),
    ]
