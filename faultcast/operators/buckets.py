"""Downsample typed samples to one mean per time bucket, in long or wide format.

Both formats use a single hash aggregation with map-side partial aggregation, so even a heavily
skewed instance shuffles only a few rows per bucket.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, col, count, explode, expr, lit, pmod, sequence

from faultcast.errors import InvalidInputError
from faultcast.functions.literals import text_literal
from faultcast.functions.timeline import QUARTER_HOURS, Timeline
from faultcast.operators.cleaning import clean
from faultcast.operators.series import (
    KEYS,
    LONG_FORMAT_METRIC,
    Series,
    column_of,
    encode_series_key,
    normalize_metric_name,
)
from faultcast.settings import MAX_MODEL_METRICS
from faultcast.workspace import materialize_lookup, materialize, materialize_with_stats

# Wide format is faster up to this many metrics, and an all-null column is cheaper than parsing the input twice.
_MAX_WIDE_METRICS = 32


def sample_totals(
    samples: DataFrame, timeline: Timeline = QUARTER_HOURS, weight: Column | int = 1
) -> DataFrame:
    """Return each sample's contribution to its bucket's ``total`` and ``n_samples``. A ``weight`` of -1 retracts it."""
    bucket = timeline.bucket("timestamp_utc").alias("t15")
    weight = lit(weight)
    total = (col("value") * weight).alias("total")
    return samples.select(
        "instance", bucket, "metric", total, weight.alias("n_samples")
    )


def bucket_totals(
    samples: DataFrame, timeline: Timeline = QUARTER_HOURS, weight: Column | int = 1
) -> DataFrame:
    """Compute ``total`` and ``n_samples`` per instance, bucket and metric. Unlike means, totals can be merged later."""
    return merge_totals(sample_totals(samples, timeline, weight))


def merge_totals(totals: DataFrame) -> DataFrame:
    """Sum partial aggregates from :func:`bucket_totals` by instance, bucket and metric."""
    return totals.groupBy(*KEYS, "metric").agg(
        F.sum("total").alias("total"), F.sum("n_samples").alias("n_samples")
    )


def totals_to_means(totals: DataFrame) -> DataFrame:
    """Replace each ``total`` with its mean, ``value``, dropping buckets whose samples were all retracted."""
    return totals.filter("n_samples > 0").selectExpr(
        *KEYS, "metric", "total / n_samples AS value", "n_samples"
    )


def bucket_means(samples: DataFrame, timeline: Timeline = QUARTER_HOURS) -> DataFrame:
    """Compute the mean ``value`` and ``n_samples`` per instance, bucket and metric. Samples are not deduplicated."""
    return totals_to_means(bucket_totals(samples, timeline))


def pivot_samples(
    samples: DataFrame,
    metrics: Sequence[str],
    timeline: Timeline = QUARTER_HOURS,
    **extra_aggs: Column,
) -> DataFrame:
    """Pivot to one row per instance and bucket, with the mean of each of ``metrics`` and any ``extra_aggs``.

    Buckets that contain only other metrics are retained, because they still show that the server was up.
    """
    means = (
        expr(
            f"avg(IF(metric = {text_literal(name)}, value, NULL)) AS {column_of(name)}"
        )
        for name in metrics
    )
    return (
        samples.groupBy("instance", timeline.bucket("timestamp_utc").alias("t15"))
        .agg(
            count("*").alias("_n"),
            *means,
            *(column.alias(name) for name, column in extra_aggs.items()),
        )
        .drop("_n")
    )


def pivot_means(
    means: DataFrame,
    metrics: Sequence[str],
    timeline: Timeline = QUARTER_HOURS,
    **extra_aggs: Column,
) -> DataFrame:
    """Pivot pre-aggregated bucket means. See :func:`pivot_samples`."""
    return pivot_samples(
        means.withColumnRenamed("t15", "timestamp_utc"), metrics, timeline, **extra_aggs
    )


def plain_columns(
    metrics: Sequence[str], present: Sequence[str] | None = None
) -> list[Column]:
    """Alias a wide table's metric columns to their normalized names, using null for metrics not in ``present``."""
    null_value = lit(None).cast("double")
    return [
        (
            col(column_of(metric))
            if present is None or metric in present
            else null_value
        ).alias(normalize_metric_name(metric))
        for metric in metrics
    ]


def load_wide(
    raw: DataFrame, metrics: Sequence[str], timeline: Timeline = QUARTER_HOURS
) -> Series:
    """Clean, bucket and pivot raw samples, with a column for each of ``metrics`` that has a value."""
    return Series.of(pivot_samples(clean(raw), metrics, timeline), metrics, timeline)


def load_series(
    raw: DataFrame,
    metrics: Sequence[str] | None = None,
    timeline: Timeline = QUARTER_HOURS,
    dense: bool = False,
) -> Series:
    """Clean and bucket raw samples of ``metrics`` (default: all), in wide format for few metrics and long otherwise.

    In long format, each (instance, metric) pair is padded with its instance's first and last buckets so the time
    grid can fill the gaps. With ``dense`` it gets all of its instance's buckets, for jobs that do not build a grid.
    """
    metric_names = (
        _distinct_metrics(raw, _MAX_WIDE_METRICS) if metrics is None else metrics
    )
    if len(metric_names) <= _MAX_WIDE_METRICS:
        return load_wide(raw, metric_names, timeline)
    return _build_tall_series(
        bucket_means(clean(raw), timeline), metrics, timeline, dense
    )


def series_from_means(
    means: DataFrame, metrics: Sequence[str], timeline: Timeline = QUARTER_HOURS
) -> Series:
    """Build a series from bucket means, as in :func:`load_series`. A null mean is only a placeholder for its bucket."""
    if len(metrics) <= _MAX_WIDE_METRICS:
        return Series.of(pivot_means(means, metrics, timeline), metrics, timeline)
    return _build_tall_series(means, metrics, timeline)


def _build_tall_series(
    means: DataFrame,
    metrics: Sequence[str] | None,
    timeline: Timeline,
    dense: bool = False,
) -> Series:
    predicate = "value IS NOT NULL"
    if metrics is not None:
        predicate += f" AND metric IN ({', '.join(map(text_literal, metrics))})"
    means, stats = materialize_with_stats(
        means.select(*KEYS, "metric", "value"), n_used=f"count_if({predicate})"
    )
    if not stats["n_used"]:
        return series_from_means(means, [], timeline)
    filtered_means = means.filter(predicate)
    catalog = materialize(filtered_means.select("metric").distinct())
    if dense:
        buckets = means.select(*KEYS).distinct()
    else:
        buckets = means.groupBy("instance").agg(
            explode(array(F.min("t15"), F.max("t15"))).alias("t15")
        )
    series_rows = (
        filtered_means.unionByName(
            with_every_metric(buckets, catalog), allowMissingColumns=True
        )
        .groupBy(encode_series_key().alias("instance"), "t15")
        .agg(F.max("value").alias(column_of(LONG_FORMAT_METRIC)))
    )
    return replace(
        Series.of(series_rows, [LONG_FORMAT_METRIC], timeline), catalog=catalog
    )


def with_every_metric(df: DataFrame, samples: DataFrame) -> DataFrame:
    """Cross join ``df`` with each distinct ``metric`` in ``samples``.

    Metric names stay in a DataFrame, so there is no limit on their cardinality.
    """
    metrics, stats = materialize_with_stats(
        samples.select("metric").distinct(), n="count(*)"
    )
    max_salt = lit(stats["n"] // _MAX_WIDE_METRICS)
    salted_metrics = metrics.withColumn("_group", pmod(F.hash("metric"), max_salt + 1))
    replicated_rows = df.withColumn("_group", explode(sequence(lit(0), max_salt)))
    return replicated_rows.join(materialize_lookup(salted_metrics), "_group").drop(
        "_group"
    )


def find_metrics(samples: DataFrame) -> list[str]:
    """Return a model's metric names in code point order. Raise if there are too many for the model to be reloaded."""
    metrics = _distinct_metrics(samples, MAX_MODEL_METRICS)
    if len(metrics) > MAX_MODEL_METRICS:
        raise InvalidInputError(
            f"A model can list at most {MAX_MODEL_METRICS} metrics."
        )
    return metrics


def _distinct_metrics(samples: DataFrame, limit: int) -> list[str]:
    """Collect up to ``limit + 1`` distinct metric names, so callers can detect when the limit is exceeded."""
    names = (
        samples.select(col("metric").cast("string"))
        .filter("metric != ''")
        .distinct()
        .limit(limit + 1)
    )
    return sorted(row.metric for row in names.collect())
