"""Profile samples: value distributions, completeness, and imputation counts."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    avg,
    coalesce,
    col,
    count,
    count_distinct,
    count_if,
    explode,
    hll_sketch_agg,
    hll_sketch_estimate,
    hll_union,
    inline,
    isnotnull,
    isnull,
    lag,
    lead,
    lit,
    stddev_samp,
    struct,
    when,
    xxhash64,
)

from faultcast.functions.labels import resource_class
from faultcast.functions.timeline import (
    HOUR_SECONDS,
    QUARTER_HOURS,
    Timeline,
    time_bucket,
    utc_day,
)
from faultcast.operators.buckets import with_every_metric
from faultcast.operators.cleaning import SAMPLE_FIELDS, parse_samples
from faultcast.operators.grid import series_bounds
from faultcast.operators.imputation import BY_RESOURCE, FillRules
from faultcast.operators.quantiles import approximate_quantiles, exact_quantiles
from faultcast.operators.series import union_series
from faultcast.workspace import materialize, materialize_with_stats

QUARTILES = {"p25": 0.25, "p50": 0.5, "p75": 0.75}
# Sentinel for the aggregate over all metrics. The empty string is never a valid metric name.
ALL_METRICS = ""

_QUARTILE_RELATIVE_ERROR = 0.002
# HyperLogLog sketches with 2^14 registers have a standard error of 0.8% and are exact for small sets.
_HLL_PRECISION_BITS = 14


def profile_columns(raw_df: DataFrame) -> DataFrame:
    """Return the parsed data type and the total, non-null and valid row counts for each sample field."""
    parsed_df = parse_samples(raw_df)
    parsed_schema = parsed_df.schema["parsed"].dataType
    profiles = (
        struct(
            lit(name).alias("column_name"),
            lit(parsed_schema[name].dataType.simpleString()).alias("data_type"),
            count("*").alias("n_rows"),
            count(name).alias("n_non_null"),
            count(f"parsed.{name}").alias("n_valid"),
        )
        for name in SAMPLE_FIELDS
    )
    return parsed_df.agg(array(*profiles).alias("profiles")).select(inline("profiles"))


def get_distinct_values(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Unpivot the given string columns into distinct (``column_name``, ``value``) pairs."""
    return (
        df.select(*columns)
        .distinct()
        .unpivot([], list(columns), "column_name", "value")
        .distinct()
    )


def describe_values(samples_df: DataFrame, series_keys_df: DataFrame) -> DataFrame:
    """Compute counts, mean, sample standard deviation, min, max and exact quartiles, per metric and overall.

    ``series_keys_df`` holds the distinct (metric, instance) pairs in ``samples_df``. Both inputs are
    scanned more than once.
    """

    def add_overall_group(df: DataFrame, column: str) -> DataFrame:
        return df.select(
            explode(array("metric", lit(ALL_METRICS))).alias("metric"), column
        )

    agg_exprs = [
        count("*").alias("n_samples"),
        avg("value").alias("mean_value"),
        stddev_samp("value").alias("std_value"),
        F.min("value").alias("min_value"),
        F.max("value").alias("max_value"),
    ]
    overall_df = samples_df.agg(lit(ALL_METRICS).alias("metric"), *agg_exprs)
    instance_counts_df = (
        add_overall_group(series_keys_df, "instance")
        .groupBy("metric")
        .agg(count_distinct("instance").alias("n_instances"))
    )
    quartiles_df = exact_quantiles(
        add_overall_group(samples_df, "value"),
        "value",
        list(QUARTILES.values()),
        ["metric"],
    )
    return (
        samples_df.groupBy("metric")
        .agg(*agg_exprs)
        .unionByName(overall_df)
        .join(instance_counts_df.join(quartiles_df, "metric"), "metric", "left")
        .fillna({"n_instances": 0})
        .select(
            "metric",
            "n_samples",
            "n_instances",
            "mean_value",
            "std_value",
            "min_value",
            *_quartile_columns(),
            "max_value",
        )
    )


def compute_daily_quartiles(samples_df: DataFrame) -> DataFrame:
    """Compute approximate quartiles and the exact count, min and max per metric and UTC day."""
    return (
        samples_df.groupBy("metric", utc_day("timestamp_utc").alias("utc_day"))
        .agg(
            count("*").alias("n_samples"),
            F.min("value").alias("min_value"),
            F.max("value").alias("max_value"),
            approximate_quantiles(
                "value", list(QUARTILES.values()), _QUARTILE_RELATIVE_ERROR
            ).alias("quantiles"),
        )
        .select(
            "metric",
            "utc_day",
            "n_samples",
            "min_value",
            *_quartile_columns(),
            "max_value",
        )
    )


def compute_hourly_activity(samples_df: DataFrame) -> DataFrame:
    """Compute the sample count and approximate distinct counts of instances and series per UTC hour."""

    def hll_count_distinct(*columns: str) -> Column:
        sketch = hll_sketch_agg(xxhash64(*columns), _HLL_PRECISION_BITS)
        # The self-union makes the estimate independent of row order: only merged sketches use registers alone.
        return hll_sketch_estimate(hll_union(sketch, sketch))

    return samples_df.groupBy(
        time_bucket("timestamp_utc", HOUR_SECONDS).alias("utc_hour")
    ).agg(
        count("*").alias("n_samples"),
        hll_count_distinct("instance").alias("n_instances"),
        hll_count_distinct("instance", "metric").alias("n_series"),
    )


def compute_series_coverage(
    samples_df: DataFrame, timeline: Timeline = QUARTER_HOURS
) -> DataFrame:
    """Compute each instance's time range, fraction of buckets with samples, and buckets since its last sample."""
    counts_df = (
        samples_df.withColumn("t15", timeline.bucket("timestamp_utc"))
        .groupingSets(
            [["instance", "t15"], ["instance", "metric"]], "instance", "t15", "metric"
        )
        .count()
    )
    instances_df, fleet_stats = materialize_with_stats(
        series_bounds(
            counts_df,
            timeline,
            n_observed=count("t15"),
            n_samples=F.sum(when(isnotnull("metric"), col("count"))),
            n_metrics=count("metric"),
        ),
        last_slot=F.max(timeline.slot("last_t15")),
    )
    return instances_df.select(
        "instance",
        "first_t15",
        "last_t15",
        "n_buckets",
        "n_observed",
        (col("n_observed") / col("n_buckets")).alias("coverage"),
        "n_samples",
        "n_metrics",
        ((fleet_stats["last_slot"] or 0) - timeline.slot("last_t15")).alias(
            "silent_buckets"
        ),
    )


def find_collection_gaps(
    bucket_means_df: DataFrame, timeline: Timeline = QUARTER_HOURS
) -> DataFrame:
    """Return one row per gap of missing buckets within a series, with the bucket means before and after it."""
    series_keys = ["instance", "metric"]
    point = struct("t15", "value")
    follows_gap = timeline.slot("t15") - timeline.slot("previous.t15") > 1
    block_window = Window.partitionBy(*series_keys, "block").orderBy("t15")
    candidates_df = (
        bucket_means_df.withColumn("block", timeline.block("t15"))
        .withColumns(
            {
                "previous": lag(point).over(block_window),
                "next_t15": lead("t15").over(block_window),
            }
        )
        .withColumn("at_edge", isnull("previous") | isnull("next_t15"))
        .filter(col("at_edge") | follows_gap)
    )
    # To find gaps between blocks, only each block's first and last rows go into a series-wide partition.
    cross_block_window = Window.partitionBy(
        *series_keys, when(~col("at_edge"), col("block"))
    ).orderBy("t15")
    return (
        candidates_df.withColumn(
            "previous", coalesce("previous", lag(point).over(cross_block_window))
        )
        .filter(follows_gap)
        .select(
            *series_keys,
            timeline.shift("previous.t15", 1).alias("first_t15"),
            timeline.shift("t15", -1).alias("last_t15"),
            (timeline.span("previous.t15", "t15") - 2).alias("n_buckets"),
            col("previous.value").alias("value_before"),
            col("value").alias("value_after"),
        )
    )


def audit_imputation(
    bucket_means_df: DataFrame,
    rules: FillRules = BY_RESOURCE,
    timeline: Timeline = QUARTER_HOURS,
) -> DataFrame:
    """Count the buckets each imputation rule would fill per instance and metric, without building the time grid."""
    observed_df = materialize(
        bucket_means_df.groupBy("instance", "metric").agg(
            count("*").alias("n_observed"),
            F.min(timeline.slot("t15")).alias("first_seen"),
            F.max(timeline.slot("t15")).alias("last_seen"),
        )
    )
    instance_bounds_df = observed_df.groupBy("instance").agg(
        F.min("first_seen").alias("first_slot"),
        (F.max("last_seen") - F.min("first_seen") + 1).alias("n_buckets"),
    )
    expected_df = with_every_metric(instance_bounds_df, observed_df)
    n_missing = col("n_buckets") - col("n_observed")
    n_leading_missing = col("first_seen") - col("first_slot")
    is_zero_filled = rules.zeroes(col("metric"))
    is_forward_filled = rules.carries(col("metric")) & (col("n_observed") > 0)
    return (
        expected_df.join(observed_df, ["instance", "metric"], "left")
        .fillna({"n_observed": 0})
        .select(
            "instance",
            "metric",
            "n_buckets",
            "n_observed",
            when(is_zero_filled, n_missing).otherwise(0).alias("n_zero"),
            when(is_forward_filled, n_missing - n_leading_missing)
            .otherwise(0)
            .alias("n_carried"),
            when(is_forward_filled, n_leading_missing)
            .otherwise(0)
            .alias("n_instance_median"),
            when(is_zero_filled | is_forward_filled, 0)
            .otherwise(n_missing)
            .alias("n_fleet_median"),
        )
    )


def build_metric_catalog(
    history_df: DataFrame, exports_df: DataFrame, model_metrics: Sequence[str]
) -> DataFrame:
    """List each metric in either set of typed samples.

    Each row has the metric's resource class, sample and instance counts per source, and ``in_model`` flag.
    """
    sources = {
        "history": history_df.select("metric", "instance"),
        "export": exports_df.select("metric", "instance"),
    }
    source_counts = (
        count_if(col("origin") == source).alias(source) for source in sources
    )
    series_counts_df = (
        union_series(sources).groupBy("metric", "instance").agg(*source_counts)
    )
    return series_counts_df.groupBy("metric").agg(
        resource_class("metric").alias("resource"),
        *(F.sum(source).alias(f"{source}_samples") for source in sources),
        *(count_if(col(source) > 0).alias(f"{source}_instances") for source in sources),
        col("metric").isin(list(model_metrics)).alias("in_model"),
    )


def _quartile_columns() -> list[Column]:
    return [col("quantiles")[i].alias(name) for i, name in enumerate(QUARTILES)]
