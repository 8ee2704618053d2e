"""Maintain samples, bucket means and reporting spans from files and raw samples that may arrive out of order."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, count_if, when
from pyspark.sql.streaming import StreamingQuery

from faultcast.functions.timeline import QUARTER_HOURS, day_number
from faultcast.operators.cleaning import clean
from faultcast.plans.ingestion import add_deliveries, current_samples, merge_samples
from faultcast.sources.store import Store, Table
from faultcast.streaming.runner import start_update_stream

# Stored spans are split at midnight so that a late sample affects only its own day partition.
_DAILY_SPANS_TABLE = Table(
    "day_spans",
    "instance string, first_t15 timestamp, last_t15 timestamp, n_samples bigint",
    "first_t15",
    lambda spans_df: _merge_spans(spans_df, day_number("first_t15")),
)


def start_ingestion(
    deliveries: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Ingest export files as they arrive. Redelivering a file name replaces all rows from its earlier delivery."""
    return start_update_stream(deliveries, folder, add_deliveries, every)


def read_ingested(spark: SparkSession, folder: str) -> DataFrame:
    """Read the typed samples from each file's latest delivery, including its ``file_id``."""
    return current_samples(Store(spark, folder))


def start_bucket_means(
    raw: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Maintain the table that :func:`faultcast.plans.ingestion.read_bucket_means` reads."""
    return start_update_stream(clean(raw), folder, merge_samples, every)


def start_reporting_spans(
    raw: DataFrame, folder: str, every: str | None = None
) -> StreamingQuery:
    """Track the spans of consecutive buckets in which each instance reports. A late sample may merge two spans."""
    return start_update_stream(clean(raw), folder, _extend_spans, every)


def read_reporting_spans(spark: SparkSession, folder: str) -> DataFrame:
    """Read all reporting spans, each with its first and last bucket, bucket count and sample count."""
    day = day_number("first_t15")
    prev_bucket = QUARTER_HOURS.shift("first_t15", -1)
    next_bucket = QUARTER_HOURS.shift("last_t15", 1)
    is_within_day = day_number(prev_bucket) == day_number(next_bucket)
    # Only spans that touch midnight (at most two per day) share one window partition per instance.
    spans_df = _merge_spans(
        Store(spark, folder).read(_DAILY_SPANS_TABLE), when(is_within_day, day)
    )
    return spans_df.select(
        "instance",
        "first_t15",
        "last_t15",
        QUARTER_HOURS.span("first_t15", "last_t15").alias("n_buckets"),
        "n_samples",
    )


def _extend_spans(store: Store, samples: DataFrame) -> None:
    bucket_spans_df = (
        samples.groupBy(
            "instance", QUARTER_HOURS.bucket("timestamp_utc").alias("first_t15")
        )
        .agg(count("*").alias("n_samples"))
        .withColumn("last_t15", col("first_t15"))
    )
    store.append(_DAILY_SPANS_TABLE, _DAILY_SPANS_TABLE.fold(bucket_spans_df))


def _merge_spans(spans_df: DataFrame, group_key: Column) -> DataFrame:
    """Merge overlapping and adjacent spans per instance and ``group_key``."""
    window = Window.partitionBy("instance", "group").orderBy("first_t15", "last_t15")
    prev_max_end = F.max(QUARTER_HOURS.slot("last_t15")).over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        spans_df.withColumn("group", group_key)
        .withColumn("follows_gap", QUARTER_HOURS.slot("first_t15") > prev_max_end + 1)
        .withColumn("span_no", count_if("follows_gap").over(window))
        .groupBy("instance", "group", "span_no")
        .agg(
            F.min("first_t15").alias("first_t15"),
            F.max("last_t15").alias("last_t15"),
            F.sum("n_samples").alias("n_samples"),
        )
    )
