"""Queries that parse, profile, downsample and reshape the raw samples and export files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from faultcast.functions.labels import host_of
from faultcast.operators import buckets, cleaning, exports, grid, profiling, series
from faultcast.operators.features import get_source_metrics
from faultcast.operators.series import KEYS
from faultcast.plans import ingestion, preparation, sharing
from faultcast.queries.inputs import export_files, read_healthy_hosts, read_raw_samples
from faultcast.sources.models import read_scaler
from faultcast.workspace import new_output_path

# Dashboard metrics for the history and the export files. They differ because one disk was renamed in the exports.
HISTORY_METRICS = ("cpu_pct", "disk_pct_C:", "disk_pct_D:", "mem_pct", "net_mbps")
EXPORT_METRICS = ("cpu_pct", "disk_pct_C:", "disk_pct_E:", "mem_pct", "net_mbps")


def clean_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the parsed samples whose four fields are all valid, with host and bucket columns added."""
    return cleaning.with_host_and_bucket(_load_history_samples(spark, data_dir))


def quarantine_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each rejected raw sample with its first validation error, so that collectors can be fixed."""
    return preparation.run_cleaning(
        spark, read_raw_samples(spark, data_dir), new_output_path(spark, "cleaned")
    ).rejected


def cpu_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all ``cpu_pct`` samples across the fleet for charting."""
    return cleaning.metric_series(read_raw_samples(spark, data_dir), "cpu_pct")


def profile_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the non-null values and the valid values in each raw column."""
    return profiling.profile_columns(read_raw_samples(spark, data_dir))


def explore_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute summary statistics and exact quartiles per metric, plus an overall row with an empty metric name."""
    return preparation.run_exploration(
        spark, read_raw_samples(spark, data_dir), new_output_path(spark, "exploration")
    )


def distinct_values(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the distinct metrics and instances in the valid samples."""
    return profiling.get_distinct_values(
        _load_history_samples(spark, data_dir), ["metric", "instance"]
    )


def approx_metric_quartiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate each metric's daily quartiles in a single pass."""
    return profiling.compute_daily_quartiles(_load_history_samples(spark, data_dir))


def approx_active_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the number of active servers and series per hour to reveal data loss during collection."""
    return profiling.compute_hourly_activity(_load_history_samples(spark, data_dir))


def series_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each server's observed time range, bucket coverage and number of buckets since its last sample."""
    return profiling.compute_series_coverage(_load_history_samples(spark, data_dir))


def collection_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the intervals of missing data for each server and metric."""
    return profiling.find_collection_gaps(bucket_means(spark, data_dir))


def imputation_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the observed values and the values filled by each imputation rule, per server and metric."""
    return profiling.audit_imputation(bucket_means(spark, data_dir))


def metric_catalog(spark: SparkSession, data_dir: str) -> DataFrame:
    """List the metrics in the history and export files, flagging those used by the stored model."""
    model_metrics = get_source_metrics(read_scaler(spark, data_dir).names)
    return profiling.build_metric_catalog(
        _load_history_samples(spark, data_dir),
        _load_exported_samples(spark, data_dir),
        model_metrics,
    )


def bucket_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the mean and sample count per server, metric and 15-minute bucket."""
    return buckets.bucket_means(_load_history_samples(spark, data_dir))


def pivot_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    """Pivot the dashboard metrics to one row per server and observed bucket, with a count of all reported metrics."""
    wide = buckets.pivot_means(
        bucket_means(spark, data_dir), HISTORY_METRICS, n_metrics=count("*")
    )
    return wide.select(
        *KEYS,
        host_of("instance").alias("ip"),
        *buckets.plain_columns(HISTORY_METRICS),
        "n_metrics",
    )


def fill_time_grid(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return every bucket in each server's lifetime, flagging gaps without imputing them."""
    wide = buckets.load_wide(read_raw_samples(spark, data_dir), HISTORY_METRICS)
    columns = buckets.plain_columns(HISTORY_METRICS, present=wide.metrics)
    return grid.grid_rows(wide).select(
        *KEYS, host_of("instance").alias("ip"), "is_gap", *columns
    )


def union_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Union the pivoted bucket means of the history and export files without merging overlapping buckets."""
    metrics = sorted({*HISTORY_METRICS, *EXPORT_METRICS})
    samples_by_origin = {
        "history": _load_history_samples(spark, data_dir),
        "export": _load_exported_samples(spark, data_dir),
    }
    union_df = series.union_series(
        {
            origin: buckets.pivot_samples(samples_df, metrics)
            for origin, samples_df in samples_by_origin.items()
        }
    )
    return union_df.select("origin", *KEYS, *buckets.plain_columns(metrics))


def ingest_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest the latest delivery of each export file and return the parsed samples."""
    return ingestion.run_ingestion(
        export_files(spark, data_dir), new_output_path(spark, "ingested")
    )


def audit_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each delivery's validation status with its accepted and rejected line counts."""
    return exports.audit_deliveries(export_files(spark, data_dir))


def upsert_bucket_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Store the historical bucket means, upsert the latest export deliveries in two batches and return the result."""
    table_path = new_output_path(spark, "bucket-means")
    deliveries_df = export_files(spark, data_dir)
    ingestion.create_bucket_means(read_raw_samples(spark, data_dir), table_path)
    for batch_df in ingestion.in_delivery_order(
        exports.current_deliveries(deliveries_df), n_batches=2
    ):
        ingestion.merge_deliveries(batch_df, deliveries_df, table_path)
    return ingestion.read_bucket_means(spark, table_path)


def pseudonymize_hosts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the valid samples and healthy host list with pseudonymized names for sharing, and return the samples."""
    raw_df = read_raw_samples(spark, data_dir)
    healthy_hosts_df = read_healthy_hosts(spark, data_dir)
    return sharing.run_pseudonymization(
        spark, raw_df, healthy_hosts_df, new_output_path(spark, "pseudonymized")
    )


def _load_history_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean(read_raw_samples(spark, data_dir))


def _load_exported_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    return exports.delivered_samples(
        exports.current_deliveries(export_files(spark, data_dir))
    )
