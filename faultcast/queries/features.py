"""Queries for resampled, imputed time series and their rolling features."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    explode,
    greatest,
    inline,
    lit,
)

from faultcast.functions.literals import string_array
from faultcast.functions.timeline import QUARTER_HOURS
from faultcast.operators import baseline, features, imputation
from faultcast.operators.attribution import feature_name_at
from faultcast.operators.buckets import load_series
from faultcast.operators.cleaning import clean
from faultcast.operators.scaling import compute_feature_statistics
from faultcast.operators.series import KEYS, preview
from faultcast.plans.preparation import (
    log_preview,
    prepare_series,
    build_processed_table,
    unpivot_processed_table,
    run_preparation,
)
from faultcast.plans.scoring import build_model_features
from faultcast.plans.training import training_set
from faultcast.queries.inputs import read_healthy_hosts, read_raw_samples
from faultcast.settings import VALIDATED
from faultcast.sources.models import read_scaler
from faultcast.sources.tables import read_table
from faultcast.workspace import materialize_lookup, new_output_path


def preprocess_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the preparation job and unpivot it to one row per server, metric and bucket in the server's lifetime."""
    return unpivot_processed_table(
        run_preparation(
            spark,
            read_raw_samples(spark, data_dir),
            new_output_path(spark, "processed"),
        )
    )


def preview_series(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return all metric values for the first five prepared buckets, ordered by instance and time."""
    preview_df = preview(
        build_processed_table(prepare_series(read_raw_samples(spark, data_dir)))
    )
    return preview_df.select(*KEYS, explode("metrics").alias("metric", "value"))


def preprocess_median_only(spark: SparkSession, data_dir: str) -> DataFrame:
    """Resample the series and impute every gap with the metric's fleet-wide median, flagged as ``is_filled``."""
    resampled = imputation.impute_within_instances(
        load_series(read_raw_samples(spark, data_dir)), imputation.MEDIAN_ONLY
    )
    imputed, flagged_df = imputation.fill_and_mark(resampled, "is_filled")
    log_preview(imputed)
    return flagged_df


def approx_median_impute(spark: SparkSession, data_dir: str) -> DataFrame:
    """Prepare the series using single-pass approximate fleet medians, flagged as ``is_estimated``."""
    series = imputation.impute_within_instances(
        load_series(read_raw_samples(spark, data_dir))
    )
    return imputation.fill_and_mark(series, "is_estimated", exact=False)[1]


def window_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the eight-hour rolling mean, maximum, standard deviation and trend per metric and bucket."""
    return (
        features.window_features(
            prepare_series(read_raw_samples(spark, data_dir)), VALIDATED.window
        )
        .long()
        .drop("value")
    )


def window_features_strict(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute rolling features with sample standard deviation and last change, requiring 32 preceding buckets."""
    strict_features = features.window_features_strict(
        prepare_series(read_raw_samples(spark, data_dir)), VALIDATED.window
    )
    return (
        strict_features.long()
        .drop("value")
        .withColumnRenamed("win_change", "last_change")
    )


def latest_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the metric values and rolling features for each server's latest bucket."""
    latest_df = features.latest_features(
        prepare_series(read_raw_samples(spark, data_dir)), VALIDATED.window
    ).long()
    return latest_df.select(
        "instance",
        "metric",
        "t15",
        "value",
        "win_mean",
        "win_max",
        "win_std",
        "win_trend",
    )


def eligible_instances(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the instances on healthy hosts that are eligible for training, with their training row counts."""
    bucketed_df = clean(read_raw_samples(spark, data_dir)).withColumn(
        "t15", QUARTER_HOURS.bucket("timestamp_utc")
    )
    eligible_df = baseline.eligible_instances(
        bucketed_df, read_healthy_hosts(spark, data_dir), VALIDATED.min_points
    )
    return eligible_df.withColumn(
        "n_training_rows", greatest(col("n_buckets") - (VALIDATED.window - 1), lit(0))
    )


def fit_scaler(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the scaler on the healthy hosts and return each feature's training vector index, mean and scale."""
    training = training_set(
        prepare_series(read_raw_samples(spark, data_dir)),
        read_healthy_hosts(spark, data_dir),
        VALIDATED,
    )
    return compute_feature_statistics(training.vectors).select(
        feature_name_at(training.names, "feature_no").alias("feature_name"), "*"
    )


def standardize_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the stored model's raw and scaled inputs, one row per instance, bucket and feature."""
    scaler = read_scaler(spark, data_dir)
    vectors_df = build_model_features(
        read_raw_samples(spark, data_dir), scaler, VALIDATED.window
    ).vectors(scaler.names)
    feature_lookup_df = materialize_lookup(
        read_table(spark, data_dir, "model_features").select(
            "feature_name", "feature_no"
        )
    )
    feature_entries = arrays_zip(string_array(scaler.names), "features", scaler.scale())
    return (
        vectors_df.select(
            *KEYS, inline(feature_entries).alias("feature_name", "x", "scaled_value")
        )
        .join(feature_lookup_df, "feature_name")
        .select(
            *KEYS,
            "feature_name",
            "feature_no",
            coalesce("x", lit(0.0)).alias("raw_value"),
            "scaled_value",
        )
    )
