"""Queries that score samples with the saved model."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get

from faultcast.functions.literals import double_array
from faultcast.operators.attribution import (
    batch_means,
    feature_name_at,
    with_dominant_feature,
)
from faultcast.operators.exports import current_deliveries, delivered_samples
from faultcast.operators.features import fill_null_features
from faultcast.operators.scaling import compute_feature_statistics
from faultcast.operators.series import KEYS
from faultcast.plans import evaluation
from faultcast.plans.monitoring import run_monitoring
from faultcast.plans.scoring import INSTANT, build_model_features, run_scoring
from faultcast.queries.inputs import export_files, read_raw_samples, read_incidents
from faultcast.settings import VALIDATED
from faultcast.sources.models import load_model, read_forest, read_scaler
from faultcast.sources.tables import read_table
from faultcast.workspace import new_output_path


def detect_anomalies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job and return the score, flags and feature attribution for each server and bucket."""
    return run_scoring(
        spark,
        read_raw_samples(spark, data_dir),
        data_dir,
        new_output_path(spark, "results"),
    ).scores


def detect_anomalies_instant(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job with window and sustain lengths of 1, so a single anomalous bucket triggers an alert."""
    return run_scoring(
        spark,
        read_raw_samples(spark, data_dir),
        data_dir,
        new_output_path(spark, "results"),
        INSTANT,
    ).scores


def score_export_files(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the scoring job on the current export files, whose metrics differ from the model's."""
    samples = delivered_samples(current_deliveries(export_files(spark, data_dir)))
    return run_scoring(
        spark, samples, data_dir, new_output_path(spark, "results")
    ).scores


def monitor_deliveries(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the monitoring cycle, adding each day's files to the history, and return each server's published state."""
    history = read_raw_samples(spark, data_dir)
    deliveries = export_files(spark, data_dir)
    counters = read_table(spark, data_dir, "event_counters")
    return run_monitoring(
        spark,
        history,
        deliveries,
        data_dir,
        new_output_path(spark, "monitoring"),
        counters,
    )


def forest_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the mean path length and anomaly score for each server and bucket."""
    forest = read_forest(spark, data_dir)
    vectors = build_model_features(
        read_raw_samples(spark, data_dir), forest.scaler, VALIDATED.window
    ).vectors(forest.scaler.names)
    return forest.with_scores(vectors).select(*KEYS, "mean_path", "anomaly_score")


def feature_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each model feature's batch mean (treating nulls as 0) and training mean."""
    scaler = read_scaler(spark, data_dir)
    vectors = build_model_features(
        read_raw_samples(spark, data_dir), scaler, VALIDATED.window
    ).vectors(scaler.names)
    return compute_feature_statistics(fill_null_features(vectors)).select(
        feature_name_at(scaler.names, "feature_no").alias("feature_name"),
        "n_rows",
        col("center").alias("batch_mean"),
        get(double_array(scaler.centers), "feature_no").alias("training_mean"),
    )


def dominant_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the feature that deviates most from its batch mean, and its resource, for each server and bucket."""
    scaler = read_scaler(spark, data_dir)
    features = build_model_features(
        read_raw_samples(spark, data_dir), scaler, VALIDATED.window
    )
    vectors, _, means = batch_means(features.vectors(scaler.names), len(scaler.names))
    attributions = with_dominant_feature(vectors, scaler.names, means)
    return attributions.select(
        *KEYS, "dominant_metric", F.abs("deviation").alias("distance"), "resource"
    )


def attribute_to_training_means(spark: SparkSession, data_dir: str) -> DataFrame:
    """Attribute each anomaly using the training means as the baseline, so fleet-wide faults are not masked."""
    detector = load_model(spark, data_dir)
    scaler = detector.forest.scaler
    vectors = build_model_features(
        read_raw_samples(spark, data_dir), scaler, detector.settings.window
    ).vectors(scaler.names)
    anomalies = detector.with_verdicts(detector.forest.with_scores(vectors)).filter(
        "is_anomaly"
    )
    attributions = with_dominant_feature(anomalies, scaler.names, scaler.centers)
    return attributions.select(
        *KEYS, "anomaly_score", "dominant_metric", "deviation", "resource"
    )


def feature_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily fleet-wide feature drift from the training statistics, to indicate when to retrain."""
    return evaluation.compute_feature_drift(
        read_raw_samples(spark, data_dir),
        read_scaler(spark, data_dir),
        VALIDATED.window,
    )


def forest_size_convergence(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure how many of the saved trees are needed for the fleet's scores to converge."""
    return evaluation.compute_forest_convergence(
        read_raw_samples(spark, data_dir), load_model(spark, data_dir)
    )


def compare_fixed_limits(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the model's alerts with static 90% usage thresholds on the same incidents."""
    incidents = read_incidents(spark, data_dir)
    return evaluation.compare_fixed_limits(
        read_raw_samples(spark, data_dir), load_model(spark, data_dir), incidents
    )
