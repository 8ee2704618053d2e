"""Queries that train detectors on the samples. Random sampling is seeded, so results are reproducible."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from faultcast.forest.fitting import fit_forest
from faultcast.plans import evaluation, variants
from faultcast.plans.alerting import run_alerting
from faultcast.plans.preparation import prepare_series
from faultcast.plans.scoring import run_scoring
from faultcast.plans.training import run_training, training_set
from faultcast.queries.inputs import (
    read_healthy_hosts,
    read_raw_samples,
    read_incidents,
)
from faultcast.settings import PRESETS, VALIDATED
from faultcast.sources.models import write_forest
from faultcast.sources.tables import read_table
from faultcast.workspace import new_output_path


def train_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the training job and return the healthy hosts' buckets, scored by the newly saved model."""
    output_dir = new_output_path(spark, "model")
    return run_training(
        spark,
        read_raw_samples(spark, data_dir),
        read_healthy_hosts(spark, data_dir),
        output_dir,
    ).scores


def fit_isolation_forest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit an isolation forest on the healthy hosts and return the saved tree nodes."""
    training_data = training_set(
        prepare_series(read_raw_samples(spark, data_dir)),
        read_healthy_hosts(spark, data_dir),
        VALIDATED,
    )
    forest, _ = fit_forest(training_data.vectors, training_data.names, VALIDATED)
    output_dir = new_output_path(spark, "forest")
    write_forest(spark, forest, output_dir)
    return read_table(spark, output_dir, "model_nodes")


def train_score_alert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run training, scoring and alerting, passing outputs only via files, and return each server's published state."""
    output_dir = new_output_path(spark, "monitoring")
    raw_samples = read_raw_samples(spark, data_dir)
    run_training(
        spark, raw_samples, read_healthy_hosts(spark, data_dir), f"{output_dir}/model"
    )
    scores = run_scoring(
        spark, raw_samples, f"{output_dir}/model", f"{output_dir}/results"
    ).scores
    alerts = run_alerting(
        spark,
        f"{output_dir}/results",
        f"{output_dir}/counters",
        f"{output_dir}/published",
    )
    server_stats = scores.groupBy("server").agg(
        count("*").alias("n_buckets"), F.max("threshold").alias("threshold")
    )
    return alerts.join(server_stats, "server").select(
        "server",
        "t15",
        "n_buckets",
        "anomaly_score",
        "threshold",
        "sustained",
        "resource",
        "severity",
        "severity_value",
        "event_start",
        "event_start_total",
    )


def evaluate_detector(spark: SparkSession, data_dir: str) -> DataFrame:
    """Train a detector and evaluate how well it distinguishes incident buckets from normal ones."""
    inputs = (
        read_raw_samples(spark, data_dir),
        read_healthy_hosts(spark, data_dir),
        read_incidents(spark, data_dir),
    )
    return evaluation.compare_settings(*inputs, {"validated": VALIDATED}).drop(
        "setting"
    )


def compare_detector_settings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare the validated and light presets, trained on the same hosts and evaluated on the same buckets."""
    inputs = (
        read_raw_samples(spark, data_dir),
        read_healthy_hosts(spark, data_dir),
        read_incidents(spark, data_dir),
    )
    return evaluation.compare_settings(*inputs, PRESETS)


def detect_pointwise(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect anomalous buckets without rolling windows or a healthy-host baseline."""
    return variants.run_pointwise(
        read_raw_samples(spark, data_dir), new_output_path(spark, "anomalies")
    )


def per_server_detectors(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score buckets with a separate detector for each server."""
    return variants.score_per_server(read_raw_samples(spark, data_dir))


def backtest_daily_retraining(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the scores that nightly retraining would have produced."""
    return variants.backtest_daily_retraining(
        read_raw_samples(spark, data_dir), read_healthy_hosts(spark, data_dir)
    )


def refine_baseline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refit three times, dropping the most anomalous 1% each time, and report which buckets are kept or removed."""
    return variants.run_refinement(
        read_raw_samples(spark, data_dir), new_output_path(spark, "model")
    )
