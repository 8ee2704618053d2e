"""Queries that evaluate logged scores against incident tickets and calibrate alert thresholds."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultcast.functions.timeline import utc_day
from faultcast.operators import flags, incidents
from faultcast.operators.ranking import RankingMetrics, approximate_auc_ks
from faultcast.plans.evaluation import calibrate_thresholds, sweep_alert_rules
from faultcast.queries.inputs import read_healthy_hosts, score_log, read_incidents


def score_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the exact 95th, 97th and 99th percentiles of the healthy hosts' scores."""
    return calibrate_thresholds(
        _load_current_scores(spark, data_dir), read_healthy_hosts(spark, data_dir)
    )


def approx_score_threshold(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the 95th, 97th and 99th percentiles of the healthy hosts' scores in a single pass."""
    return calibrate_thresholds(
        _load_current_scores(spark, data_dir),
        read_healthy_hosts(spark, data_dir),
        exact=False,
    )


def roc_auc(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the ROC AUC for incident versus normal buckets, counting tied scores as 0.5."""
    return (
        RankingMetrics(_load_labelled_scores(spark, data_dir))
        .summary()
        .select("n_positive", "n_negative", "roc_auc")
    )


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the Kolmogorov-Smirnov statistic for incident versus normal buckets and the score at which it occurs."""
    return (
        RankingMetrics(_load_labelled_scores(spark, data_dir))
        .summary()
        .select("n_positive", "n_negative", "ks", "ks_score")
    )


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the true positive rate, false positive rate and precision at every threshold."""
    return RankingMetrics(_load_labelled_scores(spark, data_dir)).curve()


def approx_auc_ks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate the daily ROC AUC and KS statistic without ranking the scores."""
    return approximate_auc_ks(
        _load_labelled_scores(spark, data_dir).withColumn("utc_day", utc_day("t15")),
        ["utc_day"],
    )


def alert_rule_sweep(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the confusion matrix and alert count for each threshold percentile and sustain length."""
    return sweep_alert_rules(
        score_log(spark, data_dir),
        read_healthy_hosts(spark, data_dir),
        read_incidents(spark, data_dir),
    )


def incident_lead_times(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the alert coverage and lead time in minutes for each incident."""
    return incidents.lead_times(
        _load_flagged_scores(spark, data_dir), read_incidents(spark, data_dir)
    )


def attribution_confusion(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the confusion matrix of attributed alert resources versus recorded incident causes."""
    events_df = flags.sustained_events(_load_flagged_scores(spark, data_dir))
    return incidents.attribution_confusion(events_df, read_incidents(spark, data_dir))


def _load_current_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return flags.current_scores(score_log(spark, data_dir)).select(
        "server", "t15", "anomaly_score"
    )


def _load_flagged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return flags.flag_log(score_log(spark, data_dir))


def _load_labelled_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return incidents.label_scores(
        _load_current_scores(spark, data_dir), read_incidents(spark, data_dir)
    )
