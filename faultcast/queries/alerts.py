"""Queries over the score log: anomaly flags, events, alert state and counters."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col

from faultcast.operators import alerts, flags, reports
from faultcast.operators.running import get_latest_rows
from faultcast.plans.alerting import run_alerting, run_backfill
from faultcast.plans.ingestion import run_score_history
from faultcast.queries.inputs import score_log
from faultcast.settings import SUSTAIN
from faultcast.sources.alert_state import CounterStore, list_published_files
from faultcast.sources.results import write_results
from faultcast.sources.tables import read_table
from faultcast.workspace import new_output_path


def flag_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build the full score table from the current scores in the log."""
    return flags.score_table(_load_flagged_scores(spark, data_dir))


def anomalous_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the timestamp, instance and score of every current log entry at or above its threshold."""
    current_df = flags.current_scores(score_log(spark, data_dir)).withColumnRenamed(
        "server", "instance"
    )
    return flags.anomalous_rows(flags.flag_anomaly(current_df))


def sustained_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the buckets where a server has been anomalous for at least eight consecutive rows."""
    events_df = flags.sustained_events(flag_scores(spark, data_dir))
    return events_df.select(
        "server",
        "t15",
        "anomaly_score",
        "threshold",
        "dominant_metric",
        "resource",
        "severity",
    )


def latest_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the latest score and flags for each server."""
    return flags.score_table(_load_latest_flagged_scores(spark, data_dir)).select(
        *flags.STATE_COLUMNS
    )


def latest_event(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each server's latest sustained-anomaly bucket, if any, even if the server has since recovered."""
    return flags.latest_events(_load_flagged_scores(spark, data_dir))


def latest_event_start(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag whether an alert starts in each server's latest bucket."""
    return _load_latest_flagged_scores(spark, data_dir).select(
        "server", "t15", col("is_onset").cast("int").alias("event_start")
    )


def anomaly_episodes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group consecutive sustained-anomaly buckets into episodes with a start, end and peak."""
    return flags.episodes(_load_flagged_scores(spark, data_dir))


def anomaly_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count buckets, events and servers by anomaly flag, resource and severity."""
    return reports.count_anomalies(_load_flagged_scores(spark, data_dir))


def fleet_alert_timeline(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate fleet-wide counts per bucket to reveal faults that affect many servers at once."""
    return reports.build_fleet_timeline(_load_flagged_scores(spark, data_dir))


def top_alerting_servers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the top ten servers per day by time in alert."""
    return reports.get_top_servers(_load_flagged_scores(spark, data_dir))


def upsert_score_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the score log into a new table day by day and return the current score per server and bucket."""
    return run_score_history(
        score_log(spark, data_dir), new_output_path(spark, "score-history")
    )


def merge_event_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Increment the counters for alerts that start in each server's latest bucket, then save and return them."""
    store = _copy_counters(spark, data_dir, new_output_path(spark, "counters"))
    return store.save(
        alerts.merge_event_counters(store.load(), latest_event_start(spark, data_dir))
    )


def backfill_event_counters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the counters backfilled with every alert that started since they were last saved."""
    folder = new_output_path(spark, "counters")
    _copy_counters(spark, data_dir, folder)
    return run_backfill(score_log(spark, data_dir), folder)


def export_alerts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alerting job on the log's result sets and the saved counters; return each server's published state."""
    return _run_alert_export(spark, data_dir, new_output_path(spark, "alerting"))


def export_alerts_without_events(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alerting job from a cold start, with no events output or saved counters."""
    folder = new_output_path(spark, "alerting")
    write_results(flag_scores(spark, data_dir), f"{folder}/results", with_events=False)
    return run_alerting(
        spark, f"{folder}/results", f"{folder}/counters", f"{folder}/published"
    )


def alert_exposition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the seven Prometheus samples that the alerting job publishes for each server."""
    return alerts.alert_samples(export_alerts(spark, data_dir))


def prometheus_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the alerting job and read back the published Prometheus text, one row per line."""
    folder = new_output_path(spark, "alerting")
    _run_alert_export(spark, data_dir, folder)
    return spark.read.text(
        list_published_files(spark, f"{folder}/published"), lineSep="\n"
    ).toDF("line")


def _run_alert_export(spark: SparkSession, data_dir: str, folder: str) -> DataFrame:
    write_results(flag_scores(spark, data_dir), f"{folder}/results")
    _copy_counters(spark, data_dir, f"{folder}/counters")
    return run_alerting(
        spark, f"{folder}/results", f"{folder}/counters", f"{folder}/published"
    )


def _load_flagged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return flags.flag_log(score_log(spark, data_dir))


def _load_latest_flagged_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    return flags.flag_newest(
        get_latest_rows(
            flags.current_scores(score_log(spark, data_dir)), "server", SUSTAIN + 1
        )
    )


def _copy_counters(spark: SparkSession, data_dir: str, folder: str) -> CounterStore:
    """Create a working copy of the saved counters so that ``data_dir`` is never modified."""
    store = CounterStore(spark, folder)
    store.save(read_table(spark, data_dir, "event_counters"))
    return store
