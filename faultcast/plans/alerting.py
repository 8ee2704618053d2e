"""Alerting job: detect new alerts in the scoring results, update the counters and publish each server's state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from faultcast.operators.alerts import (
    alert_samples,
    attach_event_counts,
    backfill_event_counters,
    enrich_alerts,
    latest_event_starts,
    merge_event_counters,
    prometheus_lines,
)
from faultcast.operators.flags import flag_log
from faultcast.settings import SUSTAIN
from faultcast.sources.alert_state import CounterStore, publish_text
from faultcast.sources.results import read_results
from faultcast.workspace import materialize


def run_alerting(
    spark: SparkSession, results_folder: str, counter_folder: str, publish_folder: str
) -> DataFrame:
    """Update the counters, publish the Prometheus text, and return one row per server.

    The job is idempotent and safe to retry after a failure at any point: the counters track the
    latest counted bucket as a high-water mark and are saved before anything is published.
    """
    results = read_results(spark, results_folder)
    store = CounterStore(spark, counter_folder)
    starts_df = materialize(latest_event_starts(results.scores))
    counters_df = store.save(merge_event_counters(store.load(), starts_df))
    alerts_df = materialize(
        attach_event_counts(
            enrich_alerts(results.last_state, results.events), starts_df, counters_df
        )
    )
    publish_text(prometheus_lines(alert_samples(alerts_df)), publish_folder)
    return alerts_df


def run_backfill(
    score_log: DataFrame, counter_folder: str, sustain: int = SUSTAIN
) -> DataFrame:
    """Backfill and save the counters, adding alerts in the score log that started while alerting was not running."""
    store = CounterStore(score_log.sparkSession, counter_folder)
    counters_df = materialize(
        backfill_event_counters(store.load(), flag_log(score_log, sustain))
    )
    store.save(counters_df)
    return counters_df
