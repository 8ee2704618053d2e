"""Daily monitoring pipeline: ingest each day's delivered files, rescore all samples and publish alerts.

The pipeline folder contains ``state`` (the samples and the alerts of every completed run) alongside the
``results``, ``counters`` and ``published`` outputs of the scoring and alerting jobs. A run is committed to
the state only after publishing. A run that fails earlier is retried in full without double counting,
because the counters track the latest processed bucket as a high-water mark. The ``results`` are gzipped.
"""

from __future__ import annotations

import logging
from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import date_from_unix_date, lit

from faultcast.errors import NotEnoughDataError
from faultcast.forest.model import Detector
from faultcast.functions.timeline import day_number, within_days
from faultcast.operators.cleaning import clean
from faultcast.plans.alerting import run_alerting
from faultcast.plans.ingestion import add_deliveries, current_samples
from faultcast.plans.scoring import STANDARD, ScoringSettings, score_samples
from faultcast.sources.alert_state import CounterStore
from faultcast.sources.models import load_model
from faultcast.sources.results import write_results
from faultcast.sources.samples import SampleSource, read_samples
from faultcast.sources.store import Store, Table

log = logging.getLogger(__name__)

_HISTORY_TABLE = Table(
    "history", "timestamp_utc timestamp, instance string, metric string, value double"
)
_RUN_SCHEMA = (
    "run_day date, server string, t15 timestamp, anomaly_score double, sustained int, resource string, "
    "severity string, severity_value int, event_start int, event_start_total bigint"
)


def run_monitoring(
    spark: SparkSession,
    history: SampleSource,
    deliveries: DataFrame,
    model_folder: str,
    folder: str,
    counters: DataFrame | None = None,
    settings: ScoringSettings = STANDARD,
) -> DataFrame:
    """Run once for each UTC day with new deliveries, oldest first, and return the alerts of all runs so far.

    ``history`` and ``counters`` are read only to initialize the state. ``deliveries`` is the cumulative
    table of all deliveries. Late-arriving files for an already processed day trigger a rerun of the latest
    run; earlier runs are immutable. An incomplete model fails before anything is written.
    """
    detector = load_model(spark, model_folder)
    state = Store(spark, f"{folder}/state")
    if state.version == 0:
        if counters is not None:
            CounterStore(spark, f"{folder}/counters").save(counters)
        state.write(_HISTORY_TABLE, clean(read_samples(spark, history)))
        state.commit(deliveries_by_day={})
    for run_day, daily_counts in _get_pending_runs(
        deliveries, state.notes["deliveries_by_day"]
    ).items():
        add_deliveries(
            state,
            deliveries.filter(
                within_days("delivered_at", min(daily_counts), max(daily_counts))
            ),
        )
        _score_and_alert(state, detector, settings, folder, run_day)
        state.commit(
            deliveries_by_day=state.notes["deliveries_by_day"]
            | {str(day): n for day, n in daily_counts.items()}
        )
    return read_runs(spark, folder)


def read_runs(spark: SparkSession, folder: str) -> DataFrame:
    """Read the alerts published by all completed runs, one row per ``run_day`` and server."""
    state = Store(spark, f"{folder}/state")
    paths = (
        state.path_of(_daily_alerts_table(int(day)).name)
        for day in state.notes.get("deliveries_by_day", {})
    )
    return spark.read.schema(_RUN_SCHEMA).parquet(*filter(None, paths))


def _get_pending_runs(
    deliveries: DataFrame, ingested_counts: Mapping[str, int]
) -> dict[int, dict[int, int]]:
    """Return the pending runs, oldest first, as ``{run_day: {delivery_day: n_deliveries}}``."""
    latest_run_day = max(map(int, ingested_counts), default=float("-inf"))
    pending_runs = {}
    for day, n_deliveries in sorted(
        deliveries.groupBy(day_number("delivered_at")).count().collect()
    ):
        if ingested_counts.get(str(day)) != n_deliveries:
            pending_runs.setdefault(max(day, latest_run_day), {})[day] = n_deliveries
    return pending_runs


def _score_and_alert(
    state: Store, detector: Detector, settings: ScoringSettings, folder: str, day: int
) -> None:
    samples_df = state.read(_HISTORY_TABLE).unionByName(
        current_samples(state).drop("file_id")
    )
    try:
        scores_df = score_samples(samples_df, detector, settings).scores
    except NotEnoughDataError:
        log.warning("There is no valid sample to score, so this run publishes nothing.")
        return
    # Compress the output: every run rewrites the full score history, and the text is highly repetitive.
    write_results(scores_df, f"{folder}/results", compression="gzip")
    alerts_df = run_alerting(
        state.spark, f"{folder}/results", f"{folder}/counters", f"{folder}/published"
    )
    state.write(
        _daily_alerts_table(day),
        alerts_df.withColumn("run_day", date_from_unix_date(lit(day))),
    )


def _daily_alerts_table(day: int) -> Table:
    return Table(f"alerts_{day}", _RUN_SCHEMA)
