"""Compute per-server alert state and event counters, and format both as Prometheus samples."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_position,
    coalesce,
    col,
    concat,
    concat_ws,
    count_if,
    explode,
    greatest,
    inline,
    isnotnull,
    isnull,
    lit,
    replace,
    split,
    struct,
    when,
)

from faultcast.functions.labels import (
    NO_ALERT,
    resource_class,
    severity_label,
    severity_rank,
)
from faultcast.functions.parsing import nan_to_null
from faultcast.operators.running import get_latest_rows


class MetricFamily(NamedTuple):
    """A Prometheus metric family that exposes one alert column as either the sample value or a label."""

    name: str
    kind: str
    column: str
    label: str | None
    help: str


# Existing dashboards depend on these metric family and label names.
SERVER_LABEL = "exported_instance"
FAMILIES = (
    MetricFamily(
        "ia_anomaly_score",
        "gauge",
        "anomaly_score",
        None,
        "How unusual the newest bucket is, from 0 to 1.",
    ),
    MetricFamily(
        "ia_anomaly_sustained",
        "gauge",
        "sustained",
        None,
        "Whether the server is alerting.",
    ),
    MetricFamily(
        "ia_dominant_resource",
        "gauge",
        "resource",
        "resource",
        "The resource that the alert blames.",
    ),
    MetricFamily(
        "ia_anomaly_severity",
        "gauge",
        "severity",
        "level",
        "How serious the alert is, as a label.",
    ),
    MetricFamily(
        "ia_anomaly_severity_value",
        "gauge",
        "severity_value",
        None,
        "How serious the alert is, from 0 to 4.",
    ),
    MetricFamily(
        "ia_event_start",
        "gauge",
        "event_start",
        None,
        "Whether the alert began in the newest bucket.",
    ),
    MetricFamily(
        "ia_event_start_total",
        "counter",
        "event_start_total",
        None,
        "Alerts that have begun so far.",
    ),
)


def latest_event_starts(scores: DataFrame) -> DataFrame:
    """Return each server's latest ``t15`` and its ``event_start`` flag.

    The flag is 1 if the latest row is sustained and the previous row exists and is not sustained.
    """
    latest, previous = (
        F.max(when(col("recency") == n, col("is_sustained"))) for n in (1, 2)
    )
    return (
        get_latest_rows(scores.select("server", "t15", "is_sustained"), "server", 2)
        .groupBy("server")
        .agg(
            F.max("t15").alias("t15"),
            when(latest & ~previous, 1).otherwise(0).alias("event_start"),
        )
    )


def merge_event_counters(counters: DataFrame, event_starts: DataFrame) -> DataFrame:
    """Increment the counters for new alerts, skipping buckets already counted. Unmatched servers are retained."""
    is_new = (col("event_start") == 1) & _is_uncounted(col("t15"))
    return counters.join(event_starts, "server", "full").select(
        "server", *_increment_counter_columns(when(is_new, 1).otherwise(0))
    )


def backfill_event_counters(counters: DataFrame, flagged: DataFrame) -> DataFrame:
    """Add the onsets in ``flagged`` after each server's last counted bucket, reporting the increment as ``n_added``."""
    # Pre-aggregate to one row per onset plus one per server for all other rows, to keep the join input small.
    onset = when(col("is_onset"), col("t15"))
    onsets = flagged.groupBy("server", onset.alias("onset")).agg(
        F.max("t15").alias("t15")
    )
    is_new = isnotnull("onset") & _is_uncounted(col("onset"))
    return (
        onsets.join(counters, "server", "left")
        .groupBy("server")
        .agg(count_if(is_new).alias("n_added"), F.max("t15").alias("t15"))
        .join(counters, "server", "full")
        .fillna({"n_added": 0})
        .select("server", "n_added", *_increment_counter_columns(col("n_added")))
    )


def alert_columns(resource: Column, severity: Column) -> list[Column]:
    """Build the alert columns for a server's latest row. ``resource`` and ``severity`` apply only while sustained."""
    is_sustained = coalesce("is_sustained", lit(False))
    level = when(is_sustained, severity).otherwise(NO_ALERT)
    return [
        col("server"),
        col("t15"),
        coalesce(nan_to_null(col("anomaly_score")), lit(0.0)).alias("anomaly_score"),
        is_sustained.cast("int").alias("sustained"),
        when(is_sustained, resource).otherwise(NO_ALERT).alias("resource"),
        level.alias("severity"),
        severity_rank(level).alias("severity_value"),
    ]


def enrich_alerts(last_state: DataFrame, events: DataFrame) -> DataFrame:
    """Enrich each server's alert state with the resource and severity of its latest event.

    Without an event, the resource defaults to ``NO_ALERT`` and the severity is derived from the score.
    """
    latest_events = get_latest_rows(events, "server").select(
        "server",
        resource_class("dominant_metric").alias("event_resource"),
        col("severity").alias("event_severity"),
    )
    return last_state.join(latest_events, "server", "left").select(
        *alert_columns(
            coalesce("event_resource", lit(NO_ALERT)),
            coalesce("event_severity", severity_label(col("anomaly_score"))),
        )
    )


def attach_event_counts(
    alerts: DataFrame, event_starts: DataFrame, counters: DataFrame
) -> DataFrame:
    """Left join ``event_start`` and ``event_start_total`` onto the alerts, defaulting to 0 for unmatched servers."""
    return (
        alerts.join(event_starts.select("server", "event_start"), "server", "left")
        .join(counters.select("server", "event_start_total"), "server", "left")
        .fillna({"event_start": 0, "event_start_total": 0})
    )


def alert_samples(alerts: DataFrame) -> DataFrame:
    """Return one row per server and metric family, with ``family``, ``kind``, the labeled ``series`` and ``value``."""

    def build_sample(family: MetricFamily) -> Column:
        labels = [
            col("_server_label"),
            *([_format_label(family.label, family.column)] if family.label else []),
        ]
        return struct(
            lit(family.name).alias("family"),
            lit(family.kind).alias("kind"),
            concat(lit(family.name + "{"), concat_ws(",", *labels), lit("}")).alias(
                "series"
            ),
            (lit(1) if family.label else col(family.column))
            .cast("double")
            .alias("value"),
        )

    labeled_alerts = alerts.withColumn(
        "_server_label", _format_label(SERVER_LABEL, "server")
    )
    return labeled_alerts.select("server", inline(array(*map(build_sample, FAMILIES))))


def prometheus_lines(samples: DataFrame) -> DataFrame:
    """Render sorted lines in the Prometheus text exposition format: HELP, TYPE, then the samples for each family."""
    headers = [
        line
        for f in FAMILIES
        for line in (f"# HELP {f.name} {f.help}", f"# TYPE {f.name} {f.kind}")
    ]
    header_lines = (
        samples.sparkSession.range(1, numPartitions=1)
        .select(explode(lit(headers)).alias("line"))
        .select(split("line", " ")[2].alias("family"), "line")
    )
    formatted_value = replace(col("value").cast("string"), lit("Infinity"), lit("Inf"))
    sample_lines = samples.select(
        "family", concat_ws(" ", "series", formatted_value).alias("line")
    )
    # Within a family "# HELP" sorts before "# TYPE", and both before any sample.
    family_order = array_position(
        lit([family.name for family in FAMILIES]), col("family")
    )
    return (
        header_lines.unionByName(sample_lines)
        .orderBy(family_order, "line")
        .select("line")
    )


def _format_label(name: str, column: str) -> Column:
    value = col(column)
    for char, escaped in (("\\", "\\\\"), ('"', '\\"'), ("\n", "\\n")):
        value = replace(value, lit(char), lit(escaped))
    return concat(lit(f'{name}="'), value, lit('"'))


def _is_uncounted(t15: Column) -> Column:
    return isnull("last_t15") | (col("last_t15") < t15)


def _increment_counter_columns(increment: Column) -> list[Column]:
    return [
        (coalesce("event_start_total", lit(0)) + increment)
        .cast("long")
        .alias("event_start_total"),
        greatest("last_t15", "t15").alias("last_t15"),
    ]
