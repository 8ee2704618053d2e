"""Build the score table and derive anomaly and sustained flags, events, episodes and latest state."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count,
    desc,
    expr,
    lit,
    max_by,
    row_number,
    struct,
    when,
)

from faultcast.functions.labels import (
    host_of,
    meets_threshold,
    resource_class,
    severity_label,
)
from faultcast.functions.parsing import nan_to_null
from faultcast.functions.timeline import QUARTER_HOURS, Timeline
from faultcast.operators.running import (
    get_latest_rows,
    apply_trailing_window,
    with_streaks,
)
from faultcast.settings import SUSTAIN

# Schemas of the scoring outputs consumed by alerting. Events use the same schema as scores.
SCORE_COLUMNS = {
    "t15": "timestamp",
    "instance": "string",
    "ip": "string",
    "server": "string",
    "status": "string",
    "anomaly_score": "double",
    "threshold": "double",
    "is_anomaly": "boolean",
    "is_sustained": "boolean",
    "dominant_metric": "string",
    "resource": "string",
    "severity": "string",
}
STATE_COLUMNS = (
    "t15",
    "server",
    "status",
    "anomaly_score",
    "is_anomaly",
    "is_sustained",
    "threshold",
)


def current_scores(score_log: DataFrame) -> DataFrame:
    """Deduplicate by server and bucket, keeping the latest ``scored_at``. NaN scores become null.

    Spark also keeps only the top row per key before the shuffle, so heavily duplicated keys do not cause skew.
    """
    latest_first = Window.partitionBy("server", "t15").orderBy(desc("scored_at"))
    return (
        score_log.withColumn("_version", row_number().over(latest_first))
        .filter("_version = 1")
        .drop("_version")
        .withColumn("anomaly_score", nan_to_null(col("anomaly_score")))
    )


def flag_anomaly(scores: DataFrame) -> DataFrame:
    """Add ``is_anomaly``, true when the score meets or exceeds the row's ``threshold``."""
    return scores.withColumn(
        "is_anomaly", meets_threshold(col("anomaly_score"), col("threshold"))
    )


def flag_sustained(
    flagged: DataFrame, sustain: int = SUSTAIN, timeline: Timeline = QUARTER_HOURS
) -> DataFrame:
    """Add ``is_sustained``, true when a server's last ``sustain`` rows are all anomalous, regardless of time gaps.

    Also adds ``is_onset`` for the first row of a sustained run, ``is_recovery`` for the first row after
    the run ends, and ``run_id`` to identify the run.
    """
    _check_sustain(sustain)
    return with_streaks(
        flagged, "server", {"streak": col("is_anomaly")}, timeline
    ).selectExpr(
        *flagged.columns,
        f"streak >= {sustain} AS is_sustained",
        f"streak = {sustain} AS is_onset",
        f"streak = 0 AND streak_before >= {sustain} AS is_recovery",
        "row_no - streak AS run_id",
    )


def flag_sustained_regular(
    flagged: DataFrame,
    sustain: int = SUSTAIN,
    timeline: Timeline = QUARTER_HOURS,
    n_rows: int | None = None,
) -> DataFrame:
    """Add ``is_sustained`` in a single shuffle. Requires a row for every bucket of each instance."""
    return apply_trailing_window(
        flagged, sustain - 1, partial(_flag_frames, sustain=sustain), timeline, n_rows
    )


def flag_sustained_anomalies(
    anomalies: DataFrame, sustain: int = SUSTAIN, timeline: Timeline = QUARTER_HOURS
) -> DataFrame:
    """Like :func:`flag_sustained_regular`, but takes only anomalous rows and treats missing buckets as normal."""
    _check_sustain(sustain)

    def add_sustained_flag(rows: DataFrame, window_spec: str) -> DataFrame:
        window_start = expr(f"lag(t15, {sustain - 1}) OVER ({window_spec})")
        return rows.withColumn(
            "is_sustained", window_start.eqNullSafe(timeline.shift("t15", 1 - sustain))
        )

    return apply_trailing_window(anomalies, sustain - 1, add_sustained_flag, timeline)


def flag_log(score_log: DataFrame, sustain: int = SUSTAIN) -> DataFrame:
    """Deduplicate a score log, then apply :func:`flag_anomaly` and :func:`flag_sustained`."""
    return flag_sustained(
        flag_anomaly(current_scores(score_log).drop("scored_at")), sustain
    )


def flag_newest(recent_scores: DataFrame, sustain: int = SUSTAIN) -> DataFrame:
    """Return each server's latest row with ``is_anomaly``, ``is_sustained`` and ``is_onset``.

    ``recent_scores`` only needs the last ``sustain + 1`` rows per server, as returned by ``get_latest_rows``.
    """
    window_spec = "PARTITION BY server ORDER BY t15"
    return (
        _flag_frames(flag_anomaly(recent_scores), window_spec, sustain)
        .selectExpr(
            "*",
            f"is_sustained AND NOT lag(is_sustained, 1, false) OVER ({window_spec}) AS is_onset",
        )
        .filter("recency = 1")
        .drop("recency")
    )


def score_table(flagged: DataFrame) -> DataFrame:
    """Convert flagged rows, keyed by ``server`` or ``instance``, to the :data:`SCORE_COLUMNS` schema."""
    server_name = col("server" if "server" in flagged.columns else "instance")
    return flagged.withColumns(
        {
            "instance": server_name,
            "server": server_name,
            "ip": host_of(server_name),
            "status": lit("active"),
            "resource": resource_class("dominant_metric"),
            "severity": severity_label(col("anomaly_score")),
        }
    ).select(*SCORE_COLUMNS)


def anomalous_rows(scores: DataFrame) -> DataFrame:
    """Return the timestamp, instance and score of each anomalous row."""
    return scores.filter("is_anomaly").select("t15", "instance", "anomaly_score")


def sustained_events(scores: DataFrame) -> DataFrame:
    """Return the sustained rows, one per bucket rather than one per episode."""
    return scores.filter("is_sustained")


def latest_state(scores: DataFrame) -> DataFrame:
    """Return the :data:`STATE_COLUMNS` of each server's latest row."""
    return get_latest_rows(scores, "server").select(*STATE_COLUMNS)


def latest_events(flagged: DataFrame) -> DataFrame:
    """Return each server's latest sustained row, with ``is_current`` set if the server has no later row."""
    event_time = when(col("is_sustained"), col("t15"))
    latest_per_server = flagged.groupBy("server").agg(
        max_by(struct("t15", "anomaly_score", "dominant_metric"), event_time).alias(
            "event"
        ),
        (F.max(event_time) == F.max("t15")).alias("is_current"),
    )
    return latest_per_server.filter("event IS NOT NULL").select(
        "server",
        "event.*",
        resource_class("event.dominant_metric").alias("resource"),
        severity_label(col("event.anomaly_score")).alias("severity"),
        "is_current",
    )


def episodes(flagged: DataFrame) -> DataFrame:
    """Aggregate each sustained run from :func:`flag_sustained` into one row, using the earliest peak on ties."""
    peak_sort_key = struct(
        (-col("anomaly_score")).alias("rank"), "t15", "dominant_metric"
    )
    runs = (
        sustained_events(flagged)
        .groupBy("server", "run_id")
        .agg(
            F.min("t15").alias("first_t15"),
            F.max("t15").alias("last_t15"),
            count("*").alias("n_buckets"),
            F.max("anomaly_score").alias("peak_score"),
            F.min(peak_sort_key).alias("peak"),
        )
    )
    latest_per_server = flagged.groupBy("server").agg(F.max("t15").alias("newest_t15"))
    return runs.join(latest_per_server, "server").select(
        "server",
        "first_t15",
        "last_t15",
        "n_buckets",
        "peak_score",
        col("peak.t15").alias("peak_t15"),
        resource_class("peak.dominant_metric").alias("resource"),
        severity_label(col("peak_score")).alias("severity"),
        (col("last_t15") == col("newest_t15")).alias("is_open"),
    )


def _flag_frames(flagged: DataFrame, window: str, sustain: int) -> DataFrame:
    _check_sustain(sustain)
    n_anomalous = f"count_if(is_anomaly) OVER ({window} ROWS {sustain - 1} PRECEDING)"
    return flagged.withColumn("is_sustained", expr(f"{n_anomalous} = {sustain}"))


def _check_sustain(sustain: int) -> None:
    if sustain < 1:
        raise ValueError("sustain must be at least 1")
