"""DuckDB SQL equivalents of the queries in :mod:`faultcast.queries.alerts`."""

from faultcast.queries.samples_sql import host, classify_resource


def to_utc(timestamp_expr: str) -> str:
    """Return SQL that converts a timestamp to timezone-naive UTC, regardless of the session time zone."""
    return f"make_timestamp(epoch_us({timestamp_expr}))"


def flagged_cte(source: str, sustain: int = 8) -> str:
    """Build the ``flagged`` CTE, which adds alert flags and labels to the rows of ``source``."""
    return f"""
flagged AS MATERIALIZED (
    SELECT *, is_sustained AND NOT lag(is_sustained, 1, false) OVER history AS is_onset,
        lead(t15) OVER history IS NULL AS is_newest,
        server AS instance, {host("server")} AS ip, 'active' AS status, {classify_resource("dominant_metric")} AS resource,
        CASE WHEN anomaly_score > 0.80 THEN 'CRITICAL' WHEN anomaly_score > 0.65 THEN 'HIGH'
            WHEN anomaly_score > 0.55 THEN 'MEDIUM' ELSE 'LOW' END AS severity
    FROM (
        SELECT *, coalesce(anomaly_score >= threshold, false) AS is_anomaly,
            count(*) FILTER (anomaly_score >= threshold)
                OVER (PARTITION BY server ORDER BY t15 ROWS {sustain - 1} PRECEDING)
                = {sustain} AS is_sustained
        FROM {source})
    WINDOW history AS (PARTITION BY server ORDER BY t15))"""


def alert_state_sql(resource_expr: str) -> str:
    return f"""
    SELECT server, t15, coalesce(anomaly_score, 0) AS anomaly_score, is_sustained::INT AS sustained,
        CASE WHEN is_sustained THEN {resource_expr} ELSE 'NONE' END AS resource,
        CASE WHEN is_sustained THEN severity ELSE 'NONE' END AS severity,
        CASE WHEN is_sustained THEN list_position(['LOW', 'MEDIUM', 'HIGH', 'CRITICAL'], severity)
            ELSE 0 END AS severity_value,
        is_onset::INT AS event_start
    FROM flagged WHERE is_newest"""


SCORE_TABLE_COLUMNS = """
t15, instance, ip, server, status, anomaly_score, threshold, is_anomaly, is_sustained, dominant_metric, resource,
    severity"""

SCORE_LOG_CTE = f"""
logged AS (
    SELECT {to_utc("t15")} AS t15, server, CASE WHEN NOT isnan(anomaly_score) THEN anomaly_score END AS anomaly_score,
        threshold, dominant_metric, {to_utc("scored_at")} AS scored_at
    FROM score_log),
kept AS (SELECT * FROM logged QUALIFY row_number() OVER (PARTITION BY server, t15 ORDER BY scored_at DESC) = 1)"""

FLAGGED_LOG_CTE = f"{SCORE_LOG_CTE}, {flagged_cte('kept')}"

# Sustained anomaly rows, each with the first bucket of its episode.
EVENTS_CTE = """
alerting AS (
    SELECT *, max(t15) FILTER (is_onset) OVER (PARTITION BY server ORDER BY t15) AS first_t15 FROM flagged
    WHERE is_sustained)"""

_COUNTERS_CTE = f"""
counters AS (SELECT server, event_start_total AS total, {to_utc('last_t15')} AS counted_t15 FROM event_counters)"""
_IS_UNCOUNTED = "(counted_t15 IS NULL OR counted_t15 < t15)"

FLAG_SCORES = f"WITH {FLAGGED_LOG_CTE} SELECT {SCORE_TABLE_COLUMNS} FROM flagged"

SUSTAINED_EVENTS = f"""
WITH {FLAGGED_LOG_CTE}
SELECT server, t15, anomaly_score, threshold, dominant_metric, resource, severity FROM flagged WHERE is_sustained"""

LATEST_STATE = f"""
WITH {FLAGGED_LOG_CTE}
SELECT t15, server, status, anomaly_score, is_anomaly, is_sustained, threshold FROM flagged WHERE is_newest"""

LATEST_EVENT = f"""
WITH {FLAGGED_LOG_CTE}
SELECT server, t15, anomaly_score, dominant_metric, resource, severity, is_newest AS is_current
FROM flagged WHERE is_sustained QUALIFY t15 = max(t15) OVER (PARTITION BY server)"""

ANOMALY_EPISODES = f"""
WITH {FLAGGED_LOG_CTE}, {EVENTS_CTE}
SELECT server, first_t15, max(t15) AS last_t15, count(*) AS n_buckets, max(anomaly_score) AS peak_score,
    first(t15 ORDER BY anomaly_score DESC, t15) AS peak_t15,
    first(resource ORDER BY anomaly_score DESC, t15) AS resource,
    first(severity ORDER BY anomaly_score DESC, t15) AS severity, bool_or(is_newest) AS is_open
FROM alerting GROUP BY server, first_t15"""

ANOMALY_COUNTS = f"""
WITH {FLAGGED_LOG_CTE}
SELECT is_anomaly, resource, severity, count(*) AS n_rows, count(*) FILTER (is_sustained) AS n_events,
    count(DISTINCT server) AS n_servers
FROM flagged GROUP BY ALL"""

FLEET_ALERT_TIMELINE = f"""
WITH {FLAGGED_LOG_CTE}
SELECT t15, count(*) AS n_servers, count(*) FILTER (is_anomaly) AS n_anomalous,
    count(*) FILTER (is_sustained) AS n_sustained,
    count(*) FILTER (is_onset) AS n_onsets, avg(anomaly_score) AS mean_score, max(anomaly_score) AS max_score
FROM flagged GROUP BY t15"""

TOP_ALERTING_SERVERS = f"""
WITH {FLAGGED_LOG_CTE}
SELECT utc_day,
    (row_number() OVER (PARTITION BY utc_day ORDER BY n_sustained DESC, peak_score DESC, server))::INT AS place,
    server, n_sustained, peak_score
FROM (
    SELECT t15::DATE AS utc_day, server, count(*) AS n_sustained, max(anomaly_score) AS peak_score
    FROM flagged WHERE is_sustained GROUP BY ALL)
QUALIFY place <= 10"""

UPSERT_SCORE_HISTORY = f"""
WITH {SCORE_LOG_CTE}
SELECT server, t15, anomaly_score, threshold, dominant_metric, scored_at, first_scored_at
FROM kept JOIN (SELECT server, t15, min(scored_at) AS first_scored_at FROM logged GROUP BY ALL) USING (server, t15)"""

MERGE_EVENT_COUNTERS = f"""
WITH {FLAGGED_LOG_CTE}, {_COUNTERS_CTE}
SELECT server, coalesce(total, 0) + CASE WHEN is_onset AND {_IS_UNCOUNTED} THEN 1 ELSE 0 END AS event_start_total,
    greatest(counted_t15, t15) AS last_t15
FROM (SELECT * FROM flagged WHERE is_newest) FULL JOIN counters USING (server)"""

BACKFILL_EVENT_COUNTERS = f"""
WITH {FLAGGED_LOG_CTE}, {_COUNTERS_CTE}
SELECT server, count(*) FILTER (is_onset AND {_IS_UNCOUNTED}) AS n_added,
    coalesce(max(total), 0) + n_added AS event_start_total,
    max(greatest(counted_t15, t15)) AS last_t15
FROM flagged FULL JOIN counters USING (server) GROUP BY server"""

ALERT_STATE = f"WITH {FLAGGED_LOG_CTE} {alert_state_sql('resource')}"

EXPORT_ALERTS = f"""
WITH {FLAGGED_LOG_CTE}, {_COUNTERS_CTE}
SELECT state.*, coalesce(total, 0) + CASE WHEN {_IS_UNCOUNTED} THEN event_start ELSE 0 END AS event_start_total
FROM ({alert_state_sql("resource")}) AS state LEFT JOIN counters USING (server)"""

EXPORT_ALERTS_WITHOUT_EVENTS = f"""
WITH {FLAGGED_LOG_CTE} SELECT *, event_start::BIGINT AS event_start_total FROM ({alert_state_sql("'NONE'")})"""

ALERT_EXPOSITION = rf"""
SELECT server, family, CASE WHEN family = 'ia_event_start_total' THEN 'counter' ELSE 'gauge' END AS kind,
    family || '{{exported_instance="' || replace(regexp_replace(server, '["\\]', '\\\0', 'g'), chr(10), '\n') || '"'
        || label || '}}' AS series,
    value
FROM (
    SELECT server,
        unnest(['ia_anomaly_score', 'ia_anomaly_sustained', 'ia_dominant_resource', 'ia_anomaly_severity',
            'ia_anomaly_severity_value', 'ia_event_start', 'ia_event_start_total']) AS family,
        unnest(['', '', ',resource="' || resource || '"', ',level="' || severity || '"', '', '', '']) AS label,
        unnest([anomaly_score, sustained, 1, 1, severity_value, event_start, event_start_total]) AS value
    FROM ({EXPORT_ALERTS}))"""
