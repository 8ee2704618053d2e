"""DuckDB SQL equivalents of the queries in :mod:`faultcast.queries.streams` that have no batch counterpart."""

from faultcast.queries.alerts_sql import SCORE_LOG_CTE, flagged_cte
from faultcast.queries.features_sql import ALIGNED_FEATURES_CTE, FEATURES_CTE
from faultcast.queries.samples_sql import HISTORY_CTE, IMPUTED_CTE
from faultcast.queries.scoring_sql import SCORES_CTE, THRESHOLD

_ACCEPTED_CTE = f"""{SCORE_LOG_CTE},
accepted AS (
    SELECT * FROM logged
    QUALIFY coalesce(t15 > max(t15) OVER (
        PARTITION BY server ORDER BY scored_at, t15 ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING), true)),
{flagged_cte("accepted")}"""

STREAM_EVENT_COUNTER = f"""
WITH {_ACCEPTED_CTE}
SELECT server, t15 AS last_t15, is_sustained, is_onset::INT AS event_start,
    count(*) FILTER (is_onset) OVER (PARTITION BY server) AS event_start_total
FROM flagged QUALIFY is_newest"""

STREAM_ALERT_TRANSITIONS = f"""
WITH {_ACCEPTED_CTE}
SELECT server, t15, CASE WHEN is_sustained THEN 'firing' ELSE 'resolved' END AS transition, anomaly_score, scored_at
FROM flagged QUALIFY is_sustained <> lag(is_sustained, 1, false) OVER (PARTITION BY server ORDER BY t15)"""

STREAM_SCORE_SAMPLES = f"""
WITH {HISTORY_CTE}, {IMPUTED_CTE},
rolling AS MATERIALIZED (
    SELECT instance, t15, metric, bucket_no, count(from_past) OVER recent = 32 AS is_full,
        CASE WHEN is_full THEN avg(from_past) OVER recent END AS win_mean,
        CASE WHEN is_full THEN max(from_past) OVER recent END AS win_max,
        CASE WHEN is_full THEN list_stddev_pop(list(from_past) OVER recent) END AS win_std,
        avg(change) OVER recent AS win_trend
    FROM (
        SELECT *, from_past - lag(from_past) OVER series AS change, row_number() OVER series - 1 AS bucket_no
        FROM past_filled WINDOW series AS (PARTITION BY instance, metric ORDER BY t15))
    WINDOW recent AS (PARTITION BY instance, metric ORDER BY t15 ROWS 31 PRECEDING)),
{FEATURES_CTE}, {ALIGNED_FEATURES_CTE}, {SCORES_CTE}
SELECT instance, t15, anomaly_score, is_anomaly,
    count(*) FILTER (is_anomaly) OVER (PARTITION BY instance ORDER BY t15 ROWS 7 PRECEDING) = 8 AS is_sustained
FROM (SELECT *, anomaly_score >= {THRESHOLD} AS is_anomaly FROM scores)"""

STREAM_REPORTING_SPANS = f"""
WITH {HISTORY_CTE}
SELECT instance, min(t15) AS first_t15, max(t15) AS last_t15, count(DISTINCT t15) AS n_buckets, count(*) AS n_samples
FROM (SELECT *, epoch(t15) / 900 - dense_rank() OVER (PARTITION BY instance ORDER BY t15) AS span_id FROM samples)
GROUP BY instance, span_id"""
