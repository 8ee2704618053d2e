"""DuckDB SQL equivalents of the exact queries in :mod:`faultcast.queries.quality`."""

from faultcast.queries.alerts_sql import (
    EVENTS_CTE,
    FLAGGED_LOG_CTE,
    SCORE_LOG_CTE,
    to_utc,
)
from faultcast.queries.samples_sql import host, classify_resource

INCIDENTS_CTE = f"""
tickets AS (
    SELECT incident_id, server AS ticket_server, {to_utc("started_at")} AS started_at, {to_utc("ended_at")} AS ended_at, cause
    FROM incidents)"""
INCIDENT_JOIN_CONDITION = "ticket_server = server AND started_at <= t15 AND (ended_at IS NULL OR t15 < ended_at)"

_LABELLED_CTE = f"""{SCORE_LOG_CTE}, {INCIDENTS_CTE},
labelled AS (SELECT *, EXISTS (SELECT 1 FROM tickets WHERE {INCIDENT_JOIN_CONDITION}) AS is_positive FROM kept),
scored AS MATERIALIZED (SELECT * FROM labelled WHERE anomaly_score IS NOT NULL)"""

_COUNTS_BY_SCORE_CTE = f"""{_LABELLED_CTE},
by_score AS (
    SELECT anomaly_score AS cutoff, count(*) FILTER (is_positive) AS positives,
        count(*) FILTER (NOT is_positive) AS negatives
    FROM scored GROUP BY ALL)"""

_THRESHOLDS_CTE = f"""
thresholds AS (
    SELECT unnest([95, 97, 99]) AS pct, n_scores, unnest(cutoffs) AS threshold
    FROM (
        SELECT count(anomaly_score) AS n_scores, quantile_cont(anomaly_score, [0.95, 0.97, 0.99]) AS cutoffs
        FROM kept WHERE {host("server")} IN (SELECT ip FROM baseline_hosts)))"""

LABELLED_SCORES = (
    f"WITH {_LABELLED_CTE} SELECT server, t15, anomaly_score, is_positive FROM scored"
)

SCORE_THRESHOLD = f"WITH {SCORE_LOG_CTE}, {_THRESHOLDS_CTE} SELECT * FROM thresholds"

ROC_AUC = f"""
WITH {_LABELLED_CTE}
SELECT count(*) FILTER (is_positive) AS n_positive, count(*) FILTER (NOT is_positive) AS n_negative,
    (sum(mid_rank) FILTER (is_positive) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * n_negative, 0) AS roc_auc
FROM (
    SELECT *, rank() OVER (ORDER BY anomaly_score) + (count(*) OVER (PARTITION BY anomaly_score) - 1) / 2 AS mid_rank
    FROM scored)"""

KS_STATISTIC = f"""
WITH {_COUNTS_BY_SCORE_CTE}
SELECT coalesce(sum(positives), 0)::BIGINT AS n_positive, coalesce(sum(negatives), 0)::BIGINT AS n_negative,
    max(gap) / nullif(n_positive * n_negative, 0) AS ks,
    CASE WHEN ks IS NOT NULL THEN first(cutoff ORDER BY gap DESC, cutoff) END AS ks_score
FROM (
    SELECT *, abs(sum(positives) OVER up_to * sum(negatives) OVER () - sum(negatives) OVER up_to * sum(positives)
        OVER ()) AS gap
    FROM by_score WINDOW up_to AS (ORDER BY cutoff))"""

ROC_CURVE = f"""
WITH {_COUNTS_BY_SCORE_CTE}
SELECT row_number() OVER down_to AS point_no, cutoff,
    (sum(positives) OVER down_to)::BIGINT AS true_pos, (sum(negatives) OVER down_to)::BIGINT AS false_pos,
    true_pos / nullif(sum(positives) OVER (), 0) AS hit_rate,
    false_pos / nullif(sum(negatives) OVER (), 0) AS false_alarm_rate,
    true_pos / (true_pos + false_pos) AS alert_precision
FROM by_score WINDOW down_to AS (ORDER BY cutoff DESC)"""

ALERT_RULE_SWEEP = f"""
WITH {_LABELLED_CTE}, {_THRESHOLDS_CTE},
tried AS (
    SELECT server, t15, is_positive, pct, thresholds.threshold,
        list(coalesce(anomaly_score >= thresholds.threshold, false))
            OVER (PARTITION BY pct, server ORDER BY t15 ROWS 7 PRECEDING) AS recent
    FROM (SELECT *, unnest([95, 97, 99]) AS pct FROM labelled) JOIN thresholds USING (pct)),
judged AS (
    SELECT *, lag(alerts, 1, false) OVER (PARTITION BY pct, sustain_n, server ORDER BY t15) AS alerted_before
    FROM (
        SELECT *, len(recent) >= sustain_n AND list_bool_and(list_reverse(recent)[1:sustain_n]) AS alerts
        FROM (SELECT *, unnest([1, 2, 4, 8]) AS sustain_n FROM tried)))
SELECT pct, sustain_n, rules.threshold,
    count(*) FILTER (alerts AND is_positive) AS true_pos, count(*) FILTER (alerts AND NOT is_positive) AS false_pos,
    count(*) FILTER (NOT alerts AND is_positive) AS false_neg,
    count(*) FILTER (NOT alerts AND NOT is_positive) AS true_neg,
    count(*) FILTER (alerts AND NOT alerted_before) AS n_alerts
FROM (SELECT *, unnest([1, 2, 4, 8]) AS sustain_n FROM thresholds) AS rules LEFT JOIN judged USING (pct, sustain_n)
GROUP BY ALL"""

INCIDENT_LEAD_TIMES = f"""
WITH {FLAGGED_LOG_CTE}, {EVENTS_CTE}, {INCIDENTS_CTE}
SELECT incident_id, ticket_server AS server, count(t15) AS n_buckets, count(first_t15) AS n_sustained,
    min(first_t15) AS alert_t15, (epoch_us(started_at) - epoch_us(min(first_t15))) / 60e6 AS lead_minutes
FROM tickets
LEFT JOIN (SELECT server, t15, first_t15 FROM flagged LEFT JOIN alerting USING (server, t15)) ON {INCIDENT_JOIN_CONDITION}
GROUP BY incident_id, ticket_server, started_at"""

ATTRIBUTION_CONFUSION = f"""
WITH {FLAGGED_LOG_CTE}, {INCIDENTS_CTE}
SELECT {classify_resource("cause")} AS cause_resource, resource AS alert_resource,
    count(*) AS n_pairs, count(DISTINCT incident_id) AS n_incidents
FROM flagged JOIN tickets ON {INCIDENT_JOIN_CONDITION} WHERE is_sustained GROUP BY ALL"""
