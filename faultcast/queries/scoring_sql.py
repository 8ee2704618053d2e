"""DuckDB SQL equivalents of :mod:`faultcast.queries.scoring`, with tree traversal implemented as joins."""

from faultcast.queries.alerts_sql import (
    SCORE_TABLE_COLUMNS,
    alert_state_sql,
    flagged_cte,
)
from faultcast.queries.features_sql import ALIGNED_FEATURES_CTE, rolling
from faultcast.queries.quality_sql import INCIDENT_JOIN_CONDITION, INCIDENTS_CTE
from faultcast.queries.samples_sql import EXPORTS_CTE, HISTORY_CTE, classify_resource

THRESHOLD = "(SELECT amount FROM model_settings WHERE setting = 'threshold')"
_MAX_TREE_DEPTH = 8


def _average_path_length_sql(n: str) -> str:
    return f"""
    CASE WHEN {n} <= 1 THEN 0 WHEN {n} = 2 THEN 1
        ELSE 2 * (ln({n} - 1) + 0.5772156649015329) - 2 * ({n} - 1) / {n} END"""


def _anomaly_score_sql(mean_path: str) -> str:
    return f"pow(2, -({mean_path}) / {_average_path_length_sql('256')})"


def _tree_traversal_sql(depth: int) -> str:
    if depth == 0:
        return """
        SELECT row_no, z, unnest((SELECT list(DISTINCT tree_id) FROM model_nodes)) AS tree_id, 1::BIGINT AS node_no
        FROM inputs"""
    return f"""
    SELECT row_no, z, tree_id, coalesce(2 * node_no + (z[place] > cut)::INT, node_no) AS node_no
    FROM ({_tree_traversal_sql(depth - 1)}) LEFT JOIN splits USING (tree_id, node_no)"""


def _dominant_feature_cte(baseline_col: str) -> str:
    return f"""
dominant AS (
    SELECT instance, t15,
        first(feature_name ORDER BY abs(deviation) DESC, feature_no) FILTER (deviation IS NOT NULL) AS dominant_metric,
        first(deviation ORDER BY abs(deviation) DESC, feature_no) FILTER (deviation IS NOT NULL) AS deviation
    FROM (
        SELECT *, x - {baseline_col} AS deviation
        FROM aligned
        JOIN (SELECT feature_no, avg(raw_value ORDER BY raw_value) AS batch_mean FROM aligned GROUP BY ALL)
            USING (feature_no))
    GROUP BY instance, t15)"""


# CTEs that compute ``scores`` from ``aligned``.
SCORES_CTE = f"""
inputs AS MATERIALIZED (
    SELECT row_number() OVER () AS row_no, instance, t15, bucket_no, list(scaled_value ORDER BY feature_no) AS z
    FROM aligned GROUP BY instance, t15, bucket_no),
splits AS MATERIALIZED (
    SELECT tree_id, node_no, place, cut
    FROM model_nodes JOIN (SELECT feature_name, row_number() OVER (ORDER BY feature_no) AS place FROM model_features)
        USING (feature_name)
    WHERE cut IS NOT NULL),
paths AS (
    SELECT row_no, tree_id, path_length
    FROM ({_tree_traversal_sql(_MAX_TREE_DEPTH)})
    JOIN (SELECT *, length(bin(node_no)) - 1 + {_average_path_length_sql("n_rows")} AS path_length FROM model_nodes)
        USING (tree_id, node_no)),
scores AS (
    SELECT instance, t15, bucket_no, mean_path, {_anomaly_score_sql("mean_path")} AS anomaly_score
    FROM inputs JOIN (SELECT row_no, avg(path_length) AS mean_path FROM paths GROUP BY row_no) USING (row_no))"""


def _detection_cte(samples_cte: str, window: int = 32, sustain: int = 8) -> str:
    return f"""{samples_cte}, {rolling(window)}, {ALIGNED_FEATURES_CTE}, {SCORES_CTE}, {_dominant_feature_cte("batch_mean")},
explained AS (
    SELECT instance AS server, t15, bucket_no, anomaly_score, {THRESHOLD} AS threshold, dominant_metric
    FROM scores JOIN dominant USING (instance, t15)),
{flagged_cte("explained", sustain)}"""


_MODEL_INPUT_CTE = f"{HISTORY_CTE}, {rolling()}, {ALIGNED_FEATURES_CTE}"

DETECT_ANOMALIES = (
    f"WITH {_detection_cte(HISTORY_CTE)} SELECT {SCORE_TABLE_COLUMNS} FROM flagged"
)

DETECT_ANOMALIES_INSTANT = f"WITH {_detection_cte(HISTORY_CTE, window=1, sustain=1)} SELECT {SCORE_TABLE_COLUMNS} FROM flagged"

SCORE_EXPORT_FILES = f"""
WITH {_detection_cte(EXPORTS_CTE + ', samples AS (SELECT * FROM exported)')} SELECT {SCORE_TABLE_COLUMNS} FROM flagged"""

# One run of the monitoring cycle, excluding the event counters.
_ALL_SAMPLES_CTE = f"""{EXPORTS_CTE},
samples AS (SELECT * FROM (WITH {HISTORY_CTE} SELECT * FROM samples) UNION ALL SELECT * EXCLUDE file_id FROM exported)"""
ALERTS_ON_HISTORY_AND_EXPORTS = (
    f"WITH {_detection_cte(_ALL_SAMPLES_CTE)} {alert_state_sql('resource')}"
)

FOREST_SCORES = f"WITH {_MODEL_INPUT_CTE}, {SCORES_CTE} SELECT instance, t15, mean_path, anomaly_score FROM scores"

FEATURE_MEANS = f"""
WITH {_MODEL_INPUT_CTE}
SELECT feature_name, count(*) AS n_rows, avg(raw_value) AS batch_mean, center AS training_mean FROM aligned
GROUP BY ALL"""

DOMINANT_FEATURES = f"""
WITH {_MODEL_INPUT_CTE}, {_dominant_feature_cte("batch_mean")}
SELECT instance, t15, dominant_metric, abs(deviation) AS distance, {classify_resource("dominant_metric")} AS resource
FROM dominant"""

ATTRIBUTE_TO_TRAINING_MEANS = f"""
WITH {_MODEL_INPUT_CTE}, {SCORES_CTE}, {_dominant_feature_cte("center")}
SELECT instance, t15, anomaly_score, dominant_metric, deviation, {classify_resource("dominant_metric")} AS resource
FROM scores JOIN dominant USING (instance, t15) WHERE anomaly_score >= {THRESHOLD}"""

FEATURE_DRIFT = f"""
WITH {_MODEL_INPUT_CTE}
SELECT t15::DATE AS utc_day, feature_name, count(*) AS n_rows, avg(scaled_value) AS mean_shift,
    stddev_pop(scaled_value) AS spread_ratio, count(*) FILTER (abs(scaled_value) > 3) AS n_outside
FROM aligned WHERE bucket_no >= 31 GROUP BY ALL"""

FOREST_SIZE_CONVERGENCE = f"""
WITH {_MODEL_INPUT_CTE}, {SCORES_CTE},
tree_steps AS (
    SELECT tree_id, (row_number() OVER (ORDER BY tree_id) - 1) // 25 + 1 AS round_no FROM model_nodes
    WHERE node_no = 1),
partial_scores AS (
    SELECT row_no, round_no, sum(count(*)) OVER so_far AS n_trees,
        {_anomaly_score_sql("sum(sum(path_length)) OVER so_far / n_trees")} AS score
    FROM paths JOIN tree_steps USING (tree_id) GROUP BY row_no, round_no
    WINDOW so_far AS (PARTITION BY row_no ORDER BY round_no)),
sizes AS (
    SELECT round_no::INT AS round_no, n_trees::INT AS n_trees, avg(score) AS mean_score,
        count(*) FILTER (score >= {THRESHOLD}) AS n_anomalous, avg(abs(score - previous)) AS mean_change
    FROM (SELECT *, lag(score) OVER (PARTITION BY row_no ORDER BY round_no) AS previous FROM partial_scores)
    GROUP BY 1, 2)
SELECT *, coalesce(mean_change < 0.002, false) AS converged FROM sizes
QUALIFY round_no <= coalesce(min(round_no) FILTER (mean_change < 0.002) OVER (), round_no)"""

COMPARE_FIXED_LIMITS = f"""
WITH {_detection_cte(HISTORY_CTE)}, {INCIDENTS_CTE},
limits AS (
    SELECT instance, t15,
        bool_or(value >= 90 AND metric IN ('cpu_pct', 'mem_pct', 'disk_pct_C:', 'disk_pct_D:')) AS over_limit
    FROM imputed GROUP BY ALL),
judged AS MATERIALIZED (
    SELECT server, t15, EXISTS (SELECT 1 FROM tickets WHERE {INCIDENT_JOIN_CONDITION}) AS is_positive,
        unnest(['anomaly', 'sustained', 'fixed_limit']) AS rule_name,
        unnest([is_anomaly, is_sustained, over_limit]) AS alerts
    FROM flagged JOIN limits USING (instance, t15) WHERE bucket_no >= 31),
caught AS (
    SELECT rule_name, count(DISTINCT incident_id) AS n FROM judged JOIN tickets ON {INCIDENT_JOIN_CONDITION} WHERE alerts GROUP BY ALL)
SELECT rule_name,
    count(*) FILTER (alerts AND is_positive) AS true_pos, count(*) FILTER (alerts AND NOT is_positive) AS false_pos,
    count(*) FILTER (NOT alerts AND is_positive) AS false_neg,
    count(*) FILTER (NOT alerts AND NOT is_positive) AS true_neg,
    coalesce(max(n), 0) AS n_incidents_caught
FROM (SELECT unnest(['anomaly', 'sustained', 'fixed_limit']) AS rule_name)
LEFT JOIN judged USING (rule_name) LEFT JOIN caught USING (rule_name)
GROUP BY rule_name"""
