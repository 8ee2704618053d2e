"""DuckDB SQL equivalents of the queries in :mod:`faultcast.queries.samples`. Timestamps are timezone-naive UTC."""


def strip_whitespace(text: str) -> str:
    """Return SQL that trims leading and trailing Unicode whitespace from ``text``."""
    return (
        rf"regexp_replace({text}, '^[\pZ\t-\r\x{{85}}]+|[\pZ\t-\r\x{{85}}]+$', '', 'g')"
    )


def host(instance: str) -> str:
    """Return SQL that extracts the host from ``host:port``."""
    return strip_whitespace(f"split_part({instance}, ':', 1)")


def classify_resource(name: str) -> str:
    """Return SQL that maps ``name`` to a resource class."""
    return f"""CASE WHEN lower({name}) LIKE '%cpu%' THEN 'CPU' WHEN lower({name}) LIKE '%disk%' THEN 'DISK'
        WHEN lower({name}) LIKE '%mem%' THEN 'MEMORY' ELSE 'OTHER' END"""


def parsed_samples_sql(source: str) -> str:
    return rf"""
    SELECT *,
        CASE WHEN regexp_full_match(time_text,
            '\d{{4}}-\d\d-\d\d[T ]([01]\d|2[0-3])(:[0-5]\d){{2}}(\.\d{{1,6}})?(Z|[+-]\d\d:[0-5]\d)?')
                AND time_text NOT LIKE '0000%' AND coalesce(try_cast(zone[2:3] AS INT), 0) < 24
            THEN try_cast(regexp_replace(time_text, '(Z|[+-]\d\d:\d\d)$', '') AS TIMESTAMP)
                - to_minutes(CASE WHEN zone = '' THEN 0
                    ELSE (zone[1] || '1')::INT * (60 * zone[2:3]::INT + zone[5:6]::INT) END)
        END AS typed_time,
        nullif({strip_whitespace("instance")}, '') AS typed_instance,
        nullif(metric, '') AS typed_metric,
        CASE WHEN regexp_full_match(value_text, '[+-]?(\d+\.?\d*|\.\d+)([eE][+-]?\d+)?')
            AND isfinite(try_cast(value_text AS DOUBLE)) THEN try_cast(value_text AS DOUBLE) END AS typed_value
    FROM (
        SELECT *, {strip_whitespace("timestamp_utc")} AS time_text, {strip_whitespace("value")} AS value_text,
            regexp_extract(time_text, '[+-]\d\d:\d\d$') AS zone
        FROM {source})"""


def _valid_samples_sql(source: str, extra_columns: str = "") -> str:
    return f"""
    SELECT {extra_columns} typed_time AS timestamp_utc, typed_instance AS instance, typed_metric AS metric, typed_value AS value,
        time_bucket(INTERVAL 15 MINUTE, typed_time) AS t15
    FROM ({parsed_samples_sql(source)})
    WHERE typed_time IS NOT NULL AND typed_instance IS NOT NULL AND typed_metric IS NOT NULL
        AND typed_value IS NOT NULL"""


def _pivot_columns_sql(*metrics: str) -> str:
    return ", ".join(
        f"avg(value) FILTER (metric = '{name}') AS {name.lower().rstrip(':')}"
        for name in metrics
    )


# Common table expressions (CTEs) shared with other modules.
HISTORY_CTE = f"samples AS MATERIALIZED ({_valid_samples_sql('metric_samples')})"

EXPORTS_CTE = rf"""
files AS (
    SELECT file_id, file_name,
        row_number() OVER (PARTITION BY file_name ORDER BY delivered_at DESC, file_id DESC) = 1 AS is_current,
        [line FOR line IN regexp_split_to_array(regexp_replace(coalesce(body, ''), '^\x{{feff}}', ''), '\r?\n')
            IF line <> ''] AS lines
    FROM export_files),
file_lines AS MATERIALIZED (
    SELECT file_id, line_no,
        CASE WHEN regexp_full_match(line || ';', '(("([^"]|"")*"([^;"][^;]*)?|[^;"][^;]*|);)+') THEN
            [CASE WHEN field LIKE '"%"' THEN replace(field[2:-2], '""', '"') ELSE field END
                FOR field IN regexp_extract_all(line || ';', '("(?:[^"]|"")*"[^;]*|[^;]*);', 1)]
        END AS fields
    FROM (SELECT file_id, unnest(lines) AS line, generate_subscripts(lines, 1) AS line_no FROM files)),
headers AS (
    SELECT file_id, fields AS header FROM file_lines
    WHERE line_no = 1 AND list_has_all(fields, ['timestamp_utc', 'instance', 'metric', 'value'])),
file_fields AS (
    SELECT file_id,
        fields[list_position(header, 'timestamp_utc')] AS timestamp_utc,
        fields[list_position(header, 'instance')] AS instance,
        fields[list_position(header, 'metric')] AS metric, fields[list_position(header, 'value')] AS value
    FROM file_lines JOIN headers USING (file_id)
    WHERE line_no > 1 AND len(fields) <= len(header)),
delivered AS MATERIALIZED ({_valid_samples_sql("file_fields", "file_id,")}),
exported AS (SELECT * FROM delivered WHERE file_id IN (SELECT file_id FROM files WHERE is_current))"""

GRID_CTE = """
means AS MATERIALIZED (
    SELECT instance, t15, metric, avg(value) AS value, count(*) AS n_samples FROM samples GROUP BY ALL),
grid AS (
    SELECT instance, unnest(generate_series(min(t15), max(t15), INTERVAL 15 MINUTE)) AS t15 FROM means
    GROUP BY instance),
cells AS (
    SELECT instance, t15, metric, value AS observed
    FROM (SELECT *, unnest((SELECT list(DISTINCT metric) FROM means)) AS metric FROM grid)
    LEFT JOIN means USING (instance, t15, metric))"""

IMPUTED_CTE = f"""{GRID_CTE},
past_filled AS MATERIALIZED (
    SELECT *, lower(metric) LIKE '%disk%' AS is_zeroed, regexp_matches(lower(metric), 'cpu|mem') AS is_carried,
        CASE WHEN is_zeroed THEN coalesce(observed, 0)
            WHEN is_carried THEN last_value(observed IGNORE NULLS) OVER (PARTITION BY instance, metric ORDER BY t15)
            ELSE observed END AS from_past
    FROM cells),
instance_filled AS MATERIALIZED (
    SELECT *, coalesce(from_past, CASE WHEN is_carried THEN instance_median END) AS from_instance
    FROM past_filled
    JOIN (SELECT instance, metric, median(from_past) AS instance_median FROM past_filled GROUP BY ALL)
        USING (instance, metric)),
imputed AS MATERIALIZED (
    SELECT *, coalesce(from_instance, fleet_median) AS value
    FROM instance_filled
    JOIN (SELECT metric, median(from_instance) AS fleet_median FROM instance_filled GROUP BY ALL) USING (metric))"""

_HISTORY_PIVOT_COLUMNS = _pivot_columns_sql(
    "cpu_pct", "disk_pct_C:", "disk_pct_D:", "mem_pct", "net_mbps"
)
_HISTORY_AND_EXPORTS_CTE = f"""{HISTORY_CTE}, {EXPORTS_CTE},
both_origins AS (
    SELECT 'history' AS origin, * FROM samples UNION ALL SELECT 'export', * EXCLUDE (file_id) FROM exported)"""

CLEAN_SAMPLES = f"""
WITH {HISTORY_CTE} SELECT timestamp_utc, instance, metric, value, {host('instance')} AS ip, t15 FROM samples"""

QUARANTINE_SAMPLES = f"""
SELECT timestamp_utc, instance, metric, value,
    CASE WHEN typed_time IS NULL THEN 'bad_timestamp' WHEN typed_instance IS NULL THEN 'missing_instance'
        WHEN typed_metric IS NULL THEN 'missing_metric' WHEN typed_value IS NULL THEN 'bad_value' END AS reason
FROM ({parsed_samples_sql("metric_samples")})
WHERE reason IS NOT NULL"""

CPU_SERIES = f"WITH {HISTORY_CTE} SELECT instance, timestamp_utc, value FROM samples WHERE metric = 'cpu_pct'"

PROFILE_COLUMNS = f"""
WITH parsed AS MATERIALIZED ({parsed_samples_sql("metric_samples")})
SELECT 'timestamp_utc' AS column_name, 'timestamp' AS data_type,
    count(*) AS n_rows, count(timestamp_utc) AS n_non_null, count(typed_time) AS n_valid FROM parsed
UNION ALL SELECT 'instance', 'string', count(*), count(instance), count(typed_instance) FROM parsed
UNION ALL SELECT 'metric', 'string', count(*), count(metric), count(typed_metric) FROM parsed
UNION ALL SELECT 'value', 'double', count(*), count(value), count(typed_value) FROM parsed"""

EXPLORE_SAMPLES = f"""
WITH {HISTORY_CTE}
SELECT coalesce(samples.metric, '') AS metric, count(*) AS n_samples, count(DISTINCT instance) AS n_instances,
    avg(value) AS mean_value, stddev_samp(value) AS std_value, min(value) AS min_value,
    quantile_cont(value, 0.25) AS p25,
    quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75, max(value) AS max_value
FROM samples GROUP BY ROLLUP (samples.metric)"""

DISTINCT_VALUES = f"""
WITH {HISTORY_CTE}
SELECT 'metric' AS column_name, metric AS value FROM samples UNION SELECT 'instance', instance FROM samples"""

SERIES_COVERAGE = f"""
WITH {HISTORY_CTE}
SELECT instance, min(t15) AS first_t15, max(t15) AS last_t15,
    date_diff('minute', first_t15, last_t15) // 15 + 1 AS n_buckets,
    count(DISTINCT t15) AS n_observed, n_observed / n_buckets AS coverage, count(*) AS n_samples,
    count(DISTINCT metric) AS n_metrics, date_diff('minute', last_t15, max(max(t15)) OVER ()) // 15 AS silent_buckets
FROM samples GROUP BY instance"""

COLLECTION_GAPS = f"""
WITH {HISTORY_CTE}, {GRID_CTE}
SELECT instance, metric, lag(t15) OVER series + INTERVAL 15 MINUTE AS first_t15, t15 - INTERVAL 15 MINUTE AS last_t15,
    date_diff('minute', lag(t15) OVER series, t15) // 15 - 1 AS n_buckets,
    lag(value) OVER series AS value_before, value AS value_after
FROM means WINDOW series AS (PARTITION BY instance, metric ORDER BY t15) QUALIFY n_buckets > 0"""

IMPUTATION_AUDIT = f"""
WITH {HISTORY_CTE}, {IMPUTED_CTE}
SELECT instance, metric, count(*) AS n_buckets, count(observed) AS n_observed,
    count(*) FILTER (is_zeroed AND observed IS NULL) AS n_zero,
    count(from_past) FILTER (NOT is_zeroed AND observed IS NULL) AS n_carried,
    count(from_instance) FILTER (from_past IS NULL) AS n_instance_median,
    count(*) FILTER (from_instance IS NULL) AS n_fleet_median
FROM imputed GROUP BY ALL"""

METRIC_CATALOG = f"""
WITH {_HISTORY_AND_EXPORTS_CTE}
SELECT metric, {classify_resource("metric")} AS resource,
    count(*) FILTER (origin = 'history') AS history_samples, count(*) FILTER (origin = 'export') AS export_samples,
    count(DISTINCT instance) FILTER (origin = 'history') AS history_instances,
    count(DISTINCT instance) FILTER (origin = 'export') AS export_instances,
    EXISTS (SELECT 1 FROM model_features
        WHERE feature_name IN ('mean_' || metric, 'max_' || metric, 'std_' || metric, 'trend_' || metric)) AS in_model
FROM both_origins GROUP BY metric"""

BUCKET_MEANS = f"WITH {HISTORY_CTE}, {GRID_CTE} SELECT * FROM means"

PIVOT_METRICS = f"""
WITH {HISTORY_CTE}
SELECT instance, t15, {host("instance")} AS ip, {_HISTORY_PIVOT_COLUMNS}, count(DISTINCT metric) AS n_metrics
FROM samples GROUP BY instance, t15"""

FILL_TIME_GRID = f"""
WITH {HISTORY_CTE}, {GRID_CTE}
SELECT instance, t15, {host("instance")} AS ip, count(metric) = 0 AS is_gap, {_HISTORY_PIVOT_COLUMNS}
FROM grid LEFT JOIN means USING (instance, t15) GROUP BY instance, t15"""

UNION_SERIES = f"""
WITH {_HISTORY_AND_EXPORTS_CTE}
SELECT origin, instance, t15, {_pivot_columns_sql("cpu_pct", "disk_pct_C:", "disk_pct_D:", "disk_pct_E:", "mem_pct", "net_mbps")}
FROM both_origins GROUP BY ALL"""

INGEST_EXPORT_FILES = f"WITH {EXPORTS_CTE} SELECT * EXCLUDE (t15) FROM exported"

AUDIT_EXPORT_FILES = f"""
WITH {EXPORTS_CTE}
SELECT file_id, file_name, is_current,
    CASE WHEN len(lines) = 0 THEN 'empty' WHEN header IS NULL THEN 'bad_header' ELSE 'ok' END AS verdict,
    greatest(len(lines) - 1, 0) AS n_lines, coalesce(n, 0) AS n_kept, n_lines - n_kept AS n_rejected
FROM files LEFT JOIN headers USING (file_id)
LEFT JOIN (SELECT file_id, count(*) AS n FROM delivered GROUP BY ALL) USING (file_id)"""

UPSERT_BUCKET_MEANS = f"""
WITH {_HISTORY_AND_EXPORTS_CTE}
SELECT instance, t15, metric, avg(value) AS value, count(*) AS n_samples FROM both_origins GROUP BY ALL"""

PSEUDONYMIZE_HOSTS = f"""
WITH {HISTORY_CTE},
renamed AS (
    SELECT *, 'host-' || dense_rank() OVER (ORDER BY old_ip) AS new_ip,
        dense_rank() OVER (PARTITION BY old_ip ORDER BY instance) AS instance_no
    FROM (SELECT *, {host("instance")} AS old_ip FROM samples))
SELECT timestamp_utc, new_ip || ':' || instance_no AS instance, metric, value, new_ip AS ip,
    EXISTS (SELECT 1 FROM baseline_hosts WHERE baseline_hosts.ip = old_ip) AS is_baseline
FROM renamed"""
