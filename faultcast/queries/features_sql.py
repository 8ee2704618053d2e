"""DuckDB SQL equivalents of the queries in :mod:`faultcast.queries.features`."""

from faultcast.queries.samples_sql import GRID_CTE, HISTORY_CTE, IMPUTED_CTE, host


def rolling(window: int = 32) -> str:
    """Build the CTEs that derive ``rolling`` and ``features`` (one row per feature) from ``samples``."""
    return f"""{IMPUTED_CTE},
rolling AS MATERIALIZED (
    SELECT instance, t15, metric, value, row_number() OVER series - 1 AS bucket_no,
        CASE WHEN bucket_no >= {window - 1} THEN avg(value) OVER recent END AS win_mean,
        CASE WHEN bucket_no >= {window - 1} THEN max(value) OVER recent END AS win_max,
        CASE WHEN bucket_no >= {window - 1} THEN list_stddev_pop(list(value) OVER recent) ELSE 0 END AS win_std,
        (value - coalesce(lag(value, {window}) OVER series, first_value(value) OVER series))
            / greatest(least(bucket_no, {window}), 1) AS win_trend,
        value - lag(value) OVER series AS last_change
    FROM imputed
    WINDOW series AS (PARTITION BY instance, metric ORDER BY t15),
        recent AS (PARTITION BY instance, metric ORDER BY t15 ROWS {window - 1} PRECEDING)),
{FEATURES_CTE}"""


FEATURES_CTE = """
features AS (
    SELECT instance, t15, bucket_no, metric, unnest([1, 2, 3, 4]) AS statistic_no,
        unnest(['mean_', 'max_', 'std_', 'trend_']) || metric AS feature_name,
        unnest([win_mean, win_max, win_std, win_trend]) AS x
    FROM rolling)"""

# Align every bucket to the stored model's features: x is null during warm-up and 0 for a missing metric.
ALIGNED_FEATURES_CTE = """
aligned AS MATERIALIZED (
    SELECT instance, t15, bucket_no, feature_name, feature_no, center,
        CASE WHEN metric IS NULL THEN 0 ELSE features.x END AS x,
        coalesce(features.x, 0) AS raw_value, (raw_value - center) / spread AS scaled_value
    FROM (SELECT *, unnest((SELECT list(feature_name) FROM model_features)) AS feature_name
        FROM (SELECT DISTINCT instance, t15, bucket_no FROM rolling))
    JOIN model_features USING (feature_name)
    LEFT JOIN features USING (instance, t15, bucket_no, feature_name))"""

_IS_HEALTHY = f"{host('instance')} IN (SELECT ip FROM baseline_hosts)"

PREPROCESS_SERIES = f"""
WITH {HISTORY_CTE}, {IMPUTED_CTE} SELECT instance, t15, metric, {host('instance')} AS ip, value FROM imputed"""

PREVIEW_SERIES = f"""
WITH {HISTORY_CTE}, {IMPUTED_CTE}
SELECT instance, t15, metric, value FROM imputed QUALIFY dense_rank() OVER (ORDER BY instance, t15) <= 5"""

PREPROCESS_MEDIAN_ONLY = f"""
WITH {HISTORY_CTE}, {GRID_CTE}
SELECT instance, t15, metric, coalesce(observed, fleet_median) AS value, observed IS NULL AS is_filled
FROM cells JOIN (SELECT metric, median(value) AS fleet_median FROM means GROUP BY ALL) USING (metric)"""

WINDOW_FEATURES = f"""
WITH {HISTORY_CTE}, {rolling()} SELECT instance, t15, metric, win_mean, win_max, win_std, win_trend FROM rolling"""

WINDOW_FEATURES_STRICT = f"""
WITH {HISTORY_CTE}, {rolling()}
SELECT instance, t15, metric, win_mean, win_max, win_std * sqrt(32 / 31) AS win_std, win_trend, last_change
FROM rolling WHERE bucket_no >= 32"""

LATEST_FEATURES = f"""
WITH {HISTORY_CTE}, {rolling()}
SELECT instance, metric, t15, value, win_mean, win_max, win_std, win_trend
FROM rolling QUALIFY t15 = max(t15) OVER (PARTITION BY instance)"""

ELIGIBLE_INSTANCES = f"""
WITH {HISTORY_CTE}, {GRID_CTE}
SELECT instance, {host("instance")} AS ip, count(*) AS n_buckets, greatest(count(*) - 31, 0) AS n_training_rows
FROM grid WHERE {_IS_HEALTHY} GROUP BY instance"""

FIT_SCALER = f"""
WITH {HISTORY_CTE}, {rolling()}
SELECT feature_name, (row_number() OVER (ORDER BY statistic_no, metric) - 1)::INT AS feature_no, count(*) AS n_rows,
    avg(x) AS center,
    CASE WHEN stddev_pop(x) < 1e-9 * greatest(1, abs(avg(x))) THEN 1 ELSE stddev_pop(x) END AS spread
FROM features WHERE bucket_no >= 31 AND {_IS_HEALTHY} GROUP BY feature_name, statistic_no, metric"""

STANDARDIZE_FEATURES = f"""
WITH {HISTORY_CTE}, {rolling()}, {ALIGNED_FEATURES_CTE}
SELECT instance, t15, feature_name, feature_no, raw_value, scaled_value FROM aligned"""
