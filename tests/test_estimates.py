"""Tests that approximations stay within their error bounds and ranking metrics match the reference."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from faultcast.operators.profiling import compute_hourly_activity
from faultcast.operators.ranking import RankingMetrics, approximate_auc_ks
from faultcast.queries import features, quality, quality_sql, samples, samples_sql
from tests.helpers import assert_same_rows, to_pandas, run_sql
from tests.plain_forest import compute_reference_auc_ks

LABELLED_SCHEMA = "anomaly_score double, is_positive boolean"


@pytest.fixture(scope="module")
def readings(medium_fleet) -> pd.DataFrame:
    return run_sql(samples_sql.CLEAN_SAMPLES, medium_fleet)


def assert_within_rank_error(
    values: pd.Series, estimate: float, quantile: float, rank_error: float
) -> None:
    assert (values < estimate).sum() <= (quantile + rank_error) * len(values) + 1
    assert (values <= estimate).sum() >= (quantile - rank_error) * len(values) - 1
    assert values.min() <= estimate <= values.max()


def test_approx_daily_quartiles_are_within_rank_error(spark, medium_fleet, readings):
    actual = to_pandas(samples.approx_metric_quartiles(spark, medium_fleet)).set_index(
        ["metric", "utc_day"]
    )
    groups = readings.groupby(["metric", readings["timestamp_utc"].dt.date])["value"]
    assert len(actual) == groups.ngroups
    for key, values in groups:
        row = actual.loc[key]
        assert (row.n_samples, row.min_value, row.max_value) == (
            len(values),
            values.min(),
            values.max(),
        )
        for quantile, estimate in {0.25: row.p25, 0.5: row.p50, 0.75: row.p75}.items():
            assert_within_rank_error(values, estimate, quantile, 0.01)


def test_approx_active_series_counts_are_within_tolerance(
    spark, medium_fleet, readings
):
    actual = to_pandas(samples.approx_active_series(spark, medium_fleet)).set_index(
        "utc_hour"
    )
    groups = readings.groupby(readings["timestamp_utc"].dt.floor("h"))
    assert len(actual) == groups.ngroups
    for hour, rows in groups:
        exact = (
            rows["instance"].nunique(),
            len(rows.drop_duplicates(["instance", "metric"])),
        )
        assert actual.loc[hour, "n_samples"] == len(rows)
        assert tuple(actual.loc[hour, ["n_instances", "n_series"]]) == pytest.approx(
            exact, rel=0.05, abs=2
        )


def test_distinct_counts_ignore_duplicates_and_row_order(spark):
    samples_df = spark.range(30_000, numPartitions=1).selectExpr(
        "timestamp_seconds(0) AS timestamp_utc",
        "string(id % 10000) AS instance",
        "string(id % 3) AS metric",
    )
    original, duplicated = (
        compute_hourly_activity(df).first()
        for df in (samples_df, samples_df.union(samples_df).repartition(5))
    )
    assert original[2:] == duplicated[2:] == pytest.approx((10_000, 30_000), rel=0.03)


def test_approx_score_thresholds_are_within_rank_error(spark, medium_fleet):
    is_healthy = f"{samples_sql.host('server')} IN (SELECT ip FROM baseline_hosts)"
    scores = run_sql(f"{quality_sql.LABELLED_SCORES} WHERE {is_healthy}", medium_fleet)[
        "anomaly_score"
    ]
    actual = (
        quality.approx_score_threshold(spark, medium_fleet).orderBy("pct").collect()
    )
    assert [(row.pct, row.n_scores) for row in actual] == [
        (pct, len(scores)) for pct in (95, 97, 99)
    ]
    for row in actual:
        assert_within_rank_error(scores, row.threshold, row.pct / 100, 0.001)


def test_approx_medians_affect_only_final_imputation_fallback(spark, medium_fleet):
    actual = to_pandas(features.approx_median_impute(spark, medium_fleet))
    exact_sql = f"""WITH {samples_sql.HISTORY_CTE}, {samples_sql.IMPUTED_CTE}
        SELECT instance, t15, metric, from_instance AS value FROM imputed"""
    masked = actual.assign(value=actual["value"].mask(actual["is_estimated"])).drop(
        columns="is_estimated"
    )
    assert_same_rows(masked, run_sql(exact_sql, medium_fleet))
    for metric, estimated_rows in actual[actual["is_estimated"]].groupby("metric"):
        (estimate,) = estimated_rows["value"].unique()
        assert_within_rank_error(
            masked.loc[masked["metric"] == metric, "value"].dropna(),
            estimate,
            0.5,
            0.001,
        )


def test_approx_daily_auc_ks_match_reference(spark, medium_fleet):
    labelled = run_sql(quality_sql.LABELLED_SCORES, medium_fleet)
    actual = to_pandas(quality.approx_auc_ks(spark, medium_fleet)).set_index("utc_day")
    groups = labelled.groupby(labelled["t15"].dt.date)
    assert len(actual) == groups.ngroups
    for day, rows in groups:
        row = actual.loc[day]
        is_positive = rows["is_positive"].to_numpy()
        exact = (
            compute_reference_auc_ks(rows["anomaly_score"].to_numpy(), is_positive)
            if is_positive.any()
            else (np.nan, np.nan)
        )
        assert (row.n_positive, row.n_negative) == (
            is_positive.sum(),
            (~is_positive).sum(),
        )
        assert (row.roc_auc, row.ks) == pytest.approx(exact, abs=0.003, nan_ok=True)


@pytest.mark.parametrize(
    "squeeze",
    [lambda x: x, lambda x: 0.5 + 1e-9 * x, np.round],
    ids=["spread", "crowded", "tied"],
)
def test_auc_ks_are_accurate_regardless_of_score_range(spark, squeeze):
    is_positive = np.arange(3000) % 7 == 0
    scores = squeeze(np.random.default_rng(2).normal(is_positive))
    rows = list(zip(scores.tolist(), is_positive.tolist()))
    labelled_df = spark.createDataFrame(rows, LABELLED_SCHEMA).selectExpr(
        "*", "1 AS day"
    )
    exact = RankingMetrics(labelled_df).summary().first()
    estimate = approximate_auc_ks(labelled_df, ["day"]).first()
    assert (exact.roc_auc, exact.ks) == pytest.approx(
        compute_reference_auc_ks(scores, is_positive)
    )
    assert (estimate.roc_auc, estimate.ks) == pytest.approx(
        (exact.roc_auc, exact.ks), abs=0.003
    )


def test_ranking_metrics_match_worked_example_across_range_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    rows = [
        (0.1, False),
        (0.35, False),
        (0.4, False),
        (0.7, False),
        (0.4, True),
        (0.8, True),
        (None, True),
        (np.nan, False),
    ]
    ranking = RankingMetrics(spark.createDataFrame(rows, LABELLED_SCHEMA))
    assert tuple(ranking.summary().first()) == (2, 4, 0.8125, 0.5, 0.35)
    expected_points = [
        (1, 0.8, 1, 0),
        (2, 0.7, 1, 1),
        (3, 0.4, 2, 2),
        (4, 0.35, 2, 3),
        (5, 0.1, 2, 4),
    ]
    assert sorted(row[:4] for row in ranking.curve().collect()) == expected_points


def test_auc_ks_are_null_for_single_class(spark):
    labelled_df = spark.createDataFrame(
        [(0.1, False), (0.2, False)], LABELLED_SCHEMA
    ).selectExpr("*", "1 AS day")
    assert tuple(RankingMetrics(labelled_df).summary().first()) == (
        0,
        2,
        None,
        None,
        None,
    )
    assert tuple(approximate_auc_ks(labelled_df, ["day"]).first()) == (
        1,
        0,
        2,
        None,
        None,
    )
