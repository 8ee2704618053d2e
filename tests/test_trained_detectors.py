"""Tests for training queries. Deterministic outputs must match exactly; scores must approximate an independently sampled reference forest."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from faultcast.queries import features_sql, samples_sql, training
from faultcast.queries.quality_sql import INCIDENT_JOIN_CONDITION, INCIDENTS_CTE
from tests.helpers import to_pandas, run_sql
from tests.plain_forest import compute_reference_scores, compute_reference_auc_ks

KEYS = ["instance", "t15"]


def build_feature_table(data_dir: str, window: int) -> pd.DataFrame:
    long_pdf = run_sql(
        f"WITH {samples_sql.HISTORY_CTE}, {features_sql.rolling(window)} SELECT * FROM features",
        data_dir,
    )
    return long_pdf.pivot(index=KEYS, columns="feature_name", values="x").sort_index()


def to_indexed_pandas(df) -> pd.DataFrame:
    return to_pandas(df).set_index(KEYS).sort_index()


def assert_calibrated(scored_pdf: pd.DataFrame) -> None:
    assert scored_pdf["threshold"].to_numpy() == pytest.approx(
        np.percentile(scored_pdf["anomaly_score"], 97), abs=1e-12
    )
    assert scored_pdf["is_anomaly"].equals(
        scored_pdf["anomaly_score"] >= scored_pdf["threshold"]
    )


@pytest.fixture(scope="module")
def features(small_fleet) -> pd.DataFrame:
    return build_feature_table(small_fleet, 32)


@pytest.fixture(scope="module")
def warm(features) -> pd.DataFrame:
    return features.dropna()


@pytest.fixture(scope="module")
def eligible(small_fleet) -> pd.Series:
    return run_sql(features_sql.ELIGIBLE_INSTANCES, small_fleet)["instance"]


@pytest.fixture(scope="module")
def healthy(warm, eligible) -> pd.DataFrame:
    return warm[warm.index.isin(eligible, level="instance")]


@pytest.fixture(scope="module")
def expected_scores(features, healthy) -> pd.Series:
    return pd.Series(
        compute_reference_scores(
            healthy.to_numpy(), features.fillna(0).to_numpy(), 500
        ),
        features.index,
    )


@pytest.fixture(scope="module")
def is_positive(small_fleet, warm) -> np.ndarray:
    incident_buckets_sql = f"""WITH {samples_sql.HISTORY_CTE}, {samples_sql.GRID_CTE}, {INCIDENTS_CTE}
        SELECT server, t15 FROM (SELECT instance AS server, t15 FROM grid) JOIN tickets ON {INCIDENT_JOIN_CONDITION}"""
    return warm.index.isin(
        pd.MultiIndex.from_frame(run_sql(incident_buckets_sql, small_fleet))
    )


def test_train_detector(spark, small_fleet, healthy, expected_scores):
    scored_pdf = to_indexed_pandas(training.train_detector(spark, small_fleet))
    assert scored_pdf.index.equals(healthy.index)
    assert (
        abs(scored_pdf["anomaly_score"] - expected_scores[healthy.index]).mean() < 0.01
    )
    assert_calibrated(scored_pdf)


def test_fit_isolation_forest(spark, small_fleet, healthy):
    nodes = to_pandas(training.fit_isolation_forest(spark, small_fleet))
    roots = nodes[nodes["node_no"] == 1]
    splits = nodes.dropna().set_index(["tree_id", "node_no"]).sort_index()
    assert sorted(roots["tree_id"]) == list(range(500))
    assert set(roots["n_rows"]) == {min(256, len(healthy))}
    assert nodes["feature_name"].isna().equals(nodes["cut"].isna())
    assert set(splits["feature_name"]) == set(healthy.columns[healthy.std() > 1e-7])
    children = nodes[nodes["node_no"] > 1]
    assert (
        children.groupby(["tree_id", children["node_no"] // 2])["n_rows"]
        .sum()
        .equals(splits["n_rows"])
    )


def test_train_score_alert(spark, small_fleet, healthy, expected_scores):
    alerts_pdf = (
        to_pandas(training.train_score_alert(spark, small_fleet))
        .set_index(["server", "t15"])
        .sort_index()
    )
    scores_by_server = expected_scores.groupby("instance")
    assert list(alerts_pdf.index) == list(scores_by_server.tail(1).index)
    assert list(alerts_pdf["n_buckets"]) == list(scores_by_server.size())
    assert (
        abs(
            alerts_pdf["anomaly_score"].to_numpy() - scores_by_server.last().to_numpy()
        ).mean()
        < 0.015
    )
    assert alerts_pdf["threshold"].to_numpy() == pytest.approx(
        np.percentile(expected_scores[healthy.index], 97), abs=0.02
    )
    is_inactive = alerts_pdf["sustained"] == 0
    assert (alerts_pdf["anomaly_score"] >= alerts_pdf["threshold"])[~is_inactive].all()
    assert is_inactive.equals(alerts_pdf["resource"] == "NONE") and is_inactive.equals(
        alerts_pdf["severity_value"] == 0
    )
    assert list(alerts_pdf["event_start"]) == list(alerts_pdf["event_start_total"])


def test_evaluate_detector_and_compare_settings(
    spark, small_fleet, warm, eligible, healthy, expected_scores, is_positive
):
    light_features_pdf = build_feature_table(small_fleet, 8).dropna()
    light_train_pdf = light_features_pdf[
        light_features_pdf.index.isin(eligible, level="instance")
    ]
    light_scores = pd.Series(
        compute_reference_scores(
            light_train_pdf.to_numpy(), light_features_pdf.to_numpy(), 500
        ),
        light_features_pdf.index,
    )
    comparison_pdf = to_pandas(
        training.compare_detector_settings(spark, small_fleet)
    ).set_index("setting")
    for setting, scores, train_pdf, percentile in [
        ("validated", expected_scores, healthy, 97),
        ("light", light_scores, light_train_pdf, 95),
    ]:
        row = comparison_pdf.loc[setting]
        expected_auc, expected_ks = compute_reference_auc_ks(
            scores[warm.index].to_numpy(), is_positive
        )
        assert (row.n_train, row.n_positive, row.n_negative) == (
            len(train_pdf),
            is_positive.sum(),
            (~is_positive).sum(),
        )
        assert row.threshold == pytest.approx(
            np.percentile(scores[train_pdf.index], percentile), abs=0.02
        )
        assert (row.roc_auc, row.ks) == (
            pytest.approx(expected_auc, abs=0.06),
            pytest.approx(expected_ks, abs=0.12),
        )
    evaluation_row = training.evaluate_detector(spark, small_fleet).first()
    assert evaluation_row.asDict() == comparison_pdf.loc["validated"].to_dict()


def test_detect_pointwise(spark, small_fleet):
    means_pdf = (
        run_sql(samples_sql.BUCKET_MEANS, small_fleet)
        .pivot(index=KEYS, columns="metric", values="value")
        .sort_index()
    )
    imputed_values = means_pdf.fillna(means_pdf.median()).to_numpy()
    scored_pdf = to_indexed_pandas(training.detect_pointwise(spark, small_fleet))
    assert scored_pdf.index.equals(means_pdf.index)
    assert (
        abs(
            scored_pdf["anomaly_score"]
            - compute_reference_scores(imputed_values, imputed_values, 500)
        ).mean()
        < 0.01
    )
    assert_calibrated(scored_pdf)


def test_per_server_detectors(spark, small_fleet, warm):
    train_pdf = warm.groupby("instance").filter(lambda group: len(group) >= 2)
    scored_pdf = to_indexed_pandas(training.per_server_detectors(spark, small_fleet))
    assert scored_pdf.index.equals(train_pdf.index)
    for instance, group in train_pdf.groupby("instance"):
        assert set(scored_pdf.loc[instance, "n_train"]) == {len(group)}
        expected = compute_reference_scores(group.to_numpy(), group.to_numpy(), 100)
        assert abs(scored_pdf.loc[instance, "anomaly_score"] - expected).mean() < 0.03
        assert_calibrated(scored_pdf.loc[instance])


def test_backtest_daily_retraining(spark, small_fleet, warm, healthy):
    scored_pdf = to_indexed_pandas(
        training.backtest_daily_retraining(spark, small_fleet)
    )
    n_expected = 0
    for day, day_pdf in warm.groupby(warm.index.get_level_values("t15").floor("D")):
        train_features = healthy[healthy.index.get_level_values("t15") < day].to_numpy()
        if len(train_features) >= 2:
            n_expected += len(day_pdf)
            expected = compute_reference_scores(
                train_features, np.vstack([train_features, day_pdf]), 300
            )
            day_scored_pdf = scored_pdf.loc[day_pdf.index]
            assert set(day_scored_pdf["n_train"]) == {len(train_features)}
            assert (
                abs(
                    day_scored_pdf["anomaly_score"] - expected[len(train_features) :]
                ).mean()
                < 0.02
            )
            assert day_scored_pdf["threshold"].to_numpy() == pytest.approx(
                np.percentile(expected[: len(train_features)], 97), abs=0.02
            )
    assert len(scored_pdf) == n_expected > 0
    assert scored_pdf["is_anomaly"].equals(
        scored_pdf["anomaly_score"] >= scored_pdf["threshold"]
    )


def test_refine_baseline(spark, small_fleet, warm):
    refined_pdf = to_indexed_pandas(training.refine_baseline(spark, small_fleet))
    assert refined_pdf.index.equals(warm.index)
    assert (
        refined_pdf["removed_in"]
        .notna()
        .equals(refined_pdf["anomaly_score"] > refined_pdf["cutoff"])
    )
    for iteration in (1, 2, 3):
        remaining_pdf = refined_pdf[~(refined_pdf["removed_in"] < iteration)]
        assert (remaining_pdf["removed_in"] == iteration).sum() == pytest.approx(
            len(remaining_pdf) / 100, abs=1
        )
    final_features = warm.loc[remaining_pdf.index].to_numpy()
    assert (
        abs(
            remaining_pdf["anomaly_score"]
            - compute_reference_scores(final_features, final_features, 500)
        ).mean()
        < 0.01
    )
    assert remaining_pdf["cutoff"].to_numpy() == pytest.approx(
        np.percentile(remaining_pdf["anomaly_score"], 99), abs=1e-12
    )
