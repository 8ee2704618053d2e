"""Tests for execution plan properties that only matter on a large cluster."""

from __future__ import annotations

import re
from concurrent.futures import ThreadPoolExecutor, wait
from dataclasses import replace
from types import SimpleNamespace

import pytest
from pyspark.sql.functions import spark_partition_id

from faultcast import workspace
from faultcast.errors import InvalidInputError
from faultcast.operators.features import window_features
from faultcast.operators.flags import flag_log
from faultcast.plans import evaluation
from faultcast.plans.preparation import prepare_series
from faultcast.plans.variants import backtest_daily_retraining
from faultcast.queries import alerts, samples, training
from faultcast.settings import LIGHT
from faultcast.sources.tables import get_schema_ddl
from tests.helpers import get_physical_plan, collect_sorted_tuples


def largest_task_share(df) -> float:
    partition_sizes = [
        row["count"]
        for row in workspace.materialize(df)
        .groupBy(spark_partition_id())
        .count()
        .collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


def test_long_single_server_history_is_spread_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    history_df = spark.range(150_000).selectExpr(
        "timestamp_seconds(id * 900) AS t15", "'hot' AS server", "rand(1) AS x"
    )
    raw_df = history_df.selectExpr(
        "t15 AS timestamp_utc",
        "server AS instance",
        "IF(x < 0.5, 'cpu', 'mem') AS metric",
        "x AS value",
    )
    score_log_df = history_df.selectExpr(
        "t15", "server", "x AS anomaly_score", "0.1D AS threshold", "t15 AS scored_at"
    )
    assert largest_task_share(window_features(prepare_series(raw_df), 32).rows) < 0.3
    assert largest_task_share(flag_log(score_log_df)) < 0.3


def test_ninety_day_backtest_shuffles_only_feature_vectors_sampled_for_trees(
    spark, monkeypatch
):
    raw_df = spark.range(0, 90 * 96, 1, 1).selectExpr(
        "timestamp_seconds(id * 900) AS timestamp_utc",
        "'a' AS instance",
        "'cpu' AS metric",
        "rand(1) AS value",
    )
    shuffle_inputs = []

    def record_shuffles(action):
        def wrapper(df):
            shuffle_inputs.extend(
                re.findall(
                    r"\) Exchange\nInput \[\d+\]: \[(.*)\]",
                    re.sub(r"#\d+L?", "", get_physical_plan(df)),
                )
            )
            return action(df)

        return wrapper

    for name in ("checkpoint", "collect", "toArrow"):
        monkeypatch.setattr(
            type(raw_df), name, record_shuffles(getattr(type(raw_df), name))
        )
    train_counts = collect_sorted_tuples(
        backtest_daily_retraining(raw_df, None, replace(LIGHT, trees=4)), "n_train"
    )

    assert train_counts == [
        (day * 96 - (LIGHT.window - 1),) for day in range(1, 90) for _ in range(96)
    ]
    feature_shuffles = [
        set(columns.split(", ")) for columns in shuffle_inputs if "features" in columns
    ]
    assert feature_shuffles == [{"lot", "draw", "features"}] * 89


def test_training_is_deterministic_under_executor_loss(spark, small_fleet):
    expected = collect_sorted_tuples(training.train_detector(spark, small_fleet))
    spark_env = spark.sparkContext._jsc.sc().env()
    with ThreadPoolExecutor(1) as pool:
        training_future = pool.submit(
            lambda: collect_sorted_tuples(training.train_detector(spark, small_fleet))
        )
        for _ in range(40):
            # Simulate executor loss for the scheduler by removing all of the executor's shuffle output.
            spark_env.mapOutputTracker().removeOutputsOnExecutor(spark_env.executorId())
            wait([training_future], timeout=0.25)
    assert training_future.result() == expected


def test_metric_filter_is_pushed_down_to_scan(spark, small_fleet):
    assert re.search(
        r"PushedFilters: .*EqualTo\(metric,cpu_pct\)",
        get_physical_plan(samples.cpu_series(spark, small_fleet)),
    )


def test_samples_are_parsed_once_and_partially_aggregated_before_single_shuffle(
    spark, small_fleet
):
    plan = get_physical_plan(samples.bucket_means(spark, small_fleet))
    assert (plan.count(") Exchange"), plan.count("RLIKE(")) == (1, 1)
    assert "partial_sum" in plan and "Python" not in plan


def test_duplicates_and_old_rows_are_dropped_before_shuffles(spark, small_fleet):
    assert (
        len(
            re.findall(
                r"row_number\(\), \d+, Partial",
                get_physical_plan(alerts.latest_state(spark, small_fleet)),
            )
        )
        == 2
    )


@pytest.mark.parametrize(
    ("limit", "join"), [(10**6, "BroadcastHashJoin"), (5000, "SortMergeJoin")]
)
def test_lookup_table_is_broadcast_only_within_size_limit(
    spark, monkeypatch, limit, join
):
    monkeypatch.setattr(workspace, "MAX_BROADCAST_BYTES", limit)
    lookup_df = workspace.materialize_lookup(
        spark.range(10).selectExpr("id", "repeat('x', 1000) AS text")
    )
    assert join in get_physical_plan(spark.range(10**9).join(lookup_df, "id", "left"))


def test_checkpoints_use_shared_folder(spark):
    assert workspace.get_shared_folder(spark) == spark.conf.get("spark.checkpoint.dir")
    assert workspace.get_shared_folder(spark) in spark.sparkContext.getCheckpointDir()


def test_cluster_requires_checkpoint_dir():
    spark_context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(InvalidInputError, match="spark.checkpoint.dir"):
        workspace.get_shared_folder(
            SimpleNamespace(sparkContext=spark_context, conf={})
        )


def test_window_features_on_short_prepared_series_need_no_extra_shuffle(spark):
    raw_df = spark.range(9000).selectExpr(
        "timestamp_seconds(id DIV 9 * 900) AS timestamp_utc",
        "string(id % 9) AS instance",
        "IF(id % 7 = 0, 'net', 'cpu') AS metric",
        "sin(id) AS value",
    )
    series = prepare_series(raw_df.filter("value < 0.9"))
    unshuffled_df, shuffled_df = (
        window_features(input_series, 32).long()
        for input_series in (series, series.with_rows(series.rows))
    )
    assert "Exchange" not in get_physical_plan(
        unshuffled_df
    ) and "Exchange" in get_physical_plan(shuffled_df)
    assert collect_sorted_tuples(unshuffled_df) == collect_sorted_tuples(shuffled_df)


def create_single_day_samples(spark, n_rows):
    return spark.range(n_rows).selectExpr(
        "timestamp_seconds(id % 96 * 900) AS timestamp_utc",
        "string(id DIV 96) AS instance",
        "'cpu' AS metric",
        "1D AS value",
    )


def test_evaluation_scores_prepared_fleet_without_shuffle(spark, monkeypatch):
    plans = []
    original_label_scores = evaluation.label_scores
    monkeypatch.setattr(
        evaluation,
        "label_scores",
        lambda *args: plans.append(get_physical_plan(args[0]))
        or original_label_scores(*args),
    )
    raw_df = create_single_day_samples(spark, 192)
    incidents_df = spark.createDataFrame([], get_schema_ddl("incidents"))
    summary_df = evaluation.compare_settings(
        raw_df, None, incidents_df, {"light": replace(LIGHT, trees=4)}
    )
    assert collect_sorted_tuples(summary_df, "n_train", "n_positive", "n_negative") == [
        (178, 0, 178)
    ]
    assert not re.search(r"\) (Exchange|Sort|Window)|lambdafunction", plans[0])


def create_three_server_samples(spark):
    return spark.range(600).selectExpr(
        "timestamp_seconds(id DIV 6 * 900) AS timestamp_utc",
        "string(id % 3) AS instance",
        "IF(id % 2 = 0, 'net', 'cpu') AS metric",
        "sin(id) * (1 + id % 2) AS value",
    )
