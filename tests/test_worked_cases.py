"""End-to-end job tests on small synthetic inputs with hand-computed expected results."""

import logging
from dataclasses import replace
from datetime import timedelta

import pytest
from pyspark.sql import DataFrameWriter

from faultcast.cli import main
from faultcast.errors import MissingInputError
from faultcast.operators.features import window_features_strict
from faultcast.plans.preparation import prepare_series
from faultcast.plans.variants import backtest_daily_retraining, run_pointwise
from faultcast.queries import alerts, features, training
from faultcast.settings import LIGHT
from faultcast.sources.models import load_model, save_model
from faultcast.sources.results import read_results, write_results
from faultcast.sources.tables import get_schema_ddl, table_path
from tests.helpers import (
    RAW_SCHEMA,
    SimulatedCrash,
    bucket_start,
    crash_at_call,
    collect_sorted_tuples,
)


def write_tables(spark, data_dir, **tables) -> str:
    for name, rows in tables.items():
        spark.createDataFrame(rows, get_schema_ddl(name)).coalesce(1).write.parquet(
            table_path(data_dir, name)
        )
    return str(data_dir)


def build_readings(instance, values):
    return [
        (bucket_start(bucket).isoformat(), instance, "cpu", str(value))
        for bucket, value in enumerate(values)
    ]


@pytest.fixture(scope="module")
def logged(spark, tmp_path_factory) -> str:
    scores_by_server = {
        "begins": [0.1] + [0.6] * 8,
        "goes_on": [0.7] * 9,
        "quiet": [0.59, None, float("nan")],
        "short": [0.9],
    }
    rows = [
        (bucket_start(n), server, score, 0.6, "max_cpu", bucket_start(20))
        for server, scores in scores_by_server.items()
        for n, score in enumerate(scores)
    ]
    rows.append(
        (
            bucket_start(5) + timedelta(microseconds=250),
            "quiet",
            0.1,
            0.6,
            None,
            bucket_start(20),
        )
    )
    return write_tables(spark, tmp_path_factory.mktemp("logged"), score_log=rows)


def test_anomalous_rows_and_event_starts(spark, logged):
    expected = [("begins", bucket_start(n), 0.6) for n in range(1, 9)] + [
        ("goes_on", bucket_start(n), 0.7) for n in range(9)
    ]
    actual = collect_sorted_tuples(
        alerts.anomalous_rows(spark, logged), "instance", "t15", "anomaly_score"
    )
    assert actual == [*expected, ("short", bucket_start(0), 0.9)]
    event_starts = collect_sorted_tuples(
        alerts.latest_event_start(spark, logged), "server", "event_start"
    )
    assert event_starts == [("begins", 1), ("goes_on", 0), ("quiet", 0), ("short", 0)]


def test_result_sets_are_readable_only_after_complete_write(spark, logged, tmp_path):
    scores_df = alerts.flag_scores(spark, logged)
    output_dir = str(tmp_path)
    write_results(scores_df, output_dir)
    assert collect_sorted_tuples(
        read_results(spark, output_dir).scores, "server", "t15"
    ) == collect_sorted_tuples(scores_df, "server", "t15")
    with crash_at_call(DataFrameWriter, "csv", 2), pytest.raises(SimulatedCrash):
        write_results(scores_df.filter("server = 'quiet'"), output_dir)
    with pytest.raises(MissingInputError, match="did not finish"):
        read_results(spark, output_dir)
    write_results(scores_df, output_dir)
    write_results(scores_df, output_dir, with_events=False)
    assert read_results(spark, output_dir).events.isEmpty()


def test_alert_fires_on_eighth_consecutive_anomalous_bucket(spark, tmp_path):
    baseline_values = [20 + n * n % 11 / 5 for n in range(200)]
    fault_lengths = {"eight": 8, "healthy": 0, "nine": 9, "seven": 7}
    rows = [
        row
        for server, n in fault_lengths.items()
        for row in build_readings(server, baseline_values + [99] * n)
    ]
    data_dir = write_tables(
        spark, tmp_path, metric_samples=rows, baseline_hosts=[("healthy",)]
    )
    actual = collect_sorted_tuples(
        training.train_score_alert(spark, data_dir),
        "server",
        "sustained",
        "event_start",
        "resource",
    )
    assert actual == [
        ("eight", 1, 1, "CPU"),
        ("healthy", 0, 0, "NONE"),
        ("nine", 1, 0, "CPU"),
        ("seven", 0, 0, "NONE"),
    ]


def test_oversized_model_is_rejected_without_overwriting_existing_model(
    spark, small_fleet, tmp_path
):
    original_model = load_model(spark, small_fleet)
    save_model(spark, original_model, str(tmp_path))
    assert (
        main(
            [
                "train",
                table_path(small_fleet, "metric_samples"),
                str(tmp_path),
                "--tree-rows",
                "4096",
            ]
        )
        == 1
    )
    assert load_model(spark, str(tmp_path)).threshold == original_model.threshold


def test_pointwise_detection_writes_anomalies_and_logs_counts(spark, tmp_path, caplog):
    raw_df = spark.createDataFrame(build_readings("a", [*range(19), 500]), RAW_SCHEMA)
    with caplog.at_level(logging.INFO, "faultcast"):
        run_pointwise(raw_df, str(tmp_path), LIGHT)
    assert collect_sorted_tuples(
        spark.read.parquet(table_path(tmp_path, "anomalies")), "t15"
    ) == [(bucket_start(19),)]
    assert "1 buckets are anomalous and 19 are normal." in caplog.messages


def test_median_only_preparation_previews_five_buckets(spark, tmp_path, caplog):
    data_dir = write_tables(
        spark,
        tmp_path,
        metric_samples=build_readings("b", [4, 5, 6]) + build_readings("a", [1, "", 2]),
    )
    with caplog.at_level(logging.INFO, "faultcast"):
        features.preprocess_median_only(spark, data_dir)
    assert caplog.messages[0] == "Prepared metrics: ['cpu']"
    preview_rows = [
        (record.args[0], record.args[2]["cpu"]) for record in caplog.records[1:]
    ]
    assert preview_rows == [("a", 1), ("a", 4), ("a", 2), ("b", 4), ("b", 5)]


def test_extreme_value_does_not_drop_rows(spark):
    raw_df = spark.createDataFrame(
        build_readings("a", [1, 1, 1, 1, 1, 1e200, 1, 1, 1, 1]), RAW_SCHEMA
    )
    stddev_rows = collect_sorted_tuples(
        window_features_strict(prepare_series(raw_df), 4).long(), "t15", "win_std"
    )
    assert [stddev for _, stddev in stddev_rows] == [0, *[float("inf")] * 4, 0]


def test_backtest_trains_on_all_previous_days(spark):
    raw_df = spark.createDataFrame(
        build_readings("a", [n % 7 for n in range(96 * 12)]), RAW_SCHEMA
    )
    scored_df = backtest_daily_retraining(raw_df, None, replace(LIGHT, trees=8))
    assert collect_sorted_tuples(scored_df.groupBy("n_train").count()) == [
        (96 * day - 7, 96) for day in range(1, 12)
    ]
