"""Tests for rolling features, scaling and attribution."""

from __future__ import annotations

import numpy as np
import pandas as pd
import pytest

from faultcast.functions.timeline import QUARTER_HOURS, Timeline
from faultcast.operators.attribution import batch_means, with_dominant_feature
from faultcast.operators.features import (
    feature_names,
    get_source_metrics,
    window_features,
    window_features_strict,
)
from faultcast.operators.scaling import fit_scaler
from faultcast.operators.series import Series, column_of, union_series
from faultcast.workspace import spread
from tests.helpers import (
    assert_same_rows,
    bucket_start,
    get_physical_plan,
    collect_sorted_tuples,
)

STATISTICS = ("win_mean", "win_max", "win_std", "win_trend")


def create_series(spark, values, data_type="double", timeline=QUARTER_HOURS):
    rows = [
        ("a", bucket_start(bucket - 9), value) for bucket, value in enumerate(values)
    ]
    return Series.of(
        spark.createDataFrame(
            rows, f"instance string, t15 timestamp, {column_of('cpu')} {data_type}"
        ),
        ["cpu"],
        timeline,
    )


@pytest.mark.parametrize(
    ("variant", "window", "expected"),
    [
        (window_features, 1, [(80, 80, 0, 0), (82, 82, 0, 2), (85, 85, 0, 3)]),
        (
            window_features,
            2,
            [(None, None, 0, 0), (81, 82, 1, 2), (83.5, 85, 1.5, 2.5)],
        ),
        (
            window_features,
            3,
            [(None, None, 0, 0), (None, None, 0, 2), (82.3333, 85, 2.0548, 2.5)],
        ),
        (window_features_strict, 2, [(83.5, 85, 2.1213, 2.5)]),
        (window_features_strict, 1, []),
    ],
)
def test_worked_example_with_integer_readings(spark, variant, window, expected):
    rows = collect_sorted_tuples(
        variant(create_series(spark, [80, 82, 85], "bigint"), window).long(),
        "t15",
        *STATISTICS,
    )
    assert [row[1:] for row in rows] == [
        pytest.approx(row, abs=1e-4) for row in expected
    ]


@pytest.mark.parametrize(
    ("window", "block_buckets", "holes"),
    [(32, 7, ()), (7, 16, ()), (9, 4096, ()), (8, 5, (0, 1, 30, 44))],
)
def test_features_match_pandas_reference(spark, window, block_buckets, holes):
    values = pd.Series(1e6 + np.random.default_rng(window).normal(size=70))
    values[list(holes)] = np.nan
    rolling = values.rolling(window)
    expected = pd.DataFrame(
        {
            "t15": pd.Series(
                [bucket_start(bucket - 9) for bucket in values.index],
                dtype="datetime64[us, UTC]",
            ),
            "win_mean": rolling.apply(np.mean),
            "win_max": rolling.max(),
            "win_std": rolling.apply(np.std).fillna(0),
            "win_trend": values.diff().rolling(window, min_periods=1).mean().fillna(0),
        }
    )
    series = create_series(
        spark,
        values.astype(object).where(values.notna(), None),
        timeline=Timeline(block_buckets=block_buckets),
    )
    assert_same_rows(
        window_features(series, window).long().select("t15", *STATISTICS), expected
    )


def test_constant_window_has_exactly_zero_std_after_spike(spark):
    features_df = window_features(
        create_series(spark, [1e9, 0.3] + [0.1] * 40), 32
    ).long()
    assert [
        std for _, std in collect_sorted_tuples(features_df, "t15", "win_std")[33:]
    ] == [0.0] * 9


def test_feature_order_is_by_statistic_then_code_point():
    names = feature_names(["mem", "CPU", "cpu_"])
    assert names[:4] == ["mean_CPU", "mean_cpu_", "mean_mem", "max_CPU"]
    assert get_source_metrics([*names, "median_net", "max_"]) == ["CPU", "cpu_", "mem"]


def test_vectors_conform_to_a_feature_list(spark):
    vectors_df = window_features(create_series(spark, [1.0, 4.0]), 2).vectors(
        ["trend_cpu", "max_CPU", "mean_cpu", "nonsense"]
    )
    assert [
        features for _, features in collect_sorted_tuples(vectors_df, "t15", "features")
    ] == [[0, 0, None, 0], [3, 0, 2.5, 0]]


def test_scaler_uses_population_std_and_unit_scale_for_constant_features(spark):
    scaler, n_rows = fit_scaler(
        spark.createDataFrame(
            [([x, 0.1],) for x in (1.0, 2.0, 3.0)], "features array<double>"
        ),
        "ab",
    )
    assert (n_rows, scaler.centers, scaler.spreads) == (
        3,
        pytest.approx((2, 0.1)),
        pytest.approx((0.816497, 1)),
    )
    unseen_df = spark.createDataFrame(
        [([3.0, 5.1],), ([None, 0.1],)], "features array<double>"
    )
    assert [row[0] for row in unseen_df.select(scaler.scale()).collect()] == [
        pytest.approx([1.224745, 5]),
        pytest.approx([-2.44949, 0]),
    ]


def test_dominant_feature_skips_nulls_and_breaks_ties_by_order(spark):
    rows = [(1, [-2.0, 2.0, None]), (2, [None, None, None]), (3, [None, 1.0, -9.0])]
    vectors_df, n_rows, means = batch_means(
        spark.createDataFrame(rows, "id int, features array<double>"), 3
    )
    assert (n_rows, means) == (3, pytest.approx([-2 / 3, 1, -3]))
    attributed_df = with_dominant_feature(
        vectors_df, ["max_cpu", "max_disk", "max_mem"], [0, 0, 0]
    )
    assert collect_sorted_tuples(
        attributed_df, "id", "dominant_metric", "deviation", "resource"
    ) == [
        (1, "max_cpu", -2, "CPU"),
        (2, None, None, "OTHER"),
        (3, "max_mem", -9, "MEMORY"),
    ]


def test_union_matches_columns_by_name(spark):
    union_df = union_series(
        {
            "old": spark.sql("SELECT 1 AS a, 2 AS b"),
            "new": spark.sql("SELECT 3 AS c, 4 AS a"),
        }
    )
    assert collect_sorted_tuples(union_df, "origin", "a", "b", "c") == [
        ("new", 4, None, 3),
        ("old", 1, 2, None),
    ]


def test_features_are_independent_of_arrow_batch_size_and_avoid_window_operator(
    spark, setting
):
    values = np.random.default_rng(0).normal(size=60).tolist()
    rows = [
        ("abc"[n // 25], bucket_start(n), None if n % 13 == 0 else value)
        for n, value in enumerate(values)
    ]
    schema = f"instance string, t15 timestamp, {column_of('cpu')} double"
    series = Series.of(spark.createDataFrame(rows, schema), ["cpu"])
    expected = collect_sorted_tuples(window_features(series, 8).long())
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "3")
    assert collect_sorted_tuples(window_features(series, 8).long()) == expected
    assert ") Window" not in get_physical_plan(window_features(series, 8).rows)


def test_strict_features_match_pandas_across_batches_and_avoid_window_operator(
    spark, setting
):
    setting("spark.sql.execution.arrow.maxRecordsPerBatch", "7")
    values = pd.Series(np.random.default_rng(1).normal(size=70))
    rolling, diffs = values.rolling(32), values.diff()
    expected = np.c_[
        rolling.mean(), rolling.max(), rolling.std(), diffs.rolling(32).mean(), diffs
    ][32:]
    strict_df = window_features_strict(create_series(spark, values), 32).long()
    assert np.array(
        [
            row[1:]
            for row in collect_sorted_tuples(
                strict_df, "t15", *STATISTICS, "win_change"
            )
        ]
    ) == pytest.approx(expected)
    assert ") Window" not in get_physical_plan(strict_df)


def test_long_format_avoids_per_row_structs(spark):
    long_df = window_features_strict(create_series(spark, [1.0, 2.0, 4.0]), 2).long()
    assert collect_sorted_tuples(
        long_df, "metric", "value", "win_mean", "win_change"
    ) == [("cpu", 4, 3, 2)]
    assert "struct(" not in get_physical_plan(long_df)


def test_partition_count_rounds_up_to_multiple_of_parallelism(spark):
    parallelism = spark.sparkContext.defaultParallelism
    assert (
        spread(spark.range(1), parallelism * 1_000_000 + 1, "id").rdd.getNumPartitions()
        == 2 * parallelism
    )
