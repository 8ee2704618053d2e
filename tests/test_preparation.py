"""Tests for cleaning, time grid construction and imputation."""

from __future__ import annotations

import random

import pandas as pd
import pytest

from faultcast.errors import InvalidInputError
from faultcast.functions.timeline import Timeline
from faultcast.operators import grid
from faultcast.operators.buckets import bucket_means, load_series
from faultcast.operators.cleaning import clean
from faultcast.operators.imputation import FillRules, impute
from faultcast.plans.preparation import (
    prepare_series,
    run_cleaning,
    run_exploration,
    run_preparation,
)
from tests.helpers import (
    RAW_SCHEMA,
    assert_same_rows,
    bucket_start,
    get_physical_plan,
    collect_sorted_tuples,
)

# Synthetic data; the last five lines are intentionally malformed.
SAMPLE_FILE = """timestamp_utc;instance;metric;value
2026-01-01T00:00:00Z;10.0.0.1:9100;cpu_pct;10
2026-01-01T00:14:59Z;10.0.0.1:9100;cpu_pct;20
2026-01-01T00:15:00Z;10.0.0.1:9100;mem_pct;40
2026-01-01T00:15:00Z;10.0.0.1:9100;disk_pct_C:;70
2026-01-01T00:45:00Z;10.0.0.1:9100;cpu_pct;30
2026-01-01T00:45:00Z;10.0.0.1:9100;mem_pct;60
2026-01-01T00:45:00Z;10.0.0.1:9100;net_mbps;1
2026-01-01T00:00:00Z;10.0.0.2:9100;cpu_pct;50
2026-01-01T00:00:00Z;10.0.0.2:9100;net_mbps;4
2026-01-01T00:00:00Z;10.0.0.3:9100;mem_pct;80
2026-01-01T00:30:00Z;10.0.0.3:9100;mem_pct;90
not-a-date;10.0.0.1:9100;cpu_pct;99
2026-01-01T00:30:00Z;10.0.0.1:9100;only_in_bad_rows;abc
2026-01-01T00:30:00Z;10.0.0.1:9100;cpu_pct;NaN
2026-01-01T00:30:00Z;;cpu_pct;5
2026-01-01T00:30:00Z;10.0.0.1:9100;;5
"""


@pytest.fixture
def sample_file(tmp_path) -> str:
    (tmp_path / "samples.csv").write_text(SAMPLE_FILE)
    return str(tmp_path / "samples.csv")


def test_fill_rules_apply_sequentially(spark, sample_file, tmp_path):
    for _ in range(2):
        processed_df = run_preparation(spark, sample_file, str(tmp_path))
    rows = processed_df.orderBy("instance", "t15").collect()
    assert {tuple(sorted(row.metrics)) for row in rows} == {
        ("cpu_pct", "disk_pct_C:", "mem_pct", "net_mbps")
    }
    assert [
        (row.ip, *(value for _, value in sorted(row.metrics.items()))) for row in rows
    ] == [
        ("10.0.0.1", 15, 0, 40, 2.5),
        ("10.0.0.1", 15, 70, 40, 2.5),
        ("10.0.0.1", 15, 0, 40, 2.5),
        ("10.0.0.1", 30, 0, 60, 1),
        ("10.0.0.2", 50, 0, 60, 4),
        ("10.0.0.3", 15, 0, 80, 2.5),
        ("10.0.0.3", 15, 0, 80, 2.5),
        ("10.0.0.3", 15, 0, 90, 2.5),
    ]
    stored_pdf = pd.concat(
        pd.read_parquet(part)
        for part in sorted((tmp_path / "processed.parquet").glob("part-*"))
    )
    assert stored_pdf.set_index(["instance", "t15"]).index.is_monotonic_increasing


def test_cleaning_accounts_for_every_row_and_rerun_overwrites_both_tables(
    spark, sample_file, tmp_path
):
    for _ in range(2):
        valid_df, rejected_df = run_cleaning(
            spark, sample_file, str(tmp_path / "cleaned")
        )
    assert (valid_df.count(), bucket_means(valid_df).count()) == (11, 10)
    reasons = [reason for (reason,) in collect_sorted_tuples(rejected_df, "reason")]
    assert reasons == [
        "bad_timestamp",
        "bad_value",
        "bad_value",
        "missing_instance",
        "missing_metric",
    ]


def test_cleaning_does_not_overwrite_unrelated_files(spark, sample_file, tmp_path):
    (tmp_path / "kept.parquet").write_text("someone else's file")
    with pytest.raises(InvalidInputError, match="not overwritten"):
        run_cleaning(spark, sample_file, str(tmp_path))
    assert (tmp_path / "kept.parquet").is_file()


def test_exploration_lists_instance_and_metric_names(spark, sample_file, tmp_path):
    summary_df = run_exploration(spark, sample_file, str(tmp_path))
    assert collect_sorted_tuples(
        summary_df, "metric", "n_samples", "n_instances", "p50"
    )[:2] == [("", 11, 3, 40), ("cpu_pct", 4, 2, 25)]
    names_df = spark.read.parquet(str(tmp_path / "names.parquet"))
    assert collect_sorted_tuples(names_df.groupBy("column_name").count()) == [
        ("instance", 3),
        ("metric", 4),
    ]


def test_cleaning_accepts_typed_samples(spark):
    rows = [
        (bucket_start(0), " a", "cpu", 1.5),
        (bucket_start(0), "a", "cpu", float("nan")),
        (None, "a", "cpu", 1.0),
    ]
    typed_df = spark.createDataFrame(
        rows, "timestamp_utc timestamp, instance string, metric string, value double"
    )
    assert collect_sorted_tuples(clean(typed_df)) == [
        (bucket_start(0), "a", "cpu", 1.5)
    ]


def test_fill_rules_are_configurable(spark):
    raw_df = spark.createDataFrame(
        [(bucket_start(n).isoformat(), "a", "disk", str(70 + n)) for n in (0, 2)],
        RAW_SCHEMA,
    )
    forward_filled = prepare_series(
        raw_df, rules=FillRules(zero_words=(), carry_words=("disk",))
    )
    assert collect_sorted_tuples(forward_filled.long(), "t15", "value") == [
        (bucket_start(0), 70),
        (bucket_start(1), 70),
        (bucket_start(2), 72),
    ]


def test_excludes_metrics_found_only_in_invalid_rows(spark):
    rows = [("broken", "a", f"junk {n}", "1") for n in range(100)] + [
        (bucket_start(0).isoformat(), "a", "cpu", "1")
    ]
    assert collect_sorted_tuples(
        load_series(spark.createDataFrame(rows, RAW_SCHEMA)).long(), "metric"
    ) == [("cpu",)]


@pytest.mark.parametrize("block_buckets", [1, 5, 4096])
def test_imputation_matches_pandas_reference_for_any_block_size(spark, block_buckets):
    rng = random.Random(block_buckets)
    readings = [
        (bucket_start(bucket), instance, metric, float(rng.randrange(100)))
        for instance, density in {"dense": 0.8, "sparse": 0.06, "tiny": 0.015}.items()
        for metric in ("cpu", "CPU", "mem", "disk", "net")
        for bucket in range(-30, 30)
        if rng.random() < density
    ]
    wide_pdf = pd.DataFrame(
        readings, columns=["t15", "instance", "metric", "value"]
    ).pivot(index=["instance", "t15"], columns="metric", values="value")
    wide_pdf = pd.concat(
        {
            name: group.droplevel(0).asfreq("15min")
            for name, group in wide_pdf.groupby("instance")
        },
        names=["instance"],
    )
    forward_filled_pdf = wide_pdf[["cpu", "CPU", "mem"]].groupby("instance").ffill()
    wide_pdf = (
        wide_pdf.fillna({"disk": 0})
        .fillna(forward_filled_pdf)
        .fillna(forward_filled_pdf.groupby("instance").transform("median"))
    )
    expected = wide_pdf.fillna(wide_pdf.median()).stack().rename("value").reset_index()

    raw_df = spark.createDataFrame(
        readings,
        "timestamp_utc timestamp, instance string, metric string, value double",
    )
    series = impute(load_series(raw_df, timeline=Timeline(block_buckets=block_buckets)))
    assert_same_rows(series.long(), expected.astype({"t15": "datetime64[us, UTC]"}))


@pytest.mark.parametrize(
    ("batch_rows", "hashes_collide"), [(3, False), (10_000, False), (7, True)]
)
def test_short_series_imputation_avoids_windows_and_matches_blockwise_result(
    spark, setting, monkeypatch, batch_rows, hashes_collide
):
    rng = random.Random(5)
    rows = [
        (
            bucket_start(bucket).isoformat(),
            f"server {server_id}",
            metric,
            str(rng.gauss(50, 20)),
        )
        for server_id in range(12)
        for metric in ("cpu", "mem", "disk", "net")
        for bucket in rng.sample(range(-20, 20), rng.choice([0, 1, 2, 9]))
    ]
    raw_df = spark.createDataFrame(
        [*rows, (bucket_start(0).isoformat(), "brief", "net", "1")], RAW_SCHEMA
    )
    blockwise_rows = collect_sorted_tuples(
        impute(load_series(raw_df, timeline=Timeline(block_buckets=8))).long()
    )

    setting("spark.sql.execution.arrow.maxRecordsPerBatch", str(batch_rows))
    monkeypatch.setattr(grid, "_BATCH_ROWS", 100, raising=False)
    if hashes_collide:
        monkeypatch.setattr(grid.F, "xxhash64", grid.F.length)
    plans = []
    original_checkpoint = type(raw_df).checkpoint
    monkeypatch.setattr(
        type(raw_df),
        "checkpoint",
        lambda df: plans.append(get_physical_plan(df)) or original_checkpoint(df),
    )
    assert collect_sorted_tuples(impute(load_series(raw_df)).long()) == blockwise_rows
    assert plans[1].count(") Exchange") == 1 and ") Window" not in plans[1]
