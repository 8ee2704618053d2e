"""Tests for the monitoring cycle. The small set of export files is synthetic, and one file is intentionally malformed."""

from __future__ import annotations

from pathlib import Path

import pandas as pd
import pyarrow.parquet as pq
import pytest

from faultcast.errors import MissingInputError
from faultcast.plans import alerting, monitoring
from faultcast.plans.monitoring import read_runs, run_monitoring
from faultcast.plans.scoring import INSTANT
from faultcast.queries import scoring, scoring_sql
from faultcast.sources.alert_state import list_published_files
from faultcast.sources.tables import get_schema_ddl
from tests.helpers import (
    RAW_SCHEMA,
    SimulatedCrash,
    assert_same_rows,
    bucket_start,
    to_pandas,
    run_sql,
    crash_at_call,
    collect_sorted_tuples,
)

BUCKETS_PER_DAY = 96


def build_export_file(file_id, name, day, cpu_by_bucket):
    lines = (
        f"{bucket_start(bucket).isoformat()};a;cpu;{cpu_load}"
        for bucket, cpu_load in cpu_by_bucket.items()
    )
    return (
        file_id,
        name,
        bucket_start(day * BUCKETS_PER_DAY + file_id),
        "\n".join(["timestamp_utc;instance;metric;value", *lines]),
    )


# An alert starts, a corrected file retracts it, and then a second alert starts.
FILES = [
    build_export_file(1, "first", 0, {1: 99}),
    (2, "broken", bucket_start(5), 'no;"header'),
    build_export_file(3, "first", 1, {1: 10, 2: 10}),
    build_export_file(4, "second", 2, {3: 99}),
]
RUNS = [
    (bucket_start(0).date(), bucket_start(1), 1, 6),
    (bucket_start(BUCKETS_PER_DAY).date(), bucket_start(2), 0, 6),
    (bucket_start(2 * BUCKETS_PER_DAY).date(), bucket_start(3), 1, 7),
]


@pytest.fixture(scope="module")
def model(spark, tmp_path_factory):
    """Write a single-tree model that flags CPU load above 50 as anomalous and return its directory."""
    model_dir = tmp_path_factory.mktemp("stump")
    tables = {
        "model_features": [("max_cpu", 0, 0.0, 1.0)],
        "model_nodes": [
            (0, 1, "max_cpu", 50.0, 256),
            (0, 2, None, None, 255),
            (0, 3, None, None, 1),
        ],
        "model_settings": [
            ("threshold", 0.7),
            ("window_n", 1.0),
            ("percentile", 97.0),
            ("min_points", 1.0),
        ],
    }
    for name, rows in tables.items():
        pq.write_table(
            spark.createDataFrame(rows, get_schema_ddl(name)).toArrow(),
            model_dir / f"{name}.parquet",
        )
    return str(model_dir)


@pytest.fixture
def monitor(spark, model, tmp_path):
    def run(files, history=((bucket_start(0).isoformat(), "a", "cpu", "10"),)):
        inputs = spark.createDataFrame(
            list(history), RAW_SCHEMA
        ), spark.createDataFrame(files, get_schema_ddl("export_files"))
        counters_df = spark.createDataFrame(
            [("a", 5, None)], get_schema_ddl("event_counters")
        )
        runs_df = run_monitoring(
            spark, *inputs, model, str(tmp_path), counters_df, INSTANT
        )
        return collect_sorted_tuples(
            runs_df, "run_day", "t15", "event_start", "event_start_total"
        )

    return run


def test_crashes_within_and_between_runs_do_not_double_count_alerts(
    spark, monitor, tmp_path
):
    with crash_at_call(alerting, "publish_text"), pytest.raises(SimulatedCrash):
        monitor(FILES)
    with crash_at_call(monitoring, "add_deliveries", 2), pytest.raises(SimulatedCrash):
        monitor(FILES)
    assert read_runs(spark, str(tmp_path)).count() == 1
    assert monitor(FILES) == RUNS
    with crash_at_call(monitoring, "add_deliveries"):
        assert monitor(FILES) == RUNS
    published_text = "".join(
        Path(path).read_text()
        for path in list_published_files(spark, f"{tmp_path}/published")
    )
    assert 'ia_event_start_total{exported_instance="a"} 7.0\n' in published_text


def test_skips_day_without_samples_and_repeats_latest_run_for_backdated_file(monitor):
    assert monitor(FILES[1:3], history=()) == [
        (bucket_start(BUCKETS_PER_DAY).date(), bucket_start(2), 0, 5)
    ]
    assert monitor([*FILES[1:3], build_export_file(9, "late", 0, {3: 99})]) == [
        (bucket_start(BUCKETS_PER_DAY).date(), bucket_start(3), 1, 6)
    ]


def test_no_runs_without_deliveries(monitor):
    assert monitor([]) == []


def test_missing_model_fails_before_writing_output(spark, tmp_path):
    inputs = spark.createDataFrame([], RAW_SCHEMA), spark.createDataFrame(
        FILES, get_schema_ddl("export_files")
    )
    with pytest.raises(MissingInputError):
        run_monitoring(spark, *inputs, f"{tmp_path}/model", f"{tmp_path}/cycle")
    assert not any(tmp_path.iterdir())


def compute_expected_daily_alerts(fleet_dir: Path, work_dir: Path) -> pd.DataFrame:
    """Compute each day's alerts in SQL from the files delivered up to that day, accumulating the counters in Python."""
    for path in (*fleet_dir.glob("model_*"), fleet_dir / "metric_samples.parquet"):
        (work_dir / path.name).symlink_to(path)
    export_files = pq.read_table(fleet_dir / "export_files.parquet")
    runs = []
    counters_pdf = to_pandas(pq.read_table(fleet_dir / "event_counters.parquet"))
    totals = dict(zip(counters_pdf.server, counters_pdf.event_start_total))
    last_counted_t15 = dict(zip(counters_pdf.server, counters_pdf.last_t15))
    delivery_dates = to_pandas(
        export_files.select(["delivered_at"])
    ).delivered_at.dt.date
    for day in sorted(set(delivery_dates)):
        pq.write_table(
            export_files.filter(list(delivery_dates <= day)),
            work_dir / "export_files.parquet",
        )
        alerts_pdf = run_sql(scoring_sql.ALERTS_ON_HISTORY_AND_EXPORTS, str(work_dir))
        for row in alerts_pdf.itertuples():
            if (
                pd.isna(last_counted_t15.get(row.server))
                or last_counted_t15[row.server] < row.t15
            ):
                totals[row.server], last_counted_t15[row.server] = (
                    totals.get(row.server, 0) + row.event_start,
                    row.t15,
                )
        alerts_pdf.insert(0, "run_day", day)
        runs.append(alerts_pdf.assign(event_start_total=alerts_pdf.server.map(totals)))
    return pd.concat(runs)


def test_fleet_runs_match_sql_reference(spark, small_fleet, tmp_path):
    expected = compute_expected_daily_alerts(Path(small_fleet), tmp_path)
    assert expected.run_day.nunique() > 1
    assert_same_rows(scoring.monitor_deliveries(spark, small_fleet), expected)


def test_run_writes_compressed_result_sets(monitor, tmp_path):
    assert monitor(FILES[:1]) == RUNS[:1]
    assert {path.suffix for path in tmp_path.glob("results/*/part-*")} == {".gz"}
    assert (
        sum(len(pd.read_csv(path)) for path in tmp_path.glob("results/scores/part-*"))
        == 2
    )
