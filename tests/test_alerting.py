"""Tests for the alerting job, its event counters and its Prometheus output."""

from __future__ import annotations

from pathlib import Path

import pytest

from faultcast.errors import MissingInputError
from faultcast.operators.alerts import FAMILIES, enrich_alerts, latest_event_starts
from faultcast.operators.flags import flag_log, score_table
from faultcast.plans.alerting import run_alerting, run_backfill
from faultcast.queries import alerts, alerts_sql
from faultcast.sources.alert_state import CounterStore, list_published_files
from faultcast.sources.results import read_results, write_results
from faultcast.sources.store import Store
from faultcast.sources.tables import read_table, get_schema_ddl
from tests.helpers import (
    SimulatedCrash,
    assert_same_rows,
    bucket_start,
    run_sql,
    crash_at_call,
    collect_sorted_tuples,
)


@pytest.fixture(scope="module")
def results(spark, awkward_fleet, tmp_path_factory) -> str:
    results_dir = str(tmp_path_factory.mktemp("results"))
    write_results(alerts.flag_scores(spark, awkward_fleet), results_dir)
    return results_dir


def read_published_lines(spark, publish_dir) -> list[str]:
    return "".join(
        Path(path).read_bytes().decode()
        for path in list_published_files(spark, str(publish_dir))
    ).split("\n")[:-1]


def test_results_round_trip_edge_case_names_and_scores(spark, tmp_path):
    names = [
        "",
        " padded\t",
        'a,"b"',
        "line\r\nbreak",
        "cr\r",
        "back\\",
        '\\"',
        "#note",
        "null",
        "\ufeffñ",
        '""',
        "x" * 5000,
    ]
    rows = [
        (bucket_start(0), name, score, 1 / 3, name or None, bucket_start(1))
        for name, score in zip(names, [None, 1e-7, 0.1 + 0.2] * 4)
    ]
    scores_df = score_table(
        flag_log(spark.createDataFrame(rows, get_schema_ddl("score_log")))
    )
    write_results(scores_df, str(tmp_path))
    assert collect_sorted_tuples(
        read_results(spark, str(tmp_path)).scores
    ) == collect_sorted_tuples(scores_df)


def test_enrichment_with_and_without_an_event(spark):
    state_rows = [
        ("calm", 0.9, False),
        ("known", 0.7, True),
        ("no event", 0.85, True),
        ("no score", None, True),
    ]
    event_rows = [
        ("calm", bucket_start(0), "max_cpu", "HIGH"),
        ("known", bucket_start(-1), "max_mem", "LOW"),
        ("known", bucket_start(0), "max_cpu", "HIGH"),
    ]
    enriched_df = enrich_alerts(
        spark.createDataFrame(
            [(bucket_start(0), *row) for row in state_rows],
            "t15 timestamp, server string, anomaly_score double, is_sustained boolean",
        ),
        spark.createDataFrame(
            event_rows,
            "server string, t15 timestamp, dominant_metric string, severity string",
        ),
    )
    assert collect_sorted_tuples(enriched_df.drop("t15")) == [
        ("calm", 0.9, 0, "NONE", "NONE", 0),
        ("known", 0.7, 1, "CPU", "HIGH", 3),
        ("no event", 0.85, 1, "NONE", "CRITICAL", 4),
        ("no score", 0.0, 1, "NONE", "LOW", 1),
    ]


def test_event_start_requires_previous_non_sustained_row(spark):
    histories = {
        "begins": [1, 0, 1],
        "goes on": [0, 1, 1],
        "one row": [1],
        "over": [1, 0],
    }
    rows = [
        (server, bucket_start(n), bool(flag))
        for server, flags in histories.items()
        for n, flag in enumerate(flags)
    ]
    starts_df = latest_event_starts(
        spark.createDataFrame(
            rows, "server string, t15 timestamp, is_sustained boolean"
        )
    )
    assert collect_sorted_tuples(starts_df, "server", "event_start") == [
        ("begins", 1),
        ("goes on", 0),
        ("one row", 0),
        ("over", 0),
    ]


@pytest.mark.parametrize(
    "commit_no",
    [1, 2],
    ids=["before the counters are saved", "before the text is published"],
)
def test_reruns_after_crash_do_not_double_count_alerts(
    spark, awkward_fleet, results, tmp_path, commit_no
):
    job_dirs = results, str(tmp_path / "counters"), str(tmp_path / "published")
    CounterStore(spark, job_dirs[1]).save(
        read_table(spark, awkward_fleet, "event_counters")
    )
    with crash_at_call(Store, "commit", commit_no), pytest.raises(SimulatedCrash):
        run_alerting(spark, *job_dirs)
    with pytest.raises(MissingInputError):
        list_published_files(spark, job_dirs[2])
    for _ in range(2):
        assert_same_rows(
            run_alerting(spark, *job_dirs),
            run_sql(alerts_sql.EXPORT_ALERTS, awkward_fleet),
        )
    assert_same_rows(
        CounterStore(spark, job_dirs[1]).load(),
        run_sql(alerts_sql.MERGE_EVENT_COUNTERS, awkward_fleet),
    )


def test_backfill_is_idempotent(spark, awkward_fleet, tmp_path):
    first_df, second_df = (
        run_backfill(read_table(spark, awkward_fleet, "score_log"), str(tmp_path))
        for _ in range(2)
    )
    assert (
        not first_df.filter("n_added > 1").isEmpty()
        and second_df.filter("n_added > 0").isEmpty()
    )
    assert collect_sorted_tuples(first_df.drop("n_added")) == collect_sorted_tuples(
        second_df.drop("n_added")
    )


def test_alerting_before_scoring_fails(spark, tmp_path):
    with pytest.raises(MissingInputError, match="Run scoring first"):
        run_alerting(
            spark,
            *(str(tmp_path / name) for name in ("results", "counters", "published")),
        )
    assert not list(tmp_path.iterdir())


def test_part_files_concatenate_to_one_exposition_grouped_by_family(
    spark, results, tmp_path, setting
):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    n_servers = run_alerting(
        spark, results, str(tmp_path / "counters"), str(tmp_path / "published")
    ).count()
    lines = read_published_lines(spark, tmp_path / "published")
    prefixes = [
        s
        for f in FAMILIES
        for s in (
            f"# HELP {f.name} ",
            f"# TYPE {f.name} {f.kind}",
            *[f.name + "{"] * n_servers,
        )
    ]
    assert len(list_published_files(spark, str(tmp_path / "published"))) > 1
    assert [
        line[: len(prefix)] for line, prefix in zip(lines, prefixes, strict=True)
    ] == prefixes


def test_prometheus_values_round_trip(spark, awkward_fleet):
    lines = [
        line
        for (line,) in collect_sorted_tuples(
            alerts.prometheus_lines(spark, awkward_fleet)
        )
    ]
    actual = {
        series: float(value)
        for series, value in (
            line.rsplit(" ", 1) for line in lines if not line.startswith("#")
        )
    }
    expected = run_sql(alerts_sql.ALERT_EXPOSITION, awkward_fleet)
    assert actual == dict(zip(expected["series"], expected["value"]))
    assert len(lines) == len(expected) + 2 * len(FAMILIES)
