"""Tests that blockwise window computations match a single window over the full series."""

from __future__ import annotations

import random
from itertools import accumulate

import pytest
from pyspark.sql.functions import col, lit, spark_partition_id

from faultcast.functions.timeline import Timeline
from faultcast.operators.flags import (
    flag_sustained,
    flag_sustained_anomalies,
    flag_sustained_regular,
)
from faultcast.operators.incidents import TicketRangeJoin
from faultcast.operators.profiling import find_collection_gaps
from faultcast.operators.running import (
    with_reverse_running_min,
    with_running_totals,
    with_streaks,
)
from tests.helpers import bucket_start, collect_sorted_tuples


@pytest.fixture(params=[1, 6, 10**7], ids="blocks of {}".format)
def timeline(request) -> Timeline:
    return Timeline(block_buckets=request.param)


@pytest.fixture(scope="module")
def histories() -> dict[str, list[tuple[int, int]]]:
    """Return sorted random (bucket, value) pairs for each server, with gaps between buckets."""
    rng = random.Random(5)
    row_counts = {"busy": 90, "sparse": 12, "single": 1}
    return {
        server: [(b, rng.randrange(10)) for b in sorted(rng.sample(range(-60, 60), n))]
        for server, n in row_counts.items()
    }


@pytest.fixture(scope="module")
def rows(spark, histories):
    data = [
        (server, bucket_start(bucket), x)
        for server, history in histories.items()
        for bucket, x in history
    ]
    return spark.createDataFrame(data[::-1], "server string, t15 timestamp, x int")


def column(df, column_name):
    return [row[-1] for row in collect_sorted_tuples(df, "server", "t15", column_name)]


def apply_per_server(histories, func):
    return [
        result
        for _, history in sorted(histories.items())
        for result in func([x for _, x in history])
    ]


def test_running_totals(rows, histories, timeline):
    totals_df = with_running_totals(
        rows, "server", {"total": col("x")}, timeline=timeline
    )
    assert column(totals_df, "total") == apply_per_server(histories, accumulate)


def test_reverse_running_min(rows, histories, timeline):
    running_min_df = with_reverse_running_min(rows, "server", "x", "least", timeline)
    assert column(running_min_df, "least") == apply_per_server(
        histories, lambda xs: [min(xs[i:]) for i in range(len(xs))]
    )


def test_streaks(rows, histories, timeline):
    def compute_streak_lengths(xs):
        return list(
            accumulate(xs, lambda streak, x: streak + 1 if x > 0 else 0, initial=0)
        )

    streaks_df = with_streaks(
        rows, "server", {"streak": col("x") > 0, "always": lit(True)}, timeline
    )
    assert column(streaks_df, "streak") == apply_per_server(
        histories, lambda xs: compute_streak_lengths(xs)[1:]
    )
    assert column(streaks_df, "streak_before") == apply_per_server(
        histories, lambda xs: compute_streak_lengths(xs)[:-1]
    )
    assert (
        column(streaks_df, "always")
        == column(streaks_df, "row_no")
        == apply_per_server(histories, lambda xs: range(1, len(xs) + 1))
    )


def test_finds_collection_gaps(rows, histories, timeline):
    means_df = rows.selectExpr(
        "server AS instance", "'cpu' AS metric", "t15", "x AS value"
    )
    assert collect_sorted_tuples(
        find_collection_gaps(means_df, timeline).drop("metric")
    ) == [
        (
            server,
            bucket_start(prev_bucket + 1),
            bucket_start(next_bucket - 1),
            next_bucket - prev_bucket - 1,
            prev_value,
            next_value,
        )
        for server, history in sorted(histories.items())
        for (prev_bucket, prev_value), (next_bucket, next_value) in zip(
            history, history[1:]
        )
        if next_bucket > prev_bucket + 1
    ]


@pytest.mark.parametrize("max_marks", [0, 1000], ids=["by range", "by time"])
def test_ticket_range_join_matches_brute_force(
    spark, rows, histories, timeline, monkeypatch, setting, max_marks
):
    monkeypatch.setattr("faultcast.operators.incidents.MAX_BLOCK_MARKS", max_marks)
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    intervals = [
        (-70, -20),
        (-30, 5),
        (0, 1),
        (10, 10),
        (20, 15),
        (40, None),
        (70, None),
    ]
    tickets = [
        (server, start, end)
        for server in ("busy", "sparse", "unknown")
        for start, end in intervals
    ]
    incidents_df = spark.createDataFrame(
        [
            (n, server, bucket_start(start), None if end is None else bucket_start(end))
            for n, (server, start, end) in enumerate(tickets)
        ],
        "incident_id int, server string, started_at timestamp, ended_at timestamp",
    )
    matches_per_ticket = [
        [
            (server, b, x)
            for b, x in histories.get(server, [])
            if start <= b and (end is None or b < end)
        ]
        for server, start, end in tickets
    ]
    range_join = TicketRangeJoin(rows, incidents_df, {"n_high": col("x") > 4}, timeline)
    assert collect_sorted_tuples(
        range_join.labelled_rows().filter("is_positive"), "server", "t15"
    ) == sorted(
        {
            (server, bucket_start(bucket))
            for matches in matches_per_ticket
            for server, bucket, _ in matches
        }
    )
    counts = dict(
        collect_sorted_tuples(range_join.ticket_counts(), "incident_id", "n_high")
    )
    assert [counts.get(n, 0) for n in range(len(tickets))] == [
        sum(x > 4 for *_, x in matches) for matches in matches_per_ticket
    ]


def test_tickets_skewed_to_one_server_are_spread_across_partitions(spark, setting):
    setting("spark.sql.adaptive.coalescePartitions.enabled", "false")
    # Half of the tickets share a start timestamp, and all end within an hour.
    incidents_df = spark.range(120_000).selectExpr(
        "id AS incident_id",
        "'hot' AS server",
        "timestamp_millis(900000 + id % 2 * id) AS started_at",
        "timestamp_millis(2700000 + id) AS ended_at",
    )
    buckets_df = spark.range(5).selectExpr(
        "'hot' AS server", "timestamp_seconds(900 * id) AS t15"
    )
    range_join = TicketRangeJoin(buckets_df, incidents_df)
    assert column(range_join.labelled_rows(), "is_positive") == [
        False,
        True,
        True,
        True,
        False,
    ]
    partition_sizes = [
        size
        for _, size in range_join._line.groupBy(spark_partition_id()).count().collect()
    ]
    assert max(partition_sizes) < sum(partition_sizes) * 0.6


def test_sustained_flags_match_worked_example(spark, timeline):
    flags = [
        ("a", "a", bucket_start(bucket - 4), bool(flag))
        for bucket, flag in enumerate([1, 1, 1, 0, 1, 0, 1, 1])
    ]
    df = spark.createDataFrame(
        flags, "server string, instance string, t15 timestamp, is_anomaly boolean"
    )
    flagged_df = flag_sustained(df, 2, timeline)
    assert column(flagged_df, "is_sustained") == [0, 1, 1, 0, 0, 0, 0, 1]
    assert column(flagged_df, "is_onset") == [0, 1, 0, 0, 0, 0, 0, 1]
    assert column(flagged_df, "is_recovery") == [0, 0, 0, 1, 0, 0, 0, 0]
    assert column(flag_sustained_regular(df, 2, timeline), "is_sustained") == column(
        flagged_df, "is_sustained"
    )
    assert column(
        flag_sustained_anomalies(df.filter("is_anomaly"), 2, timeline), "is_sustained"
    ) == [0, 1, 1, 0, 0, 1]
