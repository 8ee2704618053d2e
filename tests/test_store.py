"""Tests for the store's atomic commits, incremental updates and compaction."""

from __future__ import annotations

import pytest

from faultcast.errors import ConcurrentUpdateError, InvalidInputError
from faultcast.operators.buckets import bucket_means
from faultcast.sources.store import MAX_DELTAS, Store, Table
from faultcast.workspace import spread
from tests.helpers import bucket_start, collect_sorted_tuples

NUMBERS_TABLE = Table("numbers", "id bigint")
DAILY_TABLE = Table(
    "daily",
    "t15 timestamp, x bigint",
    "t15",
    lambda df: df.groupBy("t15").sum("x").toDF("t15", "x"),
)


def add(store, values_by_day):
    updates_df = store.spark.createDataFrame(
        [(bucket_start(96 * day), x) for day, x in values_by_day.items()],
        DAILY_TABLE.schema,
    )
    store.append(DAILY_TABLE, updates_df)
    store.commit()


def test_changes_are_visible_only_after_commit(spark, tmp_path):
    writer = Store(spark, str(tmp_path / "new"))
    assert collect_sorted_tuples(writer.read(NUMBERS_TABLE)) == []
    writer.write(NUMBERS_TABLE, spark.range(1))
    writer.commit(step=1)
    snapshot_df = Store(spark, writer.folder).read(NUMBERS_TABLE)

    writer.write(NUMBERS_TABLE, spark.range(5, 7))
    assert collect_sorted_tuples(Store(spark, writer.folder).read(NUMBERS_TABLE)) == [
        (0,)
    ]
    writer.commit()
    reader = Store(spark, writer.folder)
    assert (
        collect_sorted_tuples(reader.read(NUMBERS_TABLE)),
        collect_sorted_tuples(snapshot_df),
        reader.notes,
    ) == ([(5,), (6,)], [(0,)], {"step": 1})
    assert len(reader.obsolete_folders()) == 1


def test_second_concurrent_commit_fails(spark, tmp_path):
    first_writer = Store(spark, str(tmp_path))
    second_writer = Store(spark, str(tmp_path))
    first_writer.commit()
    with pytest.raises(ConcurrentUpdateError):
        second_writer.commit()


def test_unreadable_state_raises_error(spark, tmp_path):
    Store(spark, str(tmp_path / "store")).commit()
    (commit_file,) = (tmp_path / "store" / "commits").glob("*.json")
    commit_file.write_text("{")
    for path in (tmp_path / "store", tmp_path, commit_file):
        with pytest.raises(InvalidInputError):
            Store(spark, str(path))


def test_update_does_not_rewrite_existing_files(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    add(store, {0: 1, 1: 2, 2: 3})
    original_files = set(store.read(DAILY_TABLE).inputFiles())
    add(store, {1: 10, 2: -3, 3: 4})
    assert collect_sorted_tuples(store.read(DAILY_TABLE)) == [
        (bucket_start(0), 1),
        (bucket_start(96), 12),
        (bucket_start(192), 0),
        (bucket_start(288), 4),
    ]
    assert original_files < set(store.read(DAILY_TABLE).inputFiles())


def test_compaction_merges_small_deltas_and_skips_large_delta(spark, tmp_path):
    store = Store(spark, str(tmp_path))
    add(store, {bucket / 96: 1 for bucket in range(0, 96, 3)})
    (large_file,) = store.read(DAILY_TABLE).inputFiles()
    for _ in range(MAX_DELTAS):
        add(store, {0: 1})
    stored_df = Store(spark, store.folder).read(DAILY_TABLE)
    assert len(stored_df.inputFiles()) == 2 and large_file in stored_df.inputFiles()
    assert collect_sorted_tuples(stored_df, "x") == [(1,)] * 31 + [(1 + MAX_DELTAS,)]
    assert len(store.obsolete_folders()) == MAX_DELTAS


def test_long_date_range_has_bounded_file_count_and_supports_per_day_updates(
    spark, tmp_path
):
    store = Store(spark, str(tmp_path))
    days = range(-25_000, 0, 10)
    add(store, dict.fromkeys(days, 1))
    assert len(store.read(DAILY_TABLE).inputFiles()) <= 128
    add(store, {-24_990: 5, -10: -1})
    assert collect_sorted_tuples(store.read(DAILY_TABLE)) == [
        (bucket_start(96 * day), {-24_990: 6, -10: 0}.get(day, 1)) for day in days
    ]
