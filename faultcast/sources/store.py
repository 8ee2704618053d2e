"""Atomic updates of plain Parquet folders.

Data is only ever written to new folders. An update is committed by creating a small, versioned commit
file that lists the current folders of every table or day partition. A job that fails before committing
leaves the previous state intact, and readers never see a partial update.

Day-partitioned tables are appended to as deltas, so an update writes only what has changed. Each day's
deltas are merged on read. When too many accumulate, the newer ones are compacted, and an older delta is
included only once their combined size reaches its own. This keeps write amplification logarithmic.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass
from typing import Any

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import bit_or, expr, floor, lit, max_by, pmod, unix_seconds
from pyspark.sql.types import StructType

from faultcast.errors import ConcurrentUpdateError, InvalidInputError
from faultcast.functions.timeline import day_number
from faultcast.sources.files import Location
from faultcast.workspace import (
    estimate_num_partitions,
    materialize_lookup,
    materialize,
    spread,
    step,
)

_COMMITS = "commits"
_DATA = "data"
_STREAM = "stream"
_UNPARTITIONED_KEY = "all"
# Each day gets its own folder unless an update spans too many days (e.g. after a clock reset); then days share one.
_MAX_FOLDERS = 128
# Exceeds the number of days in the timestamp range, so delta ID * _DAY_KEYS + day uniquely encodes both.
_DAY_KEYS = 10**9
MAX_DELTAS = 8
# Timestamps are bucketed modulo the prime _MOMENTS, and keys are hashed into a bitmap of at most _MOST_WORDS words.
# This keeps both lookup tables small enough to broadcast, regardless of the size of the store.
_MOMENTS, _MOST_WORDS = 100_003, 2**20


@dataclass(frozen=True)
class Table:
    """A table definition, either unpartitioned or partitioned by the UTC day of the timestamp column ``by_day``.

    ``fold`` merges rows with the same key into one. Its result must not depend on how rows are grouped into calls.
    ``split_by`` lists the key columns to repartition by, starting with ``by_day``. When set, the table is written
    and merged with a bounded number of rows per task. If ``key`` also lists the full key, a full table read
    shuffles little more than the rows whose key appears in multiple deltas.
    """

    name: str
    schema: str
    by_day: str | None = None
    fold: Callable[[DataFrame], DataFrame] | None = None
    split_by: tuple[str, ...] = ()
    key: tuple[str, ...] = ()

    def conform(self, df: DataFrame) -> DataFrame:
        """Select this table's columns from ``df`` and cast them to the schema's types."""
        fields = StructType.fromDDL(self.schema)
        return df.selectExpr(
            *(
                f"CAST({field.name} AS {field.dataType.simpleString()})"
                for field in fields
            )
        )


class Store:
    """The latest committed snapshot of a folder, plus any changes since made through this instance.

    A store supports one writer at a time. If no state exists, its tables are empty. Unreadable state
    raises an error, because silently starting from scratch would reset counters.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        self.spark = spark
        self.folder = str(folder).rstrip("/")
        self.version = 0
        self.notes: dict[str, Any] = {}
        # Per table: its folder or, for each day partition, the folder and row count of every delta, oldest first.
        self._tables: dict[str, dict[str, Any]] = {}
        self._root = Location(spark, self.folder)

        unexpected = [
            name
            for name in self._root.names()
            if name not in (_COMMITS, _DATA, _STREAM) and name[0] != "."
        ]
        if unexpected:
            raise InvalidInputError(
                f"{self.folder} is not a store: it holds {unexpected[:3]}."
            )
        commit_files = [
            name for name in (self._root / _COMMITS).names() if name.endswith(".json")
        ]
        if commit_files:
            self._load(commit_files[-1])

    @property
    def stream_checkpoint(self) -> str:
        """The checkpoint location of the stream that writes to this store, co-located so the two stay in sync."""
        return f"{self.folder}/{_STREAM}"

    def path_of(self, name: str) -> str | None:
        """Return the current path of an unpartitioned dataset, or ``None`` if it does not exist."""
        rel_path = self._tables.get(name, {}).get(_UNPARTITIONED_KEY)
        return rel_path and self._path(rel_path)

    def new_path(self, name: str) -> str:
        """Allocate a new path that replaces :meth:`path_of` on the next commit."""
        self._tables[name] = {_UNPARTITIONED_KEY: self._unused(name)}
        return self.path_of(name)

    def days_since(self, table: Table, first_day: int) -> set[int]:
        """Return the table's day partitions on or after ``first_day``."""
        return {
            day
            for day in map(int, self._tables.get(table.name, {}))
            if day >= first_day
        }

    def read(
        self,
        table: Table,
        days: Collection[int] | None = None,
        keys: DataFrame | None = None,
        key_filter: Callable[[DataFrame], DataFrame] | None = None,
    ) -> DataFrame:
        """Read a table, optionally filtered to ``days`` and ``keys``. Later updates do not affect the result.

        ``key_filter`` drops rows by key before the deltas are merged, which keeps them out of the merge shuffle.
        """
        if table.by_day is None:
            path = self.path_of(table.name)
            return (
                self.spark.read.schema(table.schema).parquet(path)
                if path
                else self._scan(table, {})
            )
        partitions = self._tables.get(table.name, {})
        deltas_by_day = {
            int(day): deltas
            for day, deltas in partitions.items()
            if days is None or int(day) in days
        }
        df = self._scan(table, deltas_by_day)
        if keys is not None:
            df = df.join(keys, keys.columns, "left_semi")
        if key_filter is not None:
            df = table.conform(key_filter(df))
        needs_merge = table.fold and any(
            len(deltas) > 1 for deltas in deltas_by_day.values()
        )
        if needs_merge and table.split_by:
            total_rows = sum(
                n_rows for deltas in deltas_by_day.values() for _, n_rows in deltas
            )
            if table.key and days is None and keys is None and key_filter is None:
                unique_df, overlap_df = _split_by_key_overlap(
                    table, self._scan_deltas(table, deltas_by_day), total_rows
                )
                return unique_df.union(
                    table.conform(
                        table.fold(spread(overlap_df, total_rows, *table.split_by))
                    )
                )
            df = spread(df, total_rows, *table.split_by)
        return table.conform(table.fold(df) if needs_merge else df)

    def write(self, table: Table, df: DataFrame) -> None:
        """Overwrite an unpartitioned table."""
        table.conform(df).write.parquet(self.new_path(table.name))

    def append(self, table: Table, df: DataFrame, fold: bool = False) -> DataFrame:
        """Append a delta to a day-partitioned table and return it as stored. Duplicate keys require ``fold``."""
        df = self._write_delta(table, df, fold)
        partitions = self._tables[table.name]
        to_compact = {}
        for day, deltas in partitions.items():
            if len(deltas) > MAX_DELTAS:
                row_counts = [n_rows for _, n_rows in deltas]
                start_index = next(
                    (
                        i
                        for i, n in enumerate(row_counts)
                        if n <= sum(row_counts[i + 1 :])
                    ),
                    None,
                )
                if start_index is not None:
                    partitions[day], to_compact[int(day)] = (
                        deltas[:start_index],
                        deltas[start_index:],
                    )
        if to_compact:
            self._write_delta(
                table, self._scan(table, to_compact), fold=table.fold is not None
            )
        return df

    def commit(self, **notes: Any) -> None:
        """Atomically commit all pending changes, along with the job's progress metadata in ``notes``."""
        self.notes.update(notes)
        commits_folder = self._root / _COMMITS
        temp_file = commits_folder / f"{uuid.uuid4().hex}.draft"
        temp_file.write_text(json.dumps({"tables": self._tables, "notes": self.notes}))
        if not temp_file.move_to(commits_folder / f"{self.version + 1:012d}.json"):
            raise ConcurrentUpdateError(
                f"Another job has updated {self.folder}; run this one again."
            )
        self.version += 1

    def obsolete_folders(self) -> list[str]:
        """List data folders from earlier commits that are no longer referenced, for a retention job to delete."""
        referenced = set()
        for partitions in self._tables.values():
            folders = (
                partitions.values()
                if _UNPARTITIONED_KEY in partitions
                else (folder for deltas in partitions.values() for folder, _ in deltas)
            )
            referenced.update(folder.partition("/")[0] for folder in folders)
        candidates = (
            name
            for name in (self._root / _DATA).names()
            if int(name.partition("-")[0]) <= self.version
        )
        return [self._path(name) for name in candidates if name not in referenced]

    def _scan(self, table: Table, deltas_by_day: Mapping[int, list]) -> DataFrame:
        if not any(deltas_by_day.values()):
            return self.spark.createDataFrame([], table.schema).limit(0)
        return self._scan_deltas(table, deltas_by_day).drop("_key")

    def _scan_deltas(
        self, table: Table, deltas_by_day: Mapping[int, list]
    ) -> DataFrame:
        """Read one or more deltas, including the ``_key`` column that identifies each row's delta and day."""
        folders = [
            (day, rel_path)
            for day, deltas in deltas_by_day.items()
            for rel_path, _ in deltas
        ]
        # A multi-day folder may also contain days that have since been compacted or were not requested.
        delta_keys = (
            int(rel_path.split("-")[1]) * _DAY_KEYS + day for day, rel_path in folders
        )
        paths = sorted({self._path(rel_path) for _, rel_path in folders})
        stored_df = self.spark.read.schema(f"{table.schema}, _key bigint").parquet(
            *paths
        )
        return stored_df.filter(f"_key IN ({', '.join(map(str, delta_keys))})")

    def _write_delta(self, table: Table, df: DataFrame, fold: bool) -> DataFrame:
        partitions = self._tables.setdefault(table.name, {})
        day_col = day_number(table.by_day)
        if fold and not table.split_by:
            df, fold = table.fold(df), False
        with step(self.spark):
            df = materialize(table.conform(df))
            row_counts = dict(df.groupBy(day_col).count().collect())
            if not row_counts:
                return self._scan(table, {})
            days_per_folder = 1
            while len({day // days_per_folder for day in row_counts}) > _MAX_FOLDERS:
                days_per_folder *= 2
            delta_id = self.notes["n_deltas"] = self.notes.get("n_deltas", 0) + 1
            rel_path = self._unused(f"{delta_id}-{table.name}")
            metadata_cols = {
                "day": floor(day_col / days_per_folder) * days_per_folder,
                "_key": day_col + delta_id * _DAY_KEYS,
            }
            # Both branches write few files per folder and split any day that is too large for one task.
            if table.split_by:
                # Range partitioning co-locates all rows of a key, so merging them needs no second shuffle.
                df = df.repartitionByRange(
                    estimate_num_partitions(self.spark, sum(row_counts.values())),
                    *table.split_by,
                )
                output_df = table.conform(table.fold(df) if fold else df).withColumns(
                    metadata_cols
                )
            else:
                output_df = df.withColumns(metadata_cols).hint("rebalance", "day")
            output_df.write.partitionBy("day").parquet(
                self._path(rel_path), compression="zstd"
            )
        folders = {
            day: f"{rel_path}/day={day // days_per_folder * days_per_folder}"
            for day in row_counts
        }
        stored_df = self._scan(
            table, {day: [[folder, row_counts[day]]] for day, folder in folders.items()}
        )
        if fold:
            row_counts = dict(stored_df.groupBy(day_col).count().collect())
        for day, folder in folders.items():
            partitions.setdefault(str(day), []).append([folder, row_counts[day]])
        return stored_df

    def _load(self, commit_file: str) -> None:
        try:
            state = json.loads((self._root / _COMMITS / commit_file).read_text())
            self.version, self._tables, self.notes = (
                int(commit_file.removesuffix(".json")),
                state["tables"],
                state["notes"],
            )
        except (Py4JJavaError, ValueError, KeyError, TypeError) as error:
            raise InvalidInputError(
                f"The stored state in {self.folder} cannot be read."
            ) from error

    def _unused(self, name: str) -> str:
        """Generate a unique data folder name, prefixed with the version that will commit it."""
        return f"{self.version + 1}-{name}-{uuid.uuid4().hex[:12]}"

    def _path(self, rel_path: str) -> str:
        return f"{self.folder}/{_DATA}/{rel_path}"


def _split_by_key_overlap(
    table: Table, df: DataFrame, n_rows: int
) -> tuple[DataFrame, DataFrame]:
    """Split rows into those whose key is definitely in only one delta and those whose key may be in several.

    Keys are unique within a delta, so a key can be duplicated only if it occurs outside the largest delta
    for its time bucket. Each such key sets a bit in a single-hash Bloom filter. A false positive causes
    an unnecessary merge, which leaves the row unchanged.
    """
    bucketed_df = df.withColumn(
        "_moment", pmod(unix_seconds(table.by_day), lit(_MOMENTS))
    )
    counts_df = bucketed_df.groupBy("_moment", "_key").count()
    largest_delta_df = materialize_lookup(
        counts_df.groupBy("_moment").agg(max_by("_key", "count").alias("_largest"))
    )
    hash_sql = f"xxhash64({', '.join(table.key)})"
    n_words = min(n_rows // 64 + 1, _MOST_WORDS)
    bit_cols = {
        "_word": expr(f"pmod({hash_sql} >> 6, {n_words})"),
        "_bit": expr(f"shiftleft(1L, int({hash_sql} & 63))"),
    }
    other_deltas_df = (
        bucketed_df.join(largest_delta_df, "_moment")
        .filter("_key != _largest")
        .withColumns(bit_cols)
    )
    bitmap_df = materialize_lookup(
        other_deltas_df.groupBy("_word").agg(bit_or("_bit").alias("_bits"))
    )
    joined_df = df.withColumns(bit_cols).join(bitmap_df, "_word", "left")
    may_overlap = expr("(coalesce(_bits, 0) & _bit) != 0")
    return table.conform(joined_df.filter(~may_overlap)), table.conform(
        joined_df.filter(may_overlap)
    )
