"""Persist models, indexes and results across jobs, each as a single table with metadata."""

from __future__ import annotations

from collections.abc import Callable
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from faultcast.errors import MissingInputError
from faultcast.sources.store import Store


def save_table(df: DataFrame, folder: str, name: str, **metadata: Any) -> None:
    """Atomically replace the named table and its metadata in ``folder``."""
    store = Store(df.sparkSession, folder)
    df.write.parquet(store.new_path(name))
    store.commit(**{name: metadata})


def load_table(
    spark: SparkSession, folder: str, name: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Load the latest saved version of the named table and its metadata."""
    store = Store(spark, folder)
    path = store.path_of(name)
    if path is None:
        raise MissingInputError(f"No {name.replace('_', ' ')} is saved in {folder}.")
    return spark.read.parquet(path), store.notes[name]


def load_or_build_table(
    spark: SparkSession,
    folder: str,
    name: str,
    origin: str,
    build: Callable[[], DataFrame],
) -> DataFrame:
    """Load the named table, building and saving it first unless it was already built from ``origin``."""
    if Store(spark, folder).notes.get(name) != {"origin": origin}:
        save_table(build(), folder, name, origin=origin)
    return load_table(spark, folder, name)[0]


def fingerprint_table_files(df: DataFrame) -> int:
    """Hash the paths, sizes and modification times of the files holding a table's rows. Reads no data columns."""
    file_hashes = df.selectExpr(
        "xxhash64(_metadata.file_path, _metadata.file_size, _metadata.file_modification_time) AS file"
    )
    return file_hashes.distinct().selectExpr("coalesce(bit_xor(file), 0)").first()[0]
