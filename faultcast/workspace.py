"""Materialize intermediate results in the cluster's shared folder so that they survive executor loss."""

from __future__ import annotations

import atexit
import shutil
import tempfile
import uuid
from collections.abc import Callable, Iterator
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from math import ceil
from typing import Any

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import broadcast, expr
from pyspark.sql.types import ArrayType, BinaryType, StringType

from faultcast.errors import InvalidInputError
from faultcast.sources.files import Location

MAX_BROADCAST_BYTES = 32 * 1024 * 1024
# Minimum and maximum rows per task for compute-heavy stages.
_MIN_TASK_ROWS, _MAX_TASK_ROWS = 4_000, 1_000_000
_MAX_CONCURRENT_ACTIONS = 8

_step_folder: ContextVar[str | None] = ContextVar("step_folder", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """The folder named by ``spark.checkpoint.dir``. Only a local session may leave it unset."""
    sc = spark.sparkContext
    folder = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not folder:
        if sc.master.partition("[")[0] != "local":
            raise InvalidInputError(
                "Set spark.checkpoint.dir to a folder that all executors can reach."
            )
        folder = tempfile.mkdtemp(prefix="faultcast-")
        atexit.register(shutil.rmtree, folder, ignore_errors=True)
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(folder)
    return folder.rstrip("/")


def new_output_path(spark: SparkSession, name: str) -> str:
    """Return a unique path in the shared folder, for jobs whose caller specified no output path."""
    return f"{get_shared_folder(spark)}/{name}-{uuid.uuid4().hex}"


@contextmanager
def step(spark: SparkSession) -> Iterator[None]:
    """Open a scope in which intermediate results are written as compressed tables and deleted on exit.

    Checkpoints are uncompressed and remain until garbage collected, so they would accumulate over
    repeated runs. Data materialized within a step cannot be read after the step exits.
    """
    folder = new_output_path(spark, "step")
    token = _step_folder.set(folder)
    try:
        yield
    finally:
        _step_folder.reset(token)
        Location(spark, folder).remove()


@contextmanager
def checkpoints() -> Iterator[None]:
    """Materialize to checkpoints even within a :func:`step`. They are faster to set up and preserve partitioning."""
    token = _step_folder.set(None)
    try:
        yield
    finally:
        _step_folder.reset(token)


def materialize(rows: DataFrame) -> DataFrame:
    """Compute ``rows`` once and save it to a reliable checkpoint or, within a :func:`step`, a temporary table."""
    if folder := _step_folder.get():
        path = f"{folder}/{uuid.uuid4().hex}"
        rows.write.parquet(path, compression="zstd")
        return rows.sparkSession.read.schema(rows.schema).parquet(path)
    if rows.sparkSession.sparkContext.getCheckpointDir() is None:
        get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def materialize_with_stats(
    rows: DataFrame, **aggregates: Column | str
) -> tuple[DataFrame, dict[str, Any]]:
    """Materialize ``rows`` and compute global aggregates, given as Columns or SQL expressions, in the same pass."""
    observation = Observation()
    agg_cols = (
        expr(f"{x} AS {name}") if isinstance(x, str) else x.alias(name)
        for name, x in aggregates.items()
    )
    materialized_df = materialize(rows.observe(observation, *agg_cols))
    return materialized_df, observation.get


def materialize_lookup(rows: DataFrame) -> DataFrame:
    """Materialize the smaller side of a join, with a broadcast hint only if it fits the broadcast threshold.

    Larger tables use a sort-merge join, where adaptive query execution handles skewed keys. Columns must be
    scalars or numeric arrays.
    """
    materialized_df, can_broadcast = materialize_and_check_broadcast(rows)
    return (
        broadcast(materialized_df) if can_broadcast else materialized_df.hint("merge")
    )


def materialize_and_check_broadcast(rows: DataFrame) -> tuple[DataFrame, bool]:
    """Materialize rows of scalars and numeric arrays, and check whether they are small enough to broadcast."""
    row_size_exprs = [f"{8 * (len(rows.columns) + 1)}L"]
    for field in rows.schema:
        if isinstance(field.dataType, (StringType, BinaryType)):
            row_size_exprs.append(f"coalesce(octet_length({field.name}), 0)")
        elif isinstance(field.dataType, ArrayType):
            row_size_exprs.append(f"8 * coalesce(array_size({field.name}), 0)")
    with checkpoints():
        materialized_df, stats = materialize_with_stats(
            rows, n_bytes=f"sum({' + '.join(row_size_exprs)})"
        )
    return materialized_df, (stats["n_bytes"] or 0) <= MAX_BROADCAST_BYTES


def spread(rows: DataFrame, n_rows: int | None, *keys: str) -> DataFrame:
    """Repartition by ``keys``, with a partition count sized for compute-heavy work on about ``n_rows`` rows.

    Adaptive query execution (AQE) sizes partitions by compressed bytes, which can coalesce minutes of window
    functions and tree traversals into a few tasks. If ``n_rows`` is ``None``, the partition count is left to AQE.
    """
    if n_rows is None:
        return rows.repartition(*keys)
    n_partitions = estimate_num_partitions(rows.sparkSession, n_rows)
    n_cores = rows.sparkSession.sparkContext.defaultParallelism
    # Equal-sized tasks run in waves. Round up to a multiple of the core count so the last wave leaves no cores idle.
    return rows.repartition(
        (
            n_partitions
            if n_partitions < n_cores
            else ceil(n_partitions / n_cores) * n_cores
        ),
        *keys,
    )


def estimate_num_partitions(spark: SparkSession, n_rows: int) -> int:
    """Return a partition count that keeps the cores busy and caps the rows per partition at any input size."""
    n_cores = spark.sparkContext.defaultParallelism
    return max(
        1, min(n_cores, ceil(n_rows / _MIN_TASK_ROWS)), ceil(n_rows / _MAX_TASK_ROWS)
    )


def run_concurrently(spark: SparkSession, *actions: Callable[[], Any]) -> list[Any]:
    """Run independent Spark actions concurrently and return their results in order."""
    with ThreadPoolExecutor(_MAX_CONCURRENT_ACTIONS) as pool:
        futures = [
            pool.submit(copy_context().run, inheritable_thread_target(spark)(action))
            for action in actions
        ]
        return [future.result() for future in futures]
