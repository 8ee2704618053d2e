"""Stream files from a landing folder and apply each micro-batch to a store exactly once.

These streams use no watermark, because samples can arrive weeks late and none may be dropped.
To avoid unbounded streaming state, state is persisted in tables instead, and each batch writes
only its changes.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from faultcast.sources.store import Store
from faultcast.workspace import step

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def read_landing_stream(
    spark: SparkSession,
    folder: str,
    schema: StructType | str,
    max_batch_bytes: int | None = None,
) -> DataFrame:
    """Read the Parquet files arriving in ``folder`` as a stream, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_batch_bytes:
        reader = reader.option("maxBytesPerTrigger", max_batch_bytes)
    return reader.parquet(str(folder))


def start_update_stream(
    stream_df: DataFrame,
    folder: str,
    process_batch: Callable[[Store, DataFrame], object],
    every: str | None = None,
) -> StreamingQuery:
    """Call ``process_batch`` for each micro-batch, and commit its changes atomically with the batch ID.

    ``every`` is a trigger interval such as ``"15 minutes"``. If omitted, the query processes all available data
    and stops. Intermediate tables and shuffle files are cleaned up after each batch.
    """

    def apply_batch(batch_df: DataFrame, batch_id: int) -> None:
        store = Store(batch_df.sparkSession, folder)
        # Skip committed batches: Spark replays a batch if it stopped between the store's commit and its own.
        if batch_id > store.notes.get("batch_no", -1):
            # A streaming query has its own session, so this setting does not affect the caller's queries.
            store.spark.conf.set(_SHUFFLE_CLEANUP_CONF, "true")
            with step(store.spark):
                process_batch(store, batch_df)
            store.commit(batch_no=batch_id)

    checkpoint_path = Store(stream_df.sparkSession, folder).stream_checkpoint
    writer = stream_df.writeStream.foreachBatch(apply_batch).option(
        "checkpointLocation", checkpoint_path
    )
    return (
        writer.trigger(processingTime=every)
        if every
        else writer.trigger(availableNow=True)
    ).start()
