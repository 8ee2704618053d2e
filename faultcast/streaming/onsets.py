"""Count alerts and emit notifications from a stream of scores.

Counts and notifications cannot be retracted, so a row is accepted only if its bucket is later than all
that arrived before it. Batches must arrive in ``scored_at`` order; rows within a batch may be unordered.

A server's state is its last few accepted rows. They are stored in a table and prepended to each
batch, because a stateful function would send all of a high-volume server's rows to a single task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    max_by,
    row_number,
    unix_micros,
    when,
)
from pyspark.sql.streaming import StreamingQuery

from faultcast.functions.parsing import nan_to_null
from faultcast.operators.flags import flag_anomaly, flag_sustained
from faultcast.operators.running import get_latest_rows, with_reverse_running_min
from faultcast.settings import SUSTAIN
from faultcast.sources.store import Store, Table
from faultcast.streaming.runner import start_update_stream

_ACCEPTED_TABLE = Table(
    "recently_accepted", "server string, t15 timestamp, is_anomaly boolean"
)
_COUNTERS_TABLE = Table(
    "event_counters",
    "server string, last_t15 timestamp, is_sustained boolean, event_start int, event_start_total bigint",
)
_TRANSITIONS_TABLE = Table(
    "notices",
    "server string, t15 timestamp, transition string, anomaly_score double, scored_at timestamp",
    by_day="scored_at",
)


def start_event_counter(
    log: DataFrame, folder: str, sustain: int = SUSTAIN, every: str | None = None
) -> StreamingQuery:
    """Maintain each server's latest accepted bucket, its flags, and a running count of alert onsets."""

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        increments_df = _accept_batch_rows(store, batch_df, sustain).selectExpr(
            "server",
            "t15 AS last_t15",
            "is_sustained",
            "INT(is_onset) AS event_start",
            "INT(is_onset) AS event_start_total",
        )
        counters_df = (
            store.read(_COUNTERS_TABLE)
            .unionByName(increments_df)
            .groupBy("server")
            .agg(
                F.max("last_t15").alias("last_t15"),
                *(
                    max_by(column, "last_t15").alias(column)
                    for column in ("is_sustained", "event_start")
                ),
                F.sum("event_start_total").alias("event_start_total"),
            )
        )
        store.write(_COUNTERS_TABLE, counters_df)

    return start_update_stream(log, folder, process_batch, every)


def read_event_counter(spark: SparkSession, folder: str) -> DataFrame:
    """Read the event counters, with one row per server seen so far."""
    return Store(spark, folder).read(_COUNTERS_TABLE)


def start_transitions(
    log: DataFrame, folder: str, sustain: int = SUSTAIN, every: str | None = None
) -> StreamingQuery:
    """Append a notification each time a server's alert transitions to ``firing`` or ``resolved``."""

    def process_batch(store: Store, batch_df: DataFrame) -> None:
        transitions_df = _accept_batch_rows(store, batch_df, sustain).filter(
            "is_onset OR is_recovery"
        )
        transition = when(col("is_onset"), "firing").otherwise("resolved")
        store.append(
            _TRANSITIONS_TABLE,
            transitions_df.withColumns(
                {
                    "transition": transition,
                    "anomaly_score": nan_to_null(col("anomaly_score")),
                }
            ),
        )

    return start_update_stream(log, folder, process_batch, every)


def read_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Read all alert transitions recorded so far."""
    return Store(spark, folder).read(_TRANSITIONS_TABLE)


def _accept_batch_rows(store: Store, batch_df: DataFrame, sustain: int) -> DataFrame:
    """Return the batch's accepted rows with their flags, and store the latest accepted rows for the next batch."""
    # Rows from earlier batches have a null scored_at and sort before all new rows.
    arrival_time = coalesce(unix_micros("scored_at"), lit(-(2**63)))
    first_arrivals_df = (
        flag_anomaly(batch_df)
        .select("server", "t15", "is_anomaly", "anomaly_score", "scored_at")
        .unionByName(store.read(_ACCEPTED_TABLE), allowMissingColumns=True)
        .withColumn("arrival", arrival_time)
        .withColumn(
            "copy_no",
            row_number().over(Window.partitionBy("server", "t15").orderBy("arrival")),
        )
        .filter("copy_no = 1")
    )
    accepted_df = with_reverse_running_min(
        first_arrivals_df, "server", "arrival", "first_since"
    ).filter("arrival = first_since")
    flagged_df = flag_sustained(
        accepted_df.drop("arrival", "copy_no", "first_since"), sustain
    )
    store.write(_ACCEPTED_TABLE, get_latest_rows(flagged_df, "server", sustain))
    return flagged_df.filter("scored_at IS NOT NULL")
