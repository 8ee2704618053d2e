"""Time buckets and UTC calendar units, independent of the session time zone."""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column
from pyspark.sql.functions import (
    col,
    date_from_unix_date,
    expr,
    floor,
    lit,
    timestamp_seconds,
    unix_micros,
    unix_seconds,
)

HOUR_SECONDS = 3600
DAY_SECONDS = 86400


def period_number(time: Column | str, seconds: int) -> Column:
    """Return the number of whole periods of the given length between the epoch and ``time``."""
    return floor(unix_seconds(time) / seconds)


def time_bucket(time: Column | str, seconds: int) -> Column:
    """Floor ``time`` to a multiple of ``seconds``."""
    return timestamp_seconds(period_number(time, seconds) * seconds)


def day_number(time: Column | str) -> Column:
    """Return the number of UTC days since the epoch."""
    return period_number(time, DAY_SECONDS)


def within_days(time: str, first_day: int, last_day: int) -> Column:
    """Build a filter on a timestamp column for an inclusive range of UTC days. Supports predicate pushdown."""
    start, end = (
        timestamp_seconds(lit(day * DAY_SECONDS)) for day in (first_day, last_day + 1)
    )
    return (col(time) >= start) & (col(time) < end)


def utc_day(time: Column | str) -> Column:
    """Return the UTC date of ``time``."""
    return date_from_unix_date(day_number(time).cast("int"))


def format_utc(time: Column | str) -> Column:
    """Format ``time`` in UTC as ``2026-01-05 10:00:00``, with fractional seconds only if nonzero."""
    since_epoch = unix_micros(time) * expr("INTERVAL '0.000001' SECOND")
    return (expr("TIMESTAMP_NTZ '1970-01-01 00:00:00'") + since_epoch).cast("string")


@dataclass(frozen=True)
class Timeline:
    """The time axis of a series.

    A *slot* is a bucket's index since the epoch. A *block* is a range of ``block_buckets`` slots and
    the unit of parallelism: windows are partitioned by server and block, so a server with a very
    long history is spread over many tasks.
    """

    step_seconds: int = 900
    block_buckets: int = 2048

    def __post_init__(self) -> None:
        if self.step_seconds < 1 or self.block_buckets < 1:
            raise ValueError("step_seconds and block_buckets must be at least 1")

    def bucket(self, time: Column | str) -> Column:
        """Return the start of the bucket containing ``time``."""
        return time_bucket(time, self.step_seconds)

    def slot(self, time: Column | str) -> Column:
        """Return the index of the bucket containing ``time``."""
        return period_number(time, self.step_seconds)

    def start(self, slot: Column) -> Column:
        """Return the start timestamp of a slot."""
        return timestamp_seconds(slot * self.step_seconds)

    def shift(self, time: Column | str, n_buckets: int) -> Column:
        """Return the start of the bucket ``n_buckets`` after the one containing ``time``."""
        return self.start(self.slot(time) + n_buckets)

    def block(self, time: Column | str) -> Column:
        """Return the index of the block containing ``time``."""
        return period_number(time, self.step_seconds * self.block_buckets)

    def span(self, start_time: Column | str, end_time: Column | str) -> Column:
        """Return the number of buckets from ``start_time`` to ``end_time``, inclusive."""
        return self.slot(end_time) - self.slot(start_time) + 1


QUARTER_HOURS = Timeline()
