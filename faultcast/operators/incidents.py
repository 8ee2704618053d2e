"""Match scored rows to incident tickets with a sweep-line range join.

Joining on server would produce the Cartesian product of each server's rows and tickets. Instead,
ticket start and end boundaries are unioned with the rows, and running totals are computed per server
in time order. A row is covered if more tickets have started than ended, and a ticket's counts are the
difference between the totals at its two boundaries. The cost is that of sorting rows plus tickets.

A time block limits the number of rows per server, but not the number of tickets. If tickets skew any
block, the data is range-partitioned evenly instead, with the same results.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    inline,
    lit,
    struct,
    unix_micros,
    when,
)

from faultcast.functions.labels import RESOURCES, resource_class
from faultcast.functions.timeline import QUARTER_HOURS, Timeline
from faultcast.operators.running import with_running_totals

MAX_BLOCK_MARKS = 100_000


class TicketRangeJoin:
    """Range join between incident tickets and rows with ``server`` and ``t15``.

    A ticket covers its server's rows from ``started_at`` (inclusive) to ``ended_at`` (exclusive). A null end is
    open-ended. Tickets with a null start or server, or an end at or before the start, match no rows.
    ``count_conditions`` maps output column names to row predicates whose matches are counted per ticket.
    """

    def __init__(
        self,
        rows: DataFrame,
        incidents: DataFrame,
        count_conditions: Mapping[str, Column] | None = None,
        timeline: Timeline = QUARTER_HOURS,
    ) -> None:
        count_conditions = count_conditions or {}
        self._row_columns = rows.columns
        self._counts = list(count_conditions)
        endpoints = array(
            struct(col("started_at").alias("t15"), lit(1).alias("_step")),
            struct(col("ended_at").alias("t15"), lit(-1).alias("_step")),
        )
        boundaries = (
            incidents.dropna(subset=["server", "started_at"])
            .filter("ended_at IS NULL OR ended_at > started_at")
            .select(
                "incident_id", "server", inline(endpoints), lit(False).alias("_is_row")
            )
            .dropna(subset=["t15"])
        )
        combined_df = rows.withColumn("_is_row", lit(True)).unionByName(
            boundaries, allowMissingColumns=True
        )
        increments = {
            name: (col("_is_row") & condition).cast("int")
            for name, condition in count_conditions.items()
        }
        skewed_blocks = (
            boundaries.groupBy("server", timeline.block("t15"))
            .count()
            .filter(col("count") > MAX_BLOCK_MARKS)
        )
        # Boundaries sort before rows with the same timestamp, making the start inclusive and the end exclusive.
        tie_break = ["_is_row", "incident_id"]
        self._line = with_running_totals(
            combined_df,
            "server",
            {"_open": col("_step"), **increments},
            tie_break,
            timeline,
            by_range=not skewed_blocks.isEmpty(),
        )

    def labelled_rows(self) -> DataFrame:
        """Return the rows with ``is_positive`` (covered by at least one ticket) and the per-server running counts."""
        return self._line.filter("_is_row").select(
            *self._row_columns, (col("_open") > 0).alias("is_positive"), *self._counts
        )

    def ticket_counts(self) -> DataFrame:
        """Return each valid ticket's counts within its interval and, as ``before_<name>``, before its start."""

        def get_boundary_total(step: int, name: str) -> Column:
            return F.max(when(col("_step") == step, col(name)))

        tickets = (
            self._line.filter("NOT _is_row")
            .groupBy("incident_id", "server")
            .agg(
                *(get_boundary_total(1, n).alias(f"before_{n}") for n in self._counts),
                *(get_boundary_total(-1, n).alias(f"until_{n}") for n in self._counts),
            )
        )
        server_totals = self._line.groupBy("server").agg(
            *(F.max(name).alias(f"final_{name}") for name in self._counts)
        )
        return tickets.join(server_totals, "server").select(
            "incident_id",
            "server",
            *(
                (coalesce(f"until_{n}", f"final_{n}") - col(f"before_{n}")).alias(n)
                for n in self._counts
            ),
            *(f"before_{name}" for name in self._counts),
        )


def label_scores(scores: DataFrame, incidents: DataFrame) -> DataFrame:
    """Add ``is_positive`` to rows with ``server`` and ``t15``. Overlapping tickets do not duplicate rows."""
    return TicketRangeJoin(scores, incidents).labelled_rows()


def lead_times(flagged: DataFrame, incidents: DataFrame) -> DataFrame:
    """Return each ticket's covered and sustained row counts, plus the onset and lead time of its first alert."""
    range_join = TicketRangeJoin(
        flagged.select("server", "t15", "is_sustained", "is_onset"),
        incidents,
        {
            "n_buckets": lit(True),
            "n_sustained": col("is_sustained"),
            "n_onsets": col("is_onset"),
        },
    )
    # The running counts number each server's sustained rows and alerts, so they can serve as join keys.
    sustained = range_join.labelled_rows().filter("is_sustained")
    row_to_alert = sustained.select(
        "server", col("n_sustained").alias("row_no"), col("n_onsets").alias("alert_no")
    )
    alert_starts = sustained.filter("is_onset").select(
        "server", col("n_onsets").alias("alert_no"), col("t15").alias("alert_t15")
    )
    ticket_stats = (
        range_join.ticket_counts()
        .withColumn("row_no", col("before_n_sustained") + 1)
        .join(row_to_alert, ["server", "row_no"], "left")
        .join(alert_starts, ["server", "alert_no"], "left")
        .select(
            "incident_id",
            "n_buckets",
            "n_sustained",
            when(col("n_sustained") > 0, col("alert_t15")).alias("alert_t15"),
        )
    )
    lead_minutes = (unix_micros("started_at") - unix_micros("alert_t15")) / 60e6
    return (
        incidents.join(ticket_stats, "incident_id", "left")
        .fillna({"n_buckets": 0, "n_sustained": 0})
        .select(
            "incident_id",
            "server",
            "n_buckets",
            "n_sustained",
            "alert_t15",
            lead_minutes.alias("lead_minutes"),
        )
    )


def attribution_confusion(events: DataFrame, incidents: DataFrame) -> DataFrame:
    """Count matching (ticket, event) pairs and distinct tickets by recorded cause and attributed resource."""
    attributed_events = events.select(
        "server", "t15", resource_class("dominant_metric").alias("resource")
    )
    range_join = TicketRangeJoin(
        attributed_events,
        incidents,
        {resource: col("resource") == resource for resource in RESOURCES},
    )
    return (
        range_join.ticket_counts()
        .unpivot("incident_id", list(RESOURCES), "alert_resource", "n_events")
        .filter("n_events > 0")
        .join(
            incidents.select(
                "incident_id", resource_class("cause").alias("cause_resource")
            ),
            "incident_id",
        )
        .groupBy("cause_resource", "alert_resource")
        .agg(F.sum("n_events").alias("n_pairs"), count("*").alias("n_incidents"))
    )
