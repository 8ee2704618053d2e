"""Wide-format time series: one row per instance and time bucket, one column per metric.

Query plans grow with the column count, so data with many metrics uses long (*tall*) format instead. Each
(instance, metric) pair is encoded as its own single-metric instance, so the same operators still apply.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Callable, Iterable, Mapping, Sequence
from dataclasses import dataclass, replace

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, expr, lit, posexplode

from faultcast.functions.literals import number_literal, string_array, text_literal
from faultcast.functions.timeline import QUARTER_HOURS, Timeline
from faultcast.workspace import materialize_with_stats

KEYS = ("instance", "t15")
LONG_FORMAT_METRIC = "value"


def normalize_metric_name(metric: str) -> str:
    """Normalize a metric name to lowercase letters, digits and underscores: ``disk_pct_C:`` becomes ``disk_pct_c``."""
    return re.sub("[^a-z0-9]+", "_", metric.lower()).strip("_")


def column_of(metric: str) -> str:
    """Return the column name for a metric.

    Metric names are case-sensitive free text, while Spark column names are case-insensitive,
    so a hash of the original name is appended to avoid collisions.
    """
    return f"m_{normalize_metric_name(metric)[:32]}_{hashlib.sha256(metric.encode()).hexdigest()[:12]}"


def metric_map(metrics: Sequence[str]) -> Column:
    """Build a map column of original metric name to value from the wide-format metric columns."""
    entries = ", ".join(
        f"{text_literal(metric)}, {column_of(metric)}" for metric in metrics
    )
    return expr(f"CAST(map({entries}) AS MAP<STRING, DOUBLE>)")


def stack_metrics(
    rows: DataFrame,
    metrics: Sequence[str],
    id_columns: Sequence[str],
    **fields: Callable[[str], str],
) -> DataFrame:
    """Unpivot to one row per ``metric``, computing each named field from the SQL ``fields[name](metric)``."""

    def build_case_expr(field_sql: Callable[[str], str]) -> str:
        cases = " ".join(
            f"WHEN {index} THEN {field_sql(metric)}"
            for index, metric in enumerate(metrics)
        )
        return f"CASE _place {cases} END" if metrics else "NULL"

    # Explode only the constant array of names. An array of structs would be rebuilt for every row.
    exploded_df = rows.select(
        "*", posexplode(string_array(metrics)).alias("_place", "_metric")
    )
    value_exprs = (
        f"CAST({build_case_expr(field_sql)} AS DOUBLE) AS {name}"
        for name, field_sql in fields.items()
    )
    return exploded_df.selectExpr(*id_columns, "_metric AS metric", *value_exprs)


def encode_series_key() -> Column:
    """Encode ``instance`` and ``metric`` as the composite key of a long-format series."""
    return expr("concat(lpad(length(instance), 10, '0'), instance, metric)")


def decode_series_key() -> dict[str, Column]:
    """Decode the composite key of a long-format series into ``instance`` and ``metric`` columns."""
    length = "int(left(instance, 10))"
    return {
        "instance": expr(f"substr(instance, 11, {length})"),
        "metric": expr(f"substr(instance, 11 + {length})"),
    }


@dataclass(frozen=True)
class Series:
    """A wide-format DataFrame and the statistics collected when it was materialized.

    Attributes:
        rows: DataFrame with ``instance``, ``t15`` and one ``column_of(metric)`` column per metric.
        metrics: metrics with at least one non-null value.
        incomplete: metrics that may still contain nulls.
        n_rows: upper bound on the row count.
        slots: range of time slots covering all rows, which also bounds the row count per instance.
        catalog: for a long-format series, the materialized table of every ``metric`` paired with each instance.
        is_grouped: whether each instance's rows are contiguous within one partition and sorted by time.
    """

    rows: DataFrame
    metrics: tuple[str, ...]
    incomplete: frozenset[str]
    n_rows: int
    slots: range
    timeline: Timeline
    catalog: DataFrame | None = None
    is_grouped: bool = False

    @classmethod
    def of(
        cls, rows: DataFrame, metrics: Sequence[str], timeline: Timeline = QUARTER_HOURS
    ) -> Series:
        """Materialize a wide-format DataFrame as a series, dropping all-null metrics."""
        slot = timeline.slot("t15")
        count_exprs = {
            column_of(metric): f"count({column_of(metric)})" for metric in metrics
        }
        df, stats = materialize_with_stats(
            rows, n_rows=count("*"), first=F.min(slot), last=F.max(slot), **count_exprs
        )
        present_metrics = tuple(
            metric for metric in metrics if stats[column_of(metric)]
        )
        return cls(
            rows=df.drop(*(column for column in count_exprs if not stats[column])),
            metrics=present_metrics,
            incomplete=frozenset(
                metric
                for metric in present_metrics
                if stats[column_of(metric)] < stats["n_rows"]
            ),
            n_rows=stats["n_rows"],
            slots=(
                range(stats["first"], stats["last"] + 1)
                if stats["n_rows"]
                else range(0)
            ),
            timeline=timeline,
        )

    @property
    def is_tall(self) -> bool:
        """Whether the series is in long format, keyed by encoded (instance, metric) pairs."""
        return self.catalog is not None

    @property
    def server(self) -> Column:
        """The source instance of each row, in either wide or long format."""
        return decode_series_key()["instance"] if self.is_tall else col("instance")

    @property
    def is_short(self) -> bool:
        """Whether every instance's history is guaranteed to fit in one block, so it needs no splitting."""
        return len(self.slots) <= self.timeline.block_buckets

    def lacking(self, metrics: Iterable[str] | None = None) -> list[str]:
        """Return the subset of ``metrics`` (default: all metrics) that may still contain nulls."""
        return [
            metric
            for metric in (self.metrics if metrics is None else metrics)
            if metric in self.incomplete
        ]

    def with_rows(self, rows: DataFrame) -> Series:
        """Return a copy with filtered or imputed ``rows``, for which the existing bounds remain valid."""
        return replace(self, rows=rows, is_grouped=False)

    def fill(self, fill_values: Mapping[str, float]) -> Series:
        """Fill nulls in each given metric with its constant fill value."""
        if not fill_values:
            return self
        literals = {
            column_of(metric): number_literal(value)
            for metric, value in fill_values.items()
        }
        filled_df = self.rows.selectExpr(
            *(
                (
                    f"coalesce({name}, {literals[name]}) AS {name}"
                    if name in literals
                    else name
                )
                for name in self.rows.columns
            )
        )
        return replace(
            self, rows=filled_df, incomplete=self.incomplete.difference(fill_values)
        )

    def long(self) -> DataFrame:
        """Unpivot to ``instance``, ``t15``, ``metric`` and ``value``, keeping null values."""
        long_df = stack_metrics(self.rows, self.metrics, KEYS, value=column_of)
        return long_df.withColumns(decode_series_key()) if self.is_tall else long_df


def sort_series(rows: DataFrame) -> DataFrame:
    """Sort by instance, then bucket. Only sinks need this ordering."""
    return rows.orderBy(*KEYS)


def preview(rows: DataFrame, n: int = 5) -> DataFrame:
    """Return the first ``n`` rows, sorted by instance and bucket."""
    return sort_series(rows).limit(n)


def union_series(dfs_by_origin: Mapping[str, DataFrame]) -> DataFrame:
    """Union wide-format DataFrames by column name, adding an ``origin`` label. Missing columns become null."""
    union_df, *other_dfs = (
        df.select(lit(origin).alias("origin"), "*")
        for origin, df in dfs_by_origin.items()
    )
    for other_df in other_dfs:
        union_df = union_df.unionByName(other_df, allowMissingColumns=True)
    return union_df
