"""Exact quantiles for groups of any size.

Spark's ``percentile`` collects a group's values in one task, so it is used only when every group is
known to be small. Otherwise quantiles are found by iterative selection: a histogram with map-side
aggregation identifies the value ranges that contain the target ranks, and those ranges are refined
until they are small enough to sort. Each pass narrows a range by a factor of a few thousand.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import count, expr, isnan, percentile, percentile_approx

from faultcast.functions.literals import double_array, number_literal
from faultcast.workspace import materialize_lookup

# Maximum number of values per group that a single task may buffer or sort.
MAX_GROUP_VALUES = 100_000

# The initial bins are data-independent: each is about 0.1% wide, and there are at most 1.5 million.
_LOGARITHMIC_BINS = "floor(sign(_value) * log1p(abs(_value)) * 1024)"
# Later passes use equal-width bins. Each endpoint gets its own bin so that every pass makes progress.
_EQUAL_WIDTH_BINS = "CASE _value WHEN low THEN -1 WHEN high THEN -2 ELSE width_bucket(_value, low, high, 4096) END"
_RANGE_AGGREGATES = ("count(*) AS size", "min(_value) AS low", "max(_value) AS high")


def exact_quantiles(
    df: DataFrame,
    value_col: str,
    probabilities: Sequence[float],
    keys: Sequence[str] = (),
    largest_group: int | None = None,
) -> DataFrame:
    """Return ``n_values`` and a ``quantiles`` array for each group with non-null ``keys`` and at least one value.

    Each quantile is linearly interpolated at position ``p * (n - 1)`` of the sorted non-null values.
    ``largest_group`` is an optional upper bound on the group size.
    """
    values_df = df.selectExpr(*keys, f"CAST({value_col} AS DOUBLE) AS _value").dropna(
        subset=["_value"]
    )
    if largest_group is None or largest_group > MAX_GROUP_VALUES:
        # Add a dummy join key that the optimizer cannot constant-fold, so joins stay hash joins even without keys.
        return _compute_quantiles_by_binning(
            values_df.withColumn("_all", isnan("_value")),
            [*keys, "_all"],
            probabilities,
        ).drop("_all")
    quantiles = percentile("_value", double_array(probabilities))
    return (
        values_df.groupBy(*keys)
        .agg(count("*").alias("n_values"), quantiles.alias("quantiles"))
        .filter("n_values > 0")
    )


def exact_percentiles(
    df: DataFrame,
    value_col: str,
    percentiles: Sequence[float],
    n_rows: int | None = None,
) -> tuple[int, list[float | None]]:
    """Collect a column's non-null count and exact percentiles (0 to 100) to the driver."""
    rows = exact_quantiles(
        df, value_col, [p / 100 for p in percentiles], largest_group=n_rows
    ).collect()
    return (
        (rows[0].n_values, rows[0].quantiles)
        if rows
        else (0, [None] * len(percentiles))
    )


def approximate_quantiles(
    value_col: str, probabilities: Sequence[float], relative_error: float
) -> Column:
    """Return a single-pass aggregate that estimates quantiles with a rank error of at most ``relative_error``."""
    return percentile_approx(
        value_col, double_array(probabilities), round(1 / relative_error)
    )


def _compute_quantiles_by_binning(
    values_df: DataFrame, keys: Sequence[str], probabilities: Sequence[float]
) -> DataFrame:
    """Refine each group's histogram to the values adjacent to each quantile position, then interpolate.

    A range holds ``size`` values from ``low`` to ``high``. ``below`` counts how many of the group's
    ``n_values`` are less than ``low``.
    """
    positions = [f"(n_values - 1) * {number_literal(p)}" for p in probabilities]
    contains_target_rank = " OR ".join(
        _contains_rank_sql(f"{round_fn}({position})")
        for position in positions
        for round_fn in ("floor", "ceil")
    )
    keys_sql = ", ".join(keys)

    def find_target_bins(df: DataFrame, bin_sql: str, *range_columns: str) -> DataFrame:
        bins_df = df.groupBy(*keys, *range_columns, expr(f"{bin_sql} AS bin")).agg(
            *map(expr, _RANGE_AGGREGATES)
        )
        preceding_count_sql = f"sum(size) OVER (PARTITION BY {', '.join([keys_sql, *range_columns])} ORDER BY low) - size"
        n_values_sql, rank_offset_sql = range_columns or (
            f"sum(size) OVER (PARTITION BY {keys_sql})",
            "0",
        )
        count_exprs = (
            f"{n_values_sql} AS n_values",
            f"{rank_offset_sql} + {preceding_count_sql} AS below",
        )
        return bins_df.selectExpr(*keys, "size", "low", "high", *count_exprs).filter(
            contains_target_rank
        )

    def refine_ranges(ranges_df: DataFrame, bin_sql: str) -> DataFrame:
        in_range_df = values_df.join(ranges_df, list(keys)).filter(
            "_value BETWEEN low AND high"
        )
        return find_target_bins(in_range_df, bin_sql, "n_values", "below")

    ranges_df = materialize_lookup(find_target_bins(values_df, _LOGARITHMIC_BINS))
    while not ranges_df.filter(f"size > {MAX_GROUP_VALUES} AND low < high").isEmpty():
        ranges_df = materialize_lookup(refine_ranges(ranges_df, _EQUAL_WIDTH_BINS))
    quantiles = expr(
        f"array({', '.join(map(_interpolation_sql, positions))}) AS quantiles"
    )
    return refine_ranges(ranges_df, "_value").groupBy(*keys, "n_values").agg(quantiles)


def _interpolation_sql(position: str) -> str:
    lower, upper = (
        f"max(IF({_contains_rank_sql(f'{round_fn}({position})')}, low, NULL))"
        for round_fn in ("floor", "ceil")
    )
    return f"IF({lower} = {upper}, {lower}, {lower} + ({upper} - {lower}) * ({position} - floor({position})))"


def _contains_rank_sql(rank: str) -> str:
    return f"(below <= {rank} AND {rank} < below + size)"
