"""Skew-resistant window operations that avoid processing a server's full history in one task.

Windows are partitioned by server and time block. For a bounded frame, the lookback rows are
replicated from the previous block. An unbounded frame is computed within each block first and
then combined with the aggregate of the preceding blocks, which needs only one row per block.
"""

from __future__ import annotations

from collections.abc import Callable, Mapping, Sequence
from itertools import accumulate

from pyspark.sql import Column, DataFrame, Window, WindowSpec
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    desc,
    explode,
    isnull,
    lead,
    least,
    lit,
    row_number,
    sequence,
    spark_partition_id,
    when,
)

from faultcast.functions.literals import double_array
from faultcast.functions.timeline import QUARTER_HOURS, Timeline
from faultcast.workspace import (
    materialize_lookup,
    materialize,
    materialize_with_stats,
    spread,
)

# Window partition keys used by apply_trailing_window.
BLOCK_KEYS = ("instance", "_block")


def apply_trailing_window(
    df: DataFrame,
    depth: int,
    compute: Callable[[DataFrame, str], DataFrame],
    timeline: Timeline = QUARTER_HOURS,
    n_rows: int | None = None,
) -> DataFrame:
    """Apply ``compute(df, window)`` with a lookback of up to ``depth`` rows to series with one row per bucket.

    ``window`` is the ``PARTITION BY ... ORDER BY ...`` clause to use. ``compute`` must preserve all input columns.
    """
    source_block = timeline.block("t15")
    replicated_df = df.withColumn(
        "_block",
        explode(sequence(source_block, timeline.block(timeline.shift("t15", depth)))),
    )
    windowed_df = compute(
        spread(replicated_df, n_rows, *BLOCK_KEYS),
        f"PARTITION BY {', '.join(BLOCK_KEYS)} ORDER BY t15",
    )
    return windowed_df.filter(col("_block") == source_block).drop("_block")


def with_running_totals(
    df: DataFrame,
    key: str,
    increments: Mapping[str, Column],
    tiebreak_cols: Sequence[str] = (),
    timeline: Timeline = QUARTER_HOURS,
    by_range: bool = False,
) -> DataFrame:
    """Add a per-key cumulative sum, including the current row, for each named integer expression in ``increments``.

    With ``by_range``, blocks are evenly sized range partitions instead of time intervals. This costs
    an extra shuffle, but splits a hot key even when its rows are concentrated in time.
    """
    block_id = timeline.block("t15")
    if by_range:
        df, block_id = (
            df.repartitionByRange(key, "t15", *tiebreak_cols),
            spark_partition_id(),
        )
    block_window = Window.partitionBy(key, "_block").orderBy("t15", *tiebreak_cols)
    running_totals = {
        name: _null_to_zero(F.sum(expr).over(_cumulative_window(block_window)))
        for name, expr in increments.items()
    }
    windowed_df, block_ends_df = _apply_block_window(
        df, block_window, running_totals, block_id
    )
    if block_ends_df is not None:
        prior_blocks_window = _preceding_window(
            Window.partitionBy(key).orderBy("_block")
        )
        offsets_df = block_ends_df.select(
            key,
            "_block",
            *(
                F.sum(name).over(prior_blocks_window).alias(f"_{name}")
                for name in increments
            ),
        )
        windowed_df = windowed_df.join(
            materialize_lookup(offsets_df), [key, "_block"]
        ).withColumns(
            {name: col(name) + _null_to_zero(f"_{name}") for name in increments}
        )
    return windowed_df.select(
        *(name for name in df.columns if name not in increments), *increments
    )


def with_reverse_running_min(
    df: DataFrame,
    key: str,
    value_col: str,
    output_col: str,
    timeline: Timeline = QUARTER_HOURS,
) -> DataFrame:
    """Add ``output_col``: the per-key minimum of ``value_col`` over the current row and rows with a later ``t15``."""
    block_window = Window.partitionBy(key, "_block").orderBy(desc("t15"))
    running_min = {output_col: F.min(value_col).over(_cumulative_window(block_window))}
    windowed_df, block_ends_df = _apply_block_window(
        df, block_window, running_min, timeline.block("t15")
    )
    if block_ends_df is not None:
        later_blocks_window = _preceding_window(
            Window.partitionBy(key).orderBy(desc("_block"))
        )
        later_min_df = block_ends_df.select(
            key, "_block", F.min(output_col).over(later_blocks_window).alias("_carried")
        )
        windowed_df = windowed_df.join(
            materialize_lookup(later_min_df), [key, "_block"]
        ).withColumn(output_col, least(output_col, "_carried"))
    return windowed_df.select(*df.columns, output_col)


def with_streaks(
    df: DataFrame,
    key: str,
    flags: Mapping[str, Column],
    timeline: Timeline = QUARTER_HOURS,
) -> DataFrame:
    """Add each flag's streak length (consecutive true rows so far), and the previous row's as ``<name>_before``.

    Time gaps do not reset a streak. Also adds ``row_no``, the 1-based row number per key ordered by ``t15``.
    ``row_no`` minus the streak length is constant within a streak.
    """
    block_window = Window.partitionBy(key, "_block").orderBy("t15")
    block_row_no = row_number().over(block_window)
    row_no = col("row_no")
    last_resets = {
        name: F.max(when(~flag, block_row_no)).over(_preceding_window(block_window))
        for name, flag in flags.items()
    }
    windowed_df, block_ends_df = _apply_block_window(
        df, block_window, {"row_no": block_row_no, **last_resets}, timeline.block("t15")
    )
    if block_ends_df is not None:
        prior_blocks_window = _preceding_window(
            Window.partitionBy(key).orderBy("_block")
        )
        offset = col("_offset")
        block_last_resets = {
            name: offset + when(flag, col(name)).otherwise(row_no)
            for name, flag in flags.items()
        }
        prior_state_df = block_ends_df.withColumn(
            "_offset", _null_to_zero(F.sum(row_no).over(prior_blocks_window))
        ).select(
            key,
            "_block",
            offset,
            *(
                F.max(block_last_resets[name])
                .over(prior_blocks_window)
                .alias(f"_{name}")
                for name in flags
            ),
        )
        windowed_df = windowed_df.join(
            materialize_lookup(prior_state_df), [key, "_block"]
        ).withColumns(
            {
                "row_no": offset + row_no,
                **{name: coalesce(offset + col(name), f"_{name}") for name in flags},
            }
        )
    return windowed_df.select(
        *df.columns,
        row_no,
        *(
            when(flag, row_no - _null_to_zero(name)).otherwise(0).alias(name)
            for name, flag in flags.items()
        ),
        *((row_no - 1 - _null_to_zero(name)).alias(f"{name}_before") for name in flags),
    )


def with_row_numbers(df: DataFrame, order: Sequence[str], output_col: str) -> DataFrame:
    """Add a global 1-based row number in the given order by numbering each range partition and adding its offset."""
    partitioned_df = materialize(
        df.repartitionByRange(*order).withColumn("_block", spark_partition_id())
    )
    # Collects only one row per partition.
    partition_sizes = dict(partitioned_df.groupBy("_block").count().collect())
    offsets = accumulate(
        (
            partition_sizes.get(block_id, 0)
            for block_id in range(max(partition_sizes, default=0))
        ),
        initial=0,
    )
    block_row_no = row_number().over(Window.partitionBy("_block").orderBy(*order))
    return partitioned_df.withColumn(
        output_col, double_array(offsets)[col("_block")].cast("long") + block_row_no
    ).drop("_block")


def get_latest_rows(df: DataFrame, key: str, n: int = 1) -> DataFrame:
    """Return the latest ``n`` rows per key by ``t15``, with a ``recency`` rank starting at 1.

    Spark also applies the limit before the shuffle, so a hot key shuffles at most ``n`` rows per map task.
    """
    recency = row_number().over(Window.partitionBy(key).orderBy(desc("t15")))
    return df.withColumn("recency", recency).filter(col("recency") <= n)


def _apply_block_window(
    df: DataFrame,
    block_window: WindowSpec,
    window_exprs: Mapping[str, Column],
    block_id: Column,
) -> tuple[DataFrame, DataFrame | None]:
    """Return ``df`` with ``window_exprs`` added, and each block's last row (None if there is at most one block)."""
    windowed_df, block_stats = materialize_with_stats(
        df.withColumn("_block", block_id).withColumns(
            {**window_exprs, "_ends_block": isnull(lead("t15").over(block_window))}
        ),
        first="min(_block)",
        last="max(_block)",
    )
    return windowed_df, (
        windowed_df.filter("_ends_block")
        if block_stats["first"] != block_stats["last"]
        else None
    )


def _cumulative_window(ordered_window: WindowSpec) -> WindowSpec:
    return ordered_window.rowsBetween(Window.unboundedPreceding, Window.currentRow)


def _preceding_window(ordered_window: WindowSpec) -> WindowSpec:
    return ordered_window.rowsBetween(Window.unboundedPreceding, -1)


def _null_to_zero(column: Column | str) -> Column:
    return coalesce(column, lit(0))
