"""Fill in missing buckets between each instance's first and last observation, with optional forward fill.

Instead of joining against a calendar table, each observed row is exploded up to the next one. Unless
the whole series is shorter than a block, the work is partitioned by instance and time block. Each
block receives the state of earlier blocks through one extra *seed row*, which is derived from
one summary row per block.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    explode,
    expr,
    isnotnull,
    isnull,
    lag,
    last,
    lead,
    lit,
    max_by,
    sequence,
    when,
    xxhash64,
)

from faultcast.functions.timeline import QUARTER_HOURS, Timeline
from faultcast.operators.series import KEYS, Series, column_of
from faultcast.workspace import materialize_with_stats, spread

# Approximate number of output rows per batch when building grids for short series, regardless of gap size.
_BATCH_ROWS = 16_384


def series_bounds(
    rows: DataFrame, timeline: Timeline = QUARTER_HOURS, **extra_aggs: Column
) -> DataFrame:
    """Return ``first_t15``, ``last_t15``, any ``extra_aggs`` and ``n_buckets`` (including gaps) per instance."""
    bounds = rows.groupBy("instance").agg(
        F.min("t15").alias("first_t15"),
        F.max("t15").alias("last_t15"),
        *(column.alias(name) for name, column in extra_aggs.items()),
    )
    return bounds.withColumn("n_buckets", timeline.span("first_t15", "last_t15"))


def grid_rows(series: Series, ffill_metrics: Sequence[str] = ()) -> DataFrame:
    """Return the rows of ``series`` plus a row flagged ``is_gap`` for each missing bucket between them.

    Metrics in ``ffill_metrics`` are forward-filled with the instance's last non-null value.
    Missing values of other metrics stay null.
    """
    timeline = series.timeline
    columns = [column_of(metric) for metric in series.metrics]
    ffill_columns = [column_of(metric) for metric in ffill_metrics]
    source_rows = series.rows.select(
        "instance",
        timeline.block("t15").alias("block"),
        timeline.slot("t15").alias("slot"),
        lit(True).alias("observed"),
        lit(None).cast("long").alias("stop"),
        *columns,
    )
    keys, n_rows = ["instance"], series.n_rows
    if not series.is_short:
        # A single outlier timestamp can add years of rows, so size the partitions by the output row count.
        seed_rows, stats = materialize_with_stats(
            _build_block_seeds(source_rows, ffill_columns, timeline),
            n_rows="sum(stop - slot + 1)",
        )
        keys = ["instance", "block"]
        n_rows = stats["n_rows"]
        source_rows = source_rows.unionByName(seed_rows, allowMissingColumns=True)

    window_spec = f"PARTITION BY {', '.join(keys)} ORDER BY slot, observed"
    running_window = f"OVER ({window_spec} ROWS UNBOUNDED PRECEDING)"
    slot_ranges = spread(source_rows, n_rows, *keys).selectExpr(
        *(
            (
                f"last({name}, true) {running_window} AS {name}"
                if name in ffill_columns
                else name
            )
            for name in source_rows.columns
        ),
        f"coalesce(lead(slot) OVER ({window_spec}) - 1, first(stop) {running_window}, slot) AS last_slot",
    )
    values = (
        name if name in ffill_columns else f"IF(is_gap, NULL, {name}) AS {name}"
        for name in columns
    )
    return (
        slot_ranges.filter("last_slot >= slot")
        .selectExpr("*", "explode(sequence(slot, last_slot)) AS filled")
        .withColumns(
            {
                "t15": timeline.start(col("filled")),
                "is_gap": expr("NOT observed OR filled > slot"),
            }
        )
        .selectExpr(*KEYS, "is_gap", *values)
    )


def short_grid_rows(series: Series, ffill_metrics: Sequence[str]) -> DataFrame:
    """Build the time grid for a series that ``is_short``, with each instance's rows contiguous and sorted by time.

    Metrics in ``ffill_metrics`` are forward-filled, and leading nulls get the median of the instance's other
    rows. A row's position is derived from its timestamp, so Spark only has to make each instance's rows contiguous.
    Sorting by one hash does that much faster than the windows in :func:`grid_rows`, which compare names and times.
    """
    ffill_columns = [column_of(metric) for metric in ffill_metrics]
    values = [
        col(name).cast("double") if name in ffill_columns else name
        for name in map(column_of, series.metrics)
    ]
    rows = series.rows.select(
        "instance", series.timeline.slot("t15").alias("t15"), *values
    )
    partitioned_df = spread(rows, series.n_rows, "instance").withColumn(
        "_run", xxhash64("instance")
    )

    def build_grids(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for table in _rebatch_by_run(batches):
            yield from _build_grid_batches(table, ffill_columns)

    grid = partitioned_df.sortWithinPartitions("_run").mapInArrow(
        build_grids, rows.schema.toNullable()
    )
    return grid.withColumn("t15", series.timeline.start(col("t15")))


def fill_time_grid(series: Series) -> Series:
    """Return a regular series, adding rows with null metrics for missing buckets."""
    return fill_forward(series, ())


def fill_forward(series: Series, metrics: Sequence[str]) -> Series:
    """Return a regular series with ``metrics`` forward-filled across gaps of any length."""
    return Series.of(
        grid_rows(series, metrics).drop("is_gap"), series.metrics, series.timeline
    )


def _build_block_seeds(
    source_rows: DataFrame, ffill_columns: Sequence[str], timeline: Timeline
) -> DataFrame:
    """Build one seed row per block in each instance's time range, including empty blocks.

    Each row holds the block's first slot, its last slot (``stop``) and the values forward-filled from earlier blocks.
    """
    summaries = source_rows.groupBy("instance", "block").agg(
        F.min("slot").alias("first_slot"),
        F.max("slot").alias("last_slot"),
        *(
            max_by(name, when(isnotnull(name), col("slot"))).alias(name)
            for name in ffill_columns
        ),
    )
    window_spec = Window.partitionBy("instance").orderBy("block")
    preceding_window = window_spec.rowsBetween(Window.unboundedPreceding, -1)
    with_neighbors = summaries.withColumns(
        {
            "is_first": isnull(lag("block").over(window_spec)),
            "next_block": lead("block").over(window_spec),
            **{
                f"before_{name}": last(name, ignorenulls=True).over(preceding_window)
                for name in ffill_columns
            },
        }
    )
    seed_block = col("opened")
    is_empty = seed_block > col("block")
    block_start = seed_block * timeline.block_buckets
    block_end = block_start + timeline.block_buckets - 1
    block_range = sequence("block", coalesce(col("next_block") - 1, "block"))
    return with_neighbors.withColumn("opened", explode(block_range)).select(
        "instance",
        seed_block.alias("block"),
        when(col("is_first") & ~is_empty, col("first_slot"))
        .otherwise(block_start)
        .alias("slot"),
        lit(False).alias("observed"),
        when(isnull("next_block"), col("last_slot")).otherwise(block_end).alias("stop"),
        *(
            coalesce(when(is_empty, col(name)), f"before_{name}").alias(name)
            for name in ffill_columns
        ),
    )


def _rebatch_by_run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    """Regroup batches into tables that split only where ``_run`` changes, and drop that column."""
    buffer = []
    for batch in filter(len, batches):
        run_ids = batch["_run"].to_numpy()
        if last_run_start := int(run_ids.searchsorted(run_ids[-1])):
            yield pa.Table.from_batches([*buffer, batch[:last_run_start]]).drop_columns(
                "_run"
            ).combine_chunks()
            buffer = []
        buffer.append(batch[last_run_start:])
    if buffer:
        yield pa.Table.from_batches(buffer).drop_columns("_run").combine_chunks()


def _build_grid_batches(
    rows: pa.Table, ffill_columns: Sequence[str]
) -> Iterator[pa.RecordBatch]:
    """Yield time grids, a few instances per batch. Expects all rows of each instance, with slot numbers in ``t15``."""
    instances = rows["instance"].chunk(0).dictionary_encode("encode")
    slots = rows["t15"].to_numpy()
    instance_ids = instances.indices.to_numpy()
    n_instances = len(instances.dictionary)
    first_slots = np.full(n_instances, slots.max())
    last_slots = np.full(n_instances, slots.min())
    np.minimum.at(first_slots, instance_ids, slots)
    np.maximum.at(last_slots, instance_ids, slots)
    sizes = last_slots - first_slots + 1
    starts = sizes.cumsum() - sizes
    grid_positions = slots + (starts - first_slots)[instance_ids]
    for batch_instances in np.split(
        np.arange(n_instances), np.flatnonzero(np.diff(starts // _BATCH_ROWS)) + 1
    ):
        grid_instances = batch_instances.repeat(sizes[batch_instances])
        offset = starts[batch_instances[0]]
        # Input row index for each grid row, or -1 for a gap.
        source_indices = np.full(len(grid_instances), -1)
        observed_indices = np.flatnonzero(
            (instance_ids >= batch_instances[0]) & (instance_ids <= batch_instances[-1])
        )
        source_indices[grid_positions[observed_indices] - offset] = observed_indices
        grid = {
            "instance": instances.dictionary.take(grid_instances),
            "t15": pa.array(
                np.arange(offset, offset + len(grid_instances))
                + (first_slots - starts)[grid_instances]
            ),
        }
        take_indices = pa.array(source_indices, mask=source_indices < 0)
        for name in rows.column_names[len(KEYS) :]:
            values = rows[name].chunk(0).take(take_indices)
            grid[name] = (
                _forward_fill_with_median(
                    values, starts[batch_instances] - offset, sizes[batch_instances]
                )
                if name in ffill_columns
                else values
            )
        yield pa.record_batch(grid)


def _forward_fill_with_median(
    column: pa.Array, starts: np.ndarray, sizes: np.ndarray
) -> pa.Array:
    """Forward-fill nulls per instance, then fill leading nulls with the median of the instance's other rows."""
    last_valid_indices = np.maximum.accumulate(
        np.where(np.asarray(column.is_valid()), np.arange(len(column)), -1)
    )
    values = column.to_numpy(zero_copy_only=False)[last_valid_indices]
    is_null = last_valid_indices < starts.repeat(sizes)
    n_leading = np.add.reduceat(is_null, starts)
    for i in np.flatnonzero((n_leading > 0) & (n_leading < sizes)):
        leading = slice(starts[i], starts[i] + n_leading[i])
        sorted_values = np.sort(values[leading.stop : starts[i] + sizes[i]])
        low = sorted_values[(len(sorted_values) - 1) // 2].item()
        high = sorted_values[len(sorted_values) // 2].item()
        values[leading], is_null[leading] = (
            low if low == high else low / 2 + high / 2
        ), False
    return pa.array(values, mask=is_null)
