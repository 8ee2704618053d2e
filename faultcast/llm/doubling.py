"""Distributed prefix doubling to find suffixes of symbol sequences that share a common prefix.

Each iteration sorts the suffixes by their own rank and the rank at an increasing offset, then re-ranks
them. A suffix leaves the loop once it is unique or has been compared to its requested depth.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator, Sequence
from functools import partial, reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, coalesce, col, expr, least, lit

from faultcast.llm.scratch import ScratchSpace

POSITION_COLUMNS = ("text_no", "place")
# A rank holds the partition id in its high bits and the dense rank within the partition in this many low bits.
_RANK_BITS = 40


def find_tied_suffixes(suffixes: DataFrame, scratch: ScratchSpace) -> DataFrame:
    """Return suffixes that may share their first ``depth`` symbols with another, with a ``rank`` for that prefix.

    Each row holds the ``symbol`` at position ``place`` of text ``text_no``, and ``reach`` is the number of
    symbols to rank it by. ``place + reach`` must be non-decreasing within a text. ``depth`` equals ``reach``,
    or is 0 for rows only needed to rank others. Suffixes of equal depth get the same rank if and only if
    they match up to that depth. Other columns are passed through.
    """
    ranked = rank_rows(suffixes, ["symbol"], scratch)
    prefix_len = 1
    results = []
    while True:
        results.append(
            ranked.filter(col("depth").between(prefix_len // 2 + 1, prefix_len))
        )
        pending = ranked.filter(col("reach") > prefix_len)
        if pending.isEmpty():
            return reduce(DataFrame.union, results).drop("tied", "leads")
        # The final offset is shortened so that the two halves overlap and end exactly at the requested depth.
        offset = least(lit(prefix_len), col("reach") - prefix_len)
        second_ranks = ranked.selectExpr(
            "text_no", "place AS ahead", "rank AS second_rank"
        )
        rank_pairs = (
            pending.withColumnRenamed("rank", "first_rank")
            .withColumns({"offset": offset, "ahead": col("place") + offset})
            .join(second_ranks, ["text_no", "ahead"])
            .drop("ahead", "tied", "leads")
        )
        ranked = rank_rows(rank_pairs, ["first_rank", "second_rank", "offset"], scratch)
        prefix_len = 2 * prefix_len


def rank_rows(
    df: DataFrame, keys: Sequence[str], scratch: ScratchSpace, keep_unique: bool = False
) -> DataFrame:
    """Sort by ``keys`` and replace them with a ``rank`` that preserves their order and ties.

    ``tied`` flags shared ranks, and ``leads`` flags the first row of each rank. Rows are range-partitioned
    by key and position, so a hot key is spread over many tasks. Ranks are then reconciled across
    partition boundaries.
    """
    sort_cols = [*keys, *POSITION_COLUMNS]
    schema = f"{df.drop(*keys).schema.toDDL()}, rank bigint, tied boolean, leads boolean, seam string"
    ranked = scratch.store(
        df.repartitionByRange(*sort_cols)
        .sortWithinPartitions(*sort_cols)
        .mapInArrow(
            partial(_rank_partition, keys=list(keys), keep_unique=keep_unique), schema
        )
    )
    ranks_by_key = defaultdict(set)
    # Only the first and last row of each partition are collected to the driver.
    for key, rank in ranked.filter("seam IS NOT NULL").select("seam", "rank").collect():
        ranks_by_key[key].add(rank)
    rank_map = {
        rank: min(ranks)
        for ranks in ranks_by_key.values()
        if len(ranks) > 1
        for rank in ranks
    }
    ranked = ranked.drop("seam")
    if rank_map:
        rank_map_df = df.sparkSession.createDataFrame(
            pa.table({"rank": list(rank_map), "least": list(rank_map.values())})
        )
        reconciled_cols = {
            "rank": coalesce("least", "rank"),
            "tied": expr("tied OR least IS NOT NULL"),
            "leads": expr("leads AND rank = coalesce(least, rank)"),
        }
        ranked = (
            ranked.join(broadcast(rank_map_df), "rank", "left")
            .withColumns(reconciled_cols)
            .select(ranked.columns)
        )
    return ranked if keep_unique else ranked.filter("tied")


def _rank_partition(
    batches: Iterator[pa.RecordBatch], keys: list[str], keep_unique: bool
) -> Iterator[pa.RecordBatch]:
    def serialize_key(batch: pa.RecordBatch, row_index: int) -> str:
        return repr([batch[key][row_index].as_py() for key in keys])

    rank = TaskContext.get().partitionId() << _RANK_BITS
    previous_key = None
    batches = (batch for batch in batches if len(batch))
    batch = next(batches, None)
    while batch is not None:
        next_batch = next(batches, None)
        first_key = serialize_key(batch, 0)
        last_key = serialize_key(batch, -1)
        key_changed = reduce(
            pc.or_, (pc.not_equal(batch[key][1:], batch[key][:-1]) for key in keys)
        )
        ends_run = next_batch is None or serialize_key(next_batch, 0) != last_key
        run_boundaries = np.concatenate(
            [
                [first_key != previous_key],
                key_changed.to_numpy(zero_copy_only=False),
                [ends_run],
            ]
        )
        ranks = rank + np.cumsum(run_boundaries[:-1])
        tied = ~(run_boundaries[:-1] & run_boundaries[1:])
        partition_boundary_keys = np.full(len(batch), None)
        if previous_key is None:
            partition_boundary_keys[0] = first_key
        if next_batch is None:
            partition_boundary_keys[-1] = last_key
        rank_cols = {
            "rank": ranks,
            "tied": tied,
            "leads": run_boundaries[:-1],
            "seam": pa.array(partition_boundary_keys, pa.string()),
        }
        result = pa.record_batch(
            {name: batch[name] for name in batch.schema.names if name not in keys}
            | rank_cols
        )
        yield (
            result
            if keep_unique
            else result.filter(pc.or_(result["tied"], result["seam"].is_valid()))
        )
        batch, rank, previous_key = next_batch, ranks[-1], last_key
