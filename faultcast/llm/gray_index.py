"""Find 64-bit fingerprints within a small Hamming distance using a Gray-ordered hierarchical index.

Fingerprints with adjacent Gray ranks share most of their leading bits. Each index node covers a
contiguous range and stores its common bits as a mask and a pattern. A child inherits its parent's
bits and adds its own, so the distance between two nodes can only grow with depth, and the pair is
pruned as soon as it exceeds the limit (Tang et al., EDBT 2015).

Two fingerprints within distance d differ in at most d // 2 bits of their upper half or in fewer than
d - d // 2 bits of their lower half. The index is therefore built twice, once with each half leading,
so that this tighter bound applies from the top levels. Spark sorts the fingerprints and traverses
the upper levels; the levels within each pair of blocks are traversed inside a task.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial, reduce
from math import ceil

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_and,
    bit_count,
    bit_or,
    col,
    expr,
    shiftright,
    shiftrightunsigned,
    spark_partition_id,
)

from faultcast.errors import InvalidInputError
from faultcast.llm.scratch import ScratchSpace
from faultcast.workspace import materialize_with_stats

BLOCK_SIZE = 65_536
# Nodes above the block level have up to 2 ** _UPPER_BITS children.
_UPPER_BITS = 3
_NODE_PAIRS_PER_STEP = 1 << 14
_BLOCK_PAIRS_PER_TASK = 32
_HALF = np.uint64(32)


def hamming_links(
    fingerprints: DataFrame, max_distance: int, block_size: int = BLOCK_SIZE
) -> DataFrame:
    """Return edges ``a``, ``b`` that connect ``fingerprint`` values within ``max_distance`` bits, transitively.

    Fingerprints are deduplicated, and each task reduces its matches to a spanning forest. This preserves
    the connected components exactly, while a dense cluster yields only about one edge per member.
    """
    if not 0 <= max_distance < 64:
        raise InvalidInputError("The bit distance must lie between 0 and 63.")
    distinct_df, stats = materialize_with_stats(
        fingerprints.select("fingerprint").distinct(), n="count(*)"
    )
    n_blocks = max(1, ceil(stats["n"] / block_size))
    lead_limits = {False: max_distance // 2, True: max_distance - max_distance // 2 - 1}
    edge_dfs = (
        _find_links(distinct_df, n_blocks, swap, limit, max_distance)
        for swap, limit in lead_limits.items()
        if limit >= 0
    )
    return reduce(DataFrame.union, edge_dfs)


def _find_links(
    fingerprints: DataFrame, n_blocks: int, swap: bool, max_lead: int, max_distance: int
) -> DataFrame:
    spark = fingerprints.sparkSession

    def maybe_swap_halves(column: str) -> str:
        return (
            f"shiftleft({column}, 32) | shiftrightunsigned({column}, 32)"
            if swap
            else column
        )

    ranked = fingerprints.selectExpr(
        f"{maybe_swap_halves('fingerprint')} AS code"
    ).withColumn("gray_rank", col("code"))
    for shift in (1, 2, 4, 8, 16, 32):
        ranked = ranked.withColumn(
            "gray_rank", expr(f"gray_rank ^ shiftrightunsigned(gray_rank, {shift})")
        )
    # Sorting ranks as signed integers only rotates the Gray cycle. Codes are distinct, so blocks are not skewed.
    blocks = ScratchSpace(spark, "gray-index").store(
        ranked.repartitionByRange(n_blocks, "gray_rank")
        .sortWithinPartitions("gray_rank")
        .select(spark_partition_id().alias("node"), "code")
        .mapInArrow(
            _pack_block,
            "node int, all_bits bigint, any_bits bigint, codes array<bigint>",
        )
    )
    pairs, stats = materialize_with_stats(
        _find_candidate_block_pairs(blocks.drop("codes"), max_lead, max_distance),
        n="count(*)",
    )
    n_tasks = max(
        1,
        min(stats["n"], spark.sparkContext.defaultParallelism),
        ceil(stats["n"] / _BLOCK_PAIRS_PER_TASK),
    )
    codes = blocks.select("node", "codes").hint("merge")
    return (
        pairs.join(codes.toDF("a", "a_codes"), "a")
        .join(codes.toDF("b", "b_codes"), "b")
        .selectExpr("a", "b", "a_codes", "IF(a = b, NULL, b_codes) AS b_codes")
        .repartition(n_tasks, "a", "b")
        .mapInArrow(
            partial(_link_blocks, max_lead=max_lead, max_distance=max_distance),
            "a bigint, b bigint",
        )
        .selectExpr(f"{maybe_swap_halves('a')} AS a", f"{maybe_swap_halves('b')} AS b")
    )


def _pack_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        codes = np.concatenate([batch["code"].to_numpy() for batch in batch_list])
        bit_summary = {
            "all_bits": [np.bitwise_and.reduce(codes)],
            "any_bits": [np.bitwise_or.reduce(codes)],
        }
        yield pa.record_batch(
            {"node": batch_list[0]["node"][:1], **bit_summary, "codes": [codes]}
        )


def _find_candidate_block_pairs(
    blocks: DataFrame, max_lead: int, max_distance: int
) -> DataFrame:
    """Return the block pairs ``a`` <= ``b`` left after top-down pruning, using one join per level and side."""
    last_block = blocks.agg(F.max("node")).first()[0] or 0
    pairs = blocks.sparkSession.range(0, 1, 1, 1).selectExpr("0 AS a", "0 AS b")
    for shift in reversed(range(0, max(1, last_block.bit_length()), _UPPER_BITS)):
        nodes = (
            blocks.groupBy(shiftright("node", shift).alias("node"))
            .agg(
                bit_and("all_bits").alias("pattern"),
                bit_or("any_bits").alias("any_bits"),
            )
            .selectExpr(
                f"shiftright(node, {_UPPER_BITS})",
                "node",
                "pattern | ~any_bits",
                "pattern",
            )
        )
        pairs = pairs.toDF("a_parent", "b_parent")
        for side in "ab":
            pairs = pairs.join(
                nodes.toDF(f"{side}_parent", side, f"{side}_mask", f"{side}_pattern"),
                f"{side}_parent",
            )
        diff_bits = expr("(a_pattern ^ b_pattern) & a_mask & b_mask")
        pairs = (
            pairs.filter("a <= b")
            .filter(bit_count(diff_bits) <= max_distance)
            .filter(bit_count(shiftrightunsigned(diff_bits, 32)) <= max_lead)
            .select("a", "b")
        )
    return pairs


def _link_blocks(
    batches: Iterator[pa.RecordBatch], max_lead: int, max_distance: int
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for pair in zip(batch["a_codes"], batch["b_codes"]):
            blocks = [
                block.values.to_numpy().view(np.uint64)
                for block in pair
                if block.is_valid
            ]
            a, b = spanning_links(blocks, max_lead, max_distance)
            if len(a):
                yield pa.record_batch({"a": a.view(np.int64), "b": b.view(np.int64)})


def spanning_links(
    blocks: list[np.ndarray], max_lead: int, max_distance: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return a spanning forest of the matches within one block of Gray-ordered codes, or between two blocks."""
    height = max(1, (max(map(len, blocks)) - 1).bit_length())
    codes = np.concatenate(
        [np.pad(block, (0, (1 << height) - len(block)), "edge") for block in blocks]
    )
    occupied = [
        np.concatenate([np.arange(1 << height) < len(block) for block in blocks])
    ]
    masks = [np.full(len(codes), ~np.uint64(0))]
    patterns = [codes]
    for _ in range(height):
        masks.append(
            masks[-1][::2] & masks[-1][1::2] & ~(patterns[-1][::2] ^ patterns[-1][1::2])
        )
        patterns.append(patterns[-1][::2] & masks[-1])
        occupied.append(occupied[-1][::2])

    roots = np.arange(len(codes))
    components = _groups_by_level(roots, height)
    # Traverse depth-first in bounded batches so memory use does not depend on the number of matching pairs.
    stack = [(height, np.array([0]), np.array([len(blocks) - 1]))]
    while stack:
        level, a, b = stack.pop()
        unlinked = (components[level][a] != components[level][b]) | (
            components[level][a] < 0
        )
        a, b = (2 * a[unlinked] + [[0], [0], [1], [1]]).ravel(), (
            2 * b[unlinked] + [[0], [1], [0], [1]]
        ).ravel()
        level -= 1
        diff_bits = (
            (patterns[level][a] ^ patterns[level][b])
            & masks[level][a]
            & masks[level][b]
        )
        is_candidate = (np.bitwise_count(diff_bits) <= max_distance) & (
            np.bitwise_count(diff_bits >> _HALF) <= max_lead
        )
        is_candidate &= (a <= b) & occupied[level][a] & occupied[level][b]
        a, b = a[is_candidate], b[is_candidate]
        if level:
            batches = (
                slice(start, start + _NODE_PAIRS_PER_STEP)
                for start in range(0, len(a), _NODE_PAIRS_PER_STEP)
            )
            stack += [(level, a[batch], b[batch]) for batch in batches]
        elif (roots[a] != roots[b]).any():
            roots = _union_components(roots, a, b)
            components = _groups_by_level(roots, height)
    non_roots = np.flatnonzero(roots != np.arange(len(codes)))
    return codes[non_roots], codes[roots[non_roots]]


def _groups_by_level(roots: np.ndarray, height: int) -> list[np.ndarray]:
    """Return each node's component root by level, or -1 if its codes span multiple components."""
    components = [roots]
    for _ in range(height):
        components.append(
            np.where(
                components[-1][::2] == components[-1][1::2], components[-1][::2], -1
            )
        )
    return components


def _union_components(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> np.ndarray:
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while ((grandparents := roots[roots]) != roots).any():
            roots = grandparents
    return roots
