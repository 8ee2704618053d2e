"""Exact substring deduplication: remove repeated passages from a corpus using a sparse suffix array.

1. Extract the anchored suffixes of each distinct text (``anchors``).
2. Rank them by prefix doubling until they are unique or tied over the whole middle of a window (``doubling``).
3. Check both ends of the suffixes that are still tied. Identical tiles are full duplicates; one representative
   of each distinct tile is compared window by window to find a passage's exact byte boundaries.

No step collects all occurrences of a passage in one task or compares documents pairwise.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import partial
from itertools import groupby
from operator import itemgetter

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrays_zip,
    arrow_udf,
    coalesce,
    col,
    collect_list,
    concat,
    count,
    explode,
    lit,
    monotonically_increasing_id,
    posexplode,
    sequence,
    struct,
    when,
    xxhash64,
)

from faultcast.errors import InvalidInputError
from faultcast.llm.anchors import (
    MAX_LENGTH,
    MIN_LENGTH,
    SUFFIXES_SCHEMA,
    build_anchored_suffixes,
    max_strip_windows,
    split_into_strips,
)
from faultcast.llm.arrays import rows_to_batches, apply_in_slices, batches_to_rows
from faultcast.llm.doubling import rank_rows, find_tied_suffixes
from faultcast.llm.frames import content_hash, join_lookup, with_lookup
from faultcast.llm.scratch import ScratchSpace
from faultcast.llm.spans import merge_spans, replace_spans
from faultcast.workspace import materialize

REPEAT_BYTES = 400
# Groups of up to this many tiles have their windows compared in one task; larger groups use distributed sorts.
MAX_TASK_TILES = 256
_SPAN_COLUMNS = ("text_no", "start", "end")


def remove_repeats(documents: DataFrame, length: int = REPEAT_BYTES) -> DataFrame:
    """Remove from each ``text`` every byte covered by a ``length``-byte window that also occurs elsewhere.

    All occurrences are removed, including the first. They may overlap or be in the same document, but
    never cross document boundaries, and are detected on the original input. Adds ``n_bytes``, ``removed``
    (the merged spans, each with ``start`` and exclusive ``end``) and ``kept_bytes``. Removal may split a
    UTF-8 character. Equal 128-bit digests are assumed to mean equal bytes.

    Null text is treated as empty, and text shorter than ``length`` is unchanged. Duplicate rows count as
    repeats of each other. ``doc_id`` may be null or duplicated, texts may be of any length, and empty
    input returns no rows. Input columns with the same name as an output column are overwritten.
    """
    if not MIN_LENGTH <= length <= MAX_LENGTH:
        raise InvalidInputError(
            f"Repeats must be between {MIN_LENGTH} and {MAX_LENGTH} bytes long."
        )
    spark = documents.sparkSession
    data = coalesce("text", lit("")).cast("binary")
    texts = documents.select(
        content_hash(data).alias("blob"),
        xxhash64("doc_id").alias("id_hash"),
        data.alias("data"),
    ).filter(F.length("data") >= length)
    with ScratchSpace(spark, "suffix-ranks") as scratch:
        repeated_spans = ScratchSpace(spark, "repeats").store(
            _find_repeated_runs(texts, length, scratch)
        )

    @arrow_udf("binary")
    def remove_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
        rows = zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist())
        return pa.array(
            [text and replace_spans(text, zip(*bounds), b"") for text, *bounds in rows],
            pa.binary(),
        )

    def build_output_columns(match: Column) -> dict[str, Column]:
        removed = arrays_zip(match.starts, match.ends).cast(
            "array<struct<start: int, end: int>>"
        )
        return {
            "n_bytes": F.length(data).cast("bigint"),
            "removed": coalesce(removed, array()),
            "kept_bytes": coalesce(
                remove_spans(when(match.isNotNull(), data), match.starts, match.ends),
                data,
            ),
        }

    return with_lookup(
        documents, repeated_spans, {"blob": content_hash(data)}, build_output_columns
    )


def _find_repeated_runs(
    texts: DataFrame, length: int, scratch: ScratchSpace
) -> DataFrame:
    """Return each ``blob`` that contains repeats, with the ``starts`` and ``ends`` of its merged spans."""

    @arrow_udf(SUFFIXES_SCHEMA)
    def sample_suffixes(data: pa.Array) -> pa.Array:
        return apply_in_slices(
            lambda chunk: build_anchored_suffixes(chunk, length), data
        )

    @arrow_udf("array<struct<start: int, end: int>>")
    def merge_spans_udf(starts: pa.Array, ends: pa.Array) -> pa.Array:
        merged = [
            merge_spans(zip(a.values.to_numpy().data, b.values.to_numpy().data))
            for a, b in zip(starts, ends)
        ]
        return pa.array(
            merged, pa.list_(pa.struct({"start": pa.int32(), "end": pa.int32()}))
        )

    sampled = scratch.store(
        texts.select(
            "blob",
            "id_hash",
            F.length("data").alias("n_bytes"),
            sample_suffixes("data").alias("suffixes"),
        ).withColumn("text_no", monotonically_increasing_id())
    )
    # Exact duplicate texts tie at every suffix, so only one representative is ranked.
    duplicate_texts = materialize(
        sampled.groupBy("blob")
        .agg(
            F.min("text_no").alias("original"),
            F.max("n_bytes").alias("size"),
            count("*").alias("n"),
        )
        .filter("n > 1")
    )
    suffixes = (
        join_lookup(sampled, duplicate_texts, "blob")
        .filter("original IS NULL OR original = text_no")
        .select("text_no", posexplode("suffixes").alias("place", "suffix"))
        .select("text_no", "place", "suffix.*")
    )
    tied_suffixes = find_tied_suffixes(
        suffixes.filter("reach > 0").drop("echoed"), scratch
    )
    tied_suffixes = tied_suffixes.select(
        *_SPAN_COLUMNS, "place", "tile", "depth", col("rank").alias("middle")
    )
    tiles = rank_rows(tied_suffixes, ["tile"], scratch, keep_unique=True)
    text_keys = sampled.select("text_no", "blob", "id_hash")
    spans = (
        tiles.filter("tied")
        .select(*_SPAN_COLUMNS)
        .union(
            _find_repeated_windows(
                _find_candidate_tiles(tiles, text_keys, texts, scratch), length, scratch
            )
        )
        .union(suffixes.filter("echoed = 1").select(*_SPAN_COLUMNS))
        .union(duplicate_texts.select("original", lit(0), "size"))
    )
    # The collected list is bounded: a text has at most one span per byte.
    spans_by_text = spans.groupBy("text_no").agg(
        collect_list(struct("start", "end")).alias("spans")
    )
    return (
        spans_by_text.select(
            "text_no", merge_spans_udf("spans.start", "spans.end").alias("runs")
        )
        .join(text_keys, "text_no")
        .selectExpr("blob", "runs.start AS starts", "runs.end AS ends")
    )


def _find_candidate_tiles(
    tiles: DataFrame, text_keys: DataFrame, texts: DataFrame, scratch: ScratchSpace
) -> DataFrame:
    """Return the bytes of each distinct tile that shares its middle with another, and the tile count of its group."""
    distinct_tiles = tiles.filter("leads")
    shared_middles = (
        distinct_tiles.groupBy("middle", "depth")
        .agg(count("*").alias("n_tiles"))
        .filter("n_tiles > 1")
    )
    fields = ("middle", "n_tiles", "start", "end")
    candidates = (
        distinct_tiles.join(scratch.store(shared_middles), ["middle", "depth"])
        .groupBy("text_no")
        .agg(collect_list(struct(*fields)).alias("tiles"))
        .join(text_keys, "text_no")
        # Rows with the same id and text share a join key, but are exact duplicates and removed in full anyway.
        .select(
            "blob",
            "id_hash",
            "text_no",
            *(col("tiles")[field].alias(field) for field in fields),
        )
    )
    # Candidates grow in proportion to the corpus, so use a sort-merge join without sizing them for a broadcast.
    return scratch.store(
        texts.join(candidates.hint("merge"), ["blob", "id_hash"])
        .select("text_no", "data", *fields)
        .mapInArrow(
            _extract_tiles,
            "middle bigint, text_no bigint, start int, data binary, n_tiles bigint",
        )
    )


def _extract_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    tiles = (
        (middle, text_no, start, data[start:end], n_tiles)
        for text_no, data, *fields in batches_to_rows(batches)
        for middle, n_tiles, start, end in zip(*fields)
    )
    field_types = {
        "middle": pa.int64(),
        "text_no": pa.int64(),
        "start": pa.int32(),
        "data": pa.binary(),
    }
    return rows_to_batches(tiles, pa.struct(field_types | {"n_tiles": pa.int64()}))


def _find_repeated_windows(
    tiles: DataFrame, length: int, scratch: ScratchSpace
) -> DataFrame:
    """Return the spans of windows that occur in more than one tile."""
    is_small_group = col("n_tiles") <= MAX_TASK_TILES
    small_group_spans = (
        tiles.filter(is_small_group)
        .select("middle", "text_no", "start", "data")
        .repartition("middle")
        .sortWithinPartitions("middle")
        .mapInArrow(
            partial(_compare_windows, length=length),
            "text_no bigint, start int, end int",
        )
    )
    large_groups = tiles.filter(~is_small_group)
    return (
        small_group_spans
        if large_groups.isEmpty()
        else small_group_spans.union(_sort_windows(large_groups, length, scratch))
    )


def _sort_windows(tiles: DataFrame, length: int, scratch: ScratchSpace) -> DataFrame:
    """Find repeated windows with distributed sorts.

    Tiles are split into strips, and only distinct strips that share a middle are expanded into windows.
    """

    def split_tiles(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            (text_no, start + offset, *parts)
            for text_no, start, data in batches_to_rows(batches)
            for offset, *parts in split_into_strips(data, length)
        )
        part_types = dict.fromkeys(("middle", "head", "tail"), pa.binary())
        return rows_to_batches(
            rows, pa.struct({"text_no": pa.int64(), "place": pa.int32()} | part_types)
        )

    strips = tiles.select("text_no", "start", "data").mapInArrow(
        split_tiles,
        "text_no bigint, place int, middle binary, head binary, tail binary",
    )
    strip_keys = {"strip": concat("middle", "head", "tail"), "n_head": F.length("head")}
    ranked = rank_rows(
        strips.withColumns(strip_keys), list(strip_keys), scratch, keep_unique=True
    )
    # Number of bytes in a window that lie outside its strip's middle.
    n_outer = max_strip_windows(length) - 1
    last_offset = F.length("head") + F.length("tail") - n_outer
    windows = (
        rank_rows(ranked.filter("leads").select(strips.columns), ["middle"], scratch)
        .withColumn("step", explode(sequence(lit(0), last_offset)))
        .selectExpr(
            "text_no",
            "place + step AS place",
            "rank AS middle",
            "length(head) - step AS n_head",
            f"substring(concat(head, tail), step + 1, {n_outer}) AS outer_bytes",
        )
    )
    end = col("place") + length
    repeated = rank_rows(windows, ["middle", "n_head", "outer_bytes"], scratch).select(
        "text_no", "place", end
    )
    return repeated.union(
        ranked.filter("tied").select("text_no", "place", end + last_offset)
    )


def _compare_windows(
    batches: Iterator[pa.RecordBatch], length: int
) -> Iterator[pa.RecordBatch]:
    def iter_spans() -> Iterator[tuple[int, int, int]]:
        for _, group in groupby(batches_to_rows(batches), itemgetter(0)):
            tiles, counts = [], Counter()
            for _, text_no, start, data in group:
                windows = [
                    data[offset : offset + length]
                    for offset in range(len(data) - length + 1)
                ]
                tiles.append((text_no, start, windows))
                counts.update(windows)
            for text_no, start, windows in tiles:
                # All windows of a tile overlap, so the repeated ones form one contiguous span.
                if repeat_starts := [
                    offset
                    for offset, window in enumerate(windows, start)
                    if counts[window] > 1
                ]:
                    yield text_no, repeat_starts[0], repeat_starts[-1] + length

    return rows_to_batches(
        iter_spans(),
        pa.struct({"text_no": pa.int64(), "start": pa.int32(), "end": pa.int32()}),
    )
