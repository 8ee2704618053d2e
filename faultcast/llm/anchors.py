"""Use minimizer sampling to select the suffixes that must be sorted to find all repeated windows.

A window is any substring of ``length`` bytes. Its anchor (minimizer) is the position in its first
third with the smallest 8-byte n-gram hash. This depends only on the window's content, so identical
windows have their anchors at the same offset, as well as all later anchors they contain. The bytes
between consecutive anchors form one symbol. The anchor suffixes of identical windows therefore share
a symbol prefix, so only those suffixes need sorting: about six per window length instead of one per byte.

Windows that share an anchor are consecutive. The byte range they cover is the anchor's tile.
"""

from __future__ import annotations

from collections.abc import Iterator
from math import isqrt

import numpy as np
import pyarrow as pa
import xxhash

from faultcast.llm.arrays import to_list_array

MIN_LENGTH = 32
SUFFIXES_SCHEMA = "array<struct<symbol: bigint, depth: int, reach: int, start: int, end: int, echoed: int, tile: binary>>"
_NGRAM_BYTES = 8
# Long texts are processed in overlapping chunks of this many windows.
_WINDOWS_PER_CHUNK = 1 << 16
_POSITION_MASK = np.uint64((1 << 24) - 1)
MAX_LENGTH = int(_POSITION_MASK) - _WINDOWS_PER_CHUNK
_HASH_MULTIPLIER = np.uint64(0x9E3779B97F4A7C15)


def build_anchored_suffixes(texts: pa.Array, length: int) -> pa.ListArray:
    """Return one record per anchor, in position order, for each binary text.

    ``start`` and ``end`` are the tile's bounds, ``tile`` is its 128-bit digest, and ``echoed`` is 1 if the
    tile has a duplicate in the same chunk. ``depth`` is the number of symbols contained in every window of
    the anchor. It is 0 if the anchor is too close to the end to have windows, or if its tile duplicates an
    earlier one. ``reach`` is the number of symbols to rank the suffix by, or 0 if no anchor needs its rank.
    """
    int_columns = [np.empty((5, 0), np.int32)]
    symbols = []
    tile_digests = []
    anchor_counts = []
    for text in texts.to_pylist():
        symbol_offset = len(symbols)
        for offset in range(0, len(text) - length + 1, _WINDOWS_PER_CHUNK):
            chunk = text[offset : offset + _WINDOWS_PER_CHUNK + length - 1]
            anchors, reach, starts, ends = _find_anchors(chunk, length)
            digests = [
                xxhash.xxh3_128_digest(chunk[a:b])
                for a, b in zip(starts.data, ends.data)
            ]
            depth, reach, has_duplicate = _deduplicate_tiles(
                digests, reach, ends - starts >= length
            )
            symbols += [
                xxhash.xxh3_64_intdigest(chunk[a:b])
                for a, b in zip(anchors[:-1].data, anchors[1:].data)
            ]
            tile_digests += digests
            int_columns.append(
                np.array(
                    [depth, reach, starts + offset, ends + offset, has_duplicate],
                    np.int32,
                )
            )
        anchor_counts.append(len(symbols) - symbol_offset)
    columns = [
        np.array(symbols, np.uint64).view(np.int64),
        *np.hstack(int_columns),
        pa.array(tile_digests, pa.binary()),
    ]
    records = pa.StructArray.from_arrays(
        columns, ["symbol", "depth", "reach", "start", "end", "echoed", "tile"]
    )
    return to_list_array(np.array(anchor_counts, int), records)


def max_strip_windows(length: int) -> int:
    """Return the maximum number of windows in a strip."""
    return isqrt(_count_anchor_candidates(length))


def split_into_strips(
    tile: bytes, length: int
) -> Iterator[tuple[int, bytes, bytes, bytes]]:
    """Split a tile into strips: short runs of consecutive windows that share all but a few bytes.

    Yields each strip's start offset, the digest of the shared bytes, and the bytes before and after them.
    Boundaries are measured backwards from the anchor, so identical windows fall in strips with the same digest.
    """
    anchor = int(
        _rolling_min_hash(tile, _count_anchor_candidates(length))[0] & _POSITION_MASK
    )
    width = max_strip_windows(length)
    for start in range(anchor, -1, -width):
        first = max(start - width + 1, 0)
        last = min(start, len(tile) - length)
        end = start - width + 1 + length
        if first <= last:
            yield first, xxhash.xxh3_128_digest(tile[start:end]), tile[
                first:start
            ], tile[end : last + length]


def _count_anchor_candidates(length: int) -> int:
    return (length - _NGRAM_BYTES) // 3


def _find_anchors(chunk: bytes, length: int) -> tuple[np.ndarray, ...]:
    """Return the anchor positions, plus the reach, tile start and tile end of every anchor but the last."""
    n_candidates = _count_anchor_candidates(length)
    n_windows = len(chunk) - length + 1
    minimizers = _rolling_min_hash(chunk, n_candidates)
    starts = np.flatnonzero(np.concatenate([[True], minimizers[1:] != minimizers[:-1]]))
    anchors = (minimizers[starts] & _POSITION_MASK).astype(np.int64)
    # Index of the last minimizer computed only from bytes inside every window that can have this anchor.
    last_shared_index = anchors[:-1] + length - 2 * n_candidates - _NGRAM_BYTES + 2
    reach = (
        np.searchsorted(starts, last_shared_index, "right")
        - 1
        - np.arange(len(last_shared_index))
    )
    return anchors, reach, starts[:-1], np.minimum(starts[1:], n_windows) - 1 + length


def _deduplicate_tiles(
    digests: list[bytes], reach: np.ndarray, has_windows: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Compute depth, reach and duplicate flags so that each distinct tile of a repetitive text is sorted once."""
    is_first = has_windows
    has_duplicate = np.zeros(len(digests), bool)
    if len(set(digests)) < len(digests):
        _, first_indices, inverse, counts = np.unique(
            digests, return_index=True, return_inverse=True, return_counts=True
        )
        is_first = has_windows & (first_indices[inverse] == np.arange(len(digests)))
        has_duplicate = has_windows & (counts[inverse] > 1)
    depth = reach * is_first
    positions = np.arange(len(digests))
    return (
        depth,
        reach * (positions < np.maximum.accumulate(positions + depth)),
        has_duplicate,
    )


def _rolling_min_hash(chunk: bytes, n_candidates: int) -> np.ndarray:
    """Return the rolling minimum hash over ``n_candidates`` n-grams, with the minimum's position in the low bits."""
    hashes = (
        np.ndarray(len(chunk) - _NGRAM_BYTES + 1, "<u8", chunk, strides=1)
        * _HASH_MULTIPLIER
    )
    hashes &= ~_POSITION_MASK
    hashes |= np.arange(len(hashes), dtype=np.uint64)
    covered = 1
    while covered < n_candidates:
        step = min(covered, n_candidates - covered)
        hashes = np.minimum(hashes[:-step], hashes[step:])
        covered += step
    return hashes
