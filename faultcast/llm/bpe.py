"""Byte-level BPE encoding and decoding as Spark column expressions. Neither requires a shuffle."""

from __future__ import annotations

import base64
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql.functions import arrow_udf

from faultcast.errors import InvalidInputError, MissingInputError
from faultcast.llm.arrays import apply_in_slices, to_list_array, raw_bytes
from faultcast.llm.frames import sanitize_text
from faultcast.llm.merge_tree import NO_RANK, merge_many, merge_one

# Pre-tokenization pattern for the public rank files. It splits text into pieces, and no token spans two pieces.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MAX_VOCABULARY_BYTES = 32 << 20
# Upper bounds of the length buckets. Pieces in the same bucket are merged in batches.
_WIDTHS = (8, 16, 32, 64, 128)
_BYTES_PER_MERGE = 1 << 16
_BYTES_PER_SLICE = 5 << 20


def read_ranks(path: str | Path) -> dict[bytes, int]:
    """Read a rank file with one Base64-encoded token and its rank per line."""
    if not Path(path).is_file():
        raise MissingInputError(f"The rank file {path} is missing.")
    lines = (
        line.split() for line in Path(path).read_bytes().splitlines() if line.strip()
    )
    return {base64.b64decode(token): int(rank) for token, rank in lines}


class BytePairCodec:
    """BPE codec that broadcasts its vocabulary once. Token ids are ranks, and the lowest-ranked pair merges first."""

    def __init__(
        self,
        spark: SparkSession,
        ranks: Mapping[bytes, int],
        pattern: str = SPLIT_PATTERN,
    ) -> None:
        ids = set(ranks.values())
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise InvalidInputError(
                "A byte-level vocabulary needs a token for every byte."
            )
        if len(ids) < len(ranks) or min(ids) < 0 or max(ids) >= NO_RANK:
            raise InvalidInputError(
                f"Ranks must differ from one another and lie in [0, {NO_RANK})."
            )
        if sum(map(len, ranks)) > MAX_VOCABULARY_BYTES:
            raise InvalidInputError(
                f"A vocabulary may hold {MAX_VOCABULARY_BYTES} bytes."
            )
        tokens: list[bytes | None] = [None] * (max(ids) + 1)
        merges = []
        for token, rank in ranks.items():
            tokens[rank] = token
            splits = ((token[:i], token[i:]) for i in range(1, len(token)))
            merges += [
                (ranks[left], ranks[right], rank)
                for left, right in splits
                if left in ranks and right in ranks
            ]
        self._pattern = pattern
        self._vocabulary = spark.sparkContext.broadcast(
            (pa.array(tokens, pa.binary()), np.array(merges, np.int32).reshape(-1, 3))
        )

    def encode(self, text: Column | str) -> Column:
        """Encode the full text as token ids, without special tokens. Null or empty text yields an empty array.

        When pairs tie on rank, the leftmost merges first. A piece of n bytes takes O(n log n) time.
        """
        vocabulary = self._vocabulary
        pattern = self._pattern

        @arrow_udf("array<int>")
        def encode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _Encoder(*vocabulary.value, pattern)
            return (
                apply_in_slices(encoder.encode, texts, _BYTES_PER_SLICE)
                for texts in batches
            )

        return encode.asNondeterministic()(sanitize_text(text))

    def decode(self, ids: Column | str) -> Column:
        """Decode token ids to bytes. Returns null if the array is null or contains a null or unknown id."""
        vocabulary = self._vocabulary

        @arrow_udf("binary")
        def decode(id_lists: pa.Array) -> pa.Array:
            starts = range(0, max(len(id_lists), 1), 256)
            return pa.concat_arrays(
                [
                    _decode(id_lists.slice(start, 256), vocabulary.value[0])
                    for start in starts
                ]
            )

        return decode(ids)

    def round_trip(self, text: Column | str) -> Column:
        """Return ``token_ids``, those ids ``packed`` as little-endian 32-bit integers, and the ``decoded`` bytes.

        This uses one Python worker per task, whereas keeping the ids and decoding them separately uses two.
        """
        vocabulary = self._vocabulary
        pattern = self._pattern

        @arrow_udf("token_ids array<int>, packed binary, decoded binary")
        def round_trip(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
            encoder = _Encoder(*vocabulary.value, pattern)
            return (
                apply_in_slices(encoder.round_trip, texts, _BYTES_PER_SLICE)
                for texts in batches
            )

        return round_trip.asNondeterministic()(sanitize_text(text))


def _decode(id_lists: pa.Array, tokens: pa.Array) -> pa.Array:
    ids = id_lists.flatten()
    in_range_ids = pc.if_else(
        pc.and_(pc.greater_equal(ids, 0), pc.less(ids, len(tokens))), ids, None
    )
    token_lists = to_list_array(
        pc.list_value_length(id_lists).fill_null(0).to_numpy(),
        tokens.take(in_range_ids),
    )
    return pc.if_else(id_lists.is_valid(), pc.binary_join(token_lists, b""), None)


def _pair_keys(left: np.ndarray, right: np.ndarray) -> np.ndarray:
    return left.astype(np.int64) * (NO_RANK + 1) + right


class _Encoder:
    """Per-task BPE encoder that holds the vocabulary lookup tables."""

    def __init__(self, tokens: pa.Array, merges: np.ndarray, pattern: str) -> None:
        self._tokens = tokens
        self._ranks = {token: rank for rank, token in enumerate(tokens.to_pylist())}
        self._byte_ids = np.array(
            [self._ranks[bytes([byte])] for byte in range(256)], np.int32
        )
        self._pairs = pd.Index(_pair_keys(merges[:, 0], merges[:, 1]))
        self._merged = np.append(merges[:, 2], NO_RANK)
        self._split = regex.compile(pattern).findall

    def encode(self, texts: pa.Array) -> pa.Array:
        """Return the token ids of each text, encoding each distinct piece only once."""
        pieces = pa.array(
            [self._split(text) for text in texts.to_pylist()], pa.list_(pa.string())
        )
        dict_encoded = pc.dictionary_encode(pieces.flatten().cast(pa.binary()))
        ids = self._encode_pieces(dict_encoded.dictionary).take(dict_encoded.indices)
        return pa.ListArray.from_arrays(ids.offsets.take(pieces.offsets), ids.values)

    def round_trip(self, texts: pa.Array) -> pa.Array:
        """Return the token ids, packed ids and decoded bytes of each text."""
        ids = self.encode(texts)
        packed = pa.array(
            [row.values.to_numpy().astype("<u4").tobytes() for row in ids], pa.binary()
        )
        return pa.StructArray.from_arrays(
            [ids, packed, _decode(ids, self._tokens)],
            ["token_ids", "packed", "decoded"],
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        vocab_ids = pc.index_in(pieces, self._tokens)
        # Pieces that are already in the vocabulary need no merging.
        sizes = np.where(vocab_ids.is_valid(), 0, pc.binary_length(pieces))
        indices = [np.flatnonzero(vocab_ids.is_valid())]
        id_lists = [to_list_array(np.ones(len(indices[0]), int), vocab_ids.drop_null())]
        buckets = np.where(vocab_ids.is_valid(), -1, np.searchsorted(_WIDTHS, sizes))
        for bucket, width in enumerate(_WIDTHS):
            bucket_indices = np.flatnonzero(buckets == bucket)
            batch_size = _BYTES_PER_MERGE // width
            for start in range(0, len(bucket_indices), batch_size):
                indices.append(bucket_indices[start : start + batch_size])
                data, _ = raw_bytes(pieces.take(indices[-1]))
                id_lists.append(
                    to_list_array(
                        *merge_many(
                            self._byte_ids[data],
                            sizes[indices[-1]],
                            width,
                            self._pair_ranks,
                        )
                    )
                )
        indices.append(np.flatnonzero(buckets == len(_WIDTHS)))
        long_piece_ids = [
            merge_one(piece, self._ranks)
            for piece in pieces.take(indices[-1]).to_pylist()
        ]
        id_lists.append(pa.array(long_piece_ids, pa.list_(pa.int32())))
        return pa.concat_arrays(id_lists).take(np.argsort(np.concatenate(indices)))

    def _pair_ranks(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        return self._merged[self._pairs.get_indexer(_pair_keys(left, right))]
