"""Near-duplicate detection with SimHash: link documents whose fingerprints are within a small Hamming distance.

Texts are read once to compute fingerprints; after that, only ids and fingerprints are shuffled. Any
number of exact duplicates collapse to one fingerprint before the search.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    count,
    isnull,
    struct,
    xxhash64,
)

from faultcast.errors import InvalidInputError
from faultcast.llm.arrays import (
    apply_in_slices,
    lengths_to_offsets,
    positions_in_runs,
    raw_bytes,
    split_words,
)
from faultcast.llm.components import connected_components
from faultcast.llm.frames import (
    join_lookup,
    sanitize_text,
    temp_column_name,
    with_lookup,
)
from faultcast.llm.gray_index import hamming_links
from faultcast.llm.scratch import ScratchSpace
from faultcast.workspace import materialize, materialize_with_stats

SHINGLE_WORDS = 4
MAX_DISTANCE = 4
_SEED = 42


def simhash(text: Column | str, shingle_words: int = SHINGLE_WORDS) -> Column:
    """Compute the 64-bit SimHash of a full text. A bit is 1 if it is set in over half of the shingles' XXH64 hashes.

    Words are split on ASCII whitespace, with A-Z lowercased, and joined by single spaces to form
    shingles. Every occurrence of a shingle counts. A text with fewer than ``shingle_words`` words is a
    single shingle, and null or blank text has fingerprint 0.
    """
    if shingle_words < 1:
        raise InvalidInputError("A shingle needs at least one word.")

    @arrow_udf("bigint")
    def fingerprint(texts: pa.Array) -> pa.Array:
        return apply_in_slices(
            lambda chunk: _compute_fingerprints(chunk, shingle_words), texts
        )

    return fingerprint.asNondeterministic()(sanitize_text(text))


def near_duplicate_groups(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Return each row's ``doc_id``, ``fingerprint`` and ``component_id``, the minimum id in its connected component.

    Null and blank texts are linked like any other. Duplicate rows are kept, and sharing an id does not
    link different texts. Null ids are included, but a group with only null ids has a null
    ``component_id``. Empty input returns no rows, and other columns are ignored.
    """
    fingerprints = documents.select(
        "doc_id", simhash("text", shingle_words).alias("fingerprint")
    )
    members = _with_groups(fingerprints, max_distance)
    dup_groups = (
        members.groupBy("group_key")
        .agg(F.min("doc_id").alias("least"), count("*").alias("n"))
        .filter("n > 1")
    )
    return join_lookup(members, dup_groups, "group_key").select(
        "doc_id", "fingerprint", coalesce("least", "doc_id").alias("component_id")
    )


def drop_near_duplicates(
    documents: DataFrame,
    shingle_words: int = SHINGLE_WORDS,
    max_distance: int = MAX_DISTANCE,
) -> DataFrame:
    """Keep exactly one row, with all its columns, from each group found by ``near_duplicate_groups``.

    The row with the minimum ``doc_id`` is kept, nulls last. Ties are broken by text hash, and
    arbitrarily among rows with the same id and text.
    """
    keys = {"id_hash": xxhash64("doc_id"), "text_hash": xxhash64("text")}
    key_cols = (expr.alias(name) for name, expr in keys.items())
    fingerprints = documents.select(
        "doc_id", *key_cols, simhash("text", shingle_words).alias("fingerprint")
    )
    members = materialize(
        _with_groups(fingerprints, max_distance)
        .groupBy("group_key", "doc_id", *keys)
        .count()
    )
    sort_key = struct(isnull("doc_id").alias("unnamed"), "doc_id", "text_hash")
    groups = members.groupBy("group_key").agg(
        F.min(sort_key).alias("first"), F.sum("count").alias("n")
    )
    dup_groups = groups.filter("n > 1").selectExpr(
        "group_key", "first.doc_id AS first_id", "first.text_hash AS first_hash"
    )
    # The lookup only needs the rows to drop and the retained rows that have exact duplicates.
    dedup_lookup, stats = materialize_with_stats(
        join_lookup(members, dup_groups, "group_key", "inner")
        .selectExpr(
            *keys, "doc_id <=> first_id AND text_hash = first_hash AS stays", "count"
        )
        .filter("NOT stays OR count > 1"),
        n_repeated="count_if(stays)",
    )
    keep_col = temp_column_name()
    dedup_key_col = temp_column_name()
    flagged = with_lookup(
        documents,
        dedup_lookup,
        keys,
        lambda match: {keep_col: match.stays, dedup_key_col: match},
    )
    deduplicated = flagged.filter(isnull(keep_col))
    if stats["n_repeated"]:
        deduplicated = deduplicated.union(
            flagged.filter(col(keep_col)).dropDuplicates([dedup_key_col])
        )
    return deduplicated.drop(keep_col, dedup_key_col)


def _with_groups(fingerprints: DataFrame, max_distance: int) -> DataFrame:
    """Add ``group_key``, the representative fingerprint of each row's connected component."""
    fingerprints = ScratchSpace(fingerprints.sparkSession, "fingerprints").store(
        fingerprints
    )
    roots = connected_components(hamming_links(fingerprints, max_distance))
    keys = {"node": col("fingerprint")}
    return with_lookup(
        fingerprints,
        roots,
        keys,
        lambda match: {"group_key": coalesce(match.root, "fingerprint")},
    )


def _compute_fingerprints(texts: pa.Array, shingle_words: int) -> pa.Array:
    words, word_rows = split_words(pc.ascii_lower(texts))
    # Append a space to each word so that every shingle is a slice of one shared buffer.
    word_bytes, offsets = raw_bytes(
        pc.binary_join_element_wise(words.cast(pa.string()), "", " ")
    )
    n_words = np.bincount(word_rows, minlength=len(texts))
    n_shingles = np.maximum(n_words - shingle_words + 1, np.minimum(n_words, 1))
    shingle_rows = np.repeat(np.arange(len(texts)), n_shingles)
    first_word = lengths_to_offsets(n_words)[shingle_rows] + positions_in_runs(
        n_shingles
    )
    starts = offsets[first_word]
    ends = offsets[first_word + np.minimum(n_words, shingle_words)[shingle_rows]] - 1

    data = word_bytes.tobytes()
    digest = xxhash.xxh64_intdigest
    hashes = np.fromiter(
        (digest(data[a:b], _SEED) for a, b in zip(starts.data, ends.data)),
        "<u8",
        len(shingle_rows),
    )

    # Counting byte values and then their bits takes 8 passes over the hashes instead of 64.
    byte_to_bits = ((np.arange(256)[:, None] >> np.arange(8)) & 1).astype(float)
    lanes = hashes.view(np.uint8).reshape(-1, 8).T
    histograms = (
        np.bincount(256 * shingle_rows + lane, minlength=256 * len(texts)).reshape(
            -1, 256
        )
        for lane in lanes
    )
    bit_counts = np.hstack([histogram @ byte_to_bits for histogram in histograms])
    return pa.array(
        np.packbits(2 * bit_counts > n_shingles[:, None], axis=1, bitorder="little")
        .view("<i8")
        .ravel()
    )
