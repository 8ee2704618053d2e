"""Text quality rules based on repetition within a document.

Words are separated by ASCII whitespace, and character counts include only code points within words.
Each n-gram is represented by a 64-bit rolling hash of its words. The transformation needs no shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from dataclasses import dataclass, field

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_compact,
    arrow_udf,
    col,
    size,
    try_divide,
    when,
)

from faultcast.errors import InvalidInputError
from faultcast.llm.arrays import apply_in_slices, raw_bytes, mix64, split_words
from faultcast.llm.frames import sanitize_text, with_fields

SYMBOLS = b"#*$%&|<>"
WINDOW_WORDS = 3
_COUNTS = (
    "n_words",
    "word_chars",
    "n_symbols",
    "n_dup_lines",
    "n_repeat_words",
    "n_lines",
    "dup_line_chars",
)
_HASH_BASE = np.uint64(0x9E3779B97F4A7C15)


@dataclass(frozen=True)
class QualityRules:
    """Thresholds a text must meet to pass the quality filter. All limits are inclusive."""

    min_words: int = 50
    # Maximum percentage of words in trigrams that occur more than once.
    max_repeat_percent: int = 50
    max_symbols_per_word: float = 0.1
    # Maximum fraction of characters in lines that duplicate an earlier line.
    max_line_coverage: float = 0.2
    # Maximum fraction of characters in repeated n-grams, including first occurrences, keyed by n.
    max_ngram_coverage: Mapping[int, float] = field(
        default_factory=lambda: {5: 0.30, 7: 0.26, 10: 0.20}
    )

    def __post_init__(self) -> None:
        if min(self.max_ngram_coverage, default=2) < 2:
            raise InvalidInputError("N-grams need at least two words.")


def evaluate_quality(
    documents: DataFrame, rules: QualityRules = QualityRules(), text_col: str = "text"
) -> DataFrame:
    """Add repetition counts, failed rules and a ``kept`` flag to each document.

    The counts are ``n_words``, ``word_chars``, ``n_symbols``, ``n_lines`` (non-blank), ``n_dup_lines``,
    ``dup_line_chars``, ``n_repeat_words`` and ``dup_<n>gram_chars``. ``base_failed`` flags texts that
    are too short or have too many repeated words; ``failed_rules`` lists every violated rule.

    Null or blank text has all-zero counts and fails as too short. Each text is evaluated in full and
    independently, so duplicate rows get identical results. Empty input gives an empty result. Input
    columns with the same name as an output column are overwritten.
    """
    ngram_sizes = sorted(rules.max_ngram_coverage)
    stat_names = [*_COUNTS, *(f"dup_{n}gram_chars" for n in ngram_sizes)]

    @arrow_udf(", ".join(f"{name} bigint" for name in stat_names))
    def text_stats_udf(texts: pa.Array) -> pa.Array:
        return apply_in_slices(
            lambda batch: _compute_text_stats(batch, ngram_sizes, stat_names), texts
        )

    def exceeds_ratio(count_col: str, max_ratio: float, total_col: str) -> Column:
        return try_divide(count_col, total_col) > max_ratio

    too_short = col("n_words") < rules.min_words
    too_repetitive = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )
    violations = {
        "too_short": too_short,
        "repeated_words": too_repetitive,
        "symbols": exceeds_ratio("n_symbols", rules.max_symbols_per_word, "n_words"),
        "repeated_lines": exceeds_ratio(
            "dup_line_chars", rules.max_line_coverage, "word_chars"
        ),
    }
    for n in ngram_sizes:
        violations[f"repeated_{n}grams"] = exceeds_ratio(
            f"dup_{n}gram_chars", rules.max_ngram_coverage[n], "word_chars"
        )
    failed_rules = array_compact(
        array(*(when(condition, name) for name, condition in violations.items()))
    )
    return (
        with_fields(
            documents, text_stats_udf.asNondeterministic()(sanitize_text(text_col))
        )
        .withColumns(
            {"base_failed": too_short | too_repetitive, "failed_rules": failed_rules}
        )
        .withColumn("kept", size("failed_rules") == 0)
    )


def _compute_text_stats(
    texts: pa.Array, ngram_sizes: Sequence[int], stat_names: Sequence[str]
) -> pa.StructArray:
    def sum_by_row(rows: np.ndarray, weights: np.ndarray | None = None) -> np.ndarray:
        return np.bincount(rows, weights, len(texts)).astype(np.int64)

    line_lists = pc.split_pattern(texts, "\n")
    lines = line_lists.flatten()
    line_row = pc.list_parent_indices(line_lists).to_numpy()
    words, word_line = split_words(lines)
    word_row = line_row[word_line]
    word_chars = pc.utf8_length(words).to_numpy()

    line_chars = np.bincount(word_line, word_chars, len(lines))
    is_dup_line = line_chars > 0
    is_dup_line[np.unique(_keys_within_rows(lines, line_row), return_index=True)[1]] = (
        False
    )

    data, offsets = raw_bytes(texts)
    symbol_positions = np.flatnonzero(np.isin(np.arange(256), list(SYMBOLS))[data])
    counts = {
        "n_words": sum_by_row(word_row),
        "word_chars": sum_by_row(word_row, word_chars),
        "n_symbols": np.diff(np.searchsorted(symbol_positions, offsets)),
        "n_lines": sum_by_row(line_row[line_chars > 0]),
        "n_dup_lines": sum_by_row(line_row[is_dup_line]),
        "dup_line_chars": sum_by_row(line_row[is_dup_line], line_chars[is_dup_line]),
    }
    for n, covered in _repeated_ngram_masks(
        words, word_row, {WINDOW_WORDS, *ngram_sizes}
    ):
        counts[f"dup_{n}gram_chars"] = sum_by_row(
            word_row[covered], word_chars[covered]
        )
        if n == WINDOW_WORDS:
            counts["n_repeat_words"] = sum_by_row(word_row[covered])
    return pa.StructArray.from_arrays([counts[name] for name in stat_names], stat_names)


def _keys_within_rows(values: pa.Array, rows: np.ndarray) -> np.ndarray:
    """Encode each distinct (row, value) pair as a unique integer key."""
    return (rows << 32) | pc.dictionary_encode(values).indices.to_numpy()


def _repeated_ngram_masks(
    words: pa.Array, rows: np.ndarray, ngram_sizes: set[int]
) -> Iterator[tuple[int, np.ndarray]]:
    """Yield each n-gram size with a mask of the words covered by n-grams that repeat within the same text.

    An n-gram can repeat only if its (n - 1)-word prefix does, so only duplicate hashes are extended.
    """
    word_hashes = mix64(_keys_within_rows(words, rows))
    row_ends = np.cumsum(np.bincount(rows))[rows]
    starts = np.arange(len(words))
    hashes = word_hashes
    for n in range(2, max(ngram_sizes) + 1):
        in_bounds = starts + n <= row_ends[starts]
        starts = starts[in_bounds]
        hashes = hashes[in_bounds] * _HASH_BASE + word_hashes[starts + n - 1]
        ngram_ids = pc.dictionary_encode(pa.array(hashes)).indices.to_numpy()
        is_repeated = np.bincount(ngram_ids)[ngram_ids] > 1
        starts = starts[is_repeated]
        hashes = hashes[is_repeated]
        if n in ngram_sizes:
            covered = np.zeros(len(words), bool)
            for offset in range(n):
                covered[starts + offset] = True
            yield n, covered
