"""Grade toxicity severity with an ordinal regression model over word and prefix features.

Grade 0 is non-toxic and higher grades are more severe. Features are lowercased words and their
3- to 7-byte prefixes, which approximate stemming in any language. Each feature has a presence weight and
a rate weight, since a single slur is toxic but an ambiguous word is only toxic when it is frequent.
Spark selects the features and builds the training matrix from a bounded sample of the labeled documents.
Scoring is a map-only operation over full texts.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    broadcast,
    col,
    count,
    count_if,
    exp,
    lit,
    log,
    struct,
    xxhash64,
)

from faultcast.errors import InvalidInputError
from faultcast.llm.arrays import (
    apply_in_slices,
    to_list_array,
    positions_in_runs,
    raw_bytes,
    mix64,
    slice_bounds,
    split_words,
)
from faultcast.llm.frames import sanitize_text, temp_column_name
from faultcast.llm.ordinal import fit_cumulative_link
from faultcast.llm.saved import load_table, save_table
from faultcast.llm.scratch import ScratchSpace

_PREFIX_BYTES = (3, 4, 5, 6, 7)
# A candidate feature must be at least this many times as common in toxic documents as in non-toxic ones.
_MIN_LIFT = 3.0
# Smoothing prior: pseudo-documents of average toxicity added to each feature's counts to downweight rare features.
_PRIOR_DOCUMENTS = 8.0
# Rates are per _RATE_WORDS words. Word counts are padded to stabilize the rates of short texts.
_RATE_WORDS, _PADDING_WORDS = 200, 50
_BYTES_PER_SLICE = 2 << 20
_TABLE_NAME = "severity_model"


@dataclass(frozen=True)
class SeveritySettings:
    """Training settings. ``max_rows`` and ``max_features`` limit the size of the training matrix."""

    n_grades: int = 3
    max_rows: int = 20_000
    max_features: int = 20_000
    penalty: float = 0.25
    seed: int = 0

    def __post_init__(self) -> None:
        if (
            self.n_grades < 2
            or min(self.max_rows, self.max_features) < 1
            or self.penalty <= 0
        ):
            raise InvalidInputError(
                "A model needs two grades, and positive bounds and penalty."
            )


@dataclass(frozen=True, eq=False)
class SeverityModel:
    """A fitted model: feature hashes, two weights per feature (shared across grades) and ascending grade thresholds."""

    features: np.ndarray
    weights: np.ndarray
    thresholds: np.ndarray

    def with_severity(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Add ``expected_severity``, the median ``grade``, ``toxic_probability`` and the ``toxic`` flag.

        A text is toxic if the probability of a grade above 0 is strictly greater than 0.5. Null and
        empty texts have no features, and long texts are not truncated. Duplicate rows get identical results,
        empty input gives empty output, and existing columns with the output names are overwritten.
        """
        features = self.features
        weights = self.weights.ravel()

        @arrow_udf("double")
        def latent_score(texts: pa.Array) -> pa.Array:
            feature_index = pd.Index(features)

            def score_slice(text_slice: pa.Array) -> pa.Array:
                rows, columns, values = _build_feature_matrix(text_slice, feature_index)
                return pa.array(
                    np.bincount(rows, values * weights[columns], len(text_slice)),
                    pa.float64(),
                )

            return apply_in_slices(score_slice, texts, _BYTES_PER_SLICE)

        score_col = temp_column_name()
        margins = [col(score_col) - float(threshold) for threshold in self.thresholds]
        exceedance_probs = [1 / (1 + exp(-margin)) for margin in margins]
        output_columns = {
            "expected_severity": sum(exceedance_probs),
            "grade": sum((margin > 0).cast("int") for margin in margins),
            "toxic_probability": exceedance_probs[0],
            "toxic": margins[0] > 0,
        }
        scored = documents.withColumn(
            score_col, latent_score.asNondeterministic()(sanitize_text(text))
        )
        return scored.withColumns(output_columns).drop(score_col)

    def drop_toxic(self, documents: DataFrame, text: str = "text") -> DataFrame:
        """Filter out the rows that ``with_severity`` flags as toxic, leaving all input columns unchanged."""
        wrapped = documents.select(struct("*").alias("row"), col(text).alias("text"))
        return self.with_severity(wrapped).where("NOT toxic").select("row.*")

    def save(self, spark: SparkSession, folder: str) -> None:
        """Save the model to ``folder``, atomically replacing any previous model."""
        weights = pa.table(
            {
                "feature": self.features,
                "presence": self.weights[:, 0],
                "rate": self.weights[:, 1],
            }
        )
        save_table(
            spark.createDataFrame(weights),
            folder,
            _TABLE_NAME,
            thresholds=self.thresholds.tolist(),
        )


def load_severity_model(spark: SparkSession, folder: str) -> SeverityModel:
    """Load the latest model from ``folder``, or raise if there is none. Its size is bounded by ``max_features``."""
    weights_df, metadata = load_table(spark, folder, _TABLE_NAME)
    features, *weights = (
        column.to_numpy() for column in weights_df.toArrow().sort_by("feature").columns
    )
    return SeverityModel(
        features, np.column_stack(weights), np.array(metadata["thresholds"])
    )


def train_severity_model(
    documents: DataFrame,
    grades: DataFrame,
    settings: SeveritySettings = SeveritySettings(),
) -> SeverityModel:
    """Train a model on ``documents`` (``doc_id``, ``text``) labeled by ``grades`` (``doc_id``, ``grade``).

    Sampling takes the ``max_rows`` labeled texts with the lowest hashes, so it is independent of partitioning.
    Null ids and null or out-of-range grades are ignored. Texts are deduplicated, keeping the highest
    grade. If there are no labeled texts, the model classifies everything as non-toxic.
    """
    with ScratchSpace(documents.sparkSession, "severity-sample") as scratch:
        sample = _sample_training_texts(documents, grades, settings, scratch)
        features = _select_features(sample, settings.max_features)

        @arrow_udf("array<struct<column: int, value: float>>")
        def vectorize(texts: pa.Array) -> pa.Array:
            feature_index = pd.Index(features)

            def vectorize_slice(text_slice: pa.Array) -> pa.Array:
                rows, columns, values = _build_feature_matrix(text_slice, feature_index)
                fields = [columns.astype(np.int32), values.astype(np.float32)]
                records = pa.StructArray.from_arrays(fields, ["column", "value"])
                return to_list_array(
                    np.bincount(rows, minlength=len(text_slice)), records
                )

            return apply_in_slices(vectorize_slice, texts, _BYTES_PER_SLICE)

        matrix = (
            sample.select("draw", "grade", vectorize("text").alias("entries"))
            .toArrow()
            .sort_by("draw")
        )
    if not len(matrix):
        return SeverityModel(
            features, np.zeros((0, 2)), np.full(settings.n_grades - 1, np.inf)
        )
    entries = matrix["entries"].combine_chunks()
    rows, (columns, values) = (
        pc.list_parent_indices(entries),
        entries.flatten().flatten(),
    )
    weights, thresholds = fit_cumulative_link(
        *(array.to_numpy() for array in (rows, columns, values, matrix["grade"])),
        2 * len(features),
        settings.n_grades,
        settings.penalty,
    )
    weights = weights.reshape(-1, 2)
    return SeverityModel(
        features[weights.any(axis=1)], weights[weights.any(axis=1)], thresholds
    )


def _sample_training_texts(
    documents: DataFrame,
    grades: DataFrame,
    settings: SeveritySettings,
    scratch: ScratchSpace,
) -> DataFrame:
    """Sample distinct labeled texts. Sampling runs on hashes, so only the selected texts are shuffled."""
    texts = documents.select("doc_id", sanitize_text("text").alias("text"))
    texts = texts.withColumn("draw", xxhash64(lit(settings.seed), "text"))
    valid_grades = grades.where(col("grade").between(0, settings.n_grades - 1))
    sampled_hashes = scratch.store(
        texts.select("doc_id", "draw")
        .join(
            valid_grades.groupBy("doc_id").agg(F.max("grade").alias("grade")), "doc_id"
        )
        .groupBy("draw")
        .agg(F.max("grade").cast("int").alias("grade"))
        .orderBy("draw")
        .limit(settings.max_rows)
    )
    return scratch.store(
        texts.join(broadcast(sampled_hashes), "draw")
        .select("draw", "grade", "text")
        .distinct()
    )


def _select_features(sample: DataFrame, max_features: int) -> np.ndarray:
    """Return the sorted hashes of the features most predictive of a grade above 0."""
    n_documents, n_toxic = sample.agg(count("*"), count_if(col("grade") > 0)).first()
    if n_toxic in (0, n_documents):
        return np.zeros(0, np.int64)
    prior = _PRIOR_DOCUMENTS / n_documents
    lift = (col("toxic") / n_toxic + prior) / (
        col("harmless") / (n_documents - n_toxic) + prior
    )
    top_features = (
        sample.mapInArrow(
            _count_document_frequencies, "feature bigint, toxic bigint, harmless bigint"
        )
        .groupBy("feature")
        .agg(F.sum("toxic").alias("toxic"), F.sum("harmless").alias("harmless"))
        .where((col("toxic") > 1) & (lift >= _MIN_LIFT))
        .orderBy((col("toxic") * log(lift)).desc(), "feature")
        .limit(max_features)
    )
    return np.sort(top_features.select("feature").toArrow()["feature"].to_numpy())


def _count_document_frequencies(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for start, end in slice_bounds(batch["text"], _BYTES_PER_SLICE):
            words, word_rows = _tokenize(batch["text"][start:end])
            hashes, mask = _hash_features(words.dictionary)
            columns, features = pd.factorize(hashes[mask])
            rows, columns, _ = _counts(
                words.indices, word_rows, to_list_array(mask.sum(axis=1), columns)
            )
            is_toxic = batch["grade"].to_numpy()[start + rows] > 0
            n_toxic, n_harmless = (
                np.bincount(columns[in_class], minlength=len(features))
                for in_class in (is_toxic, ~is_toxic)
            )
            yield pa.record_batch(
                {"feature": features, "toxic": n_toxic, "harmless": n_harmless}
            )


def _build_feature_matrix(
    texts: pa.Array, feature_index: pd.Index
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Build a sparse matrix as COO (rows, columns, values), sorted by row. Each feature has two columns."""
    words, word_rows = _tokenize(texts)
    hashes, mask = _hash_features(words.dictionary)
    columns = feature_index.get_indexer(hashes.ravel()).reshape(hashes.shape)
    mask &= columns >= 0
    rows, columns, counts = _counts(
        words.indices, word_rows, to_list_array(mask.sum(axis=1), columns[mask])
    )
    rates = counts * _RATE_WORDS / (np.bincount(word_rows)[rows] + _PADDING_WORDS)
    values = np.column_stack([np.ones(len(rows)), np.log2(1 + rates)])
    return rows.repeat(2), (2 * columns[:, None] + [0, 1]).ravel(), values.ravel()


def _counts(
    word_indices: pa.Array, rows: np.ndarray, columns_by_word: pa.Array
) -> tuple[np.ndarray, ...]:
    token_columns = columns_by_word.take(word_indices)
    cell_keys = (
        rows[pc.list_parent_indices(token_columns).to_numpy()] << 32
    ) | token_columns.flatten().to_numpy()
    cell_keys, counts = np.unique(cell_keys, return_counts=True)
    return cell_keys >> 32, cell_keys & 0xFFFFFFFF, counts


def _tokenize(texts: pa.Array) -> tuple[pa.DictionaryArray, np.ndarray]:
    """Split on non-alphanumeric ASCII characters and return dictionary-encoded tokens with their row indices."""
    data, offsets = raw_bytes(texts)
    cleaned = data.tobytes().translate(
        bytes(b if b > 127 or chr(b).isalnum() else 32 for b in range(256))
    )
    words, rows = split_words(
        pa.LargeStringArray.from_buffers(
            len(texts), pa.py_buffer(offsets), pa.py_buffer(cleaned)
        )
    )
    return pc.dictionary_encode(words), rows


def _hash_features(words: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """Return each word's prefix and full-word hashes, with a mask of those that are valid for its length."""
    data, offsets = raw_bytes(
        pc.replace_substring_regex(pc.utf8_lower(words), r"[^\pL\pM\pN]+", "")
    )
    starts = offsets[:-1, None]
    ends = offsets[1:, None]
    # Each byte contributes a hash of its value and position, so a prefix hash is a difference of cumulative sums.
    sums = np.zeros(len(data) + 1, np.int64)
    np.cumsum(
        mix64(256 * positions_in_runs(np.diff(offsets)) + data).view(np.int64),
        out=sums[1:],
    )
    prefix_ends = starts + _PREFIX_BYTES
    hashes = np.hstack(
        [
            sums[np.minimum(prefix_ends, ends)] - sums[starts],
            ~(sums[ends] - sums[starts]),
        ]
    )
    return hashes, np.hstack([prefix_ends <= ends, starts < ends])
