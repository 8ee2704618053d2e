"""Corpus preprocessing: toxicity filtering, near-deduplication, secret redaction, source mixing, tokenization.

Each stage takes the session, the previous stage's output and the corpus directory. All but the last
preserve their input columns. Every stage accepts nulls, empty and very long texts, duplicate rows
and empty tables; see each operator for how it handles them.
"""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, length, when, xxhash64

from faultcast.llm.frames import temp_column_name
from faultcast.llm.mixing import mix_documents
from faultcast.llm.queries import (
    SOURCE_WEIGHTS,
    encode_and_decode,
    load_codec,
    read_corpus,
    train_on_labels,
)
from faultcast.llm.saved import load_or_build_table, fingerprint_table_files
from faultcast.llm.secret_scan import SecretLedger
from faultcast.llm.simhash import drop_near_duplicates
from faultcast.workspace import new_output_path


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents classified as toxic by a model trained on the labels in ``sf_dir``."""
    return train_on_labels(spark, sf_dir).drop_toxic(docs)


def drop_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document per near-duplicate cluster (SimHash over four-word shingles, Hamming distance <= 4)."""
    return drop_near_duplicates(docs)


def redact_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace secrets with placeholders and recompute ``n_chars`` for modified documents."""
    original_hash_col = temp_column_name()
    redacted = SecretLedger(spark).redact(
        docs.withColumn(original_hash_col, xxhash64("text"))
    )
    n_chars = when(
        xxhash64("text") == col(original_hash_col), col("n_chars")
    ).otherwise(length("text"))
    return redacted.withColumn("n_chars", n_chars).drop(original_hash_col)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents by source weight, emitting each zero to three times."""
    return mix_documents(docs, SOURCE_WEIGHTS)


def tokenize(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each document's token ids, with digests of the ids and of the decoded bytes."""
    return encode_and_decode(docs, load_codec(spark))


STAGES = [
    ("toxicity", drop_toxic),
    ("simhash_near_dedup", drop_near_copies),
    ("secret_scan", redact_secrets),
    ("source_mix", mix_sources),
    ("byte_bpe", tokenize),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all stages on the documents in ``sf_dir``, materializing each stage's output in the shared directory."""
    return resume_pipeline(spark, sf_dir, new_output_path(spark, "corpus"))


def resume_pipeline(spark: SparkSession, sf_dir: str, checkpoint_dir: str) -> DataFrame:
    """Like :func:`run`, but save stage outputs in ``checkpoint_dir`` and resume from any existing checkpoints.

    A checkpoint is reused only if it was fully written and the document files, label files and stage
    names up to that point are unchanged. Use a new directory after changing a stage's logic.
    """
    docs = read_corpus(spark, sf_dir)
    cache_key = f"{fingerprint_table_files(docs)} {fingerprint_table_files(read_corpus(spark, sf_dir, 'labels'))}"
    for name, stage in STAGES:
        cache_key += f" {name}"
        docs = load_or_build_table(
            spark, checkpoint_dir, name, cache_key, partial(stage, spark, docs, sf_dir)
        )
    return docs
