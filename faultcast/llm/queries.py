"""Queries that run the operators with production settings on the full tables of a corpus directory."""

from __future__ import annotations

import os
from pathlib import Path

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat_ws,
    lower,
    lpad,
    sha2,
    size,
    transform,
)

from faultcast.errors import MissingInputError
from faultcast.llm.audits import audit_conversations
from faultcast.llm.bpe import BytePairCodec, read_ranks
from faultcast.llm.chat import format_conversations
from faultcast.llm.chat_layouts import with_turns
from faultcast.llm.mixing import allocate_documents
from faultcast.llm.neighbours import build_index
from faultcast.llm.quality import evaluate_quality
from faultcast.llm.repeats import remove_repeats
from faultcast.llm.secret_scan import BASE_RULES, SecretLedger
from faultcast.llm.simhash import near_duplicate_groups
from faultcast.llm.toxicity import SeverityModel, train_severity_model
from faultcast.llm.urls import build_url_index, classify_urls
from faultcast.sources.tables import table_path

# Each rule is (verdict, host, path).
URL_RULES = (
    ("allow", "com", "/"),
    ("block", "example.com", "/en/"),
    ("allow", "www.example.com", "/en/"),
    ("block", "net", "/es/"),
    ("block", "net", "/fr/"),
)
SOURCE_WEIGHTS = (5, 2, 1)
RANK_FILE = "byte_bpe_multi_50k.tiktoken"
_BATCH_BYTES_CONF = "spark.sql.execution.arrow.maxBytesPerBatch"


def read_corpus(
    spark: SparkSession, data_dir: str, table_name: str = "documents"
) -> DataFrame:
    """Read a table from a corpus directory.

    Also caps the session's Arrow batches at 4 MB unless a limit is already set. Spark's default suits
    short rows; with documents, a batch and its results use hundreds of megabytes in every worker.
    """
    if spark.conf.get(_BATCH_BYTES_CONF, None) is None:
        spark.conf.set(_BATCH_BYTES_CONF, "4m")
    return spark.read.parquet(table_path(data_dir, table_name))


def load_codec(spark: SparkSession, tokenizer_dir: str | None = None) -> BytePairCodec:
    """Load the multilingual BPE codec from ``tokenizer_dir``, which defaults to ``$TOKENIZER_DIR``."""
    vocab_dir = tokenizer_dir or os.environ.get("TOKENIZER_DIR")
    if not vocab_dir:
        raise MissingInputError(
            f"Set TOKENIZER_DIR to the folder that holds {RANK_FILE}."
        )
    return BytePairCodec(spark, read_ranks(Path(vocab_dir) / RANK_FILE))


def severity_grades(labels: DataFrame) -> DataFrame:
    """Convert binary labels to ordinal grades: 0 non-toxic, 1 toxic, 2 toxic and low quality."""
    return labels.selectExpr("doc_id", "toxic * IF(quality = 0, 2, 1) AS grade")


def train_on_labels(spark: SparkSession, data_dir: str) -> SeverityModel:
    """Train a severity model on the corpus's documents and labels."""
    return train_severity_model(
        read_corpus(spark, data_dir),
        severity_grades(read_corpus(spark, data_dir, "labels")),
    )


def nearest_neighbours(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find the five nearest neighbours of each embedding whose id is divisible by 50."""
    embeddings = read_corpus(spark, data_dir, "embeddings")
    return build_index(embeddings).search(embeddings.filter("vec_id % 50 = 0"), k=5)


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the verdict and matching rule for each page's URL. Unmatched URLs are allowed."""
    rules = spark.createDataFrame(
        list(URL_RULES), "verdict string, host string, path string"
    ).coalesce(1)
    classified = classify_urls(
        read_corpus(spark, data_dir, "pages").select("page_id", "url"),
        build_url_index(rules),
    )
    return classified.drop("url")


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return how many words each document contributes to a weighted source mix the size of the corpus."""
    allocations = allocate_documents(read_corpus(spark, data_dir), SOURCE_WEIGHTS)
    return allocations.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def secret_findings(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a digest of the base-rule findings.

    ``spans`` lists the full matches, and ``value_spans`` the credentials within them, which redaction replaces.
    """

    def filter_by_kind(*kinds: str) -> Column:
        return F.filter("secrets", lambda secret: secret.kind.isin(*kinds))

    def format_spans(secrets: Column, start: str = "start", end: str = "end") -> Column:
        return array_join(
            transform(secrets, lambda s: concat_ws(":", s.kind, s[start], s[end])), ","
        )

    base_kinds = [rule.kind for rule in BASE_RULES]
    findings = SecretLedger(spark).scan(read_corpus(spark, data_dir))
    return findings.select(
        "doc_id",
        *(
            size(filter_by_kind(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in base_kinds
        ),
        sha2(format_spans(filter_by_kind(*base_kinds)), 256).alias("base_sha256"),
        format_spans(col("secrets")).alias("spans"),
        format_spans(col("secrets"), "value_start", "value_end").alias("value_spans"),
    )


def encode_and_decode(documents: DataFrame, codec: BytePairCodec) -> DataFrame:
    """Return each row's ``token_ids`` and token count, with digests of the ids and the decoded bytes.

    Null text is treated as empty. Duplicate rows are kept, empty input returns no rows, and other columns are ignored.
    """
    return documents.select(
        "doc_id", codec.round_trip("text").alias("coded")
    ).selectExpr(
        "doc_id",
        "bigint(size(coded.token_ids)) AS n_tokens",
        "sha2(coded.packed, 256) AS ids_sha256",
        "sha2(coded.decoded, 256) AS decoded_sha256",
        "coded.token_ids",
    )


def token_round_trip(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's token count, with digests of its token ids and the decoded bytes."""
    return encode_and_decode(read_corpus(spark, data_dir), load_codec(spark)).drop(
        "token_ids"
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's repetition metrics and whether it passes the quality filter."""
    evaluated = evaluate_quality(
        read_corpus(spark, data_dir).select("doc_id", "text")
    ).drop("text")
    leading = [
        "doc_id",
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
        "kept",
    ]
    return evaluated.select(
        *leading, *(name for name in evaluated.columns if name not in leading)
    ).withColumn("failed_rules", array_join("failed_rules", ","))


def repeated_passages(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the bytes removed from each document as repeats of at least 400 bytes, and hash the remainder."""
    return remove_repeats(read_corpus(spark, data_dir)).selectExpr(
        "doc_id",
        "n_bytes",
        "n_bytes - length(kept_bytes) AS n_removed",
        "bigint(size(removed)) AS n_spans",
        "sha2(kept_bytes, 256) AS kept_sha256",
    )


def chat_round_trip(records: DataFrame) -> DataFrame:
    """Format chat records (``conv_id``, ``turn``, ``record``) of any known layout and hash the reparsed result."""
    return audit_conversations(format_conversations(with_turns(records)))


def near_duplicates(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's SimHash in hex and the minimum id in its near-duplicate group."""
    groups = near_duplicate_groups(read_corpus(spark, data_dir))
    return groups.withColumn("fingerprint", lpad(lower(F.hex("fingerprint")), 16, "0"))


def toxicity_grades(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict each document's expected severity and verdict with a model trained on the labelled documents."""
    scored = train_on_labels(spark, data_dir).with_severity(
        read_corpus(spark, data_dir).select("doc_id", "text")
    )
    return scored.select(
        "doc_id", "toxic", "toxic_probability", "expected_severity", "grade"
    )
