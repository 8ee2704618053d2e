"""Incrementally scan every version of every file for secrets, deduplicating by content.

Each text is a blob keyed by its SHA-256, and each rule has a version derived from its definition. A
ledger records which rule versions each blob has been scanned with, and their findings. A run scans only
the (blob, rule version) pairs missing from the ledger, appends them, and joins the findings back to all paths.
"""

from __future__ import annotations

import hashlib
import re
from collections.abc import Iterator, Sequence
from dataclasses import astuple, dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_except,
    array_position,
    arrow_udf,
    coalesce,
    col,
    collect_set,
    count,
    count_if,
    expr,
    flatten,
    inline,
    lit,
    size,
    sort_array,
    struct,
    transform,
    when,
    xxhash64,
)

from faultcast.errors import InvalidInputError
from faultcast.llm.frames import content_hash, join_lookup, sanitize_text, with_lookup
from faultcast.llm.scratch import ScratchSpace
from faultcast.llm.spans import replace_spans
from faultcast.sources.files import Location
from faultcast.workspace import materialize_with_stats, new_output_path

PLACEHOLDER = "[SECRET]"
# Offsets of a finding's full match and of the credential within it.
_POSITION_FIELDS = ("start", "end", "value_start", "value_end")
_FINDINGS_SCHEMA = f"array<struct<rule_version: bigint, {', '.join(f'{name}: int' for name in _POSITION_FIELDS)}>>"
_LEDGER_SCHEMA = (
    f"blob binary, rule_versions array<bigint>, findings {_FINDINGS_SCHEMA}"
)


@dataclass(frozen=True)
class SecretRule:
    """A regex rule that matches if capture ``group``, the credential, has at least ``min_length`` characters.

    Case folding is ASCII only.
    """

    kind: str
    pattern: str
    group: int = 0
    min_length: int = 1

    @property
    def version(self) -> int:
        """Hash of the rule definition and the finding fields. Changing either triggers a rescan of old blobs."""
        return int.from_bytes(
            hashlib.sha256(repr((astuple(self), _POSITION_FIELDS)).encode()).digest()[
                :8
            ],
            signed=True,
        )

    def find(self, text: str) -> Iterator[tuple[int, int, int, int]]:
        """Yield the match and credential spans, in code points, of qualifying leftmost non-overlapping matches."""
        for match in re.finditer(self.pattern, text, re.ASCII):
            if match.end(self.group) - match.start(self.group) >= self.min_length:
                yield *match.span(), *match.span(self.group)


# Credential assignments, cloud access key ids and long hexadecimal strings.
BASE_RULES = (
    SecretRule(
        "assign",
        r"""(?i)(password|passwd|secret|token|api_?key)["']? *[:=] *["']?([a-z0-9+/_.=-]+)""",
        2,
        6,
    ),
    SecretRule("access", r"AKIA[A-Z0-9]{16,}"),
    SecretRule("hex", r"[0-9a-f]{24,}"),
)
# Credentials identified by their published formats.
FORMAT_RULES = (
    SecretRule(
        "private_key",
        r"-----BEGIN ([A-Z ]*PRIVATE KEY)-----(?:[^-]|-(?!----))*+-----END \1-----",
    ),
    SecretRule("jwt", r"eyJ(?<![\w-]eyJ)[\w-]{8,}+\.eyJ[\w-]{8,}+\.[\w-]{8,}"),
    SecretRule("github_token", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    SecretRule("slack_token", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
    SecretRule("bearer", r"Bearer +([\w.~+/-]{20,}=*)", 1),
    SecretRule("url_password", r"://[^\s:/@]++:([^\s/@]++)@", 1, 4),
)
RULES = BASE_RULES + FORMAT_RULES


class SecretLedger:
    """An append-only Parquet table of scan results, by default a new one in the shared directory.

    Secret values are never stored. Each row is valid on its own and duplicate rows count once, so an
    interrupted run loses progress but leaves the ledger consistent.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: str | None = None,
        rules: Sequence[SecretRule] = RULES,
    ) -> None:
        if not rules:
            raise InvalidInputError("A scan needs at least one rule.")
        self._spark = spark
        self._folder = folder or new_output_path(spark, "secret-ledger")
        self._rules = {rule.version: rule for rule in rules}
        self._versions = lit(list(self._rules)).cast("array<bigint>")

    def scans(self) -> DataFrame:
        """Return one row per blob and run that scanned it: ``blob``, ``rule_versions`` and ``findings``."""
        paths = [self._folder] if Location(self._spark, self._folder).exists() else []
        return self._spark.read.schema(_LEDGER_SCHEMA).parquet(*paths)

    def scan(
        self,
        df: DataFrame,
        path_cols: Sequence[str] = ("doc_id",),
        text_col: str = "text",
    ) -> DataFrame:
        """Update the ledger and return each row's ``path_cols`` with its ``secrets``.

        A secret has a ``kind`` and the ``start`` and exclusive ``end``, in code points, of its full match,
        such as an assignment. ``value_start`` and ``value_end`` delimit the credential within it. Secrets are
        sorted by start, then by rule order. Texts are scanned in full; null text is treated as empty and has
        no secrets. Rows with null or duplicate paths are kept, empty input returns no rows, and other columns
        are ignored.
        """
        path_blobs = self._update(df, path_cols, text_col)
        findings = with_lookup(
            path_blobs, self._findings(), {"blob": col("blob")}, self._as_secrets
        )
        return findings.select("path.*", "secrets")

    def redact(
        self,
        df: DataFrame,
        path_cols: Sequence[str] = ("doc_id",),
        text_col: str = "text",
        mask: str = PLACEHOLDER,
    ) -> DataFrame:
        """Update the ledger and return all rows with each merged credential span replaced by ``mask``.

        The rest of a match is preserved, such as the name a password is assigned to. Texts without
        secrets, including nulls, and all other columns are unchanged.
        """
        self._update(df, path_cols, text_col)

        @arrow_udf("string")
        def mask_spans(texts: pa.Array, starts: pa.Array, ends: pa.Array) -> pa.Array:
            rows = zip(texts.to_pylist(), starts.to_pylist(), ends.to_pylist())
            return pa.array(
                [
                    text and replace_spans(text, zip(*bounds), mask)
                    for text, *bounds in rows
                ],
                pa.string(),
            )

        def redact_text(match: Column) -> dict[str, Column]:
            matched_text = when(match.isNotNull(), sanitize_text(text_col))
            return {
                text_col: coalesce(
                    mask_spans(matched_text, match.value_start, match.value_end),
                    col(text_col),
                )
            }

        return with_lookup(
            df,
            self._findings(),
            {"blob": content_hash(sanitize_text(text_col))},
            redact_text,
        )

    def _update(
        self, df: DataFrame, path_cols: Sequence[str], text_col: str
    ) -> DataFrame:
        """Scan pending blobs and return the path-to-blob mapping. Only hashes are aggregated, never texts."""
        blobs = df.select(
            struct(*path_cols).alias("path"),
            xxhash64(*path_cols).alias("place"),
            content_hash(sanitize_text(text_col)).alias("blob"),
            sanitize_text(text_col).alias("text"),
        )
        path_blobs = ScratchSpace(self._spark, "blob-addresses").store(
            blobs.drop("text")
        )
        scanned_versions = (
            self.scans()
            .groupBy("blob")
            .agg(flatten(collect_set("rule_versions")).alias("seen"))
        )
        pending_versions = coalesce(
            array_except(self._versions, "seen"), self._versions
        )
        # Each blob is scanned at its minimum path hash. A new blob with a single path needs no lookup entry.
        is_pending = size(pending_versions) > 0
        is_duplicate_or_seen = expr("n_paths > 1 OR seen IS NOT NULL")
        blob_status, stats = materialize_with_stats(
            path_blobs.groupBy("blob")
            .agg(F.min("place").alias("first_place"), count("*").alias("n_paths"))
            .join(scanned_versions, "blob", "left"),
            pending=count_if(is_pending),
            special=count_if(is_duplicate_or_seen),
        )
        if stats["pending"]:
            # Both lookups select the same rows; the smaller is more likely to avoid shuffling the texts.
            lookup_filter, how = (
                (is_pending, "inner")
                if stats["pending"] <= stats["special"]
                else (is_duplicate_or_seen, "left")
            )
            rules = self._rules
            (
                join_lookup(blobs, blob_status.filter(lookup_filter), "blob", how)
                .filter(is_pending & expr("place = coalesce(first_place, place)"))
                .select("blob", pending_versions.alias("rule_versions"), "text")
                .mapInArrow(
                    lambda batches: (_scan_batch(batch, rules) for batch in batches),
                    _LEDGER_SCHEMA,
                )
                .write.parquet(self._folder, mode="append")
            )
        return path_blobs

    def _findings(self) -> DataFrame:
        """Return the blobs with findings under the current rules, with one array column per finding field."""
        rule_no = array_position(self._versions, col("rule_version"))
        finding = struct("start", (rule_no - 1).alias("rule_no"), *_POSITION_FIELDS[1:])
        return (
            self.scans()
            .select("blob", inline("findings"))
            .filter(rule_no > 0)
            .groupBy("blob")
            .agg(sort_array(collect_set(finding)).alias("found"))
            .select(
                "blob", *(f"found.{name}" for name in ("rule_no", *_POSITION_FIELDS))
            )
        )

    def _as_secrets(self, match: Column) -> dict[str, Column]:
        kinds = lit([rule.kind for rule in self._rules.values()])

        def build_secret(rule_no: Column, i: Column) -> Column:
            return struct(
                kinds[rule_no].alias("kind"),
                *(match[name][i].alias(name) for name in _POSITION_FIELDS),
            )

        return {"secrets": coalesce(transform(match.rule_no, build_secret), array())}


def _scan_batch(batch: pa.RecordBatch, rules: dict[int, SecretRule]) -> pa.RecordBatch:
    # Deduplicate by blob, since rows with the same path and text are indistinguishable upstream.
    unique_indices = list(
        {blob: i for i, blob in enumerate(batch["blob"].to_pylist())}.values()
    )
    texts = batch["text"]
    rule_versions = batch["rule_versions"].to_pylist()
    findings = []
    for i in unique_indices:
        text = texts[i].as_py()
        findings.append(
            [
                (version, *span)
                for version in rule_versions[i]
                for span in rules[version].find(text)
            ]
        )
    findings_type = pa.list_(
        pa.struct(
            {"rule_version": pa.int64()} | dict.fromkeys(_POSITION_FIELDS, pa.int32())
        )
    )
    scanned = batch.drop_columns("text").take(pa.array(unique_indices, pa.int64()))
    return scanned.append_column("findings", pa.array(findings, findings_type))
