"""URL allowlists and blocklists, stored as sorted arrays of 64-bit digests.

Spark sorts the rules by the XXH64 of their keys and writes them as flat segments. Executors memory-map
the segments, so all workers on a machine share one copy and large lists use no heap memory.
Keys are looked up in batches with a vectorized binary search, and every hit is verified against the stored key.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import SparkFiles
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    bool_and,
    bool_or,
    col,
    collect_set,
    concat,
    explode,
    length,
    lit,
    regexp_extract,
    xxhash64,
)

from faultcast.errors import InvalidInputError
from faultcast.llm.arrays import positions_in_runs
from faultcast.llm.frames import ascii_lower, sanitize_text, with_fields
from faultcast.workspace import materialize_with_stats, new_output_path

VERDICTS = ("allow", "block")
# Every executor stores a copy of the index on local disk.
MAX_INDEX_BYTES = 16 << 30
_HOST_AND_PATH = "://([^/?#]*)([^?#]*)"
# Must match the seed used by Spark's xxhash64.
_SEED = 42
_URLS_PER_PROBE = 2048


@dataclass(frozen=True)
class UrlIndex:
    """The segment files of an indexed rule list, distributed to the executors of the session that built it."""

    files: tuple[str, ...]
    longest_host: int
    digest_mask: int


def build_url_index(
    rules: DataFrame, segment_keys: int = 1_000_000, digest_bits: int = 64
) -> UrlIndex:
    """Build an index from rules with the columns ``verdict`` (allow or block), ``host`` and ``path``.

    A path must start with ``/``, or be empty or null to match the whole host. Rules are deduplicated,
    and block takes precedence when verdicts conflict. An invalid verdict or path, or a missing host,
    raises an error. Lowering ``digest_bits`` causes more hash collisions but does not affect results.
    """
    spark = rules.sparkSession
    mask = -1 << (64 - digest_bits)
    rules = rules.select(
        "verdict",
        ascii_lower(sanitize_text("host")).alias("host"),
        sanitize_text("path").alias("path"),
    )
    is_valid = (
        col("verdict").isin(*VERDICTS)
        & col("host").rlike("^[^/?#]+$")
        & col("path").rlike("^(/|$)")
    )
    # Each host gets an extra "host?" entry listing the path prefix lengths to look up.
    entries, stats = materialize_with_stats(
        rules.withColumn(
            "key", explode(array(concat("host", "path"), concat("host", lit("?"))))
        )
        .groupBy("key")
        .agg(
            bool_or(col("verdict") == "block").alias("blocks"),
            collect_set(length("path")).alias("path_lengths"),
            F.max(length("host")).alias("host_length"),
            bool_and(is_valid.eqNullSafe(True)).alias("valid"),
        ),
        n_keys="count(*)",
        n_bytes="coalesce(sum(octet_length(key) + 4 * size(path_lengths) + 17), 0)",
        longest_host="coalesce(max(host_length), 0)",
        invalid="min(IF(valid, NULL, key))",
    )
    if stats["invalid"] is not None:
        raise InvalidInputError(
            f"The rule {stats['invalid']!r} needs a host, a path from / and one of {VERDICTS}."
        )
    if stats["n_bytes"] > MAX_INDEX_BYTES:
        raise InvalidInputError(
            f"The rules take {stats['n_bytes']} bytes; an index holds {MAX_INDEX_BYTES}."
        )

    index_dir = new_output_path(spark, "url-index")
    (
        entries.select(
            xxhash64("key").bitwiseAND(mask).alias("digest"),
            "key",
            "blocks",
            "path_lengths",
        )
        .repartitionByRange(max(1, ceil(stats["n_keys"] / segment_keys)), "digest")
        .sortWithinPartitions("digest")
        .mapInArrow(_pack_segment, "segment binary")
        # The text writer writes these bytes unchanged on any file system.
        .select(col("segment").cast("string"))
        .write.text(index_dir, compression="none")
    )
    paths = sorted(spark.read.text(index_dir).inputFiles()) if stats["n_keys"] else []
    for path in paths:
        spark.sparkContext.addFile(path)
    return UrlIndex(
        tuple(path.rpartition("/")[2] for path in paths), stats["longest_host"], mask
    )


def classify_urls(
    pages: DataFrame, index: UrlIndex, url: str = "url", default: str = "allow"
) -> DataFrame:
    """Add each URL's ``host``, ``path``, matching ``rule`` and ``verdict``, without a shuffle.

    The host is the text between the first ``://`` and the next ``/``, ``?`` or ``#``, including the port,
    with ASCII letters lowercased. A rule matches its host and all subdomains when its path is a prefix of
    the URL's. The longest match is used, with ties broken by the longer host. If no rule matches, ``rule``
    is null and the verdict is ``default``.

    A null URL, or one without ``://``, has an empty host and path. URLs may be of any length. Duplicate rows
    are preserved, empty input gives empty output, and existing columns with the output names are overwritten.
    """
    if default not in VERDICTS:
        raise InvalidInputError(f"The default verdict must be one of {VERDICTS}.")

    @arrow_udf("rule string, verdict string")
    def classify_batches(
        batches: Iterator[tuple[pa.Array, pa.Array]],
    ) -> Iterator[pa.Array]:
        mapped_files = (pa.memory_map(SparkFiles.get(name)) for name in index.files)
        segments = [
            pa.ipc.open_stream(file).read_next_batch()
            for file in mapped_files
            if file.size()
        ]
        result_type = pa.struct({"rule": pa.string(), "verdict": pa.string()})
        for hosts, paths in batches:
            best_matches = []
            for start in range(0, len(hosts), _URLS_PER_PROBE):
                slices = (
                    column.slice(start, _URLS_PER_PROBE).to_pylist()
                    for column in (hosts, paths)
                )
                best_matches += _match_rules(*slices, segments, index)
            yield pa.array(
                [rule or (None, default) for rule in best_matches], result_type
            )

    host, path = (
        regexp_extract(sanitize_text(url), _HOST_AND_PATH, group) for group in (1, 2)
    )
    parsed = pages.withColumns({"host": ascii_lower(host), "path": path})
    return with_fields(parsed, classify_batches.asNondeterministic()("host", "path"))


def _pack_segment(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Serialize a sorted partition as one uncompressed Arrow batch for zero-copy, memory-mapped reads."""
    if partition_batches := list(batches):
        sink = pa.BufferOutputStream()
        with pa.ipc.new_stream(sink, partition_batches[0].schema) as writer:
            writer.write_batch(pa.concat_batches(partition_batches))
        yield pa.record_batch({"segment": [sink.getvalue().to_pybytes()]})


def _match_rules(
    hosts: Sequence[str],
    paths: Sequence[str],
    segments: Sequence[pa.RecordBatch],
    index: UrlIndex,
) -> list[tuple[str, str] | None]:
    """Return the longest matching rule and its verdict for each URL, or None if no rule matches."""
    domains = [
        (row, domain)
        for row, host in enumerate(hosts)
        for domain in _iter_domain_suffixes(host, index.longest_host)
    ]
    candidates = []
    for key_idx, lengths in _probe(
        [f"{domain}?" for _, domain in domains], "path_lengths", segments, index
    ):
        row, domain = domains[key_idx]
        candidates += [
            (row, domain, domain + paths[row][:n])
            for n in lengths
            if n <= len(paths[row])
        ]
    hits = _probe([key for *_, key in candidates], "blocks", segments, index)
    matches = [(*candidates[key_idx], is_blocked) for key_idx, is_blocked in hits]
    best_matches: list[tuple[str, str] | None] = [None] * len(hosts)
    for row, _, key, is_blocked in sorted(
        matches, key=lambda rule: (len(rule[2]), len(rule[1]))
    ):
        best_matches[row] = (key, VERDICTS[is_blocked])
    return best_matches


def _iter_domain_suffixes(host: str, max_length: int) -> Iterator[str]:
    """Yield the host and its parent domains, skipping any longer than ``max_length`` since no rule can match them."""
    if len(host) <= max_length:
        yield host
    dot = host.find(".", max(0, len(host) - max_length - 1))
    while dot >= 0:
        yield host[dot + 1 :]
        dot = host.find(".", dot + 1)


def _probe(
    keys: list[str], column: str, segments: Sequence[pa.RecordBatch], index: UrlIndex
) -> Iterator[tuple]:
    """Yield the position in ``keys`` and the stored ``column`` value for each key found in the index."""
    digests = np.array(
        [xxhash.xxh64_intdigest(key.encode(), _SEED) for key in keys], np.uint64
    )
    digests = digests.view(np.int64) & index.digest_mask
    key_array = pa.array(keys, pa.string())
    for segment in segments:
        segment_digests = segment["digest"].to_numpy()
        starts = np.searchsorted(segment_digests, digests, "left")
        n_candidates = np.searchsorted(segment_digests, digests, "right") - starts
        key_indices = np.repeat(np.arange(len(keys)), n_candidates)
        slots = starts[key_indices] + positions_in_runs(n_candidates)
        is_match = pc.equal(
            segment["key"].take(slots), key_array.take(key_indices)
        ).to_numpy(zero_copy_only=False)
        yield from zip(
            key_indices[is_match].tolist(),
            segment[column].take(slots[is_match]).to_pylist(),
        )
