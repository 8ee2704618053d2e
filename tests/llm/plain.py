"""Brute-force reference implementations of the corpus operators, and small synthetic test corpora."""

from __future__ import annotations

import hashlib
import random
import re
from collections import Counter
from collections.abc import Iterable, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.parquet as pq
import xxhash

# Synthetic edge-case inputs for the corpus operators.
EDGE_CASE_TEXTS = [
    None,
    "",
    " \t\r\n\x0b\x0c ",
    "one",
    "ONE  two\tThree",
    "no\u00a0break\u2003space \x1c\x85 İSTANBUL ſ 😀😀 \x00 中文 é",
    "a b c a b c a b c\n\n \na b c a b c a b c\r\na b c a b c a b c",
    "x" * 5000,
    "ab " * 3000,
]
# Column names that could collide with an operator's output or temporary columns.
CONFLICTING_COLUMNS = (
    "kept",
    "size",
    "rank",
    "blob",
    "count",
    "row",
    "draw",
    "copies",
    "fingerprint",
    "toxic",
    "path",
    "a.b",
)


def generate_text(seed: int, n_words: int) -> str:
    """Generate lines of random words. Texts from different seeds share no long substrings."""
    rng = random.Random(seed)
    syllables = "ka lo mi ne pu ra si to vé zu an el or ü".split()
    words = (
        "".join(rng.choices(syllables, k=rng.randint(1, 4))) for _ in range(n_words)
    )
    return "".join(word + ("\n" if rng.random() < 0.05 else " ") for word in words)


def create_documents_df(
    spark,
    texts: Sequence[str | None],
    ids: Iterable[int | None] | None = None,
    sources=None,
):
    """Create a documents DataFrame with three partitions and extra columns to expose name collisions."""
    columns = {
        "doc_id": pa.array(range(len(texts)) if ids is None else ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        "source": pa.array(sources or ["web"] * len(texts), pa.string()),
        "n_chars": pa.array([text and len(text) or None for text in texts], pa.int64()),
    }
    extra_cols = (f"'own' AS `{name}`" for name in CONFLICTING_COLUMNS)
    return (
        spark.createDataFrame(pa.table(columns))
        .repartition(3)
        .selectExpr("*", *extra_cols)
    )


def read_table(data_dir: str, name: str = "documents") -> list[dict]:
    return pq.read_table(f"{data_dir}/{name}.parquet").to_pylist()


def sha256(data: str | bytes) -> str:
    return hashlib.sha256(data.encode() if isinstance(data, str) else data).hexdigest()


def words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def find_repeated_words(text: str | None, n: int) -> list[str]:
    """Return the words covered by n-grams that occur more than once."""
    tokens = words(text)
    ngrams = [tuple(tokens[i : i + n]) for i in range(len(tokens) - n + 1)]
    counts = Counter(ngrams)
    return [
        tokens[i]
        for i in {
            i + j
            for i, ngram in enumerate(ngrams)
            if counts[ngram] > 1
            for j in range(n)
        }
    ]


def compute_repetition_stats(text: str | None) -> dict[str, int]:
    line_counts = Counter(line for line in (text or "").split("\n") if words(line))
    return {
        "n_words": len(words(text)),
        "word_chars": len("".join(words(text))),
        "n_symbols": len(re.findall(r"[#*$%&|<>]", text or "")),
        "n_dup_lines": line_counts.total() - len(line_counts),
        "dup_line_chars": sum(
            (n - 1) * len("".join(words(line))) for line, n in line_counts.items()
        ),
        "n_repeat_words": len(find_repeated_words(text, 3)),
        **{
            f"dup_{n}gram_chars": len("".join(find_repeated_words(text, n)))
            for n in (5, 7, 10)
        },
    }


def simhash(text: str | None) -> int:
    tokens = words((text or "").encode().lower().decode())
    shingles = [
        tokens[i : i + 4] for i in range(max(len(tokens) - 3, min(len(tokens), 1)))
    ]
    hashes = np.array(
        [
            xxhash.xxh64_intdigest(" ".join(shingle).encode(), 42)
            for shingle in shingles
        ],
        np.uint64,
    )
    return sum(
        1 << bit
        for bit in range(64)
        if 2 * np.count_nonzero(hashes & np.uint64(1 << bit)) > len(hashes)
    )


def group_by_hamming_distance(hashes: Sequence[int], max_distance: int) -> list[int]:
    """Label each hash with the lowest index in its connected component."""
    hashes, labels = np.array(hashes, np.uint64), np.full(len(hashes), -1)
    for root in range(len(hashes)):
        stack = [root] if labels[root] < 0 else []
        while stack:
            neighbours = np.flatnonzero(
                (np.bitwise_count(hashes ^ hashes[stack.pop()]) <= max_distance)
                & (labels < 0)
            )
            labels[neighbours] = root
            stack += neighbours.tolist()
    return labels.tolist()


def remove_repeats(texts: Sequence[str | None], length: int) -> list[tuple[bytes, int]]:
    """Remove repeated substrings and return each text's remaining bytes and number of removed spans."""
    encoded = [(text or "").encode() for text in texts]
    counts = Counter(
        hash(text[pos : pos + length])
        for text in encoded
        for pos in range(len(text) - length + 1)
    )
    results = []
    for text in encoded:
        is_repeated = np.zeros(len(text) + 1, bool)
        for pos in range(len(text) - length + 1):
            if counts[hash(text[pos : pos + length])] > 1:
                is_repeated[pos : pos + length] = True
        remaining = np.frombuffer(text, np.uint8)[~is_repeated[:-1]].tobytes()
        results.append((remaining, int((is_repeated[:-1] & ~is_repeated[1:]).sum())))
    return results


def base_secrets(text: str | None) -> list[tuple[str, int, int, int, int]]:
    assign_pattern = r"""(?ai)(password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)"""
    rules = [
        ("assign", assign_pattern, 2, 6),
        ("access", "AKIA[A-Z0-9]+", 0, 20),
        ("hex", "[0-9a-f]+", 0, 24),
    ]
    findings = [
        (kind, *match.span(), *match.span(group))
        for kind, pattern, group, min_length in rules
        for match in re.finditer(pattern, text or "")
        if len(match[group]) >= min_length
    ]
    return sorted(findings, key=lambda finding: finding[1])


def get_url_verdict(
    url: str | None, rules: Iterable[tuple[str, str, str]]
) -> tuple[str, str, str | None, str]:
    host, slash, rest = re.split("[?#]", (url or "").partition("://")[2])[0].partition(
        "/"
    )
    host, path = host.encode().lower().decode(), slash + rest
    matching_rules = [
        (len(domain + prefix), len(domain), domain + prefix, verdict)
        for verdict, domain, prefix in rules
        if f".{host}".endswith(f".{domain}") and path.startswith(prefix)
    ]
    return host, path, *max(matching_rules, default=(0, 0, None, "allow"))[2:]


def compute_mix_targets(
    sizes: dict[str | None, int], budget_ratio: float = 1.0
) -> dict[str | None, float]:
    sources = sorted(sizes, key=lambda source: (source is None, source))
    weights = {source: (5, 2, 1)[i % 3] for i, source in enumerate(sources)}
    targets = {}
    while True:
        remaining_budget = budget_ratio * sum(sizes.values()) - sum(targets.values())
        allocations = {
            source: remaining_budget * weight / sum(weights.values())
            for source, weight in weights.items()
        }
        capped_sources = [
            source for source in allocations if allocations[source] > 3 * sizes[source]
        ]
        if not capped_sources:
            return targets | allocations
        for source in capped_sources:
            targets[source] = 3 * sizes[source]
            del weights[source]


def find_nearest_neighbours(
    vectors: dict[int, Sequence[float]], query_ids: Iterable[int], k: int
) -> dict[int, list[tuple]]:
    """Return each query's ``k`` nearest neighbours as (ID, cosine similarity) pairs."""
    ids = np.array(list(vectors))
    matrix = np.array(list(vectors.values()), float)
    norms, top_k = np.linalg.norm(matrix, axis=1), {}
    for query_id in query_ids:
        query_vector = np.array(vectors[query_id], float)
        scores = (matrix * query_vector).sum(axis=1) / (
            norms * np.linalg.norm(query_vector)
        )
        top_k[query_id] = [
            (ids[i], scores[i])
            for i in np.lexsort((ids, -scores))[: k + 1]
            if ids[i] != query_id
        ][:k]
    return top_k
