"""Test the segment-tree BPE encoder against tiktoken and check encode/decode round trips."""

import os
import random
from pathlib import Path

import numpy as np
import pytest
import tiktoken

from faultcast.errors import InvalidInputError
from faultcast.llm.bpe import SPLIT_PATTERN, BytePairCodec, read_ranks
from faultcast.llm.queries import RANK_FILE, encode_and_decode, token_round_trip
from tests.helpers import get_physical_plan
from tests.llm import plain

BYTE_RANKS = {bytes([byte]): byte for byte in range(256)}


@pytest.fixture(scope="module")
def ranks():
    return read_ranks(Path(os.environ["TOKENIZER_DIR"]) / RANK_FILE)


def assert_matches_tiktoken(rows, texts, ranks):
    encoding = tiktoken.Encoding(
        "test", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )
    assert len(rows) == len(texts)
    for row in rows:
        text = texts[row.doc_id] or ""
        token_ids = np.array(encoding.encode_ordinary(text), "<u4")
        assert row[1:4] == (
            len(token_ids),
            plain.sha256(token_ids.tobytes()),
            plain.sha256(text),
        ), text[:80]


def test_corpus_round_trip(spark, corpus, ranks):
    result_df = token_round_trip(spark, corpus)
    assert "Exchange" not in get_physical_plan(result_df)
    assert_matches_tiktoken(
        result_df.collect(),
        {row["doc_id"]: row["text"] for row in plain.read_table(corpus)},
        ranks,
    )


def test_matches_tiktoken_on_edge_cases_and_varied_piece_lengths(spark, ranks):
    rng = random.Random(1)
    chars = [
        chr(codepoint)
        for codepoint in (
            *range(0x530),
            *range(0x2000, 0x2070),
            *range(0x3000, 0x3090),
            0x1F600,
        )
    ]
    texts = [
        *plain.EDGE_CASE_TEXTS * 2,
        "<|endoftext|> it's I'LL  \n\n x",
        "é" * 20_000,
        " " * 3000,
        plain.generate_text(1, 50_000),
    ]
    texts += ["".join(rng.choices("aentiå", k=n)) for n in range(1, 200)]
    texts += ["".join(rng.choices(chars + [" "] * 200, k=300)) for _ in range(100)]
    rows = encode_and_decode(
        plain.create_documents_df(spark, texts), BytePairCodec(spark, ranks)
    ).collect()
    assert_matches_tiktoken(rows, texts, ranks)


def test_ties_merge_leftmost_with_arbitrary_ranks(spark):
    rng = random.Random(2)
    tokens = dict.fromkeys(
        bytes(rng.choices(b"ab", k=rng.randint(2, 6))) for _ in range(60)
    )
    ranks = BYTE_RANKS | {token: 300 + 2 * i for i, token in enumerate(tokens)}
    texts = ["".join(rng.choices("aab", k=n)) for n in range(300)]
    rows = encode_and_decode(
        plain.create_documents_df(spark, texts), BytePairCodec(spark, ranks)
    ).collect()
    assert_matches_tiktoken(rows, texts, ranks)


def test_token_id_column_decodes_to_original_text(spark, ranks):
    codec = BytePairCodec(spark, ranks)
    encoded_df = plain.create_documents_df(spark, plain.EDGE_CASE_TEXTS).select(
        "text", codec.encode("text").alias("ids")
    )
    rows = encoded_df.withColumn("decoded", codec.decode("ids")).collect()
    assert [row.decoded for row in rows] == [(row.text or "").encode() for row in rows]


def test_unknown_ids_decode_to_null(spark):
    ids_df = spark.createDataFrame(
        [([104, 255],), ([],), (None,), ([1, None],), ([-1],), ([256],)],
        "ids array<int>",
    )
    decoded = ids_df.select(BytePairCodec(spark, BYTE_RANKS).decode("ids")).collect()
    assert [row[0] for row in decoded] == [b"h\xff", b"", None, None, None, None]


def test_handles_empty_input_and_rejects_incomplete_vocabulary(spark):
    assert (
        encode_and_decode(
            plain.create_documents_df(spark, []), BytePairCodec(spark, BYTE_RANKS)
        ).collect()
        == []
    )
    with pytest.raises(InvalidInputError):
        BytePairCodec(spark, {b"a": 0})
