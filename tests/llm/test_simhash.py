"""Test SimHash fingerprints, the Gray-order index and connected components against all-pairs comparison."""

import random

import numpy as np
import pyarrow as pa
import pytest

from faultcast.llm.components import connected_components
from faultcast.llm.gray_index import hamming_links
from faultcast.llm.queries import near_duplicates
from faultcast.llm.simhash import drop_near_duplicates, near_duplicate_groups
from tests.llm import plain


def test_corpus_groups_match_reference(spark, corpus):
    documents = sorted(plain.read_table(corpus), key=lambda row: row["doc_id"])
    hashes = [plain.simhash(row["text"]) for row in documents]
    expected = [
        (row["doc_id"], f"{fingerprint:016x}", documents[root]["doc_id"])
        for row, fingerprint, root in zip(
            documents, hashes, plain.group_by_hamming_distance(hashes, 4)
        )
    ]
    assert sorted(map(tuple, near_duplicates(spark, corpus).collect())) == expected


def test_handles_edge_case_texts(spark):
    texts = [
        *plain.EDGE_CASE_TEXTS * 2,
        "a b c d e",
        plain.generate_text(1, 200_000),
        plain.generate_text(1, 199_990),
    ]
    rows = (
        near_duplicate_groups(plain.create_documents_df(spark, texts))
        .sort("doc_id")
        .collect()
    )
    hashes = [plain.simhash(text) for text in texts]
    assert [row.fingerprint % 2**64 for row in rows] == hashes
    assert [row.component_id for row in rows] == plain.group_by_hamming_distance(
        hashes, 4
    )


@pytest.mark.parametrize("max_distance, block_size", [(4, 60), (7, 2500)])
def test_index_components_match_brute_force(spark, max_distance, block_size):
    rng = random.Random(max_distance)

    def flip_random_bits(fingerprint, n_bits):
        return fingerprint ^ sum(1 << bit for bit in rng.sample(range(64), n_bits))

    hashes = [0, 2**63, 2**64 - 1, *(rng.getrandbits(64) for _ in range(1500))]
    for _ in range(3000):
        hashes.append(
            flip_random_bits(rng.choice(hashes), max_distance + rng.randint(-1, 1))
        )
    hashes += [flip_random_bits(hashes[5], 2) for _ in range(1500)]
    signed_hashes = np.array(hashes, np.uint64).view(np.int64)
    edges_df = hamming_links(
        spark.createDataFrame(pa.table({"fingerprint": signed_hashes})),
        max_distance,
        block_size,
    )
    roots = dict(connected_components(edges_df).collect())
    first_index_by_root = {}
    actual = [
        first_index_by_root.setdefault(roots.get(node, node), i)
        for i, node in enumerate(signed_hashes.tolist())
    ]
    assert actual == plain.group_by_hamming_distance(hashes, max_distance)


def test_long_chain_forms_single_component(spark):
    nodes = random.Random(1).sample(range(300), 300)
    edges_df = spark.createDataFrame(list(zip(nodes, nodes[1:])), "a bigint, b bigint")
    assert sorted(map(tuple, connected_components(edges_df).collect())) == [
        (node, 0) for node in range(1, 300)
    ]


def test_deduplication_keeps_one_row_per_group(spark):
    a, b, c, d = (plain.generate_text(seed, 3000) for seed in range(4))
    rows = [
        (5, a),
        (2, a + "more"),
        (None, a),
        (1, b),
        (1, b),
        (3, b),
        (None, c),
        (None, c),
    ]
    rows += [(5, d), (8, None), (9, "")]
    docs_df = plain.create_documents_df(
        spark, [text for _, text in rows], [doc_id for doc_id, _ in rows]
    )
    deduped_df = drop_near_duplicates(docs_df)
    assert deduped_df.columns == docs_df.columns
    actual = [(row.doc_id, row.text) for row in deduped_df.sort("doc_id").collect()]
    assert actual == [(None, c), (1, b), (2, a + "more"), (5, d), (8, None)]


def test_handles_empty_input(spark):
    assert near_duplicate_groups(plain.create_documents_df(spark, [])).collect() == []
