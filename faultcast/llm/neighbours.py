"""Approximate nearest neighbour search by cosine similarity, using one robust-pruned graph per shard.

Rows are hash-partitioned by id and vector into shards of bounded size, so duplicate vectors cannot
skew a task. Each query block is searched against every shard, and the per-shard top results are merged.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    desc,
    explode,
    lit,
    pmod,
    row_number,
    sequence,
    size,
    xxhash64,
)

from faultcast.errors import InvalidInputError
from faultcast.llm.arrays import to_list_array, positions_in_runs
from faultcast.llm.pruned_graph import GraphSettings, beam_search, build_graph
from faultcast.llm.saved import load_table, save_table
from faultcast.llm.scratch import ScratchSpace

SHARD_ROWS = 8192
QUERY_BLOCK_ROWS = 32_768
SEARCH_BEAM = 96
_NODES_SCHEMA = "node int, vec_ids array<bigint>, vector array<double>, edges array<int>, is_entry boolean"
_QUERIES_PER_STEP = 256
_TABLE_NAME = "graph_index"


@dataclass(frozen=True)
class GraphIndex:
    """A sharded graph index with one row per shard and distinct vector, holding its ids and in-shard edges."""

    nodes: DataFrame
    n_shards: int

    def save(self, directory: str) -> None:
        """Save the index for later jobs, atomically replacing any existing index in the directory."""
        save_table(self.nodes, directory, _TABLE_NAME, n_shards=self.n_shards)

    def search(
        self,
        queries: DataFrame,
        k: int,
        beam_width: int = SEARCH_BEAM,
        block_rows: int = QUERY_BLOCK_ROWS,
    ) -> DataFrame:
        """Return each query's approximate top ``k`` as ``query_id``, ``rank`` (1-based), ``vec_id`` and ``score``.

        ``queries`` follow the same schema and filtering as the indexed rows, and a query never matches its
        own id. The score is the double-precision cosine similarity of the original vectors, with ties
        broken by the smaller id. An id with multiple vectors appears once, with its best score. Only
        vectors of the same dimension are compared. A larger ``beam_width`` improves recall.
        """
        if k < 1:
            raise InvalidInputError("At least one neighbour must be asked for.")
        queries = _filter_valid_embeddings(queries)
        n_blocks = max(1, ceil(queries.count() / block_rows))
        keys = ("shard", "block", "dimensions")
        n_tasks = self.n_shards * n_blocks
        shard_queries = _assign_hash_buckets(queries, n_blocks, "block").withColumn(
            "shard", _explode_bucket_ids(self.n_shards)
        )
        nodes = self.nodes.withColumn("block", _explode_bucket_ids(n_blocks))

        def search(nodes: pa.Table, queries: pa.Table) -> pa.Table:
            return _search_shard(nodes, queries, k, max(beam_width, k + 1))

        rank_window = Window.partitionBy("query_id").orderBy(desc("score"), "vec_id")
        return (
            nodes.repartition(n_tasks, *keys)
            .groupBy(*keys)
            .cogroup(shard_queries.repartition(n_tasks, *keys).groupBy(*keys))
            .applyInArrow(search, "query_id bigint, vec_id bigint, score double")
            .groupBy("query_id", "vec_id")
            .agg(F.max("score").alias("score"))
            .select(
                "query_id",
                row_number().over(rank_window).alias("rank"),
                "vec_id",
                "score",
            )
            .filter(col("rank") <= k)
        )


def build_index(
    embeddings: DataFrame,
    settings: GraphSettings = GraphSettings(),
    shard_rows: int = SHARD_ROWS,
) -> GraphIndex:
    """Build an index over ``vec_id`` and ``embedding``, storing the graphs in the shared scratch directory.

    Rows are skipped if the id is null or the vector is null, empty, all zeros or has a null or non-finite
    component. Rows are deduplicated and other columns are ignored. Empty input gives an index that
    returns no matches. The graphs do not depend on row order or partitioning.
    """
    valid_df = _filter_valid_embeddings(embeddings)
    n_shards = max(1, ceil(valid_df.count() / shard_rows))

    def build(shard: pa.Table) -> pa.Table:
        return _build_shard(shard, settings)

    shards = (
        _assign_hash_buckets(valid_df, n_shards, "shard")
        .repartitionById(n_shards, "shard")
        .groupBy("shard", "dimensions")
    )
    nodes = shards.applyInArrow(build, f"shard int, dimensions int, {_NODES_SCHEMA}")
    return GraphIndex(
        ScratchSpace(embeddings.sparkSession, "graph-index").store(nodes), n_shards
    )


def load_index(spark: SparkSession, directory: str) -> GraphIndex:
    """Load the most recently saved index from a directory, raising an error if none exists."""
    nodes, metadata = load_table(spark, directory, _TABLE_NAME)
    return GraphIndex(nodes, metadata["n_shards"])


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    return (
        embeddings.selectExpr(
            "bigint(vec_id) AS vec_id", "CAST(embedding AS array<double>) AS vector"
        )
        .filter(
            "vec_id IS NOT NULL AND exists(vector, x -> x != 0) AND forall(vector, x -> abs(x) < double('inf'))"
        )
        .withColumn("dimensions", size("vector"))
    )


def _assign_hash_buckets(df: DataFrame, n_buckets: int, output_col: str) -> DataFrame:
    return df.distinct().withColumn(
        output_col, pmod(xxhash64("vec_id", "vector"), lit(n_buckets)).cast("int")
    )


def _explode_bucket_ids(n_buckets: int) -> Column:
    return explode(sequence(lit(0), lit(n_buckets - 1)))


def _to_matrix(lists: pa.ChunkedArray) -> np.ndarray:
    return pc.list_flatten(lists).to_numpy().reshape(len(lists), -1)


def _normalize_vectors(
    vectors: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return the scaled vectors, their norms and the unit vectors.

    Each vector is scaled by a power of two to avoid overflow and underflow when squaring.
    """
    scaled = np.ldexp(vectors, -np.frexp(np.abs(vectors).max(axis=1, keepdims=True))[1])
    norms = np.sqrt((scaled * scaled).sum(axis=1))
    return scaled, norms, (scaled / norms[:, None]).astype(np.float32)


def _build_shard(shard: pa.Table, settings: GraphSettings) -> pa.Table:
    shard = shard.sort_by("vec_id")
    vectors, nodes, n_ids = np.unique(
        _to_matrix(shard["vector"]), axis=0, return_inverse=True, return_counts=True
    )
    edges, entry_points = build_graph(_normalize_vectors(vectors)[2], settings)
    n = len(vectors)
    return pa.table(
        {
            "shard": shard["shard"][:n],
            "dimensions": shard["dimensions"][:n],
            "node": np.arange(n, dtype=np.int32),
            "vec_ids": to_list_array(
                n_ids, shard["vec_id"].to_numpy()[np.argsort(nodes, kind="stable")]
            ),
            "vector": to_list_array(np.full(n, vectors.shape[1]), vectors.ravel()),
            "edges": to_list_array(
                np.full(n, settings.degree), edges.astype(np.int32).ravel()
            ),
            "is_entry": np.isin(np.arange(n), entry_points),
        }
    )


def _search_shard(
    nodes: pa.Table, queries: pa.Table, k: int, beam_width: int
) -> pa.Table:
    results = [
        pa.schema(
            {"query_id": pa.int64(), "vec_id": pa.int64(), "score": pa.float64()}
        ).empty_table()
    ]
    if not len(nodes) or not len(queries):
        return results[0]
    nodes = nodes.sort_by("node")
    edges = _to_matrix(nodes["edges"])
    entry_points = np.flatnonzero(nodes["is_entry"].to_numpy())
    vectors, norms, points = _normalize_vectors(_to_matrix(nodes["vector"]))
    # Ids sharing a vector tie on score, so only the k smallest matter. Keep one extra in case of a self-match.
    ids = pc.list_slice(nodes["vec_ids"], 0, k + 1).combine_chunks()
    for start in range(0, len(queries), _QUERIES_PER_STEP):
        batch = queries.slice(start, _QUERIES_PER_STEP)
        query_vectors, query_norms, query_points = _normalize_vectors(
            _to_matrix(batch["vector"])
        )
        beams = beam_search(points, edges, entry_points, query_points, beam_width)
        rows, columns = np.nonzero(beams < len(nodes))
        neighbours = beams[rows, columns]
        scores = (vectors[neighbours] * query_vectors[rows]).sum(axis=1) / (
            norms[neighbours] * query_norms[rows]
        )

        neighbour_ids = ids.take(neighbours)
        pairs = pc.list_parent_indices(neighbour_ids).to_numpy()
        vec_ids = neighbour_ids.flatten().to_numpy()
        candidates = pa.table(
            {
                "query_id": batch["vec_id"].take(rows[pairs]),
                "vec_id": vec_ids,
                "score": scores[pairs],
            }
        )
        results.append(
            _select_top_k(
                candidates.filter(pc.field("query_id") != pc.field("vec_id")), k
            )
        )
    return pa.concat_tables(results)


def _select_top_k(candidates: pa.Table, k: int) -> pa.Table:
    best = candidates.group_by(["query_id", "vec_id"], use_threads=False).aggregate(
        [("score", "max")]
    )
    best = best.rename_columns({"score_max": "score"}).select(candidates.column_names)
    best = best.sort_by(
        [("query_id", "ascending"), ("score", "descending"), ("vec_id", "ascending")]
    )
    return best.filter(
        pa.array(
            positions_in_runs(
                np.unique(best["query_id"].to_numpy(), return_counts=True)[1]
            )
            < k
        )
    )
