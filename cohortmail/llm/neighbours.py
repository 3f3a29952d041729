"""Approximate nearest neighbour search by inner product, with one HNSW graph per shard.

Rows are partitioned round-robin, so shards are balanced regardless of skew in the ids or vectors.
Queries are sent to every shard in blocks, and the per-shard top results are merged.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmail.llm.arrays import (
    lengths_to_offsets,
    concat_ranges,
    flag_run_starts,
    unpack_lists,
)
from cohortmail.llm.frames import Columns, map_partitions, materialise
from cohortmail.llm.hnsw import NO_NODE, Graph

# Graph node n holds the n-th vector and maps to the row ids `ids[id_offsets[n]:...]`.
# The binary columns are flat little-endian arrays of float64, int64, int64 and int32.
INDEX_SCHEMA = (
    "shard int, dimension int, degree int, vectors binary, ids binary, id_offsets binary, "
    "neighbours binary"
)

_QUERY_BLOCK = 256


def _filter_valid_vectors(df: DataFrame) -> DataFrame:
    vectors = df.select(
        F.col("vec_id").cast("long"), F.col("embedding").cast("array<double>")
    )
    finite = F.forall("embedding", lambda value: F.abs(value) < math.inf)
    nonzero = F.exists("embedding", lambda value: value != 0)
    return vectors.filter(F.col("vec_id").isNotNull() & finite & nonzero)


def _group_by_dimension(
    batch: pa.RecordBatch,
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the ids and the vector matrix for each embedding dimension."""
    lengths = batch["embedding"].value_lengths().to_numpy()
    for dimension in np.unique(lengths):
        rows = batch.filter(lengths == dimension)
        yield rows["vec_id"].to_numpy(), unpack_lists(rows["embedding"])[0].reshape(
            -1, dimension
        )


def _scale_to_float32(vectors: np.ndarray, axis: int | None = None) -> np.ndarray:
    """Rescale and cast to float32. Scaling preserves ranking and avoids product over/underflow."""
    return (vectors / np.abs(vectors).max(axis=axis, keepdims=True)).astype(np.float32)


def _deduplicate_vectors(
    ids: np.ndarray, vectors: np.ndarray
) -> tuple[np.ndarray, ...]:
    """Return the distinct vectors in random order, each one's sorted ids, and the id offsets.

    As separate nodes, duplicates would link only to each other and trap the graph search.
    """
    distinct, node = np.unique(vectors, axis=0, return_inverse=True)
    permutation = np.random.default_rng(0).permutation(len(distinct))
    node = np.argsort(permutation)[node]
    order = np.lexsort((ids, node))
    order = order[flag_run_starts(node[order], ids[order])]
    return (
        distinct[permutation],
        ids[order],
        lengths_to_offsets(np.bincount(node[order])),
    )


def build_index(
    embeddings: DataFrame, shard_size: int = 16384, degree: int = 16, breadth: int = 80
) -> DataFrame:
    """Build a materialised index with INDEX_SCHEMA from the valid `vec_id`, `embedding` rows.

    Rows with a null id are dropped, as are vectors that are null, empty or zero or that contain a
    null or non-finite value. Each dimension gets separate graphs. Duplicate rows count once, other
    columns are ignored, and an empty input produces an empty index.
    """
    if not 2 <= degree <= breadth:
        raise ValueError("degree must lie between 2 and breadth")

    def build_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shard = TaskContext.get().partitionId()
        batches = list(batches)
        for ids, vectors in (
            _group_by_dimension(pa.concat_batches(batches)) if batches else ()
        ):
            vectors, ids, id_offsets = _deduplicate_vectors(ids, vectors)
            graph = Graph.build(_scale_to_float32(vectors), degree, breadth)
            arrays = vectors, ids, id_offsets, graph.flat_neighbours()
            yield [shard], [vectors.shape[1]], [degree], *(
                [array.tobytes()] for array in arrays
            )

    n_shards = max(1, math.ceil(embeddings.count() / shard_size))
    return materialise(
        map_partitions(
            _filter_valid_vectors(embeddings).repartition(n_shards),
            build_shard,
            INDEX_SCHEMA,
        )
    )


class _Shard:
    """An index row, deserialised for searching."""

    def __init__(self, row: dict) -> None:
        self.vectors = np.frombuffer(row["vectors"], "<f8").reshape(
            -1, row["dimension"]
        )
        self.ids = np.frombuffer(row["ids"], "<i8")
        self.id_offsets = np.frombuffer(row["id_offsets"], "<i8")
        neighbours = np.frombuffer(row["neighbours"], "<i4")
        self.graph = Graph.from_flat(
            _scale_to_float32(self.vectors), neighbours, row["degree"]
        )

    def nearest(
        self, query_ids: np.ndarray, queries: np.ndarray, k: int, breadth: int
    ) -> Columns:
        """Return each query's top `k` candidates by exact score, excluding its own id."""
        candidates = self.graph.search(
            _scale_to_float32(queries, axis=1), max(breadth, k + 1)
        )
        query_idx, candidate_idx = np.nonzero(candidates != NO_NODE)
        node = candidates[query_idx, candidate_idx]
        scores = np.zeros(len(query_idx))
        for query_component, vector_component in zip(
            queries.T, self.vectors.T, strict=True
        ):
            scores += query_component[query_idx] * vector_component[node]

        # Duplicate vectors tie on score, so only a node's first k + 1 ids can reach the top k.
        n_rows = np.minimum(np.diff(self.id_offsets)[node], k + 1)
        ids = self.ids[concat_ranges(self.id_offsets[node], n_rows)]
        query_idx = np.repeat(query_idx, n_rows)
        scores = np.repeat(scores, n_rows)
        order = np.lexsort((ids, -scores, query_idx))
        order = order[ids[order] != query_ids[query_idx[order]]]
        top_k = order[concat_ranges(0, np.bincount(query_idx[order])) < k]
        return query_ids[query_idx[top_k]], ids[top_k], scores[top_k]


def _query_blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
    for ids, vectors in (
        group for batch in batches for group in _group_by_dimension(batch)
    ):
        for start in range(0, len(ids), _QUERY_BLOCK):
            block = slice(start, start + _QUERY_BLOCK)
            yield [vectors.shape[1]], [vectors[block].tobytes()], [ids[block].tobytes()]


def search_index(
    index: DataFrame, queries: DataFrame, k: int, breadth: int = 160
) -> DataFrame:
    """Return the approximate top `k` per query as `query_id`, `rank`, `vec_id` and `score`.

    Queries have the same schema and validation as the input to `build_index`. Each is searched
    against vectors of the same dimension, excluding its own id. `score` is the exact inner product
    in double precision, with ties broken by the smaller `vec_id`. A larger `breadth` (beam width)
    improves recall. Queries with the same id share one result list, so duplicates have no effect.
    """

    def search_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        shards = {}
        for row in (row for batch in batches for row in batch.to_pylist()):
            dimension = row["dimension"]
            if row["neighbours"] is not None:
                shards[dimension] = _Shard(row)
            elif dimension in shards:
                block = np.frombuffer(row["vectors"], "<f8").reshape(-1, dimension)
                yield shards[dimension].nearest(
                    np.frombuffer(row["ids"], "<i8"), block, k, breadth
                )

    n_shards = 1 + (index.agg(F.max("shard")).first()[0] or 0)
    block_schema = "dimension int, vectors binary, ids binary"
    blocks = map_partitions(_filter_valid_vectors(queries), _query_blocks, block_schema)
    replicated = blocks.withColumn(
        "shard", F.explode(F.sequence(F.lit(0), F.lit(n_shards - 1)))
    )
    graphs_then_queries = (
        index.unionByName(replicated, allowMissingColumns=True)
        .repartitionById(n_shards, "shard")
        .sortWithinPartitions(F.col("neighbours").isNull())
    )
    hits = map_partitions(
        graphs_then_queries,
        search_partition,
        "query_id long, vec_id long, score double",
    )
    rank_window = Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id")
    ranked = hits.withColumn("rank", F.dense_rank().over(rank_window))
    return (
        ranked.filter(F.col("rank") <= k)
        .select("query_id", "rank", "vec_id", "score")
        .distinct()
    )
