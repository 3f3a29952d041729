from collections import defaultdict
from math import inf, nan

import numpy as np
import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F

from cohortmail.llm.hnsw import NO_NODE, Graph
from cohortmail.llm.neighbours import build_index, search_index
from cohortmail.llm.queries import nearest_neighbours
from cohortmail.sources.local import create_local_df
from tests.llm.support import CONFLICTING_COLUMN_NAMES
from tests.support import to_multiset


def embeddings(spark, rows):
    vectors_df = create_local_df(spark, rows, "vec_id long, embedding array<double>")
    return vectors_df.withColumns(
        dict.fromkeys(CONFLICTING_COLUMN_NAMES, F.lit("extra"))
    )


def brute_force_knn(rows, queries, k):
    for query_id, query in queries:
        candidates = [
            (-np.dot(query, v), i)
            for i, v in rows
            if i != query_id and len(v) == len(query)
        ]
        for rank, (neg_score, vec_id) in enumerate(sorted(candidates)[:k], start=1):
            yield query_id, rank, vec_id, -float(neg_score)


def spread_out(random):
    return random.normal(size=(2500, 48))


def of_all_lengths(random):
    return spread_out(random) * random.lognormal(0, 0.7, (2500, 1))


def a_third_alike(random):
    vectors = spread_out(random)
    vectors[::3] = vectors[0] + 0.01 * vectors[::3]
    return vectors


def clustered(random):
    return random.normal(size=(12, 48))[
        random.integers(12, size=2500)
    ] + 0.1 * spread_out(random)


@pytest.mark.parametrize("make", [spread_out, of_all_lengths, a_third_alike, clustered])
def test_hnsw_search_has_high_recall(make):
    vectors = make(np.random.default_rng(1)).astype(np.float32)
    original_graph = Graph.build(vectors, degree=16, breadth=80)
    graph = Graph.from_flat(vectors, original_graph.flat_neighbours(), 16)
    queries = vectors[::10]
    assert [len(layer) for layer in graph.layers] == [2500, 156, 9]
    for layer in graph.layers:
        for node, row in enumerate(layer):
            neighbours = row[row != NO_NODE].tolist()
            assert 0 < len(neighbours) == len(set(neighbours) - {node}) and max(
                neighbours
            ) < len(layer)

    ground_truth = np.argsort(-queries @ vectors.T)[:, :20]
    actual = graph.search(queries, breadth=160)
    assert (
        np.mean([np.isin(*pair) for pair in zip(ground_truth, actual, strict=True)])
        >= 0.97
    )


def test_sharded_search_handles_invalid_vectors_ties_and_duplicates(spark):
    rng = np.random.default_rng(2)
    valid_rows = [
        (n, rng.integers(1, 4, 3).astype(float).tolist()) for n in range(-20, 100)
    ]
    valid_rows += [(200, [1.0, 2.0]), (201, [-3.0, 1.0]), (202, [1.0])]
    invalid_vectors = [
        None,
        [],
        [0.0, -0.0, 0.0],
        [1.0, None, 1.0],
        [nan, 1.0, 1.0],
        [1.0, -inf, 1.0],
    ]
    rows = [
        *valid_rows,
        *valid_rows[:30],
        *enumerate(invalid_vectors, start=300),
        (None, [9.0, 9.0, 9.0]),
    ]
    index_df = build_index(embeddings(spark, rows), shard_size=50)
    assert index_df.select("shard").distinct().count() == 4
    neighbours_df = search_index(index_df, embeddings(spark, rows), k=7)
    assert to_multiset(neighbours_df) == to_multiset(
        brute_force_knn(valid_rows, valid_rows, 7)
    )


def test_empty_index_returns_no_neighbours(spark):
    index_df = build_index(embeddings(spark, []))
    assert search_index(index_df, embeddings(spark, [(1, [1.0])]), k=3).isEmpty()


def test_recall_on_generated_embeddings(spark, data_root):
    table = pq.read_table(data_root / "sf0.1/embeddings.parquet")
    rows = list(
        zip(table["vec_id"].to_pylist(), np.array(table["embedding"].to_pylist()))
    )
    ground_truth = defaultdict(dict)
    for query_id, _, vec_id, score in brute_force_knn(
        rows, [r for r in rows if r[0] % 20 == 0], 20
    ):
        ground_truth[query_id][vec_id] = score

    actual = nearest_neighbours(spark, str(data_root / "sf0.1")).collect()
    assert to_multiset([row[:2] for row in actual]) == to_multiset(
        [(q, n + 1) for q in ground_truth for n in range(20)]
    )
    hits = [row for row in actual if row.vec_id in ground_truth[row.query_id]]
    assert len(hits) >= 0.98 * len(actual)
    assert all(
        row.score == pytest.approx(ground_truth[row.query_id][row.vec_id], 1e-12)
        for row in hits
    )
