"""Connected components and reachability.

Both algorithms iterate over joins and aggregations without building adjacency lists. Each iteration
is materialized in the shared checkpoint folder, so losing an executor costs at most one iteration.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cohortmail.operators.skew import prepare_for_skew_join
from cohortmail.sources.folders import Folder, materialize, temporary_folder

ORDERED_PASSES = 2


def _deduplicate_edges(edges: DataFrame) -> DataFrame:
    normalized = edges.filter(F.col("a") != F.col("b")).select(
        F.least("a", "b"), F.greatest("a", "b")
    )
    return normalized.toDF("a", "b").distinct()


def _find_leaders(edges: DataFrame, seed: int) -> DataFrame:
    """Map each `node` to its `leader`: the minimum-rank node among itself and its neighbors."""

    def rank(node_col: str) -> Column:
        return (
            F.col(node_col)
            if seed < ORDERED_PASSES
            else F.xxhash64(F.lit(seed), node_col)
        )

    leader = F.when(rank("a") < rank("b"), F.col("a")).otherwise(F.col("b"))
    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"), leader.alias("leader")
    )
    min_leader = F.min_by("leader", rank("leader"))
    return prepare_for_skew_join(
        candidates.groupBy("node").agg(min_leader.alias("leader"))
    )


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    relabeled = edges.join(leaders.toDF("a", "new_a"), "a").join(
        leaders.toDF("b", "new_b"), "b"
    )
    return _deduplicate_edges(relabeled.select("new_a", "new_b").toDF("a", "b"))


def _compose_leaders(leaders: DataFrame, next_leaders: DataFrame) -> DataFrame:
    joined = leaders.join(next_leaders.toDF("leader", "next"), "leader", "left")
    return joined.select("node", F.coalesce("next", "leader").alias("leader"))


def connected_components(
    edges: DataFrame, output_folder: Folder | None = None
) -> DataFrame:
    """Return the `component` and its `size` for each non-isolated `node` in the edges (`a`, `b`).

    Nodes are bigints, and a component is identified by its minimum node ID. Uses randomized
    contraction: each iteration merges every node into a randomly ranked neighbor (Boegeholz, Brand
    and Todor, "In-database connected component analysis", 2020). The graph shrinks geometrically,
    even with long chains, and fully contracted components drop out immediately. The first
    iterations rank by node ID instead, which resolves the star graphs centered on a minimum node
    that most callers build. The result is backed by a table materialized in `output_folder`, or in
    a new scratch folder by default.
    """
    with temporary_folder(edges.sparkSession, "components") as scratch:
        edges = materialize(_deduplicate_edges(edges), scratch)
        leader_mappings = []
        while not leader_mappings or not edges.isEmpty():
            leader_mappings.append(_find_leaders(edges, seed=len(leader_mappings)))
            edges = materialize(_contract_edges(edges, leader_mappings[-1]), scratch)
        roots = leader_mappings.pop()
        while leader_mappings:
            roots = _compose_leaders(leader_mappings.pop(), roots)
        roots = materialize(roots, output_folder)
    components = roots.groupBy("leader").agg(
        F.min("node").alias("component"), F.count("*").alias("size")
    )
    return roots.join(prepare_for_skew_join(components), "leader").select(
        "node", "component", "size"
    )


def group_by_shared_keys(nodes: DataFrame, node_keys: DataFrame) -> DataFrame:
    """Add `component` and `size` to each `node`, treating nodes that share a `key` as connected.

    Nodes are linked only to their key's minimum node, so n nodes produce n edges rather than n^2.
    """
    node_keys = node_keys.select("node", "key").dropna().distinct()
    hubs = node_keys.groupBy("key").agg(
        F.min("node").alias("a"), F.count("*").alias("n_holders")
    )
    edges = node_keys.join(
        prepare_for_skew_join(hubs.filter(F.col("n_holders") > 1)), "key"
    )
    components = connected_components(edges.select("a", F.col("node").alias("b")))
    return nodes.join(components, "node", "left").withColumns(
        {
            "component": F.coalesce("component", "node"),
            "size": F.coalesce("size", F.lit(1)),
        }
    )


def shortest_paths(edges: DataFrame, scratch: Folder | None = None) -> DataFrame:
    """Return the minimum `hops` from each `source` to each reachable `target` in a directed graph.

    Edges are weighted by their `hops` column if present, and otherwise count as one hop. A node
    reaches itself only through a cycle. Uses path doubling: each iteration extends the shortest
    paths that have the most edges with all known paths, so an n-edge chain takes log n iterations.
    """
    hops = F.col("hops") if "hops" in edges.columns else F.lit(1)
    paths = edges.select(
        "source", "target", hops.alias("hops"), F.lit(1).alias("n_edges")
    )
    max_edges = 1
    shortest = F.min(F.struct("hops", "n_edges")).alias("way")
    while True:
        best_paths = paths.groupBy("source", "target").agg(shortest)
        known_paths = materialize(
            best_paths.select("source", "target", "way.*"), scratch
        )
        frontier = known_paths.filter(F.col("n_edges") == max_edges).drop("n_edges")
        if frontier.isEmpty():
            return known_paths.drop("n_edges")
        extended_paths = (
            frontier.toDF("source", "via", "before")
            .join(known_paths.withColumnRenamed("source", "via"), "via")
            .select(
                "source",
                "target",
                F.col("before") + F.col("hops"),
                max_edges + F.col("n_edges"),
            )
        )
        paths = known_paths.union(extended_paths)
        max_edges = 2 * max_edges
