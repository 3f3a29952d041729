"""Compute per-node reachability statistics for a directed graph without a full transitive closure.

Most nodes have out-degree 1, so their reachable nodes can be aggregated by pointer doubling, in
about n log n rows regardless of chain or cycle length. The graph is decomposed as follows:

- The *core* consists of sinks, branching nodes, cycles and all nodes reachable from them. Any other
  node has a single path into the core, and its statistics are the entry node's plus that path's.
- A *junction* is a node where core paths branch, merge or end. A cycle with none is assigned one.
- A *chain* (the `strand` column) links one junction to the next through any number of inner nodes.

All-pairs paths are computed only for junctions. Each pass is materialized in the scratch folder.
"""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cohortmail.functions.logic import union_all
from cohortmail.operators.graph import shortest_paths
from cohortmail.operators.skew import prepare_for_skew_join
from cohortmail.sources.folders import Folder, materialize


def _join_next_hop(pointers: DataFrame) -> DataFrame:
    """Add `onward`, a struct of the `to` node's row, to each unresolved pointer."""
    next_hops = pointers.select(
        F.col("node").alias("via"), F.struct("*").alias("onward")
    )
    return pointers.join(
        prepare_for_skew_join(next_hops),
        ~F.col("done") & (F.col("to") == F.col("via")),
        "left",
    )


def _find_single_edge_core(
    edges: DataFrame, nodes: DataFrame, scratch: Folder
) -> DataFrame:
    """Return core nodes of out-degree 1; `leads` flags the minimum of each non-branching cycle."""
    single_edge_nodes = nodes.filter(F.col("n_edges") == 1).select("node", "to")
    branch_nodes = nodes.filter(F.col("n_edges") > 1).select(
        F.col("node").alias("source")
    )
    targets = nodes.select(
        F.col("node").alias("to"), (F.col("n_edges") != 1).alias("done")
    )

    def flag_core_nodes(pointers: DataFrame, reached: DataFrame) -> DataFrame:
        flags = reached.toDF("node").distinct().withColumn("reached", F.lit(True))
        in_core = F.coalesce("reached", "in_core")
        return (
            pointers.join(flags, "node", "left")
            .withColumn("in_core", in_core)
            .drop("reached")
        )

    pointers = single_edge_nodes.join(prepare_for_skew_join(targets), "to")
    pointers = pointers.withColumns({"least": F.col("node"), "in_core": F.lit(False)})
    pointers = flag_core_nodes(
        pointers,
        edges.join(prepare_for_skew_join(branch_nodes), "source").select("target"),
    )
    stride, prev_n_unresolved = 1, None
    while True:
        pointers = materialize(pointers, scratch)
        n_unresolved = pointers.filter(~F.col("done")).count()
        # Once no more pointers resolve, the rest lead into cycles. A stride of at least their
        # count covers every cycle in full.
        if n_unresolved == 0 or stride >= n_unresolved == prev_n_unresolved:
            break
        doubled = _join_next_hop(pointers).select(
            "node",
            "in_core",
            F.coalesce("onward.to", "to").alias("to"),
            F.coalesce("onward.done", "done").alias("done"),
            F.least("onward.least", "least").alias("least"),
        )
        pointers = flag_core_nodes(doubled, pointers.filter("in_core").select("to"))
        stride = 2 * stride
        prev_n_unresolved = n_unresolved

    unresolved = pointers.filter(~F.col("done"))
    cycle_nodes = unresolved.join(
        unresolved.select(F.col("to").alias("node")).distinct(), "node"
    )
    is_leader = (F.col("node") == F.col("least")).alias("leads")
    core_nodes = union_all(
        [
            cycle_nodes.select("node", is_leader),
            pointers.filter("in_core").select("node"),
        ]
    )
    return core_nodes.groupBy("node").agg(
        F.bool_or(F.col("leads").eqNullSafe(True)).alias("leads")
    )


def _classify_nodes(edges: DataFrame, weights: DataFrame, scratch: Folder) -> DataFrame:
    """Return each `node` with its `weight`, minimum successor `to`, `in_core` and `is_junction`."""
    endpoints = union_all(
        [edges.toDF("node", "to"), edges.select(F.col("target").alias("node"))]
    )
    nodes = endpoints.groupBy("node").agg(
        F.count("to").alias("n_edges"), F.min("to").alias("to")
    )
    nodes = materialize(
        nodes.join(weights, "node", "left").fillna(0, "weight"), scratch
    )

    is_branch_or_sink = F.col("n_edges") != 1
    nodes = nodes.join(_find_single_edge_core(edges, nodes, scratch), "node", "left")
    nodes = nodes.withColumn("in_core", is_branch_or_sink | F.col("leads").isNotNull())
    core = nodes.filter("in_core").select(F.col("node").alias("source"))
    in_degrees = (
        edges.join(prepare_for_skew_join(core), "source")
        .groupBy(F.col("target").alias("node"))
        .count()
    )
    is_junction = (
        is_branch_or_sink | F.col("leads") | (F.col("count") > 1)
    ).eqNullSafe(True)
    classified = nodes.join(in_degrees, "node", "left").withColumn(
        "is_junction", is_junction
    )
    return materialize(
        classified.select("node", "weight", "to", "in_core", "is_junction"), scratch
    )


def _compute_walks(nodes: DataFrame, scratch: Folder) -> DataFrame:
    """Walk from each inner node `to` its chain's end, and from each non-core node `to` the core.

    `hops` counts the visited nodes, `passed` is their total weight, and `last` is the last one
    visited. These include the starting `node` and exclude the destination.
    """
    targets = nodes.select(
        F.col("node").alias("to"), F.struct("in_core", "is_junction").alias("end")
    )
    pointers = (
        nodes.filter(~F.col("is_junction"))
        .join(prepare_for_skew_join(targets), "to")
        .withColumns(
            {"hops": F.lit(1), "passed": F.col("weight"), "last": F.col("node")}
        )
        .withColumn(
            "done",
            F.col("end.is_junction") | (F.col("end.in_core") & ~F.col("in_core")),
        )
        .drop("end", "is_junction")
    )
    while (
        not (pointers := materialize(pointers, scratch))
        .filter(~F.col("done"))
        .isEmpty()
    ):
        sums = {
            name: F.col(name) + F.zeroifnull(f"onward.{name}")
            for name in ("hops", "passed")
        }
        updates = {
            name: F.coalesce(f"onward.{name}", name) for name in ("to", "last", "done")
        }
        pointers = (
            _join_next_hop(pointers).withColumns(sums | updates).drop("via", "onward")
        )
    return pointers


def _contract_chains(edges: DataFrame, nodes: DataFrame, walks: DataFrame) -> DataFrame:
    """Contract each chain to a `source`-`target` edge with its inner node count and weight.

    `strand` identifies the chain by its last inner node.
    """
    junctions = nodes.filter("is_junction").select(F.col("node").alias("source"))
    out_edges = edges.join(prepare_for_skew_join(junctions), "source").toDF(
        "source", "node"
    )
    return out_edges.join(walks, "node", "left").select(
        "source",
        F.coalesce("to", "node").alias("target"),
        F.zeroifnull("hops").alias("n_inner"),
        F.zeroifnull("passed").alias("weight"),
        F.col("last").alias("strand"),
    )


def _compute_junction_reachability(
    junctions: DataFrame, chains: DataFrame, paths: DataFrame
) -> DataFrame:
    """Return the count and total weight of nodes reachable from each junction, including itself.

    `far` lists the two furthest chains or junctions, by descending `distance`.
    """

    def aggregate_by_node(df: DataFrame) -> DataFrame:
        totals = df.groupBy("node").agg(
            F.sum("n").alias("n"), F.sum("total").alias("total")
        )
        distance_window = Window.partitionBy("node").orderBy(
            F.desc("distance"), "strand"
        )
        rank = F.row_number().over(distance_window)
        top_two = (
            df.withColumn("place", rank).filter(F.col("place") <= 2).groupBy("node")
        )
        furthest = F.sort_array(
            F.collect_list(F.struct("distance", "strand")), asc=False
        )
        return totals.join(top_two.agg(furthest.alias("far")), "node")

    junction_stats = junctions.select("node", F.lit(1), "weight", F.lit(0), F.lit(None))
    chain_stats = chains.select("source", "n_inner", "weight", "n_inner", "strand")
    local_stats = aggregate_by_node(
        junction_stats.union(chain_stats).toDF(
            "node", "n", "total", "distance", "strand"
        )
    )
    paths_to_others = paths.filter(F.col("source") != F.col("target"))
    reachable = (
        paths_to_others.union(junctions.select("node", "node", F.lit(0)))
        .toDF("node", "via", "hops")
        .join(
            prepare_for_skew_join(local_stats.withColumnRenamed("node", "via")), "via"
        )
        .select("*", F.posexplode("far").alias("place", "part"))
    )
    deduplicated_totals = [
        F.when(F.col("place") == 0, F.col(name)).alias(name) for name in ("n", "total")
    ]
    distance = (F.col("hops") + F.col("part.distance")).alias("distance")
    return aggregate_by_node(
        reachable.select("node", *deduplicated_totals, distance, "part.strand")
    )


def _compute_core_stats(
    nodes: DataFrame, walks: DataFrame, chains: DataFrame, scratch: Folder
) -> DataFrame:
    """Return each core node's `n` and `total` (both including itself), `depth` and `in_cycle`."""
    paths = shortest_paths(chains.withColumn("hops", F.col("n_inner") + 1), scratch)
    reachability = materialize(
        _compute_junction_reachability(nodes.filter("is_junction"), chains, paths),
        scratch,
    )
    furthest = F.col("far")[0]
    next_furthest = F.get("far", 1)
    hops = F.col("hops")
    cycles = (
        paths.filter(F.col("source") == F.col("target"))
        .drop("target")
        .toDF("node", "hops")
    )
    junction_stats = reachability.join(cycles, "node", "left").select(
        "node", "n", "total", furthest["distance"], hops.isNotNull()
    )

    return_hops = F.when(F.col("source") == F.col("target"), 0).otherwise(hops)
    return_paths = paths.withColumn("hops", return_hops).toDF(
        "target", "source", "back"
    )
    cyclic_chains = chains.join(return_paths, ["source", "target"]).select(
        "strand", "n_inner", "back"
    )
    in_cycle = F.col("back").isNotNull()
    # When a cycle re-enters a node's own chain, only the nodes preceding it are still unvisited.
    hops_to_predecessor = F.col("back") + F.col("n_inner") - hops
    remaining_depth = F.when(
        furthest["strand"] == F.col("strand"),
        F.greatest(next_furthest["distance"], hops_to_predecessor),
    ).otherwise(furthest["distance"])
    inner_node_stats = (
        walks.filter("in_core")
        .join(prepare_for_skew_join(reachability.withColumnRenamed("node", "to")), "to")
        .join(
            prepare_for_skew_join(cyclic_chains),
            F.col("last") == F.col("strand"),
            "left",
        )
        .select(
            "node",
            F.col("n") + F.when(in_cycle, 0).otherwise(hops),
            F.col("total") + F.when(in_cycle, 0).otherwise(F.col("passed")),
            hops + remaining_depth,
            in_cycle,
        )
    )
    return junction_stats.union(inner_node_stats).toDF(
        "node", "n", "total", "depth", "in_cycle"
    )


def summarise_reachability(
    edges: DataFrame, weights: DataFrame, scratch: Folder
) -> DataFrame:
    """Return reachability statistics for each `node` of the `source`-to-`target` edges.

    `n_reached` counts the other reachable nodes, `reached_weight` sums their `weight` in `weights`
    (0 if missing), and `depth` is the shortest-path distance to the furthest one. `in_cycle`
    indicates whether the node is on a cycle. The result reads from `scratch`.
    """
    edges = materialize(edges.select("source", "target").dropna().distinct(), scratch)
    nodes = _classify_nodes(edges, weights, scratch)
    walks = _compute_walks(nodes, scratch)
    chains = materialize(_contract_chains(edges, nodes, walks), scratch)
    core_stats = materialize(
        _compute_core_stats(nodes, walks, chains, scratch), scratch
    )
    non_core_stats = (
        walks.filter(~F.col("in_core"))
        .join(prepare_for_skew_join(core_stats.withColumnRenamed("node", "to")), "to")
        .selectExpr("node", "n + hops", "total + passed", "depth + hops", "false")
    )
    return (
        core_stats.union(non_core_stats)
        .join(nodes.select("node", "weight"), "node")
        .select(
            "node",
            (F.col("n") - 1).alias("n_reached"),
            (F.col("total") - F.col("weight")).alias("reached_weight"),
            "depth",
            "in_cycle",
        )
    )
