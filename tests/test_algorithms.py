"""Check the as-of join, graph operators and typo detection against brute-force implementations."""

from collections import Counter, defaultdict
from datetime import timedelta
from functools import cache
from itertools import pairwise
from math import log2
from random import Random

import pyarrow.parquet as pq
from pyspark.sql import functions as F

from cohortmail.dates import AS_OF
from cohortmail.operators.ancestry import summarise_reachability
from cohortmail.operators.asof import join_as_of
from cohortmail.operators.graph import connected_components, shortest_paths
from cohortmail.reports.bounces import find_domain_typos
from cohortmail.reports.runs import analyze_dependency_chains
from cohortmail.sources.local import create_local_df
from tests.support import to_multiset, list_data_files, utc


def compute_hop_distances(source, edges) -> dict:
    adjacency = defaultdict(set)
    for src, dst in edges:
        adjacency[src].add(dst)
    hops, frontier = {}, adjacency[source]
    for distance in range(1, len(edges) + 1):
        hops |= dict.fromkeys(frontier, distance)
        frontier = {dst for node in frontier for dst in adjacency[node]} - hops.keys()
    return hops


def test_join_as_of(spark):
    rng, start = Random(1), utc("1969-12-31 23:00")

    def random_key_and_time():
        offset = timedelta(
            minutes=5 * rng.randint(0, 60), microseconds=rng.randint(-1, 1)
        )
        return rng.choice("aaaabcd"), start + offset

    events = {random_key_and_time(): n for n in range(150)}
    rows = [random_key_and_time() for _ in range(600)] + [
        ("unknown", start),
        (None, start),
        ("a", None),
    ]

    def get_latest_event(key, time):
        candidates = [
            (ts, n)
            for (event_key, ts), n in events.items()
            if event_key == key and time and ts <= time
        ]
        return max(candidates, default=None)

    event_rows = [(*key_and_time, n) for key_and_time, n in events.items()]
    joined_df = join_as_of(
        create_local_df(spark, rows, "key string, time timestamp"),
        create_local_df(spark, event_rows, "key string, time timestamp, n int"),
        "key",
        "time",
    )
    assert to_multiset(joined_df) == to_multiset(
        [(*row, get_latest_event(*row)) for row in rows]
    )


def test_connected_components(spark):
    rng = Random(2)
    edges = [
        *pairwise(range(1000, 1200)),
        *((2000, leaf) for leaf in range(2001, 2050)),
        *((rng.randint(-60, 60), rng.randint(-60, 60)) for _ in range(70)),
        *[(2**63 - 1, -(2**63))] * 2,
        (5000, 5000),
    ]
    symmetric_edges = [edge for a, b in edges if a != b for edge in ((a, b), (b, a))]
    components = {
        node: compute_hop_distances(node, symmetric_edges)
        for node in dict(symmetric_edges)
    }
    result_df = connected_components(
        create_local_df(spark, [*edges, (7000, None)], "a bigint, b bigint")
    )
    assert to_multiset(result_df) == to_multiset(
        [(node, min(members), len(members)) for node, members in components.items()]
    )


def test_shortest_paths(spark):
    rng = Random(3)
    edges = [
        *pairwise([*range(100, 137), 120]),
        *((rng.randint(0, 30), rng.randint(0, 30)) for _ in range(70)),
        (200, 200),
    ]
    expected = [
        (a, b, hops)
        for a in dict(edges)
        for b, hops in compute_hop_distances(a, edges).items()
    ]
    assert to_multiset(
        shortest_paths(create_local_df(spark, edges, "source int, target int"))
    ) == to_multiset(expected)


def test_reachability_handles_chains_cycles_and_branches(spark, folder):
    rng, edges = Random(7), []
    for first_node in range(0, 6000, 40):
        nodes = range(first_node, first_node + rng.randint(1, 40))
        walk = [*nodes[: rng.randint(1, len(nodes))], rng.choice(nodes)]
        edges += [
            *pairwise(walk),
            *((node, rng.choice(nodes)) for node in nodes[len(walk) :]),
        ]
        edges += [
            (rng.choice(nodes), rng.choice(nodes)) for _ in range(rng.randint(0, 4))
        ]
    weights = {node: rng.randint(0, 9) for node in range(0, 6000, 2)}

    def compute_expected_summary(node):
        hops = compute_hop_distances(
            node, [edge for edge in edges if edge[0] // 40 == node // 40]
        )
        reachable = {target: n for target, n in hops.items() if target != node}
        total_weight = sum(weights.get(target, 0) for target in reachable)
        return (
            node,
            len(reachable),
            total_weight,
            max(reachable.values(), default=0),
            node in hops,
        )

    result_df = summarise_reachability(
        create_local_df(spark, [*edges, (1, None)], "source int, target int"),
        create_local_df(spark, weights.items(), "node int, weight long"),
        folder,
    )
    assert to_multiset(result_df) == to_multiset(
        map(compute_expected_summary, {node for edge in edges for node in edge})
    )


def test_reachability_writes_n_log_n_rows_for_long_chain_and_cycle(spark, folder):
    n = 100_000
    edges_df = spark.range(1, 2 * n).selectExpr(
        "id AS source", f"if(id = {n}, {2 * n}, id) - 1 AS target"
    )
    result_df = summarise_reachability(
        edges_df, edges_df.selectExpr("source AS node", "1L AS weight"), folder
    )
    assert to_multiset(result_df) == to_multiset(
        [
            *((node, node, max(node - 1, 0), node, False) for node in range(n)),
            *((node, n - 1, n - 1, n - 1, True) for node in range(n, 2 * n)),
        ]
    )
    n_rows_written = sum(
        pq.read_metadata(file).num_rows for file in list_data_files(folder.path)
    )
    assert n_rows_written < 2.5 * 2 * n * log2(n)


def test_dependency_chains_avoid_join_explosion_on_hub_job(spark):
    def make_dependencies_df(job, upstream):
        return spark.range(50_000).select(
            job.alias("job"), upstream.alias("upstream_job")
        )

    hub_job = F.lit("load")
    job_id = F.col("id").cast("string")
    attempts_df = make_dependencies_df(
        hub_job, F.concat(F.lit("source "), job_id)
    ).union(make_dependencies_df(job_id, hub_job))
    registry_df = create_local_df(
        spark, [("source 1", AS_OF.now)], "job string, last_run_at timestamp"
    )
    result_df = analyze_dependency_chains(attempts_df, registry_df, AS_OF).drop("job")
    assert to_multiset(result_df) == {
        (50_000, 1, 49_999, False): 1,
        (50_001, 2, 50_000, False): 50_000,
    }


@cache
def edit_distance(a: str, b: str) -> int:
    if not a or not b:
        return len(a + b)
    substitution_cost = edit_distance(a[1:], b[1:]) + (a[0] != b[0])
    return min(
        substitution_cost, edit_distance(a[1:], b) + 1, edit_distance(a, b[1:]) + 1
    )


def test_domain_typos_use_character_edit_distance_and_break_ties_by_frequency(spark):
    rng = Random(4)
    domains = ["añé🌻a"] * 300 + ["añéña"] * 300 + ["🌻éñaa"] * 400 + ["é"] * 50
    domains += [
        "".join(rng.choices("añéè🌻", k=rng.randint(2, 7))) for _ in range(3000)
    ]
    domain_counts = Counter(domains)
    common_domains = [
        domain for domain, count in domain_counts.items() if count * 100 >= len(domains)
    ]
    expected = []
    for n, domain in enumerate(domains):
        distance, _, suggested_domain = min(
            (edit_distance(domain, c), -domain_counts[c], c) for c in common_domains
        )
        if 0 < distance <= 2:
            expected.append(
                (f"{n}@x@{domain}", domain, f"{n}@x@{suggested_domain}", distance)
            )

    emails = [(f"{n}@x@{domain}",) for n, domain in enumerate(domains)]
    contacts_df = create_local_df(spark, emails, "email string").withColumn(
        "user_id", F.lit(1)
    )
    assert to_multiset(find_domain_typos(contacts_df)) == to_multiset(expected)
