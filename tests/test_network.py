"""Test graph and spatial queries against brute-force reference implementations."""

import math
import random
from collections import Counter, defaultdict
from datetime import datetime, timedelta
from itertools import combinations

import pytest

from tests.compare import row_multiset, collect_column, collect_rows, sql_rows
from timepoint.operators import graph
from timepoint.queries import network, network_sql
from timepoint.queries.common_sql import HOPS


def read_stop_ids(data_dir):
    return [stop_id for (stop_id,) in sql_rows(data_dir, "SELECT stop_id FROM stops")]


def read_hops(data_dir, *columns):
    """Return hops between known stops where all of ``columns`` are non-null."""
    known_stops = set(read_stop_ids(data_dir))
    rows = sql_rows(
        data_dir,
        f"SELECT {', '.join(['from_stop_id', 'stop_id', *columns])} FROM {HOPS}",
    )
    return [row for row in rows if known_stops.issuperset(row[:2]) and None not in row]


def propagate_min_labels(labels, edges, compute_candidate):
    """Relax all edges repeatedly until no label decreases."""
    labels, changed = dict(labels), True
    while changed:
        changed = False
        for src, dst, *edge_attrs in edges:
            candidate = (
                compute_candidate(labels[src], *edge_attrs) if src in labels else None
            )
            if candidate is not None and (dst not in labels or candidate < labels[dst]):
                labels[dst], changed = candidate, True
    return labels


def reference_components(nodes, edges):
    undirected_edges = {pair for edge in edges for pair in (edge, edge[::-1])}
    return propagate_min_labels(
        {node: node for node in nodes}, undirected_edges, lambda label: label
    )


def rounded_mean(total, count):
    return (2 * total + count) // (2 * count)


def test_connected_components(spark, data_dir):
    roots = reference_components(read_stop_ids(data_dir), read_hops(data_dir))
    sizes = Counter(roots.values())
    expected = Counter((stop_id, root, sizes[root]) for stop_id, root in roots.items())
    assert row_multiset(network.stop_network_components(spark, data_dir)) == expected


def test_connected_components_contracts_long_chains_without_locality(spark, configure):
    configure({graph.BLOCK_EDGES_SETTING: 300})
    rng = random.Random(1)
    edge_rows = [
        (f"{n:04d}", f"{n + 1:04d}", rng.getrandbits(40))
        for n in range(2999)
        if n % 1000 != 999
    ]
    edges = spark.createDataFrame(edge_rows, "src STRING, dst STRING, place BIGINT")
    nodes = spark.range(3000).selectExpr("lpad(id, 4, '0') AS node")
    actual = row_multiset(
        graph.connected_components(nodes, edges), "component_id", "component_size"
    )
    assert actual == {(root, 1000): 1000 for root in ("0000", "1000", "2000")}


def test_hub_edges_are_partitioned_across_blocks(spark, configure):
    configure({graph.BLOCK_EDGES_SETTING: 1000})
    star = spark.range(20_000).selectExpr(
        "'hub' AS src", "STRING(id) AS dst", "0L AS place"
    )
    assert (
        max(
            collect_column(
                graph.partition_into_blocks(star).read().groupBy("block").count(),
                "count",
            )
        )
        <= 1000
    )


def test_small_graph_is_partitioned_and_iterations_write_only_active_blocks(
    spark, monkeypatch
):
    endpoint_exprs = "STRING(id) AS src", "STRING(id + 1) AS dst"
    chain = spark.range(400).selectExpr(*endpoint_exprs, "id AS place", "2 AS cost")
    blocks = graph.partition_into_blocks(chain)
    original_write = graph.Blocks.write
    block_counts = []

    def write_and_count_blocks(df):
        written = original_write(df)
        block_counts.append(len(row_multiset(written.read(), "block")))
        return written

    monkeypatch.setattr(graph.Blocks, "write", write_and_count_blocks)
    origin = spark.sql("SELECT '100' AS node, 0L AS label")
    distances = dict(collect_rows(graph.shortest_paths(blocks, origin, "cost")))

    assert distances == {str(node): 2 * (node - 100) for node in range(100, 401)}
    assert (
        len(row_multiset(blocks.read(), "block"))
        == spark.sparkContext.defaultParallelism
    )
    assert max(block_counts) <= 2


def test_stop_importance_matches_weighted_pagerank(spark, data_dir):
    stops = read_stop_ids(data_dir)
    weights = Counter(read_hops(data_dir))
    out_degree = Counter(src for src, _ in weights.elements())
    ranks = {stop_id: 1 / len(stops) for stop_id in stops}
    for _ in range(20):
        dangling_mass = sum(
            ranks[stop_id] for stop_id in stops if not out_degree[stop_id]
        )
        contributions = {stop_id: dangling_mass / len(stops) for stop_id in stops}
        for (src, dst), weight in weights.items():
            contributions[dst] += ranks[src] * weight / out_degree[src]
        ranks = {
            stop_id: 0.15 / len(stops) + 0.85 * contributions[stop_id]
            for stop_id in stops
        }
    late_counts = Counter(
        sql_rows(data_dir, "SELECT stop_id FROM bus_arrivals WHERE delay_seconds > 300")
    )

    assert sorted(collect_rows(network.stop_importance(spark, data_dir))) == [
        (
            stop_id,
            pytest.approx(ranks[stop_id], rel=1e-11, abs=0),
            late_counts[stop_id,],
        )
        for stop_id in sorted(stops)
    ]


def test_travel_times(spark, data_dir):
    times_by_edge = defaultdict(list)
    for src, dst, departure, arrival, gain in read_hops(
        data_dir, "from_scheduled", "scheduled_time", "gain"
    ):
        planned = (arrival - departure) // timedelta(seconds=1)
        times_by_edge[src, dst].append((planned, max(0, planned + gain)))
    edges = [
        (
            *endpoints,
            *(
                rounded_mean(sum(durations), len(durations))
                for durations in zip(*pairs)
            ),
        )
        for endpoints, pairs in times_by_edge.items()
    ]
    origin = {"S1": 0} if read_stop_ids(data_dir) else {}
    planned = propagate_min_labels(origin, edges, lambda total, cost, _: total + cost)
    observed = propagate_min_labels(origin, edges, lambda total, _, cost: total + cost)

    expected = Counter(
        (s, planned[s], observed[s], observed[s] - planned[s]) for s in planned
    )
    assert row_multiset(network.hub_travel_times(spark, data_dir)) == expected


def test_earliest_arrivals(spark, data_dir):
    start = datetime(2024, 1, 8, 7)
    hops = sorted(
        read_hops(data_dir, "from_actual", "actual_time"), key=lambda hop: hop[2]
    )
    origin = {"S1": start} if read_stop_ids(data_dir) else {}
    earliest = propagate_min_labels(
        origin,
        hops,
        lambda ready, departure, arrival: (
            arrival if ready <= departure <= arrival else None
        ),
    )

    expected = Counter(
        (s, ts, (ts - start) // timedelta(seconds=1)) for s, ts in earliest.items()
    )
    assert row_multiset(network.earliest_arrival_from_hub(spark, data_dir)) == expected


def test_unknown_origin_returns_no_rows(spark, tiny):
    assert network.hub_travel_times(spark, tiny, origin="nowhere").count() == 0


def test_hotspot_clusters(spark, data_dir):
    hotspots = {
        stop_id: (lat, lon, delay_count, total_delay)
        for stop_id, lat, lon, _, delay_count, total_delay in sql_rows(
            data_dir, network_sql.LOCATED_STOPS
        )
        if delay_count > 5 and total_delay > 300 * delay_count
    }

    def haversine_metres(stop_a, stop_b):
        (lat1, lon1, *_), (lat2, lon2, *_) = hotspots[stop_a], hotspots[stop_b]
        lon_term = math.cos(lat1) * math.cos(lat2) * math.sin((lon2 - lon1) / 2) ** 2
        return (
            2
            * 6_371_000
            * math.asin(math.sqrt(math.sin((lat2 - lat1) / 2) ** 2 + lon_term))
        )

    roots = reference_components(
        hotspots,
        [pair for pair in combinations(hotspots, 2) if haversine_metres(*pair) <= 400],
    )
    expected = Counter()
    for stop_id, root in roots.items():
        _, _, counts, totals = zip(
            *(hotspots[member] for member in hotspots if roots[member] == root)
        )
        expected[stop_id, root, len(counts), rounded_mean(sum(totals), sum(counts))] = 1
    assert row_multiset(network.delay_hotspot_clusters(spark, data_dir)) == expected
