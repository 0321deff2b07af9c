"""Compare distributed route searches with a sequential reference, using small regions to force many crossings."""

from __future__ import annotations

import itertools
import math
import random
from collections import Counter

import pytest

from kerbstone.operators import cost_trees, lanes, regions, routing
from kerbstone.operators.arcs import arcs_from_adjacency, arcs_from_lines, reverse_arcs
from kerbstone.operators.estimates import estimates_from_maps
from kerbstone.operators.regions import RegionalNetwork, connected_components
from kerbstone.operators.search import (
    RegionalSearch,
    _compare_offers,
    _search_from_single_entry,
    _search_in_visit_order,
)
from kerbstone.plans import roads, roads_sql, routes, routes_sql
from kerbstone.sources.tables import Outputs
from tests.brute_force import build_adjacency, search
from tests.comparing import assert_rows_equal, read_rows, run_sql, to_tuples

ARCS_SCHEMA = "src string, dst string, weight double"
ROUTE_REQUESTS_SCHEMA = "start_place string, goal_place string, guided boolean"
ESTIMATES_SCHEMA = "goal string, place string, estimate double"


def make_grid_graph(
    rng: random.Random, side_length: int, prefix: str = "t"
) -> list[tuple[str, str, float]]:
    """Build a grid graph with one-way arcs, missing arcs and many equal-cost routes."""
    cells = list(itertools.product(range(side_length), repeat=2))
    node_names = dict(
        zip(
            cells,
            rng.sample([f"{prefix}{index}" for index in range(len(cells))], len(cells)),
            strict=True,
        )
    )
    return [
        (node_names[a], node_names[b], float(rng.choice([1, 1, 2, 3])))
        for a, b in itertools.permutations(cells, 2)
        if math.dist(a, b) == 1 and rng.random() < 0.85
    ]


def get_nodes(arcs) -> list[str]:
    return sorted({node for arc in arcs for node in arc[:2]})


@pytest.mark.parametrize(
    ("seed", "region_size", "budget"), [(1, 2000, 10), (2, 90, 9), (3, 40, 1000)]
)
def test_cross_region_search_matches_sequential_search(
    spark, monkeypatch, seed, region_size, budget
):
    monkeypatch.setattr(routing, "LOCAL_BUDGET", budget)
    monkeypatch.setattr("kerbstone.operators.search.ROWS_PER_LANE", 50)
    monkeypatch.setattr(lanes, "MAX_FAN_OUT", 8)
    rng = random.Random(seed)
    arcs = [*make_grid_graph(rng, 6), ("out", "t0", 1.0), ("t1", "t1", 1.0)]
    nodes = get_nodes(arcs)
    heuristic_values = [0.0, 1.0, 2.0, 3.0, 5.0, 8.0, 13.0, -2.0, None, math.nan]
    estimates = {
        goal: {node: rng.choice(heuristic_values) for node in nodes[1:]}
        for goal in rng.sample(nodes, 8)
    }
    requests = list(itertools.product(nodes, [*estimates, "out"], [False, True]))

    network = RegionalNetwork.build(
        spark.createDataFrame(arcs, ARCS_SCHEMA), region_size
    )
    estimate_rows = [
        (goal, *entry)
        for goal, entries in estimates.items()
        for entry in entries.items()
    ]
    actual_df = routing.find_routes(
        network,
        spark.createDataFrame(requests, ROUTE_REQUESTS_SCHEMA),
        spark.createDataFrame(estimate_rows, ESTIMATES_SCHEMA),
    )

    graph = build_adjacency(arcs)
    expected = [
        (*req, *search(graph, *req[:2], estimates.get(req[1], {}) if req[2] else None))
        for req in set(requests)
    ]
    assert network.has_crossings == (region_size < 2 * len(arcs))
    assert_rows_equal(actual_df, [row for row in expected if row[3]])


def test_inadmissible_heuristic_returns_suboptimal_route(spark):
    arcs_df = spark.createDataFrame(
        [("s", "g", 26.0), ("s", "m", 12.0), ("m", "g", 12.0)], ARCS_SCHEMA
    )
    estimates_df = estimates_from_maps(
        spark.createDataFrame(
            [("g", {"g": 0.0, "m": 38.0})], "goal string, estimates map<string, double>"
        )
    )
    requests_df = spark.createDataFrame(
        [("s", "g", False), ("s", "g", True), ("lone", "lone", False)],
        ROUTE_REQUESTS_SCHEMA,
    )
    assert_rows_equal(
        routing.find_routes(RegionalNetwork.build(arcs_df), requests_df, estimates_df),
        [
            ("s", "g", False, ["s", "m", "g"], 24.0),
            ("s", "g", True, ["s", "g"], 26.0),
            ("lone", "lone", False, ["lone"], 0.0),
        ],
    )


def test_finds_route_with_thousands_of_arcs(spark):
    nodes = [f"p{index}" for index in range(3000)]
    arcs_df = spark.createDataFrame(
        [(a, b, 1.0 + index) for index, (a, b) in enumerate(itertools.pairwise(nodes))],
        ARCS_SCHEMA,
    )
    requests_df = spark.createDataFrame(
        [("p0", "p2999", False), ("p2999", "p0", False)], ROUTE_REQUESTS_SCHEMA
    )
    actual_df = routing.find_routes(
        RegionalNetwork.build(arcs_df, region_size=2200), requests_df
    )
    assert_rows_equal(actual_df, [("p0", "p2999", False, nodes, 2999 * 3000 / 2)])


@pytest.mark.parametrize("region_size", [2000, 200])
def test_routes_are_valid_and_within_slack_regardless_of_budget(
    spark, monkeypatch, region_size
):
    rng = random.Random(4)
    arcs = [(src, dst, rng.uniform(1, 9)) for src, dst, _ in make_grid_graph(rng, 8)]
    graph = build_adjacency(arcs)
    pairs = rng.sample(list(itertools.product(get_nodes(arcs), repeat=2)), 400)
    network = RegionalNetwork.build(
        spark.createDataFrame(arcs, ARCS_SCHEMA), region_size
    )
    requests_df = spark.createDataFrame(
        [(*pair, False) for pair in pairs], ROUTE_REQUESTS_SCHEMA
    )
    actual = to_tuples(routing.find_routes(network, requests_df, slack=0.1))
    if not network.has_crossings:
        monkeypatch.setattr(routing, "LOCAL_BUDGET", 12)
        assert_rows_equal(routing.find_routes(network, requests_df, slack=0.1), actual)

    optimal_costs = {
        pair: cost for pair in pairs if (cost := search(graph, *pair)[1]) < math.inf
    }
    assert sorted(row[:2] for row in actual) == sorted(optimal_costs)
    for start, goal, _, route, cost in actual:
        assert (route[0], route[-1], len(set(route))) == (start, goal, len(route))
        assert cost == pytest.approx(
            sum(graph[a][b] for a, b in itertools.pairwise(route))
        )
        assert cost <= 1.1 * optimal_costs[start, goal]
    assert any(
        cost > optimal_costs[start, goal] + 1e-9 for start, goal, _, _, cost in actual
    )


@pytest.fixture(scope="module")
def towns_around_a_hub():
    rng = random.Random(5)
    towns = [make_grid_graph(rng, 4, f"town{index}-") for index in range(12)]
    return [
        *itertools.chain(*towns),
        *[(town[0][0], "hub", 500.0) for town in towns[:8]],
    ]


def test_graph_contraction_respects_region_size_limit(spark, towns_around_a_hub):
    network = RegionalNetwork.build(
        spark.createDataFrame(towns_around_a_hub, ARCS_SCHEMA), region_size=120
    )
    partitioned_arcs = to_tuples(
        network.spans.filter("territory = region").select(
            "src", "dst", "weight", "region", "dst_region"
        )
    )
    assert sorted(row[:3] for row in partitioned_arcs) == sorted(towns_around_a_hub)
    assert (
        max(Counter(region for row in partitioned_arcs for region in row[3:]).values())
        <= 120
    )
    assert {row[1] for row in partitioned_arcs if row[3] != row[4]} == {"hub"}


def test_graph_contraction_finds_connected_components(
    spark, settings_of, towns_around_a_hub
):
    settings_of(
        {"spark.sql.adaptive.enabled": "false", "spark.sql.shuffle.partitions": "8"}
    )
    shuffled_chain = itertools.pairwise(
        map(str, random.Random(8).sample(range(300), 300))
    )
    arcs = [
        *towns_around_a_hub,
        ("loop", "loop", 1.0),
        *[(*endpoints, 1.0) for endpoints in shuffled_chain],
    ]
    components = [{node} for node in [*get_nodes(arcs), "alone"]]
    for arc in arcs:
        to_merge = [component for component in components if component & set(arc[:2])]
        components = [
            component for component in components if component not in to_merge
        ] + [set().union(*to_merge)]
    actual_df = connected_components(
        spark.createDataFrame(arcs, ARCS_SCHEMA),
        spark.createDataFrame([("alone",)], "place string"),
    )
    assert_rows_equal(
        actual_df,
        [
            (node, min(component), len(component))
            for component in components
            for node in component
        ],
    )


def test_shortest_path_trees_across_regions(spark):
    arcs = make_grid_graph(random.Random(6), 6)
    graph = build_adjacency(arcs)
    goals = ["t3", "t17", "t30"]
    origins = [(goal, goal) for goal in goals] + [("any", goal) for goal in goals]
    network = RegionalNetwork.build(
        reverse_arcs(spark.createDataFrame(arcs, ARCS_SCHEMA)), region_size=60
    )
    trees_df = cost_trees.build_shortest_path_trees(
        network, spark.createDataFrame(origins, "tree string, place string")
    )

    costs = {
        (node, goal): search(graph, node, goal)[1]
        for node in get_nodes(arcs)
        for goal in goals
    }
    expected = []
    for node, (tree, tree_goals) in itertools.product(
        get_nodes(arcs), [("any", goals), *[(goal, [goal]) for goal in goals]]
    ):
        min_cost, goal = min((costs[node, goal], goal) for goal in tree_goals)
        next_hops = [
            neighbor
            for neighbor, weight in graph[node].items()
            if weight + costs[neighbor, goal] == min_cost
        ]
        if min_cost < math.inf:
            expected.append((tree, node, min_cost, goal, min(next_hops, default=node)))
    assert_rows_equal(
        trees_df.select("tree", "place", "cost", "origin", "via"), expected
    )


def test_parses_arcs_from_adjacency_maps(spark):
    places_df = spark.createDataFrame(
        [("a", {"b": 2, "c": 0}), ("b", None)],
        "place string, neighbors map<string, int>",
    )
    parsed = arcs_from_adjacency(places_df)
    assert_rows_equal(parsed.arcs, [("a", "b", 2.0)])
    assert_rows_equal(
        parsed.rejected.select("dst", "reason"), [("c", "weight_not_positive")]
    )


def test_invalid_lines_are_rejected_with_reason_and_do_not_overwrite_arcs(spark):
    lines = list(
        enumerate(["a b 5", " b\ta\xa07 ", "a b 0", "a b", None, "a B 3", "a b 1e3"])
    )
    places_df = spark.createDataFrame([("a",), ("b",)], "place string")
    parsed = arcs_from_lines(
        spark.createDataFrame(lines, "line_no bigint, line_text string"), places_df
    )
    assert_rows_equal(parsed.arcs, [("a", "b", 7.0, 1), ("b", "a", 7.0, 1)])
    reasons = ["bad_cost", "not_three_fields", "no_text", "unknown_place", "bad_cost"]
    assert_rows_equal(
        parsed.rejected.select("line_no", "reason"), enumerate(reasons, 2)
    )


def compute_reference_routes(
    data_dir: str, arcs_sql: str, guided: bool
) -> dict[int, tuple]:
    """Return the expected (goal, status, route, cost) for each request in ``data_dir``, keyed by request ID."""
    graph = build_adjacency(to_tuples(run_sql(arcs_sql, data_dir)))
    estimates = {}
    results = {}
    for row in read_rows(data_dir, "goal_estimates"):
        estimates.setdefault(row["goal"], {})[row["place"]] = row["estimate"]
    for request_id, start, goal, status, _ in to_tuples(
        run_sql(routes_sql.VALIDATE_REQUESTS, data_dir)
    ):
        if status != "valid" or (guided and goal not in estimates):
            results[request_id] = (
                goal,
                "no_heuristic" if status == "valid" else "invalid",
                None,
                None,
            )
        else:
            route, cost = search(
                graph, start, goal, estimates[goal] if guided else None
            )
            results[request_id] = (goal, "ok" if route else "unreachable", route, cost)
    return results


@pytest.fixture(params=["medium_dir", "awkward_dir"])
def data_dir(request) -> str:
    return request.getfixturevalue(request.param)


def test_guided_routes(spark, data_dir):
    expected = compute_reference_routes(data_dir, roads_sql.ROAD_ARCS, guided=True)
    assert_rows_equal(
        routes.guided_routes(spark, data_dir),
        [(request_id, *result[1:]) for request_id, result in expected.items()],
    )


def test_typed_network_guided_routes(spark, data_dir):
    expected = compute_reference_routes(
        data_dir, roads_sql.ARCS_FROM_LINES, guided=True
    )
    assert_rows_equal(
        routes.typed_network_guided_routes(spark, data_dir),
        [
            (request_id, status, route and " -> ".join(route), cost)
            for request_id, (_, status, route, cost) in expected.items()
        ],
    )


def test_optimal_and_guided_routes_and_comparison_match_reference(
    spark, data_dir, output_dir
):
    optimal, guided = (
        compute_reference_routes(data_dir, roads_sql.ROAD_ARCS, guided)
        for guided in (False, True)
    )

    def format_result(result):
        _, status, route, cost = result
        return (
            None if status == "invalid" else " -> ".join(route or ["No path found."])
        ), cost

    expected = [
        (
            request_id,
            result[1] != "invalid",
            *format_result(result),
            *format_result(guided[request_id]),
        )
        for request_id, result in optimal.items()
    ]
    assert_rows_equal(
        routes.answer_route_requests(spark, data_dir, output_dir), expected
    )
    assert Outputs(spark, output_dir).read("invalid_requests").count() == sum(
        not row[1] for row in expected
    )

    metrics_by_goal = {}
    for request_id, (goal, status, route, cost) in guided.items():
        if status == "ok":
            metrics_by_goal.setdefault(goal, []).append(
                (
                    1,
                    cost > optimal[request_id][3],
                    route != optimal[request_id][2],
                    optimal[request_id][3],
                    cost,
                )
            )
    expected_totals = [
        (goal, *map(sum, zip(*rows, strict=True)), max(row[4] - row[3] for row in rows))
        for goal, rows in metrics_by_goal.items()
    ]
    assert_rows_equal(routes.compare_routes(spark, data_dir), expected_totals)


def test_approx_routes(spark, data_dir):
    optimal = compute_reference_routes(data_dir, roads_sql.ROAD_ARCS, guided=False)
    actual = to_tuples(routes.approx_routes(spark, data_dir))
    assert sorted(row[:2] for row in actual) == sorted(
        (request_id, result[1]) for request_id, result in optimal.items()
    )
    assert all(
        optimal[request_id][3] <= cost <= 1.1 * optimal[request_id][3]
        for request_id, status, _, cost in actual
        if status == "ok"
    )


def test_merge_road_updates_is_idempotent(spark, awkward_dir, output_dir):
    first_run = to_tuples(roads.merge_road_updates(spark, awkward_dir, output_dir))
    second_run = to_tuples(roads.merge_road_updates(spark, awkward_dir, output_dir))
    assert {"inserted", "updated"} & {row[4] for row in first_run}
    assert {row[4] for row in second_run} == {"confirmed", "untouched"}
    assert_rows_equal(
        Outputs(spark, output_dir).table("arcs", roads.ARC_KEY).read(),
        [row[:3] for row in first_run],
    )


def test_rerouting_upserts_changed_routes(spark, awkward_dir, output_dir):
    changed_routes = {
        row[0]: row[3:5]
        for row in to_tuples(
            routes.reroute_after_updates(spark, awkward_dir, output_dir)
        )
    }
    expected = compute_reference_routes(
        awkward_dir, roads_sql.MERGE_ROAD_UPDATES, guided=False
    )
    stored_df = (
        Outputs(spark, output_dir)
        .table("answers", ["request_id"])
        .read()
        .select("request_id", "route", "total_cost")
    )
    assert changed_routes
    assert_rows_equal(
        stored_df,
        [
            (request_id, *result[2:])
            for request_id, result in expected.items()
            if result[1] != "invalid"
        ],
    )


def make_hub_and_spoke_graph(side_lengths: list[int]) -> list[tuple[str, str, float]]:
    rng = random.Random(7)
    towns = [
        make_grid_graph(rng, side_length, f"town{index}-")
        for index, side_length in enumerate(side_lengths)
    ]
    boundary_nodes = [node for town in towns for node in get_nodes(town)[:3]]
    spokes = [
        (*endpoints, 2.0)
        for node in boundary_nodes
        for endpoints in itertools.permutations([node, "hub"])
    ]
    return [
        *itertools.chain(*towns),
        *spokes,
        ("leaf", "hub", 1.0),
        ("island", "shore", 1.0),
    ]


def test_hub_and_spoke_graph_is_partitioned_in_one_pass_without_replicating_local_arcs(
    spark, monkeypatch
):
    arcs = make_hub_and_spoke_graph([4] * 8)
    original_merge = regions._merge_by_leader
    merge_results = []

    def merge_spy(*args):
        merge_results.append(original_merge(*args))
        return merge_results[-1]

    monkeypatch.setattr(regions, "_merge_by_leader", merge_spy)
    network = RegionalNetwork.build(
        spark.createDataFrame(arcs, ARCS_SCHEMA), region_size=110
    )
    local_arcs_df = network.spans.filter("src != 'hub' AND dst != 'hub'").select(
        "src", "dst", "weight"
    )
    assert_rows_equal(local_arcs_df, [arc for arc in arcs if "hub" not in arc])
    assert len(merge_results) == 1


@pytest.mark.parametrize("largest_side", [3, 6])
def test_search_through_high_degree_hub_matches_sequential_search(spark, largest_side):
    arcs = make_hub_and_spoke_graph([largest_side, 3, 3, 3, 3, 3])
    graph = build_adjacency(arcs)
    nodes = get_nodes(arcs)
    pairs = list(
        itertools.product(nodes, ["hub", "leaf", "shore", "town0-7", "town4-8"])
    )
    network = RegionalNetwork.build(
        spark.createDataFrame(arcs, ARCS_SCHEMA), region_size=150
    )
    actual_df = routing.find_routes(
        network,
        spark.createDataFrame(
            [(*pair, False) for pair in pairs], ROUTE_REQUESTS_SCHEMA
        ),
    )
    expected = [(*pair, False, *search(graph, *pair)) for pair in pairs]
    assert_rows_equal(actual_df, [row for row in expected if row[3]])


def test_entry_estimates_include_only_region_entry_nodes(spark):
    arcs = make_hub_and_spoke_graph([4] * 8)
    network = RegionalNetwork.build(
        spark.createDataFrame(arcs, ARCS_SCHEMA), region_size=110
    )
    estimates_df = spark.createDataFrame(
        [("hub", node, 1.0) for node in get_nodes(arcs)], ESTIMATES_SCHEMA
    )
    entry_estimates_df = RegionalSearch(
        network, network.cover(estimates_df.withColumnRenamed("goal", "guide"))
    )._entry_estimates()
    assert_rows_equal(
        entry_estimates_df.select("place"), {(arc[1],) for arc in arcs if "hub" in arc}
    )


@pytest.mark.parametrize("guided", [False, True])
def test_single_entry_search_yields_only_goal_and_exit_events(guided):
    for seed in range(200):
        rng = random.Random(seed)
        arcs = make_grid_graph(rng, 6)
        adjacency, nodes = {
            node: list(neighbors.items())
            for node, neighbors in build_adjacency(arcs).items()
        }, get_nodes(arcs)
        estimates = (
            {node: rng.choice([-2.0, 0.0, 1.0, 3.0, 8.0]) for node in nodes[3:]}
            if guided
            else None
        )
        start, goals, exits = (
            rng.choice(nodes),
            set(rng.sample(nodes, 9)),
            set(rng.sample(nodes, 4)),
        )
        entry = (
            rng.choice([(), ((9.0, 1.0, "far"), (4.0, 2.0, start))]),
            ("far", start),
            2.0,
            True,
        )
        events = enumerate(
            _search_in_visit_order([entry], adjacency, estimates, goals, 0.0)
        )
        expected = [
            (index, event) for index, event in events if event[1][-1] in goals | exits
        ]
        assert (
            list(
                _search_from_single_entry(
                    entry, adjacency, estimates, goals, exits, math.inf
                )
            )
            == expected
        )


def test_searches_ending_at_hub_call_compare_offers_once(spark, monkeypatch):
    arcs = [arc for arc in make_hub_and_spoke_graph([4] * 12) if arc[0] != "hub"]
    graph, starts_per_call = build_adjacency(arcs), []

    def compare_offers_spy(offers_df, explored_df, reached):
        starts_per_call.append(
            {start for (start,) in to_tuples(explored_df.select("search.start"))}
        )
        return _compare_offers(offers_df, explored_df, reached)

    monkeypatch.setattr(
        "kerbstone.operators.search._compare_offers", compare_offers_spy
    )
    network = RegionalNetwork.build(
        spark.createDataFrame(arcs, ARCS_SCHEMA), region_size=110
    )
    requests = [(node, "hub", False) for node in get_nodes(arcs)]
    actual_df = routing.find_routes(
        network, spark.createDataFrame(requests, ROUTE_REQUESTS_SCHEMA)
    )
    expected = [(*req, *search(graph, *req[:2])) for req in requests]
    assert_rows_equal(actual_df, [row for row in expected if row[3]])
    assert (
        len(starts_per_call) == 1
        and "leaf" in starts_per_call[0]
        and "island" not in starts_per_call[0]
    )
