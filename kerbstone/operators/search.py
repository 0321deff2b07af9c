"""Best-first search distributed across network regions, with the same results as a sequential search.

A search settles routes in order of their priority key, ``(cost + estimate, cost, end place)``, breaking ties by
the list of places, and never settles a place twice. Without estimates, this finds the least-cost route. With
inadmissible (too high) estimates it may not, and the result then depends on the exact settling order.

That order can be reproduced without a global priority queue. A route's *visit order* (the ``turn`` column) is
the list of suffix maxima of its keys: those that no later key on the route exceeds. Best-first search settles
routes in visit order: of two branches, the one with the lower maximum key finishes first. Visit order depends
only on the route itself, so each region can be searched independently:

1. Each region searches its territory from its incoming routes and emits the goals and exits it owns.
2. Exits are joined to the arcs that enter territories, producing candidate routes for neighbouring regions.
3. A region is searched again if its candidates changed at a visit order before the end of the search.

The search converges when no region needs to be searched again. All state is materialized in tables keyed by
search and region, so neither a long search nor a hot region can overload a task.
"""

from __future__ import annotations

import heapq
import itertools
import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Mapping, Sequence
from dataclasses import dataclass, field
from functools import partial
from typing import NamedTuple

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbstone.functions.vectors import iter_row_tuples
from kerbstone.operators.joins import salted_lookup
from kerbstone.operators.lanes import SaltBuckets
from kerbstone.operators.regions import (
    RegionalNetwork,
    AdjacencyList,
    parse_region_graph,
)
from kerbstone.runtime import (
    run_in_parallel,
    materialize,
    materialize_with_count,
    release,
    union_all,
)

ROWS_PER_LANE = 1000
MAX_ROWS_PER_BUCKET = 16_000

_VISIT_ORDER_TYPE = "array<struct<priority: double, cost: double, place: string>>"
# A search is keyed by its start and, if guided, the goal whose estimates it uses. ``goals`` is its goal count.
# ``kind`` is 'goal', 'exit' or 'halt'; a 'halt' row records the visit order at which the region's budget ran out.
_REACHED_SCHEMA = (
    "search struct<start: string, guide: string>, goals bigint, region string, place string, "
    f"cost double, route array<string>, turn {_VISIT_ORDER_TYPE}, kind string"
)
_CANDIDATE_COLUMNS = ["search", "goals", "region", "place", "cost", "route", "turn"]
_VISIT_KEYS = ["search", "region"]

PriorityKey = tuple[float, float, str]
VisitOrder = tuple[PriorityKey, ...]
# (visit order, route, cost, whether the event settles the route's last place)
SearchEvent = tuple[VisitOrder, tuple[str, ...], float, bool]


class SearchResult(NamedTuple):
    """Reached goals, plus any unresolved goals that a larger budget might reach. All other goals are unreachable."""

    arrivals: DataFrame
    undecided: DataFrame | None


@dataclass(frozen=True)
class RegionalSearch:
    """Runs searches until they reach all their goals or exhaust the ``budget`` of places in any one region.

    ``estimates`` has ``guide``, ``place`` and ``estimate`` columns, replicated per region by ``RegionalNetwork.cover``.
    """

    network: RegionalNetwork
    estimates: DataFrame | None = None
    slack: float = 0.0
    budget: float = math.inf

    def run(self, goals: DataFrame) -> SearchResult:
        """Run the searches in ``goals``, which must hold distinct ``(search, place)`` rows."""
        endpoints = materialize(
            self.network.cover(
                _initial_candidates(goals).unionByName(goals, allowMissingColumns=True)
            )
        )
        starts = endpoints.where("route IS NOT NULL")
        goals = endpoints.where("route IS NULL AND is_own").drop("is_own")
        reached, non_goal_count = materialize_with_count(
            self._explore(starts, goals), "kind != 'goal'"
        )
        if not non_goal_count:
            return SearchResult(reached, None)

        results = (
            self._follow_exits(reached, starts, goals)
            if self.network.has_crossings
            else reached
        )
        halted, halted_count = materialize_with_count(
            _flag_searches(results.where("kind = 'halt'"), "has_halted")
        )
        if not halted_count:
            return SearchResult(results, None)
        reached_goals = _salted_join_on_search(results, halted).where(
            "has_halted IS NULL"
        )
        return SearchResult(
            reached_goals,
            materialize(
                _salted_join_on_search(goals, halted)
                .where("has_halted")
                .select("search", "place")
            ),
        )

    def _follow_exits(
        self, reached: DataFrame, explored: DataFrame, goals: DataFrame
    ) -> DataFrame:
        """Repeat steps 1-3 until every search converges, and return all goal and halt rows.

        Finished searches have their results saved and are excluded from later iterations. Intermediate tables
        are kept for the latest iteration only.
        """
        to_release: list[DataFrame] = []
        results: list[DataFrame] = []
        spark = goals.sparkSession
        entry_estimates = self._entry_estimates()
        explored = _salted_join_on_search(
            explored, _flag_searches(reached.where("kind = 'exit'"), "has_exits")
        ).where("has_exits")
        while True:
            candidates = self._offers(reached, entry_estimates)
            candidate_diff, stale_count = materialize_with_count(
                _compare_offers(candidates, explored, reached), "is_stale"
            )
            release(*to_release)
            if not stale_count:
                results.append(materialize(reached.where("kind != 'exit'")))
                release(candidate_diff, reached, *filter(None, [entry_estimates]))
                return union_all(results)
            stale_keys = materialize(
                candidate_diff.where("is_stale").select(_VISIT_KEYS).distinct()
            )
            newly_reached = materialize(
                self._explore(candidate_diff.where("is_stale AND is_offered"), goals)
            )
            # A search with no new exits and no invalidated rows would only generate the same candidates again.
            changes = newly_reached.where("kind = 'exit'").unionByName(
                reached.join(stale_keys, _VISIT_KEYS, "left_semi")
            )
            running, running_count = materialize_with_count(
                _flag_searches(changes, "is_running")
            )
            flagged = _salted_join_on_search(
                reached.join(stale_keys, _VISIT_KEYS, "left_anti").unionByName(
                    newly_reached
                ),
                running,
            )
            to_release = [candidate_diff, stale_keys, reached, newly_reached, running]
            splits = [
                flagged.where(condition)
                for condition in ("is_running IS NULL AND kind != 'exit'", "is_running")
            ]
            finished, reached = run_in_parallel(
                spark, *[partial(materialize, df.drop("is_running")) for df in splits]
            )
            results.append(finished)
            if not running_count:
                release(*to_release, reached, *filter(None, [entry_estimates]))
                return union_all(results)
            explored = _salted_join_on_search(candidate_diff, running).where(
                "is_running AND if(is_stale, is_offered, was_explored)"
            )

    def _explore(self, candidates: DataFrame, goals: DataFrame) -> DataFrame:
        """Step 1: group incoming candidates with their region's goals, arcs and estimates, and search each region."""
        local_goals = goals.join(candidates, _VISIT_KEYS, "left_semi")
        visits = (
            candidates.select(_CANDIDATE_COLUMNS)
            .unionByName(local_goals)
            .withColumn("guide", F.col("search.guide"))
        )
        buckets = SaltBuckets(
            visits, "region", "search", ROWS_PER_LANE, MAX_ROWS_PER_BUCKET
        )
        shared = buckets.copied(self.network.interior())
        if self.estimates is not None:
            shared = shared.unionByName(
                buckets.copied(self.estimates, only_for="guide"),
                allowMissingColumns=True,
            )
        schema = StructType.fromDDL(_REACHED_SCHEMA)
        return buckets.apply(
            shared,
            partial(_search_bucket, to_arrow_schema(schema), self.slack, self.budget),
            schema,
        )

    def _entry_estimates(self) -> DataFrame | None:
        """Materialize the estimates for territory entry points, the only ones needed to generate candidates."""
        if self.estimates is None:
            return None
        entry_places = materialize(
            self.network.spans.where("NOT has_src")
            .selectExpr("dst AS place")
            .distinct()
        )
        owned_estimates = self.estimates.where("is_own").select(
            "guide", "place", "estimate"
        )
        entry_estimates = materialize(
            salted_lookup(owned_estimates, entry_places, ["place"], ["guide"], "inner")
        )
        release(entry_places)
        return entry_estimates

    def _offers(
        self, reached: DataFrame, entry_estimates: DataFrame | None
    ) -> DataFrame:
        """Step 2: generate candidates by extending each exit route along the arcs that enter another territory."""
        exit_arcs = self.network.onward(reached.where("kind = 'exit'"))
        candidates = exit_arcs.where("NOT array_contains(route, dst)").selectExpr(
            "search",
            "search.guide",
            "goals",
            "territory AS region",
            "dst AS place",
            "cost + weight AS cost",
            "concat(route, array(dst)) AS route",
            "turn",
        )
        estimate_expr = "double('inf')"
        if entry_estimates is not None:
            candidates = salted_lookup(
                candidates, entry_estimates, ["guide", "place"], ["search"]
            )
            estimate_expr = f"coalesce(estimate, {estimate_expr})"
        priority_key = F.expr(
            f"struct(cost + if(guide IS NULL, 0, {estimate_expr}) AS priority, cost, place)"
        )
        next_visit_order = F.expr(
            "concat(filter(turn, earlier -> earlier > key), array(key))"
        )
        return (
            candidates.withColumn("key", priority_key)
            .withColumn("turn", next_visit_order)
            .select(_CANDIDATE_COLUMNS)
        )


def _initial_candidates(goals: DataFrame) -> DataFrame:
    """Seed each search with a zero-cost route containing only its start, at the earliest visit order."""
    searches = goals.groupBy("search").agg(F.count("*").alias("goals"))
    return searches.selectExpr(
        "*",
        "search.start AS place",
        "0D AS cost",
        "array(search.start) AS route",
        f"CAST(array() AS {_VISIT_ORDER_TYPE}) AS turn",
    )


def _compare_offers(
    candidates: DataFrame, explored: DataFrame, reached: DataFrame
) -> DataFrame:
    """Step 3: diff the best candidate per place against those last explored, and flag regions to rerun as ``is_stale``."""
    starts = explored.where("size(route) = 1").select(_CANDIDATE_COLUMNS)
    best_candidates = (
        candidates.unionByName(starts)
        .groupBy("search", "goals", "region", "place")
        .agg(F.min(F.struct("turn", "route", "cost")).alias("best"))
        .selectExpr(
            "search", "goals", "region", "place", "best.*", "true AS is_current"
        )
    )
    candidate_diff = (
        best_candidates.unionByName(
            explored.selectExpr(*_CANDIDATE_COLUMNS, "false AS is_current")
        )
        .repartition(*_VISIT_KEYS)
        .groupBy(_CANDIDATE_COLUMNS)
        .agg(
            F.bool_or("is_current").alias("is_offered"),
            F.expr("bool_or(NOT is_current) AS was_explored"),
        )
    )
    last_goal_order_expr = "if(count_if(kind = 'goal') = max(goals), max(turn) FILTER (WHERE kind = 'goal'), NULL)"
    per_search = reached.where("kind != 'exit'").groupBy("search")
    search_status = per_search.agg(
        F.expr(f"{last_goal_order_expr} AS ending"),
        F.expr("bool_or(kind = 'halt') AS has_halted"),
    )
    is_relevant_change = F.expr(
        "is_offered != was_explored AND has_halted IS NOT TRUE AND (ending IS NULL OR turn <= ending)"
    )
    is_stale = F.bool_or(is_relevant_change).over(Window.partitionBy(_VISIT_KEYS))
    return (
        _salted_join_on_search(candidate_diff, search_status)
        .withColumn("is_stale", is_stale)
        .drop("ending", "has_halted")
    )


def _flag_searches(df: DataFrame, flag_col: str) -> DataFrame:
    return df.select("search").distinct().withColumn(flag_col, F.lit(True))


def _salted_join_on_search(df: DataFrame, lookup_df: DataFrame) -> DataFrame:
    """Join ``lookup_df`` on ``search``. One search may span the whole network, so the join is salted to avoid skew."""
    return salted_lookup(df, lookup_df, ["search"], ["region"])


@dataclass
class _RegionVisit:
    """Executor-side inputs for one search in one region."""

    entering: list[SearchEvent] = field(default_factory=list)
    goals_here: set[str] = field(default_factory=set)
    all_goals: int = 0

    def report(
        self, events: Iterable[tuple[int, SearchEvent]], exits: set[str], budget: float
    ) -> Iterator[tuple]:
        """Yield ``(place, cost, route, visit_order, kind)`` for goal, exit and halt events until the search ends or halts."""
        pending_goals = set(self.goals_here)
        has_all_goals = len(self.goals_here) == self.all_goals
        for event_index, (visit_order, route, cost, settles_place) in events:
            place = route[-1]
            if event_index >= budget:
                yield place, cost, route, visit_order, "halt"
                return
            if place in pending_goals:
                yield place, cost, route, visit_order, "goal"
                pending_goals.remove(place)
                if has_all_goals and not pending_goals:
                    return
            if settles_place and place in exits:
                yield place, cost, route, visit_order, "exit"


def _search_bucket(
    schema: pa.Schema, slack: float, budget: float, visits: pa.Table, shared: pa.Table
) -> pa.Table:
    estimates: dict[str, dict[str, float]] = defaultdict(dict)
    if "guide" in shared.column_names:
        estimate_rows = shared.filter(shared["guide"].is_valid())
        shared = shared.filter(shared["guide"].is_null())
        for guide, place, estimate in iter_row_tuples(
            estimate_rows, "guide", "place", "estimate"
        ):
            estimates[guide][place] = estimate
    adjacency, exits = parse_region_graph(shared)

    region, rows = visits["region"][0].as_py(), []
    for (start, guide), visit in _parse_visits(visits).items():
        heuristic = None if guide is None else estimates[guide]
        if len(visit.entering) == 1 and not slack:
            events = _search_from_single_entry(
                visit.entering[0], adjacency, heuristic, visit.goals_here, exits, budget
            )
        else:
            events = enumerate(
                _search_in_visit_order(
                    visit.entering, adjacency, heuristic, visit.goals_here, slack
                )
            )
        rows += [
            ((start, guide), visit.all_goals, region, *result)
            for result in visit.report(events, exits, budget)
        ]
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(schema)))


def _parse_visits(table: pa.Table) -> dict[tuple[str, str | None], _RegionVisit]:
    visits: dict[tuple[str, str | None], _RegionVisit] = defaultdict(_RegionVisit)
    table = table.flatten()
    goals = table.filter(table["route"].is_null())
    candidates = table.filter(table["route"].is_valid())
    for start, guide, place in iter_row_tuples(
        goals, "search.start", "search.guide", "place"
    ):
        visits[start, guide].goals_here.add(place)
    priority_keys = pa.Table.from_struct_array(
        pc.list_flatten(candidates["turn"].combine_chunks())
    )
    visit_orders = _unflatten(
        candidates["turn"], iter_row_tuples(priority_keys, *priority_keys.column_names)
    )
    routes = _unflatten(
        candidates["route"],
        iter(pc.list_flatten(candidates["route"]).to_numpy().tolist()),
    )
    candidate_rows = iter_row_tuples(
        candidates, "search.start", "search.guide", "cost", "goals"
    )
    for (start, guide, cost, goal_count), visit_order, route in zip(
        candidate_rows, visit_orders, routes, strict=True
    ):
        visit = visits[start, guide]
        visit.entering.append((visit_order, route, cost, True))
        visit.all_goals = goal_count
    return visits


def _unflatten(lists: pa.ChunkedArray, items: Iterator) -> list[tuple]:
    """Split ``items`` into tuples whose lengths match the entries of ``lists``."""
    return [
        tuple(itertools.islice(items, length))
        for length in pc.list_value_length(lists).to_numpy().tolist()
    ]


def _search_from_single_entry(
    entry: SearchEvent,
    adjacency: AdjacencyList,
    heuristic: Mapping[str, float] | None,
    goals: set[str],
    exits: set[str],
    budget: float,
) -> Iterator[tuple[int, SearchEvent]]:
    """Yield the indexed goal, exit and over-budget events of ``_search_in_visit_order`` for a single incoming route.

    With a single entry, plain best-first search already settles places in visit order. The heap therefore
    holds only priority keys, and visit order is computed only for the few routes that are emitted. The search
    stops at the region's last goal or exit.
    """
    visit_order, entry_route, cost, _ = entry
    frontier: list[PriorityKey] = [(cost, cost, entry_route[-1])]
    settled: dict[str, PriorityKey] = {}
    cost_bounds: dict[str, float] = {}
    # Best route to each frontier place, excluding the place itself.
    route_prefixes = {entry_route[-1]: entry_route[:-1]}
    remaining_targets = len(exits) + len(goals - exits)
    while frontier and remaining_targets:
        _, cost, place = key = heapq.heappop(frontier)
        if place in settled:
            continue
        settled[place], cost_bounds[place], route = (
            key,
            -math.inf,
            route_prefixes.pop(place) + (place,),
        )
        if place in goals or place in exits or len(settled) > budget:
            keys = [*visit_order, *map(settled.get, route[len(entry_route) :])]
            yield len(settled) - 1, (_compute_visit_order(keys), route, cost, True)
            remaining_targets -= 1
        for neighbour, weight in adjacency.get(place, ()):
            new_cost = cost + weight
            cost_bound = cost_bounds.get(neighbour)
            if cost_bound is None or new_cost < cost_bound:
                cost_bounds[neighbour], route_prefixes[neighbour] = new_cost, route
                priority = (
                    new_cost
                    if heuristic is None
                    else new_cost + heuristic.get(neighbour, math.inf)
                )
                heapq.heappush(frontier, (priority, new_cost, neighbour))
            elif new_cost == cost_bound and route + (neighbour,) < route_prefixes[
                neighbour
            ] + (neighbour,):
                route_prefixes[neighbour] = route


def _compute_visit_order(keys: Sequence[PriorityKey]) -> VisitOrder:
    suffix_maxima: list[PriorityKey] = []
    for key in reversed(keys):
        if not suffix_maxima or key > suffix_maxima[-1]:
            suffix_maxima.append(key)
    return tuple(reversed(suffix_maxima))


def _search_in_visit_order(
    frontier: list[SearchEvent],
    adjacency: AdjacencyList,
    heuristic: Mapping[str, float] | None,
    goals: set[str],
    slack: float,
) -> Iterator[SearchEvent]:
    """Yield the first route to each place in a region, in visit order.

    With ``slack``, a route to a goal is also emitted early, without settling the goal, as soon as its cost
    is proven to be within the slack of the minimum.
    """
    heapq.heapify(frontier)
    # Upper bound on cost per place; costlier routes are pruned. Settled places use -inf to reject all routes.
    cost_bounds: dict[str, float] = {}
    while frontier:
        visit_order, route, cost, settles_place = event = heapq.heappop(frontier)
        if cost_bounds.get(route[-1]) == -math.inf:
            continue
        yield event
        if not settles_place:
            continue
        cost_bounds[route[-1]] = -math.inf
        for neighbour, weight in adjacency.get(route[-1], ()):
            new_cost = cost + weight
            if new_cost <= cost_bounds.get(neighbour, new_cost):
                cost_bounds[neighbour], new_route = new_cost, (*route, neighbour)
                priority = (
                    new_cost
                    if heuristic is None
                    else new_cost + heuristic.get(neighbour, math.inf)
                )
                heapq.heappush(
                    frontier,
                    (
                        _extend_visit_order(
                            visit_order, (priority, new_cost, neighbour)
                        ),
                        new_route,
                        new_cost,
                        True,
                    ),
                )
                if slack and heuristic is None and neighbour in goals:
                    early_visit_order = _extend_visit_order(
                        visit_order, (new_cost / (1 + slack), new_cost, neighbour)
                    )
                    heapq.heappush(
                        frontier, (early_visit_order, new_route, new_cost, False)
                    )


def _extend_visit_order(visit_order: VisitOrder, key: PriorityKey) -> VisitOrder:
    while visit_order and visit_order[-1] <= key:
        visit_order = visit_order[:-1]
    return (*visit_order, key)
