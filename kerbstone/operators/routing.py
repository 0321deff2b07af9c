"""Batch route finding with least-cost and heuristic-guided (A*) search."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.operators.joins import salted_lookup
from kerbstone.operators.regions import RegionalNetwork
from kerbstone.operators.search import RegionalSearch
from kerbstone.runtime import (
    run_in_parallel,
    materialize,
    materialize_with_count,
    union_all,
)

# Maximum places a search may settle per region on its first attempt. Most trips are short and need no
# retry, so they avoid fully exploring regions they barely enter. This value does not affect results.
LOCAL_BUDGET = 1024

_PAIR = ["search", "place"]


def find_routes(
    network: RegionalNetwork,
    requests: DataFrame,
    estimates: DataFrame | None = None,
    slack: float = 0.0,
) -> DataFrame:
    """Return ``route`` and ``total_cost`` for each distinct, reachable ``(start_place, goal_place, guided)``.

    Guided rows use ``estimates``, a table of ``goal``, ``place`` and ``estimate`` in which missing values count
    as infinite. Unguided rows get the least-cost route and share one search per start. With ``slack``, they
    accept the first route proven to cost at most ``1 + slack`` times the minimum. Tie-breaking then no longer
    matters, so pairs whose goal is requested more often than their start share one backward search from the goal.
    """
    if estimates is not None:
        valid_estimates = estimates.filter(
            "estimate IS NOT NULL AND NOT isnan(estimate)"
        )
        region_estimates = network.cover(
            valid_estimates.selectExpr("goal AS guide", "place", "estimate")
        )
        estimates = (
            materialize(region_estimates) if network.has_crossings else region_estimates
        )
    search_key_expr = (
        "struct(start_place AS start, if(guided, goal_place, NULL) AS guide) AS search"
    )
    pairs = requests.selectExpr(search_key_expr, "goal_place AS place").distinct()
    if not slack:
        return _to_routes(_run_searches(network, pairs, estimates, slack))

    pairs = _with_search_direction(materialize(pairs))
    forward, backward = run_in_parallel(
        pairs.sparkSession,
        lambda: _run_searches(
            network, pairs.filter("NOT is_backward").select(_PAIR), estimates, slack
        ),
        lambda: _run_searches(
            network.reversed(), _reverse_pairs(pairs.filter("is_backward")), None, slack
        ),
    )
    return _to_routes(forward).unionByName(
        _to_routes(_reverse_pairs(backward, "reverse(route) AS route", "cost"))
    )


def _run_searches(
    network: RegionalNetwork,
    pairs: DataFrame,
    estimates: DataFrame | None,
    slack: float,
) -> DataFrame:
    """Search within ``LOCAL_BUDGET``, then retry without a budget for unresolved pairs that may be reachable."""
    local_results, unresolved = RegionalSearch(
        network, estimates, slack, LOCAL_BUDGET
    ).run(pairs)
    results = [local_results]
    if unresolved is not None:
        unresolved, unresolved_count = materialize_with_count(
            _drop_unreachable_pairs(network, unresolved)
        )
        if unresolved_count:
            results.append(
                RegionalSearch(network, estimates, slack).run(unresolved).arrivals
            )
    return union_all(df.select(*_PAIR, "route", "cost") for df in results)


def _to_routes(search_results: DataFrame) -> DataFrame:
    return search_results.selectExpr(
        "search.start AS start_place",
        "place AS goal_place",
        "search.guide IS NOT NULL AS guided",
        "route",
        "cost AS total_cost",
    )


def _reverse_pairs(pairs: DataFrame, *extra_exprs: str) -> DataFrame:
    """Convert each pair to an unguided search from its goal to its start."""
    return pairs.selectExpr(
        "struct(place AS start, string(NULL) AS guide) AS search",
        "search.start AS place",
        *extra_exprs,
    )


def _drop_unreachable_pairs(network: RegionalNetwork, pairs: DataFrame) -> DataFrame:
    """Drop pairs whose backward search exhausts its frontier without reaching the start.

    A forward search would have to traverse the whole network to prove that an isolated goal is unreachable.
    """
    backward_result = RegionalSearch(network.reversed(), budget=LOCAL_BUDGET).run(
        _reverse_pairs(pairs).distinct()
    )
    candidate_pairs = union_all(
        df.select(_PAIR) for df in backward_result if df is not None
    )
    return (
        _reverse_pairs(pairs, "struct(search, place) AS forward")
        .join(candidate_pairs, _PAIR, "left_semi")
        .select("forward.*")
    )


def _with_search_direction(pairs: DataFrame) -> DataFrame:
    """Add ``is_backward``, which is true for unguided pairs whose goal appears in more pairs than their start."""
    with_counts = pairs
    for join_key, count_col in (("place", "to_goal"), ("search", "from_start")):
        with_counts = salted_lookup(
            with_counts,
            pairs.groupBy(join_key).agg(F.count("*").alias(count_col)),
            [join_key],
            _PAIR,
        )
    return materialize(
        with_counts.selectExpr(
            *_PAIR, "search.guide IS NULL AND to_goal > from_start AS is_backward"
        )
    )
