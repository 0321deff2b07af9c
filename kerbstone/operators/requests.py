"""Clean and validate route requests, and join search results back to them."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions import text
from kerbstone.operators.arcs import flag_known_places
from kerbstone.operators.joins import salted_lookup
from kerbstone.operators.regions import RegionalNetwork
from kerbstone.operators.routing import find_routes
from kerbstone.runtime import materialize

# Display strings for routes.
ROUTE_SEPARATOR = " -> "
NO_ROUTE_MESSAGE = "No path found."

ENDPOINT_COLUMNS = ["start_place", "goal_place"]


def validate_requests(
    requests: DataFrame, places: DataFrame, estimates: DataFrame | None = None
) -> DataFrame:
    """Return one row per ``request_id`` with trimmed endpoints and a ``status``: ``valid``, or which endpoint is unknown.

    If ``estimates`` is given, also add a ``has_estimates`` flag for the goal.
    """
    cleaned = materialize(
        requests.select(
            "request_id",
            *[text.strip(column).alias(column) for column in ENDPOINT_COLUMNS],
        ).distinct()
    )
    flagged = flag_known_places(
        flag_known_places(cleaned, "start_place", places, "knows_start"),
        "goal_place",
        places,
        "knows_goal",
    )
    status_expr = """CASE
      WHEN knows_start AND knows_goal THEN 'valid'
      WHEN knows_start THEN 'unknown_goal'
      WHEN knows_goal THEN 'unknown_start'
      ELSE 'unknown_both'
    END AS status"""
    validated = flagged.selectExpr("request_id", *ENDPOINT_COLUMNS, status_expr)
    if estimates is None:
        return validated
    goals_with_estimates = materialize(estimates.selectExpr("goal AS place").distinct())
    return flag_known_places(
        validated, "goal_place", goals_with_estimates, "has_estimates"
    )


def find_least_cost_routes(
    requests: DataFrame, network: RegionalNetwork, slack: float = 0.0
) -> DataFrame:
    """Find the least-cost route, or one within ``slack`` of it, for each validated request.

    Each result has a ``status`` (``ok``, ``invalid`` or ``unreachable``), a ``route`` and a ``total_cost``.
    """
    routes = find_routes(
        network, _select_search_pairs(requests, guided=False), slack=slack
    )
    return _join_route_result(requests, routes, guided=False).select(
        "request_id", *ENDPOINT_COLUMNS, "answer.*"
    )


def find_guided_routes(
    requests: DataFrame, network: RegionalNetwork, estimates: DataFrame
) -> DataFrame:
    """Route validated requests with guided (A*) search. Goals without estimates get the status ``no_heuristic``."""
    routes = find_routes(
        network, _select_search_pairs(requests, guided=True), estimates
    )
    return _join_route_result(requests, routes, guided=True).select(
        "request_id", *ENDPOINT_COLUMNS, "answer.*"
    )


def find_least_cost_and_guided_routes(
    requests: DataFrame, network: RegionalNetwork, estimates: DataFrame
) -> DataFrame:
    """Compute the ``least_`` and ``guided_`` result columns in a single run, plus the ``gap`` between their costs."""
    search_pairs = _select_search_pairs(requests, guided=False).unionByName(
        _select_search_pairs(requests, guided=True)
    )
    routes = find_routes(network, search_pairs, estimates)
    with_least_cost = _join_route_result(requests, routes, guided=False, name="least")
    return _join_route_result(
        with_least_cost, routes, guided=True, name="guided"
    ).selectExpr(
        "request_id",
        *ENDPOINT_COLUMNS,
        *[
            f"{name}.{field} AS {name}_{field}"
            for name in ("least", "guided")
            for field in ("status", "route")
        ],
        "least.total_cost AS least_cost",
        "guided.total_cost AS guided_cost",
        "if(guided.status = 'ok', guided.total_cost - least.total_cost, NULL) AS gap",
    )


def format_route(route_col: str, default: str | None = None) -> Column:
    """Format a route as ``A -> B -> C``, falling back to ``default`` if it is null."""
    return F.coalesce(F.array_join(route_col, ROUTE_SEPARATOR), F.lit(default))


def compute_arc_load(route_results: DataFrame) -> DataFrame:
    """Count the requests and distinct start/goal pairs routed over each arc."""
    route_counts = route_results.filter("size(route) > 1").groupBy("route").count()
    route_steps = route_counts.selectExpr(
        "route", "count", "posexplode(slice(route, 2, size(route))) AS (step, dst)"
    )
    return route_steps.groupBy(F.expr("route[step] AS src"), "dst").agg(
        F.sum("count").alias("n_requests"), F.count("*").alias("n_pairs")
    )


def _select_search_pairs(requests: DataFrame, guided: bool) -> DataFrame:
    valid_requests = requests.filter("status = 'valid'")
    return (
        valid_requests.filter("has_estimates") if guided else valid_requests
    ).select(*ENDPOINT_COLUMNS, F.lit(guided).alias("guided"))


def _join_route_result(
    requests: DataFrame, routes: DataFrame, guided: bool, name: str = "answer"
) -> DataFrame:
    status_expr = f"""CASE
      WHEN status != 'valid' THEN 'invalid'
      WHEN {"NOT has_estimates" if guided else "false"} THEN 'no_heuristic'
      WHEN route IS NULL THEN 'unreachable'
      ELSE 'ok'
    END"""
    total_cost_expr = f"if({status_expr} = 'unreachable', double('inf'), total_cost)"
    joined = salted_lookup(
        requests,
        routes.filter(F.col("guided") == guided).drop("guided"),
        ENDPOINT_COLUMNS,
        ["request_id"],
    )
    return joined.selectExpr(
        *requests.columns,
        f"struct({status_expr} AS status, route, {total_cost_expr} AS total_cost) AS {name}",
    )
