"""Batch jobs for processing route requests."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.operators import requests
from kerbstone.operators.arcs import arcs_from_adjacency, merge_arcs, enumerate_routes
from kerbstone.operators.regions import RegionalNetwork
from kerbstone.operators.requests import (
    ENDPOINT_COLUMNS,
    NO_ROUTE_MESSAGE,
    format_route,
)
from kerbstone.plans.inputs import parse_road_lines, read_estimates, read_road_map
from kerbstone.runtime import run_in_parallel, materialize
from kerbstone.sources.tables import Outputs, read_table

# Maximum fraction by which an approximate route's cost may exceed the optimum.
APPROXIMATE_SLACK = 0.1


def validate_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Check that both endpoints of each request exist in the road map after trimming whitespace.

    ``status`` is ``valid`` or identifies which endpoints are unknown. The output is partitioned by ``status``.
    """
    validated = _read_validated_requests(
        spark, data_dir, read_road_map(spark, data_dir), read_estimates(spark, data_dir)
    )
    return Outputs(spark, output_dir).write(
        "requests", validated, partition_by=["status"]
    )


def expand_routes(spark: SparkSession, data_dir: str, max_hops: int = 3) -> DataFrame:
    """Enumerate all acyclic routes of up to ``max_hops`` arcs from the start places of valid requests."""
    road_map = read_road_map(spark, data_dir)
    starts = (
        _read_validated_requests(spark, data_dir, road_map)
        .filter("status = 'valid'")
        .select("start_place")
        .distinct()
    )
    starts, arcs = run_in_parallel(
        spark,
        lambda: materialize(starts),
        lambda: materialize(arcs_from_adjacency(road_map).arcs),
    )
    return enumerate_routes(starts, arcs, max_hops)


def least_cost_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the least-cost route and its total cost for each request.

    ``status`` is ``ok``, ``invalid`` (unknown endpoint) or ``unreachable`` (infinite cost). Ties are broken by
    the lexicographic order of the routes' place lists.
    """
    return requests.find_least_cost_routes(*_load_routing_inputs(spark, data_dir)).drop(
        *ENDPOINT_COLUMNS
    )


def approx_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return a route within 10% of the optimal cost for each request, allowing the search to stop early.

    Long trips to the same goal also share a search. Statuses are exact, as in ``least_cost_routes``.
    """
    return requests.find_least_cost_routes(
        *_load_routing_inputs(spark, data_dir), slack=APPROXIMATE_SLACK
    ).drop(*ENDPOINT_COLUMNS)


def guided_routes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the A* route for each request, using the stored estimates as the heuristic.

    An inadmissible heuristic can produce suboptimal routes. Requests whose goal has no estimates get the
    status ``no_heuristic``.
    """
    estimates = read_estimates(spark, data_dir)
    return requests.find_guided_routes(
        *_load_routing_inputs(spark, data_dir, estimates), estimates
    ).drop(*ENDPOINT_COLUMNS)


def answer_route_requests(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Publish the least-cost and A* routes for each request as human-readable text."""
    raw_requests = read_table(spark, data_dir, "route_requests")
    return publish_route_results(
        read_road_map(spark, data_dir),
        read_estimates(spark, data_dir),
        raw_requests,
        output_dir,
    )


def publish_route_results(
    road_map: DataFrame,
    estimates: DataFrame,
    raw_requests: DataFrame,
    output_dir: str | None = None,
) -> DataFrame:
    """Write and return the least-cost and A* routes. Also write the available places and rejected records."""
    outputs = Outputs(road_map.sparkSession, output_dir)
    parsed = arcs_from_adjacency(road_map)
    validated, network = _prepare_routing_inputs(
        requests.validate_requests(raw_requests, road_map, estimates), parsed.arcs
    )
    routes = requests.find_least_cost_and_guided_routes(validated, network, estimates)
    results = routes.withColumn("is_valid", F.col("least_status") != "invalid")
    formatted_routes = {
        name: F.when(F.col("is_valid"), format_route(name, NO_ROUTE_MESSAGE))
        for name in ("least_route", "guided_route")
    }
    columns = [
        "request_id",
        "is_valid",
        "least_route",
        "least_cost",
        "guided_route",
        "guided_cost",
    ]
    written = outputs.write_all(
        answers=results.withColumns(formatted_routes).select(columns),
        places=road_map.select("place"),
        unusable_entries=parsed.rejected,
        invalid_requests=validated.filter("status != 'valid'"),
    )
    return written["answers"]


def typed_network_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find least-cost routes using only manually entered roads. The road map only supplies valid place names."""
    outputs = Outputs(spark, output_dir)
    road_map = read_road_map(spark, data_dir)
    parsed = parse_road_lines(spark, data_dir, road_map)
    results = requests.find_least_cost_routes(
        *_prepare_routing_inputs(
            _read_validated_requests(spark, data_dir, road_map), parsed.arcs
        )
    )
    return outputs.write_all(
        answers=_format_results(results),
        arcs=parsed.arcs,
        invalid_lines=parsed.rejected,
    )["answers"]


def typed_network_guided_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Find A* routes using only manually entered roads. The road map only supplies valid place names."""
    outputs = Outputs(spark, output_dir)
    road_map = read_road_map(spark, data_dir)
    parsed = parse_road_lines(spark, data_dir, road_map)
    estimates = read_estimates(spark, data_dir)
    results = requests.find_guided_routes(
        *_prepare_routing_inputs(
            _read_validated_requests(spark, data_dir, road_map, estimates), parsed.arcs
        ),
        estimates,
    )
    return outputs.write_all(
        answers=_format_results(results), invalid_lines=parsed.rejected
    )["answers"]


def compare_routes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compare A* and least-cost routes per goal to measure the extra cost caused by poor heuristic estimates.

    Only requests for which both searches find a route are counted. Per-request cost gaps are written to ``answers``.
    """
    estimates = read_estimates(spark, data_dir)
    results = requests.find_least_cost_and_guided_routes(
        *_load_routing_inputs(spark, data_dir, estimates), estimates
    )
    routed_requests = (
        Outputs(spark, output_dir)
        .write("answers", results)
        .filter("guided_status = 'ok'")
    )
    return routed_requests.groupBy("goal_place").agg(
        F.expr("count(*) AS n_requests"),
        F.expr("count_if(gap > 0) AS n_dearer"),
        F.expr("count_if(guided_route != least_route) AS n_other_route"),
        F.expr("sum(least_cost) AS total_least_cost"),
        F.expr("sum(guided_cost) AS total_guided_cost"),
        F.expr("max(gap) AS max_gap"),
    )


def reroute_after_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Recompute routes affected by manually entered road updates and upsert the changed results.

    Returns one row per request whose route or cost changed. A request is recomputed only if its start region has
    a changed arc or an outgoing arc to another region.
    """
    outputs = Outputs(spark, output_dir)
    road_map = read_road_map(spark, data_dir)
    old_arcs = arcs_from_adjacency(road_map).arcs
    valid_requests, merged_arcs = run_in_parallel(
        spark,
        lambda: materialize(
            _read_validated_requests(spark, data_dir, road_map).filter(
                "status = 'valid'"
            )
        ),
        lambda: materialize(
            merge_arcs(old_arcs, parse_road_lines(spark, data_dir, road_map).arcs)
        ),
    )

    def recompute_routes() -> DataFrame:
        network = RegionalNetwork.build(merged_arcs)
        updated_places = merged_arcs.filter(
            "change IN ('inserted', 'updated')"
        ).selectExpr("src AS place")
        candidate_requests = network.may_reach(
            valid_requests.withColumn("place", F.col("start_place")), updated_places
        )
        return requests.find_least_cost_routes(materialize(candidate_requests), network)

    old_results, new_results = run_in_parallel(
        spark,
        lambda: outputs.write(
            "answers",
            requests.find_least_cost_routes(
                valid_requests, RegionalNetwork.build(old_arcs)
            ),
        ),
        recompute_routes,
    )
    baseline = old_results.selectExpr(
        "request_id", "route AS old_route", "total_cost AS old_cost"
    )
    changed = materialize(
        new_results.join(baseline, "request_id").filter(
            "NOT (route <=> old_route AND total_cost = old_cost)"
        )
    )
    outputs.table("answers", ["request_id"]).append(
        outputs.run_id, changed.select(old_results.columns)
    )
    change_expr = """CASE
      WHEN old_route IS NULL THEN 'connected'
      WHEN total_cost < old_cost THEN 'cheaper'
      WHEN total_cost > old_cost THEN 'dearer'
      ELSE 'same_cost'
    END AS change"""
    return changed.selectExpr(
        "request_id",
        "old_route",
        "old_cost",
        "route AS new_route",
        "total_cost AS new_cost",
        change_expr,
    )


def road_load(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count requests and distinct start-goal pairs per arc, assuming each request takes its least-cost route."""
    return requests.compute_arc_load(
        requests.find_least_cost_routes(*_load_routing_inputs(spark, data_dir))
    )


def _read_validated_requests(
    spark: SparkSession,
    data_dir: str,
    road_map: DataFrame,
    estimates: DataFrame | None = None,
) -> DataFrame:
    return requests.validate_requests(
        read_table(spark, data_dir, "route_requests"), road_map, estimates
    )


def _prepare_routing_inputs(
    validated: DataFrame, arcs: DataFrame
) -> tuple[DataFrame, RegionalNetwork]:
    """Materialize the requests and build the regional network in parallel, since they are independent."""
    return run_in_parallel(
        arcs.sparkSession,
        lambda: materialize(validated),
        lambda: RegionalNetwork.build(arcs),
    )


def _load_routing_inputs(
    spark: SparkSession, data_dir: str, estimates: DataFrame | None = None
) -> tuple[DataFrame, RegionalNetwork]:
    road_map = read_road_map(spark, data_dir)
    return _prepare_routing_inputs(
        _read_validated_requests(spark, data_dir, road_map, estimates),
        arcs_from_adjacency(road_map).arcs,
    )


def _format_results(answers: DataFrame) -> DataFrame:
    return answers.withColumn("route", format_route("route")).drop(*ENDPOINT_COLUMNS)
