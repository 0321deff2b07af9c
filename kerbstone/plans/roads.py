"""Jobs that build, update and audit the road network and its heuristic estimates."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbstone.operators import arcs, cost_trees, estimates, regions
from kerbstone.plans.inputs import parse_road_lines, read_estimates, read_road_map
from kerbstone.runtime import run_in_parallel
from kerbstone.sources.tables import Outputs

ARC_KEY = ("src", "dst")


def road_arcs(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the road map as an edge list with one row per directed arc, the input format for all route searches.

    Entries that lack a neighbour or a finite, positive weight are written to ``unusable_entries`` with a reason.
    """
    parsed = arcs.arcs_from_adjacency(read_road_map(spark, data_dir))
    return Outputs(spark, output_dir).write_all(
        arcs=parsed.arcs, unusable_entries=parsed.rejected
    )["arcs"]


def arcs_from_lines(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Parse manually entered road lines into arcs in both directions, each with its latest source line.

    Lines that do not parse as two known places and a positive cost are written to ``invalid_lines`` with a reason.
    """
    parsed = parse_road_lines(spark, data_dir, read_road_map(spark, data_dir))
    Outputs(spark, output_dir).write("invalid_lines", parsed.rejected)
    return parsed.arcs


def merge_road_updates(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert the road lines into the stored arc table and return the changes.

    The first run in an output directory initializes the table from the road map; later runs merge into the
    existing table. Only inserted and updated arcs are written, and they are committed atomically.
    """
    outputs = Outputs(spark, output_dir)
    road_map = read_road_map(spark, data_dir)
    arc_table = outputs.table("arcs", ARC_KEY)
    parsed = parse_road_lines(spark, data_dir, road_map)

    def upsert_arcs() -> DataFrame:
        if not arc_table.folders():
            arc_table.replace(outputs.run_id, arcs.arcs_from_adjacency(road_map).arcs)
        changes = outputs.write(
            "changes", arcs.merge_arcs(arc_table.read(), parsed.arcs)
        )
        arc_table.append(
            outputs.run_id,
            changes.filter("change IN ('inserted', 'updated')").select(
                *ARC_KEY, "weight"
            ),
        )
        return changes

    return run_in_parallel(
        spark, upsert_arcs, lambda: outputs.write("invalid_lines", parsed.rejected)
    )[0]


def list_places(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each place in the network with its in-degree, out-degree and whether it can be queried."""
    road_map = read_road_map(spark, data_dir)
    return arcs.list_places(arcs.arcs_from_adjacency(road_map).arcs, road_map)


def road_components(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each place with its connected component and the component's size.

    Arc direction is ignored, and each component is identified by its lexicographically smallest place name.
    """
    road_map = read_road_map(spark, data_dir)
    return regions.connected_components(
        arcs.arcs_from_adjacency(road_map).arcs, road_map
    )


def estimate_table(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Write the valid heuristic estimates, each checked for consistency against its successors' estimates."""
    checked_estimates = estimates.check_consistency(
        read_estimates(spark, data_dir), _read_road_map_arcs(spark, data_dir)
    )
    return Outputs(spark, output_dir).write("estimates", checked_estimates)


def estimate_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Check each goal's heuristic for admissibility by comparing its estimates with shortest-path costs.

    ``is_admissible`` is true if none of the goal's estimates exceeds the true cost.
    """
    return estimates.audit_admissibility(
        read_estimates(spark, data_dir), _read_road_map_arcs(spark, data_dir)
    )


def costs_to_goals(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Compute the shortest-path cost and next hop from every place to each reachable goal.

    Goals are read from ``goal_estimates``, and the output table is a drop-in replacement for that table.
    """
    costs = cost_trees.costs_to_goals(
        _read_road_map_arcs(spark, data_dir), read_estimates(spark, data_dir)
    )
    stored_estimates = Outputs(spark, output_dir).write(
        "estimates", costs.withColumnRenamed("remaining_cost", "estimate")
    )
    return stored_estimates.withColumnRenamed("estimate", "remaining_cost")


def _read_road_map_arcs(spark: SparkSession, data_dir: str) -> DataFrame:
    return arcs.arcs_from_adjacency(read_road_map(spark, data_dir)).arcs
