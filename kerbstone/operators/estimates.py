"""Heuristic cost-to-goal estimates, ``(goal, place, estimate)``, with consistency and admissibility checks."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.operators.cost_trees import costs_to_goals
from kerbstone.operators.joins import salted_lookup
from kerbstone.runtime import materialize

# Spark sorts NaN above infinity, so this is false for NaN too.
_IS_FINITE = "abs(estimate) < double('inf')"


def estimates_from_maps(
    goals: DataFrame, goal_col: str = "goal", estimates_col: str = "estimates"
) -> DataFrame:
    """Explode each goal's place-to-estimate map into ``(goal, place, estimate)`` rows."""
    return goals.select(
        F.col(goal_col).alias("goal"),
        F.explode(estimates_col).alias("place", "estimate"),
    )


def check_consistency(estimates: DataFrame, arcs: DataFrame) -> DataFrame:
    """Return each finite estimate ``h`` with ``best_via_neighbor`` and ``is_consistent``.

    ``best_via_neighbor`` is the minimum of arc weight plus neighbor estimate over the outgoing arcs.
    An estimate is consistent if it is at most that value, or 0 at the goal itself.
    """
    finite = estimates.filter(_IS_FINITE).selectExpr("goal", "place", "estimate AS h")
    neighbor_estimates = finite.selectExpr("goal", "place AS dst", "h AS onward_h")
    outgoing_arcs = materialize(
        finite.join(arcs.selectExpr("src AS place", "dst", "weight"), "place", "left")
    )
    return (
        salted_lookup(outgoing_arcs, neighbor_estimates, ["goal", "dst"], ["place"])
        .groupBy("goal", "place", "h")
        .agg(
            F.expr(
                "coalesce(min(weight + onward_h), double('inf')) AS best_via_neighbor"
            )
        )
        .withColumn(
            "is_consistent", F.expr("if(place = goal, h = 0, h <= best_via_neighbor)")
        )
    )


def audit_admissibility(estimates: DataFrame, arcs: DataFrame) -> DataFrame:
    """Count the estimates that exceed the true cost for each goal. The heuristic is admissible if none do."""
    true_costs = costs_to_goals(arcs, estimates.select("goal"))
    comparison = estimates.join(true_costs, ["goal", "place"], "left").selectExpr(
        "goal",
        f"{_IS_FINITE} AS is_finite",
        "remaining_cost",
        f"if({_IS_FINITE}, estimate - remaining_cost, NULL) AS excess",
    )
    return comparison.groupBy("goal").agg(
        F.expr("count_if(is_finite) AS n_estimates"),
        F.expr("count_if(is_finite AND remaining_cost IS NULL) AS n_unreachable"),
        F.expr("count_if(excess > 0) AS n_too_high"),
        F.expr("greatest(max(excess), 0) AS max_excess"),
        F.expr("count_if(excess > 0) = 0 AS is_admissible"),
    )
