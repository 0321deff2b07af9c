"""Build and query tables of directed graph arcs (edges) with columns ``(src, dst, weight)``."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions import text
from kerbstone.operators.joins import salted_lookup
from kerbstone.runtime import materialize, union_all

BOTH_DIRECTIONS = "inline(array(struct(src, dst), struct(dst AS src, src AS dst)))"


class ParsedArcs(NamedTuple):
    """The valid arcs parsed from an input, and the rejected entries, each with a ``reason``."""

    arcs: DataFrame
    rejected: DataFrame


def arcs_from_adjacency(
    places: DataFrame, place: str = "place", neighbors: str = "neighbors"
) -> ParsedArcs:
    """Flatten adjacency lists, given as arrays of ``(neighbor, weight)`` or as maps.

    A valid entry has a neighbour and a finite, positive weight. Arcs are deduplicated, keeping the last valid entry.
    """
    is_map = dict(places.dtypes)[neighbors].startswith("map")
    adjacency_list = F.map_entries(neighbors) if is_map else F.col(neighbors)
    entries = places.select(
        F.col(place).alias("src"),
        F.posexplode(
            adjacency_list.cast("array<struct<dst: string, weight: double>>")
        ).alias("position", "entry"),
    ).selectExpr(
        "src",
        "position",
        "entry.dst",
        "entry.weight",
        """CASE
          WHEN entry.dst IS NULL THEN 'no_neighbor'
          WHEN entry.weight IS NULL OR isnan(entry.weight) THEN 'missing_weight'
          WHEN entry.weight <= 0 THEN 'weight_not_positive'
          WHEN entry.weight = double('inf') THEN 'infinite_weight'
        END AS reason""",
    )
    arcs = (
        entries.filter("reason IS NULL")
        .groupBy("src", "dst")
        .agg(F.max_by("weight", "position").alias("weight"))
    )
    return ParsedArcs(arcs, entries.filter("reason IS NOT NULL"))


def flag_known_places(
    df: DataFrame, column: str, places: DataFrame, flag: str
) -> DataFrame:
    """Add a boolean ``flag`` column that is true when ``column`` matches ``places.place``, which must be unique."""
    lookup = places.select(F.col("place").alias(column), F.lit(True).alias(flag))
    return salted_lookup(df, lookup, [column], df.columns).select(
        *df.columns, F.col(flag).isNotNull().alias(flag)
    )


def arcs_from_lines(lines: DataFrame, places: DataFrame) -> ParsedArcs:
    """Parse ``line_text`` of the form ``place place cost`` into arcs in both directions.

    Arcs are deduplicated, keeping the weight and line number of the valid line with the highest ``line_no``.
    """
    parsed = lines.withColumn("fields", text.fields("line_text")).selectExpr(
        "*",
        "get(fields, 0) AS src",
        "get(fields, 1) AS dst",
        "if(get(fields, 2) RLIKE '^[0-9]+([.][0-9]+)?$', try_cast(get(fields, 2) AS double), NULL) AS weight",
    )
    reason = """CASE
      WHEN line_text IS NULL THEN 'no_text'
      WHEN size(fields) != 3 THEN 'not_three_fields'
      WHEN NOT (knows_src AND knows_dst) THEN 'unknown_place'
      WHEN weight IS NULL OR weight IN (0, double('inf')) THEN 'bad_cost'
    END AS reason"""
    flagged = flag_known_places(
        flag_known_places(parsed, "src", places, "knows_src"),
        "dst",
        places,
        "knows_dst",
    )
    validated = flagged.selectExpr("*", reason)
    arcs = (
        validated.filter("reason IS NULL")
        .selectExpr(BOTH_DIRECTIONS, "weight", "line_no")
        .groupBy("src", "dst")
        .agg(
            F.max_by("weight", "line_no").alias("weight"),
            F.max("line_no").alias("line_no"),
        )
    )
    return ParsedArcs(
        arcs, validated.filter("reason IS NOT NULL").select(*lines.columns, "reason")
    )


def merge_arcs(existing: DataFrame, updates: DataFrame) -> DataFrame:
    """Upsert ``updates`` into ``existing``, returning every arc with its ``weight``, ``old_weight`` and ``change`` type."""
    old = existing.selectExpr("src", "dst", "weight AS old_weight")
    new = updates.selectExpr("src", "dst", "weight AS new_weight")
    return old.join(new, ["src", "dst"], "full").selectExpr(
        "src",
        "dst",
        "coalesce(new_weight, old_weight) AS weight",
        "old_weight",
        """CASE
          WHEN old_weight IS NULL THEN 'inserted'
          WHEN new_weight IS NULL THEN 'untouched'
          WHEN new_weight = old_weight THEN 'confirmed'
          ELSE 'updated'
        END AS change""",
    )


def reverse_arcs(arcs: DataFrame) -> DataFrame:
    return arcs.selectExpr("dst AS src", "src AS dst", "weight")


def list_places(arcs: DataFrame, places: DataFrame) -> DataFrame:
    """Return all listed places and arc endpoints, with ``is_listed``, ``out_degree`` and ``in_degree``."""
    endpoints = arcs.selectExpr("stack(2, src, 'out', dst, 'in') AS (place, mention)")
    occurrences = endpoints.unionByName(
        places.selectExpr("place", "'listed' AS mention")
    )
    return occurrences.groupBy("place").agg(
        F.expr("bool_or(mention = 'listed') AS is_listed"),
        F.expr("count_if(mention = 'out') AS out_degree"),
        F.expr("count_if(mention = 'in') AS in_degree"),
    )


def extend_routes(routes: DataFrame, arcs: DataFrame) -> DataFrame:
    """Extend each route by one hop along every outgoing arc to an unvisited place.

    Many routes may end at the same hub, so the join is salted to handle skew. ``routes`` should be materialised.
    """
    outgoing = arcs.selectExpr("src AS end_place", "dst", "weight")
    candidates = salted_lookup(routes, outgoing, ["end_place"], ["route"], "inner")
    return candidates.filter("NOT array_contains(route, dst)").selectExpr(
        "concat(route, array(dst)) AS route",
        "start_place",
        "dst AS end_place",
        "hops + 1 AS hops",
        "total_cost + weight AS total_cost",
    )


def enumerate_routes(starts: DataFrame, arcs: DataFrame, max_hops: int) -> DataFrame:
    """Return all simple paths (cycle-free routes) of 1 to ``max_hops`` arcs from each row's ``start_place``."""
    levels = [
        starts.selectExpr(
            "array(start_place) AS route",
            "start_place",
            "start_place AS end_place",
            "0 AS hops",
            "0D AS total_cost",
        )
    ]
    for hops in range(1, max_hops + 1):
        extended = extend_routes(levels[-1], arcs)
        levels.append(materialize(extended) if hops < max_hops else extended)
    return union_all(levels[1:])
