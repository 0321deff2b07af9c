"""Shortest-path trees from a set of origins to every reachable place."""

from __future__ import annotations

import heapq
from collections import defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema

from kerbstone.operators.arcs import reverse_arcs
from kerbstone.operators.lanes import SaltBuckets
from kerbstone.operators.regions import RegionalNetwork, parse_region_graph
from kerbstone.runtime import materialize, materialize_with_count, release, union_all

ENTRIES_PER_SALT_BUCKET = 64

_LABEL_SCHEMA = pa.schema(
    {
        "tree": pa.string(),
        "region": pa.string(),
        "cost": pa.float64(),
        "origin": pa.string(),
        "via": pa.string(),
        "place": pa.string(),
    }
)


def build_shortest_path_trees(
    network: RegionalNetwork, origins: DataFrame
) -> DataFrame:
    """Return one row per reachable place for each ``tree`` in ``origins`` (``tree``, ``place``).

    Each row has the minimum ``cost``, that path's ``origin`` and the predecessor ``via``. Ties are broken
    by the smallest names. Each region expands a tree from its entry points, and recomputes it only when
    a lower-cost entry is found.
    """
    roots = origins.distinct().selectExpr(
        "tree", "0D AS cost", "place AS origin", "place AS via", "place"
    )
    entries = frontier = materialize(network.cover(roots).drop("is_own"))
    partial_trees = []
    while True:
        buckets = SaltBuckets(frontier, "region", "tree", ENTRIES_PER_SALT_BUCKET)
        partial_trees.append(
            materialize(
                buckets.apply(
                    buckets.copied(network.interior()),
                    _expand_trees_in_bucket,
                    from_arrow_schema(_LABEL_SCHEMA),
                )
            )
        )
        if not network.has_crossings:
            return partial_trees[0]
        candidates = network.onward(partial_trees[-1]).selectExpr(
            "tree",
            "territory AS region",
            "cost + weight AS cost",
            "origin",
            "place AS via",
            "dst AS place",
            "true AS is_new",
        )
        existing = entries.selectExpr(*_LABEL_SCHEMA.names, "false AS is_new")
        best = _min_cost_labels(
            existing.unionByName(candidates), ["tree", "region", "place"], "is_new"
        )
        prev_entries, (entries, num_improved) = entries, materialize_with_count(
            best, "is_new"
        )
        release(prev_entries)
        if not num_improved:
            trees = materialize(
                _min_cost_labels(union_all(partial_trees), ["tree", "place"])
            )
            release(entries, *partial_trees)
            return trees
        frontier = entries.join(
            entries.where("is_new").select("tree", "region"),
            ["tree", "region"],
            "left_semi",
        )


def costs_to_goals(arcs: DataFrame, goals: DataFrame) -> DataFrame:
    """Return ``remaining_cost`` and ``next_place`` for every ``place`` that can reach a ``goal``."""
    trees = build_shortest_path_trees(
        RegionalNetwork.build(reverse_arcs(arcs)),
        goals.selectExpr("goal AS tree", "goal AS place"),
    )
    return trees.selectExpr(
        "tree AS goal",
        "place",
        "cost AS remaining_cost",
        "nullif(via, place) AS next_place",
    )


def nearest_goals(arcs: DataFrame, goals: DataFrame) -> DataFrame:
    """Return the lowest-cost goal (``destination``) and its ``total_cost`` for every ``place`` that can reach one.

    All goals share a single multi-source search, so the work does not depend on the number of goals.
    """
    trees = build_shortest_path_trees(
        RegionalNetwork.build(reverse_arcs(arcs)),
        goals.selectExpr("'' AS tree", "goal AS place"),
    )
    return trees.selectExpr("place", "origin AS destination", "cost AS total_cost")


def _min_cost_labels(
    labels: DataFrame, group_keys: list[str], *tie_breakers: str
) -> DataFrame:
    best = F.min(F.struct("cost", "origin", "via", *tie_breakers)).alias("best")
    return labels.groupBy(group_keys).agg(best).select(*group_keys, "best.*")


def _expand_trees_in_bucket(entries: pa.Table, interior: pa.Table) -> pa.Table:
    adjacency, _ = parse_region_graph(interior)
    trees = defaultdict(dict)
    for entry in entries.to_pylist():
        trees[entry["tree"]][entry["place"]] = (
            entry["cost"],
            entry["origin"],
            entry["via"],
            entry["place"],
        )

    region, rows = entries["region"][0].as_py(), []
    for tree, best_labels in trees.items():
        queue = sorted(best_labels.values())
        while queue:
            cost, origin, _, place = label = heapq.heappop(queue)
            if label is not best_labels[place]:
                continue
            for neighbor, weight in adjacency.get(place, ()):
                candidate = (cost + weight, origin, place, neighbor)
                if neighbor not in best_labels or candidate < best_labels[neighbor]:
                    best_labels[neighbor] = candidate
                    heapq.heappush(queue, candidate)
        rows += [(tree, region, *label) for label in best_labels.values()]
    return pa.Table.from_struct_array(pa.array(rows, pa.struct(_LABEL_SCHEMA)))
