"""Partition places into connected components or overlapping regions of bounded size.

A component within the size limit becomes a single region; larger components are contracted. In each pass, every
group of places picks a leader (itself or a strongly linked neighbour) using a hash salted per pass. Groups with
the same leader merge, which leaves about a third of them (Lacki et al., "Connected components at scale via local
contractions", 2018). Passes are plain joins and aggregations, so regions depend only on the network. If a component
has *hubs* (high-degree places), the subcomponents left by removing them are merged in one step before those passes.

A group's size is its number of arc endpoints. A link's strength is the sum of ``1 / weight`` over its arcs,
so groups joined by many short roads merge first: towns stay intact, and region boundaries cut few, long roads.
"""

from __future__ import annotations

from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.functions.vectors import iter_row_tuples
from kerbstone.operators.arcs import list_places
from kerbstone.operators.components import component_labels
from kerbstone.operators.joins import salted_lookup
from kerbstone.runtime import (
    run_in_parallel,
    materialize,
    materialize_with_count,
    release,
    union_all,
)

# Size limit per region, in arc endpoints. A task holds one region and its halo in memory.
REGION_SIZE = 100_000
# A place whose degree exceeds this threshold is a hub.
MAX_QUIET_ENDS = 32
# A halo extends this many hops beyond the region boundary, skipping arcs to or from hubs.
HALO_HOPS = 16
HOPS_PER_JOB = 4

AdjacencyList = dict[str, list[tuple[str, float]]]

_ARC = ["src", "dst", "weight", "region", "dst_region"]


@dataclass(frozen=True)
class RegionalNetwork:
    """A network partitioned into regions, so a search shuffles once per region crossed instead of once per arc.

    A region's *territory* is its own places plus a ``halo`` of nearby places, so a route that repeatedly
    crosses a boundary stays within one territory. ``spans`` lists each arc, with the regions of its endpoints,
    once per ``territory`` that contains its source (``has_src``) or destination (``has_dst``).
    """

    regions: DataFrame
    spans: DataFrame
    halo: DataFrame | None
    has_crossings: bool

    @classmethod
    def build(cls, arcs: DataFrame, region_size: int = REGION_SIZE) -> RegionalNetwork:
        arcs = materialize(arcs.select("src", "dst", "weight").filter("src != dst"))
        components = component_labels(arcs)
        labelled_arcs = materialize(_join_group_id(arcs, "src", components, "region"))
        release(arcs)
        oversized = (
            labelled_arcs.groupBy("region")
            .count()
            .filter(2 * F.col("count") > region_size)
        )
        oversized, oversized_count = materialize_with_count(oversized)
        single_region_exprs = [
            *_ARC[:-1],
            "region AS dst_region",
            "region AS territory",
            "true AS has_src",
            "true AS has_dst",
        ]
        if not oversized_count:
            return cls(
                components, labelled_arcs.selectExpr(single_region_exprs), None, False
            )

        flagged_arcs = salted_lookup(
            labelled_arcs, oversized, ["region"], ["src", "dst"]
        )
        oversized_arcs = materialize(
            flagged_arcs.filter("count IS NOT NULL").select("src", "dst", "weight")
        )
        sizes = (
            oversized_arcs.selectExpr("stack(2, src, dst) AS member")
            .groupBy("member")
            .agg(F.count("*").alias("size"))
        )
        sizes, hub_count = materialize_with_count(sizes, f"size > {MAX_QUIET_ENDS}")
        hubs = (
            materialize(sizes.filter(F.col("size") > MAX_QUIET_ENDS))
            if hub_count
            else None
        )
        groups = _contract_graph(oversized_arcs, sizes, hubs, region_size)
        flagged_members = salted_lookup(
            components.toDF("member", "region"), oversized, ["region"], ["member"]
        )
        regions, region_arcs = run_in_parallel(
            oversized_arcs.sparkSession,
            lambda: materialize(
                flagged_members.filter("count IS NULL")
                .select("member", "region")
                .union(groups)
            ),
            lambda: materialize(
                _join_group_id(
                    _join_group_id(oversized_arcs, "src", groups, "region"),
                    "dst",
                    groups,
                    "dst_region",
                )
            ),
        )
        halo = _build_halo(
            _drop_hub_arcs(region_arcs, hubs), 4 * region_size // MAX_QUIET_ENDS
        )
        spans = materialize(
            flagged_arcs.filter("count IS NULL")
            .selectExpr(single_region_exprs)
            .unionByName(_assign_arcs_to_territories(region_arcs, halo))
        )
        release(
            components,
            labelled_arcs,
            oversized_arcs,
            sizes,
            groups,
            region_arcs,
            *filter(None, [hubs]),
        )
        return cls(regions, spans, halo, True)

    def reversed(self) -> RegionalNetwork:
        """Return a network with the same regions and every arc reversed."""
        column_pairs = {"src": "dst", "region": "dst_region", "has_src": "has_dst"}
        renames = column_pairs | {
            dst_col: src_col for src_col, dst_col in column_pairs.items()
        }
        return replace(
            self,
            spans=self.spans.toDF(
                *[renames.get(name, name) for name in self.spans.columns]
            ),
        )

    def locate(self, rows: DataFrame) -> DataFrame:
        """Add the ``region`` of each row's ``place``."""
        return _join_group_id(rows, "place", self.regions, "region")

    def cover(self, rows: DataFrame) -> DataFrame:
        """Replicate each row to every ``region`` whose territory has its ``place``. ``is_own`` is false for halo copies."""
        owned_rows = self.locate(rows).withColumn("is_own", F.lit(True))
        if self.halo is None:
            return owned_rows
        halo_rows = salted_lookup(
            rows, self.halo.select("place", "region"), ["place"], rows.columns, "inner"
        )
        return owned_rows.unionByName(halo_rows.withColumn("is_own", F.lit(False)))

    def may_reach(self, rows: DataFrame, targets: DataFrame) -> DataFrame:
        """Drop rows whose ``place`` is in a region with no outgoing arcs and no ``place`` from ``targets``."""
        regions_with_exits = self.spans.filter("region != dst_region").select("region")
        candidate_regions = (
            self.locate(targets).select("region").union(regions_with_exits).distinct()
        )
        return salted_lookup(
            self.locate(rows), candidate_regions, ["region"], rows.columns, "inner"
        ).select(rows.columns)

    def interior(self) -> DataFrame:
        """Return ``region``, ``src``, ``dst`` and ``weight`` for the arcs inside each territory.

        Each exit (a region's own place with an arc entering another territory) also gets one row with a null ``dst``.
        """
        interior_arcs = self.spans.filter("has_src AND has_dst").selectExpr(
            "territory AS region", "src", "dst", "weight"
        )
        if not self.has_crossings:
            return interior_arcs
        exits = self.spans.filter("NOT has_src").select("region", "src").distinct()
        return interior_arcs.unionByName(exits, allowMissingColumns=True)

    def onward(self, rows: DataFrame) -> DataFrame:
        """Join each row to the arcs entering a territory from its ``place``, adding ``dst``, ``weight`` and ``territory``."""
        entry_arcs = self.spans.filter("NOT has_src").selectExpr(
            "src AS place", "dst", "weight", "territory"
        )
        return salted_lookup(entry_arcs, rows, ["place"], ["dst"], "inner")


def parse_region_graph(interior_arcs: pa.Table) -> tuple[AdjacencyList, set[str]]:
    """Build one region's adjacency list and set of exit places. Runs on an executor."""
    adjacency: AdjacencyList = {}
    exits = set()
    for src, dst, weight in iter_row_tuples(interior_arcs, "src", "dst", "weight"):
        if dst is None:
            exits.add(src)
        else:
            adjacency.setdefault(src, []).append((dst, weight))
    return adjacency, exits


def connected_components(arcs: DataFrame, places: DataFrame) -> DataFrame:
    """Label each place with its weakly connected ``component`` (the minimum place name) and ``component_size``."""
    arcs = materialize(arcs)
    members = _join_group_id(
        list_places(arcs, places).select("place"),
        "place",
        component_labels(arcs),
        "label",
    )
    members = materialize(members)
    component_stats = members.groupBy("label").agg(
        F.min("place").alias("component"), F.count("*").alias("component_size")
    )
    return salted_lookup(
        members, materialize(component_stats), ["label"], ["place"], "inner"
    ).drop("label")


def _join_group_id(
    rows: DataFrame, join_key: str, groups: DataFrame, name: str
) -> DataFrame:
    """Look up ``join_key`` in ``(member, group)`` and store the group as ``name``. Unmatched keys map to themselves."""
    joined = salted_lookup(
        rows, groups.toDF(join_key, "_group"), [join_key], rows.columns
    )
    return (
        joined.select(*rows.columns, "_group")
        .withColumn(name, F.coalesce("_group", join_key))
        .drop("_group")
    )


def _drop_hub_arcs(arcs: DataFrame, hubs: DataFrame | None) -> DataFrame:
    """Drop arcs that start or end at a hub."""
    for endpoint in ("src", "dst") if hubs else ():
        flagged_arcs = salted_lookup(
            arcs, hubs.toDF(endpoint, "_ends"), [endpoint], ["src", "dst"]
        )
        arcs = flagged_arcs.filter("_ends IS NULL").select(arcs.columns)
    return arcs


def _contract_graph(
    arcs: DataFrame, sizes: DataFrame, hubs: DataFrame | None, limit: int
) -> DataFrame:
    """Return ``(member, group)`` for groups of size up to ``limit``, each identified by one of its places."""
    links = arcs.selectExpr("src", "dst", "1 / weight AS strength", "1L AS arcs")
    pass_mappings = []
    if hubs:
        pass_mappings.append(
            _merge_components(_drop_hub_arcs(arcs, hubs), sizes, limit)
        )
        links = _aggregate_group_links(links, pass_mappings[0])
    links, link_count = materialize_with_count(links)
    while True:
        groups, merge_count = _merge_by_leader(links, limit, len(pass_mappings))
        pass_mappings.append(groups)
        # Regions need not be maximal, so stop once the size limit blocks nearly every merge.
        if merge_count * 1000 <= link_count:
            release(links)
            break
        previous_links, (links, link_count) = links, materialize_with_count(
            _aggregate_group_links(links, groups)
        )
        release(previous_links)

    # Compose the mappings from last to first so the largest table is joined only once.
    groups = pass_mappings.pop()
    for earlier_groups in reversed(pass_mappings):
        later_groups = groups
        groups = materialize(_join_group_id(earlier_groups, "group", groups, "group"))
        release(earlier_groups, later_groups)
    return groups


def _merge_components(arcs: DataFrame, sizes: DataFrame, limit: int) -> DataFrame:
    """Materialize ``(member, group)``, mapping each member of ``sizes`` to its component, or to itself if that is oversized."""
    labels = component_labels(arcs)
    members = materialize(_join_group_id(sizes, "member", labels, "piece"))
    oversized = materialize(
        members.groupBy("piece")
        .agg(F.sum("size").alias("total"))
        .filter(F.col("total") > limit)
    )
    joined = salted_lookup(members, oversized, ["piece"], ["member"])
    groups = materialize(
        joined.selectExpr("member", "if(total IS NULL, piece, member) AS group")
    )
    release(labels, members, oversized)
    return groups


def _merge_by_leader(links: DataFrame, limit: int, salt: int) -> tuple[DataFrame, int]:
    """Run one contraction pass. Return the materialized ``(member, group)`` and the number of reassigned members."""
    undirected_links = links.selectExpr(
        "stack(2, src, dst, dst, src) AS (member, other)", "strength", "arcs"
    )
    # Only neighbours in the highest strength band are eligible. Band boundaries shift with each pass.
    band_expr = f"rint({salt * 0.618 % 1}D - log(4, strength))"
    best_neighbour_expr = f"min(struct({band_expr} AS band, xxhash64({salt}, other) AS rank, other)) FILTER (WHERE other != member)"
    member_leaders = materialize(
        undirected_links.groupBy("member")
        .agg(F.sum("arcs").alias("size"), F.expr(f"{best_neighbour_expr} AS pick"))
        .filter("pick IS NOT NULL")
        .selectExpr(
            "member",
            "size",
            f"if(pick.rank < xxhash64({salt}, member), pick.other, member) AS leader",
        )
    )
    merged_groups = member_leaders.groupBy("leader").agg(
        F.min("member").alias("name"), F.sum("size").alias("total")
    )
    joined = salted_lookup(
        member_leaders,
        merged_groups.filter(F.col("total") <= limit),
        ["leader"],
        ["member"],
    )
    result = materialize_with_count(
        joined.selectExpr("member", "coalesce(name, member) AS group"),
        "member != group",
    )
    release(member_leaders)
    return result


def _aggregate_group_links(links: DataFrame, groups: DataFrame) -> DataFrame:
    """Aggregate links by source and destination group. Self-loops track each group's internal arc count."""
    grouped_links = _join_group_id(
        _join_group_id(links, "src", groups, "src"), "dst", groups, "dst"
    ).groupBy("src", "dst")
    return grouped_links.agg(
        F.sum("strength").alias("strength"), F.sum("arcs").alias("arcs")
    )


def _build_halo(arcs: DataFrame, limit: int) -> DataFrame | None:
    """Return up to ``limit`` of the nearest places outside each ``region``, treating arcs as undirected.

    Return ``None`` if no arc crosses a region boundary.
    """
    if arcs.filter("region != dst_region").isEmpty():
        return None
    undirected_arcs = arcs.selectExpr(
        "stack(2, src, region, dst, dst_region, dst, dst_region, src, region) AS (place, region, other, other_region)"
    )
    neighbours = materialize(undirected_arcs.distinct())
    rank_by_hops = F.row_number().over(
        Window.partitionBy("region").orderBy("hops", "place")
    )
    halo = neighbours.filter("region != other_region").selectExpr(
        "region", "other AS place", "1 AS hops"
    )
    previous_count = None
    for start_hop in range(1, HALO_HOPS, HOPS_PER_JOB):
        frontiers = [halo.filter(F.col("hops") == start_hop)]
        for _ in range(start_hop, min(start_hop + HOPS_PER_JOB, HALO_HOPS)):
            next_hop = (
                frontiers[-1]
                .join(neighbours.drop("region"), "place")
                .filter("region != other_region")
            )
            frontiers.append(
                next_hop.selectExpr(
                    "region", "other AS place", "hops + 1 AS hops"
                ).distinct()
            )
        expanded_halo = (
            union_all([halo, *frontiers[1:]])
            .groupBy("region", "place")
            .agg(F.min("hops").alias("hops"))
        )
        ranked = expanded_halo.withColumn("rank", rank_by_hops)
        expanded_halo, count = materialize_with_count(
            ranked.filter(F.col("rank") <= limit).drop("rank")
        )
        release(halo)
        halo = expanded_halo
        if count == previous_count:
            break
        previous_count = count
    release(neighbours)
    return halo


def _assign_arcs_to_territories(arcs: DataFrame, halo: DataFrame | None) -> DataFrame:
    if halo is None:
        territory_arcs = arcs.selectExpr(
            *_ARC, "explode(array_distinct(array(region, dst_region))) AS territory"
        )
        return territory_arcs.selectExpr(
            "*", "territory = region AS has_src", "territory = dst_region AS has_dst"
        )
    assignments = []
    for endpoint, region_col in (("src", "region"), ("dst", "dst_region")):
        halo_arcs = arcs.join(
            halo.selectExpr(f"place AS {endpoint}", "region AS territory"), endpoint
        )
        assignments += [
            df.withColumn("end", F.lit(endpoint))
            for df in (arcs.withColumn("territory", F.col(region_col)), halo_arcs)
        ]
    endpoint_flags = [
        F.bool_or(F.col("end") == endpoint).alias(f"has_{endpoint}")
        for endpoint in ("src", "dst")
    ]
    return union_all(assignments).groupBy(*_ARC, "territory").agg(*endpoint_flags)
