"""Generate candidate pairs of shingle-set groups and compare them to find similarity links.

Both joins take a DataFrame of classes (``class``, ``copies``, ``size``, ``anchor``, ``shared``, ``probes``) and
materialize rows with the ``LINK_COLUMNS`` schema: a class, a ``root`` it is connected to, and the number of
documents it matched in one comparison (``links``).
"""

from __future__ import annotations

import itertools
from collections.abc import Iterator
from fractions import Fraction
from typing import Any

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbstone.llm import shingle_groups
from kerbstone.llm.batches import to_record_batch
from kerbstone.llm.shingle_groups import (
    GROUP_SCHEMA,
    ShingleGroup,
    ShingleClass,
    build_groups,
    link_groups,
)
from kerbstone.operators.components import component_labels
from kerbstone.operators.joins import salted_lookup
from kerbstone.runtime import materialize, materialize_with_count, release

LINK_COLUMNS = "class binary, root binary, links long"
ROWS_PER_BATCH = 256
# Up to this many full groups, comparing all pairs is cheaper than running a first pass to prune them.
FEW_FULL_GROUPS = 64


def every_link(classes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return all links between classes, counting each link once per endpoint."""
    groups = materialize(_build_groups(classes))
    links = materialize(_find_all_links(groups, threshold))
    release(groups)
    return links


def spanning_links(classes: DataFrame, threshold: Fraction) -> DataFrame:
    """Return enough links to produce the same connected components as ``every_link``.

    The link counts only indicate whether a class has any links.

    Near-duplicates that span many groups would otherwise be compared pairwise even when already connected.
    To avoid this, a first pass compares each group with just one other group. The resulting components are
    called *families*, and the second pass compares all candidate pairs except those within a family.
    """
    groups, n_full_groups = materialize_with_count(_build_groups(classes), "is_full")
    if n_full_groups <= FEW_FULL_GROUPS:
        links = materialize(_find_all_links(groups, threshold))
        release(groups)
        return links

    initial_pairs = materialize(_earliest_candidate_pairs(groups))
    first_pass_links = materialize(
        _compare(_join_group_members(initial_pairs, groups), groups, threshold)
    )
    release(groups, initial_pairs)
    families = _assign_families(first_pass_links)
    regrouped = materialize(_build_groups(classes, families))
    pairs = materialize(_cross_family_pairs(regrouped, threshold))
    second_pass_links = _compare(
        _join_group_members(pairs, regrouped),
        regrouped.where("family IS NULL"),
        threshold,
    )
    links = materialize(first_pass_links.unionByName(second_pass_links))
    release(first_pass_links, families, regrouped, pairs)
    return links


def _build_groups(classes: DataFrame, families: DataFrame | None = None) -> DataFrame:
    """Group similar classes and assign group ids. All members of a group share its ``family``, which may be null."""
    schema_ddl = f"{GROUP_SCHEMA}, family binary"
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema_ddl))

    def group_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows = (
            [value.as_py() for value in row]
            for batch in batches
            for row in zip(*batch.columns, strict=True)
        )
        for family, family_rows in itertools.groupby(rows, lambda row: row[0]):
            members = (
                ShingleClass(
                    *row[1:4], *(np.frombuffer(data, np.uint64) for data in row[4:])
                )
                for row in family_rows
            )
            for groups in itertools.batched(build_groups(members), ROWS_PER_BATCH):
                yield pa.RecordBatch.from_pylist(
                    [group | {"family": family} for group in groups], arrow_schema
                )

    sort_columns = ["anchor", "size", "class"]
    if families is None:
        classes = classes.withColumn("family", F.lit(None).cast("binary"))
    else:
        classes = classes.join(families, "class", "left")
        sort_columns = ["family", *sort_columns]
    return (
        classes.repartitionByRange(*sort_columns)
        .sortWithinPartitions(*sort_columns)
        .select("family", "class", "copies", "size", "shared", "probes")
        .mapInArrow(group_partition, schema_ddl)
        .withColumn("group", F.monotonically_increasing_id())
    )


def _token_group_matrix(groups: DataFrame, side: str) -> DataFrame:
    """Return one row per group and probe shingle. A group without a family is treated as its own family."""
    return groups.selectExpr(
        "explode(probes) AS shingle",
        f"group AS {side}",
        f"array_min(sizes) AS {side}_min",
        f"array_max(sizes) AS {side}_max",
        f"coalesce(family, binary(string(group))) AS {side}_family",
    )


def _filter_pairs_by_size(candidates: DataFrame, threshold: Fraction) -> DataFrame:
    """Return the distinct group pairs whose set sizes allow them to reach the similarity threshold."""
    numerator, denominator = threshold.as_integer_ratio()
    size_filter = f"query_max * {denominator} >= target_min * {numerator} AND target_max * {denominator} >= query_min * {numerator}"
    return candidates.where(size_filter).select("query", "target").distinct()


def _find_all_links(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Compare each group with itself and with every size-compatible group that shares a probe shingle."""
    candidates = (
        _token_group_matrix(groups, "query")
        .join(_token_group_matrix(groups, "target"), "shingle")
        .where("query < target")
    )
    pairs = _filter_pairs_by_size(candidates, threshold)
    pairs_with_members = pairs.join(_members(groups, "query"), "query").join(
        _members(groups, "target"), "target"
    )
    return _compare(pairs_with_members, groups, threshold)


def _earliest_candidate_pairs(groups: DataFrame) -> DataFrame:
    """Pair each group with the lowest-id preceding group that shares a probe shingle."""
    matrix = _token_group_matrix(groups, "target")
    min_group_by_shingle = matrix.groupBy("shingle").agg(F.min("target").alias("query"))
    candidates = salted_lookup(
        matrix, min_group_by_shingle, ["shingle"], ["target"], "inner"
    ).where("query < target")
    return candidates.groupBy("target").agg(F.min("query").alias("query"))


def _assign_families(links: DataFrame) -> DataFrame:
    """Materialize the ``family`` of each ``class`` whose connected component exceeds the maximum group size."""
    labels = component_labels(links.selectExpr("root AS src", "class AS dst"))
    large_components = (
        labels.groupBy("label")
        .count()
        .where(F.col("count") > shingle_groups.MAX_MEMBERS)
    )
    members = salted_lookup(labels, large_components, ["label"], ["member"], "inner")
    families = materialize(members.selectExpr("member AS class", "label AS family"))
    release(labels)
    return families


def _cross_family_pairs(groups: DataFrame, threshold: Fraction) -> DataFrame:
    """Return candidate pairs of groups from different families, without generating same-family pairs."""
    queries = _token_group_matrix(groups, "query")
    targets = _token_group_matrix(groups, "target")
    shingle_families = targets.select("shingle", "target_family").distinct()
    cross_family_queries = salted_lookup(
        queries, shingle_families, ["shingle"], ["query"], "inner"
    ).where("query_family < target_family")
    return _filter_pairs_by_size(
        salted_lookup(
            cross_family_queries, targets, shingle_families.columns, ["query"], "inner"
        ),
        threshold,
    )


def _members(groups: DataFrame, side: str) -> DataFrame:
    members_struct = F.struct("classes", "copies", "sizes", "union", "members")
    return groups.select(
        F.col("group").alias(side), members_struct.alias(f"{side}_members")
    )


def _join_group_members(pairs: DataFrame, groups: DataFrame) -> DataFrame:
    """Join each pair to both groups' members. The joins are salted because one group may appear in most pairs."""
    for side, other_side in itertools.permutations(["query", "target"]):
        pairs = salted_lookup(
            pairs, _members(groups, side), [side], [other_side], "inner"
        )
    return pairs


def _compare(pairs: DataFrame, alone: DataFrame, threshold: Fraction) -> DataFrame:
    """Find links between the two groups of each pair in ``pairs``, and within each group in ``alone``."""
    schema = StructType.fromDDL(LINK_COLUMNS)

    def compare_pair(
        query_members: pa.Scalar, target_members: pa.Scalar
    ) -> dict[str, Any] | None:
        target_group = ShingleGroup(target_members)
        return link_groups(
            ShingleGroup(query_members) if query_members.is_valid else target_group,
            target_group,
            threshold,
        )

    def compare_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        matches = (
            links
            for batch in batches
            for links in map(compare_pair, *batch.columns)
            if links
        )
        for chunk in itertools.batched(matches, ROWS_PER_BATCH):
            yield pa.concat_batches([to_record_batch(links, schema) for links in chunk])

    self_comparisons = _members(alone.where("size(sizes) > 1"), "target").drop("target")
    comparisons = pairs.select("query_members", "target_members").unionByName(
        self_comparisons, allowMissingColumns=True
    )
    return comparisons.mapInArrow(compare_batches, schema)
