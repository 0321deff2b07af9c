"""Deterministic train, validation and test splits with exact sizes."""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from fractions import Fraction
from itertools import accumulate
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.functions import sql
from kerbstone.functions.draws import DEFAULT_SEED, draw
from kerbstone.operators.labels import MAX_CLASSES
from kerbstone.operators.ranking import add_running_totals
from kerbstone.runtime import collect_bounded

TRAIN = "train"
VALIDATION = "validation"
TEST = "test"

# Ordered (split name, fraction) pairs. Each takes its fraction of the remaining rows, rounded up; the rest go to train.
SplitFractions = Sequence[tuple[str, float]]
TWO_WAY: SplitFractions = ((TEST, 0.3),)
TWO_WAY_WITH_VALIDATION: SplitFractions = ((TEST, 0.3), (VALIDATION, 0.15))
THREE_WAY: SplitFractions = ((TEST, 0.2), (VALIDATION, 0.125))

# Each pass adds BITS_PER_PASS bits to a cut point's hash prefix, until its bucket has at most BOUNDARY_ROWS rows.
BITS_PER_PASS = 10
BOUNDARY_ROWS = 1000


def allocate_split_sizes(
    sizes: Mapping[str, int], split_fractions: SplitFractions
) -> dict[str, dict[str, int]]:
    """Allocate row counts per split and class using the largest remainder method."""
    remaining = dict(sorted(sizes.items()))
    quotas = {}
    for split_name, fraction in split_fractions:
        total = sum(remaining.values())
        target_size = math.ceil(Fraction(str(fraction)) * total)
        exact = {
            name: Fraction(size * target_size, total or 1)
            for name, size in remaining.items()
        }
        quota = {name: math.floor(size) for name, size in exact.items()}
        for name in sorted(remaining, key=lambda name: quota[name] - exact[name])[
            : target_size - sum(quota.values())
        ]:
            quota[name] += 1
        quotas[split_name] = quota
        remaining = {name: size - quota[name] for name, size in remaining.items()}
    return quotas | {TRAIN: remaining}


class _HashBucket(NamedTuple):
    """The rows of a class whose hashes start with ``prefix``, and a cut point's ``offset`` within that bucket."""

    prefix: int
    offset: int
    rows: int


@dataclass(frozen=True)
class StratifiedSplit:
    """A stratified random split with exact per-class sizes.

    Rows are ordered within each class by a seeded hash of their keys. ``fit`` locates the cut points
    between splits from hash prefix histograms, avoiding a full sort or shuffle, and ``assign`` compares
    each row with those cut points. ``keys`` must uniquely identify a row.
    """

    label: str
    keys: tuple[str, ...]
    seed: int
    sizes: dict[str, dict[str, int]]
    cut_points: dict[tuple[str, int], tuple[int, str]]

    @classmethod
    def fit(
        cls,
        rows: DataFrame,
        label: str,
        keys: Sequence[str],
        split_fractions: SplitFractions = TWO_WAY,
        seed: int = DEFAULT_SEED,
    ) -> StratifiedSplit:
        hashed_df = rows.select(
            F.col(label).alias("_class"), *_order_columns(keys, seed)
        )
        shift = 64 - BITS_PER_PASS
        histograms = _count_hash_prefixes(hashed_df, shift)
        totals = {
            name: sum(n for _, n in histogram) for name, histogram in histograms.items()
        }
        sizes = allocate_split_sizes(totals, split_fractions)
        buckets = {
            (name, rank): _find_bucket(histograms[name], rank)
            for name, total in totals.items()
            for rank in accumulate(quota[name] for quota in sizes.values())
            if rank < total
        }
        while any(bucket.rows > BOUNDARY_ROWS for bucket in buckets.values()):
            if shift < BITS_PER_PASS:
                raise ValueError(
                    f"The columns {', '.join(keys)} do not identify a row."
                )
            histograms = _count_hash_prefixes(
                _filter_to_buckets(hashed_df, buckets, shift), shift - BITS_PER_PASS
            )
            shift -= BITS_PER_PASS
            for (name, rank), bucket in buckets.items():
                sub_histogram = [
                    entry
                    for entry in histograms[name]
                    if entry[0] >> BITS_PER_PASS == bucket.prefix
                ]
                buckets[name, rank] = _find_bucket(sub_histogram, bucket.offset)

        boundary_rows: dict[tuple[str, int], list[tuple[int, str]]] = {}
        for name, row_hash, tie_key in sorted(
            _filter_to_buckets(hashed_df, buckets, shift).collect()
        ):
            boundary_rows.setdefault((name, row_hash >> shift), []).append(
                (row_hash, tie_key)
            )
        cut_points = {
            (name, rank): boundary_rows[name, bucket.prefix][bucket.offset]
            for (name, rank), bucket in buckets.items()
        }
        return cls(label, tuple(keys), seed, sizes, cut_points)

    @property
    def classes(self) -> tuple[str, ...]:
        return tuple(self.sizes[TRAIN])

    def class_sizes(self, *split_names: str) -> dict[str, int]:
        """Return the row count per class across the given splits, omitting empty classes."""
        totals = {
            name: sum(self.sizes[split][name] for split in split_names)
            for name in self.classes
        }
        return {name: total for name, total in totals.items() if total}

    def assign(self, rows: DataFrame, split_col: str = "split_name") -> DataFrame:
        """Add a column with each row's split. ``rows`` must be the same rows passed to ``fit``, in any order."""
        branches = ["WHEN false THEN NULL"]
        for name in self.classes:
            end_ranks = accumulate(quota[name] for quota in self.sizes.values())
            for split_name, end_rank in zip(self.sizes, end_ranks, strict=True):
                condition = f"{sql.quoted(self.label)} = {sql.literal(name)}"
                if (name, end_rank) in self.cut_points:
                    cut_hash, tie_key = map(
                        sql.literal, self.cut_points[name, end_rank]
                    )
                    condition += f" AND (_draw < {cut_hash} OR _draw = {cut_hash} AND {_tie_breaker(self.keys)} < {tie_key})"
                branches.append(f"WHEN {condition} THEN {sql.literal(split_name)}")
        hashed_df = rows.select("*", _order_columns(self.keys, self.seed)[0])
        return hashed_df.withColumn(
            split_col, F.expr(f"CASE {' '.join(branches)} ELSE '{TRAIN}' END")
        ).drop("_draw")

    def verify(self, assigned_df: DataFrame, split_col: str = "split_name") -> None:
        """Raise unless the stored splits are disjoint and complete, with every fitted row in exactly one split."""
        counts_df = assigned_df.groupBy(*map(sql.quoted, self.keys)).agg(
            F.count(split_col).alias("_splits")
        )
        key_count, valid_count = counts_df.selectExpr(
            "count(*)", "count_if(_splits = 1)"
        ).collect()[0]
        expected_count = sum(self.class_sizes(*self.sizes).values())
        if not key_count == valid_count == expected_count:
            raise RuntimeError(
                f"Expected {expected_count} rows in one split each; found {valid_count} among {key_count}."
            )


def _tie_breaker(keys: Sequence[str]) -> str:
    return f"string(struct({', '.join(map(sql.quoted, keys))}))"


def _order_columns(keys: Sequence[str], seed: int) -> tuple[Column, Column]:
    return draw(seed, "split", *map(sql.quoted, keys)).alias("_draw"), F.expr(
        _tie_breaker(keys)
    )


def _count_hash_prefixes(
    hashed_df: DataFrame, shift: int
) -> dict[str, list[tuple[int, int]]]:
    counts_df = hashed_df.groupBy(
        "_class", F.shiftright("_draw", shift).alias("prefix")
    ).count()
    histograms_df = counts_df.groupBy("_class").agg(
        F.expr("sort_array(collect_list(array(prefix, count)))")
    )
    return dict(collect_bounded(histograms_df, MAX_CLASSES, "classes"))


def _find_bucket(histogram: Sequence[tuple[int, int]], rank: int) -> _HashBucket:
    for prefix, row_count in histogram:
        if rank < row_count:
            return _HashBucket(prefix, rank, row_count)
        rank -= row_count
    raise RuntimeError("The rows changed while the split was being fitted.")


def _filter_to_buckets(
    hashed_df: DataFrame, buckets: Mapping[tuple[str, int], _HashBucket], shift: int
) -> DataFrame:
    bucket_keys = (
        f"struct({sql.literal(name)}, {sql.literal(bucket.prefix)})"
        for (name, _), bucket in buckets.items()
    )
    bucket_array = sql.array(bucket_keys, "struct<_class: string, prefix: bigint>")
    return hashed_df.filter(
        f"array_contains({bucket_array}, struct(_class, shiftright(_draw, {shift}) AS prefix))"
    )


def stratified_split(
    rows: DataFrame,
    label: str,
    keys: Sequence[str],
    split_fractions: SplitFractions = TWO_WAY,
    seed: int = DEFAULT_SEED,
) -> DataFrame:
    """Add a ``split_name`` column to labelled rows, stratified by ``label``."""
    return StratifiedSplit.fit(rows, label, keys, split_fractions, seed).assign(rows)


def tail_holdout(
    rows: DataFrame, order: Sequence[str], val_fraction: float = 0.15
) -> DataFrame:
    """Add a 1-based ``row_no`` ordered by ``order`` and a ``split_name`` that holds out the last rows for validation."""
    train_fraction = 1 - Fraction(str(val_fraction))
    is_train = f"rows_before < group_weight * {train_fraction.numerator} div {train_fraction.denominator}"
    return add_running_totals(rows, [], order).selectExpr(
        *map(sql.quoted, rows.columns),
        "rows_before + 1 AS row_no",
        f"if({is_train}, '{TRAIN}', '{VALIDATION}') AS split_name",
    )


def split_summary(
    assigned_df: DataFrame, label: str, group_cols: Sequence[str]
) -> DataFrame:
    """Count rows per split and class, with each class's share of its split and each split's share of its group."""
    split_total = F.sum("n_rows").over(Window.partitionBy(*group_cols, "split_name"))
    group_total = F.sum("n_rows").over(Window.partitionBy(*group_cols))
    counts_df = assigned_df.groupBy(*group_cols, "split_name", label).agg(
        F.count("*").alias("n_rows")
    )
    return counts_df.withColumns(
        {
            "class_share": F.col("n_rows") / split_total,
            "split_share": split_total / group_total,
        }
    )
