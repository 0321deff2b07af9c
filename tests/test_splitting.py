from __future__ import annotations

import math
from collections import Counter
from fractions import Fraction

import numpy as np
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from kerbstone.operators import splitting
from kerbstone.operators.splitting import (
    THREE_WAY,
    TWO_WAY,
    TWO_WAY_WITH_VALIDATION,
    StratifiedSplit,
    allocate_split_sizes,
)
from tests.comparing import assert_rows_equal, to_tuples


def expected_counts(labels, split_specs) -> Counter:
    quotas = allocate_split_sizes(Counter(labels), split_specs)
    return +Counter(
        {
            (label, split): count
            for split, quota in quotas.items()
            for label, count in quota.items()
        }
    )


def test_remaining_rows_are_allocated_by_largest_remainder_then_label():
    assert allocate_split_sizes({"a": 63, "b": 26, "c": 8, "d": 3}, TWO_WAY)[
        "test"
    ] == {"a": 19, "b": 8, "c": 2, "d": 1}
    assert allocate_split_sizes({"b": 5, "a": 5}, TWO_WAY)["test"] == {"a": 2, "b": 1}


@settings(database=None)
@given(st.dictionaries(st.text(max_size=2), st.integers(1, 10**12), min_size=1))
def test_split_sizes_are_exact_and_proportional(class_counts):
    quotas = allocate_split_sizes(class_counts, TWO_WAY_WITH_VALIDATION)
    total = sum(class_counts.values())
    test_size = math.ceil(Fraction(3 * total, 10))
    assert sum(quotas["test"].values()) == test_size
    assert sum(quotas["train"].values()) == 85 * (total - test_size) // 100
    for label, count in class_counts.items():
        assert sum(quota[label] for quota in quotas.values()) == count
        assert abs(quotas["test"][label] - Fraction(count * test_size, total)) < 1


def test_split_is_independent_of_partitioning_and_pass_count(spark, monkeypatch):
    df = spark.range(5000).selectExpr(
        "id % 70 AS `key one`",
        "string(id div 70) AS other",
        "elt(int(log10(id + 1)) + 1, 'a', '', 'c''s', 'd') AS kind",
    )
    key_columns = ["key one", "other"]
    assignments = to_tuples(
        splitting.stratified_split(df, "kind", key_columns, THREE_WAY)
    )
    assert Counter(row[2:] for row in assignments) == expected_counts(
        [row[2] for row in assignments], THREE_WAY
    )
    assert set(
        to_tuples(
            splitting.stratified_split(df, "kind", key_columns, THREE_WAY, seed=1)
        )
    ) != set(assignments)

    monkeypatch.setattr(splitting, "BITS_PER_PASS", 3)
    monkeypatch.setattr(splitting, "BOUNDARY_ROWS", 10)
    assert_rows_equal(
        splitting.stratified_split(df.repartition(3), "kind", key_columns, THREE_WAY),
        assignments,
    )


def test_single_row_and_empty_inputs(spark):
    single_row_df = spark.createDataFrame([(1, "a")], "id int, kind string")
    assert_rows_equal(
        splitting.stratified_split(single_row_df, "kind", ["id"], THREE_WAY),
        [(1, "a", "test")],
    )
    assert_rows_equal(
        splitting.stratified_split(single_row_df.limit(0), "kind", ["id"]), []
    )
    assert_rows_equal(splitting.tail_holdout(single_row_df.limit(0), ["id"]), [])


def test_duplicate_keys_raise(spark):
    with pytest.raises(ValueError, match="do not identify a row"):
        StratifiedSplit.fit(
            spark.range(3000).selectExpr("1 AS key", "'a' AS kind"), "kind", ["key"]
        )
    df = spark.range(10).selectExpr("id", "'a' AS kind")
    split = StratifiedSplit.fit(df, "kind", ["id"])
    with pytest.raises(RuntimeError, match="one split each"):
        split.verify(split.assign(df.union(df.limit(1))))
