"""Per-column statistics, each computed in a fixed number of passes regardless of the column count.

Exact medians and modes are derived from value counts. Map-side aggregation avoids skew from frequent
values, and no task has to buffer all values of a column as ``median`` and ``mode`` do.
"""

from __future__ import annotations

import math
from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions import sql
from kerbstone.operators.ranking import add_running_totals
from kerbstone.runtime import materialize


def melt_numeric_columns(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot numeric columns into rows of ``id_cols``, ``position`` and ``value``. NaN becomes null."""
    return df.selectExpr(
        *id_cols,
        f"posexplode({sql.array(map(sql.number, columns), 'double')}) AS (position, value)",
    )


def melt_string_columns(
    df: DataFrame, columns: Sequence[str], id_cols: Sequence[str] = ()
) -> DataFrame:
    """Unpivot string columns into rows of ``id_cols``, ``position`` and ``value``."""
    return df.selectExpr(
        *id_cols,
        f"posexplode({sql.array(map(sql.text, columns), 'string')}) AS (position, value)",
    )


def drop_null_values(melted_df: DataFrame) -> DataFrame:
    return melted_df.filter("value IS NOT NULL")


def column_name_at(columns: Sequence[str], position: str = "position") -> Column:
    """Look up the column name for a melted position. This is cheaper after an aggregation than before it."""
    return F.expr(f"{sql.string_array(columns)}[{position}]")


def value_counts(
    melted_df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count melted values as ``n`` per ``column_name``, ``group_cols`` and ``value``. Nulls get an ``n`` of 0."""
    counts_df = melted_df.groupBy("position", *group_cols, "value").agg(
        F.count("value").alias("n")
    )
    return counts_df.select(
        column_name_at(columns).alias("column_name"), *group_cols, "value", "n"
    )


def string_value_counts(
    df: DataFrame, columns: Sequence[str], group_cols: Sequence[str] = ()
) -> DataFrame:
    """Count the occurrences of each non-null string value per column."""
    return value_counts(
        drop_null_values(melt_string_columns(df, columns, group_cols)),
        columns,
        group_cols,
    )


def median_of_ranked() -> Column:
    """Build a median aggregate over value counts with running totals. Even counts average the two middle values."""
    lower = "max(value) FILTER (WHERE weight_before <= (group_weight - 1) div 2)"
    upper = "max(value) FILTER (WHERE weight_before <= group_weight div 2)"
    return F.expr(f"{lower} / 2 + {upper} / 2")


def compute_medians(df: DataFrame, columns: Sequence[str]) -> dict[str, float]:
    """Return the exact median of each column, omitting all-null columns."""
    if not columns:
        return {}
    return medians_from_counts(
        value_counts(drop_null_values(melt_numeric_columns(df, columns)), columns)
    )


def medians_from_counts(counts_df: DataFrame) -> dict[str, float]:
    ranked_df = add_running_totals(counts_df, ["column_name"], ["value"], "n")
    return dict(ranked_df.groupBy("column_name").agg(median_of_ranked()).collect())


class ValueCounts(NamedTuple):
    """A table's row count and its numeric and string value counts (``column_name``, ``value``, ``n``)."""

    rows: int
    numbers: DataFrame
    texts: DataFrame


def count_values(
    df: DataFrame, numeric_cols: Sequence[str], string_cols: Sequence[str]
) -> ValueCounts:
    """Compute value counts for numeric and string columns in a single scan."""
    numeric_array = sql.array(
        [*["NULL"] * len(string_cols), *map(sql.number, numeric_cols)], "double"
    )
    arrays_df = df.selectExpr(
        f"{sql.array(map(sql.text, string_cols), 'string')} AS texts",
        f"{numeric_array} AS numbers",
    )
    counts_df = (
        arrays_df.selectExpr("texts", "posexplode_outer(numbers) AS (position, number)")
        .groupBy("position", "number", F.get("texts", "position").alias("text"))
        .agg(F.count("*").alias("n"))
    )
    materialized_df = materialize(
        counts_df.withColumn(
            "column_name", column_name_at([*string_cols, *numeric_cols])
        )
    )
    counts_by_type = (
        drop_null_values(
            materialized_df.selectExpr("column_name", f"{value_col} AS value", "n")
        )
        for value_col in ("number", "text")
    )
    (row_count,) = (
        materialized_df.filter("coalesce(position, 0) = 0").agg(F.sum("n")).first()
    )
    return ValueCounts(row_count or 0, *counts_by_type)


def compute_modes(df: DataFrame, columns: Sequence[str]) -> dict[str, str]:
    """Return the most frequent string in each column, omitting all-null columns. Ties go to the smallest value."""
    if not columns:
        return {}
    mode_expr = F.expr("min_by(value, struct(-n, value))")
    return dict(
        string_value_counts(df, columns).groupBy("column_name").agg(mode_expr).collect()
    )


@dataclass(frozen=True)
class Moments:
    """Count, minimum, maximum, mean and population variance of a numeric column."""

    count: int
    low: float
    high: float
    mean: float
    variance: float

    @property
    def center(self) -> float:
        """The mean, using the exact value for a constant column to avoid floating-point error."""
        return self.low if self.low == self.high else self.mean

    @property
    def spread(self) -> float:
        """The standard deviation used for scaling, or 1 if it would be 0."""
        return (
            math.sqrt(self.variance)
            if self.low < self.high and self.variance > 0
            else 1.0
        )

    def filled(self, fill_value: float, row_count: int) -> Moments:
        """Return the moments after imputing missing values with ``fill_value`` in a column of ``row_count`` rows."""
        missing_fraction = 1 - self.count / row_count
        delta = fill_value - self.mean
        variance = (1 - missing_fraction) * (
            self.variance + missing_fraction * delta * delta
        )
        return Moments(
            row_count,
            min(self.low, fill_value),
            max(self.high, fill_value),
            self.mean + missing_fraction * delta,
            variance,
        )


def moments_by_position(melted_df: DataFrame) -> dict[int, Moments]:
    """Return the moments of melted numeric values, keyed by column position."""
    agg_exprs = [
        F.count("*"),
        F.min("value"),
        F.max("value"),
        F.avg("value"),
        F.var_pop("value"),
    ]
    rows = drop_null_values(melted_df).groupBy("position").agg(*agg_exprs).collect()
    return {position: Moments(*stats) for position, *stats in rows}


def column_moments(df: DataFrame, columns: Sequence[str]) -> dict[str, Moments]:
    """Return the moments of each column in the order of ``columns``, omitting all-null columns."""
    moments = moments_by_position(melt_numeric_columns(df, columns)) if columns else {}
    return {columns[position]: moments[position] for position in sorted(moments)}


def moments_from_counts(
    counts_df: DataFrame, centers: Mapping[str, float]
) -> dict[str, Moments]:
    """Compute moments from value counts, shifting each column by its center for numerical stability."""
    center_map = f"map_from_arrays({sql.string_array(centers)}, {sql.array(map(sql.literal, centers.values()), 'double')})"
    grouped = counts_df.withColumn(
        "offset", F.expr(f"value - {center_map}[column_name]")
    ).groupBy("column_name")
    mean_exprs = [
        F.expr(f"sum(n * {term}) / sum(n)") for term in ("offset", "offset * offset")
    ]
    rows = grouped.agg(
        F.sum("n"), F.min("value"), F.max("value"), *mean_exprs
    ).collect()
    return {
        name: Moments(
            count,
            low,
            high,
            centers[name] + mean_offset,
            max(mean_sq_offset - mean_offset * mean_offset, 0.0),
        )
        for name, count, low, high, mean_offset, mean_sq_offset in rows
    }
