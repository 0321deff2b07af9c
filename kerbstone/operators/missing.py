"""Missing value profiling. Null and NaN count as missing; empty strings do not."""

from __future__ import annotations

from dataclasses import dataclass
from fractions import Fraction

from pyspark.sql import DataFrame

from kerbstone.functions import sql

# Use decimal arithmetic so that floating-point error cannot affect ties in half-even rounding.
_PERCENT_SQL = (
    "double(bround(100 * CAST({} AS decimal(16, 0)) / greatest(n_rows, 1), 2))"
)


@dataclass(frozen=True)
class MissingCounts:
    """The row count and per-column missing value counts of a DataFrame."""

    rows: int
    missing: dict[str, int]

    def share(self, column: str) -> Fraction:
        return Fraction(self.missing[column], self.rows or 1)


def _aggregate_missing_counts(df: DataFrame) -> DataFrame:
    """Return a single row with ``n_rows`` and ``gaps``, an array of each column's name and missing count."""
    count_exprs = []
    for name, dtype in df.dtypes:
        value_expr = (
            sql.number(name) if dtype in ("double", "float") else sql.quoted(name)
        )
        count_exprs.append(
            f"struct({sql.literal(name)} AS column_name, count(*) - count({value_expr}) AS n_missing)"
        )
    return df.selectExpr(
        "count(*) AS n_rows", f"array({', '.join(count_exprs)}) AS gaps"
    )


def count_missing(df: DataFrame) -> MissingCounts:
    row_count, missing_counts = _aggregate_missing_counts(df).collect()[0]
    return MissingCounts(row_count, dict(missing_counts))


def missing_profile(df: DataFrame) -> DataFrame:
    """Return ``column_name``, ``n_missing``, ``missing_percent`` and ``sort_no``, highest missing percentage first."""
    sorted_counts_expr = f"array_sort(transform(gaps, gap -> struct(-{_PERCENT_SQL.format('gap.n_missing')} AS rank, gap)))"
    return (
        _aggregate_missing_counts(df)
        .selectExpr(f"posexplode({sorted_counts_expr}) AS (position, entry)")
        .selectExpr(
            "entry.gap.*",
            "abs(entry.rank) AS missing_percent",
            "position + 1 AS sort_no",
        )
    )


def missing_summary(df: DataFrame) -> DataFrame:
    """Return a single-row summary of size and completeness.

    A column counts as incomplete if its rounded missing percentage is at least 0.01%.
    """
    return _aggregate_missing_counts(df).selectExpr(
        "n_rows",
        "size(gaps) AS n_columns",
        "aggregate(gaps, 0L, (total, gap) -> total + gap.n_missing) AS missing_cells",
        f"size(filter(gaps, gap -> {_PERCENT_SQL.format('gap.n_missing')} > 0)) AS columns_with_missing",
    )
