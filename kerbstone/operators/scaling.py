"""Standardise columns by their mean and population standard deviation."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbstone.functions import sql
from kerbstone.operators.schema import replace_columns
from kerbstone.operators.statistics import column_moments
from kerbstone.runtime import create_small_dataframe


@dataclass(frozen=True)
class Scaler:
    """Standard scaler with a mean and scale per column. Missing values, and columns with no values at fit time, yield null."""

    statistics: dict[str, tuple[float | None, float | None]]

    @classmethod
    def fit(cls, df: DataFrame, columns: Sequence[str]) -> Scaler:
        column_stats = {
            name: (moments.center, moments.spread)
            for name, moments in column_moments(df, columns).items()
        }
        return cls({name: column_stats.get(name, (None, None)) for name in columns})

    def transform(self, df: DataFrame) -> DataFrame:
        scaled_exprs = {
            name: f"({sql.number(name)} - {sql.literal(mean)}) / {sql.literal(scale)}"
            for name, (mean, scale) in self.statistics.items()
        }
        return replace_columns(df, scaled_exprs)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(name, mean, scale) for name, (mean, scale) in self.statistics.items()]
        return create_small_dataframe(
            spark, rows, "column_name string, mean double, scale double"
        )
