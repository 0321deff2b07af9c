"""Missing value imputation: the exact median for numeric columns and the mode for categorical columns."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from kerbstone.functions import sql
from kerbstone.operators import statistics
from kerbstone.operators.schema import (
    CATEGORICAL,
    NUMERIC,
    existing_columns,
    replace_columns,
)
from kerbstone.runtime import run_in_parallel, create_small_dataframe

# Fill value for an all-null categorical column.
UNKNOWN_TEXT = "Unknown"


@dataclass(frozen=True)
class Imputer:
    """Per-column fill values. An entirely missing numeric column has no fill value and stays null."""

    numbers: dict[str, float | None]
    texts: dict[str, str]

    @classmethod
    def fit(
        cls, df: DataFrame, columns: Sequence[str], fallback: str = UNKNOWN_TEXT
    ) -> Imputer:
        numeric_cols = existing_columns(df, columns, NUMERIC)
        categorical_cols = existing_columns(df, columns, CATEGORICAL)
        medians, modes = run_in_parallel(
            df.sparkSession,
            lambda: statistics.compute_medians(df, numeric_cols),
            lambda: statistics.compute_modes(df, categorical_cols),
        )
        return cls(
            {name: medians.get(name) for name in numeric_cols},
            {name: modes.get(name, fallback) for name in categorical_cols},
        )

    def transform(self, df: DataFrame) -> DataFrame:
        numeric_exprs = {
            name: f"coalesce({sql.number(name)}, {sql.literal(fill)})"
            for name, fill in self.numbers.items()
        }
        categorical_exprs = {
            name: f"coalesce({sql.text(name)}, {sql.literal(fill)})"
            for name, fill in self.texts.items()
        }
        return replace_columns(df, numeric_exprs | categorical_exprs)

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(name, fill, None) for name, fill in self.numbers.items()]
        rows += [(name, None, fill) for name, fill in self.texts.items()]
        return create_small_dataframe(
            spark, rows, "column_name string, fill_number double, fill_text string"
        )
