"""Detection of unseen categories and out-of-range values relative to a model's training data."""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions import sql
from kerbstone.operators.encoding import Vocabulary
from kerbstone.operators.statistics import Moments, column_moments, column_name_at
from kerbstone.runtime import run_in_parallel


@dataclass(frozen=True)
class TrainingBaseline:
    """The range of each numeric column and the vocabulary of each categorical column in the training data."""

    ranges: dict[str, Moments | None]
    vocabulary: Vocabulary

    @classmethod
    def fit(
        cls, df: DataFrame, numeric_cols: Sequence[str], categorical_cols: Sequence[str]
    ) -> TrainingBaseline:
        moments, vocabulary = run_in_parallel(
            df.sparkSession,
            lambda: column_moments(df, numeric_cols),
            lambda: Vocabulary.fit(df, categorical_cols),
        )
        return cls({name: moments.get(name) for name in numeric_cols}, vocabulary)

    def compare(self, df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
        """Return ``n_rows``, ``n_missing`` and ``n_unseen`` per group and column.

        ``n_unseen`` counts unseen categories and numeric values outside the training range.
        """
        code_cols = {
            name: f"_code_{index}" for index, name in enumerate(self.vocabulary.levels)
        }
        unseen_exprs = [
            (
                f"{sql.number(name)} NOT BETWEEN {sql.literal(bounds.low)} AND {sql.literal(bounds.high)}"
                if bounds
                else f"nullif({sql.number(name)} IS NOT NULL, false)"
            )
            for name, bounds in self.ranges.items()
        ]
        unseen_exprs += [
            f"if({sql.quoted(name)} IS NULL, NULL, {code_col} IS NULL)"
            for name, code_col in code_cols.items()
        ]
        explode_expr = (
            f"posexplode({sql.array(unseen_exprs, 'boolean')}) AS (position, is_unseen)"
        )
        counts_df = (
            self.vocabulary.with_codes(df, code_cols)
            .selectExpr(*group_cols, explode_expr)
            .groupBy(*group_cols, "position")
            .agg(
                F.count("*").alias("n_rows"),
                F.count("is_unseen").alias("n_present"),
                F.count_if("is_unseen").alias("n_unseen"),
            )
        )
        column_counts_df = counts_df.withColumn(
            "column_name", column_name_at([*self.ranges, *code_cols])
        )
        return column_counts_df.selectExpr(
            *group_cols,
            "column_name",
            "n_rows",
            "n_rows - n_present AS n_missing",
            "n_unseen",
        )
