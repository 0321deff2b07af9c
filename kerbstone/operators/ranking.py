"""Row numbers and running totals that scale to arbitrarily large groups."""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.runtime import materialize, materialize_with_count

ROWS_PER_RANGE = 1_000_000


def add_running_totals(
    df: DataFrame,
    group_cols: Sequence[str],
    order_by: Sequence[Column | str],
    weight_col: str | None = None,
    rows_per_range: int = ROWS_PER_RANGE,
) -> DataFrame:
    """Add exclusive running totals ``rows_before`` and ``weight_before`` per group, plus the total ``group_weight``.

    A regular window sorts an entire group in one task, so it is used only when ``group_cols`` is non-empty and
    the row count is at most ``rows_per_range``. Otherwise the data is range-partitioned, and the running totals
    within each partition are offset by the totals of the preceding partitions. Rows are accumulated in
    ``order_by`` order. ``group_cols`` must not contain null values.
    """
    row_weight = F.col(weight_col) if weight_col else F.lit(1)
    df, row_count = materialize_with_count(df)
    if group_cols and row_count <= rows_per_range:
        totals = _preceding_totals(
            Window.partitionBy(*group_cols).orderBy(*order_by), F.lit(1), row_weight
        )
        return df.withColumns(
            {
                **totals,
                "group_weight": F.sum(row_weight).over(Window.partitionBy(*group_cols)),
            }
        )

    num_partitions = max(
        math.ceil(row_count / rows_per_range),
        df.sparkSession.sparkContext.defaultParallelism,
    )
    # Range boundaries are sampled, so materialize the result to give both uses the same partitioning.
    partitioned_df = materialize(
        df.repartitionByRange(num_partitions, *group_cols, *order_by).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_totals_df = partitioned_df.groupBy(*group_cols, "_range").agg(
        F.count("*").alias("_rows"), F.sum(row_weight).alias("_weight")
    )
    offset_exprs = _preceding_totals(
        Window.partitionBy(*group_cols).orderBy("_range"),
        F.col("_rows"),
        F.col("_weight"),
    )
    offsets_df = partition_totals_df.select(
        *group_cols,
        "_range",
        *[total.alias(f"_{name}") for name, total in offset_exprs.items()],
        F.sum("_weight").over(Window.partitionBy(*group_cols)).alias("group_weight"),
    )
    local_totals = _preceding_totals(
        Window.partitionBy(*group_cols, "_range").orderBy(*order_by),
        F.lit(1),
        row_weight,
    )
    return partitioned_df.join(offsets_df, [*group_cols, "_range"]).select(
        *df.columns,
        *[
            (total + F.col(f"_{name}")).alias(name)
            for name, total in local_totals.items()
        ],
        "group_weight",
    )


def _preceding_totals(window, row_count: Column, weight: Column) -> dict[str, Column]:
    running_window = window.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return {
        "rows_before": F.sum(row_count).over(running_window) - row_count,
        "weight_before": F.sum(weight).over(running_window) - weight,
    }
