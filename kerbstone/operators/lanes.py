"""A salted cogroup that prevents skewed keys from overloading a task."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbstone.runtime import materialize_with_count, get_parallelism

# Maximum number of times one task replicates a row. Larger fan-outs are split across two stages.
MAX_FAN_OUT = 1024


class SaltBuckets:
    """Input rows salted into buckets (the ``lane`` column), with each key's bucket count based on its row count.

    Rows with the same ``unit_col`` value are co-located, so a key's bucket count is capped at its approximate
    number of distinct units. A key's shared data, which must be bounded in size, is replicated to each of its
    buckets; keys with no input rows get no replica. Replicating beyond one copy per task adds no parallelism,
    so past that point a key's buckets grow up to ``max_rows_per_lane``.
    """

    def __init__(
        self,
        df: DataFrame,
        key: str,
        unit_col: str,
        rows_per_lane: int,
        max_rows_per_lane: int | None = None,
    ):
        distinct_units = F.greatest(
            F.approx_count_distinct(F.xxhash64(unit_col), rsd=0.2), F.lit(1)
        )
        target_buckets, min_buckets = (
            F.ceil(F.count("*") / bucket_size)
            for bucket_size in (rows_per_lane, max_rows_per_lane or rows_per_lane)
        )
        max_buckets = F.greatest(min_buckets, F.lit(get_parallelism(df.sparkSession)))
        bucket_counts_df = df.groupBy(key).agg(
            F.least(target_buckets, max_buckets, distinct_units).alias("lanes")
        )
        self._key = key
        self._counts, self._very_hot_keys = materialize_with_count(
            bucket_counts_df, f"lanes > {MAX_FAN_OUT}"
        )
        self._work = (
            df.join(self._counts, key)
            .withColumn("lane", F.pmod(F.xxhash64(unit_col), "lanes"))
            .drop("lanes")
        )

    def copied(self, shared_df: DataFrame, only_for: str | None = None) -> DataFrame:
        """Replicate each row of ``shared_df`` to every salt bucket (``lane``) of its key.

        ``only_for`` names an additional join key, so that each bucket receives only the rows its input references.
        """
        join_keys = [self._key, only_for] if only_for else [self._key]
        if only_for:
            buckets_df = self._work.select(*join_keys, "lane").distinct()
        else:
            buckets_df = self._counts.selectExpr(
                self._key, "explode(sequence(0, lanes - 1)) AS lane"
            )
        if self._very_hot_keys:
            buckets_df = buckets_df.withColumn("relay", F.col("lane") % MAX_FAN_OUT)
            first_stage_df = shared_df.join(
                buckets_df.select(*join_keys, "relay").distinct(), join_keys
            )
            join_keys = [*join_keys, "relay"]
            shared_df = first_stage_df.repartition(
                get_parallelism(shared_df.sparkSession), *join_keys
            )
        return shared_df.join(buckets_df, join_keys).drop("relay")

    def apply(
        self,
        replicated_df: DataFrame,
        func: Callable[[pa.Table, pa.Table], pa.Table],
        schema: StructType,
    ) -> DataFrame:
        """Call ``func(rows, replica)`` once per non-empty bucket. ``replicated_df`` must come from ``copied``."""
        empty_result = to_arrow_schema(schema).empty_table()
        num_partitions = get_parallelism(replicated_df.sparkSession)
        # Re-alias the columns to avoid ambiguous references when both sides derive from the same DataFrame.
        left, right = (
            side_df.toDF(*side_df.columns)
            .repartition(num_partitions, self._key, "lane")
            .groupBy(self._key, "lane")
            for side_df in (self._work, replicated_df)
        )
        return left.cogroup(right).applyInArrow(
            lambda rows, replica: func(rows, replica) if len(rows) else empty_result,
            schema,
        )
