"""Lookup joins that handle data skew by salting hot keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.draws import DEFAULT_SEED, draw
from kerbstone.runtime import estimate_size_bytes, get_parallelism

# Hot key detection samples one in KEY_SAMPLING rows and ignores keys with an estimated count below MIN_HOT_ROWS.
KEY_SAMPLING = 16
MIN_HOT_ROWS = 256
# Only the most frequent keys can account for a significant share of a task's input.
HOT_KEYS_PER_TASK = 4


def salted_lookup(
    df: DataFrame,
    lookup_df: DataFrame,
    on: Sequence[str],
    salt_by: Sequence[Column | str],
    how: str = "left",
) -> DataFrame:
    """Join ``df`` to a ``lookup_df`` that has few rows per key, distributing hot keys across tasks.

    Rows with hot keys are salted by a hash of ``salt_by``, which should vary within a key, and the matching lookup
    rows are replicated once per salt. Other keys are joined unsalted. ``df`` is read twice: eagerly to sample
    its keys, and again for the join. ``how`` must be ``left`` or ``inner``.
    Salting is skipped if ``lookup_df`` is within the session's broadcast threshold.
    """
    spark = df.sparkSession
    parallelism = get_parallelism(df.sparkSession)
    can_broadcast = (
        estimate_size_bytes(lookup_df) <= spark._jconf.autoBroadcastJoinThreshold()
    )
    hot_key_hashes = (
        [] if can_broadcast else _find_hot_keys(df, on, salt_by, parallelism)
    )
    if not hot_key_hashes:
        return df.join(lookup_df, list(on), how)

    left_types = dict(df.dtypes)
    hot_hashes_sql = ", ".join(f"{key_hash}L" for key_hash in hot_key_hashes)

    def with_salt(side_df: DataFrame, salt: Column) -> DataFrame:
        # Equal keys only hash to the same value if their data types match.
        side_types = dict(side_df.dtypes)
        join_keys = [
            (
                name
                if side_types[name] == left_types[name]
                else F.col(name).try_cast(left_types[name])
            )
            for name in on
        ]
        hashed_df = side_df.withColumn("_key", F.xxhash64(*join_keys))
        with_salt_count_df = hashed_df.withColumn(
            "_salts", F.expr(f"if(_key IN ({hot_hashes_sql}), {parallelism}, 1)")
        )
        return with_salt_count_df.withColumn("_salt", salt).drop("_key", "_salts")

    salted_df = with_salt(df, F.pmod(F.xxhash64(*salt_by), "_salts").cast("int"))
    replicated_df = with_salt(
        lookup_df, F.expr("explode_outer(sequence(0, _salts - 1))")
    )
    return salted_df.join(replicated_df, [*on, "_salt"], how).drop("_salt")


def _find_hot_keys(
    df: DataFrame, on: Sequence[str], salt_by: Sequence[Column | str], parallelism: int
) -> list[int]:
    """Return hashes of the most frequent join keys. These only affect partitioning, never the join result."""
    sample_df = df.filter(draw(DEFAULT_SEED, "hot keys", *salt_by) % KEY_SAMPLING == 0)
    counts_df = sample_df.groupBy(F.xxhash64(*on).alias("key")).count()
    hot_keys_df = counts_df.filter(
        F.col("count") * KEY_SAMPLING >= max(MIN_HOT_ROWS, parallelism)
    )
    return [
        row.key
        for row in hot_keys_df.orderBy(F.desc("count"), "key")
        .limit(HOT_KEYS_PER_TASK * parallelism)
        .collect()
    ]
