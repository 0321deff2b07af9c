"""Class imbalance handling: class weights and SMOTE oversampling (Chawla et al., 2002)."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kerbstone.functions import sql, vectors
from kerbstone.functions.draws import DEFAULT_SEED, draw, seeded_uniform
from kerbstone.operators.joins import salted_lookup
from kerbstone.operators.labels import class_sizes
from kerbstone.operators.neighbors import class_neighbors
from kerbstone.operators.ranking import add_running_totals
from kerbstone.runtime import (
    materialize,
    create_small_dataframe,
    spread,
    get_parallelism,
)

# A base row that generates more samples than this is salted across several tasks.
TURNS_PER_SALT = 64


def balanced_weights(sizes: Mapping[str, int]) -> dict[str, float]:
    """Return ``total_rows / (num_classes * class_size)`` per class, so all classes have equal total weight."""
    total = sum(sizes.values())
    return {name: total / (len(sizes) * size) for name, size in sizes.items()}


def class_weight_column(label: str, sizes: Mapping[str, int]) -> Column:
    """Return each row's balanced class weight, or null if its class is not in ``sizes``."""
    weights = balanced_weights(sizes)
    lookup = f"map_from_arrays({sql.string_array(weights)}, {sql.array(map(sql.literal, weights.values()), 'double')})"
    return F.try_element_at(F.expr(lookup), label)


def class_distribution(df: DataFrame, label: str) -> DataFrame:
    """Return the row count ``n``, ``share`` and balanced ``weight`` of each class."""
    sizes = class_sizes(df, label)
    total = sum(sizes.values())
    weights = balanced_weights(sizes)
    report = [(name, size, size / total, weights[name]) for name, size in sizes.items()]
    return create_small_dataframe(
        df.sparkSession,
        report,
        f"{label} string, n bigint, share double, weight double",
    )


def minority_classes(df: DataFrame, label: str) -> tuple[dict[str, int], int]:
    """Return the size of each minority class and the size of the majority class."""
    sizes = class_sizes(df, label)
    majority_size = max(sizes.values(), default=0)
    return {
        name: size for name, size in sizes.items() if size < majority_size
    }, majority_size


def smote(
    df: DataFrame,
    key: str,
    label: str,
    k: int = 5,
    seed: int = DEFAULT_SEED,
    exact_neighbors: bool = False,
) -> DataFrame:
    """Oversample every class to the majority class size by interpolating between nearest neighbors.

    A synthetic row is ``base + gap * (neighbor - base)``, using one of the base row's ``k`` nearest
    neighbors in its class. The only row of a class is its own neighbor. Base rows are chosen round-robin
    within each class, in random order. Neighbor search is approximate unless ``exact_neighbors`` is set.

    Returns ``label``, ``is_synthetic``, ``sample_id`` (starting at 1 per class), ``base_id``,
    ``neighbor_id``, ``gap`` and ``features``. Original rows are included, with their own key as ``base_id``.

    ``df`` is scanned several times and should be materialized.
    """
    spark = df.sparkSession
    original = df.select(
        label,
        F.lit(False).alias("is_synthetic"),
        F.col(key).alias("base_id"),
        "features",
    )
    minority_sizes, target_size = minority_classes(df, label)
    minority = original.filter(F.col(label).isin(*minority_sizes))
    ranked = add_running_totals(
        minority.select(label, "base_id"),
        [label],
        [draw(seed, "base", "base_id"), "base_id"],
    )
    # A class over half the target size uses only some of its rows as bases, so the rest need no neighbors.
    has_unused_rows = any(2 * size > target_size for size in minority_sizes.values())
    bases = (
        ranked.filter(f"rows_before < {target_size} - group_weight")
        if has_unused_rows
        else None
    )
    neighbors = class_neighbors(
        minority, "base_id", label, k, exact_neighbors, only_for=bases
    )

    # Generate chunks of samples from a range instead of exploding the base rows, then join each chunk to its salted
    # base row. This keeps a single-row class as parallel as any other, and avoids replicating a large class.
    num_tasks = get_parallelism(spark)
    salt_counts = [
        min(num_tasks, -(-target_size // (size * TURNS_PER_SALT)))
        for size in minority_sizes.values()
    ]
    num_salts = F.get(
        F.lit(salt_counts).cast("array<int>"),
        vectors.class_index(F.col(label), list(minority_sizes)),
    )

    def explode_salts(table: DataFrame, *columns: str) -> DataFrame:
        return table.select(
            *columns, F.explode(F.sequence(F.lit(0), num_salts - 1)).alias("salt")
        )

    class_structs = (
        f"struct({sql.literal(name)}, {sql.literal(size)})"
        for name, size in minority_sizes.items()
    )
    max_chunks = max(
        (
            size * -(-(target_size - size) // (size * TURNS_PER_SALT))
            for size in minority_sizes.values()
        ),
        default=0,
    )
    chunks = (
        spark.range(max_chunks, numPartitions=num_tasks)
        .selectExpr(
            "id",
            f"inline({sql.array(class_structs, f'struct<{label}: string, size: bigint>')})",
        )
        .select(
            label,
            "size",
            F.expr("id % size AS rows_before"),
            (F.expr("id div size") % num_salts).cast("int").alias("salt"),
            F.expr(
                f"(id div size) * size * {TURNS_PER_SALT} + id % size + 1 AS sample_id"
            ),
        )
        .filter(f"sample_id <= {target_size} - size")
    )
    sample_ids = F.expr(
        f"sequence(sample_id, least(sample_id + size * {TURNS_PER_SALT - 1}, {target_size} - size), size)"
    )

    def draw_neighbor_rank(sample_id: Column) -> Column:
        neighbor_index = F.pmod(
            draw(seed, "neighbor", label, sample_id),
            F.expr(f"greatest(least({k}, size - 1), 1)"),
        )
        return F.struct(
            sample_id.alias("sample_id"), (neighbor_index + 1).cast("int").alias("rank")
        )

    # Keep samples with the same base and neighbor in one row, and explode them only after the last shuffle.
    salted_neighbors = explode_salts(
        neighbors, "base_id", "neighbor_rank", "neighbor_id"
    )
    pairs = materialize(
        chunks.join(
            explode_salts(ranked, label, "rows_before", "base_id"),
            [label, "rows_before", "salt"],
        )
        .select(
            label,
            "base_id",
            "salt",
            F.transform(sample_ids, draw_neighbor_rank).alias("draws"),
        )
        .withColumn("neighbor_rank", F.explode(F.array_distinct("draws.rank")))
        .withColumn(
            "sample_ids",
            F.expr("filter(draws, drawn -> drawn.rank = neighbor_rank).sample_id"),
        )
        .join(salted_neighbors, ["base_id", "neighbor_rank", "salt"], "left")
        .select(
            label,
            "base_id",
            "salt",
            "sample_ids",
            F.coalesce("neighbor_id", "base_id").alias("neighbor_id"),
        )
    )
    neighbor_features = minority.selectExpr(
        "base_id AS neighbor_id", "features AS neighbor"
    )
    synthetic = (
        salted_lookup(
            spread(pairs, "sample_ids"),
            neighbor_features,
            ["neighbor_id"],
            ["sample_ids"],
        )
        .join(
            explode_salts(minority, "base_id", "features"), ["base_id", "salt"], "left"
        )
        .withColumn("sample_id", F.explode("sample_ids"))
        .withColumn("gap", seeded_uniform(seed, "gap", label, "sample_id"))
        .selectExpr(
            label,
            "true AS is_synthetic",
            "sample_id",
            "base_id",
            "neighbor_id",
            "gap",
            "zip_with(features, neighbor, (from, to) -> from + gap * (to - from)) AS features",
        )
    )
    return synthetic.unionByName(original, allowMissingColumns=True)
