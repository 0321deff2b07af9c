"""Bounded samples for fitting classifiers and indexes."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.draws import seeded_uniform
from kerbstone.runtime import collect_bounded, materialize, create_small_dataframe

MAX_CLASSES = 512


def balanced_sample(
    df: DataFrame, key_column: str, max_rows: int, seed: int
) -> DataFrame:
    """Sample up to ``max_rows`` rows with an equal quota per ``label``, adding a zero-based ``rank`` within each label.

    Rows are selected by a hash of ``key_column``, so the sample does not depend on partitioning, and are
    deduplicated by label and key. A class smaller than its quota is included in full, every class
    gets at least one row, and rows with a null label are excluded.
    """
    labeled_df = df.filter("label IS NOT NULL").withColumn(
        "draw", seeded_uniform(seed, "sample", key_column)
    )
    class_counts = collect_bounded(
        labeled_df.groupBy("label").agg(F.approx_count_distinct("draw", 0.02)),
        MAX_CLASSES,
        "classes",
    )
    quota = max(max_rows // max(len(class_counts), 1), 1)
    # Oversample to allow for sampling variance and the error in the approximate counts.
    oversampled_quota = int(1.2 * quota) + 20
    label_type = df.schema["label"].dataType.simpleString()
    labels = F.lit([label for label, _ in class_counts]).cast(f"array<{label_type}>")
    rates = F.map_from_arrays(
        labels,
        F.lit([oversampled_quota / count for _, count in class_counts]).cast(
            "array<double>"
        ),
    )
    sampled_df = labeled_df.filter(F.col("draw") < rates[F.col("label")])
    candidates_df = materialize(sampled_df.dropDuplicates(["label", "draw"]))

    ranks = []
    selected_counts = dict.fromkeys((label for label, _ in class_counts), 0)
    for label, draw in sorted(
        collect_bounded(
            candidates_df.select("label", "draw"),
            3 * oversampled_quota * len(class_counts),
            "draws",
        )
    ):
        if selected_counts[label] < quota:
            ranks.append((label, draw, selected_counts[label]))
            selected_counts[label] += 1
    ranks_df = create_small_dataframe(
        df.sparkSession, ranks, f"label {label_type}, draw double, rank int"
    )
    return candidates_df.join(F.broadcast(ranks_df), ["label", "draw"]).drop("draw")
