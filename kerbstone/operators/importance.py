"""Permutation importance (Breiman, 2001): how much model performance degrades when one column is permuted."""

from __future__ import annotations

from collections.abc import Iterator, Mapping, Sequence
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.functions import sql, vectors
from kerbstone.functions.network import Network, cross_entropy
from kerbstone.operators import metrics
from kerbstone.operators.classifier import Classifier
from kerbstone.operators.ranking import add_running_totals
from kerbstone.runtime import materialize, spread, union_all

# column_name is null for the unpermuted baseline.
_PREDICTION_COUNTS_SCHEMA = (
    "column_name string, actual string, predicted string, n bigint, loss double"
)


def permutation_importance(
    df: DataFrame,
    models: Mapping[str, Classifier],
    label_col: str,
    order_by: Sequence[str],
) -> DataFrame:
    """Compute baseline and permuted log loss and macro F1 for each model and input column.

    The permutation is a circular shift by half the row count, with rows sorted by ``order_by``.
    It needs no seed and is the same for every column, so a single join covers all columns and all
    permutations are scored in one pass. ``importance`` is the permuted loss divided by the baseline loss.
    """
    input_cols = sorted(
        {
            slot.column_name
            for model in models.values()
            for slot in model.preprocessor.slots
        }
    )
    input_struct = F.struct(*map(sql.quoted, input_cols)).alias("own")
    indexed_df = add_running_totals(
        df.select(*order_by, F.col(label_col).alias("actual"), input_struct),
        [],
        order_by,
    )
    shifted_df = indexed_df.selectExpr(
        "actual",
        "own",
        "(rows_before + group_weight div 2) % group_weight AS rows_before",
    )
    pairs_df = materialize(
        shifted_df.join(
            indexed_df.selectExpr("rows_before", "own AS donor"), "rows_before"
        )
    )

    group_cols = ["model_name", "column_name"]
    count_dfs = (
        _count_permuted_predictions(spread(pairs_df), model).withColumn(
            "model_name", F.lit(name)
        )
        for name, model in models.items()
    )
    scores_df = metrics.overall_scores(union_all(count_dfs), group_cols)
    model_window = Window.partitionBy("model_name")

    def baseline_score(metric_col: str) -> Column:
        return F.max(F.when(F.col("column_name").isNull(), F.col(metric_col))).over(
            model_window
        )

    comparison_df = scores_df.select(
        *group_cols,
        "n",
        baseline_score("log_loss").alias("base_loss"),
        F.col("log_loss").alias("shuffled_loss"),
        baseline_score("macro_f1").alias("base_macro_f1"),
        F.col("macro_f1").alias("shuffled_macro_f1"),
    )
    importance_df = comparison_df.filter("column_name IS NOT NULL").withColumn(
        "importance", F.expr("shuffled_loss / base_loss")
    )
    # Round away floating-point error from summation order so that columns with no effect tie.
    rank_window = model_window.orderBy(F.round("importance", 12).desc(), "column_name")
    return importance_df.withColumn("importance_rank", F.row_number().over(rank_window))


def _count_permuted_predictions(pairs_df: DataFrame, model: Classifier) -> DataFrame:
    """Compute confusion counts and summed loss for the baseline and for each permuted column.

    Each feature slot depends on a single column, so permuting a column only requires copying its slots
    from the donor row's feature vector.
    """
    labelled_df = pairs_df.select(
        vectors.class_index(F.col("actual"), model.classes).alias("_label"),
        "donor",
        "own.*",
    )
    original_features_df = model.preprocessor.transform(labelled_df).selectExpr(
        "_label", "features AS _own", "donor.*"
    )
    paired_features_df = model.preprocessor.transform(original_features_df).select(
        "_label", "_own", "features"
    )
    slot_cols = np.array([slot.column_name for slot in model.preprocessor.slots])
    return paired_features_df.mapInArrow(
        partial(_score_permutations, model.network.folded(), slot_cols, model.classes),
        _PREDICTION_COUNTS_SCHEMA,
    )


def _score_permutations(
    network: Network,
    readers: np.ndarray,
    classes: Sequence[str],
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    class_names = pa.array(classes)
    for batch in batches:
        labels = batch["_label"].to_numpy()
        features = vectors.to_matrix(batch["_own"])
        donor_features = vectors.to_matrix(batch["features"])
        baseline_probabilities = network.predict(features)
        diff_mask = features != donor_features
        for column in [None, *np.unique(readers).tolist()]:
            # Reuse the baseline probabilities for rows that the permutation leaves unchanged.
            slot_indices = np.flatnonzero(readers == column)
            changed_rows = np.flatnonzero(diff_mask[:, slot_indices].any(axis=1))
            permuted_features = features[changed_rows]
            probabilities = baseline_probabilities.copy()
            permuted_features[:, slot_indices] = donor_features[
                np.ix_(changed_rows, slot_indices)
            ]
            probabilities[changed_rows] = network.predict(permuted_features)
            cell_indices = labels * len(classes) + probabilities.argmax(axis=1)
            counts = np.bincount(cell_indices)
            losses = np.bincount(cell_indices, cross_entropy(probabilities, labels))
            nonzero_cells = np.flatnonzero(counts)
            yield pa.record_batch(
                {
                    "column_name": pa.array([column] * len(nonzero_cells), pa.string()),
                    "actual": class_names.take(nonzero_cells // len(classes)),
                    "predicted": class_names.take(nonzero_cells % len(classes)),
                    "n": counts[nonzero_cells],
                    "loss": losses[nonzero_cells],
                }
            )
