"""Evaluation metrics for classification.

``aggregate_predictions`` aggregates the rows once into counts per actual and predicted class, and the reports
derive from that small DataFrame. ``group_cols`` identifies the groups to evaluate separately, such as each model.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kerbstone.functions import sql, vectors
from kerbstone.functions.network import PROBABILITY_FLOOR
from kerbstone.operators import statistics

_METRIC_NAMES = ("precision", "recall", "f1")


def invalid_probability_reason(probabilities_col: str, num_classes: int) -> Column:
    """Return the reason a logged probability array is invalid, or null if it has one value in [0, 1] per class."""
    return F.expr(f"""CASE
          WHEN {probabilities_col} IS NULL THEN 'no_probabilities'
          WHEN size({probabilities_col}) != {num_classes} THEN 'wrong_length'
          WHEN array_contains({probabilities_col}, double('nan')) IS NOT FALSE THEN 'missing_value'
          WHEN array_min({probabilities_col}) < 0 OR array_max({probabilities_col}) > 1 THEN 'out_of_range'
        END""")


def aggregate_predictions(
    predictions_df: DataFrame,
    label_col: str,
    classes: Sequence[str],
    group_cols: Sequence[str],
) -> DataFrame:
    """Compute the row count ``n`` and summed cross-entropy ``loss`` per group, ``actual`` and ``predicted`` class."""
    true_class_prob = F.get(
        "probabilities", vectors.class_index(F.col(label_col), classes)
    )
    clipped_prob = F.least(
        F.greatest(true_class_prob, F.lit(PROBABILITY_FLOOR)),
        F.lit(1 - PROBABILITY_FLOOR),
    )
    grouped = predictions_df.groupBy(
        *group_cols, F.col(label_col).alias("actual"), "predicted"
    )
    return grouped.agg(
        F.count("*").alias("n"), F.sum(-F.log(clipped_prob)).alias("loss")
    )


def confusion_matrix(
    counts_df: DataFrame, classes: Sequence[str], group_cols: Sequence[str]
) -> DataFrame:
    """Return the count ``n`` and ``share_of_actual`` for every confusion matrix cell, including zero counts."""
    classes_sql = sql.string_array(classes)
    cells_df = (
        counts_df.groupBy(*group_cols)
        .agg(
            F.expr(
                "map_from_entries(collect_list(struct(array(actual, predicted), n))) AS found"
            )
        )
        .selectExpr("*", f"explode({classes_sql}) AS actual")
        .selectExpr("*", f"explode({classes_sql}) AS predicted")
        .selectExpr(
            *group_cols,
            "actual",
            "predicted",
            "coalesce(try_element_at(found, array(actual, predicted)), 0) AS n",
        )
    )
    return cells_df.withColumn(
        "share_of_actual",
        F.try_divide("n", F.sum("n").over(Window.partitionBy(*group_cols, "actual"))),
    )


def _per_class_metrics(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    totals_df = (
        counts_df.selectExpr(
            "*", "explode(array_distinct(array(actual, predicted))) AS class_name"
        )
        .groupBy(*group_cols, "class_name")
        .agg(
            F.expr("sum(if(actual = class_name, n, 0)) AS support"),
            F.expr("sum(if(predicted = class_name, n, 0)) AS n_predicted"),
            F.expr("sum(if(actual = predicted, n, 0)) AS hits"),
            F.expr("sum(if(actual = class_name, loss, 0)) AS loss"),
        )
    )
    return totals_df.selectExpr(
        "*",
        "coalesce(try_divide(hits, n_predicted), 0) AS precision_score",
        "coalesce(try_divide(hits, support), 0) AS recall_score",
        "2 * hits / (support + n_predicted) AS f1_score",
    )


def classification_report(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return support, precision, recall and F1 for each class that appears in the labels or predictions."""
    return _per_class_metrics(counts_df, group_cols).drop("hits", "loss")


def per_class_scores(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return the classification report in long format for charting, with one ``metric`` and ``score`` per row."""
    stack_args = ", ".join(f"'{name}', {name}_score" for name in _METRIC_NAMES)
    return _per_class_metrics(counts_df, group_cols).selectExpr(
        *group_cols,
        "class_name",
        f"stack({len(_METRIC_NAMES)}, {stack_args}) AS (metric, score)",
    )


def average_scores(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Average precision, recall and F1 across classes, both unweighted (``macro``) and by support (``weighted``)."""
    weighted_df = _per_class_metrics(counts_df, group_cols).selectExpr(
        "*", "stack(2, 'macro', 1L, 'weighted', support) AS (averaging, weight)"
    )
    mean_exprs = [
        F.expr(f"sum(weight * {name}_score) / sum(weight) AS {name}_score")
        for name in _METRIC_NAMES
    ]
    return weighted_df.groupBy(*group_cols, "averaging").agg(
        F.sum("support").alias("support"), *mean_exprs
    )


def overall_scores(counts_df: DataFrame, group_cols: Sequence[str]) -> DataFrame:
    """Return log loss, accuracy, macro and weighted F1, and the majority-class baseline accuracy per group."""
    grouped = _per_class_metrics(counts_df, group_cols).groupBy(*group_cols)
    return grouped.agg(
        F.expr("sum(support) AS n"),
        F.expr("sum(loss) / sum(support) AS log_loss"),
        F.expr("sum(hits) / sum(support) AS accuracy"),
        F.expr("avg(f1_score) AS macro_f1"),
        F.expr("sum(support * f1_score) / sum(support) AS weighted_f1"),
        F.expr("max(support) / sum(support) AS majority_share"),
    )


def threshold_curve(
    scored_df: DataFrame,
    score_col: str,
    is_positive_col: str,
    group_cols: Sequence[str],
) -> DataFrame:
    """Compute precision, recall and false positive rate at each distinct score threshold, plus the ROC AUC.

    Rows scoring at or above ``threshold`` are predicted positive. Rows are pre-aggregated by score, so a group's
    window has one row per distinct score; round the scores to bound its size.
    """
    counts_df = scored_df.groupBy(*group_cols, F.col(score_col).alias("threshold")).agg(
        F.count_if(is_positive_col).alias("positives"),
        F.count_if(~F.col(is_positive_col)).alias("negatives"),
    )
    group_window = Window.partitionBy(*group_cols)
    true_positives, false_positives = (
        F.sum(name).over(group_window.orderBy(F.desc("threshold")))
        for name in ("positives", "negatives")
    )
    total_positives, total_negatives = (
        F.sum(name).over(group_window).cast("double")
        for name in ("positives", "negatives")
    )
    # Each negative forms a concordant pair with every higher-scoring positive; ties count as half.
    concordant_pairs = F.sum(
        F.col("negatives") * (F.col("n_caught") - F.col("positives") / 2)
    ).over(group_window)
    return counts_df.withColumns(
        {"n_caught": true_positives, "false_alarms": false_positives}
    ).select(
        *group_cols,
        "threshold",
        F.expr("n_caught + false_alarms AS n_flagged"),
        "n_caught",
        F.expr("n_caught / (n_caught + false_alarms) AS precision_score"),
        F.try_divide("n_caught", total_positives).alias("recall_score"),
        F.try_divide("false_alarms", total_negatives).alias("false_alarm_rate"),
        F.try_divide(concordant_pairs, total_positives * total_negatives).alias(
            "roc_auc"
        ),
    )


def errors_by_condition(
    predictions_df: DataFrame,
    label_col: str,
    condition_cols: Sequence[str],
    severe_classes: Sequence[str],
    group_cols: Sequence[str],
) -> DataFrame:
    """Count errors, and severe cases predicted as non-severe, for each value of each condition column."""
    is_false_negative = F.col(label_col).isin(*severe_classes) & ~F.col(
        "predicted"
    ).isin(*severe_classes)
    flagged_df = predictions_df.withColumns(
        {"wrong": F.col(label_col) != F.col("predicted"), "missed": is_false_negative}
    )
    melted_df = statistics.drop_null_values(
        statistics.melt_string_columns(
            flagged_df, condition_cols, [*group_cols, "wrong", "missed"]
        )
    )
    counts_df = melted_df.groupBy(*group_cols, "position", "value").agg(
        F.count("*").alias("n"),
        F.count_if("wrong").alias("n_wrong"),
        F.count_if("missed").alias("n_severe_missed"),
    )
    return counts_df.withColumn(
        "column_name", statistics.column_name_at(condition_cols)
    ).selectExpr(
        *group_cols,
        "column_name",
        "value AS category",
        "n",
        "n_wrong",
        "n_wrong / n AS error_rate",
        "n_severe_missed",
    )


def compare_models_pairwise(
    predictions_df: DataFrame, key_col: str, label_col: str
) -> DataFrame:
    """Compare each pair of models on the rows both scored. Expects at most one prediction per ``model_name`` and key.

    Rows with the same label and predictions are pre-aggregated, so model pairs are generated once
    per distinct combination rather than once per row.
    """
    model_predictions = F.expr(
        "sort_array(collect_list(struct(model_name, predicted))) AS verdicts"
    )
    combinations_df = (
        predictions_df.groupBy(key_col, label_col)
        .agg(model_predictions)
        .groupBy(label_col, "verdicts")
        .count()
    )
    pairs_df = combinations_df.selectExpr(
        "*", "posexplode(verdicts) AS (position, b)"
    ).selectExpr("*", "explode(slice(verdicts, 1, position)) AS a")
    a_correct = F.col("a.predicted") == F.col(label_col)
    b_correct = F.col("b.predicted") == F.col(label_col)
    conditions = {
        "n_shared": F.lit(True),
        "n_agree": F.col("a.predicted") == F.col("b.predicted"),
        "n_both_right": a_correct & b_correct,
        "n_only_a": a_correct & ~b_correct,
        "n_only_b": b_correct & ~a_correct,
    }
    sum_exprs = [
        F.sum(F.when(condition, F.col("count")).otherwise(0)).alias(name)
        for name, condition in conditions.items()
    ]
    return pairs_df.groupBy(
        F.col("a.model_name").alias("model_a"), F.col("b.model_name").alias("model_b")
    ).agg(*sum_exprs)
