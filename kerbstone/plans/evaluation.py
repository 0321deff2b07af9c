"""Evaluate logged predictions against the ground-truth severities in the crash register.

Duplicate log entries count once. Malformed predictions and crashes without a severity are excluded.
Separate predictions by the same model for the same crash are each counted.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions import vectors
from kerbstone.operators import metrics
from kerbstone.plans.inputs import read_labelled_crashes
from kerbstone.plans.register import SCENE_TEXT_COLUMNS, SEVERE_CLASSES, SEVERITIES
from kerbstone.sources.tables import Outputs, read_table

# A risk score is a probability multiplied by this factor and rounded to an integer.
RISK_SCALE = 10_000

_BY_MODEL = ["model_name"]


def filter_valid_predictions(log_df: DataFrame) -> DataFrame:
    """Keep predictions with valid probabilities, adding the ``label`` index and ``predicted`` class name."""
    valid_df = log_df.filter(
        metrics.invalid_probability_reason("probabilities", len(SEVERITIES)).isNull()
    )
    indexed_df = valid_df.withColumn("label", vectors.argmax("probabilities"))
    return indexed_df.withColumn(
        "predicted", vectors.class_name(F.col("label"), SEVERITIES)
    )


def predicted_classes(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the predicted class and confidence for each logged prediction.

    A valid prediction has four probabilities in [0, 1]. Invalid ones are written to ``malformed`` with a reason.
    """
    log_df = read_table(spark, data_dir, "prediction_log")
    checked_df = log_df.withColumn(
        "reason", metrics.invalid_probability_reason("probabilities", len(SEVERITIES))
    )
    Outputs(spark, output_dir).write(
        "malformed", checked_df.filter("reason IS NOT NULL").distinct()
    )
    columns = [
        "prediction_id",
        "model_name",
        "row_id",
        "label",
        "predicted",
        "array_max(probabilities) AS confidence",
    ]
    return filter_valid_predictions(log_df).selectExpr(columns).distinct()


def loss_and_accuracy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's log loss, accuracy and majority-class baseline (``majority_share``)."""
    return metrics.overall_scores(
        _aggregate_predictions(spark, data_dir), _BY_MODEL
    ).drop("macro_f1", "weighted_f1")


def confusion_matrix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's full 4x4 severity confusion matrix, as counts and proportions."""
    return metrics.confusion_matrix(
        _aggregate_predictions(spark, data_dir), SEVERITIES, _BY_MODEL
    )


def classification_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute per-severity metrics for each model, since overall accuracy hides performance on rare classes."""
    return metrics.classification_report(
        _aggregate_predictions(spark, data_dir), _BY_MODEL
    ).withColumnRenamed("class_name", "severity")


def average_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the macro and support-weighted averages of each model's per-class metrics."""
    return metrics.average_scores(_aggregate_predictions(spark, data_dir), _BY_MODEL)


def per_class_scores_by_day(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute daily metrics for drift monitoring, with one row per model, day, severity and metric."""
    group_cols = ["model_name", "scored_on"]
    return metrics.per_class_scores(
        _aggregate_predictions(spark, data_dir, group_cols), group_cols
    ).withColumnRenamed("class_name", "severity")


def errors_by_condition(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute each model's error rate per scene condition to show where it underperforms.

    ``n_severe_missed`` counts the costly false negatives: Fatal or Serious crashes predicted as a milder class.
    """
    predictions_df = _read_labelled_predictions(spark, data_dir, [], SCENE_TEXT_COLUMNS)
    return metrics.errors_by_condition(
        predictions_df, "severity", SCENE_TEXT_COLUMNS, SEVERE_CLASSES, _BY_MODEL
    )


def severe_risk_thresholds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count true and false positives for severe crashes at every risk threshold, for tuning alerts.

    The risk score is the predicted probability of Fatal or Serious, in basis points.
    """
    severe_probability = sum(
        F.col("probabilities")[SEVERITIES.index(name)] for name in SEVERE_CLASSES
    )
    scored_df = _read_labelled_predictions(
        spark, data_dir, ["probabilities"]
    ).withColumns(
        {
            "risk": F.round(RISK_SCALE * severe_probability).cast("int"),
            "is_severe": F.col("severity").isin(*SEVERE_CLASSES),
        }
    )
    return metrics.threshold_curve(scored_df, "risk", "is_severe", _BY_MODEL)


def model_head_to_head(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compare each pair of models on the crashes that both have scored.

    Only each model's latest prediction per crash is used.
    """
    latest_df = (
        filter_valid_predictions(read_table(spark, data_dir, "prediction_log"))
        .groupBy("row_id", "model_name")
        .agg(
            F.max_by("predicted", F.struct("scored_at", "prediction_id")).alias(
                "predicted"
            )
        )
    )
    labels_df = read_labelled_crashes(spark, data_dir).select("row_id", "severity")
    return metrics.compare_models_pairwise(
        latest_df.join(labels_df, "row_id"), "row_id", "severity"
    )


def _read_labelled_predictions(
    spark: SparkSession,
    data_dir: str,
    logged: Sequence[str],
    conditions: Sequence[str] = (),
) -> DataFrame:
    """Deduplicate valid predictions and join them to crash severities, pruning columns before the shuffle."""
    log_df = filter_valid_predictions(
        read_table(spark, data_dir, "prediction_log")
    ).withColumn("scored_on", F.to_date("scored_at"))
    deduplicated_df = log_df.select(
        *dict.fromkeys(["prediction_id", "row_id", "model_name", "predicted", *logged])
    ).distinct()
    return deduplicated_df.join(
        read_labelled_crashes(spark, data_dir).selectExpr(
            "row_id", "severity", *conditions
        ),
        "row_id",
    )


def _aggregate_predictions(
    spark: SparkSession, data_dir: str, by: Sequence[str] = _BY_MODEL
) -> DataFrame:
    return metrics.aggregate_predictions(
        _read_labelled_predictions(spark, data_dir, ["probabilities", *by]),
        "severity",
        SEVERITIES,
        by,
    )
