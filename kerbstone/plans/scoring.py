"""Batch scoring jobs that apply stored models to scene reports and the crash register."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.operators import metrics
from kerbstone.operators.arcs import arcs_from_adjacency, flag_known_places
from kerbstone.operators.classifier import probability_columns, score_with_models
from kerbstone.operators.cost_trees import nearest_goals
from kerbstone.operators.importance import permutation_importance
from kerbstone.operators.joins import salted_lookup
from kerbstone.plans.inputs import (
    read_labelled_crashes,
    read_crashes,
    read_estimates,
    read_reports,
    read_road_map,
    load_stored_models,
)
from kerbstone.plans.register import KEY_COLUMNS, SEVERE_CLASSES, SEVERITIES
from kerbstone.runtime import run_in_parallel, materialize, spread
from kerbstone.sources.tables import Outputs


def score_scene_reports(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Predict the severity of each newly reported crash with every stored model.

    Returns one row per report and model, with the four class probabilities and the predicted class.
    """
    scored = score_with_models(
        read_reports(spark, data_dir),
        load_stored_models(spark, data_dir),
        ["report_id"],
    )
    scores = scored.select(
        "report_id", "model_name", *probability_columns(SEVERITIES), "predicted"
    )
    return Outputs(spark, output_dir).write(
        "scores", scores, partition_by=["model_name"]
    )


def evaluate_stored_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute log loss, accuracy and F1 for each stored model on the labelled crashes."""
    crashes = spread(read_labelled_crashes(spark, data_dir), "row_id")
    scored = score_with_models(
        crashes, load_stored_models(spark, data_dir), ["severity"]
    )
    counts = metrics.aggregate_predictions(
        scored, "severity", SEVERITIES, ["model_name"]
    )
    return metrics.overall_scores(counts, ["model_name"]).drop("majority_share")


def feature_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the permutation importance of each scene feature for every stored model.

    ``importance`` is the ratio of permuted to baseline log loss; 1 means the feature has no effect.
    """
    return permutation_importance(
        read_labelled_crashes(spark, data_dir),
        load_stored_models(spark, data_dir),
        "severity",
        KEY_COLUMNS,
    )


def dispatch_severe_crashes(
    spark: SparkSession, data_dir: str, model_name: str = "deep"
) -> DataFrame:
    """Find the nearest destination, such as a hospital, for each report predicted to be severe.

    Destinations are the goals in ``goal_estimates``. ``status`` is ``invalid`` if the place is not in the
    road map, and ``unreachable`` if it has no route to any destination.
    """
    road_map = read_road_map(spark, data_dir)

    def find_severe_reports() -> DataFrame:
        scored = load_stored_models(spark, data_dir)[model_name].score(
            read_reports(spark, data_dir)
        )
        severe_reports = scored.filter(F.col("predicted").isin(*SEVERE_CLASSES)).select(
            "report_id", "place", "predicted"
        )
        return materialize(
            flag_known_places(severe_reports, "place", road_map, "is_known")
        )

    reports, nearest_destinations = run_in_parallel(
        spark,
        find_severe_reports,
        lambda: nearest_goals(
            arcs_from_adjacency(road_map).arcs, read_estimates(spark, data_dir)
        ),
    )
    return salted_lookup(
        reports, nearest_destinations, ["place"], ["report_id"]
    ).selectExpr(
        "report_id",
        "predicted",
        "CASE WHEN NOT is_known THEN 'invalid' WHEN destination IS NULL THEN 'unreachable' ELSE 'ok' END AS status",
        "if(is_known, destination, NULL) AS destination",
        "if(is_known, coalesce(total_cost, double('inf')), NULL) AS total_cost",
    )


def severity_risk_by_place(
    spark: SparkSession, data_dir: str, model_name: str = "deep"
) -> DataFrame:
    """Aggregate expected severe crashes in new reports by place and join the historical crash counts.

    ``expected_severe`` is the sum of the reports' Fatal and Serious probabilities.
    """
    reports = read_reports(spark, data_dir).filter("place IS NOT NULL")
    severe_probability = sum(
        F.col("probabilities")[SEVERITIES.index(name)] for name in SEVERE_CLASSES
    )
    predicted_risk = (
        load_stored_models(spark, data_dir)[model_name]
        .score(reports)
        .groupBy("place")
        .agg(
            F.count("*").alias("n_reports"),
            F.sum(severe_probability).alias("expected_severe"),
            F.count_if(F.col("predicted").isin(*SEVERE_CLASSES)).alias(
                "n_predicted_severe"
            ),
        )
    )
    historical_counts = (
        read_crashes(spark, data_dir)
        .groupBy("place")
        .agg(
            F.count("*").alias("n_past_crashes"),
            F.count_if(F.col("accident_type").isin(*SEVERE_CLASSES)).alias(
                "n_past_severe"
            ),
        )
    )
    return predicted_risk.join(historical_counts, "place", "left").fillna(
        0, ["n_past_crashes", "n_past_severe"]
    )
