"""Streaming jobs for scene reports. Each job deduplicates by report ID and includes late-arriving reports."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.operators.classifier import probability_columns
from kerbstone.operators.novelty import TrainingBaseline
from kerbstone.plans.inputs import read_crashes, load_stored_models
from kerbstone.plans.register import SCENE_NUMERIC_COLUMNS, SCENE_TEXT_COLUMNS
from kerbstone.sources.tables import Outputs
from kerbstone.streaming.feeds import Feed

REPORT_SCHEMA = ", ".join(
    [
        "report_id bigint, received_at timestamp_ntz, occurred_at timestamp_ntz, place string",
        *[f"{name} double" for name in SCENE_NUMERIC_COLUMNS],
        *[f"{name} string" for name in SCENE_TEXT_COLUMNS],
    ]
)


def stream_score_scene_reports(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed | None = None,
    model_name: str = "deep",
) -> DataFrame:
    """Write the class probabilities and predicted severity of each incoming scene report to ``scores``."""
    outputs = Outputs(spark, output_dir)
    feed = feed or Feed.replay(data_dir, "scene_reports", outputs)
    model = load_stored_models(spark, data_dir)[model_name]
    scored = model.score(_read_deduplicated_reports(spark, feed))
    scores = scored.select(
        "report_id", "place", *probability_columns(model.classes), "predicted"
    )
    return feed.keep_table(scores, outputs, "scores")


def stream_hourly_severity(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed | None = None,
    model_name: str = "compact",
) -> DataFrame:
    """Maintain running report counts by crash hour (event time) and predicted severity.

    Late reports update the hour in which the crash occurred. ``n_late`` counts reports delayed by over an hour.
    """
    outputs = Outputs(spark, output_dir)
    feed = feed or Feed.replay(data_dir, "scene_reports", outputs)
    model = load_stored_models(spark, data_dir)[model_name]
    scored = model.score(
        _read_deduplicated_reports(spark, feed).filter("occurred_at IS NOT NULL")
    )
    hourly_groups = scored.groupBy(
        F.to_date("occurred_at").alias("occurred_on"),
        F.hour("occurred_at").alias("hour_of_day"),
        "predicted",
    )
    counts = hourly_groups.agg(
        F.count("*").alias("n_reports"),
        F.expr("count_if(received_at > occurred_at + INTERVAL 1 HOUR) AS n_late"),
    )
    return feed.keep_table(
        counts, outputs, "hourly_counts", ["occurred_on", "hour_of_day", "predicted"]
    )


def stream_input_quality(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Monitor incoming reports for data drift from the crash register used to train the models.

    Emits one row per day and column, covering missing values and ``n_unseen`` (new categories or out-of-range numbers).
    """
    outputs = Outputs(spark, output_dir)
    feed = feed or Feed.replay(data_dir, "scene_reports", outputs)
    baseline = TrainingBaseline.fit(
        read_crashes(spark, data_dir), SCENE_NUMERIC_COLUMNS, SCENE_TEXT_COLUMNS
    )
    reports = _read_deduplicated_reports(spark, feed).withColumn(
        "received_on", F.to_date("received_at")
    )
    profile = baseline.compare(reports, ["received_on"]).withColumnRenamed(
        "n_rows", "n_reports"
    )
    return feed.keep_table(
        profile, outputs, "input_quality", ["received_on", "column_name"]
    )


def _read_deduplicated_reports(spark: SparkSession, feed: Feed) -> DataFrame:
    # No watermark: it would drop late-arriving reports, which must be counted.
    return feed.read(spark, REPORT_SCHEMA).dropDuplicates(["report_id"])
