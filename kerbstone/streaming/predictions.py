"""Streaming model evaluation on the prediction log."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.plans.evaluation import filter_valid_predictions
from kerbstone.plans.inputs import read_labelled_crashes
from kerbstone.sources.tables import Outputs
from kerbstone.streaming.feeds import Feed, static_side

LOG_SCHEMA = "prediction_id bigint, scored_at timestamp_ntz, model_name string, row_id bigint, probabilities array<double>"


def stream_confusion_matrix(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Maintain running counts of actual versus predicted severity for each model as predictions are logged."""
    outputs = Outputs(spark, output_dir)
    feed = feed or Feed.replay(data_dir, "prediction_log", outputs)
    valid_df = filter_valid_predictions(feed.read(spark, LOG_SCHEMA)).select(
        "prediction_id", "model_name", "row_id", "predicted"
    )
    key = ["model_name", "actual", "predicted"]
    with static_side(
        read_labelled_crashes(spark, data_dir).selectExpr(
            "row_id", "severity AS actual"
        ),
        "row_id",
    ) as labels_df:
        labelled_df = valid_df.dropDuplicates(["prediction_id"]).join(
            labels_df, "row_id"
        )
        return feed.keep_table(
            labelled_df.groupBy(key).agg(F.count("*").alias("n")),
            outputs,
            "confusion_counts",
            key,
        )
