"""Shared readers for the input tables in the data directory."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from kerbstone.operators.arcs import ParsedArcs, arcs_from_lines
from kerbstone.operators.classifier import Classifier, classifiers_from_tables
from kerbstone.operators.labels import LabelRule
from kerbstone.plans.register import SEVERITIES, STANDARD_LABEL
from kerbstone.sources import folders, workbooks
from kerbstone.sources.tables import Outputs, read_table

LINE_SCHEMA = "line_no bigint, entered_at timestamp_ntz, line_text string"


def read_crashes(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "crashes")


def read_labelled_crashes(
    spark: SparkSession, data_dir: str, label_rule: LabelRule = STANDARD_LABEL
) -> DataFrame:
    """Read the crashes that ``label_rule`` maps to a ``severity``. Duplicates are not removed."""
    return label_rule.labelled(read_crashes(spark, data_dir))


def unpack_workbooks(spark: SparkSession, data_dir: str, outputs: Outputs) -> str:
    """Extract the files archived in ``crash_workbooks`` to a directory, naming each by its workbook ID."""
    archive = read_table(spark, data_dir, "crash_workbooks")
    return unpack_files(
        archive.selectExpr("concat(workbook_id, '.xlsx') AS file_name", "file_bytes"),
        outputs,
    )


def unpack_files(archive: DataFrame, outputs: Outputs) -> str:
    """Write each row's ``file_bytes`` to a directory as ``file_name``, unless the same files are already extracted."""
    fingerprint = workbooks.fingerprint(archive, ["file_name", "file_bytes"])
    return outputs.table("files").publish(
        fingerprint, lambda target_dir: folders.write_files(archive, target_dir)
    )


def read_reports(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the scene reports, deduplicating redelivered rows."""
    return read_table(spark, data_dir, "scene_reports").distinct()


def load_stored_models(spark: SparkSession, data_dir: str) -> dict[str, Classifier]:
    inputs, layers = (
        read_table(spark, data_dir, name) for name in ("model_inputs", "model_layers")
    )
    return classifiers_from_tables(inputs, layers, SEVERITIES)


def read_road_map(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "road_map")


def read_estimates(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "goal_estimates")


def parse_road_lines(
    spark: SparkSession, data_dir: str, road_map: DataFrame
) -> ParsedArcs:
    return arcs_from_lines(
        read_table(spark, data_dir, "road_lines", LINE_SCHEMA), road_map
    )
