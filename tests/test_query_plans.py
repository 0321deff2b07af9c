"""Check that the physical plans of lazily evaluated jobs keep the properties needed to scale to large inputs."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import DataFrame

from kerbstone.cli import get_all_jobs
from kerbstone.functions import sql
from kerbstone.operators.classifier import score_with_models
from kerbstone.plans.classification import build_feature_table
from kerbstone.plans.inputs import read_crashes, load_stored_models
from kerbstone.plans.register import WEIGHTED_TASK
from kerbstone.sources.tables import Outputs


def get_executed_plan(df: DataFrame, capsys) -> str:
    df.collect()
    df.explain()
    return capsys.readouterr().out.split("== Initial Plan ==")[0]


@pytest.mark.parametrize(
    ("name", "columns"),
    [
        ("label_distribution", ["accident_type"]),
        ("severity_by_hour", ["crash_time", "accident_type"]),
    ],
)
def test_scan_prunes_unused_columns(spark, small_dir, capsys, name, columns):
    (read_schema,) = re.findall(
        r"ReadSchema: struct<(.*)>",
        get_executed_plan(get_all_jobs()[name](spark, small_dir), capsys),
    )
    assert re.findall(r"(\w+):", read_schema) == columns


@pytest.mark.parametrize(
    "name",
    ["missing_profile", "correlation_pairs", "severity_by_condition", "approx_medians"],
)
def test_profiles_use_single_scan_and_no_python_udfs(spark, small_dir, capsys, name):
    plan = get_executed_plan(get_all_jobs()[name](spark, small_dir), capsys)
    assert plan.count("FileScan") == 1
    assert "Python" not in plan and "InArrow" not in plan


def test_each_model_udf_is_evaluated_once_when_filtered(spark, small_dir, capsys):
    models = load_stored_models(spark, small_dir)
    scored_df = score_with_models(
        read_crashes(spark, small_dir), models, ["row_id"]
    ).filter("predicted = 'Fatal'")
    plan = get_executed_plan(scored_df, capsys)
    assert plan.count("ArrowEvalPython") == len(models)
    assert plan.count("FileScan") == 1 and "Exchange" not in plan


def test_projection_can_opt_out_of_whole_stage_codegen(spark, capsys):
    assert "*(1) Project" in get_executed_plan(
        spark.range(3).selectExpr("id + 1"), capsys
    )
    assert "*(1) Project" not in get_executed_plan(
        spark.range(3).selectExpr(sql.without_whole_stage_codegen("id + 1")), capsys
    )


def test_build_feature_table_scans_input_three_times(spark, small_dir):
    crashes_df = read_crashes(spark, small_dir)
    rows_read = spark.sparkContext.accumulator(0)

    def count_rows(batches):
        for batch in batches:
            rows_read.add(len(batch))
            yield batch

    build_feature_table(
        crashes_df.mapInArrow(count_rows, crashes_df.schema),
        WEIGHTED_TASK,
        Outputs(spark),
    )
    assert rows_read.value == 3 * crashes_df.count()
