"""End-to-end tests for the model jobs, from raw tables to stored results, evaluated on held-out rows."""

from __future__ import annotations

import math

import pytest
from kerbstone.operators.training import COMPACT_CONFIG, DEEP_CONFIG
from kerbstone.plans import classification
from kerbstone.plans.classification import Task
from kerbstone.sources.tables import Outputs
from tests.brute_force import macro_f1
from tests.comparing import assert_rows_equal, to_tuples


def held_out_f1(predictions_pdf, prediction_col: str = "predicted") -> float:
    test_pdf = predictions_pdf[predictions_pdf.split_name == "test"]
    return macro_f1(list(test_pdf.severity), list(test_pdf[prediction_col]))


def test_classifies_custom_table_with_conflicting_column_names_and_composite_key(
    spark, output_dir
):
    input_df = spark.range(3000).selectExpr(
        "id % 50 AS `shop no`",
        "string(id div 50) AS till",
        "int(id % 7 = 0) AS label",
        "if(id % 7 = 0, 'late', 'fine') AS features",
        "CAST(id % 11 AS decimal(5, 1)) AS `weight.kg`",
        "string(id % 3) AS split_name",
        "current_date() AS sold_on",
    )
    config = {
        "method": "pre_outcome",
        "keys": ["shop no", "till"],
        "label": {"source": "label"},
        "fit_on_train": True,
    }
    task = Task.from_config(config | {"training": {"max_epochs": 5}})
    predictions_pdf = classification.classify(
        input_df, task, Outputs(spark, output_dir)
    ).toPandas()
    assert list(predictions_pdf.columns) == [
        "shop no",
        "till",
        "class_name",
        "split_name",
        "p_0",
        "p_1",
        "predicted",
    ]
    assert (predictions_pdf.predicted == predictions_pdf.class_name).all()


def test_training_row_filter_does_not_repeat_label_cleaning_per_split_boundary(spark):
    input_df = spark.range(500).selectExpr("id", "concat(' kind', id % 5) AS kind")
    task = Task.from_config(
        {
            "method": "one_hot",
            "keys": ["id"],
            "label": {"source": "kind", "strip": True},
        }
    )
    labelled_df = task.label.labelled(input_df)
    split = classification.fit_split(input_df, task)
    train_df = classification._get_training_rows(labelled_df, split).select("id")
    assert_rows_equal(
        train_df,
        to_tuples(split.assign(labelled_df).where("split_name = 'train'").select("id")),
    )
    assert train_df._jdf.queryExecution().optimizedPlan().toString().count("trim(") <= 2
