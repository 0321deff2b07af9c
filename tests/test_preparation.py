"""Tests for cleaning, imputation, encoding and scaling on synthetic rows, including the large-data code paths."""

from __future__ import annotations

import math
import random
from collections import Counter
from fractions import Fraction

import pytest
from pyspark.sql import functions as F

from kerbstone.functions import sql
from kerbstone.operators import encoding, missing, schema
from kerbstone.operators.encoding import Vocabulary
from kerbstone.operators.imputation import Imputer
from kerbstone.operators.labels import LabelRule
from kerbstone.operators.preprocessing import NUMBER, Preprocessor, FeatureSlot
from kerbstone.operators.pruning import PruningRules, prune_columns
from kerbstone.operators.ranking import add_running_totals
from kerbstone.operators.scaling import Scaler
from kerbstone.plans import profiling as profiling_jobs
from kerbstone.sources.tables import Outputs
from tests.comparing import assert_rows_equal, read_rows, to_tuples


def test_sql_literals_round_trip(spark):
    values = [
        "plain",
        "it's",
        "back\\slash",
        "${env:HOME}",
        "line\nbreak",
        "\N{BUS}",
        "",
        -(2**63),
        -1e-300,
        math.inf,
        None,
    ]
    assert (
        list(spark.range(1).selectExpr(*map(sql.literal, values)).collect()[0])
        == values
    )


@pytest.mark.parametrize("rows_per_range", [50, 10_000])
def test_running_totals_match_window_functions(spark, rows_per_range):
    df = spark.range(900).selectExpr(
        "if(id % 3 = 0, 'hot', string(id % 50)) AS kind", "id", "id % 7 AS n"
    )
    expected_df = df.selectExpr(
        "*",
        "row_number() OVER (PARTITION BY kind ORDER BY id DESC) - 1",
        "sum(n) OVER (PARTITION BY kind ORDER BY id DESC) - n",
        "sum(n) OVER (PARTITION BY kind)",
    )
    assert_rows_equal(
        add_running_totals(df, ["kind"], [F.desc("id")], "n", rows_per_range),
        to_tuples(expected_df),
    )


def test_column_name_normalization_and_selection(spark):
    df = spark.createDataFrame(
        [], "`Road Type` string, `a.b` decimal(5, 2), day date, Age int"
    )
    assert schema.normalize_column_names(df).columns == [
        "Road_Type",
        "a.b",
        "day",
        "Age",
    ]
    assert schema.columns_by_role(df, schema.NUMERIC, exclude=["Age"]) == ["a.b"]
    assert schema.existing_columns(df, ["Age", "absent", "day"]) == ["Age", "day"]
    assert schema.drop_columns(df, ["age", "a.b", "absent"]).columns == [
        "Road Type",
        "day",
        "Age",
    ]
    renamed_df = schema.normalize_column_names(
        df.withColumn("road_type", F.lit(1)), {"day": "Age"}
    )
    assert renamed_df.columns == ["Road_Type", "a.b", "Age", "Age.1", "road_type.1"]


def test_sparse_columns_are_pruned_only_above_missing_threshold(spark):
    df = spark.range(10).selectExpr(
        "id",
        "if(id < 7, NULL, 1) AS seven",
        "if(id < 8, double('nan'), 1) AS eight",
        "1 AS victim_movement",
    )
    rules = PruningRules(
        max_missing=0.7, tokens=("victim", "movement"), identity=("id",)
    )
    assert prune_columns(df, rules, protected=["id"]).columns == ["id", "seven"]
    assert rules.decide("Victim_movement", Fraction(0)) == "kept"


def test_missing_label_column_raises_descriptive_error(spark, output_dir):
    with pytest.raises(ValueError, match="lacks outcome, needed as the label column"):
        LabelRule("outcome").labelled(spark.range(1))
    with pytest.raises(ValueError, match="accident_type"):
        profiling_jobs.publish_profile(spark.range(1), Outputs(spark, output_dir))


def test_profile_skips_missing_columns_and_overwrites_on_rerun(spark, output_dir):
    for row_count in (5, 3):
        report_df = profiling_jobs.publish_profile(
            spark.range(row_count).selectExpr("'pdo' AS accident_type"),
            Outputs(spark, output_dir),
        )
    assert {row[0] for row in to_tuples(report_df)} == {"shape", "missing", "labels"}
    assert_rows_equal(
        Outputs(spark, output_dir).read("labels"),
        [("raw", "pdo", 3.0), ("standard", "PDO", 3.0)],
    )


def test_single_null_in_large_table_only_affects_missing_cell_count(spark):
    assert_rows_equal(
        missing.missing_summary(spark.range(60_004).selectExpr("nullif(id, 0) AS x")),
        [(60_004, 1, 1, 0)],
    )


def test_imputation_and_scaling(spark):
    rows = [
        (1.0, "b", 5, None),
        (2.0, "a", 5, None),
        (3.0, "b", 5, None),
        (4.0, "a", 5, None),
        (math.nan, None, None, None),
    ]
    df = spark.createDataFrame(
        rows, "`a.x` double, word string, same int, nothing string"
    )
    assert to_tuples(Imputer.fit(df, df.columns).transform(df))[-1] == (
        2.5,
        "a",
        5.0,
        "Unknown",
    )
    numeric_df = spark.createDataFrame(
        [(1.0, 0.1), (3.0, 0.1), (None, 0.1)], "x double, same double"
    )
    assert to_tuples(
        Scaler.fit(numeric_df, numeric_df.columns).transform(numeric_df)
    ) == [(-1.0, 0.0), (1.0, 0.0), (None, 0.0)]


@pytest.mark.parametrize("broadcast_bytes", [0, encoding.BROADCAST_BYTES])
def test_high_cardinality_columns_are_encoded_by_join(
    spark, monkeypatch, broadcast_bytes
):
    monkeypatch.setattr(encoding, "BROADCAST_BYTES", broadcast_bytes)
    rng = random.Random(3)
    words = [
        rng.choice(["hot", None, str(rng.randrange(-200, 200))]) for _ in range(1500)
    ]
    vocabulary = Vocabulary.fit(
        spark.createDataFrame(enumerate(words), "id int, word string"), ["word"]
    )
    expected_codes = {
        word: code for code, word in enumerate(sorted(set(words) - {None}))
    }
    inference_rows = list(enumerate([*words, "unseen"]))
    assert not vocabulary.levels["word"].is_complete
    assert_rows_equal(
        vocabulary.encode(spark.createDataFrame(inference_rows, "id int, word string")),
        [(row_id, expected_codes.get(word)) for row_id, word in inference_rows],
    )


def test_reloaded_preprocessor_encodes_null_and_unseen_values_consistently(
    spark, tmp_path
):
    train_df = spark.range(200).selectExpr(
        "id",
        "if(id < 50, 'hot', string(id)) AS place",
        "if(id < 150, 'b', 'a') AS kind",
    )
    fitted = Preprocessor.fit_ordinal(train_df, ["place", "kind"])
    fitted.save(spark, str(tmp_path))
    loaded = Preprocessor.load(spark, str(tmp_path))
    assert loaded.slots == fitted.slots

    inference_df = spark.createDataFrame(
        [(1, None, None), (2, "new", "new")], train_df.schema.toNullable()
    )

    def scale_codes(*codes):
        return [
            (code - slot.center) / slot.spread
            for code, slot in zip(codes, fitted.slots, strict=True)
        ]

    actual_df = loaded.transform(inference_df, count_unseen=True).select(
        "id", "features", "n_unseen"
    )
    assert_rows_equal(
        actual_df, [(1, scale_codes(150, 1), 0), (2, scale_codes(151, 2), 2)]
    )


def test_missing_feature_value_or_column_raises(spark):
    invalid_preprocessor = Preprocessor(
        (FeatureSlot("x", NUMBER, fill_number=math.nan),)
    )
    with pytest.raises(Exception, match="A feature is missing"):
        invalid_preprocessor.transform(
            spark.createDataFrame([(None,)], "x double")
        ).collect()
    with pytest.raises(ValueError, match="lacks x"):
        invalid_preprocessor.transform(spark.range(1))


@pytest.mark.parametrize("tables", ["medium_dir", "awkward_dir"])
def test_sketches_stay_within_error_bounds(spark, request, tables):
    data_dir = request.getfixturevalue(tables)
    crashes = read_rows(data_dir, "crashes")
    for column, count, median in to_tuples(
        profiling_jobs.approx_medians(spark, data_dir)
    ):
        values = [
            row[column]
            for row in crashes
            if row[column] is not None and not math.isnan(row[column])
        ]
        assert count == len(values) and (median is None) == (not values)
        assert (
            max(sum(x < median for x in values), sum(x > median for x in values))
            <= 0.501 * count
        )
    for column, count, distinct_count, mode in to_tuples(
        profiling_jobs.approx_category_profile(spark, data_dir)
    ):
        counts = Counter(row[column] for row in crashes if row[column] is not None)
        assert count == counts.total() and (
            mode in counts or mode is None and not counts
        )
        assert abs(distinct_count - len(counts)) <= max(2, 0.05 * len(counts))
        assert max(counts.values(), default=0) - counts[mode] <= 0.01 * count
