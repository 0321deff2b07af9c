from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from kerbstone.functions.network import Network
from kerbstone.operators import importance, metrics
from kerbstone.operators.classifier import score_with_models
from kerbstone.operators.importance import permutation_importance
from kerbstone.operators.training import COMPACT_CONFIG, DEEP_CONFIG
from kerbstone.plans import scoring
from kerbstone.plans.inputs import read_labelled_crashes, load_stored_models
from kerbstone.plans.register import KEY_COLUMNS, SEVERITIES


def test_importance_matches_scoring_a_permuted_table(spark, small_dir):
    crashes = read_labelled_crashes(spark, small_dir).toArrow().sort_by("row_id")
    models = load_stored_models(spark, small_dir)
    permuted_crashes = pa.concat_tables(
        [crashes[len(crashes) // 2 :], crashes[: len(crashes) // 2]]
    )
    actual = {
        (row.model_name, row.column_name): row
        for row in scoring.feature_importance(spark, small_dir).collect()
    }

    def evaluate_models(table: pa.Table) -> list:
        scored_df = score_with_models(
            spark.createDataFrame(table), models, ["severity"]
        )
        counts_df = metrics.aggregate_predictions(
            scored_df, "severity", SEVERITIES, ["model_name"]
        )
        return metrics.overall_scores(counts_df, ["model_name"]).collect()

    for column in ("speed_limit", "collision_type"):
        for expected in evaluate_models(
            crashes.drop_columns(column).append_column(column, permuted_crashes[column])
        ):
            row = actual[expected.model_name, column]
            assert (row.shuffled_loss, row.shuffled_macro_f1) == pytest.approx(
                (expected.log_loss, expected.macro_f1)
            )
    for expected in evaluate_models(crashes):
        rows = sorted(
            (row for row in actual.values() if row.model_name == expected.model_name),
            key=lambda row: row[-1],
        )
        assert len(rows) == len(
            {
                slot.column_name
                for slot in models[expected.model_name].preprocessor.slots
            }
        )
        assert rows == sorted(rows, key=lambda row: -row.shuffled_loss)
        assert (rows[0].n, rows[0].importance) == pytest.approx(
            (expected.n, rows[0].shuffled_loss / expected.log_loss)
        )


def test_empty_input_returns_no_importances(spark, small_dir):
    empty_df = read_labelled_crashes(spark, small_dir).filter("row_id IS NULL")
    assert permutation_importance(
        empty_df, load_stored_models(spark, small_dir), "severity", KEY_COLUMNS
    ).isEmpty()


def test_rescores_only_rows_changed_by_permutation(monkeypatch):
    original_predict = Network.predict
    batch_sizes = []

    def spy_predict(network, rows):
        batch_sizes.append(len(rows))
        return original_predict(network, rows)

    monkeypatch.setattr(Network, "predict", spy_predict)
    batch = pa.record_batch(
        {
            "_label": [0, 1],
            "_own": [[1.0, 2.0], [1.0, 3.0]],
            "features": [[1.0, 2.0], [1.0, 4.0]],
        }
    )
    network = Network.initial(2, COMPACT_CONFIG.hidden, 2, seed=1)
    partial_counts = importance._score_permutations(
        network, np.array(["a", "b"]), ["no", "yes"], [batch]
    )
    assert [sum(counts["n"].to_pylist()) for counts in partial_counts] == [2, 2, 2]
    assert batch_sizes == [2, 0, 0, 1]


@pytest.mark.parametrize(("plan", "absorbed"), [(DEEP_CONFIG, 3), (COMPACT_CONFIG, 0)])
def test_layer_folding_preserves_predictions(plan, absorbed):
    rng = np.random.default_rng(0)
    initial_network = Network.initial(5, plan.hidden, 3, seed=1)
    network = Network(
        5,
        initial_network.layers,
        initial_network.weights + rng.normal(0, 0.1, len(initial_network.weights)),
    )
    features = rng.standard_normal((40, 5))
    assert len(network.layers) - len(network.folded().layers) == absorbed
    assert network.folded().predict(features) == pytest.approx(
        network.predict(features), rel=1e-10
    )
