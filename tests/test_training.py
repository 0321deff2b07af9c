"""Tests for network math, learning rate scheduling, distributed training, checkpointing and model persistence."""

from __future__ import annotations

from dataclasses import replace

import numpy as np
import pytest
from pyspark.sql import functions as F

from kerbstone.functions import network as arithmetic
from kerbstone.functions.network import (
    DENSE,
    RELU,
    Layer,
    Network,
    backpropagate,
    cross_entropy,
)
from kerbstone.operators import epochs
from kerbstone.operators.classifier import Classifier
from kerbstone.operators.preprocessing import NUMBER, Preprocessor, FeatureSlot
from kerbstone.operators.training import (
    COMPACT_CONFIG,
    DEEP_CONFIG,
    TrainingConfig,
    train,
)
from tests.comparing import assert_rows_equal, to_tuples

FAST_TRAINING_CONFIG = replace(DEEP_CONFIG, max_epochs=6, learning_rate=0.01)


@pytest.fixture(scope="module")
def rings(spark):
    """Return 2D points labeled by distance from the origin, so the classes are not linearly separable."""
    points = np.random.default_rng(0).standard_normal((6000, 2))
    labels = np.digitize(np.linalg.norm(points, axis=1), [0.9, 1.5])
    rows = [
        (row_id, point, int(labels[row_id]), 1.0, row_id < 1000)
        for row_id, point in enumerate(points.tolist())
    ]
    return spark.createDataFrame(
        rows,
        "identity int, features array<double>, label int, weight double, is_validation boolean",
    )


@pytest.mark.parametrize("plan", [DEEP_CONFIG, COMPACT_CONFIG])
def test_gradients_match_finite_differences(plan):
    rng = np.random.default_rng(1)
    network = Network.initial(5, plan.hidden, 3, seed=1)
    weights = network.weights + rng.normal(0, 0.05, len(network.weights))
    batch = rng.standard_normal((9, 5)), rng.integers(0, 3, 9), rng.uniform(0.5, 3, 9)

    def compute_loss(params, gradient):
        dropout_rng = np.random.default_rng(
            2
        )  # Fixed seed so every call uses the same dropout masks.
        output = backpropagate(
            network.layers,
            network.tensors(params.copy()),
            network.tensors(gradient),
            batch,
            dropout_rng,
        )
        return np.mean(cross_entropy(output, batch[1]) * batch[2])

    gradient = np.zeros_like(weights)
    scratch_gradient = np.zeros_like(weights)
    compute_loss(weights, gradient)
    for tensors in network.tensors(np.arange(len(weights))):
        for indices in tensors.values():
            step = np.zeros_like(weights)
            step[indices] = rng.normal(0, 1e-7, indices.shape)
            finite_diff = (
                compute_loss(weights + step, scratch_gradient)
                - compute_loss(weights - step, scratch_gradient)
            ) / 2
            assert gradient @ step == pytest.approx(finite_diff, rel=1e-4, abs=1e-13)


def test_early_stopping_treats_equal_loss_as_no_improvement():
    config = replace(COMPACT_CONFIG, patience=2)
    assert config.next_rate([1.0, 0.8, 0.9]) == 0.001
    assert config.next_rate([1.0, 0.8, 0.9, 0.8]) is None
    assert config.next_rate(list(range(100, 0, -1))) is None


def test_learning_rate_halves_on_plateau_until_minimum():
    plateau_losses = [1 - 1e-7 * epoch for epoch in range(99)]
    assert [
        DEEP_CONFIG.next_rate(plateau_losses[:count]) for count in (0, 7, 8, 14, 15, 99)
    ] == [
        1e-3,
        1e-3,
        5e-4,
        5e-4,
        2.5e-4,
        1e-6,
    ]
    assert DEEP_CONFIG.next_rate([*plateau_losses[:7], 0.5, 0.6]) == 1e-3


def test_model_averaging_converges_and_keeps_best_epoch(rings):
    result = train(rings, 3, replace(FAST_TRAINING_CONFIG, max_epochs=15, replicas=4))
    features, labels = map(
        np.array,
        zip(
            *to_tuples(rings.filter("is_validation").select("features", "label")),
            strict=True,
        ),
    )
    probabilities = result.best.predict(features)
    assert np.mean(probabilities.argmax(axis=1) == labels) > 0.85
    assert cross_entropy(probabilities, labels).mean() == pytest.approx(
        min(result.val_losses), rel=1e-5
    )


def test_history_follows_schedule_despite_speculative_epochs(rings):
    config = replace(
        FAST_TRAINING_CONFIG,
        max_epochs=14,
        learning_rate=0.3,
        plateau_patience=1,
        patience=4,
    )
    result = train(rings, 3, config)
    rates = [epoch.learning_rate for epoch in result.history]
    assert [*rates, None] == [
        config.next_rate(result.val_losses[:count]) for count in range(len(rates) + 1)
    ]
    assert len(set(rates)) > 1


def test_training_is_independent_of_partitioning_and_merge_depth(rings, monkeypatch):
    config = replace(FAST_TRAINING_CONFIG, max_epochs=2, replicas=7)
    baseline = train(rings, 3, config)
    monkeypatch.setattr(epochs, "MERGE_FAN_IN", 2)
    assert train(rings.repartition(3), 3, config).val_losses == pytest.approx(
        baseline.val_losses, rel=1e-4
    )


def test_replica_layout_depends_on_config_and_data_size():
    layouts = [
        DEEP_CONFIG.layout(num_rows, num_rows, 40)
        for num_rows in (1, 10_000, 60_000, 10**9)
    ]
    assert layouts == [(2, 1), (2, 1), (8, 1), (1024, 15)]
    assert replace(DEEP_CONFIG, replicas=3).layout(60_000, 60_000, 4000) == (3, 5)


def test_training_is_independent_of_core_count(spark, rings, monkeypatch):
    expanded_df = rings.withColumn(
        "identity", F.expr("explode(sequence(identity, 17999, 6000))")
    )
    runs = []
    for cores in (1, 16):
        monkeypatch.setattr(type(spark.sparkContext), "defaultParallelism", cores)
        runs.append(
            train(
                expanded_df.repartition(cores),
                3,
                replace(FAST_TRAINING_CONFIG, max_epochs=2),
            )
        )
    assert runs[0].history == runs[1].history
    assert np.array_equal(runs[0].best.weights, runs[1].best.weights)


def test_optimizer_steps_accumulate_across_rounds(rings):
    result = train(
        rings, 3, replace(FAST_TRAINING_CONFIG, max_epochs=3, local_steps=10)
    )
    assert result.optimizer.steps == pytest.approx(3 * 5000 / 2 / 64, abs=12)
    assert result.history[-1].accuracy > 0.7


def test_evicted_shards_are_recomputed_deterministically(spark, rings, monkeypatch):
    config = replace(FAST_TRAINING_CONFIG, max_epochs=2)
    original_sweep = epochs.ShardedDataset.sweep
    baseline = train(rings, 3, config)

    def clear_cache_and_sweep(*args):
        spark.catalog.clearCache()
        return original_sweep(*args)

    monkeypatch.setattr(epochs.ShardedDataset, "sweep", clear_cache_and_sweep)
    assert train(rings, 3, config).history == baseline.history


def test_sample_weights_shift_class_probabilities(spark):
    weighted_df = spark.range(2000).selectExpr(
        "id AS identity",
        "array(1D) AS features",
        "int(id % 2) AS label",
        "if(id % 2 = 1, 3D, 1D) AS weight",
        "id < 10 AS is_validation",
    )
    config = TrainingConfig(
        (Layer(DENSE, 4), Layer(RELU)),
        max_epochs=15,
        learning_rate=0.02,
        plateau_patience=None,
    )
    history = train(weighted_df, 2, config).history
    # With a constant feature, the optimal probability for the upweighted class is 0.75; epochs fluctuate around it.
    assert np.mean([epoch.val_loss for epoch in history]) == pytest.approx(
        -np.log(0.75 * 0.25) / 2, abs=0.03
    )
    assert np.mean([epoch.loss for epoch in history]) == pytest.approx(
        -np.log(0.75**3 * 0.25) / 2, abs=0.03
    )


def test_resumed_run_matches_uninterrupted_run(rings, tmp_path):
    uninterrupted = train(rings, 3, FAST_TRAINING_CONFIG)
    train(rings, 3, FAST_TRAINING_CONFIG, state_dir=str(tmp_path), stop_after=3)
    # Simulate corrupt checkpoints left by attempts that crashed while writing epoch 4.
    (tmp_path / "epoch-00004-cut.npz").write_bytes(
        next(tmp_path.glob("epoch-00003-*")).read_bytes()[:5000]
    )
    (tmp_path / "epoch-00004-empty.npz").write_bytes(b"")

    resumed = train(rings, 3, FAST_TRAINING_CONFIG, state_dir=str(tmp_path))
    assert [epoch.attempt for epoch in resumed.history] == [1, 1, 1, 2, 2, 2]
    assert resumed.val_losses == uninterrupted.val_losses
    assert np.array_equal(resumed.best.weights, uninterrupted.best.weights)
    with pytest.raises(ValueError, match="other rows or settings"):
        train(rings, 3, FAST_TRAINING_CONFIG, seed=7, state_dir=str(tmp_path))


def test_training_requires_validation_rows(rings):
    with pytest.raises(ValueError, match="one validation row"):
        train(rings.filter("NOT is_validation"), 3)


def test_load_preserves_scores_and_rejects_incomplete_model(spark, tmp_path):
    model = Classifier(
        Preprocessor((FeatureSlot("id", NUMBER),)),
        Network.initial(1, COMPACT_CONFIG.hidden, 2, seed=3),
        ("no", "yes"),
    )
    model.save(spark, str(tmp_path / "whole"))
    assert_rows_equal(
        Classifier.load(spark, str(tmp_path / "whole")).score(spark.range(-5, 5)),
        to_tuples(model.score(spark.range(-5, 5))),
    )

    model.preprocessor.save(spark, str(tmp_path / "part"))
    with pytest.raises(FileNotFoundError, match="part is missing or incomplete"):
        Classifier.load(spark, str(tmp_path / "part"))
    (tmp_path / "part" / "_SUCCESS").touch()
    with pytest.raises(FileNotFoundError, match="layers is missing or incomplete"):
        Classifier.load(spark, str(tmp_path / "part"))


@pytest.mark.parametrize("plan", [DEEP_CONFIG, COMPACT_CONFIG])
def test_stacked_replicas_match_individually_trained_replicas(plan):
    rng = np.random.default_rng(4)
    initial_state = epochs.OptimizerState.start(
        Network.initial(5, plan.hidden, 3, seed=1)
    )
    epoch_config = epochs.EpochConfig(1, 0.01, plan.batch_size, 42)
    shards = [
        np.hstack(
            [rng.standard_normal((num_rows, 5)), rng.integers(0, 3, (num_rows, 2))],
            dtype=np.float32,
        )
        for num_rows in (128, 200, 331)
    ]
    for replica_id, stacked in enumerate(
        epochs._train_shards(initial_state, epoch_config, range(3), shards)
    ):
        (individual,) = epochs._train_shards(
            initial_state, epoch_config, [replica_id], [shards[replica_id]]
        )
        assert all(map(np.array_equal, stacked, individual))


def test_replicas_above_collect_limit_are_averaged_on_executors(rings, monkeypatch):
    config = replace(FAST_TRAINING_CONFIG, max_epochs=1, replicas=12)
    to_arrow = type(rings).toArrow
    collected = []

    def spy_to_arrow(df):
        collected.append(to_arrow(df))
        return collected[-1]

    monkeypatch.setattr(type(rings), "toArrow", spy_to_arrow)
    merged = train(rings, 3, config)
    assert max(table.nbytes for table in collected) < 3.1 * merged.best.weights.nbytes
    monkeypatch.setattr(epochs, "MAX_COLLECTED_STATES", 12)
    direct = train(rings, 3, config)
    assert merged.history == direct.history and np.array_equal(
        merged.best.weights, direct.best.weights
    )


def test_one_hot_feature_shards_are_stored_compactly(spark):
    one_hot_df = spark.range(4000).selectExpr(
        "id AS identity",
        "transform(sequence(0, 99), slot -> if(slot = id % 100, 9.9D, -0.1D)) AS features",
        "int(id % 2) AS label",
        "1D AS weight",
        "id < 400 AS is_validation",
    )
    shards = epochs.ShardedDataset.pack(one_hot_df, epochs.ReplicaLayout(2, 1), seed=1)
    (size_bytes,) = shards.stored.selectExpr(
        "sum(length(training) + length(validation))"
    ).first()
    shards.release()
    assert size_bytes < 4000 * 102 * 4 / 5


def test_activation_mask_fuses_relu_and_dropout():
    x = np.random.default_rng(5).standard_normal((2, 64, 32), np.float32)
    relu_dropout = DEEP_CONFIG.hidden[2:4]

    def make_mask(layers):
        return arithmetic._activation_mask(
            layers, [np.random.default_rng(seed) for seed in range(2)], x
        )

    assert np.array_equal(
        x * make_mask(relu_dropout), np.maximum(x, 0) * make_mask(relu_dropout[1:])
    )
    assert np.mean(make_mask(relu_dropout[1:]) == 0) == pytest.approx(0.3, abs=0.03)
    assert np.mean(make_mask(relu_dropout[1:])) == pytest.approx(1, abs=0.04)


def test_chunked_gather_preserves_minibatch_rows(monkeypatch):
    monkeypatch.setattr(epochs, "GATHERED_STEPS", 3)
    shard = np.arange(150, dtype=np.float32).reshape(50, 3)
    order = np.random.default_rng(6).permutation(50)
    offsets = range(8, 50, 4)
    labels = [
        batch[1].tolist()
        for batch in epochs._iter_minibatches([shard], [order], offsets)
    ]
    assert labels == [
        [shard[order[offset : offset + 4], 1].tolist()] for offset in offsets
    ]


@pytest.mark.parametrize("plan", [DEEP_CONFIG, COMPACT_CONFIG])
def test_bulk_dropout_sampling_matches_per_batch_training(plan, monkeypatch):
    rng = np.random.default_rng(7)
    batch_size = plan.batch_size
    n_rows = 40 * batch_size + 5
    shard = np.hstack(
        [rng.standard_normal((n_rows, 5)), rng.integers(0, 3, (n_rows, 2))],
        dtype=np.float32,
    )
    initial_state = epochs.OptimizerState.start(
        Network.initial(5, plan.hidden, 3, seed=1)
    )
    network = initial_state.network
    train_rng = np.random.default_rng([42, 1, 0])
    weights, (moment1, moment2, gradient) = network.weights.copy(), np.zeros(
        (3, len(network.weights)), np.float32
    )
    for step, batch in enumerate(
        np.split(
            shard[train_rng.permutation(n_rows)], range(batch_size, n_rows, batch_size)
        ),
        1,
    ):
        views = network.tensors(weights[None]), network.tensors(gradient[None])
        backpropagate(
            network.layers, *views, epochs._split_columns(batch[None]), train_rng
        )
        moment1 += (gradient - moment1) * (1 - 0.9)
        moment2 += (gradient * gradient - moment2) * (1 - 0.999)
        weights -= (
            moment1
            * (0.01 * (1 - 0.999**step) ** 0.5 / (1 - 0.9**step))
            / (np.sqrt(moment2) + 1e-7)
        )

    original_dropout_masks = arithmetic._dropout_masks
    batch_counts = []

    def spy_dropout_masks(dropouts, rngs, num_batches):
        batch_counts.append(num_batches)
        return original_dropout_masks(dropouts, rngs, num_batches)

    monkeypatch.setattr(arithmetic, "_dropout_masks", spy_dropout_masks)
    monkeypatch.setattr(epochs, "ADAM_BLOCK", 1000)
    ((_, state),) = epochs._train_shards(
        initial_state, epochs.EpochConfig(1, 0.01, batch_size, 42), [0], [shard]
    )
    assert batch_counts[:3] == [16, 16, 8]
    assert np.array_equal(state, [weights, moment1, moment2])


def test_multiple_replica_stacks_share_one_partition_per_core(spark, rings):
    cores = spark.sparkContext.defaultParallelism
    shards = epochs.ShardedDataset.pack(
        rings, epochs.ReplicaLayout(2 * cores * epochs.STACKED_REPLICAS, 1), seed=1
    )
    num_partitions = shards.rounds[0].rdd.getNumPartitions()
    shards.release()
    assert num_partitions == cores


def test_row_count_does_not_evaluate_features_when_width_is_given(rings):
    failing_features_df = rings.withColumn(
        "features", F.expr("if(identity < 0, features, raise_error('read'))")
    )
    with pytest.raises(ValueError, match="one validation row"):
        train(failing_features_df.filter("NOT is_validation"), 3, width=2)
