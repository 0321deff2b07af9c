"""Neural network training loop with early stopping, learning rate reduction and checkpointing."""

from __future__ import annotations

import io
import json
import math
import uuid
import zipfile
from collections.abc import Sequence
from dataclasses import dataclass, replace
from typing import NamedTuple

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.functions.draws import DEFAULT_SEED
from kerbstone.functions.network import BATCH_NORM, DENSE, DROPOUT, RELU, Layer, Network
from kerbstone.operators.epochs import (
    ReplicaLayout,
    EpochConfig,
    OptimizerState,
    ShardedDataset,
)
from kerbstone.runtime import create_small_dataframe
from kerbstone.sources import files

# Maximum number of feature values per shard.
MAX_SHARD_VALUES = 16 << 20

HISTORY_SCHEMA = (
    "epoch int, attempt int, loss double, accuracy double, val_loss double, val_accuracy double, "
    "learning_rate double, is_best boolean"
)


@dataclass(frozen=True)
class TrainingConfig:
    """Hidden layers, training schedule and parallelism settings, all independent of the cluster configuration.

    Training stops ``patience`` epochs after the lowest validation loss. If ``plateau_patience`` is set,
    the learning rate is multiplied by ``plateau_factor`` whenever that many consecutive epochs fail to
    lower the validation loss by more than ``plateau_delta``.

    ``replicas`` model replicas train in parallel and are averaged after at most about ``local_steps``
    batches each. More replicas mean shorter epochs with fewer steps. The default is the largest power of
    two (at least 2) that gives each replica at least ``replica_rows * replicas`` training rows.
    """

    hidden: tuple[Layer, ...]
    batch_size: int = 64
    max_epochs: int = 100
    learning_rate: float = 0.001
    patience: int = 15
    plateau_patience: int | None = 7
    plateau_factor: float = 0.5
    plateau_delta: float = 1e-4
    min_learning_rate: float = 1e-6
    replicas: int | None = None
    replica_rows: int = 768
    local_steps: int = 1024

    def layout(self, train_count: int, total_count: int, width: int) -> ReplicaLayout:
        num_replicas = self.replicas or 1 << max(
            math.isqrt(train_count // self.replica_rows).bit_length() - 1, 1
        )
        min_shards = max(
            train_count / (self.local_steps * self.batch_size),
            total_count * width / MAX_SHARD_VALUES,
        )
        return ReplicaLayout(num_replicas, math.ceil(min_shards / num_replicas))

    def next_rate(self, val_losses: Sequence[float]) -> float | None:
        """Return the learning rate for the next epoch, or None if training should stop."""
        num_epochs = len(val_losses)
        if num_epochs >= self.max_epochs or (
            num_epochs and num_epochs - 1 - int(np.argmin(val_losses)) >= self.patience
        ):
            return None
        lr = self.learning_rate
        best_loss = math.inf
        bad_epochs = 0
        for loss in val_losses:
            best_loss, bad_epochs = (
                (loss, 0)
                if loss < best_loss - self.plateau_delta
                else (best_loss, bad_epochs + 1)
            )
            if bad_epochs == self.plateau_patience:
                lr = max(lr * self.plateau_factor, self.min_learning_rate)
                bad_epochs = 0
        return lr


def _batch_norm_block(units: int, dropout: float) -> tuple[Layer, ...]:
    return (
        Layer(DENSE, units, he_normal=True),
        Layer(BATCH_NORM),
        Layer(RELU),
        Layer(DROPOUT, rate=dropout),
    )


def _dense_block(units: int) -> tuple[Layer, ...]:
    return Layer(DENSE, units), Layer(RELU)


# The two network configurations used by the severity models.
DEEP_CONFIG = TrainingConfig(
    hidden=(
        *_batch_norm_block(128, 0.3),
        *_batch_norm_block(64, 0.3),
        *_batch_norm_block(32, 0.2),
    )
)
COMPACT_CONFIG = TrainingConfig(
    hidden=(
        *_dense_block(64),
        Layer(BATCH_NORM),
        Layer(DROPOUT, rate=0.3),
        *_dense_block(32),
        *_dense_block(16),
    ),
    batch_size=32,
    patience=5,
    plateau_patience=None,
)


class EpochMetrics(NamedTuple):
    """Metrics for one epoch. ``attempt`` increments each time the run resumes from a checkpoint."""

    epoch: int
    attempt: int
    loss: float
    accuracy: float
    val_loss: float
    val_accuracy: float
    learning_rate: float


@dataclass(frozen=True)
class TrainingState:
    """The state needed to resume training. ``best`` is the network with the lowest validation loss."""

    optimizer: OptimizerState
    best: Network
    history: tuple[EpochMetrics, ...] = ()

    @property
    def val_losses(self) -> list[float]:
        return [metrics.val_loss for metrics in self.history]

    def after(self, metrics: EpochMetrics, optimizer: OptimizerState) -> TrainingState:
        if not math.isfinite(metrics.val_loss):
            raise FloatingPointError(
                f"The validation loss of epoch {metrics.epoch} is not finite."
            )
        best_network = (
            optimizer.network
            if metrics.val_loss < min(self.val_losses, default=math.inf)
            else self.best
        )
        return TrainingState(optimizer, best_network, (*self.history, metrics))

    def history_frame(self, spark: SparkSession) -> DataFrame:
        best_metrics = min(
            self.history, key=lambda metrics: metrics.val_loss, default=None
        )
        return create_small_dataframe(
            spark,
            [(*metrics, metrics is best_metrics) for metrics in self.history],
            HISTORY_SCHEMA,
        )


def train(
    df: DataFrame,
    num_classes: int,
    config: TrainingConfig = DEEP_CONFIG,
    seed: int = DEFAULT_SEED,
    state_dir: str | None = None,
    stop_after: int | None = None,
    width: int | None = None,
) -> TrainingState:
    """Train on rows with a unique ``identity``, ``features``, a 0-based ``label``, ``weight`` and ``is_validation``.

    If ``state_dir`` is set, the full state is checkpointed there after each epoch, and a later call resumes
    from the last completed epoch. ``stop_after`` stops this call after the given epoch. Pass ``width``, the
    feature vector length, to avoid scanning the features to infer it.
    """
    spark = df.sparkSession
    width_expr = F.max(F.size("features")) if width is None else F.lit(width)
    total_count, val_count, width = df.agg(
        F.count("*"), F.count_if("is_validation"), width_expr
    ).collect()[0]
    if not 0 < val_count < total_count or not width:
        raise ValueError(
            "Training needs at least one feature, one training row and one validation row."
        )
    network = Network.initial(width, config.hidden, num_classes, seed)
    state = TrainingState(OptimizerState.start(network), network)
    store = (
        _CheckpointStore(
            spark,
            state_dir,
            repr((config, seed, num_classes, total_count, val_count, width)),
        )
        if state_dir
        else None
    )
    if store:
        state = store.latest(state)
    attempt = state.history[-1].attempt + 1 if state.history else 1

    def get_next_epoch_config(val_losses: list[float]) -> EpochConfig | None:
        lr = config.next_rate(val_losses)
        if lr is None or (stop_after is not None and len(val_losses) >= stop_after):
            return None
        return EpochConfig(len(val_losses) + 1, lr, config.batch_size, seed)

    dataset = ShardedDataset.pack(
        df, config.layout(total_count - val_count, total_count, width), seed
    )
    try:
        speculative = None
        while epoch_config := get_next_epoch_config(state.val_losses):
            result = (
                speculative
                if speculative and speculative.lesson == epoch_config
                else dataset.sweep(state.optimizer, epoch_config)[1]
            )
            # Validate this epoch and speculatively train the next in the same pass, assuming the validation loss
            # did not improve. This rarely gives the wrong learning rate; when it does, the next epoch is retrained.
            val_metrics, speculative = dataset.sweep(
                result.optimizer, get_next_epoch_config([*state.val_losses, math.inf])
            )
            metrics = EpochMetrics(
                epoch_config.epoch,
                attempt,
                *result.score,
                *val_metrics,
                epoch_config.learning_rate,
            )
            state = state.after(metrics, result.optimizer)
            if store:
                store.add(state)
    finally:
        dataset.release()
    return state


@dataclass(frozen=True)
class _CheckpointStore:
    """Stores one checkpoint archive per completed epoch. Archives are checksummed, so partial writes fail to load."""

    spark: SparkSession
    folder: str
    setup: str

    def add(self, state: TrainingState) -> None:
        network, moments, steps = state.optimizer
        metadata = {"setup": self.setup, "steps": steps, "history": state.history}
        buffer = io.BytesIO()
        np.savez(
            buffer,
            weights=network.weights,
            moments=moments,
            best=state.best.weights,
            facts=json.dumps(metadata),
        )
        filename = f"epoch-{len(state.history):05d}-{uuid.uuid4().hex[:8]}.npz"
        files.write_bytes(self.spark, f"{self.folder}/{filename}", buffer.getvalue())

    def latest(self, initial_state: TrainingState) -> TrainingState:
        """Load the latest complete checkpoint, or return ``initial_state`` if there is none."""
        for path in reversed(files.glob(self.spark, f"{self.folder}/epoch-*.npz")):
            try:
                checkpoint = dict(
                    np.load(io.BytesIO(files.read_bytes(self.spark, path)))
                )
            except (zipfile.BadZipFile, EOFError, ValueError):
                continue
            metadata = json.loads(checkpoint["facts"].item())
            if metadata["setup"] != self.setup:
                raise ValueError(
                    f"{self.folder} holds the state of a run with other rows or settings."
                )
            optimizer = OptimizerState(
                replace(initial_state.best, weights=checkpoint["weights"]),
                checkpoint["moments"],
                metadata["steps"],
            )
            history = tuple(EpochMetrics(*entry) for entry in metadata["history"])
            return TrainingState(
                optimizer,
                replace(initial_state.best, weights=checkpoint["best"]),
                history,
            )
        return initial_state
