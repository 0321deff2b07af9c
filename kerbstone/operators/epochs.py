"""Run one training epoch on Spark using local mini-batch Adam and model averaging.

Running a Spark job per 64-row batch would be far too slow. Instead, rows are hash-partitioned into bounded-size
shards and each epoch runs as one or more rounds. In a round, several replicas start from the same state, each
trains on its own shard, and their states are averaged, weighted by row count (McMahan et al., 2017). When there are
more replicas than cores, a task trains several at once as stacked matrices. Averaging uses tree aggregation, so
only a few model-sized vectors are ever collected to the driver.
"""

from __future__ import annotations

import itertools
import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kerbstone.functions.draws import draw
from kerbstone.functions.network import (
    Network,
    TrainingPass,
    aligned_zeros,
    backpropagate,
    cross_entropy,
)
from kerbstone.functions.vectors import compress_matrix, decompress_matrix, to_matrix
from kerbstone.runtime import materialize, release

ADAM_MOMENTUM = 0.9
ADAM_DECAY = 0.999
ADAM_EPSILON = 1e-7

MERGE_FAN_IN = 256
# Above this limit, states are merged on the executors so the collected size does not grow with the replica count.
MAX_COLLECTED_STATES = 8
# Maximum replicas a task trains at once, which also limits the uncompressed shards it holds in memory.
STACKED_REPLICAS = 6
# Task startup is slow relative to training one stack, so a task trains up to this many stacks sequentially.
STACKS_PER_TASK = 3
# Number of mini-batches whose rows are gathered and whose dropout masks are sampled at once.
GATHERED_STEPS = 16
# Adam updates weights in blocks of this size so they stay in the CPU cache between operations.
ADAM_BLOCK = 16384

_SHARD_SCHEMA = "shard int, training binary, validation binary"
# ``totals`` holds the validation metric totals, the training metric totals and the state weighted by row count.
# When float32 is lossless, the unweighted state is sent in ``state`` instead, at half the size.
_TOTALS_SCHEMA = "shard int, totals binary, state binary"


class OptimizerState(NamedTuple):
    """A network with Adam's first and second moment estimates and step count."""

    network: Network
    moments: np.ndarray
    steps: int

    @classmethod
    def start(cls, network: Network) -> OptimizerState:
        return cls(network, np.zeros((2, len(network.weights)), dtype=np.float32), 0)


class EpochMetrics(NamedTuple):
    loss: float
    accuracy: float

    @classmethod
    def of(cls, metric_totals: np.ndarray) -> EpochMetrics:
        return cls(*(metric_totals[1:] / metric_totals[0]).tolist())


class EpochConfig(NamedTuple):
    """The settings of one training epoch."""

    epoch: int
    learning_rate: float
    batch_size: int
    seed: int


class EpochResult(NamedTuple):
    lesson: EpochConfig
    optimizer: OptimizerState
    score: EpochMetrics


class ReplicaLayout(NamedTuple):
    """The number of parallel model replicas and of averaging rounds per epoch."""

    replicas: int
    rounds: int


@dataclass(frozen=True)
class ShardedDataset:
    """Training and validation rows packed into one matrix pair per shard, materialized and cached per round.

    Shard contents and row order depend only on row identities, so training is bitwise reproducible on any
    cluster, even after executor loss. Every epoch transfers all shards to the Python workers, so they are
    only decompressed there.
    """

    stored: DataFrame
    rounds: list[DataFrame]
    replicas: int

    @classmethod
    def pack(cls, rows: DataFrame, layout: ReplicaLayout, seed: int) -> ShardedDataset:
        """Shard ``rows``, which must have ``identity``, ``features``, ``label``, ``weight`` and ``is_validation``."""
        num_shards = layout.replicas * layout.rounds
        sharded = rows.withColumn("draw", draw(seed, "shard", "identity")).selectExpr(
            f"int(pmod(draw, {num_shards})) AS shard",
            "draw",
            "is_validation",
            "CAST(concat(features, array(double(label), double(weight))) AS array<float>) AS cells",
        )
        packed = sharded.repartitionById(num_shards, "shard").mapInArrow(
            _serialize_shard, _SHARD_SCHEMA
        )
        stored = materialize(
            packed.selectExpr("*", f"shard div {layout.replicas} AS round"),
            partition_by=["round"],
        )
        round_dfs = (
            stored.filter(F.col("round") == round_index)
            for round_index in range(layout.rounds)
        )
        num_cores = rows.sparkSession.sparkContext.defaultParallelism
        num_tasks = min(
            layout.replicas,
            num_cores
            * math.ceil(
                layout.replicas / (num_cores * STACKED_REPLICAS * STACKS_PER_TASK)
            ),
        )
        return cls(
            stored,
            [df.repartitionById(num_tasks, "shard").persist() for df in round_dfs],
            layout.replicas,
        )

    def release(self) -> None:
        for shards in self.rounds:
            shards.unpersist()
        release(self.stored)

    def sweep(
        self, start: OptimizerState, lesson: EpochConfig | None
    ) -> tuple[EpochMetrics, EpochResult | None]:
        """Evaluate ``start`` on the validation set and, if ``lesson`` is given, train it for one epoch."""
        optimizer = start
        val_totals = np.zeros(3)
        train_totals = np.zeros(3)
        for shards in self.rounds:
            totals = shards.mapInArrow(
                partial(_process_shards, start.network, optimizer, lesson),
                _TOTALS_SCHEMA,
            )
            round_val_totals, round_train_totals, state = np.split(
                self._summed(totals), [3, 6]
            )
            val_totals += round_val_totals
            if round_train_totals.any():
                train_totals += round_train_totals
                weights, *moments = (
                    (state / round_train_totals[0]).astype(np.float32).reshape(3, -1)
                )
                steps = optimizer.steps + math.ceil(
                    round_train_totals[0] / self.replicas / lesson.batch_size
                )
                optimizer = OptimizerState(
                    replace(start.network, weights=weights), np.array(moments), steps
                )
        return EpochMetrics.of(val_totals), lesson and EpochResult(
            lesson, optimizer, EpochMetrics.of(train_totals)
        )

    def _summed(self, totals: DataFrame) -> np.ndarray:
        num_groups = self.replicas
        while num_groups > min(MAX_COLLECTED_STATES, MERGE_FAN_IN):
            num_groups = math.ceil(num_groups / MERGE_FAN_IN)
            totals = totals.repartitionById(num_groups, "shard").mapInArrow(
                partial(_merge_shard_results, num_groups), _TOTALS_SCHEMA
            )
        partial_sums = totals.toArrow()
        return _sum_in_shard_order(partial_sums) if len(partial_sums) else np.zeros(3)


def _serialize_shard(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        rows = pa.Table.from_batches(batch_list).sort_by("draw")
        cells = to_matrix(rows["cells"])
        is_validation = rows["is_validation"].to_numpy()
        splits = {
            "training": [compress_matrix(cells[~is_validation])],
            "validation": [compress_matrix(cells[is_validation])],
        }
        yield from pa.table({"shard": rows["shard"][:1], **splits}).to_batches()


def _deserialize_matrix(packed: pa.BinaryScalar) -> np.ndarray:
    return decompress_matrix(packed.as_buffer(), np.float32)


def _split_columns(cells: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Split a shard matrix into features, labels and sample weights."""
    return cells[..., :-2], cells[..., -2].astype(np.intp), cells[..., -1]


def _process_shards(
    judged: Network,
    start: OptimizerState,
    lesson: EpochConfig | None,
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    shards = (shard for batch in batches for shard in batch.to_struct_array())
    for stack in itertools.batched(shards, STACKED_REPLICAS):
        shard_ids = [shard["shard"].as_py() for shard in stack]
        val_results = [
            _evaluate_shard(judged, _deserialize_matrix(shard["validation"]))
            for shard in stack
        ]
        if lesson:
            train_results = _train_shards(
                start,
                lesson,
                shard_ids,
                [_deserialize_matrix(shard["training"]) for shard in stack],
            )
            for shard_id, val_totals, (train_totals, state) in zip(
                shard_ids, val_results, train_results, strict=True
            ):
                yield _totals_row(
                    shard_id,
                    np.concatenate([val_totals, train_totals]),
                    state.tobytes(),
                )
        else:
            yield from map(_totals_row, shard_ids, val_results)


def _evaluate_shard(network: Network, cells: np.ndarray) -> np.ndarray:
    """Return the row count, total unweighted loss and number of correct predictions."""
    features, labels, _ = _split_columns(cells)
    return _compute_metric_totals(network.predict(features), labels, 1.0)


def _train_shards(
    start: OptimizerState,
    lesson: EpochConfig,
    numbers: Sequence[int],
    shards: Sequence[np.ndarray],
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield each shard's metric totals (row count, weighted loss, correct predictions) and trained state."""
    network = start.network
    batch_size = lesson.batch_size
    states = np.repeat(
        np.vstack([network.weights, start.moments])[:, None], len(shards), axis=1
    )
    rngs = [
        np.random.default_rng([lesson.seed, lesson.epoch, shard_id])
        for shard_id in numbers
    ]
    permutations = [
        rng.permutation(len(cells)) for rng, cells in zip(rngs, shards, strict=True)
    ]

    def train_steps(stack: slice, offsets: range) -> Iterator[np.ndarray]:
        num_replicas = len(shards[stack])
        num_rows = offsets.stop
        positions = network.stack_order(num_replicas)
        weights, first_moment, second_moment, gradient = (
            aligned_zeros(positions.shape, states.dtype) for _ in range(4)
        )
        weights[:], first_moment[:], second_moment[:] = (
            states[:, stack].reshape(3, -1).take(positions, axis=1)
        )
        model = (
            network.layers,
            network.stacked_tensors(weights),
            network.stacked_tensors(gradient),
        )
        full_pass = TrainingPass(
            *model, (num_replicas, batch_size, network.inputs), rngs[stack]
        )
        adam = _Adam(weights, first_moment, second_moment, gradient)
        for offset, batch in zip(
            offsets,
            _iter_minibatches(shards[stack], permutations[stack], offsets),
            strict=True,
        ):
            if offset in offsets[::GATHERED_STEPS]:
                full_pass.draw_ahead(
                    min(GATHERED_STEPS, (num_rows - offset) // batch_size)
                )
            yield (
                full_pass(batch)
                if offset + batch_size <= num_rows
                else backpropagate(*model, batch, *rngs[stack])
            )
            adam.step(start.steps + offset // batch_size + 1, lesson.learning_rate)
        for state, updated in zip(
            states[:, stack], (weights, first_moment, second_moment), strict=True
        ):
            state.put(positions, updated)

    # Train the replicas as one stack while all have full batches, then train each on its remaining rows.
    stacked_rows = min(map(len, shards)) // batch_size * batch_size
    stacked_outputs = list(train_steps(slice(None), range(0, stacked_rows, batch_size)))
    for index, (cells, permutation) in enumerate(
        zip(shards, permutations, strict=True)
    ):
        remaining_outputs = train_steps(
            slice(index, index + 1), range(stacked_rows, len(cells), batch_size)
        )
        outputs = [output[index] for output in stacked_outputs] + [
            output[0] for output in remaining_outputs
        ]
        _, labels, sample_weights = _split_columns(cells)
        totals = (
            _compute_metric_totals(
                np.concatenate(outputs),
                labels[permutation],
                sample_weights[permutation],
            )
            if outputs
            else np.zeros(3)
        )
        yield totals, states[:, index]


def _iter_minibatches(
    shards: Sequence[np.ndarray], permutations: Sequence[np.ndarray], offsets: range
) -> Iterator[tuple]:
    """Yield stacked features, labels and sample weights for each batch offset into the shards' permutations."""
    for chunk in itertools.batched(offsets, GATHERED_STEPS):
        row_indices = [
            permutation[chunk[0] : chunk[-1] + offsets.step]
            for permutation in permutations
        ]
        gathered = np.empty(
            (len(shards), len(row_indices[0]), shards[0].shape[1]), shards[0].dtype
        )
        for cells, indices, buffer in zip(shards, row_indices, gathered, strict=True):
            # Indices are always in range; "clip" avoids the extra copy NumPy makes in its default mode.
            cells.take(indices, axis=0, out=buffer, mode="clip")
        columns = _split_columns(gathered)
        for offset in range(0, len(chunk) * offsets.step, offsets.step):
            yield tuple(column[:, offset : offset + offsets.step] for column in columns)


class _Adam:
    """Adam optimizer that updates weights and moments in place, overwriting the gradient as scratch space."""

    def __init__(
        self,
        weights: np.ndarray,
        first_moment: np.ndarray,
        second_moment: np.ndarray,
        gradient: np.ndarray,
    ):
        boundaries = range(ADAM_BLOCK, len(weights), ADAM_BLOCK)
        scratch = aligned_zeros([ADAM_BLOCK], weights.dtype)
        blocks = zip(
            *(
                np.split(vector, boundaries)
                for vector in (weights, first_moment, second_moment, gradient)
            ),
            strict=True,
        )
        self._blocks = [(*block, scratch[: len(block[0])]) for block in blocks]
        self._number = partial(np.array, dtype=weights.dtype)
        self._constants = [
            self._number(value)
            for value in (1 - ADAM_MOMENTUM, 1 - ADAM_DECAY, ADAM_EPSILON)
        ]

    def step(self, timestep: int, learning_rate: float) -> None:
        step_size = self._number(
            learning_rate
            * math.sqrt(1 - ADAM_DECAY**timestep)
            / (1 - ADAM_MOMENTUM**timestep)
        )
        one_minus_beta1, one_minus_beta2, epsilon = self._constants
        for weights, first_moment, second_moment, gradient, scratch in self._blocks:
            np.subtract(gradient, first_moment, scratch)
            scratch *= one_minus_beta1
            first_moment += scratch
            np.square(gradient, scratch)
            scratch -= second_moment
            scratch *= one_minus_beta2
            second_moment += scratch
            np.sqrt(second_moment, scratch)
            scratch += epsilon
            weights -= np.divide(
                np.multiply(first_moment, step_size, gradient), scratch, scratch
            )


def _compute_metric_totals(
    probabilities: np.ndarray, labels: np.ndarray, sample_weights: np.ndarray | float
) -> np.ndarray:
    loss = (cross_entropy(probabilities, labels) * sample_weights).sum()
    return np.array(
        [len(labels), loss, (probabilities.argmax(axis=1) == labels).sum()],
        dtype=np.float64,
    )


def _totals_row(shard: int, totals: np.ndarray, state: bytes = b"") -> pa.RecordBatch:
    return pa.record_batch(
        {
            "shard": pa.array([shard], pa.int32()),
            "totals": [totals.tobytes()],
            "state": [state],
        }
    )


def _weighted_totals(row: pa.StructScalar) -> np.ndarray:
    totals = np.frombuffer(row["totals"].as_py())
    state = np.frombuffer(row["state"].as_py(), dtype=np.float32)
    return (
        np.concatenate([totals, state.astype(np.float64) * totals[3]])
        if len(state)
        else totals
    )


def _sum_in_shard_order(totals: pa.Table) -> np.ndarray:
    """Sum in shard order for reproducibility, since floating-point addition is not associative."""
    return sum(
        map(
            _weighted_totals,
            sorted(totals.to_struct_array(), key=lambda row: row["shard"].as_py()),
        )
    )


def _merge_shard_results(
    groups: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    if batch_list := list(batches):
        partial_sums = pa.Table.from_batches(batch_list)
        group_id = partial_sums["shard"][0].as_py() % groups
        totals = _sum_in_shard_order(partial_sums)
        metric_totals, state = np.split(totals, [6])
        if groups == 1 and metric_totals[3:].any():
            yield _totals_row(
                group_id,
                metric_totals,
                (state / metric_totals[3]).astype(np.float32).tobytes(),
            )
        else:
            yield _totals_row(group_id, totals)
