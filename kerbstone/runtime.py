"""Execution helpers: durable intermediate tables, bounded collects and concurrent actions."""

from __future__ import annotations

import contextvars
import functools
import tempfile
import threading
import weakref
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from typing import Any

import pyarrow as pa
from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, Row, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbstone.sources.files import ScratchFolder

# Spark's default input split size.
SPLIT_BYTES = 128 << 20
SMALL_INPUT_BYTES = 16 << 20
SHUFFLE_CLEANUP_KEY = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


class _ScratchState:
    """Registry of active scratch folders and cleanup callbacks for their tables."""

    def __init__(self) -> None:
        self.scoped: contextvars.ContextVar[ScratchFolder | None] = (
            contextvars.ContextVar("scratch", default=None)
        )
        self.by_application: dict[str, ScratchFolder] = {}
        self.lock = threading.Lock()
        self.removers: weakref.WeakKeyDictionary[DataFrame, Callable[[], None]] = (
            weakref.WeakKeyDictionary()
        )

    def __reduce__(self) -> tuple:
        """Pickle as a placeholder: fitted models ship their training code to tasks, but this state is driver-only."""
        return object, ()


_state = _ScratchState()


def get_shared_dir(spark: SparkSession) -> str:
    """Return the directory shared by all executors, as configured by ``spark.checkpoint.dir``.

    The setting is optional only in local mode, which falls back to a temporary directory.
    """
    sc = spark.sparkContext
    checkpoint_dir = (
        spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    )
    if checkpoint_dir:
        return checkpoint_dir.rstrip("/")
    if not sc.master.startswith("local"):
        raise RuntimeError(
            "Set spark.checkpoint.dir to a folder that all executors share."
        )
    sc.setCheckpointDir(tempfile.mkdtemp(prefix="kerbstone-"))
    return sc.getCheckpointDir()


def _get_scratch_folder(spark: SparkSession) -> ScratchFolder:
    if scoped_folder := _state.scoped.get():
        return scoped_folder
    app_id = spark.sparkContext.applicationId
    with _state.lock:
        if app_id not in _state.by_application:
            _state.by_application[app_id] = ScratchFolder(spark, get_shared_dir(spark))
        return _state.by_application[app_id]


@contextmanager
def scratch_scope(spark: SparkSession) -> Iterator[None]:
    """Delete tables materialized inside the block on exit, so streaming jobs do not accumulate them."""
    folder = ScratchFolder(spark, get_shared_dir(spark))
    token = _state.scoped.set(folder)
    try:
        yield
    finally:
        _state.scoped.reset(token)
        folder.discard()


def materialize(frame: DataFrame, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``frame`` to Parquet in the shared directory and return a DataFrame that reads it back.

    This truncates the lineage and survives executor loss. Unlike a checkpoint, the written table has
    accurate size statistics and supports column pruning, which improves planning of downstream joins.
    """
    spark = frame.sparkSession
    path, cleanup = _get_scratch_folder(spark).new_table()
    frame.write.parquet(path, partitionBy=list(partition_by))
    materialized = spark.read.schema(frame.schema).parquet(path)
    _state.removers[materialized] = cleanup
    return materialized


def release(*frames: DataFrame) -> None:
    """Delete tables returned by ``materialize``, which must not be read again. Other DataFrames are ignored."""
    for frame in frames:
        if cleanup := _state.removers.pop(frame, None):
            cleanup()


@contextmanager
def short_lived_shuffles(spark: SparkSession) -> Iterator[None]:
    """Clean up shuffle files after each action in the block instead of waiting for garbage collection."""
    previous_value = spark.conf.get(SHUFFLE_CLEANUP_KEY)
    spark.conf.set(SHUFFLE_CLEANUP_KEY, "true")
    try:
        yield
    finally:
        spark.conf.set(SHUFFLE_CLEANUP_KEY, previous_value)


def materialize_with_count(
    frame: DataFrame, condition: str = "true"
) -> tuple[DataFrame, int]:
    """Materialize ``frame`` and count the rows matching ``condition`` in the same pass."""
    observation = Observation()
    materialized = materialize(
        frame.observe(observation, F.expr(f"count_if({condition}) AS n"))
    )
    return materialized, observation.get["n"]


def collect_bounded(frame: DataFrame, limit: int, description: str) -> list[Row]:
    """Collect a small DataFrame to the driver, raising ``ValueError`` if it has more than ``limit`` rows."""
    rows = frame.limit(limit + 1).collect()
    if len(rows) > limit:
        raise ValueError(f"More than {limit} {description}.")
    return rows


def create_small_dataframe(
    spark: SparkSession, rows: Iterable[Sequence[Any]], schema: str
) -> DataFrame:
    """Create a single-partition DataFrame from local rows (e.g. fitted statistics) without starting Python workers."""
    struct = StructType.fromDDL(schema)
    records = [dict(zip(struct.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(struct)), struct
    ).coalesce(1)


def union_all(frames: Iterable[DataFrame]) -> DataFrame:
    return functools.reduce(DataFrame.unionByName, frames)


def get_parallelism(spark: SparkSession) -> int:
    """Return the partition count for CPU-bound stages, which Spark would otherwise coalesce by data size."""
    return max(
        spark.sparkContext.defaultParallelism,
        int(spark.conf.get("spark.sql.shuffle.partitions", None) or 0),
    )


def estimate_size_bytes(frame: DataFrame) -> int:
    """Return the optimizer's size estimate, which for a scan is based on file sizes."""
    return int(frame._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def spread(frame: DataFrame, *keys: str) -> DataFrame:
    """Repartition a small input with few files across all cores before expensive per-row work.

    A small Parquet file is often a single row group, which only one task can read. Other inputs are unchanged.
    """
    num_cores = frame.sparkSession.sparkContext.defaultParallelism
    if (
        estimate_size_bytes(frame) >= SMALL_INPUT_BYTES
        or len(frame.inputFiles()) >= num_cores
    ):
        return frame
    return frame.repartition(num_cores, *keys)


def run_in_parallel(
    spark: SparkSession, *actions: Callable[[], Any]
) -> tuple[Any, ...]:
    """Run independent Spark actions concurrently and return their results in argument order."""
    with ThreadPoolExecutor(max(len(actions), 1)) as pool:
        futures = [
            pool.submit(
                contextvars.copy_context().run, inheritable_thread_target(spark)(action)
            )
            for action in actions
        ]
        return tuple(future.result() for future in futures)
