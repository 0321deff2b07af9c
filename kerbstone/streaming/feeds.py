"""Read file feeds as streams and process them with exactly-once semantics across restarts."""

from __future__ import annotations

import math
import threading
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager
from dataclasses import dataclass
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter, StreamingQuery

from kerbstone.runtime import (
    SPLIT_BYTES,
    estimate_size_bytes,
    materialize,
    release,
    scratch_scope,
    get_parallelism,
)
from kerbstone.sources import files
from kerbstone.sources.tables import Outputs, StoredTable, read_table

REPLAY_BATCHES = 3
# Number of micro-batches between compactions, which limit the small files a read has to scan.
COMPACT_EVERY = 100

# Duplicates can arrive arbitrarily late, so deduplication state cannot expire and is kept on disk in RocksDB.
STATE_SETTINGS = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}

_start_lock = threading.Lock()


@dataclass(frozen=True)
class Feed:
    """A streaming source backed by a landing folder of Parquet files.

    By default, a job processes the available files and stops, which suits scheduled runs. With a trigger
    ``interval`` such as ``"1 minute"``, it keeps polling the folder instead.
    """

    folder: str
    files_per_batch: int = 1000
    interval: str | None = None

    @classmethod
    def replay(cls, data_dir: str, table_name: str, outputs: Outputs) -> Feed:
        """Replay a table in several micro-batches to backfill a stream. The feed is written once per output folder."""
        source_df = read_table(outputs.spark, data_dir, table_name)
        files_per_batch = math.ceil(
            estimate_size_bytes(source_df) / SPLIT_BYTES / REPLAY_BATCHES
        )
        repartitioned_df = source_df.repartition(files_per_batch * REPLAY_BATCHES)
        folder = outputs.table("replayed_feed").publish(
            "replay", repartitioned_df.write.parquet
        )
        return cls(folder, min(files_per_batch, cls.files_per_batch))

    def read(self, spark: SparkSession, schema: str) -> DataFrame:
        return (
            spark.readStream.schema(schema)
            .option("maxFilesPerTrigger", self.files_per_batch)
            .parquet(self.folder)
        )

    def keep_table(
        self, stream_df: DataFrame, outputs: Outputs, name: str, key: Sequence[str] = ()
    ) -> DataFrame:
        """Append the stream's rows to a table, or upsert them by ``key``, and return the table."""
        table = outputs.table(name, key)
        self.run(stream_df, outputs, partial(store_batch, table))
        return table.read(stream_df.schema)

    def run(
        self,
        stream_df: DataFrame,
        outputs: Outputs,
        batch_handler: Callable[[DataFrame, int], None],
    ) -> None:
        """Call ``batch_handler`` with each micro-batch of new or updated rows and its batch ID.

        After an interruption, Spark replays the last batch with the same ID. ``batch_handler`` must therefore write
        through ``store_batch``, and should read its rows only once or materialize them first.
        """
        checkpoint_dir = f"{outputs.folder}/stream_progress"
        may_be_retry = files.exists(outputs.spark, checkpoint_dir)

        def process_batch(batch_df: DataFrame, number: int) -> None:
            nonlocal may_be_retry
            with scratch_scope(outputs.spark):
                if may_be_retry:
                    # A retry may skip all writes, but the state store is updated only if the batch is computed.
                    batch_df, may_be_retry = materialize(batch_df), False
                batch_handler(batch_df, number)

        writer = stream_df.writeStream.outputMode("update").foreachBatch(process_batch)
        trigger = (
            {"processingTime": self.interval}
            if self.interval
            else {"availableNow": True}
        )
        query = _start_query(
            outputs.spark,
            writer.option("checkpointLocation", checkpoint_dir).trigger(**trigger),
        )
        try:
            query.awaitTermination()
        finally:
            query.stop()


@contextmanager
def static_side(table: DataFrame, key: str) -> Iterator[DataFrame]:
    """Materialize the static side of a stream-static join once and cache it, partitioned by the join ``key``."""
    materialized_df = materialize(table)
    cached = (
        materialized_df.repartition(get_parallelism(table.sparkSession), key)
        .sortWithinPartitions(key)
        .persist()
    )
    try:
        yield cached
    finally:
        cached.unpersist()
        release(materialized_df)


def store_batch(table: StoredTable, rows: DataFrame, number: int) -> None:
    """Append or upsert a micro-batch idempotently, skipping the write if the batch is already committed."""
    table.append(f"batch{number}", rows)
    if (number + 1) % COMPACT_EVERY == 0:
        table.compact(f"batch{number}")


def _start_query(spark: SparkSession, writer: DataStreamWriter) -> StreamingQuery:
    """Start a query with defaults for any state store and shuffle settings not set on the session.

    The query keeps its own copy of the configuration, so the defaults are unset once it has started.
    """
    defaults = STATE_SETTINGS | {
        "spark.sql.shuffle.partitions": str(get_parallelism(spark))
    }
    with _start_lock:
        missing_keys = [key for key in defaults if spark.conf.get(key, None) is None]
        for key in missing_keys:
            spark.conf.set(key, defaults[key])
        try:
            return writer.start()
        finally:
            for key in missing_keys:
                spark.conf.unset(key)
