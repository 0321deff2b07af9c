"""Streaming ingestion of crash workbooks."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession

from kerbstone.plans.register import CRASH_SCHEMA
from kerbstone.runtime import run_in_parallel, materialize
from kerbstone.sources import workbooks
from kerbstone.sources.tables import Outputs
from kerbstone.streaming.feeds import Feed, store_batch

WORKBOOK_SCHEMA = (
    "workbook_id bigint, file_name string, received_at timestamp_ntz, file_bytes binary"
)
LEDGER_SCHEMA = "workbook_id bigint, status string, n_columns int, n_records bigint"


def stream_workbook_ingest(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    feed: Feed | None = None,
) -> DataFrame:
    """Append crash records from incoming workbooks to a table and log each file's ingestion result in ``ledger``.

    Every delivery has a new ``workbook_id``, so no deduplication is needed. A micro-batch may arrive as a
    single file, so its workbooks are repartitioned across all cores before decoding.
    """
    outputs = Outputs(spark, output_dir)
    feed = feed or Feed.replay(data_dir, "crash_workbooks", outputs)
    n_partitions = spark.sparkContext.defaultParallelism

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        rows = materialize(
            workbooks.sheet_rows(batch_df.repartition(n_partitions, "workbook_id"))
        )
        results = {
            "crashes": workbooks.typed_records(rows, CRASH_SCHEMA),
            "unfit_cells": workbooks.unfit_cells(rows, CRASH_SCHEMA),
            "unreadable_files": workbooks.unreadable_files(rows),
            "ledger": workbooks.ledger(rows),
        }
        run_in_parallel(
            spark,
            *[
                partial(store_batch, outputs.table(name), result, batch_id)
                for name, result in results.items()
            ],
        )

    feed.run(feed.read(spark, WORKBOOK_SCHEMA), outputs, process_batch)
    return outputs.table("ledger").read(LEDGER_SCHEMA)
