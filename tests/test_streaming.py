"""Tests for streaming jobs under failures, restarts, and late or duplicate records."""

from __future__ import annotations

import pyarrow.parquet as pq
import pytest
from pyspark.errors import StreamingQueryException

from kerbstone.sources import workbooks
from kerbstone.sources.tables import StoredTable
from kerbstone.streaming import feeds, predictions, results_sql, roads, scene
from kerbstone.streaming.feeds import Feed
from kerbstone.streaming.workbooks import stream_workbook_ingest
from tests.comparing import assert_matches_sql


@pytest.mark.parametrize(
    ("job", "query", "stop_after_writing"),
    [
        (scene.stream_score_scene_reports, results_sql.REPORT_SCORES, True),
        (scene.stream_hourly_severity, results_sql.HOURLY_SEVERITY, False),
        (scene.stream_input_quality, results_sql.INPUT_QUALITY, True),
        (predictions.stream_confusion_matrix, results_sql.CONFUSION_COUNTS, True),
        (roads.stream_route_requests, results_sql.ROUTE_ANSWERS, False),
        (roads.stream_road_updates, results_sql.CURRENT_ARCS, True),
    ],
    ids=["scores", "hourly", "quality", "confusion", "routes", "roads"],
)
def test_restart_preserves_exactly_once_output(
    spark, awkward_dir, output_dir, monkeypatch, job, query, stop_after_writing
):
    original_append = StoredTable.append

    def fail_on_second_batch(table, tag, df):
        if tag != "batch1" or stop_after_writing:
            original_append(table, tag, df)
        if tag == "batch1":
            raise RuntimeError("stopped on purpose")

    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped on purpose"
    ):
        patch.setattr(StoredTable, "append", fail_on_second_batch)
        job(spark, awkward_dir, output_dir)
    assert_matches_sql(job(spark, awkward_dir, output_dir), query, awkward_dir)


def test_overlapping_batches_are_deduplicated_and_compacted(
    spark, awkward_dir, output_dir, tmp_path, monkeypatch
):
    monkeypatch.setattr(feeds, "COMPACT_EVERY", 2)
    reports = pq.read_table(f"{awkward_dir}/scene_reports.parquet").sort_by(
        [("received_at", "descending")]
    )
    input_dir = tmp_path / "inbox"
    input_dir.mkdir()
    assert scene.stream_hourly_severity(
        spark, awkward_dir, output_dir, Feed(str(input_dir))
    ).isEmpty()
    for batch_id, batch in enumerate([reports[:30], reports[10:50], reports]):
        pq.write_table(batch, input_dir / f"{batch_id}.parquet")
        counts_df = scene.stream_hourly_severity(
            spark, awkward_dir, output_dir, Feed(str(input_dir))
        )
    assert_matches_sql(counts_df, results_sql.HOURLY_SEVERITY, awkward_dir)
    assert len(StoredTable(spark, f"{output_dir}/hourly_counts").folders()) == 2


def test_single_file_batch_is_decoded_on_all_cores(spark, medium_dir, monkeypatch):
    original_sheet_rows = workbooks.sheet_rows
    partition_counts = []

    def sheet_rows_spy(batch_df):
        partition_counts.append(
            batch_df.selectExpr("spark_partition_id()").distinct().count()
        )
        return original_sheet_rows(batch_df)

    monkeypatch.setattr(workbooks, "sheet_rows", sheet_rows_spy)
    stream_workbook_ingest(spark, medium_dir)
    assert max(partition_counts) == spark.sparkContext.defaultParallelism
