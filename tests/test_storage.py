"""Tests for versioned tables, job outputs and scratch storage."""

from __future__ import annotations

from pathlib import Path

import pytest

from kerbstone import runtime
from kerbstone.sources import files
from kerbstone.sources.tables import Outputs, StoredTable
from tests.comparing import assert_rows_equal


def rows(spark, *values):
    return runtime.create_small_dataframe(spark, values, "name string, version int")


def test_append_upserts_by_key_and_ignores_duplicate_tags(spark, output_dir):
    table = StoredTable(spark, output_dir, ["name"])
    table.replace("base", rows(spark, ("a", 5), ("b", 5)))
    table.append("one", rows(spark, ("a", 1), ("c", 1)))
    table.append("one", rows(spark, ("d", 1)))
    assert_rows_equal(table.read(), [("a", 1), ("b", 5), ("c", 1)])
    assert_rows_equal(
        StoredTable(spark, output_dir, ["name"], newest="version").read(),
        [("a", 5), ("b", 5), ("c", 1)],
    )

    table.compact("tidy")
    assert len(table.folders()) == 1
    assert_rows_equal(table.read(), [("a", 1), ("b", 5), ("c", 1)])


def test_failed_write_leaves_previous_version_readable(spark, output_dir):
    table = StoredTable(spark, output_dir)
    with pytest.raises(FileNotFoundError):
        table.read()
    table.replace("old", spark.range(2))
    with pytest.raises(Exception, match="stopped midway"):
        table.replace(
            "new",
            spark.range(9, numPartitions=1).selectExpr(
                "if(id = 7, raise_error('stopped midway'), id) AS id"
            ),
        )
    assert_rows_equal(table.read(), [(0,), (1,)])
    table.replace("new", spark.range(5, 6))
    assert_rows_equal(table.read(), [(5,)])


def test_new_run_overwrites_output_and_resumed_run_reuses_it(spark, tmp_path):
    unrelated_file = tmp_path / "result" / "notes.txt"
    unrelated_file.parent.mkdir()
    unrelated_file.write_text("kept")
    Outputs(spark, str(tmp_path), "first").write("result", spark.range(1))
    assert (
        Outputs(spark, str(tmp_path), "first")
        .stage("result", lambda: pytest.fail("computed again"))
        .count()
        == 1
    )
    assert Outputs(spark, str(tmp_path)).write("result", spark.range(3)).count() == 3
    assert Outputs(spark, str(tmp_path)).read("result").count() == 3
    assert unrelated_file.read_text() == "kept"


def test_scratch_uses_shared_dir_and_scope_deletes_only_its_own_files(spark):
    unscoped_df = runtime.materialize(spark.range(1))
    with runtime.scratch_scope(spark):
        (scoped_df,) = runtime.run_in_parallel(
            spark, lambda: runtime.materialize(spark.range(1))
        )
    assert (
        Path(runtime.get_shared_dir(spark)).name
        in Path(unscoped_df.inputFiles()[0]).parts
    )
    assert files.exists(spark, unscoped_df.inputFiles()[0])
    assert not files.exists(spark, scoped_df.inputFiles()[0])


def test_collect_bounded_raises_above_row_limit(spark):
    with pytest.raises(ValueError, match="More than 3 things"):
        runtime.collect_bounded(spark.range(4), 3, "things")


def test_appended_rows_are_compacted_only_once(spark, output_dir):
    table = StoredTable(spark, output_dir)
    for batch_id in range(5):
        table.append(f"batch{batch_id}", rows(spark, ("a", batch_id)))
        if batch_id % 2:
            table.compact(f"batch{batch_id}")
            table.compact(f"batch{batch_id}")
    table.append("batch0", rows(spark, ("a", 0)))
    assert [Path(folder).name[9:] for folder in table.folders()] == [
        "merged-batch1",
        "merged-batch3",
        "more-batch4",
    ]
    assert_rows_equal(table.read(), [("a", batch_id) for batch_id in range(5)])


def test_release_deletes_only_materialized_tables(spark, output_dir):
    materialized_df = runtime.materialize(spark.range(1))
    output_df = Outputs(spark, output_dir).write("result", spark.range(1))
    paths = [df.inputFiles()[0] for df in (materialized_df, output_df)]
    runtime.release(materialized_df, output_df)
    assert [files.exists(spark, path) for path in paths] == [False, True]
