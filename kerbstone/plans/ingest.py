"""Ingestion jobs for spreadsheets submitted by offices."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kerbstone.operators.schema import normalize_column_names
from kerbstone.plans.inputs import unpack_files, unpack_workbooks
from kerbstone.plans.register import CRASH_SCHEMA
from kerbstone.runtime import materialize, create_small_dataframe, spread
from kerbstone.sources import folders, returns, workbooks
from kerbstone.sources.tables import Outputs, read_table

SENDERS_SCHEMA = "file_name string, return_id bigint, header_aliases array<struct<header: string, column_name: string>>"


def load_table(
    path: str,
    table_format: str,
    outputs: Outputs,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Load a ``parquet``, ``csv`` or ``xlsx`` file or directory, normalizing column names consistently across formats."""
    spark = outputs.spark
    if table_format == "xlsx":
        return materialize(
            _load_with_inferred_schema(
                workbooks.read_workbooks(spark, path), outputs, aliases
            )
        )
    if table_format == "csv":
        reader = spark.read.options(multiLine=True, escape='"')
        # Spark renames duplicate and missing headers, so read the raw header row separately.
        headers = reader.csv(path, header=False).first()
        return normalize_column_names(
            reader.csv(path, header=True, inferSchema=True), aliases, headers
        )
    return normalize_column_names(spark.read.format(table_format).load(path), aliases)


def load_office_returns(
    path: str,
    outputs: Outputs,
    aliases: Mapping[str, str] | None = None,
    senders: DataFrame | None = None,
) -> DataFrame:
    """Load an office's file, or a directory of files, into ``crashes`` after validating that no cells were dropped.

    ``aliases`` apply to all files. ``senders`` follows ``SENDERS_SCHEMA`` and supplies per-file IDs and aliases;
    unlisted files use a hash of the file name as their ID. Unreadable files are written to
    ``unreadable_files`` with a reason, regardless of file name.
    """
    senders = (
        create_small_dataframe(outputs.spark, [], SENDERS_SCHEMA)
        if senders is None
        else senders
    )
    files = folders.read_files(outputs.spark, path, senders)
    files_with_ids = files.withColumn(
        "return_id", F.coalesce("return_id", F.xxhash64("file_name"))
    )
    rows = materialize(returns.decode_returns(files_with_ids, aliases))
    outputs.write("unreadable_files", returns.unreadable_files(rows))

    records = materialize(returns.to_typed_records(rows, CRASH_SCHEMA))
    returns.validate_completeness(rows, records, CRASH_SCHEMA)
    return outputs.write("crashes", records)


def load_workbooks(
    workbook_dir: str, outputs: Outputs, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Load a crash workbook, or a directory of them, into the typed ``crashes`` table and write data quality reports.

    Each file is decoded once into the ``sheet_rows`` staging table, from which all other outputs are derived.
    """
    files = workbooks.read_workbooks(outputs.spark, workbook_dir)
    rows = outputs.stage(
        "sheet_rows", lambda: workbooks.sheet_rows(files, aliases=aliases)
    )
    output_tables = outputs.write_all(
        crashes=workbooks.typed_records(rows, CRASH_SCHEMA),
        header_check=workbooks.header_check(rows, CRASH_SCHEMA),
        unfit_cells=workbooks.unfit_cells(rows, CRASH_SCHEMA),
        unreadable_files=workbooks.unreadable_files(rows),
    )
    return output_tables["crashes"]


def ingest_crash_workbooks(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workbook_dir: str | None = None,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Ingest office workbooks using the crash register schema.

    Returns one record per row of each workbook's first sheet, keyed by ``workbook_id`` and ``sheet_row``. Headers
    are matched ignoring case and punctuation, or through the header-to-column ``aliases``. Cells with a type
    mismatch, such as the string '50' in a numeric column, become null and are recorded in ``unfit_cells``.
    ``workbook_dir`` may be a single file; if omitted, files are read from the ``crash_workbooks`` table.
    Reruns overwrite the output.
    """
    outputs = Outputs(spark, output_dir)
    return load_workbooks(
        workbook_dir or unpack_workbooks(spark, data_dir, outputs), outputs, aliases
    )


def workbook_cells(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Extract the raw value of every non-empty cell, for workbooks with an unknown layout.

    Each row contains the cell's position, header and ``cell_kind``, with the value in the column for that type.
    """
    rows = _decode_archived_workbooks(spark, data_dir)
    Outputs(spark, output_dir).write(
        "unreadable_files", workbooks.unreadable_files(rows)
    )
    return workbooks.cells(rows).drop("field")


def workbook_schema(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Infer column names and types from the workbooks to help define a schema.

    Returns one row per header, with spaces replaced by underscores, and the narrowest type that fits its values
    across all files. Headers that normalize to the same name within a file are written to ``colliding_headers``.
    """
    rows = _decode_archived_workbooks(spark, data_dir)
    normalized_header = workbooks.underscored_header()
    Outputs(spark, output_dir).write(
        "colliding_headers", workbooks.colliding_headers(rows, normalized_header)
    )
    return workbooks.infer_columns(rows, normalized_header)


def workbook_records(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load the workbooks into one wide table with an inferred schema that fits every value.

    All data cells are preserved, including those under duplicate, reserved or missing headers.
    """
    outputs = Outputs(spark, output_dir)
    return outputs.write(
        "records",
        _load_with_inferred_schema(_read_archived_workbooks(spark, data_dir), outputs),
    )


def consolidate_office_returns(
    spark: SparkSession,
    data_dir: str,
    output_dir: str | None = None,
    workbook_dir: str | None = None,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Consolidate workbooks and CSV files with office-specific layouts into the crash register schema.

    Returns one record per source row. Times of day are preserved, and unmapped or type-mismatched cells go into
    ``other_names`` and ``other_values``. ``workbook_dir`` may be a single file; if omitted, files and their
    senders' aliases are read from the ``office_returns`` table. Reruns overwrite the output.
    """
    outputs = Outputs(spark, output_dir)
    if workbook_dir:
        return load_office_returns(workbook_dir, outputs, aliases)
    unique_name = F.expr(
        "concat(return_id, regexp_extract(file_name, '[.][A-Za-z0-9]{1,8}(?!(?s:.))', 0))"
    )
    archive = read_table(spark, data_dir, "office_returns").withColumn(
        "file_name", unique_name
    )
    senders = archive.select("file_name", "return_id", "header_aliases")
    return load_office_returns(
        unpack_files(archive, outputs), outputs, aliases, senders
    )


def office_return_columns(
    spark: SparkSession, data_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Return the header-to-column mapping for each office file after applying its sender's aliases.

    Returns one row per column with at least one cell, with its raw header, unique name and value count.
    """
    rows = materialize(
        returns.decode_returns(
            spread(read_table(spark, data_dir, "office_returns"), "return_id")
        )
    )
    Outputs(spark, output_dir).write("unreadable_files", returns.unreadable_files(rows))
    return returns.columns(rows)


def _read_archived_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return spread(read_table(spark, data_dir, "crash_workbooks"), "workbook_id")


def _decode_archived_workbooks(spark: SparkSession, data_dir: str) -> DataFrame:
    return materialize(workbooks.sheet_rows(_read_archived_workbooks(spark, data_dir)))


def _load_with_inferred_schema(
    files: DataFrame, outputs: Outputs, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    rows = materialize(workbooks.sheet_rows(files, workbooks.table_fields, aliases))
    outputs.write("unreadable_files", workbooks.unreadable_files(rows))
    return workbooks.to_inferred_records(rows)
