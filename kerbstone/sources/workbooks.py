"""Read folders of Excel workbooks as DataFrames.

Spark distributes the files across tasks, and each task parses its files into *sheet rows*: one per row of
the first sheet, with an array of its non-empty cells. Cells, schemas, typed records and per-file load status
are all DataFrame queries on those rows. Converting them to typed records requires no shuffle.
"""

from __future__ import annotations

import datetime
import itertools
import re
from collections import defaultdict
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import partial

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from kerbstone.functions import sql
from kerbstone.functions.names import column_names
from kerbstone.runtime import collect_bounded
from kerbstone.sources import folders, xlsx

# Excel's column limit per sheet, also applied to inferred schemas.
MAX_COLUMNS = 16_384

_CELL = pa.struct(
    {
        "column_no": pa.int32(),
        "header": pa.string(),
        "field": pa.string(),
        "cell_kind": pa.string(),
        "text_value": pa.string(),
        "boolean_value": pa.bool_(),
        "date_value": pa.date32(),
        "number_value": pa.float64(),
    }
)
_SHEET_ROW = pa.struct(
    {
        "workbook_id": pa.int64(),
        "file_name": pa.string(),
        "problem": pa.string(),
        "sheet_row": pa.int32(),
        "cells": pa.list_(_CELL),
    }
)
_ROWS_PER_BATCH = 2000
_COLUMN_TYPES = {
    "integer": LongType(),
    "double": DoubleType(),
    "date": DateType(),
    "boolean": BooleanType(),
    "string": StringType(),
}

# The header (row 1) value of each non-empty column, keyed by position.
Headers = Mapping[int, xlsx.CellValue | None]
ColumnNamer = Callable[[Headers, Mapping[str, str]], dict[int, str]]


def read_workbooks(spark: SparkSession, path: str) -> DataFrame:
    """Read a workbook, or every ``.xlsx`` file in a folder, with ``folders.read_files`` and add a ``workbook_id``.

    A numeric file name is used as the ID. Otherwise the ID is a hash of the file name.
    """
    files_df = folders.read_files(spark, path).where("lower(file_name) LIKE '%.xlsx'")
    numeric_id_expr = (
        r"try_cast(regexp_extract(file_name, '^(0|-?[1-9][0-9]*)[.]xlsx$') AS bigint)"
    )
    return files_df.selectExpr(
        f"coalesce({numeric_id_expr}, xxhash64(file_name)) AS workbook_id", "*"
    )


def fingerprint(
    workbooks: DataFrame, columns: Sequence[str] = ("file_name", "length", "modified")
) -> str:
    """Return a short hash for detecting file changes. The default columns only require file metadata."""
    digest_df = workbooks.select(
        F.hex(F.coalesce(F.bit_xor(F.xxhash64(*columns)), F.lit(0)))
    )
    return digest_df.collect()[0][0].lower()


def folded_fields(headers: Headers, aliases: Mapping[str, str]) -> dict[int, str]:
    """Map headers to field names for a known schema by applying aliases and normalizing to snake_case.

    If several columns map to the same field, only the leftmost is used. Non-string headers are ignored.
    """

    def normalize_header(header: str) -> str:
        return re.sub("[^a-z0-9]+", "_", header.lower()).strip("_")

    string_headers = {
        position: header
        for position, header in headers.items()
        if isinstance(header, str)
    }
    positions: dict[str, int] = {}
    for position, header in sorted(string_headers.items()):
        positions.setdefault(
            normalize_header(
                column_names({position: header}, aliases.items())[position]
            ),
            position,
        )
    return {position: field for field, position in positions.items() if field}


def table_fields(headers: Headers, aliases: Mapping[str, str]) -> dict[int, str]:
    """Assign every column a unique name for an inferred schema, using the same rules as other file formats."""
    labels = {
        position: None if header is None else xlsx.format_value(header)
        for position, header in headers.items()
    }
    return column_names(
        labels, aliases.items(), reserved=("workbook_id", "sheet_row"), ignore_case=True
    )


def sheet_rows(
    workbooks: DataFrame,
    naming: ColumnNamer = folded_fields,
    aliases: Mapping[str, str] | None = None,
) -> DataFrame:
    """Decode ``workbook_id``, ``file_name`` and ``file_bytes`` into sheet rows.

    Every file produces a row 1, even if empty. An unreadable file produces only that row, with its ``problem`` set.
    A cell's ``field`` is the column name assigned by ``naming``. ``aliases`` maps headers to canonical names.
    """
    input_df = workbooks.select("workbook_id", "file_name", "file_bytes")
    decode = partial(_decode_files, partial(naming, aliases=dict(aliases or {})))
    return input_df.mapInArrow(decode, from_arrow_schema(pa.schema(_SHEET_ROW)))


def unreadable_files(rows: DataFrame) -> DataFrame:
    return rows.where("problem IS NOT NULL").selectExpr(
        "workbook_id", "file_name", "problem AS reason"
    )


def cells(rows: DataFrame) -> DataFrame:
    """Return one row per non-empty cell, excluding the header row."""
    return rows.where("sheet_row > 1").selectExpr(
        "workbook_id", "sheet_row", "inline(cells)"
    )


def ledger(rows: DataFrame) -> DataFrame:
    """Return each file's load ``status``, column count and record count."""
    status_expr = "CASE WHEN count(problem) > 0 THEN 'unreadable' WHEN count(*) = 1 THEN 'empty' ELSE 'loaded' END"
    return rows.groupBy("workbook_id").agg(
        F.expr(f"{status_expr} AS status"),
        F.expr("max(if(sheet_row = 1, size(cells.column_no), 0)) AS n_columns"),
        F.expr("count_if(sheet_row > 1) AS n_records"),
    )


def typed_records(
    rows: DataFrame, schema: StructType, anything_as_text: bool = False
) -> DataFrame:
    """Return ``workbook_id``, ``sheet_row`` and one column per ``schema`` field, matched to the headers by name.

    String columns accept only text cells unless ``anything_as_text`` is set, which casts other cells to strings.
    """
    typed_exprs = []
    for field in schema:
        dtype = field.dataType.simpleString()
        cell_expr = (
            f"get(cells, int(array_position(fields, {sql.literal(field.name)})) - 1)"
        )
        value_expr = _cast_expr(
            "anything" if anything_as_text and dtype == "string" else dtype, cell_expr
        )
        typed_exprs.append(f"{value_expr} AS {sql.quoted(field.name)}")
    df = rows.where("sheet_row > 1").selectExpr("*", "cells.field AS fields")
    return df.selectExpr(
        "workbook_id",
        f"{sql.without_whole_stage_codegen('sheet_row')} AS sheet_row",
        *typed_exprs,
    )


def unfit_cells(rows: DataFrame, schema: StructType) -> DataFrame:
    """Return the cells that ``typed_records`` cannot convert because of a type mismatch."""
    conditions = []
    for dtype in sorted({field.dataType.simpleString() for field in schema}):
        field_names = ", ".join(
            sql.literal(field.name)
            for field in schema
            if field.dataType.simpleString() == dtype
        )
        conditions.append(
            f"{_cast_expr(dtype, 'cell')} IS NULL AND cell.field IN ({field_names})"
        )
    cells_df = rows.where("sheet_row > 1").selectExpr(
        "workbook_id", "sheet_row", "explode(cells) AS cell"
    )
    return cells_df.where(" OR ".join(conditions)).select(
        "workbook_id", "sheet_row", "cell.*"
    )


def header_check(rows: DataFrame, schema: StructType) -> DataFrame:
    """Compare each readable file's headers with ``schema``, returning ``absent_columns`` and ``ignored_headers``."""
    expected_names = sql.string_array(schema.names)
    return rows.where("sheet_row = 1 AND problem IS NULL").selectExpr(
        "workbook_id",
        f"array_except({expected_names}, cells.field) AS absent_columns",
        f"filter(cells, cell -> array_contains({expected_names}, cell.field) IS NOT TRUE).header AS ignored_headers",
    )


def underscored_header() -> Column:
    """Return a cell's header with spaces replaced by underscores and no other normalization."""
    return F.translate("header", " ", "_")


def infer_columns(rows: DataFrame, name: Column) -> DataFrame:
    """Infer a unified schema across files: the counts, narrowest type and feature role for each column ``name``."""
    return _compute_column_stats(rows, name).drop("is_huge")


def _compute_column_stats(rows: DataFrame, name: Column) -> DataFrame:
    cells_df = rows.selectExpr("workbook_id", "sheet_row", "inline(cells)").withColumn(
        "column_name", name
    )
    value_columns = ("date_value", "number_value", "boolean_value")
    non_header_values = {
        column: F.when(F.col("sheet_row") > 1, F.col(column))
        for column in value_columns
    }
    file_stats_df = (
        cells_df.where("column_name IS NOT NULL")
        .withColumns(non_header_values)
        .groupBy("column_name", "workbook_id")
        .agg(
            F.expr("count_if(sheet_row > 1) AS n_values"),
            F.expr("count(date_value) AS dates"),
            F.expr("count_if(number_value = rint(number_value)) AS integers"),
            F.expr("count(number_value) AS numbers"),
            F.expr("count(boolean_value) AS booleans"),
            F.expr("max(abs(number_value)) AS largest"),
        )
    )
    type_expr = """CASE sum(n_values)
      WHEN 0 THEN 'empty'
      WHEN sum(dates) THEN 'date'
      WHEN sum(integers) THEN 'integer'
      WHEN sum(numbers) THEN 'double'
      WHEN sum(booleans) THEN 'boolean'
      ELSE 'string'
    END AS inferred_type"""
    role_expr = """CASE
      WHEN inferred_type IN ('integer', 'double') THEN 'numeric'
      WHEN inferred_type = 'string' THEN 'categorical'
      ELSE 'none'
    END AS column_role"""
    aggregations = [
        F.count("*").alias("n_workbooks"),
        F.sum("n_values").alias("n_values"),
        F.expr(type_expr),
    ]
    overflows_bigint = F.expr(
        f"sum(numbers) = sum(n_values) AND max(largest) >= {2.0**63}D AS is_huge"
    )
    return (
        file_stats_df.groupBy("column_name")
        .agg(*aggregations, overflows_bigint)
        .selectExpr("*", role_expr)
    )


def colliding_headers(rows: DataFrame, name: Column) -> DataFrame:
    """Return the headers that map to the same ``name`` within a file."""
    headers_df = (
        rows.where("sheet_row = 1")
        .selectExpr("workbook_id", "inline(cells)")
        .where("header IS NOT NULL")
    )
    sorted_headers = F.expr(
        "sort_array(collect_list(struct(column_no, header))) AS headers"
    )
    return (
        headers_df.groupBy("workbook_id", name.alias("column_name"))
        .agg(sorted_headers)
        .where("size(headers) > 1")
    )


def to_inferred_records(rows: DataFrame) -> DataFrame:
    """Convert sheet rows named by ``table_fields`` into one table with an inferred schema, preserving every cell.

    Names that differ only in case are merged into one column, using the variant found in the most files.
    Mixed-type columns become strings, and integer columns that overflow 64 bits are widened to double.
    """
    case_variants = defaultdict(list)
    for column in collect_bounded(
        _compute_column_stats(rows, F.col("field")), MAX_COLUMNS, "distinct headers"
    ):
        case_variants[column.column_name.casefold()].append(column)
    fields, renames = [], {}
    for _, variants in sorted(case_variants.items()):
        canonical_name = min(
            variants, key=lambda column: (-column.n_workbooks, column.column_name)
        ).column_name
        dtypes = {
            "double" if column.is_huge else column.inferred_type for column in variants
        } - {"empty"}
        dtypes = {"double"} if dtypes == {"integer", "double"} else dtypes
        fields.append(
            StructField(
                canonical_name,
                _COLUMN_TYPES[dtypes.pop() if len(dtypes) == 1 else "string"],
            )
        )
        renames |= {column.column_name: canonical_name for column in variants}
    lookup_expr = f"map_from_arrays({sql.string_array(renames)}, {sql.string_array(renames.values())})"
    renamed_cells = F.transform(
        "cells",
        lambda cell: cell.withField("field", F.expr(lookup_expr)[cell["field"]]),
    )
    return typed_records(
        rows.withColumn("cells", renamed_cells),
        StructType(fields),
        anything_as_text=True,
    )


def _cast_expr(kind: str, cell: str) -> str:
    """Build a SQL expression that reads a cell as type ``kind``, yielding null on a type mismatch."""
    number = f"{cell}.number_value"
    integer = f"if({number} = rint({number}), try_cast({number} AS bigint), NULL)"
    string_casts = [
        f"string({value})"
        for value in (integer, number, f"{cell}.date_value", f"{cell}.boolean_value")
    ]
    return {
        "string": f"{cell}.text_value",
        "double": number,
        "bigint": integer,
        "date": f"{cell}.date_value",
        "boolean": f"{cell}.boolean_value",
        "anything": f"coalesce({cell}.text_value, {', '.join(string_casts)})",
    }[kind]


def _decode_files(
    naming: Callable[[Headers], dict[int, str]], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    files = (
        file.as_py().values() for batch in batches for file in batch.to_struct_array()
    )
    rows = (
        (workbook_id, name, *row)
        for workbook_id, name, content in files
        for row in _decode_file(content, naming)
    )
    for chunk in itertools.batched(rows, _ROWS_PER_BATCH):
        yield pa.RecordBatch.from_struct_array(pa.array(chunk, _SHEET_ROW))


def _decode_file(
    content: bytes | None, naming: Callable[[Headers], dict[int, str]]
) -> list[tuple]:
    """Return a ``(problem, sheet_row, cells)`` tuple per row, or only an error row if parsing fails at any point."""
    if not content:
        return [("The file is empty.", 1, [])]
    try:
        sheet = {1: {}} | dict(xlsx.read_first_sheet(content))
    except xlsx.READ_ERRORS as error:
        return [(f"{type(error).__name__}: {error}", 1, [])]
    fields = naming(
        {position: sheet[1].get(position) for position in set().union(*sheet.values())}
    )
    headers = {
        position: header
        for position, header in sheet[1].items()
        if isinstance(header, str)
    }
    return [
        (
            None,
            row_no,
            [
                (pos, headers.get(pos), fields.get(pos), *_to_typed_fields(val))
                for pos, val in row.items()
            ],
        )
        for row_no, row in sheet.items()
    ]


def _to_typed_fields(value: xlsx.CellValue) -> tuple:
    """Convert a value to ``(cell_kind, text_value, boolean_value, date_value, number_value)``."""
    if isinstance(value, str):
        return "text", value, None, None, None
    if isinstance(value, bool):
        return "boolean", None, value, None, None
    if isinstance(value, datetime.date):
        return "date", None, None, value, None
    return "number", None, None, None, value
