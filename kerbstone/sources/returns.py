"""Load Excel and CSV files with sender-defined headers into a single table without dropping any cells.

Each task converts its files' cells to strings and resolves their column names, producing *return rows*: one per
source row, with the ``names`` and ``values`` of its non-empty cells. Row 1 of each file instead holds the column
metadata (``columns``) or the read error (``problem``). All further processing is DataFrame queries on those rows.
"""

from __future__ import annotations

import csv
import io
from collections import Counter
from collections.abc import Iterator, Mapping
from functools import partial

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import StructType

from kerbstone.functions import sql
from kerbstone.functions.names import Aliases, column_names
from kerbstone.sources import xlsx

_RETURN_ROW_SCHEMA = (
    "return_id bigint, file_name string, problem string, row_no int, names array<string>, values array<string>, "
    "columns array<struct<column_no: int, header: string, column_name: string, n_values: bigint>>"
)
_ROWS_PER_BATCH = 2000

# Accepted string formats for each column type. The first capture group is the part that is cast.
_TYPE_PATTERNS = {
    "double": "(-?[0-9]+([.][0-9]+)?)",
    "bigint": "(-?[0-9]+)",
    "date": "((?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2})( ([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9])?",
}


def decode_returns(
    returns_df: DataFrame, aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Decode ``return_id``, ``file_name``, ``header_aliases`` and ``file_bytes`` into return rows.

    The file extension (case-insensitive) determines the format. Per-file aliases take precedence over the
    shared ``aliases``.
    """
    schema = StructType.fromDDL(_RETURN_ROW_SCHEMA)
    input_df = returns_df.select(
        "return_id", "file_name", "header_aliases", "file_bytes"
    )
    return input_df.mapInArrow(
        partial(_decode_files, to_arrow_type(schema), dict(aliases or {})), schema
    )


def unreadable_files(rows: DataFrame) -> DataFrame:
    return rows.where("problem IS NOT NULL").selectExpr(
        "return_id", "file_name", "problem AS reason"
    )


def columns(rows: DataFrame) -> DataFrame:
    """Return the position, header, name and value count of each file's columns that have at least one cell."""
    return rows.where("row_no = 1").select("return_id", F.inline("columns"))


def to_typed_records(rows: DataFrame, schema: StructType) -> DataFrame:
    """Return the key columns, the ``schema`` columns, and the remaining cells as ``other_names`` and ``other_values``.

    A cell populates a column only if the names match exactly and its entire value is valid for the column type.
    """
    dtypes = {field.name: field.dataType.simpleString() for field in schema}
    typed_exprs = [
        f"{_cast_expr(dtype, f'get(values, int(array_position(names, {sql.literal(name)})) - 1)')} AS {sql.quoted(name)}"
        for name, dtype in dtypes.items()
    ]
    is_matched = " OR ".join(
        f"cell.names IN ({', '.join(sql.literal(name) for name in dtypes if dtypes[name] == dtype)}) "
        f"AND {_cast_expr(dtype, 'cell.values')} IS NOT NULL"
        for dtype in sorted(set(dtypes.values()))
    )
    unmatched_expr = (
        f"filter(arrays_zip(names, values), cell -> NOT ({is_matched})) AS _others"
    )
    records = rows.where("row_no > 1").selectExpr(
        "return_id", "row_no", *typed_exprs, unmatched_expr
    )
    return records.selectExpr(
        "* EXCEPT (_others)",
        "_others.names AS other_names",
        "_others.values AS other_values",
    )


def validate_completeness(
    rows: DataFrame, records: DataFrame, schema: StructType
) -> None:
    """Raise if the number of values in a file's records differs from its number of non-empty data cells."""
    count_expr = " + ".join(
        [
            "size(other_values)",
            *(f"int({sql.quoted(name)} IS NOT NULL)" for name in schema.names),
        ]
    )
    counts_df = (
        columns(rows)
        .select("return_id", "n_values")
        .union(records.selectExpr("return_id", f"-({count_expr})"))
    )
    if (
        mismatch := counts_df.groupBy("return_id")
        .agg(F.sum("n_values").alias("lost"))
        .where("lost != 0")
        .first()
    ):
        raise RuntimeError(
            f"The records of return {mismatch.return_id} are {mismatch.lost} values short."
        )


def _cast_expr(dtype: str, value_expr: str) -> str:
    if dtype == "string":
        return value_expr
    anchored_pattern = sql.literal(rf"\A{_TYPE_PATTERNS[dtype]}\z")
    return f"try_cast(nullif(regexp_extract({value_expr}, {anchored_pattern}, 1), '') AS {dtype})"


def _decode_files(
    row_type: pa.DataType, shared: dict[str, str], batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for file in (row.as_py() for batch in batches for row in batch.to_struct_array()):
        file_aliases = [
            (entry["header"], entry["column_name"])
            for entry in file["header_aliases"] or ()
            if entry
        ]
        decoded = _decode_file(
            file["file_name"], file["file_bytes"], [*file_aliases, *shared.items()]
        )
        rows = [(file["return_id"], file["file_name"], *row) for row in decoded]
        for start in range(0, len(rows), _ROWS_PER_BATCH):
            yield pa.RecordBatch.from_struct_array(
                pa.array(rows[start : start + _ROWS_PER_BATCH], row_type)
            )


def _decode_file(
    file_name: str, content: bytes | None, aliases: Aliases
) -> list[tuple]:
    """Return a ``(problem, row_no, names, values, columns)`` tuple per row.

    If parsing fails at any point, only an error row is returned.
    """
    try:
        sheet = dict(_iter_string_rows(file_name, content))
    except (*xlsx.READ_ERRORS, csv.Error) as error:
        return [(f"{type(error).__name__}: {error}", 1, [], [], [])]
    headers = sheet.pop(1, {})
    counts = Counter(position for row in sheet.values() for position in row)
    names = column_names(dict.fromkeys(counts) | headers, aliases)
    column_metadata = [
        (position, headers.get(position), name, counts[position])
        for position, name in names.items()
    ]
    records = (
        (
            None,
            row_no,
            [names[position] for position in sorted(row)],
            [row[position] for position in sorted(row)],
            [],
        )
        for row_no, row in sheet.items()
    )
    return [(None, 1, [], [], column_metadata), *records]


def _iter_string_rows(
    file_name: str, content: bytes | None
) -> Iterator[tuple[int, dict[int, str]]]:
    if not content:
        raise ValueError("The file is empty.")
    if file_name.lower().endswith(".xlsx"):
        for row_no, row in xlsx.read_first_sheet(content, keep_time=True):
            yield row_no, {
                position: xlsx.format_value(value) for position, value in row.items()
            }
    elif file_name.lower().endswith(".csv"):
        csv.field_size_limit(max(csv.field_size_limit(), len(content)))
        reader = csv.reader(
            io.StringIO(content.decode("utf-8-sig"), newline=""), strict=True
        )
        for row_no, fields in enumerate(reader, 1):
            if row := {
                position: field for position, field in enumerate(fields, 1) if field
            }:
                yield row_no, row
    else:
        raise ValueError("The name ends in neither .xlsx nor .csv.")
