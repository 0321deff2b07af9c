"""Helpers for running vectorised Python over text columns in size-limited Arrow batches."""

from __future__ import annotations

import uuid
from collections.abc import Callable, Iterable, Iterator, Mapping
from typing import Any

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbstone.functions.sql import quoted
from kerbstone.llm.arrays import chunk_row_ranges, get_bytes_and_offsets

SLICE_BYTES = 2 << 20
SLICE_ROWS = 4096
ARROW_BATCH_BYTES_KEY = "spark.sql.execution.arrow.maxBytesPerBatch"
# Just under four slices, since Spark includes the row that exceeds the limit in the batch.
BATCH_BYTES = 15 * SLICE_BYTES // 4


def limit_arrow_batch_size(spark: SparkSession) -> None:
    """Set the session's Arrow batch size limit, unless one is already configured.

    Spark's default suits narrow rows. With document text, each task would hold several 64 MB copies off-heap.
    """
    if spark.conf.get(ARROW_BATCH_BYTES_KEY, None) is None:
        spark.conf.set(ARROW_BATCH_BYTES_KEY, BATCH_BYTES)


def sanitize_text(text_col: str) -> Column:
    """Cast a column to string, replacing nulls with empty strings and invalid UTF-8 with U+FFFD."""
    return F.coalesce(
        F.make_valid_utf8(F.col(quoted(text_col)).cast("string")), F.lit("")
    )


def slice_text_batches(
    batches: Iterable[pa.RecordBatch], max_bytes: int = SLICE_BYTES
) -> Iterator[pa.RecordBatch]:
    """Split batches by the byte size of their ``text`` column, so memory use does not depend on document length."""
    for batch in batches:
        for start, end in chunk_row_ranges(
            get_bytes_and_offsets(batch["text"])[1], max_bytes, SLICE_ROWS
        ):
            yield batch.slice(start, end - start)
        # Python workers are reused across tasks, and Arrow's memory pool would retain its peak allocation.
        pa.default_memory_pool().release_unused()


def to_record_batch(columns: Mapping[str, Any], schema: StructType) -> pa.RecordBatch:
    """Build a record batch matching the Spark ``schema`` from Arrow arrays, NumPy arrays or lists."""
    arrow_schema = to_arrow_schema(schema)

    def to_arrow_array(values: Any, arrow_type: pa.DataType) -> pa.Array:
        return (
            values.cast(arrow_type)
            if isinstance(values, pa.Array)
            else pa.array(values, arrow_type)
        )

    return pa.record_batch(
        [to_arrow_array(columns[field.name], field.type) for field in arrow_schema],
        arrow_schema.names,
    )


def extend_schema(df: DataFrame, extra_ddl: str) -> StructType:
    """Return the schema of ``df`` with the fields of a DDL string appended."""
    return StructType([*df.schema, *StructType.fromDDL(extra_ddl)])


def add_text_columns(
    docs: DataFrame,
    text_col: str,
    compute_columns: Callable[[pa.Array], Mapping[str, Any]],
    schema: str,
    max_bytes: int = SLICE_BYTES,
) -> DataFrame:
    """Add the columns that ``compute_columns`` derives from each slice of text, replacing any with the same name.

    Only the text column is sent to the Python worker, and only the new columns are sent back.
    """
    limit_arrow_batch_size(docs.sparkSession)
    output_schema = StructType.fromDDL(schema)

    def process_batches(text_batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in slice_text_batches(
            (pa.record_batch({"text": texts}) for texts in text_batches), max_bytes
        ):
            yield to_record_batch(
                compute_columns(batch["text"]), output_schema
            ).to_struct_array()

    # Mark the UDF nondeterministic, or Spark would inline it into each filter on its result and evaluate it twice.
    udf_result = F.arrow_udf(process_batches, output_schema).asNondeterministic()(
        sanitize_text(text_col)
    )
    temp_col = f"_{uuid.uuid4().hex}"
    return (
        docs.withColumn(temp_col, udf_result)
        .drop(*output_schema.names)
        .select("*", f"{temp_col}.*")
        .drop(temp_col)
    )
