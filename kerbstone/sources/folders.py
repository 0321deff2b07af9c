"""Read and write binary files on executors, one row per file, on any file system supported by PyArrow.

Spark's built-in file source silently skips empty files and names starting with ``_`` or ``.``, which would lose data.
"""

from __future__ import annotations

import re
from collections.abc import Iterator
from urllib.parse import quote

import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import from_arrow_type

from kerbstone.runtime import get_parallelism
from kerbstone.sources import files

_CHECKSUM_FILE_PATTERN = re.compile(r"\..+\.crc")


def locate(uri: str) -> tuple[fs.FileSystem, str]:
    """Resolve a qualified Hadoop URI, which is not percent-encoded, to a PyArrow file system and path."""
    return fs.FileSystem.from_uri(quote(re.sub(r"^s3[an]:", "s3:", uri), safe="/:@"))


def read_files(
    spark: SparkSession, path: str, metadata: DataFrame | None = None
) -> DataFrame:
    """Return ``file_name``, ``length``, ``modified`` and ``file_bytes`` for a file or every file in a directory.

    Only Hadoop success markers and checksum files are skipped. Files are opened only if ``file_bytes`` is selected.
    ``metadata`` must be unique on ``file_name`` and is joined before reading to avoid shuffling file contents.
    """
    if not files.exists(spark, path):
        raise FileNotFoundError(f"{path} does not exist.")
    uri = files.qualify_path(spark, path)
    listing_schema = pa.struct(
        {
            "path": pa.string(),
            "file_name": pa.string(),
            "length": pa.int64(),
            "modified": pa.int64(),
        }
    )

    def list_files(_: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = locate(uri)
        root_info = filesystem.get_file_info(root_path)
        rows = [
            (file_info.path, file_info.base_name, file_info.size, file_info.mtime_ns)
            for file_info in (
                [root_info]
                if root_info.is_file
                else filesystem.get_file_info(fs.FileSelector(root_path))
            )
            if file_info.is_file and file_info.base_name != files.SUCCESS_MARKER
            if not _CHECKSUM_FILE_PATTERN.fullmatch(file_info.base_name)
        ]
        yield pa.RecordBatch.from_struct_array(pa.array(rows, listing_schema))

    @F.arrow_udf("binary")
    def read_contents(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        filesystem, _ = locate(uri)
        for file_path in (
            file_path for batch in batches for file_path in batch.to_pylist()
        ):
            with filesystem.open_input_file(file_path) as source:
                yield pa.array([source.read()], pa.binary())

    listing = spark.range(1, numPartitions=1).mapInArrow(
        list_files, from_arrow_type(listing_schema)
    )
    if metadata is not None:
        listing = listing.join(metadata, "file_name", "left")
    return (
        listing.repartition(get_parallelism(spark), "path")
        .withColumn("file_bytes", read_contents("path"))
        .drop("path")
    )


def write_files(frame: DataFrame, output_dir: str) -> None:
    """Write each row's ``file_bytes`` to its ``file_name``, which must be unique. Nulls produce empty files."""
    uri = files.qualify_path(frame.sparkSession, output_dir)

    def write_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        filesystem, root_path = locate(uri)
        filesystem.create_dir(root_path)
        for batch in batches:
            for name, content in zip(
                batch["file_name"], batch["file_bytes"], strict=True
            ):
                with filesystem.open_output_stream(
                    f"{root_path}/{name}", compression=None
                ) as sink:
                    sink.write(content.as_py() or b"")
            yield batch.select(["file_name"])

    written = frame.select("file_name", "file_bytes").mapInArrow(
        write_partition, "file_name string"
    )
    written.write.format("noop").mode("append").save()
