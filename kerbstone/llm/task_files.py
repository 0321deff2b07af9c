"""Direct binary file I/O from Spark tasks, on any file system that PyArrow supports."""

from __future__ import annotations

import uuid
from collections.abc import Iterator
from contextlib import contextmanager

import pyarrow as pa
from pyspark.sql import SparkSession

from kerbstone.sources import files
from kerbstone.sources.folders import locate

BUFFER_BYTES = 1 << 20


def resolve_new_output_folder(spark: SparkSession, folder: str) -> str:
    """Return the fully qualified path of an output folder, which must not exist yet."""
    if files.exists(spark, folder):
        raise FileExistsError(f"{folder} exists already.")
    return files.qualify_path(spark, folder)


@contextmanager
def create_file(folder: str, name: str) -> Iterator[pa.NativeFile]:
    """Write to a temporary file and rename it to ``name`` on success.

    A failed task attempt leaves at most a hidden file, and a retry writes the same content under the
    same name, so readers never see duplicate or partial output.
    """
    filesystem, path = locate(folder)
    filesystem.create_dir(path)
    temp_path = f"{path}/_{uuid.uuid4().hex}.draft"
    with filesystem.open_output_stream(
        temp_path, compression=None, buffer_size=BUFFER_BYTES
    ) as sink:
        yield sink
    filesystem.move(temp_path, f"{path}/{name}")


def open_file(uri: str) -> pa.NativeFile:
    filesystem, path = locate(uri)
    return filesystem.open_input_file(path)
