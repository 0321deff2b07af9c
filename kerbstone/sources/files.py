"""Small-file I/O and directory listings through Spark's configured Hadoop file system."""

from __future__ import annotations

import uuid
from collections.abc import Callable

from py4j.protocol import Py4JJavaError
from pyspark.sql import SparkSession

SUCCESS_MARKER = "_SUCCESS"


def _get_fs_and_path(spark: SparkSession, path: str):
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")(path)
    return hadoop_path.getFileSystem(spark._jsc.hadoopConfiguration()), hadoop_path


def qualify_path(spark: SparkSession, path: str) -> str:
    """Return the fully qualified URI, so other libraries resolve the path to the same file system."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.makeQualified(hadoop_path).toString()


def exists(spark: SparkSession, path: str) -> bool:
    fs, hadoop_path = _get_fs_and_path(spark, path)
    return fs.exists(hadoop_path)


def glob(spark: SparkSession, pattern: str) -> list[str]:
    """Return the sorted paths matching a Hadoop glob pattern."""
    fs, hadoop_path = _get_fs_and_path(spark, pattern)
    return sorted(
        status.getPath().toString() for status in fs.globStatus(hadoop_path) or ()
    )


def read_bytes(spark: SparkSession, path: str) -> bytes:
    """Read a small file into memory. Raises ``ValueError`` if file system checksum verification fails."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.open(hadoop_path)
    try:
        return bytes(stream.readAllBytes())
    except Py4JJavaError as error:
        if error.java_exception.getClass().getSimpleName() == "ChecksumException":
            raise ValueError(f"{path} is damaged.") from error
        raise
    finally:
        stream.close()


def write_bytes(spark: SparkSession, path: str, content: bytes) -> None:
    """Write a new file, creating parent directories as needed. Fails if the file already exists."""
    fs, hadoop_path = _get_fs_and_path(spark, path)
    stream = fs.create(hadoop_path, False)
    try:
        stream.write(content)
    finally:
        stream.close()


def write_success_marker(spark: SparkSession, directory: str) -> None:
    """Write a ``_SUCCESS`` file to mark the directory as complete, as Spark's writers do."""
    if not has_success_marker(spark, directory):
        write_bytes(spark, f"{directory}/{SUCCESS_MARKER}", b"")


def has_success_marker(spark: SparkSession, directory: str) -> bool:
    return exists(spark, f"{directory}/{SUCCESS_MARKER}")


class ScratchFolder:
    """A uniquely named temporary directory for intermediate tables.

    It is deleted on ``discard`` or at application exit. The library never deletes paths outside scratch folders.
    """

    def __init__(self, spark: SparkSession, parent_dir: str):
        self.path = f"{parent_dir}/scratch-{uuid.uuid4().hex}"
        self._system, self._location = _get_fs_and_path(spark, self.path)
        self._system.mkdirs(self._location)
        self._system.deleteOnExit(self._location)

    def new_table(self) -> tuple[str, Callable[[], None]]:
        """Return a unique table path in this directory and a cleanup callback that deletes it."""
        suffix = f"/{uuid.uuid4().hex}"
        return self.path + suffix, lambda: self._system.delete(
            self._location.suffix(suffix), True
        )

    def discard(self) -> None:
        self._system.delete(self._location, True)
        self._system.cancelDeleteOnExit(self._location)
