"""Readers for input tables, and versioned output tables that never overwrite existing files."""

from __future__ import annotations

import functools
import posixpath
import re
import uuid
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kerbstone.runtime import run_in_parallel, get_shared_dir
from kerbstone.sources import files


def read_table(
    spark: SparkSession, data_dir: str, name: str, schema: str | None = None
) -> DataFrame:
    """Read ``<data_dir>/<name>.parquet``, which may be a file or a folder."""
    return (spark.read.schema(schema) if schema else spark.read).parquet(
        f"{data_dir}/{name}.parquet"
    )


def read_committed_parquet(spark: SparkSession, folder: str) -> DataFrame:
    """Read a Parquet folder, raising if it is missing or has no success marker."""
    if not files.has_success_marker(spark, folder):
        raise FileNotFoundError(f"{folder} is missing or incomplete.")
    return spark.read.parquet(folder)


class StoredTable:
    """A Parquet table stored as immutable, numbered version folders.

    ``00000003-full-<tag>`` is a full snapshot, and ``00000004-more-<tag>`` is a delta of rows appended after it.
    A ``merged`` folder compacts and supersedes the ``more`` folders immediately before it.
    A folder is visible only once committed with a success marker, so an interrupted write leaves the table
    unchanged. Writing with an already committed tag is a no-op, which makes retries idempotent.

    With a ``key``, reads deduplicate to the most recently written row per key. If ``newest`` names a column,
    the row with the highest value in that column is kept instead, regardless of write order.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str] = (),
        newest: str | None = None,
    ):
        self.spark = spark
        self.path = path
        self.key = list(key)
        self.newest = newest

    def folders(self) -> list[str]:
        """Return the committed folders that make up the current table, oldest first."""
        markers = files.glob(self.spark, f"{self.path}/*/{files.SUCCESS_MARKER}")
        base_folders, deltas = [], []
        for folder in map(posixpath.dirname, markers):
            match posixpath.basename(folder).split("-")[1:2]:
                case ["full"]:
                    base_folders, deltas = [folder], []
                case ["merged"]:
                    base_folders, deltas = [*base_folders, folder], []
                case ["more"]:
                    deltas.append(folder)
        return base_folders + deltas

    def read(self, fallback_schema: StructType | str | None = None) -> DataFrame:
        """Read the current rows.

        If nothing has been committed, return an empty DataFrame with ``fallback_schema``, or raise if none is given.
        """
        folders = self.folders()
        if not folders and fallback_schema is None:
            raise FileNotFoundError(f"No finished table at {self.path}.")
        if not folders:
            return self.spark.createDataFrame([], fallback_schema)
        df = self.spark.read.parquet(*folders)
        if not self.key or len(folders) == 1:
            return df
        ordering = F.struct(*filter(None, [self.newest, "_metadata.file_path"]))
        return (
            df.groupBy(self.key)
            .agg(F.max_by(F.struct(df.columns), ordering).alias("_row"))
            .select("_row.*")
        )

    def publish(self, tag: str, write_fn: Callable[[str], None]) -> str:
        """Write a snapshot with ``write_fn`` that supersedes all earlier versions, and return its folder."""
        return self.published(tag) or self._add(f"full-{tag}", write_fn)

    def published(self, tag: str) -> str | None:
        """Return the current snapshot folder if it was written with ``tag``."""
        return next(
            (folder for folder in self.folders() if folder.endswith(f"-full-{tag}")),
            None,
        )

    def replace(self, tag: str, rows: DataFrame) -> None:
        self.publish(tag, rows.write.parquet)

    def append(self, tag: str, rows: DataFrame) -> None:
        """Append rows, or upsert them if the table has a key. The cost is independent of the table's size."""
        if not files.glob(
            self.spark, f"{self.path}/*-more-{tag}/{files.SUCCESS_MARKER}"
        ):
            self._add(f"more-{tag}", rows.write.parquet)

    def compact(self, tag: str) -> None:
        """Compact the deltas into one folder. Without a key, previously compacted rows are not rewritten."""
        if self.key:
            self.replace(tag, self.read())
        elif deltas := [
            folder
            for folder in self.folders()
            if re.match(r"\d+-more-", posixpath.basename(folder))
        ]:
            self._add(f"merged-{tag}", self.spark.read.parquet(*deltas).write.parquet)

    def _add(self, suffix: str, write_fn: Callable[[str], None]) -> str:
        existing_folders = files.glob(self.spark, f"{self.path}/[0-9]*-*")
        version = (
            int(posixpath.basename(existing_folders[-1]).split("-")[0]) + 1
            if existing_folders
            else 1
        )
        folder = f"{self.path}/{version:08d}-{suffix}"
        write_fn(folder)
        files.write_success_marker(self.spark, folder)
        return folder


class Outputs:
    """The output folder of a job run, with one ``StoredTable`` per output.

    A new run supersedes the outputs of earlier runs. Reusing a ``run_id`` resumes that run
    instead: its committed outputs are read back rather than recomputed.
    """

    def __init__(
        self, spark: SparkSession, folder: str | None = None, run_id: str | None = None
    ):
        if run_id is not None and not re.fullmatch(r"[\w.-]+", run_id):
            raise ValueError(
                "A run id may hold only letters, digits, dots, hyphens and underscores."
            )
        self.spark = spark
        self.folder = folder or f"{get_shared_dir(spark)}/output-{uuid.uuid4().hex}"
        self.run_id = run_id or uuid.uuid4().hex[:12]
        self.is_resumable = run_id is not None

    def child(self, name: str) -> Outputs:
        return Outputs(
            self.spark,
            f"{self.folder}/{name}",
            self.run_id if self.is_resumable else None,
        )

    def table(
        self, name: str, key: Sequence[str] = (), newest: str | None = None
    ) -> StoredTable:
        return StoredTable(self.spark, f"{self.folder}/{name}", key, newest)

    def read(self, name: str) -> DataFrame:
        return self.table(name).read()

    def publish(self, name: str, write_fn: Callable[[str], None]) -> str:
        """Save an arbitrary artifact, such as a model, with ``write_fn`` and return its folder."""
        return self.table(name).publish(self.run_id, write_fn)

    def published(self, name: str) -> str | None:
        """Return an output's folder if this run has committed it."""
        return self.table(name).published(self.run_id)

    def stage(self, name: str, build_fn: Callable[[], DataFrame]) -> DataFrame:
        """Like ``write``, but defer building the DataFrame so a resumed run skips any jobs ``build_fn`` triggers."""
        return self.spark.read.parquet(
            self.publish(name, lambda folder: build_fn().write.parquet(folder))
        )

    def write(
        self,
        name: str,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> DataFrame:
        """Write ``rows`` and return a DataFrame that reads them back. ``compression`` overrides the session's codec."""
        writer = rows.write.partitionBy(*partition_by)
        folder = self.publish(
            name, functools.partial(writer.parquet, compression=compression)
        )
        written_df = self.spark.read.schema(rows.schema).parquet(folder)
        return written_df.select(rows.columns) if partition_by else written_df

    def write_all(self, **tables: DataFrame) -> dict[str, DataFrame]:
        """Write multiple tables in parallel."""
        write_tasks = [
            functools.partial(self.write, name, df) for name, df in tables.items()
        ]
        return dict(zip(tables, run_in_parallel(self.spark, *write_tasks), strict=True))
