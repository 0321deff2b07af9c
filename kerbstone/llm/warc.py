"""WARC I/O: a writer that deduplicates payloads and a splittable reader for compressed archives."""

from __future__ import annotations

import base64
import hashlib
import io
import itertools
import re
import uuid
from collections.abc import Iterator, Mapping
from datetime import UTC, datetime
from typing import Any
from urllib.parse import quote

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from kerbstone.functions.sql import quoted
from kerbstone.llm.batches import SLICE_BYTES, SLICE_ROWS, limit_arrow_batch_size
from kerbstone.llm.task_files import (
    BUFFER_BYTES,
    resolve_new_output_folder,
    create_file,
    open_file,
)
from kerbstone.llm.warc_records import WarcRecord, encode_record, read_records_in_range
from kerbstone.operators.joins import salted_lookup
from kerbstone.runtime import materialize, release, get_parallelism
from kerbstone.sources import files

MIN_SPLIT_BYTES = 128 << 10
MAX_SPLIT_BYTES = 64 << 20
SPLITS_PER_TASK = 4
RECORD_SCHEMA = (
    "file string, offset long, record_type string, url string, headers map<string, string>, "
    "payload binary, payload_digest string"
)

# Non-standard headers added by the writer.
PAGE_ID_HEADER = "Page-ID"
ORIGINAL_PAGE_ID_HEADER = "Refers-To-Page-ID"
PAYLOAD_LENGTH_HEADER = "Payload-Length"

REVISIT_PROFILE = "http://netpreserve.org/warc/1.1/revisit/identical-payload-digest"
UNKNOWN_URL = "about:blank"
_UNSAFE_HEADER_CHARS = re.compile(r"[\x00-\x20\x7f]")


def write_warc(
    pages: DataFrame,
    folder: str,
    min_revisit_bytes: int = 0,
    id_column: str = "page_id",
    url: str = "url",
    payload: str = "html",
    content_type: str = "text/html; charset=utf-8",
    captured_at: datetime | None = None,
    level: int = 3,
) -> None:
    """Write one record per row to ``.warc.gz`` files in a new folder, each record as a separate gzip member.

    Payloads of at least ``min_revisit_bytes`` are deduplicated: the row with the smallest id becomes the
    ``response`` record and the rest become ``revisit`` records. Null ids sort last and the URL breaks ties;
    exact duplicate rows still produce a single response. Text is stored as UTF-8, a null payload as empty
    and a null URL as ``about:blank``. Spaces and control characters in URLs and ids are percent-encoded.
    Other columns are ignored, and empty input produces a folder with no archives.
    """
    spark = pages.sparkSession
    limit_arrow_batch_size(spark)
    folder = resolve_new_output_folder(spark, folder)
    date = (
        (captured_at or datetime.now(UTC))
        .astimezone(UTC)
        .strftime("%Y-%m-%dT%H:%M:%SZ")
    )
    page_id = F.col(quoted(id_column))
    page = F.struct(
        page_id.isNull().alias("no_id"),
        page_id.alias("id"),
        F.col(quoted(url)).alias("url"),
    )
    body = F.coalesce(F.col(quoted(payload)).cast("binary"), F.lit(b""))
    rows = pages.select(
        page.alias("page"),
        body.alias("body"),
        F.unhex(F.sha1(body)).alias("sha1"),
        F.octet_length(body).alias("size"),
    )

    def write_file(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        entries = (row.as_py() for batch in batches for row in batch.to_struct_array())
        if (first := next(entries, None)) is None:
            return
        file_name = f"part-{TaskContext.get().partitionId():08d}.warc.gz"
        with create_file(folder, file_name) as sink:
            for index, entry in enumerate(itertools.chain([first], entries)):
                http_headers = f"HTTP/1.1 200 OK\r\nContent-Type: {content_type}\r\nContent-Length: {entry['size']}\r\n\r\n"
                headers = _build_headers(entry, folder, f"{file_name}:{index}", date)
                sink.write(
                    encode_record(
                        headers, http_headers.encode() + (entry["body"] or b""), level
                    )
                )
        yield pa.record_batch({"file": [file_name]})

    dedup_candidates = rows.where(F.col("size") >= min_revisit_bytes)
    page_metadata = materialize(
        dedup_candidates.drop("body").withColumn(
            "number", F.monotonically_increasing_id()
        )
    )
    records = _select_responses(dedup_candidates).unionByName(
        _select_revisits(page_metadata), allowMissingColumns=True
    )
    if min_revisit_bytes > 0:
        records = records.unionByName(
            rows.where(F.col("size") < min_revisit_bytes), allowMissingColumns=True
        )
    records.mapInArrow(write_file, "file string").write.format("noop").mode(
        "append"
    ).save()
    files.write_success_marker(spark, folder)
    release(page_metadata)


def _select_responses(rows: DataFrame) -> DataFrame:
    """Return the first page per payload. Duplicates are dropped before the shuffle, so common payloads cause no skew."""
    originals = rows.groupBy("sha1", "size").agg(
        F.min("page").alias("page"), F.first("body").alias("body")
    )
    return originals.withColumn("is_original", F.lit(True))


def _select_revisits(page_metadata: DataFrame) -> DataFrame:
    """Return all but the first page per payload, each with a reference to the ``original`` page."""
    payload_counts = page_metadata.groupBy("sha1").agg(
        F.min(F.struct("page", "number")).alias("first"), F.count("*").alias("n")
    )
    duplicates = salted_lookup(
        page_metadata, payload_counts.where("n > 1"), ["sha1"], ["number"], "inner"
    )
    return duplicates.where("number <> first.number").selectExpr(
        "sha1", "size", "page", "first.page AS original"
    )


def _build_headers(
    entry: Mapping[str, Any], folder: str, location: str, date: str
) -> dict[str, object]:
    digest = base64.b32encode(entry["sha1"]).decode()
    # Derive an original's record ID from its digest, so revisits can reference it without knowing its location.
    headers = {
        "WARC-Type": "revisit" if entry["original"] else "response",
        "WARC-Record-ID": _record_id(
            folder, digest if entry["is_original"] else location
        ),
        "WARC-Date": date,
        "WARC-Target-URI": _escape_header_value(entry["page"]["url"]) or UNKNOWN_URL,
        "WARC-Payload-Digest": f"sha1:{digest}",
        "Content-Type": "application/http; msgtype=response",
        PAGE_ID_HEADER: _escape_header_value(entry["page"]["id"]),
        PAYLOAD_LENGTH_HEADER: entry["size"],
    }
    if original := entry["original"]:
        headers |= {
            "WARC-Profile": REVISIT_PROFILE,
            "WARC-Refers-To": _record_id(folder, digest),
            "WARC-Refers-To-Target-URI": _escape_header_value(original["url"])
            or UNKNOWN_URL,
            "WARC-Refers-To-Date": date,
            ORIGINAL_PAGE_ID_HEADER: _escape_header_value(original["id"]),
        }
    return headers


def _record_id(folder: str, name: str) -> str:
    return f"<{uuid.uuid5(uuid.NAMESPACE_URL, f'{folder}#{name}').urn}>"


def _escape_header_value(value: object) -> str | None:
    return (
        None
        if value is None
        else _UNSAFE_HEADER_CHARS.sub(lambda match: quote(match[0]), str(value))
    )


def read_warc(
    spark: SparkSession, path: str, split_bytes: int | None = None
) -> DataFrame:
    """Read the ``.warc.gz`` files at or below ``path`` in splits of ``split_bytes``, returning one row per record.

    No index is needed: a task scans its split for the gzip magic bytes, starts at the first valid record
    boundary, and reads the records that begin inside the split. By default each task gets a few splits.

    ``headers`` has lower-case keys. ``payload_digest`` is the base32 SHA-1 of the payload as read, or the
    declared digest for revisit records, which have no payload. A corrupt archive fails the job, and a folder
    with no archives returns an empty DataFrame.
    """
    reader = spark.read.format("binaryFile").options(
        pathGlobFilter="*.warc.gz", recursiveFileLookup=True
    )
    archives = reader.load(path).where("length > 0").select("path", "length")
    if split_bytes is None:
        target_bytes = (archives.agg(F.sum("length")).first()[0] or 0) // (
            SPLITS_PER_TASK * get_parallelism(spark)
        )
        split_bytes = min(max(target_bytes, MIN_SPLIT_BYTES), MAX_SPLIT_BYTES)
    starts = F.explode(
        F.sequence(F.lit(0).cast("long"), F.col("length") - 1, F.lit(split_bytes))
    ).alias("start")
    splits = archives.select("*", starts)
    schema = to_arrow_schema(StructType.fromDDL(RECORD_SCHEMA))

    def read_splits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        rows, buffered_bytes = [], 0
        for split in itertools.chain.from_iterable(
            batch.to_pylist() for batch in batches
        ):
            for record in _read_range(
                split["path"],
                split["length"],
                split["start"],
                split["start"] + split_bytes,
            ):
                rows.append(_record_to_row(split["path"], record))
                buffered_bytes += len(record.block)
                if buffered_bytes >= SLICE_BYTES or len(rows) >= SLICE_ROWS:
                    yield pa.RecordBatch.from_pylist(rows, schema)
                    rows, buffered_bytes = [], 0
        yield pa.RecordBatch.from_pylist(rows, schema)

    return splits.repartition(get_parallelism(spark)).mapInArrow(
        read_splits, RECORD_SCHEMA
    )


def _read_range(
    path: str, file_size: int, start: int, end: int
) -> Iterator[WarcRecord]:
    with io.BufferedReader(open_file(path), BUFFER_BYTES) as source:
        try:
            yield from read_records_in_range(source, file_size, start, end)
        except ValueError as error:
            raise ValueError(f"{path} is damaged: {error}") from error


def _record_to_row(path: str, record: WarcRecord) -> dict[str, object]:
    record_type = record.headers.get("warc-type")
    payload = record.payload
    if record_type == "revisit":
        digest = (
            record.headers.get("warc-payload-digest", "").removeprefix("sha1:") or None
        )
    else:
        digest = base64.b32encode(hashlib.sha1(payload).digest()).decode()
    return {
        "file": path,
        "offset": record.offset,
        "record_type": record_type,
        "url": record.headers.get("warc-target-uri"),
        "headers": record.headers,
        "payload": payload,
        "payload_digest": digest,
    }
