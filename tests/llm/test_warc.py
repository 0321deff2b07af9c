"""Tests for reading and writing WARC archives. All pages and URLs are synthetic."""

from __future__ import annotations

import base64
import gzip
import hashlib
import io
import itertools
import random
from pathlib import Path

import pytest

from kerbstone.llm import queries
from kerbstone.llm.warc import read_warc, write_warc
from kerbstone.llm.warc_records import GZIP_MAGIC, encode_record, read_records_in_range
from kerbstone.runtime import create_small_dataframe
from tests.comparing import assert_rows_equal, read_rows
from tests.llm.corpora import with_conflicting_columns

PAGES_SCHEMA = "page_id long, url string, html string"
EDGE_CASE_PAGES = [
    (5, "http://example.org/5", "<p>é</p>"),
    (3, "http://example.org/a b\r\nWARC-Type: forged", "<p>é</p>"),
    (None, "http://example.org/", "<p>é</p>"),
    (7, None, None),
    (8, "", ""),
    (9, "http://example.org/9", "head\r\n\r\nWARC/1.1\r\n\r\n"),
    (9, "http://example.org/9", "head\r\n\r\nWARC/1.1\r\n\r\n"),
    (10, "http://example.org/long", random.Random(0).randbytes(150_000).hex()),
]


def digest(payload: bytes) -> str:
    return base64.b32encode(hashlib.sha1(payload).digest()).decode()


def expected_records(pages: list[tuple]) -> list[tuple]:
    records, first_id_by_payload = [], {}
    for page_id, _, html in sorted(pages, key=lambda page: (page[0] is None, page[0])):
        payload = (html or "").encode()
        dedup_fields = (
            ("revisit", first_id_by_payload[payload])
            if payload in first_id_by_payload
            else ("response", None)
        )
        records.append((page_id, len(payload), digest(payload), *dedup_fields))
        first_id_by_payload.setdefault(payload, page_id)
    return records


def read_in_ranges(archive: bytes, split_bytes: int) -> list:
    ranges = (
        (start, start + split_bytes) for start in range(0, len(archive), split_bytes)
    )
    return [
        record
        for bounds in ranges
        for record in read_records_in_range(io.BytesIO(archive), len(archive), *bounds)
    ]


@pytest.mark.parametrize("step", [1, 2, 37, 500, 10**6])
def test_records_are_read_exactly_once_across_splits_despite_nested_archives(step):
    nested_archive = b"".join(
        encode_record({"WARC-Type": "inner"}, b"nested", 6) for _ in range(3)
    )
    blocks = [
        b"",
        GZIP_MAGIC * 9,
        nested_archive,
        gzip.compress(b"no record"),
        random.Random(1).randbytes(700),
        nested_archive,
    ]
    members = [encode_record({"WARC-Type": "resource"}, block, 0) for block in blocks]
    records = read_in_ranges(b"".join(members), step)
    assert [record.block for record in records] == blocks
    assert [record.end for record in records] == list(
        itertools.accumulate(map(len, members))
    )


@pytest.mark.parametrize("step", [50, 333, 10**6])
def test_corrupt_archive_raises(step):
    members = [
        encode_record({"WARC-Type": "resource"}, b"%d" % i * 50, 6) for i in range(12)
    ]
    # Deliberately corrupt archives: one is truncated, the other is missing a byte in the middle.
    for archive in (
        b"".join(members)[:-3],
        b"".join([*members[:7], members[7][1:], *members[8:]]),
    ):
        with pytest.raises(ValueError, match="record"):
            read_in_ranges(archive, step)


def test_edge_case_pages_round_trip_with_small_splits(spark, tmp_path):
    warc_dir = tmp_path / "50% of pages"
    write_warc(
        with_conflicting_columns(
            create_small_dataframe(spark, EDGE_CASE_PAGES, PAGES_SCHEMA)
        ),
        str(warc_dir),
        min_revisit_bytes=1,
    )
    records = read_warc(spark, str(warc_dir), split_bytes=20_000).collect()
    records_by_id = {record.headers["warc-record-id"]: record for record in records}

    def resolve_page(record) -> tuple:
        original = records_by_id[
            record.headers.get("warc-refers-to", record.headers["warc-record-id"])
        ]
        assert (original.record_type, record.payload_digest) == (
            "response",
            digest(original.payload),
        )
        return record.headers.get("page-id", "None"), bytes(original.payload)

    assert len(records_by_id) == len(EDGE_CASE_PAGES)
    assert sorted(map(resolve_page, records)) == sorted(
        (str(page[0]), (page[2] or "").encode()) for page in EDGE_CASE_PAGES
    )
    assert sorted(
        resolve_page(record)[0] for record in records if record.record_type == "revisit"
    ) == ["5", "9", "None"]
    assert "http://example.org/a%20b%0D%0AWARC-Type:%20forged" in {
        record.url for record in records
    }
    assert all(
        gzip.decompress(path.read_bytes()).startswith(b"WARC/1.1\r\n")
        for path in warc_dir.glob("*.warc.gz")
    )


def test_reads_third_party_archives(spark, output_dir):
    record = b"WARC/1.0\r\nwarc-type:  warcinfo\r\nNote: two\r\n lines\r\ncontent-length: 2\r\n\r\nhi\r\n\r\n"
    Path(output_dir).mkdir()
    Path(output_dir, "crawl.warc.gz").write_bytes(gzip.compress(record) * 2)
    actual_df = read_warc(spark, output_dir, split_bytes=16).selectExpr(
        "record_type", "headers.note", "payload"
    )
    assert_rows_equal(actual_df, [("warcinfo", "two lines", b"hi")] * 2)


@pytest.mark.parametrize("pages", [EDGE_CASE_PAGES, []], ids=["odd", "empty"])
def test_job_handles_edge_case_and_empty_tables(spark, tmp_path, pages):
    create_small_dataframe(spark, pages, PAGES_SCHEMA).write.parquet(
        f"{tmp_path}/pages.parquet"
    )
    assert_rows_equal(
        queries.archived_pages(spark, str(tmp_path)), expected_records(pages)
    )


def test_job_archives_sample_pages(spark, small_dir):
    pages = [
        (row["page_id"], row["url"], row["html"])
        for row in read_rows(small_dir, "pages")
    ]
    assert_rows_equal(queries.archived_pages(spark, small_dir), expected_records(pages))
