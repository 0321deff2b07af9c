"""Tests for ingesting files with sender-specific headers. All files, including the corrupt ones, are synthetic."""

from __future__ import annotations

import datetime

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kerbstone.functions.names import column_names
from kerbstone.plans import ingest
from kerbstone.plans.register import CRASH_SCHEMA
from kerbstone.runtime import create_small_dataframe
from kerbstone.sources import returns
from kerbstone.sources.tables import Outputs
from tests.comparing import assert_rows_equal
from tests.test_workbooks import number, text, make_workbook

RETURNS_SCHEMA = f"{ingest.SENDERS_SCHEMA}, file_bytes binary"
TRUE_CELL_XML = 't="b"><v>1</v>'
XLSX_BYTES = make_workbook(
    {
        1: {
            "A": text("Day"),
            "B": text("crash time"),
            "C": text("accident_id"),
            "D": number(2024),
            "F": text("Idle"),
        },
        4: {
            "A": number(1.5, 2),
            "B": number(0.33680555, 4),
            "C": number(1e20),
            "D": number(0.25),
            "E": TRUE_CELL_XML,
        },
    },
    '<workbookPr date1904="true"/>',
)
CSV_BYTES = '\ufeffMétéo,driver age,driver_age,crash_date\r\n"a, ""b""\nc",-1.50,7,2023-02-29,extra\n\n,1e3\n'.encode()
FILES = [
    (
        "a.XLSX",
        1,
        [
            (None, "x"),
            ("Day", None),
            ("Day", "crash_date"),
            ("Day", "place"),
            ("crash_date", "y"),
        ],
        XLSX_BYTES,
    ),
    ("../b.csv", 2, None, CSV_BYTES),
    ("c.xls", 3, [], XLSX_BYTES),
    ("d.csv", 4, [], "é".encode("latin-1")),
    ("e.csv", 5, [], b'a\n"cut short'),
    ("f.xlsx", 6, [], None),
]


@pytest.fixture(scope="module")
def data_dir(spark, tmp_path_factory) -> str:
    returns_dir = tmp_path_factory.mktemp("returns")
    create_small_dataframe(spark, FILES, RETURNS_SCHEMA).write.parquet(
        f"{returns_dir}/office_returns.parquet"
    )
    return str(returns_dir)


def drop_null_cells(df) -> list[dict]:
    rows = df.orderBy("return_id", "row_no").drop("return_id").toArrow().to_pylist()
    return [
        {name: value for name, value in row.items() if value is not None}
        for row in rows
    ]


def test_duplicate_column_name_gets_first_unused_suffix():
    headers = {1: "a b", 2: "a_b.1", 3: "a_b", 5: None, 6: "A b", 7: "c"}
    names = column_names(headers, [("c", "a_b")])
    assert list(names.values()) == [
        "a_b",
        "a_b.1",
        "a_b.2",
        "Unnamed:_4",
        "A_b",
        "a_b.3",
    ]


def test_reports_column_mappings_and_unreadable_files(spark, data_dir, output_dir):
    expected = [
        (1, 1, "Day", "crash_date", 1),
        (1, 2, "crash time", "crash_time", 1),
        (1, 3, "accident_id", "accident_id", 1),
        (1, 4, "2024", "2024", 1),
        (1, 5, None, "Unnamed:_4", 1),
        (1, 6, "Idle", "Idle", 0),
        (2, 1, "Météo", "Météo", 1),
        (2, 2, "driver age", "driver_age", 2),
        (2, 3, "driver_age", "driver_age.1", 1),
        (2, 4, "crash_date", "crash_date", 1),
        (2, 5, None, "Unnamed:_4", 1),
    ]
    assert_rows_equal(
        ingest.office_return_columns(spark, data_dir, output_dir), expected
    )
    assert_rows_equal(
        Outputs(spark, output_dir).read("unreadable_files").select("return_id"),
        zip(range(3, 7)),
    )


def test_consolidation_preserves_every_cell_and_is_idempotent(
    spark, data_dir, output_dir
):
    for _ in range(2):
        records_df = ingest.consolidate_office_returns(spark, data_dir, output_dir)
    assert drop_null_cells(records_df) == [
        {
            "row_no": 4,
            "crash_date": datetime.date(1904, 1, 2),
            "crash_time": "08:05:00",
            "other_names": ["accident_id", "2024", "Unnamed:_4"],
            "other_values": ["100000000000000000000", "0.25", "True"],
        },
        {
            "row_no": 2,
            "driver_age": -1.5,
            "other_names": ["Météo", "driver_age.1", "crash_date", "Unnamed:_4"],
            "other_values": ['a, "b"\nc', "7", "2023-02-29", "extra"],
        },
        {"row_no": 4, "other_names": ["driver_age"], "other_values": ["1e3"]},
    ]
    assert_rows_equal(
        Outputs(spark, output_dir).read("unreadable_files").select("return_id"),
        zip(range(3, 7)),
    )


def test_applies_shared_aliases_to_single_file(spark, tmp_path):
    (tmp_path / "_return.csv").write_bytes(CSV_BYTES)
    path = str(tmp_path / "_return.csv")
    aliases = {"Météo": "weather_condition"}
    records_df = ingest.consolidate_office_returns(
        spark, "", workbook_dir=path, aliases=aliases
    )
    assert drop_null_cells(records_df)[0]["weather_condition"] == 'a, "b"\nc'


def test_completeness_check_detects_dropped_cell(spark):
    decoded_df = returns.decode_returns(
        create_small_dataframe(spark, FILES, RETURNS_SCHEMA)
    )
    with pytest.raises(RuntimeError, match="return 2 are 1 values short"):
        incomplete_df = returns.to_typed_records(decoded_df, CRASH_SCHEMA).filter(
            "size(other_names) > 1"
        )
        returns.validate_completeness(decoded_df, incomplete_df, CRASH_SCHEMA)


def test_sample_returns_are_mostly_labelled(spark, medium_dir):
    records_df = ingest.consolidate_office_returns(spark, medium_dir)
    assert (
        records_df.filter("accident_type IS NOT NULL").count() > records_df.count() / 2
    )


def test_column_names_are_consistent_across_file_formats(spark, tmp_path, output_dir):
    headers = ["Top Speed", "top_speed", "Météo"]
    values = [1, 2, 3]
    pq.write_table(
        pa.table([[value] for value in values], headers), tmp_path / "trips.parquet"
    )
    (tmp_path / "trips.csv").write_text(
        f"{','.join(headers)}\n1,2,3\n", encoding="utf-8"
    )
    sheet_rows = (
        dict(zip("ABC", row, strict=True))
        for row in (map(text, headers), map(number, values))
    )
    (tmp_path / "trips.xlsx").write_bytes(make_workbook(dict(enumerate(sheet_rows, 1))))
    for file_format in ("parquet", "csv", "xlsx"):
        df = ingest.load_table(
            f"{tmp_path}/trips.{file_format}",
            file_format,
            Outputs(spark, output_dir),
            {"Météo": "weather"},
        )
        row = df.drop("workbook_id", "sheet_row").first()
        assert row.asDict() == {"Top_Speed": 1, "top_speed.1": 2, "weather": 3}
