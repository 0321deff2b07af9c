"""Tests for workbook ingestion. All workbooks, including the corrupt ones, are synthetic."""

from __future__ import annotations

import contextlib
import datetime
import io
import math
import random
import zipfile
from xml.sax.saxutils import escape

import pyarrow as pa
import pyarrow.parquet as pq
import pytest

from kerbstone.plans import ingest
from kerbstone.plans.register import CRASH_SCHEMA
from kerbstone.sources import xlsx
from kerbstone.sources.tables import Outputs
from kerbstone.streaming.workbooks import stream_workbook_ingest
from tests.comparing import assert_rows_equal, read_rows

SPREADSHEET_XMLNS = 'xmlns="http://schemas.openxmlformats.org/spreadsheetml/2006/main"'
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
NEW_YEAR = datetime.date(2024, 1, 1)


def make_workbook(rows: dict[int, dict[str, str]], properties_xml: str = "") -> bytes:
    """Build an XLSX workbook whose first sheet is stored second in the ZIP archive.

    Each cell in ``rows`` is the XML fragment that follows its cell reference attribute.
    """
    cells_by_row = {
        row_no: "".join(
            f'<c r="{column}{row_no}" {cell}</c>' for column, cell in row.items()
        )
        for row_no, row in rows.items()
    }
    sheet = "".join(
        f'<row r="{row_no}">{row}</row>' for row_no, row in cells_by_row.items()
    )
    targets = [
        ("worksheet", "/xl/sheets/b.xml"),
        ("worksheet", "sheets/a.xml"),
        ("styles", "styles.xml"),
        ("sharedStrings", "words.xml"),
    ]
    workbook_rels = "".join(
        f'<Relationship Id="r{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{path}"/>'
        for rel_id, (rel_type, path) in enumerate(targets)
    )
    root_rel = f'<Relationship Id="r" Type="{RELATIONSHIPS_NS}/officeDocument" Target="xl/book.xml"/>'
    sheets = (
        '<sheets><sheet sheetId="9" r:id="r0"/><sheet sheetId="1" r:id="r1"/></sheets>'
    )
    rich_text = "<r><t>Min</t></r><r><t>or </t></r><rPh><t>hint</t></rPh>"
    parts = {
        "_rels/.rels": f"<Relationships>{root_rel}</Relationships>",
        "xl/_rels/book.xml.rels": f"<Relationships>{workbook_rels}</Relationships>",
        "xl/book.xml": f'<workbook {SPREADSHEET_XMLNS} xmlns:r="{RELATIONSHIPS_NS}">{properties_xml}{sheets}</workbook>',
        "xl/sheets/a.xml": f'<worksheet {SPREADSHEET_XMLNS}><sheetData><row r="2"><c><v>99</v></c></row></sheetData></worksheet>',
        "xl/sheets/b.xml": f"<worksheet {SPREADSHEET_XMLNS}><sheetData>{sheet}</sheetData></worksheet>",
        "xl/words.xml": f"<sst {SPREADSHEET_XMLNS}><si>{rich_text}</si><si><t/></si></sst>",
        "xl/styles.xml": f"""<styleSheet {SPREADSHEET_XMLNS}>
          <numFmts>
            <numFmt numFmtId="164" formatCode="dd/mm/yyyy"/><numFmt numFmtId="165" formatCode='[Red]0 "days"'/>
          </numFmts>
          <cellXfs><xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="165"/>
            <xf numFmtId="20"/></cellXfs>
        </styleSheet>""",
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, part in parts.items():
            archive.writestr(path, part)
    return buffer.getvalue()


def text(value: str) -> str:
    return f't="inlineStr"><is><t>{escape(value, {"\r": "&#13;"})}</t></is>'


def number(value, style: int = 0) -> str:
    return f's="{style}"><v>{value}</v>'


HEADERS = {
    "A": text("Accident ID"),
    "B": text("Crash Date"),
    "C": text(" Driver-AGE "),
    "D": text("driver age"),
    "E": text("driver_age"),
    "F": number(2024),
    "AA": text("Accident Type"),
}
FULL_WORKBOOK = make_workbook(
    {
        1: HEADERS,
        2: {
            "A": number(7),
            "B": number(45292.75, 1),
            "C": "><f>20+20</f><v>40</v>",
            "D": number(1.5),
            "AA": 't="s"><v>0</v>',
        },
        3: {"A": 't="e"><v>#N/A</v>', "B": 't="s"><v>1</v>', "C": text("")},
        9: {
            "A": number(7.5),
            "B": number(45292, 2),
            "C": text("50"),
            "D": number(3, 3),
            "F": 't="b"><v>0</v>',
        },
    }
)
FILES = {
    1: FULL_WORKBOOK,
    2: FULL_WORKBOOK,
    3: make_workbook({1: {"A": text("Accident ID")}}),
    4: make_workbook({}),
    5: FULL_WORKBOOK[:300],
    6: b"not a workbook",
    7: b"",
    8: None,
    9: make_workbook({1: HEADERS, 2: {"A": number(1)}, 3: {"A": 't="s"><v>5</v>'}}),
}


def write_archive(directory, files: dict[int, bytes | None]) -> str:
    rows = [
        {
            "workbook_id": workbook_id,
            "file_name": "same name.xlsx",
            "received_at": datetime.datetime(2026, 1, 1),
            "file_bytes": content,
        }
        for workbook_id, content in files.items()
    ]
    pq.write_table(pa.Table.from_pylist(rows), directory / "crash_workbooks.parquet")
    return str(directory)


@pytest.fixture(scope="module")
def data_dir(tmp_path_factory) -> str:
    return write_archive(tmp_path_factory.mktemp("workbooks"), FILES)


def test_reads_1904_date_system_and_escaped_text():
    content = make_workbook(
        {1: {"A": number(1, 1), "B": 't="str"><f>X</f><v>a_x000D_b</v>'}},
        '<workbookPr date1904="1"/>',
    )
    assert dict(xlsx.read_first_sheet(content)) == {
        1: {1: datetime.date(1904, 1, 2), 2: "a\rb"}
    }


def test_random_corruption_raises_only_known_read_errors():
    rng = random.Random(1)
    for _ in range(3000):
        corrupted = bytearray(FULL_WORKBOOK)
        corrupted[-rng.randrange(1, 500)] = rng.choice([0, 8, 12, 14, 255])
        with contextlib.suppress(*xlsx.READ_ERRORS):
            list(xlsx.read_first_sheet(bytes(corrupted)))


def test_extracts_typed_cells(spark, data_dir):
    cells = [
        (2, 1, "Accident ID", "number", None, None, None, 7.0),
        (2, 2, "Crash Date", "date", None, None, NEW_YEAR, None),
        (2, 3, " Driver-AGE ", "number", None, None, None, 40.0),
        (2, 4, "driver age", "number", None, None, None, 1.5),
        (2, 27, "Accident Type", "text", "Minor ", None, None, None),
        (9, 1, "Accident ID", "number", None, None, None, 7.5),
        (9, 2, "Crash Date", "date", None, None, NEW_YEAR, None),
        (9, 3, " Driver-AGE ", "text", "50", None, None, None),
        (9, 4, "driver age", "number", None, None, None, 3.0),
        (9, 6, None, "boolean", None, False, None, None),
    ]
    assert_rows_equal(
        ingest.workbook_cells(spark, data_dir),
        [(key, *cell) for key in (1, 2) for cell in cells],
    )


def test_infers_schema_and_reports_header_collisions(spark, data_dir, output_dir):
    expected = [
        ("Accident_ID", 3, 4, "double", "numeric"),
        ("Crash_Date", 2, 4, "date", "none"),
        ("_Driver-AGE_", 2, 4, "string", "categorical"),
        ("driver_age", 2, 4, "double", "numeric"),
        ("Accident_Type", 2, 2, "string", "categorical"),
    ]
    assert_rows_equal(ingest.workbook_schema(spark, data_dir, output_dir), expected)
    assert_rows_equal(
        Outputs(spark, output_dir).read("colliding_headers").drop("headers"),
        [(1, "driver_age"), (2, "driver_age")],
    )


def test_inferred_records_preserve_all_cells(spark, tmp_path, output_dir):
    headers = ["ቦታ", "Cost ($)", "Cost (%)", "Serial", "Sheet Row", "ACCIDENT ID"]
    edge_case_workbook = make_workbook(
        {
            1: dict(zip("ABCDEG", map(text, headers), strict=True)),
            2: dict(zip("ABCDEGH", map(number, [1, 2, 3, 1e20, 5, 6, 7]), strict=True)),
        }
    )
    data_dir = write_archive(tmp_path, FILES | {10: edge_case_workbook})
    records = {
        (row.pop("workbook_id"), row.pop("sheet_row")): {
            name: cell for name, cell in row.items() if cell is not None
        }
        for row in ingest.workbook_records(spark, data_dir, output_dir)
        .toArrow()
        .to_pylist()
    }
    assert (
        sum(map(len, records.values()))
        == ingest.workbook_cells(spark, data_dir).count()
    )
    columns = [
        "ቦታ",
        "Cost_($)",
        "Cost_(%)",
        "Serial",
        "Sheet_Row.1",
        "Accident_ID",
        "Unnamed:_7",
    ]
    assert records[10, 2] == dict(zip(columns, [1, 2, 3, 1e20, 5, 6, 7], strict=True))
    columns = ["Accident_ID", "Crash_Date", "_Driver-AGE_", "driver_age", "2024"]
    assert records[1, 9] == dict(
        zip(columns, [7.5, NEW_YEAR, "50", 3, False], strict=True)
    )
    assert Outputs(spark, output_dir).read("unreadable_files").count() == 5


def test_ingest_supports_hidden_files_single_file_paths_and_header_aliases(
    spark, tmp_path, output_dir
):
    input_dir = tmp_path / "50% in"
    content = make_workbook(
        {1: {"A": text("ቦታ"), "B": text("Age (y)")}, 2: {"B": number(30)}}
    )
    input_dir.mkdir()
    input_files = {
        "_north.xlsx": content,
        ".south.XLSX": content,
        "_cut.xlsx": content[:99],
        "notes.txt": b"",
    }
    for name, data in input_files.items():
        (input_dir / name).write_bytes(data)

    def ingest_driver_ages(path) -> list:
        crashes_df = ingest.ingest_crash_workbooks(
            spark, "", output_dir, str(path), {"Age_(y)": "driver_age"}
        )
        return [row.driver_age for row in crashes_df.collect()]

    assert ingest_driver_ages(input_dir / "_north.xlsx") == [30]
    assert ingest_driver_ages(input_dir) == [30, 30]
    assert_rows_equal(
        Outputs(spark, output_dir).read("unreadable_files").select("file_name"),
        [("_cut.xlsx",)],
    )


def test_ingest_quarantines_invalid_data_and_is_idempotent(spark, data_dir, output_dir):
    outputs = Outputs(spark, output_dir)
    for _ in range(2):
        ingest.ingest_crash_workbooks(spark, data_dir, output_dir)
    crashes_df = outputs.read("crashes").select(
        "workbook_id",
        "sheet_row",
        "accident_id",
        "crash_date",
        "driver_age",
        "accident_type",
    )
    records = [(2, 7, NEW_YEAR, 40.0, "Minor "), (9, None, NEW_YEAR, None, None)]
    assert_rows_equal(
        crashes_df, [(key, *record) for key in (1, 2) for record in records]
    )
    assert_rows_equal(
        outputs.read("unreadable_files").select("workbook_id"),
        [(key,) for key in range(5, 10)],
    )
    invalid_cells_df = outputs.read("unfit_cells").select(
        "workbook_id", "sheet_row", "column_no"
    )
    assert_rows_equal(
        invalid_cells_df, [(key, 9, column) for key in (1, 2) for column in (1, 3)]
    )
    header_check = outputs.read("header_check").filter("workbook_id = 1").first()
    assert (
        header_check.ignored_headers == ["driver age", "driver_age", None]
        and "place" in header_check.absent_columns
    )


def test_streaming_ingest_logs_workbook_status_and_is_idempotent(
    spark, data_dir, output_dir
):
    expected_log = [
        (1, "loaded", 7, 2),
        (2, "loaded", 7, 2),
        (3, "empty", 1, 0),
        (4, "empty", 0, 0),
    ]
    expected_log += [(key, "unreadable", 0, 0) for key in range(5, 10)]
    for _ in range(2):
        assert_rows_equal(
            stream_workbook_ingest(spark, data_dir, output_dir), expected_log
        )
    assert Outputs(spark, output_dir).read("crashes").count() == 4


def test_crash_records_round_trip_through_workbooks(spark, small_dir, tmp_path):
    def to_cell_xml(value) -> str:
        if isinstance(value, datetime.date):
            return number((value - datetime.date(1899, 12, 30)).days, 1)
        return text(value) if isinstance(value, str) else number(value)

    def is_empty(value) -> bool:
        return value in (None, "") or (isinstance(value, float) and math.isnan(value))

    letters = [first + second for first in "ABC" for second in "ABCDEFGHIJKLMNOPQR"]
    crashes = [
        [None if is_empty(row[name]) else row[name] for name in CRASH_SCHEMA.names]
        for row in read_rows(small_dir, "crashes")
    ]
    sheets = {
        key: [
            [name.replace("_", " ").title() for name in CRASH_SCHEMA.names],
            *crashes[key::4],
        ]
        for key in range(4)
    }
    files = {
        key: make_workbook(
            {
                row_no: {
                    column: to_cell_xml(value)
                    for column, value in zip(letters, row, strict=True)
                    if value is not None
                }
                for row_no, row in enumerate(sheet, 1)
            }
        )
        for key, sheet in sheets.items()
    }
    expected = [
        (key, row_no, *row)
        for key, sheet in sheets.items()
        for row_no, row in enumerate(sheet[1:], 2)
    ]
    assert_rows_equal(
        ingest.ingest_crash_workbooks(spark, write_archive(tmp_path, files)), expected
    )
