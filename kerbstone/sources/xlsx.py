"""Parse cell values from the first sheet of an XLSX workbook. Runs on executors, one file at a time."""

from __future__ import annotations

import datetime
import functools
import io
import lzma
import math
import posixpath
import re
import zipfile
import zlib
from collections.abc import Iterator
from decimal import Decimal
from xml.etree import ElementTree
from xml.etree.ElementTree import Element

CellValue = str | bool | float | datetime.date | datetime.time

# Exceptions that can be raised while unzipping and parsing a corrupt or non-XLSX file.
READ_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    lzma.LZMAError,
    ElementTree.ParseError,
    EOFError,
    LookupError,
    OSError,
    OverflowError,
    RuntimeError,
    ValueError,
)

# Built-in number format IDs for dates and for time-only values
# (ECMA-376, part 1, 18.8.30).
_DATE_FORMAT_IDS = frozenset(
    [*range(14, 18), 22, *range(27, 32), *range(34, 37), *range(50, 59)]
)
_TIME_FORMAT_IDS = frozenset([*range(18, 22), 32, 33, 45, 47])
_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER_PATTERN = re.compile(r"_x(00[0-9A-Fa-f]{2})_")
_EXCEL_EPOCH_1900 = datetime.datetime(1899, 12, 30)
_EXCEL_EPOCH_1904 = datetime.datetime(1904, 1, 1)
_SECONDS_PER_DAY = 86_400
_DATE, _TIME = "date", "time"


def read_first_sheet(
    content: bytes, keep_time: bool = False
) -> Iterator[tuple[int, dict[int, CellValue]]]:
    """Yield ``(row_no, {column_no: value})`` for each non-empty row. Row and column numbers are 1-based.

    Formulas return their cached value. Error cells and empty strings are treated as empty. By default, dates are
    truncated to the day and times stay numeric. With ``keep_time``, both are parsed to the nearest second.
    """
    archive = zipfile.ZipFile(io.BytesIO(content))
    workbook_path = _read_relationships(archive, "")["officeDocument"]
    workbook = ElementTree.fromstring(archive.read(workbook_path))
    rels = _read_relationships(archive, workbook_path)
    sheet = workbook.findall("{*}sheets/{*}sheet")[0]
    sheet_path = rels[{_local_name(name): value for name, value in sheet.items()}["id"]]
    shared_strings = [
        _extract_text(item)
        for item in _iter_elements(archive, rels.get("sharedStrings"), "si")
    ]
    temporal_styles = _read_temporal_styles(archive, rels.get("styles"))
    is_1904 = any(
        options.get("date1904") in ("1", "true")
        for options in workbook.findall("{*}workbookPr")
    )

    row_no = 0
    for row in _iter_elements(archive, sheet_path, "row"):
        row_no = int(row.get("r", row_no + 1))
        column_no, values = 0, {}
        for cell in row:
            address = cell.get("r")
            column_no = (
                _column_number(address.rstrip("0123456789"))
                if address
                else column_no + 1
            )
            value = _parse_cell_value(cell, shared_strings)
            if isinstance(value, float) and (
                format_type := temporal_styles.get(cell.get("s", "0"))
            ):
                value = _convert_serial_date(
                    value,
                    format_type,
                    _EXCEL_EPOCH_1904 if is_1904 else _EXCEL_EPOCH_1900,
                    keep_time,
                )
            elif isinstance(value, datetime.datetime) and not keep_time:
                value = value.date()
            if value is not None and value != "":
                values[column_no] = value
        if not 0 < row_no < 2**31 or max(values, default=0) >= 2**31:
            raise ValueError("A cell lies outside the sheet.")
        if values:
            yield row_no, values


def format_value(value: CellValue) -> str:
    """Format a value as a string: numbers in their shortest form without an exponent, dates and times as ISO."""
    if isinstance(value, float):
        return format(Decimal(repr(value + 0.0)).normalize(), "f")
    return (
        value.isoformat(" ", "seconds")
        if isinstance(value, datetime.datetime)
        else str(value)
    )


def _local_name(tag: str) -> str:
    return tag.rpartition("}")[2]


def _column_number(letters: str) -> int:
    return functools.reduce(
        lambda acc, letter: acc * 26 + int(letter, 36) - 9, letters, 0
    )


def _read_relationships(archive: zipfile.ZipFile, part_path: str) -> dict[str, str]:
    """Return the target paths of a part's relationships, keyed by both relationship ID and type."""
    folder, name = posixpath.split(part_path)
    paths = {}
    for rel in ElementTree.fromstring(
        archive.read(posixpath.join(folder, "_rels", f"{name}.rels"))
    ):
        path = posixpath.normpath(posixpath.join(folder, rel.attrib["Target"])).lstrip(
            "/"
        )
        paths[rel.attrib["Id"]] = paths[posixpath.basename(rel.attrib["Type"])] = path
    return paths


def _iter_elements(
    archive: zipfile.ZipFile, path: str | None, tag_name: str
) -> Iterator[Element]:
    """Stream the elements matching ``tag_name`` to avoid loading a large sheet's full XML tree into memory."""
    if path is None:
        return
    with archive.open(path) as stream:
        for _, element in ElementTree.iterparse(stream):
            if _local_name(element.tag) == tag_name:
                yield element
                element.clear()


def _read_temporal_styles(
    archive: zipfile.ZipFile, path: str | None
) -> dict[str, str | None]:
    """Map each cell style index to its format type: date, time-only, or ``None``."""
    if path is None:
        return {}
    styles = ElementTree.fromstring(archive.read(path))
    format_types = dict.fromkeys(map(str, _DATE_FORMAT_IDS), _DATE) | dict.fromkeys(
        map(str, _TIME_FORMAT_IDS), _TIME
    )
    for custom_format in styles.findall("{*}numFmts/{*}numFmt"):
        format_chars = set(
            _FORMAT_LITERAL_PATTERN.sub("", custom_format.get("formatCode", "")).lower()
        )
        has_time = bool(format_chars & {"h", "s"})
        # In a format with hours or seconds, "m" means minutes rather than months.
        has_date = bool(format_chars & {"d", "y"}) or (
            "m" in format_chars and not has_time
        )
        format_types[custom_format.attrib["numFmtId"]] = (
            _DATE if has_date else _TIME if has_time else None
        )
    cell_formats = styles.findall("{*}cellXfs/{*}xf")
    return {
        str(index): format_types.get(style.get("numFmtId", "0"))
        for index, style in enumerate(cell_formats)
    }


def _extract_text(element: Element) -> str:
    """Extract plain text or concatenated rich text runs, excluding phonetic hints."""
    nodes = [
        node
        for child in element
        for node in (child if _local_name(child.tag) == "r" else [child])
    ]
    return _unescape(
        "".join(node.text or "" for node in nodes if _local_name(node.tag) == "t")
    )


def _unescape(text: str) -> str:
    return (
        _ESCAPED_CHARACTER_PATTERN.sub(lambda match: chr(int(match[1], 16)), text)
        if "_x" in text
        else text
    )


def _parse_cell_value(cell: Element, shared_strings: list[str]) -> CellValue | None:
    raw_value = None
    for child in cell:
        if _local_name(child.tag) == "is":
            return _extract_text(child)
        if _local_name(child.tag) == "v":
            raw_value = child.text
    cell_type = cell.get("t", "n")
    if not raw_value or cell_type == "e":
        return None
    if cell_type == "s":
        return shared_strings[int(raw_value)]
    if cell_type == "n":
        return float(raw_value)
    if cell_type == "b":
        return raw_value.strip() in ("1", "true")
    return (
        datetime.datetime.fromisoformat(raw_value)
        if cell_type == "d"
        else _unescape(raw_value)
    )


def _convert_serial_date(
    serial: float, format_type: str, epoch: datetime.datetime, keep_time: bool
) -> CellValue:
    """Convert an Excel serial date according to its format type. Out-of-range values stay numeric."""
    try:
        if keep_time:
            timestamp = epoch + datetime.timedelta(
                seconds=math.floor(serial * _SECONDS_PER_DAY + 0.5)
            )
            return timestamp if format_type == _DATE else timestamp.time()
        return (
            (epoch + datetime.timedelta(days=math.floor(serial))).date()
            if format_type == _DATE
            else serial
        )
    except OverflowError:
        return serial
