"""Parser for the first sheet of an XLSX workbook. Runs inside tasks because Spark has no built-in XLSX reader."""

from __future__ import annotations

import io
import math
import posixpath
import re
import struct
import zipfile
import zlib
from collections.abc import Container, Iterator
from datetime import date, timedelta
from decimal import Decimal
from functools import partial
from itertools import islice
from typing import BinaryIO
from xml.etree.ElementTree import (
    Element,
    ParseError,
    TreeBuilder,
    XMLParser,
    fromstring,
)

# Exceptions that reading a corrupt, encrypted or non-XLSX file can raise.
CORRUPT_FILE_ERRORS = (
    zipfile.BadZipFile,
    zlib.error,
    struct.error,
    ParseError,
    ArithmeticError,
    EOFError,
    LookupError,
    OSError,
    RuntimeError,
    ValueError,
)

# IDs of the built-in number formats that display a date.
_DATE_FORMAT_IDS = {*range(14, 18), 22, *range(27, 32), 34, 35, 36, *range(50, 59)}
_FORMAT_LITERAL_PATTERN = re.compile(r'"[^"]*"|\[[^\]]*\]|[\\_*].')
_ESCAPED_CHARACTER_PATTERN = re.compile(r"_x(?![dD][89a-fA-F])([0-9a-fA-F]{4})_")
_ROW_START_PATTERN = re.compile(rb'<(?P<prefix>(?:\w+:)?)row r="')
_BOOK_PART = "xl/workbook.xml"
_LINKS_PART = "xl/_rels/workbook.xml.rels"
_CHUNK_BYTES = 1 << 13


class FirstSheetReader:
    """Streaming row reader for the first sheet in tab order."""

    def __init__(self, content: bytes):
        self._archive = zipfile.ZipFile(io.BytesIO(content))
        workbook = fromstring(self._archive.read(_BOOK_PART))
        parts = _locate_parts(self._archive)
        namespace = workbook.tag[: workbook.tag.find("}") + 1]
        self._value_tag, self._text_tag, self._run_tag = (
            namespace + tag for tag in ("v", "t", "r")
        )
        self._part = parts["worksheet"]
        self._from_1904 = any(
            props.get("date1904") in ("1", "true")
            for props in workbook.findall("{*}workbookPr")
        )
        self._date_styles = (
            _date_styles(self._archive.read(parts["styles"]))
            if "styles" in parts
            else set()
        )
        shared_strings = (
            self._children(parts["sharedStrings"], "*")
            if "sharedStrings" in parts
            else ()
        )
        self._strings = [self._text(item) for item in shared_strings]
        self._rows = self._numbered_rows()
        self._first_row = next(self._rows, None)

    def header(self) -> dict[str, str]:
        """Return the values of row 1, keyed by column letter, from left to right."""
        return (
            self._cells(self._first_row[1], ())
            if self._first_row and self._first_row[0] == 1
            else {}
        )

    def data_rows(
        self, date_columns: Container[str] = ()
    ) -> Iterator[tuple[int, dict[str, str]]]:
        """Yield each row below the header as its row number and its string values keyed by column letter.

        Numbers use plain decimal notation; in ``date_columns``, date-formatted numbers become ISO dates.
        """
        if self._first_row and self._first_row[0] > 1:
            yield self._first_row[0], self._cells(self._first_row[1], date_columns)
        for row_number, row in self._rows:
            yield row_number, self._cells(row, date_columns)

    def _numbered_rows(self) -> Iterator[tuple[int, Element]]:
        row_number = 0
        for row in self._children(self._part, "*/{*}sheetData"):
            row_number = int(row.get("r") or row_number + 1)
            yield row_number, row

    def _children(self, part: str, parent_path: str) -> Iterator[Element]:
        """Yield an element's children as they are parsed, then discard them to keep memory usage bounded."""
        builder = TreeBuilder()
        document = builder.start("document", {})
        parser, parent = XMLParser(target=builder), None
        with self._archive.open(part) as stream:
            while chunk := stream.read(_CHUNK_BYTES):
                parser.feed(chunk)
                parent = document.find(parent_path) if parent is None else parent
                if parent is not None:
                    yield from parent[:-1]
                    del parent[:-1]
        parser.close()
        yield from document.iterfind(f"{parent_path}/*")

    def _cells(self, row: Element, date_columns: Container[str]) -> dict[str, str]:
        cells, column = {}, ""
        for cell in row:
            column = cell.get("r", "").rstrip("0123456789") or _next_column(column)
            cell_type = cell.get("t", "n")
            if cell_type == "inlineStr":
                if len(cell):
                    cells[column] = self._text(cell[-1])
            elif cell_type != "e" and (value := cell.findtext(self._value_tag)):
                is_date = column in date_columns and (
                    cell_type == "d" or cell.get("s", "0") in self._date_styles
                )
                cells[column] = self._stored_value(cell_type, value, is_date)
        return cells

    def _stored_value(self, cell_type: str, value: str, is_date: bool) -> str:
        if cell_type == "s":
            return self._strings[int(value)]
        if cell_type == "n":
            return (
                is_date and _serial_to_iso_date(float(value), self._from_1904)
            ) or _normalize_number(value)
        if cell_type == "b":
            return "TRUE" if value in ("1", "true") else "FALSE"
        return (
            value.partition("T")[0]
            if cell_type == "d" and is_date
            else _unescape(value)
        )

    def _text(self, item: Element) -> str:
        text = item.findtext(self._text_tag)
        if text is None:
            text = "".join(
                run.findtext(self._text_tag, "") for run in item.iterfind(self._run_tag)
            )
        return _unescape(text) if "_x" in text else text


def has_valid_checksums(file: BinaryIO) -> bool:
    """Return whether every part of the workbook archive passes its CRC check."""
    try:
        return not zipfile.ZipFile(file).testzip()
    except CORRUPT_FILE_ERRORS:
        return False


def split_workbook(
    file: BinaryIO, piece_bytes: int, split_index: int = 0, n_splits: int = 1
) -> Iterator[tuple[int, bytes]]:
    """Split a workbook, without parsing its rows, into smaller workbooks that each hold the first row and a row range.

    Chunks are numbered from 0. A workbook that is corrupt, or has no explicit row numbers, is yielded as a single chunk.
    If the file passes ``has_valid_checksums``, several readers may each take one split of the chunks, selected by
    ``split_index``. No reader reads past the end of its split.
    """
    try:
        archive = zipfile.ZipFile(file)
        parts = _locate_parts(archive)
        sheet = archive.open(parts.pop("worksheet"))
        shared_parts = {
            name: archive.read(name)
            for name in (_BOOK_PART, _LINKS_PART, *parts.values())
        }
        # Every chunk duplicates the shared strings, so give it at least as many bytes of row data.
        piece_bytes = max(piece_bytes, *map(len, shared_parts.values()))
        xml = sheet.read(piece_bytes)
        row_starts = (
            list(islice(_ROW_START_PATTERN.finditer(xml), 2))
            if n_splits > 1 or has_valid_checksums(file)
            else []
        )
    except CORRUPT_FILE_ERRORS:
        row_starts = []
    if len(row_starts) < 2:
        if split_index == 0:
            file.seek(0)
            yield 0, file.read()
        return
    chunks_per_split = math.ceil(
        archive.getinfo(sheet.name).file_size / (piece_bytes * n_splits)
    )
    chunks = enumerate(
        _split_sheet(xml, row_starts[1], iter(partial(sheet.read, piece_bytes), b""))
    )
    for chunk_index, xml in islice(
        chunks, split_index * chunks_per_split, (split_index + 1) * chunks_per_split
    ):
        yield chunk_index, _zip_uncompressed({**shared_parts, sheet.name: xml})


def _split_sheet(
    xml: bytes, second_row: re.Match[bytes], remaining_blocks: Iterator[bytes]
) -> Iterator[bytes]:
    row_start, prefix = second_row.group(0, "prefix")
    header_xml = xml[: second_row.start()]
    xml = xml[second_row.start() :]
    for block in remaining_blocks:
        last_row_offset = xml.rfind(row_start)
        yield header_xml + xml[:last_row_offset] + b"</%bsheetData></%bworksheet>" % (
            prefix,
            prefix,
        )
        xml = xml[last_row_offset:] + block
    yield header_xml + xml


def _zip_uncompressed(parts: dict[str, bytes]) -> bytes:
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, data in parts.items():
            archive.writestr(zipfile.ZipInfo(name), data)
    return buffer.getvalue()


def _locate_parts(archive: zipfile.ZipFile) -> dict[str, str]:
    """Return the archive paths of the first ``worksheet`` and, if present, ``styles`` and ``sharedStrings``."""
    first_sheet = fromstring(archive.read(_BOOK_PART)).findall("{*}sheets/{*}sheet")[0]
    sheet_rel_id = {
        name.rpartition("}")[2]: value for name, value in first_sheet.items()
    }["id"]
    rels = fromstring(archive.read(_LINKS_PART))
    rels_by_type = {rel.attrib["Type"].rpartition("/")[2]: rel for rel in rels}
    rels_by_type["worksheet"] = {rel.attrib["Id"]: rel for rel in rels}[sheet_rel_id]
    return {
        rel_type: _resolve_part_path(rels_by_type[rel_type])
        for rel_type in ("worksheet", "styles", "sharedStrings")
        if rel_type in rels_by_type
    }


def _resolve_part_path(rel: Element) -> str:
    return posixpath.normpath(posixpath.join("xl", rel.attrib["Target"])).lstrip("/")


def _date_styles(styles_xml: bytes) -> set[str]:
    styles = fromstring(styles_xml)
    is_date_format = dict.fromkeys(_DATE_FORMAT_IDS, True)
    for custom_format in styles.iterfind("{*}numFmts/{*}numFmt"):
        format_code = _FORMAT_LITERAL_PATTERN.sub(
            "", custom_format.get("formatCode", "")
        ).lower()
        is_date_format[int(custom_format.attrib["numFmtId"])] = (
            "d" in format_code or "y" in format_code or "mmm" in format_code
        )
    cell_formats = styles.iterfind("{*}cellXfs/{*}xf")
    return {
        str(index)
        for index, style in enumerate(cell_formats)
        if is_date_format.get(int(style.get("numFmtId", 0)))
    }


def _serial_to_iso_date(serial: float, uses_1904_epoch: bool) -> str | None:
    days = serial // 1
    if uses_1904_epoch:
        epoch, is_valid = date(1904, 1, 1), days >= 0
    else:
        # Excel's 1900 date system treats 1900 as a leap year, so serial 60 is the nonexistent 29 February 1900.
        epoch = date(1899, 12, 31 if days < 60 else 30)
        is_valid = days >= 1 and days != 60
    return (
        (epoch + timedelta(days)).isoformat()
        if is_valid and days <= (date.max - epoch).days
        else None
    )


def _normalize_number(number: str) -> str:
    return number if number.isdigit() else format(Decimal(number).normalize(), "f")


def _next_column(column: str) -> str:
    prefix = column.rstrip("Z")
    next_prefix = prefix[:-1] + chr(ord(prefix[-1]) + 1) if prefix else "A"
    return next_prefix + "A" * (len(column) - len(prefix))


def _unescape(text: str) -> str:
    return _ESCAPED_CHARACTER_PATTERN.sub(
        lambda match: chr(int(match.group(1), 16)), text
    )
