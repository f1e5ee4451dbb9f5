"""Write XLSX workbooks containing one styled table. This runs inside tasks, since Spark has no XLSX writer.

Rows are rendered and compressed in blocks. Byte-aligned DEFLATE blocks can be concatenated, so the
blocks of one large sheet can be produced by many tasks. A workbook is written sequentially and only
needs the block metadata in advance.
"""

from __future__ import annotations

import io
import re
import zipfile
import zlib
from collections.abc import Iterable, Sequence
from itertools import accumulate, chain
from typing import BinaryIO, NamedTuple
from xml.sax.saxutils import quoteattr

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from fieldpost.operators.layout import COLUMN_PADDING, column_letters

# The sheet name, table name and table style that recipients expect.
SHEET_NAME = "Data"
TABLE_NAME = "Table1"
TABLE_STYLE = "TableStyleLight13"

FIRST_DATA_ROW = 2

# Index of the left-aligned, vertically centred cell style in the style sheet below.
_CELL_STYLE = 1

_XML_DECLARATION = '<?xml version="1.0" encoding="UTF-8" standalone="yes"?>'
_SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
_RELATIONSHIPS_NS = (
    "http://schemas.openxmlformats.org/officeDocument/2006/relationships"
)
_PACKAGE_NS = "http://schemas.openxmlformats.org/package/2006"
_MEDIA_TYPE_PREFIX = "application/vnd.openxmlformats-officedocument.spreadsheetml"

WORKBOOK_MEDIA_TYPE = f"{_MEDIA_TYPE_PREFIX}.sheet"
_SHEET_PART = "xl/worksheets/sheet1.xml"
_SHEET_END = b'</sheetData><tableParts count="1"><tablePart r:id="rId1"/></tableParts></worksheet>'
_PART_PERMISSIONS = 0o600 << 16
_UINT32_MASK = 0xFFFFFFFF

# The XML that follows a cell reference, as a (prefix, suffix) pair around the value.
_NUMBER_CELL = (f'" s="{_CELL_STYLE}"><v>', "</v></c>")
_TEXT_CELL = (
    f'" s="{_CELL_STYLE}" t="inlineStr"><is><t xml:space="preserve">',
    "</t></is></c>",
)

# Markup characters and carriage returns are escaped as entities. Characters that are invalid in XML are
# escaped as ``_xHHHH_``, as is the leading underscore of text that already looks like such an escape.
_ENTITIES = {"&": "&amp;", "<": "&lt;", ">": "&gt;", "\r": "&#13;"}
_UNSAFE_CHARACTER = "[&<>\\x00-\\x08\\x0b-\\x1f\ufffe\uffff]"
_MAY_NEED_ESCAPING = f"{_UNSAFE_CHARACTER}|_x"
_NEEDS_ESCAPING = re.compile(f"{_UNSAFE_CHARACTER}|_(?=x[0-9A-Fa-f]{{4}})")


def _links(**targets: str) -> str:
    relationships = "".join(
        f'<Relationship Id="rId{rel_id}" Type="{_RELATIONSHIPS_NS}/{rel_type}" Target="{target}"/>'
        for rel_id, (rel_type, target) in enumerate(targets.items(), 1)
    )
    return f'<Relationships xmlns="{_PACKAGE_NS}/relationships">{relationships}</Relationships>'


_STATIC_PARTS = {
    "[Content_Types].xml": (
        f'<Types xmlns="{_PACKAGE_NS}/content-types">'
        '<Default Extension="rels" ContentType="application/vnd.openxmlformats-package.relationships+xml"/>'
        '<Default Extension="xml" ContentType="application/xml"/>'
        f'<Override PartName="/xl/workbook.xml" ContentType="{_MEDIA_TYPE_PREFIX}.sheet.main+xml"/>'
        f'<Override PartName="/xl/styles.xml" ContentType="{_MEDIA_TYPE_PREFIX}.styles+xml"/>'
        f'<Override PartName="/xl/worksheets/sheet1.xml" ContentType="{_MEDIA_TYPE_PREFIX}.worksheet+xml"/>'
        f'<Override PartName="/xl/tables/table1.xml" ContentType="{_MEDIA_TYPE_PREFIX}.table+xml"/></Types>'
    ),
    "_rels/.rels": _links(officeDocument="xl/workbook.xml"),
    "xl/workbook.xml": (
        f'<workbook xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        f'<sheets><sheet name="{SHEET_NAME}" sheetId="1" r:id="rId1"/></sheets></workbook>'
    ),
    "xl/_rels/workbook.xml.rels": _links(
        worksheet="worksheets/sheet1.xml", styles="styles.xml"
    ),
    "xl/worksheets/_rels/sheet1.xml.rels": _links(table="../tables/table1.xml"),
    "xl/styles.xml": (
        f'<styleSheet xmlns="{_SPREADSHEET_NS}"><fonts count="1"><font><sz val="11"/><name val="Calibri"/></font></fonts>'
        '<fills count="2"><fill><patternFill patternType="none"/></fill>'
        '<fill><patternFill patternType="gray125"/></fill></fills><borders count="1"><border/></borders>'
        '<cellStyleXfs count="1"><xf numFmtId="0" fontId="0" fillId="0" borderId="0"/></cellStyleXfs>'
        '<cellXfs count="2"><xf numFmtId="0" fontId="0" fillId="0" borderId="0" xfId="0"/>'
        '<xf numFmtId="0" fontId="0" fillId="0" borderId="0" xfId="0" applyAlignment="1">'
        '<alignment horizontal="left" vertical="center"/></xf></cellXfs>'
        '<cellStyles count="1"><cellStyle name="Normal" xfId="0" builtinId="0"/></cellStyles></styleSheet>'
    ),
}


class CompressionInfo(NamedTuple):
    """ZIP header fields for an XML fragment: uncompressed size, CRC-32 checksum and compressed size."""

    size: int
    checksum: int
    stored_size: int


class BlockMetadata(NamedTuple):
    """Metadata for a block of consecutive rows: row range, maximum text length per column and compression info."""

    first_row: int
    n_rows: int
    longest: list[int]
    size: int
    checksum: int
    stored_size: int


class SheetWriter:
    """Writes workbooks that share the same columns. Cell rendering is vectorised with Arrow."""

    def __init__(self, headers: Sequence[str], numeric_mask: Sequence[bool]):
        self._headers = headers
        self._numeric = np.array(numeric_mask)
        self._header_row = bytes(
            _render_rows(pa.array(headers), [1], [False] * len(headers))[0]
        )
        self._last_column = column_letters(len(headers))[-1]
        self._fixed_parts = {
            name: _compress_part(xml) for name, xml in _STATIC_PARTS.items()
        }
        self._sheet_end = _compress(_SHEET_END, zlib.Z_FINISH)

    def blocks(
        self, cells: pa.Array, runs: Sequence[tuple[int, int]]
    ) -> Iterator[tuple[BlockMetadata, bytes]]:
        """Yield a compressed block for each ``(first_row, n_rows)`` run. Runs may belong to different sheets.

        ``cells`` holds the values of all runs in row-major order; null represents an empty cell.
        """
        lengths = (
            pc.utf8_length(cells)
            .fill_null(0)
            .to_numpy()
            .reshape(-1, len(self._headers))
        )
        row_numbers = np.concatenate(
            [np.arange(first_row, first_row + n_rows) for first_row, n_rows in runs]
        )
        xml, offsets = _render_rows(cells, row_numbers, self._numeric)
        for (first_row, n_rows), start in zip(
            runs, accumulate((n_rows for _, n_rows in runs), initial=0)
        ):
            max_lengths = (
                lengths[start : start + n_rows].max(axis=0, initial=0) * ~self._numeric
            )
            compression_info, data = _compress(
                xml[offsets[start] : offsets[start + n_rows]]
            )
            yield BlockMetadata(
                first_row, n_rows, max_lengths.tolist(), *compression_info
            ), data

    def write(
        self, stream: BinaryIO, blocks: Sequence[BlockMetadata], chunks: Iterable[bytes]
    ) -> int:
        """Write a workbook with the header row followed by ``blocks`` and return the data row count.

        ``chunks`` yields the blocks' bytes in order, split at arbitrary offsets. They are streamed to the output.
        """
        *starts, end = accumulate(
            (block.n_rows for block in blocks), initial=FIRST_DATA_ROW
        )
        if starts != [block.first_row for block in blocks]:
            raise ValueError("the blocks of a sheet overlap or leave a gap")
        cell_range = f"A1:{self._last_column}{end - 1}"
        max_lengths = np.max(
            [list(map(len, self._headers)), *(block.longest for block in blocks)],
            axis=0,
        )
        head_info, head_data = _compress(
            _sheet_start(cell_range, (max_lengths + COLUMN_PADDING).tolist())
            + self._header_row
        )
        tail_info, tail_data = self._sheet_end
        small_parts = {
            **self._fixed_parts,
            "xl/tables/table1.xml": _compress_part(_table(self._headers, cell_range)),
        }
        with zipfile.ZipFile(stream, "w") as archive:
            for name, (compression_info, content) in small_parts.items():
                _add_part(archive, name, [compression_info], [content])
            _add_part(
                archive,
                _SHEET_PART,
                [head_info, *blocks, tail_info],
                chain([head_data], chunks, [tail_data]),
            )
        return end - FIRST_DATA_ROW


def count_data_rows(content: bytes) -> int:
    """Count the data rows in a workbook written by this module, where ``</row>`` cannot occur in cell text."""
    tag, n_rows, overlap = b"</row>", 0, b""
    with zipfile.ZipFile(io.BytesIO(content)) as archive, archive.open(
        _SHEET_PART
    ) as sheet:
        while chunk := sheet.read(1 << 20):
            n_rows += (overlap + chunk).count(tag)
            overlap = chunk[1 - len(tag) :]
    return n_rows - 1


def _compress_part(xml: str) -> tuple[CompressionInfo, bytes]:
    return _compress((_XML_DECLARATION + xml).encode(), zlib.Z_FINISH)


def _compress(
    xml: bytes, flush_mode: int = zlib.Z_SYNC_FLUSH
) -> tuple[CompressionInfo, bytes]:
    compressor = zlib.compressobj(1, wbits=-zlib.MAX_WBITS)
    data = compressor.compress(xml) + compressor.flush(flush_mode)
    return CompressionInfo(len(xml), zlib.crc32(xml), len(data)), data


def _add_part(
    archive: zipfile.ZipFile,
    name: str,
    blocks: Sequence[CompressionInfo | BlockMetadata],
    chunks: Iterable[bytes],
) -> None:
    """Append precompressed blocks as one ZIP entry. The header is computed up front, so no seeking is needed."""
    # ZipInfo defaults to a fixed timestamp, which keeps the output deterministic.
    entry = zipfile.ZipInfo(name)
    entry.compress_type, entry.header_offset, entry.CRC = (
        zipfile.ZIP_DEFLATED,
        archive.start_dir,
        blocks[0].checksum,
    )
    entry.external_attr = _PART_PERMISSIONS
    entry.file_size = sum(block.size for block in blocks)
    entry.compress_size = sum(block.stored_size for block in blocks)
    for block in blocks[1:]:
        # CRC-32 is linear: advance the running CRC over ``block.size`` zero bytes, then XOR in the block's checksum.
        entry.CRC = (
            zlib.crc32(bytes(block.size), entry.CRC ^ _UINT32_MASK)
            ^ _UINT32_MASK
            ^ block.checksum
        )
    # Some spreadsheet applications reject ZIP64, so use it only when required.
    header = entry.FileHeader(entry.file_size > zipfile.ZIP64_LIMIT)
    archive.fp.write(header)
    if sum(map(archive.fp.write, chunks)) != entry.compress_size:
        raise ValueError(f"the bytes of {name} do not match their outlines")
    archive.filelist.append(entry)
    archive.start_dir += len(header) + entry.compress_size


def _render_rows(
    cells: pa.Array, row_numbers: Sequence[int], numeric_mask: Sequence[bool]
) -> tuple[memoryview, np.ndarray]:
    """Render ``cells`` as ``<row>`` elements numbered by ``row_numbers``; return the XML and row boundary offsets.

    Text is written as inline strings, which are never interpreted as formulas.
    """
    if not len(cells):
        return memoryview(b""), np.zeros(1, "int32")
    n_columns = len(numeric_mask)
    row_refs = pa.array(row_numbers).cast(pa.string())
    escaped = _escape_markup(cells.cast(pa.string()))
    fragments = ['<row r="', row_refs, '">']
    for index, (letter, is_numeric) in enumerate(
        zip(column_letters(n_columns), numeric_mask)
    ):
        values = escaped.take(np.arange(index, len(cells), n_columns))
        prefix, suffix = _NUMBER_CELL if is_numeric else _TEXT_CELL
        cell_fragments = [f'<c r="{letter}', row_refs, prefix, values, suffix]
        # If the column has nulls, concatenate its cells separately so a null value omits the whole element.
        fragments += (
            [pc.binary_join_element_wise(*cell_fragments, "")]
            if values.null_count
            else cell_fragments
        )
    rows = pc.binary_join_element_wise(
        *fragments, "</row>", "", null_handling="replace"
    )
    _, offsets, xml = rows.buffers()
    offsets = np.frombuffer(offsets, "int32", len(rows) + 1)
    return memoryview(xml)[: offsets[-1]], offsets


def _sheet_start(cell_range: str, widths: Sequence[int]) -> bytes:
    columns = "".join(
        f'<col min="{n}" max="{n}" width="{width}" customWidth="1"/>'
        for n, width in enumerate(widths, 1)
    )
    return (
        f'{_XML_DECLARATION}<worksheet xmlns="{_SPREADSHEET_NS}" xmlns:r="{_RELATIONSHIPS_NS}">'
        f'<dimension ref="{cell_range}"/><cols>{columns}</cols><sheetData>'
    ).encode()


def _table(headers: Sequence[str], table_range: str) -> str:
    columns = "".join(
        f'<tableColumn id="{col_id}" name={quoteattr(name)}/>'
        for col_id, name in enumerate(headers, 1)
    )
    return (
        f'<table xmlns="{_SPREADSHEET_NS}" id="1" name="{TABLE_NAME}" displayName="{TABLE_NAME}" ref="{table_range}">'
        f'<autoFilter ref="{table_range}"/><tableColumns count="{len(headers)}">{columns}</tableColumns>'
        f'<tableStyleInfo name="{TABLE_STYLE}" showRowStripes="1" showColumnStripes="1"/></table>'
    )


def _escape_markup(values: pa.Array) -> pa.Array:
    """XML-escape ``values``. Few need escaping and those tend to repeat, so each distinct value is escaped once."""
    may_need_escaping = pc.match_substring_regex(values, _MAY_NEED_ESCAPING).fill_null(
        False
    )
    if not may_need_escaping.true_count:
        return values
    dict_encoded = values.filter(may_need_escaping).dictionary_encode()
    escaped = pa.array(
        [
            _NEEDS_ESCAPING.sub(_escape, text)
            for text in dict_encoded.dictionary.to_pylist()
        ]
    )
    return pc.replace_with_mask(
        values, may_need_escaping, escaped.take(dict_encoded.indices)
    )


def _escape(match: re.Match[str]) -> str:
    return _ENTITIES.get(match.group()) or f"_x{ord(match.group()):04X}_"
