"""Pure-Python reference readers and writers for CSV files and workbooks, independent of the library's logic."""

import csv
import io
import re
import zipfile
from datetime import date, datetime, timedelta
from xml.etree import ElementTree
from xml.sax.saxutils import escape

from fieldpost.schema import DATE, INTEGER, REQUEST_FIELDS

HEADERS = [field.header for field in REQUEST_FIELDS]
SPREADSHEET_NS = "http://schemas.openxmlformats.org/spreadsheetml/2006/main"
RELATIONSHIPS_NS = "http://schemas.openxmlformats.org/officeDocument/2006/relationships"

# Cell styles 1 to 3 use date formats; 0 and 4 use number formats.
STYLES_XML = (
    f'<styleSheet xmlns="{SPREADSHEET_NS}"><numFmts><numFmt numFmtId="164" formatCode="dd\\-mmm\\-yyyy"/>'
    '<numFmt numFmtId="165" formatCode="[Red]0 &quot;days&quot;"/></numFmts><cellXfs>'
    '<xf numFmtId="0"/><xf numFmtId="14"/><xf numFmtId="164"/><xf numFmtId="22"/><xf numFmtId="165"/>'
    "</cellXfs></styleSheet>"
)
_DATE_FORMATS = {
    r"\d{4}-\d\d-\d\d": "%Y-%m-%d",
    r"\d{4}-\d\d-\d\d \d\d:\d\d:\d\d": "%Y-%m-%d %H:%M:%S",
    r"\d\d?/\d\d?/\d{4}": "%m/%d/%Y",
    r"\d\d?-[A-Za-z]{3}-\d{4}": "%d-%b-%Y",
}


def build_csv(rows, line_terminator="\n"):
    def format_field(value):
        text = "" if value is None else str(value)
        return (
            '"' + text.replace('"', '""') + '"'
            if re.search(r'[",\r\n]', text)
            else text
        )

    return "".join(",".join(map(format_field, row)) + line_terminator for row in rows)


def build_sheet_xml(rows):
    """Serialize rows of strings and integers as worksheet XML, starting at row 1. ``None`` cells are omitted."""

    def build_cell_xml(cell_ref, value):
        if isinstance(value, int):
            return f'<c r="{cell_ref}"><v>{value}</v></c>'
        return f'<c r="{cell_ref}" t="inlineStr"><is><t>{escape(value, {"\r": "&#13;"})}</t></is></c>'

    column_letters = [
        prefix + chr(65 + index) for prefix in ("", "A") for index in range(26)
    ]
    return "".join(
        f'<row r="{row_no}">'
        + "".join(
            build_cell_xml(f"{letter}{row_no}", value)
            for letter, value in zip(column_letters, row)
            if value is not None
        )
        + "</row>"
        for row_no, row in enumerate(rows, 1)
    )


def build_workbook(rows_xml, shared_strings_xml="", from_1904=False):
    """Build an XLSX file whose first sheet is stored in the second worksheet part; the other sheet has stale data."""
    relationships = {
        "r1": "worksheet",
        "r2": "worksheet",
        "r3": "styles",
        "r4": "sharedStrings",
    }
    parts = {
        "xl/workbook.xml": (
            f'<workbook xmlns="{SPREADSHEET_NS}" xmlns:r="{RELATIONSHIPS_NS}"><workbookPr date1904="{int(from_1904)}"/>'
            '<sheets><sheet name="Now" r:id="r2"/><sheet name="Old" r:id="r1"/></sheets></workbook>'
        ),
        "xl/_rels/workbook.xml.rels": "<Relationships>"
        + "".join(
            f'<Relationship Id="{rel_id}" Type="{RELATIONSHIPS_NS}/{rel_type}" Target="{rel_id}.xml"/>'
            for rel_id, rel_type in relationships.items()
        )
        + "</Relationships>",
        "xl/r1.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{build_sheet_xml([HEADERS, ["old"]])}</sheetData></worksheet>',
        "xl/r2.xml": f'<worksheet xmlns="{SPREADSHEET_NS}"><sheetData>{rows_xml}</sheetData></worksheet>',
        "xl/r3.xml": STYLES_XML,
        "xl/r4.xml": f'<sst xmlns="{SPREADSHEET_NS}">{shared_strings_xml}</sst>',
    }
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for name, xml in parts.items():
            archive.writestr(name, xml)
    return buffer.getvalue()


def parse_csv(content):
    """Return the header and the numbered records of a CSV file."""
    records = [
        record
        for record in csv.reader(
            io.StringIO(content.removeprefix("\ufeff"), newline="")
        )
        if record
    ]
    return (records[0], list(enumerate(records[1:], 1))) if records else ([], [])


def parse_workbook(content):
    """Return the header and the numbered rows of the first sheet, or ``None`` if the content is not a ZIP archive.

    Date cells are returned as ``(serial number, ISO date)`` string pairs.
    """
    if not zipfile.is_zipfile(io.BytesIO(content)):
        return None
    archive = zipfile.ZipFile(io.BytesIO(content))
    relationships = list(
        ElementTree.fromstring(archive.read("xl/_rels/workbook.xml.rels"))
    )

    def read_part(attribute, suffix):
        targets = [
            rel.get("Target")
            for rel in relationships
            if rel.get(attribute).endswith(suffix)
        ]
        return ElementTree.fromstring(
            archive.read(f"xl/{targets[0]}") if targets else "<none/>"
        )

    workbook = ElementTree.fromstring(archive.read("xl/workbook.xml"))
    epoch = (
        date(1904, 1, 1)
        if workbook.find("{*}workbookPr[@date1904='1']") is not None
        else date(1899, 12, 30)
    )
    shared_strings = [
        "".join(item.itertext()) for item in read_part("Type", "sharedStrings")
    ]
    format_ids = [
        style.get("numFmtId")
        for style in read_part("Type", "styles").find("{*}cellXfs")
    ]

    def parse_cell(cell):
        raw_value = cell.findtext("{*}v")
        match cell.get("t"):
            case "inlineStr":
                return "".join(cell.itertext())
            case "s":
                return shared_strings[int(raw_value)]
            case "e":
                return None
            case None if raw_value and format_ids[int(cell.get("s", 0))] in (
                "14",
                "22",
                "164",
            ):
                return raw_value, (epoch + timedelta(int(float(raw_value)))).isoformat()
        return raw_value

    rows = {
        int(row.get("r")): {
            re.sub(r"\d", "", cell.get("r")): parse_cell(cell) for cell in row
        }
        for row in read_part(
            "Id", workbook.find("{*}sheets")[0].get(f"{{{RELATIONSHIPS_NS}}}id")
        ).find("{*}sheetData")
    }
    header = rows.pop(1, {})
    return list(header.values()), [
        (row_no, [cells.get(letter) for letter in header])
        for row_no, cells in rows.items()
    ]


def parse_file(file):
    return (parse_csv if isinstance(file["content"], str) else parse_workbook)(
        file["content"]
    )


def parse_delivered_lines(files, required, fields=REQUEST_FIELDS):
    """Return the lines of all valid files in delivery order, as dicts starting with ``file_id`` and ``record_no``."""
    lines = []
    for file in sorted(files, key=lambda file: file["file_id"]):
        header, records = parse_file(file) or ([], [])
        if all(field.header in header for field in required):
            for record_no, record in records:
                cells = dict(zip(reversed(header), reversed(record)))
                values = {
                    field.name: _cast_cell(cells.get(field.header), field)
                    for field in fields
                }
                if len(record) == len(header) and any(
                    value is not None for value in values.values()
                ):
                    lines.append(
                        {"file_id": file["file_id"], "record_no": record_no, **values}
                    )
    return lines


def read_date(text):
    for pattern, date_format in _DATE_FORMATS.items():
        if re.fullmatch(pattern, text or "", re.ASCII):
            try:
                return datetime.strptime(text, date_format).date()
            except ValueError:
                return None
    return None


def with_parsed_dates(line):
    return {
        **line,
        **{
            field.name: read_date(line[field.name])
            for field in REQUEST_FIELDS
            if field.kind == DATE
        },
    }


def write_landing_files(files, folder):
    """Write each row of a file table as a file in the landing directory."""
    folder.mkdir(exist_ok=True)
    for file in files:
        content = file["content"]
        extension, data = (
            ("csv", content.encode()) if isinstance(content, str) else ("xlsx", content)
        )
        (folder / f"{file['file_id']}__requests (100%).{extension}").write_bytes(data)
    return str(folder)


def _cast_cell(cell, field):
    text = cell[field.kind == DATE] if isinstance(cell, tuple) else cell
    if text in (None, "", "NA", "N/A", "#N/A", "NULL", "NaN"):
        return None
    if field.kind != INTEGER:
        return text
    return (
        int(text.removesuffix(".0"))
        if re.fullmatch(r"-?[0-9]{1,18}(\.0)?", text)
        else None
    )
