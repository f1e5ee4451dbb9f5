"""Column expressions for email addresses, subjects, bodies and attachment names."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_remove,
    concat,
    concat_ws,
    format_string,
    lit,
    lower,
    nullif,
    regexp_extract,
    regexp_replace,
    split,
    substring_index,
    transform,
    translate,
    trim,
    when,
)

from fieldpost.functions.text import (
    ColumnOrName,
    as_column,
    fill_placeholder,
    key_to_text,
)

# The source system's sentinel value for a missing address.
NO_ADDRESS = "0"

# The folder and file names under which recipients and mail tools expect attachments.
ATTACHMENT_FOLDERS = {
    "area": "ABM_files",
    "division": "MARKETING_files",
    "zone": "ZBM_files",
}
ATTACHMENT_TITLE = "Sample Request Raised"

# File system limit on the length of a file name.
MAX_NAME_BYTES = 255

# An email address in standard dot-atom form, either bare or in angle brackets after a display name.
_ATOM = r'[^\x00-\x20\x7F-\xA0\u2028\u2029()<>\[\]:;@\\,."]++'
_DOTTED = rf"{_ATOM}(?:\.{_ATOM})*+"
_ADDRESS = rf"\A(?:[^<>]*+<(?=.*>\z)|(?!.*>\z))({_DOTTED}@{_DOTTED})>?\z"


def is_usable_address(address: ColumnOrName) -> Column:
    """Return true unless the address is null or the ``NO_ADDRESS`` sentinel. Never null."""
    return address_or_null(address).isNotNull()


def address_or_null(address: ColumnOrName) -> Column:
    """Replace the ``NO_ADDRESS`` sentinel with null, leaving other addresses unchanged."""
    return nullif(as_column(address), lit(NO_ADDRESS))


def normalize_address(address: ColumnOrName) -> Column:
    """Trim and lowercase the address."""
    return lower(trim(address))


def extract_mailbox(address: ColumnOrName) -> Column:
    """Return the normalized address, or null if it is blank or the ``NO_ADDRESS`` sentinel."""
    return address_or_null(nullif(normalize_address(address), lit("")))


def parse_address_list(recipients: ColumnOrName) -> Column:
    """Parse a semicolon-delimited address list, preserving order and duplicates. Invalid entries are dropped."""
    entries = split(translate(fill_placeholder(recipients, ""), "\r\n", ""), ";")
    return array_remove(
        transform(entries, lambda entry: regexp_extract(trim(entry), _ADDRESS, 1)), ""
    )


def subject_line(title: str, as_of: date, prefix: ColumnOrName | None = None) -> Column:
    """Build the subject ``<title> <run date>``, preceded by ``<prefix>: `` if a prefix is given."""
    subject = lit(f"{title} {as_of.isoformat()}")
    return subject if prefix is None else concat_ws(": ", prefix, subject)


def render_body(intro: str, footer: str, table: ColumnOrName | None = None) -> Column:
    """Build a message body from the intro, an optional rendered table, and the footer."""
    if table is None:
        return lit(intro + footer)
    return concat_ws("", lit(intro), table, lit(footer))


def attachment_folder(report: str, as_of: date) -> str:
    """Return the dated directory for a report's workbooks, relative to the output directory."""
    return f"{ATTACHMENT_FOLDERS.get(report, f'{report}_files')}_{as_of.isoformat()}"


def attachment_name(label: ColumnOrName, key: ColumnOrName) -> Column:
    """Build a sanitized workbook file name. The key suffix prevents collisions between groups with the same label."""
    safe_label = regexp_replace(fill_placeholder(label, ""), "[^A-Za-z0-9 -]", "_")
    return concat(
        lit(f"{ATTACHMENT_TITLE} - "),
        safe_label,
        lit("_"),
        key_to_text(key),
        lit(".xlsx"),
    )


def attachment_path(
    report: str, as_of: date, label: ColumnOrName, key: ColumnOrName
) -> Column:
    """Return the path of a group's first workbook, relative to the output directory."""
    return concat(
        lit(f"{attachment_folder(report, as_of)}/"), attachment_name(label, key)
    )


def numbered_workbook_name(base_name: ColumnOrName, book_no: ColumnOrName) -> Column:
    """Return the name or path of a group's n-th workbook: ``x.xlsx``, ``x (2).xlsx``, ``x (3).xlsx``."""
    book_no = as_column(book_no)
    numbered_name = concat(
        regexp_replace(base_name, r"\.xlsx\z", ""), format_string(" (%d).xlsx", book_no)
    )
    return when(book_no == 1, as_column(base_name)).otherwise(numbered_name)


def extract_group_key(name: ColumnOrName) -> Column:
    """Extract the numeric group key from the end of a workbook name."""
    return substring_index(substring_index(_name_suffix(name), ".", 1), " ", 1).cast(
        "bigint"
    )


def extract_workbook_number(name: ColumnOrName) -> Column:
    """Extract a workbook's sequence number within its group from its name, defaulting to 1."""
    number = substring_index(substring_index(name, "(", -1), ")", 1)
    return when(_name_suffix(name).contains("("), number.cast("int")).otherwise(1)


def _name_suffix(name: ColumnOrName) -> Column:
    return substring_index(name, "_", -1)
