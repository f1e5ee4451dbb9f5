from datetime import date, datetime

import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from pyspark.sql.functions import col, lit, struct

from fieldpost.functions.dates import (
    DAY_FIRST,
    MONTH_FIRST,
    format_date,
    micros_between,
    month_start,
    parse_date,
)
from fieldpost.functions.mail import (
    attachment_name,
    attachment_path,
    extract_workbook_number,
    numbered_workbook_name,
    extract_group_key,
    extract_mailbox,
    address_or_null,
    render_body,
    subject_line,
)
from fieldpost.functions.text import fill_placeholder, html_row
from tests.delivered_files import read_date
from tests.support import make_df

AS_OF = date(2025, 1, 31)


def evaluate(spark, expression, *values, kind="string"):
    return [
        row[0]
        for row in make_df(spark, f"value {kind}", [(value,) for value in values])
        .select(expression)
        .collect()
    ]


def test_parse_date_supports_all_default_formats(spark):
    date_strings = [
        "2025-09-05",
        "2025-09-05 23:59:59",
        "9/5/2025",
        "09/05/2025",
        "5-Sep-2025",
        "05-SEP-2025",
        "5-sep-2025",
    ]
    assert evaluate(spark, format_date(parse_date("value")), *date_strings) == [
        "05-Sep-2025"
    ] * len(date_strings)


def test_parse_date_returns_null_for_invalid_dates_and_partial_matches(spark):
    date_strings = [
        "2025-02-30",
        "2025-9-5",
        "2025-09-05 ",
        "2025-09-05\n",
        "2025-09-05 24:00:00",
        "2025-09-05T10:00:00",
    ]
    date_strings += [
        "13/1/2025",
        "9/5/25",
        "5-Sept-2025",
        "5-Foo-2025",
        "0000-01-01",
        "٢٠٢٥-٠٩-٠٥",
        "junk",
        "",
        None,
    ]
    assert evaluate(spark, parse_date("value"), *date_strings) == [None] * len(
        date_strings
    )


def test_parse_date_uses_first_matching_format(spark):
    parsed_date = parse_date("value", [DAY_FIRST, MONTH_FIRST, "dd.MM.yy'T'H:mm"])
    assert evaluate(
        spark, parsed_date, "03/04/2025", "04/13/2025", "03.04.25T7:30", "03x04x25T7:30"
    ) == [
        date(2025, 4, 3),
        date(2025, 4, 13),
        date(2025, 4, 3),
        None,
    ]


@pytest.mark.usefixtures("spark")
def test_parse_date_reports_unsupported_pattern_letter():
    with pytest.raises(ValueError, match="'EEE'"):
        parse_date("value", ["EEE yyyy"])


@settings(max_examples=10, deadline=None)
@given(
    st.lists(
        st.tuples(st.integers(1890, 2110), st.integers(0, 13), st.integers(0, 32)),
        min_size=30,
        max_size=60,
    )
)
def test_parse_date_matches_python_reference(spark, parts):
    templates = [
        "{0}-{1:02}-{2:02}",
        "{0}-{1}-{2}",
        "{1}/{2}/{0}",
        "{2}-Feb-{0}",
        "{0}-{1:02}-{2:02} {2:02}:00:00",
    ]
    date_strings = [template.format(*ymd) for ymd in parts for template in templates]
    assert evaluate(spark, parse_date("value"), *date_strings) == [
        read_date(text) for text in date_strings
    ]


def test_micros_between_ignores_session_time_zone_dst(spark, set_conf):
    set_conf("spark.sql.session.timeZone", "Europe/Berlin")
    elapsed_micros = micros_between(
        lit("2025-03-30 01:00:00").cast("timestamp_ntz"), "value"
    )
    assert evaluate(
        spark, elapsed_micros, datetime(2025, 3, 30, 4, 0, 0, 5), kind="timestamp_ntz"
    ) == [3 * 3600 * 10**6 + 5]


def test_month_start_crosses_year_boundaries():
    assert [month_start(AS_OF, n) for n in (0, -1, 12)] == [
        date(2025, 1, 1),
        date(2024, 12, 1),
        date(2026, 1, 1),
    ]


def test_fill_placeholder_supports_numeric_columns(spark):
    assert evaluate(spark, fill_placeholder("value"), 12, None, kind="bigint") == [
        "12",
        "-",
    ]


def test_address_or_null_nulls_only_exact_zero_and_extract_mailbox_normalizes(spark):
    addresses = [None, "0", " 0", "", " A@example.com"]
    assert evaluate(spark, address_or_null("value"), *addresses) == [
        None,
        None,
        " 0",
        "",
        " A@example.com",
    ]
    assert evaluate(spark, extract_mailbox("value"), *addresses) == [
        None,
        None,
        None,
        None,
        "a@example.com",
    ]


def test_html_row_escapes_once_and_renders_nulls_as_empty_cells(spark):
    assert evaluate(spark, html_row(["value", lit(3)]), '<A&B> "it\'s" &lt;', None) == [
        "<tr><td>&lt;A&amp;B&gt; &quot;it&#39;s&quot; &amp;lt;</td><td>3</td></tr>",
        "<tr><td></td><td>3</td></tr>",
    ]


def test_subject_and_body(spark):
    assert evaluate(spark, subject_line("On", AS_OF, "value"), "Heart", None) == [
        "Heart: On 2025-01-31",
        "On 2025-01-31",
    ]
    assert evaluate(spark, render_body("<a>", "</a>", "value"), "rows", None) == [
        "<a>rows</a>",
        "<a></a>",
    ]


def test_attachment_path_prevents_path_traversal(spark):
    paths = evaluate(
        spark, attachment_path("area", AS_OF, "value", lit(7)), "../N/1", "é🩺", None
    )
    assert paths == [
        f"ABM_files_2025-01-31/Sample Request Raised - {label}_7.xlsx"
        for label in ("___N_1", "__", "")
    ]


def test_long_label_is_not_truncated_and_key_and_workbook_number_round_trip(spark):
    name = numbered_workbook_name(
        attachment_name(lit("x (9) " * 500), lit(-(2**63))), col("value").cast("int")
    )
    parsed_fields = struct(
        name.contains("x _9_ " * 500),
        extract_group_key(name),
        extract_workbook_number(name),
    )
    assert evaluate(spark, parsed_fields, 1, 10**6, kind="bigint") == [
        (True, -(2**63), 1),
        (True, -(2**63), 10**6),
    ]
