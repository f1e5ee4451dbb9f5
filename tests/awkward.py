"""Small synthetic tables dense with edge cases: nulls, ties, duplicates, hot keys and adversarial strings."""

import random
from datetime import date, datetime, timedelta

from fieldpost.functions.lines import (
    COUNTED_REASONS,
    DELIVERED,
    IN_TRANSIT,
    KNOWN_STATUSES,
    OUT_OF_STOCK,
    RETURNED,
)
from fieldpost.schema import DIRECTORY_FIELDS, REQUEST_FIELDS
from tests.delivered_files import HEADERS, build_csv, build_sheet_xml, build_workbook
from tests.support import TEMPLATES, write_tables

EDGE_CASE_STRINGS = [
    "",
    " ",
    "0",
    "NA",
    " padded ",
    "<A&B>",
    'it\'s "quoted"',
    '"',
    "a,b",
    "back\\slash\\",
    "two\nlines",
    "two\r\nlines",
    "bare\rreturn",
    "tab\there",
    "=1+1",
    "#hash",
    "100%s",
    "Zoë 🩺",
    "long " * 60,
]
ADDRESSES = [
    "a@example.com",
    "A@example.com ",
    "b@example.com",
    "c@example.com; a@example.com",
    "0",
    " 0",
    "",
    "d@exam\nple.com",
]
STATUSES = [
    *KNOWN_STATUSES,
    DELIVERED,
    RETURNED,
    IN_TRANSIT,
    OUT_OF_STOCK,
    "Delivered ",
    "RETURN",
    "",
]
REASONS = [
    *COUNTED_REASONS,
    "Incomplete Address",
    "- incomplete \t ADDRESS -",
    " - ",
    "",
    None,
    None,
]
DIVISIONS = [2, 2, 2, 2, 10, 999, -1, 7, 8]
STAFF_CODES = [1] * 10 + list(range(2, 21))
MALFORMED_DATES = [
    "2024-02-30",
    "2024-9-5",
    " 2024-09-05",
    "2024-09-05\n",
    "2024-09-05 25:00:00",
    "0000-01-01",
    "45512",
    "",
    "TBD",
]


def write_edge_case_tables(folder, seed=1):
    rng = random.Random(seed)

    def choice_or_null(*values):
        return None if rng.random() < 0.08 else rng.choice(values)

    def random_date():
        boundary_dates = [
            date(2024, 1, 31),
            date(2024, 2, 1),
            date(2024, 11, 1),
            date(2025, 1, 17),
            date(2025, 1, 31),
        ]
        return rng.choice(boundary_dates) + timedelta(
            rng.choice([-31, -30, -8, -7, -1, 0, 0, 1, 14])
        )

    def random_date_string():
        day = random_date()
        formats = ["%Y-%m-%d"] * 4 + [
            "%Y-%m-%d 02:30:00",
            f"{day.month}/{day.day}/%Y",
            "%d/%m/%Y",
            f"{day.day}-%b-%Y",
        ]
        text = day.strftime(rng.choice(formats))
        return choice_or_null(
            text, text, text, text.upper(), rng.choice(MALFORMED_DATES)
        )

    def make_request_line():
        doctor_id = rng.randrange(25)
        return {
            field.name: choice_or_null(*EDGE_CASE_STRINGS) for field in REQUEST_FIELDS
        } | {
            "affiliate": choice_or_null("A", "A", "A B", "a", "<É>"),
            "division_code": (division := choice_or_null(*DIVISIONS)),
            "division_name": (
                None if division == 8 else choice_or_null("North", "North", "Nord & Co")
            ),
            "rep_code": choice_or_null(*STAFF_CODES),
            "rep_email": choice_or_null(*ADDRESSES, "0", None),
            "area_mgr_code": choice_or_null(2, 2, 2, 10, 11, -3),
            "area_code": choice_or_null("N/1", "Zoë 🩺", "(2)", "../up"),
            "area_mgr_email": choice_or_null(*ADDRESSES),
            "zone_mgr_code": choice_or_null(20, 20, 3),
            "zone_mgr_email": choice_or_null(*ADDRESSES),
            "request_id": choice_or_null(
                "R0", f"R{rng.randrange(90)}", f"r{rng.randrange(90)}"
            ),
            "doctor_code": choice_or_null("D0", f"D{doctor_id}", f"D{doctor_id}", ""),
            "doctor_alt_code": choice_or_null(
                *["0"] * 6, "", "D0", f"0{doctor_id}", f"0{doctor_id + 1}"
            ),
            "item_code": choice_or_null("01", "01", "1", "2", f"I{rng.randrange(15)}"),
            "quantity": choice_or_null(1, 2, 5, 5, 0, -4, 123456),
            "status": choice_or_null(*STATUSES),
            "rto_reason": choice_or_null(*REASONS),
            "docket_no": choice_or_null(*(f"K{i}" for i in range(40))),
            "transporter": choice_or_null("Post", " POST ", "Air"),
            **{
                name: random_date_string()
                for name in ("request_date", "dispatch_date", "delivery_date")
            },
        }

    def make_status_update(update_id):
        changed_at = datetime(2025, 1, 5) + timedelta(
            days=rng.choice([0, 5, 10, 19, 20, 21]), hours=rng.choice([0, 0, 1, 2])
        )
        return {
            "update_id": update_id,
            "request_id": rng.choice(
                ["R0", f"R{rng.randrange(50)}", f"R{rng.randrange(50)}"]
            ),
            "item_code": rng.choice(["01", "01", "01", "1"]),
            "rep_code": choice_or_null(*STAFF_CODES),
            "division_code": choice_or_null(*DIVISIONS),
            "status": choice_or_null(*STATUSES, IN_TRANSIT),
            "rto_reason": choice_or_null(*REASONS),
            "docket_no": choice_or_null("K1", "K2", None),
            "transporter": choice_or_null("Post", "Air", None),
            "changed_at": changed_at,
            "logged_at": changed_at
            + timedelta(
                seconds=rng.choice([0, 0, 1, 3600, 86400, 86401, 864000, -86400])
            ),
        }

    def make_send_attempt(attempt_id):
        as_of = date(2025, 1, rng.choice([4, 10, 24, 31, 31]))
        attempted_at = datetime(2025, 1, as_of.day, rng.choice([0, 1]))
        address = choice_or_null(*ADDRESSES)
        outcome = choice_or_null(
            "failed",
            "failed",
            "bounced",
            "Sent",
            "bounced" if address == "b@example.com" else "sent",
        )
        return (
            attempt_id,
            rng.choice(["rep", "rep", "area"]),
            rng.choice(STAFF_CODES),
            as_of,
            address,
            attempted_at,
            outcome,
        )

    def shuffle_with_duplicates(rows):
        return rng.sample(rows + rows[: len(rows) // 10], len(rows) + len(rows) // 10)

    def make_sheet_rows(headers, num_rows):
        records = [
            dict(zip(HEADERS, make_request_line().values())) for _ in range(num_rows)
        ]
        return [
            headers,
            *(
                [record.get(header, "extra") for header in headers]
                for record in records
            ),
        ]

    def make_file_rows(*contents):
        return [(3 * i + 2, f"file {i}", content) for i, content in enumerate(contents)]

    layouts = [HEADERS, rng.sample(HEADERS, len(HEADERS)), ["Remarks", *HEADERS, "sku"]]
    layouts += [
        [header for header in HEADERS if header != missing]
        for missing in ("DIV_NAME", "Invoice #", "ABM Name")
    ]
    csv_files = [
        build_csv(make_sheet_rows(headers, 15), rng.choice(["\n", "\r\n"]))
        for headers in layouts
    ]
    short_and_blank_rows = "\n\ntoo,short\n" + "NA," * 28 + "\n"
    unterminated_rows = build_csv(make_sheet_rows(HEADERS, 2)[1:])[:-1]
    csv_files[0] = "\ufeff" + csv_files[0] + short_and_blank_rows + unterminated_rows
    workbooks = [
        build_workbook(build_sheet_xml(make_sheet_rows(headers, 15)))
        for headers in layouts
    ]
    directory_rows = [
        (2, "Heart/Lung", "h@example.com"),
        (2, "Heart", "0"),
        (2, None, "h@example.com"),
        (10, None, " H@example.com"),
    ]
    directory_rows += [
        (999, "Heart/Lung", None),
        (55, "Idle", "i@example.com"),
        (None, "Nobody", "n@example.com"),
        (-1, "", ""),
    ]
    directory_headers = [field.header for field in DIRECTORY_FIELDS]
    log_columns = (
        "attempt_id",
        "report",
        "emp_code",
        "as_of",
        "to_addr",
        "attempted_at",
        "outcome",
    )
    lines = shuffle_with_duplicates([make_request_line() for _ in range(400)])

    return write_tables(
        folder,
        request_lines=[
            {"row_id": row_id, **values}
            for row_id, values in zip(rng.sample(range(-50, 2**40), 440), lines)
        ],
        status_updates=shuffle_with_duplicates(
            [make_status_update(i) for i in range(400)]
        ),
        send_log=shuffle_with_duplicates(
            [dict(zip(log_columns, make_send_attempt(i))) for i in range(90)]
        ),
        staff_roster=[
            (
                i,
                rng.choice(STAFF_CODES),
                random_date(),
                choice_or_null("rep", "rep", "area"),
                choice_or_null(*ADDRESSES[:2], "0", "0"),
                choice_or_null(*range(1, 23)),
            )
            for i in range(60)
        ],
        pilot_list=[
            (
                i,
                rng.choice(["rep", "area", "zone", "division", "other"]),
                choice_or_null(1, 2, 3, 10),
                choice_or_null(*DIVISIONS),
            )
            for i in range(40)
        ],
        division_directory=[(i, *entry) for i, entry in enumerate(directory_rows)],
        cc_rules=[("A", "x@example.com;H@example.com"), ("<É>", "y@example.com;;0")],
        report_templates=[
            {**template, "title": "État on", "bcc": "z@example.com"}
            for template in TEMPLATES
        ],
        request_csv_files=make_file_rows(
            *csv_files, csv_files[1], "", build_csv([HEADERS]), "\n"
        ),
        request_workbooks=make_file_rows(
            *workbooks, workbooks[1], workbooks[0][:900], b"", build_workbook("")
        ),
        directory_workbooks=make_file_rows(
            build_workbook(
                build_sheet_xml([directory_headers, (2, "Old", "old@example.com")])
            ),
            build_workbook(build_sheet_xml([directory_headers, *directory_rows])),
            build_workbook(
                build_sheet_xml([directory_headers[:2], (2, "No addresses")])
            ),
            b"PK cut off",
        ),
    )
