"""Extract schema: internal column names, source file headers and the reports that require each column."""

from __future__ import annotations

from collections.abc import Iterable
from dataclasses import dataclass

from pyspark.sql import DataFrame

REP = "rep"
AREA = "area"
ZONE = "zone"
DIVISION = "division"
REPORTS = (REP, AREA, DIVISION)
TEXT, INTEGER, DATE = "string", "bigint", "date"


@dataclass(frozen=True)
class Field:
    """A source file column definition. Dates remain strings until a job parses them."""

    name: str
    header: str
    kind: str = TEXT
    needed_by: tuple[str, ...] = ()


# Headers match the source system's export exactly.
REQUEST_FIELDS = (
    Field("affiliate", "AFFILIATE", TEXT, REPORTS),
    Field("division_code", "TBM Division", INTEGER, (AREA, DIVISION)),
    Field("division_name", "DIV_NAME", TEXT, (DIVISION,)),
    Field("rep_hq", "TBM HQ", TEXT, (AREA, DIVISION)),
    Field("rep_code", "Input Sample Request: Created Alias", INTEGER, (REP, DIVISION)),
    Field("rep_name", "Input Sample Request: Created By", TEXT, (AREA, DIVISION)),
    Field("rep_email", "TBM EMAIL_ID", TEXT, (REP,)),
    Field("area_mgr_code", "ABM Emp Code", INTEGER, (AREA,)),
    Field("area_mgr_name", "ABM Name", TEXT, (AREA,)),
    Field("area_code", "ABM Terr Code", TEXT, (AREA,)),
    Field("area_mgr_email", "ABM EMAIL_ID", TEXT, (AREA,)),
    Field("zone_mgr_code", "ZBM Emp Code", INTEGER),
    Field("zone_mgr_email", "ZBM EMAIL_ID", TEXT, (AREA,)),
    Field("request_id", "Assigned Request Ids", TEXT, REPORTS),
    Field("request_date", "Request Date", DATE, REPORTS),
    Field("request_month", "Month", TEXT, (AREA, DIVISION)),
    Field("doctor_code", "Doctor: Customer Code", TEXT, REPORTS),
    Field("doctor_alt_code", "Doctor: SAP Customer Code(New)", TEXT, REPORTS),
    Field("doctor_name", "Doctor: Account Name", TEXT, REPORTS),
    Field("item_code", "Item Code", TEXT, REPORTS),
    Field("sku_name", "SKU", TEXT, REPORTS),
    Field("quantity", "Requested Quantity", INTEGER, REPORTS),
    Field("status", "Request Status", TEXT, REPORTS),
    Field("dispatch_date", "Dispatch Date", DATE, REPORTS),
    Field("delivery_date", "Delivery Date", DATE, REPORTS),
    Field("rto_reason", "Rto Reason", TEXT, REPORTS),
    Field("invoice_no", "Invoice #", TEXT, (REP,)),
    Field("docket_no", "Docket Number", TEXT, (REP, AREA)),
    Field("transporter", "Transporter Name", TEXT, (REP, AREA)),
)

DIRECTORY_FIELDS = (
    Field("division_code", "Division Code", INTEGER, (DIVISION,)),
    Field("directory_name", "Division Name", TEXT, (DIVISION,)),
    Field("email", "Email id", TEXT, (DIVISION,)),
)

REQUEST_COLUMNS = tuple(field.name for field in REQUEST_FIELDS)
INTEGER_COLUMNS = tuple(field.name for field in REQUEST_FIELDS if field.kind == INTEGER)
DATE_COLUMNS = tuple(field.name for field in REQUEST_FIELDS if field.kind == DATE)

# Employee code and email columns for each staff role on a request line.
FIELD_STAFF_COLUMNS = {
    REP: ("rep_code", "rep_email"),
    AREA: ("area_mgr_code", "area_mgr_email"),
    ZONE: ("zone_mgr_code", "zone_mgr_email"),
}
ADDRESS_COLUMNS = tuple(address for _, address in FIELD_STAFF_COLUMNS.values())

# Composite key that identifies a line in the change feed and across extracts.
LINE_KEY = ["request_id", "item_code"]

# A line's updates are ordered by event time, regardless of when they arrived in the feed.
UPDATE_ORDER = ["changed_at", "update_id"]

# Delivery outcomes logged by the mail tool.
SENT = "sent"
FAILED = "failed"
BOUNCED = "bounced"


class MissingColumnsError(ValueError):
    """Raised when an input is missing required columns. The message lists all of them."""

    def __init__(self, source: str, missing: Iterable[str]):
        self.missing = sorted(missing)
        super().__init__(f"{source} lacks: {', '.join(self.missing)}")


def get_required_fields(*reports: str) -> tuple[Field, ...]:
    """Return the request fields required by any of ``reports``."""
    if unknown := set(reports) - set(REPORTS):
        raise ValueError(
            f"choose among {', '.join(REPORTS)}, not {', '.join(sorted(unknown))}"
        )
    return tuple(
        field for field in REQUEST_FIELDS if set(field.needed_by) & set(reports)
    )


def require_columns(df: DataFrame, columns: Iterable[str], source: str) -> None:
    """Raise ``MissingColumnsError`` if ``df`` is missing any of ``columns``."""
    missing = set(columns) - set(df.columns)
    if missing:
        raise MissingColumnsError(source, missing)


def require_report_columns(
    lines: DataFrame, *reports: str, also: Iterable[str] = ()
) -> None:
    """Validate that ``lines`` has the columns required by ``reports``, plus ``also``, before any output is written."""
    required_cols = [field.name for field in get_required_fields(*reports)]
    require_columns(
        lines, ["row_id", *required_cols, *also], "the table of request lines"
    )
