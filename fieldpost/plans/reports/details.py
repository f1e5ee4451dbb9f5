"""Column selection, headings and display formatting for the request lines in each report."""

from __future__ import annotations

from collections.abc import Iterable, Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col

from fieldpost.functions.dates import DATE_FORMATS, format_date, parse_date
from fieldpost.functions.text import fill_placeholder
from fieldpost.schema import DATE_COLUMNS

# Column names mapped to the headings that recipients expect, in display order.
REP_TABLE_HEADINGS = {
    "affiliate": "Affiliate",
    "request_date": "Requested Date",
    "request_id": "Request ID",
    "doctor_code": "Doctor Code",
    "doctor_alt_code": "SAP Customer Code",
    "doctor_name": "Doctor Name",
    "item_code": "Item Code",
    "sku_name": "SKU Name",
    "quantity": "Requested Quantity",
    "docket_no": "Docket Number",
    "transporter": "Transporter Name",
    "dispatch_date": "Dispatch Date",
    "delivery_date": "Delivery Date",
    "status": "Request Status",
    "rto_reason": "Rto Reason",
}
DIVISION_SHEET_HEADINGS = {
    "affiliate": "AFFILIATE",
    "division_code": "TBM Division",
    "rep_hq": "TBM HQ",
    "rep_name": "TBM Name",
    "request_date": "Requested_Date",
    "request_month": "Month",
    "request_id": "Request_ID",
    "doctor_code": "Doctor_Code",
    "doctor_alt_code": "SAP_Customer_Code",
    "doctor_name": "Doctor_Name",
    "item_code": "Item_Code",
    "sku_name": "SKU_Name",
    "quantity": "Requested_Quantity",
    "status": "Request_Status",
    "dispatch_date": "Dispatch Date",
    "delivery_date": "Delivery Date",
    "rto_reason": "Rto Reason",
}
AREA_SHEET_HEADINGS = {
    **DIVISION_SHEET_HEADINGS,
    "docket_no": "Docket Number",
    "transporter": "Transporter Name",
}

# Empty values in these columns are displayed as a dash. In other columns they are left blank.
DIVISION_DASH_FILL_COLUMNS = ("dispatch_date", "delivery_date")
AREA_DASH_FILL_COLUMNS = (
    *DIVISION_DASH_FILL_COLUMNS,
    "rto_reason",
    "docket_no",
    "transporter",
)
REP_DASH_FILL_COLUMNS = (*AREA_DASH_FILL_COLUMNS, "invoice_no")


@dataclass(frozen=True)
class DetailLayout:
    """Display layout for request lines: the column headings and the columns to fill with a dash when empty."""

    headings: Mapping[str, str]
    dashed: Sequence[str]

    def cells(self, lines: DataFrame, date_formats: Sequence[str]) -> dict[str, Column]:
        """Map each heading to its formatted column expression."""
        return dict(
            zip(self.headings.values(), self.shown(lines, self.headings, date_formats))
        )

    def shown(
        self, lines: DataFrame, column_names: Iterable[str], date_formats: Sequence[str]
    ) -> list[Column]:
        """Format the given columns of ``lines`` for display. Date columns may be raw strings or parsed dates."""
        dtypes, exprs = dict(lines.dtypes), []
        for name in dict.fromkeys(column_names):
            expr = col(name)
            if name in DATE_COLUMNS:
                expr = format_date(
                    parse_date(expr, date_formats) if dtypes[name] == "string" else expr
                ).alias(name)
            exprs.append(
                fill_placeholder(expr).alias(name) if name in self.dashed else expr
            )
        return exprs


REP_DETAIL = DetailLayout(REP_TABLE_HEADINGS, REP_DASH_FILL_COLUMNS)
AREA_DETAIL = DetailLayout(AREA_SHEET_HEADINGS, AREA_DASH_FILL_COLUMNS)
DIVISION_DETAIL = DetailLayout(DIVISION_SHEET_HEADINGS, DIVISION_DASH_FILL_COLUMNS)


def project_rep_detail(
    lines: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Select and format the rep digest columns, plus the invoice number for templates that use it."""
    return lines.select(
        "row_id",
        "rep_code",
        *REP_DETAIL.shown(lines, [*REP_TABLE_HEADINGS, "invoice_no"], date_formats),
    )


def project_area_detail(
    lines: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Select and format the area manager workbook columns."""
    return lines.select(
        "row_id",
        "area_mgr_code",
        *AREA_DETAIL.shown(lines, AREA_SHEET_HEADINGS, date_formats),
    )


def project_division_detail(
    lines: DataFrame, date_formats: Sequence[str] = DATE_FORMATS
) -> DataFrame:
    """Select and format the division workbook columns."""
    return lines.select(
        "row_id", *DIVISION_DETAIL.shown(lines, DIVISION_SHEET_HEADINGS, date_formats)
    )
