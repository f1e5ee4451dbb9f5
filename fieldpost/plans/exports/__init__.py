"""Jobs that export request lines or messages as files for downstream tools."""

from fieldpost.plans.exports.division_csv import division_csv_export
from fieldpost.plans.exports.mail import (
    area_mail_files,
    division_mail_files,
    export_run_as_mail,
    rep_mail_files,
)
from fieldpost.plans.exports.workbooks import (
    area_workbook_export,
    division_workbook_export,
    workbook_sheet_layout,
)

__all__ = [
    "area_mail_files",
    "area_workbook_export",
    "division_csv_export",
    "division_mail_files",
    "division_workbook_export",
    "export_run_as_mail",
    "rep_mail_files",
    "workbook_sheet_layout",
]
