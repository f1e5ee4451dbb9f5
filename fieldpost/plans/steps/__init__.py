"""Report steps exposed as standalone jobs, for inspecting how each one transforms the master table."""

from fieldpost.plans.steps.addressing import (
    area_attachment_paths,
    area_outbox_entries,
    division_addresses,
    division_copies,
    division_routes,
    division_subjects,
    rep_bodies,
)
from fieldpost.plans.steps.bursting import (
    division_sheet_layouts,
    division_workbook_list,
    first_rep_lines,
    ordered_area_groups,
    rep_item_lists,
    rep_tables,
)
from fieldpost.plans.steps.counting import (
    affiliate_subtotals,
    division_measures,
    labelled_summary,
    ordered_participation,
    participation_counts,
    request_class_counts,
    summary_with_subtotals,
)
from fieldpost.plans.steps.selection import (
    addressable_area_lines,
    area_detail,
    dispatched_lines,
    division_detail,
    open_lines,
    rep_detail,
    reported_division_lines,
)
from fieldpost.plans.steps.values import (
    area_keys,
    copy_addresses,
    dashed_values,
    displayed_dates,
    parsed_dates,
)

__all__ = [
    "addressable_area_lines",
    "affiliate_subtotals",
    "area_attachment_paths",
    "area_detail",
    "area_keys",
    "area_outbox_entries",
    "copy_addresses",
    "dashed_values",
    "dispatched_lines",
    "displayed_dates",
    "division_addresses",
    "division_copies",
    "division_detail",
    "division_measures",
    "division_routes",
    "division_sheet_layouts",
    "division_subjects",
    "division_workbook_list",
    "first_rep_lines",
    "labelled_summary",
    "open_lines",
    "ordered_area_groups",
    "ordered_participation",
    "parsed_dates",
    "participation_counts",
    "rep_bodies",
    "rep_detail",
    "rep_item_lists",
    "rep_tables",
    "reported_division_lines",
    "request_class_counts",
    "summary_with_subtotals",
]
