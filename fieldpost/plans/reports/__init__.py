"""Status reports and the jobs that run, resume and pilot them."""

from fieldpost.plans.reports.area import area_packet, area_packet_from_workbooks
from fieldpost.plans.reports.custom import (
    custom_template_reports,
    page_template_reports,
)
from fieldpost.plans.reports.dispatch import message_send_order, resume_unsent_messages
from fieldpost.plans.reports.division import division_packet, division_packet_from_csv
from fieldpost.plans.reports.overdue import overdue_escalation_digest
from fieldpost.plans.reports.pilot import pilot_report, pilot_run
from fieldpost.plans.reports.rep import rep_digest, rep_digest_from_workbooks
from fieldpost.plans.reports.runs import run_all_reports
from fieldpost.plans.reports.summary import division_summary
from fieldpost.plans.reports.zone import zone_packet

__all__ = [
    "area_packet",
    "area_packet_from_workbooks",
    "custom_template_reports",
    "division_packet",
    "division_packet_from_csv",
    "division_summary",
    "message_send_order",
    "overdue_escalation_digest",
    "page_template_reports",
    "pilot_report",
    "pilot_run",
    "rep_digest",
    "rep_digest_from_workbooks",
    "resume_unsent_messages",
    "run_all_reports",
    "zone_packet",
]
