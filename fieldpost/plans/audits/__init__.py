"""Data quality audits that detect missed recipients, misrouted reports and overloaded mailboxes."""

from fieldpost.plans.audits.addresses import (
    bounced_address_list,
    mailbox_load,
    recipient_conflict_audit,
)
from fieldpost.plans.audits.coverage import (
    directory_coverage_audit,
    unreported_lines_audit,
)
from fieldpost.plans.audits.hierarchy import hierarchy_conflict_audit

__all__ = [
    "bounced_address_list",
    "directory_coverage_audit",
    "hierarchy_conflict_audit",
    "mailbox_load",
    "recipient_conflict_audit",
    "unreported_lines_audit",
]
