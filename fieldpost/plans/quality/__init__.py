"""Jobs that clean, validate and profile the master table."""

from fieldpost.plans.quality.cleaning import clean_request_lines, deduplicate_lines
from fieldpost.plans.quality.profiling import column_profile, date_format_audit
from fieldpost.plans.quality.validation import line_validation

__all__ = [
    "clean_request_lines",
    "column_profile",
    "date_format_audit",
    "deduplicate_lines",
    "line_validation",
]
