"""Jobs that load, validate, reconcile and merge incoming extracts."""

from fieldpost.plans.ingest.headers import extract_header_check
from fieldpost.plans.ingest.merging import merge_extract_into_master
from fieldpost.plans.ingest.reconciliation import extract_reconciliation

__all__ = [
    "extract_header_check",
    "extract_reconciliation",
    "merge_extract_into_master",
]
