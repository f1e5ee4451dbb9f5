"""Predicates and derived columns for request lines. Statuses and return reasons use exact string matching."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql.functions import coalesce, col, greatest, lit, trim, upper

# Status values exactly as they appear in the source system.
RAISED = "Request Raised"
PENDING = "Action pending / In Process"
ON_HOLD = "On hold"
OUT_OF_STOCK = "Out of stock"
IN_TRANSIT = "Dispatched & In Transit"
DELIVERED = "Delivered"
RETURNED = "Return"
CANCELLED = "Cancelled"

WAITING_STATUSES = (RAISED, PENDING, ON_HOLD)
UNDISPATCHED_STATUSES = (*WAITING_STATUSES, OUT_OF_STOCK)
OPEN_STATUSES = (*UNDISPATCHED_STATUSES, IN_TRANSIT)
KNOWN_STATUSES = (*OPEN_STATUSES, DELIVERED, RETURNED, CANCELLED)

# Return reasons exactly as they appear in the source system, including the leading space.
BAD_ADDRESS = " - Incomplete Address"
UNREACHABLE = " - Dr. Non contactable"
REFUSED = " - Doctor refused to accept"

COUNTED_REASONS = (BAD_ADDRESS, UNREACHABLE, REFUSED)


def has_status(*statuses: str) -> Column:
    """Return true if the line has one of the given statuses. Never null."""
    return coalesce(col("status").isin(*statuses), lit(False))


def has_reason(*reasons: str) -> Column:
    """Return true if the line has one of the given return reasons, regardless of status. Never null."""
    return coalesce(col("rto_reason").isin(*reasons), lit(False))


def is_dispatched() -> Column:
    """Return true for any non-null, non-waiting status, including cancelled, out-of-stock and misspelt ones."""
    return col("status").isNotNull() & ~has_status(*WAITING_STATUSES)


def reason_predicates() -> dict[str, Column]:
    """Return the predicates for the three return-reason measures, keyed by measure name."""
    return {
        "n_bad_address": has_reason(BAD_ADDRESS),
        "n_unreachable": has_reason(UNREACHABLE),
        "n_refused": has_reason(REFUSED),
    }


def request_predicates() -> dict[str, Column]:
    """Return the predicates for the nine status and return-reason measures, in report order."""
    return {
        "n_dispatched": is_dispatched(),
        "n_pending": has_status(PENDING),
        "n_in_transit": has_status(IN_TRANSIT),
        "n_out_of_stock": has_status(OUT_OF_STOCK),
        "n_delivered": has_status(DELIVERED),
        "n_returned": has_status(RETURNED),
        **reason_predicates(),
    }


def positive_units() -> Column:
    """Return the line's quantity, or 0 if it is null or negative."""
    return greatest(col("quantity"), lit(0))


def carrier_name() -> Column:
    """Return the line's normalized carrier name: trimmed and uppercased."""
    return upper(trim("transporter"))
