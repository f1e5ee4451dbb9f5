"""The twelve measures reported in every status summary."""

from __future__ import annotations

from fieldpost.functions.lines import request_predicates
from fieldpost.operators.counts import Measure

PARTICIPATION_MEASURES = {
    "n_reps": "rep_code",
    "n_doctors": "doctor_code",
    "n_raised": "request_id",
}

# Column heading for each measure, in report order.
MEASURE_HEADINGS = {
    "n_reps": "Reps",
    "n_doctors": "Doctors",
    "n_raised": "Raised",
    "n_dispatched": "Dispatched",
    "n_pending": "Pending",
    "n_in_transit": "In transit",
    "n_out_of_stock": "Out of stock",
    "n_delivered": "Delivered",
    "n_returned": "Returned",
    "n_bad_address": "Bad address",
    "n_unreachable": "Unreachable",
    "n_refused": "Refused",
}
MEASURE_NAMES = list(MEASURE_HEADINGS)


def status_measures() -> list[Measure]:
    """Return distinct-count measures for reps, doctors, requests, and requests with a line in each status category."""
    return [
        *(Measure(name, column) for name, column in PARTICIPATION_MEASURES.items()),
        *(
            Measure(name, "request_id", predicate)
            for name, predicate in request_predicates().items()
        ),
    ]
