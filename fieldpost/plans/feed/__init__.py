"""Batch jobs that process the status change feed."""

from fieldpost.plans.feed.changes import rep_change_digest
from fieldpost.plans.feed.history import status_history, status_transition_times
from fieldpost.plans.feed.refresh import refresh_and_report
from fieldpost.plans.feed.restatement import status_at_run_dates
from fieldpost.plans.feed.upsert import upsert_status_updates

__all__ = [
    "refresh_and_report",
    "rep_change_digest",
    "status_at_run_dates",
    "status_history",
    "status_transition_times",
    "upsert_status_updates",
]
