"""Streaming jobs that incrementally update tables as status changes and extracts arrive."""

from fieldpost.streaming.alerts import stream_return_alerts
from fieldpost.streaming.bundles import stream_rep_update_batches
from fieldpost.streaming.daily_counts import stream_daily_status_counts
from fieldpost.streaming.extracts import stream_extract_ingest
from fieldpost.streaming.line_status import stream_latest_line_status
from fieldpost.streaming.stalled import stream_stalled_shipments
from fieldpost.streaming.summary import stream_division_summary

__all__ = [
    "stream_daily_status_counts",
    "stream_division_summary",
    "stream_extract_ingest",
    "stream_latest_line_status",
    "stream_rep_update_batches",
    "stream_return_alerts",
    "stream_stalled_shipments",
]
