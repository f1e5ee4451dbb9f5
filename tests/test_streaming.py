"""Test that streaming results are independent of batch size, arrival order and restarts."""

import random
import shutil
from collections import Counter
from dataclasses import replace
from datetime import datetime, timedelta
from itertools import batched
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from fieldpost import streaming
from fieldpost.definitions import load_sql_definition
from fieldpost.schema import get_required_fields
from fieldpost.streaming.job import FEED_SCHEMA, StreamJob, read_feed_stream
from fieldpost.streaming.line_status import LineStatusStream
from tests.delivered_files import parse_csv, parse_delivered_lines, write_landing_files
from tests.support import (
    make_arrow_table,
    assert_matches_sql,
    collect_sorted_rows,
    count_shuffled_rows,
    read_table_rows,
)

FEED_JOBS = [name for name in streaming.__all__ if name != "stream_extract_ingest"]
START = datetime(2025, 1, 1)


class FeedSimulator:
    """Simulate a change feed by appending one Parquet file at a time to the status_updates table."""

    def __init__(self, folder):
        self.tables = str(folder)
        self._files = Path(folder, "status_updates.parquet")
        self._files.mkdir(parents=True)

    def receive(self, *updates):
        filename = f"{len(list(self._files.iterdir()))}.parquet"
        pq.write_table(make_arrow_table(FEED_SCHEMA, updates), self._files / filename)
        return self.tables


@pytest.fixture
def feed(tmp_path):
    return FeedSimulator(tmp_path / "tables")


def update(update_id, offset_minutes, status, request_id="R", division_code=1):
    timestamp = START + timedelta(minutes=offset_minutes)
    return (
        update_id,
        request_id,
        "I",
        1,
        division_code,
        status,
        None,
        None,
        None,
        timestamp,
        timestamp,
    )


def fail_before_commit(monkeypatch, run_job):
    """Fail the job after it writes a batch but before the commit, forcing Spark to replay the batch."""
    with monkeypatch.context() as patch, pytest.raises(
        Exception, match="stopped on purpose"
    ):
        for job_class in StreamJob.__subclasses__():

            def apply_then_fail(
                self, batch_df, batch_id, original_apply=job_class.apply
            ):
                original_apply(self, batch_df, batch_id)
                raise ConnectionError("stopped on purpose")

            patch.setattr(job_class, "apply", apply_then_fail)
        run_job()


@pytest.mark.parametrize("name", FEED_JOBS)
def test_incremental_result_matches_batch_sql_after_crash_recovery(
    spark, awkward_tables, feed, run, monkeypatch, name
):
    job = getattr(streaming, name)
    rng = random.Random(name)
    shutil.copy(f"{awkward_tables}/staff_roster.parquet", feed.tables)
    updates = read_table_rows(awkward_tables, "status_updates")
    out_of_order_updates = sorted(
        updates, key=lambda row: row["changed_at"] + timedelta(rng.gauss(0, 6))
    )
    first_batch, second_batch, third_batch = batched(
        out_of_order_updates, len(updates) // 3 + 1
    )
    job(spark, feed.receive(*first_batch), run)
    fail_before_commit(
        monkeypatch, lambda: job(spark, feed.receive(*second_batch), run)
    )
    assert_matches_sql(
        job(spark, feed.receive(*third_batch, *first_batch[:20]), run),
        awkward_tables,
        load_sql_definition(name),
    )


def test_late_update_does_not_overwrite_newer_status_in_running_stream(
    spark, feed, run
):
    stream = LineStatusStream(spark, replace(run, every="1 second"))
    query = stream.start(
        read_feed_stream(spark, feed.receive(update(1, 60, "Delivered")))
    )
    try:
        query.processAllAvailable()
        feed.receive(update(2, 0, "On hold"), update(3, 0, "On hold", "S"))
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_rows(stream.result(), "request_id", "status") == [
        ("R", "Delivered"),
        ("S", "On hold"),
    ]


def test_summary_retracts_old_counts_when_request_changes_status_and_division(
    spark, feed, run
):
    def get_summary_after(change):
        summary_df = streaming.stream_division_summary(spark, feed.receive(change), run)
        return collect_sorted_rows(
            summary_df, "division_code", "n_in_transit", "n_delivered"
        )

    assert get_summary_after(update(1, 0, "Dispatched & In Transit")) == [(1, 1, 0)]
    assert get_summary_after(update(2, 1, "Delivered", division_code=2)) == [(2, 0, 1)]


def test_stall_fires_on_event_time_and_is_retracted_by_late_arriving_close(
    spark, feed, run
):
    def get_stalled_requests_after(*changes):
        return collect_sorted_rows(
            streaming.stream_stalled_shipments(spark, feed.receive(*changes), run),
            "request_id",
        )

    deadline = 240 * 60
    assert (
        get_stalled_requests_after(
            update(1, 0, "Dispatched & In Transit"), update(2, deadline, None, "other")
        )
        == []
    )
    assert get_stalled_requests_after(update(3, deadline + 1, None, "other")) == [
        ("R",)
    ]
    assert get_stalled_requests_after(update(4, deadline, "Return")) == []


def test_late_update_merges_adjacent_sessions(spark, feed, run):
    def get_session_sizes_after(*minute_offsets):
        tables = feed.receive(
            *(update(offset, offset, None) for offset in minute_offsets)
        )
        return [
            size
            for _, size in collect_sorted_rows(
                streaming.stream_rep_update_batches(spark, tables, run),
                "first_at",
                "n_updates",
            )
        ]

    assert get_session_sizes_after(0, 60, 180, 240, 301) == [2, 2, 1]
    assert get_session_sizes_after(120) == [5, 1]


def test_ingest_deduplicates_extracts_regardless_of_name_and_arrival_order(
    spark, any_tables, tmp_path, run, monkeypatch
):
    files = sorted(
        read_table_rows(any_tables, "request_csv_files"),
        key=lambda file: -file["file_id"],
    )
    required_fields = get_required_fields("division")
    delivery_counts = Counter(file["content"] for file in files)
    expected = []
    for content, file in {file["content"]: file for file in files}.items():
        header, records = parse_csv(content)
        lines, is_accepted = parse_delivered_lines([file], required_fields), all(
            field.header in header for field in required_fields
        )
        request_ids = {line["request_id"] for line in lines} - {None}
        n_malformed = sum(
            is_accepted and len(record) != len(header) for _, record in records
        )
        expected.append(
            (
                file["file_id"],
                delivery_counts[content],
                is_accepted,
                len(lines),
                len(request_ids),
                n_malformed,
            )
        )

    def ingest(new_files):
        return streaming.stream_extract_ingest(
            spark, write_landing_files(new_files, tmp_path / "in"), run
        )

    ingest(files[:3])
    fail_before_commit(monkeypatch, lambda: ingest(files[3:6]))
    assert collect_sorted_rows(ingest(files[6:])) == sorted(expected)


def test_empty_file_in_its_own_batch_is_recorded_as_rejected(spark, tmp_path, run):
    for file_id in (1, 2):
        folder = write_landing_files(
            [{"file_id": file_id, "content": ""}], tmp_path / "in"
        )
        assert collect_sorted_rows(
            streaming.stream_extract_ingest(spark, folder, run)
        ) == [(1, file_id, False, 0, 0, 0)]


@pytest.mark.parametrize("name", FEED_JOBS)
def test_small_batch_shuffle_size_does_not_scale_with_history(
    spark, awkward_tables, feed, run, set_conf, name
):
    set_conf("spark.sql.autoBroadcastJoinThreshold", -1)
    shutil.copy(f"{awkward_tables}/staff_roster.parquet", feed.tables)

    def process_batch(ids, minutes=0):
        statuses = ["Dispatched & In Transit", "Return"]
        updates = (
            update(id, minutes, statuses[id % 2], f"R{id % 10}-{id}", id % 3)
            for id in ids
        )
        getattr(streaming, name)(spark, feed.receive(*updates), run)

    process_batch(range(1_000))
    baseline_shuffled_rows = count_shuffled_rows(
        spark, lambda: process_batch(range(20_000, 20_010), minutes=500)
    )
    process_batch(range(1_000, 10_000))
    assert (
        0
        < count_shuffled_rows(
            spark, lambda: process_batch(range(20_010, 20_020), minutes=1_000)
        )
        <= 1.3 * baseline_shuffled_rows
    )


def test_stream_uses_rocksdb_state_store(spark, feed, run, out):
    streaming.stream_latest_line_status(
        spark, feed.receive(update(1, 0, "Delivered")), run
    )
    assert (
        "RocksDBStateStoreProvider"
        in (out / "streams/line_status/checkpoint/offsets/0").read_text()
    )
