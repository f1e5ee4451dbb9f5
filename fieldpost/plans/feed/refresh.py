"""Recurring job that refreshes the master table and generates all reports from it."""

from __future__ import annotations

from datetime import timedelta
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, isnull, lit, struct, when

from fieldpost.concurrency import run_concurrently
from fieldpost.operators.ordering import number_groups
from fieldpost.operators.skew import split_by_bloom_filter
from fieldpost.plans.feed.upsert import apply_updates, filter_updates_since
from fieldpost.plans.ingest.merging import merge_lines, find_skipped_records
from fieldpost.plans.reports.messages import publish_quarantine
from fieldpost.plans.reports.runs import build_report_publishers
from fieldpost.schema import (
    DIVISION,
    LINE_KEY,
    REPORTS,
    REQUEST_COLUMNS,
    REQUEST_FIELDS,
    get_required_fields,
    require_report_columns,
)
from fieldpost.settings import Run
from fieldpost.sinks.outbox import DISPLAY_COLUMNS
from fieldpost.sources.csv_files import scan_csv_extracts
from fieldpost.sources.tables import table_path, with_parsed_dates
from fieldpost.storage import materialize, pack_small_files, publish_table

_FEED_DATES = ("dispatch_date", "delivery_date")


def refresh_and_report(
    spark: SparkSession,
    extracts: str,
    tables: str,
    run: Run = Run(),
    master: str | None = None,
    feed: str | None = None,
    export_age_days: int = 7,
) -> DataFrame:
    """Refresh the master table from new CSV extracts and the change feed, then generate all three reports.

    The ``master`` and ``feed`` paths default to the tables under ``tables``. The master is treated as a snapshot taken
    at the end of the day ``export_age_days`` before the run date. It is not modified: the new table is written to
    ``refreshed`` in the output folder. Every output is fully overwritten, so an interrupted job is safe to rerun.
    Returns the messages of all reports.
    """
    run = run.placed(spark).for_workbooks()
    lines = spark.read.parquet(master or table_path(tables, "request_lines"))
    updates = spark.read.parquet(feed or table_path(tables, "status_updates"))
    require_report_columns(lines, also=REQUEST_COLUMNS)
    publishers = build_report_publishers(spark, tables, REPORTS)

    # Pack small files into fewer tasks: each task writes its own files, and every later step opens them all.
    with pack_small_files(spark):
        parsed_extracts = scan_csv_extracts(
            spark, extracts, REQUEST_FIELDS, get_required_fields(DIVISION)
        )
    publish_quarantine(find_skipped_records(parsed_extracts), "refresh", run)
    refreshed = refresh_lines(
        lines, parsed_extracts.lines(), updates, run, export_age_days
    )
    published = publish_table(
        refreshed, table_path(f"{run.out}/refreshed", "request_lines")
    )
    reports = run_concurrently(
        spark,
        *(partial(publish, published, run=run) for publish in publishers.values()),
    )
    return reduce(DataFrame.unionByName, reports).select(*DISPLAY_COLUMNS)


def refresh_lines(
    master: DataFrame, extract: DataFrame, updates: DataFrame, run: Run, age_days: int
) -> DataFrame:
    """Merge the extract into the master and apply the updates. Dates changed by the feed become ISO strings.

    Retained lines keep their ``row_id``, so they need no sort. New IDs are assigned to extract lines in delivery
    order, and then to lines found only in the feed, ordered by request and item.

    Only lines whose keys may appear in the extract or the feed, according to a Bloom filter, are merged and updated.
    The rest pass through unchanged.
    """
    since = run.as_of - timedelta(age_days - 1)
    recent_updates = materialize(filter_updates_since(updates, since))
    incoming_keys = extract.select(*LINE_KEY).union(recent_updates.select(*LINE_KEY))
    candidates, unaffected = split_by_bloom_filter(
        master.select("row_id", *REQUEST_COLUMNS), incoming_keys
    )

    merged = materialize(merge_lines(materialize(candidates), extract).drop("action"))
    parsed = with_parsed_dates(
        merged.withColumn("written", struct("request_date", *_FEED_DATES)),
        run.date_formats,
    )
    with_original_dates = parsed.withColumn("read", struct(*_FEED_DATES))
    updated = apply_updates(
        with_original_dates, recent_updates, since, spread_by=["origin_id", "record_no"]
    )
    date_strings = {"request_date": col("written.request_date")}
    for name in _FEED_DATES:
        is_unchanged = col(name).eqNullSafe(col("read")[name])
        date_strings[name] = when(is_unchanged, col("written")[name]).otherwise(
            col(name).cast("string")
        )
    current = updated.withColumns(date_strings).select(
        "origin", "origin_id", "record_no", *REQUEST_COLUMNS
    )

    is_retained = col("origin").eqNullSafe("master")
    added = current.filter(~is_retained).withColumns(
        {"added": lit(True), "inserted": isnull("origin")}
    )
    numbered = number_groups(
        added, ["added"], ["inserted", "origin_id", "record_no", *LINE_KEY]
    )
    row_id = col("position") + master.agg(coalesce(F.max("row_id"), lit(0))).scalar()
    retained = current.filter(is_retained).select(
        col("origin_id").alias("row_id"), *REQUEST_COLUMNS
    )
    return unaffected.unionByName(retained).unionByName(
        numbered.select(row_id.alias("row_id"), *REQUEST_COLUMNS)
    )
