"""Pilot runs restricted to allowlisted reps, area managers, zones or divisions."""

from __future__ import annotations

from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import bool_or, coalesce, col, count, lit, struct, when

from fieldpost.functions.mail import is_usable_address, address_or_null
from fieldpost.functions.text import key_to_text
from fieldpost.operators.filters import filter_present
from fieldpost.operators.reshape import fan_out
from fieldpost.operators.routing import route_by_directory
from fieldpost.operators.skew import HotGroups, broadcast_if_small, salted_join
from fieldpost.plans.reports.area import publish_area_packet
from fieldpost.plans.reports.division import publish_division_packet
from fieldpost.plans.reports.messages import MessageTemplate
from fieldpost.plans.reports.recipients import has_summary_keys
from fieldpost.plans.reports.rep import publish_rep_digest
from fieldpost.schema import AREA, DIVISION, REP, ZONE
from fieldpost.settings import Run
from fieldpost.sources.tables import read_lines, read_table
from fieldpost.storage import publish_table

# The request line column used as the join key for each allowlist.
ALLOWLIST_COLUMNS = {
    REP: "rep_code",
    AREA: "area_mgr_code",
    ZONE: "zone_mgr_code",
    DIVISION: "division_code",
}


def pilot_run(spark: SparkSession, tables: str, run: Run = Run()) -> DataFrame:
    """Publish a list of the messages that each allowlist would produce, without writing to the live outbox."""
    allowlists = read_table(spark, tables, "pilot_list")
    directory = read_table(spark, tables, "division_directory")
    messages = list_pilot_messages(read_lines(spark, tables), allowlists, directory)
    return publish_table(
        messages,
        f"{run.placed(spark).out}/pilot_messages/as_of={run.as_of.isoformat()}",
    )


def pilot_report(
    spark: SparkSession, tables: str, run: Run = Run(), list_name: str = ZONE
) -> DataFrame:
    """Publish the full report for one allowlist, with bodies and workbooks, under ``pilots`` in the output folder."""
    pilot_config = replace(run, out=f"{run.placed(spark).out}/pilots/{list_name}")
    report = AREA if list_name == ZONE else list_name
    lines = filter_pilot_lines(
        read_lines(spark, tables), read_table(spark, tables, "pilot_list"), list_name
    )
    template = MessageTemplate.load(
        read_table(spark, tables, "report_templates"), report
    )
    if report == REP:
        messages = publish_rep_digest(lines, template, pilot_config)
    elif report == AREA:
        messages = publish_area_packet(lines, template, pilot_config)
    else:
        directory = read_table(spark, tables, "division_directory")
        cc_rules = read_table(spark, tables, "cc_rules")
        messages = publish_division_packet(
            lines, directory, cc_rules, template, pilot_config
        )
    return messages.drop("attachments")


def filter_pilot_lines(
    lines: DataFrame, allowlists: DataFrame, list_name: str
) -> DataFrame:
    """Filter ``lines`` by the named allowlist. The result is valid input for any report."""
    join_key = ALLOWLIST_COLUMNS[list_name]
    allowed_codes = (
        _entries(allowlists)
        .filter(col("list_name") == list_name)
        .select(col("listed").alias(join_key))
    )
    return salted_join(
        lines, allowed_codes, HotGroups(lines, [join_key]), ["row_id"], "left_semi"
    )


def list_pilot_messages(
    lines: DataFrame, allowlists: DataFrame, directory: DataFrame
) -> DataFrame:
    """Return one row per allowlist and message. An allowlisted zone expands to the area messages for its lines."""
    addressable_area_code = when(
        is_usable_address("area_mgr_email"), col("area_mgr_code")
    )
    columns_by_list = {
        REP: ["rep_code", address_or_null("rep_email"), lit(True)],
        AREA: [addressable_area_code, "area_mgr_email", lit(True)],
        ZONE: [addressable_area_code, "area_mgr_email", lit(True)],
        DIVISION: ["division_code", lit(None), has_summary_keys()],
    }
    variants = {
        name: [ALLOWLIST_COLUMNS[name], *columns]
        for name, columns in columns_by_list.items()
    }
    candidates = fan_out(
        lines,
        "list_name",
        ["listed", "code", "address", "reported"],
        variants,
        ["row_id", "request_id"],
    )
    candidates = filter_present(candidates, "listed", "code")
    hot_groups = HotGroups(candidates, ["list_name", "listed"])
    groups = (
        salted_join(
            candidates, _entries(allowlists), hot_groups, ["row_id"], "left_semi"
        )
        .groupBy("list_name", "code", "request_id")
        .agg(
            F.min(struct("row_id", "address")).alias("first"),
            bool_or("reported").alias("reported"),
            count("*").alias("n_rows"),
        )
        .groupBy("list_name", "code")
        .agg(
            F.min("first")["address"].alias("address"),
            bool_or("reported").alias("reported"),
            F.sum("n_rows").alias("n_rows"),
            count("request_id").alias("n_requests"),
        )
        .filter("reported")
        .withColumn("division_code", when(col("list_name") == DIVISION, col("code")))
    )
    return route_by_directory(groups, directory, "division_code").select(
        "list_name",
        key_to_text("code").alias("group_key"),
        coalesce("address", "to_addr").alias("to_addr"),
        "n_rows",
        "n_requests",
    )


def _entries(allowlists: DataFrame) -> DataFrame:
    allowed_code = when(col("list_name") == DIVISION, col("division_code")).otherwise(
        col("emp_code")
    )
    return broadcast_if_small(
        allowlists.select("list_name", allowed_code.alias("listed")).distinct()
    )
