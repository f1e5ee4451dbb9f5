"""Resolve each report's recipients and the request lines that their messages cover.

Reports, audits and rerun tools all build on these DataFrames, which keeps them consistent.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, lit, min_by, when

from fieldpost.functions.mail import address_or_null
from fieldpost.functions.text import key_to_text
from fieldpost.operators.filters import filter_present, filter_valid_recipient
from fieldpost.operators.groups import first_row_per_group
from fieldpost.operators.routing import NO_RECIPIENT, route_by_directory, route_cc_rules
from fieldpost.sinks.outbox import DRAFT, HOLD, SEND


def with_disposition(recipients: DataFrame) -> DataFrame:
    """Add ``disposition`` and ``hold_reason``. Messages with a null ``to_addr`` are held rather than dropped."""
    is_missing_address = col("to_addr").isNull()
    return recipients.withColumns(
        {
            "disposition": when(is_missing_address, HOLD).otherwise(SEND),
            "hold_reason": when(is_missing_address, NO_RECIPIENT),
        }
    )


def rep_address() -> Column:
    """Return an aggregate that takes ``to_addr`` from a rep's first line, even if only later lines have an address."""
    return address_or_null(min_by("rep_email", "row_id")).alias("to_addr")


def get_rep_recipients(lines: DataFrame) -> DataFrame:
    """Return one row per rep, with their address and line count."""
    by_rep = filter_present(lines, "rep_code").groupBy("rep_code")
    return with_disposition(by_rep.agg(rep_address(), count("*").alias("n_rows")))


def filter_addressable_area_lines(lines: DataFrame) -> DataFrame:
    """Keep the lines that have both a code and a usable email address for the area manager."""
    return filter_valid_recipient(
        filter_present(lines, "area_mgr_code"), "area_mgr_email"
    )


def get_area_recipients(lines: DataFrame) -> DataFrame:
    """Return one row per area manager, taking To, CC and the file ``label`` from their first addressable line."""
    columns = ["area_mgr_email", "zone_mgr_email", "area_code"]
    return first_row_per_group(
        filter_addressable_area_lines(lines), ["area_mgr_code"], columns, "row_id"
    ).select(
        "area_mgr_code",
        col("area_mgr_email").alias("to_addr"),
        address_or_null("zone_mgr_email").alias("cc_addr"),
        col("area_code").alias("label"),
        "n_rows",
        lit(SEND).alias("disposition"),
    )


def has_summary_keys() -> Column:
    """Return a predicate for lines with the non-null affiliate and division name that the summary requires."""
    return col("affiliate").isNotNull() & col("division_name").isNotNull()


def get_reported_divisions(lines: DataFrame) -> DataFrame:
    """Return one row per division in the summary, with its first summary row's ``affiliate`` and total line count."""
    affiliate = when(has_summary_keys(), col("affiliate")).alias("affiliate")
    counts_by_affiliate = (
        filter_present(lines, "division_code")
        .groupBy("division_code", affiliate)
        .count()
    )
    divisions = counts_by_affiliate.groupBy("division_code").agg(
        F.min("affiliate").alias("affiliate"), F.sum("count").alias("n_rows")
    )
    return filter_present(divisions, "affiliate")


def get_division_recipients(
    lines: DataFrame, directory: DataFrame, cc_rules: DataFrame
) -> DataFrame:
    """Return one row per reported division, with its addresses and label."""
    return resolve_division_addresses(
        get_reported_divisions(lines), directory, cc_rules
    )


def resolve_division_addresses(
    divisions: DataFrame, directory: DataFrame, cc_rules: DataFrame
) -> DataFrame:
    """Look up addresses and labels in the directory, and CCs by ``affiliate``. Labels default to the division code."""
    routed = route_by_directory(divisions, directory, "division_code")
    return route_cc_rules(routed, cc_rules, "affiliate").select(
        *divisions.drop("affiliate").columns,
        "to_addr",
        "cc_addr",
        coalesce("directory_name", key_to_text("division_code")).alias("label"),
        when(col("hold_reason").isNull(), DRAFT).otherwise(HOLD).alias("disposition"),
        "hold_reason",
    )
