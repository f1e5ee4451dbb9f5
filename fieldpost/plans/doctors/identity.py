"""Entity resolution for doctor codes that refer to the same doctor."""

from __future__ import annotations

from string import ascii_lowercase, ascii_uppercase

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, count, struct, translate

from fieldpost.operators.components import connected_components
from fieldpost.operators.counts import distinct_counts
from fieldpost.operators.filters import filter_not_in, filter_present
from fieldpost.operators.groups import first_row_per_group
from fieldpost.operators.similarity import find_similar_pairs
from fieldpost.operators.skew import HotGroups, salted_join
from fieldpost.sources.tables import read_lines
from fieldpost.storage import materialize

# Placeholder values that the alternative code system uses for unknown doctors.
ALT_CODE_PLACEHOLDERS = ("", "0")


def similar_doctor_names(spark: SparkSession, tables: str) -> DataFrame:
    """Find doctor codes with similar names under the same rep, since duplicate records inflate doctor counts."""
    return fuzzy_match_doctors(read_lines(spark, tables))


def fuzzy_match_doctors(lines: DataFrame) -> DataFrame:
    """Return pairs of codes that share a rep and whose first recorded names are within an edit distance of two.

    The comparison ignores ASCII case, spaces and full stops.
    """
    lines_with_name = filter_present(lines, "doctor_name")
    names = first_row_per_group(
        lines_with_name, ["doctor_code"], ["doctor_name"], "row_id"
    ).select(
        "doctor_code",
        struct("doctor_code", "doctor_name").alias("doctor"),
        translate("doctor_name", ascii_uppercase + " .", ascii_lowercase).alias(
            "compared"
        ),
    )
    doctor_reps = filter_present(lines, "doctor_code", "rep_code").select(
        "doctor_code", "rep_code"
    )
    candidates = salted_join(
        doctor_reps.distinct(),
        names,
        HotGroups(doctor_reps, ["doctor_code"]),
        ["rep_code"],
        "inner",
    )
    pairs = find_similar_pairs(
        candidates.filter(col("compared") != ""), "rep_code", "doctor", "compared"
    )
    return pairs.groupBy(
        col("a.doctor_code").alias("doctor_a"),
        col("b.doctor_code").alias("doctor_b"),
        col("a.doctor_name").alias("name_a"),
        col("b.doctor_name").alias("name_b"),
        "distance",
    ).agg(count("*").alias("n_shared_reps"))


def doctor_identity_clusters(spark: SparkSession, tables: str) -> DataFrame:
    """Cluster doctor codes linked by shared alternative codes, so that each doctor is counted once."""
    return cluster_doctors(read_lines(spark, tables))


def cluster_doctors(lines: DataFrame) -> DataFrame:
    """Return each doctor code with its cluster's master (smallest) code, code count and request count."""
    valid_lines = filter_present(lines, "doctor_code")
    master_lookup = connected_components(_build_alt_code_edges(valid_lines)).toDF(
        "doctor_code", "master_code"
    )
    # A cluster's smallest code has no row in master_lookup, so it defaults to itself as the master code.
    fallback = {"master_code": coalesce("master_code", "doctor_code")}
    resolved = salted_join(
        valid_lines, master_lookup, HotGroups(valid_lines, ["doctor_code"]), ["row_id"]
    ).withColumns(fallback)
    codes = (
        valid_lines.select("doctor_code")
        .distinct()
        .join(master_lookup, "doctor_code", "left")
        .withColumns(fallback)
    )
    count_cols = {"n_codes": "doctor_code", "n_requests": "request_id"}
    cluster_counts = distinct_counts(resolved, ["master_code"], count_cols)
    enriched = salted_join(
        codes,
        cluster_counts,
        HotGroups(master_lookup, ["master_code"]),
        ["doctor_code"],
        "inner",
    )
    return enriched.select("doctor_code", "master_code", *count_cols)


def _build_alt_code_edges(lines: DataFrame) -> DataFrame:
    """Build an edge from each doctor code to the smallest code with the same alternative code.

    This star topology avoids generating all pairs.
    """
    alt_code_lines = filter_not_in(lines, "doctor_alt_code", ALT_CODE_PLACEHOLDERS)
    aliases = materialize(
        alt_code_lines.select(
            "doctor_alt_code", col("doctor_code").alias("node")
        ).distinct()
    )
    min_codes = aliases.groupBy("doctor_alt_code").agg(F.min("node").alias("other"))
    return salted_join(
        aliases, min_codes, HotGroups(aliases, ["doctor_alt_code"]), ["node"], "inner"
    )
