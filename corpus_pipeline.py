"""Build packed training sequences from raw documents: filter, deduplicate, redact, mix and pack.

Each stage takes the session, the previous stage's output, and the table directory. Its result is materialized
to shared storage, so losing an executor recomputes at most part of one stage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import coalesce, col, length, lit

from fieldpost.llm.near_duplicates import drop_near_duplicates
from fieldpost.llm.personal_data import redact_personal_data
from fieldpost.llm.quality import score_quality
from fieldpost.llm.queries import (
    MIN_QUALITY,
    build_packing_manifest,
    train_quality_classifier,
    build_training_mix,
)
from fieldpost.llm.rows import passthrough_struct
from fieldpost.sources.tables import read_table
from fieldpost.storage import materialize


def filter_by_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop rows scored below 0.5 by a quality classifier trained on the labelled documents in ``sf_dir``.

    Null and empty texts get the majority label. If there are no labels, all rows are kept.
    """
    scored = score_quality(
        docs.select(passthrough_struct(docs), "text"),
        train_quality_classifier(spark, sf_dir),
    )
    return scored.filter(col("score") >= MIN_QUALITY).select("row.*")


def deduplicate_documents(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the row with the smallest id in each near-duplicate cluster. Null and blank texts form one cluster."""
    return drop_near_duplicates(docs)


def redact_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Replace PII with placeholders and adjust ``n_chars`` by the length change. Rows without PII are unchanged."""
    redacted = redact_personal_data(docs.select(passthrough_struct(docs), "text"))
    n_chars = col("row.n_chars") + coalesce(length("text") - length("row.text"), lit(0))
    row = col("row").withField("text", col("text")).withField("n_chars", n_chars)
    return redacted.select(row.alias("row")).select("row.*")


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Sample each row zero to two times for the training mix, in training order. Texts without words are dropped."""
    return build_training_mix(
        docs.select(passthrough_struct(docs), "doc_id", "text", "source")
    ).select("row.*")


def pack_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return each chunk's position in the training sequences. Upsampled documents are packed once per occurrence."""
    return build_packing_manifest(docs)


STAGES = [
    ("quality", filter_by_quality),
    ("near_duplicates", deduplicate_documents),
    ("personal_data", redact_documents),
    ("mixing", mix_sources),
    ("packing", pack_documents),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``sf_dir``. An empty table produces an empty result."""
    docs = read_table(spark, sf_dir, "documents")
    for _, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir))
    return docs
