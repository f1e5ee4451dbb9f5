"""Queries that run each operator with production settings on a directory of tables and select auditable columns."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    concat_ws,
    crc32,
    floor,
    length,
    lit,
    sha2,
    transform,
    when,
)

from fieldpost.llm.html import (
    extract_main_text,
    fit_extractor,
    label_by_markup,
    labelled_layouts,
)
from fieldpost.llm.lm_scoring import score_documents
from fieldpost.llm.mixing import (
    assign_schedules_round_robin,
    mix_by_curriculum,
    word_count,
)
from fieldpost.llm.near_duplicates import near_duplicate_classes
from fieldpost.llm.packing import tokenize_and_split, pack_pieces
from fieldpost.llm.personal_data import find_personal_data
from fieldpost.llm.quality import QualityModel, fit_quality_model, score_quality
from fieldpost.llm.rows import text_or_empty
from fieldpost.llm.search import approximate_top_k, exact_top_k
from fieldpost.llm.search.tiles import is_finite
from fieldpost.llm.sharding import shard_by_bytes
from fieldpost.sources.tables import read_table
from fieldpost.storage import materialize

# Decaying, constant and ramp-up weight schedules, assigned to sources round-robin. The mean weights are 5, 2 and 1.
CURRICULUM = ((8.0, 5.0, 2.0), (2.0, 2.0), (0.25, 0.75, 2.25))
SHARDS = 24
SEQUENCE_TOKENS = 4096
END_ID = 1
MIN_QUALITY = 0.5
COUNTED_KINDS = ("email", "ip", "card", "phone")


def build_training_mix(
    docs: DataFrame, size: Column | None = None, keep_unused: bool = False
) -> DataFrame:
    """Build a curriculum-ordered mix with 1.5 times the word count of ``docs``, using each document at most twice."""
    schedules = assign_schedules_round_robin(docs, CURRICULUM)
    return mix_by_curriculum(
        docs, schedules, budget=1.5, max_epochs=2, size=size, keep_unused=keep_unused
    )


def build_packing_manifest(docs: DataFrame) -> DataFrame:
    """Pack ``docs`` into 4,096-token sequences and return each piece's position and a checksum of its token ids."""
    pieces_df = tokenize_and_split(docs, SEQUENCE_TOKENS, END_ID)
    return pack_pieces(
        pieces_df.withColumn("ids_crc32", crc32("ids")).drop("ids"), SEQUENCE_TOKENS
    )


def train_quality_classifier(spark: SparkSession, tables_dir: str) -> QualityModel:
    """Fit the quality classifier on two thirds of the labelled documents, holding out the rest for evaluation."""
    train_labels = read_table(spark, tables_dir, "labels").filter(~_in_fold(1, of=3))
    return fit_quality_model(read_table(spark, tables_dir, "documents"), train_labels)


def curriculum_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the number of words sampled from each document, in order of first appearance in the training mix."""
    sizes_df = read_table(spark, tables_dir, "documents").select(
        "doc_id", "source", word_count("text").alias("size")
    )
    mix_df = build_training_mix(materialize(sizes_df), col("size"), keep_unused=True)
    first_epoch = mix_df.filter(coalesce("epoch", lit(0)) == 0)
    n_words = col("size") * col("copies")
    return first_epoch.select(
        "doc_id",
        "size",
        "source_size",
        "target",
        n_words.alias("taken"),
        "source",
        "position",
    )


def histogram_shards(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document a slot in one of 24 byte-balanced shards, with a checksum of its text after sharding."""
    return shard_by_bytes(read_table(spark, tables_dir, "documents"), SHARDS).select(
        "doc_id",
        "size",
        crc32(text_or_empty().cast("binary")).alias("text_crc32"),
        lit("bytes").alias("law"),
        "shard",
        "slot",
        lit(None).cast("int").alias("grown_shard"),
    )


def personal_data_spans(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return all PII spans for each document, plus counts and a digest for the four most common kinds."""
    spans_df = find_personal_data(read_table(spark, tables_dir, "documents"))

    def filter_spans(*kinds: str) -> Column:
        return F.filter("spans", lambda span: span["kind"].isin(*kinds))

    def serialize_spans(spans: Column) -> Column:
        return concat_ws(
            ",",
            transform(
                spans, lambda span: concat_ws(":", span.kind, span.start, span.end)
            ),
        )

    return spans_df.select(
        "doc_id",
        *(
            F.size(filter_spans(kind)).cast("bigint").alias(f"n_{kind}")
            for kind in COUNTED_KINDS
        ),
        sha2(serialize_spans(filter_spans(*COUNTED_KINDS)), 256).alias("base_sha256"),
        serialize_spans(col("spans")).alias("spans"),
    )


def exact_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the exact top 5 neighbours by inner product for every 50th vector, after quantizing to steps of 1/256."""
    quantized = transform(
        "embedding",
        lambda value: when(is_finite(value), floor(value.cast("double") * 256)),
    )
    embeddings_df = read_table(spark, tables_dir, "embeddings").withColumn(
        "embedding", quantized
    )
    return exact_top_k(
        embeddings_df, embeddings_df.filter(col("vec_id") % 50 == 0), k=5
    )


def approximate_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Find the approximate top 20 neighbours by inner product for every 20th vector."""
    embeddings_df = read_table(spark, tables_dir, "embeddings")
    return approximate_top_k(
        embeddings_df, embeddings_df.filter(col("vec_id") % 20 == 0), k=20
    )


def near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Assign each document to a near-duplicate cluster, using 5-word shingles and a similarity threshold of 0.8."""
    return near_duplicate_classes(read_table(spark, tables_dir, "documents"))


def packed_pieces(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return the position of each document piece in the packed training sequences."""
    return build_packing_manifest(read_table(spark, tables_dir, "documents"))


def main_texts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Extract each page's main text with a model fitted on common layouts and crawled pages labelled by markup."""
    pages_df = read_table(spark, tables_dir, "pages")
    model = fit_extractor(
        labelled_layouts(spark).unionByName(label_by_markup(pages_df))
    )
    n_chars = length("text").cast("bigint")
    return extract_main_text(pages_df, model).select(
        "page_id", "url", "text", n_chars.alias("n_chars")
    )


def language_model_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score each document's likelihood under language models trained on six sevenths of the corpus."""
    return score_documents(
        read_table(spark, tables_dir, "documents"), held_out=_in_fold(2, of=7)
    )


def quality_scores(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Return each document's quality score and prediction, and whether it was held out from training."""
    scored_df = score_quality(
        read_table(spark, tables_dir, "documents"),
        train_quality_classifier(spark, tables_dir),
    )
    predicted = (col("score") >= MIN_QUALITY).cast("int")
    return scored_df.select(
        "doc_id",
        _in_fold(1, of=3).alias("held_out"),
        "score",
        predicted.alias("predicted"),
    )


def _in_fold(fold: int, of: int) -> Column:
    """Check whether the CRC32 of ``doc_id`` modulo ``of`` equals ``fold``. Null ids belong to no fold."""
    return (crc32(col("doc_id").cast("string").cast("binary")) % of).eqNullSafe(fold)
