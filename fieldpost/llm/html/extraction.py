"""Fit the tree model on a bounded sample of labelled pages and apply it to every page without a shuffle."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, col, lit, octet_length, pmod, xxhash64

from fieldpost.llm.batches import slice_batches
from fieldpost.llm.html.dom import Forest
from fieldpost.llm.html.features import marked_as_boilerplate, marked_as_header
from fieldpost.llm.html.tree_model import TreeModel, fit_tree_model
from fieldpost.llm.rows import passthrough_struct, text_or_empty
from fieldpost.llm.tasks import set_default_arrow_batch_size

MAX_TRAINING_PAGE_BYTES = 64 << 10

_SLICE_BYTES = 2 << 20


def extract_main_text(
    pages_df: DataFrame, model: TreeModel, min_probability: float = 0.5
) -> DataFrame:
    """Add or replace ``text`` with the ``html`` blocks whose content probability is at least ``min_probability``.

    Character references are decoded, whitespace within a block is collapsed, and blocks are joined with newlines in
    document order. Pages are parsed in full regardless of length or depth. Null pages, empty pages and pages without
    content yield an empty string. No other column is read, duplicate rows are preserved, and empty input gives empty
    output.
    """
    return _with_extracted_text(
        pages_df, lambda forest: model.content_marginals(forest) >= min_probability
    )


def label_by_markup(pages_df: DataFrame, max_pages: int = 400) -> DataFrame:
    """Sample up to ``max_pages`` unlabelled pages by hash, and label and return those with exactly one ``article``.

    The label is that element's text, excluding any parts whose tags or attributes mark them as boilerplate.
    """

    def get_article_mask(forest: Forest) -> np.ndarray:
        in_boilerplate = forest.within(marked_as_boilerplate(forest))
        is_article = (
            forest.has_tag("article")
            & ~in_boilerplate
            & ~forest.within(marked_as_header(forest))
        )
        return (
            forest.within(is_article)
            & ~in_boilerplate
            & (forest.total_below(is_article)[forest.roots] == 1)[forest.page]
        )

    return _with_extracted_text(
        _sample_pages(pages_df.select("html"), max_pages), get_article_mask
    ).filter(col("text") != "")


def fit_extractor(labelled_df: DataFrame, max_pages: int = 1_000) -> TreeModel:
    """Fit the model on ``html`` pages labelled with their main ``text``, one block per line.

    Up to ``max_pages`` pages of at most 64 kB each are sampled by hash, which bounds the data collected to the driver.
    Rows with a null in either column are ignored.
    """
    sample = _sample_pages(
        labelled_df.select("html", "text").dropna(), max_pages
    ).toArrow()
    if not sample.num_rows:
        raise ValueError(
            "there are no labelled pages to learn from; labelled_layouts provides some"
        )
    forest = Forest(sample["html"].to_pylist())
    content_lines = [set(text.split("\n")) for text in sample["text"].to_pylist()]
    return fit_tree_model(
        forest,
        np.array(
            [
                text in content_lines[page]
                for text, page in zip(forest.texts, forest.page)
            ]
        ),
    )


def _sample_pages(pages_df: DataFrame, max_pages: int) -> DataFrame:
    """Sample pages by hash, pre-filtering each partition so that not many more than ``max_pages`` reach the final task."""
    eligible_df = pages_df.filter(
        octet_length("html").between(1, MAX_TRAINING_PAGE_BYTES)
    )
    num_buckets = max(pages_df.count() // (2 * max_pages), 1)
    sampled_df = eligible_df.filter(
        pmod(xxhash64("html"), lit(num_buckets)) == 0
    ).distinct()
    return sampled_df.orderBy(xxhash64(*pages_df.columns)).limit(max_pages)


def _with_extracted_text(
    pages_df: DataFrame, select_nodes: Callable[[Forest], np.ndarray]
) -> DataFrame:
    @arrow_udf("string")
    def extract_text(html: pa.Array) -> pa.Array:
        texts = [pa.array([], pa.string())]
        for batch in slice_batches(
            [pa.record_batch({"html": html})], "html", _SLICE_BYTES
        ):
            forest = Forest(batch["html"].to_pylist())
            texts.append(pa.array(forest.page_texts(select_nodes(forest)), pa.string()))
        return pa.concat_arrays(texts)

    set_default_arrow_batch_size(pages_df.sparkSession)
    # The UDF is marked non-deterministic only so that a filter on the text does not evaluate it twice.
    text = extract_text.asNondeterministic()(text_or_empty("html"))
    return pages_df.select(
        passthrough_struct(pages_df, ["text"]), text.alias("text")
    ).select("row.*", "text")
