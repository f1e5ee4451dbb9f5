"""Tests for HTML main text extraction. The pages defined here are synthetic."""

import html
import re
from itertools import product

import numpy as np
import pyarrow as pa
import pytest

from fieldpost.llm.html import (
    extract_main_text,
    fit_extractor,
    label_by_markup,
    labelled_layouts,
)
from fieldpost.llm.html.dom import Forest
from fieldpost.llm.html.features import node_features
from fieldpost.llm.html.tree_model import TreeModel
from fieldpost.llm.queries import main_texts
from tests.llm.support import with_conflicting_columns
from tests.support import collect_sorted_rows, read_table_rows

FIRST = "The river rose by two metres overnight. " * 6 + "So it did."
SECOND = "Crews worked until dawn. " * 8 + "Done."
READER_COMMENT = (
    "I have lived here for thirty years and never saw the like of it. " * 12
)
BODY = f"<h1>Flood</h1><p>{FIRST}<p>{SECOND}</p>"
LINKS = "<a href=/>Home</a> <a href=/n>News</a> <a href=/s>Sport</a>"
LAYOUTS = [
    f"<header><h1>Daily</h1><nav>{LINKS}</nav></header><main><article>{BODY}<aside>{READER_COMMENT}</aside></article>"
    f"<section id=comments><article><p>{READER_COMMENT}</article></section></main><footer>All rights reserved</footer>",
    f"<div class=cookie-banner>We use cookies.</div><div id=menu>{LINKS}</div><div class=post>{BODY}"
    f"<div class=ad>Buy boots now</div></div><div class=commentList><div><p>{READER_COMMENT}</div></div>",
    f"<div class=x1>{LINKS}</div><div class=x2><div class=x3>{BODY}</div><div class=x4><h3>More</h3>{LINKS}</div></div>"
    "<div class=x5>Printed by the Daily</div>",
    f"<table><tr><td>{LINKS}<td><div>{BODY}</div></table><form><p>Get our letter<input><button>Go</button></form>",
    f"<body>{BODY}</body>",
    f"<div>{LINKS}</div><div>Boots, half price</div><div>{BODY}</div><div>Printed by the Daily</div>",
    f"<main><article>{BODY}</article><section>{f'<article><p>{READER_COMMENT}</article>' * 40}</section></main>",
    f"<article>{BODY}</article><div>{'<article><h3><a>Drought</a></h3><p>No rain for weeks.</article>' * 3}</div>",
    f"<form id=page><div class=nav>{LINKS}</div><div class=content>{BODY}</div><div class=footer>Imprint</div></form>",
    f"<nav>{LINKS}</nav><main>{BODY}<form><label>Your name</label><input></form></main><aside><p>{READER_COMMENT}</aside>",
    f"<table><tr><td>{LINKS}</td><td>{BODY}</td><td>{LINKS}</td></tr><tr><td>Printed by the Daily</table>",
]


@pytest.fixture(scope="module")
def model(spark):
    return fit_extractor(labelled_layouts(spark))


def extract_texts(spark, model, pages):
    table = pa.table(
        {
            "page_id": pa.array(range(len(pages)), pa.int64()),
            "html": pa.array(pages, pa.string()),
        }
    )
    rows = collect_sorted_rows(
        extract_main_text(with_conflicting_columns(spark, table), model),
        "page_id",
        "text",
        "row",
    )
    return [text for _, text, _ in rows]


def test_sum_product_marginals_match_brute_force(model):
    forest = Forest(["<div><p>a</p>b</div>c", ""])
    rng = np.random.default_rng(0)
    node_weights = rng.normal(0, 0.4, model.own.shape)
    edge_weights = rng.normal(size=model.with_parent.shape)
    features = node_features(forest)
    has_parent = forest.parent >= 0
    expected = np.zeros((len(forest.nodes), 3))
    for states in map(np.array, product(range(3), repeat=len(forest.nodes))):
        edge_scores = edge_weights[forest.kind, states[forest.parent], states][
            has_parent
        ]
        expected[forest.nodes, states] += np.exp(
            node_weights[features, states].sum() + edge_scores.sum()
        )
    node_marginals, _ = TreeModel(node_weights, edge_weights).marginals(
        forest, features
    )
    assert node_marginals == pytest.approx(expected / expected[0].sum())


def test_extracts_article_text_from_sample_pages(spark, tables):
    expected = []
    for page in read_table_rows(tables, "pages"):
        blocks = re.split(
            "</?(?:p|h1)>",
            re.search("<article>(.*)</article>", page["html"], re.DOTALL)[1],
        )
        lines = (
            " ".join(html.unescape(re.sub("<[^>]*>", " ", block)).split())
            for block in blocks
        )
        text = "\n".join(filter(None, lines))
        expected.append((page["page_id"], page["url"], text, len(text)))
    assert collect_sorted_rows(main_texts(spark, tables)) == sorted(expected)


def test_meets_accuracy_threshold_on_held_out_layouts(spark, model):
    pages_df = labelled_layouts(spark, 300, seed=1).withColumnRenamed("text", "wanted")
    assert (
        extract_main_text(pages_df, model).filter("text = wanted").count() >= 0.93 * 300
    )


def test_extracts_main_text_from_handwritten_layouts(spark, model):
    assert extract_texts(spark, model, LAYOUTS) == [f"Flood\n{FIRST}\n{SECOND}"] * len(
        LAYOUTS
    )


def test_splits_blocks_decodes_entities_and_drops_hidden_markup(spark, model):
    page = (
        "<title>No</title><article><h1> Fish &amp;\n chips&#33; </h1><p>a<b>b<br>c&nbsp;<!-- <p>no -->d &lt;p&gt;"
        "<script>'</p>'</script><svg><text>no</text></svg><span hidden>no</span><![if x]>e<ul><li>one<li>two</ul>"
        f"<p title='a>b'>{FIRST}</b><p style='display: none'>no<p>last"
    )
    assert extract_texts(spark, model, [page]) == [
        f"Fish & chips!\nab c d <p>e\none\ntwo\n{FIRST}\nlast"
    ]


def test_handles_edge_case_pages(spark, model):
    long_page = f"<article>{f'<p>{FIRST}' * 20_000}"
    nested_page = "<div>" * 3_000 + f"<article>{BODY}"
    pages = [
        None,
        "",
        "</p></div>",
        "<script>never closed",
        f"<nav>{LINKS}</nav>",
        FIRST,
        FIRST,
        long_page,
        nested_page,
    ]
    expected = [
        "",
        "",
        "",
        "",
        "",
        FIRST,
        FIRST,
        "\n".join([FIRST] * 20_000),
        f"Flood\n{FIRST}\n{SECOND}",
    ]
    assert extract_texts(spark, model, pages) == expected


def test_empty_input_extracts_no_rows_and_raises_on_fit(spark, model):
    assert extract_texts(spark, model, []) == []
    with pytest.raises(ValueError, match="no labelled pages"):
        fit_extractor(label_by_markup(spark.createDataFrame([], "html string")))
