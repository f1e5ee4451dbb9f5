import numpy as np
import pyarrow as pa
import pytest

from fieldpost.llm.quality import (
    fit_quality_model,
    score_quality,
    compute_term_features,
)
from fieldpost.llm.queries import quality_scores
from fieldpost.sources.tables import read_table
from tests.llm.support import make_documents_df, make_edge_case_rows, generate_text
from tests.support import collect_sorted_rows

# Synthetic training data: high-quality texts and two kinds of low-quality text (all caps and repetitive).
HIGH_QUALITY_TEXTS = [generate_text(n, 30 + n) for n in range(40)]
LOW_QUALITY_TEXTS = [
    generate_text(n, 40).upper().replace(" ", "!! ") for n in range(15)
] + [f"w{n} " * 50 for n in range(15)]


def labels(spark, rows):
    return spark.createDataFrame(rows, "doc_id bigint, quality int")


@pytest.fixture(scope="module")
def model(spark):
    label_rows = [
        (n, int(n < len(HIGH_QUALITY_TEXTS)))
        for n in range(len(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS))
    ]
    return fit_quality_model(
        make_documents_df(
            spark, list(enumerate(HIGH_QUALITY_TEXTS + LOW_QUALITY_TEXTS))
        ),
        labels(spark, label_rows),
        dimensions=12,
    )


def test_held_out_accuracy_in_both_classes(spark, large_tables):
    labelled = quality_scores(spark, large_tables).join(
        read_table(spark, large_tables, "labels"), "doc_id"
    )
    positive_rates = dict(
        labelled.filter("held_out").groupBy("quality").avg("predicted").collect()
    )
    assert positive_rates[0] < 0.03 and positive_rates[1] > 0.99


def test_scores_match_cosine_weighted_knn_vote(spark, model):
    texts = [
        f"{HIGH_QUALITY_TEXTS[n]} {LOW_QUALITY_TEXTS[n][: 12 * n]}" for n in range(30)
    ]
    expected = []
    for text in texts:
        latent = compute_term_features(pa.array([text]))[0] @ model.projection
        similarities = model.vectors @ latent / np.linalg.norm(latent)
        neighbour_indices = np.argsort(-similarities)[:45]
        expected.append(
            np.average(
                model.labels[neighbour_indices], weights=similarities[neighbour_indices]
            )
        )
    scored = collect_sorted_rows(
        score_quality(
            make_documents_df(spark, list(enumerate(texts))), model, neighbours=45
        ),
        "doc_id",
        "score",
    )
    assert [score for _, score in scored] == pytest.approx(expected, abs=1e-4)


def test_scoring_does_not_truncate_long_text(model):
    text_with_spam_suffix = generate_text("start", 300) + " w1" * 100_000
    assert model.vote(
        pa.array([generate_text("start", 300), text_with_spam_suffix]), 9
    ).round().tolist() == [1, 0]


def test_edge_case_rows(spark, model):
    scored = score_quality(
        make_documents_df(spark, make_edge_case_rows()), model
    ).collect()
    assert [
        (row.doc_id, row.text, row.source) for row in scored
    ] == make_edge_case_rows()
    assert all(0 <= row.score <= 1 and row["row"] == "extra" for row in scored)
    assert [row.score for row in scored[:2]] == pytest.approx([4 / 7] * 2, abs=1e-4)


def test_edge_case_labels_and_max_labelled_limit(spark):
    labels_df = labels(
        spark,
        [(905, 1), (905, 0), (901, 1), (904, None), (None, 0), (12345, 0), (-7, 0)],
    )
    assert fit_quality_model(
        make_documents_df(spark, make_edge_case_rows()), labels_df
    ).labels.tolist() == [0, 1, 0.5]
    assert (
        len(
            fit_quality_model(
                make_documents_df(spark, make_edge_case_rows()),
                labels_df,
                max_labelled=2,
            ).vectors
        )
        == 2
    )


def test_empty_tables(spark):
    model = fit_quality_model(make_documents_df(spark, []), labels(spark, []))
    assert collect_sorted_rows(
        score_quality(make_documents_df(spark, [(1, "text")]), model), "score"
    ) == [(0.5,)]
    assert score_quality(make_documents_df(spark, []), model).collect() == []
