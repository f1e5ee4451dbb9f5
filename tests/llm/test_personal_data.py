"""Tests for PII detection and redaction. All addresses and card, account and phone numbers are synthetic."""

import hashlib
import random
import re
from collections import Counter

import pytest

from fieldpost.definitions import load_sql_definition
from fieldpost.llm.personal_data import find_personal_data, redact_personal_data
from fieldpost.llm.queries import COUNTED_KINDS, personal_data_spans
from tests.llm.support import make_documents_df, make_edge_case_rows
from tests.support import assert_matches_sql, collect_sorted_rows, read_table_rows


def is_luhn_valid(digits):
    return (
        sum(
            sum(divmod(int(digit) * (1 + index % 2), 10))
            for index, digit in enumerate(digits[::-1])
        )
        % 10
        == 0
    )


def reference_spans(text):
    """Find spans of the four most common PII kinds using simple regexes and validators."""
    rules = [
        (
            r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
            lambda match, digits: True,
        ),
        (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match, digits: max(map(int, match.split("."))) <= 255,
        ),
        (
            r"[0-9]([ -]?[0-9])+",
            lambda match, digits: 12 <= len(digits) <= 19 and is_luhn_valid(digits),
        ),
        (r"\+[0-9][ ().0-9-]+[0-9]", lambda match, digits: 9 <= len(digits) <= 15),
    ]
    spans = [
        (match.start(), kind_index, match.end())
        for kind_index, (pattern, is_valid) in enumerate(rules)
        for match in re.finditer(pattern, text)
        if is_valid(match[0], re.sub("[^0-9]", "", match[0]))
    ]
    return [
        (COUNTED_KINDS[kind_index], start, end)
        for start, kind_index, end in sorted(spans)
    ]


def collect_spans(spark, texts):
    spans_by_id = dict(
        find_personal_data(make_documents_df(spark, list(enumerate(texts))))
        .select("doc_id", "spans")
        .collect()
    )
    return [spans_by_id[doc_id] for doc_id in range(len(texts))]


def test_counts_and_digests_match_reference(spark, tables):
    result = personal_data_spans(spark, tables)
    assert not re.search(
        "Python|Arrow|Exchange", result._jdf.queryExecution().executedPlan().toString()
    )
    counts = result.select("doc_id", *(f"n_{kind}" for kind in COUNTED_KINDS))
    assert_matches_sql(counts, tables, load_sql_definition("personal_data_counts"))
    serialized_spans = {
        row["doc_id"]: ",".join(
            ":".join(map(str, span)) for span in reference_spans(row["text"])
        )
        for row in read_table_rows(tables, "documents")
    }
    digests = {
        doc_id: hashlib.sha256(spans.encode()).hexdigest()
        for doc_id, spans in serialized_spans.items()
    }
    assert dict(collect_sorted_rows(result, "doc_id", "base_sha256")) == digests


def test_spans_in_fuzzed_text_match_reference(spark):
    fragments = [
        "a@b.c",
        "_d",
        "@",
        ".",
        "-",
        " ",
        "😀",
        "+4",
        "(0)",
        "255",
        "256",
        "007",
        "1.2.3.4",
        "4" + "1" * 15,
    ]
    rng = random.Random(0)
    texts = [
        "".join(rng.choices(fragments, k=rng.randint(1, 25))) for _ in range(2_000)
    ]
    for text, spans in zip(texts, collect_spans(spark, texts)):
        assert [
            tuple(span)[:3] for span in spans if span.kind in COUNTED_KINDS
        ] == reference_spans(text), text


def test_additional_pii_kinds_are_validated_by_checksum_and_context(spark):
    cases = {
        "pay GB82 WEST 1234 5698 7654 32 today": ["iban"],
        "pay GB83 WEST 1234 5698 7654 32 today": [],
        "NL91ABNA0417164300.": ["iban"],
        "id 123-45-6789": ["ssn"],
        "id 666-45-6789": [],
        "Invoice 123-45-6789": [],
        "Routing number 123456780": ["routing"],
        "Routing number 123456781": [],
        "we counted 123456780 stars": [],
        "call (202) 555-0147": ["local_phone"],
        "202-555-0147 is my mobile": ["local_phone"],
        "recall 202-555-0147": [],
        "call +1 (202) 555-0147": ["phone"],
        "version 1.2.3.4": ["ip"],
    }
    assert (
        dict(
            zip(
                cases,
                (
                    [span.kind for span in spans]
                    for spans in collect_spans(spark, list(cases))
                ),
            )
        )
        == cases
    )


def test_only_nearby_context_words_affect_score(spark):
    texts = [
        f"{prefix} 4111 1111 1111 1111"
        for prefix in ("order", "", "VISA card", "card" + " far" * 20)
    ]
    assert [spans[0].score for spans in collect_spans(spark, texts)] == pytest.approx(
        [0.55, 0.75, 1, 0.75]
    )


def test_handles_long_character_runs_and_many_spans(spark):
    texts = [
        "1" * 500_000,
        "a" * 500_000 + " @",
        "a@b" + ".c" * 200_000,
        "é x@y.zz " * 30_000,
    ]
    assert list(map(len, collect_spans(spark, texts))) == [0, 0, 1, 30_000]
    assert (
        redact_personal_data(make_documents_df(spark, [(1, texts[-1])])).first().text
        == "é [EMAIL] " * 30_000
    )


def test_redaction_merges_overlapping_spans_and_preserves_other_data(spark):
    cases = {
        "\ufeff😀 a@b.cc\ufeff, 10.0.0.1": "\ufeff😀 [EMAIL]\ufeff, [IP]",
        "x@10.0.0.1.example and +44 20 7946 0958!": "[EMAIL] and [PHONE]!",
        "4111111111111111": "[CARD]",
    }
    docs = make_documents_df(
        spark, [*make_edge_case_rows(), *((1, text, "a") for text in cases)]
    )
    redacted = redact_personal_data(docs)
    assert redacted.dtypes == docs.dtypes
    expected = [*make_edge_case_rows(), *((1, text, "a") for text in cases.values())]
    assert Counter(
        collect_sorted_rows(redacted, "doc_id", "text", "source")
    ) == Counter(expected)


def test_null_texts_and_empty_tables(spark):
    assert collect_spans(spark, [None, ""]) == [[], []]
    assert redact_personal_data(make_documents_df(spark, [])).collect() == []
