"""Helpers for building small test corpora. All texts, addresses and numbers in these tests are synthetic."""

import random

import pyarrow as pa

DOCUMENT_SCHEMA = pa.schema(
    {
        "doc_id": pa.int64(),
        "text": pa.string(),
        "lang": pa.string(),
        "source": pa.string(),
        "n_chars": pa.int64(),
    }
)

# Names that collide with the operators' internal columns or require quoting.
CONFLICTING_COLUMNS = "row size Score spans key tie draw position shard slot rank length identity node target a.b `c".split()


def generate_text(seed, num_words, vocab_size=5_000):
    rng = random.Random(seed)
    return " ".join(f"w{rng.randrange(vocab_size)}" for _ in range(num_words))


def make_edge_case_rows():
    """Return ``(doc_id, text, source)`` rows with nulls, blanks, a long text, duplicate rows and a duplicate ID."""
    return [
        (901, None, "a"),
        (902, "", None),
        (903, " \t\r\n\x0b\x0c", "b"),
        (None, generate_text("no id", 30), "a"),
        (904, generate_text("long", 30_000), "b"),
        (905, generate_text("twice", 40), "a"),
        (905, generate_text("twice", 40), "a"),
        (905, generate_text("same id", 25), None),
        (-7, "Ünï CODE 😀 e\u0301 \u0301x İ ΣΑΣ <|endoftext|> it's \x00", "é"),
    ]


def make_document_table(rows):
    records = [
        (doc_id, text, "en", *(rest or ["a"]), None if text is None else len(text))
        for doc_id, text, *rest in rows
    ]
    return pa.Table.from_pylist(
        [dict(zip(DOCUMENT_SCHEMA.names, record)) for record in records],
        DOCUMENT_SCHEMA,
    )


def with_conflicting_columns(spark, table):
    for name in CONFLICTING_COLUMNS:
        table = table.append_column(
            name, pa.array(["extra"] * table.num_rows, pa.string())
        )
    return spark.createDataFrame(table)


def make_documents_df(spark, rows):
    """Build a DataFrame from ``(doc_id, text)`` or ``(doc_id, text, source)`` rows, with extra conflicting columns."""
    return with_conflicting_columns(spark, make_document_table(rows))
