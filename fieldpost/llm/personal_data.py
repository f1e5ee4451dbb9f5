"""PII detection and redaction.

Candidate spans are matched by regex, validated with a checksum or format rule, and scored using nearby context
words. Only Spark built-in functions are used, so this runs in a single pass with no shuffle and no Python UDFs.
"""

from __future__ import annotations

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array_compact,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    floor,
    forall,
    get,
    greatest,
    least,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    replace,
    right,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    upper,
    when,
)

from fieldpost.llm.rows import passthrough_struct, text_or_empty

MIN_SCORE = 0.5

_CONTEXT_CHARACTERS = 40
_SUPPORT, _DOUBT = 0.35, 0.2
_NEGATIVE_CONTEXT_WORDS = (
    "invoice",
    "isbn",
    "order",
    "serial",
    "sku",
    "tracking",
    "version",
)
_SPANS_TYPE = (
    "array<struct<start: int, rank: int, end: int, kind: string, score: double>>"
)


@dataclass(frozen=True)
class Recognizer:
    """Detection rules for one kind of PII.

    pattern: regex for leftmost, non-overlapping candidates. Matches that fail ``confirm`` are dropped, not retried.
    clue: a much cheaper prefilter regex that every match must contain. Texts that don't match it are skipped.
    score: base score of a validated span. Within 40 characters, ``context`` words raise it and negative ones lower it.
    """

    kind: str
    pattern: str
    confirm: Callable[[Column], Column]
    score: float
    context: tuple[str, ...]
    clue: str = "[0-9]"


def passes_luhn(digits: Column) -> Column:
    def add_digit(acc: Column, pos_from_right: Column) -> Column:
        value = digits.substr(-pos_from_right, lit(1)).cast("int") * (
            2 - pos_from_right % 2
        )
        return acc + when(value > 9, value - 9).otherwise(value)

    return aggregate(sequence(lit(1), length(digits)), lit(0), add_digit) % 10 == 0


def passes_mod_97(iban: Column) -> Column:
    """Validate an IBAN's mod-97 checksum, mapping letters to the values 10 to 35."""

    def add_character(remainder: Column, character: Column) -> Column:
        return (
            concat(remainder.cast("string"), conv(character, 36, 10)).cast("int") % 97
        )

    rotated = regexp_replace(iban, "^(.{4})(.*)$", "$2$1")
    return aggregate(split(rotated, ""), lit(0), add_character) == 1


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_card(match: Column) -> Column:
    return _let(
        _extract_digits(match),
        lambda digits: length(digits).between(12, 19) & passes_luhn(digits),
    )


def _is_iban(match: Column) -> Column:
    normalized = replace(match, lit(" "))
    return _let(
        normalized, lambda iban: length(iban).between(15, 34) & passes_mod_97(iban)
    )


def _is_ip_address(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_routing_number(match: Column) -> Column:
    weighted_digits = (
        match.substr(pos, 1).cast("int") * weight
        for pos, weight in enumerate((3, 7, 1) * 3, 1)
    )
    return sum(weighted_digits) % 10 == 0


# Lookbehinds and possessive quantifiers don't affect the matches. They keep matching linear and avoid stack overflows.
# The first four base scores are high enough that negative context cannot push them below MIN_SCORE.
RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        lambda match: lit(True),
        0.9,
        ("contact", "courriel", "correo", "email", "mail"),
        clue="@",
    ),
    Recognizer(
        "ip",
        r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}",
        _is_ip_address,
        0.7,
        ("address", "host", "ip", "login"),
    ),
    Recognizer(
        "card",
        r"[0-9](?:[\x20-]?[0-9])++",
        _is_card,
        0.75,
        (
            "amex",
            "card",
            "carte",
            "credit",
            "debit",
            "kreditkarte",
            "mastercard",
            "tarjeta",
            "visa",
        ),
    ),
    Recognizer(
        "phone",
        r"\+[0-9][\x20().0-9-]+[0-9]",
        lambda match: length(_extract_digits(match)).between(9, 15),
        0.75,
        ("call", "fax", "mobile", "phone", "tel", "telefon", "teléfono", "téléphone"),
    ),
    Recognizer(
        "iban",
        r"(?<![A-Za-z0-9])[A-Z]{2}[0-9]{2}(?:\x20?[A-Z0-9]{4}){2,7}(?:\x20?[A-Z0-9]{1,3})?(?![A-Za-z0-9])",
        _is_iban,
        0.8,
        ("account", "bank", "compte", "cuenta", "iban", "konto"),
    ),
    Recognizer(
        "ssn",
        r"(?<![\w-])[0-9]{3}-[0-9]{2}-[0-9]{4}(?![\w-])",
        lambda match: ~match.rlike("^(?:000|666|9)|-00-|0000$"),
        0.5,
        ("social security", "ssn", "taxpayer"),
    ),
    Recognizer(
        "routing",
        r"(?<![\w.+-])[0-9]{9}(?![\w-])",
        _is_routing_number,
        0.3,
        ("aba", "bank", "routing"),
    ),
    Recognizer(
        "local_phone",
        r"(?=[(0-9])(?<![\w(+-])(?<![0-9][\x20.])(?:\([0-9]{3}\)\x20?|[0-9]{3}[\x20.-])[0-9]{3}[\x20.-][0-9]{4}(?!\w)",
        lambda match: _extract_digits(match).rlike("^[2-9]"),
        0.35,
        ("call", "cell", "fax", "mobile", "phone", "tel"),
    ),
)


def find_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add or replace a ``spans`` column listing the PII matches in ``text`` that score at least ``min_score``.

    Each span has ``kind``, ``start``, ``end`` (0-based code point offsets, end exclusive) and ``score``. Spans of
    different kinds can overlap. They are sorted by start offset, with ties broken by the order of ``recognizers``.

    Null and empty texts have no spans, and long texts are not truncated. Rows are processed independently using
    only ``text``, so duplicate rows are preserved and empty input produces empty output.
    """
    text = col("text")
    by_clue: dict[str, list[Column]] = {}
    for rank, recognizer in enumerate(recognizers):
        by_clue.setdefault(recognizer.clue, []).append(
            _find_confirmed_spans(text, recognizer, rank)
        )
    detected = [
        when(text.rlike(clue), concat(*spans)).otherwise(_empty_spans())
        for clue, spans in by_clue.items()
    ]
    filtered_spans = sort_array(
        F.filter(concat(*detected), lambda span: span["score"] >= min_score)
    )
    fields = ("kind", "start", "end", "score")
    spans = transform(
        filtered_spans,
        lambda span: struct(*(span[field].alias(field) for field in fields)),
    )
    return docs.select(passthrough_struct(docs, ["spans"]), text_or_empty()).select(
        "row.*", spans.alias("spans")
    )


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Replace each PII span in ``text`` with a placeholder such as ``[EMAIL]``, preserving all rows and columns.

    Overlapping spans are merged under the first span's placeholder. Nulls and texts without spans are unchanged.
    """
    spans_df = find_personal_data(
        docs.select(passthrough_struct(docs), "text"), recognizers, min_score
    )
    text, spans = col("text"), col("spans")
    redacted_df = spans_df.withColumn(
        "text", when(size(spans) > 0, _redact_spans(text, spans)).otherwise(text)
    )
    return redacted_df.select(col("row").withField("text", text).alias("row")).select(
        "row.*"
    )


def _find_confirmed_spans(text: Column, recognizer: Recognizer, rank: int) -> Column:
    """Return the validated, scored spans for one recognizer.

    Spark doesn't return match offsets, so they are derived from a prefix sum of the match and gap lengths.
    """

    def build_spans(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, i: Column) -> Column:
            match = matches[i]
            context = concat_ws(
                " ",
                right(gaps[i], lit(_CONTEXT_CHARACTERS)),
                gaps[i + 1].substr(1, _CONTEXT_CHARACTERS),
            )
            score = recognizer.score + _SUPPORT * _contains_any_word(
                context, recognizer.context
            )
            score = F.round(
                least(
                    score
                    - _DOUBT * _contains_any_word(context, _NEGATIVE_CONTEXT_WORDS),
                    lit(1.0),
                ),
                2,
            )
            span = struct(
                end - length(match), lit(rank), end, lit(recognizer.kind), score
            )
            return when(recognizer.confirm(match), span)

        lengths = transform(matches, lambda match, i: length(gaps[i]) + length(match))
        return array_compact(
            transform(_prefix_scan(lengths, lambda a, b: a + b), build_span)
        ).cast(_SPANS_TYPE)

    def spans_or_empty(matches: Column) -> Column:
        spans = _let(
            split(text, recognizer.pattern), lambda gaps: build_spans(matches, gaps)
        )
        return when(size(matches) > 0, spans).otherwise(_empty_spans())

    return _let(regexp_extract_all(text, lit(recognizer.pattern), 0), spans_or_empty)


def _redact_spans(text: Column, spans: Column) -> Column:
    """Replace spans with placeholders. Slicing in fixed-width UTF-32 avoids scanning from the start for each offset."""

    def build_redacted_text(utf32: Column, ends: Column) -> Column:
        def slice_text(start: Column, end: Column) -> Column:
            return decode(
                concat(
                    lit(BOM_UTF32_BE), utf32.substr(4 * start + 1, 4 * (end - start))
                ),
                "UTF-32",
            )

        def redact_segment(span: Column, i: Column) -> Column:
            start = coalesce(get(ends, i - 1), lit(0))
            segment = concat(
                slice_text(start, span["start"]),
                lit("["),
                upper(span["kind"]),
                lit("]"),
            )
            return when(span["start"] >= start, segment)

        return concat_ws(
            "",
            transform(spans, redact_segment),
            slice_text(element_at(ends, -1), length(text)),
        )

    max_ends = _prefix_scan(spans["end"], greatest)
    return _let(
        encode(text, "UTF-32"),
        lambda utf32: _let(max_ends, lambda ends: build_redacted_text(utf32, ends)),
    )


def _contains_any_word(text: Column, words: Sequence[str]) -> Column:
    return (
        text.rlike(rf"(?iu)(?<!\p{{L}})(?:{'|'.join(words)})(?!\p{{L}})").cast("int")
        if words
        else lit(0)
    )


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Compute an array's running sum or maximum. Doubling the stride on each pass avoids quadratic copying."""

    def scan_step(acc: Column, exponent: Column) -> Column:
        stride = F.pow(lit(2), exponent).cast("int")
        return transform(
            acc, lambda x, i: when(i < stride, x).otherwise(combine(x, acc[i - stride]))
        )

    def scan(array: Column) -> Column:
        return aggregate(sequence(lit(0), floor(log2(size(array)))), array, scan_step)

    return _let(values, scan)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once and pass it to ``body``, so higher-order functions don't re-evaluate it per element."""
    return transform(F.array(value), lambda x: body(x))[0]


def _empty_spans() -> Column:
    return F.array().cast(_SPANS_TYPE)
