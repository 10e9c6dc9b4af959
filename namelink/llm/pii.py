"""Detect and redact PII using only built-in Spark functions, with no Python UDFs and no shuffle.

A regex finds candidate spans, a validator such as a checksum confirms them, and context words adjust their score.
The patterns use possessive quantifiers and match only from the start of a character run, so they take linear time.
"""

from codecs import BOM_UTF32_BE
from collections.abc import Callable, Sequence
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_join,
    coalesce,
    col,
    concat,
    concat_ws,
    conv,
    decode,
    element_at,
    encode,
    exists,
    floor,
    forall,
    get,
    greatest,
    isnotnull,
    least,
    left,
    length,
    lit,
    log2,
    regexp_extract_all,
    regexp_replace,
    reverse,
    right,
    sequence,
    shiftright,
    size,
    sort_array,
    split,
    struct,
    substr,
    substring,
    transform,
    translate,
    upper,
    when,
)

from namelink.llm.documents import sanitize_text

MIN_SCORE = 0.5
CONTEXT_CHARACTERS = 40
CONTEXT_BOOST = 0.35
CONTEXT_PENALTY = 0.2

_SPANS_SCHEMA = "array<struct<start:int,order:int,end:int,kind:string,score:double>>"


@dataclass(frozen=True)
class Recognizer:
    """Detection rule for one type of PII.

    Candidates are the leftmost non-overlapping matches of the Java regex ``pattern``. Those that fail
    ``is_valid`` are dropped. The rest get ``score``, plus ``CONTEXT_BOOST`` if a ``supporting`` word appears
    nearby, minus ``CONTEXT_PENALTY`` if a ``doubting`` word does. Both are case-insensitive regexes.
    """

    kind: str
    pattern: str
    score: float
    is_valid: Callable[[Column], Column] = isnotnull
    supporting: str = ""
    doubting: str = ""


def passes_luhn(digits: Column) -> Column:
    """Return whether a digit string ends in a valid Luhn check digit."""

    def weight_digit(digit: Column, index: Column) -> Column:
        value = (F.ascii(digit) - ord("0")) * (index % 2 + 1)
        return when(value > 9, value - 9).otherwise(value)

    return (
        aggregate(
            transform(split(reverse(digits), ""), weight_digit),
            lit(0),
            lambda acc, x: acc + x,
        )
        % 10
        == 0
    )


def passes_mod97(account: Column) -> Column:
    """Return whether an uppercase alphanumeric account number has valid check digits in positions 3-4 (ISO 7064)."""

    def update_remainder(remainder: Column, character: Column) -> Column:
        value = conv(character, 36, 10).cast("int")
        return (remainder * when(value > 9, 100).otherwise(10) + value) % 97

    rotated = concat(substr(account, lit(5)), left(account, lit(4)))
    return aggregate(split(rotated, ""), lit(0), update_remainder) == 1


def _extract_digits(match: Column) -> Column:
    return regexp_replace(match, "[^0-9]", "")


def _is_ip_address(match: Column) -> Column:
    return forall(
        split(match, r"\."),
        lambda octet: coalesce(octet.try_cast("int") <= 255, lit(False)),
    )


def _is_card(match: Column) -> Column:
    return length(_extract_digits(match)).between(14, 19) & passes_luhn(
        _extract_digits(match)
    )


def _is_phone(match: Column) -> Column:
    return length(_extract_digits(match)).between(10, 15)


def _is_iban(match: Column) -> Column:
    account = translate(match, " ", "")
    return length(account).between(15, 34) & passes_mod97(account)


def _is_ssn(match: Column) -> Column:
    return ~match.rlike("^(?:000|666|9)|-00-|-0000")


_PHONE_CONTEXT_PATTERN = (
    "phone|telephone|tel|call|mobile|cell|fax|telefon|téléphone|teléfono"
)
_IDENTIFIER_CONTEXT_PATTERN = "order|invoice|tracking|serial|isbn|sku|part"

# These formats are distinctive enough that the context penalty never drops them below the default minimum score.
CORE_RECOGNIZERS = (
    Recognizer(
        "email",
        r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++",
        0.8,
        supporting="e-?mail|mail|contact|write|courriel|correo",
    ),
    Recognizer(
        "ip",
        r"[0-9](?<![0-9]{2})[0-9]*+(?:\.[0-9]++){3}",
        0.7,
        _is_ip_address,
        "ip|host|client|login",
        "version|release",
    ),
    Recognizer(
        "card",
        r"[0-9](?:[ -]?[0-9])++",
        0.8,
        _is_card,
        "card|visa|mastercard|amex|credit|debit|karte|carte|tarjeta",
        _IDENTIFIER_CONTEXT_PATTERN,
    ),
    Recognizer(
        "phone",
        r"\+[0-9][ ().0-9-]+[0-9]",
        0.7,
        _is_phone,
        _PHONE_CONTEXT_PATTERN,
        _IDENTIFIER_CONTEXT_PATTERN,
    ),
)
# Except for IBANs, these are prone to false positives and need a supporting word to reach the default minimum score.
EXTENDED_RECOGNIZERS = (
    Recognizer(
        "iban",
        r"[A-Z](?<!\w\w)[A-Z][0-9]{2}(?:[A-Z0-9]{11,30}+|(?: [A-Z0-9]{4}\b){2,7}+(?: (?![A-Z]{2})[A-Z0-9]{1,3})?)\b",
        0.8,
        _is_iban,
        "iban|account|bank|transfer|konto|compte|cuenta",
    ),
    Recognizer(
        "ssn",
        r"[0-9](?<![\w-].)[0-9]{2}-[0-9]{2}-[0-9]{4}(?![\w-])",
        0.3,
        _is_ssn,
        "ssn|social security|taxpayer",
        _IDENTIFIER_CONTEXT_PATTERN,
    ),
    Recognizer(
        "local_phone",
        r"[(0-9](?<![\w+(].)(?<![0-9)][ ./-].)[0-9]{1,4}+\)?(?:[ ./-]?[0-9]{2,8}+){1,4}+(?!\w)",
        0.3,
        lambda match: length(_extract_digits(match)).between(9, 12),
        _PHONE_CONTEXT_PATTERN,
        _IDENTIFIER_CONTEXT_PATTERN,
    ),
)
RECOGNIZERS = CORE_RECOGNIZERS + EXTENDED_RECOGNIZERS


def detect_pii(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add a ``pii`` column with the spans that score at least ``min_score``. Null or empty text yields no spans.

    Each span has a ``kind``, a ``start`` and an exclusive ``end`` in code points, and a ``score`` of at most 1.
    Spans are sorted by start, then by recognizer order. Spans of different kinds may overlap.
    """

    def find_all_spans(text: Column) -> Column:
        return concat(
            *[
                _find_spans(text, recognizer, order)
                for order, recognizer in enumerate(recognizers)
            ]
        )

    def select_output_fields(span: Column) -> Column:
        return struct(
            *[span[field].alias(field) for field in ("kind", "start", "end", "score")]
        )

    accepted_spans = F.filter(
        _let(sanitize_text(), find_all_spans), lambda span: span["score"] >= min_score
    )
    return docs.withColumn(
        "pii", transform(sort_array(accepted_spans), select_output_fields)
    )


def redact_personal_data(
    docs: DataFrame,
    recognizers: Sequence[Recognizer] = RECOGNIZERS,
    min_score: float = MIN_SCORE,
) -> DataFrame:
    """Add ``pii`` as in :func:`detect_pii`, and replace each span in ``text`` with a tag such as ``<EMAIL>``.

    Overlapping spans are merged under the first span's tag. Text without spans, including null, is unchanged.
    """
    spans = col("pii")
    # UTF-32 is fixed-width, so a substring can be extracted without scanning all the preceding text.
    utf32_text = encode(sanitize_text(), "UTF-32")
    max_ends = _prefix_scan(concat(array(lit(0)), spans["end"]), greatest)
    redacted = _let(
        utf32_text,
        lambda utf32_text: _let(
            max_ends, lambda max_ends: _replace_spans(utf32_text, spans, max_ends)
        ),
    )
    annotated_docs = detect_pii(docs, recognizers, min_score)
    return annotated_docs.withColumn(
        "text", when(size(spans) > 0, redacted).otherwise(col("text"))
    )


def _find_spans(text: Column, recognizer: Recognizer, order: int) -> Column:
    """Find one recognizer's spans. Spark exposes no match offsets, so they are summed from match and gap lengths."""

    def locate_matches(matches: Column, gaps: Column) -> Column:
        def build_span(end: Column, index: Column) -> Column:
            start = end - length(matches[index])
            span = struct(
                start,
                lit(order),
                end,
                lit(recognizer.kind),
                _score_match(recognizer, gaps, index),
            )
            return when(recognizer.is_valid(matches[index]), span)

        lengths = transform(
            matches, lambda match, index: length(gaps[index]) + length(match)
        )
        return F.filter(
            transform(_prefix_scan(lengths, lambda a, b: a + b), build_span), isnotnull
        ).cast(_SPANS_SCHEMA)

    def build_valid_spans(matches: Column) -> Column:
        spans = _let(
            split(text, recognizer.pattern), lambda gaps: locate_matches(matches, gaps)
        )
        return when(exists(matches, recognizer.is_valid), spans).otherwise(
            array().cast(_SPANS_SCHEMA)
        )

    return _let(regexp_extract_all(text, lit(recognizer.pattern), 0), build_valid_spans)


def _score_match(recognizer: Recognizer, gaps: Column, index: Column) -> Column:
    """Score a match by its context, which extends past one adjacent match on each side, as in ``phones: A or B``."""
    context_length = lit(CONTEXT_CHARACTERS)
    before = right(concat_ws(" ", get(gaps, index - 1), gaps[index]), context_length)
    after = left(concat_ws(" ", gaps[index + 1], get(gaps, index + 2)), context_length)

    def context_matches(pattern: str) -> Column:
        return (
            concat_ws(" ", before, after)
            .rlike(rf"(?iU)\b(?:{pattern})s?\b")
            .cast("int")
            if pattern
            else lit(0)
        )

    score = (
        recognizer.score
        + CONTEXT_BOOST * context_matches(recognizer.supporting)
        - CONTEXT_PENALTY * context_matches(recognizer.doubting)
    )
    return F.round(least(score, lit(1.0)), 2)


def _replace_spans(utf32_text: Column, spans: Column, max_ends: Column) -> Column:
    """Replace spans with tags. ``max_ends[i]`` is the largest end before span ``i``; the last entry covers them all."""

    def slice_text(start: Column, end: Column) -> Column:
        # Decoding strips a leading byte order mark, so prepend one to preserve any that belongs to the text.
        return decode(
            concat(
                lit(BOM_UTF32_BE),
                substring(utf32_text, 4 * start + 1, 4 * (end - start)),
            ),
            "UTF-32",
        )

    def build_tagged_segment(span: Column, index: Column) -> Column:
        tagged = concat(
            slice_text(max_ends[index], span["start"]),
            lit("<"),
            upper(span["kind"]),
            lit(">"),
        )
        return when(span["start"] >= max_ends[index], tagged)

    suffix = slice_text(element_at(max_ends, -1), shiftright(length(utf32_text), 2))
    return concat(array_join(transform(spans, build_tagged_segment), ""), suffix)


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """Evaluate ``value`` once, regardless of how many times ``body`` references it."""
    return transform(array(value), body)[0]


def _prefix_scan(values: Column, combine: Callable[[Column, Column], Column]) -> Column:
    """Return the inclusive scan of a non-empty array. Doubling the stride takes ``O(n log n)``, not ``O(n^2)``."""

    def scan_step(acc: Column, level: Column) -> Column:
        stride = F.pow(2, level).cast("int")
        return transform(
            acc, lambda x, i: coalesce(combine(get(acc, i - stride), x), x)
        )

    return _let(
        values,
        lambda items: aggregate(
            sequence(lit(0), floor(log2(size(items)))), items, scan_step
        ),
    )
