"""Tests for PII detection and redaction. All addresses, numbers and accounts are synthetic or published examples."""

import random
import re

from namelink.llm.pii import CORE_RECOGNIZERS, detect_pii, redact_personal_data
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df
from tests.support import assert_df_rows, collect_rows

FRAGMENTS = [
    *"@_%é🙂\n  -.+07()",
    *[
        "ann@example.com",
        "a.b+c@x-y.example.org",
        "x@y",
        ".org",
        "order ",
        "+1 (202) 555-0143",
        "+44 20",
    ],
    *["10.0.0.1", "1.2.3.256", "0255.1.1.00000000000001", "1.2.3", "99999999999.1.1.1"],
    *[
        "4111111111111111",
        "4111 1111 1111 1111",
        "4111-1111-1111-1112",
        "30569309025904",
    ],
]


def reference_core_spans(text):
    """Return the spans of the four core PII types, found with simple reference regexes."""

    def extract_digits(match):
        return [int(digit) for digit in re.findall("[0-9]", match)]

    def passes_luhn(match):
        return (
            sum(
                sum(divmod(digit * (1 + i % 2), 10))
                for i, digit in enumerate(extract_digits(match)[::-1])
            )
            % 10
            == 0
        )

    recognizers = {
        "email": (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", bool),
        "ip": (
            r"[0-9]+(\.[0-9]+){3}",
            lambda match: max(map(int, match.split("."))) <= 255,
        ),
        "card": (
            r"[0-9]([ -]?[0-9])+",
            lambda match: 14 <= len(extract_digits(match)) <= 19 and passes_luhn(match),
        ),
        "phone": (
            r"\+[0-9][ ().0-9-]+[0-9]",
            lambda match: 10 <= len(extract_digits(match)) <= 15,
        ),
    }
    spans = [
        (kind, *match.span())
        for kind, (pattern, is_valid) in recognizers.items()
        for match in re.finditer(pattern, text or "")
        if is_valid(match[0])
    ]
    return sorted(spans, key=lambda span: span[1])


def collect_pii_spans(spark, texts):
    return {
        text: [
            (span["kind"], text[span["start"] : span["end"]], span["score"])
            for span in spans
        ]
        for _, text, spans in collect_rows(
            detect_pii(make_documents_df(spark, enumerate(texts)))
        )
    }


def test_core_spans_match_reference_regexes(spark):
    rng = random.Random(3)
    rows = [
        *EDGE_CASE_ROWS,
        *[
            (i, "".join(rng.choices(FRAGMENTS, k=rng.randint(1, 25))))
            for i in range(2_000)
        ],
    ]
    result = collect_rows(detect_pii(make_documents_df(spark, rows), CORE_RECOGNIZERS))
    assert len(result) == len(rows)
    assert {span["kind"] for *_, spans in result for span in spans} == {
        "email",
        "ip",
        "card",
        "phone",
    }
    for _, text, spans in result:
        assert [
            (span["kind"], span["start"], span["end"]) for span in spans
        ] == reference_core_spans(text), text


def test_detection_uses_checksums_and_context_words(spark):
    expected = {
        "to GB82 WEST 1234 5698 7654 32 today": [
            ("iban", "GB82 WEST 1234 5698 7654 32", 0.8)
        ],
        "IBAN: DE89370400440532013000.": [("iban", "DE89370400440532013000", 1.0)],
        "IBAN: DE88370400440532013000.": [],
        "her SSN is 219-09-9999": [("ssn", "219-09-9999", 0.65)],
        "item 219-09-9999": [],
        "SSN 000-09-9999": [],
        "Phones: (202) 555-0143 or 020 7946 0958": [
            ("local_phone", "(202) 555-0143", 0.65),
            ("local_phone", "020 7946 0958", 0.65),
        ],
        "call about order 202-555-0143": [],
        "phone" + " x" * 30 + " 202-555-0143": [],
        "call +1 (202) 555-0143": [("phone", "+1 (202) 555-0143", 1.0)],
        "version 1.2.3.4": [("ip", "1.2.3.4", 0.5)],
    }
    assert collect_pii_spans(spark, expected) == expected


def test_redaction_preserves_non_pii_text(spark):
    expected = {
        None: None,
        "": "",
        "nothing here": "nothing here",
        "\ufeff🙂 é ann@example.com\ufeff, 10.0.0.1": "\ufeff🙂 é <EMAIL>\ufeff, <IP>",
        "x 4111111111111111@10.0.0.1.example.com y": "x <EMAIL> y",
    }
    redacted_df = redact_personal_data(make_documents_df(spark, enumerate(expected)))
    assert_df_rows(redacted_df.select("doc_id", "text"), enumerate(expected.values()))


def test_handles_pathological_inputs_and_many_spans(spark):
    pathological_texts = [
        "a" * 300_000,
        "1" * 300_000,
        "1 " * 100_000,
        "x@" + "a-" * 100_000,
        "+1" + "(" * 100_000,
    ]
    texts = [
        *pathological_texts,
        "é ann@example.com " * 20_000,
        "a@" + "b." * 50_000 + "c",
    ]
    redacted_df = redact_personal_data(make_documents_df(spark, enumerate(texts)))
    assert_df_rows(
        redacted_df.select("doc_id", "text"),
        enumerate([*pathological_texts, "é <EMAIL> " * 20_000, "<EMAIL>"]),
    )


def test_physical_plan_has_no_python_udf_or_shuffle(spark):
    docs = spark.range(1).selectExpr("id AS doc_id", "CAST(id AS string) AS text")
    plan = redact_personal_data(docs)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Pandas|Exchange", plan)
