import base64
import random
import re

import zstandard

from namelink.llm.quality import PROSE_BANDS, calibrate, judge_quality
from tests.llm.corpus import EDGE_CASE_ROWS, make_documents_df, generate_text
from tests.support import assert_df_rows, collect_rows


def reference_counts(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text)
    lines = text.split("\n")
    trigrams = [words[i : i + 3] for i in range(len(words) - 2)]
    repeated_positions = {
        i + offset
        for i, trigram in enumerate(trigrams)
        if trigrams.count(trigram) > 1
        for offset in range(3)
    }
    return (
        len(words),
        sum(map(len, words)),
        len(re.findall("[#*$%&|<>]", text)),
        sum(
            bool(re.search(r"[^\x20\x09-\x0D]", line)) and line in lines[:i]
            for i, line in enumerate(lines)
        ),
        len(repeated_positions),
        len(words) < 50 or 2 * len(repeated_positions) > len(words),
    )


def test_quality_metrics_match_reference(spark):
    rng, fragments = random.Random(1), [
        "a ",
        "b ",
        "A ",
        "é🙂",
        "\n",
        "\n",
        "\r\n",
        " ",
        "#|",
        "\xa0",
        "\x1c",
    ]
    rows = [
        *EDGE_CASE_ROWS,
        *[
            (i, "".join(rng.choices(fragments, k=rng.randint(0, 200))))
            for i in range(300)
        ],
    ]
    columns = [
        "n_words",
        "word_chars",
        "n_symbols",
        "n_dup_lines",
        "n_repeat_words",
        "base_failed",
    ]
    result_df = judge_quality(make_documents_df(spark, rows)).select("doc_id", *columns)
    assert_df_rows(result_df, [(i, *reference_counts(text or "")) for i, text in rows])


def test_reports_rejection_reason_for_each_type_of_low_quality_text(spark):
    rng = random.Random(2)

    def make_base85_text(num_words):
        return " ".join(
            base64.b85encode(rng.randbytes(24)).decode() for _ in range(num_words)
        )

    def make_boilerplate(num_entries):
        return " ".join(
            f"product-listing-entry-with-a-long-label-{i}" for i in range(num_entries)
        )

    expected_reasons = {
        None: "too_short",
        generate_text(49, 0): "too_short",
        "buy it now " * 40: "repeated_words",
        make_boilerplate(300): "repetitive",
        make_base85_text(200): "incompressible",
        generate_text(3_000, 1) + " " + make_boilerplate(250): "repetitive_chunks",
        generate_text(1_200, 2) + " " + make_base85_text(170): "incompressible_chunks",
        **{
            generate_text(num_words, num_words): None
            for num_words in (50, 120, 400, 2_000, 10_000, 200_000)
        },
    }
    result_df = judge_quality(
        make_documents_df(spark, enumerate(expected_reasons))
    ).select("doc_id", "reason", "kept")
    assert_df_rows(
        result_df,
        [
            (i, reason, reason is None)
            for i, reason in enumerate(expected_reasons.values())
        ],
    )


def test_calibrated_bands_reject_borderline_text_despite_many_near_duplicates(spark):
    clean = [generate_text(int(200 * 2 ** (i / 250)), i) for i in range(1_000)]
    padded = [
        " ".join(
            f"{word}!!!!!" for word in generate_text(num_words, -num_words).split()
        )
        for num_words in (200, 400, 800)
    ]
    near_duplicates = [f"{padded[1]} {i}" for i in range(600)]
    docs = make_documents_df(
        spark, [*EDGE_CASE_ROWS, *enumerate(clean + padded + near_duplicates)]
    )
    assert judge_quality(docs).filter("kept").count() == len(
        clean + padded + near_duplicates
    )
    assert_df_rows(
        judge_quality(docs, calibrate(docs)).filter("kept").select("doc_id"),
        zip(range(len(clean))),
    )


def test_keeps_non_latin_prose_in_latin_corpus(spark):
    latin = [generate_text(int(200 * 2 ** (i / 150)), i) for i in range(600)]
    cyrillic, devanagari = (
        {97 + offset: block_start + offset for offset in range(26)}
        for block_start in (0x430, 0x915)
    )
    non_latin = [
        text.translate(alphabet)
        for alphabet in (cyrillic, devanagari)
        for text in latin[::20]
    ]
    non_latin += [
        re.sub(r"\w\w", lambda match: chr(0x4E00 + 13 * int(match[0], 36)), text)
        for text in latin[::3]
    ]
    docs = make_documents_df(spark, enumerate(latin + non_latin))
    assert judge_quality(docs).filter("kept").count() == len(latin + non_latin)
    assert judge_quality(docs, calibrate(docs)).filter("kept").count() == len(
        latin + non_latin
    )


def test_compression_filter_matches_reference(spark, data_root):
    def compare_to_band(data):
        _, min_ratio, max_ratio = max(
            band for band in PROSE_BANDS if band[0] <= len(data)
        )
        ratio = len(zstandard.compress(data, 3)) / len(data)
        return (ratio > max_ratio) - (ratio < min_ratio)

    def passes_compression_filter(data):
        chunk_ends = (
            [min(end, len(data)) for end in range(2_048, len(data) + 2_048, 2_048)]
            if len(data) > 2_048
            else []
        )
        comparisons = [compare_to_band(data[end - 2_048 : end]) for end in chunk_ends]
        return not compare_to_band(data) and max(
            comparisons.count(1), comparisons.count(-1)
        ) <= 0.3 * len(comparisons)

    docs = spark.read.parquet(f"{data_root}/sf0.01/documents.parquet")
    result = collect_rows(judge_quality(docs).select("text", "base_failed", "kept"))
    assert [kept for *_, kept in result] == [
        not failed and passes_compression_filter(text.encode())
        for text, failed, _ in result
    ]
