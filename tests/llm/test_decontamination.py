import math
import random
import re
from collections import Counter

import numpy as np
import pytest

from namelink.llm import queries
from namelink.llm.decontamination import LeakRules, drop_contaminated, find_leaks
from namelink.llm.wand import BlockMaxIndex
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    generate_text,
)
from tests.support import assert_df_rows, assert_rows_equal, collect_rows

ITEMS = {
    item_id: generate_text(14 + 3 * item_id, f"item {item_id}") for item_id in range(40)
}


@pytest.fixture
def benchmark(spark):
    rows = [*ITEMS.items(), (3, ITEMS[3]), (90, None), (91, ""), (92, "two words")]
    return spark.createDataFrame(rows, "item_id long, text string")


def collect_leaks(docs, benchmark, rules=LeakRules()):
    return {
        doc_id: leaks
        for doc_id, _, _, leaks in collect_rows(find_leaks(docs, benchmark, rules))
    }


@pytest.mark.parametrize(
    "block_size, threshold", [(1, 1.0), (4, 0.2), (8, 1.5), (64, 2.5), (500, 1.0)]
)
def test_wand_matches_exhaustive_scoring(block_size, threshold):
    rng = np.random.default_rng(block_size)
    term_probs = 0.9 / np.arange(1, 121) ** 0.7
    impacts = rng.random((150, 120)) * (rng.random((150, 120)) < term_probs)
    query_terms = rng.random((80, 130)) < 2 * np.resize(term_probs, 130)
    entries, terms = np.nonzero(impacts)
    actual = BlockMaxIndex(terms, entries, impacts[entries, terms], block_size).search(
        *np.nonzero(query_terms), threshold
    )
    scores = query_terms[:, :120] @ impacts.T
    assert actual
    assert_rows_equal(
        actual,
        [(*cell, scores[cell]) for cell in zip(*np.nonzero(scores >= threshold))],
    )


@pytest.mark.parametrize("words_per_index", [1_000_000, 1_500])
def test_finds_benchmark_items_at_any_position(spark, benchmark, words_per_index):
    rng = random.Random(5)
    rows = [*EDGE_CASE_ROWS]
    expected = {doc_id: [] for doc_id, _ in EDGE_CASE_ROWS}
    for doc_id in range(200):
        expected[doc_id] = sorted(rng.sample(list(ITEMS), doc_id % 3))
        injected = [
            ITEMS[item_id].upper().replace(" ", ",\n", 2)
            for item_id in expected[doc_id]
        ]
        rows.append(
            (
                doc_id,
                " ".join(
                    [
                        generate_text(doc_id or 100_000, doc_id),
                        *injected,
                        generate_text(doc_id % 5 * 20, -doc_id),
                    ]
                ),
            )
        )
    actual = collect_leaks(
        make_documents_df(spark, rows),
        benchmark,
        LeakRules(words_per_index=words_per_index),
    )
    assert {
        doc_id: [leak["item_id"] for leak in leaks] for doc_id, leaks in actual.items()
    } == expected
    assert {leak["score"] for leaks in actual.values() for leak in leaks} == {1.0}


def test_contamination_requires_ngram_overlap_not_just_shared_words(spark, benchmark):
    words = ITEMS[12].split()
    clean = [
        (1, " ".join(sorted(words))),
        (2, " ".join(words[:8]) + " " + generate_text(50, 1)),
        (3, None),
    ]
    leaked = [(4, replace_words(ITEMS[12], 7, 30)), (5, " ".join(words[:35]))]
    assert_df_rows(
        drop_contaminated(make_documents_df(spark, clean + leaked), benchmark), clean
    )


def test_verifies_questions_and_answers_separately(spark):
    river_question = "Which river flows through old Velmora?"
    tower_question = "Name the tallest old tower of Quill"
    items = [(1, river_question, "the Tassin"), (2, tower_question, None)]
    texts = [
        f"Q: {river_question} A: The Tassin.",
        river_question,
        tower_question,
        "River flows through old Velmora: the Tassin",
    ]
    benchmark = spark.createDataFrame(
        items, "item_id long, question string, answer string"
    )
    actual = collect_leaks(make_documents_df(spark, enumerate(texts)), benchmark)

    doc_freqs = Counter(
        "which river flows through old velmora the tassin the old".split()
    )
    idf = {
        word: math.log(1 + (2 - count + 0.5) / (count + 0.5))
        for word, count in doc_freqs.items()
    }
    partial_score = round(1 - idf["which"] / sum(idf.values()), 6)
    assert {
        doc_id: [tuple(leak.values()) for leak in leaks]
        for doc_id, leaks in actual.items()
    } == {
        0: [(1, 1.0, 1.0, 1.0)],
        1: [],
        2: [(2, 1.0, 1.0, None)],
        3: [(1, partial_score, 5 / 6, 1.0)],
    }


def test_finds_items_shorter_than_a_shingle(spark):
    benchmark = spark.createDataFrame(
        [(1, "Capital of Velmora? Tassin"), (2, "Xylch")], "item_id long, text string"
    )
    texts = [
        f"{generate_text(90, 1)} Capital of Velmora? Tassin. {generate_text(9, 2)}",
        "Tassin, Velmora of capital",
        "a xylch",
        None,
    ]
    actual = collect_leaks(make_documents_df(spark, enumerate(texts)), benchmark)
    assert [[leak["item_id"] for leak in actual[doc_id]] for doc_id in range(4)] == [
        [1],
        [],
        [2],
        [],
    ]


def test_leak_report_matches_brute_force(spark, data_root):
    def load_words_by_id(table):
        rows = collect_rows(spark.read.parquet(f"{data_root}/sf0.001/{table}.parquet"))
        return {row[0]: re.findall(r"[^\W_]+", row[1].lower()) for row in rows}

    def count_covered_words(part, text):
        size = min(5, len(part))
        starts = [
            i
            for i in range(len(part) - size + 1)
            if f" {' '.join(part[i : i + size])} " in text
        ]
        return len({start + offset for start in starts for offset in range(size)})

    def has_leaked(item, text):
        parts = item[: math.ceil(0.75 * len(item))], item[math.ceil(0.75 * len(item)) :]
        leaked_counts = [
            count
            for part in parts
            if (count := count_covered_words(part, text)) >= 0.6 * len(part)
        ]
        return len(leaked_counts) == 2 or sum(leaked_counts) >= 13

    items = load_words_by_id("benchmark")
    texts = {
        i: f" {' '.join(words)} " for i, words in load_words_by_id("documents").items()
    }
    expected = [
        (i, [item_id for item_id in sorted(items) if has_leaked(items[item_id], text)])
        for i, text in texts.items()
    ]
    assert any(leaks for _, leaks in expected)
    assert_df_rows(
        queries.benchmark_leaks(spark, f"{data_root}/sf0.001").select(
            "doc_id", "leaks.item_id"
        ),
        expected,
    )
