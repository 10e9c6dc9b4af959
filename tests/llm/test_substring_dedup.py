import itertools
import random

import pytest

from namelink.llm import queries
from namelink.llm.paragraphs import LshConfig, find_duplicate_paragraphs
from namelink.llm.passages import find_duplicate_passages
from namelink.llm.substring_dedup import remove_repeats
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    generate_text,
)
from tests.support import assert_df_rows, assert_rows_equal, collect_rows


def make_shingles(text, length):
    words = text.split()
    return [
        tuple(words[start : start + length]) for start in range(len(words) - length + 1)
    ]


@pytest.mark.parametrize("similarity, recall", [(0.8, 0.999), (0.5, 0.99), (0.95, 0.9)])
def test_lsh_tuning_meets_recall_within_hash_budget(similarity, recall):
    bands, rows = LshConfig(similarity=similarity, recall=recall).tune()
    assert bands * rows <= 128 and 1 - (1 - similarity**rows) ** bands >= recall
    assert 1 - (1 - similarity ** (rows + 1)) ** (128 // (rows + 1)) < recall


def test_duplicate_components_match_all_pairs_reference(spark, without_broadcast):
    """Small edits accumulate within each cluster, so most members are dissimilar to their LSH bucket's leader."""
    rng, texts = random.Random(4), [generate_text(90, seed) for seed in range(4)]
    for variant_no in range(250):
        positions = rng.sample(range(90), rng.choice([1, 1, 2, 3]))
        texts.append(
            replace_words(rng.choice(texts), *positions, mark=f"m{variant_no}x")
        )
    texts += [texts[9]] * 30
    rng.shuffle(texts)

    shingles, groups = [set(make_shingles(text, 5)) for text in texts], {
        i: frozenset([i]) for i in range(len(texts))
    }
    for a, b in itertools.combinations(groups, 2):
        if 5 * len(shingles[a] & shingles[b]) >= 4 * len(shingles[a] | shingles[b]):
            groups |= dict.fromkeys(groups[a] | groups[b], groups[a] | groups[b])
    assert 10 < len(set(groups.values())) < len(texts) / 2

    lsh_config = LshConfig(recall=0.999999, shingles_per_tile=700)
    duplicates_df = find_duplicate_paragraphs(
        make_documents_df(spark, enumerate(texts)), 50, lsh_config
    ).select("document.doc_id", "kept_in")
    assert_df_rows(
        duplicates_df,
        [(i, min(group)) for i, group in groups.items() if i != min(group)],
    )


@pytest.mark.parametrize("crowded", [6, 1_000])
def test_finds_all_duplicate_windows(spark, crowded):
    rng = random.Random(6)
    word_pool = generate_text(300, "pool").split()

    def sample_excerpt():
        start = rng.randrange(len(word_pool))
        return (
            word_pool[start : start + rng.randint(5, 30)]
            + generate_text(rng.randint(0, 9), rng.random()).split()
        )

    rows = [
        (i, " ".join(sample_excerpt() + sample_excerpt() + sample_excerpt()))
        for i in range(60)
    ] + [(60, "la " * 400), (61, "la " * 12)]
    first_doc_ids = {
        window: i for i, text in reversed(rows) for window in make_shingles(text, 12)
    }
    expected = [
        (i, pos, first_doc_ids[window])
        for i, text in rows
        for pos, window in enumerate(make_shingles(text, 12))
    ]
    passages = collect_rows(
        find_duplicate_passages(make_documents_df(spark, rows), 12, crowded)
    )
    actual = [
        (key["doc_id"], pos, kept_in)
        for key, start, end, kept_in in passages
        for pos in range(start, end - 11)
    ]
    assert_rows_equal(actual, [row for row in expected if row[0] != row[2]])


def test_removes_only_duplicate_spans(spark):
    paragraph = generate_text(80, 1) + "."
    passage = generate_text(50, 2)
    short_text = generate_text(49, 3)
    unique_text = generate_text(60, 4)
    long_text = generate_text(150_000, 5)
    unchanged = [
        *EDGE_CASE_ROWS,
        (1, f"{paragraph}\nfirst {passage} last\n{short_text}"),
        (2, short_text),
        (3, f"{unique_text}\n{unique_text}"),
    ]
    changed = [
        (4, f"Intro 🙂\n{replace_words(paragraph, 40)}\nOutro", "Intro 🙂\nOutro", 80),
        *[(5, f"Über {passage.upper().replace(' ', ',\n', 9)}! ende", "Über ende", 50)]
        * 2,
        (6, f"{long_text} {passage}", f"{long_text} ", 50),
        (None, paragraph, "", 80),
    ]
    result = collect_rows(
        remove_repeats(
            make_documents_df(spark, unchanged + [row[:2] for row in changed])
        )
    )
    assert_rows_equal(
        [
            (doc_id, text, n_removed, kept_in)
            for doc_id, text, n_removed, *_, kept_in in result
        ],
        [(*row, 0, []) for row in unchanged]
        + [(doc_id, text, n_removed, [1]) for doc_id, _, text, n_removed in changed],
    )
    spans = next(removed for doc_id, *_, removed, _ in result if doc_id == 4)
    assert spans == [
        {"start": len("Intro 🙂\n"), "end": len(changed[0][1]) - len("Outro")}
    ]
    assert {row[0]: row[3:5] for row in result if row[2]} == {
        4: (80, 0),
        5: (0, 50),
        6: (0, 50),
        None: (80, 0),
    }


def reference_duplicate_positions(texts):
    """For each text, yield the word positions in paragraphs, and in windows, that duplicate an earlier text."""
    paragraphs = []
    for doc_id, text in enumerate(texts):
        lines = text.split("\n")
        for line, end in zip(
            lines, itertools.accumulate(len(line.split()) for line in lines)
        ):
            if len(line.split()) >= 50:
                paragraphs.append(
                    (
                        doc_id,
                        range(end - len(line.split()), end),
                        set(make_shingles(line, 5)),
                    )
                )
    groups = {index: frozenset([index]) for index in range(len(paragraphs))}
    for (i, (*_, a)), (j, (*_, b)) in itertools.combinations(enumerate(paragraphs), 2):
        if 5 * len(a & b) >= 4 * len(a | b):
            groups |= dict.fromkeys(groups[i] | groups[j], groups[i] | groups[j])
    duplicates = [
        paragraph
        for index, paragraph in enumerate(paragraphs)
        if paragraphs[min(groups[index])][0] < paragraph[0]
    ]

    seen = set()
    for doc_id, text in enumerate(texts):
        starts = [
            start
            for start, window in enumerate(make_shingles(text, 50))
            if window in seen
        ]
        paragraph_positions = {
            pos
            for duplicate_doc_id, positions, _ in duplicates
            if duplicate_doc_id == doc_id
            for pos in positions
        }
        yield paragraph_positions, {
            pos for start in starts for pos in range(start, start + 50)
        }
        seen.update(make_shingles(text, 50))


def test_report_matches_reference(spark, tmp_path):
    rng = random.Random(9)
    text_pool = [
        generate_text(n_words, n_words) for n_words in (49, 50, 70, 90, 120, 200)
    ]

    def generate_line():
        shared = rng.choice(text_pool)
        unique = generate_text(rng.randrange(80), rng.random())
        near_duplicate = replace_words(
            shared, rng.randrange(90), mark=f"m{rng.randrange(99)}x"
        )
        return rng.choice(
            [
                unique,
                unique,
                shared,
                near_duplicate,
                f"{unique} {shared}",
                shared.replace(" ", "\n", 30),
            ]
        )

    texts = [
        "\n".join(generate_line() for _ in range(rng.randrange(5))) for _ in range(80)
    ]
    make_documents_df(spark, enumerate(texts)).write.parquet(
        str(tmp_path / "documents.parquet")
    )
    expected = []
    for doc_id, (paragraph_positions, window_positions) in enumerate(
        reference_duplicate_positions(texts)
    ):
        removed = paragraph_positions | window_positions
        remaining_words = [
            word for pos, word in enumerate(texts[doc_id].split()) if pos not in removed
        ]
        expected.append(
            (
                doc_id,
                bool(removed),
                len(paragraph_positions),
                len(removed - paragraph_positions),
                remaining_words,
            )
        )
    assert any(row[2] for row in expected) and any(row[3] for row in expected)

    report_df = queries.deduplicated_texts(spark, str(tmp_path))
    actual = collect_rows(
        report_df.select(
            "doc_id", "has_repeats", "n_paragraph_words", "n_passage_words", "text"
        )
    )
    assert_rows_equal([(*counts, text.split()) for *counts, text in actual], expected)
