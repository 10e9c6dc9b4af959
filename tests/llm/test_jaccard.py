import itertools
import random

import numpy as np
import pytest

from namelink.llm import queries, set_join
from namelink.llm.jaccard import cluster_similar_documents, find_similar_pairs
from namelink.llm.set_join import SetJoinConfig, choose_boundary, find_similar_sets
from namelink.session import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    replace_words,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_df_rows, collect_rows


def make_shingles(text, length=5):
    words = (text or "").encode().lower().split()
    return (
        {tuple(words[i : i + length]) for i in range(max(len(words) - length + 1, 1))}
        if words
        else set()
    )


def make_thue_morse_word(letters):
    """Return a Thue-Morse word, whose polynomial hash modulo 2 ** 64 is unchanged by swapping its two letters."""
    return "".join(letters[i.bit_count() % 2] for i in range(2_048))


def reference_similar_pairs(sets, min_percent=80):
    for (i, a), (j, b) in itertools.combinations(enumerate(sets), 2):
        if a and 100 * len(a & b) >= min_percent * len(a | b):
            yield i, j, len(a & b) / len(a | b)


def reference_clusters(rows):
    sets = [make_shingles(text) for _, text in rows]
    clusters = [{index} for index in range(len(rows))]
    for i, j, _ in reference_similar_pairs(sets):
        for index in (
            (merged := clusters[i] | clusters[j]) if j not in clusters[i] else ()
        ):
            clusters[index] = merged
    min_doc_ids = [
        min({rows[index][0] for index in cluster} - {None}, default=None)
        for cluster in clusters
    ]
    return [
        (doc_id, len(shingles), component_id)
        for (doc_id, _), shingles, component_id in zip(rows, sets, min_doc_ids)
    ]


@pytest.mark.parametrize(
    "rule",
    [
        SetJoinConfig(),
        SetJoinConfig(80, 2, 0),
        SetJoinConfig(50, 3, 6),
        SetJoinConfig(30, 2, 99),
        SetJoinConfig(100, 1),
    ],
    ids=str,
)
def test_finds_all_similar_pairs_for_any_size_boundary(spark, rule):
    rng = random.Random(rule.min_percent)
    bases = [
        rng.sample(range(40), rng.choice([0, 1, 2, 4, 5, 9, 20, 30])) for _ in range(40)
    ]
    sets = [
        {*base[rng.randrange(3) :], *rng.sample(range(60), rng.randrange(3))}
        for base in bases * 5
    ]
    sets_df = spark.createDataFrame(
        list(enumerate(map(list, sets))), "id long, elements array<bigint>"
    )
    assert_df_rows(
        find_similar_sets(materialize(sets_df), rule),
        reference_similar_pairs(sets, rule.min_percent),
    )


def test_chooses_boundary_where_subset_enumeration_stops_being_cheaper():
    sizes = np.array([2, 5, 10, 100])
    set_counts = np.array([10, 10, 10, 10])
    assert choose_boundary(sizes, set_counts, sizes * set_counts, 2) == 0
    assert choose_boundary(sizes, set_counts, 20 * sizes * set_counts, 2) == 11
    assert choose_boundary(sizes, set_counts, 5_000 * sizes * set_counts, 2) == 101


@pytest.mark.usefixtures("without_broadcast")
def test_clusters_match_brute_force(spark, monkeypatch):
    monkeypatch.setattr("namelink.operators.skew.ROWS_PER_SALT", 10)
    monkeypatch.setattr("namelink.operators.skew.ROWS_PER_FANNING_SALT", 10)
    words = [f"w{i}" for i in range(300)]
    base = generate_text(90, 1)
    long_text = generate_text(20_000, 2)
    texts = [
        *[" ".join(words[start : start + 49]) for start in (0, 5, 10, 15, 21, 26)],
        *[
            replace_words(
                base, *random.Random(seed).sample(range(90), seed % 4), mark=f"m{seed}"
            )
            for seed in range(60)
        ],
        *[base.upper(), base.replace(" ", "\t\r\n"), "one", "ONE ", "one\0", "É", "é"],
        *[long_text, replace_words(long_text, 19_990)],
        *[make_thue_morse_word(letters) for letters in ("ab", "ba", "AB")],
        *[
            f"{generate_text(40, 3)} {generate_text(seed, seed)}"
            for seed in range(1, 20)
        ],
    ]
    rows = [*EDGE_CASE_ROWS, *enumerate(texts, 1), (None, base)]
    assert_df_rows(
        cluster_similar_documents(
            with_conflicting_columns(make_documents_df(spark, rows))
        ),
        reference_clusters(rows),
    )


def test_pairs_distinct_texts_and_maps_exact_duplicates_to_representative(spark):
    base = generate_text(104, 1)
    pairs_df, members_df = find_similar_pairs(
        make_documents_df(
            spark,
            [(3, base), (2, base), (7, replace_words(base, 50)), (8, ""), (9, "a")],
        )
    )
    assert_df_rows(pairs_df, [(2, 7, 95 / 105)])
    assert_df_rows(members_df, [(2, 2), (3, 2), (7, 7), (8, None), (9, 9)])


def test_large_near_duplicate_cluster_avoids_all_pairs_comparison(spark, monkeypatch):
    original_verify = set_join._verified
    pair_counts = []

    def verify_spy(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(set_join, "_verified", verify_spy)
    rows = [
        (doc_id, replace_words(generate_text(200, 1), doc_id % 200, mark=f"m{doc_id}"))
        for doc_id in range(1_000)
    ]
    assert_df_rows(
        cluster_similar_documents(make_documents_df(spark, rows))
        .groupBy("component_id")
        .count(),
        [(0, len(rows))],
    )
    assert sum(pair_counts) < 10 * len(rows)


def test_jaccard_report_matches_reference(spark, data_root):
    rows = collect_rows(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select(
            "doc_id", "text"
        )
    )
    assert_df_rows(
        queries.jaccard_groups(spark, f"{data_root}/sf0.001"), reference_clusters(rows)
    )
