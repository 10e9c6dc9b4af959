import hashlib
import itertools
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
import sentencepiece
import tokenizers
from hypothesis import given, strategies

from namelink.llm import queries
from namelink.llm.bpe import read_ranks
from namelink.llm.merge_path import partition_merge_path, merge_token_ends
from namelink.llm.token_alignment import (
    TokenizerPair,
    count_links,
    with_alignment_stats,
    tokenize_both,
    with_alignment_groups,
    with_token_ids,
    with_alignment_links,
)
from namelink.llm.token_codecs import load_codec
from namelink.session import materialize
from tests.llm.corpus import (
    EDGE_CASE_ROWS,
    make_documents_df,
    generate_text,
    with_conflicting_columns,
)
from tests.support import assert_df_rows, collect_rows

FRAGMENTS = [*"  \n\t\xa0'é東🙂.\0", "  ", "the", "ing", "'s", "12", "<s>", "<0x41>"]
RNG = random.Random(1)
ROWS = [
    *EDGE_CASE_ROWS,
    *enumerate(
        [
            " ",
            "a ",
            "  a  ",
            "x <|endoftext|> y",
            "a mark ▁ of its own",
            "z" * 30_000,
            generate_text(5_000, 1),
        ],
        1,
    ),
    *[
        (doc_id, "".join(RNG.choices(FRAGMENTS, k=RNG.randrange(1, 30))))
        for doc_id in range(10, 400)
    ],
]


def reference_alignment(a_ends, b_ends):
    """Map each byte to its token in both tokenizations and its group, and return the distinct index triples."""
    shared_ends = sorted(set(a_ends) & set(b_ends))
    indices = [
        np.searchsorted(ends, range(max(shared_ends, default=0)), "right").tolist()
        for ends in (a_ends, b_ends, shared_ends)
    ]
    return sorted(set(zip(*indices)))


@pytest.fixture(scope="module")
def pair(ranks):
    return TokenizerPair(
        load_codec("byte_bpe_50k.json"), load_codec("piece_bpe_32k.model")
    )


@pytest.fixture(scope="module")
def plain_alignment(ranks):
    """Return a function that computes reference token ids and links by running both libraries on the full text."""
    a_tokenizer = tokenizers.Tokenizer.from_file(
        f"{os.environ['TOKENIZER_DIR']}/byte_bpe_50k.json"
    )
    a_tokenizer.encode_special_tokens = True
    b_tokenizer = sentencepiece.SentencePieceProcessor(
        model_file=f"{os.environ['TOKENIZER_DIR']}/piece_bpe_32k.model"
    )
    bytes_by_rank = {
        rank: token for token, rank in read_ranks("byte_bpe_50k.tiktoken").items()
    }

    def piece_to_bytes(piece):
        return (
            bytes.fromhex(piece[3:5])
            if re.fullmatch("<0x..>", piece)
            else piece.replace("▁", " ").encode()
        )

    def align(text):
        a_ids = a_tokenizer.encode(f" {text}", add_special_tokens=False).ids
        b_ids = b_tokenizer.encode(text or "")
        tokenizations = [bytes_by_rank[i] for i in a_ids], [
            piece_to_bytes(b_tokenizer.id_to_piece(i)) for i in b_ids
        ]
        if not text or any(
            b"".join(tokens) != f" {text}".encode() for tokens in tokenizations
        ):
            return [], [], []
        return (
            a_ids,
            b_ids,
            reference_alignment(
                *[
                    list(itertools.accumulate(map(len, tokens)))
                    for tokens in tokenizations
                ]
            ),
        )

    return align


def reference_report(rows, align):
    aligned = [(doc_id, *align(text)) for doc_id, text in rows]
    counts = Counter(
        (a_ids[a], b_ids[b]) for _, a_ids, b_ids, links in aligned for a, b, _ in links
    )
    max_counts = {b_id: count for (_, b_id), count in reversed(counts.most_common())}
    for doc_id, a_ids, b_ids, links in aligned:
        groups = []
        for _, group_links in itertools.groupby(links, lambda link: link[2]):
            sides = zip((a_ids, b_ids), zip(*group_links))
            groups.append(
                "|".join(
                    ",".join(str(ids[pos]) for pos in sorted(set(positions)))
                    for ids, positions in sides
                )
            )
        link_counts = [
            (counts[a_ids[a], b_ids[b]], max_counts[b_ids[b]]) for a, b, _ in links
        ]
        totals = sum(count == max_count for count, max_count in link_counts), sum(
            count for count, _ in link_counts
        )
        yield doc_id, len(a_ids), len(b_ids), len(groups), len(
            links
        ), *totals, ";".join(groups)


@given(*[strategies.sets(strategies.integers(1, 39))] * 2, strategies.integers(1, 70))
def test_links_and_groups_are_independent_of_chunk_size(
    a_boundaries, b_boundaries, chunk_size
):
    a_ends, b_ends = (
        np.array(sorted({*boundaries, 40}))
        for boundaries in (a_boundaries, b_boundaries)
    )
    merged = sorted([(end, 0) for end in a_ends] + [(end, 1) for end in b_ends])
    expected = [
        sum(side == 0 for _, side in merged[:steps]) for steps in range(len(merged) + 1)
    ]
    assert (
        partition_merge_path(a_ends, b_ends, np.arange(len(merged) + 1)).tolist()
        == expected
    )
    assert list(
        zip(*merge_token_ends(a_ends, b_ends, chunk_size)[:3])
    ) == reference_alignment(a_ends, b_ends)


@pytest.mark.parametrize("by_words", [True, False])
def test_ids_and_links_match_full_text_tokenization(
    spark, pair, plain_alignment, monkeypatch, by_words
):
    for codec in (pair.a, pair.b):
        assert codec.keeps_words_apart
        monkeypatch.setattr(codec, "keeps_words_apart", by_words)
    tokens_df = tokenize_both(make_documents_df(spark, ROWS).coalesce(2), pair)
    actual = collect_rows(
        with_alignment_links(with_token_ids(tokens_df, pair), pair).select(
            "doc_id", "text", "a_ids", "b_ids", "links"
        )
    )
    assert len(actual) == len(ROWS)
    for _, text, a_ids, b_ids, links in actual:
        assert (
            a_ids,
            b_ids,
            [tuple(link.values()) for link in links],
        ) == plain_alignment(text)


def test_groups_cover_same_byte_spans_in_both_tokenizations(
    spark, pair, plain_alignment
):
    vocabs = pair.a.token_bytes.to_pylist(), pair.b.token_bytes.to_pylist()
    groups_df = with_alignment_groups(
        tokenize_both(make_documents_df(spark, ROWS).coalesce(2), pair), pair
    )
    for text, groups in collect_rows(groups_df.select("text", "groups")):
        *ids, links = plain_alignment(text)
        prefixed_bytes = f" {text}".encode()
        spans = [prefixed_bytes[group["start"] : group["end"]] for group in groups]
        assert len(groups) == len({group for *_, group in links})
        assert all(
            previous["end"] == current["start"]
            for previous, current in itertools.pairwise(groups)
        )
        for field, expected_ids, vocab in zip(("a_ids", "b_ids"), ids, vocabs):
            assert [i for group in groups for i in group[field]] == expected_ids
            assert [
                b"".join(vocab[i] for i in group[field]) for group in groups
            ] == spans


@pytest.mark.parametrize("shared_pairs", [20, 1_000_000])
def test_stats_are_independent_of_shared_pairs_limit(
    spark, pair, plain_alignment, shared_pairs
):
    tokens_df = materialize(
        tokenize_both(
            with_conflicting_columns(make_documents_df(spark, ROWS).coalesce(2)), pair
        )
    )
    stats_df = with_alignment_stats(
        tokens_df, pair, count_links(tokens_df, pair), shared_pairs
    ).filter("row = 'row'")
    columns = (
        "doc_id",
        "n_a",
        "n_b",
        "n_groups",
        "n_links",
        "n_best",
        "count_sum",
        "groups",
    )
    assert stats_df.columns[: len(tokens_df.columns)] == tokens_df.columns
    assert_df_rows(
        stats_df.selectExpr(*columns), reference_report(ROWS, plain_alignment)
    )


def test_corpus_without_tokens_returns_zero_counts(spark, pair):
    tokens_df = tokenize_both(make_documents_df(spark, [(1, None), (2, "▁")]), pair)
    stats_df = with_alignment_stats(tokens_df, pair, count_links(tokens_df, pair)).drop(
        "text"
    )
    assert_df_rows(
        stats_df, [(doc_id, 0, 0, b"", b"", "", 0, 0, 0, 0) for doc_id in (1, 2)]
    )
    assert_df_rows(
        with_alignment_groups(tokens_df, pair).select("groups"), [([],), ([],)]
    )


def test_report_matches_reference(spark, data_root, plain_alignment):
    rows = collect_rows(
        spark.read.parquet(f"{data_root}/sf0.001/documents.parquet").select(
            "doc_id", "text"
        )
    )
    report = reference_report(rows, plain_alignment)
    expected = [
        (*counts, groups and hashlib.sha256(groups.encode()).hexdigest())
        for *counts, groups in report
    ]
    assert_df_rows(queries.token_alignments(spark, f"{data_root}/sf0.001"), expected)
