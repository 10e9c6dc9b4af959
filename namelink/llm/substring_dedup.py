"""Substring deduplication: remove long spans of text that also occur in other documents."""

import re

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import coalesce, col, collect_set, expr, lit, sort_array

from namelink.llm.documents import (
    join_results,
    document_key,
    map_texts,
    row_struct,
    unpack,
)
from namelink.llm.paragraphs import LshConfig, find_duplicate_paragraphs
from namelink.llm.passages import find_duplicate_passages
from namelink.llm.words import TokenizedTexts
from namelink.session import materialize

MIN_WORDS = 50

_TRAILING_PUNCTUATION = re.compile(r"[^\w\s]*[^\S\n]*")
_RESULT_SCHEMA = (
    "text string, n_removed_words long, n_paragraph_words long, n_passage_words long, "
    "removed array<struct<start:int,end:int>>, kept_in array<bigint>"
)


def remove_repeats(
    docs: DataFrame,
    min_words: int = MIN_WORDS,
    banding: LshConfig = LshConfig(),
    inside_paragraphs: bool = True,
) -> DataFrame:
    """Remove paragraphs of at least ``min_words`` words that have a near-duplicate in a document with a lower id.

    With ``inside_paragraphs``, exact duplicate passages of that length are also removed from ``text``, even if they
    are not whole paragraphs. Matching ignores case and punctuation. Adds ``n_removed_words``, ``removed`` (spans as
    code point offsets into the original text) and ``kept_in`` (ids of the documents that retain the originals).
    Of the removed words, ``n_paragraph_words`` are in duplicate paragraphs and ``n_passage_words`` only in passages.

    Rows with the same id are treated as one document, and duplicates within a single document are kept. Null ids
    sort last. Texts without duplicates, including null texts, are returned unchanged.
    """
    duplicates = find_duplicate_paragraphs(docs, min_words, banding).withColumn(
        "is_paragraph", lit(1)
    )
    if inside_paragraphs:
        duplicates = duplicates.union(
            find_duplicate_passages(docs, min_words).withColumn("is_paragraph", lit(0))
        )
    # The set is bounded, as a document has fewer runs than words. Pack both word indices and the flag into one long.
    runs = collect_set(
        expr("(bigint(first) << 32) + (bigint(after) << 1) + is_paragraph")
    ).alias("runs")
    removals = materialize(
        duplicates.groupBy("document").agg(
            runs, sort_array(collect_set("kept_in")).alias("kept_in")
        )
    )

    joined = join_results(
        docs.select(row_struct(docs), "doc_id"), document_key("row.text"), removals
    )
    joined = joined.withColumn(
        "cut",
        map_texts(
            _remove_spans_batch, _RESULT_SCHEMA, "runs", "kept_in", column="row.text"
        ),
    )
    return unpack(
        joined, col("cut").withField("text", coalesce("cut.text", "row.text"))
    )


def _remove_spans_batch(
    texts: pa.Array, runs: pa.Array, kept_in: pa.Array
) -> list[tuple]:
    return [
        (
            (
                *_remove_spans(texts[row : row + 1], runs[row].values.to_numpy()),
                kept_in[row].as_py(),
            )
            if runs[row].is_valid
            else (None, 0, 0, 0, [], [])
        )
        for row in range(len(texts))
    ]


def _remove_spans(
    text_array: pa.Array, runs: np.ndarray
) -> tuple[str, int, int, int, list[tuple[int, int]]]:
    """Remove each run of words from one text, with its trailing punctuation and, if it fills the line, its newline."""
    words = TokenizedTexts(text_array)
    text = text_array[0].as_py()

    def coverage_mask(runs: np.ndarray) -> np.ndarray:
        opened, closed = (
            np.bincount(ends, minlength=len(words.hashes) + 1)
            for ends in np.divmod(runs >> 1, 1 << 31)
        )
        return np.cumsum(opened - closed) > 0

    removed = coverage_mask(runs)
    n_paragraph_words = coverage_mask(runs[runs % 2 == 1]).sum()
    starts, ends = words.spans(
        *np.flatnonzero(np.diff(removed, prepend=False)).reshape(-1, 2).T
    )
    pieces, spans, cursor = [], [], 0
    for start, end in zip(starts.tolist(), ends.tolist()):
        start = max(start, cursor)
        end = _TRAILING_PUNCTUATION.match(text, max(end, cursor)).end()
        end += text[start - 1 : start] in ("", "\n") and text.startswith("\n", end)
        pieces.append(text[cursor:start])
        spans.append((start, cursor := end))
    return (
        "".join([*pieces, text[cursor:]]),
        removed.sum(),
        n_paragraph_words,
        removed.sum() - n_paragraph_words,
        spans,
    )
