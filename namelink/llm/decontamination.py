"""Detect benchmark contamination in training documents. The corpus is not shuffled if all items fit in one index.

Benchmark items are split into short chunks (*entries*) and indexed with BM25 weights. Each *passage* of each document
is used as a query and retrieves every entry for which it reaches a given fraction of that entry's maximum
score. The candidates are then verified by shingle overlap, separately for the item's question and answer.
"""

import functools
import math
from collections import defaultdict
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_set,
    concat,
    flatten,
    floor,
    lit,
    log1p,
    monotonically_increasing_id,
    pmod,
    posexplode,
    sha2,
    size,
    sort_array,
    struct,
    xxhash64,
)

from namelink.llm.arrays import RangeHashes
from namelink.llm.documents import (
    join_results,
    map_texts,
    row_struct,
    unpack,
    sanitize_text,
)
from namelink.llm.wand import BlockMaxIndex
from namelink.llm.words import TokenizedTexts
from namelink.operators.skew import skew_join
from namelink.session import materialize

_LEAKS_SCHEMA = "array<struct<item_id:bigint,score:double,question_overlap:double,answer_overlap:double>>"


@dataclass(frozen=True)
class LeakRules:
    """Settings for candidate retrieval and leak verification.

    The overlap of a question or answer is the fraction of its words covered by shingles that also occur in the
    document. An item has leaked if both overlaps reach ``min_overlap``, or if one does and covers at least
    ``telling_words`` words. Passages overlap by ``entry_words``, so a copied entry always fits within one passage.
    """

    min_score: float = 0.5
    k1: float = 1.2
    b: float = 0.75
    entry_words: int = 32
    shingle_words: int = 5
    min_overlap: float = 0.6
    telling_words: int = 13
    words_per_index: int = 1_000_000


def find_leaks(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Add a ``leaks`` array, sorted by ``item_id``, and a ``contaminated`` flag to each document.

    The benchmark needs an integer ``item_id`` and either ``question`` and ``answer``, or a ``text`` whose last
    quarter is treated as the answer. Case and punctuation are ignored. Duplicate items count once, a missing
    question or answer has a null overlap and need not match, and an item with no words never leaks. An item shorter
    than a shingle matches any verbatim occurrence, so an item that is a common phrase flags many documents.

    Each task holds an index of about ``words_per_index`` words. Larger benchmarks take several passes over the corpus,
    using the same weights and giving the same result. These passes store only the leaks, which are joined back by text hash.
    """
    items = materialize(_items(benchmark))
    num_words, num_entries = items.agg(
        F.sum(size("words")), F.sum(_entry_count(rules))
    ).first()
    num_passes = math.ceil((num_words or 0) / rules.words_per_index)
    postings = (
        materialize(_build_postings(items, num_entries, num_words / num_entries, rules))
        if num_passes
        else None
    )

    def build_leaks_column(pass_index: int) -> Column:
        in_pass = pmod(xxhash64("item"), lit(num_passes)) == pass_index
        finder = _LeakFinder(
            items.filter(in_pass).toArrow(), postings.filter(in_pass).toArrow(), rules
        )
        return map_texts(finder.leaks, _LEAKS_SCHEMA).alias("leaks")

    empty_leaks = array().cast(_LEAKS_SCHEMA)
    text_hash = sha2(sanitize_text(), 256).alias("text_hash")
    if num_passes <= 1:
        leaks_df = docs.withColumn(
            "leaks", build_leaks_column(0) if num_passes else empty_leaks
        )
    else:
        pass_dfs = [
            materialize(
                docs.select(text_hash, build_leaks_column(i)).filter("size(leaks) > 0")
            )
            for i in range(num_passes)
        ]
        by_text = functools.reduce(DataFrame.union, pass_dfs).groupBy("text_hash")
        leaks_df = join_results(
            docs,
            text_hash,
            materialize(by_text.agg(flatten(collect_set("leaks")).alias("leaks"))),
        )
    leaks_df = leaks_df.select(
        row_struct(docs), sort_array(coalesce("leaks", empty_leaks)).alias("leaks")
    )
    return unpack(leaks_df, struct((size("leaks") > 0).alias("contaminated"), "leaks"))


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, rules: LeakRules = LeakRules()
) -> DataFrame:
    """Return the documents that have no leaks, with their columns unchanged."""
    leaks_df = find_leaks(
        docs.select(row_struct(docs), "doc_id", "text"), benchmark, rules
    )
    return leaks_df.filter(~col("contaminated")).select("row.*")


def _items(benchmark: DataFrame) -> DataFrame:
    """Return the hashed ``words`` of each distinct item. The first ``question_words`` of them form the question."""

    def hash_words(texts: pa.Array) -> pa.Array:
        words = TokenizedTexts(texts)
        return pa.ListArray.from_arrays(words.bounds, words.hashes.view(np.int64))

    def tokenize_column(column: str) -> Column:
        return map_texts(hash_words, "array<bigint>", column=column).alias(column)

    item_id = col("item_id").cast("long")
    if {"question", "answer"} <= set(benchmark.columns):
        qa_df = benchmark.select(
            item_id, tokenize_column("question"), tokenize_column("answer")
        )
        items = qa_df.select("item_id", concat("question", "answer"), size("question"))
    else:
        text_df = benchmark.select(item_id, tokenize_column("text"))
        items = text_df.select("item_id", "text", ceil(0.75 * size("text")))
    items = items.toDF("item_id", "words", "question_words").filter(size("words") > 0)
    return items.distinct().withColumn("item", monotonically_increasing_id())


def _entry_count(rules: LeakRules) -> Column:
    return ceil(size("words") / rules.entry_words)


def _build_postings(
    items: DataFrame, num_entries: int, mean_length: float, rules: LeakRules
) -> DataFrame:
    """Compute the ``impact`` of each ``term`` per ``item`` and ``part``: its BM25 weight, normalized by the part's total."""
    words = items.select(
        "item", (_entry_count(rules) / size("words")).alias("pace"), posexplode("words")
    )
    term_counts = words.groupBy(
        "item", floor(col("pos") * col("pace")).alias("part"), col("col").alias("term")
    )
    term_counts = materialize(term_counts.count())
    idf = log1p((num_entries - F.count("*") + 0.5) / (F.count("*") + 0.5))
    term_idfs = term_counts.groupBy("term").agg(idf.alias("rarity"))
    entry_window = Window.partitionBy("item", "part")
    tf = col("count")
    saturation = rules.k1 * (
        1 - rules.b + rules.b * F.sum(tf).over(entry_window) / mean_length
    )
    weighted = skew_join(term_counts, term_idfs, "term").withColumn(
        "weight", col("rarity") * tf / (tf + saturation)
    )
    return weighted.select(
        "item",
        "part",
        "term",
        (col("weight") / F.sum("weight").over(entry_window)).alias("impact"),
    )


class _LeakFinder:
    """An inverted index over a subset of the items, plus their word hashes for verifying candidates."""

    def __init__(self, items: pa.Table, postings: pa.Table, rules: LeakRules):
        self._rules = rules
        self._items = items.sort_by("item").combine_chunks()
        item, part, term, impact = (column.to_numpy() for column in postings.columns)
        max_parts = int(part.max(initial=0)) + 1
        item_rows = np.searchsorted(self._items["item"].to_numpy(), item)
        entry_keys, entry_ids = np.unique(
            item_rows * max_parts + part, return_inverse=True
        )
        self._row_of_entry = entry_keys // max_parts
        self._index = BlockMaxIndex(term, entry_ids, impact)

    def leaks(self, texts: pa.Array) -> list[list[tuple]]:
        words = TokenizedTexts(texts)
        leaks_by_text = [[] for _ in texts]
        for text_index, scores in self._retrieve(words).items():
            doc_shingles = _Shingles(
                words.hashes[words.bounds[text_index] : words.bounds[text_index + 1]]
            )
            for item_row, score in scores.items():
                if overlaps := self._verify(doc_shingles, item_row):
                    leaks_by_text[text_index].append(
                        (
                            self._items["item_id"][item_row].as_py(),
                            round(score, 6),
                            *overlaps,
                        )
                    )
        return leaks_by_text

    def _retrieve(self, words: TokenizedTexts) -> dict[int, dict[int, float]]:
        """Return the candidate items for each text, with the best score each gets from any of its passages."""
        overlap = self._rules.entry_words
        passage_index, offset = np.divmod(
            np.arange(len(words.text)) - words.bounds[words.text], 2 * overlap
        )
        # A passage's id is the index of its first word. Its leading words also belong to the previous passage.
        passage_ids = np.arange(len(words.text)) - offset
        terms = words.hashes.view(np.int64)
        in_overlap = (offset < overlap) & (passage_index > 0)
        passage_ids = np.append(passage_ids, passage_ids[in_overlap] - 2 * overlap)
        terms = np.append(terms, terms[in_overlap])
        best_scores = defaultdict(dict)
        for passage_id, entry_id, score in self._index.search(
            passage_ids, terms, self._rules.min_score
        ):
            scores = best_scores[words.text[passage_id]]
            item_row = self._row_of_entry[entry_id]
            scores[item_row] = max(score, scores.get(item_row, 0))
        return best_scores

    def _verify(
        self, doc_shingles: "_Shingles", item_row: int
    ) -> list[float | None] | None:
        """Return the item's question and answer overlaps if they qualify as a leak, otherwise ``None``."""
        rules = self._rules
        hashes = self._items["words"][item_row].values.to_numpy().view(np.uint64)
        parts = np.split(hashes, [self._items["question_words"][item_row].as_py()])
        coverage = [
            (doc_shingles.covers(part, rules.shingle_words), len(part))
            for part in parts
        ]
        leaked_counts = [
            count for count, length in coverage if count >= rules.min_overlap * length
        ]
        if (
            len(leaked_counts) == len(parts)
            or sum(leaked_counts) >= rules.telling_words
        ):
            return [count / length if length else None for count, length in coverage]
        return None


class _Shingles:
    """The shingle hashes of one document, computed lazily and cached by shingle length."""

    def __init__(self, words: np.ndarray):
        self._ranges = RangeHashes(words)
        self._by_length = {}

    def covers(self, words: np.ndarray, shingle_words: int) -> int:
        """Count the ``words`` covered by the document's shingles. A sequence shorter than a shingle must match in full."""
        if not (length := min(shingle_words, len(words))):
            return 0
        if length not in self._by_length:
            self._by_length[length] = set(self._ranges.windows(length).tolist())
        matches = [
            shingle in self._by_length[length]
            for shingle in RangeHashes(words).windows(length).tolist()
        ]
        return np.count_nonzero(np.convolve(matches, np.ones(length)))
