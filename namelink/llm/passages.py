"""Find exact duplicate passages across documents, regardless of paragraph boundaries.

Paragraph deduplication misses a passage that is pasted into the middle of a paragraph or spread over
short lines. To catch these, every sliding *window* of the minimum length gets a single MinHash value.
*Runs* of consecutive windows share that value (Schleimer et al., SIGMOD 2003), so few values are shuffled.
Only runs whose MinHash collides with another document's are then compared window by window.
"""

import functools
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    collect_set,
    count,
    explode,
    inline,
    lit,
    pmod,
    posexplode,
    when,
)

from namelink.functions.runs import sizes_to_offsets, expand_ranges, find_run_starts
from namelink.llm.arrays import RangeHashes
from namelink.llm.documents import join_results, document_key, map_texts
from namelink.llm.words import TokenizedTexts
from namelink.operators.skew import skew_join_with_counts
from namelink.session import materialize, drop_scratch_tables, task_count

# Runs that share a MinHash are compared in a single task. Above this many, their windows go through a Spark join.
HOT_KEY_THRESHOLD = 2_000

# Shingle length as a fraction of window length. Longer shingles give fewer chance collisions but shorter runs.
_SHINGLE_LENGTH_RATIO = 0.4
_MAX_WINDOWS_PER_RUN = 256
_WINDOWS_PER_TASK = 1_000_000
_WINDOW_RUNS_SCHEMA = "array<struct<min_hash:bigint,crowded:boolean,first:int,size:int,windows:array<bigint>>>"
_DUPLICATES_SCHEMA = "document struct<doc_id:bigint,text_hash:bigint>, first long, after long, kept_in long"


class _WindowRuns(NamedTuple):
    """Runs of consecutive windows that share a MinHash, with each run's starting word index and window count."""

    min_hashes: np.ndarray
    starts: np.ndarray
    sizes: np.ndarray


def find_duplicate_passages(
    docs: DataFrame, length: int, hot_key_threshold: int = HOT_KEY_THRESHOLD
) -> DataFrame:
    """Return spans covering every window of ``length`` words that also occurs in a document with a lower id.

    Each row has the ``document``, the word range ``[first, after)``, and the lowest such id as ``kept_in``.
    """
    docs = docs.select("doc_id", "text")
    min_hashes = map_texts(
        functools.partial(_compute_min_hashes, length), "array<bigint>"
    )
    fingerprints = docs.select(
        document_key().alias("document"), min_hashes.alias("hashes")
    )
    fingerprints = materialize(
        fingerprints.select("document", explode("hashes").alias("hash"))
    )
    colliding = collect_set("hash").alias("colliding")
    hot = collect_set(when(col("count") > hot_key_threshold, col("hash"))).alias("hot")
    candidates = materialize(
        _filter_shared_hashes(fingerprints).groupBy("document").agg(colliding, hot)
    )
    drop_scratch_tables(fingerprints)

    doc_runs = map_texts(
        functools.partial(_find_colliding_runs, length),
        _WINDOW_RUNS_SCHEMA,
        "colliding",
        "hot",
    ).alias("found")
    doc_runs = join_results(docs, document_key(), candidates, "inner").select(
        document_key().alias("document"), doc_runs
    )
    runs = materialize(doc_runs.select("document", inline("found")))
    duplicates = _find_duplicates_by_bucket(runs.filter("NOT crowded"), length).union(
        _find_duplicates_by_join(runs.filter("crowded"), length)
    )
    duplicates = materialize(duplicates)
    drop_scratch_tables(candidates, runs)
    return duplicates


def _find_duplicates_by_bucket(runs: DataFrame, length: int) -> DataFrame:
    def compare_windows(bucket: pa.Table) -> pa.Table:
        documents, run_starts, windows = (
            bucket[column].combine_chunks()
            for column in ("document", "first", "windows")
        )
        doc_ids = documents.field("doc_id").fill_null(np.iinfo(np.int64).max).to_numpy()
        row_indices, word_indices = expand_ranges(
            run_starts.to_numpy(), windows.value_lengths().to_numpy()
        )
        encoded = windows.flatten().dictionary_encode()
        window_ids = encoded.indices.to_numpy()
        min_doc_ids = np.full(len(encoded.dictionary), doc_ids.max())
        np.minimum.at(min_doc_ids, window_ids, doc_ids[row_indices])
        starts = find_run_starts(row_indices, min_doc_ids[window_ids])
        lasts = np.append(starts[1:], len(row_indices)) - 1
        starts, lasts = (
            bounds[min_doc_ids[window_ids[starts]] < doc_ids[row_indices[starts]]]
            for bounds in (starts, lasts)
        )
        spans = {
            "first": word_indices[starts],
            "after": word_indices[lasts] + length,
            "kept_in": min_doc_ids[window_ids[starts]],
        }
        return pa.table({"document": documents.take(row_indices[starts])} | spans)

    spark = runs.sparkSession
    num_windows = runs.agg(F.sum("size")).first()[0] or 0
    num_buckets = max(
        task_count(spark, num_windows, _WINDOWS_PER_TASK),
        spark._jconf.numShufflePartitions(),
    )
    bucketed = runs.withColumn("bucket", pmod(F.hash("min_hash"), lit(num_buckets)))
    return (
        bucketed.repartitionById(num_buckets, "bucket")
        .groupBy("bucket")
        .applyInArrow(compare_windows, _DUPLICATES_SCHEMA)
    )


def _find_duplicates_by_join(runs: DataFrame, length: int) -> DataFrame:
    windows = runs.select(
        "document", "first", posexplode("windows").alias("step", "hash")
    )
    duplicates = _filter_shared_hashes(windows).filter(
        ~col("document.doc_id").eqNullSafe(col("kept_in"))
    )
    return duplicates.selectExpr(
        "document", "first + step", f"first + step + {length:d}", "kept_in"
    )


def _filter_shared_hashes(df: DataFrame) -> DataFrame:
    """Keep rows whose ``hash`` occurs under multiple doc ids, adding its ``count`` and the lowest id as ``kept_in``."""
    doc_id = col("document.doc_id")
    is_shared = (F.min(doc_id) < F.max(doc_id)) | count(doc_id).between(
        1, count("*") - 1
    )
    hash_stats = df.groupBy("hash").agg(
        when(is_shared, F.min(doc_id)).alias("kept_in"), count("*").alias("count")
    )
    return skew_join_with_counts(df, materialize(hash_stats.dropna()), "hash", "count")


def _build_window_runs(
    words: TokenizedTexts, range_hashes: RangeHashes, length: int
) -> _WindowRuns:
    shingle_words = max(int(_SHINGLE_LENGTH_RATIO * length), 1)
    min_hashes = range_hashes.windows(shingle_words).view(np.int64)
    covered_words = shingle_words
    while covered_words < length:
        stride = min(covered_words - shingle_words + 1, length - covered_words)
        min_hashes = np.minimum(min_hashes[:-stride], min_hashes[stride:])
        covered_words = covered_words + stride
    text_indices, window_starts = expand_ranges(
        words.bounds[:-1], np.maximum(np.diff(words.bounds) - length + 1, 0)
    )
    run_starts = find_run_starts(
        min_hashes[window_starts],
        text_indices,
        (window_starts - words.bounds[text_indices]) // _MAX_WINDOWS_PER_RUN,
    )
    return _WindowRuns(
        min_hashes[window_starts[run_starts]],
        window_starts[run_starts],
        np.diff(run_starts, append=len(window_starts)),
    )


def _compute_min_hashes(length: int, texts: pa.Array) -> pa.Array:
    words = TokenizedTexts(texts)
    runs = _build_window_runs(words, RangeHashes(words.hashes), length)
    return pa.ListArray.from_arrays(
        np.searchsorted(runs.starts, words.bounds), runs.min_hashes
    )


def _find_colliding_runs(
    length: int, texts: pa.Array, colliding: pa.Array, hot: pa.Array
) -> pa.Array:
    words = TokenizedTexts(texts)
    runs = _build_window_runs(words, range_hashes := RangeHashes(words.hashes), length)
    is_colliding = np.isin(runs.min_hashes, colliding.flatten().to_numpy())
    min_hashes, starts, sizes = (column[is_colliding] for column in runs)
    _, window_starts = expand_ranges(starts, sizes)
    fields = {
        "min_hash": min_hashes,
        "crowded": np.isin(min_hashes, hot.flatten().to_numpy()),
        "first": starts - words.bounds[words.text[starts]],
        "size": sizes,
        "windows": pa.ListArray.from_arrays(
            sizes_to_offsets(sizes),
            range_hashes.between(window_starts, window_starts + length).view(np.int64),
        ),
    }
    return pa.ListArray.from_arrays(
        np.searchsorted(starts, words.bounds), pa.record_batch(fields).to_struct_array()
    )
