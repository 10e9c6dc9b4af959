"""Document quality filters based on word counts and compression ratio bands. Text is never shuffled.

The compression ratio of prose depends mostly on its length. Repetitive text has a lower ratio,
and encoded or random data a higher one. The default bands are wide enough for any prose, and
:func:`calibrate` narrows them to the typical range of each script in a given corpus.
"""

import bisect
import itertools
import unicodedata
from collections import Counter
from collections.abc import Mapping
from dataclasses import dataclass, field, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import zstandard
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, floor, log2, when, xxhash64

from namelink.llm.documents import map_texts, with_struct_fields

# Each band is (minimum length in bytes, minimum ratio, maximum ratio), where ratio is compressed size / raw size.
# The lower bounds allow for alphabets with two or three bytes per letter, and the upper bounds for ideographs.
PROSE_BANDS = (
    (0, 0.50, float("inf")),
    (128, 0.42, 1.15),
    (256, 0.37, 0.95),
    (512, 0.32, 0.85),
    (1_024, 0.28, 0.76),
    (2_048, 0.25, 0.71),
    (4_096, 0.22, 0.66),
    (16_384, 0.18, 0.60),
    (65_536, 0.15, 0.57),
)

Bands = tuple[tuple[int, float, float], ...]

_CLASSES_PER_DOUBLING = 4
_WIDTHS_PER_BYTE = 4
_SHRINKAGE_PRIOR_COUNT = 10
# Converts the median absolute deviation (MAD) to a standard deviation for normally distributed data.
_MAD_SCALE_FACTOR = 1.4826
_SYMBOLS = b"#*$%&|<>"
_METRICS_SCHEMA = (
    "n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
    "ratio double, lowest_ratio double, highest_ratio double, "
    "n_chunks long, n_repetitive_chunks long, n_incompressible_chunks long"
)


@dataclass(frozen=True)
class QualityRules:
    """Document quality thresholds. Bands are specific to the zstandard ``level`` and can be overridden per script."""

    min_words: int = 50
    max_repeat_percent: int = 50
    bands: Bands = PROSE_BANDS
    level: int = 3
    chunk_bytes: int = 2_048
    max_odd_chunk_share: float = 0.3
    script_bands: Mapping[str, Bands] = field(default_factory=dict)

    def limits(self, num_bytes: int, script: str | None = None) -> tuple[float, float]:
        """Return the minimum and maximum ratio allowed for ``num_bytes`` in ``script`` (see :func:`detect_script`)."""
        bands = self.script_bands.get(script, self.bands)
        return bands[
            max(bisect.bisect_right(bands, num_bytes, key=lambda band: band[0]) - 1, 0)
        ][1:]


def detect_script(text: bytes) -> str:
    """Label the text by what drives its compression ratio: bytes per character and, if above 1, its main script."""
    chars = text.decode(errors="replace")
    if (
        bytes_per_char := round(_WIDTHS_PER_BYTE * len(text) / max(len(chars), 1))
        / _WIDTHS_PER_BYTE
    ) <= 1:
        return "1"
    code_points = np.frombuffer(chars.encode("utf-32-le"), np.uint32)
    median_char = chr(np.quantile(code_points[code_points > 127], 0.5, method="lower"))
    return f"{bytes_per_char} {unicodedata.name(median_char, '?').split()[0] if unicodedata.category(median_char)[0] in 'LM' else 'SIGNS'}"


def calibrate(
    docs: DataFrame, rules: QualityRules = QualityRules(), num_stddevs: float = 4.0
) -> QualityRules:
    """Return the rules with lower bounds raised to ``num_stddevs`` robust standard deviations below the median ratio.

    Bounds are fitted on all distinct texts, per length and script (see :func:`detect_script`), so scripts do not
    affect each other. Bands with few samples stay close to their original width. Upper bounds are unchanged, because
    foreign-language names and quotations make good text compress worse.
    """

    def measure_sizes(texts: pa.Array) -> list[tuple]:
        compress = zstandard.ZstdCompressor(level=rules.level).compress
        return [
            (detect_script(text), len(text), len(compress(text)))
            for text in texts.cast(pa.binary()).to_pylist()
        ]

    def fit_bands(group_key: tuple, histogram: pd.DataFrame) -> pd.DataFrame:
        return pd.DataFrame(
            [
                (*group_key, *band)
                for band in _calibrate_bands(histogram, rules, num_stddevs)
            ]
        )

    sizes = docs.select(
        xxhash64("text"),
        map_texts(measure_sizes, "script string, raw long, compressed long"),
    )
    sizes = (
        sizes.toDF("text_hash", "sizes")
        .select("text_hash", "sizes.*")
        .where("raw > 0")
        .distinct()
    )
    length_class = floor(log2("raw") * _CLASSES_PER_DOUBLING).alias("length_class")
    # Rounding ratios to three decimals keeps each script to tens of thousands of bins, yielding about 100 bands.
    bins = sizes.groupBy(
        "script",
        length_class,
        F.round(col("compressed") / col("raw"), 3).alias("ratio"),
    ).count()
    bands = bins.groupBy("script").applyInPandas(
        fit_bands, "script string, start long, lowest double, highest double"
    )
    by_script = itertools.groupby(sorted(bands.collect()), lambda band: band.script)
    return replace(
        rules,
        script_bands={
            script: tuple(band[1:] for band in group) for script, group in by_script
        },
    )


def judge_quality(docs: DataFrame, rules: QualityRules = QualityRules()) -> DataFrame:
    """Add quality metrics, a ``kept`` flag and the rejection ``reason``, if any, to each document.

    Words are split on ASCII whitespace. The counts are ``n_words``, ``word_chars`` (code points in words),
    ``n_symbols``, ``n_dup_lines`` (non-blank lines that duplicate an earlier line) and ``n_repeat_words``
    (words in any repeated trigram). Too few words or too many repeated words set ``base_failed``,
    so a null or empty text is rejected as ``too_short``, with a null ``ratio``.

    The compression ``ratio`` must also fall within the band for the text's length, as must the ratios of most
    chunks. This catches low-quality sections that the overall ratio averages out. Bounds are inclusive.
    """
    with_metrics = with_struct_fields(
        docs, map_texts(lambda texts: _compute_metrics(texts, rules), _METRICS_SCHEMA)
    )
    too_short = col("n_words") < rules.min_words
    too_many_repeats = 100 * col("n_repeat_words") > rules.max_repeat_percent * col(
        "n_words"
    )

    def exceeds_chunk_limit(count_col: str) -> Column:
        return col(count_col) > rules.max_odd_chunk_share * col("n_chunks")

    reason = (
        when(too_short, "too_short")
        .when(too_many_repeats, "repeated_words")
        .when(col("ratio") < col("lowest_ratio"), "repetitive")
        .when(col("ratio") > col("highest_ratio"), "incompressible")
        .when(exceeds_chunk_limit("n_repetitive_chunks"), "repetitive_chunks")
        .when(exceeds_chunk_limit("n_incompressible_chunks"), "incompressible_chunks")
    )
    return with_metrics.withColumns(
        {
            "base_failed": too_short | too_many_repeats,
            "kept": reason.isNull(),
            "reason": reason,
        }
    )


def _calibrate_bands(
    histogram: pd.DataFrame, rules: QualityRules, num_stddevs: float
) -> Bands:
    def weighted_median(values: pd.Series, counts: pd.Series) -> float:
        return np.quantile(values, 0.5, weights=counts, method="inverted_cdf")

    # Add one extra length class so that texts longer than any observed keep the original bounds.
    length_classes = np.arange(histogram["length_class"].to_numpy().max(initial=-1) + 2)
    min_lengths = (
        np.ceil(2 ** (length_classes / _CLASSES_PER_DOUBLING)).astype(int).tolist()
    )
    stats = pd.DataFrame(
        {"texts": 0.0, "centre": np.nan, "spread": np.nan}, index=length_classes
    )
    for length_class, bins in histogram.groupby("length_class"):
        inliers = bins[bins["ratio"].between(*rules.limits(min_lengths[length_class]))]
        if len(inliers):
            median = weighted_median(inliers["ratio"], inliers["count"])
            stats.loc[length_class] = (
                inliers["count"].sum(),
                median,
                weighted_median(abs(inliers["ratio"] - median), inliers["count"]),
            )

    # Near-duplicates have similar lengths, so a rolling median over length classes is robust even to many of them.
    bands = []
    for min_length, (num_texts, median, mad) in zip(
        min_lengths, stats.rolling(5, 1, center=True).median().fillna(0).to_numpy()
    ):
        (min_ratio, max_ratio), shrinkage = rules.limits(min_length), 1 / (
            1 + (num_texts / _SHRINKAGE_PRIOR_COUNT) ** 2
        )
        slack = max(median - num_stddevs * _MAD_SCALE_FACTOR * mad - min_ratio, 0)
        bands.append(
            (min_length, float(min_ratio + (1 - shrinkage) * slack), max_ratio)
        )
    return (*bands, *[band for band in rules.bands if band[0] > min_lengths[-1]])


def _compute_metrics(texts: pa.Array, rules: QualityRules) -> list[tuple]:
    compressor = zstandard.ZstdCompressor(level=rules.level)
    return [
        (
            *_compute_text_counts(text),
            *_compute_compression_ratios(text, compressor, rules),
        )
        for text in texts.cast(pa.binary()).to_pylist()
    ]


def _compute_text_counts(text: bytes) -> tuple[int, int, int, int, int]:
    words = text.split()
    lines = [line for line in text.split(b"\n") if line.strip()]
    trigrams = list(zip(words, words[1:], words[2:]))
    repeated = {trigram for trigram, count in Counter(trigrams).items() if count > 1}
    starts = (
        [i for i, trigram in enumerate(trigrams) if trigram in repeated]
        if repeated
        else []
    )
    return (
        len(words),
        len(b"".join(words).decode()),
        len(text) - len(text.translate(None, _SYMBOLS)),
        len(lines) - len(set(lines)),
        len({start + offset for start in starts for offset in range(3)}),
    )


def _compute_compression_ratios(
    text: bytes, compressor: zstandard.ZstdCompressor, rules: QualityRules
) -> tuple:
    chunk_size = rules.chunk_bytes
    # The last chunk overlaps the previous one so that all chunks are the same size.
    starts = (
        [*range(0, len(text) - chunk_size, chunk_size), len(text) - chunk_size]
        if len(text) > chunk_size
        else []
    )
    chunks = (text[start : start + chunk_size] for start in starts)
    chunk_stats = [
        (
            len(compressor.compress(chunk)) / chunk_size,
            *rules.limits(chunk_size, detect_script(chunk)),
        )
        for chunk in chunks
    ]
    return (
        len(compressor.compress(text)) / len(text) if text else None,
        *rules.limits(len(text), detect_script(text)),
        len(chunk_stats),
        sum(ratio < min_ratio for ratio, min_ratio, _ in chunk_stats),
        sum(ratio > max_ratio for ratio, _, max_ratio in chunk_stats),
    )
