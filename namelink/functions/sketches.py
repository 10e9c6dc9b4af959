"""Fixed-size name sketches, and the upper bounds on a pair's score derived from them.

Every score is based on a common subsequence of two strings built from the names' words. Two strings of
lengths ``m`` and ``n`` with a common subsequence of ``c`` characters share ``c`` characters and,
once padded with a space at both ends, at least ``3c + 1 - m - n`` bigrams (Gravano et al., VLDB
2001). Neither count depends on word order.

A sketch stores a name's letters, bigrams and words as hashed bit sets. Hash collisions can only
overestimate similarity, so pruning on a bound never causes false negatives.
"""

import functools

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array_join, arrow_udf, length
from pyspark.sql.types import BinaryType

from namelink.functions.alignment import to_code_points, text_lengths
from namelink.functions.runs import slices_by_size
from namelink.functions.scores import (
    PARTIAL_WEIGHT,
    SET_WEIGHT,
    SORT_WEIGHT,
    WORDLESS_SCORE,
)
from namelink.functions.text import ColumnOrName, distinct_words, words

_SKETCH_DTYPE = np.dtype(
    [
        ("letters", "<u8", (2,)),
        ("bigrams", "<u8", (16,)),
        ("words", "<u8", (2,)),
        # The name's raw length, its length with spaces collapsed, and its length with words also deduplicated.
        ("length", "<i4"),
        ("sort_length", "<i4"),
        ("set_length", "<i4"),
    ],
    align=True,
)
_CHARACTERS_PER_STEP = 1 << 15
_GOLDEN_RATIO = np.uint64(0x9E3779B97F4A7C15)


class BitSets:
    """One bit set per name, with the number of its members lost to hash collisions (``hidden``)."""

    def __init__(self, bits: np.ndarray, member_counts: np.ndarray):
        self.bits = np.ascontiguousarray(bits)
        self.hidden = member_counts - _count_bits(self.bits)

    def shared(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return an upper bound on the intersection size of the sets in rows ``a`` and ``b``."""
        intersection = self.bits.take(a, axis=0) & self.bits.take(b, axis=0)
        return _count_bits(intersection) + np.minimum(
            self.hidden.take(a), self.hidden.take(b)
        )


class Sketches:
    """A column of sketches, laid out for vectorized comparison of row pairs.

    The coarse sets are the same sets folded into fewer bits, for cheaper prefiltering.
    """

    def __init__(self, column: pa.ChunkedArray):
        fields = unpack_records(column, _SKETCH_DTYPE)
        self.length = fields["length"].copy()
        self.sort_length = fields["sort_length"].copy()
        self.set_length = fields["set_length"].copy()
        self.letters = BitSets(fields["letters"], self.length)
        self.bigrams = BitSets(fields["bigrams"], self.length + 1)
        self.words = BitSets(fields["words"], self.set_length + 1)
        self.coarse_letters = BitSets(_fold_bits(self.letters.bits, 2), self.length)
        self.coarse_bigrams = BitSets(_fold_bits(self.bigrams.bits, 4), self.length + 1)

    def rough_bound(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return a looser :meth:`score_bound` that uses only the coarse bigram count."""
        bigrams = np.maximum(self.coarse_bigrams.shared(a, b), 1)
        set_length_a = self.set_length.take(a)
        set_length_b = self.set_length.take(b)
        min_length = np.minimum(set_length_a, set_length_b)
        aligned = _ratio(
            (bigrams - 1 + set_length_a + set_length_b) / 3, set_length_a + set_length_b
        )
        contained = _ratio(bigrams - 1, bigrams - 1 + min_length)
        covered = (bigrams + 1 + min_length) / 2
        bound = (SORT_WEIGHT + SET_WEIGHT) * np.maximum(aligned, contained)
        return np.where(
            min_length > 0,
            bound + PARTIAL_WEIGHT * _ratio(covered, covered + min_length),
            WORDLESS_SCORE,
        )

    def score_bound(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Return an upper bound on the score of the names in rows ``a`` and ``b``."""
        letters = self.letters.shared(a, b)
        bigrams = self.bigrams.shared(a, b)
        min_length = np.minimum(self.length[a], self.length[b])
        min_set_length = np.minimum(self.set_length[a], self.set_length[b])
        sort_total = self.sort_length[a] + self.sort_length[b]
        set_total = self.set_length[a] + self.set_length[b]

        sort = _ratio(np.minimum(letters, (bigrams - 1 + sort_total) // 3), sort_total)
        aligned = _ratio(
            np.minimum(
                np.minimum(letters, min_set_length), (bigrams - 1 + set_total) // 3
            ),
            set_total,
        )
        shared_words = np.clip(
            np.minimum(self.words.shared(a, b), bigrams) - 1, 0, letters
        )
        contained = _ratio(shared_words, shared_words + min_set_length)
        # For given counts, the best window extends past one end of the name and matches every character it covers.
        covered = np.minimum(letters, (bigrams + 1 + min_length) / 2)
        partial = _ratio(covered, covered + min_length)

        bound = (
            SORT_WEIGHT * sort
            + SET_WEIGHT * np.maximum(aligned, contained)
            + PARTIAL_WEIGHT * partial
        )
        return np.where(min_set_length > 0, bound, WORDLESS_SCORE)


def sketch_name(name: ColumnOrName) -> Column:
    """Return the name's sketch as a binary column that :class:`Sketches` can read."""
    return arrow_udf(_sketch, BinaryType())(
        name, distinct_words(name), length(array_join(words(name), " "))
    )


def compute_sketches(names: pa.ChunkedArray) -> pa.ChunkedArray:
    """Compute the same sketches as :func:`sketch_name` inside a task, once per distinct name."""
    encoded = names.combine_chunks().dictionary_encode()
    chunks = []
    for batch in slices_by_size(
        text_lengths(encoded.dictionary) + 1, _CHARACTERS_PER_STEP
    ):
        distinct_names = encoded.dictionary[batch]
        tokenized = [
            list(filter(None, name.split(" "))) for name in distinct_names.to_pylist()
        ]
        word_lists = pa.array(
            [list(dict.fromkeys(tokens)) for tokens in tokenized], pa.list_(pa.string())
        )
        chunks.append(
            _sketch(
                distinct_names,
                word_lists,
                pa.array([len(" ".join(tokens)) for tokens in tokenized]),
            )
        )
    return pa.chunked_array(chunks, pa.binary()).take(encoded.indices)


def padded_code_points(names: pa.Array) -> np.ndarray:
    """Return the code points of all names, with a space before, between and after them."""
    return np.pad(to_code_points(names, " "), 1, constant_values=ord(" ")).astype(
        np.int64
    )


def bigram_hashes(codes: np.ndarray) -> np.ndarray:
    """Hash each pair of adjacent code points."""
    return mix_hash(codes[:-1] << 32 | codes[1:])


def mix_hash(values: np.ndarray) -> np.ndarray:
    """Mix integers into well-distributed 64-bit hashes."""
    mixed = values.astype(np.uint64) * _GOLDEN_RATIO
    mixed = (mixed ^ (mixed >> 32)) * _GOLDEN_RATIO
    return mixed ^ (mixed >> 32)


def pack_records(records: np.ndarray) -> pa.Array:
    """Serialize NumPy records to a binary column so that they can pass through Spark."""
    packed = pa.Array.from_buffers(
        pa.binary(records.itemsize),
        len(records),
        [None, pa.py_buffer(records.tobytes())],
    )
    return packed.cast(pa.binary())


def unpack_records(column: pa.ChunkedArray, layout: np.dtype) -> np.ndarray:
    """Deserialize a column produced by :func:`pack_records`."""
    packed = column.cast(pa.binary(layout.itemsize)).combine_chunks()
    return np.frombuffer(
        packed.buffers()[1], layout, len(packed), packed.offset * layout.itemsize
    )


def _sketch(names: pa.Array, word_lists: pa.Array, sort_lengths: pa.Array) -> pa.Array:
    sketches = np.zeros(len(names), _SKETCH_DTYPE)
    sketches["length"], sketches["sort_length"] = text_lengths(names), sort_lengths
    codes = padded_code_points(names)
    owner = np.repeat(np.arange(len(names)), sketches["length"] + 1)
    _set_member_bits(sketches["bigrams"], owner, bigram_hashes(codes))
    # Map the space to the code point before "a", so that it and the Latin alphabet fill 27 bits without collisions.
    letters = np.where(codes[1:] == ord(" "), ord("a") - 1, codes[1:])
    in_name = np.diff(owner, append=len(names)) == 0
    _set_member_bits(sketches["letters"], owner[in_name], letters[in_name])

    # A word counts once for each of its characters and once for its space.
    all_words = word_lists.flatten()
    hashes = pd.util.hash_array(
        all_words.to_numpy(zero_copy_only=False), categorize=False
    )
    spans = text_lengths(all_words) + 1
    owner = np.repeat(word_lists.value_parent_indices().to_numpy(), spans)
    _set_member_bits(sketches["words"], owner, np.repeat(hashes, spans))
    sketches["set_length"] = np.maximum(np.bincount(owner, minlength=len(names)) - 1, 0)
    return pack_records(sketches)


def _set_member_bits(
    bit_sets: np.ndarray, owner: np.ndarray, members: np.ndarray
) -> None:
    """Set a bit for each member in its owner's row. Each repeat of a member is offset by another 27 bits."""
    width = 64 * bit_sets.shape[1]
    bit_indices = np.sort(owner * width + (members.view(np.int64) & (width - 1)))
    position = np.arange(len(bit_indices))
    occurrence = position - np.maximum.accumulate(
        position * (np.diff(bit_indices, prepend=-1) != 0)
    )
    bits = np.zeros(len(bit_sets) * width, bool)
    bits[owner * width + ((bit_indices + 27 * occurrence) & (width - 1))] = True
    bit_sets[:] = np.packbits(bits).view("<u8").reshape(bit_sets.shape)


def _ratio(common_length: np.ndarray, total_length: np.ndarray) -> np.ndarray:
    return 200.0 * common_length / np.maximum(total_length, 1)


def _fold_bits(bits: np.ndarray, num_parts: int) -> np.ndarray:
    return functools.reduce(np.bitwise_or, np.hsplit(bits, num_parts))


def _count_bits(bits: np.ndarray) -> np.ndarray:
    # A matrix product sums short rows several times faster than ``sum`` does.
    return (np.bitwise_count(bits) @ np.ones(bits.shape[1], np.float32)).astype(
        np.int32
    )
