"""Vectorized tokenization of texts into hashed words, ignoring case and punctuation."""

import unicodedata

import numpy as np
import pyarrow as pa

from namelink.functions.runs import sizes_to_offsets
from namelink.llm.arrays import RangeHashes

# Kana and Han characters are written without spaces, so each counts as a word.
_CJK_CODE_POINTS = range(0x3040, 0xA000)
# Maps each letter, mark and number in the Basic Multilingual Plane to lowercase, and any other character to zero.
_CASE_FOLD_TABLE = np.array(
    [
        ord(char.lower()[0]) if unicodedata.category(char)[0] in "LMN" else 0
        for char in map(chr, range(1 << 16))
    ],
    np.uint16,
)


class TokenizedTexts:
    """The words of a batch of texts, in order. A word is a run of letters, marks, numbers and characters above U+FFFF.

    Text ``t`` covers the word indices ``bounds[t]:bounds[t + 1]``. For each word, ``text`` holds its text index,
    ``starts`` and ``ends`` its code point offsets in the concatenated texts, and ``hashes`` its 64-bit hash.
    """

    def __init__(self, texts: pa.Array):
        strings = texts.to_pylist()
        self._codes = np.frombuffer(
            "\n".join(["", *strings, ""]).encode("utf-32-le"), np.uint32
        )
        case_folded = np.where(
            self._codes < len(_CASE_FOLD_TABLE),
            _CASE_FOLD_TABLE.take(self._codes, mode="clip"),
            self._codes,
        )
        is_word_char = case_folded != 0
        is_joinable = is_word_char & (
            (case_folded < _CJK_CODE_POINTS.start)
            | (case_folded >= _CJK_CODE_POINTS.stop)
        )
        is_boundary = ~(is_joinable[:-1] & is_joinable[1:])
        self.starts = np.flatnonzero(is_boundary & is_word_char[1:]) + 1
        self.ends = np.flatnonzero(is_boundary & is_word_char[:-1]) + 1
        self._origins = sizes_to_offsets([len(string) + 1 for string in strings]) + 1
        self.bounds = np.searchsorted(self.starts, self._origins)
        self.text = np.repeat(np.arange(len(strings)), np.diff(self.bounds))
        self.characters = RangeHashes(case_folded)
        self.hashes = self.characters.between(self.starts, self.ends)

    def line_bounds(self) -> np.ndarray:
        """Return word index boundaries like ``bounds``, but per line instead of per text."""
        return np.searchsorted(self.starts, np.flatnonzero(self._codes == ord("\n")))

    def spans(
        self, word_starts: np.ndarray, word_stops: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        """Convert half-open word ranges to start and end code point offsets within their own texts."""
        text_offsets = self._origins[self.text[word_starts]]
        return (
            self.starts[word_starts] - text_offsets,
            self.ends[word_stops - 1] - text_offsets,
        )
