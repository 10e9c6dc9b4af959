"""Byte-level BPE encoding and decoding with a given rank table. Neither operation requires a shuffle.

Text is split into pre-tokens, which are encoded in two tiers. A minimal perfect hash looks up those
already in the vocabulary. The rest are encoded by applying BPE merges to their bytes, lowest rank first.
"""

import base64
import functools
import heapq
import itertools
import os
from array import array
from collections.abc import Iterator, Mapping
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import regex
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf

from namelink.functions.runs import sizes_to_offsets, slices_by_size
from namelink.llm.documents import map_texts
from namelink.llm.perfect_hash import PerfectHash

# Pre-tokenizer regex of the common 50k byte-level vocabularies: contractions, letters, numbers, symbols and whitespace.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
MULTILINGUAL_RANKS = "byte_bpe_multi_50k.tiktoken"

_SLICE_SIZE = 2 << 20
# Limits for the per-task merge cache: the number of entries and the length of a cached pre-token.
_MAX_CACHED_PIECES = 300_000
_MAX_CACHED_PIECE_BYTES = 32


def read_ranks(
    name: str = MULTILINGUAL_RANKS, folder: str | None = None
) -> dict[bytes, int]:
    """Read a file with one base64 token and its rank per line from ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    lines = Path(folder or os.environ["TOKENIZER_DIR"], name).read_bytes().splitlines()
    return {
        base64.b64decode(token): int(rank)
        for token, rank in map(bytes.split, filter(None, lines))
    }


class Tokenizer:
    """A BPE tokenizer whose unique token ranks also serve as token ids. It is serialized with every task."""

    def __init__(self, ranks: Mapping[bytes, int], pattern: str = SPLIT_PATTERN):
        if any(bytes([byte]) not in ranks for byte in range(256)):
            raise ValueError("a byte-level vocabulary must hold all 256 single bytes")
        self._ranks = dict(ranks)
        self._pattern = regex.compile(pattern)
        tokens = list(ranks)
        self._perfect_hash = PerfectHash(tokens)
        self._id_in_slot = np.empty(len(tokens), np.int32)
        self._id_in_slot[self._perfect_hash.slots(tokens)] = list(ranks.values())
        token_by_id = {rank: token for token, rank in ranks.items()}
        self._token_of_id = pa.array(
            [token_by_id.get(rank) for rank in range(max(token_by_id) + 1)], pa.binary()
        )
        self._merged: dict[bytes, bytes] = {}

    def encode(self, texts: pa.Array) -> pa.ListArray:
        """Encode each text as a list of token ids."""
        pieces_per_text = [self._pattern.findall(text) for text in texts.to_pylist()]
        pieces = pa.array(
            list(itertools.chain.from_iterable(pieces_per_text)), pa.binary()
        ).dictionary_encode()
        ids = self._encode_pieces(pieces.dictionary).take(pieces.indices)
        return pa.ListArray.from_arrays(
            ids.offsets.take(sizes_to_offsets(list(map(len, pieces_per_text)))),
            ids.values,
        )

    def decode(self, ids: pa.ListArray) -> pa.Array:
        """Decode each list of ids to bytes, or to null if the list is null or contains an unknown id."""
        flat_ids = ids.flatten().fill_null(-1).to_numpy()
        tokens = self._token_of_id.take(
            pa.array(
                flat_ids, mask=(flat_ids < 0) | (flat_ids >= len(self._token_of_id))
            )
        )
        offsets = sizes_to_offsets(ids.value_lengths().fill_null(0).to_numpy())
        return pc.binary_join(
            pa.ListArray.from_arrays(offsets, tokens, mask=ids.is_null()), b""
        )

    def _encode_pieces(self, pieces: pa.Array) -> pa.ListArray:
        piece_bytes = pieces.to_pylist()
        candidate_ids = self._id_in_slot[self._perfect_hash.slots(piece_bytes)]
        is_miss = pc.not_equal(self._token_of_id.take(candidate_ids), pieces).to_numpy(
            zero_copy_only=False
        )
        merged = [
            self._merged.get(piece) or self._merge(piece)
            for piece in itertools.compress(piece_bytes, is_miss)
        ]
        sizes = np.ones(len(pieces), np.int64)
        sizes[is_miss] = (
            np.fromiter(map(len, merged), np.int64) // candidate_ids.itemsize
        )
        ids = np.repeat(candidate_ids, sizes)
        ids[np.repeat(is_miss, sizes)] = np.frombuffer(b"".join(merged), np.int32)
        return pa.ListArray.from_arrays(sizes_to_offsets(sizes), ids)

    def _merge(self, piece: bytes) -> bytes:
        ids = array("i", merge_bytes(piece, self._ranks)).tobytes()
        if (
            len(piece) <= _MAX_CACHED_PIECE_BYTES
            and len(self._merged) < _MAX_CACHED_PIECES
        ):
            self._merged[piece] = ids
        return ids


def merge_bytes(piece: bytes, ranks: Mapping[bytes, int]) -> list[int]:
    """Repeatedly merge the lowest-ranked adjacent pair, leftmost first on ties, and return the resulting token ids.

    Parts are kept in a linked list and candidate merges in a heap, so ``n`` bytes take ``O(n log n)`` time.
    """
    size, get_rank = len(piece), ranks.get
    # ``part_end[i]`` is the end of the part starting at byte ``i``, or 0 once it is merged into the previous part.
    part_end = [*range(1, size + 1), 0]
    prev_start = list(range(-1, size))
    merge_heap = [
        (rank, i, i + 2)
        for i in range(size - 1)
        if (rank := get_rank(piece[i : i + 2])) is not None
    ]
    heapq.heapify(merge_heap)
    push = functools.partial(heapq.heappush, merge_heap)
    while merge_heap:
        _, start, end = heapq.heappop(merge_heap)
        middle = part_end[start]
        if not middle or part_end[middle] != end:
            continue
        part_end[start], part_end[middle], prev_start[end] = end, 0, start
        if start and (rank := get_rank(piece[prev_start[start] : end])) is not None:
            push((rank, prev_start[start], end))
        if end < size and (rank := get_rank(piece[start : part_end[end]])) is not None:
            push((rank, start, part_end[end]))
    return [ranks[piece[start:end]] for start, end in enumerate(part_end) if end]


def encode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a ``token_ids`` column, which is empty for null or empty text. Special tokens are not recognized."""
    return docs.withColumn(
        "token_ids", map_texts(tokenizer.encode, "array<int>", slice_bytes=_SLICE_SIZE)
    )


def decode_documents(docs: DataFrame, tokenizer: Tokenizer) -> DataFrame:
    """Add a binary ``decoded`` column, which is null if ``token_ids`` is null or contains an unknown id."""

    def decode(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for ids in batches:
            for row_slice in slices_by_size(
                ids.value_lengths().fill_null(0).to_numpy() + 1, _SLICE_SIZE
            ):
                yield tokenizer.decode(ids[row_slice])

    return docs.withColumn("decoded", arrow_udf(decode, "binary")("token_ids"))
