"""A common interface to pretrained tokenizers: encode space-prefixed text and look up the bytes of each token id."""

import abc
import itertools
import os
import re
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import sentencepiece
import tokenizers

from namelink.functions.runs import sizes_to_offsets

# Bytes that map to themselves in a byte-level vocabulary. The rest map to code points starting at U+0100.
_PRINTABLE_BYTES = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
_SPACE_MARKER = "▁"
_WORDS_PER_CALL = 64


class TokenLayout:
    """The tokenizer metadata needed for alignment: token ``sizes`` in bytes and the storage format of the ids."""

    def __init__(self, sizes: np.ndarray):
        self.sizes = sizes
        self._id_type = np.min_scalar_type(len(sizes) - 1).newbyteorder("<")

    def pack(self, ids: pa.ListArray) -> pa.Array:
        """Pack each list of ids into one binary value, which uses far less memory in Spark than an array."""
        offsets = (
            sizes_to_offsets(ids.value_lengths().to_numpy()) * self._id_type.itemsize
        )
        return _build_string_array(
            ids.flatten().to_numpy().astype(self._id_type), offsets
        ).view(pa.binary())

    def unpack(self, packed: pa.Array) -> pa.ListArray:
        """Restore the lists of ids from the output of :meth:`pack`."""
        data, offsets = _to_bytes_and_offsets(packed)
        return pa.ListArray.from_arrays(
            offsets // self._id_type.itemsize, data.view(self._id_type).astype(np.int32)
        )


class Codec(abc.ABC):
    """A tokenizer and the ``token_bytes`` of its ids. It is serialized with the job, so executors need no model file."""

    def __init__(self, token_bytes: list[bytes]):
        self.token_bytes = pa.array(token_bytes, pa.binary())
        self.layout = TokenLayout(pc.binary_length(self.token_bytes).to_numpy())
        self.keeps_words_apart = not any(
            re.search(rb"[!-~] ", token) for token in token_bytes
        )

    def __len__(self) -> int:
        return len(self.token_bytes)

    @abc.abstractmethod
    def _ids(self, prefixed_texts: list[str]) -> list[list[int]]:
        """Encode space-prefixed texts with the underlying tokenizer library."""

    def encode(self, prefixed_texts: pa.Array) -> pa.ListArray:
        """Return the token ids of space-prefixed texts, or null where the ids do not decode back to the text."""
        ids = pa.array(self._ids(prefixed_texts.to_pylist()), pa.list_(pa.int32()))
        decoded = pc.binary_join(
            pa.ListArray.from_arrays(ids.offsets, self.token_bytes.take(ids.values)),
            b"",
        )
        return pc.if_else(
            pc.equal(decoded, prefixed_texts.cast(pa.binary())), ids, None
        )

    def encode_words(self, words: pa.Array) -> pa.ListArray:
        """Like :meth:`encode` for words from :func:`split_words`, but concatenate many words per tokenizer call."""
        data, offsets = _to_bytes_and_offsets(words)
        is_chunk_end = ~_is_visible_ascii(data[offsets[1:] - 1]) | (
            np.arange(len(words))[::-1] % _WORDS_PER_CALL == 0
        )
        chunk_offsets = np.append(0, np.flatnonzero(is_chunk_end) + 1)
        chunk_ids = self.encode(_build_string_array(data, offsets[chunk_offsets]))
        is_valid = np.repeat(
            chunk_ids.is_valid().to_numpy(zero_copy_only=False), np.diff(chunk_offsets)
        )

        ids = chunk_ids.flatten()
        splits = np.searchsorted(
            sizes_to_offsets(self.layout.sizes[ids.to_numpy()]),
            sizes_to_offsets(np.diff(offsets)[is_valid]),
        )
        batched_ids = pa.ListArray.from_arrays(splits, ids)
        fallback_ids = self.encode(words.filter(~is_valid))
        return pa.concat_arrays([batched_ids, fallback_ids]).take(
            np.argsort(np.argsort(~is_valid, kind="stable"))
        )


class ByteLevelCodec(Codec):
    """A byte-level BPE in the JSON format of the ``tokenizers`` library. Special tokens are encoded as plain text."""

    def __init__(self, path: str | Path):
        self._tokenizer = tokenizers.Tokenizer.from_file(str(path))
        char_to_byte = dict(
            zip(
                itertools.count(0x100),
                (byte for byte in range(0x100) if byte not in _PRINTABLE_BYTES),
            )
        )
        tokens = map(
            self._tokenizer.id_to_token, range(self._tokenizer.get_vocab_size())
        )
        super().__init__(
            [
                (token or "").translate(char_to_byte).encode("latin-1", "replace")
                for token in tokens
            ]
        )

    def _ids(self, prefixed_texts: list[str]) -> list[list[int]]:
        # Each task has one core. Apply both settings here because neither survives serialization to the executor.
        os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
        self._tokenizer.encode_special_tokens = True
        return [
            self._tokenizer.encode_batch_fast([text], add_special_tokens=False)[0].ids
            for text in prefixed_texts
        ]


class SentencePieceCodec(Codec):
    """A SentencePiece model that adds the leading space itself."""

    def __init__(self, path: str | Path):
        self._model = sentencepiece.SentencePieceProcessor(model_file=str(path))
        super().__init__(
            [self._spelling(token_id) for token_id in range(len(self._model))]
        )

    def _spelling(self, token_id: int) -> bytes:
        piece = self._model.id_to_piece(token_id).replace(_SPACE_MARKER, " ")
        return (
            bytes([int(piece[1:-1], 16)])
            if self._model.is_byte(token_id)
            else piece.encode()
        )

    def _ids(self, prefixed_texts: list[str]) -> list[list[int]]:
        # A lone space reaches the model as an empty string, to which it adds no leading space.
        space_ids = [self._model.piece_to_id(_SPACE_MARKER)]
        return [self._model.encode(text[1:]) or space_ids for text in prefixed_texts]


def load_codec(file_name: str, directory: str | None = None) -> Codec:
    """Load a tokenizer from a ``.json`` or ``.model`` file in ``directory``, which defaults to ``$TOKENIZER_DIR``."""
    path = Path(directory or os.environ["TOKENIZER_DIR"], file_name)
    return ByteLevelCodec(path) if path.suffix == ".json" else SentencePieceCodec(path)


def split_words(prefixed_texts: pa.Array) -> pa.ListArray:
    """Split space-prefixed texts before every space that follows a visible ASCII character."""
    data, text_offsets = _to_bytes_and_offsets(prefixed_texts)
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[1:-1] = _is_visible_ascii(data[:-1]) & (data[1:] == ord(" "))
    is_boundary[text_offsets] = True
    word_offsets = np.flatnonzero(is_boundary)
    return pa.ListArray.from_arrays(
        np.searchsorted(word_offsets, text_offsets),
        _build_string_array(data, word_offsets),
    )


def _is_visible_ascii(data: np.ndarray) -> np.ndarray:
    return (data >= ord("!")) & (data <= ord("~"))


def _to_bytes_and_offsets(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    joined = pc.binary_join(
        pa.ListArray.from_arrays([0, len(texts)], texts.cast(pa.binary())), b""
    )
    return np.frombuffer(joined[0].as_buffer(), np.uint8), sizes_to_offsets(
        pc.binary_length(texts).to_numpy()
    )


def _build_string_array(data: np.ndarray, offsets: np.ndarray) -> pa.Array:
    return pa.StringArray.from_buffers(
        len(offsets) - 1, pa.py_buffer(offsets.astype(np.int32)), pa.py_buffer(data)
    )
