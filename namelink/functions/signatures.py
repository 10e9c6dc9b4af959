"""Blocking signatures: any two similar names share one, and frequent ones can be extended to be more selective.

Two names that reach a threshold are either spelled similarly, or their shared words make up most of one of them.
Similarly spelled names have a common subsequence with few gaps, either with their words sorted or with the shared
words first. Treating both names as cyclic strings, there is a starting point from which the gap rate never exceeds its
average (the cycle lemma, as used by Karkkainen and Na, ALENEX 2007). At a threshold of 85, the names match there on a
three-character *anchor*, on two more characters given one skip between them, on the next two given another, and so on.

A name's initial signatures are its words and its anchors. Each can be replaced by several longer signatures, which
similar names still share and few others do:

* a *window* (an anchor plus the following characters) is extended by two characters in every way its skips allow;
* a word is combined with each other word of the name, and with each window of the name.

Names with the same ``key`` form a candidate pair, unless they also have the same ``lead_in``. That is the character
before the anchor, or the word that the anchor begins: names that share it are already paired one position earlier, or
by that word. A pair is also excluded if one name's ``skipped`` count exceeds the other's remaining budget, ``spare``.
``ways`` is a signature's fan-out when extended, and ``window`` or ``words`` holds the state needed to extend it.
"""

import math
from collections.abc import Sequence

import numpy as np
import pandas as pd
import pyarrow as pa

from namelink.functions.runs import sizes_to_offsets, expand_ranges
from namelink.functions.scores import min_word_score
from namelink.functions.sketches import mix_hash, pack_records, unpack_records

COUNT_FIELDS = dict.fromkeys(["ways", "skipped", "spare"], pa.int32())
SIGNATURE_SCHEMA = pa.schema(
    {
        "key": pa.int64(),
        "lead_in": pa.int64(),
        "window": pa.binary(),
        "words": pa.string(),
    }
    | COUNT_FIELDS
)
# A name whose distinct words exceed this length would fan out too much, so it pairs with all names that share a word.
MAX_SPLIT_NAME_LENGTH = 200

_LOOKAHEAD = 13
# ``matched`` counts the characters matched so far; ``taken`` and ``skipped`` count those consumed from ``ahead``.
WINDOW_DTYPE = np.dtype(
    [
        ("matched", "u1"),
        ("taken", "u1"),
        ("skipped", "u1"),
        ("ahead", "u1", (_LOOKAHEAD,)),
    ]
)
# All two-character extensions, fewest skips first: the total skips, and the skips before the first character.
_SKIPS, _EARLY_SKIPS = (skips.astype(np.int16) for skips in np.tril_indices(_LOOKAHEAD))
# Higher thresholds would allow longer anchors, but those would be no more selective.
_MAX_LINKS_PER_BREAK = 3
_MOSTLY_THE_WORD, _AFTER_THE_WORD = 1, 2

WordCycle = tuple[str, ...]


class SignatureScheme:
    """Generates signatures for one threshold. In each returned table, ``owner`` is the index of the source row."""

    def __init__(self, threshold: float):
        self._least_ratio = min_word_score(threshold) / 100
        min_similarity = round(100 * self._least_ratio, 4)
        links_per_break = min(
            min_similarity / max(200 - 2 * min_similarity, 1), _MAX_LINKS_PER_BREAK
        )
        self.anchor = math.floor(links_per_break) + 1
        # The combined skip budget of two names before their next match, indexed by the characters matched so far.
        self._skips = (
            np.ceil((np.arange(256) / max(links_per_break, 1)).round(9)) - 1
        ).astype(np.int16)

    def first_signatures(self, names: Sequence[str]) -> pa.Table:
        """Return the initial word and anchor signatures of the names."""
        sorted_words = [tuple(sorted(filter(None, name.split(" ")))) for name in names]
        word_owner, words = _flatten([dict.fromkeys(cycle) for cycle in sorted_words])
        within_limit = [
            _word_set_length(cycle) <= MAX_SPLIT_NAME_LENGTH for cycle in sorted_words
        ]
        texts = [
            (
                " ".join(_rotate_cycle(sorted_words[row], word))
                if within_limit[row]
                else None
            )
            for row, word in zip(word_owner, words)
        ]
        by_word = _build_signature_table(
            word_owner,
            _hash_texts(words),
            words=texts,
            ways=[len(text or "") + 2 for text in texts],
        )
        owner, cycles = _flatten(
            [
                dict.fromkeys([cycle, tuple(dict.fromkeys(cycle))])
                for cycle in sorted_words
            ]
        )
        return pa.concat_tables(
            [
                by_word,
                self._windows(owner, cycles, np.zeros(len(owner), np.uint64), False),
            ]
        )

    def longer(self, signatures: pa.Table) -> pa.Table:
        """Return the extended signatures that replace ``signatures``, all of which must have ``ways > 0``."""
        is_window = signatures["window"].is_valid().to_numpy()
        parts = []
        for extend, mask in (
            (self.longer_words, ~is_window),
            (self._longer_windows, is_window),
        ):
            extended = extend(signatures.filter(mask))
            parts.append(
                extended.set_column(
                    0, "owner", [np.flatnonzero(mask)[extended["owner"].to_numpy()]]
                )
            )
        return pa.concat_tables(parts)

    def longer_words(self, signatures: pa.Table) -> pa.Table:
        """Extend word signatures; see :meth:`longer`.

        Matching names that share a word either share a second word, are spelled similarly, or one consists mostly
        of that word.
        """
        keys = signatures["key"].to_numpy().view(np.uint64)
        texts = signatures["words"].to_pylist()
        rotated = [tuple(text.split(" ")) if text else () for text in texts]
        is_minor_word = np.array(
            [
                bool(cycle) and not self._is_mostly_first_word(cycle)
                for cycle in rotated
            ],
            bool,
        )
        lead_in = pa.array(np.zeros(len(keys), np.int64), mask=~is_minor_word)
        by_dominant_word = _build_signature_table(
            np.arange(len(keys)),
            mix_hash(mix_hash(keys) + _MOSTLY_THE_WORD),
            lead_in=lead_in,
        )

        other_words = [sorted(set(cycle) - set(cycle[:1])) for cycle in rotated]
        pair_owner, second_words = _flatten(
            [
                [word for word in rest if word > cycle[0]]
                for cycle, rest in zip(rotated, other_words)
            ]
        )
        by_word_pair = _build_signature_table(
            pair_owner, mix_hash(mix_hash(keys[pair_owner]) + _hash_texts(second_words))
        )
        owner, cycles = _flatten(
            [
                dict.fromkeys([cycle, (*cycle[:1], *rest)])
                for cycle, rest in zip(rotated, other_words)
            ]
        )
        return pa.concat_tables(
            [
                by_dominant_word,
                by_word_pair,
                self._windows(owner, cycles, keys[owner], True),
            ]
        )

    def shared_skips(self, windows: np.ndarray) -> np.ndarray:
        """Return the combined skip budget for two names paired by each window."""
        return self._skips.take(windows["matched"] - 1)

    def ways(self, windows: np.ndarray) -> np.ndarray:
        """Return each window's maximum fan-out. Windows with the same key are either all extendable or none is."""
        max_skips = self._skips.take(windows["matched"] + 1)
        skips_left = max_skips - windows["skipped"]
        return np.where(
            windows["taken"] + max_skips + 2 <= _LOOKAHEAD,
            (skips_left + 1) * (skips_left + 2) // 2,
            0,
        )

    def grow(self, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Return the parent index, two-character suffix and new window of every extension, sorted by suffix."""
        parent, variant = expand_ranges(0, self.ways(windows))
        within_budget = _EARLY_SKIPS.take(variant) <= (
            self._skips.take(windows["matched"]) - windows["skipped"]
        ).take(parent)
        parent = parent[within_budget]
        variant = variant[within_budget]
        pos = (
            _LOOKAHEAD * np.arange(len(windows)) + windows["taken"] + windows["skipped"]
        ).take(parent)
        lookahead = windows["ahead"].astype(np.uint16).ravel()
        skips = _SKIPS.take(variant)
        suffixes = lookahead.take(
            pos + _EARLY_SKIPS.take(variant)
        ) << 8 | lookahead.take(pos + skips + 1)

        order = suffixes.argsort(kind="stable")
        extended = windows.take(parent := parent.take(order))
        extended["matched"] += 2
        extended["taken"] += 2
        extended["skipped"] += skips.take(order).astype(np.uint8)
        return parent, suffixes.take(order), extended

    def _longer_windows(self, signatures: pa.Table) -> pa.Table:
        owner, suffixes, extended = self.grow(
            unpack_records(signatures["window"], WINDOW_DTYPE)
        )
        keys = mix_hash(mix_hash(signatures["key"].to_numpy()[owner]) + suffixes)
        return self._window_table(
            owner, keys, signatures["lead_in"].to_numpy()[owner], extended
        )

    def _is_mostly_first_word(self, cycle: WordCycle) -> bool:
        return 2 * len(cycle[0]) >= self._least_ratio * (
            len(cycle[0]) + _word_set_length(cycle)
        )

    def _windows(
        self,
        owner: np.ndarray,
        cycles: list[WordCycle],
        seeds: np.ndarray,
        share_first_word: bool,
    ) -> pa.Table:
        """Build a window at each character of the cycles, plus one after the first word if that word is shared."""
        word_cycle_idx, words = _flatten(cycles)
        hashes = _hash_texts(words)
        word_offsets = sizes_to_offsets([len(word) + 1 for word in words])
        cycle_offsets = sizes_to_offsets([len(cycle) for cycle in cycles])
        codes = np.frombuffer(
            "".join(" " + word for word in words).encode("utf-32-le"), np.uint32
        )
        cycle_idx = np.repeat(word_cycle_idx, np.diff(word_offsets))
        next_pos = _cyclic_successors(word_offsets[cycle_offsets])

        keys = seeds[cycle_idx]
        pos = np.arange(len(codes))
        lead_in = np.empty(len(codes), np.uint64)
        lead_in[next_pos], lead_in[word_offsets[:-1]] = codes, hashes
        for _ in range(self.anchor):
            keys = mix_hash(keys + codes[pos])
            pos = next_pos[pos]
        columns = cycle_idx, keys, lead_in, pos, np.full(len(codes), self.anchor)
        if share_first_word:
            is_shared = hashes == hashes[cycle_offsets[word_cycle_idx]]
            shared_cycle = word_cycle_idx[is_shared]
            next_idx = _cyclic_successors(cycle_offsets)[is_shared]
            # If the shared word occurs twice in a row, no other key pairs the names, so use the cycle as the lead-in.
            next_word = np.where(
                is_shared[next_idx],
                _hash_texts(list(map(" ".join, cycles)))[shared_cycle],
                hashes[next_idx],
            )
            after_word = (
                shared_cycle,
                mix_hash(mix_hash(seeds[shared_cycle]) + _AFTER_THE_WORD),
                next_word,
                word_offsets[next_idx] + 1,
            )
            columns = map(
                np.concatenate,
                zip(columns, [*after_word, np.diff(word_offsets)[is_shared] + 1]),
            )

        cycle_idx, keys, lead_in, pos, matched = columns
        windows = np.zeros(len(cycle_idx), WINDOW_DTYPE)
        letters = (codes % 251).astype(np.uint8)
        windows["matched"] = matched
        for i in range(_LOOKAHEAD):
            windows["ahead"][:, i], pos = letters[pos], next_pos[pos]
        return self._window_table(
            owner[cycle_idx], keys, lead_in.view(np.int64), windows
        )

    def _window_table(
        self,
        owner: np.ndarray,
        keys: np.ndarray,
        lead_in: np.ndarray,
        windows: np.ndarray,
    ) -> pa.Table:
        skipped = windows["skipped"].astype(np.int32)
        counts = {
            "ways": self.ways(windows),
            "skipped": skipped,
            "spare": self.shared_skips(windows) - skipped,
        }
        return _build_signature_table(
            owner, keys, lead_in=lead_in, window=pack_records(windows), **counts
        )


def _build_signature_table(
    owner: np.ndarray, keys: np.ndarray, **fields: Sequence
) -> pa.Table:
    fields = (
        {"key": keys.view(np.int64)}
        | dict.fromkeys(COUNT_FIELDS, np.zeros(len(owner), np.int32))
        | fields
    )
    columns = [
        pa.array(fields.get(field.name, pa.nulls(len(owner))), field.type)
        for field in SIGNATURE_SCHEMA
    ]
    return pa.table([owner, *columns], ["owner", *SIGNATURE_SCHEMA.names])


def _flatten(lists: Sequence[Sequence]) -> tuple[np.ndarray, list]:
    """Return the index of each item's source list, and the flattened items."""
    return np.arange(len(lists)).repeat(np.fromiter(map(len, lists), int)), [
        item for items in lists for item in items
    ]


def _rotate_cycle(cycle: WordCycle, first_word: str) -> WordCycle:
    return cycle[cycle.index(first_word) :] + cycle[: cycle.index(first_word)]


def _word_set_length(cycle: WordCycle) -> int:
    return len(" ".join(set(cycle)))


def _hash_texts(texts: list[str]) -> np.ndarray:
    return pd.util.hash_array(np.array(texts, object), categorize=False)


def _cyclic_successors(bounds: np.ndarray) -> np.ndarray:
    """Return each position's successor within the runs delimited by ``bounds``, wrapping around at the end of a run."""
    successors = np.arange(1, bounds[-1] + 1)
    is_nonempty = np.diff(bounds) > 0
    successors[bounds[1:][is_nonempty] - 1] = bounds[:-1][is_nonempty]
    return successors
