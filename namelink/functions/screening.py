"""Task-local candidate filtering for the similarity join: prune pairs whose sketches rule out a match.

Spark groups names by signature key. The task extends hot keys into longer ones for as long as that reduces the work.
Most remaining pairs are still non-matches, which a popcount can detect. NumPy computes popcounts several times faster
than a join condition does, so the filter runs here and the task emits only the pairs that pass it.
"""

import functools
from collections.abc import Generator, Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa

from namelink.functions.runs import (
    sizes_to_offsets,
    expand_ranges,
    find_run_starts,
    slices_by_size,
)
from namelink.functions.scores import ROUNDING_SLACK, min_word_score
from namelink.functions.signatures import (
    MAX_SPLIT_NAME_LENGTH,
    WINDOW_DTYPE,
    SignatureScheme,
)
from namelink.functions.sketches import Sketches, compute_sketches, unpack_records

_WORD_COLUMNS = ["owner", "key", "lead_in", "words", "ways"]
# All windows of a frequent word are buffered at once, so keep only the columns needed to build their posting lists.
_BUFFERED_WINDOW_SCHEMA = pa.schema(
    {
        "owner": pa.int32(),
        "key": pa.int64(),
        "lead_in": pa.int64(),
        "window": pa.binary(WINDOW_DTYPE.itemsize),
    }
)
_ROWS_PER_BUCKET = 60_000
_SIGNATURES_PER_PART = 1 << 16
_SIGNATURES_PER_STEP = 1 << 15
_PAIRS_PER_BATCH = 1 << 15
# A probe with at least this many targets is tested against a slice, which is faster than materializing its pairs.
_LONG_RANGE_SIZE = 512


class CandidateRanges(NamedTuple):
    """Candidate pairs encoded as ranges: ``probes[i]`` is tested against ``targets[first[i]:stop[i]]``."""

    probes: np.ndarray
    targets: np.ndarray
    first: np.ndarray
    stop: np.ndarray


class Tile:
    """The rows of one task, each holding a signature, its ``name`` or ``sketch``, its ``id`` and its join side.

    A two-sided tile pairs rows with different ``is_right`` values; otherwise the tile is self-joined. A key is
    extended if it has more than ``pairs_per_way`` pairs per signature that extending it generates. ``signatures``
    counts both input and generated signatures. Without an ``id`` column, rows are identified by name.
    """

    def __init__(
        self,
        rows: pa.Table,
        scheme: SignatureScheme,
        two_sided: bool,
        pairs_per_way: float,
    ):
        self._scheme = scheme
        self._two_sided = two_sided
        self._pairs_per_way = pairs_per_way
        self._sketches = Sketches(
            rows["sketch"]
            if "sketch" in rows.column_names
            else compute_sketches(rows["name"])
        )
        self._ids = rows["id" if "id" in rows.column_names else "name"].combine_chunks()
        self._is_right = rows["is_right"].to_numpy()
        self._words, self._windows = _split_by_window_presence(
            rows.append_column("owner", [np.arange(len(rows))])
        )
        self.signatures = len(rows)
        self._lengthen_common_words()

    def candidates(self, threshold: float) -> Iterator[pa.RecordBatch]:
        """Yield the ``id_a, id_b`` pairs that may reach ``threshold``, with an upper ``bound`` on their score."""
        # The minimum letter overlap of a pair is a sum of one term per name. Similarly spelled names need r/2 of
        # both lengths. For any match, the tangent to the set score gives 2r/3 of the shorter and
        # (2r - 1)/3 of the longer. Letters lost to bit set collisions are conservatively counted as shared.
        sketches = self._sketches
        min_score = threshold - ROUNDING_SLACK
        r = min_word_score(threshold) / 100
        length = sketches.set_length
        collisions = sketches.coarse_letters.hidden
        spelling_filter = _LetterOverlapFilter(
            sketches, *((r * length - collisions) / 2,) * 2
        )
        general_filter = _LetterOverlapFilter(
            sketches, 2 * r / 3 * length - collisions, (2 * r - 1) / 3 * length
        )

        for batches, prefilter in (
            (self._window_meetings(), spelling_filter),
            (self._word_meetings(), general_filter),
        ):
            for a, b in _batch_pairs(
                pairs for ranges in batches for pairs in prefilter.passing(ranges)
            ):
                may_match = sketches.rough_bound(a, b) >= min_score
                a, b = a[may_match], b[may_match]
                a, b = np.where(self._is_right[a], (b, a), (a, b))
                bound = sketches.score_bound(a, b)
                a, b, bound = [
                    column[bound >= min_score]
                    for column in (a, b, bound + ROUNDING_SLACK)
                ]
                yield pa.record_batch(
                    {
                        "id_a": self._ids.take(a),
                        "id_b": self._ids.take(b),
                        "bound": bound,
                    }
                )

    def tested_pairs(self) -> int:
        """Count the pairs that :meth:`candidates` tests, once for every key that generates them."""
        all_ranges = (
            ranges
            for batches in (self._window_meetings(), self._word_meetings())
            for ranges in batches
        )
        return sum(int((ranges.stop - ranges.first).sum()) for ranges in all_ranges)

    def _lengthen_common_words(self) -> None:
        order, postings = self._word_lists()
        is_hot = np.zeros(len(order), bool)
        is_hot[order] = (
            self._ways_if_crowded(postings, self._words["ways"].to_numpy()[order])[
                postings.key
            ]
            > 0
        )
        hot_words, self._words = self._words.filter(is_hot), self._words.filter(~is_hot)
        for batch in slices_by_size(hot_words["ways"].to_numpy(), _SIGNATURES_PER_STEP):
            extended = self._scheme.longer_words(hot_words[batch])
            words, windows = _split_by_window_presence(
                extended.set_column(
                    0, "owner", hot_words[batch]["owner"].take(extended["owner"])
                )
            )
            self._words = pa.concat_tables([self._words, words])
            self._windows = pa.concat_tables([self._windows, windows])
            self.signatures += len(extended)

    def _word_lists(self) -> tuple[np.ndarray, "_Lists"]:
        """Return the sort order and posting lists of the word signatures, with shorter names first.

        Rows with a lead-in share one level, which sorts between the short and the overlong names they pair with.
        """
        rows = self._words["owner"].to_numpy()
        keys = pd.factorize(self._words["key"].to_numpy())[0]
        has_lead_in = self._words["lead_in"].is_valid().to_numpy()
        length = np.where(
            has_lead_in,
            2 * MAX_SPLIT_NAME_LENGTH + 1,
            2 * self._sketches.set_length[rows].astype(np.int64),
        )
        order = (keys << 32 | length).argsort()
        no_skips = np.zeros(len(rows), np.uint8)
        levels = np.where(has_lead_in[order], -1, order)
        return order, _Lists(
            rows[order],
            [keys[order]],
            levels,
            no_skips,
            no_skips,
            self._sides(rows[order]),
        )

    def _word_meetings(self) -> Iterator[CandidateRanges]:
        _, postings = self._word_lists()
        return postings.meetings(postings.pairs > 0)

    def _window_meetings(self) -> Iterator[CandidateRanges]:
        """Yield window candidates one key partition at a time, as a frequent word can expand to a million windows."""
        num_partitions = len(self._windows) // _SIGNATURES_PER_PART + 1
        chunks = self._windows.to_batches()
        id_dtype = np.min_scalar_type(num_partitions)
        partition_ids = [
            (chunk["key"].to_numpy() % num_partitions).astype(id_dtype)
            for chunk in chunks
        ]
        for partition in range(num_partitions):
            selected = [
                chunk.filter(ids == partition)
                for chunk, ids in zip(chunks, partition_ids)
            ]
            yield from self._meetings_of(
                pa.Table.from_batches(
                    selected, _BUFFERED_WINDOW_SCHEMA
                ).combine_chunks()
            )

    def _meetings_of(self, signatures: pa.Table) -> Iterator[CandidateRanges]:
        keys, levels = (
            pd.factorize(signatures[column].to_numpy())[0]
            for column in ("key", "lead_in")
        )
        order = (keys << 32 | levels).argsort()
        rows = signatures["owner"].to_numpy().astype(np.intp)
        windows = unpack_records(signatures["window"], WINDOW_DTYPE).take(order)
        return self._lengthen_or_meet(
            self._window_lists(rows[order], [keys[order]], levels[order], windows),
            windows,
        )

    def _lengthen_or_meet(
        self, postings: "_Lists", windows: np.ndarray
    ) -> Iterator[CandidateRanges]:
        """Yield candidate ranges, extending hot keys unless their names continue too similarly for that to help."""
        fanout = self._ways_if_crowded(postings, self._scheme.ways(windows))
        is_retained = postings.pairs > 0
        hot_keys = np.flatnonzero(fanout)
        for batch in slices_by_size(fanout[hot_keys], _SIGNATURES_PER_STEP):
            keys = hot_keys[batch]
            is_retained[keys] = yield from self._lengthen(postings, windows, keys)
        yield from postings.meetings(is_retained)

    def _lengthen(
        self, postings: "_Lists", windows: np.ndarray, keys: np.ndarray
    ) -> Generator[CandidateRanges, None, np.ndarray]:
        """Yield candidate ranges for the ``keys`` that benefit from extension, and return a mask of the others.

        A single key can expand far beyond the partition size, so the extended keys are processed in chunks.
        """
        key_idx, entry_idx = expand_ranges(
            postings.bounds[keys], postings.bounds[keys + 1] - postings.bounds[keys]
        )
        parent, suffixes, extended = self._scheme.grow(windows.take(entry_idx))
        self.signatures += len(extended)
        bounds = np.append(find_run_starts(suffixes), len(suffixes))
        batches = slices_by_size(np.diff(bounds), _SIGNATURES_PER_PART)
        chunks = [slice(bounds[batch.start], bounds[batch.stop]) for batch in batches]

        @functools.lru_cache(maxsize=1)
        def build_postings(chunk: slice) -> tuple[_Lists, np.ndarray]:
            parent_key = key_idx.take(parent[chunk])
            parent_entry = entry_idx.take(parent[chunk])
            rows = postings.rows.take(parent_entry)
            levels = postings.levels.take(parent_entry)
            children = self._window_lists(
                rows, [suffixes[chunk], parent_key], levels, extended[chunk]
            )
            return children, parent_key.take(children.bounds[:-1])

        pair_counts = sum(
            np.bincount(parent_key, children.pairs, len(keys))
            for children, parent_key in map(build_postings, chunks)
        )
        is_retained = pair_counts >= postings.pairs[keys]
        for chunk in chunks:
            children, parent_key = build_postings(chunk)
            children.pairs[is_retained[parent_key]] = 0
            yield from self._lengthen_or_meet(children, extended[chunk])
        return is_retained

    def _window_lists(
        self, rows: np.ndarray, keys: list, levels: np.ndarray, windows: np.ndarray
    ) -> "_Lists":
        skipped = windows["skipped"].copy()
        max_skips = self._scheme.shared_skips(windows)
        return _Lists(rows, keys, levels, skipped, max_skips, self._sides(rows))

    def _ways_if_crowded(self, postings: "_Lists", ways: np.ndarray) -> np.ndarray:
        fanout = np.diff(sizes_to_offsets(ways).take(postings.bounds))
        return np.where(postings.pairs > self._pairs_per_way * fanout, fanout, 0)

    def _sides(self, rows: np.ndarray) -> list[np.ndarray | bool]:
        return (
            [~self._is_right[rows], self._is_right[rows]] if self._two_sided else [True]
        )


def iter_tile_buckets(rows: pa.Table) -> Iterator[tuple[int, int, pa.Table]]:
    """Yield a task's rows grouped by ``tile_a`` and ``tile_b``, in buckets that never split a key."""
    tile_a, tile_b, keys = (
        rows[column].to_numpy() for column in ("tile_a", "tile_b", "key")
    )
    buckets = keys % (len(rows) // _ROWS_PER_BUCKET + 1)
    order = np.lexsort((buckets, tile_b, tile_a))
    for indices in np.split(
        order, find_run_starts(tile_a[order], tile_b[order], buckets[order])[1:]
    ):
        yield int(tile_a[indices[0]]), int(tile_b[indices[0]]), rows.take(indices)


def split_tile_by_key(rows: pa.Table) -> Iterator[pa.Table]:
    """Partition a tile's rows by key to bound the task's memory use.

    A frequent word expands to dozens of windows per name, so partitions are sized by the signatures they may generate.
    """
    expanded_sizes = 1 + rows["ways"].to_numpy() * rows["window"].is_null().to_numpy()
    if expanded_sizes.sum() <= _SIGNATURES_PER_PART:
        yield rows
        return
    keys = pd.factorize(rows["key"].to_numpy())[0]
    order = keys.argsort(kind="stable")
    bounds = sizes_to_offsets(np.bincount(keys))
    for batch in slices_by_size(
        np.bincount(keys, expanded_sizes).astype(np.int64), _SIGNATURES_PER_PART
    ):
        yield rows.take(order[bounds[batch.start] : bounds[batch.stop]])


class _Lists:
    """Posting lists: rows sorted by key and level, with each key's offsets (``bounds``) and pair count (``pairs``).

    A row pairs with same-key rows on the other side and at later levels, unless their combined skips exceed the limit.
    """

    def __init__(
        self,
        rows: np.ndarray,
        keys: list,
        levels: np.ndarray,
        skipped: np.ndarray,
        max_skips: np.ndarray,
        sides: list,
    ):
        self.rows, self.levels = rows, levels
        self.bounds, level_bounds = (
            np.append(find_run_starts(*keys, *extra), len(rows))
            for extra in ([], [levels])
        )
        self.key = np.repeat(np.arange(len(self.bounds) - 1), np.diff(self.bounds))
        key_end = self.bounds[1:].take(self.key)
        level_end = np.repeat(level_bounds[1:], np.diff(level_bounds))
        skips_left = np.where(
            level_end < key_end, max_skips - skipped.astype(np.int16), -1
        )

        self.pairs = np.zeros(len(self.bounds) - 1)
        self._ranges = []
        for skips in range(int(skipped.max(initial=0)) + 1):
            for probe_side, target_side in zip(sides, reversed(sides)):
                probes = np.flatnonzero(probe_side & (skips_left >= skips))
                is_target = target_side & (skipped == skips)
                target_offsets = sizes_to_offsets(is_target)
                first = target_offsets.take(level_end.take(probes))
                stop = target_offsets.take(key_end.take(probes))
                self.pairs += np.bincount(
                    self.key.take(probes), stop - first, len(self.pairs)
                )
                self._ranges.append((probes, is_target, first, stop))

    def meetings(self, key_mask: np.ndarray) -> Iterator[CandidateRanges]:
        """Yield ranges that cover each candidate pair of the keys in ``key_mask`` exactly once."""
        for probes, is_target, first, stop in self._ranges:
            selected = np.flatnonzero(
                (first < stop) & key_mask.take(self.key.take(probes))
            )
            if len(selected):
                yield CandidateRanges(
                    self.rows[probes[selected]],
                    self.rows[is_target],
                    first[selected],
                    stop[selected],
                )


class _LetterOverlapFilter:
    """Keeps the pairs whose letter overlap is at least the sum of the probe's and the target's minimum."""

    _HEADROOM = 64

    def __init__(
        self, sketches: Sketches, probe_minimum: np.ndarray, target_minimum: np.ndarray
    ):
        self._letters = sketches.coarse_letters.bits[:, 0]
        # Count in half letters and offset to non-negative values, so that the whole comparison fits in uint8.
        self._credit = (
            (self._HEADROOM - np.floor(2 * probe_minimum)).clip(0, 127).astype(np.uint8)
        )
        self._needs = (
            (self._HEADROOM + np.floor(2 * target_minimum))
            .clip(0, 127)
            .astype(np.uint8)
        )

    def passing(self, ranges: CandidateRanges) -> Iterator[np.ndarray]:
        """Yield the pairs in ``ranges`` that pass the filter, as arrays of shape ``(2, n)``."""
        probes, targets, first, stop = ranges
        probe_letters = self._letters.take(probes)
        credit = self._credit.take(probes)
        target_letters = self._letters.take(targets)
        required = self._needs.take(targets)

        def find_hits(
            probe: np.ndarray | int, target: np.ndarray | slice
        ) -> np.ndarray:
            overlap = np.bitwise_count(probe_letters[probe] & target_letters[target])
            return np.flatnonzero(overlap + overlap + credit[probe] >= required[target])

        sizes = stop - first
        for probe in np.flatnonzero(sizes >= _LONG_RANGE_SIZE):
            hits = first[probe] + find_hits(probe, slice(first[probe], stop[probe]))
            yield np.array([np.full(len(hits), probes[probe]), targets.take(hits)])
        sizes[sizes >= _LONG_RANGE_SIZE] = 0
        for batch in slices_by_size(sizes, _PAIRS_PER_BATCH):
            probe, target = expand_ranges(first[batch], sizes[batch])
            hits = find_hits(probe := probe + batch.start, target)
            yield np.array([probes[probe[hits]], targets[target[hits]]])


def _split_by_window_presence(signatures: pa.Table) -> tuple[pa.Table, pa.Table]:
    """Split signatures into those without a window and those with one."""
    has_window = signatures["window"].is_valid().to_numpy()
    windows = (
        signatures.select(_BUFFERED_WINDOW_SCHEMA.names)
        .filter(has_window)
        .cast(_BUFFERED_WINDOW_SCHEMA)
    )
    return signatures.select(_WORD_COLUMNS).filter(~has_window), windows


def _batch_pairs(chunks: Iterator[np.ndarray]) -> Iterator[np.ndarray]:
    """Concatenate small arrays of pairs into batches large enough to amortize NumPy's call overhead."""
    buffer, size = [], 0
    for chunk in chunks:
        buffer.append(chunk)
        if (size := size + chunk.shape[1]) >= _PAIRS_PER_BATCH // 2:
            yield np.hstack(buffer)
            buffer, size = [], 0
    if size:
        yield np.hstack(buffer)
