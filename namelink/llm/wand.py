"""Batched threshold retrieval using block-max WAND (Ding and Suel, SIGIR 2011).

All posting lists are split into blocks at the same entry ids (Dimopoulos et al., SIGIR 2013). The block maxima
of a query's terms therefore sum to an upper bound for the whole block, and cursors scan only the few
blocks whose bound reaches the threshold. Pruning is safe: no entry that reaches the threshold is skipped.
"""

import numpy as np
import pandas as pd

from namelink.functions.runs import expand_ranges, find_run_starts, slices_by_size
from namelink.llm.arrays import find_sorted, grouped_cumsum, count_values

BLOCK_SIZE = 8

# A query's lowest-impact terms, up to this fraction of the threshold, are bounded by their list maximum in every block.
# This avoids scanning their posting lists, which are the longest.
_LOW_IMPACT_RATIO = 0.2
_SEGMENTS_PER_STEP = 1 << 20
_ROUNDING_TOLERANCE = 1e-7


class BlockMaxIndex:
    """Inverted index with one ``(term, entry, impact)`` posting for each term of each entry. Entry ids start at 0."""

    def __init__(
        self,
        terms: np.ndarray,
        entries: np.ndarray,
        impacts: np.ndarray,
        block_size: int = BLOCK_SIZE,
    ):
        self._terms, term_ids = np.unique(terms, return_inverse=True)
        max_impacts = np.zeros(len(self._terms))
        np.maximum.at(max_impacts, term_ids, impacts)
        # Assign list ids by ascending maximum impact, so that sorting a query's lists puts low-impact terms first.
        self._list_of_term = np.argsort(np.argsort(max_impacts))
        self._list_maxima = np.sort(max_impacts)
        self._blocks = int(entries.max(initial=0)) // block_size + 1
        self._stride = self._blocks * block_size
        keys = self._list_of_term[term_ids] * self._stride + entries
        self._keys = np.sort(keys)
        self._impacts = impacts[np.argsort(keys)]

        # A segment is the part of one posting list that falls in one block.
        starts = find_run_starts(self._keys // block_size)
        self._segment_keys = self._keys[starts] // block_size
        self._segment_bounds = np.append(starts, len(keys))
        self._segment_maxima = np.maximum.reduceat(self._impacts, starts)
        self._first_segment = np.searchsorted(
            self._segment_keys, np.arange(len(self._terms) + 1) * self._blocks
        )

    def search(
        self, queries: np.ndarray, terms: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Return every ``(query, entry, score)`` whose impacts, summed over distinct query terms, reach ``threshold``."""
        found, term_ids = find_sorted(self._terms, terms)
        pairs, _ = count_values(
            queries[found] * len(self._terms) + self._list_of_term[term_ids]
        )
        queries, list_ids = np.divmod(pairs, len(self._terms))
        starts = find_run_starts(queries)
        sizes = np.diff(starts, append=len(queries))
        hits = []
        segment_counts = np.add.reduceat(np.diff(self._first_segment)[list_ids], starts)
        for batch in slices_by_size(segment_counts, _SEGMENTS_PER_STEP):
            candidates, blocks = self._live_blocks(
                list_ids, starts[batch], sizes[batch], threshold - _ROUNDING_TOLERANCE
            )
            run_ids, positions = expand_ranges(
                starts[batch][candidates], sizes[batch][candidates]
            )
            has_segment, segments = find_sorted(
                self._segment_keys, list_ids[positions] * self._blocks + blocks[run_ids]
            )
            query_by_run = queries[starts[batch][candidates]].tolist()
            hits += [
                (query_by_run[run_id], *rest)
                for run_id, *rest in self._wand(
                    run_ids[has_segment], segments, threshold
                )
            ]
        return hits

    def _live_blocks(
        self,
        list_ids: np.ndarray,
        starts: np.ndarray,
        sizes: np.ndarray,
        threshold: float,
    ) -> tuple:
        """Return the candidate (query, block) pairs whose score upper bound reaches the threshold.

        Low-impact terms cannot reach it alone, so bounds are computed only for blocks containing another query term.
        """
        query_ids, positions = expand_ranges(starts, sizes)
        max_impacts = self._list_maxima[list_ids[positions]]
        low_impact = (
            grouped_cumsum(query_ids, max_impacts) < _LOW_IMPACT_RATIO * threshold
        )
        base_bounds = np.bincount(query_ids, max_impacts * low_impact, len(starts))
        segment_starts, segment_ends = (
            self._first_segment[list_ids[positions[~low_impact]] + offset]
            for offset in (0, 1)
        )
        range_ids, segments = expand_ranges(
            segment_starts, segment_ends - segment_starts
        )
        codes, pairs = pd.factorize(
            query_ids[~low_impact][range_ids] * self._blocks
            + self._segment_keys[segments] % self._blocks
        )
        query_ids, blocks = np.divmod(pairs, self._blocks)
        is_candidate = (
            np.bincount(codes, self._segment_maxima[segments], len(pairs))
            + base_bounds[query_ids]
            >= threshold
        )
        return query_ids[is_candidate], blocks[is_candidate]

    def _wand(
        self, run_ids: np.ndarray, segments: np.ndarray, threshold: float
    ) -> list[tuple[int, int, float]]:
        """Run WAND over the segments of each run (one query in one block), advancing all runs in lockstep."""
        n_runs, hits = int(run_ids.max(initial=0)) + 1, []
        cursors = self._segment_bounds[segments]
        while len(cursors):
            entries = self._keys[cursors] % self._stride
            order = np.argsort(run_ids * self._stride + entries)
            run_ids, segments, cursors, entries = (
                run_ids[order],
                segments[order],
                cursors[order],
                entries[order],
            )
            # The pivot is the first entry at which the cumulative block maxima of the cursors reach the threshold.
            meets_threshold = (
                grouped_cumsum(run_ids, self._segment_maxima[segments])
                >= threshold - _ROUNDING_TOLERANCE
            )
            pivots = np.full(n_runs, self._stride)
            np.minimum.at(pivots, run_ids[meets_threshold], entries[meets_threshold])

            pivot_keys = self._keys[cursors] - entries + pivots[run_ids]
            cursors = np.maximum(cursors, np.searchsorted(self._keys, pivot_keys))
            ends = self._segment_bounds[segments + 1]
            on_pivot = (cursors < ends) & (
                self._keys.take(cursors, mode="clip") == pivot_keys
            )
            scores = np.bincount(
                run_ids[on_pivot], self._impacts[cursors[on_pivot]], n_runs
            )
            matched_runs = np.flatnonzero(scores >= threshold - _ROUNDING_TOLERANCE)
            hits += zip(
                matched_runs.tolist(),
                pivots[matched_runs].tolist(),
                scores[matched_runs].tolist(),
            )

            cursors = cursors + on_pivot
            run_ids, segments, cursors = (
                array[cursors < ends] for array in (run_ids, segments, cursors)
            )
        return hits
