"""Test that a similarity join limits Python worker count and memory usage regardless of input size."""

import mmap
from itertools import product
from pathlib import Path

import numpy as np
import pyarrow as pa

from namelink.functions import join_keys
from namelink.functions.memory import returning_memory
from namelink.functions.signatures import SignatureScheme
from namelink.operators import candidates, tiling
from namelink.operators.similarity import similar_pairs
from tests.brute_force import text
from tests.support import assert_df_rows
from tests.test_similarity import NAMES, make_names_df


def get_rss_bytes():
    return int(Path("/proc/self/statm").read_text().split()[1]) * mmap.PAGESIZE


def test_releases_freed_memory_to_os_despite_heap_fragmentation():
    with returning_memory():
        arrays = [np.ones(8_000) for _ in range(2_000)]
        peak_rss = get_rss_bytes()
        allocated_bytes = sum(array.nbytes for array in arrays)
        arrays = arrays[99::100]
    assert get_rss_bytes() < peak_rss - allocated_bytes / 2


def test_chunked_signatures_match_unchunked_signatures(monkeypatch):
    scheme = SignatureScheme(85)
    names = pa.array(NAMES)
    chunk_sizes = []
    unchunked = join_keys.compute_signatures(names, scheme)
    original_first_signatures = scheme.first_signatures
    monkeypatch.setattr(
        scheme,
        "first_signatures",
        lambda chunk: chunk_sizes.append(len(chunk))
        or original_first_signatures(chunk),
    )
    monkeypatch.setattr(join_keys, "_CHARACTERS_PER_STEP", 500)
    assert join_keys.compute_signatures(names, scheme).equals(unchunked)
    assert (
        sum(chunk_sizes) == len(unchunked) == len(names)
        and max(chunk_sizes) < len(names) / 4
    )
    assert len(join_keys.compute_signatures(names[:0], scheme)) == 0


def test_extending_skewed_keys_uses_one_python_worker_per_task(spark, monkeypatch):
    names = ["kolm" + "".join(letters) for letters in product("abcd", repeat=3)]
    plans, original_lengthen = [], tiling._lengthen

    def lengthen_spy(members_df, scheme):
        plans.append(members_df._jdf.queryExecution().executedPlan().toString())
        return original_lengthen(members_df, scheme)

    monkeypatch.setattr(tiling, "_lengthen", lengthen_spy)
    monkeypatch.setattr(candidates, "MAX_TILE_SIZE", 9)
    expected = [
        (a, b, score)
        for a, matches in text.neighbours(names, 85).items()
        for b, score in matches.items()
        if a < b
    ]
    assert_df_rows(similar_pairs(make_names_df(spark, names)), expected)
    assert expected and plans and not any("Arrow" in plan for plan in plans)
