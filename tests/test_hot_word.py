"""A task processes even a single hot word (a skewed key) in bounded batches."""

from itertools import product

import numpy as np
import pyarrow as pa

from namelink.functions import screening
from namelink.functions.signatures import SignatureScheme


def test_hot_word_signatures_are_extended_and_unpacked_in_batches(monkeypatch):
    names = [
        "printing " + "".join(letters) + "ko"
        for letters in product("abcdefgh", repeat=3)
    ]
    scheme = SignatureScheme(85)
    rows = scheme.first_signatures(names)
    rows = rows.filter(
        [(words or "").startswith("printing") for words in rows["words"].to_pylist()]
    )
    columns = {
        "name": pa.array(names),
        "id": rows["owner"],
        "is_right": np.zeros(len(names), bool),
    }
    rows = pa.table(
        columns | {column: rows[column] for column in rows.column_names[1:]}
    )

    def collect_candidate_pairs():
        candidates = pa.Table.from_batches(
            screening.Tile(rows, scheme, False, 3).candidates(85)
        )
        return sorted(
            tuple(sorted((row["id_a"], row["id_b"]))) for row in candidates.to_pylist()
        )

    baseline_pairs = collect_candidate_pairs()
    extend_sizes = []
    unpack_sizes = []
    original_extend = scheme.longer_words
    original_unpack = screening.unpack_records
    monkeypatch.setattr(
        scheme,
        "longer_words",
        lambda words: extend_sizes.append(len(words)) or original_extend(words),
    )
    monkeypatch.setattr(
        screening,
        "unpack_records",
        lambda packed, dtype: unpack_sizes.append(len(packed))
        or original_unpack(packed, dtype),
    )
    monkeypatch.setattr(screening, "_SIGNATURES_PER_STEP", 1_000)
    monkeypatch.setattr(screening, "_SIGNATURES_PER_PART", 1_000)
    assert baseline_pairs and set(collect_candidate_pairs()) == set(baseline_pairs)
    assert sum(extend_sizes) == len(names) and max(extend_sizes) < 100
    assert max(unpack_sizes) < sum(unpack_sizes) / 2


def test_chunked_window_extension_preserves_pair_and_signature_counts(monkeypatch):
    rng = np.random.default_rng(0)
    names = sorted(
        {"kol" + "".join(rng.choice(list("abcdefgh"), 6)) for _ in range(2_000)}
    )
    rows = SignatureScheme(85).first_signatures(names)
    columns = {
        "name": pa.array(names).take(rows["owner"]),
        "id": rows["owner"],
        "is_right": np.zeros(len(rows), bool),
    }
    rows = pa.table(
        columns | {column: rows[column] for column in rows.column_names[1:]}
    )
    baseline_tile = screening.Tile(rows, SignatureScheme(85), False, 3)
    baseline_pair_count = baseline_tile.tested_pairs()
    monkeypatch.setattr(screening, "_SIGNATURES_PER_PART", 500)
    chunked_tile = screening.Tile(rows, SignatureScheme(85), False, 3)
    assert (chunked_tile.tested_pairs(), chunked_tile.signatures) == (
        baseline_pair_count,
        baseline_tile.signatures,
    )
    assert baseline_tile.signatures > 2 * len(rows)
