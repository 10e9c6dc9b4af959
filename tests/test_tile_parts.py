"""A task extends the signatures of its tile's common words in bounded chunks."""

from itertools import product

from namelink.functions import screening
from namelink.functions.signatures import SignatureScheme


def test_split_tile_keeps_keys_together_and_bounds_signature_count(monkeypatch):
    monkeypatch.setattr(screening, "_SIGNATURES_PER_PART", 1_000)
    names = [
        f"{a}{b}ko {trade}"
        for a, b in product("abcde", repeat=2)
        for trade in ("printing", "mart", "taxi")
    ]
    rows = SignatureScheme(85).first_signatures(names)
    chunks = list(screening.split_tile_by_key(rows))
    keys_per_chunk = [set(chunk["key"].to_pylist()) for chunk in chunks]
    assert len(chunks) > 2 and sum(map(len, chunks)) == len(rows)
    assert sum(map(len, keys_per_chunk)) == len(set(rows["key"].to_pylist()))
    for chunk in chunks:
        extended_count = len(chunk) + sum(
            row["ways"] for row in chunk.to_pylist() if row["window"] is None
        )
        assert extended_count <= 1_000 + 25 * (len(max(names, key=len)) + 3)
