"""Tests that packed rows use standard base-128 varint encoding for any value size and chunk boundaries."""

import itertools

import numpy as np
import pytest

from namelink.llm.arrays import factorize, sort_with_indices
from namelink.llm.parcels import pack, unpack


def base_128(number):
    return (
        bytes([number])
        if number < 128
        else bytes([number % 128 + 128]) + base_128(number // 128)
    )


@pytest.mark.parametrize("bits", [1, 7, 8, 14, 15, 28, 29, 56, 57, 63])
@pytest.mark.parametrize(
    "starts, count", [([0], 0), ([0], 1), ([0, 1, 8, 8, 9, 48], 48), ([0, 31], 75)]
)
def test_pack_encodes_varints_and_round_trips(monkeypatch, bits, starts, count):
    monkeypatch.setattr("namelink.llm.parcels._STEP", 16)
    rng = np.random.default_rng(bits)
    rows = rng.integers(0, 2**bits - 1, (count, 2), endpoint=True) >> rng.integers(
        0, bits, (count, 2)
    )
    rows[:1] = 2**bits - 1, 2 ** (bits - 1)
    packed = pack(rows, starts)
    expected = [
        rows[start:end].ravel().tolist()
        for start, end in itertools.pairwise([*starts, count])
    ]
    assert packed.to_pylist() == [
        b"".join(map(base_128, values)) for values in expected
    ]
    assert unpack(packed, 2).tolist() == rows.tolist()


def test_sort_and_factorize_are_exact_when_only_low_bits_differ():
    rng = np.random.default_rng(0)
    for values in (
        rng.integers(0, 50, 1_000),
        2**62 + rng.integers(0, 50, 1_000),
        np.zeros(0, np.int64),
    ):
        order, sorted_values = sort_with_indices(values)
        assert (order == values.argsort(kind="stable")).all() and (
            sorted_values == np.sort(values)
        ).all()
        uniques, codes = factorize(values)
        assert (uniques == np.unique(values)).all() and (uniques[codes] == values).all()
