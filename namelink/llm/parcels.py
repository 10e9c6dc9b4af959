"""Shuffle tables of small integers as packed *messages*, at a few bytes per row instead of a few dozen.

A message holds all the rows from one ``sender`` to one ``shard``, encoded as base-128 varints. The leading
columns of a row form its key, and rows are hash-partitioned into shards on the full key.
"""

import itertools
from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from namelink.functions.runs import sizes_to_offsets, find_run_starts
from namelink.llm.arrays import find_sorted, mix_hash, sort_with_indices

MESSAGE_SCHEMA = "shard long, sender long, rows binary"

# Number of values processed per chunk, small enough for the working arrays to stay in the CPU cache.
_STEP = 1 << 14


def pack(rows: np.ndarray, starts: np.ndarray | tuple[int, ...] = (0,)) -> pa.Array:
    """Encode non-negative integer rows as binary payloads, starting a new one at each row index in ``starts``."""
    values = rows.ravel()
    split_points = np.asarray(starts, np.int64) * rows.shape[1]
    data = bytearray()
    offsets = np.zeros(len(split_points) + 1, np.int32)
    for chunk_start in range(0, len(values), _STEP):
        encoded = _encode_varints(values[chunk_start : chunk_start + _STEP])
        chunk_splits = slice(
            *np.searchsorted(split_points, [chunk_start, chunk_start + _STEP], "right")
        )
        if chunk_splits.start < chunk_splits.stop:
            offsets[chunk_splits] = (
                len(data)
                + np.flatnonzero(encoded < 128)[
                    split_points[chunk_splits] - chunk_start - 1
                ]
                + 1
            )
        data += encoded.data
    offsets[-1] = len(data)
    return pa.Array.from_buffers(
        pa.binary(),
        len(split_points),
        [None, pa.py_buffer(offsets), pa.py_buffer(data)],
    )


def unpack(payloads: pa.Array | pa.ChunkedArray, width: int) -> np.ndarray:
    """Decode ``payloads`` and return their rows concatenated in order."""
    encoded = np.frombuffer(b"".join(payloads.to_pylist()), np.uint8)
    values = np.empty(np.count_nonzero(encoded < 128), np.int64)
    num_decoded = 0
    while len(encoded):
        ends = np.flatnonzero(encoded[: 2 * _STEP] < 128) + 1
        values[num_decoded : num_decoded + len(ends)] = _decode_varints(
            encoded[: ends[-1]], ends
        )
        encoded = encoded[ends[-1] :]
        num_decoded = num_decoded + len(ends)
    return values.reshape(-1, width)


def partition_rows(
    rows: np.ndarray, key_width: int, num_shards: int, sender: int = 0
) -> pa.RecordBatch:
    """Hash-partition rows by key into one message per non-empty shard, preserving row order within each."""
    shard_ids, order = _route_to_shards(rows[:, :key_width], num_shards)
    starts = find_run_starts(shard_ids)
    return pa.record_batch(
        {
            "shard": shard_ids[starts],
            "sender": np.full(len(starts), sender),
            "rows": pack(rows.take(order, 0), starts),
        }
    )


def emit_messages(
    df: DataFrame, build_messages: Callable[[pa.RecordBatch], pa.RecordBatch]
) -> DataFrame:
    """Apply ``build_messages`` to each row and return the resulting messages."""

    def map_rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        return (
            build_messages(batch.slice(row, 1))
            for batch in batches
            for row in range(len(batch))
        )

    return df.mapInArrow(map_rows, MESSAGE_SCHEMA)


def sum_by_key(rows: np.ndarray, key_width: int) -> np.ndarray:
    """Group rows by key and sum the remaining columns. The output order depends only on the keys."""
    rows = rows.take(sort_with_indices(_hash_keys(rows[:, :key_width]))[0], 0)
    starts = find_run_starts(*rows[:, :key_width].T)
    summed = rows.take(starts, 0)
    for column in range(key_width, rows.shape[1]):
        summed[:, column] = np.add.reduceat(rows[:, column], starts)
    return summed


def lookup_values(
    requests: DataFrame, table: DataFrame, key_width: int, value_width: int
) -> DataFrame:
    """Look up the requested keys in ``table`` and return responses addressed to the senders. Missing keys get zeros."""

    def lookup_shard(shard_requests: pa.Table, shard_table: pa.Table) -> pa.Table:
        rows = unpack(shard_table["rows"], key_width + value_width)
        table_order, table_hashes = sort_with_indices(_hash_keys(rows[:, :key_width]))
        request_order, request_hashes = sort_with_indices(
            _hash_keys(unpack(shard_requests["rows"], key_width))
        )
        matched, positions = find_sorted(table_hashes, request_hashes)
        row_indices = np.full(len(request_hashes), len(rows))
        row_indices[request_order[matched]] = table_order[positions]
        values = np.pad(rows[:, key_width:], [(0, 1), (0, 0)]).take(row_indices, 0)
        varint_counts = [
            len(payload.translate(None, bytes(range(128, 256))))
            for payload in shard_requests["rows"].to_pylist()
        ]
        responses = pack(values, sizes_to_offsets(varint_counts)[:-1] // key_width)
        return pa.table(
            {
                "shard": shard_requests["sender"],
                "sender": shard_requests["shard"],
                "rows": responses,
            }
        )

    lookup_df = table.select("shard", "rows").toDF("home", "rows")
    return (
        requests.groupBy("shard")
        .cogroup(lookup_df.groupBy("home"))
        .applyInArrow(lookup_shard, MESSAGE_SCHEMA)
    )


def read_responses(
    keys: np.ndarray, responses: pa.Table, num_shards: int, value_width: int
) -> np.ndarray:
    """Return the values for ``keys`` in order, given the responses to requests built by :func:`partition_rows`."""
    positions = np.empty(len(keys), np.int64)
    positions[_route_to_shards(keys, num_shards)[1]] = np.arange(len(keys))
    return unpack(responses.sort_by("sender")["rows"], value_width).take(positions, 0)


def _encode_varints(values: np.ndarray) -> np.ndarray:
    """Encode seven bits per byte, least significant first, with a continuation bit on all but a value's last byte."""
    max_value = int(values.max())
    remaining = values.astype(np.min_scalar_type(max_value))
    encoded = np.empty((len(values), (max_value.bit_length() + 6) // 7 or 1), np.uint8)
    for byte_column in encoded.T:
        low_bits = remaining.astype(np.uint8)
        remaining = remaining >> 7
        byte_column[:] = low_bits | (remaining > 0) * np.uint8(128)
    keep_mask = encoded > 0
    keep_mask[:, 0] = True
    return encoded.compress(keep_mask.ravel())


def _decode_varints(encoded: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Decode with Horner's rule at every byte offset at once, which is cheaper than selecting the unfinished values."""
    starts = np.append(0, ends[:-1])
    max_bytes = int((ends - starts).max())
    widened = encoded.astype(np.min_scalar_type(128**max_bytes - 1))
    low_bits = widened & 127
    continuation = widened & 128
    values = low_bits.copy()
    for _ in range(max_bytes - 1):
        np.add(low_bits[:-1], values[1:] * continuation[:-1], out=values[:-1])
    return values.take(starts)


def _route_to_shards(
    keys: np.ndarray, num_shards: int
) -> tuple[np.ndarray, np.ndarray]:
    """Return the shard ids of the keys in ascending order, and the stable permutation that sorts them."""
    shard_ids = np.empty(len(keys), np.min_scalar_type(num_shards))
    for chunk_start in range(0, len(keys), _STEP):
        chunk = keys[chunk_start : chunk_start + _STEP]
        shard_ids[chunk_start : chunk_start + _STEP] = (
            mix_hash(_hash_keys(chunk) + chunk[:, 0].astype(np.uint64)) % num_shards
        )
    order = np.argsort(shard_ids, kind="stable")
    return shard_ids[order].astype(np.int64), order


def _hash_keys(keys: np.ndarray) -> np.ndarray:
    """Hash keys to 64 bits, enough to distinguish a shard's few million keys. Shard assignment is independent."""
    hashes = keys[:, 0].astype(np.uint64)
    for chunk_start, column in itertools.product(
        range(0, len(keys), _STEP), keys.T[1:]
    ):
        chunk = slice(chunk_start, chunk_start + _STEP)
        hashes[chunk] = mix_hash(hashes[chunk] + 1) + column[chunk].astype(np.uint64)
    return hashes
