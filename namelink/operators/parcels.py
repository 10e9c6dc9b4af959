"""Shuffle rows as compressed columnar blocks (*parcels*).

Spark compresses shuffle data row by row with a fast codec, which is ineffective for hashes and short strings and gets
worse as the task count grows. A parcel holds sorted rows for one task, with each column serialized as one binary value.
"""

import functools
import itertools
import struct
from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.pandas.types import to_arrow_schema

from namelink.functions.memory import returning_memory
from namelink.functions.runs import sizes_to_offsets, find_run_starts

# Approximate number of bytes a map task buffers before packing, regardless of its total row count.
_BYTES_PER_LOAD = 40 << 20
# Header of a serialized column: the value count and the uncompressed payload size (lengths plus data).
_HEADER_FORMAT = "<ii"
_LENGTH_DTYPE = np.dtype("<i4")


def map_in_tasks(
    rows: DataFrame,
    task: Column,
    num_tasks: int,
    order_by: Sequence[str],
    func: Callable[[pa.Table], Iterator[pa.RecordBatch]],
    output_schema: str,
) -> DataFrame:
    """Partition ``rows`` by ``task``, an integer below ``num_tasks``, and apply ``func`` to each group.

    Columns may be numeric, boolean, string or binary. ``order_by`` should cluster similar values to aid compression.
    """
    schema = to_arrow_schema(rows.schema.toNullable())

    def pack_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with returning_memory():
            yield from map(
                functools.partial(pack, order_by=order_by), _coalesce_batches(batches)
            )

    def unpack_and_apply(parcels: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        with returning_memory():
            yield from func(unpack(pa.Table.from_batches(parcels), schema))

    packed_schema = ", ".join(
        ["task int", *[f"{column} binary" for column in rows.columns]]
    )
    parcels = rows.select(task.cast("int").alias("task"), "*").mapInArrow(
        pack_batches, packed_schema
    )
    return (
        parcels.repartitionById(num_tasks, "task")
        .groupBy("task")
        .applyInArrow(unpack_and_apply, output_schema)
    )


def pack(rows: pa.Table, order_by: Sequence[str]) -> pa.RecordBatch:
    """Serialize ``rows`` into one parcel per distinct ``task``."""
    order = pc.sort_indices(
        rows, [(column, "ascending") for column in ("task", *order_by)]
    )
    task_ids = rows["task"].take(order).to_numpy()
    bounds = np.append(find_run_starts(task_ids), len(task_ids))
    columns = {
        name: _serialize_column(rows[name].take(order), bounds)
        for name in rows.column_names
        if name != "task"
    }
    return pa.record_batch({"task": task_ids[bounds[:-1]]} | columns)


def unpack(parcels: pa.Table, schema: pa.Schema) -> pa.Table:
    """Deserialize ``parcels`` into a single table with the given ``schema``."""
    return pa.table(
        [_deserialize_column(parcels[field.name], field.type) for field in schema],
        schema=schema,
    )


def _coalesce_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.Table]:
    buffered, buffered_bytes = [], 0
    for batch in filter(len, batches):
        buffered.append(batch)
        if (buffered_bytes := buffered_bytes + batch.nbytes) >= _BYTES_PER_LOAD:
            yield pa.Table.from_batches(buffered)
            buffered, buffered_bytes = [], 0
    if buffered:
        yield pa.Table.from_batches(buffered)


def _serialize_column(column: pa.ChunkedArray, bounds: np.ndarray) -> pa.Array:
    """Encode and compress each slice between consecutive bounds: value lengths (-1 for null), then value bytes."""
    values = column.combine_chunks()
    if pa.types.is_boolean(values.type):
        values = values.cast(pa.int8())
    if pa.types.is_primitive(values.type):
        values = values.view(pa.binary(values.type.byte_width))
    values = values.cast(pa.binary())
    sizes = pc.binary_length(values).fill_null(-1).to_numpy().astype(_LENGTH_DTYPE)
    data = values.drop_null().buffers()[2] or b""
    offsets = sizes_to_offsets(sizes.clip(0))
    parcels = []
    for start, stop in itertools.pairwise(bounds.tolist()):
        raw = b"".join([sizes[start:stop], data[offsets[start] : offsets[stop]]])
        parcels.append(
            struct.pack(_HEADER_FORMAT, stop - start, len(raw))
            + pa.compress(raw, "zstd", asbytes=True)
        )
    return pa.array(parcels, pa.binary())


def _deserialize_column(parcels: pa.ChunkedArray, kind: pa.DataType) -> pa.Array:
    sizes, data = bytearray(), bytearray()
    for parcel in parcels.to_pylist():
        num_values, raw_size = struct.unpack_from(_HEADER_FORMAT, parcel)
        raw = pa.decompress(parcel[struct.calcsize(_HEADER_FORMAT) :], raw_size, "zstd")
        sizes += raw[: num_values * _LENGTH_DTYPE.itemsize]
        data += raw[num_values * _LENGTH_DTYPE.itemsize :]
    sizes = np.frombuffer(sizes, _LENGTH_DTYPE)
    buffers = (
        np.packbits(sizes >= 0, bitorder="little"),
        sizes_to_offsets(sizes.clip(0)).astype(np.int32),
        data,
    )
    values = pa.Array.from_buffers(
        pa.binary(), len(sizes), list(map(pa.py_buffer, buffers))
    )
    if pa.types.is_primitive(kind):
        storage_type = pa.int8() if pa.types.is_boolean(kind) else kind
        values = values.cast(pa.binary(storage_type.byte_width)).view(storage_type)
    return values.cast(kind)
