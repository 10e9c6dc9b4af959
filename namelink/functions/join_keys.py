"""Blocking keys for joining similar names. Each function returns an array of structs with the signature schema."""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column
from pyspark.sql.functions import array, arrow_udf, lit, struct, transform, xxhash64
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import ArrayType, LongType

from namelink.functions.alignment import text_lengths
from namelink.functions.memory import returning_memory
from namelink.functions.runs import sizes_to_offsets, slices_by_size
from namelink.functions.signatures import (
    COUNT_FIELDS,
    SIGNATURE_SCHEMA,
    SignatureScheme,
)
from namelink.functions.sketches import bigram_hashes, mix_hash, padded_code_points
from namelink.functions.text import ColumnOrName

_SIGNATURE_SCHEMA = from_arrow_schema(SIGNATURE_SCHEMA)
# Peak memory while computing signatures is several times the output size, so batches are processed in chunks.
_CHARACTERS_PER_STEP = 1 << 15


def exact_blocking_keys(name: ColumnOrName, threshold: float) -> Column:
    """Return blocking keys such that every pair scoring at least ``threshold`` shares a key.

    Below a threshold of about 74, names with no common bigram can match, so all names get the same key.
    See :mod:`namelink.functions.signatures`.
    """
    scheme = SignatureScheme(threshold)
    if scheme.anchor < 2:
        return value_blocking_keys(array(lit(0)))

    def compute_batch_signatures(names: pa.Array) -> pa.Array:
        with returning_memory():
            return compute_signatures(names, scheme)

    # Mark the UDF as nondeterministic so that a filter on the result does not make Spark evaluate it twice.
    return arrow_udf(
        compute_batch_signatures, ArrayType(_SIGNATURE_SCHEMA)
    ).asNondeterministic()(name)


def compute_signatures(names: pa.Array, scheme: SignatureScheme) -> pa.Array:
    """Return a list of initial signatures for each name."""
    chunks = [pa.array([], pa.list_(pa.struct(SIGNATURE_SCHEMA)))]
    for chunk_slice in slices_by_size(text_lengths(names) + 1, _CHARACTERS_PER_STEP):
        signatures = scheme.first_signatures(names[chunk_slice].to_pylist())
        name_idx = signatures["owner"].to_numpy()
        sorted_signatures = (
            signatures.select(SIGNATURE_SCHEMA.names)
            .to_struct_array()
            .combine_chunks()
            .take(name_idx.argsort(kind="stable"))
        )
        chunks.append(
            pa.ListArray.from_arrays(
                sizes_to_offsets(
                    np.bincount(name_idx, minlength=len(names[chunk_slice]))
                ),
                sorted_signatures,
            )
        )
    return pa.concat_arrays(chunks)


def value_blocking_keys(values: Column) -> Column:
    """Return blocking keys that join names whose ``values`` arrays overlap. These keys cannot be extended."""
    default_fields = [
        lit(0 if field.name in COUNT_FIELDS else None)
        .cast(field.dataType)
        .alias(field.name)
        for field in _SIGNATURE_SCHEMA[1:]
    ]
    return transform(
        values, lambda value: struct(xxhash64(value).alias("key"), *default_fields)
    )


def min_hash_blocking_keys(
    name: ColumnOrName, bands: int = 24, hashes_per_band: int = 4
) -> Column:
    """Return MinHash LSH blocking keys, which join most similar names with few false positives (Broder, 1997).

    Names whose bigram sets have Jaccard similarity ``s`` share a key with probability
    ``1 - (1 - s ** hashes_per_band) ** bands``.
    """

    def compute_band_hashes(names: pa.Array) -> pa.Array:
        bigrams = bigram_hashes(padded_code_points(names))
        counts = text_lengths(names) + 1
        offsets = counts.cumsum() - counts
        min_hashes = [
            np.minimum.reduceat(mix_hash(bigrams + seed), offsets)
            for seed in range(bands * hashes_per_band)
        ]
        band_hashes = np.reshape(min_hashes, (bands, hashes_per_band, -1)).sum(axis=1)
        return pa.ListArray.from_arrays(
            bands * np.arange(len(names) + 1), band_hashes.T.ravel().view(np.int64)
        )

    return value_blocking_keys(
        arrow_udf(compute_band_hashes, ArrayType(LongType()))(name)
    )
