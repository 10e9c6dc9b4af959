"""Shared helpers for corpus operators: sanitizing text, building document keys and applying Arrow kernels."""

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrow_udf,
    coalesce,
    col,
    lit,
    make_valid_utf8,
    spark_partition_id,
    xxhash64,
)
from pyspark.sql.pandas.types import to_arrow_type
from pyspark.sql.types import DataType

from namelink.functions.runs import slices_by_size
from namelink.functions.text import quoted
from namelink.operators.skew import skew_join

# Approximate bytes of text per kernel call. This bounds memory use regardless of Spark's batch size.
SLICE_BYTES = 1 << 19

Kernel = Callable[..., pa.Array | np.ndarray | Sequence]


def sanitize_text(column: str = "text") -> Column:
    """Replace nulls with empty strings and invalid UTF-8 bytes with U+FFFD."""
    return coalesce(make_valid_utf8(column), lit(""))


def document_key(column: str = "text") -> Column:
    """Return a struct of ``doc_id`` and ``text_hash`` that is shared only by duplicate rows, even if ids are null."""
    return F.struct(
        col("doc_id").cast("long").alias("doc_id"),
        xxhash64(sanitize_text(column)).alias("text_hash"),
    )


def map_texts(
    kernel: Kernel,
    result_type: str,
    *extra_columns: str,
    slice_bytes: int = SLICE_BYTES,
    column: str = "text"
) -> Column:
    """Apply ``kernel`` to :func:`sanitize_text` and ``extra_columns``. It takes one array per column and returns an array."""
    return map_slices(
        kernel,
        result_type,
        [sanitize_text(column), *extra_columns],
        pc.binary_length,
        slice_bytes,
    )


def map_slices(
    kernel: Kernel,
    result_type: str,
    columns: Sequence[Column | str],
    size_fn: Kernel,
    slice_size: int,
) -> Column:
    """Apply ``kernel`` to ``columns`` in slices of about ``slice_size``, measured by ``size_fn`` on the first column."""
    spark_type = DataType.fromDDL(result_type)
    arrow_type = to_arrow_type(spark_type)

    def apply_kernel(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for row_slice in slices_by_size(
                size_fn(batch.field(0)).to_numpy() + 1, slice_size
            ):
                values = kernel(*batch[row_slice].flatten())
                yield (
                    values.cast(arrow_type)
                    if isinstance(values, pa.Array)
                    else pa.array(values, arrow_type)
                )

    # Mark the UDF as nondeterministic, or Spark evaluates it twice when a filter uses its result.
    return arrow_udf(apply_kernel, spark_type).asNondeterministic()(F.struct(*columns))


def text_slices(texts: pa.Array, slice_bytes: int = SLICE_BYTES) -> list[slice]:
    """Split ``texts`` into consecutive slices of whole texts, each exceeding ``slice_bytes`` by at most one text."""
    return slices_by_size(pc.binary_length(texts).to_numpy() + 1, slice_bytes)


def with_struct_fields(docs: DataFrame, result: Column) -> DataFrame:
    """Add the fields of the struct ``result`` as columns, computing it only once."""
    return unpack(docs.select(row_struct(docs), result.alias("result")), col("result"))


def join_results(
    docs: DataFrame, key: Column, results: DataFrame, how: str = "left"
) -> DataFrame:
    """Join ``results`` to the documents, matching ``key`` to the first column of ``results``, which must be unique.

    Unmatched documents get nulls, or are dropped with ``how="inner"``. Hot keys are salted.
    """
    key_column, *value_columns = results.columns
    lookup_df = results.select(
        col(key_column).alias("key"), F.struct(*value_columns).alias("result")
    )
    keyed_docs = docs.select(
        row_struct(docs), key.alias("key"), spark_partition_id().alias("origin")
    )
    # Salting by partition id lets even exact duplicate rows get different salts.
    return unpack(
        skew_join(keyed_docs, lookup_df, "key", how, salt_by=["origin", "row.doc_id"]),
        col("result"),
    )


def row_struct(docs: DataFrame) -> Column:
    """Pack all columns into a struct named ``row`` so their names cannot collide with intermediate columns."""
    return F.struct(*map(quoted, docs.columns)).alias("row")


def unpack(packed_df: DataFrame, result: Column) -> DataFrame:
    """Expand :func:`row_struct` back into columns and add the fields of ``result``, replacing columns of the same name."""
    packed_df = packed_df.select("row", result.alias("result"))
    columns = {
        name.lower(): col(struct.name)[name].alias(name)
        for struct in packed_df.schema
        for name in struct.dataType.names
    }
    return packed_df.select(*columns.values())
