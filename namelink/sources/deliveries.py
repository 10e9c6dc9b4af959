"""Parallel parsing of delivered CSV files and workbooks with varying layouts and encodings.

A delivery is a row with a ``file_id``, ``path``, ``content``, ``customer``, ``project`` and ``received_at``,
plus the header names selected as ``id_column``, ``source_column`` and ``name_column``.
"""

import codecs
import itertools
from collections.abc import Iterator
from datetime import datetime

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    arrays_zip,
    coalesce,
    col,
    is_valid_utf8,
    lit,
    octet_length,
    posexplode,
    substring,
    when,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StructType

from namelink.session import repartition_if_small
from namelink.sources.csv_files import iter_csv_rows
from namelink.sources.workbooks import read_workbook_rows

FALLBACK_ENCODING = "windows-1252"

# Parsed files are emitted in chunks of this many rows, so that Spark row size does not grow with file size.
_ROWS_PER_CHUNK = 2_000
_ROWS_TYPE = pa.list_(pa.list_(pa.string()))
_CHUNK_SCHEMA = pa.schema(
    {
        "problem": pa.string(),
        "header": pa.list_(pa.string()),
        "row_count": pa.int64(),
        "rows_before": pa.int64(),
        "rows": _ROWS_TYPE,
    }
)


def read_deliveries(
    spark: SparkSession,
    path: str,
    customer: str,
    project: str,
    id_column: str,
    source_column: str,
    name_column: str,
    received_time: datetime | None = None,
) -> DataFrame:
    """Read the files at a path or glob as deliveries. ``received_time`` defaults to each file's modification time."""
    received_at = (
        col("modificationTime") if received_time is None else lit(received_time)
    )
    metadata = {
        "customer": customer,
        "project": project,
        "id_column": id_column,
        "source_column": source_column,
        "name_column": name_column,
    }
    return (
        spark.read.format("binaryFile")
        .load(str(path))
        .select(
            xxhash64("path", received_at, *map(lit, metadata.values())).alias(
                "file_id"
            ),
            "path",
            *[lit(value).alias(column) for column, value in metadata.items()],
            received_at.alias("received_at"),
            "content",
        )
    )


def is_workbook() -> Column:
    """Return whether a delivery is a workbook, based only on its file extension (case-sensitive)."""
    return coalesce(col("path").endswith(".xlsx"), lit(False))


def with_format(
    deliveries: DataFrame, fallback_encoding: str = FALLBACK_ENCODING
) -> DataFrame:
    """Add ``size_bytes``, ``file_format`` and, for non-empty CSV files, the detected ``encoding``."""
    size = octet_length("content")
    prefix_hex = F.hex(substring("content", 1, 3))
    encoding = (
        when(is_workbook() | (size == 0), None)
        .when(prefix_hex == "EFBBBF", "utf-8-sig")
        .when(prefix_hex.startswith("FFFE") | prefix_hex.startswith("FEFF"), "utf-16")
        .when(is_valid_utf8(col("content").cast("string")), "utf-8")
        .otherwise(fallback_encoding)
    )
    file_format = when(is_workbook(), "xlsx").otherwise("csv")
    return deliveries.withColumns(
        {
            "size_bytes": size.cast("bigint"),
            "file_format": file_format,
            "encoding": encoding,
        }
    )


def parse_deliveries(
    deliveries: DataFrame, fallback_encoding: str = FALLBACK_ENCODING
) -> DataFrame:
    """Replace each delivery's content with chunks of parsed ``rows``; see :func:`file_headers` and :func:`file_rows`.

    An unreadable file never fails the job. It produces a single chunk with no rows and the error in ``problem``.
    An unknown ``fallback_encoding`` raises ``LookupError`` immediately.
    """
    codecs.lookup(fallback_encoding)
    profiled = with_format(
        repartition_if_small(deliveries, "file_id", least_bytes=256 << 10),
        fallback_encoding,
    )
    metadata_schema = deliveries.drop("content").schema

    def parse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            files = zip(
                batch["content"],
                batch["file_format"].to_pylist(),
                batch["encoding"].to_pylist(),
            )
            chunks = [
                _read_file(content.as_py(), file_format, encoding)
                for content, file_format, encoding in files
            ]
            metadata = batch.select(metadata_schema.names).take(
                [
                    index
                    for index, file_chunks in enumerate(chunks)
                    for _ in range(len(file_chunks))
                ]
            )
            parsed = pa.concat_batches(chunks)
            yield pa.record_batch(
                metadata.columns + parsed.columns,
                metadata_schema.names + _CHUNK_SCHEMA.names,
            )

    return profiled.mapInArrow(
        parse,
        StructType(metadata_schema.fields + from_arrow_schema(_CHUNK_SCHEMA).fields),
    )


def file_headers(chunks: DataFrame) -> DataFrame:
    """Return one row per delivery with its ``header`` and ``row_count``, or its ``problem`` if parsing failed."""
    return chunks.where(col("rows_before") == 0).drop("rows_before", "rows")


def file_rows(chunks: DataFrame) -> DataFrame:
    """Explode chunks into data rows, each with a 1-based ``row_no`` and ``cells`` aligned to the header."""
    rows = chunks.select("*", posexplode("rows").alias("row_no", "cells"))
    return rows.withColumn("row_no", col("rows_before") + col("row_no") + 1).drop(
        "rows_before", "rows"
    )


def file_cells(chunks: DataFrame) -> DataFrame:
    """Explode chunks into one row per data row and column, with its ``header`` and ``cell``."""
    cells = file_rows(chunks).select(
        "file_id", "row_no", posexplode(arrays_zip("header", "cells"))
    )
    return cells.select("file_id", "row_no", col("pos") + 1, "col.*").toDF(
        "file_id", "row_no", "column_no", "header", "cell"
    )


def _read_file(
    content: bytes, file_format: str, encoding: str | None
) -> pa.RecordBatch:
    try:
        rows = (
            read_workbook_rows(content)
            if file_format == "xlsx"
            else iter_csv_rows(content, encoding or "utf-8")
        )
        header = next(rows, None)
        if header is None:
            raise ValueError("the file has no header")
        aligned_rows = ((row + [None] * len(header))[: len(header)] for row in rows)
        chunk_arrays = [
            pa.array([chunk], _ROWS_TYPE)
            for chunk in itertools.batched(aligned_rows, _ROWS_PER_CHUNK)
        ]
    except ValueError as error:
        return pa.RecordBatch.from_pylist(
            [{"problem": str(error), "rows_before": 0}], _CHUNK_SCHEMA
        )
    chunks = pa.concat_arrays(chunk_arrays or [pa.array([[]], _ROWS_TYPE)])
    file_columns = [
        [value] * len(chunks) for value in (None, header, len(chunks.values))
    ]
    return pa.record_batch(
        [
            *file_columns,
            [index * _ROWS_PER_CHUNK for index in range(len(chunks))],
            chunks,
        ],
        schema=_CHUNK_SCHEMA,
    )
