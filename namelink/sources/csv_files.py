"""Read and write CSV files with a header, preserving special characters and whitespace."""

import re
from collections.abc import Iterator

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_join,
    col,
    concat,
    get,
    lit,
    replace,
    size,
    struct,
    transform,
    when,
)

from namelink.sources.csv_records import read_records

# Quotes are escaped by doubling, backslashes are literal, and whitespace is not trimmed.
_DIALECT = {
    "lineSep": "\n",
    "escape": '"',
    "charToEscapeQuoteEscaping": '"',
    "ignoreLeadingWhiteSpace": False,
    "ignoreTrailingWhiteSpace": False,
}

# Matches one cell. The groups are its quoted part (if it starts with a quote), unquoted part and terminator.
_CELL_PATTERN = re.compile(
    r'(?:"((?:[^"]++|"")*+)"|(?!"))((?:[^,\r\n]++|\r(?!\n))*+)(,|\r?\n|\Z)'
)


def read_cells(
    spark: SparkSession, path: str, encoding: str = "utf-8"
) -> tuple[list[str], DataFrame]:
    """Read a CSV file or directory, and return the raw header and each data row's ``file``, ``line`` and ``cells``.

    Mixed LF and CRLF line endings and short rows are allowed. Empty cells are null, and ``NA`` stays a string. Large
    files are read in parallel. Rows match :func:`iter_csv_rows`, except that NUL is allowed and a file may end in a
    bare CR. Raises ``ValueError`` for a row with too many cells, an unclosed quote, invalid encoding or mismatched headers.
    """
    records = read_records(spark, path, encoding)
    header_struct = when(col("is_header"), struct("cells", "file"))
    widest_row = F.max(struct(size("cells").alias("width"), "file", "line"))
    first_error = F.min(
        when(col("problem").isNotNull(), struct("file", "line", "problem"))
    )
    min_header, max_header, widest_row, first_error = records.agg(
        F.min(header_struct), F.max(header_struct), widest_row, first_error
    ).first()
    if first_error:
        raise ValueError(
            f"{first_error.file}, line {first_error.line}: {first_error.problem}"
        )
    if min_header and min_header.cells != max_header.cells:
        raise ValueError(
            f"{min_header.file} has the header {min_header.cells}, but {max_header.file} has {max_header.cells}"
        )
    if min_header and widest_row.width > len(min_header.cells):
        raise ValueError(
            f"{widest_row.file}, line {widest_row.line}: a row is longer than the header"
        )
    header = [cell or "" for cell in min_header.cells] if min_header else []
    return header, records.filter("NOT is_header").select("file", "line", "cells")


def read_csv(spark: SparkSession, path: str, encoding: str = "utf-8") -> DataFrame:
    """Read CSV into string columns using :func:`read_cells`. Blank or duplicate column names become ``_c<index>``."""
    header, df = read_cells(spark, path, encoding)
    lowercase_header = [name.lower() for name in header]
    column_names = [
        name if name and lowercase_header.index(name.lower()) == i else f"_c{i}"
        for i, name in enumerate(header)
    ]
    return df.select(
        *[get("cells", i).alias(name) for i, name in enumerate(column_names)]
    )


def write_csv(df: DataFrame, output_dir: str, compression: str | None = None) -> None:
    """Write UTF-8 CSV files, each with a header, to a directory that must not already exist."""
    df.write.csv(
        str(output_dir), header=True, quoteAll=True, compression=compression, **_DIALECT
    )


def read_export(spark: SparkSession, export_dir: str) -> DataFrame:
    """Read :func:`write_csv` output as string columns. It is well-formed and in many files, so Spark's reader suffices."""
    return spark.read.csv(str(export_dir), header=True, multiLine=True, **_DIALECT)


def to_csv_line(cells: Column) -> Column:
    """Serialize an array of cells as a CSV record with no line ending, for files whose rows have no common schema."""
    quote = lit('"')
    quoted = transform(
        cells, lambda cell: concat(quote, replace(cell, quote, lit('""')), quote)
    )
    return array_join(quoted, ",", "")


def iter_csv_rows(content: bytes, encoding: str) -> Iterator[list[str | None]]:
    """Yield the header and then the data rows of one delivered file. Raises ``ValueError`` if it is malformed.

    Spark's CSV reader is not suitable here: it requires one schema and one encoding per scan, and it
    silently accepts unclosed quotes and rows with too many cells.
    """
    text = content.decode(encoding)
    if "\0" in text:
        raise ValueError("the text holds a NUL character")
    position, row, num_columns = 0, [], None
    while position < len(text) or row:
        cell_match = _CELL_PATTERN.match(text, position)
        if cell_match is None:
            raise ValueError("a quote is left open")
        quoted, unquoted, terminator = cell_match.groups()
        position = cell_match.end()
        row.append(
            (quoted.replace('""', '"') + unquoted if quoted else unquoted) or None
        )
        if terminator == ",":
            continue
        if row != [None] or quoted is not None:
            num_columns = num_columns or len(row)
            if len(row) > num_columns:
                raise ValueError("a row is longer than the header")
            yield row
        row = []
