"""Parallel record parsing for CSV files of any size, including files with line breaks in quoted cells.

Spark divides the files into splits (byte ranges) and gives each task the lines of a split. Whether a line break ends
a record depends on all preceding quotes, which that task cannot see. However, a split starts either inside or outside
a quoted cell, so the first pass evaluates both cases, and a prefix scan over the per-split summaries selects the right
one (Ge et al., SIGMOD 2019). The second pass reads the records. Only records that cross a split boundary are shuffled.
"""

import codecs
import itertools
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import (
    array_join,
    arrow_udf,
    bool_or,
    col,
    collect_list,
    concat,
    concat_ws,
    count,
    explode_outer,
    ifnull,
    isnull,
    left,
    length,
    lit,
    regexp_extract_all,
    replace,
    sort_array,
    split,
    struct,
    substring,
    transform,
    try_validate_utf8,
    when,
    xxhash64,
    zip_with,
)
from pyspark.sql.pandas.types import from_arrow_schema
from pyspark.sql.types import StringType

from namelink.functions.runs import find_run_starts
from namelink.functions.text import empty_to_null
from namelink.session import materialize, with_setting

# Matches one cell: its quoted part, if it starts with a quote, and its unquoted part, in which quotes are literal.
_CELL_PATTERN = r'(?:"((?:[^"]++|"")*+)"|(?!"))([^,]*+)'
_COMPLETE_RECORD_PATTERN = rf"\A{_CELL_PATTERN}(?:,{_CELL_PATTERN})*+\z"
_EMPTY_LINES = ["", "\r"]
_MIN_PARTITIONS_CONF = "spark.sql.files.minPartitionNum"
_SPLIT_KEY_FIELDS = {"file": pa.string(), "start": pa.int64()}
_STATE_TYPE = pa.struct(
    {
        "lines": pa.int64(),
        "is_open": pa.bool_(),
        "record": pa.int64(),
        "header": pa.int64(),
    }
)
_SUMMARY_SCHEMA = pa.schema(
    _SPLIT_KEY_FIELDS | {"outside": _STATE_TYPE, "inside": _STATE_TYPE}
)
_FLAG_FIELDS = dict.fromkeys(["is_header", "is_begun", "is_ended"], pa.bool_())
_FRAGMENT_SCHEMA = pa.schema(
    _SPLIT_KEY_FIELDS | {"line": pa.int64(), "text": pa.string()} | _FLAG_FIELDS
)


class _State(NamedTuple):
    """Parser state: lines read, whether a quote is open, and the start lines of the latest record and the header."""

    lines: int = 0
    is_open: bool = False
    record: int = 0
    header: int = 0

    def follow(self, lines: pa.RecordBatch) -> tuple["_State", np.ndarray]:
        """Return the state after ``lines`` and, for each line, the line number at which its record starts."""
        open_if_outside, open_if_inside = (
            lines[column].to_numpy(zero_copy_only=False)
            for column in ("opens", "stays_open")
        )
        # Each line either resets the quote state regardless of its previous value, toggles it, or leaves it unchanged.
        indices = np.arange(len(lines))
        toggle_parity = np.logical_xor.accumulate(open_if_outside & ~open_if_inside)
        last_reset = np.maximum.accumulate(
            np.where(open_if_outside == open_if_inside, indices, -1)
        )
        is_open = (
            np.append(open_if_outside ^ toggle_parity, self.is_open)[last_reset]
            ^ toggle_parity
        )
        is_continuation = np.append(self.is_open, is_open[:-1])
        start_lines = np.maximum.accumulate(
            np.where(is_continuation, self.record, self.lines + 1 + indices)
        )
        first_non_empty = (
            pc.is_in(lines["text"], pa.array(_EMPTY_LINES)).index(False).as_py() + 1
        )
        header = self.header or first_non_empty and self.lines + first_non_empty
        return (
            _State(
                self.lines + len(lines), bool(is_open[-1]), int(start_lines[-1]), header
            ),
            start_lines,
        )

    def then(self, other: "_State") -> "_State":
        """Combine this state with that of the next split, whose line numbers are relative to its own start."""
        record, header = (
            line and self.lines + line for line in (other.record, other.header)
        )
        return _State(
            self.lines + other.lines,
            other.is_open,
            record or self.record,
            self.header or header,
        )


def read_records(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """Return each CSV record's ``file``, 1-based start ``line``, ``cells`` and ``is_header`` flag.

    A record ends at an LF or CRLF outside quotes, and empty lines are skipped. Unreadable records have a ``problem``.
    The records are materialized in scratch storage.
    """
    lines = _read_lines(spark, str(path), encoding)
    # Both passes must use the same splits, even if executors are added or removed in between.
    with with_setting(
        spark, _MIN_PARTITIONS_CONF, spark.sparkContext.defaultParallelism
    ):
        states = _compute_split_states(lines)

        def build_fragments(
            batches: Iterator[pa.RecordBatch],
        ) -> Iterator[pa.RecordBatch]:
            for split_key, split_batches in _group_by_split(batches):
                yield from _iter_record_fragments(
                    split_key, states.get(split_key, _State()), split_batches
                )

        fragments = materialize(
            _with_cells(
                lines.mapInArrow(build_fragments, from_arrow_schema(_FRAGMENT_SCHEMA))
            )
        )
    if any(state.is_open for state in states.values()):
        texts = sort_array(collect_list(struct("start", "text")))["text"]
        text = when(count("text") == count("*"), array_join(texts, "\n")).alias("text")
        partial_records = fragments.where("NOT (is_begun AND is_ended)").groupBy(
            "file", "line"
        )
        merged = _with_cells(
            partial_records.agg(
                text, *[bool_or(flag).alias(flag) for flag in _FLAG_FIELDS]
            )
        )
        fragments = (
            fragments.where("is_begun AND is_ended")
            .drop("start")
            .unionByName(materialize(merged))
        )
    problem = when(~col("is_ended"), "a quote is left open").when(
        isnull("cells"), f"the text is not {encoding}"
    )
    return fragments.select(
        "file", "line", "cells", "is_header", problem.alias("problem")
    )


def _read_lines(spark: SparkSession, path: str, encoding: str) -> DataFrame:
    """Read LF-delimited lines in order, with null ``text`` for lines that cannot be decoded.

    ``opens`` and ``stays_open`` flag whether a line ends inside quotes when it starts outside or inside them.
    """
    codec = codecs.lookup(encoding).name
    decode_udf = arrow_udf(
        lambda values: pa.array(_decode(values, codec), pa.string()), StringType()
    )
    if not codec.startswith(("utf-16", "utf-32")):
        text = (
            try_validate_utf8("value")
            if codec.startswith("utf-8")
            else decode_udf(col("value").cast("binary"))
        )
        lines = _with_split_metadata(spark.read.text(path, lineSep="\n"), text)
    elif (
        codec.startswith("utf-32")
        or (lines := _read_utf16_lines(spark, path, codec)) is None
    ):
        # The byte sequence of an LF may span other characters here, so read each file as a single split.
        files = spark.read.format("binaryFile").load(path)
        lines = _with_split_metadata(
            files, explode_outer(split(decode_udf("content"), "\n"))
        )
    cases = {
        "opens": ifnull("text", lit("")),
        "stays_open": concat_ws("", lit('"'), "text"),
    }
    return lines.withColumns(
        {
            name: line.contains('"') & ~line.rlike(_COMPLETE_RECORD_PATTERN)
            for name, line in cases.items()
        }
    )


def _read_utf16_lines(spark: SparkSession, path: str, codec: str) -> DataFrame | None:
    """Read UTF-16 lines by splitting on the two bytes of an LF. Return None if any line fails to decode.

    Those bytes can also span two adjacent characters, such as Gurmukhi next to Han. The first false match leaves an
    odd number of bytes, so if all lines decode, all matches were real LFs. All files must also share one byte order.
    """

    def read_delimited(separator: str) -> DataFrame:
        return _with_split_metadata(
            spark.read.text(path, lineSep=separator), col("value").cast("binary")
        )

    endian_codec = codec
    if uses_bom := codec == "utf-16":
        prefix_row = (
            read_delimited("\n")
            .where("start = 0")
            .select(substring("text", 1, 2))
            .first()
        )
        endian_codec = _detect_utf16_codec(prefix_row[0] if prefix_row else b"")

    def decode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for (_, start), split_batches in _group_by_split(batches):
            for index, batch in enumerate(split_batches):
                texts = _decode(batch["text"], endian_codec)
                if uses_bom and start == index == 0:
                    codec_matches = (
                        texts[0] is not None
                        and _detect_utf16_codec(batch["text"][0].as_py())
                        == endian_codec
                    )
                    texts[0] = (
                        texts[0].removeprefix("\ufeff") if codec_matches else None
                    )
                yield batch.drop_columns("text").append_column(
                    "text", pa.array(texts, pa.string())
                )

    raw_lines = read_delimited("\n".encode(endian_codec).decode())
    lines = raw_lines.mapInArrow(
        decode,
        raw_lines.withColumn("text", col("text").cast("string")).schema.toNullable(),
    )
    return lines if lines.where("text IS NULL").count() == 0 else None


def _detect_utf16_codec(prefix: bytes) -> str:
    return "utf-16-be" if prefix.startswith(codecs.BOM_UTF16_BE) else "utf-16-le"


def _decode(values: pa.Array, codec: str) -> list[str | None]:
    def try_decode(content: bytes) -> str | None:
        try:
            return content.decode(codec)
        except UnicodeError:
            return None

    return list(map(try_decode, values.to_pylist()))


def _with_split_metadata(df: DataFrame, text: Column) -> DataFrame:
    split_key = "_metadata.file_path", "_metadata.file_block_start"
    return df.select(
        *split_key, xxhash64(*split_key), "_metadata.file_size", text
    ).toDF(*_SPLIT_KEY_FIELDS, "range", "size", "text")


def _compute_split_states(lines: DataFrame) -> dict[tuple[str, int], _State]:
    """Return the parser state at the start of each split.

    This collects one entry per split to the driver, where Spark already keeps a list of all splits.
    """

    def summarize(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for split_key, split_batches in _group_by_split(batches):
            candidate_states = _State(), _State(is_open=True)
            for batch in split_batches:
                candidate_states = [
                    state.follow(batch)[0] for state in candidate_states
                ]
            yield pa.record_batch(
                [[value] for value in (*split_key, *candidate_states)],
                schema=_SUMMARY_SCHEMA,
            )

    # Spark never splits a file at or below this size threshold.
    conf, states = lines.sparkSession._jconf, {}
    large_file_lines = lines.where(
        col("size") > min(conf.filesMaxPartitionBytes(), conf.filesOpenCostInBytes())
    )
    summaries = sorted(
        large_file_lines.mapInArrow(
            summarize, from_arrow_schema(_SUMMARY_SCHEMA)
        ).collect()
    )
    for file, file_summaries in itertools.groupby(
        summaries, lambda summary: summary.file
    ):
        state = _State()
        for summary in file_summaries:
            states[file, summary.start] = state
            state = state.then(
                _State(*(summary.inside if state.is_open else summary.outside))
            )
    return states


def _group_by_split(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[tuple[tuple[str, int], Iterator[pa.RecordBatch]]]:
    slices = (
        batch[start:end]
        for batch in batches
        for start, end in itertools.pairwise(
            [*find_run_starts(batch["range"].to_numpy()), len(batch)]
        )
    )
    return itertools.groupby(
        slices,
        lambda batch: tuple(batch[column][0].as_py() for column in _SPLIT_KEY_FIELDS),
    )


def _iter_record_fragments(
    split_key: tuple[str, int], state: _State, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield the records of one split. The first may start in an earlier split, and the last may be unterminated."""

    def join_lines(
        texts: pa.Array, start_lines: np.ndarray, is_ended: bool
    ) -> pa.RecordBatch:
        offsets = find_run_starts(start_lines)
        text = pc.binary_join(
            pa.ListArray.from_arrays(np.append(offsets, len(texts)), texts), "\n"
        )
        line = start_lines[offsets]
        key_columns = [pa.repeat(value, len(offsets)) for value in split_key]
        flags = line == state.header, line > lines_before, np.full(len(line), is_ended)
        keep_mask = pc.or_(
            pc.invert(pc.is_in(text, pa.array(_EMPTY_LINES))), not is_ended
        )
        return pa.record_batch(
            [*key_columns, line, text, *flags], schema=_FRAGMENT_SCHEMA
        ).filter(keep_mask)

    lines_before, texts, start_lines = (
        state.lines,
        pa.array([], pa.string()),
        np.zeros(0, np.int64),
    )
    for batch in batches:
        state, batch_start_lines = state.follow(batch)
        texts, start_lines = pa.concat_arrays(
            [texts, batch["text"].cast(pa.string())]
        ), np.append(start_lines, batch_start_lines)
        cutoff = (
            np.searchsorted(start_lines, state.record)
            if state.is_open
            else len(start_lines)
        )
        yield join_lines(texts[:cutoff], start_lines[:cutoff], True)
        texts, start_lines = texts[cutoff:], start_lines[cutoff:]
    yield join_lines(texts, start_lines, False)


def _with_cells(fragments: DataFrame) -> DataFrame:
    """Parse the ``text`` of each complete record into ``cells``."""
    is_complete = col("is_begun") & col("is_ended")
    text = left("text", length("text") - col("text").endswith("\r").cast("int"))
    parts = [
        regexp_extract_all(concat(text, lit(",")), lit(f"{_CELL_PATTERN},"), group)
        for group in (1, 2)
    ]
    unescaped = zip_with(
        *parts,
        lambda quoted, unquoted: concat(replace(quoted, lit('""'), lit('"')), unquoted),
    )
    cells = transform(
        when(col("text").contains('"'), unescaped).otherwise(split(text, ",")),
        empty_to_null,
    )
    return fragments.withColumns(
        {"cells": when(is_complete, cells), "text": when(~is_complete, col("text"))}
    )
