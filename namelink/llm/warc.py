"""Write, read and hash web archives in the WARC format (ISO 28500).

Each archive is a row with an ``archive`` name and a binary ``content`` value of at most 2 GB.
"""

import contextlib
import functools
import hashlib
import itertools
import re
import zlib
from collections.abc import Iterator, Mapping

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    concat,
    concat_ws,
    format_string,
    lit,
    md5,
    octet_length,
    regexp_replace,
    substr,
    xxhash64,
)
from pyspark.sql.pandas.types import from_arrow_schema

from namelink.llm.documents import sanitize_text
from namelink.session import resolve_hadoop_path

_RECORD_SCHEMA = pa.schema(
    {
        "replica": pa.string(),
        "archive": pa.string(),
        "offset": pa.int64(),
        "length": pa.int64(),
        "record_id": pa.string(),
        "target_uri": pa.string(),
        "digest": pa.binary(),
    }
)
_GZIP_MAGIC = b"\x1f\x8b\x08"
_RECORD_START = re.compile(rb"WARC/1\.[01]\r\n|" + _GZIP_MAGIC)
_HEADER_FIELD_PATTERN = re.compile(
    rb"^(Content-Length|WARC-Record-ID|WARC-Target-URI):[ \t]*(.*)\r$",
    re.IGNORECASE | re.MULTILINE,
)
_HEADER_TERMINATOR = b"\r\n\r\n"
_VERSION_PREFIX = b"WARC/"
_INFLATE_BYTES = 1 << 13
_RECORDS_PER_BATCH = 10_000


def build_response_records(pages: DataFrame, date: str) -> DataFrame:
    """Build a binary WARC ``record`` dated ``date`` for each ``page_id, url, html`` row. Nulls are treated as empty."""
    body = sanitize_text("html")
    http_header = "HTTP/1.1 200 OK\r\nContent-Type: text/html; charset=utf-8\r\nContent-Length: %d\r\n\r\n"
    record_hash = md5(concat_ws("\n", "page_id", "url", xxhash64(body)))
    record_parts = pages.select(
        regexp_replace(
            record_hash, "(.{8})(.{4}).(.{3}).(.{3})", "$1-$2-3$3-8$4-"
        ).alias("uuid"),
        regexp_replace(sanitize_text("url"), r"[\x00-\x20]", "%20").alias("uri"),
        concat(format_string(http_header, octet_length(body)), body).alias("block"),
    )
    warc_header = (
        "WARC/1.1\r\nWARC-Type: response\r\nWARC-Record-ID: <urn:uuid:%s>\r\nWARC-Date: %s\r\nWARC-Target-URI: %s\r\n"
        "Content-Type: application/http;msgtype=response\r\nContent-Length: %d\r\n\r\n"
    )
    warc_header = format_string(
        warc_header, "uuid", lit(date), "uri", octet_length("block")
    )
    return record_parts.select(
        concat(warc_header, "block", lit(_HEADER_TERMINATOR.decode()))
        .cast("binary")
        .alias("record")
    )


def roll_archives(records: DataFrame, archive_bytes: int = 64 << 20) -> DataFrame:
    """Concatenate each partition's records into archives, rolling over once an archive reaches ``archive_bytes``."""

    def iter_archive_contents(batches: Iterator[pa.RecordBatch]) -> Iterator[bytearray]:
        content = bytearray()
        for record in (
            record for batch in batches for record in batch["record"].drop_null()
        ):
            content += record.as_buffer()
            if len(content) >= archive_bytes:
                yield content
                content = bytearray()
        if content:
            yield content

    def roll_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for archive_index, content in enumerate(iter_archive_contents(batches)):
            archive_name = (
                f"{TaskContext.get().partitionId():05}-{archive_index:05}.warc"
            )
            yield pa.record_batch({"archive": [archive_name], "content": [content]})

    return records.select("record").mapInArrow(
        roll_partition, "archive string, content binary"
    )


def read_replicas(spark: SparkSession, folders: Mapping[str, str]) -> DataFrame:
    """Read the ``.warc`` and ``.warc.gz`` files under each ``replica``'s folder, naming them by relative path."""

    def read_replica(replica: str, folder: str) -> DataFrame:
        file_system, path = resolve_hadoop_path(spark, folder)
        prefix = file_system.makeQualified(path).toString().rstrip("/") + "/"
        files = spark.read.load(
            folder,
            "binaryFile",
            recursiveFileLookup=True,
            pathGlobFilter="*.{warc,warc.gz}",
        )
        return files.select(
            lit(replica), substr("path", lit(len(prefix) + 1)), "content"
        )

    replicas = functools.reduce(
        DataFrame.union, itertools.starmap(read_replica, folders.items())
    )
    return replicas.toDF("replica", "archive", "content")


def hash_records(archives: DataFrame) -> DataFrame:
    """Return ``offset, length, record_id, target_uri, digest`` for every record in each ``replica``'s archives.

    The digest is the SHA-256 of the stored bytes, either uncompressed or a single gzip member. Malformed bytes are
    treated as one record that extends to the start of the next, so every byte is hashed and corruption stays local.
    Null content yields no records, a null archive name is treated as empty, and other columns are ignored.
    """

    def hash_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for replica, archive, content in zip(*batch.columns):
                archive_key = replica.as_py(), archive.as_py()
                records = (
                    (*archive_key, *record)
                    for record in _iter_records(content.as_py() or b"")
                )
                for rows in itertools.batched(records, _RECORDS_PER_BATCH):
                    yield pa.record_batch(list(zip(*rows)), _RECORD_SCHEMA)

    sanitized = archives.select(
        "replica", sanitize_text("archive").alias("archive"), "content"
    )
    return sanitized.mapInArrow(hash_partition, from_arrow_schema(_RECORD_SCHEMA))


def _iter_records(content: bytes) -> Iterator[tuple]:
    offset, view = 0, memoryview(content)
    while offset < len(content):
        parse_record = (
            _parse_gzip_record
            if content.startswith(_GZIP_MAGIC, offset)
            else _parse_plain_record
        )
        fields, end, is_complete = parse_record(content, offset)
        if not is_complete:
            next_record = _RECORD_START.search(content, end)
            end = next_record.start() if next_record else len(content)
        digest = hashlib.sha256(view[offset:end]).digest()
        yield offset, end - offset, fields.get("warc-record-id"), fields.get(
            "warc-target-uri"
        ), digest
        offset = end


def _parse_plain_record(
    content: bytes, offset: int
) -> tuple[dict[str, str], int, bool]:
    """Parse the record at ``offset`` into ``(header fields, end offset, is_complete)``. Headers may be any length."""
    if not content.startswith(_VERSION_PREFIX, offset):
        return {}, offset + 1, False
    header_end = content.find(_HEADER_TERMINATOR, offset)
    block_start = (
        header_end + len(_HEADER_TERMINATOR) if header_end >= 0 else len(content)
    )
    matches = _HEADER_FIELD_PATTERN.findall(content, offset, block_start)
    fields = {
        name.decode().lower(): value.decode(errors="replace").strip()
        for name, value in reversed(matches)
    }
    length_match = re.fullmatch("[0-9]{1,12}", fields.get("content-length", ""))
    if length_match and content.startswith(
        _HEADER_TERMINATOR, end := block_start + int(length_match[0])
    ):
        return fields, end + len(_HEADER_TERMINATOR), True
    return fields, block_start, False


def _parse_gzip_record(content: bytes, offset: int) -> tuple[dict[str, str], int, bool]:
    inflater = zlib.decompressobj(16 + zlib.MAX_WBITS)
    header = bytearray()
    position = offset
    in_header = True
    with contextlib.suppress(zlib.error):
        while not inflater.eof and (
            chunk := content[position : position + _INFLATE_BYTES]
        ):
            inflated, position = inflater.decompress(chunk), position + len(chunk)
            if in_header:
                header += inflated
                has_terminator = (
                    _HEADER_TERMINATOR
                    in header[-len(inflated) - len(_HEADER_TERMINATOR) :]
                )
                in_header = (
                    _VERSION_PREFIX.startswith(header[: len(_VERSION_PREFIX)])
                    and not has_terminator
                )
    end = position - len(inflater.unused_data) if inflater.eof else offset + 1
    return _parse_plain_record(bytes(header), 0)[0], end, inflater.eof
