"""Tests for reading CSV in byte-range splits. All file contents, including malformed ones, are synthetic."""

import random

import pytest

from namelink.sources.csv_files import iter_csv_rows, read_cells, read_csv
from namelink.sources.csv_records import _read_lines
from tests.support import assert_df_rows, collect_rows


def generate_messy_csv(seed, num_rows):
    """Generate CSV with mixed line endings, empty lines, short rows, stray quotes and record-like quoted cells."""
    rng = random.Random(seed)

    def generate_cell():
        content = "".join(
            rng.choices(
                ['"', ",", "\n", "\r\n", "\r", "a", "é😀", " "], k=rng.randrange(7)
            )
        )
        quoted = '"' + content.replace('"', '""') + '"'
        return rng.choice(
            [quoted, quoted, quoted + "tail", '27" wide', "x\ry", "", "NA"]
        )

    lines = [
        ",".join(generate_cell() for _ in range(rng.randrange(4)))
        + rng.choice(["\n", "\r\n"])
        for _ in range(num_rows)
    ]
    lines.insert(num_rows // 2, 'long,"' + "1,2,3\n" * 900 + '",cell\n')
    return '\r\n\n"first\nheader",b,c\r\n' + "".join(lines) + "no,line,ending"


def read_ordered_rows(spark, path, encoding="utf-8"):
    header, rows_df = read_cells(spark, path, encoding)
    return [header, *[cells for _, _, cells in sorted(collect_rows(rows_df))]]


@pytest.mark.usefixtures("small_ranges")
@pytest.mark.parametrize(("seed", "batch_size"), [(1, 7), (2, 10_000)])
def test_parallel_read_matches_sequential_read(spark, tmp_path, seed, batch_size):
    (path := tmp_path / "tangled.csv").write_bytes(
        content := generate_messy_csv(seed, 1_500).encode("utf-8-sig")
    )
    assert (
        spark.read.text(str(path)).selectExpr("spark_partition_id()").distinct().count()
        > 8
    )
    spark.conf.set("spark.sql.execution.arrow.maxRecordsPerBatch", batch_size)
    try:
        assert read_ordered_rows(spark, path) == list(
            iter_csv_rows(content, "utf-8-sig")
        )
    finally:
        spark.conf.unset("spark.sql.execution.arrow.maxRecordsPerBatch")


@pytest.mark.usefixtures("small_ranges")
@pytest.mark.parametrize(
    ("written", "read"),
    [("utf-16-le", "utf-16"), ("utf-16-be", "utf-16"), ("utf-16-be", "utf-16-be")],
)
def test_parallel_utf16_read_handles_any_split_offset(spark, tmp_path, written, read):
    # Each of these characters contains one byte of an LF, and a byte order mark is ordinary text except at the start.
    text = (
        "\ufeff" * (read == "utf-16")
        + generate_messy_csv(3, 300)
        + "\n上一\n\ufeff一,上" * 500
    )
    (path := tmp_path / "wide text.csv").write_bytes(content := text.encode(written))
    spark.conf.set("spark.sql.files.maxPartitionBytes", 1_999)
    assert _read_lines(spark, str(path), read).select("start").distinct().count() > 8
    assert read_ordered_rows(spark, path, read) == list(iter_csv_rows(content, read))


@pytest.mark.parametrize(
    ("cell", "orders"),
    [
        ("一ਅ一", ["utf-16-le"]),
        ("一ਅ一", ["utf-16-be"]),
        ("я", ["utf-16-le", "utf-16-be"]),
    ],
)
def test_reads_unsplittable_utf16(spark, tmp_path, cell, orders):
    for encoding in orders:
        (tmp_path / f"{encoding}.csv").write_bytes(
            f"\ufeffимя\n{cell}".encode(encoding)
        )
    assert read_ordered_rows(spark, tmp_path, "utf-16") == [
        ["имя"],
        *[[cell]] * len(orders),
    ]


def test_reads_empty_utf16_and_rejects_truncated_utf16(spark, tmp_path):
    (tmp_path / "empty.csv").write_bytes(b"")
    assert read_ordered_rows(spark, tmp_path, "utf-16") == [[]]
    (tmp_path / "half.csv").write_bytes("a\nb".encode("utf-16")[:-1])
    with pytest.raises(ValueError, match="half.csv, line 1: the text is not utf-16"):
        read_cells(spark, tmp_path, "utf-16")


@pytest.mark.parametrize("encoding", ["windows-1252", "utf-16", "utf-32"])
def test_reads_non_utf8_encodings(spark, tmp_path, encoding):
    (path := tmp_path / "file.csv").write_bytes(
        'a,b\r\n"é\n€",\nx,y\r\n'.encode(encoding)
    )
    assert read_ordered_rows(spark, path, encoding) == [
        ["a", "b"],
        ["é\n€", None],
        ["x", "y"],
    ]


@pytest.mark.usefixtures("small_ranges")
@pytest.mark.parametrize(
    ("row", "problem"),
    [
        (b"1,2,3", "a row is longer than the header"),
        (b'1,"2', "a quote is left open"),
        (b"\xe9", "the text is not"),
    ],
)
def test_malformed_row_raises_with_line_number(spark, tmp_path, row, problem):
    (tmp_path / "file.csv").write_bytes(
        b"a,b\n" + b"x,y\n" * 700 + row + b"\nx,y" * 700
    )
    with pytest.raises(ValueError, match=f"file.csv, line 702: {problem}"):
        read_cells(spark, tmp_path / "file.csv")


def test_files_in_directory_require_matching_headers(spark, tmp_path):
    for name, content in {
        "1.csv": b"a,,A\r\n1,2,3\n",
        "2.csv": b'"a",,A\n4\r\n',
        "3.csv": b"",
    }.items():
        (tmp_path / name).write_bytes(content)
    assert (df := read_csv(spark, tmp_path)).columns == ["a", "_c1", "_c2"]
    assert_df_rows(df, [("1", "2", "3"), ("4", None, None)])
    assert read_ordered_rows(spark, tmp_path / "3.csv") == [[]]

    (tmp_path / "4.csv").write_bytes(b"A,,a\n1,2,3\n")
    with pytest.raises(ValueError, match="4.csv has the header"):
        read_csv(spark, tmp_path)
