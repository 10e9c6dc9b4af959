"""Convert parsed input files into staged tables: column names, table names and rejection reasons."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_distinct,
    array_intersect,
    array_position,
    array_remove,
    array_size,
    bool_or,
    coalesce,
    col,
    concat_ws,
    count,
    date_format,
    format_string,
    get,
    lit,
    lower,
    max_by,
    min_by,
    posexplode,
    regexp_replace,
    size,
    struct,
    transform,
    when,
)

from namelink.functions.values import id_problem, parse_id, to_utc_wall_time
from namelink.operators.records import ROLE_COLUMNS
from namelink.operators.skew import skew_join

STAGED = "staged"
NAME_TAKEN = "name_taken"

_ROLE_MAPPING_COLUMNS = ("id_column", "source_column", "name_column")
_MANIFEST_COLUMNS = "file_id path customer received_at table_name status problem header column_names row_count".split()
_INNER_CAPITAL_PATTERN = r"(?!\A)([A-Z])"
_OUTER_WHITESPACE_PATTERN = r"(?U)\A[\s\x1c-\x1f]+|[\s\x1c-\x1f]+\z"


def snake_case(header: Column) -> Column:
    """Insert an underscore before each non-leading ASCII capital, then lowercase and trim whitespace."""
    return regexp_replace(
        lower(regexp_replace(header, _INNER_CAPITAL_PATTERN, "_$1")),
        _OUTER_WHITESPACE_PATTERN,
        "",
    )


def table_name(customer: Column, project: Column, timestamp: Column) -> Column:
    """Build the name of a staged table, which includes the delivery timestamp in UTC."""
    return concat_ws(
        "_",
        customer,
        project,
        lit("source"),
        date_format(to_utc_wall_time(timestamp), "yyyyMMdd_HHmmss"),
    )


def with_column_names(files: DataFrame) -> DataFrame:
    """Derive ``column_names`` from ``header``: standard names for the three mapped columns, snake case for the rest."""

    def to_column_name(header: Column, index: Column) -> Column:
        return (
            when(header.isNull(), format_string("unnamed: %d", index))
            .when(header == col("name_column"), "supplier_name")
            .when(header == col("source_column"), "source")
            .when(header == col("id_column"), "i")
            .otherwise(snake_case(header))
        )

    return files.withColumn("column_names", transform("header", to_column_name))


def with_status(files: DataFrame) -> DataFrame:
    """Add ``column_names``, ``table_name`` and a validation ``status``, checking each file independently."""
    num_mapped_columns = size(array_intersect(array(*_ROLE_MAPPING_COLUMNS), "header"))
    status = (
        when(col("problem").isNotNull(), "unreadable")
        .when(num_mapped_columns < len(_ROLE_MAPPING_COLUMNS), "missing_column")
        .when(
            size(array_distinct("column_names")) < size("column_names"), "column_clash"
        )
        .otherwise(STAGED)
    )
    name = table_name(col("customer"), col("project"), col("received_at"))
    return with_column_names(files).withColumns({"table_name": name, "status": status})


def build_header_map(files: DataFrame) -> DataFrame:
    """Return one row per file and header position, with the staged column name and whether it is a duplicate."""
    columns = with_column_names(files).select(
        "*", posexplode("column_names").alias("index", "column_name")
    )
    other_names = array_remove("column_names", col("column_name"))
    return columns.select(
        "file_id",
        (col("index") + 1).alias("column_no"),
        get("header", "index").alias("header"),
        "column_name",
        (size("column_names") - size(other_names) > 1).alias("clashes"),
    )


def build_manifest(
    files: DataFrame, previous_manifest: DataFrame | None = None
) -> DataFrame:
    """Build the manifest from the output of :func:`with_status`, marking table name conflicts as ``name_taken``.

    A table name belongs to the file that owns it in ``previous_manifest``, or otherwise to the lowest ``file_id``.
    """
    is_staged = col("status") == STAGED
    candidates = files.filter(is_staged).select(
        "table_name", "file_id", lit(1).alias("turn")
    )
    if previous_manifest is not None:
        candidates = candidates.union(
            previous_manifest.filter(is_staged).select("table_name", "file_id", lit(0))
        )
    owners = candidates.groupBy("table_name").agg(
        min_by("file_id", struct("turn", "file_id")).alias("owner")
    )
    status = when(is_staged & (col("owner") != col("file_id")), NAME_TAKEN).otherwise(
        col("status")
    )
    manifest = skew_join(files.select(*_MANIFEST_COLUMNS), owners, "table_name")
    return manifest.withColumns(
        {"status": status, "column_count": array_size("column_names")}
    ).drop("owner")


def split_role_columns(df: DataFrame) -> DataFrame:
    """Split the ``cells`` of accepted files into ``i``, ``source``, ``supplier_name`` and ``other_cells``."""
    names = col("column_names")
    role_values = {
        role: get("cells", (array_position(names, role) - 1).cast("int"))
        for role in ROLE_COLUMNS
    }
    other_cells = F.filter("cells", lambda _, index: ~names[index].isin(*ROLE_COLUMNS))
    return df.withColumns({**role_values, "other_cells": other_cells})


def with_numeric_id(staged: DataFrame) -> DataFrame:
    """Add ``id_number``, and an ``id_problem`` if the id is invalid or duplicates an earlier row in the same file."""
    keys = ["file_id", "id_number"]
    parsed = staged.withColumn("id_number", parse_id("i"))
    duplicates = (
        parsed.dropna(subset="id_number")
        .groupBy(*keys)
        .agg(F.min("row_no").alias("first_row"), count("*").alias("rows"))
        .filter(col("rows") > 1)
    )
    problem = coalesce(
        id_problem("i"), when(col("row_no") > col("first_row"), "repeated")
    )
    return (
        skew_join(parsed, duplicates.drop("rows"), keys)
        .withColumn("id_problem", problem)
        .drop("first_row")
    )


def get_latest_rows(staged: DataFrame, files: DataFrame) -> DataFrame:
    """Deduplicate staged rows by ``path`` and id, keeping the last row of the latest file that contains the id."""
    files = files.select("file_id", "path", "received_at")
    latest = files.groupBy("path").agg(
        max_by("file_id", struct("received_at", "file_id")).alias("newest_file")
    )
    deduped_per_file = (
        staged.filter(col("i").isNotNull())
        .groupBy("file_id", "i")
        .agg(
            max_by(struct("source", "supplier_name", "file_id"), "row_no").alias("row")
        )
    )
    return (
        skew_join(
            deduped_per_file,
            skew_join(files, latest, "path", null_safe=True),
            "file_id",
            "inner",
        )
        .groupBy("path", "i")
        .agg(
            max_by("row", struct("received_at", "file_id")).alias("row"),
            count("*").alias("deliveries"),
            bool_or(col("file_id") == col("newest_file")).alias("in_latest"),
        )
        .select("path", "i", "row.*", "deliveries", "in_latest")
    )
