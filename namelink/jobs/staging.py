"""Stage delivered files as tables of string columns, and run matching on each table."""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, struct

from namelink.defaults import MATCH_LIMIT, THRESHOLD
from namelink.functions.text import quoted
from namelink.operators.matching import match_records
from namelink.operators.records import ROLE_COLUMNS, backfill_names
from namelink.operators.results import (
    PAIR_KEY,
    RESULT_COLUMNS,
    with_match_id,
    with_verdicts,
)
from namelink.operators.skew import skew_join
from namelink.operators.staging import (
    NAME_TAKEN,
    STAGED,
    build_manifest,
    get_latest_rows,
    split_role_columns,
    with_numeric_id,
    with_status,
)
from namelink.session import materialize
from namelink.sources.database import Database
from namelink.sources.deliveries import (
    FALLBACK_ENCODING,
    file_cells,
    file_headers,
    file_rows,
    parse_deliveries,
)
from namelink.sources.store import Store

MANIFEST = "staging_manifest"
STAGED_ROWS = "staged_rows"
NAME_CONFLICT_ROWS = "rows_with_name_taken"
UNREADABLE_FILES = "unreadable_files"
QUARANTINED_ROWS = "quarantined_rows"
STAGED_RECORDS = "staged_records"
STAGED_RESULTS = "results_staged_rows"
CURRENT_ROWS = "current_rows"
ROWS_WITHOUT_ID = "rows_without_id"
POOLED_RECORDS = "pooled_records"
POOLED_RESULTS = "results_pooled_records"

_ROW_KEY = ["file_id", "row_no"]


def scan_cells(
    store: Store, deliveries: DataFrame, fallback_encoding: str = FALLBACK_ENCODING
) -> DataFrame:
    """Return all cells of the readable deliveries, and record the other deliveries in ``unreadable_files``."""
    chunks = materialize(
        parse_deliveries(
            deliveries.select("file_id", "path", "content"), fallback_encoding
        )
    )
    unreadable_files = file_headers(chunks).filter(col("problem").isNotNull())
    store.append_new(
        UNREADABLE_FILES,
        unreadable_files.select("file_id", "path", "problem"),
        ["file_id"],
    )
    return file_cells(chunks)


def stage_deliveries(
    store: Store, deliveries: DataFrame, fallback_encoding: str = FALLBACK_ENCODING
) -> DataFrame:
    """Stage the deliveries, and return all rows staged so far.

    ``staging_manifest`` records each file's table name and column names, or why it was rejected. All
    staged tables are stored together in ``staged_rows``, tagged by table name, because a directory per
    file would create millions of small files. Use :func:`read_staged_table` to read a single table.
    CSV files that have no byte order mark and are not UTF-8 are decoded with ``fallback_encoding``.
    """
    return _store_rows(
        store,
        _register_deliveries(store, deliveries, fallback_encoding),
        STAGED,
        STAGED_ROWS,
    )


def read_staged_table(store: Store, table_name: str) -> DataFrame:
    """Read one staged table, with its mapped column names and original column order."""
    table_filter = col("table_name") == table_name
    manifest_entry = _get_files_by_status(store, STAGED).filter(table_filter).first()
    if manifest_entry is None:
        raise FileNotFoundError(f"no file was staged as {table_name}")
    other_columns = [
        name for name in manifest_entry["column_names"] if name not in ROLE_COLUMNS
    ]
    columns = [
        (
            col(name)
            if name in ROLE_COLUMNS
            else get("other_cells", other_columns.index(name)).alias(name)
        )
        for name in manifest_entry["column_names"]
    ]
    return store.read(STAGED_ROWS).filter(table_filter).select(*columns)


def stage_table(
    target: Store | Database,
    df: DataFrame,
    customer: str,
    project: str,
    id_column: str,
    source_column: str,
    name_column: str,
    received_at: datetime,
) -> str:
    """Stage any DataFrame, such as a CSV too large for a single delivery, as a standalone table.

    Returns the new table's name. Raises ``ValueError`` if the equivalent delivery would be rejected.
    """
    metadata = {
        "header": df.columns,
        "problem": None,
        "customer": customer,
        "project": project,
        "id_column": id_column,
        "source_column": source_column,
        "name_column": name_column,
        "received_at": received_at,
    }
    metadata_df = df.sparkSession.range(1).withColumns(
        {column: lit(value) for column, value in metadata.items()}
    )
    name, status, columns = (
        with_status(metadata_df).select("table_name", "status", "column_names").first()
    )
    if status != STAGED or target.exists(name):
        raise ValueError(
            f"cannot stage {name}: {NAME_TAKEN if status == STAGED else status}"
        )
    string_df = df.toDF(*columns).select(
        *[col(quoted(column)).cast("string") for column in columns]
    )
    if isinstance(target, Database):
        target.create(name, string_df)
    else:
        target.replace(name, string_df)
    return name


def match_deliveries(
    store: Store,
    deliveries: DataFrame,
    threshold: float = THRESHOLD,
    limit: int | None = MATCH_LIMIT,
    fallback_encoding: str = FALLBACK_ENCODING,
) -> DataFrame:
    """Stage the deliveries, match records within each staged table, and return all stored pairs.

    Rows with a missing, non-numeric or duplicate id are written to ``quarantined_rows``.
    """
    checked_rows = materialize(
        with_numeric_id(stage_deliveries(store, deliveries, fallback_encoding))
    )
    has_invalid_id = col("id_problem").isNotNull()
    store.append_new(QUARANTINED_ROWS, checked_rows.filter(has_invalid_id), _ROW_KEY)

    valid_rows = (
        checked_rows.filter(~has_invalid_id)
        .withColumn("i", col("id_number"))
        .drop("id_number", "id_problem")
    )
    records = materialize(
        backfill_names(store.absent_from(STAGED_RECORDS, valid_rows, _ROW_KEY))
    )
    pairs = match_records(records, threshold, limit, block_by=["file_id", "table_name"])
    key = ["file_id", *PAIR_KEY]
    store.append_new(STAGED_RESULTS, with_match_id(pairs, key), key)
    # Write records after their pairs, so a file whose records are stored never needs to be matched again.
    store.append_new(STAGED_RECORDS, records, _ROW_KEY)
    return store.read(STAGED_RESULTS)


def merge_deliveries(
    store: Store, deliveries: DataFrame, fallback_encoding: str = FALLBACK_ENCODING
) -> DataFrame:
    """Stage the deliveries, merge them into ``current_rows`` (one row per path and id), and return that table.

    The latest version of each row is kept, regardless of arrival order. A row missing from the latest file
    for its path is retained with ``in_latest`` set to false. Rows without an id are written to ``rows_without_id``.
    """
    rows, versions, paths = stage_versions(store, deliveries, fallback_encoding)
    return overwrite_paths(
        store, CURRENT_ROWS, paths, get_latest_rows(rows, versions), ["path", "i"]
    )


def stage_versions(
    store: Store, deliveries: DataFrame, fallback_encoding: str
) -> tuple[DataFrame, ...]:
    """Stage the deliveries, and return all stored rows, the file versions of the affected paths, and those paths.

    When files conflict on a table name, the lowest file id takes precedence here even if it arrived too late to be
    staged under that name. The rows of such files are therefore kept in ``rows_with_name_taken``.
    """
    chunks = _register_deliveries(store, deliveries, fallback_encoding)
    rows = _store_rows(store, chunks, STAGED, STAGED_ROWS).union(
        _store_rows(store, chunks, NAME_TAKEN, NAME_CONFLICT_ROWS)
    )

    candidate_files = store.read(MANIFEST).filter(
        col("status").isin(STAGED, NAME_TAKEN)
    )
    affected_files = skew_join(
        candidate_files,
        materialize(chunks.select("table_name").distinct()),
        "table_name",
        "inner",
    )
    paths = materialize(affected_files.select("path").distinct())
    selected_files = candidate_files.join(
        candidate_files.groupBy("table_name").agg(F.min("file_id").alias("file_id")),
        "file_id",
        "left_semi",
    )
    versions = materialize(
        skew_join(selected_files, paths, "path", "inner", null_safe=True)
    )
    store.append_new(
        ROWS_WITHOUT_ID,
        rows.filter(col("i").isNull()).join(versions, "file_id", "left_semi"),
        _ROW_KEY,
    )
    return rows, versions, paths


def overwrite_paths(
    store: Store, table: str, paths: DataFrame, rows: DataFrame, key: Sequence[str]
) -> DataFrame:
    """Replace the table's existing rows for ``paths`` with ``rows``, and return the updated table."""
    stale_rows = skew_join(
        store.read(table, if_absent=rows.limit(0)),
        paths,
        "path",
        "inner",
        null_safe=True,
    )
    return store.upsert(table, rows, key, delete=stale_rows)


def match_pooled_deliveries(
    store: Store,
    deliveries: DataFrame,
    threshold: float = THRESHOLD,
    limit: int | None = MATCH_LIMIT,
    fallback_encoding: str = FALLBACK_ENCODING,
) -> DataFrame:
    """Merge the deliveries, pool the current rows by customer, match within each pool, and return the pairs.

    Records have a composite key of path and delivered id, both strings, and are stored in ``pooled_records``.
    Pairs are stored in ``results_pooled_records`` and keep their status as long as their names are unchanged.
    """
    current_rows = merge_deliveries(store, deliveries, fallback_encoding).filter(
        "in_latest"
    )
    customer_rows = skew_join(
        current_rows, store.read(MANIFEST).select("file_id", "customer"), "file_id"
    )
    pooled_records = store.replace(
        POOLED_RECORDS,
        backfill_names(customer_rows.select("customer", "path", *ROLE_COLUMNS)),
    )
    pairs = match_records(
        pooled_records.withColumn("i", struct("path", "i")),
        threshold,
        limit,
        block_by=["customer"],
    )
    id_columns = [
        col(f"{side}_id.{field}").alias(f"{side}_{field}")
        for side in ("source", "matched")
        for field in ("path", "i")
    ]
    pairs = pairs.select(
        "customer",
        *id_columns,
        *[column for column in RESULT_COLUMNS if column not in PAIR_KEY],
    )
    if store.exists(POOLED_RESULTS):
        join_key = pairs.columns[: pairs.columns.index("similarity_score")]
        pairs = with_verdicts(pairs, store.read(POOLED_RESULTS), join_key)
    return store.replace(POOLED_RESULTS, pairs)


def _register_deliveries(
    store: Store, deliveries: DataFrame, fallback_encoding: str
) -> DataFrame:
    """Parse the deliveries and add them to the manifest.

    Table names are reserved before rows are written, so the next run can complete a run interrupted in between.
    """
    chunks = materialize(with_status(parse_deliveries(deliveries, fallback_encoding)))
    existing_manifest = store.read(MANIFEST) if store.exists(MANIFEST) else None
    store.append_new(
        MANIFEST, build_manifest(file_headers(chunks), existing_manifest), ["file_id"]
    )
    return chunks


def _store_rows(store: Store, chunks: DataFrame, status: str, table: str) -> DataFrame:
    selected_chunks = chunks.join(
        _get_files_by_status(store, status), "file_id", "left_semi"
    )
    rows = split_role_columns(
        file_rows(selected_chunks.sortWithinPartitions("table_name", "rows_before"))
    )
    store.append_new(
        table,
        rows.select(*_ROW_KEY, "table_name", *ROLE_COLUMNS, "other_cells"),
        _ROW_KEY,
    )
    return store.read(table)


def _get_files_by_status(store: Store, status: str) -> DataFrame:
    return store.read(MANIFEST).filter(col("status") == status)
