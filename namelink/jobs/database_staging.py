"""Load each staged delivery into its own table in a relational database."""

from py4j.protocol import Py4JJavaError
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get

from namelink.jobs.staging import MANIFEST, STAGED_ROWS
from namelink.operators.records import ROLE_COLUMNS
from namelink.operators.staging import STAGED
from namelink.session import materialize
from namelink.sources.database import Database, identifier
from namelink.sources.store import Store

_ROW_KEY = ["file_id", "row_no"]


def load_staged_tables(
    store: Store, database: Database, deliveries: DataFrame
) -> dict[str, str]:
    """Create the missing tables for the staged ``deliveries``, and return the error for each rejected table.

    Spark reads ``staged_rows`` once and loads the rows of all files into one transit table, using all connections in
    parallel. The database then copies them to the target tables, one transaction per table, so each load is atomic
    and a rerun loads only the missing tables.
    """
    existing_df = store.spark.createDataFrame(
        zip(database.tables()), "table_name string"
    )
    staged_df = (
        store.read(MANIFEST)
        .filter(col("status") == STAGED)
        .join(deliveries, "file_id", "left_semi")
    )
    # A single file over the database's column limit must not push the transit table over it too.
    within_column_limit = (
        col("column_count") + len(_ROW_KEY) <= database.most_columns()
    ).alias("fits")
    files_df = materialize(
        staged_df.join(existing_df, "table_name", "left_anti").select(
            "*", within_column_limit
        )
    )
    if files_df.isEmpty():
        return {}

    max_columns, expected_rows = (
        files_df.filter("fits")
        .agg(F.max("column_count"), F.sum("row_count"))
        .fillna(0)
        .first()
    )
    cell_cols = [
        get("other_cells", i).alias(f"cell_{i}")
        for i in range(max_columns - len(ROLE_COLUMNS))
    ]
    rows_df = (
        store.read(STAGED_ROWS)
        .join(files_df.filter("fits"), "file_id", "left_semi")
        .select(*_ROW_KEY, *ROLE_COLUMNS, *cell_cols)
    )
    partitioned_df = rows_df.repartition(database.connections, *_ROW_KEY)
    with database.transit_table(
        partitioned_df, _ROW_KEY, expected_rows
    ) as transit_table:
        entries = files_df.select(
            "file_id", "table_name", "column_names", "fits"
        ).toLocalIterator()
        return {
            entry.table_name: reason
            for entry in entries
            if (reason := _load_table(database, transit_table, entry))
        }


def _load_table(database: Database, transit_table: str, entry: Row) -> str | None:
    if not entry.fits:
        return "too many columns"
    other_columns = [name for name in entry.column_names if name not in ROLE_COLUMNS]
    table = identifier(entry.table_name)
    column_map = {name: f"cell_{i}" for i, name in enumerate(other_columns)}
    column_defs = ", ".join(
        f"{identifier(name)} {database.text_type}" for name in entry.column_names
    )
    select_list = ", ".join(
        identifier(column_map.get(name, name)) for name in entry.column_names
    )
    query = f'SELECT {select_list} FROM {transit_table} WHERE "file_id" = {entry.file_id:d} ORDER BY "file_id", "row_no"'
    try:
        database.execute(
            f"CREATE TABLE {table} ({column_defs})", f"INSERT INTO {table} {query}"
        )
    except Py4JJavaError as error:
        # SQLSTATE classes 42 and 54 indicate a problem with this table's names or size. Any other error fails the job.
        if (error.java_exception.getSQLState() or "")[:2] not in ("42", "54"):
            raise
        return error.java_exception.getMessage()
    return None
