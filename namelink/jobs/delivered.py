"""Customer-facing outputs for delivered files: copies with standardized names, and their row history."""

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import (
    array,
    array_append,
    array_position,
    array_union,
    col,
    concat,
    count,
    count_distinct,
    element_at,
    lit,
    max_by,
    struct,
    transform,
)

from namelink.defaults import THRESHOLD
from namelink.functions.text import normalize_or_null
from namelink.jobs.staging import (
    MANIFEST,
    overwrite_paths,
    stage_deliveries,
    stage_versions,
)
from namelink.operators.clusters import with_standard_name
from namelink.operators.history import build_row_history
from namelink.operators.records import ROLE_COLUMNS
from namelink.operators.skew import skew_join
from namelink.operators.staging import STAGED
from namelink.session import materialize
from namelink.sources.csv_files import to_csv_line
from namelink.sources.deliveries import FALLBACK_ENCODING
from namelink.sources.store import Store

ROW_HISTORY = "row_history"
STANDARDIZED_ROWS = "standardized_rows"
STANDARDIZED_FILES = "standardized_files"


def update_row_history(
    store: Store, deliveries: DataFrame, fallback_encoding: str = FALLBACK_ENCODING
) -> DataFrame:
    """Stage the deliveries, update the ``row_history`` table for their paths, and return it.

    Versions may arrive out of order or more than once. ``staging_manifest`` records why a file was rejected,
    and rows without an id are written to ``rows_without_id``.
    """
    rows_df, versions_df, paths = stage_versions(store, deliveries, fallback_encoding)
    history_df = build_row_history(
        rows_df.join(versions_df, "file_id", "left_semi"), versions_df
    )
    return overwrite_paths(
        store, ROW_HISTORY, paths, history_df, ["path", "i", "from_file_id"]
    )


def standardize(
    store: Store,
    deliveries: DataFrame,
    threshold: float = THRESHOLD,
    fallback_encoding: str = FALLBACK_ENCODING,
) -> DataFrame:
    """Stage the deliveries, and add the supplier's ``canonical_name`` to every row of each path's latest file.

    A supplier is a connected component of similar names within one customer. The rows, with their supplier's row and
    file counts, overwrite ``standardized_rows`` and are returned. The ``standardized_files`` export has one
    ``file_id=<id>`` partition per file, containing the file as CSV with its original headers plus ``canonical_name``.
    """
    staged_df = stage_deliveries(store, deliveries, fallback_encoding)
    latest_file = max_by(
        struct("file_id", "customer", "header", "column_names"),
        struct("received_at", "file_id"),
    )
    accepted_df = store.read(MANIFEST).filter(col("status") == STAGED)
    files_df = materialize(
        accepted_df.groupBy("path").agg(latest_file.alias("latest")).select("latest.*")
    )

    rows_df = skew_join(
        staged_df,
        files_df.select("file_id", "customer"),
        "file_id",
        "inner",
        salt_by=["row_no"],
    )
    normalized_df = materialize(
        rows_df.withColumn("name", normalize_or_null("supplier_name"))
    )
    canonical_df = with_standard_name(normalized_df, ["customer"], threshold)
    supplier_key = ["customer", "canonical_name"]
    count_aggs = count("*").alias("supplier_rows"), count_distinct("file_id").alias(
        "supplier_files"
    )
    suppliers_df = materialize(
        canonical_df.dropna(subset="canonical_name")
        .groupBy(*supplier_key)
        .agg(*count_aggs)
    )
    row_cols = (
        "file_id",
        "row_no",
        "customer",
        *ROLE_COLUMNS,
        "other_cells",
        col("name").alias("normalized_name"),
    )
    stored_df = store.replace(
        STANDARDIZED_ROWS,
        skew_join(
            canonical_df.select(*row_cols, "canonical_name"), suppliers_df, supplier_key
        ),
    )
    store.export(
        STANDARDIZED_FILES,
        _to_csv_lines(stored_df, files_df).write.partitionBy("file_id").text,
    )
    return stored_df


def _to_csv_lines(rows_df: DataFrame, files_df: DataFrame) -> DataFrame:
    """Return each file's CSV lines, sorted within a single partition. The 2 GB delivery limit makes this safe."""

    def get_cell(column_name: Column) -> Column:
        position = array_position(
            array_union(lit(list(ROLE_COLUMNS)), "column_names"), column_name
        )
        return element_at(
            concat(array(*ROLE_COLUMNS), "other_cells"), position.cast("int")
        )

    headers_df = files_df.select(
        "file_id", lit(0), array_append("header", "canonical_name")
    )
    joined_df = skew_join(
        rows_df,
        files_df.select("file_id", "column_names"),
        "file_id",
        salt_by=["row_no"],
    )
    cells = array_append(
        transform("column_names", get_cell), col("canonical_name")
    ).alias("cells")
    lines_df = (
        joined_df.select("file_id", "row_no", cells)
        .union(headers_df)
        .withColumn("cells", to_csv_line(col("cells")))
    )
    return (
        lines_df.repartition("file_id")
        .sortWithinPartitions("file_id", "row_no")
        .drop("row_no")
    )
