"""Streaming job that stages delivered files as they arrive."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col
from pyspark.sql.streaming import DataStreamWriter

from namelink.functions.text import normalize_or_null
from namelink.operators.records import ROLE_COLUMNS
from namelink.operators.staging import STAGED, split_role_columns, with_status
from namelink.sources.deliveries import file_headers, file_rows, parse_deliveries
from namelink.sources.store import Store
from namelink.streaming.runner import build_batch_writer

DELIVERED_ROWS = "delivered_rows"
REFUSED_FILES = "refused_files"


def build_staging_writer(store: Store, deliveries: DataFrame) -> DataStreamWriter:
    """Build a stream writer that stages deliveries.

    Rows of accepted files are appended to ``delivered_rows`` with normalized names. Rejected files are recorded in
    ``refused_files``.
    """

    def write_batch(chunks: DataFrame, batch_id: int) -> None:
        is_accepted = col("status") == STAGED
        accepted_rows = (
            split_role_columns(file_rows(chunks.filter(is_accepted)))
            .select("file_id", "row_no", "customer", "project", *ROLE_COLUMNS)
            .withColumn("normalized_name", normalize_or_null("supplier_name"))
        )
        rejected_files = file_headers(chunks.filter(~is_accepted)).select(
            "file_id", "path", "status", "problem"
        )
        store.append_batch(DELIVERED_ROWS, accepted_rows, batch_id)
        store.append_batch(REFUSED_FILES, rejected_files, batch_id)

    return build_batch_writer(
        with_status(parse_deliveries(deliveries)), store, DELIVERED_ROWS, write_batch
    )
