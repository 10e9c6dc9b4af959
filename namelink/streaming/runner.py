"""Shared helpers for building and running streaming jobs."""

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from namelink.session import materialize, temporary_tables
from namelink.sources.store import Store


def build_batch_writer(
    stream: DataFrame,
    store: Store,
    job: str,
    handler: Callable[[DataFrame, int], None],
    output_mode: str = "append",
) -> DataStreamWriter:
    """Build a checkpointed ``foreachBatch`` writer that passes each micro-batch and its ID to ``handler``.

    The caller sets the trigger and starts the query. Each micro-batch is materialized, so ``handler`` can
    read it repeatedly without recomputation. After a restart, the last micro-batch may be replayed with
    the same ID, so ``handler`` must be idempotent.
    """

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with temporary_tables(store.spark):
            handler(materialize(batch_df, store.spark), batch_id)

    writer = stream.writeStream.outputMode(output_mode).foreachBatch(process_batch)
    return writer.option("checkpointLocation", f"{store.root}/_streams/{job}")


def run_available_now(writer: DataStreamWriter) -> None:
    """Process all available data with the ``availableNow`` trigger and wait for the query to terminate."""
    writer.trigger(availableNow=True).start().awaitTermination()
