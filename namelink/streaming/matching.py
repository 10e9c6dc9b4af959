"""Streaming jobs for fuzzy name matching."""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, greatest, least, lit
from pyspark.sql.streaming import DataStreamWriter

from namelink.defaults import THRESHOLD
from namelink.operators.candidates import with_index_columns
from namelink.operators.lookups import approved_names, tag_approved
from namelink.operators.records import (
    backfill_names,
    select_id_and_name_columns,
    filter_named_records,
)
from namelink.operators.similarity import similarity_join, similar_pairs
from namelink.session import materialize, repartition_by_size
from namelink.sources.store import Store
from namelink.streaming.runner import build_batch_writer

SEEN_NAMES = "seen_names"
NAME_PAIRS = "name_pairs"
TAGGED_RECORDS = "tagged_records"


def build_matching_writer(
    store: Store, records: DataFrame, threshold: float = THRESHOLD
) -> DataStreamWriter:
    """Build a writer that appends each pair of similar names to ``name_pairs`` once both names have arrived.

    Stateful deduplication emits each name only once, so each pair is written once. New names are compared with
    each other and with ``seen_names``, which stores earlier names with their sketches and join keys so that a
    micro-batch only computes these for its own names. The join keys depend on ``threshold``, so resuming the
    stream with a different threshold fails.
    """

    def match_batch(batch_df: DataFrame, batch_id: int) -> None:
        new_names = materialize(
            with_index_columns(repartition_by_size(batch_df, "name"), threshold)
        )
        pairs = similar_pairs(new_names, threshold)
        if store.exists(SEEN_NAMES):
            seen_names = store.read(SEEN_NAMES)
            if (
                mismatch := seen_names.filter(col("threshold") != threshold)
                .select("threshold")
                .first()
            ):
                raise ValueError(
                    f"this store was matched at threshold {mismatch.threshold}, not {threshold}"
                )
            matches = similarity_join(new_names, seen_names, threshold)
            pairs = pairs.union(
                matches.select(
                    least("name_a", "name_b"), greatest("name_a", "name_b"), "score"
                )
            )
        # Write names last: if a replayed batch finds its own names in seen_names, its pairs are already committed.
        store.append_batch(NAME_PAIRS, pairs, batch_id)
        store.append_batch(
            SEEN_NAMES,
            new_names.withColumn("threshold", lit(float(threshold))),
            batch_id,
        )

    return build_batch_writer(
        filter_named_records(records).select("name").distinct(),
        store,
        NAME_PAIRS,
        match_batch,
    )


def build_tagging_writer(
    store: Store, records: DataFrame, approved: DataFrame, threshold: float = THRESHOLD
) -> DataStreamWriter:
    """Build a writer that appends each record to ``tagged_records`` with its best match in static ``approved``."""
    lookup_df = approved_names(approved)

    def tag_batch(batch_df: DataFrame, batch_id: int) -> None:
        tagged_df = tag_approved(batch_df, lookup_df, threshold)
        store.append_batch(
            TAGGED_RECORDS,
            tagged_df.select("i", "name", "approved_id", "score"),
            batch_id,
        )

    return build_batch_writer(
        select_id_and_name_columns(backfill_names(records)),
        store,
        TAGGED_RECORDS,
        tag_batch,
    )
