"""Suggest names for the matched pairs in a CSV export or a match run."""

import math
import time
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, lit, now, when

from namelink.defaults import (
    SUGGESTIONS_PER_BATCH,
    MAX_UNCOMPRESSED_EXPORT_ROWS,
    SHORT_BATCH_DURATION,
)
from namelink.jobs.matching import MatchJob
from namelink.jobs.progress_log import ProgressLog
from namelink.operators.naming import (
    NAME_PAIR_KEY,
    PAIR_DETAIL_COLUMNS,
    NamingModel,
    attach_rule_suggestions,
    attach_suggestions,
    deduplicate_pairs,
    suggest_by_model,
    suggest_by_rule,
    with_rule_suggestion,
)
from namelink.operators.ranking import with_row_index
from namelink.operators.results import PAIR_KEY, RESULT_COLUMNS
from namelink.operators.skew import equi_join
from namelink.session import materialize, temporary_tables
from namelink.sources.csv_files import read_cells, write_csv
from namelink.sources.store import Store

SUGGESTIONS = "name_suggestions"
NAMING_RUNS = "naming_runs"

_SUGGESTED_NAME_COLUMN = "suggested_new_name"


class NamingProgress(NamedTuple):
    """Cumulative progress across runs. A row counts as renamed if its suggestion differs from ``source_string``."""

    answered_pairs: int
    answered_rows: int
    renamed_rows: int
    total_pairs: int
    total_rows: int

    @property
    def percent_done(self) -> float:
        """The percentage of distinct pairs processed, or 100 if there are no pairs."""
        return (
            100 * self.answered_pairs / self.total_pairs if self.total_pairs else 100.0
        )

    def after(self, processed_pairs: DataFrame) -> "NamingProgress":
        """Return the progress updated with ``processed_pairs``, which must have ``row_count`` and a suggestion."""
        is_renamed = col(_SUGGESTED_NAME_COLUMN).isNotNull() & ~col(
            _SUGGESTED_NAME_COLUMN
        ).eqNullSafe(col("source_string"))
        deltas = processed_pairs.agg(
            F.count("*"), F.sum("row_count"), F.sum(when(is_renamed, col("row_count")))
        ).first()
        return NamingProgress(
            *[count + (delta or 0) for count, delta in zip(self, deltas)],
            *self[len(deltas) :],
        )


def suggest_names_for_csv(
    spark: SparkSession,
    input_path: str,
    output_dir: str,
    model: NamingModel | None = None,
    store: Store | None = None,
    batch_size: int | None = None,
    num_batches: int | None = None,
    encoding: str = "utf-8",
) -> list[NamingProgress]:
    """Copy a CSV of matched pairs to a new directory, preserving row order and appending ``suggested_new_name``.

    All other columns pass through with their original headers. Each distinct pair is processed once, using the
    values of its first row. Output is written only after all suggestions are ready, so a failure leaves no
    output. Completed suggestions remain in ``store``, and a rerun with that store processes only the remaining pairs.

    Returns the progress after each batch of :func:`suggest_names_for_new_pairs`. Rule-based naming is not batched
    unless a store or batch option is given. Malformed input raises ``ValueError``; see
    :func:`namelink.sources.csv_files.read_cells`.
    """
    with temporary_tables(spark):
        header, cells = read_cells(spark, input_path, encoding)
        if missing := [column for column in NAME_PAIR_KEY if column not in header]:
            raise ValueError(f"{input_path} lacks the columns {missing}")
        known_columns = {
            header.index(column): column
            for column in [*NAME_PAIR_KEY, *PAIR_DETAIL_COLUMNS, _SUGGESTED_NAME_COLUMN]
            if column in header
        }
        header_by_alias = {
            known_columns.get(index, f"_column{index}"): name
            for index, name in enumerate(header)
        }
        order_by, progress_reports = ["file", "line"], []
        rows = cells.select(
            *order_by,
            *[
                get("cells", index).alias(column)
                for index, column in enumerate(header_by_alias)
            ],
        )

        if model is store is batch_size is num_batches is None:
            suggestions = materialize(
                suggest_by_rule(rows.select(*NAME_PAIR_KEY).distinct(), rows)
            )
        else:
            store = store or Store.scratch(spark)
            suggestions = suggest_names_for_new_pairs(
                store,
                rows,
                order_by,
                model,
                batch_size,
                num_batches,
                progress_reports.append,
            )
        output_df = (
            attach_suggestions(rows, suggestions).orderBy(*order_by).drop(*order_by)
        )
        write_csv(
            output_df.toDF(
                *[header_by_alias.get(column, column) for column in output_df.columns]
            ),
            output_dir,
        )
    return progress_reports


def suggest_names_for_new_pairs(
    store: Store,
    rows: DataFrame,
    order_by: Sequence[str],
    model: NamingModel | None = None,
    batch_size: int | None = None,
    num_batches: int | None = None,
    on_progress: Callable[[NamingProgress], None] | None = None,
) -> DataFrame:
    """Suggest names for pairs missing from ``name_suggestions``, and return all suggestions with their ``run_no``.

    Without a ``model``, a rule picks one of the two names. Pairs are processed in order of first occurrence.
    After each batch, its suggestions are saved and progress is logged. A batch holds ``batch_size`` pairs, or
    enough to cover all pairs in ``num_batches`` batches. By default, the rule uses a single batch, while a model
    starts with a few thousand pairs and its batch size grows only while a batch takes less than
    ``SHORT_BATCH_DURATION``.
    """
    if min(value for value in (batch_size, num_batches, 1) if value is not None) < 1:
        raise ValueError("there must be at least one wave, of at least one answer")
    run_no = len(store.folders(NAMING_RUNS)) + 1
    progress_log = ProgressLog(store.spark, "naming")
    run_df = store.spark.range(1, numPartitions=1).select(
        lit(run_no).alias("run_no"), now().alias("started_at")
    )
    store.append_batch(NAMING_RUNS, run_df, run_no)
    if not store.exists(SUGGESTIONS):
        null_columns = [
            lit(None).cast("string").alias(column)
            for column in (*NAME_PAIR_KEY, _SUGGESTED_NAME_COLUMN)
        ]
        store.replace(SUGGESTIONS, run_df.select(*null_columns, "run_no").limit(0))

    with progress_log.heartbeat(), temporary_tables(store.spark):
        pairs = materialize(deduplicate_pairs(rows, order_by))
        processed_pairs = equi_join(
            pairs, store.read(SUGGESTIONS), NAME_PAIR_KEY, null_safe=True
        )
        progress = NamingProgress(0, 0, 0, pairs.count(), rows.count()).after(
            processed_pairs
        )
        pending_pairs = with_row_index(
            store.absent_from(SUGGESTIONS, pairs, NAME_PAIR_KEY), order_by, "_place"
        )
        pending_pairs = materialize(
            pending_pairs
            if model
            else with_rule_suggestion(pending_pairs, rows).orderBy("_place")
        )
        default_size = (
            SUGGESTIONS_PER_BATCH
            if model and not num_batches
            else math.ceil(progress.total_pairs / (num_batches or 1))
        )
        size = min_size = batch_size or max(default_size, 1)
        offset, num_pending = 0, progress.total_pairs - progress.answered_pairs
        while offset < num_pending:
            start_time = time.monotonic()
            with temporary_tables(store.spark):
                batch = pending_pairs.filter(
                    col("_place").between(offset, offset + size - 1)
                )
                if model:
                    batch = equi_join(
                        batch,
                        suggest_by_model(batch, model),
                        NAME_PAIR_KEY,
                        null_safe=True,
                    )
                store.append(
                    SUGGESTIONS,
                    batch.select(
                        *NAME_PAIR_KEY,
                        _SUGGESTED_NAME_COLUMN,
                        lit(run_no).alias("run_no"),
                    ),
                )
                progress = progress.after(batch)
            offset += size
            if batch_size is num_batches is None:
                size = (
                    2 * size
                    if time.monotonic() - start_time
                    < SHORT_BATCH_DURATION.total_seconds()
                    else max(size // 2, min_size)
                )
            counts = (
                progress.answered_pairs,
                progress.total_pairs,
                progress.answered_rows,
                progress.total_rows,
            )
            progress_log.report(
                progress.percent_done,
                "%d of %d pairs answered, for %d of %d rows",
                *counts,
            )
            if on_progress:
                on_progress(progress)
    return store.read(SUGGESTIONS)


def match_and_suggest_names(
    job: MatchJob,
    records: DataFrame,
    model: NamingModel | None = None,
    max_uncompressed_rows: int = MAX_UNCOMPRESSED_EXPORT_ROWS,
) -> DataFrame:
    """Match the records, and export every match with a suggested name as the CSV ``named_<results table>``.

    Exports larger than ``max_uncompressed_rows`` are gzip-compressed; ``read_export`` reads both formats.
    Returns the first match for each distinct name pair, with its ``row_count`` and suggestion.
    """
    job.match(records)
    matches = job.latest_results().select(*RESULT_COLUMNS)
    pairs = materialize(deduplicate_pairs(matches, PAIR_KEY))
    if model is None:
        suggestions = materialize(suggest_by_rule(pairs, matches))
        output_df = attach_rule_suggestions(matches, suggestions)
    else:
        suggestions = suggest_names_for_new_pairs(job.store, matches, PAIR_KEY, model)
        output_df = attach_suggestions(matches, suggestions)
    should_compress = (
        pairs.agg(F.sum("row_count")).first()[0] or 0
    ) > max_uncompressed_rows
    job.store.export_csv(
        f"named_{job.results_table}", output_df, "gzip" if should_compress else None
    )
    return attach_suggestions(pairs, suggestions)
