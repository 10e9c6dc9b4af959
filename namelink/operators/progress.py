"""Progress tracking for matching runs: cursors, batches and summary counts."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Row
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    col,
    count,
    count_if,
    desc,
    explode,
    expr,
    ifnull,
    inline,
    isnotnull,
    isnull,
    lit,
    monotonically_increasing_id,
    percentile_approx,
    struct,
    try_divide,
    unix_micros,
)

from namelink.defaults import BATCH_SIZE
from namelink.operators.ranking import with_row_index, with_running_count
from namelink.operators.records import ensure_input_columns
from namelink.operators.results import flag_matched
from namelink.operators.skew import skew_join
from namelink.session import materialize, materialize_result

_QUANTILE_ACCURACY = 10_000
# Maximum number of checkpoints inlined into the query plan, which bounds plan size and driver memory.
_MAX_INLINE_CHECKPOINTS = 100


def get_latest_checkpoint(status: DataFrame) -> Row:
    """Return ``last_processed_id`` and ``saved_micros`` of the checkpoint with the highest id, or nulls if none."""
    latest = status.orderBy(desc("id")).select(
        "last_processed_id", unix_micros("saved_at").alias("saved_micros")
    )
    return latest.first() or Row(last_processed_id=None, saved_micros=None)


def is_after_cursor(cursor: int | None) -> Column:
    """Return a predicate for ids after the cursor. Without a cursor, all ids match, including zero and negatives."""
    return lit(True) if cursor is None else col("i") > cursor


def fetch_batch(
    records: DataFrame, cursor: int | None, batch_size: int = BATCH_SIZE
) -> DataFrame:
    """Return the ``batch_size`` records with the lowest ids after the cursor, indexed by ``batch_position``.

    An approximate quantile gives a guaranteed upper bound on the ids in the batch, so only the rows
    up to that bound are sorted.
    """
    pending = records.filter(is_after_cursor(cursor))
    quantile = batch_size / max(pending.count(), 1) + 2 / _QUANTILE_ACCURACY
    if quantile < 1:
        id_bound = pending.agg(
            percentile_approx(col("i").cast("double"), quantile, _QUANTILE_ACCURACY)
        ).first()[0]
        pending = pending.filter(col("i").cast("double") <= id_bound)
    return with_row_index(pending, ["i"], "batch_position").filter(
        col("batch_position") < batch_size
    )


def with_batch_no(
    records: DataFrame, batch_size: int = BATCH_SIZE, first_batch: int = 0
) -> DataFrame:
    """Add a ``batch_no`` that splits the records, in id order, into batches of ``batch_size`` rows."""
    if batch_size < 1:
        raise ValueError(f"the batch size must be at least 1, not {batch_size}")
    indexed = with_row_index(records, ["i"], "batch_no")
    return indexed.withColumn(
        "batch_no", expr(f"batch_no div {batch_size:d}") + first_batch
    )


def summarize_run(records: DataFrame, results: DataFrame) -> DataFrame:
    """Return a run's final counts as one row. A null ``matched`` flag counts as remaining but not as unmatched."""
    flags = flag_matched(ensure_input_columns(records).select("i", "matched"), results)
    pair_count = results.agg(count("*").alias("pairs"))
    total = count("i")
    processed = count_if("matched")
    return flags.unionByName(pair_count, allowMissingColumns=True).agg(
        total.alias("total_records"),
        processed.alias("processed_records"),
        (total - processed).alias("remaining_records"),
        count_if(~col("matched")).alias("unmatched_records"),
        F.max("pairs").alias("match_count"),
        F.max("i").alias("last_processed_id"),
    )


def checkpoint_progress(records: DataFrame, status: DataFrame) -> DataFrame:
    """Count the records each checkpoint covers, and how many of those arrived after it was saved.

    A small checkpoint log is inlined into one conditional aggregation, so the records are neither joined nor shuffled.
    A larger log is sorted together with the records, at a cost logarithmic in the number of checkpoints.
    """
    records = ensure_input_columns(records)
    checkpoints = status.dropna(subset="id").selectExpr(
        "bigint(id) AS checkpoint_id",
        "bigint(last_processed_id) AS last_processed_id",
        "unix_micros(saved_at) AS time",
    )
    if (
        len(checkpoint_rows := checkpoints.take(_MAX_INLINE_CHECKPOINTS + 1))
        <= _MAX_INLINE_CHECKPOINTS
    ):
        counts = _count_covered(records, checkpoint_rows)
    else:
        counts = materialize_result(
            records.sparkSession,
            lambda: _count_covered_by_sorting(records, checkpoints),
        )
    return counts.select(
        "checkpoint_id",
        "last_processed_id",
        "total_records",
        "processed_records",
        try_divide(100.0 * col("processed_records"), "total_records").alias(
            "percent_done"
        ),
        "awaiting_normalization",
        "late_records",
    )


def _count_covered(records: DataFrame, checkpoints: Sequence[Row]) -> DataFrame:
    def build_counts(
        checkpoint_id: int | None, cursor: int | None, saved_micros: int | None
    ) -> Column:
        is_covered = col("i") <= lit(cursor)
        return struct(
            lit(checkpoint_id).cast("bigint").alias("checkpoint_id"),
            lit(cursor).cast("bigint").alias("last_processed_id"),
            count_if(is_covered).alias("processed_records"),
            count_if(is_covered & (unix_micros("loaded_at") > lit(saved_micros))).alias(
                "late_records"
            ),
        )

    # A null placeholder gives the array its element type when there are no checkpoints.
    entries = [
        build_counts(*checkpoint) for checkpoint in checkpoints or [(None, None, None)]
    ]
    totals = records.agg(
        count("*").alias("total_records"),
        count_if(col("normalized_name").isNull()).alias("awaiting_normalization"),
        array(*entries).alias("entries"),
    )
    return (
        totals.select("*", inline("entries"))
        .drop("entries")
        .filter(col("checkpoint_id").isNotNull())
    )


def _count_covered_by_sorting(records: DataFrame, checkpoints: DataFrame) -> DataFrame:
    """Compute :func:`_count_covered` for a DataFrame of checkpoints by dominance counting (Bentley, CACM 1980).

    A row's ``rank`` is the running count of checkpoints in id order, so a checkpoint covers the records of lower rank.
    Each such pair shares exactly one ``node``, determined by the highest bit in which their ranks differ.
    Within a node, a running count in descending time order gives the late records without enumerating the pairs.
    """
    total, unnormalized = records.agg(
        count("*"), count_if(col("normalized_name").isNull())
    ).first()
    checkpoints = materialize(
        checkpoints.withColumn("entry", monotonically_increasing_id())
    )
    arrivals = records.dropna(subset="i").selectExpr(
        "i", "unix_micros(loaded_at) AS time", "NULL AS entry"
    )
    events = arrivals.union(checkpoints.select("last_processed_id", "time", "entry"))
    is_record = isnull("entry")

    by_id = events.withColumns({"node": lit(0), "order": struct("i", "entry")})
    ranked = with_running_count(by_id, "node", "order", ~is_record, "rank")
    bits = ranked.withColumn(
        "bit", explode(lit(list(range(checkpoints.count().bit_length()))))
    )
    bits = bits.filter(expr("getbit(rank, bit) = 0") == is_record)
    # A record loaded at a checkpoint's exact save time is not late. The id spreads equal timestamps across tasks.
    latest_first = struct(-col("time"), is_record, "i")
    by_time = bits.withColumns(
        {
            "node": expr("shiftleft(shiftright(rank, bit) | 1, bit)"),
            "order": latest_first,
        }
    )
    counted = with_running_count(
        by_time, "node", "order", is_record & isnotnull("time"), "late"
    )

    # All records in a node aggregate into one row with a null entry.
    nodes = materialize(
        counted.groupBy("node", "entry").agg(
            count("*").alias("size"), F.max("late").alias("late")
        )
    )
    joined = skew_join(
        nodes.filter(~is_record).drop("size"),
        nodes.filter(is_record).select("node", "size"),
        "node",
    )
    sums = ifnull(F.sum("size"), lit(0)).alias("processed_records"), F.sum(
        "late"
    ).alias("late_records")
    totals = {
        "total_records": lit(total).cast("bigint"),
        "awaiting_normalization": lit(unnormalized).cast("bigint"),
    }
    return checkpoints.join(joined.groupBy("entry").agg(*sums), "entry").withColumns(
        totals
    )
