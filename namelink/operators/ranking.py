"""Ranks, row numbers and running counts that stay parallel under data skew."""

import itertools
import json
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    col,
    count_if,
    from_json,
    lit,
    monotonically_increasing_id,
    row_number,
    spark_partition_id,
)

from namelink.session import materialize

# Number of low bits in which monotonically_increasing_id stores a row's offset within its partition.
_ROW_OFFSET_BITS = 33


def top_k(
    df: DataFrame,
    partition_by: Sequence[str],
    order_by: Sequence[Column | str],
    k: int | None,
) -> DataFrame:
    """Return the first ``k`` rows per group with a 1-based ``rank``, or all rows unranked if ``k`` is None.

    For ``k`` up to 1,000, Spark limits each input partition to ``k`` rows per group before the shuffle
    (``WindowGroupLimit``), so no single task receives all rows of a skewed group.
    """
    if k is None:
        return df
    if k < 1:
        raise ValueError(f"the limit must be at least 1, not {k}")
    ranked = df.withColumn(
        "rank", row_number().over(Window.partitionBy(*partition_by).orderBy(*order_by))
    )
    return ranked.filter(col("rank") <= k)


def with_row_index(
    df: DataFrame, order_by: Sequence[Column | str], output_col: str
) -> DataFrame:
    """Add a global 0-based row index in the given order, without moving all rows to a single partition.

    Each range partition is indexed independently, then offset by the row count of the preceding partitions.
    """
    local_index = monotonically_increasing_id() % (1 << _ROW_OFFSET_BITS)
    partitioned = materialize(
        _range_partition(df, order_by).withColumn(output_col, local_index)
    )
    # This collects only one row per shuffle partition, regardless of table size.
    sizes = dict(partitioned.groupBy("_range").count().collect())
    offsets = list(
        itertools.accumulate(
            (sizes.get(index, 0) for index in range(max(sizes, default=0))), initial=0
        )
    )
    offset = from_json(lit(json.dumps(offsets)), "array<bigint>")[col("_range")]
    return partitioned.withColumn(output_col, col(output_col) + offset).drop("_range")


def with_running_count(
    df: DataFrame, group_col: str, order_by: str, condition: Column, output_col: str
) -> DataFrame:
    """Add a per-group running count of the rows that satisfy ``condition``, including the current row.

    A skewed group spans multiple range partitions, each counted by a separate task.
    """
    partitioned = materialize(_range_partition(df, [group_col, order_by]))
    offset_window = Window.partitionBy(group_col).orderBy("_range")
    offsets = (
        partitioned.groupBy(group_col, "_range")
        .agg(count_if(condition).alias("_offset"))
        .withColumn("_offset", F.sum("_offset").over(offset_window) - col("_offset"))
    )
    local_count = count_if(condition).over(
        Window.partitionBy(group_col, "_range").orderBy(order_by)
    )
    counts = partitioned.withColumn(output_col, local_count).join(
        offsets, [group_col, "_range"]
    )
    return counts.withColumn(output_col, col(output_col) + col("_offset")).drop(
        "_range", "_offset"
    )


def _range_partition(df: DataFrame, order_by: Sequence[Column | str]) -> DataFrame:
    """Sort into similarly sized range partitions, identified by ``_range``. The boundaries are nondeterministic."""
    return (
        df.repartitionByRange(*order_by)
        .sortWithinPartitions(*order_by)
        .withColumn("_range", spark_partition_id())
    )
