import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, spark_partition_id

from namelink.operators.ranking import top_k, with_row_index, with_running_count
from namelink.operators.skew import skew_join
from tests.support import assert_df_rows


@pytest.fixture
def uncoalesced(spark):
    """Disable AQE partition coalescing to keep all shuffle partitions, as with a large dataset."""
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    yield
    spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")


@pytest.mark.parametrize(
    ("hot_key", "null_safe"), [("hot", False), (None, False), (None, True)]
)
def test_skew_join_spreads_hot_key_across_partitions_and_preserves_rows(
    spark, without_broadcast, uncoalesced, monkeypatch, hot_key, null_safe
):
    monkeypatch.setattr("namelink.operators.skew.ROWS_PER_SALT", 50)
    rows = [(i, hot_key if i % 4 else str(i)) for i in range(2000)]
    lookup = {"hot": 1, None: 2, "4": 3}
    joined_df = skew_join(
        spark.createDataFrame(rows, "number int, key string"),
        spark.createDataFrame(list(lookup.items()), "key string, value int"),
        "key",
        null_safe=null_safe,
    )
    assert_df_rows(
        joined_df,
        [(i, key, lookup.get(key) if key or null_safe else None) for i, key in rows],
    )
    assert (
        joined_df.groupBy(spark_partition_id()).count().agg(F.max("count")).first()[0]
        < 700
    )


def test_top_k_applies_group_limit_before_shuffle(spark):
    top_df = top_k(
        spark.range(1000).withColumn("group", col("id") % 2), ["group"], ["id"], 100
    )
    after_shuffle, _, before_shuffle = (
        top_df._jdf.queryExecution().executedPlan().toString().partition("Exchange")
    )
    assert "Window " in after_shuffle and "WindowGroupLimit" in before_shuffle


def test_row_index_is_contiguous_across_partitions(spark, uncoalesced):
    indexed_df = with_row_index(
        spark.range(5000).repartition(3), [desc("id")], "position"
    )
    assert_df_rows(indexed_df, [(i, 4999 - i) for i in range(5000)])


def test_running_count_accumulates_within_group_across_partitions(spark, uncoalesced):
    input_df = spark.range(3000).withColumn("group", col("id") >= 2700)
    counts_df = with_running_count(
        input_df, "group", "id", col("id") % 3 == 0, "seen"
    ).select("id", "seen")
    assert_df_rows(counts_df, [(i, i % 2700 // 3 + 1) for i in range(3000)])
