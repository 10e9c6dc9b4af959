"""Readers for a data folder that holds one Parquet file or folder per table, named ``<table>.parquet``."""

import re

from pyspark.sql import DataFrame, SparkSession


def read_table(spark: SparkSession, data_dir: str, table: str) -> DataFrame:
    """Read a table from the data folder."""
    return spark.read.parquet(f"{data_dir}/{table}.parquet")


def read_table_with_row_index(
    spark: SparkSession, data_dir: str, table: str, *columns: str
) -> DataFrame:
    """Read ``columns`` from a table with no key, adding ``row_in_file`` as a salt to spread duplicates across tasks."""
    return read_table(spark, data_dir, table).selectExpr(
        *columns, "_metadata.row_index AS row_in_file"
    )


def stream_table(
    spark: SparkSession, data_dir: str, table: str, bytes_per_batch: int = 64 << 30
) -> DataFrame:
    """Read a table from the data folder as a stream that picks up new files as they arrive."""
    # The file stream source accepts a single file only through a glob, so build one that matches just this table.
    escaped_dir = re.sub(r"([\\{}\[\]*?])", r"\\\1", str(data_dir))
    reader = spark.readStream.schema(read_table(spark, data_dir, table).schema)
    return reader.option("maxBytesPerTrigger", bytes_per_batch).parquet(
        f"{escaped_dir}/{{{table}.parquet}}"
    )
