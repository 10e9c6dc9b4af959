"""Spark session helpers, and shared scratch storage for intermediate tables."""

import contextlib
import math
import tempfile
import uuid
import weakref
from collections.abc import Callable, Iterator
from contextvars import ContextVar

from pyspark.sql import DataFrame, SparkSession

# Spark's minimum input split size. Below a quarter of this, a shuffle is not worth its overhead.
_MIN_SPLIT_BYTES = 4 << 20

_SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_temporary_tables: ContextVar[list[str]] = ContextVar("temporary_tables")
_scratch_paths: weakref.WeakKeyDictionary[DataFrame, str] = weakref.WeakKeyDictionary()


def build_session(
    master: str | None = None, settings: dict[str, str] | None = None
) -> SparkSession:
    """Get or create a Spark session. The library needs no special configuration, so any session works."""
    builder = SparkSession.builder.appName("namelink").config(map=settings or {})
    return (builder.master(master) if master else builder).getOrCreate()


def scratch_path(spark: SparkSession, prefix: str) -> str:
    """An unused path in the shared folder that ``spark.checkpoint.dir`` names.

    A local session without that setting gets a temporary folder. A cluster has to name one,
    because every executor must reach it and it must outlive any of them.
    """
    sc = spark.sparkContext
    root = spark.conf.get("spark.checkpoint.dir", None) or sc.getCheckpointDir()
    if not root:
        if sc.master.partition("[")[0] != "local":
            raise RuntimeError(
                "set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="namelink-"))
        root = sc.getCheckpointDir()
    return f"{root.rstrip('/')}/namelink-{sc.applicationId}/{prefix}-{uuid.uuid4().hex}"


def materialize(df: DataFrame, spark: SparkSession | None = None) -> DataFrame:
    """Write ``df`` to a scratch table and read it back, using ``spark`` if given.

    This truncates the lineage in a way that survives executor loss. It also gives Spark accurate
    size statistics, so the result is only broadcast if it really is small. The upstream shuffle
    files are no longer needed and are deleted immediately.
    """
    spark = spark or df.sparkSession
    path = scratch_path(spark, "table")
    with shuffle_cleanup(df.sparkSession):
        df.write.parquet(path)
    _temporary_tables.get([]).append(path)
    table = spark.read.schema(df.schema).parquet(path)
    _scratch_paths[table] = path
    return table


def drop_scratch_tables(*tables: DataFrame) -> None:
    """Delete scratch tables that are no longer needed. Each must be the same object :func:`materialize` returned."""
    for table in tables:
        file_system, path = resolve_hadoop_path(
            table.sparkSession, _scratch_paths.pop(table)
        )
        file_system.delete(path, True)


@contextlib.contextmanager
def temporary_tables(spark: SparkSession) -> Iterator[None]:
    """On exit, delete the scratch tables that :func:`materialize` wrote inside the block."""
    table_paths: list[str] = []
    token = _temporary_tables.set(table_paths)
    try:
        yield
    finally:
        _temporary_tables.reset(token)
        for table_path in table_paths:
            file_system, path = resolve_hadoop_path(spark, table_path)
            file_system.delete(path, True)


def materialize_result(
    spark: SparkSession, compute: Callable[[], DataFrame]
) -> DataFrame:
    """Call :func:`materialize` on the result of ``compute``, and delete its intermediate scratch tables."""
    with temporary_tables(spark):
        result = materialize(compute())
        path = _temporary_tables.get().pop()
    _temporary_tables.get([]).append(path)
    return result


def shuffle_cleanup(spark: SparkSession) -> contextlib.AbstractContextManager:
    """Inside the block, have Spark delete each query's shuffle files as soon as the query finishes."""
    return with_setting(spark, _SHUFFLE_CLEANUP_CONF, "true")


@contextlib.contextmanager
def with_setting(spark: SparkSession, name: str, value: str | int) -> Iterator[None]:
    """Override a session config value for the duration of the block."""
    previous_value = spark.conf.get(name, None)
    spark.conf.set(name, value)
    try:
        yield
    finally:
        spark.conf.unset(name)
        if previous_value is not None:
            spark.conf.set(name, previous_value)


def resolve_hadoop_path(spark: SparkSession, location: str) -> tuple:
    """Return the Hadoop ``FileSystem`` and ``Path`` for a location on any storage that Spark can access."""
    path = spark._jvm.org.apache.hadoop.fs.Path(location)
    return path.getFileSystem(spark._jsc.hadoopConfiguration()), path


def estimated_bytes(df: DataFrame) -> int:
    """Return the optimizer's size estimate for ``df``. For a table, this is the total size of its files."""
    return int(df._jdf.queryExecution().optimizedPlan().stats().sizeInBytes())


def task_count(spark: SparkSession, total_work: float, work_per_task: float) -> int:
    """Return the smallest multiple of the core count that keeps each task within ``work_per_task``."""
    num_cores = spark.sparkContext.defaultParallelism
    return num_cores * max(math.ceil(total_work / work_per_task / num_cores), 1)


def repartition_by_size(
    df: DataFrame, *keys: str, bytes_per_task: int = 32 << 20
) -> DataFrame:
    """Repartition by ``keys`` before a step that is far more expensive than its input size suggests."""
    return df.repartition(
        task_count(df.sparkSession, estimated_bytes(df), bytes_per_task), *keys
    )


def repartition_if_small(
    df: DataFrame, key: str, least_bytes: int = _MIN_SPLIT_BYTES // 4
) -> DataFrame:
    """Repartition by ``key`` if ``df`` is so small that most cores would be idle. Otherwise return it unchanged."""
    num_cores = df.sparkSession.sparkContext.defaultParallelism
    is_small = (
        not df.isStreaming
        and least_bytes < estimated_bytes(df) < num_cores * _MIN_SPLIT_BYTES / 2
    )
    return (
        df.repartition(num_cores, key)
        if is_small and len(df.inputFiles()) < num_cores / 2
        else df
    )
