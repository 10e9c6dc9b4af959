"""Table storage for jobs, backed by a folder on any file system that Spark can write to."""

import math
from collections.abc import Callable, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, desc, expr, lit, rank, split_part
from pyspark.sql.types import StructType

from namelink.functions.text import quoted
from namelink.operators.skew import fits_broadcast, build_bloom_filter
from namelink.session import (
    estimated_bytes,
    shuffle_cleanup,
    resolve_hadoop_path,
    materialize,
    scratch_path,
    temporary_tables,
)
from namelink.sources.csv_files import write_csv
from namelink.sources.folders import list_folder, qualify_path, read_json, write_json
from namelink.sources.views import StoreViews, sql_text

# A table is compacted once it has this many upserts, or once they are as large as its base data.
MAX_UPSERTS = 64

_DONE_MARKER = ".done"
_FULL = "full"
_UPSERT = "upsert"
_WRITE_METADATA_FILE = "_write.json"
# A row's parent folder and file name. Spark pushes filters on this expression down to file listing.
_RELATIVE_FILE_PATH_SQL = "substring_index(_metadata.file_path, '/', -2)"
_KEYS_PER_FILE = 2_000_000


class Span(NamedTuple):
    """An inclusive range of ``column`` values from ``low`` to ``high``. Null bounds mean an empty range."""

    column: str
    low: int | str | None
    high: int | str | None

    def misses(self, other: "Span") -> bool:
        """Return whether the two spans are guaranteed to be disjoint."""
        if None in (self.low, other.low):
            return True
        return self.column == other.column and (
            self.high < other.low or other.high < self.low
        )


class Store:
    """Named Parquet tables with atomic writes.

    Each write goes to a new numbered folder under its table and is committed by an empty marker file next to that
    folder. A table consists of its last full write plus all later writes. Data is never overwritten, so a failed write
    leaves the table intact and a job can read the table it is replacing. Each table supports one writer at a time.
    """

    def __init__(self, spark: SparkSession, root: str, namespace: str | None = None):
        self.spark = spark
        self.root = str(root).rstrip("/")
        self.views = StoreViews(spark, self.root, self._select_from, namespace)
        self._own_folders: set[str] = set()
        self._notes: dict[str, dict] = {}

    @classmethod
    def scratch(cls, spark: SparkSession) -> "Store":
        """Create an empty store in the shared scratch folder."""
        return cls(spark, scratch_path(spark, "store"))

    def exists(self, table: str) -> bool:
        """Return whether the table has any committed write."""
        return bool(self.folders(table))

    def folders(self, table: str) -> list[str]:
        """Return the folders in the table's current snapshot, oldest first."""
        committed = self._finished(table)
        last_full = max(
            (
                index
                for index, name in enumerate(committed)
                if name.endswith(f"-{_FULL}")
            ),
            default=0,
        )
        return [f"{self.root}/{table}/{name}" for name in committed[last_full:]]

    def read(
        self, table: str, if_absent: DataFrame | None = None, within: Span | None = None
    ) -> DataFrame:
        """Return a snapshot of the table, unaffected by later writes. Columns missing from older rows are null.

        ``within`` filters to a span: appends to disjoint spans are pruned, and the filter is pushed down to Parquet.
        """
        base_folders, delta_folders = self._split_at_first_upsert(table)
        if not base_folders:
            if if_absent is None:
                raise FileNotFoundError(f"there is no table {table} in {self.root}")
            return if_absent
        df = (
            self._with_changes(base_folders, delta_folders)
            if delta_folders
            else self._open(*base_folders, within=within)
        )
        return (
            df.filter(col(within.column).between(within.low, within.high))
            if within
            else df
        )

    def absent_from(
        self, table: str, df: DataFrame, key: Sequence[str], within: Span | None = None
    ) -> DataFrame:
        """Return the rows of ``df`` whose ``key`` is not in the table, using a null-safe anti join.

        If ``within`` is given, all rows of ``df`` must fall in that span.
        """
        return (
            _anti_join_on_key(df, self.read(table, within=within), key)
            if self.exists(table)
            else df
        )

    def replace(
        self, table: str, df: DataFrame, partition_by: str | None = None
    ) -> DataFrame:
        """Replace the table's contents with ``df`` and return the written rows."""
        return self._write_rows(table, _FULL, df, partition_by=partition_by)

    def append(
        self,
        table: str,
        df: DataFrame,
        within: Span | None = None,
        partition_by: str | None = None,
    ) -> DataFrame:
        """Append ``df`` and return the written rows. If ``within`` is given, all rows must fall in that span."""
        return self._write_rows(
            table, "append", df, span=within, partition_by=partition_by
        )

    def append_new(
        self, table: str, df: DataFrame, key: Sequence[str], within: Span | None = None
    ) -> DataFrame:
        """Append and return the rows whose ``key`` is not yet in the table."""
        return self.append(table, self.absent_from(table, df, key, within), within)

    def append_batch(self, table: str, df: DataFrame, batch_id: int) -> None:
        """Append a streaming micro-batch idempotently, skipping it if ``batch_id`` is already committed."""
        label = f"batch{batch_id:d}"
        if not any(name.endswith(f"-{label}") for name in self._finished(table)):
            self._write_rows(table, label, df)

    def rewrite(
        self, table: str, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Rewrite only the files that contain any of ``keys``, applying ``transform`` to their rows (copy-on-write).

        Intended for tables whose files are range-partitioned by the first key column; the new files keep that layout.
        ``keys`` is evaluated twice, and the table must not receive upserts.
        """
        range_column = keys.columns[0]
        key_count, *bounds = keys.agg(
            count("*"), F.min(range_column), F.max(range_column)
        ).first()
        stored_keys = self.read(table, within=Span(range_column, *bounds)).select(
            *keys.columns, expr(_RELATIVE_FILE_PATH_SQL).alias("_file")
        )
        files = [
            row[0]
            for row in stored_keys.join(keys, keys.columns, "left_semi")
            .select("_file")
            .distinct()
            .collect()
        ]
        stored_df = self.read(table)
        df = transform(stored_df.filter(expr(_RELATIVE_FILE_PATH_SQL).isin(files)))
        if partition_by := self._note(self.folders(table)[0]).get("partition_by"):
            df = df.repartition(partition_by).sortWithinPartitions(
                partition_by, range_column
            )
        else:
            num_partitions = max(len(files), math.ceil(key_count / _KEYS_PER_FILE), 1)
            df = df.repartitionByRange(
                num_partitions, range_column
            ).sortWithinPartitions(range_column)
        self._write_rows(
            table, "rewrite", df, supersedes=files, partition_by=partition_by
        )

    def amend(
        self, table: str, keys: DataFrame, transform: Callable[[DataFrame], DataFrame]
    ) -> None:
        """Like :meth:`rewrite`, for an unpartitioned table and a ``transform`` that only affects rows with ``keys``.

        For large tables, a Bloom filter lets nearly all other rows be copied to the new files without a shuffle.
        """
        if fits_broadcast(stored_df := self.read(table)):
            return self.rewrite(table, keys, transform)
        range_column = keys.columns[0]
        key_count, *bounds = keys.agg(
            count("*"), F.min(range_column), F.max(range_column)
        ).first()
        with temporary_tables(self.spark), shuffle_cleanup(self.spark):
            cast_keys = [
                col(column).try_cast(stored_df.schema[column].dataType)
                for column in keys.columns
            ]
            flag_candidates = build_bloom_filter(
                keys.select(*cast_keys).toDF(*keys.columns), key_count
            )
            stored_keys = self.read(table, within=Span(range_column, *bounds)).select(
                *keys.columns, expr(_RELATIVE_FILE_PATH_SQL).alias("_file")
            )
            stored_keys = (
                flag_candidates(stored_keys, "_asked")
                .filter("_asked")
                .join(keys, keys.columns, "left_semi")
            )
            files = [row[0] for row in stored_keys.select("_file").distinct().collect()]

            df = flag_candidates(
                stored_df.filter(expr(_RELATIVE_FILE_PATH_SQL).isin(files)), "_asked"
            )
            updated_df = materialize(transform(df.filter("_asked").drop("_asked")))
            updated_df = updated_df.repartitionByRange(
                key_count // _KEYS_PER_FILE + 1, range_column
            ).sortWithinPartitions(range_column)
            df = updated_df.unionByName(
                df.filter("NOT _asked").drop("_asked"), allowMissingColumns=True
            )
            self._write_rows(table, "rewrite", df, supersedes=files)

    def upsert(
        self,
        table: str,
        df: DataFrame,
        key: Sequence[str],
        delete: DataFrame | None = None,
    ) -> DataFrame:
        """Upsert ``df`` by ``key``, remove the stored rows whose key is in ``delete``, and return the table.

        Intended for changes scattered across all files. Only the delta is written, and it is merged on read until
        the deltas trigger a :meth:`compact`. All upserts to a table must use the same key.
        """
        if not self.exists(table):
            return self.replace(table, df)
        df = df.withColumn("_deleted", lit(False))
        if delete is not None:
            df = df.unionByName(
                delete.select(*key, lit(True).alias("_deleted")),
                allowMissingColumns=True,
            )
        self._write_rows(table, _UPSERT, df, key=list(key))
        base_folders, delta_folders = self._split_at_first_upsert(table)
        is_delta_too_large = estimated_bytes(
            self._open(*delta_folders)
        ) >= estimated_bytes(self._open(*base_folders))
        return (
            self.compact(table)
            if is_delta_too_large or len(delta_folders) >= MAX_UPSERTS
            else self.read(table)
        )

    def compact(self, table: str) -> DataFrame:
        """Rewrite the table into a single folder and return it."""
        df = self.read(table)
        partition_by = self._note(self.folders(table)[0]).get("partition_by")
        return self.replace(
            table, df.repartition(partition_by) if partition_by else df, partition_by
        )

    def obsolete(self, table: str) -> list[str]:
        """Return the folders and files that the table no longer references, including those from failed writes."""
        current = self.folders(table)
        entries = [
            f"{self.root}/{table}/{name}"
            for name in self._entries(table)
            if not name.endswith(_DONE_MARKER)
        ]
        unused = [folder for folder in entries if folder not in current]
        if superseded := set(self._superseded(current)):
            relative_paths = (
                file.rpartition(f"/{table}/")[2] for file in self._files(current)
            )
            unused += [
                f"{self.root}/{table}/{file}"
                for file in relative_paths
                if "/".join(file.split("/")[-2:]) in superseded
            ]
        return sorted(unused)

    def expire(self, table: str) -> None:
        """Delete the :meth:`obsolete` paths written by this instance. Readers that still use them will fail."""
        owned_prefixes = tuple(f"{folder}/" for folder in self._own_folders)
        for location in self.obsolete(table):
            if f"{location}/".startswith(owned_prefixes):
                file_system, path = resolve_hadoop_path(self.spark, location)
                file_system.delete(path, True)
                self._own_folders.discard(location)
                self._notes.pop(location, None)

    def export(self, name: str, write: Callable[[str], None]) -> str:
        """Call ``write`` to create a folder, commit it as the current export for ``name``, and return its path."""
        return self._write(name, _FULL, write, {})

    def export_csv(
        self, name: str, df: DataFrame, compression: str | None = None
    ) -> str:
        """Write ``df`` as the current CSV export for ``name`` and return its folder."""
        with shuffle_cleanup(df.sparkSession):
            return self.export(name, lambda folder: write_csv(df, folder, compression))

    def _select_from(self, table: str) -> str:
        folders = self.folders(table)
        versions = ",".join(folder.rpartition("/")[2] for folder in folders)
        path_glob = quoted(
            f"{qualify_path(self.spark, f'{self.root}/{table}')}/{{{versions}}}"
        )
        merge_schema = (
            len({frozenset(self._schema(folder).names) for folder in folders}) > 1
        )
        superseded = ", ".join(map(sql_text, self._superseded(folders)))
        condition = (
            f"{_RELATIVE_FILE_PATH_SQL} NOT IN ({superseded})" if superseded else "true"
        )
        return f"SELECT * FROM parquet.{path_glob} WITH (mergeSchema = {merge_schema}) WHERE {condition}"

    def _split_at_first_upsert(self, table: str) -> tuple[list[str], list[str]]:
        folders = self.folders(table)
        first_upsert = next(
            (
                index
                for index, folder in enumerate(folders)
                if folder.endswith(f"-{_UPSERT}")
            ),
            len(folders),
        )
        return folders[:first_upsert], folders[first_upsert:]

    def _with_changes(
        self, base_folders: Sequence[str], delta_folders: Sequence[str]
    ) -> DataFrame:
        key = self._note(delta_folders[0])["key"]
        delta_df = self._open(*delta_folders)
        versioned = delta_df.withColumn(
            "_version", split_part("_metadata.file_path", lit("/"), lit(-2))
        )
        ranked = versioned.withColumn(
            "_version", rank().over(Window.partitionBy(*key).orderBy(desc("_version")))
        )
        latest = ranked.filter("_version = 1 AND _deleted IS NOT TRUE").drop(
            "_version", "_deleted"
        )
        return _anti_join_on_key(self._open(*base_folders), delta_df, key).unionByName(
            latest, allowMissingColumns=True
        )

    def _open(self, *folders: str, within: Span | None = None) -> DataFrame:
        schema = StructType(
            list(
                {
                    field.name: field
                    for folder in folders
                    for field in self._schema(folder)
                }.values()
            )
        )
        spans = {folder: self._note(folder).get("span") for folder in folders}
        folders_to_scan = [
            folder
            for folder, span in spans.items()
            if not (within and span and within.misses(Span(*span)))
        ]
        # Each folder of a partitioned table has its own partition directories, which Spark would reject as conflicting.
        df = (
            self.spark.read.schema(schema)
            .option("ignoreInvalidPartitionPaths", True)
            .parquet(*folders_to_scan)
        )
        superseded = self._superseded(folders)
        return (
            df.filter(~expr(_RELATIVE_FILE_PATH_SQL).isin(superseded))
            if superseded
            else df
        )

    def _files(self, folders: Sequence[str]) -> list[str]:
        entries = [
            f"{folder}/{name}"
            for folder in folders
            for name in list_folder(self.spark, folder)
        ]
        partitions = [entry for entry in entries if "=" in entry.rpartition("/")[2]]
        return entries + self._files(partitions) if partitions else entries

    def _superseded(self, folders: Sequence[str]) -> list[str]:
        return [
            file
            for folder in folders
            for file in self._note(folder).get("supersedes", ())
        ]

    def _schema(self, folder: str) -> StructType:
        return StructType.fromJson(self._note(folder)["schema"])

    def _note(self, folder: str) -> dict:
        if folder not in self._notes:
            self._notes[folder] = read_json(
                self.spark, f"{folder}/{_WRITE_METADATA_FILE}"
            )
        return self._notes[folder]

    def _write_rows(
        self, table: str, label: str, df: DataFrame, **metadata: object
    ) -> DataFrame:
        def write(folder: str) -> None:
            with shuffle_cleanup(df.sparkSession):
                df.write.parquet(
                    folder, partitionBy=metadata.get("partition_by"), compression="zstd"
                )

        folder = self._write(
            table, label, write, metadata | {"schema": df.schema.jsonValue()}
        )
        self.views.refresh(table)
        return self._open(folder)

    def _write(
        self, table: str, label: str, write: Callable[[str], None], metadata: dict
    ) -> str:
        version = (
            max(
                (int(name.partition("-")[0]) for name in self._entries(table)),
                default=0,
            )
            + 1
        )
        folder = f"{self.root}/{table}/{version:08d}-{label}"
        write(folder)
        write_json(self.spark, f"{folder}/{_WRITE_METADATA_FILE}", metadata)
        file_system, marker = resolve_hadoop_path(self.spark, folder + _DONE_MARKER)
        file_system.create(marker, False).close()
        self._own_folders.add(folder)
        self._notes[folder] = metadata
        return folder

    def _finished(self, table: str) -> list[str]:
        return sorted(
            name.removesuffix(_DONE_MARKER)
            for name in self._entries(table)
            if name.endswith(_DONE_MARKER)
        )

    def _entries(self, table: str) -> list[str]:
        if "/" in table or table.strip(".") == "":
            raise ValueError(f"{table!r} is no table name")
        return [
            name
            for name in list_folder(self.spark, f"{self.root}/{table}")
            if name[0].isdigit()
        ]


def _anti_join_on_key(
    left: DataFrame, right: DataFrame, key: Sequence[str]
) -> DataFrame:
    right_keys = right.select(*key).toDF(*[f"_taken_{column}" for column in key])
    return left.join(
        right_keys,
        [col(column).eqNullSafe(col(f"_taken_{column}")) for column in key],
        "left_anti",
    )
