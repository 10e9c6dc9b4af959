"""Row-level change history (SCD Type 2) for files delivered as repeated snapshots."""

from pyspark.sql import DataFrame, Window
from pyspark.sql.functions import col, lead, max_by, struct, when

from namelink.functions.scores import weighted_score
from namelink.functions.text import normalize_or_null
from namelink.operators.ranking import with_row_index
from namelink.operators.skew import skew_join
from namelink.session import materialize


def build_row_history(staged: DataFrame, files: DataFrame) -> DataFrame:
    """Return one row per ``path``, id, and interval of consecutive versions with the same source and name.

    A path's versions are its ``files`` in arrival order, each deduplicated to the last row per id. An interval is
    valid from its first version until the version after its last, if any. ``opened_as`` is added or changed, and
    ``closed_as`` is changed or removed. For changes, ``name_score`` distinguishes a respelling from a new supplier.
    """
    version_order = ["path", "received_at", "file_id"]
    versions = with_row_index(files.select(*version_order), version_order, "version")
    last_row = max_by(struct("source", "supplier_name"), "row_no").alias("now")
    snapshots = materialize(
        staged.dropna(subset="i").groupBy("file_id", "i").agg(last_row)
    )
    snapshots = skew_join(snapshots, versions, "file_id", "inner").select(
        "path", "version", "i", "now"
    )

    # Diff consecutive versions first, so redelivering an unchanged file adds no rows to the window.
    previous = snapshots.selectExpr("path", "version + 1 AS version", "i", "now AS was")
    changes = snapshots.join(previous, ["path", "version", "i"], "full").filter(
        "NOT now <=> was"
    )
    events = skew_join(materialize(changes), versions, ["path", "version"], "inner")
    change_type = (
        when(col("was").isNull(), "added")
        .when(col("now").isNull(), "removed")
        .otherwise("changed")
    )
    id_window = Window.partitionBy("path", "i").orderBy("version")
    names = [normalize_or_null(f"{side}.supplier_name") for side in ("now", "was")]
    return (
        events.withColumn("kind", change_type)
        .withColumn(
            "next", lead(struct("file_id", "received_at", "kind")).over(id_window)
        )
        .filter("kind <> 'removed'")
        .select(
            "path",
            "i",
            col("file_id").alias("from_file_id"),
            "now.*",
            col("received_at").alias("valid_from"),
            col("next.file_id").alias("to_file_id"),
            col("next.received_at").alias("valid_to"),
            col("kind").alias("opened_as"),
            col("next.kind").alias("closed_as"),
            weighted_score(*names).alias("name_score"),
        )
    )
