"""Command-line interface: ``python -m namelink <command> ...``. Reports are printed as JSON lines."""

import argparse
import inspect
import json
import logging
import os
from collections.abc import Callable, Iterator, Sequence
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from namelink.defaults import MATCH_LIMIT, ROWS_PER_CHECKPOINT, THRESHOLD
from namelink.jobs import delivered
from namelink.jobs.database import DatabaseMatchJob, correct_names
from namelink.jobs.database_staging import load_staged_tables
from namelink.jobs.learning import predict_column_roles
from namelink.jobs.matching import MatchJob
from namelink.jobs.naming import suggest_names_for_csv
from namelink.jobs.staging import MANIFEST, read_staged_table, stage_deliveries
from namelink.operators.progress import summarize_run
from namelink.operators.records import map_columns, require_numeric_ids
from namelink.operators.staging import STAGED
from namelink.plans.catalog import all_queries
from namelink.session import build_session, temporary_tables
from namelink.sources.csv_files import write_csv
from namelink.sources.database import Database
from namelink.sources.deliveries import FALLBACK_ENCODING, read_deliveries
from namelink.sources.models import get_configured_model
from namelink.sources.store import Store

# Credentials are read from environment variables to keep them out of the process list.
_DATABASE_ENV_VARS = {"user": "NAMELINK_DB_USER", "password": "NAMELINK_DB_PASSWORD"}


def stage(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stage CSV files and workbooks as all-text tables."""
    deliveries_df = _load_deliveries(store := Store(spark, options.store), options)
    stage_deliveries(store, deliveries_df, options.fallback_encoding)
    load_errors = (
        load_staged_tables(store, _create_database(spark, options), deliveries_df)
        if options.url
        else {}
    )
    for entry in _iter_manifest_entries(store, deliveries_df):
        if entry["status"] == STAGED and entry["table_name"] in load_errors:
            entry |= {
                "status": "refused_by_database",
                "problem": load_errors[entry["table_name"]],
            }
        print(json.dumps(entry))


def standardize(spark: SparkSession, options: argparse.Namespace) -> None:
    """Stage files, and write all current ones back with a standard supplier name on every row."""
    deliveries_df = _load_deliveries(store := Store(spark, options.store), options)
    delivered.standardize(
        store, deliveries_df, options.threshold, options.fallback_encoding
    )
    for entry in _iter_manifest_entries(store, deliveries_df):
        print(json.dumps(entry))
    print(json.dumps({"output": store.folders(delivered.STANDARDIZED_FILES)[0]}))


def match(spark: SparkSession, options: argparse.Namespace) -> None:
    """Find the likely duplicates in a staged table or a Parquet table."""
    job = MatchJob(
        Store(spark, options.store),
        options.table,
        options.threshold,
        options.limit or None,
    )
    input_df = (
        spark.read.parquet(options.input)
        if options.input
        else read_staged_table(job.store, options.table)
    )
    records_df = require_numeric_ids(
        map_columns(input_df, *_get_column_options(options))
    )
    if not options.resume:
        print(
            json.dumps(
                job.run(
                    records_df, options.batch_size, options.rows_per_checkpoint
                ).asDict()
            )
        )
        return
    if options.batch_size:
        job.run_batches(records_df, options.batch_size, options.rows_per_checkpoint)
    else:
        job.catch_up(records_df)
    print(json.dumps(job.summary().first().asDict()))


def obsolete(spark: SparkSession, options: argparse.Namespace) -> None:
    """List the obsolete versions of a matched table and its related tables that can be deleted."""
    job = MatchJob(Store(spark, options.store), options.table, options.threshold)
    for table in job.tables():
        for path in job.store.obsolete(table):
            print(json.dumps({"table": table, "path": path}))


def match_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Find the likely duplicates in a database table, and write them back."""
    database = _create_database(spark, options)
    job = DatabaseMatchJob(
        database, options.table, options.threshold, options.limit or None
    )
    if not options.resume:
        job.reset()
    results = job.run(options.batch_size, options.rows_per_checkpoint)
    records_df = require_numeric_ids(database.read(options.table, split_on="i"))
    print(json.dumps(summarize_run(records_df, results).first().asDict()))


def correct_database(spark: SparkSession, options: argparse.Namespace) -> None:
    """Apply a log of name corrections to a database table, in place."""
    correct_names(
        _create_database(spark, options),
        options.table,
        spark.read.parquet(options.updates),
    )


def export(spark: SparkSession, options: argparse.Namespace) -> None:
    """Write a stored table, or a matched table's review view, as CSV."""
    job = MatchJob(Store(spark, options.store), options.table)
    if options.with_matches:
        job.publish_view()
    write_csv(
        job.read_view() if options.with_matches else job.store.read(options.table),
        options.output,
    )


def name(spark: SparkSession, options: argparse.Namespace) -> None:
    """Add a suggested canonical name to every row of a CSV of matched pairs."""
    model = get_configured_model(spark) if options.use_model else None
    store = Store(spark, options.store) if options.store else None
    suggest_names_for_csv(
        spark,
        options.input,
        options.output,
        model,
        store,
        options.wave_size,
        encoding=options.encoding,
    )


def query(spark: SparkSession, options: argparse.Namespace) -> None:
    """Run a predefined query on a data directory."""
    query_fn = all_queries()[options.name]
    uses_store = options.store and "store" in inspect.signature(query_fn).parameters
    result_df = query_fn(
        spark,
        options.data_dir,
        **({"store": Store(spark, options.store)} if uses_store else {}),
    )
    if options.output:
        result_df.write.parquet(options.output)
    else:
        result_df.show()


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("namelink").setLevel(logging.INFO)
    spark = build_session(options.master)
    with temporary_tables(spark):
        options.command(spark, options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="namelink", description="Find, review and merge duplicate supplier names."
    )
    parser.add_argument("--master", help="the Spark master, such as local[4]")
    parser.add_argument(
        "--connections",
        type=int,
        default=8,
        help="how many to open to a database at once",
    )
    subparsers = parser.add_subparsers(required=True)

    def add_command(handler: Callable[..., None]) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            handler.__name__.replace("_", "-"), help=handler.__doc__
        )
        subparser.set_defaults(command=handler)
        return subparser

    subparser = add_command(stage)
    subparser.add_argument(
        "--url", help="the JDBC URL of a database that also gets each staged table"
    )
    _add_delivery_arguments(subparser)

    subparser = add_command(standardize)
    subparser.add_argument("--threshold", type=float, default=THRESHOLD)
    _add_delivery_arguments(subparser)

    subparser = add_command(match)
    subparser.add_argument(
        "table", help="a staged table, or the name to store --input under"
    )
    subparser.add_argument("--input", help="a Parquet table of records")
    _add_store_argument(subparser)
    _add_column_arguments(subparser)
    _add_match_arguments(subparser)

    subparser = add_command(obsolete)
    subparser.add_argument("table")
    subparser.add_argument("--threshold", type=float, default=THRESHOLD)
    _add_store_argument(subparser)

    subparser = add_command(match_database)
    subparser.add_argument("url", help="a JDBC URL")
    subparser.add_argument("table")
    _add_match_arguments(subparser)

    subparser = add_command(correct_database)
    subparser.add_argument("url", help="a JDBC URL")
    subparser.add_argument("table")
    subparser.add_argument(
        "updates", help="a Parquet table of update_id, i and normalized_name"
    )

    subparser = add_command(export)
    subparser.add_argument("table")
    subparser.add_argument("output", help="a folder that does not exist yet")
    subparser.add_argument(
        "--with-matches",
        action="store_true",
        help="show every record beside its matches",
    )
    _add_store_argument(subparser)

    subparser = add_command(name)
    subparser.add_argument(
        "input", help="a CSV file or folder with source_string and matched_string"
    )
    subparser.add_argument("output", help="a folder that does not exist yet")
    subparser.add_argument(
        "--use-model",
        action="store_true",
        help="ask the configured model instead of picking by rule",
    )
    subparser.add_argument(
        "--wave-size",
        type=int,
        help="answers between two saves and reports of progress",
    )
    subparser.add_argument("--encoding", default="utf-8")
    _add_store_argument(subparser, required=False)

    subparser = add_command(query)
    subparser.add_argument(
        "name", choices=all_queries(), metavar="name", help="one of: %(choices)s"
    )
    subparser.add_argument("data_dir")
    subparser.add_argument(
        "--output",
        help="a new folder for the result as Parquet; without it, a preview is shown",
    )
    _add_store_argument(subparser, required=False)
    return parser


def _add_store_argument(parser: argparse.ArgumentParser, required: bool = True) -> None:
    parser.add_argument(
        "--store", required=required, help="the folder in which jobs keep their tables"
    )


def _add_delivery_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("files", help="a file, a folder or a pattern")
    parser.add_argument("--customer", required=True)
    parser.add_argument("--project", required=True)
    parser.add_argument(
        "--clock",
        type=datetime.fromisoformat,
        help="the delivery time; by default each file's own",
    )
    parser.add_argument(
        "--fallback-encoding",
        default=FALLBACK_ENCODING,
        help="for CSV that is not Unicode",
    )
    parser.add_argument(
        "--guess-columns",
        action="store_true",
        help="use the store's model from learn_column_roles",
    )
    _add_store_argument(parser)
    _add_column_arguments(parser)


def _add_column_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--id-column", default="i")
    parser.add_argument("--source-column", default="source")
    parser.add_argument("--name-column", default="supplier_name")


def _add_match_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--threshold", type=float, default=THRESHOLD)
    parser.add_argument(
        "--limit",
        type=int,
        default=MATCH_LIMIT,
        help="partners ranked per record; 0 for all",
    )
    parser.add_argument(
        "--batch-size", type=int, help="compare only within batches of so many records"
    )
    parser.add_argument(
        "--rows-per-checkpoint",
        type=int,
        default=ROWS_PER_CHECKPOINT,
        help="between two saves",
    )
    parser.add_argument(
        "--resume", "--only-new", action="store_true", help="go on from the checkpoint"
    )


def _load_deliveries(store: Store, options: argparse.Namespace) -> DataFrame:
    metadata = options.customer, options.project, *_get_column_options(options)
    deliveries_df = read_deliveries(
        store.spark, options.files, *metadata, options.clock
    )
    return (
        predict_column_roles(store, deliveries_df, options.fallback_encoding)
        if options.guess_columns
        else deliveries_df
    )


def _iter_manifest_entries(store: Store, deliveries_df: DataFrame) -> Iterator[dict]:
    manifest_df = store.read(MANIFEST).join(deliveries_df, "file_id", "left_semi")
    for row in manifest_df.select(
        "file_id", "path", "table_name", "status", "problem", "row_count"
    ).toLocalIterator():
        yield row.asDict()


def _create_database(spark: SparkSession, options: argparse.Namespace) -> Database:
    credentials = {
        key: os.environ[env_var]
        for key, env_var in _DATABASE_ENV_VARS.items()
        if env_var in os.environ
    }
    return Database(spark, options.url, credentials, options.connections)


def _get_column_options(options: argparse.Namespace) -> tuple[str, str, str]:
    return options.id_column, options.source_column, options.name_column
