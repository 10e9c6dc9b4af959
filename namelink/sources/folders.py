"""Helpers for listing folders and reading and writing small JSON files on any file system that Spark supports."""

import json

from pyspark.sql import SparkSession

from namelink.session import resolve_hadoop_path


def list_folder(spark: SparkSession, folder: str) -> list[str]:
    """Return the names of a folder's entries, or an empty list if the folder does not exist."""
    file_system, path = resolve_hadoop_path(spark, folder)
    return (
        [entry.getPath().getName() for entry in file_system.listStatus(path)]
        if file_system.exists(path)
        else []
    )


def qualify_path(spark: SparkSession, location: str) -> str:
    """Return the fully qualified form of a location, with its scheme and absolute path."""
    file_system, path = resolve_hadoop_path(spark, location)
    return file_system.makeQualified(path).toString()


def write_json(spark: SparkSession, location: str, value: dict) -> None:
    """Write ``value`` as a JSON file, overwriting any existing file."""
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.create(path, True)
    stream.write(json.dumps(value).encode())
    stream.close()


def read_json(spark: SparkSession, location: str) -> dict:
    """Read and parse a JSON file."""
    file_system, path = resolve_hadoop_path(spark, location)
    stream = file_system.open(path)
    content = stream.readAllBytes()
    stream.close()
    return json.loads(content)
