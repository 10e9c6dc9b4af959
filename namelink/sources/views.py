"""Views over a store's tables, registered in the Spark catalog under a namespace unique to that store."""

import hashlib
import re
from collections.abc import Callable, Mapping

from pyspark.sql import SparkSession

from namelink.functions.text import quoted
from namelink.sources.folders import list_folder, qualify_path, read_json, write_json


class StoreViews:
    """Manages the views of the store at ``root``. ``select_from`` returns the SQL for a table's current snapshot.

    The default ``namespace`` is derived from the root, so every application resolves the same views for a store.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str,
        select_from: Callable[[str], str],
        namespace: str | None = None,
    ):
        self.namespace = (
            namespace or f"namelink_{_short_hash(qualify_path(spark, root))}"
        )
        self._spark = spark
        self._root = root
        self._select_from = select_from

    def full_name(self, name: str) -> str:
        """Return the view's qualified name, which is valid in every session that shares the catalog."""
        sanitized = re.sub(r"\W", "_", name.lower(), flags=re.ASCII)
        return f"{self.namespace}.{name if sanitized == name else f'{sanitized}_{_short_hash(name)}'}"

    def publish(self, name: str, query: str, tables: Mapping[str, str]) -> None:
        """Register ``query`` as a view that is refreshed on every later write to its tables.

        ``tables`` maps each name the query reads from to a stored table; those tables must not receive upserts.
        The unqualified ``name`` is an alias for the view of whichever store published it last. If it contains anything
        but ASCII letters, digits and underscores, the catalog cannot persist it, so the alias is a temporary view.
        """
        definition = {"name": name, "query": query, "tables": dict(tables)}
        write_json(self._spark, f"{self._root}/_views/{name}.json", definition)
        self._define(**definition)
        self._define_shorthand(name)

    def refresh(self, table: str | None = None) -> None:
        """Refresh the views that read ``table``. If omitted, republish all views, as needed once for a new catalog."""
        for file_name in list_folder(self._spark, f"{self._root}/_views"):
            definition = read_json(self._spark, f"{self._root}/_views/{file_name}")
            if table is None or table in definition["tables"].values():
                self._define(**definition)
            if table is None:
                self._define_shorthand(definition["name"])

    def _define(self, name: str, query: str, tables: Mapping[str, str]) -> None:
        location = qualify_path(self._spark, f"{self._root}/_catalog")
        self._spark.sql(
            f"CREATE NAMESPACE IF NOT EXISTS {self.namespace} LOCATION {sql_text(location)}"
        )
        ctes = ", ".join(
            f"{alias} AS ({self._select_from(table)})"
            for alias, table in tables.items()
        )
        self._spark.sql(
            f"CREATE OR REPLACE VIEW {self.full_name(name)} AS WITH {ctes} {query}"
        )

    def _define_shorthand(self, name: str) -> None:
        can_persist = re.fullmatch(r"\w+", name, re.ASCII)
        view_clause = (
            f"VIEW {quoted(name)} WITH SCHEMA EVOLUTION"
            if can_persist
            else f"TEMPORARY VIEW {quoted(name)}"
        )
        self._spark.sql(
            f"CREATE OR REPLACE {view_clause} AS SELECT * FROM {self.full_name(name)}"
        )


def sql_text(text: str) -> str:
    """Escape and quote ``text`` as a Spark SQL string literal."""
    return "'" + re.sub(r"['\\]", r"\\\g<0>", text) + "'"


def _short_hash(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()[:16]
