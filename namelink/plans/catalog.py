"""Look up the built-in queries by name."""

import inspect
from collections.abc import Callable

from pyspark.sql import DataFrame

from namelink.plans import (
    cleaning,
    files,
    lookups,
    matching,
    names,
    naming,
    review,
    scoring,
    streams,
    suppliers,
)


def all_queries() -> dict[str, Callable[..., DataFrame]]:
    """Return every public function defined in the query modules, keyed by name."""
    return {
        name: function
        for module in (
            files,
            cleaning,
            scoring,
            matching,
            names,
            lookups,
            suppliers,
            naming,
            review,
            streams,
        )
        for name, function in inspect.getmembers(module, inspect.isfunction)
        if function.__module__ == module.__name__ and not name.startswith("_")
    }
