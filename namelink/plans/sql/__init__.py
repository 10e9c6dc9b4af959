"""Reference implementations of the built-in queries, in plain DuckDB SQL over the tables in a data directory.

The statements compare all pairs of names by brute force, so they only suit small tables. They serve
as a readable specification and a cross-check, and are not meant for running jobs.
"""

import re
from importlib.resources import files


def load_sql(name: str, argument: str = "") -> str:
    """Load the statement in ``<name>.sql`` and expand its includes.

    ``{{other}}`` expands to the contents of that file in parentheses, and ``{{other: text}}`` also
    substitutes the text for ``$1`` in the included file.
    """
    template = (
        files(__name__)
        .joinpath(f"{name}.sql")
        .read_text("utf-8")
        .replace("$1", argument)
    )
    return re.sub(
        r"\{\{([\w/]+)(?:: ([^}]+))?\}\}",
        lambda match: f"({load_sql(match[1], match[2] or '')})",
        template,
    )
