"""Column functions for normalizing and tokenizing names."""

from pyspark.sql import Column
from pyspark.sql.functions import (
    array_distinct,
    array_join,
    array_remove,
    coalesce,
    col,
    lit,
    lower,
    nullif,
    regexp_replace,
    sort_array,
    split,
    trim,
    when,
)

ColumnOrName = Column | str

_DIGITS = r"\p{Nd}+"
_SEPARATORS = r"[^\p{L}\p{N}_]+"
_RETAINED_CHAR_PATTERN = r"[\p{L}\p{Nl}\p{No}_]"


def as_column(column: ColumnOrName) -> Column:
    """Convert a column name to a ``Column``; return a ``Column`` unchanged."""
    return col(column) if isinstance(column, str) else column


def quoted(identifier: str) -> str:
    """Quote an identifier so that dots, spaces and backticks in it are treated literally."""
    return "`" + identifier.replace("`", "``") + "`"


def normalize_name(name: ColumnOrName) -> Column:
    """Remove digits, replace punctuation with single spaces, lowercase and trim. Null becomes ``''``."""
    without_digits = regexp_replace(coalesce(name, lit("")), _DIGITS, "")
    return trim(lower(regexp_replace(without_digits, _SEPARATORS, " ")))


def is_nonempty_after_cleaning(name: ColumnOrName) -> Column:
    """Return whether ``name`` is non-empty after normalization. Much cheaper than normalizing it to check."""
    return as_column(name).rlike(_RETAINED_CHAR_PATTERN)


def normalize_or_null(name: ColumnOrName) -> Column:
    """Return the normalized name, or null if it would be empty."""
    return when(is_nonempty_after_cleaning(name), normalize_name(name))


def empty_to_null(text: ColumnOrName) -> Column:
    """Convert empty strings to null, as reading a CSV file would."""
    return nullif(text, lit(""))


def words(name: ColumnOrName) -> Column:
    """Split ``name`` on spaces into non-empty words, preserving order and duplicates."""
    return array_remove(split(name, " "), "")


def distinct_words(name: ColumnOrName) -> Column:
    """Return the deduplicated words of ``name``."""
    return array_distinct(words(name))


def has_words(name: ColumnOrName) -> Column:
    """Return whether ``name`` contains any non-space character."""
    return trim(name) != ""


def join_sorted(word_list: ColumnOrName) -> Column:
    """Sort the words by code point and join them with single spaces."""
    return array_join(sort_array(word_list), " ")
