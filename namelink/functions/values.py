"""Column functions for parsing ids, monetary amounts and timestamps from loosely typed columns."""

from pyspark.sql import Column
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    lit,
    regexp_replace,
    timestamp_add,
    translate,
    trim,
    unix_seconds,
    when,
)

from namelink.functions.text import ColumnOrName

_UNSIGNED_AMOUNT_PATTERN = r"[0-9]{1,15}(\.[0-9]{1,2})?"
_AMOUNT_PATTERN = rf"\A(-?{_UNSIGNED_AMOUNT_PATTERN}|\({_UNSIGNED_AMOUNT_PATTERN}\))\z"
_INTEGER_PATTERN = r"\A[+-]?[0-9]+\z"


def parse_amount(text: ColumnOrName) -> Column:
    """Parse an amount such as ``$1,204.50``, ``-$8`` or ``($8.00)`` as a decimal; return null if it is invalid."""
    stripped = regexp_replace(text, "[$, ]", "")
    return when(
        stripped.rlike(_AMOUNT_PATTERN),
        translate(text, "()$, ", "-").try_cast("decimal(17,2)"),
    )


def sum_amounts(amount: ColumnOrName) -> Column:
    """Return the exact sum of the amounts, or 0 if there are none."""
    return coalesce(F.sum(amount), lit(0)).cast("decimal(38,2)")


def parse_id(text: ColumnOrName) -> Column:
    """Parse a string id as a ``bigint``; return null unless it is a plain, optionally signed 64-bit integer."""
    stripped = trim(text)
    return when(stripped.rlike(_INTEGER_PATTERN), stripped.try_cast("bigint"))


def id_problem(text: ColumnOrName) -> Column:
    """Return the reason :func:`parse_id` yields null: ``missing``, ``not_integer`` or ``out_of_range``."""
    stripped = trim(coalesce(text, lit("")))
    return (
        when(stripped == "", "missing")
        .when(~stripped.rlike(_INTEGER_PATTERN), "not_integer")
        .when(stripped.try_cast("bigint").isNull(), "out_of_range")
    )


def to_utc_wall_time(timestamp: ColumnOrName) -> Column:
    """Convert ``timestamp`` to a UTC ``timestamp_ntz`` with second precision, regardless of the session time zone."""
    return timestamp_add(
        "SECOND", unix_seconds(timestamp), lit("1970-01-01").cast("timestamp_ntz")
    )


def pair_count(size: Column) -> Column:
    """Return the number of unordered pairs among ``size`` items."""
    return (size.cast("decimal(19,0)") * (size - 1) / 2).cast("bigint")
