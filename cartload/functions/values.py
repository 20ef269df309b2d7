"""Helpers for detecting and normalizing missing or invalid values."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F


def quoted(name: str) -> str:
    """Quote a column name with backticks so that it can contain special characters."""
    return "`" + name.replace("`", "``") + "`"


def empty_to_null(text: Column | str) -> Column:
    return F.nullif(text, F.lit(""))


def trim_to_null(text: Column | str) -> Column:
    """Trim leading and trailing spaces (U+0020 only), returning null if the result is empty."""
    return empty_to_null(F.trim(text))


def is_missing(name: str) -> Column:
    """Check whether the column is null or an empty string; CSV does not distinguish the two."""
    value = F.col(name)
    return value.isNull() | (value.cast("string") == "")


def finite_or_null(name: str) -> Column:
    """Replace NaN and infinity with null so that they do not propagate into sums."""
    # Spark orders NaN above infinity, so one comparison excludes both.
    return F.when(F.abs(name) < float("inf"), F.col(name))


def names_where(conditions: Mapping[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in input order."""
    names = [F.when(condition, name) for name, condition in conditions.items()]
    return F.array_compact(F.array(*names).cast("array<string>"))


def all_not_null(columns: Sequence[str]) -> Column:
    """Check whether all of the columns are non-null."""
    condition = F.lit(True)
    for name in columns:
        condition &= F.col(name).isNotNull()
    return condition
