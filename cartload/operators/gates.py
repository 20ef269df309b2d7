"""Data quality gates that validate input before it is loaded.

The ``require_`` and ``enforce_`` functions return a DataFrame or raise, so they chain with
``DataFrame.transform``. The ``validate_`` functions check many files or deliveries at once and
report failures with the same error messages.
"""

import logging
import re
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartload.errors import (
    MissingColumnsError,
    NullsFoundError,
    DuplicateKeyError,
    SchemaMismatchError,
)
from cartload.functions.values import all_not_null, is_missing

_ADDABLE_NAME = re.compile("[a-z][a-z0-9_]*")
# Metadata columns that the readers use for a row's position and source file.
_READER_COLUMNS = """
    delivery_id header line_no modified_at object_key record_no size_bytes written_us
""".split()

_log = logging.getLogger(__name__)


def require_columns(rows: DataFrame, required: Sequence[str]) -> DataFrame:
    """Raise if required columns are missing, listing all of them. Names are case-sensitive."""
    if missing := [name for name in required if name not in rows.columns]:
        raise MissingColumnsError(missing)
    return rows


def require_not_null(rows: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Raise for the first column with a missing value. All columns are checked in one scan."""
    null_counts = rows.agg(*(F.count_if(is_missing(name)) for name in columns)).first()
    for name, count in zip(columns, null_counts):
        if count:
            raise NullsFoundError(name)
    return rows


def require_unique(rows: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Raise on duplicate keys. Keys containing a null never count as duplicates."""
    counts_df = (
        rows.where(all_not_null(keys)).groupBy(*keys).agg(F.count("*").alias("_rows"))
    )
    if duplicate := counts_df.where(F.col("_rows") > 1).select(*keys).first():
        raise DuplicateKeyError(f"Several rows have the key {duplicate.asDict()}")
    return rows


def enforce_schema(
    rows: DataFrame, schema: StructType, evolve: bool = False
) -> DataFrame:
    """Align a batch to the schema's column order, filling missing columns with null.

    Raises on a type mismatch, and on unknown columns unless ``evolve`` is set to append them.
    """
    expected = {field.name: field.dataType.simpleString() for field in schema}
    unknown = [name for name in rows.columns if name not in expected]
    conflicting = [
        name for name, dtype in rows.dtypes if expected.get(name, dtype) != dtype
    ]
    if conflicting:
        raise SchemaMismatchError(f"Columns of a conflicting type: {conflicting}")
    if unknown and not evolve:
        raise SchemaMismatchError(f"Unknown columns: {unknown}")
    missing = {
        c.name: F.lit(None).cast(c.dataType)
        for c in schema
        if c.name not in rows.columns
    }
    return rows.withColumns(missing).select(*expected, *unknown)


def addable_columns(
    header_names: Iterable[str], existing_cols: Sequence[str]
) -> list[str]:
    """Return the new header names that schema evolution can add, sorted.

    Only lower-case identifiers qualify. Spark ignores case, so 'Date' would collide with 'date'.
    """
    new_cols = sorted(set(header_names) - {*existing_cols, *_READER_COLUMNS})
    if invalid := [name for name in new_cols if not _ADDABLE_NAME.fullmatch(name)]:
        _log.warning("Columns that no table can take: %s", invalid)
    return [name for name in new_cols if name not in invalid]


def missing_columns(header: Column | str, required: Sequence[str]) -> Column:
    """Return the required names missing from the ``header`` array, in ``required`` order."""
    return F.array_except(F.lit(list(required)), header)


def missing_columns_message(missing: Column | str) -> Column:
    """Build the MissingColumnsError message for an array of names; null if the array is empty."""
    names = F.concat(F.lit("['"), F.array_join(missing, "', '"), F.lit("']"))
    return F.when(
        F.size(missing) > 0, F.concat(F.lit(MissingColumnsError.PREFIX), names)
    )


def validate_headers(df: DataFrame, required: Sequence[str]) -> DataFrame:
    """Report per ``object_key`` whether its ``header`` has the required columns, and any error."""
    message = missing_columns_message(missing_columns("header", required))
    return df.select(
        "object_key", message.isNull().alias("passed"), message.alias("message")
    )


def validate_not_null(
    rows: DataFrame, group_col: str, columns: Sequence[str]
) -> DataFrame:
    """Count rows with missing values per ``group_col`` and report the first failing column."""
    missing = {name: is_missing(name) for name in columns}
    messages = [
        F.when(F.bool_or(cond), NullsFoundError.PREFIX + c)
        for c, cond in missing.items()
    ]
    null_rows = F.count_if(F.greatest(F.lit(False), *missing.values()))
    return rows.groupBy(group_col).agg(
        null_rows.alias("null_rows"),
        (null_rows == 0).alias("passed"),
        F.coalesce(*messages).alias("message"),
    )
