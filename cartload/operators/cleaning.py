"""Clean raw string columns and cast them to their target types."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructType

from cartload.functions.parsing import parse_as
from cartload.functions.values import trim_to_null, empty_to_null


def nullify_empty_strings(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Convert empty strings to null, as a CSV round trip would."""
    return df.withColumns({name: empty_to_null(name) for name in columns})


def clean_strings(
    df: DataFrame, columns: Sequence[str], changes_column: str | None = None
) -> DataFrame:
    """Trim leading and trailing spaces and convert blank values to null.

    If set, ``changes_column`` is added with the number of values changed in each row.
    """
    replacements = {name: trim_to_null(name) for name in columns}
    if changes_column:
        changed = [
            (~expr.eqNullSafe(F.col(c))).cast("int") for c, expr in replacements.items()
        ]
        replacements[changes_column] = sum(changed, F.lit(0))
    return df.withColumns(replacements)


def cast_to_schema(
    df: DataFrame, schema: StructType, failures_column: str | None = None
) -> DataFrame:
    """Clean the string columns in ``schema`` and cast to its types; invalid values become null.

    If set, ``failures_column`` is added with a comma-separated list of each row's failed columns.
    """
    # One projection per step, so that each value is trimmed once and parsed once.
    cleaned_df = clean_strings(df, schema.names)
    tmp_cols = {name: f"_typed_{name}" for name in non_string_columns(schema)}
    parsed_df = cleaned_df.withColumns(
        {
            tmp: parse_as(F.col(name), schema[name].dataType)
            for name, tmp in tmp_cols.items()
        }
    )
    output_cols = {name: F.col(tmp) for name, tmp in tmp_cols.items()}
    if failures_column:
        failed = [
            F.when(F.isnotnull(name) & F.isnull(tmp), name)
            for name, tmp in tmp_cols.items()
        ]
        output_cols[failures_column] = F.concat_ws(",", *failed)
    return parsed_df.withColumns(output_cols).drop(*tmp_cols.values())


def cast_non_string_columns(df: DataFrame, schema: StructType) -> DataFrame:
    """Cast string columns that ``schema`` declares as another type; leave the rest unchanged."""
    string_cols = [name for name, dtype in df.dtypes if dtype == "string"]
    fields_to_cast = [
        schema[name] for name in non_string_columns(schema) if name in string_cols
    ]
    return cast_to_schema(df, StructType(fields_to_cast)) if fields_to_cast else df


def non_string_columns(schema: StructType) -> list[str]:
    """Return the names of the non-string columns, which are the ones that can fail to cast."""
    return [field.name for field in schema if field.dataType != StringType()]


def has_cast_failure(name: str, failures_column: str) -> Column:
    """Return whether ``cast_to_schema`` recorded a cast failure for this column in the row."""
    return F.find_in_set(F.lit(name), failures_column) > 0
