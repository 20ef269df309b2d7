"""A permissive load that quarantines invalid rows instead of rejecting the entire delivery."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.operators.cleaning import cast_to_schema, non_string_columns
from cartload.operators.screening import NULL_KEY
from cartload.sources.table import Table
from cartload.specs import TableSpec

# The quarantine reason for a failed cast, by target type.
_PARSE_ERROR_REASONS = {
    "timestamp_ntz": "bad_timestamp",
    "double": "bad_amount",
    "date": "bad_date",
    "int": "bad_integer",
    "boolean": "bad_boolean",
}


def quarantine_bad_rows(
    spec: TableSpec, source_df: DataFrame, target: Table, quarantine: Table
) -> None:
    """Split the source rows between the target and quarantine tables, overwriting both.

    Valid rows are cast to the table schema without data loss. Invalid rows keep their raw strings
    so that they can be repaired, and get a ``reason`` column.
    """
    with_raw_df = source_df.withColumn("as_sent", F.struct("*"))
    flagged_df = cast_to_schema(with_raw_df, spec.schema, "failures").withColumn(
        "reason", _quarantine_reason(spec)
    )
    quarantine.overwrite(
        flagged_df.where(F.isnotnull("reason")).select("as_sent.*", "reason")
    )
    valid_df = flagged_df.where(F.isnull("reason")).select(source_df.columns)
    target.overwrite(valid_df, spec.partition_by)


def _quarantine_reason(spec: TableSpec) -> Column:
    """Return a row's first error: a null key, then its first cast failure. Null for a valid row."""
    pairs = []
    for name in non_string_columns(spec.schema):
        type_name = spec.schema[name].dataType.simpleString()
        pairs += F.lit(name), F.lit(_PARSE_ERROR_REASONS.get(type_name, "bad_value"))
    reasons = F.create_map(*pairs).cast("map<string, string>")
    first_cast_error = reasons[F.substring_index("failures", ",", 1)]
    return F.when(F.isnull(spec.key), NULL_KEY).otherwise(first_cast_error)
