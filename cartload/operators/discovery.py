"""Schema inference for delivered source files."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import (
    BooleanType,
    DateType,
    DoubleType,
    IntegerType,
    TimestampNTZType,
)

from cartload.functions.parsing import parse_as
from cartload.functions.values import trim_to_null
from cartload.specs import TableSpec

# Ordered from narrow to wide, so that a column of ones and zeros is inferred as integer.
_CANDIDATE_TYPES = (
    IntegerType(),
    DoubleType(),
    BooleanType(),
    DateType(),
    TimestampNTZType(),
)


def infer_schema(
    spec: TableSpec,
    headers_df: DataFrame,
    fields_df: DataFrame,
    max_failure_percent: int = 5,
) -> DataFrame:
    """Return every column found in any file, with its inferred type and its type in ``spec``.

    Spark's inference falls back to string at the first invalid value. Here a column gets the first
    type for which at most ``max_failure_percent`` of its values fail to parse (``misfit_count``).
    A column without ``declared_type`` is a candidate for schema evolution, or a misspelling.

    Args:
        headers_df: The ``header`` of every file.
        fields_df: The ``column_name`` and ``value`` of every field of every record.
    """
    names_df = headers_df.select(
        F.explode(F.array_distinct("header")).alias("column_name")
    )
    file_counts_df = names_df.groupBy("column_name").agg(
        F.count("*").alias("file_count")
    )

    value_count, candidates = F.count("value"), []
    for dtype in _CANDIDATE_TYPES:
        failures = value_count - F.count(parse_as(F.col("value"), dtype))
        is_match = (value_count > 0) & (
            100 * failures <= max_failure_percent * value_count
        )
        candidate = F.struct(
            F.lit(dtype.simpleString()).alias("type"), failures.alias("misfits")
        )
        candidates.append(F.when(is_match, candidate))
    by_column = fields_df.withColumn("value", trim_to_null("value")).groupBy(
        "column_name"
    )
    stats_df = by_column.agg(
        value_count.alias("values"), F.coalesce(*candidates).alias("choice")
    )

    declared_types = [
        F.lit(s) for c in spec.schema for s in (c.name, c.dataType.simpleString())
    ]
    return file_counts_df.join(stats_df, "column_name", "full").select(
        "column_name",
        "file_count",
        F.coalesce("values", F.lit(0)).alias("value_count"),
        F.coalesce("choice.type", F.lit("string")).alias("inferred_type"),
        F.coalesce("choice.misfits", F.lit(0)).alias("misfit_count"),
        F.create_map(*declared_types)[F.col("column_name")].alias("declared_type"),
    )
