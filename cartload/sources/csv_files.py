"""Read landed CSV files as strings, resolving columns by each file's own header.

Files are UTF-8 and follow RFC 4180, with LF or CRLF line endings. A byte order mark and empty lines
are skipped. Values are preserved exactly, except that an empty field becomes null. The output
retains the columns of the listing.

Spark estimates the size of these DataFrames from their listing. Cache or persist them before a join
in which they could be the broadcast side, or join them through ``operators.joins.lookup``.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.functions.csv_text import (
    field_value,
    parse_header,
    split_fields,
    split_records,
)
from cartload.sources import csv_blocks
from cartload.sources.csv_blocks import BLOCK_BYTES
from cartload.sources.object_store import Listing


def read_headers(listing: Listing) -> DataFrame:
    """Return one row per file with its column names in ``header``; an empty file has no names."""
    return csv_blocks.read_headers(listing).withColumn("header", _parse_header())


def read_rows(
    listing: Listing, columns: Sequence[str], block_bytes: int = BLOCK_BYTES
) -> DataFrame:
    """Return one row per record with its file's ``header``, 1-based ``record_no`` and ``columns``.

    Columns are matched by exact name, using the first occurrence of a duplicate. Missing columns
    and fields are null, and extra fields are dropped.
    """
    blocks_df = csv_blocks.read_blocks(listing, block_bytes).withColumn(
        "header", _parse_header()
    )
    indexes = {
        f"index_{i}": (F.array_position("header", name) - 1).cast("int")
        for i, name in enumerate(columns)
    }
    records_df = _parse_records(blocks_df.withColumns(indexes))
    values = [
        field_value("fields", index).alias(name)
        for index, name in zip(indexes, columns)
    ]
    return records_df.select(*listing.objects.columns, "header", "record_no", *values)


def read_fields(listing: Listing) -> DataFrame:
    """Return one row per record and distinct header column, with ``column_name`` and ``value``."""
    blocks_df = csv_blocks.read_blocks(listing).withColumn("header", _parse_header())
    column_name = F.explode(F.array_distinct("header")).alias("column_name")
    index = (F.array_position("header", F.col("column_name")) - 1).cast("int")
    value = field_value("fields", index).alias("value")
    fields_df = _parse_records(blocks_df).select("*", column_name)
    return fields_df.select(*listing.objects.columns, "record_no", "column_name", value)


def find_ragged_records(listing: Listing, block_bytes: int = BLOCK_BYTES) -> DataFrame:
    """Find records whose field count differs from the header's, which ``read_rows`` tolerates."""
    blocks_df = csv_blocks.read_blocks(listing, block_bytes)
    records_df = _parse_records(
        blocks_df.withColumn("header_fields", F.size(_parse_header()))
    )
    return records_df.select(
        "object_key",
        "record_no",
        "header_fields",
        F.size("fields").alias("record_fields"),
    ).where(F.col("record_fields") != F.col("header_fields"))


def _parse_header() -> Column:
    return parse_header(F.col("header").cast("string"))


def _parse_records(blocks_df: DataFrame) -> DataFrame:
    records = F.posexplode(split_records(F.col("text").cast("string"))).alias(
        "offset", "record"
    )
    return blocks_df.select("*", records).withColumns(
        {
            "record_no": F.col("records_before") + F.col("offset") + 1,
            "fields": split_fields(F.col("record")),
        }
    )
