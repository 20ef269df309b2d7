"""Writing, reading, exporting and maintaining stored tables."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartload.jobs import compaction, retention
from cartload.jobs.load import build_typed_batch
from cartload.operators.cleaning import cast_to_schema
from cartload.operators.effects import summarize_overwrite
from cartload.operators.ordering import with_stored_position
from cartload.plans.sandbox import Sandbox
from cartload.runtime.threads import map_concurrently
from cartload.sources.csv_export import CsvExports, text_schema
from cartload.specs import ORDER_ITEMS, ORDERS, PRODUCTS


def table_overwrite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite an unpartitioned products table with the distinct raw rows and read it back."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.target(PRODUCTS.name)
    table.overwrite(sandbox.curated(PRODUCTS))
    table.overwrite(sandbox.raw(PRODUCTS).select(PRODUCTS.columns).distinct())
    return table.read()


def table_overwrite_partitioned(spark: SparkSession, data_dir: str) -> DataFrame:
    """Overwrite order items with the deliveries and count rows before, after and lost per date."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.store(ORDER_ITEMS)
    before_df = table.read()
    table.overwrite(
        build_typed_batch(ORDER_ITEMS, sandbox.raw(ORDER_ITEMS)),
        ORDER_ITEMS.partition_by,
    )
    return summarize_overwrite(
        before_df, table.read(), ORDER_ITEMS.key, ORDER_ITEMS.partition_by
    )


def table_scan(
    spark: SparkSession,
    data_dir: str,
    first: date = date(2025, 3, 10),
    last: date = date(2025, 3, 16),
) -> DataFrame:
    """Read the stored order items in an inclusive date range using partition pruning."""
    return Sandbox(spark, data_dir).store(ORDER_ITEMS).read_dates(first, last)


def sorted_write(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write products sorted by ID and return each row with its stored position in its partition."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.target(PRODUCTS.name)
    version = table.overwrite(
        sandbox.curated(PRODUCTS), PRODUCTS.partition_by, PRODUCTS.key
    )
    return with_stored_position(
        table.read_located(version), PRODUCTS.partition_by, PRODUCTS.key
    )


def csv_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Export the curated order items as CSV with a header and read them back as strings."""
    sandbox = Sandbox(spark, data_dir)
    exports = CsvExports(spark, f"{sandbox.zones.raw}/{ORDER_ITEMS.name}")
    exports.write(sandbox.curated(ORDER_ITEMS))
    return exports.read(text_schema(ORDER_ITEMS.columns))


def delete_inactive_users(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 3, 18)
) -> DataFrame:
    """Delete the orders and items of users whose last order was before ``cutoff``.

    Return the deletion counts per table and date.
    """
    sandbox = Sandbox(spark, data_dir)
    map_concurrently(spark, sandbox.store, (ORDERS, ORDER_ITEMS))
    return retention.delete_inactive_users(spark, sandbox.zones.tables, cutoff)


def compact_table(
    spark: SparkSession, data_dir: str, rows_per_file: int = compaction.ROWS_PER_FILE
) -> DataFrame:
    """Compact appended item deliveries and count each date's rows and files before and after."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.target("delivered_order_items")
    items_df = cast_to_schema(
        sandbox.raw(ORDER_ITEMS), StructType([ORDER_ITEMS.schema["date"]])
    )
    table.create_if_missing(items_df.schema, "date")
    for (delivery_id,) in sorted(items_df.select("delivery_id").distinct().collect()):
        table.append(items_df.where(F.col("delivery_id") == delivery_id), tidy=False)
    file_stats_df = compaction.compact(table, rows_per_file)
    delivery_count = F.count_distinct("delivery_id").alias("delivery_count")
    daily_counts_df = table.read().groupBy("date").agg(delivery_count)
    return daily_counts_df.join(
        file_stats_df, table.version().partition().eqNullSafe(F.col("partition"))
    ).select("date", "row_count", "delivery_count", "files_before", "files_after")
