"""Streaming jobs, each run until all available input has been processed."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.operators.origin import UPLOAD
from cartload.plans.sandbox import ARCHIVE_PREFIX, RAW_PREFIX, Sandbox
from cartload.runtime.frames import union_table_reports
from cartload.specs import ORDER_ITEMS, ORDERS, PRODUCTS, SHOP_TABLES, TableSpec
from cartload.streaming import drain, ingest, monitors, totals
from cartload.streaming.files import FileIngest
from cartload.streaming.matching import match_items_to_orders
from cartload.streaming.notices import refresh_on_notifications


def incremental_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert the raw orders stream into the orders table and return the result."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.store(ORDERS)
    null_key_table = sandbox.target("orders_without_key")
    job = ingest.upsert_rows(
        sandbox.stream("raw_orders"), ORDERS, table, null_key_table
    )
    drain(job, sandbox.location("checkpoint"))
    return table.read().select(ORDERS.columns)


def stream_file_ingest(spark: SparkSession, data_dir: str) -> DataFrame:
    """Ingest landed order item files as a stream and return the rows with string columns."""
    sandbox = Sandbox(spark, data_dir)
    store = sandbox.object_store()
    table = sandbox.target(ORDER_ITEMS.name)
    rejects_table = sandbox.target("refused_files")
    archive_uri = f"{store.uri}/{ARCHIVE_PREFIX}"
    file_ingest = FileIngest(
        store, RAW_PREFIX, ORDER_ITEMS, table, rejects_table, archive_uri
    )
    drain(file_ingest.stream(), sandbox.location("checkpoint"))
    return table.read().select(ORDER_ITEMS.columns)


def upload_triggered_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Process upload notifications and return all three tables' rows with their source files."""
    sandbox = Sandbox(spark, data_dir)
    store = sandbox.object_store()
    notifications_df = sandbox.stream("upload_events")
    archive_uri = f"{store.uri}/{ARCHIVE_PREFIX}"
    tables_root = sandbox.zones.tables
    job = refresh_on_notifications(
        notifications_df,
        store,
        tables_root,
        archive_uri,
        sandbox.database_name,
        RAW_PREFIX,
    )
    drain(job, sandbox.location("checkpoint"))

    def read_with_source_file(spec: TableSpec) -> DataFrame:
        table = sandbox.target(spec.name)
        return table.read_whole(table.version()).select(
            F.col(spec.key).alias("row_key"),
            F.col(UPLOAD)["object_key"].alias("object_key"),
            F.array(*spec.columns).alias("row_values"),
        )

    return union_table_reports(
        {spec.name: read_with_source_file(spec) for spec in SHOP_TABLES}
    )


def stream_deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Drop exact duplicates from the raw order items stream."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.target("distinct_order_items")
    job = ingest.append_distinct_rows(
        sandbox.stream("raw_order_items"), ORDER_ITEMS, table
    )
    drain(job, sandbox.location("checkpoint"))
    return table.read()


def stream_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate daily order counts and revenue from the raw orders stream, applying corrections."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.target("daily_revenue")
    job = totals.maintain_daily_revenue(
        sandbox.stream("raw_orders"), sandbox.target("ledger"), table
    )
    drain(job, sandbox.location("checkpoint"))
    return table.read()


def stream_department_hourly(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count streamed order items by hour and product department."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.target("department_hourly")
    items_df = sandbox.stream("curated_order_items")
    products_df = sandbox.curated(PRODUCTS)
    drain(
        totals.maintain_hourly_department_counts(items_df, products_df, table),
        sandbox.location("checkpoint"),
    )
    return table.read().drop("month")


def stream_delivery_monitor(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report row and error counts, time range and outstanding rows per streamed item delivery."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.target("delivery_measures")
    items_df = sandbox.stream("raw_order_items")
    export_log_df = sandbox.table("export_log")
    job = monitors.monitor_deliveries(items_df, ORDER_ITEMS, export_log_df, table)
    drain(job, sandbox.location("checkpoint"))
    return table.read()


def stream_landing_trigger(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report which drop folders contain all three files, based on streamed upload notifications."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.target("drop_folders")
    job = monitors.track_drop_folders(
        sandbox.stream("upload_events"), RAW_PREFIX, table
    )
    drain(job, sandbox.location("checkpoint"))
    return table.read().drop("last_day")


def stream_match_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report whether each streamed item's order is stored, matched in the stream or pending."""
    sandbox = Sandbox(spark, data_dir)
    arrivals_table = sandbox.target("order_arrivals")
    status_table = sandbox.target("item_statuses")
    items_df = sandbox.stream("raw_order_items")
    orders_df = sandbox.stream("raw_orders")
    job = match_items_to_orders(
        items_df, orders_df, sandbox.curated(ORDERS), arrivals_table, status_table
    )
    drain(job, sandbox.location("checkpoint"))
    return status_table.read().select("id", "order_id", "status", "order_delivery_id")
