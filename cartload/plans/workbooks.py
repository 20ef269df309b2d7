"""Queries over the workbooks that some shops send instead of CSV files."""

from pyspark.sql import DataFrame, SparkSession

from cartload.jobs.workbooks import load_workbooks, workbooks_to_csv
from cartload.operators.ordering import last_n_per_group
from cartload.plans.sandbox import Sandbox
from cartload.specs import ORDER_ITEMS, ORDERS


def workbook_scan(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all order item workbooks as typed rows with their file, sheet and row number."""
    rows = Sandbox(spark, data_dir).workbooks(ORDER_ITEMS).rows(ORDER_ITEMS.schema)
    return rows.select(
        "file_name", "sheet_no", "sheet_name", "row_no", *ORDER_ITEMS.columns
    )


def workbook_sheet_inventory(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each sheet's header and row count, along with any unreadable files."""
    return Sandbox(spark, data_dir).workbooks().inventory()


def tail_rows(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the last rows of each order workbook, with its sheets concatenated in order."""
    orders_df = Sandbox(spark, data_dir).workbooks(ORDERS).rows(ORDERS.schema)
    tail_df = last_n_per_group(orders_df, "file_name", ["sheet_no", "row_no"], rows)
    return tail_df.select("file_name", "position", "sheet_name", "order_id", "user_id")


def workbook_orders_to_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the order workbooks to CSV files in the raw zone and read the rows back."""
    sandbox = Sandbox(spark, data_dir)
    rows = workbooks_to_csv(
        sandbox.workbooks(ORDERS), ORDERS, f"{sandbox.zones.raw}/{ORDERS.name}"
    )
    return rows.select("file_name", "sheet_no", "row_no", *ORDERS.columns)


def workbook_load_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load the order items table via CSV, skipping workbooks that contain a null key."""
    sandbox = Sandbox(spark, data_dir)
    csv_dir = f"{sandbox.zones.raw}/{ORDER_ITEMS.name}"
    target = sandbox.target(ORDER_ITEMS.name)
    workbooks = sandbox.workbooks(ORDER_ITEMS)
    return load_workbooks(workbooks, ORDER_ITEMS, csv_dir, target.location).table.read()
