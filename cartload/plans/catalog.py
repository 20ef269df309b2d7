"""Catalog registration of the stored tables, and SQL queries against them."""

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from cartload.analytics.sales import (
    DAILY_REVENUE_SQL,
    DEPARTMENT_SALES_SQL,
    WEEKDAY_HOURS_SQL,
)
from cartload.jobs.reports import preview_tables, run_query, validate_tables
from cartload.plans.sandbox import Sandbox
from cartload.runtime.frames import union_by_name
from cartload.specs import PRODUCTS, SHOP_TABLES


def catalog_register(spark: SparkSession, data_dir: str) -> DataFrame:
    """Register the three tables and return row counts per partition, read through the catalog."""
    database = Sandbox(spark, data_dir).catalog()
    return union_by_name(
        database.partition_sizes(spec.name, spec.partition_by) for spec in SHOP_TABLES
    )


def describe_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the columns and types that the catalog reports for the three tables."""
    database = Sandbox(spark, data_dir).catalog()
    return union_by_name(database.describe(spec.name) for spec in SHOP_TABLES)


def catalog_preview(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write a five-row SQL preview of each table to CSV and return the keys of those rows."""
    sandbox = Sandbox(spark, data_dir)
    previews = preview_tables(sandbox.catalog(), sandbox.zones.results)
    keys_df = union_by_name(
        previews[spec.name]
        .select(F.lit(spec.name), spec.key)
        .toDF("table_name", "row_key")
        for spec in SHOP_TABLES
    )
    row_no = F.row_number().over(Window.partitionBy("table_name").orderBy("row_key"))
    return keys_df.select("table_name", row_no.alias("row_no"), "row_key")


def preview(spark: SparkSession, data_dir: str, rows: int = 5) -> DataFrame:
    """Return the first ``rows`` cataloged products, ordered by id for a deterministic preview."""
    database = Sandbox(spark, data_dir).catalog_in_place()
    return database.table(PRODUCTS.name).orderBy(PRODUCTS.key).limit(rows)


def validation_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Validate the cataloged tables' keys, nulls and record counts, and return the saved report."""
    sandbox = Sandbox(spark, data_dir)
    return validate_tables(
        sandbox.catalog_in_place(), f"{sandbox.zones.results}/validation"
    )


def sql_query(
    spark: SparkSession, data_dir: str, text: str = WEEKDAY_HOURS_SQL
) -> DataFrame:
    """Run a SQL query on the three tables. Defaults to order volume by weekday and hour."""
    sandbox = Sandbox(spark, data_dir)
    return run_query(sandbox.catalog_in_place(), text, sandbox.zones.results)


def sql_daily_revenue(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query the cataloged orders for daily orders, buyers, revenue and cumulative revenue."""
    sandbox = Sandbox(spark, data_dir)
    return run_query(
        sandbox.catalog_in_place(), DAILY_REVENUE_SQL, sandbox.zones.results
    )


def query_result_sink(spark: SparkSession, data_dir: str) -> DataFrame:
    """Query items sold per day and department, write the result to CSV and read it back."""
    sandbox = Sandbox(spark, data_dir)
    return run_query(
        sandbox.catalog_in_place(), DEPARTMENT_SALES_SQL, sandbox.zones.results
    )
