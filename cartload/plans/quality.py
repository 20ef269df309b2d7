"""Data quality checks for the raw and curated tables."""

from pyspark.sql import DataFrame, SparkSession

from cartload.jobs.sample import write_audit_sample
from cartload.operators import consistency, integrity
from cartload.operators.gates import validate_not_null
from cartload.plans.sandbox import Sandbox
from cartload.runtime.frames import union_by_name, union_table_reports
from cartload.sources.dataset import Dataset
from cartload.specs import ORDER_ITEMS, ORDERS, PRODUCTS, SHOP_TABLES

# Columns that must be non-null in a strict load, in validation order.
_STRICT_NOT_NULL_COLUMNS = {
    "products": ["product_id"],
    "orders": ["order_id", "user_id", "order_timestamp"],
    "order_items": ["id", "order_id", "user_id"],
}


def require_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the strict not-null check per table and delivery, reporting the first failing column."""
    dataset = Dataset(spark, data_dir)
    return union_table_reports(
        {
            spec.name: validate_not_null(
                dataset.raw(spec), "delivery_id", _STRICT_NOT_NULL_COLUMNS[spec.name]
            )
            for spec in SHOP_TABLES
        }
    )


def primary_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report null and duplicate primary keys in the raw tables, and whether their rows conflict."""
    dataset = Dataset(spark, data_dir)
    return union_table_reports(
        {
            s.name: integrity.find_primary_key_violations(s, dataset.raw(s))
            for s in SHOP_TABLES
        }
    )


def foreign_key_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report raw items that reference an unknown order or product, and when that parent arrives."""
    dataset = Dataset(spark, data_dir)
    items_df = dataset.raw(ORDER_ITEMS)
    return union_by_name(
        integrity.find_foreign_key_violations(
            items_df, parent, dataset.curated(parent), dataset.raw(parent)
        )
        for parent in ORDER_ITEMS.parents
    )


def record_count_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Reconcile actual row counts with the sender's export log, per table and delivery."""
    dataset = Dataset(spark, data_dir)
    raw_dfs = {spec.name: dataset.raw(spec) for spec in SHOP_TABLES}
    return integrity.reconcile_row_counts(raw_dfs, dataset.table("export_log"))


def order_item_reconciliation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find curated orders with no items, invalid cart positions or mismatched item values."""
    dataset = Dataset(spark, data_dir)
    return consistency.reconcile_orders(
        dataset.curated(ORDERS), dataset.curated(ORDER_ITEMS)
    )


def partition_date_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows in each curated date partition whose timestamp is null or on another date."""
    dataset = Dataset(spark, data_dir)
    specs = ORDERS, ORDER_ITEMS
    return union_table_reports(
        {s.name: consistency.check_partition_dates(dataset.curated(s)) for s in specs}
    )


def department_conflicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Measure conflicts between department IDs and names in the curated products."""
    return consistency.find_department_conflicts(
        Dataset(spark, data_dir).curated(PRODUCTS)
    )


def prior_order_gap_check(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find curated items whose ``days_since_prior_order`` does not match the order history."""
    dataset = Dataset(spark, data_dir)
    return consistency.check_prior_order_gaps(
        dataset.curated(ORDERS), dataset.curated(ORDER_ITEMS)
    )


def audit_sample(
    spark: SparkSession, data_dir: str, rate: float = 0.05, seed: int = 0
) -> DataFrame:
    """Write a sample of orders with all their items; return every order, flagging those sampled."""
    sandbox = Sandbox(spark, data_dir)
    orders_df = sandbox.curated(ORDERS)
    items_df = sandbox.curated(ORDER_ITEMS)
    return write_audit_sample(
        orders_df, items_df, sandbox.location("sample"), rate, seed
    )
