"""Profiling, cleaning, type casting and deduplication of raw data."""

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession

from cartload.operators import cleaning, dedup, profiling
from cartload.runtime.frames import union_table_reports
from cartload.sources.dataset import Dataset
from cartload.specs import ORDER_ITEMS, ORDERS, PRODUCTS, SHOP_TABLES


def null_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the missing values in each column of the three raw tables."""
    return _profile_all(Dataset(spark, data_dir), profiling.null_profile)


def approx_distinct_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the cardinality of each raw column to help choose keys and table layouts."""
    return _profile_all(Dataset(spark, data_dir), profiling.distinct_profile)


def approx_hot_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten most frequent product, user and order IDs in the raw order items."""
    items_df = Dataset(spark, data_dir).raw(ORDER_ITEMS)
    return profiling.find_hot_keys(items_df, ["product_id", "user_id", "order_id"])


def null_rows(
    spark: SparkSession, data_dir: str, column: str = "order_timestamp"
) -> DataFrame:
    """Return the raw orders with a missing value in ``column``."""
    return profiling.find_null_rows(Dataset(spark, data_dir).raw(ORDERS), column)


def key_lookup(spark: SparkSession, data_dir: str, number: int = 3) -> DataFrame:
    """Return the raw products whose ID is numerically equal to ``number``."""
    return profiling.lookup_numeric_id(
        Dataset(spark, data_dir).raw(PRODUCTS), PRODUCTS.key, number
    )


def clean_strings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Trim raw product strings, convert blanks to null and count the changed values per row."""
    products_df = Dataset(spark, data_dir).raw(PRODUCTS)
    return cleaning.clean_strings(
        products_df, PRODUCTS.columns, changes_column="changed_values"
    )


def cast_to_schema(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast raw order items to their schema and list the columns that failed to cast per row."""
    items_df = Dataset(spark, data_dir).raw(ORDER_ITEMS)
    return cleaning.cast_to_schema(
        items_df, ORDER_ITEMS.schema, failures_column="failed_columns"
    )


def deduplicate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate raw order items by ID, breaking ties by value only, and count the rows per ID."""
    items_df = Dataset(spark, data_dir).raw(ORDER_ITEMS).select(ORDER_ITEMS.columns)
    return dedup.deduplicate(items_df, [ORDER_ITEMS.key], copies_column="copies")


def _profile_all(
    dataset: Dataset, profiler: Callable[[DataFrame, list[str]], DataFrame]
) -> DataFrame:
    return union_table_reports(
        {spec.name: profiler(dataset.raw(spec), spec.columns) for spec in SHOP_TABLES}
    )
