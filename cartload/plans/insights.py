"""Reports and models for analysts."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from cartload.analytics import customers, itemsets, pairs, sales
from cartload.analytics.departments import suggest_departments
from cartload.analytics.recommendations import Recommender
from cartload.analytics.reorders import score_reorders
from cartload.analytics.segments import segment_users
from cartload.plans.sandbox import Sandbox
from cartload.sources.dataset import Dataset
from cartload.specs import ORDER_ITEMS, ORDERS, PRODUCTS


def order_details(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return a denormalized table of items, orders and products, partitioned by date."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.target("order_details")
    details_df = sales.enrich_order_items(
        *map(sandbox.curated, (ORDER_ITEMS, ORDERS, PRODUCTS))
    )
    table.overwrite(details_df, partition_by="date")
    return table.read()


def top_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the ten best-selling products per department, with buyer counts and reorder rates."""
    dataset = Dataset(spark, data_dir)
    return sales.get_top_products(
        dataset.curated(ORDER_ITEMS), dataset.curated(PRODUCTS)
    )


def approx_amount_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of each day's order amounts."""
    return sales.estimate_amount_quantiles(Dataset(spark, data_dir).curated(ORDERS))


def user_order_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Summarize each user's orders, spend, first and last order, items and distinct products."""
    dataset = Dataset(spark, data_dir)
    return customers.summarize_users(
        dataset.curated(ORDERS), dataset.curated(ORDER_ITEMS)
    )


def weekly_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute weekly retention for user cohorts defined by the week of their first order."""
    return customers.compute_weekly_retention(Dataset(spark, data_dir).curated(ORDERS))


def approx_active_users(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate daily, trailing-week and cumulative distinct buyer counts."""
    return customers.estimate_active_users(Dataset(spark, data_dir).curated(ORDERS))


def linked_user_ids(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find connected components of user ids linked by shared orders in the raw deliveries."""
    dataset = Dataset(spark, data_dir)
    return customers.group_linked_users(dataset.raw(ORDERS), dataset.raw(ORDER_ITEMS))


def product_pairs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find product pairs that co-occur in at least three orders, with their lift."""
    return pairs.find_product_pairs(Dataset(spark, data_dir).curated(ORDER_ITEMS))


def frequent_itemsets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find frequent itemsets of up to four products, treating each order as a basket."""
    return itemsets.find_frequent_itemsets(
        Dataset(spark, data_dir).curated(ORDER_ITEMS)
    )


def reorder_model(
    spark: SparkSession, data_dir: str, cutoff: date = date(2025, 3, 22)
) -> DataFrame:
    """Predict reorder probability for items on or after ``cutoff``, training on earlier items."""
    return score_reorders(Dataset(spark, data_dir).curated(ORDER_ITEMS), cutoff)


def department_imputation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Predict a department for each newly delivered product, training on curated product names."""
    dataset = Dataset(spark, data_dir)
    return suggest_departments(dataset.curated(PRODUCTS), dataset.raw(PRODUCTS))


def user_segments(spark: SparkSession, data_dir: str) -> DataFrame:
    """Group users into five segments by recency, frequency and monetary value (RFM)."""
    return segment_users(Dataset(spark, data_dir).curated(ORDERS))


def product_recommendations(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recommend ten ranked products per user, excluding products they have already bought."""
    dataset = Dataset(spark, data_dir)
    return Recommender.fit(
        dataset.curated(ORDER_ITEMS), dataset.curated(PRODUCTS)
    ).recommend()
