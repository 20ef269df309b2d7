"""Deterministic order sampling that preserves referential integrity, for audits and test data."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.operators.joins import lookup
from cartload.runtime.threads import map_concurrently
from cartload.sources.table import Table


def is_sampled(key: str, rate: float, seed: int) -> Column:
    """Return a hash-based sampling predicate that is deterministic for a given key and seed."""
    uniform = (
        F.shiftrightunsigned(F.xxhash64(F.lit(seed).cast("bigint"), key), 11) / 2**53
    )
    return uniform < rate


def write_audit_sample(
    orders_df: DataFrame,
    items_df: DataFrame,
    output_path: str,
    rate: float = 0.05,
    seed: int = 0,
) -> DataFrame:
    """Write sampled orders and all their items to the ``orders`` and ``order_items`` tables.

    Both tables are stored under ``output_path``. Returns every order ID with its ``item_count``
    and a ``sampled`` flag.
    """
    spark = orders_df.sparkSession
    in_sample = is_sampled("order_id", rate, seed)
    sampled_orders_df = orders_df.where(in_sample)
    # Filter items with the same predicate first, so only the sample is joined to drop orphans.
    sampled_items_df = lookup(
        items_df.where(in_sample),
        sampled_orders_df.select("order_id"),
        "order_id",
        "left_semi",
    )
    tables = {"orders": sampled_orders_df, "order_items": sampled_items_df}
    map_concurrently(
        spark,
        lambda name: Table(spark, f"{output_path}/{name}").overwrite(tables[name]),
        tables,
    )
    item_counts_df = items_df.groupBy("order_id").agg(F.count("*").alias("item_count"))
    summary_df = (
        orders_df.select("order_id").join(item_counts_df, "order_id", "left").fillna(0)
    )
    return summary_df.withColumn("sampled", in_sample)
