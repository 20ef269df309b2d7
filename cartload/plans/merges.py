"""Merges into stored tables, and reports on the resulting changes."""

from pyspark.sql import DataFrame, SparkSession

from cartload.functions.values import all_not_null
from cartload.jobs.landing import patch_table
from cartload.jobs.load import build_typed_batch
from cartload.jobs.upsert import upsert
from cartload.operators import history
from cartload.operators.cleaning import cast_to_schema
from cartload.operators.dedup import keep_latest
from cartload.operators.effects import summarize_upsert
from cartload.operators.merge import merge
from cartload.plans.sandbox import Sandbox
from cartload.runtime.frames import union_by_name
from cartload.runtime.scratch import materialize
from cartload.sources.dataset import Dataset
from cartload.specs import DELIVERY_ORDER, ORDER_ITEMS, ORDERS, PRODUCTS


def merge_upsert(spark: SparkSession, data_dir: str) -> DataFrame:
    """Merge all raw orders into the curated orders without persisting the result."""
    dataset = Dataset(spark, data_dir)
    return merge(
        dataset.curated(ORDERS),
        build_typed_batch(ORDERS, dataset.raw(ORDERS)),
        [ORDERS.key],
    )


def merge_upsert_composite(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert order items on the non-unique key (order_id, product_id) and return the table.

    Every target row that matches a key is updated. Source rows with a null in either key column
    are always inserted.
    """
    sandbox = Sandbox(spark, data_dir)
    keys = ["order_id", "product_id"]
    typed_df = cast_to_schema(sandbox.raw(ORDER_ITEMS), ORDER_ITEMS.schema)
    latest_df = keep_latest(typed_df.where(all_not_null(keys)), keys, DELIVERY_ORDER)
    batch_df = union_by_name([latest_df, typed_df.where(~all_not_null(keys))]).select(
        ORDER_ITEMS.columns
    )
    table = sandbox.store(ORDER_ITEMS)
    upsert(table, batch_df, keys, unique_target=False, deduplicated=True)
    return table.read()


def merge_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the inserted, updated, unchanged and moved rows for each order delivery."""
    dataset = Dataset(spark, data_dir)
    return history.audit_merge(ORDERS, dataset.curated(ORDERS), dataset.raw(ORDERS))


def upsert_touched_partitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert raw orders and report each date partition's changes and whether it was rewritten."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.store(ORDERS)
    before_df = table.read()
    batch_df = materialize(build_typed_batch(ORDERS, sandbox.raw(ORDERS)))
    upsert(table, batch_df, [ORDERS.key], deduplicated=True)
    return summarize_upsert(
        before_df, table.read(), batch_df, ORDERS.key, ORDERS.partition_by
    )


def schema_evolution(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the products table after merging landed files, some of which add a brand column."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.target(PRODUCTS.name)
    table.overwrite(sandbox.curated(PRODUCTS))
    files = sandbox.landed_files().named(PRODUCTS.file_name)
    patch_table(files, PRODUCTS, table, new_columns=["brand"])
    return table.read()
