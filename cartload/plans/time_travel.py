"""Point-in-time queries over table history. All timestamps are timezone-naive UTC."""

from collections.abc import Sequence
from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.jobs.history import read_as_of, record_deliveries, initialize_history
from cartload.jobs.landing import load_new_uploads
from cartload.jobs.rollback import merge_revocably, withdraw_delivery
from cartload.operators import history
from cartload.operators.cleaning import cast_to_schema
from cartload.operators.dedup import keep_latest
from cartload.operators.effects import summarize_rollback
from cartload.plans.sandbox import Sandbox
from cartload.runtime.frames import empty_frame, union_by_name
from cartload.sources.csv_export import text_schema
from cartload.sources.dataset import Dataset
from cartload.specs import DELIVERY_ORDER, ORDER_ITEMS, ORDERS, PRODUCTS, TableSpec

WEEKLY_RUNS = tuple(datetime(2025, 4, day) for day in (8, 15, 22))


def snapshot_as_of(
    spark: SparkSession, data_dir: str, moment: datetime = datetime(2025, 4, 19, 12)
) -> DataFrame:
    """Return the orders as of ``moment``, read from a history table of all deliveries."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.target("order_history")
    initialize_history(table, sandbox.curated(ORDERS))
    record_deliveries(table, ORDERS, sandbox.raw(ORDERS), sandbox.table("deliveries"))
    return read_as_of(table, ORDERS, moment)


def versioned_load(
    spark: SparkSession,
    data_dir: str,
    runs: Sequence[datetime] = WEEKLY_RUNS,
    moment: datetime = datetime(2025, 4, 19, 12),
) -> DataFrame:
    """Load the shops' order files, which add ``channel``, and return past and current snapshots."""
    sandbox = Sandbox(spark, data_dir)
    files = sandbox.landed_files()
    table = sandbox.target(ORDERS.name)
    (last_upload,) = files.objects.agg(F.max("modified_at")).first()
    final_run = max(*runs, moment, last_upload or moment) + timedelta(days=1)
    for run_time in (*runs, final_run):
        load_new_uploads(files, ORDERS, table.location, run_time, evolve=True)
    versions = {"past": table.version_at(moment), "current": table.version()}
    snapshots = [
        table.read(v).withColumn("snapshot", F.lit(name))
        for name, v in versions.items()
    ]
    columns = ["snapshot", *ORDERS.columns, "channel"]
    return union_by_name([empty_frame(spark, text_schema(columns)), *snapshots]).select(
        columns
    )


def rollback_delivery(
    spark: SparkSession, data_dir: str, delivery_id: int = 5
) -> DataFrame:
    """Load all deliveries, roll one back, and report the effect on each order."""
    sandbox = Sandbox(spark, data_dir)
    table = sandbox.store(ORDERS)
    states = history.delivery_states(ORDERS, sandbox.raw(ORDERS), with_origin=True)
    before_df = table.read(merge_revocably(table, ORDERS, states))
    after_df = table.read(withdraw_delivery(table, ORDERS, delivery_id))
    return summarize_rollback(before_df, after_df.select(ORDERS.columns), ORDERS.key)


def snapshot_diff(
    spark: SparkSession,
    data_dir: str,
    old: datetime = datetime(2025, 4, 8),
    new: datetime = datetime(2025, 5, 2),
) -> DataFrame:
    """Return products inserted or updated between two timestamps, with old and new values."""
    states = _timestamped_states(Dataset(spark, data_dir), PRODUCTS)
    return history.diff_snapshots(PRODUCTS, states, old, new)


def product_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write and return an SCD Type 2 product table, with validity ranges given as delivery IDs."""
    sandbox = Sandbox(spark, data_dir)
    states = history.table_states(
        PRODUCTS, sandbox.curated(PRODUCTS), sandbox.raw(PRODUCTS)
    )
    table = sandbox.target("product_history")
    table.overwrite(history.versions(PRODUCTS, states))
    return table.read()


def items_with_product_as_of(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join each raw order item to its product's name and department as of the order time."""
    dataset = Dataset(spark, data_dir)
    typed_df = cast_to_schema(dataset.raw(ORDER_ITEMS), ORDER_ITEMS.schema).dropna(
        subset="id"
    )
    items = keep_latest(typed_df, ["id"], DELIVERY_ORDER).select(
        "id", "product_id", "order_timestamp"
    )
    products = _timestamped_states(dataset, PRODUCTS)
    enriched_df = history.join_as_of(
        items, "order_timestamp", PRODUCTS, products, keys_like=typed_df
    )
    return enriched_df.select(*items.columns, "origin", "department", "product_name")


def late_arrival_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count new and updated orders per delivery by days between order date and arrival."""
    return history.summarize_arrival_delays(
        ORDERS, _timestamped_states(Dataset(spark, data_dir), ORDERS)
    )


def _timestamped_states(dataset: Dataset, spec: TableSpec) -> DataFrame:
    states = history.table_states(spec, dataset.curated(spec), dataset.raw(spec))
    return history.with_landed_at(states, dataset.table("deliveries"))
