"""Full and incremental loads of head office deliveries, and related workflows."""

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from cartload.errors import InputRefusedError
from cartload.jobs import gated
from cartload.jobs.fixed_names import FixedNameRefresh
from cartload.jobs.intake import SUCCEEDED
from cartload.jobs.load import full_load, incremental_load
from cartload.jobs.quarantine import quarantine_bad_rows
from cartload.jobs.refresh import refresh
from cartload.jobs.run_log import refresh_each_delivery
from cartload.plans.sandbox import ARCHIVE_PREFIX, Sandbox
from cartload.runtime.frames import literal_frame
from cartload.runtime.threads import map_concurrently
from cartload.specs import (
    DELIVERY_ORDER,
    ORDER_ITEMS,
    ORDERS,
    PRODUCTS,
    SHOP_TABLES,
    TableSpec,
)

NOT_NULL_COLUMNS = {"orders": ["order_timestamp"], "order_items": ["user_id"]}


def load_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return products as strings after a full load that skips deliveries with null keys."""
    return _full_load(Sandbox(spark, data_dir), PRODUCTS)


def load_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return orders as strings after a full load that skips deliveries with null keys."""
    return _full_load(Sandbox(spark, data_dir), ORDERS)


def load_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return order items as strings after a full load that skips deliveries with null keys."""
    return _full_load(Sandbox(spark, data_dir), ORDER_ITEMS)


def upsert_products(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert cleaned products, skipping deliveries with null keys, and return the table."""
    return _incremental_load(Sandbox(spark, data_dir), PRODUCTS)


def upsert_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert typed orders, skipping deliveries with null keys, and return the table."""
    return _incremental_load(Sandbox(spark, data_dir), ORDERS)


def upsert_order_items(spark: SparkSession, data_dir: str) -> DataFrame:
    """Upsert typed order items, skipping deliveries with null keys, and return the table."""
    return _incremental_load(Sandbox(spark, data_dir), ORDER_ITEMS)


def quarantine_orders(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the raw orders quarantined by a permissive load, with the rejection reason."""
    sandbox = Sandbox(spark, data_dir)
    quarantine = sandbox.target("quarantine")
    quarantine_bad_rows(
        ORDERS, sandbox.raw(ORDERS), sandbox.target(ORDERS.name), quarantine
    )
    return quarantine.read().select(*DELIVERY_ORDER, "reason", *ORDERS.columns)


def refresh_all(spark: SparkSession, data_dir: str) -> DataFrame:
    """Load, validate and archive all deliveries, then return a summary of each table."""
    sandbox = Sandbox(spark, data_dir)
    map_concurrently(spark, sandbox.deliver, SHOP_TABLES)
    return refresh(spark, sandbox.zones, sandbox.database_name)


def refresh_run_log(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run one refresh per delivery and return each run's status and resulting table row counts."""
    sandbox = Sandbox(spark, data_dir)
    map_concurrently(spark, sandbox.deliver, SHOP_TABLES)
    return refresh_each_delivery(spark, sandbox.zones)


def fixed_name_refresh(spark: SparkSession, data_dir: str) -> DataFrame:
    """Refresh after each upload of the three fixed-name files and return table states per run."""
    sandbox = Sandbox(spark, data_dir)
    job = FixedNameRefresh(spark, sandbox.zones)
    delivery_by_file = {}
    rows = []
    for delivery_id, landed_at in sandbox.upload_in_turn():
        run = job.run(landed_at)
        delivery_by_file = (
            dict.fromkeys(run.found.items(), delivery_id) | delivery_by_file
        )
        for spec in SHOP_TABLES:
            loaded_delivery = delivery_by_file.get(
                (spec.file_name, run.held.get(spec.name))
            )
            destination_key = f"{ARCHIVE_PREFIX}{run.name}/{spec.file_name}"
            archive_key = destination_key if run.status == SUCCEEDED else None
            row_count = run.row_counts.get(spec.name, 0)
            rows.append(
                (
                    delivery_id,
                    spec.name,
                    run.status,
                    loaded_delivery,
                    row_count,
                    archive_key,
                )
            )
    schema = """
        delivery_id bigint, table_name string, status string,
        loaded_delivery bigint, row_count bigint, archive_key string
    """
    return literal_frame(spark, rows, schema)


def gated_upsert(
    spark: SparkSession,
    data_dir: str,
    gates: Mapping[str, Sequence[str]] = NOT_NULL_COLUMNS,
) -> DataFrame:
    """Upsert with null checks on key and ``gates`` columns; report per table and delivery."""
    sandbox = Sandbox(spark, data_dir)
    for step in (sandbox.deliver, sandbox.store):
        map_concurrently(spark, step, SHOP_TABLES)
    try:
        return gated.validate_and_upsert(
            spark, sandbox.zones.raw, sandbox.zones.tables, gates
        )
    except InputRefusedError as exc:
        return exc.report


def _full_load(sandbox: Sandbox, spec: TableSpec) -> DataFrame:
    source = sandbox.deliver(spec)
    target = sandbox.target(spec.name)
    return full_load(
        sandbox.spark, spec, source, target.location, confirm=True
    ).table.read()


def _incremental_load(sandbox: Sandbox, spec: TableSpec) -> DataFrame:
    steps = sandbox.deliver, sandbox.store
    source, target = map_concurrently(sandbox.spark, lambda step: step(spec), steps)
    return incremental_load(
        sandbox.spark, spec, source, target.location, typed=True
    ).table.read()
