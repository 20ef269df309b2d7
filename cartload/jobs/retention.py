"""Delete inactive users by removing all their orders and order items."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.jobs.upsert import get_affected_partitions
from cartload.operators.effects import summarize_deletion
from cartload.operators.joins import lookup
from cartload.runtime.frames import union_by_name, union_table_reports
from cartload.runtime.lock import exclusive_run
from cartload.runtime.scratch import materialize
from cartload.sources.table import Table
from cartload.specs import ORDER_ITEMS, ORDERS


def delete_inactive_users(
    spark: SparkSession, tables_location: str, cutoff: date
) -> DataFrame:
    """Delete the orders and items of users whose latest dated order is before ``cutoff``.

    An item is deleted if it or its order belongs to an inactive user. Only affected partitions are
    rewritten. Returns ``rows_before``, ``rows_deleted`` and ``rows_after`` per table and date.

    Items are deleted first. Inactivity is derived from orders, so retrying an interrupted run finds
    the same users, and no item is ever orphaned. Earlier table versions still contain the deleted
    rows until their ``unused_folders`` are cleaned up.
    """
    with exclusive_run(spark, tables_location):
        order_table = Table(spark, f"{tables_location}/{ORDERS.name}")
        item_table = Table(spark, f"{tables_location}/{ORDER_ITEMS.name}")
        orders_df = order_table.read()
        items_df = item_table.read()
        last_order_date = F.max(F.col("date").try_cast("date")).alias("last")
        last_order_dates_df = orders_df.groupBy("user_id").agg(last_order_date)
        inactive_users_df = materialize(
            last_order_dates_df.where(F.col("last") < cutoff).select("user_id")
        )

        expired_orders_df = lookup(orders_df, inactive_users_df, "user_id", "left_semi")
        expired_orders_df = materialize(expired_orders_df.select("order_id", "date"))
        user_items_df = lookup(items_df, inactive_users_df, "user_id", "left_semi")
        order_items_df = lookup(
            items_df, expired_orders_df.select("order_id"), "order_id", "left_semi"
        )
        _delete_rows(
            item_table,
            "id",
            materialize(
                union_by_name([user_items_df, order_items_df]).select("id", "date")
            ),
        )
        _delete_rows(order_table, "order_id", expired_orders_df)
        return union_table_reports(
            {
                ORDERS.name: summarize_deletion(orders_df, order_table.read(), "date"),
                ORDER_ITEMS.name: summarize_deletion(
                    items_df, item_table.read(), "date"
                ),
            }
        )


def _delete_rows(table: Table, key: str, deletes_df: DataFrame) -> None:
    base = table.version()
    if partitions := get_affected_partitions(base, deletes_df):
        remaining_df = table.read_whole(base, partitions).join(
            deletes_df, key, "left_anti"
        )
        table.replace_partitions(base, partitions, remaining_df)
