"""Consistency checks across stored rows, beyond what key constraints can guarantee."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from cartload.operators.joins import lookup
from cartload.operators.ordering import with_previous
from cartload.runtime.frames import union_by_name

# Order columns denormalized onto items, keyed by the name of their mismatch count.
_DENORMALIZED_ORDER_COLUMNS = {
    "user_mismatches": "user_id",
    "timestamp_mismatches": "order_timestamp",
    "date_mismatches": "date",
}


def reconcile_orders(orders_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """Return orders whose items have mismatched values or do not fill cart positions 1 to n."""
    parent_df = orders_df.select(
        "order_id", F.struct(*_DENORMALIZED_ORDER_COLUMNS.values()).alias("order")
    )
    differs = {
        name: ~F.col(column).eqNullSafe(F.col("order")[column])
        for name, column in _DENORMALIZED_ORDER_COLUMNS.items()
    }
    invalid_df = lookup(
        items_df, parent_df, "order_id", "inner", where=F.greatest(*differs.values())
    )
    mismatches_df = invalid_df.withColumns(differs).select("order_id", *differs)
    item_count = F.sum("items")
    is_complete = (F.sum("filled") == item_count) & (
        F.max("last_position") == item_count
    )
    carts = union_by_name([_aggregate_cart_buckets(items_df), mismatches_df]).groupBy(
        "order_id"
    )
    carts = carts.agg(
        item_count.alias("item_count"),
        *(F.count_if(name).alias(name) for name in differs),
        is_complete.alias("cart_complete"),
    )
    # If an order is duplicated, count each item once per copy, consistent with the mismatch counts.
    copies = F.count("*").over(Window.partitionBy("order_id")).alias("copies")
    report_df = orders_df.select("order_id", copies).join(carts, "order_id", "left")
    report_df = report_df.select(
        "order_id",
        (F.col("item_count") * F.col("copies")).alias("item_count"),
        *differs,
        (F.col("cart_complete") & (F.col("copies") == 1)).alias("cart_complete"),
    )
    report_df = report_df.fillna(0).fillna(False)
    return report_df.where(~F.col("cart_complete") | (F.greatest(*differs) > 0))


def _aggregate_cart_buckets(items_df: DataFrame) -> DataFrame:
    """Count items and distinct positive cart positions per order and bucket of 64 positions.

    Positions are tracked in a bitmap, because a distinct count would hold an entry per item.
    """
    position = F.col("add_to_cart_order")
    bit = F.when(position > 0, F.expr("shiftleft(1L, int(add_to_cart_order % 64))"))
    buckets = items_df.groupBy("order_id", F.floor(position / 64).alias("section"))
    return buckets.agg(
        F.count("*").alias("items"),
        F.bit_count(F.bit_or(bit)).alias("filled"),
        F.max(position).alias("last_position"),
    )


def check_partition_dates(df: DataFrame) -> DataFrame:
    """Count rows per ``date`` whose ``order_timestamp`` is null or falls on a different day.

    A filter on the date partition misses the latter.
    """
    timestamp = F.col("order_timestamp")
    is_misplaced = timestamp.isNotNull() & ~timestamp.cast("date").eqNullSafe(
        F.col("date")
    )
    return df.groupBy("date").agg(
        F.count("*").alias("row_count"),
        F.count_if(timestamp.isNull()).alias("untimed_rows"),
        F.count_if(is_misplaced).alias("misplaced_rows"),
        F.min(timestamp).alias("first_timestamp"),
        F.max(timestamp).alias("last_timestamp"),
    )


def find_department_conflicts(products_df: DataFrame) -> DataFrame:
    """Return each department id/name pair with the number of names per id and ids per name."""
    pairs_df = products_df.groupBy("department_id", "department").agg(
        F.count("*").alias("product_count")
    )
    id_window = Window.partitionBy("department_id")
    name_window = Window.partitionBy("department")
    return pairs_df.withColumns(
        {
            "share_of_id": F.col("product_count")
            / F.sum("product_count").over(id_window),
            "names_for_id": F.count("*").over(id_window),
            "ids_for_name": F.count("*").over(name_window),
        }
    )


def check_prior_order_gaps(orders_df: DataFrame, items_df: DataFrame) -> DataFrame:
    """The items whose ``days_since_prior_order`` disagrees with their user's stored orders.

    That points to an order that was lost or filed under another user. The guest account is a user
    too, so a user's orders are never gathered in one task.
    """
    valid_df = orders_df.select("user_id", "order_timestamp", "order_id").dropna()
    lagged_df = with_previous(valid_df, "user_id", ["order_timestamp", "order_id"])
    dates = [
        F.col(name).cast("date")
        for name in ("order_timestamp", "previous.order_timestamp")
    ]
    gaps_df = lagged_df.where(F.col("previous").isNotNull()).select(
        "order_id",
        "user_id",
        F.col("previous.order_id").alias("prior_order_id"),
        F.datediff(*dates).alias("expected_days"),
    )
    reported_df = items_df.select("id", "order_id", "days_since_prior_order")
    differs = F.col("days_since_prior_order") != F.col("expected_days")
    return lookup(reported_df, gaps_df, "order_id", "inner", where=differs).select(
        "id",
        "order_id",
        "user_id",
        "prior_order_id",
        "days_since_prior_order",
        "expected_days",
    )
