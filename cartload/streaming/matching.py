"""Match streamed order items to orders, buffering each item until its order is known."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cartload.jobs.upsert import (
    STORED_COLUMN,
    with_stored_partition,
    merge_located,
    get_affected_partitions,
    lookup_by_keys,
    stored_partition_marker,
)
from cartload.operators.cleaning import clean_strings
from cartload.operators.dedup import keep_latest
from cartload.operators.joins import lookup
from cartload.operators.merge import merge
from cartload.runtime.frames import union_by_name
from cartload.runtime.scratch import cached, materialize
from cartload.sources.table import Table, Version
from cartload.specs import DELIVERY_ORDER
from cartload.streaming.running import for_each_batch

_ARRIVAL_COLUMNS = "order_id string, order_delivery_id bigint"
_STATUS_COLUMNS = """
    id string, order_id string, status string, order_delivery_id bigint,
    delivery_id bigint, line_no bigint, shelf string
"""
_ITEM_COLUMNS = ["id", "order_id", *DELIVERY_ORDER]


def match_items_to_orders(
    items_df: DataFrame,
    orders_df: DataFrame,
    stored_orders_df: DataFrame,
    arrival_table: Table,
    status_table: Table,
) -> DataStreamWriter:
    """Maintain the match status of each item's latest row, from streams of items and orders.

    An item is 'stored' if its order is in ``stored_orders_df``, 'matched' once the order has been
    streamed, and 'waiting' until then, with no timeout. Without an order ID it is 'no_reference'.
    A stream-stream join could emit waiting items only by evicting them from state, so both sides
    are persisted as tables instead. ``arrival_table`` records each order's first delivery.

    Each batch does one key lookup per table. Statuses are partitioned by ``shelf``, so an order's
    items can be found without a full scan: they are all in the waiting partition, or all in the
    partition of the order's previously recorded delivery.
    """
    arrival_table.create_if_missing(
        StructType.fromDDL(_ARRIVAL_COLUMNS), "order_delivery_id"
    )
    status_table.create_if_missing(StructType.fromDDL(_STATUS_COLUMNS), "shelf")
    cleaned_items_df = clean_strings(items_df.select(_ITEM_COLUMNS), ["id", "order_id"])
    cleaned_orders_df = clean_strings(
        orders_df.select("order_id", "delivery_id"), ["order_id"]
    )
    # In the combined stream, orders are the rows without an item ID.
    combined_df = union_by_name(
        [
            cleaned_items_df.dropna(subset="id"),
            cleaned_orders_df.dropna(subset="order_id"),
        ]
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        base = status_table.version()
        order_state_df = materialize(
            _get_order_state(batch_df, stored_orders_df, arrival_table.read())
        )
        changed_orders_df = order_state_df.where(
            ~F.col("order_delivery_id").eqNullSafe(F.col("recorded"))
        )
        with cached(
            keep_latest(batch_df.dropna(subset="id"), ["id"], DELIVERY_ORDER)
        ) as latest_df:
            item_updates_df = with_stored_partition(
                status_table, base, latest_df, ["id"], newer_by=DELIVERY_ORDER
            )
            affected_items_df = materialize(
                merge(
                    _find_affected_items(status_table, base, changed_orders_df),
                    item_updates_df,
                    ["id"],
                )
            )
        merge_located(
            status_table, base, _with_status(affected_items_df, order_state_df), ["id"]
        )
        # Commit arrivals last, so that a replayed batch still detects these orders as changed.
        partition_marker = F.when(
            F.isnotnull("recorded"), stored_partition_marker(F.col("recorded"))
        )
        arrival_updates_df = changed_orders_df.select(
            "order_id", "order_delivery_id", partition_marker.alias(STORED_COLUMN)
        )
        merge_located(
            arrival_table, arrival_table.version(), arrival_updates_df, ["order_id"]
        )

    return for_each_batch(combined_df, process_batch)


def _get_order_state(
    batch_df: DataFrame, stored_orders_df: DataFrame, arrivals_df: DataFrame
) -> DataFrame:
    """Return each referenced order's stored flag and its previous and updated first delivery."""
    first_delivery = F.min(F.when(F.isnull("id"), F.col("delivery_id"))).alias(
        "arrived"
    )
    batch_orders_df = materialize(
        batch_df.dropna(subset="order_id").groupBy("order_id").agg(first_delivery)
    )
    stored_df = stored_orders_df.select("order_id", F.lit(True).alias("is_stored"))
    recorded_df = arrivals_df.withColumnRenamed("order_delivery_id", "recorded")
    combined_df = union_by_name(
        [
            batch_orders_df,
            *(
                lookup_by_keys(df, batch_orders_df, ["order_id"])
                for df in (stored_df, recorded_df)
            ),
        ]
    )
    return combined_df.groupBy("order_id").agg(
        F.max("is_stored").alias("is_stored"),
        F.min("recorded").alias("recorded"),
        F.least(F.min("recorded"), F.min("arrived")).alias("order_delivery_id"),
    )


def _find_affected_items(
    status_table: Table, base: Version, changed_orders_df: DataFrame
) -> DataFrame:
    """Return stored items, with partition markers, whose order is new or has an earlier delivery."""
    partitions = get_affected_partitions(
        base,
        changed_orders_df.select(
            _partition_for_order_delivery(F.col("recorded")).alias("shelf")
        ),
    )
    items_df = lookup(
        status_table.read(base, partitions),
        changed_orders_df.select("order_id"),
        "order_id",
        "left_semi",
    )
    return items_df.select(
        *_ITEM_COLUMNS, stored_partition_marker(F.col("shelf")).alias(STORED_COLUMN)
    )


def _with_status(items_df: DataFrame, order_state_df: DataFrame) -> DataFrame:
    status = (
        F.when(F.isnull("order_id"), "no_reference")
        .when(F.col("is_stored"), "stored")
        .when(F.isnotnull("order_delivery_id"), "matched")
        .otherwise("waiting")
    )
    first_delivery = F.when(status == "matched", F.col("order_delivery_id"))
    settled_partition = F.concat(F.lit("settled-"), "delivery_id")
    partition = F.when(
        status.isin("matched", "waiting"), _partition_for_order_delivery(first_delivery)
    )
    return lookup(items_df, order_state_df, "order_id").select(
        *items_df.columns,
        status.alias("status"),
        first_delivery.alias("order_delivery_id"),
        partition.otherwise(settled_partition).alias("shelf"),
    )


def _partition_for_order_delivery(first_delivery: Column) -> Column:
    return F.coalesce(F.concat(F.lit("matched-"), first_delivery), F.lit("waiting"))
