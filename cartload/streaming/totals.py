"""Sales aggregate tables maintained incrementally from a stream."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cartload.jobs.upsert import STORED_COLUMN, merge_located, get_affected_partitions
from cartload.operators.cleaning import cast_to_schema
from cartload.operators.joins import lookup
from cartload.runtime.frames import union_by_name
from cartload.runtime.scratch import cached
from cartload.sources.table import Table
from cartload.specs import DELIVERY_ORDER, ORDERS
from cartload.streaming.running import BatchCommitMarker, for_each_batch

_DAILY_COLUMNS = "date date, order_count bigint, revenue double"
_HOURLY_COLUMNS = """
    hour_start timestamp_ntz, department string, item_count bigint, reordered_count bigint,
    month date
"""
_LEDGER_VERSION_PROPERTY = "counted version of the ledger"


def maintain_daily_revenue(
    raw_orders_df: DataFrame, ledger: Table, totals: Table
) -> DataStreamWriter:
    """Maintain daily order counts and revenue, including corrections to order amounts and dates.

    Streaming state holds each order's latest record and all its past dates, so a batch reads and
    rewrites only the affected ``ledger`` partitions. Re-aggregating those dates retracts superseded
    values without the floating-point drift of repeated subtraction. ``totals`` records the last
    ledger version it aggregated, so a failure between the two steps loses no data.
    """
    typed_df = cast_to_schema(raw_orders_df, ORDERS.schema).dropna(subset="order_id")
    latest_record = F.max(F.struct(*DELIVERY_ORDER, "total_amount", "date"))
    partition_dates = F.flatten(F.collect_set(F.array(F.col("date").cast("string"))))
    orders_df = typed_df.groupBy("order_id").agg(
        latest_record["total_amount"].alias("total_amount"),
        latest_record["date"].alias("date"),
        F.struct(partition_dates.alias("partitions")).alias(STORED_COLUMN),
    )
    ledger.create_if_missing(orders_df.drop(STORED_COLUMN).schema, partition_by="date")
    totals.create_if_missing(StructType.fromDDL(_DAILY_COLUMNS))

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        current_version = merge_located(
            ledger, ledger.version(), batch_df, ["order_id"]
        )
        totals_version = totals.version()
        last_aggregated_version = ledger.version(
            totals_version.notes.get(_LEDGER_VERSION_PROPERTY, 1)
        )
        changed_partitions = current_version.partitions_changed_since(
            last_aggregated_version
        )
        if not changed_partitions:
            return
        orders_by_date = ledger.read(current_version, changed_partitions).groupBy(
            "date"
        )
        recomputed_df = orders_by_date.agg(
            F.count("*").alias("order_count"),
            F.coalesce(F.sum("total_amount"), F.lit(0.0)).alias("revenue"),
        )
        unchanged_df = totals.read(totals_version).where(
            ~current_version.holds(changed_partitions)
        )
        totals.overwrite(
            union_by_name([unchanged_df, recomputed_df]),
            notes={_LEDGER_VERSION_PROPERTY: current_version.number},
        )

    return for_each_batch(orders_df, process_batch).outputMode("update")


def maintain_hourly_department_counts(
    items_df: DataFrame, products_df: DataFrame, counts: Table
) -> DataStreamWriter:
    """Maintain item and reordered item counts per hour and product department.

    Each micro-batch is aggregated separately and added to the affected month partitions. The product
    lookup runs as a batch join so it can salt skewed keys, which a join in a stateful stream cannot.
    """
    counts.create_if_missing(StructType.fromDDL(_HOURLY_COLUMNS), partition_by="month")
    order_date = F.col("order_timestamp").cast("date")
    # Build from the date and hour, because date_trunc depends on the session time zone.
    hour_start = order_date.cast("timestamp_ntz") + F.make_dt_interval(
        hours=F.hour("order_timestamp")
    )
    hourly_items_df = items_df.dropna(subset="order_timestamp").select(
        F.trunc(order_date, "month").alias("month"),
        hour_start.alias("hour_start"),
        "product_id",
        "reordered",
    )
    departments_df = products_df.select("product_id", "department")
    group_columns = ["month", "hour_start", "department"]
    measures = ["item_count", "reordered_count"]

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        base_version = counts.version()
        commit_marker = BatchCommitMarker(batch_df, batch_id)
        if commit_marker.is_in(base_version):
            return
        grouped_items = lookup(batch_df, departments_df, "product_id").groupBy(
            group_columns
        )
        batch_counts_df = grouped_items.agg(
            F.count("*").alias("item_count"),
            F.count_if("reordered").alias("reordered_count"),
        )
        with cached(batch_counts_df):
            affected_partitions = get_affected_partitions(base_version, batch_counts_df)
            combined_df = union_by_name(
                [counts.read(base_version, affected_partitions), batch_counts_df]
            )
            updated_df = combined_df.groupBy(group_columns).agg(
                *(F.sum(name).alias(name) for name in measures)
            )
            counts.replace_partitions(
                base_version, affected_partitions, updated_df, commit_marker.notes
            )

    return for_each_batch(hourly_items_df, process_batch)
