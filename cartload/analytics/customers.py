"""User reports. These include the guest account, which may have a large share of all orders."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from cartload.functions.sketches import distinct_estimate, distinct_sketch
from cartload.functions.values import finite_or_null
from cartload.operators.cleaning import clean_strings
from cartload.operators.components import connected_components
from cartload.operators.joins import lookup
from cartload.runtime.frames import union_by_name
from cartload.runtime.scratch import materialize


def total_spent() -> Column:
    """Return an aggregate expression that sums the finite order amounts, defaulting to 0."""
    return F.coalesce(F.sum(finite_or_null("total_amount")), F.lit(0.0)).alias(
        "total_spent"
    )


def summarize_users(orders: DataFrame, items: DataFrame) -> DataFrame:
    """Return each user's spend, first and last order times, and order, item and product counts.

    Items are attributed to the user on the parent order, regardless of their own ``user_id``.
    """
    user_orders = orders.dropna(subset="user_id")
    order_stats = user_orders.groupBy("user_id").agg(
        F.count("*").alias("order_count"),
        total_spent(),
        F.min("order_timestamp").alias("first_order_at"),
        F.max("order_timestamp").alias("last_order_at"),
    )
    order_keys = user_orders.select("order_id", "user_id")
    user_items = lookup(
        items.select("order_id", "product_id"), order_keys, "order_id", "inner"
    )
    item_stats = user_items.groupBy("user_id").agg(
        F.count("*").alias("item_count"),
        F.count_distinct("product_id").alias("product_count"),
    )
    return order_stats.join(item_stats, "user_id", "left").fillna(
        0, ["item_count", "product_count"]
    )


def compute_weekly_retention(orders: DataFrame) -> DataFrame:
    """Compute weekly retention, with cohorts defined by the week of each user's first order."""
    week_start = F.date_sub("date", F.weekday("date"))
    # collect_set is bounded by the number of calendar weeks, not by the number of orders.
    users = orders.dropna(subset=["user_id", "date"]).groupBy("user_id")
    users = users.agg(F.collect_set(week_start).alias("weeks"))
    activity = users.select(F.array_min("weeks"), F.explode("weeks")).toDF(
        "cohort_week", "week"
    )
    weeks_since = (
        (F.datediff("week", "cohort_week") / 7).cast("int").alias("weeks_since")
    )
    active = activity.groupBy("cohort_week", weeks_since).agg(
        F.count("*").alias("active_users")
    )
    cohort_users = F.max("active_users").over(Window.partitionBy("cohort_week"))
    return active.withColumns(
        {
            "cohort_users": cohort_users,
            "retention": F.col("active_users") / cohort_users,
        }
    )


def estimate_active_users(orders: DataFrame) -> DataFrame:
    """Estimate daily, rolling seven-day and cumulative distinct buyers for each date.

    Orders are scanned once to build daily HLL sketches, which are merged for the longer windows.
    """
    valid_orders = orders.dropna(subset=["user_id", "date"])
    daily_sketches = valid_orders.groupBy("date").agg(
        F.count("*").alias("order_count"),
        distinct_sketch(F.col("user_id")).alias("users_day"),
    )
    date_window = Window.orderBy(F.unix_date("date"))
    merged = daily_sketches.withColumns(
        {
            "users_week": F.hll_union_agg("users_day").over(
                date_window.rangeBetween(-6, 0)
            ),
            "users_to_date": F.hll_union_agg("users_day").over(date_window),
        }
    )
    sketch_columns = ("users_day", "users_week", "users_to_date")
    return merged.withColumns(
        {name: distinct_estimate(F.col(name)) for name in sketch_columns}
    )


def group_linked_users(*source_dfs: DataFrame) -> DataFrame:
    """Group user ids that are linked by a shared order, directly or transitively.

    Each user gets the minimum user id and the size of its connected component. An order's users
    are linked only to its minimum user id, so the edge count is linear rather than quadratic.
    """
    pairs = union_by_name(df.select("order_id", "user_id") for df in source_dfs)
    pairs = materialize(
        clean_strings(pairs, pairs.columns).dropna(subset="user_id").distinct()
    )
    hubs = pairs.groupBy("order_id").agg(
        F.min("user_id").alias("hub"), F.count("*").alias("users")
    )
    edges = lookup(pairs, hubs.where(F.col("users") > 1), "order_id", "inner")
    components = connected_components(edges.select("user_id", "hub")).toDF(
        "user_id", "component"
    )
    groups = components.groupBy("component").agg(
        F.min("user_id").alias("group_id"), F.count("*").alias("group_size")
    )
    linked_users = lookup(components, groups, "component", "inner")
    users = pairs.select("user_id").distinct()
    return users.join(linked_users, "user_id", "left").select(
        "user_id",
        F.coalesce("group_id", "user_id").alias("group_id"),
        F.coalesce("group_size", F.lit(1)).alias("group_size"),
    )
