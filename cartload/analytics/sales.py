"""Sales reports over the stored tables."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.functions.values import finite_or_null
from cartload.operators.dedup import top_n_per_key
from cartload.operators.joins import lookup

# Spark orders NaN above infinity, so a single comparison excludes both.
DAILY_REVENUE_SQL = """
WITH days AS (
    SELECT date,
           count(*) AS order_count,
           count(DISTINCT user_id) AS buyers,
           coalesce(sum(amount), 0) AS revenue,
           avg(amount) AS average_amount
    FROM (SELECT *, if(abs(total_amount) < double('inf'), total_amount, NULL) AS amount FROM orders)
    WHERE date IS NOT NULL
    GROUP BY date
)
SELECT *, sum(revenue) OVER (ORDER BY date) AS running_revenue FROM days
"""

# Both join inputs are plain scans, so AQE can split partitions skewed by best-selling products.
DEPARTMENT_SALES_SQL = """
SELECT item.date,
       nullif(product.department, '') AS department,
       count(*) AS item_count,
       count(DISTINCT item.order_id) AS order_count,
       count_if(item.reordered) AS reordered_count
FROM order_items AS item
LEFT JOIN products AS product ON item.product_id = product.product_id
GROUP BY 1, 2
"""

# Weekday 0 is Monday. Item counts are aggregated per order before the join.
WEEKDAY_HOURS_SQL = """
SELECT weekday(cast(order_timestamp AS date)) AS weekday,
       hour(order_timestamp) AS hour,
       count(*) AS order_count,
       coalesce(sum(carts.items), 0) AS item_count
FROM orders
LEFT JOIN (SELECT order_id, count(*) AS items FROM order_items GROUP BY order_id) AS carts
    USING (order_id)
WHERE order_timestamp IS NOT NULL
GROUP BY 1, 2
"""


def enrich_order_items(
    items: DataFrame, orders: DataFrame, products: DataFrame
) -> DataFrame:
    """Join order and product columns onto each item, flagging whether each join matched."""
    item_df = items.select(
        "id", "order_id", "product_id", "add_to_cart_order", "reordered", "date"
    )
    order_df = orders.select("order_id", "user_id", "order_timestamp", "total_amount")
    product_df = products.select(
        "product_id", "department_id", "department", "product_name"
    )
    with_order = lookup(
        item_df, order_df.withColumn("order_found", F.lit(True)), "order_id"
    )
    enriched = lookup(
        with_order,
        product_df.withColumn("product_found", F.lit(True)),
        "product_id",
        keys_like=item_df,
    )
    flags = [F.isnotnull(name).alias(name) for name in ("order_found", "product_found")]
    return enriched.select(
        *item_df.columns, *order_df.columns[1:], *product_df.columns[1:], *flags
    )


def get_top_products(
    items: DataFrame, products: DataFrame, limit: int = 10
) -> DataFrame:
    """Return the top ``limit`` products per department by items sold, breaking ties by id."""
    sales = items.groupBy("product_id").agg(
        F.count("*").alias("item_count"),
        F.count_distinct("user_id").alias("buyers"),
        F.avg(F.col("reordered").cast("int")).alias("reorder_rate"),
    )
    order_by = [F.desc("item_count"), "product_id"]
    product_sales = sales.join(products, "product_id")
    return top_n_per_key(
        product_sales, ["department"], order_by, limit, "sales_rank"
    ).select(
        "department", "sales_rank", "product_id", "product_name", *sales.columns[1:]
    )


def estimate_amount_quantiles(
    orders: DataFrame,
    percentiles: Sequence[int] = (50, 90, 99),
    relative_error: float = 0.001,
) -> DataFrame:
    """Return approximate percentiles of finite amounts per date, as ``p<percentile>`` columns."""
    amounts = orders.select(
        "date", finite_or_null("total_amount").alias("amount")
    ).dropna(subset="amount")
    probabilities = [percentile / 100 for percentile in percentiles]
    estimates = F.percentile_approx("amount", probabilities, int(1 / relative_error))
    return amounts.groupBy("date").agg(
        F.count("*").alias("amount_count"),
        *(
            estimates[index].alias(f"p{percentile}")
            for index, percentile in enumerate(percentiles)
        ),
    )
