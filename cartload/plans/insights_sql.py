"""DuckDB reference SQL for the queries in ``insights`` that have exact results."""

from cartload.plans.shared_sql import typed
from cartload.specs import ORDER_ITEMS, ORDERS

ORDER_DETAILS = """
SELECT id, order_id, product_id, add_to_cart_order, reordered, item.date,
       placed.user_id, placed.order_timestamp, total_amount,
       department_id, department, product_name,
       placed.order_id IS NOT NULL AS order_found, product.product_id IS NOT NULL AS product_found
FROM curated_order_items AS item
LEFT JOIN curated_orders AS placed USING (order_id)
LEFT JOIN curated_products AS product USING (product_id)
"""

TOP_PRODUCTS = """
SELECT department,
       (row_number() OVER (PARTITION BY department ORDER BY count(*) DESC, product_id))::INTEGER
           AS sales_rank,
       product_id, product_name, count(*) AS item_count, count(DISTINCT user_id) AS buyers,
       count(*) FILTER (reordered) / nullif(count(reordered), 0) AS reorder_rate
FROM curated_order_items JOIN curated_products USING (product_id)
GROUP BY department, product_id, product_name
QUALIFY sales_rank <= 10
"""

USER_SUMMARY = """
WITH bought AS (
    SELECT placed.user_id, product_id
    FROM curated_orders AS placed JOIN curated_order_items USING (order_id)
)
SELECT user_id, count(*) AS order_count,
       coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0) AS total_spent,
       min(order_timestamp) AS first_order_at, max(order_timestamp) AS last_order_at,
       (SELECT count(*) FROM bought WHERE user_id = own.user_id) AS item_count,
       (SELECT count(DISTINCT product_id) FROM bought WHERE user_id = own.user_id) AS product_count
FROM curated_orders AS own WHERE user_id IS NOT NULL GROUP BY user_id
"""

WEEKLY_COHORTS = """
WITH visits AS (
    SELECT user_id, date_trunc('week', date)::DATE AS week,
           min(week) OVER (PARTITION BY user_id) AS cohort_week
    FROM curated_orders WHERE user_id IS NOT NULL AND date IS NOT NULL
),
cohorts AS (SELECT cohort_week, count(DISTINCT user_id) AS cohort_users FROM visits GROUP BY ALL)
SELECT cohort_week, ((week - cohort_week) // 7)::INTEGER AS weeks_since,
       count(DISTINCT user_id) AS active_users, cohort_users,
       active_users / cohort_users AS retention
FROM visits JOIN cohorts USING (cohort_week)
GROUP BY cohort_week, weeks_since, cohort_users
"""

LINKED_USERS = f"""
WITH RECURSIVE pairs AS (
    FROM (SELECT order_id, user_id FROM {typed(ORDERS)}
          UNION SELECT order_id, user_id FROM {typed(ORDER_ITEMS)})
    WHERE user_id IS NOT NULL
),
links AS MATERIALIZED (
    SELECT DISTINCT one.user_id, other.user_id AS neighbour
    FROM pairs AS one JOIN pairs AS other USING (order_id)
    WHERE one.user_id <> other.user_id
),
reach (user_id, source) AS (
    SELECT DISTINCT user_id, user_id FROM pairs
    UNION
    SELECT neighbour, source FROM reach JOIN links USING (user_id) WHERE source < neighbour
)
SELECT user_id, min(source) AS group_id, count(*) OVER (PARTITION BY group_id) AS group_size
FROM reach GROUP BY user_id
"""

_BASKET_ITEMS_CTE = """
members AS (
    SELECT DISTINCT order_id, product_id FROM curated_order_items
    WHERE order_id IS NOT NULL AND product_id IS NOT NULL
)
"""
_BASKET_COUNT = "(SELECT count(DISTINCT order_id) FROM members)"

PRODUCT_PAIRS = f"""
WITH {_BASKET_ITEMS_CTE},
counted AS (SELECT *, count(*) OVER (PARTITION BY product_id) AS baskets FROM members)
SELECT a.product_id AS product_a, b.product_id AS product_b, count(*) AS baskets_both,
       a.baskets AS baskets_a, b.baskets AS baskets_b,
       count(*) * {_BASKET_COUNT} / (a.baskets * b.baskets) AS lift
FROM counted AS a JOIN counted AS b ON a.order_id = b.order_id AND a.product_id < b.product_id
GROUP BY product_a, product_b, baskets_a, baskets_b
HAVING count(*) >= 3
"""

_MIN_SUPPORT_FILTER = f"""
QUALIFY count(*) OVER (PARTITION BY product_ids) >= greatest(5, {_BASKET_COUNT} / 200)
"""


def _extend_itemsets(previous_cte: str) -> str:
    return f"""(
        FROM (
            SELECT order_id, list_append(product_ids, product_id) AS product_ids
            FROM {previous_cte} JOIN members USING (order_id)
            WHERE product_id > {previous_cte}.product_ids[-1]
        ) {_MIN_SUPPORT_FILTER}
    )"""


FREQUENT_ITEMSETS = f"""
WITH {_BASKET_ITEMS_CTE},
ones AS (SELECT order_id, [product_id] AS product_ids FROM members {_MIN_SUPPORT_FILTER}),
twos AS {_extend_itemsets("ones")},
threes AS {_extend_itemsets("twos")},
fours AS {_extend_itemsets("threes")}
SELECT product_ids, len(product_ids)::INTEGER AS set_size, count(*) AS basket_count,
       count(*) / {_BASKET_COUNT} AS support
FROM (FROM ones UNION ALL FROM twos UNION ALL FROM threes UNION ALL FROM fours)
GROUP BY product_ids
"""
