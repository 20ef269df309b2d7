"""DuckDB SQL equivalents of the queries in ``tables``."""

from cartload.plans.shared_sql import columns, latest_per_key, typed
from cartload.specs import ORDER_ITEMS, PRODUCTS

DISTINCT_DELIVERED_PRODUCTS = f"SELECT DISTINCT {columns(PRODUCTS)} FROM raw_products"

ITEM_OVERWRITE_SUMMARY = f"""
WITH batch AS {latest_per_key(typed(ORDER_ITEMS), "id")},
lost AS (FROM curated_order_items ANTI JOIN batch USING (id))
SELECT day AS date,
       (SELECT count(*) FROM curated_order_items WHERE date IS NOT DISTINCT FROM day)
           AS rows_before,
       (SELECT count(*) FROM batch WHERE date IS NOT DISTINCT FROM day) AS rows_after,
       (SELECT count(*) FROM lost WHERE date IS NOT DISTINCT FROM day) AS rows_lost
FROM (SELECT date AS day FROM curated_order_items UNION SELECT date FROM batch)
"""

ITEMS_OF_ONE_WEEK = f"""
SELECT {columns(ORDER_ITEMS)} FROM curated_order_items
WHERE date BETWEEN DATE '2025-03-10' AND DATE '2025-03-16'
"""

PRODUCTS_IN_STORED_ORDER = """
SELECT *, row_number() OVER (PARTITION BY department_id ORDER BY product_id) AS position
FROM (SELECT * REPLACE (nullif(department_id, '') AS department_id) FROM curated_products)
"""

EXPORTED_ITEMS = """
SELECT nullif(id, '') AS id,
       nullif(order_id, '') AS order_id,
       nullif(user_id, '') AS user_id,
       days_since_prior_order::VARCHAR AS days_since_prior_order,
       nullif(product_id, '') AS product_id,
       add_to_cart_order::VARCHAR AS add_to_cart_order,
       CASE reordered WHEN true THEN 'True' WHEN false THEN 'False' END AS reordered,
       strftime(order_timestamp, '%Y-%m-%d %H:%M:%S') AS order_timestamp,
       strftime(date, '%Y-%m-%d') AS date
FROM curated_order_items
"""

INACTIVE_USER_DELETIONS = """
WITH inactive AS (
    SELECT user_id FROM curated_orders WHERE user_id IS NOT NULL
    GROUP BY user_id HAVING max(date) < DATE '2025-03-18'
), judged_orders AS (
    SELECT order_id, date, coalesce(user_id IN (FROM inactive), false) AS deleted
    FROM curated_orders
), judged AS (
    SELECT 'orders' AS table_name, date, deleted FROM judged_orders
    UNION ALL
    SELECT 'order_items', date, coalesce(
        user_id IN (FROM inactive)
            OR order_id IN (SELECT order_id FROM judged_orders WHERE deleted),
        false)
    FROM curated_order_items
)
SELECT table_name, date, count(*) AS rows_before, count(*) FILTER (deleted) AS rows_deleted,
       count(*) FILTER (NOT deleted) AS rows_after
FROM judged GROUP BY table_name, date
"""
