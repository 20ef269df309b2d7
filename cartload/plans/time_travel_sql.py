"""DuckDB reference SQL for the queries in ``time_travel``."""

from cartload.plans.shared_sql import latest_per_key, valid_csv_rows, typed, upserted
from cartload.specs import ORDER_ITEMS, ORDERS, PRODUCTS, TableSpec


def _table_as_of(spec: TableSpec, timestamp: str) -> str:
    landed_deliveries = f"(FROM deliveries WHERE landed_at <= TIMESTAMP '{timestamp}')"
    return upserted(
        spec, f"{typed(spec)} SEMI JOIN {landed_deliveries} USING (delivery_id)"
    )


def _orders_from_files(snapshot: str, condition: str) -> str:
    order_by = "ORDER BY modified_at, object_key, record_no"
    latest_values = ", ".join(
        f"last({name} {order_by}) AS {name}" for name in ORDERS.columns
    )
    return f"""
        SELECT '{snapshot}' AS snapshot, {latest_values},
               last(channel {order_by}) FILTER (list_contains(header, 'channel')) AS channel
        FROM {valid_csv_rows("raw-data/", ORDERS, ["channel"])} AS sent
        WHERE {condition} GROUP BY sent.order_id
    """


ORDERS_AS_OF = f"SELECT * FROM {_table_as_of(ORDERS, '2025-04-19 12:00:00')}"

PRODUCT_CHANGES = f"""
SELECT product_id, if(earlier.product_id IS NULL, 'insert', 'update') AS change,
       earlier.department_id AS old_department_id, later.department_id AS new_department_id,
       earlier.department AS old_department, later.department AS new_department,
       earlier.product_name AS old_product_name, later.product_name AS new_product_name
FROM {_table_as_of(PRODUCTS, "2025-05-02")} AS later
LEFT JOIN {_table_as_of(PRODUCTS, "2025-04-08")} AS earlier USING (product_id)
WHERE change = 'insert'
   OR old_department_id IS DISTINCT FROM new_department_id
   OR old_department IS DISTINCT FROM new_department
   OR old_product_name IS DISTINCT FROM new_product_name
"""

PRODUCT_VERSIONS = f"""
WITH openings AS (
    SELECT *, [department_id, department, product_name] AS state
    FROM (
        FROM curated_products
        UNION ALL BY NAME FROM {latest_per_key(typed(PRODUCTS), "product_id", "delivery_id")}
    )
    QUALIFY state IS DISTINCT FROM
        lag(state) OVER (PARTITION BY product_id ORDER BY delivery_id NULLS FIRST)
)
SELECT product_id, (row_number() OVER history)::INTEGER AS version_no,
       department_id, department, product_name,
       delivery_id AS from_delivery, lead(delivery_id) OVER history AS to_delivery
FROM openings
WINDOW history AS (PARTITION BY product_id ORDER BY delivery_id NULLS FIRST)
"""

ITEMS_WITH_PRODUCT_AT_ORDER_TIME = f"""
WITH changes AS (FROM {typed(PRODUCTS)} JOIN deliveries USING (delivery_id))
SELECT item.id, item.product_id, item.order_timestamp,
       CASE WHEN changes.product_id IS NOT NULL THEN 'delivery'
            WHEN stored.product_id IS NOT NULL THEN 'stored'
            ELSE 'none' END AS origin,
       if(origin = 'delivery', changes.department, stored.department) AS department,
       if(origin = 'delivery', changes.product_name, stored.product_name) AS product_name
FROM {latest_per_key(typed(ORDER_ITEMS), "id")} AS item
LEFT JOIN changes
    ON item.product_id = changes.product_id AND changes.landed_at <= item.order_timestamp
LEFT JOIN curated_products AS stored ON item.product_id = stored.product_id
QUALIFY row_number() OVER (
    PARTITION BY item.id ORDER BY changes.delivery_id DESC, changes.line_no DESC) = 1
"""

ORDER_ARRIVAL_DELAYS = f"""
WITH kept AS (
    FROM {latest_per_key(typed(ORDERS), "order_id", "delivery_id")} JOIN deliveries USING (delivery_id)
),
judged AS (
    SELECT *, order_id NOT IN (SELECT order_id FROM curated_orders)
              AND delivery_id = min(delivery_id) OVER (PARTITION BY order_id) AS is_new
    FROM kept
)
SELECT delivery_id, (landed_at::DATE - date)::INTEGER AS days_late,
       count(*) FILTER (is_new) AS new_orders, count(*) FILTER (NOT is_new) AS known_orders
FROM judged GROUP BY ALL
"""

PAST_AND_CURRENT_ORDERS = f"""
{_orders_from_files("past", "modified_at <= TIMESTAMP '2025-04-15 00:00:00'")}
UNION ALL
{_orders_from_files("current", "true")}
"""

_UNCHANGED = " AND ".join(
    f"earlier.{name} IS NOT DISTINCT FROM later.{name}" for name in ORDERS.value_columns
)

ROLLBACK_SUMMARY = f"""
SELECT later.* REPLACE (earlier.order_id AS order_id),
       CASE WHEN later.order_id IS NULL THEN 'removed'
            WHEN {_UNCHANGED} THEN 'unchanged' ELSE 'reverted' END AS effect
FROM {upserted(ORDERS, typed(ORDERS))} AS earlier
LEFT JOIN {upserted(ORDERS, f"(FROM {typed(ORDERS)} WHERE delivery_id <> 5)")} AS later
    ON earlier.order_id = later.order_id
"""
