"""DuckDB SQL equivalents of the queries in ``quality``."""

from cartload.plans.shared_sql import raw_rows, for_each_table, typed
from cartload.specs import ORDER_ITEMS, ORDERS, PRODUCTS, TableSpec


def _null_check_sql(spec: TableSpec, *column_names: str) -> str:
    when_clauses = " ".join(
        f"WHEN count({name}) < count(*) THEN '{name}'" for name in column_names
    )
    return f"""
    SELECT '{spec.name}' AS table_name, delivery_id,
           count(*) - count({" || ".join(column_names)}) AS null_rows, null_rows = 0 AS passed,
           'Nulls found in column ' || CASE {when_clauses} END AS message
    FROM {raw_rows(spec)} GROUP BY delivery_id
    """


NULL_CHECK_RESULTS = f"""
{_null_check_sql(PRODUCTS, "product_id")}
UNION ALL {_null_check_sql(ORDERS, "order_id", "user_id", "order_timestamp")}
UNION ALL {_null_check_sql(ORDER_ITEMS, "id", "order_id", "user_id")}
"""

PRIMARY_KEY_VIOLATIONS = for_each_table("""
    SELECT '{name}' AS table_name, {key} AS key_value, count(*) AS row_count,
           count(DISTINCT [{columns}]) AS versions, count(DISTINCT delivery_id) AS delivery_count
    FROM {sent} GROUP BY {key} HAVING {key} IS NULL OR count(*) > 1
    """)

FOREIGN_KEY_VIOLATIONS = "\nUNION ALL\n".join(f"""
    SELECT delivery_id, line_no, '{parent.key}' AS foreign_key, {parent.key} AS parent_id,
           (SELECT min(delivery_id) FROM {typed(parent)} AS parent
            WHERE parent.{parent.key} = item.{parent.key}) AS arrives_in
    FROM {typed(ORDER_ITEMS)} AS item ANTI JOIN curated_{parent.name} USING ({parent.key})
    WHERE parent_id IS NOT NULL AND (arrives_in IS NULL OR arrives_in > delivery_id)
    """ for parent in (ORDERS, PRODUCTS))

_ACTUAL_ROW_COUNTS = for_each_table(
    "SELECT '{name}' AS table_name, delivery_id, count(*) AS arrived FROM raw_{name} GROUP BY 2"
)

RECORD_COUNT_DIFFERENCES = f"""
SELECT table_name, delivery_id, expected_rows, coalesce(arrived, 0) AS actual_rows,
       actual_rows - expected_rows AS difference,
       coalesce(['short', 'ok', 'surplus'][sign(difference) + 2], 'undeclared') AS status
FROM (
    SELECT table_name, delivery_id, sum(declared_rows)::BIGINT AS expected_rows
    FROM export_log GROUP BY ALL
)
FULL JOIN ({_ACTUAL_ROW_COUNTS}) USING (table_name, delivery_id)
"""

UNRECONCILED_ORDERS = """
SELECT order_id, count(id) AS item_count,
       count(id) FILTER (item.user_id IS DISTINCT FROM placed.user_id) AS user_mismatches,
       count(id) FILTER (item.order_timestamp IS DISTINCT FROM placed.order_timestamp)
           AS timestamp_mismatches,
       count(id) FILTER (item.date IS DISTINCT FROM placed.date) AS date_mismatches,
       list_sort(list(add_to_cart_order)) IS NOT DISTINCT FROM range(1, item_count + 1)
           AS cart_complete
FROM curated_orders AS placed LEFT JOIN curated_order_items AS item USING (order_id)
GROUP BY order_id
HAVING NOT cart_complete OR user_mismatches + timestamp_mismatches + date_mismatches > 0
"""

PARTITION_DATE_CHECK_RESULTS = "\nUNION ALL\n".join(f"""
    SELECT '{name}' AS table_name, date, count(*) AS row_count,
           count(*) - count(order_timestamp) AS untimed_rows,
           count(order_timestamp) FILTER (order_timestamp::DATE IS DISTINCT FROM date)
               AS misplaced_rows,
           min(order_timestamp) AS first_timestamp, max(order_timestamp) AS last_timestamp
    FROM curated_{name} GROUP BY date
    """ for name in ("orders", "order_items"))

DEPARTMENT_PAIRINGS = """
WITH pairs AS (
    SELECT department_id, department, count(*) AS product_count FROM curated_products GROUP BY ALL
)
SELECT *,
       product_count / (SELECT count(*) FROM curated_products
                        WHERE department_id IS NOT DISTINCT FROM own.department_id) AS share_of_id,
       (SELECT count(*) FROM pairs WHERE department_id IS NOT DISTINCT FROM own.department_id)
           AS names_for_id,
       (SELECT count(*) FROM pairs WHERE department IS NOT DISTINCT FROM own.department)
           AS ids_for_name
FROM pairs AS own
"""

PRIOR_ORDER_GAP_MISMATCHES = """
WITH gaps AS (
    SELECT order_id, user_id, lag(order_id) OVER history AS prior_order_id,
           (order_timestamp::DATE - lag(order_timestamp::DATE) OVER history)::INTEGER
               AS expected_days
    FROM curated_orders WHERE user_id IS NOT NULL AND order_timestamp IS NOT NULL
    WINDOW history AS (PARTITION BY user_id ORDER BY order_timestamp, order_id)
)
SELECT id, order_id, gaps.user_id, prior_order_id, days_since_prior_order, expected_days
FROM curated_order_items JOIN gaps USING (order_id)
WHERE days_since_prior_order <> expected_days
"""
