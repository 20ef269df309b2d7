"""DuckDB reference SQL for the queries in ``catalog``."""

from cartload.plans.shared_sql import for_each_table

PARTITION_SIZES = for_each_table("""
    SELECT '{name}' AS table_name, '{partition}' AS partition_column,
           nullif({partition}::VARCHAR, '') AS partition_value, count(*) AS row_count
    FROM curated_{name} GROUP BY partition_value
    """)

TABLE_COLUMNS = for_each_table("""
    SELECT '{name}' AS table_name, column_name,
           CASE column_type WHEN 'VARCHAR' THEN 'string' WHEN 'INTEGER' THEN 'int'
                WHEN 'TIMESTAMP' THEN 'timestamp_ntz' ELSE lower(column_type) END AS data_type,
           column_name = '{partition}' AS is_partition
    FROM (DESCRIBE curated_{name})
    """)

FIRST_PRODUCTS = "SELECT * FROM curated_products ORDER BY product_id LIMIT 5"

_KEYS_AND_COUNTS = for_each_table("""
    SELECT '{name}', 'primary_key', count(*)
    FROM (FROM curated_{name} QUALIFY {key} IS NULL OR count(*) OVER (PARTITION BY {key}) > 1)
    UNION ALL
    SELECT '{name}', 'record_count', (count(*) < 1)::BIGINT FROM curated_{name}
    """)
_NULLS = "\nUNION ALL\n".join(
    f"SELECT '{table}', 'not_null:{name}', count(*) FROM curated_{table} WHERE {name} IS NULL"
    for table, column_names in {
        "products": ("department_id", "product_name"),
        "orders": ("user_id", "order_timestamp", "total_amount", "date"),
        "order_items": ("order_id", "user_id", "product_id"),
    }.items()
    for name in column_names
)

VALIDATION_REPORT = f"""
SELECT *, violations = 0 AS passed
FROM (
    {_KEYS_AND_COUNTS}
    UNION ALL {_NULLS}
    UNION ALL
    SELECT 'order_items', 'foreign_key:order_id', count(order_id)
    FROM curated_order_items ANTI JOIN curated_orders USING (order_id)
    UNION ALL
    SELECT 'order_items', 'foreign_key:product_id', count(product_id)
    FROM curated_order_items ANTI JOIN curated_products USING (product_id)
) AS checks (table_name, check_name, violations)
"""

ORDERS_BY_WEEKDAY_AND_HOUR = """
SELECT (isodow(placed.order_timestamp) - 1)::INTEGER AS weekday,
       hour(placed.order_timestamp)::INTEGER AS hour,
       count(DISTINCT order_id) AS order_count, count(item.id) AS item_count
FROM curated_orders AS placed LEFT JOIN curated_order_items AS item USING (order_id)
WHERE placed.order_timestamp IS NOT NULL
GROUP BY ALL
"""

DAILY_REVENUE = """
SELECT date, count(*) AS order_count, count(DISTINCT user_id) AS buyers,
       coalesce(sum(total_amount) FILTER (isfinite(total_amount)), 0) AS revenue,
       avg(total_amount) FILTER (isfinite(total_amount)) AS average_amount,
       sum(revenue) OVER (ORDER BY date) AS running_revenue
FROM curated_orders WHERE date IS NOT NULL GROUP BY date
"""

DEPARTMENT_SALES = """
SELECT date, nullif(department, '') AS department, count(*) AS item_count,
       count(DISTINCT order_id) AS order_count, count(*) FILTER (reordered) AS reordered_count
FROM curated_order_items LEFT JOIN curated_products USING (product_id)
GROUP BY 1, 2
"""
