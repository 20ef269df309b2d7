"""DuckDB batch SQL that reproduces the final results of the queries in ``streams``."""

from cartload.plans.landing_sql import FOLDER_OUTCOMES
from cartload.plans.shared_sql import (
    raw_rows,
    columns,
    csv_rows,
    latest_per_key,
    valid_csv_rows,
    trim_expr,
    typed,
    upserted,
)
from cartload.specs import ORDER_ITEMS, ORDERS, SHOP_TABLES

CURRENT_ORDERS = f"SELECT * FROM {upserted(ORDERS, typed(ORDERS))}"

ITEMS_FROM_LANDED_FILES = f"""
SELECT {columns(ORDER_ITEMS)} FROM {valid_csv_rows("raw-data/", ORDER_ITEMS)}
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY modified_at DESC, object_key DESC, record_no DESC) = 1
"""

_ROWS_OF_LOADED_FOLDERS = "\nUNION ALL\n".join(f"""
    SELECT '{spec.name}' AS table_name, {spec.key} AS row_key, object_key,
           [{columns(spec)}] AS row_values
    FROM {csv_rows("raw-data/", spec)}
    WHERE regexp_extract(object_key, '(?s).*/') IN (FROM loaded)
    QUALIFY row_number() OVER (
        PARTITION BY {spec.key} ORDER BY modified_at DESC, object_key DESC, record_no DESC) = 1
    """ for spec in SHOP_TABLES)

ROWS_OF_NOTIFIED_FOLDERS = f"""
WITH loaded AS MATERIALIZED (
    SELECT folder FROM ({FOLDER_OUTCOMES}) WHERE status = 'loaded'
    INTERSECT
    SELECT regexp_extract(object_key, '(?s).*/') FROM upload_events
    WHERE event_name = 'created' AND ends_with(object_key, '.csv')
)
{_ROWS_OF_LOADED_FOLDERS}
"""

DISTINCT_ITEM_RECORDS = (
    f"SELECT DISTINCT {columns(ORDER_ITEMS)} FROM {raw_rows(ORDER_ITEMS)}"
)

CORRECTED_DAILY_REVENUE = f"""
SELECT date, count(*) AS order_count, coalesce(sum(total_amount), 0) AS revenue
FROM {latest_per_key(typed(ORDERS), "order_id")} GROUP BY date
"""

HOURLY_DEPARTMENT_COUNTS = """
SELECT date_trunc('hour', order_timestamp) AS hour_start, department,
       count(*) AS item_count, count(*) FILTER (reordered) AS reordered_count
FROM curated_order_items LEFT JOIN curated_products USING (product_id)
WHERE order_timestamp IS NOT NULL GROUP BY ALL
"""

DELIVERY_METRICS = f"""
SELECT delivery_id, count(*) AS row_count, count(*) - count(typed.id) AS null_keys,
       count({trim_expr("sent.order_timestamp")}) - count(typed.order_timestamp) AS bad_timestamps,
       min(typed.order_timestamp) AS first_timestamp, max(typed.order_timestamp) AS last_timestamp,
       (SELECT sum(declared_rows) FROM export_log
        WHERE table_name = 'order_items' AND delivery_id = sent.delivery_id)::BIGINT - count(*)
           AS outstanding_rows
FROM raw_order_items AS sent JOIN {typed(ORDER_ITEMS)} AS typed USING (delivery_id, line_no)
GROUP BY sent.delivery_id
"""

FOLDER_STATUS_FROM_NOTIFICATIONS = """
WITH files AS (
    SELECT object_key, count(DISTINCT event_id) AS notices, max(event_time) AS last_time,
           last(event_name ORDER BY event_time, event_id) = 'created' AS present
    FROM upload_events
    WHERE event_name IN ('created', 'removed') AND starts_with(object_key, 'raw-data/')
      AND regexp_matches(object_key, '/(products|orders|order_items)[.]csv$')
    GROUP BY object_key
)
SELECT regexp_extract(object_key, '(?s).*/') AS folder, sum(notices)::BIGINT AS event_count,
       (count(*) FILTER (present))::INTEGER AS files_present, files_present = 3 AS ready,
       if(ready, max(last_time), NULL) AS ready_at
FROM files GROUP BY folder
"""

ITEM_MATCH_STATUS = f"""
SELECT id, order_id,
       CASE WHEN item.order_id IS NULL THEN 'no_reference'
            WHEN stored.order_id IS NOT NULL THEN 'stored'
            WHEN first_delivery IS NOT NULL THEN 'matched'
            ELSE 'waiting' END AS status,
       if(status = 'matched', first_delivery, NULL) AS order_delivery_id
FROM {latest_per_key(typed(ORDER_ITEMS), "id")} AS item
LEFT JOIN curated_orders AS stored USING (order_id)
LEFT JOIN (SELECT order_id, min(delivery_id) AS first_delivery FROM {typed(ORDERS)} GROUP BY ALL)
    USING (order_id)
"""
