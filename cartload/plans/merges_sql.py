"""DuckDB SQL equivalents of the queries in ``merges``."""

from cartload.plans.shared_sql import columns, csv_rows, latest_per_key, typed, upserted
from cartload.specs import ORDER_ITEMS, ORDERS, PRODUCTS

MERGED_ORDERS = f"SELECT * FROM {upserted(ORDERS, typed(ORDERS))}"

ITEMS_MERGED_BY_ORDER_AND_PRODUCT = f"""
WITH sent AS {typed(ORDER_ITEMS)},
batch AS (
    SELECT {columns(ORDER_ITEMS)} FROM {latest_per_key("sent", "order_id", "product_id")}
    WHERE product_id IS NOT NULL
    UNION ALL
    SELECT {columns(ORDER_ITEMS)} FROM sent WHERE order_id IS NULL OR product_id IS NULL
)
SELECT batch.* FROM batch LEFT JOIN curated_order_items USING (order_id, product_id)
UNION ALL
SELECT {columns(ORDER_ITEMS)} FROM curated_order_items ANTI JOIN batch USING (order_id, product_id)
"""

ORDER_MERGE_AUDIT = f"""
WITH sent AS {typed(ORDERS)},
kept AS (
    SELECT *, struct_pack({columns(ORDERS)}) AS state
    FROM {latest_per_key("sent", "order_id", "delivery_id")}
),
stored AS (SELECT order_id, struct_pack({columns(ORDERS)}) AS state FROM curated_orders),
steps AS (
    SELECT kept.delivery_id, kept.line_no, kept.state AS new_state,
           coalesce(earlier.state, stored.state) AS old_state
    FROM kept
    ASOF LEFT JOIN kept AS earlier
        ON kept.order_id = earlier.order_id AND kept.delivery_id > earlier.delivery_id
    LEFT JOIN stored ON kept.order_id = stored.order_id
),
audit AS (
    SELECT delivery_id,
           count(*) AS source_rows,
           count(*) FILTER (order_id IS NULL) AS null_key_rows,
           count(*) FILTER (order_id IS NOT NULL AND new_state IS NULL) AS duplicate_rows,
           count(new_state) FILTER (old_state IS NULL) AS inserted,
           count(old_state) FILTER (old_state IS DISTINCT FROM new_state) AS updated,
           count(old_state) FILTER (old_state IS NOT DISTINCT FROM new_state) AS unchanged,
           count(old_state) FILTER (old_state.date IS DISTINCT FROM new_state.date) AS moved
    FROM sent LEFT JOIN steps USING (delivery_id, line_no)
    GROUP BY delivery_id
)
SELECT *, (sum(inserted) OVER (ORDER BY delivery_id) + (SELECT count(*) FROM stored))::BIGINT
    AS table_rows
FROM audit
"""

ORDER_UPSERT_SUMMARY = f"""
WITH batch AS {latest_per_key(typed(ORDERS), "order_id")},
merged AS {upserted(ORDERS, typed(ORDERS))},
replaced AS (
    SELECT stored.date, batch.date AS new_date
    FROM curated_orders AS stored JOIN batch USING (order_id)
)
SELECT day AS date,
       (SELECT count(*) FROM curated_orders WHERE date IS NOT DISTINCT FROM day) AS rows_before,
       (SELECT count(*) FROM merged WHERE date IS NOT DISTINCT FROM day) AS rows_after,
       (SELECT count(*) FROM replaced
        WHERE date IS NOT DISTINCT FROM day AND new_date IS DISTINCT FROM day) AS rows_moved_out,
       EXISTS (FROM batch WHERE date IS NOT DISTINCT FROM day)
           OR EXISTS (FROM replaced WHERE date IS NOT DISTINCT FROM day) AS touched
FROM (SELECT date AS day FROM curated_orders UNION SELECT date FROM merged)
"""

_LAST_SET_VALUES = ", ".join(
    f"last({name} ORDER BY modified_at NULLS FIRST, object_key, record_no)"
    f" FILTER (header IS NULL OR list_contains(header, '{name}')) AS {name}"
    for name in (*PRODUCTS.value_columns, "brand")
)

PRODUCTS_WITH_BRAND = f"""
SELECT product_id, {_LAST_SET_VALUES}
FROM (FROM curated_products UNION ALL BY NAME FROM {csv_rows("raw-data/", PRODUCTS, ["brand"])})
WHERE product_id IS NOT NULL
GROUP BY product_id
"""
