"""DuckDB SQL equivalents of the queries in ``profiles``."""

from cartload.plans.shared_sql import columns, trim_expr, typed
from cartload.specs import ORDER_ITEMS, PRODUCTS, SHOP_TABLES

MISSING_VALUE_COUNTS = "\nUNION ALL\n".join(f"""
    SELECT '{spec.name}' AS table_name, '{name}' AS column_name, count(*) AS row_count,
           count(*) - count(nullif({name}, '')) AS null_count
    FROM raw_{spec.name}
    """ for spec in SHOP_TABLES for name in spec.columns)

ORDERS_WITHOUT_TIMESTAMP = (
    "SELECT * FROM raw_orders WHERE coalesce(order_timestamp, '') = ''"
)

PRODUCT_NUMBER_THREE = """
SELECT *, product_id = '3' AS exact_match FROM raw_products
WHERE trim(product_id, ' ') SIMILAR TO '[+]?0*3([.]0*)?'
"""

_CHANGED_VALUE_COUNT = " + ".join(
    f"(sent.{name} IS DISTINCT FROM typed.{name})::INTEGER" for name in PRODUCTS.columns
)

CLEANED_PRODUCTS = f"""
SELECT typed.*, {_CHANGED_VALUE_COUNT} AS changed_values
FROM {typed(PRODUCTS)} AS typed JOIN raw_products AS sent USING (delivery_id, line_no)
"""

_CAST_FAILURES = ", ".join(
    f"if(typed.{name} IS NULL AND {trim_expr(f'sent.{name}')} IS NOT NULL, '{name}', NULL)"
    for name in ORDER_ITEMS.columns
)

TYPED_ITEMS = f"""
SELECT typed.*, concat_ws(',', {_CAST_FAILURES}) AS failed_columns
FROM {typed(ORDER_ITEMS)} AS typed JOIN raw_order_items AS sent USING (delivery_id, line_no)
"""

DEDUPLICATED_ITEMS = f"""
SELECT {columns(ORDER_ITEMS)}, count(*) OVER (PARTITION BY id) AS copies FROM raw_order_items
QUALIFY row_number() OVER (
    PARTITION BY id ORDER BY {", ".join(f"{name} NULLS LAST" for name in ORDER_ITEMS.columns)}) = 1
"""
