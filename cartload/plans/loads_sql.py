"""DuckDB reference SQL for the queries in ``loads``."""

from collections.abc import Sequence

from cartload.plans.shared_sql import (
    raw_rows,
    columns,
    for_each_table,
    latest_per_key,
    trim_expr,
    typed,
    upserted,
)
from cartload.specs import ORDER_ITEMS, ORDERS, PRODUCTS, TableSpec


def _accepted_rows(relation: str, spec: TableSpec) -> str:
    return f"""(
        SELECT * FROM {relation}
        QUALIFY bool_and({spec.key} IS NOT NULL) OVER (PARTITION BY delivery_id)
    )"""


def _full_load_sql(spec: TableSpec) -> str:
    return f"SELECT {columns(spec)} FROM {latest_per_key(_accepted_rows(raw_rows(spec), spec), spec.key)}"


def _upsert_sql(spec: TableSpec) -> str:
    return upserted(spec, _accepted_rows(typed(spec), spec))


def _refresh_sql(spec: TableSpec) -> str:
    return latest_per_key(
        f"{raw_rows(spec)} SEMI JOIN accepted USING (delivery_id)", spec.key
    )


def _quality_gate_sql(spec: TableSpec, not_null_columns: Sequence[str]) -> str:
    null_checks = {
        name: f"{trim_expr(name)} IS NULL" for name in (spec.key, *not_null_columns)
    }
    when_clauses = " ".join(
        f"WHEN bool_or({check}) THEN '{name}'" for name, check in null_checks.items()
    )
    return f"""(
        WITH judged AS (
            SELECT delivery_id, count(*) FILTER ({" OR ".join(null_checks.values())}) AS null_rows,
                   'Nulls found in column ' || CASE {when_clauses} END AS error
            FROM raw_{spec.name} GROUP BY delivery_id
        ), offered AS (
            SELECT DISTINCT delivery_id, {trim_expr(spec.key)} AS key
            FROM raw_{spec.name} JOIN judged USING (delivery_id) WHERE error IS NULL
        ), steps AS (
            SELECT delivery_id, delivery_id = min(delivery_id) OVER (PARTITION BY key)
                   AND key NOT IN (SELECT {spec.key} FROM curated_{spec.name}) AS is_new
            FROM offered
        )
        SELECT '{spec.name}' AS table_name, delivery_id,
               if(error IS NULL, 'loaded', 'refused') AS status, error, null_rows,
               count(*) FILTER (is_new) AS inserted, count(*) FILTER (NOT is_new) AS replaced,
               (SELECT count(*) FROM curated_{spec.name})
                   + (sum(count(*) FILTER (is_new)) OVER (ORDER BY delivery_id))::BIGINT
                   AS table_rows
        FROM judged LEFT JOIN steps USING (delivery_id)
        GROUP BY delivery_id, error, null_rows
    )"""


LOADED_PRODUCTS = _full_load_sql(PRODUCTS)
LOADED_ORDERS = _full_load_sql(ORDERS)
LOADED_ORDER_ITEMS = _full_load_sql(ORDER_ITEMS)

UPSERTED_PRODUCTS = f"""
SELECT * REPLACE (nullif(department_id, '') AS department_id) FROM {_upsert_sql(PRODUCTS)}
"""
UPSERTED_ORDERS = f"SELECT * FROM {_upsert_sql(ORDERS)}"
UPSERTED_ORDER_ITEMS = f"SELECT * FROM {_upsert_sql(ORDER_ITEMS)}"

QUARANTINED_ORDERS = f"""
SELECT delivery_id, line_no,
       CASE
           WHEN typed.order_id IS NULL THEN 'null_key'
           WHEN typed.order_timestamp IS NULL AND {trim_expr("sent.order_timestamp")} IS NOT NULL
               THEN 'bad_timestamp'
           WHEN typed.total_amount IS NULL AND {trim_expr("sent.total_amount")} IS NOT NULL
               THEN 'bad_amount'
           WHEN typed.date IS NULL AND {trim_expr("sent.date")} IS NOT NULL THEN 'bad_date'
       END AS reason,
       sent.* EXCLUDE (delivery_id, line_no)
FROM raw_orders AS sent JOIN {typed(ORDERS)} AS typed USING (delivery_id, line_no)
WHERE reason IS NOT NULL
"""

_DELIVERY_STATS = for_each_table("""
    SELECT '{name}' AS table_name, delivery_id, count(*) AS sent_rows,
           count(DISTINCT {key}) AS keys, bool_and({key} IS NOT NULL) AS sound
    FROM {sent} GROUP BY delivery_id
    """)
_STORED_TABLE_STATS = for_each_table("""
    SELECT '{name}' AS table_name, count(*) AS row_count,
           count(DISTINCT [{partition}]) AS partition_count
    FROM new_{name}
    """)

REFRESH_SUMMARY = f"""
WITH intake AS ({_DELIVERY_STATS}),
accepted AS (
    SELECT delivery_id FROM intake GROUP BY delivery_id HAVING count(*) = 3 AND bool_and(sound)
),
new_products AS {_refresh_sql(PRODUCTS)},
new_orders AS {_refresh_sql(ORDERS)},
new_order_items AS {_refresh_sql(ORDER_ITEMS)}
SELECT table_name, row_count,
       (SELECT coalesce(sum(sent_rows), 0) FROM intake SEMI JOIN accepted USING (delivery_id)
        WHERE intake.table_name = stored.table_name)::BIGINT - row_count AS duplicates_dropped,
       partition_count,
       (SELECT count(*) FROM new_order_items AS item
        WHERE stored.table_name = 'order_items' AND (
            (order_id IS NOT NULL AND order_id NOT IN (SELECT order_id FROM new_orders))
            OR (product_id IS NOT NULL AND product_id NOT IN (SELECT product_id FROM new_products))
        )) AS orphan_rows,
       (SELECT count(*) FROM accepted) AS deliveries_archived
FROM ({_STORED_TABLE_STATS}) AS stored
"""

RUN_LOG = f"""
WITH intake AS ({_DELIVERY_STATS}),
runs AS (
    SELECT delivery_id, count(*) = 3 AS complete,
           max(keys) FILTER (table_name = 'products' AND sound) AS product_keys,
           max(keys) FILTER (table_name = 'orders' AND sound) AS order_keys,
           max(keys) FILTER (table_name = 'order_items' AND sound) AS item_keys,
           CASE WHEN NOT complete OR product_keys IS NULL THEN 0
                WHEN order_keys IS NULL THEN 1
                WHEN item_keys IS NULL THEN 2
                ELSE 3 END AS loads
    FROM intake GROUP BY delivery_id
)
SELECT delivery_id,
       CASE WHEN NOT complete THEN 'waiting' WHEN loads < 3 THEN 'failed' ELSE 'succeeded' END
           AS status,
       if(complete, 'Nulls found in column ' || ['product_id', 'order_id', 'id'][loads + 1], NULL)
           AS error,
       coalesce(last(if(loads > 0, product_keys, NULL) IGNORE NULLS) OVER past, 0) AS product_rows,
       coalesce(last(if(loads > 1, order_keys, NULL) IGNORE NULLS) OVER past, 0) AS order_rows,
       coalesce(last(if(loads > 2, item_keys, NULL) IGNORE NULLS) OVER past, 0) AS item_rows
FROM runs
WINDOW past AS (ORDER BY delivery_id)
"""

TABLES_AFTER_EACH_UPLOAD = f"""
WITH RECURSIVE intake AS ({_DELIVERY_STATS}),
uploads AS (
    SELECT delivery_id AS run, landed_at,
           row_number() OVER (ORDER BY landed_at, delivery_id) AS turn,
           bool_and(sound) FILTER (table_name = 'products') AS sound_1,
           bool_and(sound) FILTER (table_name = 'orders') AS sound_2,
           bool_and(sound) FILTER (table_name = 'order_items') AS sound_3
    FROM deliveries LEFT JOIN intake USING (delivery_id) GROUP BY delivery_id, landed_at
),
-- Who sent each of the files that lie there after an upload. Three sound ones are then archived.
folder (turn, senders, sound) AS (
    SELECT 0::BIGINT, [NULL, NULL, NULL]::BIGINT[], [NULL, NULL, NULL]::BOOLEAN[]
    UNION ALL
    SELECT uploads.turn,
           [if(sound_1 IS NULL, senders[1], run), if(sound_2 IS NULL, senders[2], run),
            if(sound_3 IS NULL, senders[3], run)],
           [coalesce(sound_1, sound[1]), coalesce(sound_2, sound[2]), coalesce(sound_3, sound[3])]
    FROM (
        SELECT turn, if(archived, NULL, senders) AS senders, if(archived, NULL, sound) AS sound
        FROM (SELECT *, sound[1] AND sound[2] AND sound[3] AS archived FROM folder)
    ) AS left_over
    JOIN uploads ON uploads.turn = left_over.turn + 1
),
lying AS (
    SELECT run, landed_at, unnest(['products', 'orders', 'order_items']) AS table_name,
           unnest([1, 2, 3]) AS step, unnest(senders) AS sender
    FROM folder JOIN uploads USING (turn)
),
runs AS (
    SELECT run, landed_at, lying.table_name, sender, keys,
           count(sender) OVER (PARTITION BY run) = 3 AS complete,
           bool_and(sound) OVER (PARTITION BY run) AS all_sound,
           bool_and(sound) OVER (PARTITION BY run ORDER BY step) AS reached
    FROM lying LEFT JOIN intake ON sender = delivery_id AND lying.table_name = intake.table_name
)
SELECT run AS delivery_id, table_name,
       CASE WHEN NOT complete THEN 'waiting' WHEN all_sound THEN 'succeeded' ELSE 'failed' END
           AS status,
       last(if(complete AND reached, sender, NULL) IGNORE NULLS) OVER past AS loaded_delivery,
       coalesce(last(if(complete AND reached, keys, NULL) IGNORE NULLS) OVER past, 0) AS row_count,
       if(complete AND all_sound,
          strftime(landed_at, 'archive/%Y-%m-%d_%H-%M-%S/') || table_name || '.csv', NULL)
           AS archive_key
FROM runs
WINDOW past AS (PARTITION BY table_name ORDER BY landed_at, run)
"""

QUALITY_GATE_RESULTS = f"""
SELECT * FROM {_quality_gate_sql(PRODUCTS, [])}
UNION ALL SELECT * FROM {_quality_gate_sql(ORDERS, ["order_timestamp"])}
UNION ALL SELECT * FROM {_quality_gate_sql(ORDER_ITEMS, ["user_id"])}
"""
