"""DuckDB reference SQL for the queries in ``landing``."""

from cartload.plans.shared_sql import (
    columns,
    cast_expr,
    csv_files,
    csv_records,
    csv_rows,
    valid_csv_rows,
    trim_expr,
    typed,
)
from cartload.specs import ORDERS, PRODUCTS, SHOP_TABLES

FOLDER_READINESS = """
SELECT folder, len(absent) = 0 AS ready, coalesce(array_to_string(absent, ','), '') AS missing,
       if(ready, latest, NULL) AS ready_at
FROM (
    SELECT *, [file FOR file IN required IF NOT list_contains(names, file)] AS absent
    FROM (
        SELECT folder, required, list(name) AS names,
               max(modified_at) FILTER (list_contains(required, name)) AS latest
        FROM (
            SELECT regexp_extract(object_key, '(?s).*/') AS folder,
                   regexp_extract(object_key, '[^/]*$') AS name,
                   ['products.csv', 'orders.csv', 'order_items.csv'] AS required, modified_at
            FROM landing_objects WHERE starts_with(object_key, 'raw-data/')
        )
        GROUP BY folder, required
    )
)
"""

_FILE_CHECKS = "\nUNION ALL\n".join(f"""
    SELECT regexp_extract(object_key, '(?s).*/') AS folder, {step} AS step,
           '{spec.file_name}' AS name, count(DISTINCT {spec.key}) AS keys,
           CASE WHEN NOT bool_and(list_has_all(files.header, {spec.columns})) THEN 'missing_columns'
                WHEN count(record_no) > count({spec.key}) THEN 'null_key' END AS fault
    FROM {csv_files("raw-data/", "/" + spec.file_name)} AS files
    LEFT JOIN {csv_rows("raw-data/", spec)} USING (object_key)
    GROUP BY object_key
    """ for step, spec in enumerate(SHOP_TABLES))

FOLDER_OUTCOMES = f"""
SELECT folder,
       if(ready, coalesce(arg_min(fault, step), 'loaded'), 'waiting') AS status,
       if(ready, arg_min(name, step) FILTER (fault IS NOT NULL), NULL) AS failed_file,
       if(status = 'loaded', max(keys) FILTER (step = 0), NULL) AS product_rows,
       if(status = 'loaded', max(keys) FILTER (step = 1), NULL) AS order_rows,
       if(status = 'loaded', max(keys) FILTER (step = 2), NULL) AS item_rows
FROM ({FOLDER_READINESS}) LEFT JOIN ({_FILE_CHECKS}) USING (folder)
GROUP BY folder, ready
"""

_VALIDATION_ERRORS = "\nUNION ALL\n".join(f"""
    SELECT object_key, 0::BIGINT AS record_no,
           unnest([name FOR name IN {spec.columns} IF NOT list_contains(header, name)])
               AS column_name,
           'missing_column' AS fault
    FROM {csv_files("raw-data/", "/" + spec.file_name)}
    UNION ALL
    SELECT object_key, record_no, '{spec.key}', 'null_key' FROM {csv_rows("raw-data/", spec)}
    WHERE {spec.key} IS NULL AND list_contains(header, '{spec.key}')
    """ for spec in SHOP_TABLES)

VALIDATION_ERROR_LOG = f"""
SELECT *, TIMESTAMP '2025-05-02 03:04:05' AS run_at FROM ({_VALIDATION_ERRORS})
WHERE regexp_extract(object_key, '(?s).*/') IN (SELECT folder FROM ({FOLDER_READINESS}) WHERE ready)
"""

ARCHIVE_MANIFEST = """
SELECT object_key AS source_key,
       regexp_replace(object_key, '^raw-data/', 'archive/2025-05-02_03-04-05/') AS destination_key,
       strlen(content) AS size_bytes
FROM landing_objects
WHERE starts_with(object_key, 'raw-data/') AND NOT ends_with(object_key, '/')
"""

ORDERS_FROM_ARCHIVE = f"""
SELECT {columns(ORDERS)} FROM {valid_csv_rows("archive/", ORDERS)}
QUALIFY row_number() OVER (PARTITION BY order_id ORDER BY object_key DESC, record_no DESC) = 1
"""

_TYPE_CONFLICTS = ", ".join(
    f"if(count({trim_expr(f'sent.{name}')}) > count(typed.{name}), '{name}', NULL)"
    for name in ("order_timestamp", "total_amount", "date")
)

# Treat each file as a delivery so that the same type-casting SQL can be reused.
ORDER_FILE_VALIDATION_RESULTS = f"""
WITH raw_orders AS (
    SELECT *, object_key AS delivery_id, record_no AS line_no FROM {csv_rows("raw-data/", ORDERS)}
),
conflicts AS (
    SELECT object_key, concat_ws(',', {_TYPE_CONFLICTS}) AS names
    FROM raw_orders AS sent JOIN {typed(ORDERS)} AS typed USING (delivery_id, line_no)
    GROUP BY object_key
)
SELECT object_key,
       len([name FOR name IN header IF NOT list_contains({ORDERS.columns}, name)])::INTEGER
           AS unknown_columns,
       coalesce(names, '') AS conflicting_columns,
       unknown_columns = 0 AND conflicting_columns = '' AS accepted
FROM {csv_files("raw-data/", "/orders.csv")} LEFT JOIN conflicts USING (object_key)
"""

HEADER_VALIDATION_RESULTS = "\nUNION ALL\n".join(f"""
    SELECT object_key, len(absent) = 0 AS passed,
           if(passed, NULL, 'Missing columns: [' || array_to_string(absent, ', ') || ']') AS message
    FROM (
        SELECT object_key,
               ['''' || name || '''' FOR name IN {spec.columns} IF NOT list_contains(header, name)]
                   AS absent
        FROM {csv_files("raw-data/", "/" + spec.file_name)}
    )
    """ for spec in SHOP_TABLES)

LANDED_PRODUCT_RECORDS = f"""
SELECT object_key, record_no, {columns(PRODUCTS)} FROM {csv_rows("raw-data/", PRODUCTS)}
"""

RAGGED_RECORDS = f"""
SELECT object_key, record_no,
       len(header)::INTEGER AS header_fields, len(fields)::INTEGER AS record_fields
FROM {csv_records("raw-data/", ".csv")} WHERE header_fields <> record_fields
"""

UNIONED_ORDERS = f"""
SELECT {columns(ORDERS)}, channel, object_key FROM {csv_rows("raw-data/", ORDERS, ["channel"])}
UNION ALL BY NAME
SELECT {columns(ORDERS)}, delivery_id FROM raw_orders
"""

REDELIVERED_FILES = """
SELECT object_key,
       first(object_key) OVER (PARTITION BY content ORDER BY modified_at, object_key)
           AS original_key,
       count(*) OVER (PARTITION BY content) AS copies,
       strlen(content) AS size_bytes
FROM landing_objects WHERE ends_with(object_key, '.csv') AND content <> ''
QUALIFY object_key <> original_key
"""

_TYPES = ("int", "double", "boolean", "date", "timestamp_ntz")
_CAST_FAILURE_COUNTS = ", ".join(
    f"count(value) - count({cast_expr('value', dtype)})" for dtype in _TYPES
)

INFERRED_SCHEMAS = "\nUNION ALL\n".join(f"""
    SELECT '{spec.name}' AS table_name, column_name, file_count, value_count,
           coalesce({list(_TYPES)}[choice], 'string') AS inferred_type,
           coalesce(misfits[choice], 0) AS misfit_count,
           {[field.dataType.simpleString() for field in spec.schema]}
               [list_position({spec.columns}, column_name)] AS declared_type
    FROM (
        SELECT *, if(value_count = 0, NULL,
                     list_position([n * 20 <= value_count FOR n IN misfits], true)) AS choice
        FROM (
            SELECT column_name, count(DISTINCT object_key) AS file_count,
                   count(value) AS value_count, [{_CAST_FAILURE_COUNTS}] AS misfits
            FROM (
                SELECT object_key, column_name,
                       {trim_expr("fields[list_position(header, column_name)]")} AS value
                FROM (SELECT DISTINCT object_key, unnest(header) AS column_name
                      FROM {csv_files("raw-data/", "/" + spec.file_name)})
                LEFT JOIN {csv_records("raw-data/", "/" + spec.file_name)} USING (object_key)
            )
            GROUP BY column_name
        )
    )
    """ for spec in SHOP_TABLES)

NOTIFICATION_DISCREPANCIES = """
SELECT object_key,
       CASE WHEN event_name IS NULL THEN 'unannounced'
            WHEN modified_at IS NULL THEN if(event_name = 'created', 'vanished', NULL)
            WHEN event_name = 'removed' THEN 'reported_removed'
            WHEN modified_at > event_time THEN 'replaced' END AS issue,
       modified_at, event_time AS last_event_time
FROM landing_objects FULL JOIN (
    FROM upload_events WHERE event_name IN ('created', 'removed')
    QUALIFY row_number() OVER (PARTITION BY object_key ORDER BY event_time DESC, event_id DESC) = 1
) USING (object_key)
WHERE issue IS NOT NULL
"""
