"""DuckDB SQL helpers for the ``_sql`` modules. Each dataset table is a view of the same name."""

from collections.abc import Sequence

from cartload.specs import SHOP_TABLES, TableSpec

_DATE = "[0-9]{4}-[0-9]{2}-[0-9]{2}"
_TIME = "([01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"

# Cast template for each target type; `$` is the placeholder for the string expression.
_CAST_TEMPLATES = {
    "string": "$",
    "date": f"CASE WHEN $ SIMILAR TO '{_DATE}' AND $ >= '0001' THEN try_cast($ AS DATE) END",
    "timestamp_ntz": (
        f"CASE WHEN $ SIMILAR TO '{_DATE}[ T]{_TIME}' AND $ >= '0001'"
        " THEN try_cast($ AS TIMESTAMP) END"
    ),
    "double": "CASE WHEN $ SIMILAR TO '-?[0-9]+([.][0-9]+)?' THEN try_cast($ AS DOUBLE) END",
    "int": "CASE WHEN $ SIMILAR TO '-?[0-9]{1,9}([.]0+)?' THEN try_cast($ AS INTEGER) END",
    "boolean": (
        "CASE WHEN lower($) IN ('true', 't', 'yes', 'y', '1') THEN true"
        " WHEN lower($) IN ('false', 'f', 'no', 'n', '0') THEN false END"
    ),
}


def columns(spec: TableSpec) -> str:
    return ", ".join(spec.columns)


def raw_rows(spec: TableSpec) -> str:
    """Build a subquery for a table's raw rows, with empty strings converted to null."""
    select_list = ", ".join(f"nullif({name}, '') AS {name}" for name in spec.columns)
    return f"(SELECT {select_list}, delivery_id, line_no FROM raw_{spec.name})"


def typed(spec: TableSpec) -> str:
    """Build a subquery for a table's raw rows, trimmed and cast to its schema."""
    select_list = ", ".join(
        f"{cast_expr(trim_expr('raw.' + field.name), field.dataType.simpleString())} AS {field.name}"
        for field in spec.schema
    )
    return f"(SELECT {select_list}, delivery_id, line_no FROM raw_{spec.name} AS raw)"


def cast_expr(expr: str, type_name: str) -> str:
    return _CAST_TEMPLATES[type_name].replace("$", expr)


def trim_expr(expr: str) -> str:
    return f"nullif(trim({expr}, ' '), '')"


def latest_per_key(source: str, key: str, secondary_key: str = "NULL") -> str:
    """Build a subquery for the latest row per non-null key and optional secondary key."""
    return f"""(
        SELECT * FROM {source} WHERE {key} IS NOT NULL
        QUALIFY row_number() OVER (
            PARTITION BY {key}, {secondary_key} ORDER BY delivery_id DESC, line_no DESC) = 1
    )"""


def upserted(spec: TableSpec, source: str) -> str:
    """Build a subquery for the curated table with the latest source row per key merged in."""
    return f"""(
        WITH batch AS {latest_per_key(source, spec.key)}
        SELECT {columns(spec)} FROM batch
        UNION ALL
        SELECT {columns(spec)} FROM curated_{spec.name} ANTI JOIN batch USING ({spec.key})
    )"""


def for_each_table(template: str) -> str:
    """Render a query template for each of the three tables and combine them with UNION ALL.

    The template may use ``{name}``, ``{key}``, ``{partition}``, ``{columns}`` and ``{sent}``
    (the table's raw rows).
    """
    return "\nUNION ALL\n".join(
        template.format(
            name=spec.name,
            key=spec.key,
            partition=spec.partition_by,
            columns=columns(spec),
            sent=raw_rows(spec),
        )
        for spec in SHOP_TABLES
    )


def csv_files(prefix: str, suffix: str) -> str:
    """Build a subquery that parses landed files into ``header`` and ``records`` field lists."""
    return rf"""(
        SELECT object_key, modified_at, coalesce(parsed[1], []) AS header, parsed[2:] AS records
        FROM (
            SELECT *, [
                [
                    CASE WHEN field LIKE '"%' THEN replace(field[2:-2], '""', '"') ELSE field END
                    FOR field IN regexp_extract_all(record || ',', '((?:"[^"]*")+|[^,]*),', 1)
                ]
                FOR record IN regexp_extract_all(
                    regexp_replace(content, '^\x{{FEFF}}', ''), '(?:"[^"]*"|[^"\r\n])+')
            ] AS parsed
            FROM landing_objects
            WHERE starts_with(object_key, '{prefix}') AND ends_with(object_key, '{suffix}')
        )
    )"""


def csv_records(prefix: str, suffix: str) -> str:
    """Build a subquery with one row per CSV record, including its ``record_no`` and ``fields``."""
    return f"""(
        SELECT object_key, modified_at, header,
               generate_subscripts(records, 1) AS record_no, unnest(records) AS fields
        FROM {csv_files(prefix, suffix)}
    )"""


def csv_rows(prefix: str, spec: TableSpec, extra_columns: Sequence[str] = ()) -> str:
    """Build a subquery for a table's landed CSV records, mapping fields to columns by header."""
    select_list = ", ".join(
        f"nullif(fields[list_position(header, '{name}')], '') AS {name}"
        for name in (*spec.columns, *extra_columns)
    )
    return f"(SELECT *, {select_list} FROM {csv_records(prefix, '/' + spec.file_name)})"


def valid_csv_rows(
    prefix: str, spec: TableSpec, extra_columns: Sequence[str] = ()
) -> str:
    """Build a subquery for the records of files with all required columns and no null keys."""
    return f"""(
        SELECT * FROM {csv_rows(prefix, spec, extra_columns)}
        WHERE list_has_all(header, {spec.columns})
        QUALIFY bool_and({spec.key} IS NOT NULL) OVER (PARTITION BY object_key)
    )"""
