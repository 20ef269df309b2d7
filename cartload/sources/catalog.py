"""Register stored tables in the catalog and run SQL against them."""

import uuid
from collections.abc import Callable, Iterator, Mapping, Sequence
from functools import cached_property
from typing import Any, NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartload.functions.values import quoted
from cartload.runtime.folder import Folder
from cartload.runtime.frames import literal_frame
from cartload.sources.table import NULL_PARTITION_NAME, Table, Version

# Metastores slow down or fail when one statement adds too many partitions.
_PARTITIONS_PER_STATEMENT = 500
# Table property keys: the source table, and the versions whose partitions may be registered.
_SOURCE = "cartload.source"
_VERSIONS = "cartload.versions"


class _Layout(NamedTuple):
    """An external table definition. ``partitions`` maps each SQL partition spec to its location."""

    schema: StructType
    location: str
    partition_by: Sequence[str] = ()
    partitions: Mapping[str, str] = {}

    def extends(self, previous: "_Layout") -> bool:
        preserves_columns = (
            self.schema.fields[: len(previous.schema)] == previous.schema.fields
        )
        return preserves_columns and self.partition_by == previous.partition_by


class Database:
    """A database in the session's catalog, created under ``location`` if it does not exist."""

    def __init__(self, spark: SparkSession, name: str, location: str):
        self.spark = spark
        self.name = name
        # Use a dedicated directory, since dropping a database deletes everything in its location.
        location_sql = _sql_literal(Folder(spark, f"{location}/_database").uri)
        spark.sql(
            f"CREATE DATABASE IF NOT EXISTS {quoted(name)} LOCATION {location_sql}"
        )

    def register(self, name: str, table: Table) -> None:
        """Register the table's current version as ``name``, syncing its schema and partitions.

        No data is written, and an existing entry stays queryable while its changed partitions are
        altered. The catalog allows one location per partition and reserves one value for null. A
        table that violates either constraint is permanently exposed as a view over a backing table
        with one partition per folder.
        """
        version = table.version()
        backing_name = f"{name}__folders"
        values = list(version.folders.values())
        is_view = self._kind(name) == "VIEW" and self._kind(backing_name)
        if (
            len(set(values)) == len(values)
            and NULL_PARTITION_NAME not in values
            and not is_view
        ):
            self._synchronise(name, table, version, _layout_by_partition)
            return
        self._synchronise(backing_name, table, version, _layout_by_folder)
        if not is_view and self._is_external(name):
            self.spark.sql(f"DROP TABLE {self._qualified(name)}")
        view_query = (
            f"SELECT {_view_columns(version)} FROM {self._qualified(backing_name)}"
        )
        command = "ALTER" if is_view else "CREATE"
        self._run(name, [f"{command} VIEW {self._qualified(name)} AS {view_query}"])

    def register_parquet(self, name: str, location: str, schema: StructType) -> None:
        """Register externally managed, unpartitioned Parquet data as ``name``."""
        self._replace_entry(
            name, _Layout(schema, Folder(self.spark, location).uri), {_SOURCE: ""}
        )

    def table(self, name: str) -> DataFrame:
        return self.spark.table(self._qualified(name))

    def sql(self, query: str, parameters: Mapping[str, Any] | None = None) -> DataFrame:
        """Run SQL, resolving unqualified table names against this database.

        The query is isolated from the caller's current database and temporary views.
        """
        return self._sql_session.sql(query, args=dict(parameters or {}))

    def describe(self, name: str) -> DataFrame:
        """Return a table's columns and types as reported by the catalog."""
        columns = self.spark.catalog.listColumns(self._qualified(name))
        return literal_frame(
            self.spark,
            [
                (name, column.name, column.dataType, column.isPartition)
                for column in columns
            ],
            "table_name string, column_name string, data_type string, is_partition boolean",
        )

    def partition_sizes(self, name: str, partition_by: str) -> DataFrame:
        """Return the row count of each partition, queried through the catalog."""
        row_counts = (
            self.table(name).groupBy(partition_by).agg(F.count("*").alias("row_count"))
        )
        return row_counts.select(
            F.lit(name).alias("table_name"),
            F.lit(partition_by).alias("partition_column"),
            F.col(partition_by).cast("string").alias("partition_value"),
            "row_count",
        )

    def _synchronise(
        self,
        name: str,
        table: Table,
        version: Version,
        build_layout: Callable[..., _Layout],
    ) -> None:
        full_name = self._qualified(name)
        target = build_layout(table, version)
        source_id = f"{table.location} of {table.version(1).written_at}"
        final_props = {_SOURCE: source_id, _VERSIONS: str(version.number)}
        props_df = (
            self.spark.sql(f"SHOW TBLPROPERTIES {full_name}")
            if self._is_external(name)
            else None
        )
        current_props = dict(props_df.collect()) if props_df else {}
        if final_props.items() <= current_props.items():
            return
        version_numbers = (
            current_props[_VERSIONS].split()
            if current_props.get(_SOURCE) == source_id
            else []
        )
        existing = [
            build_layout(table, table.version(int(number)))
            for number in version_numbers
        ]
        if not existing or not all(map(target.extends, existing)):
            self._replace_entry(name, target, final_props)
            return
        # Record the pending version first so the next registration can clean up a partial sync.
        pending_props = {_VERSIONS: f"{current_props[_VERSIONS]} {version.number}"}
        changes = _alter_table_clauses(self.table(name).columns, existing, target)
        clauses = [
            f"SET {_tblproperties_clause(pending_props)}",
            *changes,
            f"SET {_tblproperties_clause(final_props)}",
        ]
        self._run(name, [f"ALTER TABLE {full_name} {clause}" for clause in clauses])

    def _replace_entry(
        self, name: str, layout: _Layout, properties: Mapping[str, str]
    ) -> None:
        """Build a staging table and rename it into place, so readers never see a partial table."""
        full_name = self._qualified(name)
        staging_name = self._qualified(f"draft_{uuid.uuid4().hex}")
        create_sql = (
            f"CREATE TABLE {staging_name} ({layout.schema.toDDL()}) USING parquet"
        )
        if layout.partition_by:
            create_sql += (
                f" PARTITIONED BY ({', '.join(map(quoted, layout.partition_by))})"
            )
        statements = [
            f"{create_sql} LOCATION {_sql_literal(layout.location)} {_tblproperties_clause(properties)}"
        ]
        statements += (
            f"ALTER TABLE {staging_name} {clause}"
            for clause in _add_partition_clauses(layout.partitions)
        )
        if self._is_external(name):
            statements.append(f"DROP TABLE {full_name}")
        self._run(
            name, [*statements, f"ALTER TABLE {staging_name} RENAME TO {full_name}"]
        )

    def _run(self, name: str, statements: Sequence[str]) -> None:
        for statement in statements:
            self.spark.sql(statement)
        if "_sql_session" in vars(self):
            self._sql_session.catalog.refreshTable(self._qualified(name))

    def _kind(self, name: str) -> str | None:
        catalog = self.spark.catalog
        full_name = self._qualified(name)
        return (
            catalog.getTable(full_name).tableType
            if catalog.tableExists(full_name)
            else None
        )

    def _is_external(self, name: str) -> bool:
        """Return whether ``name`` exists as an external table.

        Raises ValueError for other table types, since dropping a managed table deletes its data.
        """
        if (table_type := self._kind(name)) not in (None, "EXTERNAL"):
            raise ValueError(f"{self.name}.{name} exists and is not an external table")
        return table_type is not None

    @cached_property
    def _sql_session(self) -> SparkSession:
        session = self.spark.newSession()
        for key, value in self.spark.conf.getAll.items() - session.conf.getAll.items():
            if session.conf.isModifiable(key):
                session.conf.set(key, value)
        session.catalog.setCurrentDatabase(quoted(self.name))
        return session

    def _qualified(self, name: str) -> str:
        return f"{quoted(self.name)}.{quoted(name)}"


def _layout_by_partition(table: Table, version: Version) -> _Layout:
    paths = {
        value: f"{table.data_location}/{folder}"
        for folder, value in version.folders.items()
    }
    if version.partition_by is None:
        return _Layout(
            version.visible_schema, paths.get(None, f"{table.location}/_empty")
        )
    column = quoted(version.partition_by)
    partitions = {
        f"{column} = {_sql_literal(value)}": path for value, path in paths.items()
    }
    return _Layout(
        version.visible_schema, table.location, [version.partition_by], partitions
    )


def _layout_by_folder(table: Table, version: Version) -> _Layout:
    """Build a layout with one partition per folder.

    ``_reserved`` flags partitions whose value the catalog would interpret as null.
    """
    partition_cols = ["_folder", "_reserved", *filter(None, [version.partition_by])]
    partitions = {}
    for folder, value in version.folders.items():
        values = (
            folder.partition("/")[0],
            str(value == NULL_PARTITION_NAME).lower(),
            value,
        )
        spec = ", ".join(
            f"{quoted(name)} = {_sql_literal(text)}"
            for name, text in zip(partition_cols, values)
        )
        partitions[spec] = f"{table.data_location}/{folder}"
    internal_fields = StructType().add("_folder", "string").add("_reserved", "boolean")
    return _Layout(
        StructType([*internal_fields, *version.visible_schema]),
        table.location,
        partition_cols,
        partitions,
    )


def _view_columns(version: Version) -> str:
    columns = {name: quoted(name) for name in version.visible_schema.names}
    if NULL_PARTITION_NAME in version.folders.values():
        name = columns[version.partition_by]
        partition_expr = f"if(_reserved, {_sql_literal(NULL_PARTITION_NAME)}, {name})"
        columns[version.partition_by] = f"{partition_expr} AS {name}"
    return ", ".join(columns.values())


def _alter_table_clauses(
    columns: Sequence[str], existing: Sequence[_Layout], target: _Layout
) -> Iterator[str]:
    """Yield the ALTER TABLE clauses that migrate a table to the ``target`` layout.

    The table may contain partitions from any of the ``existing`` layouts.
    """
    if new_columns := [
        column for column in target.schema if column.name not in columns
    ]:
        yield f"ADD COLUMNS ({StructType(new_columns).toDDL()})"
    if any(layout.location != target.location for layout in existing):
        yield f"SET LOCATION {_sql_literal(target.location)}"
    known_specs = {spec for layout in existing for spec in layout.partitions}
    changed_partitions = {
        spec: path
        for spec, path in target.partitions.items()
        if any(layout.partitions.get(spec) != path for layout in existing)
    }
    yield from _add_partition_clauses(changed_partitions)
    for spec in changed_partitions.keys() & known_specs:
        yield f"PARTITION ({spec}) SET LOCATION {_sql_literal(changed_partitions[spec])}"
    stale_partitions = [
        f"PARTITION ({spec})" for spec in known_specs - target.partitions.keys()
    ]
    yield from (
        f"DROP IF EXISTS {', '.join(batch)}"
        for batch in _batch_clauses(stale_partitions)
    )


def _add_partition_clauses(partitions: Mapping[str, str]) -> Iterator[str]:
    clauses = [
        f"PARTITION ({spec}) LOCATION {_sql_literal(path)}"
        for spec, path in partitions.items()
    ]
    return (f"ADD IF NOT EXISTS {' '.join(batch)}" for batch in _batch_clauses(clauses))


def _batch_clauses(clauses: Sequence[str]) -> Iterator[Sequence[str]]:
    starts = range(0, len(clauses), _PARTITIONS_PER_STATEMENT)
    return (clauses[start : start + _PARTITIONS_PER_STATEMENT] for start in starts)


def _tblproperties_clause(properties: Mapping[str, str]) -> str:
    pairs = (
        f"{_sql_literal(name)} = {_sql_literal(value)}"
        for name, value in properties.items()
    )
    return f"TBLPROPERTIES ({', '.join(pairs)})"


def _sql_literal(value: str | None) -> str:
    """Return a SQL literal. Also escapes '$' so Spark does not substitute ``${...}`` in data."""
    if value is None:
        return "NULL"
    return (
        "'"
        + value.replace("\\", "\\\\").replace("'", "\\'").replace("$", "\\u0024")
        + "'"
    )
