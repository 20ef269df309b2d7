"""Run SQL against the catalog tables and export the results as CSV."""

from collections.abc import Mapping, Sequence
from typing import Any

from pyspark.sql import DataFrame

from cartload.operators.integrity import build_validation_report
from cartload.runtime.threads import map_concurrently
from cartload.sources.catalog import Database
from cartload.sources.csv_export import CsvExports, read_csv
from cartload.sources.table import Table
from cartload.specs import SHOP_TABLES, TableSpec


def register_tables(
    database: Database, tables_location: str, specs: Sequence[TableSpec] = SHOP_TABLES
) -> None:
    """Register the current version of each table stored at ``<tables_location>/<name>``."""
    spark = database.spark

    def register(spec: TableSpec) -> None:
        database.register(spec.name, Table(spark, f"{tables_location}/{spec.name}"))

    map_concurrently(spark, register, specs)


def run_query(
    database: Database,
    query: str,
    output: str,
    parameters: Mapping[str, Any] | None = None,
) -> DataFrame:
    """Run a query, export its result under ``output`` alongside earlier ones, and read it back."""
    return _store(database, database.sql(query, parameters), output)


def preview_tables(
    database: Database, output: str, limit: int = 5
) -> dict[str, DataFrame]:
    """Export a few arbitrary rows of each table to ``<output>/<name>`` to verify it is queryable."""

    def preview(spec: TableSpec) -> tuple[str, DataFrame]:
        query = f"SELECT {', '.join(spec.columns)} FROM {spec.name} LIMIT {limit:d}"
        return spec.name, run_query(database, query, f"{output}/{spec.name}")

    return dict(map_concurrently(database.spark, preview, SHOP_TABLES))


def validate_tables(
    database: Database, output: str, minimum_rows: Mapping[str, int] | None = None
) -> DataFrame:
    """Check keys, nulls and record counts of the catalog tables, and export the report."""
    tables = {spec.name: database.table(spec.name) for spec in SHOP_TABLES}
    return _store(
        database, build_validation_report(SHOP_TABLES, tables, minimum_rows), output
    )


def _store(database: Database, result_df: DataFrame, output: str) -> DataFrame:
    folder = CsvExports(database.spark, output).write(result_df, lossless=True)
    return read_csv(database.spark, folder, result_df.schema)
