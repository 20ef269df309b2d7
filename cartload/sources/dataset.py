"""A recorded dataset of the shop's initial curated data and raw inputs, stored as Parquet tables.

Each table is a file or folder ``<name>.parquet`` in the dataset's folder.
"""

from pyspark.sql import DataFrame, SparkSession

from cartload.specs import SHOP_TABLES, TableSpec


def delivered_schema(spec: TableSpec) -> str:
    """Return the raw DDL schema: the table's columns as strings, ``delivery_id``, ``line_no``."""
    string_columns = [f"{name} string" for name in spec.columns]
    return ", ".join([*string_columns, "delivery_id bigint", "line_no bigint"])


def _stored_schema(spec: TableSpec) -> str:
    return ", ".join(
        f"{field.name} {field.dataType.simpleString()}" for field in spec.schema
    )


SCHEMAS = {
    **{f"raw_{spec.name}": delivered_schema(spec) for spec in SHOP_TABLES},
    **{f"curated_{spec.name}": _stored_schema(spec) for spec in SHOP_TABLES},
    "deliveries": "delivery_id bigint, landed_at timestamp_ntz",
    "export_log": "page_id bigint, delivery_id bigint, table_name string, declared_rows bigint",
    "landing_objects": "object_key string, modified_at timestamp_ntz, content string",
    "upload_events": (
        "event_id bigint, event_time timestamp_ntz, event_name string, object_key string"
    ),
    "workbooks": "file_name string, table_name string, uploaded_at timestamp_ntz, content binary",
}


class Dataset:
    """Reads the tables in ``folder`` with their declared schemas."""

    def __init__(self, spark: SparkSession, folder: str):
        self.spark = spark
        self.folder = str(folder).rstrip("/")

    def path(self, name: str) -> str:
        return f"{self.folder}/{name}.parquet"

    def table(self, name: str) -> DataFrame:
        return self.spark.read.schema(SCHEMAS[name]).parquet(self.path(name))

    def raw(self, spec: TableSpec) -> DataFrame:
        """Read a table's delivered rows as strings, with ``delivery_id`` and ``line_no``."""
        return self.table(f"raw_{spec.name}")

    def curated(self, spec: TableSpec) -> DataFrame:
        """Read the typed snapshot of a table from before the first delivery."""
        return self.table(f"curated_{spec.name}")

    def stream(self, name: str) -> DataFrame:
        """Read a table as a stream that picks up files added to its folder."""
        reader = self.spark.readStream.schema(SCHEMAS[name])
        # A plain path must be a folder, whereas a glob pattern can also match a single file.
        return reader.parquet(f"{self.folder}/{{{name}.parquet}}")
