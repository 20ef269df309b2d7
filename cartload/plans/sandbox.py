"""An isolated workspace that stages a recorded dataset in the layout the jobs expect."""

import shutil
import uuid
from collections.abc import Iterator
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.jobs.intake import Zones
from cartload.jobs.reports import register_tables
from cartload.runtime.frames import literal_frame
from cartload.runtime.scratch import scratch_location
from cartload.runtime.tasks import for_each_row
from cartload.runtime.threads import map_concurrently
from cartload.sources.catalog import Database
from cartload.sources.csv_export import write_csv
from cartload.sources.dataset import Dataset
from cartload.sources.deliveries import write_deliveries
from cartload.sources.object_store import Listing, ObjectStore
from cartload.sources.table import Table
from cartload.sources.workbooks import Workbooks
from cartload.specs import SHOP_TABLES, TableSpec

RAW_PREFIX = "raw-data/"
ARCHIVE_PREFIX = "archive/"


class Sandbox(Dataset):
    """A dataset with its own scratch storage. Staging changes only the format of the data."""

    def __init__(self, spark: SparkSession, data_dir: str):
        super().__init__(spark, data_dir)
        self._root = scratch_location(spark)
        self.database_name = f"sandbox_{uuid.uuid4().hex}"
        self.zones = Zones(*map(self.location, ("raw", "tables", "results", "archive")))

    def location(self, name: str) -> str:
        return f"{self._root}/{name}"

    def target(self, name: str) -> Table:
        """Return a handle to a sandbox table, which may not exist yet."""
        return Table(self.spark, f"{self.zones.tables}/{name}")

    def deliver(self, spec: TableSpec) -> str:
        """Write a table's raw rows as CSV, one folder per delivery, and return the location."""
        location = f"{self.zones.raw}/{spec.name}"
        write_deliveries(self.raw(spec), location)
        return location

    def upload_in_turn(self) -> Iterator[tuple[int, datetime]]:
        """Upload deliveries in arrival order, yielding each delivery's ID and landing time.

        Each of the three tables has a fixed file name, so an upload overwrites the previous file.
        Tables with no rows in a delivery are skipped.
        """
        parts_store = ObjectStore(self.spark, self.location("parts"))
        raw_store = ObjectStore(self.spark, self.zones.raw)
        source_client = parts_store.client
        target_client = raw_store.client

        def write_parts(spec: TableSpec) -> None:
            write_csv(
                self.raw(spec),
                f"{parts_store.uri}/{spec.name}",
                ["delivery_id"],
                header=False,
            )

        def upload(file_name: str, header: str, folder: str) -> None:
            if part_files := list(source_client.children(f"{folder}/part-")):
                with target_client.create(file_name) as output_file:
                    output_file.write(f"{header}\n".encode())
                    for key, size, _ in part_files:
                        with source_client.open(key, size) as part_file:
                            shutil.copyfileobj(part_file, output_file)

        map_concurrently(self.spark, write_parts, SHOP_TABLES)
        deliveries = (
            self.table("deliveries").select("landed_at", "delivery_id").collect()
        )
        for landed_at, delivery_id in sorted(deliveries):
            files = [
                (
                    s.file_name,
                    ",".join([*s.columns, "line_no"]),
                    f"{s.name}/delivery_id={delivery_id}",
                )
                for s in SHOP_TABLES
            ]
            schema = "file_name string, header string, folder string"
            for_each_row(literal_frame(self.spark, files, schema), upload)
            yield delivery_id, landed_at

    def store(self, spec: TableSpec) -> Table:
        """Write a partitioned table in its initial state, before the first delivery."""
        table = self.target(spec.name)
        table.overwrite(self.curated(spec), spec.partition_by)
        return table

    def catalog(self) -> Database:
        """Write the three tables and register them in a dedicated database."""
        database = Database(self.spark, self.database_name, self.zones.tables)
        map_concurrently(self.spark, self.store, SHOP_TABLES)
        register_tables(database, self.zones.tables)
        return database

    def catalog_in_place(self) -> Database:
        """Register the three curated tables in place, for queries that do not need a copy."""
        database = Database(self.spark, self.database_name, self.zones.tables)
        for spec in SHOP_TABLES:
            database.register_parquet(
                spec.name, self.path(f"curated_{spec.name}"), spec.schema
            )
        return database

    def object_store(self) -> ObjectStore:
        """Write the landing zone and archive files, and return their object store."""
        return self._put("store", self.table("landing_objects"))

    def landed_files(self) -> Listing:
        """Stage the landing zone and list its files."""
        return self.object_store().list(RAW_PREFIX)

    def workbooks(self, spec: TableSpec | None = None) -> Workbooks:
        """Write and open the workbooks for one table, or for all tables if ``spec`` is omitted."""
        files_df = self.table("workbooks")
        if spec:
            files_df = files_df.where(F.col("table_name") == spec.name)
        files_df = files_df.withColumnsRenamed(
            {"file_name": "object_key", "uploaded_at": "modified_at"}
        )
        return Workbooks(self._put("workbooks", files_df).list())

    def _put(self, name: str, objects_df: DataFrame) -> ObjectStore:
        store = ObjectStore(self.spark, self.location(name), upload_times=objects_df)
        store.put(objects_df)
        return store
