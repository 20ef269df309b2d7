"""A versioned, partitioned Parquet table that stays readable during overwrites.

Spark's overwrite mode deletes a table before it writes the new one, so a failure loses both. Here
every write goes to a new directory, and a small version manifest, committed last, lists the
partition directories that make up the table::

    <location>/data/write_id=<id>/date=2025-04-01/part-*.parquet
    <location>/_versions/00000001.json

Nothing is deleted, so earlier versions stay readable. A table supports one writer at a time.
Columns prefixed with '_' hold internal writer metadata and are hidden from readers.
"""

from __future__ import annotations

import copy
import json
import uuid
from bisect import bisect_right
from collections import Counter
from collections.abc import Callable, Collection, Mapping
from dataclasses import dataclass, field, replace
from datetime import date, datetime
from urllib.parse import unquote

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from cartload.errors import SchemaMismatchError, TableNotFoundError, WriteConflictError
from cartload.functions.values import empty_to_null
from cartload.operators.gates import require_columns
from cartload.runtime.clock import utc
from cartload.runtime.folder import Folder
from cartload.runtime.frames import empty_frame, union_by_name
from cartload.runtime.sizing import fits_one_task

# A partition is identified by its value as a string. Null and the empty string both map to None,
# which is also the only partition of an unpartitioned table.
Partition = str | None
VersionProperties = Mapping[str, int | str]

NULL_PARTITION_NAME = "__HIVE_DEFAULT_PARTITION__"
# Each append adds a directory to a partition; at this threshold they are compacted into one.
_MAX_FOLDERS_PER_PARTITION = 32

# Input strings are not always valid directory names. Values that do not match this pattern are
# hashed for the directory name, and the original is stored in a column of the data files.
_SAFE_PARTITION_VALUE_PATTERN = r"\A(?!__)[ -~]{1,64}\z"
_HASHED_PREFIX = "__hashed_"
_UNHASHED_COLUMN = "_partition_value"
_UNHASHED_SCHEMA = StructType().add(_UNHASHED_COLUMN, "string")
_FILE_METADATA_SCHEMA = StructType().add(
    "_metadata", StructType().add("file_path", "string").add("row_index", "long")
)


@dataclass(frozen=True)
class Version:
    """A committed snapshot of a table.

    Attributes:
        folders: Maps each data directory, relative to ``data``, to its partition value.
        notes: Writer-defined properties, such as the last micro-batch applied.
            They are committed atomically with the data.
        written_at: The commit timestamp, in UTC.
    """

    number: int
    schema: StructType
    partition_by: str | None
    folders: Mapping[str, Partition] = field(default_factory=dict)
    notes: VersionProperties = field(default_factory=dict)
    written_at: datetime = datetime.min

    @property
    def visible_schema(self) -> StructType:
        return StructType(
            [column for column in self.schema if not column.name.startswith("_")]
        )

    def partition(self) -> Column:
        """Return an expression for a row's partition value."""
        if self.partition_by is None:
            return F.lit(None).cast("string")
        return empty_to_null(F.col(self.partition_by).cast("string"))

    def holds(self, partitions: Collection[Partition]) -> Column:
        """Return a predicate that matches rows in the given partitions."""
        is_in_partitions = self.partition().isin(
            [value for value in partitions if value is not None]
        )
        return F.when(self.partition().isNull(), None in partitions).otherwise(
            is_in_partitions
        )

    def partitions_changed_since(self, earlier: Version) -> set[Partition]:
        """Return the partitions added, rewritten or emptied since the earlier version."""
        return {
            partition for _, partition in self.folders.items() ^ earlier.folders.items()
        }


class Table:
    """A handle to the table at ``location``, which may not exist yet.

    Commits made through this object are timestamped with ``run_time``, by default the current time.
    """

    def __init__(
        self, spark: SparkSession, location: str, run_time: datetime | None = None
    ):
        self.spark = spark
        self._run_time = run_time
        self._checks: tuple[Callable[[], None], ...] = ()
        self._versions = Folder(spark, f"{location}/_versions")
        self.location = self._versions.uri.removesuffix("/_versions")
        self.data_location = f"{self.location}/data"

    def guarded(self, check: Callable[[], None]) -> Table:
        """Return a handle that runs ``check`` before each commit and aborts if it raises."""
        guarded_table = copy.copy(self)
        guarded_table._checks = (*self._checks, check)
        return guarded_table

    def exists(self) -> bool:
        return self._last_number() > 0

    def version(self, number: int | None = None) -> Version:
        """Load a version by its 1-based number, or the current version by default."""
        number = self._last_number() if number is None else number
        if not self._versions.has(_version_file_name(number)):
            description = f"version {number} of a table" if number else "table"
            raise TableNotFoundError(f"There is no {description} at {self.location}")
        manifest = json.loads(self._versions.read(_version_file_name(number)))
        manifest["schema"] = StructType.fromJson(manifest["schema"])
        manifest["written_at"] = datetime.fromisoformat(
            manifest.get("written_at", "0001-01-01")
        )
        return Version(**manifest)

    def version_at(self, timestamp: datetime) -> Version:
        """Return the version as of ``timestamp``. Naive timestamps are treated as UTC."""
        numbers = range(1, self._last_number() + 1)
        if number := bisect_right(
            numbers, utc(timestamp), key=lambda n: self.version(n).written_at
        ):
            return self.version(number)
        raise TableNotFoundError(
            f"There was no table at {self.location} on {timestamp}"
        )

    def read(
        self,
        version: Version | None = None,
        partitions: Collection[Partition] | None = None,
    ) -> DataFrame:
        """Read a version, by default the current one, with its declared column types.

        Filtering on the partition column enables partition pruning. Passing ``partitions``
        also avoids listing the files of the other partitions.
        """
        version = version or self.version()
        return self._read(version, partitions, version.visible_schema.names)

    def read_whole(
        self, version: Version, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Like ``read``, but include the hidden columns, for rows that will be written back."""
        return self._read(version, partitions, version.schema.names)

    def read_located(
        self, version: Version, partitions: Collection[Partition] | None = None
    ) -> DataFrame:
        """Like ``read_whole``, but add each row's ``_file`` and 0-based ``_index`` in that file."""
        file_path = F.col("_metadata.file_path")
        row_index = F.col("_metadata.row_index")
        columns = [
            *version.schema.names,
            file_path.alias("_file"),
            row_index.alias("_index"),
        ]
        return self._read(version, partitions, columns)

    def read_dates(self, first: date, last: date) -> DataFrame:
        """Read an inclusive range of date partitions without listing files outside it."""
        version = self.version()
        days = {
            day
            for day in version.folders.values()
            if day and str(first) <= day <= str(last)
        }
        in_range = F.col(version.partition_by).try_cast("date").between(first, last)
        return self.read(version, days).where(in_range)

    def overwrite(
        self,
        rows: DataFrame,
        partition_by: str | None = None,
        sort_by: str | None = None,
        notes: VersionProperties | None = None,
    ) -> Version:
        """Create or replace the whole table, including its schema and partitioning.

        With ``sort_by``, each partition's files hold sorted, non-overlapping ranges.
        """
        number = self._last_number() + 1
        schema = _merge_schemas(StructType(), rows.schema)
        folders = self._write(rows, partition_by, sort_by)
        return self._publish(
            Version(number, schema, partition_by, folders, notes or {})
        )

    def create_if_missing(
        self, schema: StructType, partition_by: str | None = None
    ) -> Version:
        """Create an empty table if none exists, and return the current version."""
        if self.exists():
            return self.version()
        return self._publish(
            Version(1, _merge_schemas(StructType(), schema), partition_by)
        )

    def add_columns(
        self, schema: StructType, notes: VersionProperties | None = None
    ) -> Version:
        """Add the columns of ``schema`` that the table lacks. They are null in existing rows."""
        base = self.version()
        notes = {**base.notes, **(notes or {})}
        updated = replace(base, schema=_merge_schemas(base.schema, schema), notes=notes)
        return (
            base
            if updated == base
            else self._publish(replace(updated, number=base.number + 1))
        )

    def replace_partitions(
        self,
        base: Version,
        partitions: Collection[Partition],
        rows: DataFrame,
        notes: VersionProperties | None = None,
        rows_per_file: int = 0,
    ) -> Version:
        """Commit a version that drops ``partitions`` from ``base`` and adds ``rows``.

        Other partitions keep their files. New columns in ``rows`` are added to the schema and
        read as null from older files. Fails if ``base`` is no longer the current version.

        With ``rows_per_file``, the caller's DataFrame partitioning is preserved and each file
        holds at most that many rows.
        """
        actual_types = dict(rows.dtypes)
        expected_types = {
            column.name: column.dataType.simpleString()
            for column in base.visible_schema
        }
        if mismatched := [
            name
            for name, dtype in expected_types.items()
            if actual_types.get(name) != dtype
        ]:
            raise SchemaMismatchError(
                f"Columns absent or of another type: {mismatched}"
            )
        retained_folders = {
            folder: value
            for folder, value in base.folders.items()
            if value not in partitions
        }
        return self._publish(
            Version(
                number=base.number + 1,
                schema=_merge_schemas(base.schema, rows.schema),
                partition_by=base.partition_by,
                folders=retained_folders
                | self._write(rows, base.partition_by, rows_per_file=rows_per_file),
                notes={**base.notes, **(notes or {})},
            )
        )

    def append(
        self, rows: DataFrame, notes: VersionProperties | None = None, tidy: bool = True
    ) -> Version:
        """Append rows. With ``tidy``, also compact partitions that have too many directories."""
        base = self.version()
        folder_counts = Counter(base.folders.values() if tidy else ())
        partitions_to_compact = {
            value
            for value, n in folder_counts.items()
            if n >= _MAX_FOLDERS_PER_PARTITION
        }
        require_columns(rows, base.visible_schema.names)
        combined_df = union_by_name(
            [self.read_whole(base, partitions_to_compact), rows]
        )
        return self.replace_partitions(base, partitions_to_compact, combined_df, notes)

    def unused_folders(self, keep_versions: int = 1) -> list[str]:
        """List data directories referenced only by versions before the latest ``keep_versions``.

        The library never deletes them; use this list for external storage cleanup.
        """
        versions = [self.version(number + 1) for number in range(self._last_number())]
        retention_start = max(len(versions) - max(keep_versions, 1), 0)
        old_folders = {
            folder
            for version in versions[:retention_start]
            for folder in version.folders
        }
        live_folders = {
            folder
            for version in versions[retention_start:]
            for folder in version.folders
        }
        return [
            f"{self.data_location}/{folder}"
            for folder in sorted(old_folders - live_folders)
        ]

    def _last_number(self) -> int:
        return self._versions.last_number(_version_file_name)

    def _read(
        self, version: Version, partitions: Collection[Partition] | None, columns: list
    ) -> DataFrame:
        folders = [
            folder
            for folder, partition in version.folders.items()
            if partitions is None or partition in partitions
        ]
        # Scan hashed partitions separately, as restoring their values prevents partition pruning.
        scans = []
        if plain_folders := [folder for folder in folders if not _is_hashed(folder)]:
            scans.append(self._scan(plain_folders, version.schema))
        if hashed_folders := [folder for folder in folders if _is_hashed(folder)]:
            scan = self._scan(
                hashed_folders, _merge_schemas(version.schema, _UNHASHED_SCHEMA)
            )
            scans.append(scan.withColumn(version.partition_by, F.col(_UNHASHED_COLUMN)))
        scans = scans or [
            empty_frame(
                self.spark, _merge_schemas(version.schema, _FILE_METADATA_SCHEMA)
            )
        ]
        return union_by_name(scan.select(columns) for scan in scans)

    def _scan(self, folders: Collection[str], schema: StructType | str) -> DataFrame:
        reader = self.spark.read.schema(schema).option("basePath", self.data_location)
        return reader.parquet(*(f"{self.data_location}/{folder}" for folder in folders))

    def _write(
        self,
        rows: DataFrame,
        partition_by: str | None,
        sort_by: str | None = None,
        rows_per_file: int = 0,
    ) -> dict[str, Partition]:
        """Write the rows under a new write ID and return each new directory's partition value."""
        write_dir = f"write_id=w{uuid.uuid4().hex}"
        location = f"{self.data_location}/{write_dir}"
        if partition_by and rows.schema[partition_by].dataType == StringType():
            rows = _with_safe_folder_names(rows, partition_by)
        if rows_per_file:
            writer = rows.write.option("maxRecordsPerFile", rows_per_file)
        else:
            writer = _distribute_for_write(rows, partition_by, sort_by).write
        writer.parquet(location, partitionBy=partition_by)
        if partition_by is None:
            return {write_dir: None}
        folders = {
            f"{write_dir}/{name}": unquote(name.partition("=")[2])
            for name in Folder(self.spark, location).names()
            if "=" in name
        }
        original_values = {NULL_PARTITION_NAME: None}
        if hashed_folders := [folder for folder in folders if _is_hashed(folder)]:
            mapping_df = self._scan(
                hashed_folders, f"{_UNHASHED_COLUMN} string, {partition_by} string"
            )
            original_values.update(
                mapping_df.select(partition_by, _UNHASHED_COLUMN).distinct().collect()
            )
        return {
            folder: original_values.get(value, value)
            for folder, value in folders.items()
        }

    def _publish(self, version: Version) -> Version:
        for check in self._checks:
            check()
        version = replace(version, written_at=utc(self._run_time))
        manifest = vars(version) | {
            "schema": version.schema.jsonValue(),
            "written_at": version.written_at.isoformat(),
        }
        try:
            self._versions.publish(
                _version_file_name(version.number), json.dumps(manifest, indent=1)
            )
        except FileExistsError as exc:
            raise WriteConflictError(
                f"{self.location} was changed by another writer"
            ) from exc
        return version


def _version_file_name(number: int) -> str:
    return f"{number:08d}.json"


def _merge_schemas(schema: StructType, incoming_schema: StructType) -> StructType:
    """Return ``schema`` with the new columns of ``incoming_schema`` appended as nullable."""
    new_columns = [
        column
        for column in incoming_schema.toNullable()
        if column.name not in schema.names
    ]
    return StructType(
        [
            *schema,
            *(StructField(column.name, column.dataType) for column in new_columns),
        ]
    )


def _is_hashed(folder: str) -> bool:
    return f"={_HASHED_PREFIX}" in folder


def _with_safe_folder_names(rows: DataFrame, partition_by: str) -> DataFrame:
    value = empty_to_null(partition_by)
    is_unsafe = ~value.rlike(_SAFE_PARTITION_VALUE_PATTERN)
    folder_name = F.when(
        is_unsafe, F.concat(F.lit(_HASHED_PREFIX), F.sha2(value, 256))
    ).otherwise(value)
    return rows.withColumns(
        {partition_by: folder_name, _UNHASHED_COLUMN: F.when(is_unsafe, value)}
    )


def _distribute_for_write(
    rows: DataFrame, partition_by: str | None, sort_by: str | None
) -> DataFrame:
    """Repartition so that small partitions get few files and large ones are written in parallel."""
    if sort_by:
        sort_columns = [name for name in (partition_by, sort_by) if name]
        return rows.repartitionByRange(*sort_columns).sortWithinPartitions(
            *sort_columns
        )
    if fits_one_task(rows):
        # Rebalancing would leave a single task writing all the files sequentially.
        parallelism = rows.sparkSession.sparkContext.defaultParallelism
        return (
            rows.repartition(parallelism, partition_by)
            if partition_by
            else rows.coalesce(parallelism)
        )
    return rows.hint("rebalance", partition_by) if partition_by else rows
