"""An object store over a folder tree: files are addressed by key, and listed and moved on executors.

Spark's file sources collect the listing on the driver and hide names that start with '_' or '.'.
A landing zone has too many files for the driver, and an archive must include hidden files.
"""

from __future__ import annotations

import math
import time
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.runtime.folder import Folder
from cartload.runtime.frames import literal_frame
from cartload.runtime.scratch import materialize
from cartload.runtime.sizing import fits_one_task
from cartload.runtime.tasks import expand_rows, for_each_row
from cartload.sources.store_client import Entry, StoreClient

# A listing within these limits is kept in memory.
GLANCE_OBJECTS = 5000
_QUICK_LIST_TIMEOUT_SECONDS = 1
# Number of folder levels, such as shops and their drops, that are distributed across all cores.
_LISTING_FANOUT_DEPTH = 2

_Lister = Callable[[StoreClient, str], Iterable[Entry]]
ENTRY_COLUMNS = "object_key string, size_bytes bigint, written_us bigint"
_TASK_BYTES = 128 * 2**20
# Estimated cost of opening a file, in bytes that could be read in the same time.
_OPEN_COST_BYTES = 128 * 2**10


class FileSplits(NamedTuple):
    """File chunks: ``rows`` has each chunk's index (``piece``) and its file's total (``pieces``)."""

    rows: DataFrame
    tasks: int
    any_file_is_cut: bool


@dataclass(frozen=True)
class Listing:
    """A point-in-time listing of objects in one store.

    ``objects`` has ``object_key``, ``size_bytes``, ``modified_at`` (UTC) and ``written_us``, the
    file's mtime, which is used to detect overwrites. Readers propagate all of these columns to
    their output rows.
    """

    store: ObjectStore
    objects: DataFrame

    def where(self, condition: Column) -> Listing:
        return replace(self, objects=self.objects.where(condition))

    def named(self, file_name: str) -> Listing:
        """Filter to objects with exactly this file name, in any folder."""
        key = F.col("object_key")
        return self.where((key == file_name) | key.endswith(f"/{file_name}"))

    def pieces(self, piece_bytes: int) -> FileSplits:
        """Split files into chunks and repartition them according to the total read cost."""
        total_cost, max_size = self.objects.agg(
            F.sum(F.col("size_bytes") + _OPEN_COST_BYTES), F.max("size_bytes")
        ).first()
        num_cores = self.store.spark.sparkContext.defaultParallelism
        num_tasks = max(num_cores, math.ceil((total_cost or 0) / _TASK_BYTES))
        num_chunks = F.greatest(F.ceil(F.col("size_bytes") / piece_bytes), F.lit(1))
        chunks_df = (
            self.objects.withColumn("pieces", num_chunks)
            .withColumn("piece", F.explode(F.sequence(F.lit(0), F.col("pieces") - 1)))
            .repartition(num_tasks)
        )
        return FileSplits(
            chunks_df, num_tasks, any_file_is_cut=(max_size or 0) > piece_bytes
        )


class ObjectStore:
    """The files under ``location``, keyed by relative path.

    Args:
        upload_times: ``object_key`` and ``modified_at`` rows that override the files' mtimes.
            Copying a store resets the mtimes, so this lets a copy report the original times.
    """

    def __init__(
        self, spark: SparkSession, location: str, upload_times: DataFrame | None = None
    ):
        self.spark = spark
        self._root = Folder(spark, location)
        self.uri = self._root.uri
        self._upload_times = upload_times

    @property
    def client(self) -> StoreClient:
        return StoreClient(self.uri)

    def list(self, prefix: str = "") -> Listing:
        """List the objects whose key starts with ``prefix``.

        A single task tries a quick listing first. If it exceeds its limits, the folders are listed
        in parallel and the result is materialized. An empty folder is listed as a marker: a key
        with a trailing slash. A missing store raises an error, so that a mistyped path is not
        mistaken for an empty store.
        """
        if not self._root.exists():
            raise FileNotFoundError(self.uri)
        entries_df = literal_frame(self.spark, [Entry(prefix)], ENTRY_COLUMNS)
        quick_list_df = self._with_times(
            self._open_folders(entries_df, _try_quick_list)
        )
        arrow_table = quick_list_df.toArrow()
        if not arrow_table["size_bytes"].null_count:
            return Listing(
                self, self.spark.createDataFrame(arrow_table, quick_list_df.schema)
            )
        for _ in range(_LISTING_FANOUT_DEPTH):
            entries_df = self.spread(
                self._open_folders(entries_df, StoreClient.children)
            )
        entries_df = self._open_folders(entries_df, StoreClient.descendants)
        return Listing(self, materialize(self._with_times(entries_df)))

    def look_up(self, keys: DataFrame) -> Listing:
        """List the objects for a single-column DataFrame of keys, skipping missing objects."""
        keys_df = self.spread(keys.toDF("key"))
        entries_df = expand_rows(keys_df, self.client.entry, ["key"], ENTRY_COLUMNS)
        return Listing(self, materialize(self._with_times(entries_df.drop("key"))))

    def put(self, objects: DataFrame) -> None:
        """Write each row's ``content`` to its ``object_key``, encoding strings as UTF-8."""
        self._root.create()
        objects = objects.select("object_key", F.col("content").cast("binary"))
        for_each_row(
            self.spread(objects) if fits_one_task(objects) else objects,
            self.client.write,
        )

    def move(self, objects: DataFrame, target: ObjectStore) -> None:
        """Move listed objects to their ``destination_key`` in a store on the same file system.

        No data is lost: a file system renames the file, an object store copies it before deleting
        the source, and an existing destination is kept with a '.replaced-' suffix. Completed moves
        are skipped, so an interrupted call is safe to retry. An object that was re-uploaded since
        it was listed is treated as new and is not moved.
        """
        source, destination = self.client, target.client

        def move_object(
            key: str, size: int, written_us: int, destination_key: str
        ) -> None:
            source.move(Entry(key, size, written_us), destination, destination_key)

        moves_df = objects.select(
            "object_key", "size_bytes", "written_us", "destination_key"
        )
        for_each_row(self.spread(moves_df), move_object)

    def spread(self, objects: DataFrame) -> DataFrame:
        """Repartition by the first column across all cores to parallelize I/O-bound work."""
        return objects.repartition(
            self.spark.sparkContext.defaultParallelism, objects.columns[0]
        )

    def _open_folders(self, entries_df: DataFrame, lister: _Lister) -> DataFrame:
        """Replace each unlisted folder entry with the entries that ``lister`` returns for it."""
        client = self.client

        def expand_entry(*values) -> Iterator[tuple[Entry]]:
            entry = Entry(*values)
            entries = lister(client, entry.key) if entry.size is None else [entry]
            return ((item,) for item in entries)

        schema = f"entry struct<{ENTRY_COLUMNS}>"
        return expand_rows(entries_df, expand_entry, entries_df.columns, schema).select(
            "entry.*"
        )

    def _with_times(self, entries_df: DataFrame) -> DataFrame:
        modified_at = F.expr(
            "timestamp_ntz'1970-01-01' + written_us * INTERVAL 1 MICROSECOND"
        )
        if self._upload_times is not None:
            upload_times_df = self._upload_times.select("object_key", "modified_at")
            entries_df = entries_df.join(upload_times_df, "object_key", "left")
            modified_at = F.coalesce("modified_at", modified_at)
        return entries_df.withColumn("modified_at", modified_at)


def _try_quick_list(client: StoreClient, prefix: str) -> list[Entry]:
    """List all objects under the prefix, or return it unlisted if a count or time limit is hit."""
    deadline = time.monotonic() + _QUICK_LIST_TIMEOUT_SECONDS
    entries = []
    for entry in client.descendants(prefix):
        entries.append(entry)
        if len(entries) > GLANCE_OBJECTS or time.monotonic() > deadline:
            return [Entry(prefix)]
    return entries
