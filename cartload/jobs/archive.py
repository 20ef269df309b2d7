"""Move processed raw files into an archive folder named after the run."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from cartload.errors import RunInProgressError
from cartload.functions.object_keys import strip_prefix
from cartload.runtime.clock import utc
from cartload.runtime.folder import Folder
from cartload.runtime.frames import empty_frame
from cartload.sources.object_store import ObjectStore
from cartload.sources.table import Table


def format_run_timestamp(run_time: datetime | None = None) -> str:
    """Format ``run_time`` (default: now) in UTC as a run ID. Naive datetimes are treated as UTC."""
    return f"{utc(run_time):%Y-%m-%d_%H-%M-%S}"


class Archive:
    """A resumable archive at ``location`` for the files under a store's ``source_prefix``.

    A run has two phases: ``plan`` writes the manifest and ``finish`` moves the files. The manifest
    acts as a checkpoint, recording that processing is complete and only the moves remain. After an
    interruption, the next run completes exactly those moves and ignores files that landed since.
    Each ``job`` has its own run journal, so several jobs can share an archive.
    """

    def __init__(
        self, job: str, source: ObjectStore, location: str, source_prefix: str = ""
    ):
        self._spark = source.spark
        self._source = source
        self._source_prefix = source_prefix
        self._target = ObjectStore(self._spark, location)
        if f"{self._target.uri}/".startswith(f"{source.uri}/{source_prefix}"):
            raise ValueError("The archive must lie outside the files that it archives")
        if not source.client.shares_file_system(self._target.client):
            raise ValueError(
                "The archive must be on the file system of the files that it archives"
            )
        self._journal = Folder(self._spark, f"{self._target.uri}/_runs/{job}")

    def unfinished_run(self) -> str | None:
        """Return the ID of the run that was planned but not finished, if any."""
        number = self._journal.last_number(_start_marker_name)
        if not number:
            return None
        run_id = self._journal.read(_start_marker_name(number))
        return (
            run_id
            if self.is_planned(run_id) and not self._journal.has(self._done(run_id))
            else None
        )

    def finish_interrupted_run(self) -> str | None:
        """Complete the interrupted run, if any, and return its ID."""
        if run_id := self.unfinished_run():
            self.finish(run_id)
        return run_id

    def moved_keys(self) -> DataFrame:
        """Return the source ``object_key`` of every file in this job's manifests."""
        schema = StructType().add("object_key", "string")
        manifest_glob = "*/data/*"
        if not self._journal.has_match(manifest_glob):
            return empty_frame(self._spark, schema)
        reader = self._spark.read.schema(schema).option("recursiveFileLookup", True)
        return reader.parquet(f"{self._journal.uri}/{manifest_glob}")

    def is_planned(self, run_id: str) -> bool:
        return self._manifest(run_id).exists()

    def plan(self, run_id: str, objects_df: DataFrame) -> None:
        """Write a manifest of the objects to move to the ``run_id`` folder, keeping subfolders."""
        if unfinished_run_id := self.unfinished_run():
            raise RunInProgressError(
                f"The archive run {unfinished_run_id} is not finished"
            )
        self._journal.publish(
            _start_marker_name(self._journal.last_number(_start_marker_name) + 1),
            run_id,
        )
        relative_key = strip_prefix("object_key", self._source_prefix)
        destination_key = F.concat(F.lit(f"{run_id}/"), relative_key)
        files_df = objects_df.where(~F.col("object_key").endswith("/"))
        self._manifest(run_id).overwrite(
            files_df.withColumn("destination_key", destination_key)
        )

    def finish(self, run_id: str) -> DataFrame:
        """Complete a planned run's pending moves and return its full manifest."""
        manifest_df = self._manifest(run_id).read()
        if not self._journal.has(self._done(run_id)):
            self._source.move(manifest_df, self._target)
            self._journal.write(self._done(run_id))
        return manifest_df

    def move(self, run_id: str, objects_df: DataFrame) -> DataFrame:
        """Write a run's manifest, move its files, and return the manifest."""
        self.plan(run_id, objects_df)
        return self.finish(run_id)

    def _manifest(self, run_id: str) -> Table:
        return Table(self._spark, f"{self._journal.uri}/{run_id}")

    def _done(self, run_id: str) -> str:
        return f"{run_id}/_done-{self._manifest(run_id).version().number}"


def archive_files(
    store: ObjectStore,
    source_prefix: str,
    archive_prefix: str,
    run_time: datetime | None = None,
) -> DataFrame:
    """Move every file under ``source_prefix`` to ``<archive_prefix><run timestamp>/``.

    Returns the manifest: ``source_key``, ``destination_key`` and ``size_bytes``. Calling it again
    with the same run time completes an interrupted move and returns the same manifest.
    """
    archive_prefix = archive_prefix.rstrip("/") + "/"
    archive = Archive("archive", store, f"{store.uri}/{archive_prefix}", source_prefix)
    run_id = format_run_timestamp(run_time)
    archive.finish_interrupted_run()
    if not archive.is_planned(run_id):
        archive.plan(run_id, store.list(source_prefix).objects)
    return archive.finish(run_id).select(
        F.col("object_key").alias("source_key"),
        F.concat(F.lit(archive_prefix), "destination_key").alias("destination_key"),
        "size_bytes",
    )


def _start_marker_name(number: int) -> str:
    return f"{number}.started"
