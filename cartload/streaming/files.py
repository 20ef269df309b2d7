"""Ingest a table's files as they arrive in the landing zone.

Spark's file source tracks processed paths permanently, so it would miss a corrected file uploaded
under the same name. Here loaded files are moved out of the landing zone, so any remaining file that
has not been rejected is new, and each trigger processes exactly those files.
"""

from dataclasses import replace

from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cartload.jobs.archive import Archive, format_run_timestamp
from cartload.jobs.intake import create_text_table
from cartload.jobs.landing import merge_uploaded_rows, screen_files
from cartload.runtime.folder import Folder
from cartload.runtime.scratch import materialize
from cartload.sources.object_store import Listing, ObjectStore
from cartload.sources.table import Table
from cartload.specs import TableSpec
from cartload.streaming.running import on_every_trigger

_REJECTION_COLUMNS = (
    "object_key string, written_us bigint, fault string, message string"
)
# Columns that uniquely identify an upload.
_UPLOAD_KEY = ["object_key", "written_us"]


class FileIngest:
    """Validates, merges and archives one table's files as they arrive under ``prefix``.

    A file with a missing column or key is recorded in ``rejections`` and left in place. Valid
    files are archived once their rows are committed. Every step is idempotent.
    """

    def __init__(
        self,
        store: ObjectStore,
        prefix: str,
        spec: TableSpec,
        table: Table,
        rejections: Table,
        archive_location: str,
    ):
        self._store = store
        self._prefix = prefix
        self._spec = spec
        self._table, self._refusals = table, rejections
        self._archive = Archive(f"stream_{spec.name}", store, archive_location, prefix)
        Folder(store.spark, store.uri).create()
        create_text_table(table, spec)
        rejections.create_if_missing(StructType.fromDDL(_REJECTION_COLUMNS))

    def stream(self) -> DataStreamWriter:
        """Return a stream writer that loads new uploads on every trigger."""
        return on_every_trigger(self._store.spark, self.sweep)

    def sweep(self) -> None:
        """Load all pending uploads that have not already been rejected."""
        self._archive.finish_interrupted_run()
        pending_files = self._store.list(self._prefix).named(self._spec.file_name)
        new_files_df = materialize(
            pending_files.objects.join(self._refusals.read(), _UPLOAD_KEY, "left_anti")
        )
        if not new_files_df.isEmpty():
            self._load(replace(pending_files, objects=new_files_df))

    def _load(self, files: Listing) -> None:
        valid_df, validation = screen_files(files, self._spec)
        if not validation.refused.isEmpty():
            rejected_df = files.objects.join(validation.refused, "object_key")
            self._refusals.append(rejected_df.select(*_UPLOAD_KEY, "fault", "message"))
        merge_uploaded_rows(self._table, self._spec, valid_df)
        self._archive.move(
            format_run_timestamp(), validation.without_refused(files.objects)
        )
