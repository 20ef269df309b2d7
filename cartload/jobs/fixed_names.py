"""Refresh the tables from three fixed-name files that are re-uploaded for each load."""

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field, replace
from datetime import datetime
from itertools import takewhile

from pyspark.sql import SparkSession
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cartload.jobs.archive import Archive, format_run_timestamp
from cartload.jobs.inspection import DeliveryValidation
from cartload.jobs.intake import FAILED, SUCCEEDED, WAITING, Intake, Zones
from cartload.runtime.frames import literal_frame
from cartload.runtime.lock import exclusive_run
from cartload.runtime.threads import map_concurrently
from cartload.sources.deliveries import inspect_files
from cartload.sources.object_store import ENTRY_COLUMNS, Listing, ObjectStore
from cartload.sources.store_client import Entry
from cartload.sources.table import Table
from cartload.specs import SHOP_TABLES
from cartload.streaming.running import on_every_trigger

_LOG_SCHEMA = """
    run string, status string, error string, table_name string, held_upload string, row_count bigint
"""
_LAST_RUN_KEY = "last run"


@dataclass(frozen=True)
class RunResult:
    """The result of one poll of the raw folder. Uploads are identified by file size and write time.

    Attributes:
        name: The run timestamp, also used as the archive folder name if the run succeeded.
        found: The uploads found in the raw folder, keyed by file name.
        held, row_counts: Each table's source upload and row count after the run, keyed by table name.
    """

    name: str = ""
    status: str = WAITING
    error: str | None = None
    found: dict[str, str] = field(default_factory=dict)
    held: dict[str, str] = field(default_factory=dict)
    row_counts: dict[str, int] = field(default_factory=dict)


class FixedNameRefresh:
    """Overwrites each table from its matching file in ``zones.raw`` once all three files exist.

    Until then, the run status is 'waiting'. The first file with a missing column or null key sets
    it to 'failed': earlier tables are overwritten, the rest are unchanged, and no files are
    archived. Otherwise it is 'succeeded', and only the exact uploads that were loaded are archived.

    Attributes:
        log: The run log, with one row per table for each run that detected a change.
    """

    def __init__(self, spark: SparkSession, zones: Zones):
        self._spark, self._zones = spark, zones
        self._store = ObjectStore(spark, zones.raw)
        self._archive = Archive("fixed_names", self._store, zones.archive)
        self.log = Table(spark, f"{zones.results}/fixed_name_runs")

    def watch(self) -> DataStreamWriter:
        """Run on every trigger. A poll that finds no changes costs three storage lookups."""
        return on_every_trigger(self._spark, self.run)

    def run(self, run_time: datetime | None = None) -> RunResult:
        """Process the current uploads, unless the previous run already processed the same ones."""
        with exclusive_run(self._spark, self._zones.tables):
            self._archive.finish_interrupted_run()
            metadata = self.log.create_if_missing(StructType.fromDDL(_LOG_SCHEMA)).notes
            run = RunResult(**json.loads(metadata.get(_LAST_RUN_KEY, "{}")))
            client = self._store.client
            entries = [
                entry for spec in SHOP_TABLES for entry in client.entry(spec.file_name)
            ]
            current_uploads = {
                entry.key: f"{entry.size} bytes at {entry.written_us}"
                for entry in entries
            }
            if current_uploads != run.found:
                run = RunResult(
                    format_run_timestamp(run_time),
                    WAITING,
                    None,
                    current_uploads,
                    run.held,
                    run.row_counts,
                )
                if len(entries) == len(SHOP_TABLES):
                    run = self._load(run, entries, run_time)
                if entries:
                    self._record(run)
            if run.status == SUCCEEDED:
                self._archive.move(
                    run.name, literal_frame(self._spark, entries, ENTRY_COLUMNS)
                )
            return run

    def _load(
        self, run: RunResult, entries: Sequence[Entry], run_time: datetime | None
    ) -> RunResult:
        files = inspect_files(
            Listing(self._store, literal_frame(self._spark, entries, ENTRY_COLUMNS))
        )
        intake = Intake(self._spark, files)
        intake.record_refusals(self._zones.refusals(self._spark), run_time)
        passed = list(
            takewhile(lambda validation: not validation.refused, intake.inspections)
        )
        row_counts = map_concurrently(self._spark, self._replace_table, passed)
        error = next(
            (
                r.message
                for validation in intake.inspections
                for r in validation.refused
            ),
            None,
        )
        specs = [validation.spec for validation in passed]
        return replace(
            run,
            status=FAILED if error else SUCCEEDED,
            error=error,
            held=run.held | {spec.name: run.found[spec.file_name] for spec in specs},
            row_counts=run.row_counts
            | {spec.name: count for spec, count in zip(specs, row_counts)},
        )

    def _replace_table(self, validation: DeliveryValidation) -> int:
        table = validation.guard(self._zones.table(self._spark, validation.spec))
        table.overwrite(
            validation.batch(validation.accepted), validation.spec.partition_by
        )
        return table.read().count()

    def _record(self, run: RunResult) -> None:
        rows = [
            (
                run.name,
                run.status,
                run.error,
                name,
                run.held.get(name),
                run.row_counts.get(name, 0),
            )
            for name in (spec.name for spec in SHOP_TABLES)
        ]
        log_df = literal_frame(self._spark, rows, _LOG_SCHEMA).coalesce(1)
        self.log.append(log_df, {_LAST_RUN_KEY: json.dumps(asdict(run))})
