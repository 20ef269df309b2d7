"""Validate the files in the raw zone and determine which deliveries can be loaded."""

from collections.abc import Collection, Sequence
from dataclasses import dataclass
from datetime import datetime
from typing import NamedTuple

from pyspark.sql import SparkSession

from cartload.jobs.inspection import UNREADABLE, DeliveryValidation, fingerprint_uploads
from cartload.runtime.clock import utc
from cartload.runtime.frames import literal_frame
from cartload.runtime.threads import map_concurrently
from cartload.sources.csv_export import text_schema
from cartload.sources.deliveries import DeliveredFile
from cartload.sources.table import Table, Version
from cartload.specs import SHOP_TABLES, TableSpec

WAITING = "waiting"
FAILED = "failed"
SUCCEEDED = "succeeded"

_REFUSAL_SCHEMA = """
    table_name string, delivery_id bigint, fault string, message string, null_rows bigint,
    uploads string, run_at timestamp_ntz
"""


def get_shop_table(spark: SparkSession, tables_location: str, spec: TableSpec) -> Table:
    """Return a shop table, creating it empty with an all-string schema if it does not exist."""
    table = Table(spark, f"{tables_location}/{spec.name}")
    create_text_table(table, spec)
    return table


def create_text_table(table: Table, spec: TableSpec) -> Version:
    """Create an empty all-string table if none exists, and return the current version."""
    return table.create_if_missing(text_schema(spec.columns), spec.partition_by)


@dataclass(frozen=True)
class Zones:
    """Storage locations for a workflow's deliveries, tables, query results and archived files."""

    raw: str
    tables: str
    results: str
    archive: str

    def table(self, spark: SparkSession, spec: TableSpec) -> Table:
        return get_shop_table(spark, self.tables, spec)

    def refusals(self, spark: SparkSession) -> Table:
        """Return the rejection log, which has one row per rejected table, delivery and upload."""
        return Table(spark, f"{self.results}/refusals")


class DeliveryOutcome(NamedTuple):
    """A delivery's outcome. ``sound_tables`` counts valid tables, in load order, before any error."""

    delivery_id: int
    status: str
    error: str | None
    sound_tables: int


class Intake:
    """Delivered files for all three tables, with a ``DeliveryValidation`` per table in load order."""

    def __init__(
        self, spark: SparkSession, files: Sequence[DeliveredFile], typed: bool = False
    ):
        self._files = files
        self.inspections = map_concurrently(
            spark,
            lambda spec: DeliveryValidation(spark, spec, files, typed),
            SHOP_TABLES,
        )

    def files(self, delivery_ids: Collection[int]) -> list[DeliveredFile]:
        return [file for file in self._files if file.delivery_id in delivery_ids]

    def outcomes(self) -> list[DeliveryOutcome]:
        """Return outcomes in ID order. A delivery with no rows for a table waits and is not loaded."""
        return [
            self._outcome(delivery_id)
            for delivery_id in sorted({f.delivery_id for f in self._files})
        ]

    def record_refusals(self, rejection_log: Table, run_time: datetime | None) -> None:
        """Append the rejections that are not already in the log."""
        entries = [
            (
                validation.spec.name,
                r.delivery_id,
                r.fault,
                r.message,
                r.counts["null_rows"],
            )
            + (fingerprint_uploads(r.files), utc(run_time))
            for validation in self.inspections
            for r in validation.refused
        ]
        if not entries:
            return
        rejections_df = literal_frame(rejection_log.spark, entries, _REFUSAL_SCHEMA)
        rejection_log.create_if_missing(rejections_df.schema)
        new_rejections_df = rejections_df.join(
            rejection_log.read(), "uploads", "left_anti"
        )
        if not new_rejections_df.isEmpty():
            rejection_log.append(new_rejections_df.coalesce(1))

    def _outcome(self, number: int) -> DeliveryOutcome:
        results = [validation.verdicts.get(number) for validation in self.inspections]
        # An unreadable file counts as received, since there is no point in waiting for its rows.
        present = filter(None, results)
        received = [
            r for r in present if r.counts["row_count"] or r.fault == UNREADABLE
        ]
        if len(received) < len(results):
            return DeliveryOutcome(number, WAITING, None, 0)
        for index, result in enumerate(results):
            if result.fault:
                return DeliveryOutcome(number, FAILED, result.message, index)
        return DeliveryOutcome(number, SUCCEEDED, None, len(results))
