"""Run the pipeline once per delivery and persist a run log."""

from collections import defaultdict
from collections.abc import Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from cartload.jobs.archive import Archive, format_run_timestamp
from cartload.jobs.inspection import DeliveryValidation, fingerprint_uploads
from cartload.jobs.intake import SUCCEEDED, Intake, Zones
from cartload.runtime.frames import literal_frame
from cartload.runtime.lock import exclusive_run
from cartload.runtime.scratch import scratch_location
from cartload.runtime.threads import map_concurrently
from cartload.sources.deliveries import list_deliveries, require_unchanged, uploads
from cartload.sources.object_store import ObjectStore
from cartload.sources.table import Table

_LOG_SCHEMA = """
    delivery_id bigint, status string, error string,
    product_rows bigint, order_rows bigint, item_rows bigint, _uploads string
"""


def refresh_each_delivery(
    spark: SparkSession, zones: Zones, run_time: datetime | None = None
) -> DataFrame:
    """Run a full refresh for each delivery in ascending order and return the run log.

    A delivery with no rows for one of the tables is marked 'waiting'. Otherwise, tables are
    validated in load order, and the first unreadable file, missing column or null key marks the
    delivery 'failed'. Tables before the failing one are overwritten; the rest are left unchanged.
    Only deliveries marked 'succeeded' are archived.

    The log stores the latest run of each delivery with a fingerprint of its uploads. A restart
    therefore resumes where the last run stopped, and a delivery is reprocessed if any file is new.
    """
    with exclusive_run(spark, zones.tables):
        archive = Archive("run_log", ObjectStore(spark, zones.raw), zones.archive)
        archive.finish_interrupted_run()
        log_table = Table(spark, f"{zones.results}/run_log")
        log_version = log_table.create_if_missing(
            StructType.fromDDL(_LOG_SCHEMA), partition_by="delivery_id"
        )
        pending = defaultdict(list)
        for file in list_deliveries(spark, zones.raw):
            pending[file.delivery_id].append(file)

        def finalize_delivery(number: int, status: str) -> None:
            files = pending.pop(number)
            if status == SUCCEEDED:
                archive.move(
                    f"{format_run_timestamp(run_time)}_delivery-{number:010d}",
                    uploads(spark, files),
                )

        for run in log_table.read_whole(log_version, set(map(str, pending))).collect():
            if run["_uploads"] == fingerprint_uploads(pending[run.delivery_id]):
                finalize_delivery(run.delivery_id, run.status)

        intake = Intake(spark, [file for files in pending.values() for file in files])
        intake.record_refusals(zones.refusals(spark), run_time)
        runs = intake.outcomes()

        def create_loader(table_index: int) -> _Loader:
            delivery_ids = [
                run.delivery_id for run in runs if run.sound_tables > table_index
            ]
            return _Loader(spark, zones, intake.inspections[table_index], delivery_ids)

        loaders = map_concurrently(spark, create_loader, range(len(intake.inspections)))
        for delivery_id, status, error, num_valid_tables in runs:
            map_concurrently(
                spark,
                partial(_Loader.load, number=delivery_id),
                loaders[:num_valid_tables],
            )
            row_counts = (loader.table_size for loader in loaders)
            entry = (
                delivery_id,
                status,
                error,
                *row_counts,
                fingerprint_uploads(pending[delivery_id]),
            )
            entry_df = literal_frame(spark, [entry], _LOG_SCHEMA)
            log_table.replace_partitions(
                log_table.version(), {str(delivery_id)}, entry_df
            )
            finalize_delivery(delivery_id, status)
        return log_table.read()


class _Loader:
    """Overwrites a single table with each delivery in turn.

    All deliveries are parsed and deduplicated up front in one job, which gives better cluster
    utilization than a small job per delivery. Each load then only writes its staged rows.
    """

    def __init__(
        self,
        spark: SparkSession,
        zones: Zones,
        validation: DeliveryValidation,
        deliveries: Sequence[int],
    ):
        self._partition_by = validation.spec.partition_by
        self._table = zones.table(spark, validation.spec)
        self.table_size = self._table.read().count()
        self._batches = Table(spark, scratch_location(spark))
        batches_df = validation.batch(deliveries, per=["delivery_id"])
        self._parsed = self._batches.overwrite(batches_df, "delivery_id")
        require_unchanged(validation.files(deliveries))
        self._batch_sizes = dict(
            self._batches.read().groupBy("delivery_id").count().collect()
        )

    def load(self, number: int) -> None:
        batch_df = self._batches.read_whole(self._parsed, {str(number)}).drop(
            "delivery_id"
        )
        self._table.overwrite(batch_df, self._partition_by)
        self.table_size = self._batch_sizes[number]
