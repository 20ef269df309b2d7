"""Full and incremental loads of head office deliveries into a single table."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from cartload.errors import TableNotFoundError
from cartload.jobs.inspection import DeliveryValidation
from cartload.jobs.rollback import merge_revocably
from cartload.jobs.upsert import upsert
from cartload.operators.cleaning import cast_to_schema
from cartload.operators.dedup import keep_latest
from cartload.operators.gates import addable_columns
from cartload.operators.origin import DELIVERY
from cartload.runtime.frames import literal_frame
from cartload.sources.deliveries import list_deliveries
from cartload.sources.table import Table
from cartload.specs import DELIVERY_ORDER, TableSpec

LOADED, REFUSED = "loaded", "refused"


@dataclass(frozen=True)
class LoadResult:
    """A load's target table and the validation result for each delivery, file or workbook."""

    table: Table
    verdicts: DataFrame


@dataclass(frozen=True)
class DeliveryLoad(LoadResult):
    inspection: DeliveryValidation

    def file_report(self) -> DataFrame:
        """Return each data file's delivery status and its record, null key and stored row counts."""
        key, rows = self.inspection.spec.key, []
        for delivery_id, result in self.inspection.verdicts.items():
            for file in result.files:
                counts = self.inspection.file_counts[file.upload.key]
                status = REFUSED if result.fault else LOADED
                metrics = counts["row_count"], counts[f"null_{key}"]
                rows.append((file.upload.key, delivery_id, status, *metrics))
        files_df = literal_frame(
            self.table.spark,
            rows,
            "object_key string, delivery_id bigint, status string, "
            "record_count bigint, null_keys bigint",
        )
        stored_by_file = self.table.read_whole(self.table.version()).groupBy(
            f"{DELIVERY}.object_key"
        )
        stored_by_file = stored_by_file.agg(F.count("*").alias("stored_rows"))
        return files_df.join(stored_by_file, "object_key", "left").fillna(
            0, "stored_rows"
        )


def full_load(
    spark: SparkSession,
    spec: TableSpec,
    source: str,
    target: str,
    *,
    typed: bool = False,
    gated: Sequence[str] = (),
    confirm: bool = False,
) -> DeliveryLoad:
    """Overwrite the table at ``target`` with the latest row per key from the CSVs at ``source``.

    A missing column fails the load. A delivery with a null key or an unreadable file is rejected
    entirely, and the remaining deliveries overwrite the table. If none remain, the table is emptied
    unless a file was unreadable. The previous version stays readable until the write completes.

    Args:
        typed, gated: See ``DeliveryValidation``.
        confirm: Read the table back after writing, and upsert the batch if the row count or
            checksum does not match.
    """
    table = Table(spark, target)
    validation = DeliveryValidation(
        spark, spec, list_deliveries(spark, source, spec.name), typed, gated
    )
    validation.require_loadable()
    batch_df = validation.batch(validation.accepted)
    if confirm and validation.row_count(validation.accepted):
        _overwrite_and_verify(validation.guard(table), spec, batch_df)
    else:
        validation.guard(table).overwrite(batch_df, spec.partition_by)
    return DeliveryLoad(table, validation.report(), validation)


def incremental_load(
    spark: SparkSession,
    spec: TableSpec,
    source: str,
    target: str,
    *,
    typed: bool = False,
    gated: Sequence[str] = (),
    evolve: bool = False,
    revocable: bool = False,
) -> DeliveryLoad:
    """Merge the CSV files at ``source`` into the existing table at ``target``.

    Deliveries are validated as in ``full_load``. The latest row per key is upserted, replacing all
    columns, which is equivalent to merging the deliveries sequentially. ``typed`` must match the
    setting the table was loaded with. Extra source columns are stored if the table already has
    them; ``evolve`` enables schema evolution to add the rest. With ``revocable``, each delivery can
    be rolled back later (see ``jobs.rollback``).
    """
    table = Table(spark, target)
    if not table.exists():
        raise TableNotFoundError(f"There is no table at {table.location} to merge into")
    validation = DeliveryValidation(
        spark, spec, list_deliveries(spark, source, spec.name), typed, gated
    )
    validation.require_loadable()
    files = validation.files(validation.accepted)
    extra_columns = addable_columns(
        {name for file in files for name in file.header}, spec.columns
    )
    added = [
        name for name in extra_columns if evolve or name in table.version().schema.names
    ]
    if revocable:
        changes_df = validation.batch(
            validation.accepted, per=["delivery_id"], added=added
        )
        merge_revocably(validation.guard(table), spec, changes_df, evolve)
    else:
        batch_df = validation.batch(validation.accepted, added=added)
        upsert(
            validation.guard(table),
            batch_df,
            [spec.key],
            evolve=evolve,
            deduplicated=True,
        )
    return DeliveryLoad(table, validation.report(), validation)


def build_typed_batch(spec: TableSpec, source_df: DataFrame) -> DataFrame:
    """Cast rows and keep the latest per key. Null keys are dropped without rejecting the delivery."""
    typed_df = cast_to_schema(source_df, spec.schema).dropna(subset=spec.key)
    return keep_latest(typed_df, [spec.key], DELIVERY_ORDER).select(spec.columns)


def _overwrite_and_verify(table: Table, spec: TableSpec, batch_df: DataFrame) -> None:
    metrics = F.count("*").alias("rows"), F.bit_xor(F.xxhash64(*spec.columns)).alias(
        "checksum"
    )
    observation = Observation()
    table.overwrite(batch_df.observe(observation, *metrics), spec.partition_by)
    if table.read().agg(*metrics).first().asDict() != observation.get:
        upsert(table, batch_df, [spec.key], deduplicated=True)
