"""Incrementally load all three tables with not-null checks and a persistent validation log."""

from collections import defaultdict
from collections.abc import Iterator, Mapping, Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cartload.errors import InputRefusedError
from cartload.jobs.inspection import DeliveryValidation, fingerprint_uploads
from cartload.jobs.load import LOADED, REFUSED
from cartload.jobs.upsert import upsert
from cartload.operators.dedup import keep_latest
from cartload.runtime.frames import literal_frame, union_table_reports
from cartload.runtime.lock import exclusive_run
from cartload.runtime.scratch import materialize
from cartload.runtime.threads import map_concurrently
from cartload.sources.deliveries import (
    DeliveredFile,
    list_deliveries,
    require_unchanged,
)
from cartload.sources.table import Table
from cartload.specs import SHOP_TABLES, TableSpec

_VALIDATION_LOG_SCHEMA = """
    delivery_id bigint, status string, error string, null_rows bigint,
    inserted bigint, replaced bigint, table_rows bigint, _uploads string
"""
# The log is written first, but only takes effect once the table commits its version with the data.
_VALIDATION_LOG_VERSION_KEY = "version of the verdicts"


class _ValidationLogEntry(NamedTuple):
    delivery_id: int
    status: str
    error: str | None
    null_rows: int
    inserted: int
    replaced: int
    table_rows: int
    uploads: str


def validate_and_upsert(
    spark: SparkSession, raw: str, tables: str, gates: Mapping[str, Sequence[str]]
) -> DataFrame:
    """Cast the deliveries under ``raw`` and upsert them into the three tables in ascending order.

    ``gates`` maps each table to its non-nullable columns other than the key. A null in any of them
    rejects that table's part of the delivery. Each table and delivery gets a log entry with its
    ``status``, ``error`` and ``null_rows``, the number of keys ``inserted`` and ``replaced``, and
    the resulting ``table_rows``. Returns the full validation log, or raises InputRefusedError with
    the log attached as long as ``raw`` contains rejected files.

    A delivery that is already logged is revalidated only if one of its files is new.
    """
    with exclusive_run(spark, tables):
        files = list_deliveries(spark, raw)

        def load_table(spec: TableSpec) -> tuple[DataFrame, int]:
            table_files = [file for file in files if file.table_name == spec.name]
            return _load(
                Table(spark, f"{tables}/{spec.name}"),
                spec,
                table_files,
                gates.get(spec.name, ()),
            )

        reports, rejected_counts = zip(
            *map_concurrently(spark, load_table, SHOP_TABLES)
        )
    log_df = union_table_reports(
        {spec.name: report for spec, report in zip(SHOP_TABLES, reports)}
    )
    if any(rejected_counts):
        raise InputRefusedError(
            f"Tables of deliveries refused: {sum(rejected_counts)}", log_df
        )
    return log_df


def _load(
    table: Table, spec: TableSpec, files: Sequence[DeliveredFile], gated: Sequence[str]
) -> tuple[DataFrame, int]:
    """Load pending deliveries. Return the full log and the rejected delivery count for ``files``."""
    spark = table.spark
    log = Table(table.spark, f"{table.location}/_verdicts")
    log_version = table.create_if_missing(spec.schema, spec.partition_by).notes.get(
        _VALIDATION_LOG_VERSION_KEY
    )
    log_rows = log.read_whole(log.version(log_version)).collect() if log_version else []
    entries = {row.delivery_id: _ValidationLogEntry(*row) for row in log_rows}
    seen_fingerprints = {entry.uploads for entry in entries.values()}
    deliveries = defaultdict(list)
    for file in files:
        deliveries[file.delivery_id].append(file)

    pending = [
        file
        for group in deliveries.values()
        if fingerprint_uploads(group) not in seen_fingerprints
        for file in group
    ]
    if pending or not log_version:
        validation = DeliveryValidation(spark, spec, pending, typed=True, gated=gated)
        changes_df = materialize(
            validation.batch(validation.accepted, per=["delivery_id"])
        )
        require_unchanged(pending)
        entries |= {
            entry.delivery_id: entry
            for entry in _verdicts(validation, changes_df, table.read())
        }
        log_version = log.overwrite(
            literal_frame(spark, entries.values(), _VALIDATION_LOG_SCHEMA)
        ).number
        batch_df = keep_latest(changes_df, [spec.key], ["delivery_id"]).drop(
            "delivery_id"
        )
        upsert(
            table,
            batch_df,
            [spec.key],
            deduplicated=True,
            notes={_VALIDATION_LOG_VERSION_KEY: log_version},
        )
    rejected_count = sum(
        entries[delivery_id].status == REFUSED for delivery_id in deliveries
    )
    return log.read(log.version(log_version)), rejected_count


def _verdicts(
    validation: DeliveryValidation, changes_df: DataFrame, target_df: DataFrame
) -> Iterator[_ValidationLogEntry]:
    """Yield log entries as if merging sequentially. A new key's first delivery counts as its insert."""
    key = validation.spec.key
    first_seen_df = changes_df.groupBy(key).agg(
        F.min("delivery_id").alias("delivery_id")
    )
    key_counts, new_key_counts = (
        dict(df.groupBy("delivery_id").count().collect())
        for df in (changes_df, first_seen_df.join(target_df, key, "left_anti"))
    )
    table_rows = target_df.count()
    for delivery_id, result in validation.verdicts.items():
        inserted = new_key_counts.get(delivery_id, 0)
        table_rows += inserted
        yield _ValidationLogEntry(
            delivery_id=delivery_id,
            status=REFUSED if result.fault else LOADED,
            error=result.message,
            null_rows=result.counts["null_rows"],
            inserted=inserted,
            replaced=key_counts.get(delivery_id, 0) - inserted,
            table_rows=table_rows,
            uploads=fingerprint_uploads(result.files),
        )
