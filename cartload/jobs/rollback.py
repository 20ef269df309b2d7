"""Load deliveries so that any one of them can be rolled back without affecting the others.

Restoring an earlier version would also discard later deliveries. Instead, each load writes every
delivery's row for each key, plus the existing rows that the load replaced, to a history table. The
storage cost scales with the batch size, not the table size.
"""

import logging

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.jobs.upsert import get_affected_partitions, lookup_by_keys, upsert
from cartload.operators.dedup import keep_latest
from cartload.operators.gates import enforce_schema
from cartload.operators.origin import DELIVERY
from cartload.runtime.frames import union_by_name
from cartload.runtime.lock import exclusive_run
from cartload.runtime.scratch import materialize
from cartload.sources.table import Table, Version
from cartload.specs import TableSpec

# Stored in the table's metadata so that they are committed atomically with the data.
_LOAD = "revocable load"
_WITHDRAWN = "withdrawn delivery"

_log = logging.getLogger(__name__)


def merge_revocably(
    table: Table, spec: TableSpec, changes_df: DataFrame, evolve: bool = False
) -> Version:
    """Upsert deliveries in ascending order, skipping any that were rolled back.

    ``changes_df`` has one row per key and ``delivery_id``, with the table's columns and row lineage.
    """
    with exclusive_run(table.spark, table.location):
        base = table.version()
        history = _get_history_table(table)
        if withdrawn_ids := _get_recorded_delivery_ids(base, _WITHDRAWN):
            _log.warning(
                "%s: withdrawn deliveries are not loaded again: %s",
                spec.name,
                withdrawn_ids,
            )
        changes_df = materialize(
            changes_df.where(~F.col("delivery_id").isin(withdrawn_ids))
        )
        load_id = base.number + 1
        # Replaced rows have a null delivery_id in the history, so they sort first within their load.
        replaced_df = lookup_by_keys(table.read_whole(base), changes_df, [spec.key])
        history_df = union_by_name([replaced_df, changes_df]).withColumn(
            "load", F.lit(load_id)
        )
        history_version = history.create_if_missing(history_df.schema, "load")
        history.replace_partitions(history_version, {str(load_id)}, history_df)
        batch_df = keep_latest(changes_df, [spec.key], ["delivery_id"]).drop(
            "delivery_id"
        )
        metadata = {f"{_LOAD} {load_id}": load_id}
        return upsert(
            table,
            batch_df,
            [spec.key],
            evolve=evolve,
            deduplicated=True,
            notes=metadata,
        )


def withdraw_delivery(table: Table, spec: TableSpec, delivery_id: int) -> Version:
    """Roll back a delivery by committing a table version without its changes.

    Only partitions containing the delivery's current rows or the restored rows are rewritten. This
    is a no-op if the delivery was already rolled back or was never merged by ``merge_revocably``.
    """
    with exclusive_run(table.spark, table.location):
        base, key = table.version(), spec.key
        load_ids = _get_recorded_delivery_ids(base, _LOAD)
        withdrawn_ids = _get_recorded_delivery_ids(base, _WITHDRAWN)
        if not load_ids or delivery_id in withdrawn_ids:
            return base
        history = _get_history_table(table)
        history_df = history.read_whole(history.version(), set(map(str, load_ids)))
        delivery_df = history_df.where(F.col("delivery_id") == delivery_id)
        if delivery_df.isEmpty():
            return base

        source_delivery_id = F.col(DELIVERY)["delivery_id"]
        to_revert_df = lookup_by_keys(
            table.read_whole(base).where(source_delivery_id == delivery_id),
            delivery_df,
            [key],
        )
        to_revert_df = materialize(
            to_revert_df.select(*dict.fromkeys([key, base.partition_by or key]))
        )
        still_valid = source_delivery_id.isNull() | ~source_delivery_id.isin(
            delivery_id, *withdrawn_ids
        )
        candidates_df = history_df.where(still_valid).join(
            to_revert_df, key, "left_semi"
        )
        order_by = ["load", "delivery_id"]
        restored_df = enforce_schema(
            keep_latest(candidates_df, [key], order_by).drop(*order_by), base.schema
        )
        restored_df = materialize(restored_df)

        partitions = get_affected_partitions(
            base, union_by_name([to_revert_df, restored_df])
        )
        unchanged_df = table.read_whole(base, partitions).join(
            to_revert_df, key, "left_anti"
        )
        metadata = {f"{_WITHDRAWN} {delivery_id}": delivery_id}
        return table.replace_partitions(
            base, partitions, union_by_name([restored_df, unchanged_df]), metadata
        )


def _get_history_table(table: Table) -> Table:
    return Table(table.spark, f"{table.location}/_history")


def _get_recorded_delivery_ids(version: Version, prefix: str) -> list[int]:
    return [value for key, value in version.notes.items() if key.startswith(prefix)]
