"""Upsert a batch into a target table, rewriting only the affected partitions.

An update can move a row to another partition, so existing rows must be looked up first. A single
scan of the key column, limited to the batch's key range, returns both the current partition and
the version of each matching row.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from cartload.errors import TooManyPartitionsError
from cartload.operators.gates import enforce_schema, require_unique
from cartload.operators.merge import merge
from cartload.operators.origin import CHANNELS
from cartload.runtime.frames import union_by_name
from cartload.runtime.scratch import cached
from cartload.runtime.sizing import fits_one_task
from cartload.sources.table import VersionProperties, Partition, Table, Version

# Struct column added by ``with_stored_partition``. Holds the ``partitions`` that contain the key
# and any requested columns of the matching target row, or null if there is no match.
STORED_COLUMN = "_stored"
MAX_PARTITIONS = 100_000


def upsert(
    table: Table,
    batch: DataFrame,
    keys: Sequence[str],
    *,
    newer_by: Sequence[str] = (),
    evolve: bool = False,
    unique_target: bool = True,
    deduplicated: bool = False,
    notes: VersionProperties | None = None,
) -> Version:
    """Update target rows that match the batch on ``keys`` and insert unmatched batch rows.

    Only partitions that rows are written to or removed from are rewritten. The table must exist,
    and the change is committed atomically. Lineage columns in the batch are added to the table
    (see ``operators.origin``); updated rows keep their values for any that the batch omits.

    Args:
        newer_by: Version columns. A row replaces the target row only if its version is greater,
            which makes the upsert idempotent and independent of arrival order.
        evolve: Enable schema evolution: add new batch columns to the table instead of failing.
        unique_target: Whether keys are unique in the target. If not, there is no single target
            row to compare versions with or to copy lineage from.
        deduplicated: Whether batch keys are known to be unique. Skips the uniqueness check.
    """
    if newer_by and not unique_target:
        raise ValueError(
            "Rows can only be compared with a table that holds each key once"
        )
    snapshot = table.version()
    target_cols = snapshot.schema.names
    enforce_schema(batch.drop(*CHANNELS), snapshot.schema, evolve)
    preserved_cols = [
        name for name in CHANNELS if name in target_cols and name not in batch.columns
    ]
    version_cols = list(newer_by) if set(newer_by) <= set(target_cols) else []

    with cached(
        enforce_schema(batch, snapshot.schema, evolve=True),
        eager=bool(snapshot.folders),
    ) as batch:
        if not deduplicated:
            require_unique(batch, keys)
        if snapshot.folders and unique_target and (preserved_cols or version_cols):
            annotated_df = with_stored_partition(
                table, snapshot, batch, keys, preserved_cols, version_cols
            )
            lineage_cols = {name: F.col(STORED_COLUMN)[name] for name in preserved_cols}
            return merge_located(
                table, snapshot, annotated_df.withColumns(lineage_cols), keys, notes
            )
        affected_dfs = [batch]
        if snapshot.folders and snapshot.partition_by:
            target_df = table.read(snapshot).select(*{*keys, snapshot.partition_by})
            affected_dfs.append(
                lookup_by_keys(
                    target_df if unique_target else target_df.distinct(), batch, keys
                )
            )
        partitions = get_affected_partitions(snapshot, union_by_name(affected_dfs))
        return _rewrite_partitions(
            table, snapshot, partitions, batch, keys, notes, unique_target
        )


def lookup_by_keys(
    target_df: DataFrame, keys_df: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Return the target rows whose key appears in ``keys_df``, using a single scan.

    The key range filter is pushed down to the scan to skip files outside that range.
    """
    if not fits_one_task(target_df):
        min_key, max_key = keys_df.agg(F.min(keys[0]), F.max(keys[0])).first()
        target_df = target_df.where(F.col(keys[0]).between(min_key, max_key))
    return target_df.join(keys_df.select(*keys), list(keys), "left_semi")


def with_stored_partition(
    table: Table,
    snapshot: Version,
    batch: DataFrame,
    keys: Sequence[str],
    columns: Sequence[str] = (),
    newer_by: Sequence[str] = (),
) -> DataFrame:
    """Add ``STORED_COLUMN`` to a cached batch, using a single scan of the target.

    If ``newer_by`` is set, drop rows that are not newer than their matching target row.
    """
    stored_struct = F.struct(
        F.array(snapshot.partition()).alias("partitions"), *columns, *newer_by
    )
    matches_df = lookup_by_keys(table.read_whole(snapshot), batch, keys).select(
        *keys, stored_struct.alias(STORED_COLUMN)
    )
    annotated_df = batch.join(matches_df, list(keys), "left").select(
        *batch.columns, STORED_COLUMN
    )
    if not newer_by:
        return annotated_df
    stored_version = F.struct(
        *(F.col(STORED_COLUMN)[name].alias(name) for name in newer_by)
    )
    newer_df = annotated_df.where(
        F.isnull(STORED_COLUMN) | (F.struct(*newer_by) > stored_version)
    )
    return newer_df.withColumn(
        STORED_COLUMN, F.col(STORED_COLUMN).dropFields(*newer_by)
    )


def stored_partition_marker(partition: Column) -> Column:
    """Build the ``STORED_COLUMN`` value for a row whose current partition is already known."""
    return F.struct(F.array(partition.cast("string")).alias("partitions"))


def merge_located(
    table: Table,
    snapshot: Version,
    annotated_df: DataFrame,
    keys: Sequence[str],
    notes: VersionProperties | None = None,
) -> Version:
    """Merge a batch annotated with ``STORED_COLUMN``, reading only the affected partitions."""
    with cached(annotated_df, eager=False):
        partitions = get_affected_partitions(snapshot, annotated_df)
        return _rewrite_partitions(
            table, snapshot, partitions, annotated_df.drop(STORED_COLUMN), keys, notes
        )


def get_affected_partitions(snapshot: Version, df: DataFrame) -> set[Partition]:
    """Return the rows' destination partitions, plus any current ones in ``STORED_COLUMN``."""
    partitions = F.array(snapshot.partition())
    if STORED_COLUMN in df.columns:
        partitions = F.concat(
            partitions, F.coalesce(f"{STORED_COLUMN}.partitions", F.array())
        )
    # Sort so that take() runs as one job instead of successive jobs with more and more tasks.
    values = (
        df.select(F.explode(partitions)).distinct().sort("col").take(MAX_PARTITIONS + 1)
    )
    if len(values) > MAX_PARTITIONS:
        raise TooManyPartitionsError(
            f"Over {MAX_PARTITIONS} values of {snapshot.partition_by}"
        )
    return {value for (value,) in values}


def _rewrite_partitions(
    table: Table,
    snapshot: Version,
    partitions: set[Partition],
    batch: DataFrame,
    keys: Sequence[str],
    notes: VersionProperties | None,
    unique_target: bool = True,
) -> Version:
    if not partitions:
        return table.add_columns(batch.schema, notes)
    merged_df = merge(
        table.read_whole(snapshot, partitions), batch, keys, unique_target
    )
    return table.replace_partitions(snapshot, partitions, merged_df, notes)
