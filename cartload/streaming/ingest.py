"""Incrementally update tables from streams of delivered rows.

These jobs need state as large as the target table, so they use the table itself as state. Unlike
Spark's state store, it can be queried, and each batch is reduced before being shuffled against it.
"""

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from cartload.functions.values import trim_to_null
from cartload.jobs.upsert import get_affected_partitions, upsert
from cartload.operators.cleaning import (
    clean_strings,
    cast_non_string_columns,
    nullify_empty_strings,
)
from cartload.operators.dedup import keep_latest
from cartload.operators.merge import find_new_or_changed_rows
from cartload.operators.origin import DELIVERY, delivery_origin
from cartload.runtime.scratch import cached
from cartload.sources.table import Table
from cartload.specs import DELIVERY_ORDER, TableSpec
from cartload.streaming.running import BatchCommitMarker, for_each_batch


def upsert_rows(
    stream_df: DataFrame, spec: TableSpec, table: Table, quarantine_table: Table
) -> DataStreamWriter:
    """Clean a stream of delivered rows, cast it to an existing table's schema and upsert it.

    A late-arriving row never overwrites one from a newer delivery or line. Rows without a key are
    appended unchanged to ``quarantine_table``.
    """
    target_schema = table.version().visible_schema
    quarantine_table.create_if_missing(stream_df.schema)
    has_key = trim_to_null(spec.key).isNotNull()

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        commit_marker = BatchCommitMarker(batch_df, batch_id)
        missing_key_df = batch_df.where(~has_key)
        if (
            not commit_marker.is_in(quarantine_table.version())
            and not missing_key_df.isEmpty()
        ):
            quarantine_table.append(missing_key_df, commit_marker.notes)
        cleaned_df = clean_strings(batch_df.where(has_key), spec.columns)
        latest_df = cast_non_string_columns(
            keep_latest(cleaned_df, [spec.key], DELIVERY_ORDER), target_schema
        )
        updates_df = latest_df.select(*spec.columns, delivery_origin(batch_df))
        upsert(table, updates_df, [spec.key], newer_by=[DELIVERY], deduplicated=True)

    return for_each_batch(stream_df, process_batch)


def append_distinct_rows(
    stream_df: DataFrame, spec: TableSpec, table: Table
) -> DataStreamWriter:
    """Append new records, dropping duplicates no matter how late they arrive.

    Records are compared by their string values, so a correction is a new record. Duplicates share
    a partition, so each batch is deduplicated only against the partitions it touches.
    """
    records_df = nullify_empty_strings(stream_df.select(spec.columns), spec.columns)
    table.create_if_missing(records_df.schema, spec.partition_by)

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with cached(batch_df.distinct()) as distinct_df:
            current_version = table.version()
            existing_df = table.read(
                current_version, get_affected_partitions(current_version, distinct_df)
            )
            table.append(find_new_or_changed_rows(distinct_df, existing_df))

    return for_each_batch(records_df, process_batch)
