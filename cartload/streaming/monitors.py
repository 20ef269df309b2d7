"""Monitor incoming deliveries and uploads in status tables updated by each micro-batch."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter
from pyspark.sql.types import StructType

from cartload.functions.object_keys import get_folder, get_file_name
from cartload.functions.parsing import parse_timestamp
from cartload.functions.values import trim_to_null
from cartload.jobs.upsert import (
    STORED_COLUMN,
    with_stored_partition,
    merge_located,
    get_affected_partitions,
    upsert,
)
from cartload.operators.integrity import get_expected_counts
from cartload.operators.landing import REQUIRED_FILES
from cartload.operators.merge import find_new_or_changed_rows
from cartload.runtime.scratch import cached, materialize
from cartload.sources.table import Table
from cartload.specs import TableSpec
from cartload.streaming.running import BatchCommitMarker, for_each_batch

_FOLDER_COLUMNS = """
    folder string, event_count bigint, files_present int, ready boolean, ready_at timestamp_ntz,
    last_day date,
    _last_notices array<struct<event_time: timestamp_ntz, event_id: bigint, event_name: string>>
"""


def monitor_deliveries(
    stream_df: DataFrame,
    spec: TableSpec,
    export_log_df: DataFrame,
    metrics_table: Table,
) -> DataStreamWriter:
    """Track each delivery's running row count, error counts, time range and outstanding rows."""
    raw_timestamp = trim_to_null("order_timestamp")
    timestamp = parse_timestamp(raw_timestamp)
    progress_df = stream_df.groupBy("delivery_id").agg(
        F.count("*").alias("row_count"),
        F.count_if(trim_to_null(spec.key).isNull()).alias("null_keys"),
        F.count_if(raw_timestamp.isNotNull() & timestamp.isNull()).alias(
            "bad_timestamps"
        ),
        F.min(timestamp).alias("first_timestamp"),
        F.max(timestamp).alias("last_timestamp"),
    )
    expected_df = get_expected_counts(export_log_df).where(
        F.col("table_name") == spec.name
    )

    def with_outstanding_rows(counts_df: DataFrame) -> DataFrame:
        outstanding = (F.col("expected_rows") - F.col("row_count")).alias(
            "outstanding_rows"
        )
        return counts_df.join(expected_df, "delivery_id", "left").select(
            *counts_df.columns, outstanding
        )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        upsert(
            metrics_table,
            with_outstanding_rows(batch_df),
            ["delivery_id"],
            deduplicated=True,
        )

    metrics_table.create_if_missing(with_outstanding_rows(progress_df).schema)
    return for_each_batch(progress_df, process_batch).outputMode("update")


def track_drop_folders(
    events_df: DataFrame, prefix: str, status_table: Table
) -> DataStreamWriter:
    """Track whether each folder under ``prefix`` has all required files, from object store events.

    Events are delivered at least once and in any order. A file is present if its latest event, by
    time and then ID, is 'created'. Processed event IDs are stored with the table, partitioned by
    day. Duplicates share a day, so each batch is deduplicated only against its own days, and
    rewrites only the partitions for the days of its folders' latest events.
    """
    file_name = get_file_name("object_key")
    relevant_df = events_df.where(
        F.col("event_name").isin("created", "removed")
        & F.col("object_key").startswith(prefix)
        & file_name.isin(*REQUIRED_FILES)
    )
    relevant_df = relevant_df.withColumn("day", F.col("event_time").cast("date"))
    processed_table = Table(status_table.spark, f"{status_table.location}/_notices")
    processed_table.create_if_missing(
        relevant_df.select("event_id", "day").schema, "day"
    )
    status_table.create_if_missing(StructType.fromDDL(_FOLDER_COLUMNS), "last_day")

    def process_batch(batch_df: DataFrame, batch_id: int) -> None:
        with cached(batch_df.distinct(), eager=False) as distinct_df:
            processed_df = processed_table.read(
                partitions=get_affected_partitions(
                    processed_table.version(), distinct_df
                )
            )
            new_ids_df = find_new_or_changed_rows(
                distinct_df.select(processed_df.columns), processed_df
            )
            new_events_df = materialize(
                distinct_df.join(new_ids_df, "event_id", "left_semi")
            )
        # Mark events as processed last, so that a replayed batch finds the same new events.
        base = status_table.version()
        commit_marker = BatchCommitMarker(batch_df, batch_id)
        if not commit_marker.is_in(base):
            with cached(_aggregate_notifications(new_events_df)) as updates_df:
                joined_df = with_stored_partition(
                    status_table,
                    base,
                    updates_df,
                    ["folder"],
                    ["event_count", "_last_notices"],
                )
                merge_located(
                    status_table,
                    base,
                    _compute_folder_status(joined_df),
                    ["folder"],
                    notes=commit_marker.notes,
                )
        processed_table.append(new_events_df.select(processed_df.columns))

    return for_each_batch(relevant_df, process_batch)


def _aggregate_notifications(events_df: DataFrame) -> DataFrame:
    file_name = get_file_name("object_key")
    event = F.struct("event_time", "event_id", "event_name")
    latest_events = F.array(
        *(F.max(F.when(file_name == file, event)) for file in REQUIRED_FILES)
    )
    return events_df.groupBy(get_folder("object_key").alias("folder")).agg(
        F.count("*").alias("event_count"), latest_events.alias("_last_notices")
    )


def _compute_folder_status(joined_df: DataFrame) -> DataFrame:
    """Compute each folder's status from the batch aggregates and its stored state."""
    event_arrays = F.col("_last_notices"), F.col(STORED_COLUMN)["_last_notices"]
    latest_events = [
        F.greatest(*(events[index] for events in event_arrays))
        for index in range(len(REQUIRED_FILES))
    ]
    files_present = sum(
        event["event_name"].eqNullSafe("created").cast("int") for event in latest_events
    )
    is_ready = files_present == len(REQUIRED_FILES)
    last_event_time = F.greatest(*latest_events)["event_time"]
    event_count = F.col("event_count") + F.coalesce(
        F.col(STORED_COLUMN)["event_count"], F.lit(0)
    )
    return joined_df.select(
        "folder",
        event_count.alias("event_count"),
        files_present.alias("files_present"),
        is_ready.alias("ready"),
        F.when(is_ready, last_event_time).alias("ready_at"),
        last_event_time.cast("date").alias("last_day"),
        F.array(*latest_events).alias("_last_notices"),
        STORED_COLUMN,
    )
