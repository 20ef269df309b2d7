"""Trigger drop folder loads from object store upload notifications."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cartload.functions.object_keys import get_folder
from cartload.jobs.archive import Archive, format_run_timestamp
from cartload.jobs.drops import DropFolders
from cartload.jobs.intake import WAITING, get_shop_table
from cartload.jobs.reports import register_tables
from cartload.jobs.upsert import upsert
from cartload.operators.landing import REQUIRED_FILES
from cartload.runtime.clock import utc_literal
from cartload.runtime.frames import union_by_name
from cartload.runtime.lock import exclusive_run
from cartload.runtime.scratch import materialize
from cartload.sources.catalog import Database
from cartload.sources.object_store import ObjectStore
from cartload.sources.table import Table
from cartload.specs import SHOP_TABLES
from cartload.streaming.running import for_each_batch


def refresh_on_notifications(
    events_df: DataFrame,
    store: ObjectStore,
    tables_location: str,
    archive_location: str,
    database_name: str,
    prefix: str = "",
) -> DataStreamWriter:
    """Validate each folder with a CSV upload event; load, catalog and archive the valid ones.

    Events only identify folders to check; the store is the source of truth. Events may therefore be
    late, duplicated or out of order. A batch costs three lookups per folder and never lists the
    store. Waiting and rejected folders stay in place. ``<tables_location>/_folders`` records each
    folder's latest outcome (see ``DropFolders``).
    """
    spark, key = store.spark, F.col("object_key")
    archive = Archive("notices", store, archive_location, prefix)
    database = Database(spark, database_name, tables_location)
    for spec in SHOP_TABLES:
        get_shop_table(spark, tables_location, spec)
    is_upload = (
        (F.col("event_name") == "created")
        & key.startswith(prefix)
        & key.endswith(".csv")
    )
    required_keys = F.explode(
        F.array(*(F.concat("folder", F.lit(name)) for name in REQUIRED_FILES))
    )

    def process_batch(batch_df: DataFrame, _batch_id: int) -> None:
        with exclusive_run(spark, tables_location):
            archive.finish_interrupted_run()
            folders_df = materialize(batch_df.distinct())
            drop_folders = DropFolders(store.look_up(folders_df.select(required_keys)))
            drop_folders.merge_into(tables_location)
            register_tables(database, tables_location)
            _upsert_reports(
                Table(spark, f"{tables_location}/_folders"),
                folders_df,
                drop_folders.outcomes,
            )
            archive.move(format_run_timestamp(), drop_folders.sound.objects)

    return for_each_batch(
        events_df.where(is_upload).select(get_folder(key).alias("folder")),
        process_batch,
    )


def _upsert_reports(
    report_table: Table, folders_df: DataFrame, outcomes_df: DataFrame
) -> None:
    # A folder with none of the required files may have been archived since its event. Its row has
    # a null checked_at, so it never overwrites an earlier outcome.
    empty_folders_df = folders_df.join(outcomes_df, "folder", "left_anti").withColumn(
        "status", F.lit(WAITING)
    )
    updates_df = union_by_name(
        [outcomes_df.withColumn("checked_at", utc_literal()), empty_folders_df]
    )
    updates_df = updates_df.withColumn("checked_on", F.col("checked_at").cast("date"))
    report_table.create_if_missing(updates_df.schema, "checked_on")
    upsert(
        report_table, updates_df, ["folder"], newer_by=["checked_at"], deduplicated=True
    )
