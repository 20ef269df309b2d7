"""Jobs that ingest the shops' drop folders. A folder has one file for each of the three tables."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from cartload.errors import InputRefusedError
from cartload.functions.object_keys import get_folder, get_file_name
from cartload.jobs.archive import Archive, format_run_timestamp
from cartload.jobs.intake import WAITING, get_shop_table
from cartload.jobs.landing import merge_uploaded_rows, screen_files
from cartload.jobs.load import LOADED
from cartload.operators.landing import REQUIRED_FILES, readiness
from cartload.operators.merge import find_new_or_changed_rows
from cartload.operators.screening import NULL_KEY
from cartload.runtime.clock import utc_literal
from cartload.runtime.frames import union_by_name
from cartload.runtime.lock import exclusive_run
from cartload.runtime.scratch import materialize
from cartload.runtime.threads import map_concurrently
from cartload.sources.csv_files import read_rows
from cartload.sources.object_store import Listing, ObjectStore
from cartload.sources.table import Table
from cartload.specs import ORDER_ITEMS, ORDERS, PRODUCTS, SHOP_TABLES, TableSpec

_ROW_COUNT_COLUMNS = {
    "product_rows": PRODUCTS,
    "order_rows": ORDERS,
    "item_rows": ORDER_ITEMS,
}


class DropFolders:
    """The drop folders in a listing and their validation results.

    A folder is 'waiting' until it contains all three files. The first file with a missing column
    or a null key sets its status to 'missing_columns' or 'null_key'. Valid folders get 'loaded'.

    Attributes:
        outcomes: Each folder's ``status``, plus its ``failed_file`` or per-file distinct key counts.
        sound: The three files of each folder that passed validation.
    """

    def __init__(self, files: Listing):
        self._spark = files.store.spark
        folders_df = materialize(readiness(files.objects))
        self._complete = _required_files(files, folders_df.where("ready"))
        self._verdicts = union_by_name(
            map_concurrently(self._spark, self._judge, SHOP_TABLES)
        )
        waiting_df = folders_df.where(~F.col("ready")).select(
            "folder", F.lit(WAITING).alias("status")
        )
        self.outcomes = materialize(
            union_by_name([_summarize_by_folder(self._verdicts), waiting_df])
        )
        self.sound = _required_files(
            files, self.outcomes.where(F.col("status") == LOADED)
        )

    def merge_into(self, tables_path: str) -> None:
        """Upsert the valid folders into the three tables, keeping the latest upload of each key."""

        def upsert_table(spec: TableSpec) -> None:
            rows_df = read_rows(self.sound.named(spec.file_name), spec.columns)
            merge_uploaded_rows(
                get_shop_table(self._spark, tables_path, spec), spec, rows_df
            )

        map_concurrently(self._spark, upsert_table, SHOP_TABLES)

    def record_faults(self, ledger: Table, run_time: datetime | None) -> None:
        """Append the complete folders' validation errors to the ledger, skipping existing entries.

        Each entry has ``object_key``, ``record_no`` (0 for the header), ``column_name``, ``fault``
        ('missing_column' or 'null_key') and ``run_at``, the time the error was first detected.
        """
        rejected_df = self._verdicts.where(F.isnotnull("fault"))
        missing_columns_df = rejected_df.select(
            "object_key",
            F.lit(0).cast("bigint").alias("record_no"),
            F.explode("missing_columns").alias("column_name"),
            F.lit("missing_column").alias("fault"),
        )
        rejected_objects_df = materialize(
            self._complete.objects.join(rejected_df, "object_key", "left_semi")
        )

        def find_null_keys(spec: TableSpec) -> DataFrame:
            files = replace(self._complete, objects=rejected_objects_df).named(
                spec.file_name
            )
            rows_df = read_rows(files, [spec.key])
            rows_df = rows_df.where(
                F.array_contains("header", spec.key) & F.isnull(spec.key)
            )
            null_keys_df = rows_df.select(
                "object_key", "record_no", F.lit(spec.key), F.lit(NULL_KEY)
            )
            return null_keys_df.toDF(*missing_columns_df.columns)

        errors_df = materialize(
            union_by_name(
                [
                    missing_columns_df,
                    *map_concurrently(self._spark, find_null_keys, SHOP_TABLES),
                ]
            )
        )
        audit_columns = {"run_at": utc_literal(run_time)}
        ledger.create_if_missing(errors_df.withColumns(audit_columns).schema)
        new_errors_df = materialize(find_new_or_changed_rows(errors_df, ledger.read()))
        if not new_errors_df.isEmpty():
            ledger.append(new_errors_df.withColumns(audit_columns))

    def _judge(self, spec: TableSpec) -> DataFrame:
        aggregations = {"keys": F.count_distinct(spec.key)}
        return screen_files(self._complete.named(spec.file_name), spec, aggregations)[
            1
        ].verdicts


def refresh_landing_zone(
    store: ObjectStore,
    tables_path: str,
    archive_path: str,
    prefix: str = "",
    run_time: datetime | None = None,
    ledger_path: str | None = None,
) -> DataFrame:
    """Validate, load and archive the drop folders under ``prefix``; return one outcome per folder.

    Valid folders (see ``DropFolders``) are upserted into the tables under ``tables_path`` and then
    archived. The others stay in place, and their validation errors are appended to the table at
    ``ledger_path``, if given. An archived folder is omitted from later outcomes until one of the
    three required files lands there again.

    A restart completes any interrupted archive run first and never merges the same data twice.
    """
    spark = store.spark
    with exclusive_run(spark, tables_path):
        archive = Archive("landing", store, archive_path, prefix)
        outcomes_table = Table(spark, f"{tables_path}/_outcomes", run_time)
        if not archive.finish_interrupted_run():
            drop_folders = DropFolders(
                _exclude_archived_folders(store.list(prefix), archive)
            )
            if ledger_path:
                drop_folders.record_faults(Table(spark, ledger_path), run_time)
            drop_folders.merge_into(tables_path)
            outcomes_table.overwrite(drop_folders.outcomes)
            archive.move(format_run_timestamp(run_time), drop_folders.sound.objects)
        return outcomes_table.read()


def load_with_ledger(
    store: ObjectStore,
    tables_path: str,
    ledger_path: str,
    prefix: str = "",
    run_time: datetime | None = None,
) -> DataFrame:
    """Load the valid drop folders, record all validation errors, and return the full error ledger.

    No files are moved, and reruns are idempotent for both the tables and the ledger. If any folder
    was rejected, InputRefusedError is raised at the end, with the ledger as its report.
    """
    spark = store.spark
    with exclusive_run(spark, tables_path):
        drop_folders = DropFolders(store.list(prefix))
        ledger = Table(spark, ledger_path)
        drop_folders.record_faults(ledger, run_time)
        drop_folders.merge_into(tables_path)
    return raise_if_refused(drop_folders.outcomes, ledger.read())


def raise_if_refused(outcomes_df: DataFrame, report_df: DataFrame) -> DataFrame:
    """Return the report, or raise InputRefusedError with it if any folder was rejected."""
    if rejected_count := outcomes_df.where(F.isnotnull("failed_file")).count():
        raise InputRefusedError(f"Drop folders refused: {rejected_count}", report_df)
    return report_df


def _summarize_by_folder(validation_df: DataFrame) -> DataFrame:
    file_name = get_file_name("object_key")
    failed_file_position = F.when(
        F.isnotnull("fault"), F.array_position(F.lit(list(REQUIRED_FILES)), file_name)
    )
    row_counts = [
        F.when(
            F.count("fault") == 0,
            F.max(F.when(file_name == spec.file_name, F.col("keys"))),
        ).alias(column)
        for column, spec in _ROW_COUNT_COLUMNS.items()
    ]
    return validation_df.groupBy(get_folder("object_key").alias("folder")).agg(
        F.coalesce(F.min_by("fault", failed_file_position), F.lit(LOADED)).alias(
            "status"
        ),
        F.min_by(file_name, failed_file_position).alias("failed_file"),
        *row_counts,
    )


def _required_files(files: Listing, folders_df: DataFrame) -> Listing:
    """Filter the listing to the three required table files in the given folders."""
    required_files = files.where(get_file_name("object_key").isin(*REQUIRED_FILES))
    matched_files = _filter_by_folders(required_files, folders_df, "left_semi")
    return replace(matched_files, objects=materialize(matched_files.objects))


def _exclude_archived_folders(files: Listing, archive: Archive) -> Listing:
    """Exclude archived folders that are empty or contain only a marker or non-required files."""
    folder = get_folder("object_key").alias("folder")
    active_folders_df = files.objects.where(
        get_file_name("object_key").isin(*REQUIRED_FILES)
    ).select(folder)
    archived_folders_df = (
        archive.moved_keys()
        .select(folder)
        .join(active_folders_df, "folder", "left_anti")
    )
    return _filter_by_folders(files, archived_folders_df, "left_anti")


def _filter_by_folders(files: Listing, folders_df: DataFrame, how: str) -> Listing:
    objects_df = files.objects.withColumn("folder", get_folder("object_key"))
    return replace(
        files, objects=objects_df.join(folders_df, "folder", how).drop("folder")
    )
