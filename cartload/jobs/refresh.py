"""End-to-end workflow for head office deliveries: load, catalog, validate, then archive."""

from collections.abc import Collection
from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from cartload.errors import InputRefusedError
from cartload.jobs.archive import Archive, format_run_timestamp
from cartload.jobs.inspection import DeliveryValidation
from cartload.jobs.intake import FAILED, SUCCEEDED, Intake, Zones
from cartload.jobs.reports import register_tables, run_query
from cartload.runtime.frames import literal_frame
from cartload.runtime.lock import exclusive_run
from cartload.runtime.threads import map_concurrently
from cartload.sources.catalog import Database
from cartload.sources.deliveries import list_deliveries, uploads
from cartload.sources.object_store import ObjectStore
from cartload.sources.table import Table
from cartload.specs import SHOP_TABLES

_SUMMARY_SCHEMA = """
    table_name string, row_count bigint, duplicates_dropped bigint, partition_count bigint,
    orphan_rows bigint, deliveries_archived bigint
"""

# Both joins are between plain scans, so AQE can split partitions skewed by a hot order or product.
TABLE_HEALTH_SQL = """
WITH partitions (table_name, size, orphans) AS (
    SELECT 'products', count(*), 0 FROM products GROUP BY department_id
    UNION ALL
    SELECT 'orders', count(*), 0 FROM orders GROUP BY date
    UNION ALL
    SELECT 'order_items', count(*), count_if(
        (item.order_id IS NOT NULL AND orders.order_id IS NULL)
        OR (item.product_id IS NOT NULL AND products.product_id IS NULL)
    )
    FROM order_items AS item
    LEFT JOIN orders ON item.order_id = orders.order_id
    LEFT JOIN products ON item.product_id = products.product_id
    GROUP BY item.date
    UNION ALL
    -- So that an empty table is listed too.
    VALUES ('products', 0, 0), ('orders', 0, 0), ('order_items', 0, 0)
)
SELECT table_name,
       sum(size) AS row_count,
       count_if(size > 0) AS partition_count,
       sum(orphans) AS orphan_rows
FROM partitions
GROUP BY table_name
"""


def refresh(
    spark: SparkSession,
    zones: Zones,
    database_name: str,
    run_time: datetime | None = None,
    *,
    typed: bool = False,
    strict: bool = False,
) -> DataFrame:
    """Overwrite the three tables with all valid deliveries and return a per-table summary.

    A delivery is accepted if it has rows for every table and no unreadable files, missing columns
    or null keys. Other deliveries stay in the raw zone, and their errors are logged to
    ``zones.refusals``. The tables are then registered and validated through the catalog before the
    loaded files are archived. If nothing is accepted, the tables and the summary are unchanged.
    Values are stored as raw strings or, with ``typed``, cleaned and cast to the table schemas.
    With ``strict``, a failed delivery raises InputRefusedError after all steps have completed.

    An interrupted run is safe to restart at any point. If archiving had begun, the next run only
    finishes archiving and returns the interrupted run's summary.
    """
    with exclusive_run(spark, zones.tables):
        archive = Archive("refresh", ObjectStore(spark, zones.raw), zones.archive)
        database = Database(spark, database_name, zones.tables)
        summary_table = Table(spark, f"{zones.results}/summary")
        files = (
            []
            if archive.finish_interrupted_run()
            else list_deliveries(spark, zones.raw)
        )
        intake = Intake(spark, files, typed)
        intake.record_refusals(zones.refusals(spark), run_time)
        outcomes = intake.outcomes()
        accepted_ids = {
            outcome.delivery_id for outcome in outcomes if outcome.status == SUCCEEDED
        }

        def overwrite_table(validation: DeliveryValidation) -> None:
            table = validation.guard(zones.table(spark, validation.spec))
            if accepted_ids:
                table.overwrite(
                    validation.batch(accepted_ids), validation.spec.partition_by
                )

        map_concurrently(spark, overwrite_table, intake.inspections)
        register_tables(database, zones.tables)
        if accepted_ids:
            health_df = run_query(
                database, TABLE_HEALTH_SQL, f"{zones.results}/table_health"
            )
            summary_table.overwrite(_summarise(health_df, intake, accepted_ids))
            archive.move(
                format_run_timestamp(run_time),
                uploads(spark, intake.files(accepted_ids)),
            )

        default_rows = [(spec.name, 0, 0, 0, 0, 0) for spec in SHOP_TABLES]
        summary_df = (
            summary_table.read()
            if summary_table.exists()
            else _create_summary_df(spark, default_rows)
        )
    if strict and (
        failed_ids := [
            outcome.delivery_id for outcome in outcomes if outcome.status == FAILED
        ]
    ):
        raise InputRefusedError(f"Deliveries refused: {failed_ids}", summary_df)
    return summary_df


def _summarise(
    health_df: DataFrame, intake: Intake, accepted_ids: Collection[int]
) -> DataFrame:
    source_counts = {
        validation.spec.name: validation.row_count(accepted_ids)
        for validation in intake.inspections
    }
    rows = [
        (
            name,
            row_count,
            source_counts[name] - row_count,
            partitions,
            orphans,
            len(accepted_ids),
        )
        for name, row_count, partitions, orphans in health_df.collect()
    ]
    return _create_summary_df(health_df.sparkSession, rows)


def _create_summary_df(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    return literal_frame(spark, rows, _SUMMARY_SCHEMA).coalesce(1)
