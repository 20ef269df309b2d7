"""Table lifecycle tests: loading, recovery, rollback, retention and compaction."""

import os
import re
import uuid
from collections import Counter
from datetime import UTC, date, datetime
from pathlib import Path

import pyarrow.parquet as pq
import pytest
from pyspark.sql import functions as F
from cartload.jobs import compaction
from cartload.jobs.compaction import compact
from cartload.jobs.load import full_load, incremental_load
from cartload.jobs.retention import delete_inactive_users
from cartload.jobs.rollback import withdraw_delivery
from cartload.operators import ordering
from cartload.plans.sandbox import Sandbox
from cartload.plans.shared_sql import typed
from cartload.plans.tables import compact_table
from cartload.plans.tables_sql import INACTIVE_USER_DELETIONS
from cartload.sources.table import Table
from cartload.specs import ORDER_ITEMS, ORDERS
from cartload.streaming.ingest import upsert_rows
from tests.comparison import assert_matches_sql, assert_rows
from tests.helpers import csv_with_keys, drop, get_query_plan, stopped_at, write_files


def users_by_order(table: Table) -> dict[str, str]:
    return dict(table.read().select("order_id", "user_id").collect())


def upload(root: Path, files: dict[str, str], day: int) -> None:
    write_files(root, files)
    for name in files:
        os.utime(root / name, (0, datetime(2025, 4, day, tzinfo=UTC).timestamp()))


def test_delivery_rollbacks_interleaved_with_loads(spark, tmp_path):
    table = Table(spark, f"{tmp_path}/orders")

    def load_deliveries(
        keys_by_delivery: dict[int, str], revocable: bool = True
    ) -> None:
        source = tmp_path / uuid.uuid4().hex
        for delivery_id, keys in keys_by_delivery.items():
            write_files(
                source,
                drop(f"delivery_id={delivery_id}", str(delivery_id), orders=keys),
            )
        incremental_load(
            spark, ORDERS, str(source), table.location, revocable=revocable
        )

    write_files(tmp_path, {"orders.csv": csv_with_keys(ORDERS, "ab", "0")})
    full_load(spark, ORDERS, f"{tmp_path}/orders.csv", table.location)
    load_deliveries({1: "ac", 2: "abd", 3: "b"})
    with stopped_at(Table, "_publish"):
        withdraw_delivery(table, ORDERS, 2)
    assert users_by_order(table) == {"a": "2", "b": "3", "c": "1", "d": "2"}
    version = withdraw_delivery(table, ORDERS, 2)
    assert users_by_order(table) == {"a": "1", "b": "3", "c": "1"}
    assert (
        withdraw_delivery(table, ORDERS, 2)
        == withdraw_delivery(table, ORDERS, 9)
        == version
    )

    load_deliveries({4: "c"}, revocable=False)
    load_deliveries({2: "abd", 5: "bc"})
    for delivery_id in (3, 5):
        withdraw_delivery(table, ORDERS, delivery_id)
    assert users_by_order(table) == {"a": "1", "b": "0", "c": "4"}


def test_inactive_user_deletion_recovers_from_partial_failure(spark, small_data):
    sandbox = Sandbox(spark, small_data)
    cutoff = date(2025, 3, 18)
    for spec in (ORDERS, ORDER_ITEMS):
        sandbox.store(spec)
    with stopped_at(Table, "replace_partitions", after=True):
        delete_inactive_users(spark, sandbox.zones.tables, cutoff)
    delete_inactive_users(spark, sandbox.zones.tables, cutoff)
    expected_sql = f"""
        SELECT table_name, date, rows_after AS rows_before, 0::BIGINT AS rows_deleted, rows_after
        FROM ({INACTIVE_USER_DELETIONS}) WHERE rows_after > 0
    """
    assert_matches_sql(
        delete_inactive_users(spark, sandbox.zones.tables, cutoff),
        expected_sql,
        small_data,
    )


def test_compaction_fills_files_and_skips_compacted_partitions(
    spark, tmp_path, as_if_large
):
    table = Table(spark, str(tmp_path))
    id_col = F.col("id")
    partition_col = F.when(id_col < 230, "hot").when(id_col < 240, "é")
    df = spark.range(250).select(
        (id_col % 7).alias("value"), partition_col.alias("part")
    )
    table.overwrite(spark.createDataFrame([(1, "done")], df.schema), "part")
    for _ in range(3):
        table.append(df)
    expected = table.read().collect()
    skipped_files = table.read(partitions={"done"}).inputFiles()
    assert_rows(
        compact(table, rows_per_file=100),
        [("hot", 690, 3, 7), ("é", 30, 3, 1), (None, 30, 3, 1), ("done", 1, 1, 1)],
    )
    assert_rows(table.read(), expected)
    assert table.read(partitions={"done"}).inputFiles() == skipped_files
    hot_files = table.read(partitions={"hot"}).inputFiles()
    assert Counter(pq.read_metadata(file).num_rows for file in hot_files) == {
        100: 6,
        90: 1,
    }
    compacted_version = table.version()
    compact(table, rows_per_file=100)
    assert table.version() == compacted_version


def test_stored_position_aggregates_before_sorting(spark, tmp_path, monkeypatch):
    table, plans = Table(spark, str(tmp_path)), []
    version = table.overwrite(
        spark.range(6).selectExpr("id", "string(id % 2) AS part"), "part"
    )
    monkeypatch.setattr(
        ordering, "materialize", lambda df: plans.append(get_query_plan(df)) or df
    )
    numbered_df = ordering.with_stored_position(
        table.read_located(version), version.partition()
    )
    assert_rows(
        numbered_df.drop("id"), [(part, pos) for part in "01" for pos in (1, 2, 3)]
    )
    assert (
        re.search(r"^\(\d+\) (Sort|HashAggregate)", plans[0], re.MULTILINE)[1]
        == "HashAggregate"
    )


def test_compaction_parallelism_scales_with_table_size(spark, tmp_path, monkeypatch):
    table = Table(spark, str(tmp_path))
    table.overwrite(spark.range(400))
    monkeypatch.setattr(compaction, "ROWS_PER_WRITER", 20)
    assert_rows(
        compact(table, rows_per_file=10).select("row_count", "files_after"), [(400, 40)]
    )
    writer_ids = {Path(file).name.split("-")[1] for file in table.read().inputFiles()}
    assert len(writer_ids) > int(spark.conf.get("spark.sql.shuffle.partitions"))


@pytest.mark.parametrize("dataset", ["awkward_data", "empty_data"])
def test_appended_deliveries_compact_to_minimum_file_count(spark, request, dataset):
    data_dir = request.getfixturevalue(dataset)
    expected_sql = f"""
        SELECT date, count(*) AS row_count, count(DISTINCT delivery_id) AS delivery_count,
               (count(*) + 49) // 50 AS files_after
        FROM {typed(ORDER_ITEMS)} GROUP BY date
    """
    report_df = compact_table(spark, data_dir, 50).where(
        "files_before >= delivery_count"
    )
    assert_matches_sql(report_df.drop("files_before"), expected_sql, data_dir)
