"""Streaming results match batch results in any arrival order, across micro-batches and restarts."""

import os
import time
from collections.abc import Callable
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from cartload.plans import streams_sql
from cartload.plans.sandbox import Sandbox
from cartload.runtime.scratch import scratch_location
from cartload.sources.object_store import ObjectStore
from cartload.sources.table import Table
from cartload.specs import ORDER_ITEMS, ORDERS, PRODUCTS
from cartload.streaming import drain, files, follow, ingest, monitors, totals
from cartload.streaming.matching import match_items_to_orders
from cartload.streaming.notices import refresh_on_notifications
from tests.comparison import assert_matches_sql, assert_rows
from tests.datasets import generate_edge_case_tables, write_rows
from tests.helpers import csv_with_keys, drop, read_files, stopped_at, write_files

NUM_CHUNKS = 3


class ChunkedDataset(Sandbox):
    """Edge-case dataset whose streamed tables arrive in chunks of shuffled rows."""

    def __init__(self, spark, folder: Path, *streamed_tables: str):
        super().__init__(spark, folder)
        self.tables = generate_edge_case_tables()
        self._streamed = streamed_tables
        for name, rows in self.tables.items():
            self._write(
                name, 0, rows[::NUM_CHUNKS] if name in streamed_tables else rows
            )

    def run(
        self, build_writer: Callable[[], DataStreamWriter], stop_after_write: int = 1
    ) -> None:
        """Run three micro-batches, interrupting the second after a table write and replaying it."""
        checkpoint = self.location("checkpoint")
        drain(build_writer(), checkpoint)
        self.send(1)
        with stopped_at(Table, "replace_partitions", stop_after_write, after=True):
            drain(build_writer(), checkpoint)
        self.send(2)
        drain(build_writer(), checkpoint)

    def send(self, chunk_index: int) -> None:
        for name in self._streamed:
            self._write(name, chunk_index, self.tables[name][chunk_index::NUM_CHUNKS])

    def _write(self, name: str, chunk_index: int, rows: list[tuple]) -> None:
        staging_path = Path(self.folder, f"{name}.parquet", "_draft")
        write_rows(staging_path, name, rows)
        staging_path.rename(staging_path.with_name(f"{chunk_index}.parquet"))


@pytest.mark.parametrize("stop_after_write", [1, 2])
def test_upsert_matches_batch_result(spark, tmp_path, stop_after_write):
    dataset = ChunkedDataset(spark, tmp_path, "raw_orders")
    dataset.tables["raw_orders"] += [
        (None, " ", None, None, None, None, 99, n) for n in range(NUM_CHUNKS)
    ]
    dataset.send(0)
    table = dataset.store(ORDERS)
    quarantine = dataset.target("keyless")
    stream = dataset.stream("raw_orders")
    dataset.run(
        lambda: ingest.upsert_rows(stream, ORDERS, table, quarantine), stop_after_write
    )
    assert_matches_sql(
        table.read().select(ORDERS.columns), streams_sql.CURRENT_ORDERS, tmp_path
    )
    missing_key_sql = "FROM raw_orders WHERE coalesce(trim(order_id), '') = ''"
    assert_matches_sql(quarantine.read(), missing_key_sql, tmp_path)


def test_deduplication_matches_batch_result(spark, tmp_path):
    dataset = ChunkedDataset(spark, tmp_path, "raw_order_items")
    table = dataset.target("distinct")
    stream = dataset.stream("raw_order_items")
    dataset.run(lambda: ingest.append_distinct_rows(stream, ORDER_ITEMS, table))
    assert_matches_sql(table.read(), streams_sql.DISTINCT_ITEM_RECORDS, tmp_path)


def test_daily_revenue_matches_batch_result(spark, tmp_path):
    dataset = ChunkedDataset(spark, tmp_path, "raw_orders")
    table = dataset.target("totals")
    dataset.run(
        lambda: totals.maintain_daily_revenue(
            dataset.stream("raw_orders"), dataset.target("ledger"), table
        )
    )
    assert_matches_sql(table.read(), streams_sql.CORRECTED_DAILY_REVENUE, tmp_path)


def test_running_stream_removes_date_with_no_remaining_orders(spark, tmp_path):
    sandbox = Sandbox(spark, tmp_path)
    table = sandbox.target("totals")
    source_dir = tmp_path / "raw_orders.parquet"
    source_dir.mkdir()
    writer = totals.maintain_daily_revenue(
        sandbox.stream("raw_orders"), sandbox.target("ledger"), table
    )
    query = follow(writer, sandbox.location("checkpoint"), "100 milliseconds")
    versions = [(1, "5", "2025-04-01"), (3, "7", None), (2, "9", "2025-04-02")]
    try:
        for delivery_id, amount, day in versions:
            order = ("1", "A", "U", None, amount, day, delivery_id, 1)
            write_rows(tmp_path / "draft", "raw_orders", [order])
            (tmp_path / "draft").rename(source_dir / f"{delivery_id}.parquet")
            query.processAllAvailable()
    finally:
        query.stop()
    assert_rows(table.read(), [(None, 1, 7.0)])


def test_hourly_department_counts_match_batch_result(spark, tmp_path):
    dataset = ChunkedDataset(spark, tmp_path, "curated_order_items")
    table = dataset.target("counts")
    stream = dataset.stream("curated_order_items")
    dataset.run(
        lambda: totals.maintain_hourly_department_counts(
            stream, dataset.curated(PRODUCTS), table
        )
    )
    assert_matches_sql(
        table.read().drop("month"), streams_sql.HOURLY_DEPARTMENT_COUNTS, tmp_path
    )


def test_delivery_metrics_match_batch_result(spark, tmp_path):
    dataset = ChunkedDataset(spark, tmp_path, "raw_order_items")
    table = dataset.target("m")
    stream = dataset.stream("raw_order_items")
    log = dataset.table("export_log")
    dataset.run(lambda: monitors.monitor_deliveries(stream, ORDER_ITEMS, log, table))
    assert_matches_sql(table.read(), streams_sql.DELIVERY_METRICS, tmp_path)


def test_drop_folder_status_matches_batch_result(spark, tmp_path):
    dataset = ChunkedDataset(spark, tmp_path, "upload_events")
    table = dataset.target("folders")
    dataset.run(
        lambda: monitors.track_drop_folders(
            dataset.stream("upload_events"), "raw-data/", table
        )
    )
    status_df = table.read().drop("last_day")
    assert_matches_sql(
        status_df, streams_sql.FOLDER_STATUS_FROM_NOTIFICATIONS, tmp_path
    )


@pytest.mark.parametrize("stop_after_write", [1, 2])
def test_item_order_join_matches_batch_result(spark, tmp_path, stop_after_write):
    dataset = ChunkedDataset(spark, tmp_path, "raw_order_items", "raw_orders")
    inputs = (
        dataset.stream("raw_order_items"),
        dataset.stream("raw_orders"),
        dataset.curated(ORDERS),
    )
    arrivals = dataset.target("arrivals")
    statuses = dataset.target("statuses")
    dataset.run(
        lambda: match_items_to_orders(*inputs, arrivals, statuses), stop_after_write
    )
    actual_df = statuses.read().select("id", "order_id", "status", "order_delivery_id")
    assert_matches_sql(actual_df, streams_sql.ITEM_MATCH_STATUS, tmp_path)


@pytest.mark.parametrize(
    "stop",
    [(files, "merge_uploaded_rows"), (ObjectStore, "move", 1, True)],
    ids=["before merging", "after moving"],
)
def test_file_ingest_recovers_from_failure(spark, tmp_path, stop):
    root = tmp_path / "the store"
    store = ObjectStore(spark, str(root))
    table = Table(spark, f"{tmp_path}/items")
    rejections = Table(spark, f"{tmp_path}/refusals")
    newer = {"a/order_items.csv": csv_with_keys(ORDER_ITEMS, ["1"], "newer")}
    older = {"b/order_items.csv": csv_with_keys(ORDER_ITEMS, ["1", "2"], "older")}
    invalid = {
        "c/order_items.csv": csv_with_keys(ORDER_ITEMS, ["3", ""]),
        "d/order_items.csv": "id\n",
    }

    def run_ingest() -> None:
        job = files.FileIngest(
            store, "raw/", ORDER_ITEMS, table, rejections, f"{root}/archive"
        )
        drain(job.stream(), f"{tmp_path}/checkpoint")

    write_files(root / "raw", newer)
    run_ingest()
    write_files(root / "raw", older | invalid)
    os.utime(root / "raw/b/order_items.csv", (0, 0))
    with stopped_at(*stop):
        run_ingest()
    run_ingest()
    assert_rows(table.read().select("id", "user_id"), [("1", "newer"), ("2", "older")])
    assert_rows(
        rejections.read().select("object_key", "fault"),
        [
            ("raw/c/order_items.csv", "null_key"),
            ("raw/d/order_items.csv", "missing_columns"),
        ],
    )
    assert read_files(root / "raw") == invalid
    assert sorted(read_files(root / "archive").values()) == sorted(
        (newer | older).values()
    )


def test_file_ingest_loads_reuploads_and_cleans_up_scratch_files(spark, tmp_path):
    raw_dir = tmp_path / "store/raw"
    store = ObjectStore(
        spark, write_files(raw_dir.parent, {"raw/a/orders.csv": "unusable"})
    )
    table = Table(spark, f"{tmp_path}/orders")
    rejections = Table(spark, f"{tmp_path}/refusals")
    job = files.FileIngest(
        store, "raw/", ORDERS, table, rejections, f"{tmp_path}/archive"
    )
    scratch_dir = Path(scratch_location(spark)).parent
    paths_before = set(scratch_dir.glob("*"))
    drain(job.stream(), f"{tmp_path}/checkpoint")
    assert set(scratch_dir.glob("*")) == paths_before and rejections.read().count() == 1

    query = follow(job.stream(), f"{tmp_path}/checkpoint", "100 milliseconds")
    try:
        for folder, key in (("a", "mended"), ("a", "sent again"), ("_b", "hidden")):
            write_files(raw_dir, {f"{folder}/draft": csv_with_keys(ORDERS, [key])})
            upload_path = (raw_dir / folder / "draft").rename(
                raw_dir / folder / "orders.csv"
            )
            deadline = time.monotonic() + 120
            while (
                upload_path.exists() and query.isActive and time.monotonic() < deadline
            ):
                time.sleep(0.1)
    finally:
        query.stop()
    assert_rows(
        table.read().select("order_id"), [("mended",), ("sent again",), ("hidden",)]
    )


@pytest.mark.parametrize(
    "stop",
    [(Table, "replace_partitions", 2), (ObjectStore, "move")],
    ids=["merging", "moving"],
)
def test_notifications_trigger_load_when_folder_is_complete(spark, tmp_path, stop):
    sandbox = Sandbox(spark, tmp_path)
    root = tmp_path / "store"
    unnotified = drop("raw/quiet", products="q", orders="q", order_items="q")
    invalid = drop("raw/bad", products="b", orders=[""], order_items="b")
    store = ObjectStore(spark, write_files(root, unnotified | invalid))

    def upload_and_process(
        batch_id: int, uploads: dict[str, str], *extra_keys: str
    ) -> None:
        write_files(root, uploads)
        events = [
            (batch_id, datetime(2025, 4, 1), "created", key)
            for key in (*uploads, *extra_keys)
        ]
        write_rows(
            tmp_path / f"upload_events.parquet/{batch_id}.parquet",
            "upload_events",
            events,
        )
        job_args = (
            store,
            sandbox.zones.tables,
            f"{root}/archive",
            sandbox.database_name,
            "raw/",
        )
        writer = refresh_on_notifications(sandbox.stream("upload_events"), *job_args)
        drain(writer, f"{tmp_path}/checkpoint")

    upload_and_process(0, drop("raw/a", products="p", orders="o"), "raw/bad/orders.csv")
    with stopped_at(*stop):
        upload_and_process(1, drop("raw/a", order_items="ij"))
    upload_and_process(2, {}, "raw/a/orders.csv", "raw/none/stray.csv")
    assert_rows(
        spark.table(f"{sandbox.database_name}.order_items").select("id"), ["i", "j"]
    )
    assert_rows(
        sandbox.target("_folders").read().select("folder", "status"),
        [("raw/a/", "loaded"), ("raw/bad/", "null_key"), ("raw/none/", "waiting")],
    )
    assert {f"raw/{key}" for key in read_files(root / "raw")} == {*unnotified, *invalid}


@pytest.mark.parametrize(
    ("job", "corrected", "table_scans"),
    [("rows", 1, 1), ("rows", 19_999, 0), ("revenue", 1, 0)],
)
def test_small_batch_scans_bounded_number_of_rows(
    spark, tmp_path, monkeypatch, as_if_large, job, corrected, table_scans
):
    """A micro-batch reads only the partitions it changes plus at most one scan of its key range."""
    sandbox = Sandbox(spark, tmp_path)
    rows_read = spark.sparkContext.accumulator(0)
    table = sandbox.target("orders")
    aux_table = sandbox.target("other")
    if job == "rows":
        table.create_if_missing(ORDERS.schema, "date")

    def process_delivery(delivery_id: int, order_ids) -> None:
        dates = {n: f"2025-04-{n // 1000 + delivery_id:02d}" for n in order_ids}
        orders = [
            (None, f"{n:05d}", None, None, "1", dates[n], delivery_id, n) for n in dates
        ]
        write_rows(
            tmp_path / f"raw_orders.parquet/{delivery_id}.parquet", "raw_orders", orders
        )
        stream = sandbox.stream("raw_orders")
        if job == "rows":
            drain(
                ingest.upsert_rows(stream, ORDERS, table, aux_table),
                f"{tmp_path}/checkpoint",
            )
        else:
            drain(
                totals.maintain_daily_revenue(stream, table, aux_table),
                f"{tmp_path}/checkpoint",
            )

    process_delivery(1, range(20_000))
    count_udf = F.udf(lambda _: rows_read.add(1) or True, "boolean")
    original_scan = Table._scan
    counting_filter = count_udf("_metadata.row_index")
    monkeypatch.setattr(
        Table, "_scan", lambda *args: original_scan(*args).where(counting_filter)
    )
    process_delivery(2, [corrected, 20_000])
    assert 1000 <= rows_read.value <= 20_000 * table_scans + 4100
