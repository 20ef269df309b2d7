"""End-to-end tests that run each CLI command against real files."""

import uuid
from datetime import datetime

import pytest

from cartload.cli import main
from cartload.sources.table import Table
from cartload.specs import ORDERS, SHOP_TABLES
from tests.comparison import assert_rows
from tests.datasets import write_rows
from tests.helpers import csv_with_keys, read_files, write_files
from tests.workbook_builder import build_workbook

DROP_FILES = {spec.file_name: csv_with_keys(spec, ["v", "w"]) for spec in SHOP_TABLES}


@pytest.fixture
def run(spark, tmp_path, capsys, monkeypatch):
    """Provide a CLI runner that expands '@' to `tmp_path` and returns the captured output."""
    monkeypatch.setattr("cartload.cli.build_session", lambda master: spark)

    def run_command(command: str, *extra_args: str, status: int = 0) -> str:
        assert (
            main(
                [arg.replace("@", str(tmp_path)) for arg in command.split()]
                + [*extra_args]
            )
            == status
        )
        return "".join(capsys.readouterr())

    return run_command


def read_order_ids(spark, location):
    return Table(spark, str(location)).read().select("order_id")


def test_load_upsert_and_query_by_sql(run, tmp_path):
    write_files(
        tmp_path,
        {"a.csv": DROP_FILES["orders.csv"], "b.csv": csv_with_keys(ORDERS, ["w", "x"])},
    )
    assert "no table" in run("upsert orders @/b.csv @/tables/orders", status=1)
    run("load orders @/a.csv @/tables/orders")
    run("upsert orders @/b.csv @/tables/orders")
    assert "conflicting type" in run(
        "upsert orders @/b.csv @/tables/orders --typed", status=1
    )
    query = "SELECT array_join(sort_array(collect_list(order_id)), '-') FROM orders"
    assert "v-w-x" in run(
        f"sql --database t{uuid.uuid4().hex} @/tables @/results", query
    )


def test_refreshes_and_validates_tables_from_csv_files(run, tmp_path):
    write_files(tmp_path / "raw", DROP_FILES)
    database_option = f"--database t{uuid.uuid4().hex}"
    run(
        f"refresh @/raw @/tables @/results @/archive --run-time 2025-05-02 {database_option}"
    )
    assert read_files(tmp_path / "archive/2025-05-02_00-00-00") == DROP_FILES
    assert "false" not in run(f"validate @/tables @/results {database_option}")
    assert "succeeded" not in run("refresh-each @/raw @/tables @/results @/archive")


def test_ingests_drop_folders_and_rebuilds_table_from_archive(run, spark, tmp_path):
    write_files(tmp_path / "raw-data/shop1", DROP_FILES | {"notes.txt": "stray"})
    assert "true" in run("readiness @")
    assert "loaded" in run("land @ @/tables @/archive")
    assert "notes.txt" in run("archive @")
    run("rebuild orders @/archive @/recovered")
    assert_rows(read_order_ids(spark, tmp_path / "recovered"), [("v",), ("w",)])


def test_loads_workbooks_then_streams_rows(run, spark, tmp_path):
    write_files(
        tmp_path / "books",
        {"april.xlsx": build_workbook({"sheet": [["order_id"], [17]]})},
    )
    assert "april.xlsx" in run("convert-workbooks orders @/books @/csv")
    run("load-workbooks orders @/books @/csv @/orders")
    write_rows(
        tmp_path / "rows/1.parquet", "raw_orders", [(None, "18", *[None] * 4, 1, 1)]
    )
    run("stream-rows orders @/rows @/orders @/checkpoint")
    assert_rows(read_order_ids(spark, tmp_path / "orders"), [("17",), ("18",)])


def test_streams_files_into_table(run, spark, tmp_path):
    write_files(tmp_path / "raw-data/shop1", DROP_FILES)
    run("stream-files orders @ @/orders @/archive @/checkpoint")
    assert_rows(read_order_ids(spark, tmp_path / "orders"), [("v",), ("w",)])


def test_saves_named_query_result(run, spark, tmp_path, small_data):
    run("--save @/profile query null_profile", small_data)
    assert spark.read.parquet(f"{tmp_path}/profile").count() == 19


def test_validation_failures_are_reported_and_set_exit_status(run, tmp_path):
    write_files(
        tmp_path / "raw-data/shop1",
        DROP_FILES | {"orders.csv": csv_with_keys(ORDERS, "v", "")},
    )
    gate_option = "--gate orders.user_id"
    assert "column user_id" in run(
        f"load orders @/raw-data @/orders {gate_option}", status=3
    )
    assert "column user_id" in run(
        f"upsert-all @/raw-data @/tables {gate_option}", status=3
    )
    write_files(tmp_path / "raw-data/shop1", {"orders.csv": "order_id\n"})
    assert "missing_column" in run("load-drops @ @/tables @/ledger", status=3)


def test_table_load_time_travel_rollback_and_maintenance(run, spark, tmp_path):
    write_files(tmp_path / "raw", DROP_FILES)
    assert "succeeded" in run("watch @/raw @/tables @/results @/archive @/checkpoint")
    loaded_at = (
        Table(spark, f"{tmp_path}/tables/orders").version().written_at.isoformat()
    )
    write_files(
        tmp_path, {"new/delivery_id=7/orders.csv": csv_with_keys(ORDERS, ["wrong"])}
    )
    run("upsert orders @/new @/tables/orders --revocable")
    assert "wrong" not in run(f"read @/tables/orders --as-of {loaded_at}")
    assert "removed" in run("withdraw orders @/tables/orders 7")
    assert "files_after" in run("compact @/tables/orders --rows-per-file 1")
    assert "rows_deleted" in run("delete-inactive @/tables 2025-03-18")
    assert_rows(read_order_ids(spark, tmp_path / "tables/orders"), [("v",), ("w",)])


def test_loads_uploads_by_timestamp_or_event_notification(run, spark, tmp_path):
    write_files(tmp_path / "raw-data/shop1", DROP_FILES)
    run("load-uploads orders @ @/by_time --evolve")
    upload_event = (1, datetime(2025, 4, 1), "created", "raw-data/shop1/orders.csv")
    write_rows(tmp_path / "notices/1.parquet", "upload_events", [upload_event])
    database_option = f"--database t{uuid.uuid4().hex}"
    run(f"stream-notices @/notices @ @/tables @/archive @/checkpoint {database_option}")
    for table in ("by_time", "tables/orders"):
        assert_rows(read_order_ids(spark, tmp_path / table), [("v",), ("w",)])
