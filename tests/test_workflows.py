"""Test that workflows produce the same result when restarted after a failure at any step."""

import os
import time
import uuid
from datetime import datetime
from pathlib import Path

import pytest

from cartload.errors import InputRefusedError, RunInProgressError
from cartload.jobs import gated
from cartload.jobs import refresh as refresh_module
from cartload.jobs.archive import Archive
from cartload.jobs.drops import load_with_ledger, refresh_landing_zone
from cartload.jobs.fixed_names import FixedNameRefresh
from cartload.jobs.intake import Intake, Zones
from cartload.jobs.refresh import refresh
from cartload.jobs.run_log import refresh_each_delivery
from cartload.runtime.lock import exclusive_run
from cartload.sources.object_store import ObjectStore
from cartload.sources.table import Table
from cartload.specs import ORDERS
from cartload.streaming import drain
from tests.comparison import assert_rows
from tests.helpers import drop, read_files, stopped_at, write_files

FIRST = datetime(2025, 5, 1)
SECOND = datetime(2025, 5, 2)
VALID_DROP = drop(
    "delivery_id=1", products=["p", "p"], orders=["o"], order_items=["i", "j", "k"]
)
INVALID_DROP = drop(
    "delivery_id=2", products=["p", "q"], orders=["o", ""], order_items=["i"]
)
INCOMPLETE_DROP = drop("delivery_id=3", products=[], orders=["x"], order_items=["x"])


@pytest.fixture
def zones(tmp_path) -> Zones:
    write_files(tmp_path / "raw", VALID_DROP | INVALID_DROP | INCOMPLETE_DROP)
    return Zones(
        *(str(tmp_path / name) for name in ("raw", "tables", "results", "archive"))
    )


def assert_only_valid_files_archived(zones: Zones) -> None:
    assert read_files(zones.raw) == INVALID_DROP | INCOMPLETE_DROP
    archived = read_files(zones.archive)
    assert {key.partition("/")[2]: text for key, text in archived.items()} == VALID_DROP
    assert len({key.partition("/")[0] for key in archived}) == 1


@pytest.mark.parametrize(
    "stop",
    [
        (refresh_module, "run_query"),
        (ObjectStore, "move"),
        (ObjectStore, "move", 1, True),
        (Archive, "finish", 1, True),
    ],
    ids=["before validating", "before moving", "after moving", "at the very end"],
)
def test_refresh_recovers_after_interruption(spark, zones, stop):
    database = f"test_{uuid.uuid4().hex}"
    with stopped_at(*stop):
        refresh(spark, zones, database, FIRST)
    assert_rows(
        refresh(spark, zones, database, SECOND),
        [
            ("products", 1, 1, 1, 0, 1),
            ("orders", 1, 0, 1, 0, 1),
            ("order_items", 3, 0, 1, 3, 1),
        ],
    )
    assert spark.table(f"{database}.order_items").count() == 3
    assert_only_valid_files_archived(zones)


def test_refresh_without_new_data_preserves_tables_and_summary(spark, zones):
    database = f"test_{uuid.uuid4().hex}"
    initial_summary = refresh(spark, zones, database, FIRST, typed=True).collect()
    assert_rows(refresh(spark, zones, database, FIRST), initial_summary)
    assert_rows(refresh(spark, zones, database, SECOND), initial_summary)
    assert spark.table(f"{database}.orders").schema == ORDERS.schema


@pytest.mark.parametrize(
    "stop",
    [
        (Table, "replace_partitions", 3),
        (Archive, "plan"),
        (ObjectStore, "move", 1, True),
    ],
    ids=["before logging the second run", "before archiving", "after moving"],
)
def test_run_log_recovers_after_interruption(spark, zones, stop):
    with stopped_at(*stop):
        refresh_each_delivery(spark, zones, FIRST)
    assert_rows(
        refresh_each_delivery(spark, zones, SECOND),
        [
            (1, "succeeded", None, 1, 1, 3),
            (2, "failed", "Nulls found in column order_id", 2, 1, 3),
            (3, "waiting", None, 2, 1, 3),
        ],
    )
    assert (
        zones.table(spark, ORDERS).version().number == 2
    ), "created, then loaded only once"
    assert_only_valid_files_archived(zones)


def test_refresh_archives_only_loaded_files_and_retains_rejections(spark, zones):
    skipped = {
        "delivery_id=1/orders/_temporary/a.csv": "x",
        "delivery_id=4/orders/b.rar": "x",
    }
    skipped |= drop("delivery_id=4", products="a", orders="b", order_items="c")
    write_files(Path(zones.raw), skipped)
    database = f"test_{uuid.uuid4().hex}"
    for run_time in (FIRST, SECOND):
        with pytest.raises(InputRefusedError, match=r"\[2, 4\]"):
            refresh(spark, zones, database, run_time, strict=True)
    assert read_files(zones.raw) == INVALID_DROP | INCOMPLETE_DROP | skipped
    assert_rows(
        zones.refusals(spark)
        .read()
        .select("delivery_id", "table_name", "fault", "run_at"),
        [(2, "orders", "null_key", FIRST), (4, "orders", "unreadable", FIRST)],
    )


def test_reused_file_names_are_loaded_again_next_day(spark, tmp_path):
    zones = Zones(
        *(str(tmp_path / name) for name in ("raw", "tables", "results", "archive"))
    )
    for day, run_time in (("1", FIRST), ("2", SECOND)):
        write_files(tmp_path / "raw", drop(products=day, orders=day, order_items=day))
        refresh_each_delivery(spark, zones, run_time)
    assert_rows(zones.table(spark, ORDERS).read().select("order_id"), [("2",)])
    assert len(read_files(zones.archive)) == 6


@pytest.mark.parametrize(
    "stop",
    [(Table, "append"), (Archive, "plan"), (ObjectStore, "move")],
    ids=["before logging", "before archiving", "before moving"],
)
def test_fixed_name_refresh_preserves_uploads_after_interruption(spark, zones, stop):
    valid_files = drop(products="a", orders="bb", order_items="")
    write_files(Path(zones.raw), valid_files)
    with stopped_at(*stop):
        FixedNameRefresh(spark, zones).run(FIRST)
    FixedNameRefresh(spark, zones).run(FIRST)
    assert read_files(f"{zones.archive}/2025-05-01_00-00-00") == valid_files

    invalid_files = drop(products="xy", orders=["z", ""], order_items="z")
    write_files(Path(zones.raw), invalid_files)
    job = FixedNameRefresh(spark, zones)
    run = job.run(SECOND)
    assert (run.status, list(run.row_counts.values())) == ("failed", [2, 1, 0])
    assert job.run() == run and job.log.read().count() == 6
    assert invalid_files.items() <= read_files(zones.raw).items()


def test_file_replaced_after_validation_is_revalidated(spark, zones, monkeypatch):
    header = ",".join([*ORDERS.columns, "line_no"])
    files = drop(products="a", order_items="c") | {
        "orders.csv": f"{header}\n,b,,,,,1\n"
    }
    write_files(Path(zones.raw), files)
    replacements = [{"orders.csv": f"{header}\nno key,,,,,,1\n"}]

    def replace_orders(*_) -> None:
        write_files(Path(zones.raw), replacements.pop() if replacements else {})

    monkeypatch.setattr(Intake, "record_refusals", replace_orders)
    job = FixedNameRefresh(spark, zones)
    drain(job.watch(), f"{zones.results}/checkpoint")
    assert_rows(job.log.read().select("status").distinct(), [("failed",)])
    assert zones.table(spark, ORDERS).read().isEmpty()


def test_watcher_waits_for_all_required_files(spark, zones):
    job = FixedNameRefresh(spark, zones)
    for files in (drop(products="a", orders="b"), drop(order_items="c")):
        write_files(Path(zones.raw), files)
        drain(job.watch(), f"{zones.results}/checkpoint")
    runs_df = (
        job.log.read().where("table_name = 'orders'").select("status", "row_count")
    )
    assert_rows(runs_df, [("waiting", 0), ("succeeded", 1)])


@pytest.mark.parametrize(
    "after", [False, True], ids=["before merging", "after merging"]
)
def test_validate_and_upsert_recovers_after_interruption(spark, zones, after):
    non_null_columns = {"products": ["department"]}
    write_files(Path(zones.raw), drop("delivery_id=4", filler=" ", products="r"))
    with stopped_at(gated, "upsert", after=after):
        gated.validate_and_upsert(spark, zones.raw, zones.tables, non_null_columns)
    with pytest.raises(InputRefusedError) as exc_info:
        gated.validate_and_upsert(spark, zones.raw, zones.tables, non_null_columns)
    assert_rows(
        exc_info.value.report.where("table_name = 'products'").drop("table_name"),
        [
            (1, "loaded", None, 0, 1, 0, 1),
            (2, "loaded", None, 0, 1, 1, 2),
            (3, "loaded", None, 0, 0, 0, 2),
            (4, "refused", "Nulls found in column department", 1, 0, 0, 2),
        ],
    )
    orders = zones.table(spark, ORDERS)
    assert_rows(orders.read().select("order_id", "date"), [("o", None), ("x", None)])
    assert orders.version().number == 2, "created, then merged only once"


def test_ledger_records_each_error_once_and_retains_resolved_errors(spark, tmp_path):
    files = drop("good", products="p", orders="o", order_items="i") | drop(
        "open", orders=[""]
    )
    files |= drop("bad", products="q", orders=["", "x", ""])
    files["bad/order_items.csv"] = "date,id\n,\n"
    store = ObjectStore(spark, write_files(tmp_path / "store", files))
    load_args = store, f"{tmp_path}/tables", f"{tmp_path}/ledger"
    for run_time in (FIRST, SECOND):
        with pytest.raises(InputRefusedError):
            load_with_ledger(*load_args, run_time=run_time)
    assert_rows(
        Table(spark, f"{tmp_path}/tables/products").read().select("product_id"),
        [("p",)],
    )
    write_files(tmp_path / "store", drop("bad", orders="x", order_items="y"))
    assert_rows(
        load_with_ledger(*load_args).groupBy("fault", "record_no", "run_at").count(),
        [
            ("missing_column", 0, FIRST, 7),
            ("null_key", 1, FIRST, 2),
            ("null_key", 3, FIRST, 1),
        ],
    )


def test_waiting_delivery_is_loaded_once_complete(spark, zones):
    refresh_each_delivery(spark, zones, FIRST)
    write_files(Path(zones.raw), drop("delivery_id=3", products=["a", "b", "c"]))
    log_df = refresh_each_delivery(spark, zones, SECOND)
    expected = [("succeeded", 1), ("failed", 2), ("succeeded", 3)]
    assert_rows(log_df.select("status", "product_rows"), expected)


@pytest.mark.parametrize(
    "stop", [(Archive, "plan"), (ObjectStore, "move", 1, True)], ids=["merged", "moved"]
)
def test_landing_zone_refresh_recovers_after_interruption(spark, zones, stop):
    store = ObjectStore(spark, zones.raw)
    with stopped_at(*stop):
        refresh_landing_zone(store, zones.tables, zones.archive, run_time=FIRST)
    assert_rows(
        refresh_landing_zone(store, zones.tables, zones.archive, run_time=SECOND),
        [
            ("delivery_id=1/", "loaded", None, 1, 1, 3),
            ("delivery_id=2/", "null_key", "orders.csv", None, None, None),
            ("delivery_id=3/", "loaded", None, 0, 1, 1),
        ],
    )
    orders = Table(spark, f"{zones.tables}/orders")
    assert_rows(orders.read().select("order_id"), [("o",), ("x",)])
    assert orders.version().number == 2, "created, then merged only once"
    assert read_files(zones.raw) == INVALID_DROP


def test_concurrent_run_is_rejected(spark, zones):
    with exclusive_run(spark, zones.tables), pytest.raises(RunInProgressError):
        refresh_each_delivery(spark, zones)
    assert read_files(zones.raw) == VALID_DROP | INVALID_DROP | INCOMPLETE_DROP


def test_active_lease_is_renewed_and_stale_lease_expires(spark, tmp_path):
    write_files(tmp_path, {"_leases/1.held": ""})
    with pytest.raises(RunInProgressError), exclusive_run(spark, str(tmp_path)):
        pass
    os.utime(tmp_path / "_leases/1.held", (0, 0))
    with exclusive_run(spark, str(tmp_path), lease_seconds=2):
        time.sleep(2.5)
        with pytest.raises(RunInProgressError), exclusive_run(spark, str(tmp_path), 2):
            pass
