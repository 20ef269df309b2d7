from datetime import datetime

from pyspark.sql import functions as F

from cartload.jobs.history import read_as_of, record_deliveries, initialize_history
from cartload.operators import history
from cartload.plans import time_travel_sql
from cartload.plans.sandbox import Sandbox
from cartload.runtime.frames import literal_frame
from cartload.sources.dataset import SCHEMAS
from cartload.specs import ORDERS, PRODUCTS
from tests.comparison import assert_matches_sql, assert_rows


def april(day: int) -> datetime:
    return datetime(2025, 4, day)


def make_timed_states(spark, *deliveries: tuple[int, int, str]):
    """Build timestamped states for product 'p', whose initial name is 'old'.

    Each delivery is a (delivery ID, arrival day in April, product name) tuple.
    """
    curated_df = literal_frame(
        spark, [("p", None, None, "old")], SCHEMAS["curated_products"]
    )
    raw_rows = [
        ("p", "", None, name, delivery_id, 1) for delivery_id, _, name in deliveries
    ]
    arrivals = [(delivery_id, april(day)) for delivery_id, day, _ in deliveries]
    states = history.table_states(
        PRODUCTS, curated_df, literal_frame(spark, raw_rows, SCHEMAS["raw_products"])
    )
    return history.with_landed_at(
        states, literal_frame(spark, arrivals, SCHEMAS["deliveries"])
    )


def test_record_deliveries_is_idempotent_and_order_independent(spark, awkward_data):
    sandbox = Sandbox(spark, awkward_data)
    table = sandbox.target("history")
    delivery_log = sandbox.table("deliveries")
    initialize_history(table, sandbox.curated(ORDERS))
    for predicate in (F.col("delivery_id") >= 3, F.col("delivery_id") <= 3):
        record_deliveries(
            table, ORDERS, sandbox.raw(ORDERS).where(predicate), delivery_log
        )
    snapshot = read_as_of(table, ORDERS, datetime(2025, 4, 19, 12))
    assert_matches_sql(snapshot, time_travel_sql.ORDERS_AS_OF, awkward_data)
    assert_rows(read_as_of(table, ORDERS, april(1)), sandbox.curated(ORDERS).collect())
    assert list(table.version().folders.values()).count("3") == 1


def test_reverted_change_creates_version_but_no_snapshot_diff(spark):
    states = make_timed_states(spark, (1, 1, " old "), (2, 2, "new"), (3, 3, "old"))
    versions = history.versions(PRODUCTS, states).drop(
        "product_id", "department_id", "department"
    )
    assert_rows(versions, [(1, "old", None, 2), (2, "new", 2, 3), (3, "old", 3, None)])
    assert history.diff_snapshots(PRODUCTS, states, april(1), april(3)).isEmpty()


def test_as_of_join_ignores_superseded_late_arriving_delivery(spark):
    states = make_timed_states(
        spark, (1, 2, "first"), (2, 6, "overtaken"), (3, 4, "third")
    )
    expected = {None: "old", april(1): "old", april(2): "first", april(7): "third"}
    facts = literal_frame(
        spark, zip("pppp", expected), "product_id string, at timestamp_ntz"
    )
    joined = history.join_as_of(facts, "at", PRODUCTS, states)
    assert_rows(joined.select("at", "product_name"), expected.items())
