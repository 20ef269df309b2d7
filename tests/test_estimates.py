"""Tests that estimates and samples stay within their documented error bounds."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from cartload.jobs.sample import write_audit_sample
from cartload.operators.profiling import distinct_profile, find_hot_keys
from cartload.plans import insights, profiles, quality
from cartload.plans.sandbox import Sandbox
from cartload.specs import ORDER_ITEMS, ORDERS
from tests.comparison import assert_rows, connect


@pytest.fixture(params=["medium_data", "awkward_data", "empty_data"])
def data(request) -> str:
    return request.getfixturevalue(request.param)


@pytest.fixture
def exact(data):
    with connect(data) as connection:
        yield lambda sql: connection.sql(sql).fetchall()


def is_close(estimate: int, expected: int) -> bool:
    return abs(estimate - expected) <= max(0.05 * expected, 2) and (estimate == 0) == (
        expected == 0
    )


def test_distinct_profile(spark, data, exact):
    profile = profiles.approx_distinct_profile(spark, data).collect()
    assert len(profile) == 19
    for table, column, value_count, estimate in profile:
        sql = f"SELECT count(*), count(DISTINCT {column}) FROM raw_{table} WHERE {column} <> ''"
        ((exact_count, exact_distinct),) = exact(sql)
        assert value_count == exact_count and is_close(estimate, exact_distinct)


def test_distinct_estimates_do_not_depend_on_partitioning(spark):
    baseline, partitioned = (
        distinct_profile(spark.range(0, 200_000, 1, n), ["id"]).first() for n in (1, 7)
    )
    assert baseline == partitioned and is_close(baseline.distinct_estimate, 200_000)


def test_active_users(spark, data, exact):
    orders = exact(
        "SELECT date, user_id FROM curated_orders WHERE date || user_id IS NOT NULL"
    )
    daily_rows = insights.approx_active_users(spark, data).collect()
    assert {row.date: row.order_count for row in daily_rows} == Counter(
        day for day, _ in orders
    )
    for window_end, _, *estimates in daily_rows:
        for estimate, window_days in zip(estimates, (1, 7, math.inf), strict=True):
            users = {
                user
                for day, user in orders
                if 0 <= (window_end - day).days < window_days
            }
            assert is_close(estimate, len(users))


def test_amount_quantiles(spark, data, exact):
    finite_orders = "curated_orders WHERE isfinite(total_amount)"
    amounts_by_date = dict(
        exact(f"SELECT date, list(total_amount) FROM {finite_orders} GROUP BY date")
    )
    for day, count, *estimates in insights.approx_amount_quantiles(
        spark, data
    ).collect():
        amounts = amounts_by_date.pop(day)
        assert count == len(amounts)
        for estimate, quantile in zip(estimates, (0.5, 0.9, 0.99), strict=True):
            assert estimate in amounts
            assert (
                sum(amount < estimate for amount in amounts)
                <= (quantile + 0.005) * count
            )
            assert sum(amount <= estimate for amount in amounts) >= int(
                (quantile - 0.005) * count
            )
    assert not amounts_by_date


def assert_hot_keys(hot_keys: list, counts: Counter) -> None:
    hot_keys, total = sorted(hot_keys, key=lambda row: row.hot_rank), counts.total()
    assert [row.hot_rank for row in hot_keys] == list(
        range(1, min(len(counts), 10) + 1)
    )
    assert sorted(hot_keys, key=lambda row: -row.estimated_rows) == hot_keys
    omitted_keys = counts.keys() - {row.key_value for row in hot_keys}
    assert len(omitted_keys) == len(counts) - len(hot_keys)
    max_omitted_count = max((counts[key] for key in omitted_keys), default=0)
    for row in hot_keys:
        assert row.value_count == total
        assert abs(row.estimated_rows - counts[row.key_value]) <= 0.001 * total
        assert max_omitted_count - counts[row.key_value] <= 0.002 * total


def test_hot_keys(spark, data, exact):
    hot_keys = profiles.approx_hot_keys(spark, data).collect()
    for column in ("product_id", "user_id", "order_id"):
        sql = f"SELECT {column}, count(*) FROM raw_order_items WHERE {column} <> '' GROUP BY 1"
        assert_hot_keys(
            [row for row in hot_keys if row.column_name == column],
            Counter(dict(exact(sql))),
        )


def test_hot_keys_on_unique_column(spark):
    hot_keys = find_hot_keys(spark.range(0, 50_000, 1, 2), ["id"]).collect()
    assert_hot_keys(hot_keys, Counter(map(str, range(50_000))))


def test_audit_sample_size_is_within_tolerance_per_date(spark, data, exact):
    audit_df = quality.audit_sample(spark, data)
    sql = """
        SELECT order_id, count(id), any_value(curated_orders.date)
        FROM curated_orders LEFT JOIN curated_order_items USING (order_id) GROUP BY order_id
    """
    orders = exact(sql)
    assert_rows(audit_df.drop("sampled"), [order[:2] for order in orders])
    sampled_ids = {row.order_id for row in audit_df.collect() if row.sampled}
    by_date = [
        [order for order in orders if order[2] == day] for day in {o[2] for o in orders}
    ]
    for group in [orders, *by_date]:
        sample_size = sum(order_id in sampled_ids for order_id, _, _ in group)
        assert abs(sample_size - 0.05 * len(group)) <= 3 + 5 * math.sqrt(
            0.0475 * len(group)
        )


def test_audit_sample_writes_sampled_orders_with_all_their_items(spark, awkward_data):
    sandbox = Sandbox(spark, awkward_data)
    orders = sandbox.curated(ORDERS)
    items = sandbox.curated(ORDER_ITEMS)
    audit_df = write_audit_sample(orders, items, sandbox.zones.tables, rate=0.5, seed=7)
    is_sampled = F.col("order_id").isin(
        [row.order_id for row in audit_df.collect() if row.sampled]
    )
    assert_rows(sandbox.target("orders").read(), orders.where(is_sampled).collect())
    assert_rows(sandbox.target("order_items").read(), items.where(is_sampled).collect())
    resampled_df = write_audit_sample(
        orders.where(is_sampled), items, sandbox.location("again"), 0.5, 7
    )
    assert all(row.sampled for row in resampled_df.collect())
