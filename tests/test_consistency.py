"""Tests that order-to-item reconciliation is exact for any cart size."""

import re

import pytest

from cartload.operators.consistency import reconcile_orders
from cartload.runtime.frames import literal_frame
from tests.comparison import assert_rows
from tests.helpers import get_query_plan

COLUMNS = "order_id string, user_id string, order_timestamp timestamp_ntz, date date"
COMPLETE_SEQUENCES = {
    f"{size} items": [*range(1, size + 1)] for size in (1, 63, 64, 65, 200)
}
INVALID_SEQUENCES = {
    "early repeat": [1, 1, 4, 4],
    "late repeat": [*range(1, 130), 129, 131],
    "same bit": [1, 66],
    "zero": [0, 2],
    "negative": [-63, 2],
    "null": [None, 2],
    "only null": [None],
    "extremes": [-(2**31), 2**31 - 1],
    "empty": [],
}


@pytest.fixture
def report(spark, as_if_large):
    carts = (
        COMPLETE_SEQUENCES
        | INVALID_SEQUENCES
        | {"stored twice": [1, 2], "other user": [1], None: [1]}
    )
    orders = [(name, "u", None, None) for name in [*carts, "stored twice"]]
    items = [
        (name, "u", None, None, pos)
        for name, positions in carts.items()
        for pos in positions
    ]
    items += [
        ("other user", None, None, None, 2),
        ("no such order", "u", None, None, 5),
    ]
    return reconcile_orders(
        literal_frame(spark, orders, COLUMNS),
        literal_frame(spark, items, f"{COLUMNS}, add_to_cart_order int"),
    )


def test_reports_only_invalid_sequences_and_mismatched_orders(report):
    expected = [
        (name, len(positions), 0, 0, 0, False)
        for name, positions in INVALID_SEQUENCES.items()
    ]
    expected += [
        ("other user", 2, 1, 0, 0, True),
        *[("stored twice", 4, 0, 0, 0, False)] * 2,
    ]
    assert_rows(report, [*expected, (None, 0, 0, 0, 0, False)])


def test_plan_does_not_group_by_cart_position(report):
    grouping_keys = re.findall(
        r"^Keys \[\d+\]: (.*)", get_query_plan(report), re.MULTILINE
    )
    assert grouping_keys and not any(
        "add_to_cart_order" in keys for keys in grouping_keys
    )
