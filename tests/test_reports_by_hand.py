"""Test the reports against hand-calculated results for seven order lines."""

from datetime import date

import pytest

from lading.queries.catalog import all_queries
from tests.comparison import assert_same_rows
from tests.made_up import line, write_order_lines

CANCELLED = "Shipping canceled"

ORDER_FIELDS = (
    "order_id order_item_id days_real days_scheduled delivery_status late_delivery_risk"
    " order_date shipping_date"
).split()
ITEM_FIELDS = (
    "product_card_id category_id order_item_quantity gross_sales order_item_discount"
    " order_item_discount_rate sales_per_customer order_item_profit_ratio order_profit_per_order"
).split()
SAMPLE_ORDER_LINES = [
    ((1, 1, 3, 2, "Late", 1, "1/2", "1/5"), (10, 1, 2, 100, 10, 0.1, 90, 0.5, 45), {}),
    # A line with conflicting order-level fields, then a duplicate of item 1 with a different amount.
    ((1, 2, 2, 2, "Done", 0, "1/2", "1/4"), (20, 2, 1, 50, 0, 0, 50, -0.2, -10), {}),
    ((1, 1, 3, 2, "Late", 1, "1/2", "1/5"), (10, 1, 2, 999, 10, 0.1, 989, 0.5, 45), {}),
    # Shipped early, but flagged as late.
    (
        (2, 4, 1, 2, "Done", 1, "1/29", "1/30"),
        (10, 1, 4, 200, 20, 0.1, 180, 0.25, 45),
        {},
    ),
    (
        (3, 5, 6, 4, CANCELLED, 0, "2/1", "2/7"),
        (20, 2, 1, 50, 0, 0, 50, 0.1, 5),
        {"source_file": "week2.csv", "market": None, "shipping_mode": "Sea"},
    ),
    (
        (4, 6, 4, 2, "Late", 0, "1/3", "1/7"),
        (10, 1, 1, 50, 0, 0, 50, 0.1, 5),
        {"source_file": "week2.csv", "customer_city": "Unknown"},
    ),
    # A returned item with a null late_delivery_risk flag.
    (
        (5, 7, 4, 2, "Late", None, "1/30", "2/1"),
        (10, 1, -2, -100, 0, 0, -100, 0.5, -50),
        {},
    ),
]


def unpivot_crosstab(columns, rows):
    return [
        (row, column, n)
        for row, counts in rows.items()
        for column, n in zip(columns, counts)
    ]


def january_date(day):
    return date(2021, 1, day)


def build_location_rollup_key(market, depth):
    return [market, "x", "x", "x", "x"][:depth] + [None] * (5 - depth)


EXPECTED_REPORTS = {
    "crosstab_status_deviation": unpivot_crosstab(
        [-1, 0, 1, 2],
        {"Late": [0, 0, 2, 2], "Done": [1, 1, 0, 0], CANCELLED: [0, 0, 0, 1]},
    ),
    "crosstab_risk_deviation": unpivot_crosstab(
        [-1, 0, 1, 2], {0: [0, 1, 0, 2], 1: [1, 0, 2, 0]}
    ),
    "crosstab_risk_status": unpivot_crosstab(
        ["Late", "Done", CANCELLED], {0: [1, 1, 1], 1: [2, 1, 0]}
    ),
    "risk_flag_check": [
        ("Late", 4, 1, 2, 1, 0),
        ("Done", 2, 0, 1, 0, 1),
        (CANCELLED, 1, 0, 1, 0, 0),
    ],
    "warehouse_load_gate": [
        ("week1.csv", 5, 0, 0, 1, 0, False),
        ("week2.csv", 2, 1, 0, 0, 0, True),
    ],
    "on_time_rate": [
        ("Air", "North", 3, 0, 3, 1, 1 / 3),
        ("Sea", "Unknown", 1, 1, 0, 0, None),
    ],
    "late_risk_distribution": [
        ("x", "Air", 3, 2, 2 / 3, 1.0),
        ("x", "Sea", 1, 0, 0.0, 0.0),
    ],
    "lead_time_trend": [
        (january_date(1), 3, 8 / 3, 2.0, 2 / 3),
        (date(2021, 2, 1), 1, 6.0, 4.0, 2.0),
    ],
    "order_volume_by_market": [("North", 3, 0.75), ("Unknown", 1, 0.25)],
    "delivery_drilldown": [
        (0, *build_location_rollup_key(None, 0), 4, 3, 1, 1 / 3),
        *[
            (depth, *build_location_rollup_key("North", depth), 3, 3, 1, 1 / 3)
            for depth in range(1, 6)
        ],
        *[
            (depth, *build_location_rollup_key("Unknown", depth), 1, 0, 0, None)
            for depth in range(1, 6)
        ],
    ],
    # The January 2 order is inside the rolling window on the 29th, but outside it on the 30th.
    "rolling_on_time_rate": [
        ("North", "Air", january_date(2), 1, 1, 0.0),
        ("North", "Air", january_date(29), 1, 2, 0.5),
        ("North", "Air", january_date(30), 1, 2, 0.5),
    ],
    "lead_time_percentiles": [("x", "Air", 3, 2.0, 3, 4, 4)],
    "open_orders_by_day": [
        ("North", january_date(d), 1, int(d == 4)) for d in (2, 3, 4, 29, 30, 31)
    ],
    "order_total_reconciliation": [
        (1, 90.0, 45.0, 2, 140.0, 35.0),
        (2, 180.0, 45.0, 1, 180.0, 45.0),
        (3, 50.0, 5.0, 1, 50.0, 5.0),
        (5, -100.0, -50.0, 1, -100.0, -50.0),
    ],
    "category_profitability": [
        (1, 1, "x", "x", 3, 200.0, 30.0, 170.0, 40.0, 40 / 170),
        (1, 2, "x", "x", 2, 100.0, 0.0, 100.0, -5.0, -0.05),
    ],
    "margin_by_discount": [
        ("x", 10, 2, 0, 270.0, 90.0, 1 / 3),
        ("x", 0, 3, 2, 0.0, -55.0, None),
    ],
    "product_sales_ranking": [(10, 3, 4, 200.0, 1, 2 / 3), (20, 2, 2, 100.0, 2, 1.0)],
    "late_sales_exposure": [
        (1, "Air", 3, 2, 200.0, 300.0),
        (2, "Air", 1, 1, 50.0, 50.0),
        (2, "Sea", 1, 0, 50.0, 0.0),
    ],
}


@pytest.fixture(scope="module")
def ledger(tmp_path_factory):
    lines = []
    for row_seq, (order, item, overrides) in enumerate(SAMPLE_ORDER_LINES):
        values = dict(zip(ORDER_FIELDS + ITEM_FIELDS, order + item))
        dates = {
            name: f"{values[name]}/2021 9:00"
            for name in ("order_date", "shipping_date")
        }
        defaults = {"market": "North", "shipping_mode": "Air"}
        lines.append(line(row_seq, **defaults | values | dates | overrides))
    return write_order_lines(tmp_path_factory.mktemp("ledger"), *lines)


@pytest.mark.parametrize("name", EXPECTED_REPORTS)
def test_report_matches_expected_rows(spark, ledger, name):
    assert_same_rows(
        all_queries()[name](spark, ledger).collect(), EXPECTED_REPORTS[name]
    )


def test_worst_lanes_requires_twenty_orders_and_breaks_ties_by_volume(spark, tmp_path):
    late_and_total_by_lane = {
        "A": (10, 20),
        "B": (11, 22),
        "C": (19, 19),
        "D": (15, 20),
    }
    orders = [
        (lane, n < late)
        for lane, (late, total) in late_and_total_by_lane.items()
        for n in range(total)
    ]
    lines = [
        line(n, order_country=country, days_real=1 + is_late)
        for n, (country, is_late) in enumerate(orders)
    ]
    assert_same_rows(
        all_queries()["worst_lanes"](
            spark, write_order_lines(tmp_path, *lines)
        ).collect(),
        [
            ("x", 1, "D", "x", 20, 15, 0.75),
            ("x", 2, "B", "x", 22, 11, 0.5),
            ("x", 3, "A", "x", 20, 10, 0.5),
        ],
    )
