"""Tests that the roll-forward minimizes shuffled rows and handles edge cases consistently at any data volume."""

from datetime import date

import pytest

from stocktide.operators.sales import HIGH_VOLUME_PRODUCT_ROWS
from stocktide.plans import stock
from tests.support.compare import collect_sorted_tuples
from tests.support.shuffles import count_shuffled_rows

MAY = date(2025, 5, 1)
READINGS = [
    {"changed_at": "2025-05-01T23:00", "on_hand": 10},
    {"changed_at": "2025-05-03T08:00", "on_hand": 6},
]


def test_scan_filters_out_deliveries_before_first_reading(spark, source, configure):
    configure({"spark.sql.maxMetadataStringLength": "2000"})
    lines = [
        {"delivery_date": day}
        for day in (
            "2024-12-24",
            "2025-05-01",
            "2025-05-02",
            "2025-05-03",
            "2025-05-04",
        )
    ]
    monthly_df = stock.stock_roll_forward(
        spark, source(stock_updates=READINGS, invoice_lines=lines)
    )
    plan = monthly_df._jdf.queryExecution().executedPlan().toString().splitlines()
    scans = [
        line for line in plan if "FileScan" in line and "invoice_lines.parquet" in line
    ]
    assert scans and all("> Subquery" in scan for scan in scans)
    assert collect_sorted_tuples(monthly_df) == [(1, "SBC1", MAY, 10, 0, 2, 2, 6)]


@pytest.mark.parametrize("readings", [[], [{"changed_at": "2025-05-01"}], READINGS[:1]])
def test_returns_no_rows_with_fewer_than_two_known_stock_levels(
    spark, source, readings
):
    source_dir = source(
        stock_updates=readings, invoice_lines=[{"delivery_date": "2025-05-02"}]
    )
    assert collect_sorted_tuples(stock.stock_roll_forward(spark, source_dir)) == []


@pytest.mark.parametrize(
    "empty_lines", [0, HIGH_VOLUME_PRODUCT_ROWS], ids=["quiet", "busy"]
)
@pytest.mark.parametrize("place", [(1, "SBC1"), (None, "SBC1"), (1, None)])
def test_keeps_null_keys_and_deduplicates_readings_but_not_invoice_lines(
    spark, source, place, empty_lines
):
    key_values = dict(zip(("product_id", "warehouse"), place))
    readings = [
        {"update_id": 1, "changed_at": "2025-05-01T23:00", "on_hand": 10},
        {"update_id": 9, "changed_at": "2025-05-03T07:00", "on_hand": 70},
        {"update_id": 3, "changed_at": "2025-05-03T08:00", "on_hand": -2},
        {"update_id": 2, "changed_at": "2025-05-03T08:00", "on_hand": 80},
        {"update_id": None, "changed_at": "2025-05-03T08:00", "on_hand": 90},
        {"update_id": 4, "changed_at": "2025-05-03T09:00", "on_hand": None},
        {"update_id": 5, "changed_at": None, "on_hand": 99},
        {"update_id": None, "changed_at": "2025-05-04T00:00", "on_hand": 1},
    ]
    sales = [
        ("2025-05-02", 4),
        ("2025-05-03", -1),
        ("2025-05-03", None),
        ("2025-05-04", 1),
        (None, 50),
    ]
    sales += [("2025-05-03", 0)] * empty_lines
    lines = [
        {"line_id": 1, "delivery_date": day, "cases_sold": cases}
        for day, cases in sales
    ]
    source_dir = source(
        stock_updates=[row | key_values for row in readings] * 2,
        invoice_lines=[row | key_values for row in lines] * 2,
    )
    assert collect_sorted_tuples(stock.stock_roll_forward(spark, source_dir)) == [
        (*place, MAY, 10, 5, 8, 6, 1)
    ]


def test_shuffles_each_reading_and_delivery_once(spark, source):
    product_days = [
        (product, f"2025-05-{day:02}") for product in range(10) for day in range(1, 31)
    ]
    readings = [
        {"product_id": product, "changed_at": day, "on_hand": 5}
        for product, day in product_days
    ]
    lines = [
        {"product_id": product, "delivery_date": day} for product, day in product_days
    ]
    monthly_df = stock.stock_roll_forward(
        spark, source(stock_updates=readings, invoice_lines=lines)
    )
    assert len(readings) < count_shuffled_rows(monthly_df) <= len(readings) + len(lines)


def test_preaggregates_high_volume_product_by_day_before_shuffle(spark, source):
    lines = [{"delivery_date": "2025-05-02"}] * HIGH_VOLUME_PRODUCT_ROWS
    monthly_df = stock.stock_roll_forward(
        spark, source(stock_updates=READINGS * 1000, invoice_lines=lines)
    )
    assert count_shuffled_rows(monthly_df) < 10
    assert collect_sorted_tuples(monthly_df) == [
        (
            1,
            "SBC1",
            MAY,
            10,
            HIGH_VOLUME_PRODUCT_ROWS - 4,
            HIGH_VOLUME_PRODUCT_ROWS,
            0,
            6,
        )
    ]
