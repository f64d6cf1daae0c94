"""Tie and boundary cases that random data rarely covers, with hand-calculated expected results."""

from datetime import date, timedelta

from pyspark.sql import functions as F

from stocktide.plans import audits, cash, sales, stock
from tests.support.compare import collect_sorted_tuples


def test_code_starting_at_abc_threshold_gets_lower_volume_class(spark, source):
    volumes = {"P1": 80, "P2": 10, "P4": 5, "P3": 5}
    lines = [
        {"product_id": product_id, "delivery_date": "2025-10-17", "cases_sold": cases}
        for product_id, cases in enumerate(volumes.values(), 1)
    ]
    source_dir = source(
        products=[{"product_code": code} for code in volumes], invoice_lines=lines
    )
    classes_df = sales.abc_classes(spark, source_dir)
    assert collect_sorted_tuples(
        classes_df, "product_code", "sales_rank", "abc_class"
    ) == [
        ("P1", 1, "A"),
        ("P2", 2, "B"),
        ("P3", 3, "B"),
        ("P4", 4, "C"),
    ]


def test_transfers_are_prioritized_by_shortfall_then_display_order(spark, source):
    product = {
        "nj_available": 12.9,
        "ca_available": -3.1,
        "il_available": -4,
        "va_available": -6,
    }
    plan_df = stock.transfer_plan(spark, source(products=[product]))
    assert collect_sorted_tuples(plan_df.drop("product_id")) == [
        ("CAW1", 4, 4, 0),
        ("ILL1", 4, 2, 2),
        ("VAW1", 6, 6, 0),
    ]


def test_constant_demand_needs_no_safety_stock_and_reorders_only_below_reorder_point(
    spark, source
):
    mondays = [date(2025, 4, 14) + timedelta(weeks=week) for week in range(26)]
    lines = [
        {"product_id": product_id, "delivery_date": day, "cases_sold": 2}
        for product_id in (1, 2)
        for day in mondays
    ]
    source_dir = source(
        products=[{"nj_available": 8}, {"nj_available": 7.75}], invoice_lines=lines
    )
    levels_df = stock.safety_stock(spark, source_dir)
    assert collect_sorted_tuples(levels_df.drop("warehouse")) == [
        (1, 2, 0, 0, 8, False),
        (2, 2, 0, 0, 8, True),
    ]


def test_duplicate_bills_match_within_seven_days_but_not_transitively(spark, source):
    bills = [
        {"due_date": f"2025-05-{day}", "currency": None} for day in (24, 17, 10, 17)
    ]
    bills.append({"due_date": "2025-05-17", "currency": "$"})
    duplicates_df = audits.duplicate_payables(spark, source(ap_invoices=bills))
    assert collect_sorted_tuples(
        duplicates_df, "bill_id", "first_bill_id", "match_count"
    ) == [(2, 1, 1), (3, 2, 1), (4, 1, 3)]


def test_accounts_with_balances_equal_to_the_cent_share_a_rank(spark, source):
    balances = [("A", 0.1), ("A", 0.2), ("B", 0.3), (None, 0.25)]
    invoices = [
        {"account": account, "balance": balance, "due_date": "2025-10-16"}
        for account, balance in balances
    ]
    aging_df = cash.receivable_aging(spark, source(ar_invoices=invoices))
    assert collect_sorted_tuples(aging_df, "account", "collection_rank") == [
        ("A", 1),
        ("B", 1),
        (None, 3),
    ]


def test_stock_aging_uses_fifo(spark, source):
    levels = {
        "05-01": 10,
        "07-19": 30,
        "08-01": 25,
        "09-17": 33,
        "10-17": 20,
        "10-18": 99,
    }
    updates = [
        {"changed_at": f"2025-{day}", "on_hand": level} for day, level in levels.items()
    ]
    aging_df = stock.stock_aging(spark, source(stock_updates=updates))
    assert collect_sorted_tuples(aging_df) == [
        (1, "SBC1", 20, 8, 12, 0, (8 * 30 + 12 * 90) / 20)
    ]


def test_lost_sales_equal_expected_demand_minus_orders_during_stockout(spark, source):
    updates = [
        {"changed_at": "2025-09-01", "on_hand": 50},
        {"changed_at": "2025-09-21", "on_hand": 0},
    ]
    lines = [
        {"created_at": "2025-09-20T23:59", "cases_sold": 40},
        {"created_at": "2025-09-21", "cases_sold": 5},
    ]
    lost_sales_df = stock.lost_sales_estimate(
        spark, source(stock_updates=updates, invoice_lines=lines)
    )
    assert collect_sorted_tuples(lost_sales_df) == [(1, "SBC1", 20, 10, 40, 5, 15)]


def test_stock_is_allocated_to_earliest_delivery_first(spark, source):
    lines = [
        {"delivery_date": f"2025-10-{day}", "cases_sold": 4} for day in (25, 17, 18, 20)
    ]
    orders_df = stock.order_allocation(
        spark, source(products=[{"nj_on_hand": 5.5}], invoice_lines=lines)
    )
    assert collect_sorted_tuples(
        orders_df, F.day("delivery_date"), "allocated", "short"
    ) == [(18, 4, 0), (20, 1.5, 2.5), (25, 0, 4)]


def test_purchase_payments_follow_payment_terms(spark, source):
    cost_by_terms = {"Prepaid": 10, "2% 10 Net 60": 100}
    source_dir = source(
        products=[
            {"product_code": terms, "product_family": terms, "nj_item_cost": cost}
            for terms, cost in cost_by_terms.items()
        ],
        po_lines=[{"product_family": terms, "terms": terms} for terms in cost_by_terms],
        invoice_lines=[
            {"product_id": product_id, "delivery_date": "2025-09-20", "cases_sold": 3}
            for product_id in (1, 2)
        ],
    )
    payments_df = stock.purchase_cash_plan(spark, source_dir)
    assert collect_sorted_tuples(payments_df, "payment_month", "amount") == [
        (date(2025, 11, 1), 140),
        (date(2026, 3, 1), 1400),
    ]
