"""Test reports against a month-by-month reference calculation, for arbitrary reporting dates and rows."""

from collections import Counter
from datetime import date, timedelta

import pytest
from hypothesis import example, given, settings
from hypothesis import strategies as st

from stocktide import Settings
from stocktide.operators import history, ledgers, outlook
from stocktide.sources.sites import COMPANY
from tests.support.sources import make_source_df

HYPOTHESIS_SETTINGS = settings(
    max_examples=6, deadline=None, derandomize=True, database=None
)
REPORTING_DATES = st.dates(date(2019, 1, 1), date(2033, 1, 1))
# Each tuple is a sale or an open item: (days before the reporting date, amount in units of 0.25).
AGED_AMOUNTS = st.lists(
    st.tuples(st.integers(-45, 500), st.integers(-8, 60)), min_size=20, max_size=80
)
DAILY_AGED_AMOUNTS = [(age, age % 7) for age in range(-45, 500)]


def to_dated_amounts(as_of, aged_amounts):
    return [
        (as_of - timedelta(days=age), quarter_units / 4)
        for age, quarter_units in aged_amounts
    ]


def months_after(as_of, day):
    return 12 * (day.year - as_of.year) + day.month - as_of.month


@HYPOTHESIS_SETTINGS
@given(REPORTING_DATES, AGED_AMOUNTS, st.integers(-400, 400))
@example(date(2024, 2, 29), DAILY_AGED_AMOUNTS, 1)
@example(date(2025, 12, 31), DAILY_AGED_AMOUNTS, 0)
@example(date(2026, 1, 1), DAILY_AGED_AMOUNTS, -1)
def test_outlook_matches_reference_for_any_date(
    spark, as_of, aged_amounts, days_to_drop
):
    sales = to_dated_amounts(as_of, aged_amounts)
    drop_date = as_of + timedelta(days=days_to_drop)
    config = Settings(as_of=as_of, drop_timing="calendar")
    rows = [{"delivery_date": str(day), "cases_sold": cases} for day, cases in sales]
    products_df = make_source_df(
        spark,
        "products",
        [{"total_on_hand": 300, "next_drop_date": drop_date, "next_drop_cases": 70}],
    )
    positions_df = outlook.build_positions_with_pace(
        products_df,
        make_source_df(spark, "invoice_lines", rows).repartition(3),
        [COMPANY],
        as_of,
    )
    monthly_sales_df = outlook.pivot_recent_months(
        history.clean_history(
            make_source_df(spark, "sales_history", rows).repartition(5), config
        ),
        as_of,
    )
    (row,) = outlook.with_outlook(
        positions_df, monthly_sales_df, [COMPANY], products_df, config
    ).collect()

    trailing_totals = [
        sum(max(cases, 0) for day, cases in sales if 0 <= (as_of - day).days <= n)
        for n in (7, 30, 60, 90, 120)
    ]
    assert (
        [row.t7, row.t30, row.t60, row.t90, row.t120 or 0]
        == trailing_totals
        == sorted(trailing_totals)
    )
    assert (
        row.t30 + row.band_60_30 + row.band_90_60 + (row.band_120_90 or 0)
        == trailing_totals[-1]
    )

    cases_by_month = Counter()
    for day, cases in sales:
        cases_by_month[months_after(as_of, day)] += cases
    recent_cases, prior_year_cases = (
        sum(cases_by_month[month - lag] for month in (-1, -2, -3)) for lag in (0, 12)
    )
    trend = (
        max(-1, min(1, recent_cases / prior_year_cases - 1))
        if prior_year_cases
        else None
    )
    assert row.trend_yoy == (
        None if trend is None else pytest.approx(trend, abs=0.00501)
    )

    days_in_month = sum(
        months_after(as_of, as_of + timedelta(days=offset)) == 0
        for offset in range(-31, 31)
    )
    current_month_cases = (
        sum(max(cases, 0) for day, cases in sales if months_after(as_of, day) == 0)
        if trailing_totals[-1]
        else 0
    )
    stock = 300 - current_month_cases * (days_in_month / as_of.day - 1)
    for horizon in range(1, 7):
        stock += 70 * (months_after(as_of, drop_date) == horizon - 1)
        assert row[f"opening_stock_{horizon}"] == pytest.approx(stock, abs=1e-6)
        demand = (
            row.t30
            if trend is None
            else cases_by_month[horizon - 12] * (1 + row.trend_yoy)
        )
        assert row[f"forecast_{horizon}"] == pytest.approx(demand, abs=0.00501)
        stock -= row[f"forecast_{horizon}"]


@HYPOTHESIS_SETTINGS
@given(REPORTING_DATES, AGED_AMOUNTS, st.integers(1, 6))
@example(date(2026, 1, 31), DAILY_AGED_AMOUNTS, 3)
def test_aging_buckets_count_each_item_once_for_any_date(
    spark, as_of, aged_amounts, aging_months
):
    bills = to_dated_amounts(as_of, aged_amounts)
    config = Settings(as_of=as_of, aging_months=aging_months)
    expected = Counter()
    for day, total in bills:
        expected[
            (
                f"{day:%Y-%m}"
                if months_after(as_of, day) > -aging_months
                else f"{aging_months}+ Months Ago"
            )
        ] += total

    payables_df = make_source_df(
        spark,
        "ap_invoices",
        [{"due_date": day, "total": total} for day, total in bills],
    )
    balances_df = ledgers.by_month(
        ledgers.combine_liabilities(
            payables_df, make_source_df(spark, "po_lines", []), config
        ),
        config,
    )
    assert {row.bucket: row.balance for row in balances_df.collect()} == dict(expected)
