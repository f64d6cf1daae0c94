"""Tests with hand-calculated expected values, using a non-default reporting date."""

from dataclasses import replace
from datetime import date

import pytest

from stocktide import Settings
from stocktide.operators import history, ledgers, outlook, planning, sales, terms
from stocktide.sources.sites import COMPANY, Site
from tests.support.compare import collect_sorted_tuples
from tests.support.sources import make_source_df

APRIL_SETTINGS = Settings(as_of=date(2021, 4, 15))
NJ = Site("NJ", "SBC1", receives_drops=True, wh_no=0)
CA = Site("CA", "CAW1", receives_drops=False, wh_no=1)

DELIVERIES = {
    "01-01": 5,
    "02-01": 8,
    "03-01": 24,
    "03-20": 10,
    "04-02": 6,
    "04-05": -3,
    "04-12": 14,
    "04-25": 4,
}
LINES = [
    {"delivery_date": f"2021-{day}", "cases_sold": cases}
    for day, cases in DELIVERIES.items()
]
HISTORY = [
    {"delivery_date": f"{month}/10/{year}", "cases_sold": cases}
    for year, monthly_cases in {
        2020: [10, 20, 20, 15, 10, 20, 30, 40, 50, 60],
        2021: [10, 20, 30],
    }.items()
    for month, cases in enumerate(monthly_cases, 1)
]
STOCK = {
    "total_on_hand": 200,
    "total_committed": 50,
    "nj_on_hand": 200,
    "nj_available": 120,
}


def build_outlook(
    spark,
    products=(STOCK,),
    lines=LINES,
    past=HISTORY,
    settings=APRIL_SETTINGS,
    sites=(COMPANY,),
):
    monthly_sales_df = outlook.pivot_recent_months(
        history.clean_history(make_source_df(spark, "sales_history", past), settings),
        settings.as_of,
    )
    products = make_source_df(spark, "products", products)
    lines = make_source_df(spark, "invoice_lines", lines)
    positions_df = outlook.build_positions_with_pace(
        products, lines, sites, settings.as_of
    )
    return outlook.with_outlook(
        positions_df, monthly_sales_df, sites, products, settings
    ).orderBy("wh_no", "product_id")


def get_horizon_values(row, prefix, horizon=6):
    return [row[f"{prefix}_{month}"] for month in range(1, horizon + 1)]


def test_outlook_computes_sales_metrics_and_projected_stock_for_single_product(spark):
    company_row, site_row = build_outlook(spark, sites=(COMPANY, NJ, CA)).collect()
    for row in (company_row, site_row):
        assert (row.t7, row.t30, row.t60, row.t90, row.t120, row.this_month) == (
            14,
            30,
            54,
            62,
            67,
            24,
        )
        assert (row.band_120_90, row.band_90_60, row.band_60_30) == (5, 8, 24)
        assert (row.trend_30d, row.trend_7d, row.trend_yoy, row.run_rate) == (
            0.2,
            1.0,
            0.2,
            48,
        )
        assert (row.sales_m13, row.sales_m12, row.sales_m11, row.sales_m10) == (
            20,
            15,
            10,
            20,
        )
        assert get_horizon_values(row, "forecast") == [12, 24, 36, 48, 60, 72]
        assert get_horizon_values(row, "opening_stock") == [176, 164, 140, 104, 56, -4]
    assert (company_row.months_cover, site_row.months_cover) == (5.0, 4.0)


STOCK_WITHOUT_DROP = [176, 164, 140, 104, 56, -4]


@pytest.mark.parametrize(
    ("timing", "expected"),
    [
        (
            "legacy",
            [
                [276, 364, 340, 304, 256, 196],
                [176, 164, 240, 204, 156, 96],
                [176, 164, 240, 204, 156, 96],
                STOCK_WITHOUT_DROP,
                [176, 164, None, None, None, None],
            ],
        ),
        (
            "calendar",
            [
                [276, 264, 240, 204, 156, 96],
                [176, 264, 240, 204, 156, 96],
                STOCK_WITHOUT_DROP,
                STOCK_WITHOUT_DROP,
                [176, None, None, None, None, None],
            ],
        ),
    ],
)
def test_drop_timing_controls_when_drop_is_added_to_projected_stock(
    spark, timing, expected
):
    drops = [
        ("2021-04-20", 100),
        ("2021-05-20", 100),
        ("2020-05-20", 100),
        (None, 100),
        ("2021-05-20", None),
    ]
    products = [
        {**STOCK, "next_drop_date": drop_date, "next_drop_cases": cases}
        for drop_date, cases in drops
    ]
    rows = build_outlook(
        spark, products, settings=replace(APRIL_SETTINGS, drop_timing=timing)
    ).collect()
    assert [get_horizon_values(row, "opening_stock") for row in rows] == expected


def test_transfer_supplied_site_excludes_drops_and_lists_products_on_order(spark):
    product = {
        "ca_on_hand": 0,
        "ca_on_order": 25,
        "next_drop_date": "2021-04-20",
        "next_drop_cases": 100,
    }
    (row,) = build_outlook(spark, [product], sites=(NJ, CA)).collect()
    assert (row.report, get_horizon_values(row, "opening_stock")) == ("CA", [0] * 6)


def test_max_horizon_forecast_uses_history_through_previous_month(spark):
    (row,) = build_outlook(
        spark, settings=replace(APRIL_SETTINGS, horizon=11)
    ).collect()
    assert get_horizon_values(row, "forecast", 11)[6:] == [0, 0, 12, 24, 36]


def test_oldest_band_is_null_and_future_deliveries_are_ignored_without_recent_sales(
    spark,
):
    (row,) = build_outlook(spark, lines=[{"delivery_date": "2021-04-25"}]).collect()
    assert (row.t120, row.band_120_90, row.months_cover) == (None, None, None)
    assert (row.t90, row.t30, row.this_month, row.run_rate) == (0, 0, 0, 0)


@pytest.mark.parametrize(
    ("past", "last_april", "trend", "forecast"),
    [
        ({}, None, None, 30),
        ({"1/1/2015": 9}, 0, None, 30),
        ({"1/1/2020": 4, "2/1/2020": -4, "5/1/2020": 7, "3/1/2021": 9}, 0, None, 30),
        ({"1/1/2020": 3, "5/1/2020": 7, "3/1/2021": 9}, 0, 1.0, 14),
        ({"1/1/2020": 3, "5/1/2020": 7, "3/1/2021": -9}, 0, -1.0, 0),
    ],
    ids=["unknown", "long quiet", "no base", "tripled", "all returned"],
)
def test_forecast_falls_back_to_last_30_days_only_when_trend_is_null(
    spark, past, last_april, trend, forecast
):
    past_sales = [
        {"delivery_date": delivery_date, "cases_sold": cases}
        for delivery_date, cases in past.items()
    ]
    (row,) = build_outlook(spark, past=past_sales).collect()
    assert (row.sales_m12, row.trend_yoy, row.forecast_1) == (
        last_april,
        trend,
        forecast,
    )


def test_window_bounds_are_inclusive_and_renamed_item_is_not_duplicated(spark):
    deliveries = [
        ("04-07", 1, "New"),
        ("04-08", 2, "Old"),
        ("04-15", 4, None),
        ("04-16", 8, "A later name"),
    ]
    lines = [
        {"delivery_date": f"2021-{day}", "cases_sold": cases, "item_name": name}
        for day, cases, name in deliveries
    ]
    windows_df = sales.compute_windows_with_item_name(
        make_source_df(spark, "invoice_lines", lines),
        make_source_df(spark, "products", [{}]),
        APRIL_SETTINGS.as_of,
    )
    assert collect_sorted_tuples(
        windows_df, "item_name", "t7", "t30", "this_month"
    ) == [("New", 6, 7, 15)]


def test_products_in_same_family_share_history_until_forecast_is_split(spark):
    products = [STOCK, {**STOCK, "product_code": "P2"}]
    outlook_df = build_outlook(
        spark,
        products,
        [*LINES, {"product_id": 2, "delivery_date": "2021-03-01", "cases_sold": 33}],
    )
    assert collect_sorted_tuples(outlook_df, "forecast_1") == [(12,), (12,)]
    split_df = planning.split_forecast(outlook_df, APRIL_SETTINGS).filter("horizon = 1")
    assert collect_sorted_tuples(split_df, "product_id", "share") == [
        (1, 0.67),
        (2, 0.33),
    ]


def test_replenishment_purchases_whole_lots_after_lead_time(spark):
    outlook_df = build_outlook(
        spark,
        [
            {
                "total_on_hand": 44.5,
                "next_drop_date": "2021-08-03",
                "next_drop_cases": 50.9,
            }
        ],
    )
    plan_df = planning.plan_replenishment(outlook_df, APRIL_SETTINGS)
    assert collect_sorted_tuples(
        plan_df,
        "horizon",
        "opening",
        "demand",
        "drop_cases",
        "purchase",
        "lost",
        "closing",
    ) == [
        (1, 20, 12, 0, 0, 0, 8),
        (2, 8, 24, 0, 0, 16, 0),
        (3, 0, 36, 0, 42, 0, 6),
        (4, 6, 48, 50, 0, 0, 8),
        (5, 8, 60, 0, 56, 0, 4),
        (6, 4, 72, 0, 70, 0, 2),
    ]


@pytest.mark.parametrize(
    ("choice", "expected"),
    [("all", ["Net 30", "Net 60", None]), ("latest", ["Net 60"])],
)
def test_with_terms_returns_one_row_per_distinct_terms_or_latest_only(
    spark, choice, expected
):
    orders = [
        (1, "Net 30"),
        (1, "Net 30"),
        (2, "Net 60"),
        (2, None),
        (3, "_Refer To Remarks Feild"),
    ]
    po_lines_df = make_source_df(
        spark,
        "po_lines",
        [
            {"po_number": po_number, "terms": payment_terms}
            for po_number, payment_terms in orders
        ],
    )
    positions_df = build_outlook(spark)
    result_df = terms.with_terms(
        positions_df, po_lines_df, positions_df, replace(APRIL_SETTINGS, terms=choice)
    )
    assert [
        payment_terms for (payment_terms,) in collect_sorted_tuples(result_df, "terms")
    ] == expected


def test_open_items_are_converted_to_usd_and_bucketed_for_cash_flow_and_account_balances(
    spark,
):
    payables = [
        {"total": 1000, "amount_paid": 250, "due_date": "2021-04-30"},
        {
            "currency": "EUR",
            "total": 900,
            "amount_paid": 100,
            "doc_rate": 0.8,
            "due_date": "2021-01-20",
        },
        {"total": 50},
        {"currency": None, "doc_rate": 0, "due_date": "2021-09-01"},
    ]
    balance_by_due_date = {"2020-12-31": 300, "2021-02-01": -40, "2021-03-05": 0}
    receivables = [
        {"due_date": due_date, "balance": balance}
        for due_date, balance in balance_by_due_date.items()
    ]
    orders = [{"currency": "USD", "due_date": "2021-06-01"}]
    open_items_df = ledgers.open_items(
        make_source_df(spark, "ar_invoices", receivables),
        make_source_df(spark, "ap_invoices", payables),
        make_source_df(spark, "po_lines", orders),
        APRIL_SETTINGS,
    )

    monthly_balances_df = ledgers.by_month(open_items_df, APRIL_SETTINGS)
    cash_flow_df = ledgers.cash_flow_sheet(
        monthly_balances_df,
        ledgers.collect_buckets(monthly_balances_df, APRIL_SETTINGS),
    )
    assert [tuple(cash_flow_df.columns), *map(tuple, cash_flow_df.collect())] == [
        ("type", "3+ Months Ago", "2021-02", "2021-04", "2021-06", "2021-09"),
        ("Accounts Receivable", 300, -40, None, None, None),
        ("Accounts Payable", 1270, None, 750, None, 0),
        ("Purchase Order", None, None, None, 122, None),
    ]
    account_balances_df = ledgers.balances_by_account(
        open_items_df, APRIL_SETTINGS
    ).filter("type = 'Accounts Payable'")
    assert collect_sorted_tuples(account_balances_df, "bucket", "balance") == [
        ("2021-01", 1220),
        ("2021-04", 750),
        ("2021-09", 0),
        (None, 50),
    ]
