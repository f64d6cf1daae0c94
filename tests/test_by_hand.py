"""Small test cases for each analysis job, with expected results hand-calculated from its intended behavior."""

from concurrent.futures import ThreadPoolExecutor
from datetime import date, datetime, timedelta

import pytest

from stocktide import catalog
from stocktide.functions.periods import month_start
from tests.support.compare import assert_same_rows
from tests.support.sources import SITES, write_source

CASES = {}
RIDGE, NJ = ("Ridge", 750.0), (1, "SBC1")
day = date.fromisoformat
at = datetime.fromisoformat


def register_case(name, expected, where="true", **tables):
    """Register the ``expected`` rows for a job run on ``tables`` and filtered by ``where``.

    ``name`` is the job name, optionally followed by a space and a description of the case.
    """
    CASES[name] = expected, where, tables


def sold(cases_by_day, **common_fields):
    return [
        {"delivery_date": str(delivery_date), "cases_sold": cases, **common_fields}
        for delivery_date, cases in cases_by_day.items()
    ]


def make_lines_by_created_at(cases_by_timestamp):
    return [
        {"created_at": timestamp, "cases_sold": cases}
        for timestamp, cases in cases_by_timestamp.items()
    ]


def read(levels_by_timestamp, **common_fields):
    return [
        {"changed_at": timestamp, "on_hand": level, **common_fields}
        for timestamp, level in levels_by_timestamp.items()
    ]


def make_monthly_sales(start_month, monthly_cases):
    return sold(
        {
            month_start(day(start_month), offset): cases
            for offset, cases in enumerate(monthly_cases)
        }
    )


# Source data quality checks

register_case(
    "stock_feed_reconciliation",
    [(*NJ, 10, 7, at("2025-10-17T23:59"), 3), (1, "ILL1", 2, None, None, 2)],
    products=[{"nj_on_hand": 10, "ca_on_hand": 4, "il_on_hand": 2}],
    stock_updates=read({"2025-10-17T23:59": 7, "2025-10-18": 10})
    + read({"2025-05-01": 4}, warehouse="CAW1"),
)
register_case(
    "unmarked_samples",
    [("P1", 8, 2, 0.25)],
    products=[{}],
    ar_invoices=[{"dba": "Trade SAMPLES"}, {"dba": "Bistro"}],
    invoice_lines=sold({"2025-09-16": 50, "2025-09-17": 2}, invoice_id=1)
    + sold({"2025-10-17": 6}, invoice_id=2),
)
register_case(
    "duplicate_invoice_lines",
    [(1, 9, *NJ, day("2025-10-01"), 3, 8)],
    invoice_lines=sold({"2025-10-01": 4}, invoice_id=9) * 3
    + sold({"2025-10-01": 4}, invoice_id=8),
)
register_case(
    "stock_total_mismatches",
    [(1, "on_hand", 10, 7, 3), (1, "committed", None, 1, -1)],
    products=[
        {
            "total_on_hand": 10,
            "nj_on_hand": 3,
            "va_on_hand": 4,
            "ca_committed": 1,
            "total_inv_value": 0.004,
        }
    ],
)
register_case(
    "history_invoice_reconciliation",
    [
        (*RIDGE, day("2025-06-01"), 5, None, 5, "history_only"),
        (*RIDGE, day("2025-08-01"), 4, 3, 1, "differs"),
        (*RIDGE, day("2025-09-01"), None, -2, 2, "crm_only"),
    ],
    products=[{}],
    sales_history=sold({"6/1/2025": 5, "7/1/2025": 2, "8/1/2025": 4, "10/1/2025": 9}),
    invoice_lines=sold({"2025-07-31": 2.004, "2025-08-09": 3, "2025-09-30": -2}),
)
register_case(
    "product_identity_groups",
    [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)],
    products=[
        {},
        {"description": "Ridge Red"},
        {"product_code": "P3"},
        {"product_code": ""},
        {"product_code": ""},
    ],
    invoice_lines=[{"product_id": 3, "item_name": " RIDGE RED"}],
)
register_case(
    "history_repair",
    [
        (1, "C1", *RIDGE, "SBC1", day("2025-09-01"), 1, "N", "intact"),
        (1, "C1", *RIDGE, "SBC1", day("2025-09-01"), 2, "N", "repaired"),
        (1, "C1", *RIDGE, "SBC1", day("2025-09-01"), 3, "N", "repaired"),
        (None, None, "vale ", 750, "SBC1", None, 4, "N", "incomplete"),
    ],
    products=[{}, {"product_family": "Vale"}, {"product_family": "VALE"}],
    sales_history=[
        *sold({"9/1/2025": 1}, invoice_id=1),
        *sold(
            {"TBD": 2},
            invoice_id=1,
            account=None,
            warehouse=None,
            product_family=" RIDGE",
            size=None,
        ),
        *sold({"2025-09-01": 3}, invoice_id=1, warehouse="sbc1 ", sample="n"),
        *sold({"2/30/2025": 4}, invoice_id=None, account=None, product_family="vale "),
    ],
)

# Cash and purchasing

register_case(
    "customer_margin",
    [("C1", day("2025-07-01"), 3, 100, 2 * 10 + 3 * 12 - 10, 54, 25)],
    products=[{"nj_item_cost": 10, "ca_item_cost": 12}],
    ar_invoices=[
        {"invoice_date": "2025-09-30", "total": total} for total in (100, 30, -5)
    ],
    invoice_lines=[
        {"invoice_id": 1, "warehouse": "ILL1", "cases_sold": 2},
        {"invoice_id": 1, "warehouse": "CAW1", "cases_sold": 3},
        {"invoice_id": 1, "warehouse": None, "cases_sold": -1},
        *({"invoice_id": 2, "product_id": product_id} for product_id in (1, 99)),
    ],
)
register_case(
    "days_sales_outstanding",
    [
        (day("2025-08-01"), 400, 0, 400, 100, 31),
        (day("2025-09-01"), 600, 100, 900, 300, 45),
    ],
    ar_invoices=[
        {
            "invoice_date": "2025-08-01",
            "due_date": "2025-08-20",
            "paid_date": "2025-09-02",
            "total": 100,
        },
        {"invoice_date": "2025-08-31", "due_date": "2025-09-15", "total": 300},
        {
            "invoice_date": "2025-09-10",
            "due_date": "2025-10-10",
            "paid_date": "2025-10-01",
            "total": 600,
        },
    ],
)
register_case(
    "net_cash_position",
    [("3+ Months Ago", 0, 100, 0, -100, -100), ("2025-08", 500, 0, 244, 256, 156)],
    ar_invoices=[{"due_date": "2025-08-01", "balance": 500}],
    ap_invoices=[{"due_date": "2025-07-31"}],
    po_lines=[{"due_date": "2025-08-31", "currency": "EUR", "doc_rate": 0.5}],
)
register_case(
    "currency_exposure",
    [
        ("V1", "low", 2, 1, 110, -12),
        ("V1", "base", 2, 1, 122, 0),
        ("V1", "high", 2, 1, 134, 12),
    ],
    ap_invoices=[{}, {"currency": "EUR", "amount_paid": 20, "doc_rate": 0.8}],
    po_lines=[{"currency": None, "doc_rate": 0}],
)

# With demand of 84 cases a month and no stock, purchases cover the four months after the lead time at $10 a case.
PURCHASES = [
    (month_start(day("2026-01-01"), offset), 84, 0, 840) for offset in range(4)
]
for members in (1, 3):
    register_case(
        f"purchase_cash_plan with {members} in the family",
        [(month, members, *metrics) for month, *metrics in PURCHASES],
        products=[{"total_on_hand": 0, "nj_item_cost": 10}] * members,
        sales_history=make_monthly_sales("2024-07-01", [84] * 15),
    )
for receiving in (True, False):
    register_case(
        f"purchase_cash_plan when {'every' if receiving else 'no'} site receives",
        [
            (month, 1, 84, *((0, 840) if receiving else (84, 0)))
            for month, *_ in PURCHASES
        ],
        warehouses=[{**site, "receives_drops": receiving} for site in SITES],
        products=[{"total_on_hand": 0, "ca_item_cost": 10, "va_item_cost": 99}],
        sales_history=make_monthly_sales("2024-07-01", [84] * 15),
    )

# Stock. With no sales history, each month's forecast is the 10 cases sold in the last 30 days.

register_case(
    "stockout_outlook",
    [("Global", 1, day("2026-01-01"), 2, 15, True)],
    products=[
        {"total_on_hand": 15, "next_drop_date": "2026-02-10", "next_drop_cases": 35}
    ],
    invoice_lines=sold({"2025-09-20": 10}),
)
register_case(
    "drop_timing_impact",
    [("Global", 1, day("2025-02-10"), 6, day("2026-04-01"), 65, -35, True)],
    products=[
        {"total_on_hand": 15, "next_drop_date": "2025-02-10", "next_drop_cases": 100}
    ],
    invoice_lines=sold({"2025-09-20": 10}),
)
register_case(
    "dead_stock",
    [
        (*NJ, 5, 50, day("2025-06-18"), 121, True),
        (2, "ILL1", 1, None, None, None, False),
    ],
    products=[
        {"nj_on_hand": 5, "nj_inv_value": 50, "ca_on_hand": 1},
        {"il_on_hand": 1, "is_active": False},
    ],
    invoice_lines=sold({"2025-06-18": 1, "2025-10-18": 1})
    + sold({"2025-06-19": 1}, warehouse="CAW1"),
)
register_case(
    "stock_value_rollup",
    [
        ("site_country", "NJ", "Chile", 1, 2, 1, 20),
        ("site_country", "NJ", None, 1, 4, 0, 0),
        ("site_country", "CA", "Chile", 1, 3, 0, 0),
        ("site", "NJ", None, 2, 6, 1, 20),
        ("site", "CA", None, 1, 3, 0, 0),
        ("country", None, "Chile", 1, 5, 1, 20),
        ("country", None, None, 1, 4, 0, 0),
        ("all", None, None, 2, 9, 1, 20),
    ],
    products=[
        {
            "country": "Chile",
            "nj_on_hand": 2,
            "nj_committed": 1,
            "nj_inv_value": 20,
            "ca_on_hand": 3,
        },
        {"nj_on_hand": 4, "va_on_hand": -1},
    ],
)
register_case(
    "stockout_spells",
    [
        (*NJ, at("2025-05-02"), at("2025-05-04"), 1, 2),
        (*NJ, at("2025-05-06"), None, 0, 0),
    ],
    stock_updates=read(
        {
            "2025-05-01": 3,
            "2025-05-02": 0,
            "2025-05-03": -1,
            "2025-05-04": 9,
            "2025-05-06": 0,
        }
    ),
    invoice_lines=make_lines_by_created_at(
        {"2025-05-01": 1, "2025-05-02": 2, "2025-05-03": -4, "2025-05-04": 8}
    ),
)
register_case(
    "sales_against_stock",
    [(1, 1, None, None, None), (2, 3, 1, 3, False), (3, 4, 1, 3, True)],
    stock_updates=read({"2025-05-02": 5, "2025-05-03": None}, committed=2),
    invoice_lines=make_lines_by_created_at(
        {"2025-05-01": 1, "2025-05-02": 3, "2025-05-04": 4}
    ),
)
register_case(
    "stock_turnover",
    [(*NJ, 31, 62, 2)],
    stock_updates=read({"2025-06-01": 92, "2025-08-01": -5, "2025-10-01": 1000}),
    invoice_lines=sold({"2025-06-30": 7, "2025-09-30": 62}),
)
register_case(
    "lost_sales_estimate",
    [(*NJ, 30, 92, 60, 4, 2 * 92 - 4)],
    stock_updates=read({"2025-05-01": 50, "2025-05-31": 0}),
    invoice_lines=make_lines_by_created_at(
        {"2025-05-10": 60, "2025-06-10": 9, "2025-07-10": 4}
    ),
)
register_case(
    "stock_roll_forward",
    [(*NJ, day("2025-05-01"), 10, 15, 4, 1, 20)],
    stock_updates=read(
        {
            "2025-04-30T08:00": 99,
            "2025-04-30T18:00": 10,
            "2025-05-02": 6,
            "2025-05-09": 20,
        }
    ),
    invoice_lines=sold(
        {"2025-04-30": 50, "2025-05-02": 3, "2025-05-03": 2, "2025-05-09": -1}
    ),
)
# Constant demand of one case a week gives policy levels of 4 and 8. The first day's sale causes a 28-day stockout.
register_case(
    "reorder_policy_replay",
    [(*NJ, 4, 8, 11, 3, 1, 2, 8 * (182 - 28) / 182, 8 / 11)],
    products=[{}],
    invoice_lines=[
        *sold({day("2024-10-14") + timedelta(weeks=week): 1 for week in range(26)}),
        *sold({"2025-04-14": 10, "2025-05-11": 1}),
    ],
)

# Recent sales

register_case(
    "growth_decline_flags",
    [("P1", "SBC1", 7, 60, 90, 1, -0.5, "growth", "decline")],
    products=[{}],
    invoice_lines=[
        *sold({"2025-09-16": 30, "2025-09-17": 53, "2025-10-10": 7}),
        *sold({"2025-10-10": 49}, warehouse="CAW1"),
    ],
)
register_case(
    "top_sellers_by_warehouse",
    [("SBC1", "P1", 1, 3, 0.5, None), ("SBC1", "P2", 2, 3, 0.5, 1)],
    products=[{}, {"product_code": "P2"}],
    invoice_lines=sold({"2025-10-17": 3})
    + sold({"2025-09-16": 1, "2025-09-17": 3}, product_id=2),
)
register_case(
    "run_rate_backtest",
    [
        (day("2025-02-01"), day_of_month, 1, 12, estimate, error)
        for day_of_month, estimate, error in [
            (7, 12, 0),
            (14, 6, 6),
            (21, 16, 4),
            (28, 12, 0),
        ]
    ],
    products=[{}],
    invoice_lines=[
        *sold({"2025-02-25": 3}, created_at="2025-02-07T23:00"),
        *sold({"2025-02-02": 9}, created_at="2025-02-15"),
    ],
)
register_case(
    "intermittent_demand_forecast",
    [(*NJ, 2, 11, 2.2, 5)],
    invoice_lines=sold({"2024-10-06": 99, "2024-10-14": 10, "2024-11-17": 20}),
)

# Sales history

register_case(
    "lapsed_customers",
    [("Gone", 5, 10, day("2025-08-29"), 7, 49)],
    sales_history=[
        *(
            row
            for account in ("Gone", "Delivered", "Exported", "Invoiced")
            for row in sold(
                {f"8/{day_of_month}/2025": 2 for day_of_month in (1, 8, 15, 22, 29)},
                account=account,
            )
        ),
        *sold({"10/2/2025": 1}, account="Delivered"),
    ],
    history_csv_lines=[
        {"line_no": 2, "line": "1,Exported,Ridge,750,SBC1,10/15/2025,2,N"}
    ],
    ar_invoices=[
        {"account": "Invoiced", "invoice_date": "2025-10-17", "total": 5},
        {"account": "Gone", "invoice_date": "2025-10-17", "total": -5},
    ],
)
register_case(
    "weekly_sales",
    [
        (*RIDGE, day("2024-12-23"), 2024, 52, 4, 0, 1),
        (*RIDGE, day("2024-12-30"), 2025, 1, 8, 4, 3),
        (*RIDGE, day("2025-01-20"), 2025, 4, -2, 0, 1.5),
    ],
    sales_history=sold(
        {"12/29/2024": 4, "12/30/2024": 3, "1/5/2025": 5, "1/20/2025": -2}
    ),
)
register_case(
    "yoy_trend_series",
    [
        (*RIDGE, day("2025-07-01"), 0, 0, None),
        (*RIDGE, day("2025-08-01"), 0, 8, -1),
        (*RIDGE, day("2025-09-01"), 10, 8, 0.25),
        (*RIDGE, day("2025-10-01"), 30, 8, 1),
    ],
    "month >= '2025-07-01'",
    sales_history=sold({"7/31/2024": 8, "8/1/2025": 10, "9/30/2025": 20}),
)
register_case(
    "seasonal_index",
    [
        (*RIDGE, month, 4 * (month in (3, 10)), 6 * (month in (3, 10)), month == 3)
        for month in range(1, 13)
    ],
    sales_history=sold({"9/30/2022": 9, "10/1/2022": 4, "3/1/2023": 1, "3/1/2025": 3}),
)
register_case(
    "returns_and_samples",
    [("Ridge", day("2025-04-01"), 1, -3, 2, 8, 0.25)],
    sales_history=[
        *sold({"4/1/2025": 8, "6/30/2025": -2}),
        *sold({"5/1/2025": 1}, sample="n", warehouse="DSW"),
        *sold({"5/1/2025": -3}, warehouse="DSW"),
    ],
)
register_case(
    "sales_anomalies",
    [("Ridge", day("2024-09-30"), 17, 11, 1, 6)],
    sales_history=sold(
        {
            day("2024-09-30") + timedelta(weeks=n): cases
            for n, cases in enumerate([17, 16] + [12] * 24 + [10] * 26)
        }
    ),
)
register_case(
    "forecast_backtest",
    [(day("2024-01-01"), 1, 1, 9, 6, 3, 5), (day("2024-01-01"), 2, 1, 0, 0, 0, 0)],
    "origin = '2024-01-01' AND horizon <= 2",
    sales_history=sold(
        {"10/1/2022": 10, "2/1/2023": 4, "12/31/2023": 15, "2/1/2024": 9}
    ),
)
# A forecast error of 10 in the last month raises the level by 3 and the trend by a tenth of that.
register_case(
    "smoothed_demand_forecast",
    [(*RIDGE, step, 5 + 3 + 0.3 * step) for step in range(1, 7)],
    sales_history=make_monthly_sales("2022-10-01", [5] * 35 + [15]),
)
register_case(
    "demand_trend_fit",
    [(*RIDGE, 3, 1, 1, 0.25)],
    sales_history=sold({"7/1/2025": 2, "9/1/2025": 4}),
)


@pytest.fixture(scope="module")
def results(request, spark, tmp_path_factory):
    """Yield a future for each selected case's rows. Cases run concurrently because small jobs leave most cores idle."""

    def run_case(name, source_dir):
        return (
            catalog.discover_jobs()[name.split()[0]](spark, source_dir)
            .filter(CASES[name][1])
            .collect()
        )

    selected_cases = [
        item.callspec.params["name"]
        for item in request.session.items
        if item.module is request.module
    ]
    source_dirs = {
        name: write_source(tmp_path_factory.mktemp("source"), **CASES[name][2])
        for name in selected_cases
    }
    with ThreadPoolExecutor(4) as pool:
        yield {
            name: pool.submit(run_case, name, source_dir)
            for name, source_dir in source_dirs.items()
        }
        pool.shutdown(cancel_futures=True)


@pytest.mark.parametrize("name", CASES)
def test_job_matches_hand_calculated_result(results, name):
    assert_same_rows(
        *(map(with_floats, rows) for rows in (results[name].result(), CASES[name][0]))
    )


def with_floats(row):
    return [float(value) if type(value) is int else value for value in row]
