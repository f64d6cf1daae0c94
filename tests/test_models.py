"""Tests for model accuracy on holdout data and for target leakage."""

import shutil
from collections import Counter
from datetime import date, datetime
from pathlib import Path

import numpy as np
import pyarrow.parquet as pq
import pytest

from stocktide import DEFAULTS, Settings
from stocktide.functions.periods import month_start, months
from stocktide.plans import forecasts, forecasts_sql
from stocktide.sinks import Table
from tests.support.compare import (
    assert_matches_sql,
    fetch_sql_rows,
    collect_sorted_tuples,
)
from tests.support.sources import SITES, make_arrow_table

# Maps each model job to its prediction column and the reference SQL for all its other columns.
FACTS = {
    forecasts.learned_demand_forecast: (
        "forecast",
        forecasts_sql.HELD_OUT_MONTHLY_DEMAND,
    ),
    forecasts.learned_demand_ceiling: ("p90", forecasts_sql.HELD_OUT_QUARTERLY_DEMAND),
    forecasts.seasonal_profile_clusters: ("cluster", forecasts_sql.CLUSTERED_FAMILIES),
    forecasts.stockout_risk: ("risk", forecasts_sql.HELD_OUT_STOCKOUTS),
    forecasts.late_payment_risk: ("risk", forecasts_sql.HELD_OUT_LATE_PAYMENTS),
    forecasts.cash_receipts_forecast: ("expected", forecasts_sql.HELD_OUT_RECEIPTS),
    forecasts.site_demand_balancing: ("planned_cases", forecasts_sql.SITE_WEIGHTS),
}


@pytest.fixture(scope="module")
def result(spark):
    """Return a job runner that memoizes results by job and source directory across tests."""
    cache = {}

    def run_cached(job, source_dir):
        if (job, source_dir) not in cache:
            cache[job, source_dir] = job(spark, source_dir)
        return cache[job, source_dir]

    return run_cached


def collect_arrays(df, *columns):
    return [np.array(values) for values in zip(*df.select(*columns).collect())]


def compute_roc_auc(labels, scores):
    pairwise_diffs = scores[labels][:, None] - scores[~labels]
    return (pairwise_diffs > 0).mean() + (pairwise_diffs == 0).mean() / 2


def copy_source_with_changes(source_dir, target_dir, **transforms):
    """Copy a source directory, updating each row of the named tables with the values its transform returns."""
    shutil.copytree(source_dir, target_dir, copy_function=shutil.copyfile)
    for name, transform in transforms.items():
        rows = pq.read_table(Path(source_dir, f"{name}.parquet")).to_pylist()
        pq.write_table(
            make_arrow_table(name, [{**row, **transform(row)} for row in rows]),
            target_dir / f"{name}.parquet",
        )
    return str(target_dir)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir", "empty_dir"])
@pytest.mark.parametrize("job", FACTS, ids=lambda job: job.__name__)
def test_predictions_are_in_range_and_other_columns_match_reference_sql(
    request, result, job, tables
):
    source_dir, (prediction_col, reference_sql) = (
        request.getfixturevalue(tables),
        FACTS[job],
    )
    result_df = result(job, source_dir)
    assert_matches_sql(result_df.drop(prediction_col), source_dir, reference_sql)
    upper_bound = {"risk": 1, "cluster": 4}.get(prediction_col, 1e12)
    assert all(
        0 <= value <= upper_bound
        for (value,) in result_df.select(prediction_col).collect()
    )


def test_demand_model_beats_seasonal_naive_baseline(result, sample_dir):
    forecast_df = result(forecasts.learned_demand_forecast, sample_dir)
    actual, naive, forecast = collect_arrays(forecast_df, "actual", "naive", "forecast")
    assert np.abs(forecast - actual).sum() < 0.9 * np.abs(naive - actual).sum()


def test_constant_sales_yield_constant_forecast_for_future_months(spark, source):
    days = [str(month_start(DEFAULTS.as_of, -lag)) for lag in range(1, 37)]
    history = [
        {"product_family": family, "delivery_date": day, "cases_sold": 5}
        for family in "ABCDEF"
        for day in days
    ]
    forecast_df = forecasts.learned_demand_forecast(
        spark, source(sales_history=history), period=months(DEFAULTS.as_of, 0, 2)
    )
    assert (
        collect_sorted_tuples(forecast_df.select("actual", "forecast").distinct())
        == [(0, 5)]
        and forecast_df.count() == 18
    )


def test_p90_forecast_is_calibrated_and_beats_naive_pinball_loss(result, sample_dir):
    actual, naive, p90 = collect_arrays(
        result(forecasts.learned_demand_ceiling, sample_dir), "actual", "naive", "p90"
    )

    def pinball_loss(predicted):
        return np.maximum(0.9 * (actual - predicted), 0.1 * (predicted - actual)).sum()

    assert 0.86 <= (actual <= p90).mean() <= 0.94
    assert pinball_loss(p90) < 0.6 * pinball_loss(naive)


@pytest.mark.parametrize(
    ("job", "outcome", "least_area"),
    [
        (forecasts.stockout_risk, "ran_out", 0.7),
        (forecasts.late_payment_risk, "late", 0.85),
    ],
)
def test_risk_scores_exceed_min_auc_and_match_base_rate(
    result, sample_dir, job, outcome, least_area
):
    labels, scores = collect_arrays(result(job, sample_dir), outcome, "risk")
    assert compute_roc_auc(labels, scores) > least_area
    assert abs(scores.mean() - labels.mean()) < 0.03


def test_receipts_forecast_beats_due_date_baseline(result, sample_dir):
    due, actual, expected = collect_arrays(
        result(forecasts.cash_receipts_forecast, sample_dir),
        "due",
        "actual",
        "expected",
    )
    assert np.abs(expected - actual).sum() < 0.6 * np.abs(due - actual).sum()


def test_receipts_forecast_follows_historical_payment_delay_without_double_counting(
    spark, source
):
    paid_invoice = {
        "invoice_date": "2025-05-01",
        "due_date": "2025-06-02",
        "paid_date": "2025-06-17",
        "total": 10,
    }
    open_invoice = {
        "invoice_date": "2025-07-04",
        "due_date": "2025-08-04",
        "total": 1000,
    }
    weeks = collect_sorted_tuples(
        forecasts.cash_receipts_forecast(
            spark, source(ar_invoices=[paid_invoice] * 99 + [open_invoice])
        )
    )
    assert [due for _, due, _, _ in weeks] == [1000, 0, 0, 0, 0, 0, 0, 0]
    assert [expected for *_, expected in weeks] == pytest.approx(
        [0, 0, 990, 0, 0, 0, 0, 0], abs=0.011
    )


def test_receipts_forecast_learns_payment_delays_over_one_year(spark, source):
    paid_invoice = {
        "invoice_date": "2022-01-01",
        "due_date": "2022-06-01",
        "paid_date": "2023-08-13",
        "total": 10,
    }
    open_invoice = {
        "invoice_date": "2024-05-01",
        "due_date": "2024-06-01",
        "total": 1000,
    }
    weeks = collect_sorted_tuples(
        forecasts.cash_receipts_forecast(
            spark, source(ar_invoices=[paid_invoice] * 99 + [open_invoice])
        )
    )
    assert [expected for *_, expected in weeks] == pytest.approx(
        [0, 990, 0, 0, 0, 0, 0, 0], abs=0.011
    )


def test_late_payment_risk_separates_accounts_with_small_training_set(spark, source):
    base_invoice = {"invoice_date": "2025-03-01", "due_date": "2025-04-01", "total": 10}
    paid_dates = {"Late": "2025-05-01", "Prompt": "2025-04-01"}
    train = [
        {**base_invoice, "account": account, "paid_date": paid_date}
        for account, paid_date in paid_dates.items()
    ]
    holdout = [
        {
            **row,
            "invoice_date": "2025-07-01",
            "due_date": "2025-08-01",
            "paid_date": None,
        }
        for row in train
    ]
    risk_df = forecasts.late_payment_risk(
        spark, source(ar_invoices=train * 4 + holdout)
    )
    (_, late_payer_risk), (_, prompt_payer_risk) = collect_sorted_tuples(
        risk_df, "account", "risk"
    )
    assert late_payer_risk > 0.8 and prompt_payer_risk < 0.2


def test_demand_model_learns_seasonality_from_single_series(spark, source):
    days = [month_start(DEFAULTS.as_of, -lag) for lag in range(1, 37)]
    history = [
        {"delivery_date": str(day), "cases_sold": 100 if day.month == 7 else 10}
        for day in days
    ]
    by_month = dict(
        collect_sorted_tuples(
            forecasts.learned_demand_forecast(spark, source(sales_history=history)),
            "month",
            "forecast",
        )
    )
    assert by_month[date(2025, 7, 1)] > 5 * by_month[date(2025, 4, 1)]


def triple_sales_from(first_month):
    def transform(row):
        date_str = row["delivery_date"] or ""
        in_range = any(
            date_str.startswith((f"{month}/", f"2025-{month:02}"))
            for month in range(first_month, 13)
        )
        return (
            {"cases_sold": 3 * row["cases_sold"] + 1}
            if in_range and "2025" in date_str and row["cases_sold"]
            else {}
        )

    return {"sales_history": transform}


def mark_unpaid_from(cutoff):
    unpaid = {"paid_date": None, "status": "O", "balance": 1.0}
    return lambda row: (
        unpaid
        if row["status"] == "C" and (row["paid_date"] or cutoff) >= cutoff
        else {}
    )


SEPTEMBER = datetime(2025, 9, 1)
LATER_CHANGES = {
    forecasts.learned_demand_forecast: ("actual", triple_sales_from(4)),
    forecasts.learned_demand_ceiling: ("actual", triple_sales_from(7)),
    forecasts.stockout_risk: (
        "ran_out",
        {
            "stock_updates": lambda row: (
                {"on_hand": 0.0} if row["changed_at"] >= SEPTEMBER else {}
            ),
            "invoice_lines": lambda row: (
                {"cases_sold": 500.0} if row["created_at"] >= SEPTEMBER else {}
            ),
        },
    ),
    forecasts.late_payment_risk: (
        "late",
        {"ar_invoices": mark_unpaid_from(date(2025, 7, 1))},
    ),
    forecasts.cash_receipts_forecast: (
        "actual",
        {"ar_invoices": mark_unpaid_from(date(2025, 8, 4))},
    ),
}


@pytest.mark.parametrize("job", LATER_CHANGES, ids=lambda job: job.__name__)
def test_changing_holdout_data_affects_labels_but_not_predictions(
    spark, result, sample_dir, tmp_path, job
):
    label_col, transforms = LATER_CHANGES[job]
    before_df = result(job, sample_dir)
    after_df = job(
        spark, copy_source_with_changes(sample_dir, tmp_path / "source", **transforms)
    )
    assert collect_sorted_tuples(before_df.drop(label_col)) == collect_sorted_tuples(
        after_df.drop(label_col)
    )
    assert collect_sorted_tuples(before_df, label_col) != collect_sorted_tuples(
        after_df, label_col
    )


def test_families_are_assigned_to_nearest_stored_centroid(spark, sample_dir, tmp_path):
    clustered_df = forecasts.seasonal_profile_clusters(
        spark, sample_dir, DEFAULTS, str(tmp_path)
    )
    cluster_by_family = dict(
        collect_sorted_tuples(clustered_df, "product_family", "cluster")
    )
    cases = {family: np.zeros(12) for family in cluster_by_family}
    for family, month, cases_sold in fetch_sql_rows(
        sample_dir, forecasts_sql.CASES_BY_CALENDAR_MONTH
    ):
        cases.get(family, np.zeros(12))[month - 1] = cases_sold
    profiles = np.array([monthly / monthly.sum() for monthly in cases.values()])
    clusters = np.array(list(cluster_by_family.values()))

    centroids = np.array(
        [profiles[clusters == cluster].mean(axis=0) for cluster in range(5)]
    )
    stored_centroids = collect_sorted_tuples(
        Table(spark, f"{tmp_path}/seasonal_centres").read(), "cluster", "profile"
    )
    assert np.allclose([profile for _, profile in stored_centroids], centroids)
    squared_distances = ((profiles[:, None] - centroids) ** 2).sum(axis=2)
    assert (squared_distances.argmin(axis=1) == clusters).mean() > 0.99
    assert (
        squared_distances.min(axis=1).sum()
        < 0.65 * ((profiles - profiles.mean(axis=0)) ** 2).sum()
    )


def assert_matches_iterative_proportional_fitting(plan_df, source_dir):
    cells = collect_sorted_tuples(plan_df)
    demand_by_family = dict(fetch_sql_rows(source_dir, forecasts_sql.WINTER_DEMAND))
    family_targets = np.array(
        [
            [demand_by_family[family]]
            for family in dict.fromkeys(cell[0] for cell in cells)
        ]
    )
    matrix = np.array([cell[2] for cell in cells]).reshape(len(family_targets), -1)
    site_targets = family_targets.sum() * matrix.sum(axis=0) / matrix.sum()
    for _ in range(20_000):
        matrix *= site_targets / matrix.sum(axis=0)
        matrix *= family_targets / matrix.sum(axis=1, keepdims=True)
    assert [cell[3] for cell in cells] == pytest.approx(matrix.ravel(), rel=1e-9)


@pytest.mark.parametrize("tables", ["sample_dir", "awkward_dir"])
def test_balancing_matches_iterative_proportional_fitting(request, result, tables):
    source_dir = request.getfixturevalue(tables)
    assert_matches_iterative_proportional_fitting(
        result(forecasts.site_demand_balancing, source_dir), source_dir
    )


@pytest.mark.parametrize("sites", [SITES, SITES[:1]], ids=["four sites", "one site"])
def test_balancing_converges_when_initial_weights_are_far_from_demand(
    spark, source, sites
):
    history = [
        {"product_family": "Winter", "delivery_date": "12/1/2024", "cases_sold": 1e6},
        {
            "product_family": "Winter",
            "delivery_date": "8/1/2025",
            "cases_sold": 1e4,
            "warehouse": "CAW1",
        },
        {"product_family": "Summer", "delivery_date": "12/1/2024", "cases_sold": 0.25},
        {
            "product_family": "Summer",
            "delivery_date": "8/1/2025",
            "cases_sold": 1e10,
            "warehouse": "VAW1",
        },
    ]
    source_dir = source(sales_history=history, warehouses=sites)
    assert_matches_iterative_proportional_fitting(
        forecasts.site_demand_balancing(spark, source_dir), source_dir
    )


def test_new_product_forecast_beats_trailing_30_day_baseline(spark, sample_dir):
    settings = Settings(as_of=date(2025, 3, 17))
    rows = forecasts.new_product_forecast(spark, sample_dir, settings).collect()
    actual, last_30_days = Counter(), Counter()
    for product_id, day, cases in fetch_sql_rows(
        sample_dir, forecasts_sql.DAILY_PRODUCT_SALES
    ):
        actual[product_id, day.replace(day=1)] += cases
        last_30_days[product_id] += cases * (0 <= (settings.as_of - day).days <= 30)

    def sum_absolute_errors(predict):
        return sum(
            abs(predict(row) - actual[row.product_id, row.month]) for row in rows
        )

    assert len(rows) > 500
    assert sum_absolute_errors(lambda row: row.forecast) < 0.95 * sum_absolute_errors(
        lambda row: last_30_days[row.product_id]
    )
    actual_total = sum(actual[row.product_id, row.month] for row in rows)
    assert sum(row.forecast for row in rows) == pytest.approx(actual_total, rel=0.2)


def test_new_product_forecast_uses_single_sale_and_weights_by_recency(spark, source):
    august, september = "2025-08-01", "2025-09-01"
    sales = [
        (1, september, 500),
        (2, august, 1000),
        (2, september, 1),
        (3, august, 1),
        (3, september, 1000),
    ]
    lines = [
        {"product_id": product_id, "delivery_date": day, "cases_sold": cases}
        for product_id, day, cases in sales
    ]
    forecast_df = forecasts.new_product_forecast(
        spark, source(products=[{}] * 3, invoice_lines=lines)
    ).filter("horizon = 1")
    single_sale, declining, growing = (
        forecast
        for _, forecast in collect_sorted_tuples(forecast_df, "product_id", "forecast")
    )
    # September has weight 0.3. The denominator adds 17 days of October, the time to first sale and the prior.
    assert (
        single_sale == round(0.3 * 500 / (0.3 + 17 / 31 + 1.5 + 0.1), 2)
        and growing > 2 * declining > 0
    )


def test_new_product_follows_launch_curve_of_similar_products(spark, source):
    def make_launch_history(family, monthly_cases):
        days = (f"{month % 12 + 1}/1/{2024 + month // 12}" for month in range(20))
        sales = zip(days, monthly_cases)
        return [
            {"product_family": family, "delivery_date": day, "cases_sold": cases}
            for day, cases in sales
        ]

    products = [
        {"product_family": "New red", "country": "Chile"},
        {"product_family": "New white", "country": "Spain"},
        {"product_family": "Ordered", "next_drop_date": "2026-01-10"},
        {"product_family": "Only listed"},
        {"product_family": "Grew", "country": "Chile"},
        {"product_family": "Faded", "country": "Spain"},
    ]
    history = make_launch_history(
        "Grew", range(1000, 21_000, 1000)
    ) + make_launch_history("Faded", range(20_000, 0, -1000))
    september_days = [date(2025, 9, day) for day in range(1, 31)]
    lines = [
        {"product_id": product_id, "delivery_date": day}
        for product_id in (1, 2)
        for day in september_days
    ]
    forecast_df = forecasts.new_product_forecast(
        spark, source(products=products, sales_history=history, invoice_lines=lines)
    )

    assert collect_sorted_tuples(forecast_df.select("product_id").distinct()) == [
        (1,),
        (2,),
        (3,),
        (4,),
    ]
    forecast_values = [
        forecast
        for *_, forecast in collect_sorted_tuples(
            forecast_df, "product_id", "horizon", "forecast"
        )
    ]
    growing, declining, on_order, listed_only = np.reshape(forecast_values, (4, 6))
    assert (np.diff(growing) > 0).all() and (np.diff(declining) < 0).all()
    assert (on_order > 0).tolist() == [
        False,
        False,
        True,
        True,
        True,
        True,
    ] and not listed_only.any()


def test_unsold_product_launch_month_uses_historical_time_to_first_sale(spark, source):
    # Products 2 and 3 share a listing date; 2 first sold ten weeks later. Product 1 sets the start of the invoice data.
    listing_dates = [
        "2023-01-01",
        "2025-01-06",
        "2025-01-06",
        "2025-10-06",
        "2025-10-20",
    ]
    sales = [(1, "2024-10-01"), (2, "2025-03-17")]
    days = [f"{month % 12 + 1}/1/{2024 + month // 12}" for month in range(21)]
    source_dir = source(
        products=[{}, *({"product_family": f"New {i}"} for i in range(4))],
        product_listings=[{"created_date": day} for day in listing_dates],
        sales_history=[{"delivery_date": day, "cases_sold": 100} for day in days],
        invoice_lines=[
            {"product_id": product_id, "delivery_date": day}
            for product_id, day in sales
        ],
    )
    forecast_df = forecasts.new_product_forecast(spark, source_dir).filter(
        "product_id > 2"
    )
    december = date(2025, 12, 1)
    assert collect_sorted_tuples(
        forecast_df, "product_id", "horizon", "launch_month", "forecast"
    ) == [
        *((3, horizon, None, 0) for horizon in range(1, 7)),
        (4, 1, december, 0),
        *((4, horizon, december, 50) for horizon in range(2, 7)),
        *((5, horizon, None, 0) for horizon in range(1, 7)),
    ]


def test_new_product_forecast_handles_missing_listings_table(spark, source, tmp_path):
    source_dir = source(products=[{"next_drop_date": "2026-01-10"}])
    shutil.copytree(
        source_dir,
        tmp_path / "source",
        ignore=shutil.ignore_patterns("product_listings.*"),
    )
    forecast_df = forecasts.new_product_forecast(spark, str(tmp_path / "source"))
    assert (
        collect_sorted_tuples(forecast_df, "launch_month") == [(date(2026, 1, 1),)] * 6
    )


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_new_product_forecast_is_valid_for_edge_case_and_empty_inputs(
    spark, request, tables
):
    rows = forecasts.new_product_forecast(
        spark, request.getfixturevalue(tables)
    ).collect()
    assert all(0 <= row.forecast < 1e9 for row in rows) and len(rows) % 6 == 0
