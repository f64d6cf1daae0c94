"""Jobs that analyze long-term sales history by product family and size."""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from stocktide.functions.periods import full_weeks_before, month_start
from stocktide.operators import backtests, history, networks, trends
from stocktide.operators.history import SERIES_KEYS
from stocktide.session import run_concurrently
from stocktide.settings import DEFAULTS, Settings
from stocktide.sinks import Table, materialize, output_folder
from stocktide.sources import Extract, exports
from stocktide.sources.sites import Site, matches_any_site
from stocktide.stores.history import CLEAN_HISTORY_TABLE, CleanHistory
from stocktide.stores.publication import to_folder_name


def load_past_sales(
    spark: SparkSession, source_dir: str, settings: Settings
) -> DataFrame:
    """Load the cleaned sales history from the stored table if configured, otherwise clean the raw extract."""
    if settings.cleaned_history:
        return CleanHistory(
            spark, output_folder(spark, settings.cleaned_history, CLEAN_HISTORY_TABLE)
        ).sales()
    return history.clean_history(Extract(spark, source_dir).sales_history, settings)


def monthly_history(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return company-wide monthly sales per family and size, with missing months zero-filled."""
    totals = _materialize_monthly_totals(spark, source_dir, settings, SERIES_KEYS)
    return history.fill_missing_months(
        totals, SERIES_KEYS, history.collect_months(totals)
    )


def monthly_history_by_warehouse(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return zero-filled monthly sales per family and size at each managed site that ever sold it."""
    keys = (*SERIES_KEYS, "warehouse")
    totals = _materialize_monthly_totals(spark, source_dir, settings, keys)
    managed_totals = totals.filter(matches_any_site(Extract(spark, source_dir).sites()))
    return history.fill_missing_months(
        managed_totals, keys, history.collect_months(totals)
    )


def monthly_history_matrix(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Export the history pivoted for planners, with a row per family and size and a column per month."""
    totals = _materialize_monthly_totals(spark, source_dir, settings, SERIES_KEYS)
    table = Table(spark, output_folder(spark, output_dir, "history_matrix"))
    table.replace(
        history.pivot_by_month(
            totals, SERIES_KEYS, history.collect_months(totals)
        ).orderBy(*SERIES_KEYS)
    )
    return table.read()


def monthly_history_matrix_by_warehouse(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Export each site's history as a CSV sheet with a column per month, and return recent months for all sites."""
    keys = (*SERIES_KEYS, "warehouse")
    sites = Extract(spark, source_dir).sites()
    totals = _materialize_monthly_totals(spark, source_dir, settings, keys)
    matrix = history.pivot_by_month(totals, keys, history.collect_months(totals))
    folder = output_folder(spark, output_dir, "site_history_matrices")

    def export_site(site: Site) -> None:
        sheet = matrix.filter(matches_any_site([site])).orderBy(*SERIES_KEYS)
        Table(
            spark, f"{folder}/{to_folder_name(site.label)}", file_format="csv"
        ).replace(sheet)

    run_concurrently(spark, *(partial(export_site, site) for site in sites))
    managed_totals = totals.filter(matches_any_site(sites))
    return history.pivot_month_window(
        managed_totals, keys, settings.history.first, settings.history_months + 1
    )


def weekly_sales(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate sales by ISO week, with the previous week's sales and a four-week moving average."""
    return trends.aggregate_weekly_sales(load_past_sales(spark, source_dir, settings))


def yoy_trend_series(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the rolling three-month year-over-year trend per family and size, up to the current month."""
    start_month = settings.history.first
    num_months = settings.history_months
    series = history.monthly_series(
        load_past_sales(spark, source_dir, settings), start_month, num_months
    )
    return trends.compute_yoy_trend_series(series, start_month, num_months).select(
        *SERIES_KEYS, "month", "recent", "year_ago", "trend_yoy"
    )


def seasonal_index(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the seasonal index of each calendar month per family and size."""
    return trends.seasonal_index(
        load_past_sales(spark, source_dir, settings), settings.history
    )


def demand_trend_fit(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Fit a linear trend to monthly sales per family and size, to measure long-term growth."""
    return trends.fit_linear_trend(
        load_past_sales(spark, source_dir, settings), settings.history
    )


def sales_anomalies(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Detect weekly sales outliers in the 52 weeks before this month, which would distort next year's forecast."""
    weeks = full_weeks_before(month_start(settings.as_of), 52)
    return trends.detect_anomalies(load_past_sales(spark, source_dir, settings), weeks)


def returns_and_samples(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate sample, direct shipment, return and sales volumes per family and quarter."""
    return trends.aggregate_volume_by_sale_type(
        Extract(spark, source_dir).sales_history, settings
    )


def lapsed_customers(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find regular customers who have stopped ordering, but whose past orders still inflate the forecast."""
    extract = Extract(spark, source_dir)
    exported_sales = exports.get_valid_sales(
        exports.parse_lines(extract.history_csv_lines)
    )
    orders = trends.get_order_dates(
        extract.ar_invoices,
        history.parse_delivery_dates(extract.sales_history),
        exported_sales,
    )
    return trends.find_lapsed_accounts(
        load_past_sales(spark, source_dir, settings), orders, settings.as_of
    )


def families_sold_together(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find pairs of families that are frequently ordered together and should be stocked at the same sites."""
    return networks.find_co_purchased_pairs(
        load_past_sales(spark, source_dir, settings)
    )


def forecast_backtest(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the year-over-year forecast from past origin months against a seasonal naive baseline."""
    sales = load_past_sales(spark, source_dir, settings)
    return backtests.yoy_forecast_errors(
        sales, settings.history.first, settings.history_months, settings.horizon
    )


def _materialize_monthly_totals(
    spark: SparkSession, source_dir: str, settings: Settings, keys: Sequence[str]
) -> DataFrame:
    return materialize(
        history.monthly_totals(load_past_sales(spark, source_dir, settings), keys)
    )
