"""Jobs that fit a model.

Jobs that take a ``period`` or ``month`` train only on earlier data, and return actuals alongside the
predictions. The default is the latest complete period, so that a run serves as a holdout evaluation of the
model. Pass the upcoming period to get predictions for planning.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stocktide.functions.periods import (
    Period,
    full_weeks_before,
    month_start,
    months,
    quarter,
)
from stocktide.models import (
    balancing,
    demand,
    launches,
    payments,
    seasons,
    smoothing,
    stockouts,
)
from stocktide.operators import levels
from stocktide.plans.history import load_past_sales
from stocktide.settings import DEFAULTS, Settings
from stocktide.sinks import Table, output_folder
from stocktide.sources import Extract


def smoothed_demand_forecast(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast demand per family and size with Holt-Winters smoothing, as a more stable alternative forecast."""
    sales = load_past_sales(spark, source_dir, settings)
    return smoothing.holt_winters_forecast(
        sales, settings.history.first, settings.history_months, settings.horizon
    )


def intermittent_demand_forecast(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast weekly demand for each site's slow movers with Croston's method, using the last 53 weeks."""
    extract = Extract(spark, source_dir)
    return smoothing.croston_forecast(
        extract.invoice_lines, extract.sites(), full_weeks_before(settings.as_of, 53)
    )


def new_product_forecast(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast products with less than a year of history from the launch curves of similar products."""
    extract = Extract(spark, source_dir)
    sales = load_past_sales(spark, source_dir, settings)
    return launches.launch_forecast(
        extract.products,
        extract.product_listings,
        sales,
        extract.invoice_lines,
        settings,
    )


def site_demand_balancing(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate prior-year demand for the next three months to sites by their trailing three-month sales share."""
    return balancing.balance(
        load_past_sales(spark, source_dir, settings),
        Extract(spark, source_dir).sites(),
        demand_period=months(settings.as_of, -11, -9),
        share_period=months(settings.as_of, -3, -1),
    )


def learned_demand_forecast(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    period: Period | None = None,
) -> DataFrame:
    """Train one demand model across all families and sizes, and evaluate it on the last complete months."""
    period = period or months(settings.as_of, -settings.horizon, -1)
    return demand.monthly_forecast(
        load_past_sales(spark, source_dir, settings), settings.history.first, period
    )


def learned_demand_ceiling(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    period: Period | None = None,
) -> DataFrame:
    """Predict the 90th percentile of quarterly demand, and evaluate on the last quarter."""
    period = period or quarter(settings.as_of, -1)
    p90_forecast = demand.ceiling(
        load_past_sales(spark, source_dir, settings),
        settings.history.first,
        period,
        coverage=0.9,
    )
    return p90_forecast.withColumnRenamed("ceiling", "p90")


def seasonal_profile_clusters(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Group families into five clusters by seasonal sales profile, and store the cluster centroids."""
    clustered = seasons.with_cluster(
        seasons.build_seasonal_profiles(
            load_past_sales(spark, source_dir, settings), settings.history
        )
    )
    Table(spark, output_folder(spark, output_dir, "seasonal_centres")).replace(
        seasons.compute_centroids(clustered)
    )
    return clustered.drop("profile")


def stockout_risk(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    month: date | None = None,
    training_months: int = 4,
) -> DataFrame:
    """Predict the probability of a stockout within a month per product and site, and evaluate on the last month.

    The training set covers all products and sites in each of the ``training_months`` before that month.
    """
    extract = Extract(spark, source_dir)
    cutoff = month_start(month) if month else month_start(settings.as_of, -1)
    readings = levels.readings(extract.stock_updates)
    return stockouts.stockout_risk(
        readings, extract.invoice_lines, cutoff, training_months
    )


def late_payment_risk(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    period: Period | None = None,
) -> DataFrame:
    """Predict which new invoices will be paid more than ten days late, and evaluate on the last quarter."""
    return payments.late_payment_risk(
        Extract(spark, source_dir).ar_invoices, period or quarter(settings.as_of, -1)
    )


def cash_receipts_forecast(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    period: Period | None = None,
) -> DataFrame:
    """Forecast weekly cash receipts from open receivables, and evaluate on the eight weeks before this month."""
    weeks = period or full_weeks_before(month_start(settings.as_of), 8)
    return payments.receipts_forecast(Extract(spark, source_dir).ar_invoices, weeks)
