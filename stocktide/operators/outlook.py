"""Year-over-year demand forecasting and stock projection.

Forecast months are stored in wide format (``forecast_1``, ``opening_stock_1`` and so on), so the
projection needs no window function or shuffle.
"""

from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.dates import months_since
from stocktide.functions.numeric import clip, relative_change, round_even
from stocktide.functions.periods import month_start
from stocktide.operators import history, pace, sales, stock
from stocktide.settings import Settings
from stocktide.skew import salted_lookup
from stocktide.sources.sites import Site, explode_by_report

# The trend compares the last three months with the same three months a year earlier.
LOOKBACK_MONTHS = 15
SALES_LAG_COLUMNS = {lag: f"sales_m{lag}" for lag in range(LOOKBACK_MONTHS, 0, -1)}

# Maps a month offset, relative to the month the forecast is made in, to the cases sold in that month.
MonthlyCases = Callable[[int], Column]


def sum_prior_three_months(monthly_cases: MonthlyCases, offset: int = 0) -> Column:
    """Sum the cases sold in the three months before the month at ``offset``."""
    return (
        monthly_cases(offset - 1)
        + monthly_cases(offset - 2)
        + monthly_cases(offset - 3)
    )


def trend_yoy(recent: Column, year_ago: Column) -> Column:
    """Return year-over-year growth, rounded to two decimals and clipped to [-1, 1]. Null if nothing sold a year ago."""
    return clip(round_even(relative_change(recent, year_ago), 2), -1.0, 1.0)


def apply_yoy_trend(last_year: Column, trend: Column) -> Column:
    """Forecast a month by applying the trend to the same month last year, rounded to two decimals."""
    return round_even(trend * last_year + last_year, 2)


def pivot_recent_months(
    past_sales: DataFrame, as_of: date, also_by: Sequence[str] = ()
) -> DataFrame:
    """Pivot cases sold into monthly lag columns (``sales_m15`` to ``sales_m1``) per family, size and warehouse.

    Keys with only older sales are retained, to distinguish inactive keys from unknown ones.
    """
    monthly_sums = (
        F.expr(f"sum(if(months_ago = {lag}, cases_sold, 0))").alias(name)
        for lag, name in SALES_LAG_COLUMNS.items()
    )
    sales_with_lag = past_sales.withColumn(
        "months_ago", -months_since(as_of, "delivery_date")
    )
    return sales_with_lag.groupBy(*history.SERIES_KEYS, "warehouse", *also_by).agg(
        *monthly_sums, F.count("*").alias("row_count")
    )


def with_sales_history(
    positions: DataFrame,
    monthly_sales: DataFrame,
    sites: Sequence[Site],
    products: DataFrame,
) -> DataFrame:
    """Add the ``pivot_recent_months`` totals for each row's report; null if its family and size never sold there.

    Products that share a family and size each get the full history, so their forecasts are not additive.
    ``products``, the source of the positions, is used to detect skewed families that need salting.
    """
    join_keys = ["report", *history.SERIES_KEYS]
    monthly_sums = (
        F.expr(f"sum({name}) AS {name}") for name in SALES_LAG_COLUMNS.values()
    )
    sales_by_report = (
        explode_by_report(monthly_sales, sites).groupBy(*join_keys).agg(*monthly_sums)
    )
    return salted_lookup(
        positions,
        sales_by_report,
        join_keys,
        origin=products.select(*history.SERIES_KEYS),
    )


def _monthly_sales_column(offset: int) -> Column:
    return F.col(SALES_LAG_COLUMNS[-offset])


def with_yoy_trend(positions: DataFrame) -> DataFrame:
    """Add ``trend_yoy`` to positions that already have the sales history columns."""
    return positions.withColumn(
        "trend_yoy",
        trend_yoy(
            sum_prior_three_months(_monthly_sales_column),
            sum_prior_three_months(_monthly_sales_column, -12),
        ),
    )


def with_forecast(positions: DataFrame, horizon: int) -> DataFrame:
    """Add ``trend_yoy`` and monthly forecasts, falling back to trailing 30-day sales if the trend is null."""
    trend = F.col("trend_yoy")
    forecasts = {
        f"forecast_{months_ahead}": F.when(trend.isNull(), F.col("t30")).otherwise(
            apply_yoy_trend(_monthly_sales_column(months_ahead - 12), trend)
        )
        for months_ahead in range(1, horizon + 1)
    }
    return with_yoy_trend(positions).withColumns(forecasts)


def _cumulative_drop_count(months_ahead: int, settings: Settings) -> Column:
    """Count how many times the next drop is added by the start of the given month; null if it has no date."""
    months_until_drop = F.col("_drop_due_in")
    if settings.drop_timing == "calendar":
        return months_until_drop.between(0, months_ahead - 1).cast("int")
    # The legacy rule ignores the year, adds a drop one month late, and double-counts this month's drop.
    months_until_drop = F.pmod(months_until_drop, F.lit(12))
    return (months_until_drop == 0).cast("int") + (
        months_until_drop <= months_ahead - 2
    ).cast("int")


def with_projected_stock(positions: DataFrame, settings: Settings) -> DataFrame:
    """Add the projected opening stock for each forecast month, which may be negative.

    Starts from stock on hand, subtracts the rest of this month at the run rate and the forecasts for the
    intervening months, and adds the drop where drops are received. Committed and on-order cases are ignored.
    """
    remaining_stock = F.col("on_hand") - (F.col("run_rate") - F.col("this_month"))
    opening_stock_columns = {}
    for months_ahead in range(1, settings.horizon + 1):
        drop_count = _cumulative_drop_count(months_ahead, settings)
        inbound = F.when(
            drop_count > 0, drop_count * F.col("next_drop_cases")
        ).otherwise(0.0)
        opening_stock_columns[f"opening_stock_{months_ahead}"] = round_even(
            remaining_stock + inbound, 6
        )
        remaining_stock = remaining_stock - F.col(f"forecast_{months_ahead}")
    months_until_drop = F.when(
        F.col("receives_drops"), months_since(settings.as_of, "next_drop_date")
    )
    return (
        positions.withColumn("_drop_due_in", months_until_drop)
        .withColumns(opening_stock_columns)
        .drop("_drop_due_in")
    )


def build_positions_with_pace(
    products: DataFrame, lines: DataFrame, sites: Sequence[Site], as_of: date
) -> DataFrame:
    """Build one row per report and listed product, with its stock, sales windows and pace metrics."""
    sales_windows = sales.compute_windows_by_report(lines, products, sites, as_of)
    return pace.with_pace_metrics(
        pace.with_sales_windows(
            stock.positions(products, sites), sales_windows, products
        ),
        as_of,
    )


def with_outlook(
    positions: DataFrame,
    monthly_sales: DataFrame,
    sites: Sequence[Site],
    products: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Add the stock reports' history, forecasts and projected stock to ``build_positions_with_pace`` output.

    ``monthly_sales`` comes from ``pivot_recent_months``. Regardless of the number of reports, each fact
    table is scanned once and aggregated to one row per key before the join.
    """
    return with_projected_stock(
        with_forecast(
            with_sales_history(positions, monthly_sales, sites, products),
            settings.horizon,
        ),
        settings,
    )


def build_horizon_array(settings: Settings, *metrics: str) -> Column:
    """Build an array with one struct per forecast month, containing ``horizon``, ``month`` and the given metrics."""
    return F.array(
        *(
            F.struct(
                F.lit(months_ahead).alias("horizon"),
                F.lit(month_start(settings.as_of, months_ahead)).alias("month"),
                *(
                    F.col(f"{metric}_{months_ahead}").alias(metric)
                    for metric in metrics
                ),
            )
            for months_ahead in range(1, settings.horizon + 1)
        )
    )
