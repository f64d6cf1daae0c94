"""Backtests the year-over-year and run-rate forecasts on historical months to measure their accuracy."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.dates import trunc_month
from stocktide.functions.numeric import sum_where
from stocktide.functions.periods import Period
from stocktide.operators import history, outlook, sales, trends


def yoy_forecast_errors(
    past_sales: DataFrame, first_month: date, num_months: int, horizon: int
) -> DataFrame:
    """Compute year-over-year forecast errors by origin and horizon, alongside a seasonal naive baseline.

    Only months with enough prior history and a full horizon of actuals are used as origins.
    """
    series = history.monthly_series(past_sales, first_month, num_months)
    actual = trends.cases_around_origin(F.col("horizon"))
    last_year = trends.cases_around_origin(F.col("horizon") - 12)
    forecast = outlook.apply_yoy_trend(last_year, F.col("trend_yoy"))
    return (
        trends.compute_yoy_trend_series(series, first_month, num_months - 1 - horizon)
        .filter(F.col("year_ago") != 0)
        .withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .groupBy(F.col("month").alias("origin"), "horizon")
        .agg(
            F.count("*").alias("series_count"),
            F.sum(actual).alias("actual"),
            F.sum(forecast).alias("forecast"),
            F.sum(F.abs(forecast - actual)).alias("abs_error"),
            F.sum(F.abs(last_year - actual)).alias("naive_abs_error"),
        )
    )


def run_rate_errors(
    lines: DataFrame,
    products: DataFrame,
    period: Period,
    days: Sequence[int] = (7, 14, 21, 28),
) -> DataFrame:
    """Compute the run-rate error as of each day of the month in ``days``, using only lines created by that day."""
    created_day = F.datediff(F.col("created_at").cast("date"), "month") + 1
    totals = {
        f"known_{day}": sum_where(created_day <= day, "cases_sold") for day in days
    }
    period_sales = sales.filter_sales_in_period(lines, period).withColumn(
        "month", trunc_month("delivery_date")
    )
    snapshots = [
        F.struct(F.lit(day).alias("day_of_month"), F.col(f"known_{day}").alias("known"))
        for day in days
    ]
    estimate = F.col("known") / (
        F.col("day_of_month") / F.dayofmonth(F.last_day("month"))
    )
    return (
        sales.aggregate_by_code(
            period_sales, products, ["month"], {"actual": F.sum("cases_sold"), **totals}
        )
        .select("month", "actual", F.inline(F.array(*snapshots)))
        .groupBy("month", "day_of_month")
        .agg(
            F.count("*").alias("product_count"),
            F.sum("actual").alias("actual"),
            F.sum(estimate).alias("estimate"),
            F.sum(F.abs(estimate - F.col("actual"))).alias("abs_error"),
        )
    )
