"""Sales pace metrics: 30-day bands, short-term trends, months of cover and the monthly run rate."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.numeric import (
    exact,
    or_zero,
    safe_divide,
    relative_change,
    round_even,
)
from stocktide.functions.periods import Period, month_elapsed_fraction, trailing_days
from stocktide.operators import sales
from stocktide.skew import salted_lookup
from stocktide.sources.sites import Site, matches_any_site

BACKFILL_WINDOW_DAYS = (7, 30, 60)


def trend_30d() -> Column:
    """Return the relative change in 30-day sales versus the previous 30 days, rounded to one decimal."""
    return round_even(relative_change(F.col("t30"), F.col("t60") - F.col("t30")), 1)


def trend_7d() -> Column:
    """Return the relative change in 7-day sales versus prorated 30-day sales, rounded to one decimal."""
    return round_even(relative_change(F.col("t7"), F.col("t30") * (7 / 30)), 1)


def months_cover() -> Column:
    """Return how many months available stock lasts at the trailing 30-day sales rate, rounded to one decimal."""
    return round_even(safe_divide("available", "t30"), 1)


def with_sales_windows(
    positions: DataFrame, sales_windows: DataFrame, products: DataFrame
) -> DataFrame:
    """Join sales windows to the positions of ``products`` on report and product code.

    Missing totals default to 0, except that ``t120`` stays null: the reports leave the oldest band
    blank for a product with no sales.
    """
    joined = salted_lookup(
        positions,
        sales_windows,
        ["report", "product_code"],
        origin=products.select("product_code"),
    )
    return joined.fillna(0.0, ["t7", "t30", "t60", "t90", "this_month"])


def with_pace_metrics(positions: DataFrame, as_of: date) -> DataFrame:
    """Add the 30-day bands, both trends, the months of cover and the month's run rate."""
    return positions.withColumns(
        {
            "band_120_90": F.col("t120") - F.col("t90"),
            "band_90_60": F.col("t90") - F.col("t60"),
            "band_60_30": F.col("t60") - F.col("t30"),
            "trend_30d": trend_30d(),
            "trend_7d": trend_7d(),
            "months_cover": months_cover(),
            "run_rate": F.col("this_month") / month_elapsed_fraction(as_of),
        }
    )


def detect_growth_and_decline(
    lines: DataFrame,
    products: DataFrame,
    sites: Sequence[Site],
    as_of: date,
    *,
    min_cases: float = 50.0,
    growth: float = 1.0,
    decline: float = -0.5,
) -> DataFrame:
    """Return product codes whose trend at a site reaches the ``growth`` or ``decline`` threshold.

    Only codes that sold at least ``min_cases`` at that site in the last 60 days are considered.
    """

    def classify_trend(trend_column: str) -> Column:
        return F.when(F.col(trend_column) >= growth, "growth").when(
            F.col(trend_column) <= decline, "decline"
        )

    periods = sales.get_trailing_periods(as_of, (7, 30, 60))
    return (
        sales.compute_period_totals(
            lines.filter(matches_any_site(sites)), products, periods, ["warehouse"]
        )
        .filter(F.col("t60") >= min_cases)
        .withColumns({"trend_30d": trend_30d(), "trend_7d": trend_7d()})
        .withColumns(
            {
                "flag_30d": classify_trend("trend_30d"),
                "flag_7d": classify_trend("trend_7d"),
            }
        )
        .filter(F.coalesce("flag_30d", "flag_7d").isNotNull())
    )


def compute_trailing_sum_intervals(
    daily_sales: DataFrame,
    keys: Sequence[str],
    window_days: Sequence[int],
    known_from: str,
) -> DataFrame:
    """Compute each key's trailing sums as intervals from one change (``day``) to the next (``next_day``).

    A row's ``cases`` enter a window on ``known_from`` and leave it when the delivery date falls outside it.
    A running sum over these entry and exit events is much cheaper than exploding each sale into daily rows.
    ``daily_sales`` is already aggregated by date, so the date range bounds the number of rows per key.
    """

    def build_event(day: Column, signs: Mapping[int, int]) -> Column:
        """Build a struct indicating whether the row enters (1) or leaves (-1) each window on ``day``."""
        age_when_known = F.datediff(known_from, "delivery_date")
        sign_columns = (
            F.when(age_when_known <= days, signs.get(days, 0)).alias(f"sign_{days}")
            for days in window_days
        )
        return F.struct(day.alias("day"), *sign_columns)

    def compute_trailing_sum(days: int) -> Column:
        # Use exact arithmetic: doubles would leave a rounding error after a sale exits the window.
        cumulative_window = day_window.rowsBetween(
            Window.unboundedPreceding, Window.currentRow
        )
        return or_zero(
            F.sum(exact(F.col(f"sign_{days}") * F.col("cases"))).over(cumulative_window)
        ).cast("double")

    day_window = Window.partitionBy(*keys).orderBy("day")
    entry_event = build_event(F.col(known_from), dict.fromkeys(window_days, 1))
    exit_events = [
        build_event(F.date_add("delivery_date", days + 1), {days: -1})
        for days in window_days
    ]
    return (
        daily_sales.repartition(*keys)
        .select(*keys, "cases", F.inline(F.array(entry_event, *exit_events)))
        .withColumns(
            {
                "next_day": F.lead("day").over(day_window),
                **{f"t{days}": compute_trailing_sum(days) for days in window_days},
            }
        )
        .filter(~F.col("next_day").eqNullSafe(F.col("day")))
        .select(*keys, "day", "next_day", *(f"t{days}" for days in window_days))
    )


def daily_pace(lines: DataFrame, products: DataFrame, period: Period) -> DataFrame:
    """Compute trailing sales per product code for each day of ``period``, using only lines created by that day."""
    max_window_days = max(BACKFILL_WINDOW_DAYS)
    scan_period = Period(
        trailing_days(period.first, max_window_days).first, period.last
    )
    known_from = F.greatest(
        "delivery_date", F.col("created_at").cast("date"), F.lit(period.first)
    )
    period_sales = sales.filter_sales_in_period(lines, scan_period).withColumn(
        "known_from", known_from
    )
    daily_sales = sales.aggregate_by_code(
        period_sales,
        products,
        ["delivery_date", "known_from"],
        {"cases": F.sum("cases_sold")},
    )
    interval_end = F.least(F.date_sub("next_day", 1), F.lit(period.last))
    return (
        compute_trailing_sum_intervals(
            daily_sales, ["product_code"], BACKFILL_WINDOW_DAYS, "known_from"
        )
        .filter((F.col("day") <= period.last) & (F.col(f"t{max_window_days}") > 0))
        .withColumn(
            "offset", F.explode(F.sequence(F.lit(0), F.datediff(interval_end, "day")))
        )
        .select(
            "product_code",
            F.date_add("day", "offset").alias("as_of"),
            *(f"t{days}" for days in BACKFILL_WINDOW_DAYS),
        )
    )
