"""Forecasts demand for new products from the launch curves of similar products.

The stock reports forecast a product with less than a year of history by repeating its last 30 days. This module
instead models monthly demand as the product's level times the launch curve at its age times a seasonal factor.

The level is estimated from all of the product's sales, weighted by recency, and is shrunk toward the level of
similar launches while its history is short. The curves exclude the month of the first sale, which is usually
a partial month.
"""

from datetime import date
from statistics import fmean

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.dates import months_since
from stocktide.functions.numeric import (
    array_sum,
    clamp_non_negative,
    or_zero,
    round_even,
)
from stocktide.functions.periods import ONE_DAY
from stocktide.models.listings import ListingWait
from stocktide.operators import history, sales, stock
from stocktide.operators.history import SERIES_KEYS
from stocktide.settings import Settings
from stocktide.sinks import materialize
from stocktide.skew import salted_lookup

SEGMENT_KEYS = ("country", "size")
NEW_PRODUCT_MONTHS = 12
# A series first seen within this many months of the start of history is more likely a slow mover than a launch.
BURN_IN_MONTHS = 6
# Number of initial full months averaged to estimate a launch's level.
OPENING_MONTHS = 6
# Number of cases at which a segment's curve gets the same weight as the overall curve.
CURVE_PRIOR_CASES = 300.0
# Number of launches at which a segment's level gets the same weight as the overall level.
LEVEL_PRIOR_LAUNCHES = 20
# Months of sales at which a product's own level gets the same weight as the prior level.
LEVEL_PRIOR_MONTHS = 0.1
# Exponential decay of a product's sales history: each month's weight relative to the following month.
MONTHLY_DECAY = 0.3
# Time on sale before a product's first sale is estimated as this many months divided by its number of sales.
INITIAL_WAIT_MONTHS = 1.5


def launch_forecast(
    products: DataFrame,
    listings: DataFrame,
    past_sales: DataFrame,
    lines: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Return one row per forecast month and active product whose family and size have under a year of sales.

    For an unsold product, the launch is distributed over the forecast months using the historical time from listing
    to first sale, and ``launch_month`` is the month with the largest share. If the listing gives no estimate, the
    product launches when its next drop arrives, next month at the earliest. With no upcoming drop either, it is
    treated as dead stock: ``launch_month`` is null and the forecast is 0. Listings after the reporting date are ignored.
    ``similar_launches`` is the number of past launches with the same country and size used to fit the curve.
    """
    first_month = settings.history.first
    current_month = settings.history_months
    monthly_sales = materialize(
        history.rollup_to_month(
            past_sales.filter(F.col("delivery_date") <= settings.as_of), SERIES_KEYS
        )
    )
    seasonality = _seasonal_factors(monthly_sales, first_month, current_month)
    launches = monthly_sales.groupBy(*SERIES_KEYS).agg(
        F.min(months_since(first_month, "delivery_date")).alias("launch")
    )
    launch_stats = materialize(
        _past_launches(monthly_sales, launches, products, seasonality, settings)
    )
    overall_curve, overall_level = _fit_overall_curve(
        launch_stats, NEW_PRODUCT_MONTHS + settings.horizon
    )

    def month_start(month: Column) -> Column:
        return F.add_months(F.lit(first_month), month)

    def demand_factor(month: Column) -> Column:
        """Return the month's expected demand per unit of level, or 0 before the launch."""
        age = month - F.col("launch")
        by_delay = F.transform(
            "launch_shares",
            lambda share, delay: share * or_zero(F.get("curve", age - delay)),
        )
        return array_sum(by_delay) * F.get(seasonality, month % 12)

    def decayed_exposure(month: Column) -> Column:
        """Return the demand factor, prorated to the days when sales were observable and decayed by the month's age."""
        start = month_start(month)
        end = month_start(month + 1)
        observed_days = F.datediff(
            F.least(end, F.lit(settings.as_of + ONE_DAY)),
            F.greatest(start, "first_invoiced"),
        )
        return (
            demand_factor(month)
            * clamp_non_negative(observed_days)
            / F.datediff(end, start)
            * MONTHLY_DECAY ** (current_month - month)
        )

    exposure = array_sum(
        F.transform(
            F.sequence(F.lit(current_month - NEW_PRODUCT_MONTHS), F.lit(current_month)),
            decayed_exposure,
        )
    )
    exposure += or_zero("first_wait")
    prior_level = F.coalesce("usual_level", F.lit(overall_level))
    level = (or_zero("recent_cases") + LEVEL_PRIOR_MONTHS * prior_level) / (
        exposure + LEVEL_PRIOR_MONTHS
    )
    segment_curves = _fit_segment_curves(launch_stats, overall_curve, overall_level)
    forecast_month = current_month + F.col("horizon")
    likeliest_delay = (
        F.array_position("launch_shares", F.array_max("launch_shares")).cast("int") - 1
    )
    new_products = _select_new_products(
        _with_sales_to_date(products, listings, lines, settings.as_of),
        launches,
        settings,
    )
    return (
        salted_lookup(
            new_products,
            segment_curves,
            SEGMENT_KEYS,
            origin=products.select(*SEGMENT_KEYS),
        )
        .withColumn("curve", F.coalesce("curve", overall_curve))
        .withColumn("level", level)
        .withColumn("horizon", F.explode(F.sequence(F.lit(1), F.lit(settings.horizon))))
        .select(
            "product_id",
            month_start(F.col("launch") + likeliest_delay).alias("launch_month"),
            or_zero("similar_launches").alias("similar_launches"),
            "horizon",
            month_start(forecast_month).alias("month"),
            round_even(F.col("level") * demand_factor(forecast_month), 2).alias(
                "forecast"
            ),
        )
    )


def _seasonal_factors(
    monthly_sales: DataFrame, first_month: date, num_months: int
) -> Column:
    """Return the twelve company-wide seasonal factors as an array starting at the calendar month of ``first_month``."""
    totals = history.company_series(monthly_sales, first_month, num_months)
    by_calendar_month = [
        [cases for cases in totals[month::12] if cases > 0] for month in range(12)
    ]
    means = {
        month: fmean(cases) for month, cases in enumerate(by_calendar_month) if cases
    }
    return F.lit(
        [
            means[month] / fmean(means.values()) if month in means else 1.0
            for month in range(12)
        ]
    )


def _past_launches(
    monthly_sales: DataFrame,
    launches: DataFrame,
    products: DataFrame,
    seasonality: Column,
    settings: Settings,
) -> DataFrame:
    """Aggregate past launches by country, size and age into actual sales and expected sales at a constant level."""
    current_month = settings.history_months
    launch = F.col("launch")
    countries = products.groupBy(*SERIES_KEYS).agg(F.min("country").alias("country"))

    def cases_sold(month: Column) -> Column:
        return clamp_non_negative(F.get("series", month))

    opening_months = F.sequence(launch + 1, launch + OPENING_MONTHS)
    level = (
        array_sum(
            F.transform(
                opening_months,
                lambda month: cases_sold(month) / F.get(seasonality, month % 12),
            )
        )
        / OPENING_MONTHS
    )
    last_month = F.least(
        launch + (NEW_PRODUCT_MONTHS + settings.horizon - 1), F.lit(current_month - 1)
    )
    month = F.col("month")
    return (
        history.monthly_series(monthly_sales, settings.history.first, current_month)
        .join(
            launches.filter(
                launch.between(BURN_IN_MONTHS, current_month - 1 - OPENING_MONTHS)
            ),
            list(SERIES_KEYS),
        )
        .join(countries, list(SERIES_KEYS), "left")
        .withColumn("level", level)
        .withColumn("month", F.explode(F.sequence(launch + 1, last_month)))
        .filter(F.col("level") > 0)
        .groupBy(*SEGMENT_KEYS, (month - launch).alias("age"))
        .agg(
            F.count("*").alias("launches"),
            F.sum(cases_sold(month)).alias("sold"),
            F.sum(F.col("level") * F.get(seasonality, month % 12)).alias("if_level"),
            F.sum("level").alias("levels"),
        )
    )


def _fit_overall_curve(
    launch_stats: DataFrame, curve_length: int
) -> tuple[Column, float]:
    """Return the overall launch curve as an array by age (1.0 for unobserved ages) and the mean launch level."""
    by_age = launch_stats.groupBy("age").agg(
        (F.sum("sold") / F.sum("if_level")).alias("factor"),
        (F.sum("levels") / F.sum("launches")).alias("level"),
    )
    rows_by_age = {row.age: row for row in by_age.collect()}
    curve = [
        rows_by_age[age].factor if age in rows_by_age else 1.0
        for age in (1, *range(1, curve_length))
    ]
    return F.lit(curve), rows_by_age[1].level if rows_by_age else 0.0


def _fit_segment_curves(
    launch_stats: DataFrame, overall_curve: Column, overall_level: float
) -> DataFrame:
    """Fit ``curve`` and ``usual_level`` per country and size, shrinking sparse segments toward the overall values."""
    prior = CURVE_PRIOR_CASES * F.get(overall_curve, "age")
    factor = (F.col("sold") + prior) / (F.col("if_level") + CURVE_PRIOR_CASES)
    curve = F.transform(
        overall_curve,
        lambda overall, age: F.coalesce(F.try_element_at("by_age", age), overall),
    )
    effective_launches = F.col("similar_launches") + LEVEL_PRIOR_LAUNCHES
    level = (
        F.col("levels") + LEVEL_PRIOR_LAUNCHES * overall_level
    ) / effective_launches
    return (
        launch_stats.groupBy(*SEGMENT_KEYS)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("age", factor))).alias("by_age"),
            F.max("launches").alias("similar_launches"),
            F.max("levels").alias("levels"),
        )
        .select(
            *SEGMENT_KEYS,
            "similar_launches",
            curve.alias("curve"),
            level.alias("usual_level")
        )
    )


def _with_sales_to_date(
    products: DataFrame, listings: DataFrame, lines: DataFrame, as_of: date
) -> DataFrame:
    """Join active products to their listings and sales aggregates, using only data available on ``as_of``."""
    decayed_cases = F.col("cases_sold") * MONTHLY_DECAY ** -months_since(
        as_of, "delivery_date"
    )
    sales_to_date = (
        sales.filter_positive_sales(lines)
        .filter(F.col("delivery_date") <= as_of)
        .groupBy("product_id")
        .agg(
            F.min("delivery_date").alias("first_invoiced"),
            F.sum("cases_sold").alias("all_cases"),
            F.sum(decayed_cases).alias("recent_cases"),
            (INITIAL_WAIT_MONTHS / F.count("*")).alias("first_wait"),
        )
    )
    active_products = stock.filter_active_products(products).select(
        "product_id", "product_family", *SEGMENT_KEYS, "next_drop_date"
    )
    listings_to_date = listings.filter(F.col("created_date") <= as_of)
    return materialize(
        active_products.join(listings_to_date, "product_id", "left").join(
            sales_to_date, "product_id", "left"
        )
    )


def _select_new_products(
    products: DataFrame, launches: DataFrame, settings: Settings
) -> DataFrame:
    """Select products with less than a year of sales in both the sales history and the invoice lines.

    ``launch_shares`` distributes each product's launch over the months starting at ``launch``.
    """
    first_month = settings.history.first
    current_month = settings.history_months
    first_sale_month = F.least("launch", months_since(first_month, "first_invoiced"))
    launch_shares = ListingWait.fit(products, settings.as_of).launches_ahead(
        settings.as_of, settings.horizon
    )
    drop_month = months_since(first_month, "next_drop_date")
    first_stock_month = F.when(
        F.col("next_drop_date") > settings.as_of,
        F.greatest(drop_month, F.lit(current_month + 1)),
    )
    return (
        salted_lookup(
            products, launches, SERIES_KEYS, origin=products.select(*SERIES_KEYS)
        )
        .withColumn("launch_shares", F.when(first_sale_month.isNull(), launch_shares))
        .withColumn(
            "launch",
            F.coalesce(
                first_sale_month,
                F.when(F.isnotnull("launch_shares"), current_month + 1),
                first_stock_month,
            ),
        )
        .withColumn("launch_shares", F.coalesce("launch_shares", F.lit([1.0])))
        .filter(
            F.isnull("launch") | (F.col("launch") > current_month - NEW_PRODUCT_MONTHS)
        )
    )
