"""Stateless DataFrame transformations for the signals maintained by the streaming monitors."""

from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.dates import trunc_hour, seconds_between
from stocktide.functions.periods import trailing_days
from stocktide.operators import levels, pace, sales
from stocktide.operators.sales import PRODUCT_WAREHOUSE_KEYS

SESSION_GAP_DAYS = 30


def daily_sales(lines: DataFrame) -> DataFrame:
    """Aggregate ``cases`` and ``line_count`` by product, warehouse and delivery date."""
    by_day = sales.filter_complete_sales(lines).groupBy(
        *PRODUCT_WAREHOUSE_KEYS, "delivery_date"
    )
    return by_day.agg(
        F.sum("cases_sold").alias("cases"), F.count("*").alias("line_count")
    )


def surge_alerts(daily_totals: DataFrame, *, min_cases: float = 20.0) -> DataFrame:
    """Return the days on which a product with at least ``min_cases`` in 30 days enters growth or decline.

    Growth means the 7-day sales rate is at least three times the 30-day rate; decline means no sales in
    the last week. Either can begin on a day without sales, when an older sale drops out of a window.
    """
    t7, t30 = F.col("t7"), F.col("t30")
    alert_type = (
        F.when(t30 < min_cases, None)
        .when(10 * t7 >= 7 * t30, "growth")
        .when(t7 == 0, "decline")
    )
    return (
        pace.compute_trailing_sum_intervals(
            daily_totals, PRODUCT_WAREHOUSE_KEYS, (7, 30), "delivery_date"
        )
        .withColumn("alert", alert_type)
        .withColumn(
            "before",
            F.lag("alert").over(
                Window.partitionBy(*PRODUCT_WAREHOUSE_KEYS).orderBy("day")
            ),
        )
        .filter(F.isnotnull("alert") & ~F.col("alert").eqNullSafe(F.col("before")))
        .select(
            *PRODUCT_WAREHOUSE_KEYS, F.col("day").alias("alert_date"), "alert", t7, t30
        )
    )


def to_daily_sessions(daily_totals: DataFrame) -> DataFrame:
    """Convert each day of sales to a single-day session."""
    day = F.col("delivery_date")
    return daily_totals.select(
        *PRODUCT_WAREHOUSE_KEYS,
        day.alias("first_sale"),
        day.alias("last_sale"),
        "line_count",
        "cases",
    )


def merge_sessions(sessions: DataFrame) -> DataFrame:
    """Merge sessions that overlap or are at most ``SESSION_GAP_DAYS`` apart."""
    window = Window.partitionBy(*PRODUCT_WAREHOUSE_KEYS).orderBy("first_sale")
    max_previous_end = F.max("last_sale").over(
        window.rowsBetween(Window.unboundedPreceding, -1)
    )
    return (
        sessions.withColumn(
            "after_gap", F.datediff("first_sale", max_previous_end) > SESSION_GAP_DAYS
        )
        .withColumn("spell", F.count_if("after_gap").over(window))
        .groupBy(*PRODUCT_WAREHOUSE_KEYS, "spell")
        .agg(
            F.min("first_sale").alias("first_sale"),
            F.max("last_sale").alias("last_sale"),
            F.sum("line_count").alias("line_count"),
            F.sum("cases").alias("cases"),
        )
        .drop("spell")
    )


def stock_cover(latest_readings: DataFrame, lines: DataFrame, as_of: date) -> DataFrame:
    """Compute months of stock cover for each latest reading and flag cover below one month."""
    recent_sales = (
        sales.filter_sales_in_period(lines, trailing_days(as_of, 30))
        .groupBy(*PRODUCT_WAREHOUSE_KEYS)
        .agg(F.sum("cases_sold").alias("t30"))
    )
    t30 = F.col("t30")
    return (
        levels.with_available(latest_readings)
        .join(recent_sales, list(PRODUCT_WAREHOUSE_KEYS), "left")
        .fillna(0.0, ["t30"])
        .select(
            *PRODUCT_WAREHOUSE_KEYS,
            "update_id",
            "changed_at",
            "available",
            t30,
            pace.months_cover().alias("months_cover"),
            ((t30 > 0) & (F.col("available") < t30)).alias("low_cover"),
        )
    )


def to_feed_health_metrics(
    updates: DataFrame, *, late_after_seconds: int = 3600
) -> DataFrame:
    """Map each update to a row of feed health metrics for hourly aggregation."""
    delay_seconds = F.floor(seconds_between("changed_at", "published_at")).cast(
        "bigint"
    )
    return updates.select(
        "warehouse",
        trunc_hour("changed_at").alias("hour_start"),
        F.lit(1).cast("bigint").alias("update_count"),
        (delay_seconds > late_after_seconds).cast("bigint").alias("late_count"),
        delay_seconds.alias("max_delay_seconds"),
    )


def hourly_health(figures: DataFrame) -> DataFrame:
    """Aggregate feed health metrics into one row per warehouse and hour."""
    return figures.groupBy("warehouse", "hour_start").agg(
        F.sum("update_count").alias("update_count"),
        F.sum("late_count").alias("late_count"),
        F.max("max_delay_seconds").alias("max_delay_seconds"),
    )
