"""Stock levels over time, from the feed of readings for each product and warehouse."""

from collections.abc import Mapping
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.dates import start_of_day, trunc_month, seconds_between
from stocktide.functions.numeric import (
    clamp_non_negative,
    exact,
    or_zero,
    safe_divide,
    round_even,
    sum_where,
)
from stocktide.functions.periods import ONE_DAY, Period
from stocktide.operators import sales
from stocktide.operators.sales import PRODUCT_WAREHOUSE_KEYS
from stocktide.sinks import materialize
from stocktide.skew import (
    condense_hot_keys,
    runs,
    salted_lookup,
    with_previous,
    with_state_at,
)


def readings(updates: DataFrame) -> DataFrame:
    """Deduplicate updates to one non-null stock level per product, warehouse and timestamp.

    The highest ``update_id`` is kept, so corrections supersede the original reading.
    """
    return (
        updates.filter(F.col("on_hand").isNotNull())
        .groupBy(*PRODUCT_WAREHOUSE_KEYS, "changed_at")
        .agg(
            F.max("update_id").alias("update_id"),
            F.max_by("on_hand", "update_id").alias("on_hand"),
            F.max_by("committed", "update_id").alias("committed"),
        )
    )


def with_available(levels: DataFrame) -> DataFrame:
    """Add ``available`` as ``on_hand`` minus ``committed``, treating a null ``committed`` as 0."""
    return levels.withColumn("available", F.col("on_hand") - or_zero("committed"))


def level_periods(levels: DataFrame) -> DataFrame:
    """Collapse readings into contiguous, non-overlapping periods of constant ``on_hand``."""
    periods = runs(levels, PRODUCT_WAREHOUSE_KEYS, "changed_at", "on_hand")
    return periods.select(
        *PRODUCT_WAREHOUSE_KEYS,
        "valid_from",
        "valid_to",
        "on_hand",
        F.col("row_count").alias("reading_count"),
    )


def _stock_periods_with_orders(
    levels: DataFrame, lines: DataFrame, totals: Mapping[str, Column]
) -> DataFrame:
    """Return in-stock and out-of-stock periods, with per-period order ``totals`` for keys that ever had a stockout."""
    periods = materialize(
        runs(
            levels.withColumn("is_out", F.col("on_hand") <= 0),
            PRODUCT_WAREHOUSE_KEYS,
            "changed_at",
            "is_out",
        )
    )
    # Most products never run out, so filter out their lines to avoid sorting them in the as-of join.
    stockout_keys = periods.filter("is_out").select(*PRODUCT_WAREHOUSE_KEYS).distinct()
    orders = salted_lookup(
        sales.filter_positive_sales(lines).select(
            *PRODUCT_WAREHOUSE_KEYS, "created_at", "cases_sold"
        ),
        stockout_keys,
        PRODUCT_WAREHOUSE_KEYS,
        "semi",
    )
    order_totals = (
        with_state_at(
            materialize(orders),
            "created_at",
            periods.select(*PRODUCT_WAREHOUSE_KEYS, "valid_from"),
            "valid_from",
            PRODUCT_WAREHOUSE_KEYS,
        )
        .groupBy(*PRODUCT_WAREHOUSE_KEYS, "state.valid_from")
        .agg(*(total.alias(name) for name, total in totals.items()))
    )
    return periods.join(
        order_totals, [*PRODUCT_WAREHOUSE_KEYS, "valid_from"], "left"
    ).fillna(0, list(totals))


def _seconds_until(last_day: date, start: Column) -> Column:
    """Return the seconds from ``start`` to the earlier of ``valid_to`` and the end of ``last_day``, floored at 0."""
    return clamp_non_negative(
        seconds_between(
            start, F.least("valid_to", start_of_day(last_day + ONE_DAY))
        ).cast("double")
    )


def _seconds_within(period: Period) -> Column:
    return _seconds_until(
        period.last, F.greatest("valid_from", start_of_day(period.first))
    )


def stockout_spells(levels: DataFrame, lines: DataFrame) -> DataFrame:
    """Return each stockout period with the count and total cases of the order lines created during it."""
    totals = {"order_lines": F.count("*"), "cases_ordered": F.sum("cases_sold")}
    stockouts = _stock_periods_with_orders(levels, lines, totals).filter("is_out")
    renamed = stockouts.withColumnsRenamed(
        {"valid_from": "started_at", "valid_to": "ended_at"}
    )
    return renamed.select(
        *PRODUCT_WAREHOUSE_KEYS,
        "started_at",
        "ended_at",
        "order_lines",
        "cases_ordered",
    )


def estimate_lost_sales(
    levels: DataFrame, lines: DataFrame, period: Period, as_of: date
) -> DataFrame:
    """Estimate sales lost to stockouts in ``period`` as the shortfall in orders against the baseline rate.

    The baseline is the daily order rate over all in-stock time through ``as_of``. Keys that were never
    in stock have no baseline, so their ``lost_cases`` is null.
    """
    is_out = F.col("is_out")
    created_date = F.col("created_at").cast("date")
    seconds_per_day = ONE_DAY.total_seconds()
    conditions = {"ever": created_date <= as_of, "then": period.holds(created_date)}
    totals = {
        name: sum_where(condition, "cases_sold")
        for name, condition in conditions.items()
    }
    shortfall = F.col("ordered_in_stock") / F.col("days_in_stock") * F.col(
        "days_out"
    ) - F.col("ordered_while_out")
    return (
        _stock_periods_with_orders(levels, lines, totals)
        .groupBy(*PRODUCT_WAREHOUSE_KEYS)
        .agg(
            sum_where(
                ~is_out, _seconds_until(as_of, F.col("valid_from")) / seconds_per_day
            ).alias("days_in_stock"),
            sum_where(is_out, _seconds_within(period) / seconds_per_day).alias(
                "days_out"
            ),
            sum_where(~is_out, "ever").alias("ordered_in_stock"),
            sum_where(is_out, "then").alias("ordered_while_out"),
        )
        .filter(F.col("days_out") > 0)
        .withColumn(
            "lost_cases",
            F.when(F.col("days_in_stock") > 0, clamp_non_negative(shortfall)),
        )
    )


def fifo_stock_ages(levels: DataFrame, as_of: date) -> DataFrame:
    """Compute the age of the stock on hand at the end of ``as_of``, assuming first in, first out (FIFO).

    The first reading and every increase in stock level are treated as receipts. Stock on hand is then
    allocated to the most recent receipts.
    """
    level_history = levels.filter(
        F.col("changed_at") < start_of_day(as_of + ONE_DAY)
    ).select(
        *PRODUCT_WAREHOUSE_KEYS,
        "changed_at",
        clamp_non_negative("on_hand").alias("level"),
    )
    age, received = F.col("age"), F.col("received")
    age_window = Window.partitionBy(*PRODUCT_WAREHOUSE_KEYS).orderBy(age)
    newer_receipts = or_zero(
        F.sum(received).over(age_window.rowsBetween(Window.unboundedPreceding, -1))
    )
    age_buckets = {
        "cases_0_30": age <= 30,
        "cases_31_90": age.between(31, 90),
        "cases_over_90": age > 90,
    }
    return (
        with_previous(level_history, PRODUCT_WAREHOUSE_KEYS, "changed_at", ["level"])
        .groupBy(
            *PRODUCT_WAREHOUSE_KEYS,
            F.datediff(F.lit(as_of), F.col("changed_at").cast("date")).alias("age"),
        )
        .agg(
            F.sum(clamp_non_negative(F.col("level") - or_zero("previous.level"))).alias(
                "received"
            ),
            F.max_by("level", "changed_at").alias("closing"),
        )
        .withColumn(
            "left",
            F.least(received, F.first("closing").over(age_window) - newer_receipts),
        )
        .filter(F.col("left") > 0)
        .groupBy(*PRODUCT_WAREHOUSE_KEYS)
        .agg(
            F.sum("left").alias("on_hand"),
            *(
                sum_where(in_bucket, "left").alias(name)
                for name, in_bucket in age_buckets.items()
            ),
            (F.sum(F.col("left") * age) / F.sum("left")).alias("average_age_days"),
        )
    )


def sales_against_stock(levels: DataFrame, lines: DataFrame) -> DataFrame:
    """Join each sale to the latest reading as of its creation time and flag sales that exceeded available stock."""
    orders = sales.filter_positive_sales(lines).select(
        "line_id", *PRODUCT_WAREHOUSE_KEYS, "created_at", "cases_sold"
    )
    availability = materialize(
        with_available(levels).select(
            *PRODUCT_WAREHOUSE_KEYS, "changed_at", "update_id", "available"
        )
    )
    return with_state_at(
        orders, "created_at", availability, "changed_at", PRODUCT_WAREHOUSE_KEYS
    ).select(
        "line_id",
        "cases_sold",
        "state.update_id",
        "state.available",
        (F.col("cases_sold") > F.col("state.available")).alias("oversold"),
    )


def inventory_turnover(
    levels: DataFrame, lines: DataFrame, period: Period
) -> DataFrame:
    """Divide the cases sold in ``period`` by the time-weighted average stock, treating negative levels as 0."""
    seconds = _seconds_within(period)
    average_stock = (
        level_periods(levels.filter(F.col("changed_at") < start_of_day(period.end)))
        .groupBy(*PRODUCT_WAREHOUSE_KEYS)
        .agg(
            (F.sum(clamp_non_negative("on_hand") * seconds) / F.sum(seconds)).alias(
                "average_on_hand"
            )
        )
    )
    sales_totals = (
        sales.filter_sales_in_period(lines, period)
        .groupBy(*PRODUCT_WAREHOUSE_KEYS)
        .agg(F.sum("cases_sold").alias("cases_sold"))
    )
    return (
        average_stock.join(sales_totals, list(PRODUCT_WAREHOUSE_KEYS), "left")
        .fillna(0.0, ["cases_sold"])
        .withColumn("turns", safe_divide("cases_sold", "average_on_hand"))
    )


def roll_forward(updates: DataFrame, lines: DataFrame, as_of: date) -> DataFrame:
    """Reconcile monthly stock movements: ``opening + received - depleted - lost = closing``.

    Between consecutive days with readings, any change not explained by deliveries counts as received if
    positive and lost if negative. Both sources are unioned, shuffled once and aggregated by day, which bounds
    the window partition size. Only high-volume products are also pre-aggregated by day before the shuffle.
    """
    valid_updates = updates.filter(
        F.isnotnull("on_hand") & (F.col("changed_at") < start_of_day(as_of + ONE_DAY))
    )
    # Skip deliveries on or before the earliest reading date, since they can't fall between two readings.
    first_reading_date = valid_updates.select(F.min("changed_at").cast("date")).scalar()
    delivered_lines = lines.filter(
        (F.col("delivery_date") > first_reading_date)
        & (F.col("delivery_date") <= as_of)
    )
    levels = valid_updates.select(
        *PRODUCT_WAREHOUSE_KEYS,
        F.col("changed_at").cast("date").alias("day"),
        F.struct("changed_at", "update_id").alias("version"),
        F.col("on_hand").alias("level"),
    )
    deliveries = delivered_lines.select(
        *PRODUCT_WAREHOUSE_KEYS,
        F.col("delivery_date").alias("day"),
        F.col("cases_sold").alias("cases"),
    )
    events = levels.unionByName(deliveries, allowMissingColumns=True)
    events = condense_hot_keys(
        events, ["product_id"], _aggregate_daily, sales.HIGH_VOLUME_PRODUCT_ROWS
    )
    day_window = Window.partitionBy(*PRODUCT_WAREHOUSE_KEYS).orderBy("day")
    residual = F.col("level") - F.col("before") + F.col("sales")
    movements = {
        "received": clamp_non_negative(residual),
        "depleted": F.col("sales"),
        "lost": clamp_non_negative(-residual),
    }
    return (
        _aggregate_daily(events.repartition(*PRODUCT_WAREHOUSE_KEYS))
        .withColumn("sold_so_far", or_zero(F.sum(exact("cases")).over(day_window)))
        .filter(F.isnotnull("level"))
        .withColumn("before", F.lag("level").over(day_window))
        .withColumn(
            "sales",
            (F.col("sold_so_far") - F.lag("sold_so_far").over(day_window)).cast(
                "double"
            ),
        )
        .filter(F.isnotnull("before"))
        .groupBy(*PRODUCT_WAREHOUSE_KEYS, trunc_month("day").alias("month"))
        .agg(
            F.min_by("before", "day").alias("opening"),
            *(
                round_even(F.sum(movement), 6).alias(name)
                for name, movement in movements.items()
            ),
            F.max_by("level", "day").alias("closing"),
        )
    )


def _aggregate_daily(events: DataFrame) -> DataFrame:
    """Return the latest ``level`` and total delivered ``cases`` per product, warehouse and day.

    Deliveries have a null ``version``, so ``max_by`` ignores them when selecting the latest level.
    """
    return events.groupBy(*PRODUCT_WAREHOUSE_KEYS, "day").agg(
        F.max("version").alias("version"),
        F.max_by("level", "version").alias("level"),
        F.sum("cases").alias("cases"),
    )
