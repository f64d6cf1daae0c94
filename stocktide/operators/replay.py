"""Backtest reorder points by replaying the actual demand that followed them."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.numeric import (
    array_sum,
    clamp_non_negative,
    or_zero,
    safe_divide,
    round_even,
)
from stocktide.functions.parsing import evaluate_once
from stocktide.functions.periods import Period
from stocktide.operators import planning, sales
from stocktide.operators.sales import PRODUCT_WAREHOUSE_KEYS
from stocktide.sources.sites import Site, matches_any_site

# Round quantities to this many digits each day so floating-point error cannot affect a reorder decision.
_ROUNDING_DIGITS = 9


def simulate_reorder_policy(
    products: DataFrame,
    lines: DataFrame,
    sites: Sequence[Site],
    period: Period,
    *,
    lead_weeks: int = 4,
    order_weeks: int = 4,
) -> DataFrame:
    """Simulate fill rate, lost sales and stock for each product and site with a reorder point at the start of ``period``.

    Stock starts at ``top_level``, which is ``order_weeks`` of demand above the reorder point. When stock plus
    open orders falls to ``reorder_level`` or below, an order restores it to ``top_level``. Unmet demand is lost.
    """
    reorder_point = F.col("reorder_point")
    levels = {
        "reorder_level": reorder_point,
        "top_level": reorder_point + order_weeks * F.col("weekly_mean"),
    }
    policies = planning.safety_stock(
        products, lines, sites, period.first, lead_weeks=lead_weeks
    )
    policies = policies.select(
        *PRODUCT_WAREHOUSE_KEYS,
        *(F.ceil(round_even(level, 6)).alias(name) for name, level in levels.items()),
    )
    demand = (
        sales.filter_sales_in_period(lines, period)
        .filter(matches_any_site(sites))
        .groupBy(
            *PRODUCT_WAREHOUSE_KEYS,
            F.datediff("delivery_date", F.lit(period.first)).alias("day"),
        )
        .agg(round_even(F.sum("cases_sold"), _ROUNDING_DIGITS).alias("cases"))
        .groupBy(*PRODUCT_WAREHOUSE_KEYS)
        .agg(F.sort_array(F.collect_list(F.struct("day", "cases"))).alias("by_day"))
    )
    top_level = F.col("top_level").cast("double")
    zero = F.lit(0.0)
    empty_array = F.array().cast("array<struct<day:int, cases:double>>")
    initial_state = _build_state(
        top_level,
        top_level,
        empty_array,
        zero,
        F.lit(0),
        F.lit(0),
        top_level * period.length,
    )
    final_state = F.aggregate(
        F.coalesce("by_day", empty_array),
        initial_state,
        lambda state, sale: _advance_state(state, sale, 7 * lead_weeks, period.length),
    )
    return (
        policies.join(demand, list(PRODUCT_WAREHOUSE_KEYS), "left")
        .withColumn("end", evaluate_once(final_state))
        .withColumn("demand", or_zero(array_sum("by_day.cases")))
        .select(
            *policies.columns,
            *("demand", "end.lost", "end.order_count", "end.short_days"),
            (F.col("end.stock_days") / period.length).alias("average_stock"),
            safe_divide(F.col("demand") - F.col("end.lost"), "demand").alias(
                "fill_rate"
            ),
        )
    )


def _build_state(*values: Column) -> Column:
    """Build the state struct. ``position`` is stock plus open orders; ``arrivals`` lists those orders and their due days.

    ``stock_days`` is the sum of daily closing stock over the whole period, assuming no further sales.
    """
    field_names = (
        "stock",
        "position",
        "arrivals",
        "lost",
        "order_count",
        "short_days",
        "stock_days",
    )
    return F.struct(
        *(value.alias(name) for name, value in zip(field_names, values, strict=True))
    )


def _advance_state(
    state: Column, sale: Column, lead_days: int, period_days: int
) -> Column:
    """Advance to the next day with demand. Only sales lower the inventory position, so skipped days never trigger an order."""
    day, demand = sale["day"], sale["cases"]
    remaining_days = period_days - day

    def receive_arrival(stock: Column, arrival: Column) -> Column:
        return F.when(
            arrival["day"] <= day,
            round_even(stock + arrival["cases"], _ROUNDING_DIGITS),
        ).otherwise(stock)

    def fulfill_and_reorder(available: Column) -> Column:
        fulfilled = F.least(available, demand)
        position = round_even(state["position"] - fulfilled, _ROUNDING_DIGITS)
        order_quantity = F.when(
            position <= F.col("reorder_level"), F.col("top_level") - position
        ).otherwise(0.0)
        open_orders = F.filter(state["arrivals"], lambda arrival: arrival["day"] > day)
        new_order = F.struct(
            (day + lead_days).alias("day"), order_quantity.alias("cases")
        )
        return _build_state(
            round_even(available - fulfilled, _ROUNDING_DIGITS),
            position + order_quantity,
            F.when(
                order_quantity > 0, F.array_append(open_orders, new_order)
            ).otherwise(open_orders),
            state["lost"] + (demand - fulfilled),
            state["order_count"] + (order_quantity > 0).cast("int"),
            state["short_days"] + (demand > available).cast("int"),
            state["stock_days"]
            - fulfilled * remaining_days
            + order_quantity * clamp_non_negative(remaining_days - lead_days),
        )

    return F.aggregate(
        state["arrivals"], state["stock"], receive_arrival, fulfill_and_reorder
    )
