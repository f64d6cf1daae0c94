"""Per-series exponential smoothing. Each series is aggregated to an array of a few dozen values, then reduced per row."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.dates import weeks_since
from stocktide.functions.numeric import array_sum
from stocktide.functions.periods import Period
from stocktide.operators import history, sales
from stocktide.operators.history import SERIES_KEYS
from stocktide.operators.sales import PRODUCT_WAREHOUSE_KEYS
from stocktide.sources.sites import Site, matches_any_site


def holt_winters_forecast(
    past_sales: DataFrame,
    first_month: date,
    history_months: int,
    horizon: int,
    *,
    level_weight: float = 0.3,
    slope_weight: float = 0.1,
    season_weight: float = 0.2,
) -> DataFrame:
    """Forecast ``horizon`` months ahead with additive Holt-Winters, using ``history_months`` months of sales.

    The first year initializes the level and seasonal components, and the second year initializes the slope.
    """

    def update_state(state: Column, cases: Column) -> Column:
        # The seasonal components form a queue with the current month at the head.
        season = state["seasons"][0]
        level = _smooth(cases - season, state["level"] + state["slope"], level_weight)
        slope = _smooth(level - state["level"], state["slope"], slope_weight)
        seasons = F.array_append(
            F.slice(state["seasons"], 2, 11),
            _smooth(cases - level, season, season_weight),
        )
        return F.struct(
            level.alias("level"), slope.alias("slope"), seasons.alias("seasons")
        )

    first_year = F.slice("series", 1, 12)
    second_year = F.slice("series", 13, 12)
    initial_state = F.struct(
        F.col("first_mean").alias("level"),
        ((array_sum(second_year) / 12 - F.col("first_mean")) / 12).alias("slope"),
        F.transform(first_year, lambda cases: cases - F.col("first_mean")).alias(
            "seasons"
        ),
    )
    final_state, step = F.col("final"), F.col("step")
    return (
        history.monthly_series(past_sales, first_month, history_months)
        .withColumn("first_mean", array_sum(first_year) / 12)
        .withColumn(
            "final",
            F.aggregate(
                F.slice("series", 13, history_months - 12), initial_state, update_state
            ),
        )
        .withColumn("step", F.explode(F.sequence(F.lit(1), F.lit(horizon))))
        .withColumn(
            "forecast",
            final_state["level"]
            + step * final_state["slope"]
            + F.element_at(final_state["seasons"], step),
        )
        .select(*SERIES_KEYS, "step", "forecast")
    )


def croston_forecast(
    lines: DataFrame, sites: Sequence[Site], period: Period, *, weight: float = 0.1
) -> DataFrame:
    """Forecast weekly demand with Croston's method for products sold at a site in at most half the weeks of ``period``.

    Demand size and the interval between demands are smoothed separately, so the forecast doesn't decay
    during the many weeks without sales.
    """

    def build_state(size: Column, interval: Column, week: Column) -> Column:
        return F.struct(
            size.alias("size"),
            interval.cast("double").alias("interval"),
            week.alias("week"),
        )

    def update_state(state: Column, demand: Column) -> Column:
        interval = _smooth(demand["week"] - state["week"], state["interval"], weight)
        return build_state(
            _smooth(demand["cases"], state["size"], weight), interval, demand["week"]
        )

    first_demand = F.col("demands")[0]
    initial_state = build_state(
        first_demand["cases"], first_demand["week"], first_demand["week"]
    )
    final_state = F.aggregate(
        F.slice("demands", 2, period.length // 7), initial_state, update_state
    )
    return (
        sales.filter_complete_sales(lines)
        .filter(matches_any_site(sites) & period.holds("delivery_date"))
        .groupBy(
            *PRODUCT_WAREHOUSE_KEYS,
            (weeks_since(period.first, "delivery_date") + 1).alias("week"),
        )
        .agg(F.sum("cases_sold").alias("cases"))
        .groupBy(*PRODUCT_WAREHOUSE_KEYS)
        .agg(F.sort_array(F.collect_list(F.struct("week", "cases"))).alias("demands"))
        .filter(F.size("demands") <= period.length // 14)
        .withColumn("final", final_state)
        .select(
            *PRODUCT_WAREHOUSE_KEYS,
            F.size("demands").alias("demand_weeks"),
            F.col("final.size").alias("demand_size"),
            F.col("final.interval").alias("demand_interval"),
            (F.col("final.size") / F.col("final.interval")).alias("weekly_forecast"),
        )
    )


def _smooth(observed: Column, expected: Column, weight: float) -> Column:
    return weight * observed + (1 - weight) * expected
