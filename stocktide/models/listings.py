"""Estimates when a listed but unsold product will have its first sale.

Time from listing to first sale is modelled with a weekly Kaplan-Meier curve, treating unsold products as
right-censored. Slow movers wait longer for their first order, so each past launch is also weighted by its
subsequent sales rate.
"""

from dataclasses import dataclass
from datetime import date
from itertools import accumulate, pairwise

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.numeric import or_zero
from stocktide.functions.periods import ONE_DAY, month_start

# Added to the denominator of the sales rate so that a single recent sale doesn't inflate it.
RATE_PRIOR_DAYS = 30


@dataclass(frozen=True)
class ListingWait:
    """Curves by week since listing: the share still unsold (``waiting``) and the rate-weighted launches remaining (``to_come``)."""

    waiting: list[float]
    to_come: list[float]

    @classmethod
    def fit(cls, products: DataFrame, as_of: date) -> "ListingWait":
        """Fit the curves from each product's ``created_date``, ``first_invoiced`` and ``all_cases``.

        Products listed before the invoice history starts, or relisted after a sale, are excluded: their wait is unknown.
        """
        listing_date = F.col("created_date")
        first_sale = F.col("first_invoiced")
        history_start = products.agg(F.min(first_sale)).first()[0] or as_of
        observation_end = F.coalesce(first_sale, F.lit(as_of))
        sales_rate = F.col("all_cases") / (
            F.datediff(F.lit(as_of), first_sale) + RATE_PRIOR_DAYS
        )
        by_week = (
            products.filter(listing_date.between(history_start, observation_end))
            .groupBy(_weeks_listed(observation_end).alias("week"))
            .agg(F.count("*"), F.count(first_sale), or_zero(F.sum(sales_rate)))
        )
        weekly_stats = {week: stats for week, *stats in by_week.collect()}
        at_risk, total_launches, total_rate = map(
            sum, zip((0, 0, 0.0), *weekly_stats.values())
        )
        survival, weighted_launches = [1.0], []
        for week in range(max(weekly_stats) + 1 if total_launches else 0):
            exits, launches, rate_sum = weekly_stats.get(week, (0, 0, 0.0))
            weighted_launches.append(
                survival[-1] * rate_sum / total_rate * total_launches / at_risk
            )
            survival.append(survival[-1] * (1 - launches / at_risk))
            at_risk -= exits
        return cls(
            survival, list(accumulate(reversed(weighted_launches), initial=0.0))[::-1]
        )

    def launches_ahead(self, as_of: date, horizon: int) -> Column:
        """Return the share of a typical launch that an unsold product is expected to start in each forecast month.

        The rest of the current month counts toward the first forecast month. The result is null if the listing date
        is unknown or no product has had its first sale after a comparable wait.
        """
        boundaries = [
            as_of + ONE_DAY,
            *(month_start(as_of, offset + 2) for offset in range(horizon)),
        ]
        remaining = [_curve_value_on(self.to_come, day) for day in boundaries]
        survival = _curve_value_on(self.waiting, boundaries[0])
        shares = (
            F.try_divide(before - after, survival)
            for before, after in pairwise(remaining)
        )
        return F.when(remaining[0] > remaining[-1], F.array(*shares))


def _weeks_listed(day: Column) -> Column:
    return F.floor(F.datediff(day, "created_date") / 7).cast("int")


def _curve_value_on(curve: list[float], day: date) -> Column:
    """Look up each product's curve value on ``day``, using the last value beyond the longest observed wait."""
    values = F.from_json(F.lit(str(curve)), "array<double>")
    return F.get(values, F.least(_weeks_listed(F.lit(day)), F.lit(len(curve) - 1)))
