"""A global demand model for all families and sizes, evaluated on held-out months.

Training examples use a rolling forecast origin: for each past month, the features come from a series' earlier
sales and the label from its later sales. All features are in cases per month, so the same weights apply to
best sellers and slow movers.
"""

from collections.abc import Sequence
from datetime import date
from itertools import accumulate
from math import sinh

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.dates import months_since
from stocktide.functions.numeric import clamp_non_negative, round_even
from stocktide.functions.periods import Period, months_between
from stocktide.models import regression
from stocktide.models.regression import LinearModel
from stocktide.operators import history
from stocktide.operators.history import SERIES_KEYS
from stocktide.settings import MAX_HORIZON
from stocktide.sinks import materialize
from stocktide.skew import salted_lookup

FEATURES = (
    "year_mean",
    "quarter_mean",
    "last_month",
    "year_before",
    "company_shaped",
    "family_shaped",
    "family_shaped_lately",
    "year_root",
    "quarter_root",
)
# Annual cases at which a family's own seasonality gets the same weight as the company-wide prior.
SEASON_PRIOR_CASES = 100.0
ROUND_DIGITS = 4
_BINS_PER_UNIT = 200
_MEAN_WINDOW_MONTHS = {"year_mean": 12, "half_year_mean": 6, "quarter_mean": 3}


def monthly_forecast(
    sales: DataFrame, first_month: date, held_out: Period
) -> DataFrame:
    """Return actual, prior-year and forecast cases per ``held_out`` month for each series with earlier sales."""
    builder = _ExampleBuilder(sales, first_month, held_out, span=1)
    examples = builder.training_examples()
    model = regression.fit_median_regression(
        examples, _baseline_prior(1), "actual", _noise_scale()
    )
    return builder.held_out_examples().select(
        *SERIES_KEYS,
        F.add_months(F.lit(first_month), "target").alias("month"),
        "actual",
        "naive",
        round_even(clamp_non_negative(model.score()), ROUND_DIGITS).alias("forecast"),
    )


def ceiling(
    sales: DataFrame, first_month: date, held_out: Period, coverage: float = 0.9
) -> DataFrame:
    """Return an upper prediction bound on each series' total demand in ``held_out``, at the given ``coverage``.

    The bound is the expected demand plus its noise scale times the ``coverage`` quantile of past scaled residuals.
    """
    span = months_between(held_out.first, held_out.end)
    builder = _ExampleBuilder(sales, first_month, held_out, span)
    examples = builder.training_examples()
    model = regression.fit_ridge_regression(
        examples, _baseline_prior(span), "actual", _noise_scale()
    )
    expected = clamp_non_negative(model.score())
    # Low-volume series have Poisson-like noise; high-volume series vary by a few percent.
    noise_scale = F.sqrt(1 + expected + (0.03 * expected) ** 2)
    residual_quantile = _histogram_quantile(
        examples, (F.col("actual") - expected) / noise_scale, coverage
    )
    upper_bound = round_even(
        clamp_non_negative(expected + residual_quantile * noise_scale), ROUND_DIGITS
    )
    return builder.held_out_examples().select(
        *SERIES_KEYS, "actual", "naive", upper_bound.alias("ceiling")
    )


class _ExampleBuilder:
    """Builds examples from a series' features as of a forecast origin and its cases over ``span`` later months."""

    def __init__(
        self, sales: DataFrame, first_month: date, held_out: Period, span: int
    ) -> None:
        self._span = span
        self._cutoff = months_between(first_month, held_out.first)
        self._length = months_between(first_month, held_out.end)
        if (
            held_out.first.day != 1
            or held_out.end.day != 1
            or not 0 < self._length - self._cutoff <= MAX_HORIZON
        ):
            raise ValueError(
                f"demand is forecast for 1 to {MAX_HORIZON} whole months, not for {held_out}"
            )
        monthly_sales = materialize(history.rollup_to_month(sales, SERIES_KEYS))
        month_index = months_since(first_month, "delivery_date")

        training_sales = monthly_sales.filter(F.col("delivery_date") < held_out.first)
        launches = training_sales.groupBy(*SERIES_KEYS).agg(
            F.min(month_index).alias("launch")
        )
        family_series = history.monthly_series(
            training_sales, first_month, self._cutoff, ["product_family"]
        )
        series = history.monthly_series(monthly_sales, first_month, self._length).join(
            launches, list(SERIES_KEYS)
        )
        family_series = family_series.withColumnRenamed("series", "family")
        self._series = materialize(
            salted_lookup(series, family_series, ["product_family"])
        )
        self._company = history.company_series(
            training_sales, first_month, self._cutoff
        )

    def training_examples(self) -> DataFrame:
        """Return examples for origins with at least a year of history and a full horizon before the cutoff."""
        last_origin = self._cutoff - (self._length - self._cutoff)
        examples = self._examples(range(last_origin, 11, -1))
        return materialize(examples.select(*FEATURES, "actual"))

    def held_out_examples(self) -> DataFrame:
        """Return examples with the cutoff as their forecast origin."""
        return self._examples([self._cutoff])

    def _examples(self, origins: Sequence[int]) -> DataFrame:
        origin = F.col("origin")
        target = F.col("target")
        span = self._span
        last_target = origin + (self._length - self._cutoff - span)

        def slice_sum(array: str, start: str, months: int) -> Column:
            return F.expr(
                " + ".join(
                    f"coalesce(get({array}, {start} + {month}), 0)"
                    for month in range(months)
                )
            )

        def clamped_sum(array: str, start: str, months: int) -> Column:
            return clamp_non_negative(slice_sum(array, start, months))

        def trailing_mean(months: int) -> Column:
            return clamped_sum("series", f"origin - {months}", months) / F.least(
                origin - F.col("launch"), F.lit(months)
            )

        # Seasonal indices: last year's sales in the target months relative to an average month. A family's
        # monthly sales are noisy, so they are smoothed with the adjacent months.
        company_last_year = clamped_sum("company", "target - 12", span) / span
        company_seasonality = (12 * company_last_year + 1) / (
            clamped_sum("company", "origin - 12", 12) + 1
        )
        family_smoothed = (
            clamped_sum("family", "target - 13", span + 2)
            + clamped_sum("family", "target - 12", span)
        ) / (2 * span + 2)
        family_seasonality = (
            12 * family_smoothed + SEASON_PRIOR_CASES * F.col("company_shape")
        ) / (clamped_sum("family", "origin - 12", 12) + SEASON_PRIOR_CASES)
        has_recent_sales = (slice_sum("family", "origin - 3", 3) > 0).cast("double")
        return (
            self._series.withColumn("company", F.lit(self._company))
            .withColumn("origin", F.explode(F.lit(list(origins)).cast("array<int>")))
            .filter(F.col("launch") < origin)
            .withColumns(
                {
                    name: trailing_mean(months)
                    for name, months in _MEAN_WINDOW_MONTHS.items()
                }
            )
            .withColumn("target", F.explode(F.sequence(origin, last_target)))
            .withColumn("company_shape", company_seasonality)
            .withColumn("family_shape", family_seasonality)
            .withColumns(
                {
                    "actual": slice_sum("series", "target", span),
                    "naive": slice_sum("series", "target - 12", span),
                    "last_month": clamped_sum("series", "origin - 1", 1),
                    "year_before": clamped_sum("series", "target - 12", span) / span,
                    "company_shaped": F.col("year_mean") * F.col("company_shape"),
                    "family_shaped": F.col("year_mean")
                    * F.col("family_shape")
                    * has_recent_sales,
                    "family_shaped_lately": F.col("half_year_mean")
                    * F.col("family_shape"),
                    "year_root": F.sqrt("year_mean") * has_recent_sales,
                    "quarter_root": F.sqrt("quarter_mean"),
                }
            )
        )


def _noise_scale() -> Column:
    return F.sqrt(F.col("year_mean") + 1)


def _baseline_prior(months: int) -> LinearModel:
    """Return the prior model, which predicts the trailing 12-month mean for each month."""
    return LinearModel({**dict.fromkeys(FEATURES, 0.0), "year_mean": float(months)})


def _histogram_quantile(
    examples: DataFrame, value: Column, probability: float
) -> float:
    """Estimate a quantile from an asinh-scaled histogram, or return 0 if there are no examples.

    The scaling covers all doubles with few bins. Unlike a quantile sketch, a histogram gives the same result
    regardless of task completion order.
    """
    bins = sorted(
        examples.groupBy(F.ceil(F.asinh(value) * _BINS_PER_UNIT)).count().collect()
    )
    cumulative_counts = list(accumulate(count for _, count in bins))
    edge = next(
        (
            edge
            for (edge, _), count in zip(bins, cumulative_counts)
            if count >= probability * cumulative_counts[-1]
        ),
        0,
    )
    return sinh(edge / _BINS_PER_UNIT)
