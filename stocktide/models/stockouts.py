"""Predicts the probability that stock on hand at the start of a month runs out during that month."""

from datetime import date

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.dates import start_of_day, months_since
from stocktide.functions.numeric import (
    clamp_non_negative,
    or_zero,
    round_even,
    sum_where,
)
from stocktide.functions.periods import month_start
from stocktide.models import regression
from stocktide.operators import sales
from stocktide.operators.sales import PRODUCT_WAREHOUSE_KEYS
from stocktide.sinks import materialize

DEMAND_MONTHS = 3


def stockout_risk(
    readings: DataFrame, lines: DataFrame, cutoff: date, training_months: int
) -> DataFrame:
    """Return the predicted ``risk`` and ``ran_out`` label for each product and warehouse in stock at ``cutoff``.

    ``cutoff`` must be the first day of a month. The model is trained on snapshots taken at the start of each
    of the preceding ``training_months``. Records changed or created on or after the cutoff do not affect ``risk``.
    """
    features = _build_features()
    demand = _demand_at_origins(lines, cutoff, training_months)
    snapshots = _stock_at_origins(readings, cutoff, training_months).join(
        demand, [*PRODUCT_WAREHOUSE_KEYS, "origin"], "left"
    )
    examples = materialize(
        snapshots.withColumns(features).select(
            *PRODUCT_WAREHOUSE_KEYS, "origin", "on_hand", "ran_out", *features
        )
    )
    model = regression.fit_logistic_regression(
        examples.filter(F.col("origin") < 0), list(features), "ran_out"
    )
    risk = round_even(model.probability(), 6)
    return examples.filter(F.col("origin") == 0).select(
        *PRODUCT_WAREHOUSE_KEYS, "on_hand", "ran_out", risk.alias("risk")
    )


def _build_features() -> dict[str, Column]:
    on_hand = F.col("on_hand")
    monthly_cases = or_zero("cases") / DEMAND_MONTHS
    return {
        "log_on_hand": F.log1p(on_hand),
        "log_cases": F.log1p(monthly_cases),
        "log_lines": F.log1p(or_zero("lines")),
        "pressure": monthly_cases / (monthly_cases + on_hand),
        "share_of_peak": on_hand / F.col("peak"),
        "share_committed": F.least(
            clamp_non_negative("committed") / on_hand, F.lit(1.0)
        ),
        "share_out": F.col("times_out") / F.col("times_read"),
        "log_recent_readings": F.log1p("recent_readings"),
    }


def _origin_months(training_months: int) -> Column:
    """Generate one row per forecast origin, expressed as a month offset from the cutoff."""
    return F.explode(F.sequence(F.lit(-training_months), F.lit(0)))


def _stock_at_origins(
    readings: DataFrame, cutoff: date, training_months: int
) -> DataFrame:
    month, origin = F.col("month"), F.col("origin")
    is_before_origin = month < origin
    # Every origin treats the oldest months identically, so aggregate them into a single bucket.
    month_bucket = F.greatest(
        months_since(cutoff, "changed_at"), F.lit(-training_months - 2)
    )
    return (
        readings.filter(F.col("changed_at") < start_of_day(month_start(cutoff, 1)))
        .groupBy(*PRODUCT_WAREHOUSE_KEYS, month_bucket.alias("month"))
        .agg(
            F.max_by("on_hand", "changed_at").alias("on_hand"),
            F.max_by("committed", "changed_at").alias("committed"),
            F.max("on_hand").alias("peak"),
            F.count("*").alias("times_read"),
            F.count_if(F.col("on_hand") <= 0).alias("times_out"),
        )
        .withColumn("origin", _origin_months(training_months))
        .groupBy(*PRODUCT_WAREHOUSE_KEYS, "origin")
        .agg(
            F.max_by("on_hand", F.when(is_before_origin, month)).alias("on_hand"),
            F.max_by("committed", F.when(is_before_origin, month)).alias("committed"),
            F.max(F.when(is_before_origin, F.col("peak"))).alias("peak"),
            sum_where(is_before_origin, "times_read").alias("times_read"),
            sum_where(is_before_origin, "times_out").alias("times_out"),
            sum_where(month == origin - 1, "times_read").alias("recent_readings"),
            (sum_where(month == origin, "times_out") > 0).alias("ran_out"),
        )
        .filter(F.col("on_hand") > 0)
    )


def _demand_at_origins(
    lines: DataFrame, cutoff: date, training_months: int
) -> DataFrame:
    created_at = F.col("created_at")
    lookback_start = month_start(cutoff, -training_months - DEMAND_MONTHS)
    return (
        sales.filter_positive_sales(lines)
        .filter(
            (created_at >= start_of_day(lookback_start))
            & (created_at < start_of_day(cutoff))
        )
        .groupBy(
            *PRODUCT_WAREHOUSE_KEYS, months_since(cutoff, created_at).alias("month")
        )
        .agg(F.sum("cases_sold").alias("cases"), F.count("*").alias("lines"))
        .withColumn("origin", _origin_months(training_months))
        .filter((F.col("origin") - F.col("month")).between(1, DEMAND_MONTHS))
        .groupBy(*PRODUCT_WAREHOUSE_KEYS, "origin")
        .agg(F.sum("cases").alias("cases"), F.sum("lines").alias("lines"))
    )
