"""Sales history analysis: weekly totals, seasonality, long-term trends, anomalies and volume by sale type.

Each operator first aggregates sales per key by week or month. The date range then bounds the rows per key,
so windows and arrays stay small even for heavily skewed keys.
"""

from datetime import date
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.dates import (
    iso_year,
    months_since,
    trunc_quarter,
    trunc_week,
    weeks_since,
)
from stocktide.functions.numeric import array_sum, or_zero, safe_divide, sum_where
from stocktide.functions.parsing import evaluate_once
from stocktide.functions.periods import Period
from stocktide.operators import history, outlook
from stocktide.operators.history import SERIES_KEYS
from stocktide.operators.ledgers import VOID
from stocktide.settings import Settings

MIN_FIT_MONTHS = 3


def aggregate_weekly_sales(sales: DataFrame) -> DataFrame:
    """Sum cases for each ISO week with sales, adding the previous calendar week's total and a four-week moving average."""
    window = Window.partitionBy(*SERIES_KEYS).orderBy("_day")
    return (
        sales.groupBy(*SERIES_KEYS, trunc_week("delivery_date").alias("week_start"))
        .agg(F.sum("cases_sold").alias("cases"))
        .withColumn("_day", F.unix_date("week_start"))
        .select(
            *SERIES_KEYS,
            "week_start",
            iso_year("week_start").alias("iso_year"),
            F.weekofyear("week_start").alias("iso_week"),
            "cases",
            or_zero(F.sum("cases").over(window.rangeBetween(-7, -7))).alias(
                "previous_cases"
            ),
            (F.sum("cases").over(window.rangeBetween(-21, 0)) / 4).alias("average_4w"),
        )
    )


def cases_around_origin(offset: int | Column) -> Column:
    """Return the cases sold ``offset`` months after the origin of a ``compute_yoy_trend_series`` row."""
    return F.get("series", F.col("origin_index") + offset)


def compute_yoy_trend_series(
    series: DataFrame, first_month: date, last_index: int
) -> DataFrame:
    """Compute the year-over-year trend as of the start of each ``month`` with at least 15 months of history.

    ``series`` starts at ``first_month``, and ``last_index`` is the index of the last month to include.
    """
    origin_indices = F.lit(list(range(outlook.LOOKBACK_MONTHS, last_index + 1))).cast(
        "array<int>"
    )
    return (
        series.withColumn("origin_index", F.explode(origin_indices))
        .withColumns(
            {
                "month": F.add_months(F.lit(first_month), "origin_index"),
                "recent": outlook.sum_prior_three_months(cases_around_origin),
                "year_ago": outlook.sum_prior_three_months(cases_around_origin, -12),
            }
        )
        .withColumn("trend_yoy", outlook.trend_yoy(F.col("recent"), F.col("year_ago")))
    )


def seasonal_index(sales: DataFrame, period: Period) -> DataFrame:
    """Compute each series' monthly seasonal index, where 1 is an average month. Ties for the peak go to the earliest month."""
    monthly_series = history.dense_series(
        sales.filter(period.holds("delivery_date")),
        SERIES_KEYS,
        F.month("delivery_date") - 1,
        12,
    )
    return (
        monthly_series.withColumns(
            {
                "total": array_sum("series"),
                "peak": F.array_position("series", F.array_max("series")),
            }
        )
        .filter(F.col("total") > 0)
        .select("*", F.posexplode("series").alias("index", "cases"))
        .withColumn("month_of_year", F.col("index") + 1)
        .select(
            *SERIES_KEYS,
            "month_of_year",
            "cases",
            (12 * F.col("cases") / F.col("total")).alias("seasonal_index"),
            (F.col("month_of_year") == F.col("peak")).alias("is_peak"),
        )
    )


def _median(values: Column, length: int) -> Column:
    middle_values = F.slice(F.sort_array(values), (length + 1) // 2, 2 - length % 2)
    return array_sum(middle_values) / (2 - length % 2)


def detect_anomalies(
    sales: DataFrame, period: Period, *, threshold: float = 5.0
) -> DataFrame:
    """Return weeks in which a family's sales are more than ``threshold`` median absolute deviations from its median."""
    week_count = period.length // 7
    period_sales = sales.filter(period.holds("delivery_date"))
    absolute_deviations = F.transform(
        "series", lambda cases: F.abs(cases - F.col("median_cases"))
    )
    return (
        history.dense_series(
            period_sales,
            ["product_family"],
            weeks_since(period.first, "delivery_date"),
            week_count,
        )
        .withColumn("median_cases", evaluate_once(_median(F.col("series"), week_count)))
        .withColumn("deviation", _median(absolute_deviations, week_count))
        .select("*", F.posexplode("series").alias("week", "cases"))
        .select(
            "product_family",
            F.date_add(F.lit(period.first), F.col("week") * 7).alias("week_start"),
            "cases",
            "median_cases",
            "deviation",
            safe_divide(F.col("cases") - F.col("median_cases"), "deviation").alias(
                "score"
            ),
        )
        .filter(F.abs("score") > threshold)
    )


def fit_linear_trend(sales: DataFrame, period: Period) -> DataFrame:
    """Fit a least-squares line to each series' monthly sales, from its first sale to the end of ``period``.

    Months without sales count as 0 and add nothing to the sums, so they need no rows.
    """
    cases = F.col("cases")
    n = F.col("months").cast("double")
    series_stats = (
        sales.filter(period.holds("delivery_date"))
        .groupBy(
            *SERIES_KEYS, (-months_since(period.last, "delivery_date")).alias("age")
        )
        .agg(F.sum("cases_sold").alias("cases"))
        .groupBy(*SERIES_KEYS)
        .agg(
            (F.max("age") + 1).alias("months"),
            F.count("*").alias("selling"),
            F.sum(cases).alias("total"),
            F.sum(cases * F.col("age")).alias("aged_total"),
            F.var_pop(cases).alias("selling_variance"),
        )
    )
    total = F.col("total")
    months_with_sales = F.col("selling")
    mean_x = (n - 1) / 2
    ss_xx = n * (n * n - 1) / 12
    ss_xy = mean_x * total - F.col("aged_total")
    ss_yy = months_with_sales * F.col("selling_variance") + total * total * (
        n - months_with_sales
    ) / (months_with_sales * n)
    slope = safe_divide(ss_xy, ss_xx)
    fit = {
        "slope": slope,
        "intercept": total / n - slope * mean_x,
        "r2": safe_divide(slope * ss_xy, ss_yy),
    }
    return series_stats.select(
        *SERIES_KEYS,
        "months",
        *(
            F.when(n >= MIN_FIT_MONTHS, F.round(value, 8)).alias(name)
            for name, value in fit.items()
        ),
    )


def get_order_dates(ar_invoices: DataFrame, *deliveries: DataFrame) -> DataFrame:
    """Return order dates per ``account`` from invoices (excluding voids and credits) and positive, non-sample deliveries."""
    is_valid_invoice = ~F.col("status").eqNullSafe(VOID) & ~(
        F.col("total") <= 0
    ).eqNullSafe(True)
    is_sale = (F.col("cases_sold") > 0) & ~F.upper(F.trim("sample")).eqNullSafe("Y")
    invoice_dates = ar_invoices.filter(is_valid_invoice).select(
        "account", F.col("invoice_date").alias("order_date")
    )
    delivery_dates = (
        df.filter(is_sale).select("account", "delivery_date") for df in deliveries
    )
    return reduce(DataFrame.union, delivery_dates, invoice_dates)


def find_lapsed_accounts(
    sales: DataFrame,
    orders: DataFrame,
    as_of: date,
    *,
    min_order_days: int = 5,
    min_inactive_days: int = 30,
    gap_multiplier: float = 3.0,
) -> DataFrame:
    """Return regular customers who, at ``as_of``, have been inactive for over ``gap_multiplier`` times their average order gap.

    The average gap comes from deliveries in ``sales``. Any ``order_date`` in ``orders`` also counts as account activity.
    """
    day = F.col("delivery_date")
    inactive_days = F.col("silent_days")
    average_gap = F.col("usual_gap_days")
    return (
        sales.filter((day <= as_of) & (F.col("cases_sold") > 0))
        .groupBy("account", day)
        .agg(F.sum("cases_sold").alias("cases"))
        .unionByName(
            orders.filter(F.col("order_date") <= as_of), allowMissingColumns=True
        )
        .groupBy("account")
        .agg(
            F.count(day).alias("order_days"),
            F.sum("cases").alias("cases"),
            F.max(F.coalesce(day, "order_date")).alias("last_order"),
            safe_divide(F.datediff(F.max(day), F.min(day)), F.count(day) - 1).alias(
                "usual_gap_days"
            ),
        )
        .withColumn("silent_days", F.datediff(F.lit(as_of), "last_order"))
        .filter(F.col("order_days") >= min_order_days)
        .filter(
            (inactive_days > min_inactive_days)
            & (inactive_days > gap_multiplier * average_gap)
        )
    )


def aggregate_volume_by_sale_type(
    raw_history: DataFrame, settings: Settings
) -> DataFrame:
    """Sum cases by family and quarter, split into samples, direct shipments, returns and regular sales."""
    cases = F.col("cases_sold")
    sale_type = (
        F.when(history.is_sample(), "sample")
        .when(history.is_direct_shipment(settings), "direct")
        .when(cases < 0, "returned")
        .otherwise("sold")
    )
    amounts = {"sample": cases, "direct": cases, "returned": -cases, "sold": cases}
    return (
        history.parse_delivery_dates(history.drop_incomplete(raw_history))
        .withColumn("kind", sale_type)
        .groupBy("product_family", trunc_quarter("delivery_date").alias("quarter"))
        .agg(
            *(
                sum_where(F.col("kind") == name, amount).alias(f"{name}_cases")
                for name, amount in amounts.items()
            )
        )
        .withColumn("return_rate", safe_divide("returned_cases", "sold_cases"))
    )
