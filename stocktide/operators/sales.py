"""Recent sales from the CRM's invoice lines: trailing windows and the current month.

Unlike the exported history, these totals exclude returns and include samples and direct shipments.
"""

from collections.abc import Iterable, Mapping, Sequence
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.numeric import sum_where
from stocktide.functions.periods import Period, this_month, trailing_days
from stocktide.skew.joins import hint_shuffle_hash, condense_hot_keys
from stocktide.sources.sites import Site, matches_any_site, explode_by_report

WINDOW_DAYS = (7, 30, 60, 90, 120)
PRODUCT_WAREHOUSE_KEYS = ("product_id", "warehouse")
# About one row per day for a year at a few sites. Above this, days repeat, so daily pre-aggregation reduces the row count.
HIGH_VOLUME_PRODUCT_ROWS = 2_000


def filter_positive_sales(lines: DataFrame) -> DataFrame:
    """Return lines with a positive quantity, excluding returns, zeros and nulls."""
    return lines.filter(F.col("cases_sold") > 0)


def filter_sales_in_period(lines: DataFrame, period: Period) -> DataFrame:
    """Return positive sales delivered in ``period``."""
    return filter_positive_sales(lines).filter(period.holds("delivery_date"))


def filter_complete_sales(lines: DataFrame) -> DataFrame:
    """Return positive sales with a non-null product, warehouse and delivery date."""
    is_complete = (
        F.isnotnull("product_id")
        & F.isnotnull("warehouse")
        & F.isnotnull("delivery_date")
    )
    return filter_positive_sales(lines).filter(is_complete)


def sum_cases_in_period(period: Period) -> Column:
    """Return an aggregate expression for the cases delivered in ``period``, defaulting to 0."""
    return sum_where(period.holds("delivery_date"), "cases_sold")


def get_product_codes(products: DataFrame) -> DataFrame:
    """Return the ``product_id`` to ``product_code`` lookup, excluding null codes."""
    return products.filter(F.col("product_code").isNotNull()).select(
        "product_id", "product_code"
    )


def aggregate_by_code(
    sales: DataFrame,
    products: DataFrame,
    by: Sequence[str],
    totals: Mapping[str, Column],
    *,
    busy_only: bool = False,
) -> DataFrame:
    """Compute additive aggregates grouped by ``product_code`` and the ``by`` columns.

    Lines are pre-aggregated per product before the product join, so a hot key contributes a few rows
    instead of millions. Products that share a code are then rolled up.

    If ``by`` is as granular as site and day, pre-aggregation costs a shuffle and reduces only high-volume products.
    ``busy_only`` limits it to those. Each total must then be the sum of the column of the same name.
    """
    pre_aggregate = partial(_aggregate_by_product, by=by, totals=totals)
    if not busy_only:
        return _roll_up_to_code(pre_aggregate(sales), products, by, totals)
    lines = condense_hot_keys(
        sales.select("product_id", *by, *totals),
        ["product_id"],
        pre_aggregate,
        HIGH_VOLUME_PRODUCT_ROWS,
    )
    return _roll_up_to_code(
        lines, hint_shuffle_hash(get_product_codes(products)), by, totals
    )


def _aggregate_by_product(
    sales: DataFrame, by: Sequence[str], totals: Mapping[str, Column]
) -> DataFrame:
    return sales.groupBy("product_id", *by).agg(
        *(total.alias(name) for name, total in totals.items())
    )


def _roll_up_to_code(
    product_totals: DataFrame,
    products: DataFrame,
    by: Sequence[str],
    sum_columns: Iterable[str],
) -> DataFrame:
    by_code = product_totals.join(get_product_codes(products), "product_id").groupBy(
        "product_code", *by
    )
    return by_code.agg(*(F.sum(name).alias(name) for name in sum_columns))


def get_trailing_periods(
    as_of: date, window_days: Sequence[int] = WINDOW_DAYS
) -> dict[str, Period]:
    """Return the trailing periods ending on ``as_of``, keyed ``t7``, ``t30`` and so on."""
    return {f"t{days}": trailing_days(as_of, days) for days in window_days}


def get_window_periods(as_of: date) -> dict[str, Period]:
    """Return the five trailing periods and ``this_month``."""
    return {**get_trailing_periods(as_of), "this_month": this_month(as_of)}


def compute_period_totals(
    lines: DataFrame,
    products: DataFrame,
    periods: Mapping[str, Period],
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum cases sold per product code for each named period in a single scan."""
    return _roll_up_to_code(
        _sum_periods_by_product(lines, periods, by), products, by, periods
    )


def _sum_periods_by_product(
    lines: DataFrame, periods: Mapping[str, Period], by: Sequence[str]
) -> DataFrame:
    scan_period = Period(
        min(period.first for period in periods.values()),
        max(period.last for period in periods.values()),
    )
    return _aggregate_by_product(
        filter_sales_in_period(lines, scan_period),
        by,
        {name: sum_cases_in_period(period) for name, period in periods.items()},
    )


def _filter_recently_sold(totals: DataFrame) -> DataFrame:
    """Keep codes with sales in the longest trailing window. Future deliveries in the current month don't qualify."""
    return totals.filter(F.col("t120") > 0)


def compute_windows_with_item_name(
    lines: DataFrame, products: DataFrame, as_of: date, by: Sequence[str] = ()
) -> DataFrame:
    """Compute all window totals per code and ``by`` group. Renamed items use the minimum recent ``item_name``."""
    periods = get_window_periods(as_of)
    recent_name = F.min(F.when(F.col("t120") > 0, F.col("item_name")))
    return _filter_recently_sold(
        compute_period_totals(lines, products, periods, [*by, "item_name"])
        .groupBy("product_code", *by)
        .agg(
            recent_name.alias("item_name"),
            *(F.sum(name).alias(name) for name in periods),
        )
    )


def compute_windows_by_report(
    lines: DataFrame, products: DataFrame, sites: Sequence[Site], as_of: date
) -> DataFrame:
    """Compute all window totals per code and ``report``, both company-wide and per site."""
    periods = get_window_periods(as_of)
    site_totals = _sum_periods_by_product(
        lines.filter(matches_any_site(sites)), periods, ["warehouse"]
    )
    return _filter_recently_sold(
        _roll_up_to_code(
            explode_by_report(site_totals, sites), products, ["report"], periods
        )
    )
