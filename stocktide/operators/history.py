"""Cleans the exported sales history and aggregates it into monthly and weekly time series.

The history identifies products only by family and size. In this module, "sales" are cleaned history rows
with ``delivery_date`` parsed as a date. Returns are retained as negative cases.
"""

from collections.abc import Sequence
from datetime import date
from functools import reduce
from operator import and_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.dates import trunc_month, months_since
from stocktide.functions.numeric import clip, or_zero
from stocktide.functions.parsing import evaluate_once, export_date
from stocktide.functions.periods import month_start
from stocktide.settings import Settings
from stocktide.sources.schemas import SALES_HISTORY

SERIES_KEYS = ("product_family", "size")
NOT_A_SAMPLE = "N"


def is_complete(history: DataFrame) -> Column:
    """Check whether a row is non-null in every column."""
    return reduce(and_, (F.col(f"`{name}`").isNotNull() for name in history.columns))


def is_sample() -> Column:
    """Check whether a row is a free sample. Any non-null flag other than ``NOT_A_SAMPLE`` counts as a sample."""
    return F.col("sample") != NOT_A_SAMPLE


def is_direct_shipment(settings: Settings) -> Column:
    """Check whether the goods shipped directly from supplier to customer, bypassing managed stock."""
    return F.col("warehouse") == settings.direct_warehouse


def drop_incomplete(history: DataFrame) -> DataFrame:
    """Drop rows with a null in any column."""
    return history.filter(is_complete(history))


def exclude_samples(history: DataFrame) -> DataFrame:
    """Filter out free samples."""
    return history.filter(~is_sample())


def filter_managed_stock(history: DataFrame, settings: Settings) -> DataFrame:
    """Keep rows fulfilled from managed stock, meaning any warehouse code except the direct shipment one."""
    return history.filter(~is_direct_shipment(settings))


def parse_delivery_dates(history: DataFrame) -> DataFrame:
    """Parse ``delivery_date`` from a string to a date, dropping rows that fail to parse."""
    parsed = history.withColumn(
        "delivery_date", evaluate_once(export_date("delivery_date"))
    )
    return parsed.filter(F.col("delivery_date").isNotNull())


def filter_depletions(history: DataFrame, settings: Settings) -> DataFrame:
    """Keep complete, non-sample rows fulfilled from managed stock."""
    return filter_managed_stock(exclude_samples(drop_incomplete(history)), settings)


def clean_history(history: DataFrame, settings: Settings) -> DataFrame:
    """Return the sales used to measure demand: complete rows with valid dates, no samples or direct shipments."""
    return parse_delivery_dates(filter_depletions(history, settings))


def with_exclusion_reason(history: DataFrame, settings: Settings) -> DataFrame:
    """Parse ``delivery_date``, keep its raw value as ``date_text`` and add the first matching exclusion ``reason``."""
    reason = (
        F.when(~F.col("complete"), "incomplete")
        .when(F.isnull("delivery_date"), "unreadable_date")
        .when(is_sample(), "sample")
        .when(is_direct_shipment(settings), "direct_shipment")
    )
    return (
        history.withColumns(
            {"complete": is_complete(history), "date_text": F.col("delivery_date")}
        )
        .withColumn("delivery_date", evaluate_once(export_date("date_text")))
        .withColumn("reason", evaluate_once(reason))
        .drop("complete")
    )


def clean_history_keep_undated(history: DataFrame, settings: Settings) -> DataFrame:
    """Like ``clean_history``, but keep rows with unparseable dates so they can be quarantined in the same pass.

    For those rows, ``undated`` holds the invoice id, account, raw date string and cases. Otherwise it is null.
    """
    source_record = F.struct("invoice_id", "account", "date_text", "cases_sold")
    return (
        filter_depletions(history, settings)
        .withColumnRenamed("delivery_date", "date_text")
        .withColumn("delivery_date", evaluate_once(export_date("date_text")))
        .withColumn("undated", F.when(F.col("delivery_date").isNull(), source_record))
    )


def apply_corrections(
    history: DataFrame, exported_sales: DataFrame, first_month: date
) -> DataFrame:
    """Replace raw history rows delivered on or after ``first_month`` with rows from newer exports."""
    is_superseded = (export_date("delivery_date") >= first_month).eqNullSafe(True)
    updates = exported_sales.filter(F.col("delivery_date") >= first_month)
    raw_updates = updates.withColumn(
        "delivery_date", F.col("delivery_date").cast("string")
    ).select(*SALES_HISTORY)
    return (
        drop_incomplete(history)
        .filter(~is_superseded)
        .select(*SALES_HISTORY)
        .unionByName(raw_updates)
    )


def with_calendar(sales: DataFrame) -> DataFrame:
    """Add the calendar ``year`` and ``month`` and the ISO ``week`` of the delivery."""
    day = F.col("delivery_date")
    return sales.withColumns(
        {"year": F.year(day), "month": F.month(day), "week": F.weekofyear(day)}
    )


def monthly_totals(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate ``cases`` and ``row_count`` for each key and ``month`` with sales."""
    by_month = sales.groupBy(*keys, trunc_month("delivery_date").alias("month"))
    return by_month.agg(
        F.sum("cases_sold").alias("cases"), F.count("*").alias("row_count")
    )


def rollup_to_month(sales: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Aggregate sales to one row per key and month, with ``delivery_date`` truncated to the month start."""
    by_month = sales.groupBy(*keys, trunc_month("delivery_date").alias("delivery_date"))
    return by_month.agg(F.sum("cases_sold").alias("cases_sold"))


def company_series(sales: DataFrame, first_month: date, length: int) -> list[float]:
    """Collect company-wide cases sold for each of the ``length`` months starting at ``first_month``."""
    month_index = months_since(first_month, "delivery_date")
    totals = dict(
        sales.filter(month_index.between(0, length - 1))
        .groupBy(month_index)
        .sum("cases_sold")
        .collect()
    )
    return [totals.get(month, 0.0) for month in range(length)]


def collect_months(totals: DataFrame) -> list[date]:
    """Return the distinct months in ``totals``, sorted. Safe to collect, as there is only one row per month."""
    return sorted(month for (month,) in totals.select("month").distinct().collect())


def pivot_by_month(
    totals: DataFrame, keys: Sequence[str], months: Sequence[date]
) -> DataFrame:
    """Pivot to one row per key with a yyyy-MM column for each of ``months``, filling missing values with 0."""
    pivoted = (
        totals.groupBy(*keys)
        .pivot("month", [str(month) for month in months])
        .sum("cases")
    )
    return pivoted.select(
        *keys, *(or_zero(str(month)).alias(str(month)[:7]) for month in months)
    )


def pivot_month_window(
    totals: DataFrame, keys: Sequence[str], first_month: date, length: int
) -> DataFrame:
    """Pivot to ``length`` month columns per key (e.g. m2025_07), summing the rest into ``earlier`` and ``later``."""
    names = [
        "earlier",
        *(f"m{month_start(first_month, offset):%Y_%m}" for offset in range(length)),
        "later",
    ]
    period_index = clip(months_since(first_month, "month"), -1, length) + 1
    series = dense_series(
        totals.withColumnRenamed("cases", "cases_sold"), keys, period_index, len(names)
    )
    return series.selectExpr(
        *keys, *(f"series[{index}] AS {name}" for index, name in enumerate(names))
    )


def fill_missing_months(
    totals: DataFrame, keys: Sequence[str], months: Sequence[date]
) -> DataFrame:
    """Return one row per key for each of ``months``, with 0 ``cases`` where ``totals`` has no row."""
    calendar = F.lit([str(month) for month in months]).cast("array<date>")
    return (
        totals.groupBy(*keys)
        .agg(
            F.map_from_entries(F.collect_list(F.struct("month", "cases"))).alias(
                "by_month"
            )
        )
        .withColumn("month", F.explode(calendar))
        .select(
            *keys,
            "month",
            or_zero(F.try_element_at("by_month", "month")).alias("cases"),
        )
    )


def dense_series(
    sales: DataFrame, keys: Sequence[str], period_index: Column, length: int
) -> DataFrame:
    """Return one row per key with a zero-filled ``series`` array of cases sold in periods 0 to ``length - 1``.

    Keys with sales only outside this range are retained, so inactive keys can be distinguished from unknown ones.
    """
    indices = list(range(length))
    indexed = sales.withColumn("_slot", period_index)
    masked = indexed.withColumn(
        "_slot", F.when(F.col("_slot").between(0, length - 1), F.col("_slot"))
    )
    pivoted = masked.groupBy(*keys).pivot("_slot", indices).sum("cases_sold")
    elements_sql = ", ".join(f"coalesce(`{index}`, 0D)" for index in indices)
    return pivoted.select(*keys, F.expr(f"array({elements_sql})").alias("series"))


def monthly_series(
    sales: DataFrame, first_month: date, length: int, keys: Sequence[str] = SERIES_KEYS
) -> DataFrame:
    """Build a ``dense_series`` over ``length`` calendar months starting at ``first_month``."""
    return dense_series(sales, keys, months_since(first_month, "delivery_date"), length)
