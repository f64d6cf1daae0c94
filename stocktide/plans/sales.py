"""Jobs that compute recent sales metrics from CRM invoice lines."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.functions.periods import Period, months, quarter, trailing_days
from stocktide.operators import backtests, outlook, pace, rankings, sales
from stocktide.settings import DEFAULTS, Settings
from stocktide.sinks import Table, output_folder
from stocktide.sources import Extract
from stocktide.sources.sites import COMPANY


def sales_windows(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Export cases sold per product for the trailing 7 to 120 days and the current month, sorted by item name."""
    extract = Extract(spark, source_dir)
    windows_df = sales.compute_windows_with_item_name(
        extract.sold_lines, extract.products, settings.as_of
    )
    table = Table(spark, output_folder(spark, output_dir, "sales_windows"))
    table.replace(windows_df.orderBy(F.asc_nulls_last("item_name"), "product_code"))
    return table.read()


def sales_windows_by_warehouse(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return trailing and current-month cases sold per product and warehouse code."""
    extract = Extract(spark, source_dir)
    return sales.compute_windows_with_item_name(
        extract.sold_lines, extract.products, settings.as_of, ["warehouse"]
    )


def sales_pace(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return sales bands, short-term trends, months of cover and run rate, company-wide and by site."""
    extract = Extract(spark, source_dir)
    positions_df = outlook.build_positions_with_pace(
        extract.products,
        extract.sold_lines,
        [COMPANY, *extract.sites()],
        settings.as_of,
    )
    return positions_df.select(
        *("report", "product_id", "t7", "t30", "this_month"),
        *("band_120_90", "band_90_60", "band_60_30"),
        *("trend_30d", "trend_7d", "months_cover", "run_rate"),
    )


def sales_pace_backfill(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    *,
    days: Period | None = None,
) -> DataFrame:
    """Backfill each product's point-in-time trailing sales for every day of the previous quarter.

    If ``days`` is given, only those date partitions are overwritten; all others are left unchanged.
    """
    extract = Extract(spark, source_dir)
    days = days or quarter(settings.as_of, -1)
    table = Table(spark, output_folder(spark, output_dir, "daily_pace"), F.col("as_of"))
    table.replace_partitions(
        pace.daily_pace(extract.sold_lines, extract.products, days), days.days()
    )
    return table.read()


def growth_decline_flags(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag the products whose sales at a site doubled or halved over the last week or month."""
    extract = Extract(spark, source_dir)
    return pace.detect_growth_and_decline(
        extract.sold_lines, extract.products, extract.sites(), settings.as_of
    )


def abc_classes(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign ABC classes by each product's share of trailing 365-day volume, to prioritize stock monitoring."""
    extract = Extract(spark, source_dir)
    trailing_year = trailing_days(settings.as_of, 364)
    return rankings.assign_abc_classes(
        extract.sold_lines, extract.products, trailing_year
    )


def top_sellers_by_warehouse(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each site's top 20 products by trailing 30-day sales, with their rank a month earlier."""
    extract = Extract(spark, source_dir)
    return rankings.rank_top_sellers(
        extract.sold_lines, extract.products, extract.sites(), settings.as_of
    )


def run_rate_backtest(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest partial-month run rates against actual month-end sales for each of the last twelve months."""
    extract = Extract(spark, source_dir)
    backtest_period = months(settings.as_of, -12, -1)
    return backtests.run_rate_errors(
        extract.sold_lines, extract.products, backtest_period
    )
