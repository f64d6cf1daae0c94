"""Column layouts, headings and sort order for the published stock reports."""

import re
from collections.abc import Collection
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.functions.periods import month_start
from stocktide.operators.stock import get_stock_column_name
from stocktide.sources.sites import Site

IDENTITY_COLUMNS = (
    "product_code",
    "description",
    "current_vintage",
    "country",
    "size",
    "bottles_per_case",
)
COMPANY_STOCK_COLUMNS = (
    "nj_item_cost",
    "total_on_hand",
    "nj_on_hand",
    "ca_on_hand",
    "total_committed",
    "total_inv_value",
    "nj_on_order",
    "next_drop_cases",
    "next_drop_date",
)
SITE_STOCK_COLUMNS = ("item_cost", "on_hand", "committed", "inv_value")
METRIC_COLUMNS = (
    *("sales_m13", "sales_m12", "sales_m11", "sales_m10"),
    *("band_120_90", "band_90_60", "band_60_30", "t30", "t7", "this_month"),
    *("trend_yoy", "trend_30d", "trend_7d", "months_cover", "run_rate"),
    *("forecast_1", "forecast_2", "forecast_3"),
    *("opening_stock_1", "opening_stock_2", "opening_stock_3", "opening_stock_4"),
)
COMPANY_COLUMNS = (*IDENTITY_COLUMNS, *COMPANY_STOCK_COLUMNS, *METRIC_COLUMNS, "terms")
RECEIVING_COLUMNS = (
    *IDENTITY_COLUMNS,
    *SITE_STOCK_COLUMNS,
    "on_order",
    "next_drop_date",
    *METRIC_COLUMNS,
)
TRANSFER_COLUMNS = (*IDENTITY_COLUMNS, *SITE_STOCK_COLUMNS, "on_order", *METRIC_COLUMNS)

# Spreadsheet heading overrides for columns whose names aren't readable with the default formatting.
_HEADINGS = {
    "nj_item_cost": "NJ item cost",
    "nj_on_hand": "NJ on hand",
    "ca_on_hand": "CA on hand",
    "nj_on_order": "NJ on order",
    "inv_value": "Stock value",
    "total_inv_value": "Total stock value",
    "band_120_90": "Sold 120 to 90 days ago",
    "band_90_60": "Sold 90 to 60 days ago",
    "band_60_30": "Sold 60 to 30 days ago",
    "t30": "Sold in the last 30 days",
    "t7": "Sold in the last 7 days",
    "this_month": "Sold this month",
    "trend_yoy": "Trend over the year",
    "trend_30d": "Trend over 30 days",
    "trend_7d": "Trend over 7 days",
    "months_cover": "Months of cover",
}


def report_columns(site: Site, product_columns: Collection[str]) -> list[str]:
    """Return the columns of a site's report, omitting ``on_order`` if the site doesn't place its own orders."""
    if site.is_company:
        return list(COMPANY_COLUMNS)
    places_orders = get_stock_column_name(site, "on_order") in product_columns
    columns = RECEIVING_COLUMNS if site.receives_drops else TRANSFER_COLUMNS
    return [name for name in columns if places_orders or name != "on_order"]


def sort_for_report(df: DataFrame) -> DataFrame:
    """Sort by description, nulls last, with tiebreakers to keep the order deterministic across runs."""
    tiebreakers = [
        name for name in ("product_code", "product_id", "terms") if name in df.columns
    ]
    return df.orderBy(*map(F.asc_nulls_last, ["description", *tiebreakers]))


def heading(column: str, as_of: date) -> str:
    """Return a column's spreadsheet heading, including the month name for columns relative to ``as_of``."""
    if sales_match := re.fullmatch(r"sales_m(\d+)", column):
        return f"Sold in {month_start(as_of, -int(sales_match[1])):%B %Y}"
    if forecast_match := re.fullmatch(r"(forecast|opening_stock)_(\d+)", column):
        return f"{heading(forecast_match[1], as_of)} for {month_start(as_of, int(forecast_match[2])):%B %Y}"
    return _HEADINGS.get(column, column[0].upper() + column[1:].replace("_", " "))
