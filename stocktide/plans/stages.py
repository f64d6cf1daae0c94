"""Jobs that expose the reports' intermediate tables, for tracing a published value back to its source rows.

The jobs use the same operators as the reports and are listed in pipeline order.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.functions import dates, numeric
from stocktide.functions.periods import quarter
from stocktide.operators import history, layouts, ledgers, outlook, sales, stock, terms
from stocktide.plans.cash import get_open_items
from stocktide.plans.history import load_past_sales
from stocktide.plans.stock import build_outlook
from stocktide.settings import DEFAULTS, Settings
from stocktide.sinks import materialize
from stocktide.skew import salted_lookup
from stocktide.sources import Extract
from stocktide.sources.sites import COMPANY, Site, explode_by_report

_WINDOW_COLUMNS = ("t7", "t30", "t60", "t90", "t120", "this_month")
_SALES_LAG_COLUMNS = tuple(outlook.SALES_LAG_COLUMNS.values())


# Sales history


def complete_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the sales history rows with no missing values."""
    return history.drop_incomplete(Extract(spark, source_dir).sales_history)


def sold_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the complete history rows, excluding samples."""
    return history.exclude_samples(complete_history(spark, source_dir))


def managed_history(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Filter ``sold_history`` to sales from managed stock."""
    return history.filter_managed_stock(sold_history(spark, source_dir), settings)


def history_by_site(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the cleaned sales included in each site's report, labelled with the report name."""
    return explode_by_report(
        load_past_sales(spark, source_dir, settings), Extract(spark, source_dir).sites()
    )


def delivery_calendar(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate cases by site and delivery date, and add the reporting week, month and quarter."""
    delivery_date = F.col("delivery_date")
    daily_sales = (
        load_past_sales(spark, source_dir, settings)
        .groupBy("warehouse", delivery_date)
        .agg(F.sum("cases_sold").alias("cases"))
    )
    return history.with_calendar(daily_sales).withColumns(
        {
            "week_start": dates.trunc_week(delivery_date),
            "month_start": dates.trunc_month(delivery_date),
            "quarter_start": dates.trunc_quarter(delivery_date),
            "month_name": dates.month_name(delivery_date),
            "months_ago": -dates.months_since(settings.as_of, delivery_date),
        }
    )


# Invoice lines


def typed_invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return all invoice lines, cast to the declared schema."""
    return Extract(spark, source_dir).invoice_lines


def positive_sales(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the invoice lines with positive ``cases_sold``."""
    return Extract(spark, source_dir).sold_lines


def sales_with_codes(spark: SparkSession, source_dir: str) -> DataFrame:
    """Left join sales to their product codes. Sales without a code do not appear in any report."""
    product_codes = sales.get_product_codes(Extract(spark, source_dir).products)
    return salted_lookup(
        positive_sales(spark, source_dir), product_codes, ["product_id"]
    )


def sales_with_periods(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Flag whether each sale falls within each reporting period."""
    periods = {
        **sales.get_window_periods(settings.as_of),
        "this_quarter": quarter(settings.as_of),
    }
    flags = (
        period.holds("delivery_date").alias(f"in_{name}")
        for name, period in periods.items()
    )
    return positive_sales(spark, source_dir).select(
        "line_id", "delivery_date", "cases_sold", *flags
    )


def trailing_sales(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    by: Sequence[str] = (),
) -> DataFrame:
    """Compute the five trailing sales totals per product code."""
    extract = Extract(spark, source_dir)
    periods = sales.get_trailing_periods(settings.as_of)
    return sales.compute_period_totals(
        extract.sold_lines, extract.products, periods, by
    )


def trailing_sales_by_warehouse(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the five trailing sales totals per product code and warehouse."""
    return trailing_sales(spark, source_dir, settings, by=["warehouse"])


def month_sales(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    *,
    by: Sequence[str] = (),
) -> DataFrame:
    """Sum current-month cases per product code, including codes reported as 0 because they have no earlier sale."""
    extract = Extract(spark, source_dir)
    current_month = sales.get_window_periods(settings.as_of)["this_month"]
    return sales.compute_period_totals(
        extract.sold_lines, extract.products, {"this_month": current_month}, by
    )


def month_sales_by_warehouse(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Sum current-month cases per product code and warehouse."""
    return month_sales(spark, source_dir, settings, by=["warehouse"])


# Stock report rows


def active_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the active products with all their columns."""
    return stock.filter_active_products(Extract(spark, source_dir).products)


def company_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Select the product columns that pass through to the company report."""
    return active_products(spark, source_dir).select(
        "product_id", *layouts.IDENTITY_COLUMNS, *layouts.COMPANY_STOCK_COLUMNS
    )


def product_index(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the active products in report sort order."""
    return layouts.sort_for_report(
        active_products(spark, source_dir).select(
            "product_id", *layouts.IDENTITY_COLUMNS
        )
    )


def stocked_products(spark: SparkSession, source_dir: str) -> DataFrame:
    """List each site report's products, with the on-hand and on-order quantities that determine inclusion."""
    extract = Extract(spark, source_dir)
    positions = stock.positions(extract.products, extract.sites())
    return positions.select(
        "report", "product_id", "description", "on_hand", "on_order"
    )


def products_with_sales(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each active product with its company-wide sales totals per window."""
    return _load_positions_with_pace(spark, source_dir, settings, [COMPANY]).select(
        "product_id", "product_code", *_WINDOW_COLUMNS
    )


def stock_with_sales(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each site's stocked products with their site-level sales totals per window."""
    positions = _load_positions_with_pace(
        spark, source_dir, settings, Extract(spark, source_dir).sites()
    )
    return positions.select("report", "product_id", "product_code", *_WINDOW_COLUMNS)


def months_of_cover(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute company-wide months of cover per product from uncommitted stock."""
    return _load_positions_with_pace(spark, source_dir, settings, [COMPANY]).select(
        "product_id", "available", "t30", "months_cover"
    )


def months_of_cover_by_warehouse(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute months of cover per product and site from available stock."""
    positions = _load_positions_with_pace(
        spark, source_dir, settings, Extract(spark, source_dir).sites()
    )
    return positions.select("report", "product_id", "available", "t30", "months_cover")


def sales_bands(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Split the last 120 days of sales into four 30-day bands."""
    band_columns = ("t120", "band_120_90", "band_90_60", "band_60_30", "t30")
    return _load_positions_with_pace(spark, source_dir, settings).select(
        "report", "product_id", *band_columns
    )


def trend_30d(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the 30-day trend and the two totals it compares."""
    return _load_positions_with_pace(spark, source_dir, settings).select(
        "report", "product_id", "band_60_30", "t30", "trend_30d"
    )


def trend_7d(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the 7-day trend and the two totals it compares."""
    return _load_positions_with_pace(spark, source_dir, settings).select(
        "report", "product_id", "t30", "t7", "trend_7d"
    )


def month_run_rate(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return current-month cases and the extrapolated full-month run rate."""
    return _load_positions_with_pace(spark, source_dir, settings).select(
        "report", "product_id", "this_month", "run_rate"
    )


def products_with_history(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each active product with the last 15 months of sales for its family and size."""
    return _load_positions_with_history(spark, source_dir, settings, [COMPANY]).select(
        "product_id", *history.SERIES_KEYS, *_SALES_LAG_COLUMNS
    )


def stock_with_history(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each site's stocked products with the last 15 months of site-level sales for their family and size."""
    positions = _load_positions_with_history(
        spark, source_dir, settings, Extract(spark, source_dir).sites()
    )
    return positions.select(
        "report", "product_id", *history.SERIES_KEYS, *_SALES_LAG_COLUMNS
    )


def trend_yoy(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the year-over-year trend and the six monthly totals it compares."""
    comparison_columns = (*_SALES_LAG_COLUMNS[:3], *_SALES_LAG_COLUMNS[-3:])
    positions = _load_positions_with_history(
        spark, source_dir, settings, [COMPANY, *Extract(spark, source_dir).sites()]
    )
    return outlook.with_yoy_trend(positions).select(
        "report", "product_id", *comparison_columns, "trend_yoy"
    )


def projected_stock_with_drops(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the monthly stock projections that include the next drop, along with their inputs."""
    extract = Extract(spark, source_dir)
    receiving_sites = [
        site for site in (COMPANY, *extract.sites()) if site.receives_drops
    ]
    horizon_rows = F.inline(
        outlook.build_horizon_array(settings, "forecast", "opening_stock")
    )
    return build_outlook(extract, settings, receiving_sites).select(
        "report",
        "product_id",
        "on_hand",
        "next_drop_date",
        "next_drop_cases",
        horizon_rows,
    )


def whole_horizon(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return forecast and opening stock for all horizon months in wide format; reports show only the first few."""
    horizons = range(1, settings.horizon + 1)
    metric_columns = (
        f"{metric}_{horizon}"
        for horizon in horizons
        for metric in ("forecast", "opening_stock")
    )
    return build_outlook(Extract(spark, source_dir), settings).select(
        "report", "product_id", *metric_columns
    )


def products_with_terms(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Join active products to their family's payment terms, showing the fan-out that duplicates some products."""
    extract = Extract(spark, source_dir)
    positions = stock.positions(extract.products, [COMPANY])
    positions = terms.with_terms(
        positions, extract.po_lines, extract.products, settings
    )
    return positions.select("product_id", "product_family", "terms")


def commitment_ratios(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute the committed share of stock and the value per case for each active product."""
    committed_ratio = numeric.safe_divide(
        numeric.or_zero("total_committed"), "total_on_hand"
    )
    return active_products(spark, source_dir).select(
        "product_id",
        numeric.clip(numeric.round_even(committed_ratio, 2), 0.0, 1.0).alias(
            "share_committed"
        ),
        numeric.round_even(
            numeric.safe_divide("total_inv_value", "total_on_hand"), 2
        ).alias("value_per_case"),
    )


# Cash flow


def ledger_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Union all documents from the three ledgers on their common columns, regardless of status."""
    extract = Extract(spark, source_dir)

    def load_documents(ledger: str, table_name: str, id_column: str) -> DataFrame:
        key_columns = (F.lit(ledger).alias("type"), F.col(id_column).alias("item_id"))
        return extract.table(table_name).select(
            *key_columns, "account", "status", "due_date", "total"
        )

    return (
        load_documents(ledgers.RECEIVABLE, "ar_invoices", "invoice_id")
        .unionByName(load_documents(ledgers.PAYABLE, "ap_invoices", "bill_id"))
        .unionByName(load_documents(ledgers.PURCHASE_ORDER, "po_lines", "po_line_id"))
    )


def open_payables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the supplier invoices included in the cash flow, in their original currency."""
    return ledgers.open_payables(Extract(spark, source_dir).ap_invoices)


def open_purchase_orders(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return the purchase order lines included in the cash flow, in their original currency."""
    return ledgers.open_purchase_orders(Extract(spark, source_dir).po_lines)


def lines_with_terms(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the purchase order lines used to derive payment terms."""
    eligible_lines = terms.filter_eligible_lines(
        Extract(spark, source_dir).po_lines, settings
    )
    return eligible_lines.select(
        "po_line_id", "po_number", "account", "product_family", "terms"
    )


def receivable_screening(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return each customer invoice with the two string-match flags that can exclude it from the cash flow."""
    invoices = Extract(spark, source_dir).ar_invoices
    return invoices.select(
        *("invoice_id", "dba", "external_id"),
        ledgers.is_sample_account(settings).alias("is_sample_account"),
        ledgers.is_current_booking(settings).alias("is_current_booking"),
    )


def open_items(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Return the union of open items from all three ledgers, converted to dollars."""
    return get_open_items(Extract(spark, source_dir), settings)


def due_calendar(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Add the due year and month to each open item."""
    return ledgers.with_due_calendar(open_items(spark, source_dir, settings))


def aging_buckets(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Assign each open item its summary and account statement aging buckets, which can differ."""
    buckets = {
        "bucket": ledgers.summary_bucket(settings),
        "account_bucket": ledgers.account_bucket(settings),
    }
    return open_items(spark, source_dir, settings).withColumns(buckets)


def cash_flow_sheet(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Pivot the cash flow into its published layout: one row per ledger and one column per bucket."""
    balances = materialize(
        ledgers.by_month(open_items(spark, source_dir, settings), settings)
    )
    return ledgers.cash_flow_sheet(
        balances, ledgers.collect_buckets(balances, settings)
    )


def _load_positions_with_pace(
    spark: SparkSession,
    source_dir: str,
    settings: Settings,
    sites: Sequence[Site] | None = None,
) -> DataFrame:
    extract = Extract(spark, source_dir)
    sites = [COMPANY, *extract.sites()] if sites is None else sites
    return outlook.build_positions_with_pace(
        extract.products, extract.sold_lines, sites, settings.as_of
    )


def _load_positions_with_history(
    spark: SparkSession, source_dir: str, settings: Settings, sites: Sequence[Site]
) -> DataFrame:
    monthly_sales = outlook.pivot_recent_months(
        load_past_sales(spark, source_dir, settings), settings.as_of
    )
    products = Extract(spark, source_dir).products
    return outlook.with_sales_history(
        stock.positions(products, sites), monthly_sales, sites, products
    )
