"""Jobs for current, historical and projected stock levels."""

from collections.abc import Sequence
from dataclasses import replace

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.functions.dates import start_of_day, month_name
from stocktide.functions.periods import ONE_DAY, full_weeks_before, quarter
from stocktide.operators import history, levels, outlook, planning, replay, stock, terms
from stocktide.settings import DEFAULTS, Settings
from stocktide.sinks import output_folder
from stocktide.sources import Extract
from stocktide.sources.schemas import STOCK_MEASURES
from stocktide.sources.sites import COMPANY, Site
from stocktide.stores.intake import FileIngestionTracker
from stocktide.stores.levels import StockLevelHistory

OUTLOOK_TABLES = ("products", "invoice_lines", "sales_history")


def build_outlook(
    extract: Extract, settings: Settings, sites: Sequence[Site] | None = None
) -> DataFrame:
    """Build the stock outlook for ``sites``, defaulting to the company and all sites."""
    products, invoice_lines, sales_history = extract.tables(*OUTLOOK_TABLES)
    sites = [COMPANY, *extract.sites()] if sites is None else sites
    positions = outlook.build_positions_with_pace(
        products, invoice_lines, sites, settings.as_of
    )
    monthly_sales = outlook.pivot_recent_months(
        history.clean_history(sales_history, settings), settings.as_of
    )
    return outlook.with_outlook(positions, monthly_sales, sites, products, settings)


def stock_by_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Return one row per active product and site with stock on hand or on order."""
    extract = Extract(spark, source_dir)
    positions = stock.positions(extract.products, extract.sites())
    return positions.select(
        "product_id",
        "warehouse",
        F.col("report").alias("label"),
        "product_code",
        *STOCK_MEASURES,
    )


def stock_value_rollup(spark: SparkSession, source_dir: str) -> DataFrame:
    """Roll up stock quantity and value by site and country of origin, with subtotals."""
    extract = Extract(spark, source_dir)
    return stock.roll_up_stock_value(extract.products, extract.sites())


def demand_forecast(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Forecast monthly demand from prior-year sales and the year-over-year trend, company-wide and by site."""
    horizon_rows = F.inline(outlook.build_horizon_array(settings, "forecast"))
    return (
        build_outlook(Extract(spark, source_dir), settings)
        .select("report", "product_id", "trend_yoy", horizon_rows)
        .withColumn("month_name", month_name("month"))
        .select(
            "report",
            "product_id",
            "horizon",
            "month",
            "month_name",
            "trend_yoy",
            "forecast",
        )
    )


def projected_stock(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project opening stock for each horizon month, using the published reports' drop timing."""
    horizon_rows = F.inline(outlook.build_horizon_array(settings, "opening_stock"))
    return build_outlook(Extract(spark, source_dir), settings).select(
        "report", "product_id", horizon_rows
    )


def projected_stock_calendar(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Project opening stock with each drop counted once, after its actual arrival month."""
    return projected_stock(spark, source_dir, _with_calendar_drop_timing(settings))


def drop_timing_impact(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the projections that change under calendar drop timing, to assess the impact before switching."""
    return planning.find_drop_timing_errors(
        build_outlook(Extract(spark, source_dir), settings), settings
    )


def stockout_outlook(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List projected stockouts within the horizon and when they occur, company-wide and by site."""
    return planning.find_shortages(
        build_outlook(Extract(spark, source_dir), _with_calendar_drop_timing(settings)),
        settings,
    )


def forecast_split_by_product(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate the forecast for each family and size across its products, so that forecasts are additive."""
    product_forecasts = planning.split_forecast(
        build_outlook(Extract(spark, source_dir), settings, [COMPANY]), settings
    )
    return product_forecasts.select("product_id", "horizon", "share", "split_forecast")


def replenishment_plan(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Plan monthly company-wide purchases in whole lots that arrive after the lead time."""
    company_outlook = build_outlook(
        Extract(spark, source_dir), _with_calendar_drop_timing(settings), [COMPANY]
    )
    return planning.plan_replenishment(company_outlook, settings).drop("report")


def purchase_cash_plan(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute costs and payment dates for planned purchases, which are not yet in the open-item cash flow.

    Each product is planned on its allocated share of family demand to avoid double counting.
    """
    extract = Extract(spark, source_dir)
    company_outlook = planning.with_allocated_forecast(
        build_outlook(extract, _with_calendar_drop_timing(settings), [COMPANY]),
        settings,
    )
    plan = planning.plan_replenishment(company_outlook, settings)
    costs = planning.get_purchase_costs(extract.products, extract.sites())
    return planning.schedule_purchase_payments(
        plan, costs, terms.latest_terms(extract.po_lines, settings), settings
    )


def order_allocation(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Allocate each site's stock to its undelivered orders and report any shortfalls."""
    extract = Extract(spark, source_dir)
    return planning.allocate_orders(
        extract.products, extract.invoice_lines, extract.sites(), settings.as_of
    )


def transfer_plan(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Plan transfers of surplus stock from the receiving site to other sites, targeting two months of cover each."""
    extract = Extract(spark, source_dir)
    return planning.plan_transfers(
        extract.products, extract.invoice_lines, extract.sites(), settings.as_of
    )


def dead_stock(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Find stock with no sales at its site in the last 120 days, and flag whether it sells elsewhere."""
    extract = Extract(spark, source_dir)
    return planning.dead_stock(
        extract.products, extract.invoice_lines, extract.sites(), settings.as_of
    )


def safety_stock(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute safety stock and reorder points per product and site from the last 26 weeks of demand."""
    extract = Extract(spark, source_dir)
    return planning.safety_stock(
        extract.products, extract.invoice_lines, extract.sites(), settings.as_of
    )


def reorder_policy_replay(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Backtest the reorder policy on the last 26 weeks of demand, using reorder points from the prior 26 weeks."""
    extract = Extract(spark, source_dir)
    backtest_period = full_weeks_before(settings.as_of, 26)
    return replay.simulate_reorder_policy(
        extract.products, extract.sold_lines, extract.sites(), backtest_period
    )


def stock_roll_forward(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile each site's monthly stock change to sales, inferred receipts and unexplained losses."""
    extract = Extract(spark, source_dir)
    return levels.roll_forward(
        extract.stock_updates, extract.invoice_lines, settings.as_of
    )


def stock_level_history(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Maintain a versioned table of stock on hand for point-in-time lookups.

    The table is initialized from updates published by the reporting date. Each run merges any unprocessed files.
    """
    store_dir = output_folder(spark, output_dir, "stock_levels")
    store = StockLevelHistory(spark, store_dir)
    with FileIngestionTracker(spark, f"{store_dir}/files").new_rows(
        Extract(spark, source_dir).stock_updates
    ) as updates:
        if not store.periods.exists():
            is_published_by_cutoff = F.col("published_at") < start_of_day(
                settings.as_of + ONE_DAY
            )
            store.merge(updates.filter(is_published_by_cutoff))
            updates = updates.filter(~is_published_by_cutoff.eqNullSafe(True))
        store.merge(updates)
    return store.periods.read()


def stockout_spells(spark: SparkSession, source_dir: str) -> DataFrame:
    """List stockout intervals per product and site, with the orders placed during each."""
    extract = Extract(spark, source_dir)
    return levels.stockout_spells(
        levels.readings(extract.stock_updates), extract.invoice_lines
    )


def lost_sales_estimate(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Estimate sales lost to site stockouts in the last full quarter, in cases."""
    extract = Extract(spark, source_dir)
    readings = levels.readings(extract.stock_updates)
    return levels.estimate_lost_sales(
        readings, extract.invoice_lines, quarter(settings.as_of, -1), settings.as_of
    )


def stock_aging(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Break down each site's stock by FIFO age to find aged inventory, even for products that still sell."""
    return levels.fifo_stock_ages(
        levels.readings(Extract(spark, source_dir).stock_updates), settings.as_of
    )


def sales_against_stock(spark: SparkSession, source_dir: str) -> DataFrame:
    """Join each order line to the stock level known as of order entry, and flag lines that exceeded it."""
    extract = Extract(spark, source_dir)
    return levels.sales_against_stock(
        levels.readings(extract.stock_updates), extract.invoice_lines
    )


def stock_turnover(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute inventory turnover per product and site for the last full quarter."""
    extract = Extract(spark, source_dir)
    readings = levels.readings(extract.stock_updates)
    return levels.inventory_turnover(
        readings, extract.invoice_lines, quarter(settings.as_of, -1)
    )


def _with_calendar_drop_timing(settings: Settings) -> Settings:
    return replace(settings, drop_timing="calendar")
