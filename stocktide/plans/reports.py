"""Jobs that build and publish the stock and cash flow reports."""

from collections.abc import Sequence
from dataclasses import replace
from datetime import date
from functools import partial, reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.functions.numeric import (
    EXACT_DECIMAL_TYPE,
    exact,
    or_zero,
    round_to_cents,
)
from stocktide.operators import history, layouts, ledgers, outlook, stock, terms
from stocktide.plans.cash import LEDGER_TABLES, get_open_items
from stocktide.plans.loads import apply_incremental_loads, last_change
from stocktide.plans.stock import OUTLOOK_TABLES
from stocktide.session import run_concurrently
from stocktide.settings import DEFAULTS, Settings
from stocktide.sinks import materialize, output_folder
from stocktide.sources import Extract
from stocktide.sources.sites import COMPANY, Site, matches_any_site
from stocktide.stores.publication import CASH_FLOW, ReportStore

# The reports that are read every day. The smaller sites can wait for a full refresh.
CORE_REPORTS = (COMPANY.label, "NJ", "CA", CASH_FLOW)


class UnknownReportError(LookupError):
    """Raised when a requested report name is not recognized."""


def refresh_reports(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    *,
    names: Sequence[str] | None,
    sheets: bool = False,
) -> DataFrame:
    """Refresh the named reports (all if ``names`` is None) and return the status of every stored report.

    Names must match exactly. An unknown name or an invalid source raises before anything is written. Each report
    is replaced atomically, so an interrupted run leaves the old or the new version, and a rerun completes the refresh.
    A site removed from ``warehouses`` gets an empty report, so that stale data isn't mistaken for current.
    """
    return _refresh(
        Extract(spark, source_dir),
        settings,
        open_publication(spark, output_dir, sheets=sheets),
        names,
    )


def full_refresh(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh all reports: company, per-site and cash flow."""
    return refresh_reports(spark, source_dir, settings, output_dir, names=None)


def core_refresh(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Refresh only ``CORE_REPORTS``, leaving the other reports unchanged."""
    return refresh_reports(spark, source_dir, settings, output_dir, names=CORE_REPORTS)


def refresh_from_feeds(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    *,
    through: date | None = None,
) -> DataFrame:
    """Apply the changes, readings and exports since the extract and refresh all reports without a new extract.

    ``settings.as_of`` is the extract date. ``through`` is both the inclusive cutoff date for all feeds and the
    report date. It defaults to the date of the latest change in any feed.
    """
    extract = Extract(spark, source_dir)
    through = through or last_change(extract, settings)
    if through < settings.as_of:
        raise ValueError(
            f"an extract of {settings.as_of} can't be taken back to {through}"
        )
    updated_extract = apply_incremental_loads(extract, settings, output_dir, through)
    return _refresh(
        updated_extract,
        replace(settings, as_of=through),
        open_publication(spark, output_dir),
        names=None,
    )


def global_report(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish stock, sales pace, forecast, projected stock and payment terms for every active product."""
    publication = open_publication(spark, output_dir)
    report_df = _publish_stock_reports(
        Extract(spark, source_dir), [COMPANY], settings, publication
    )
    return report_df.select("product_id", *layouts.COMPANY_COLUMNS)


def global_report_corrected(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the company report with one row per product and each shipment counted once, in its arrival month."""
    return global_report(
        spark,
        source_dir,
        replace(settings, drop_timing="calendar", terms="latest"),
        output_dir,
    )


def global_report_sheet(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the company report plus a CSV export for spreadsheets, with month names in the column headers."""
    publication = open_publication(spark, output_dir, sheets=True)
    _publish_stock_reports(Extract(spark, source_dir), [COMPANY], settings, publication)
    return publication.sheet(COMPANY.label).read()


def receiving_warehouse_report(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish the report for the receiving site, whose stock projection includes the next inbound shipment."""
    extract = Extract(spark, source_dir)
    sites = [site for site in extract.sites() if site.receives_drops]
    report_df = _publish_stock_reports(
        extract, sites, settings, open_publication(spark, output_dir)
    )
    return report_df.select("product_id", *layouts.RECEIVING_COLUMNS)


def transfer_warehouse_reports(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish a report for each site supplied by transfer, and return their combined rows."""
    extract = Extract(spark, source_dir)
    sites = [site for site in extract.sites() if not site.receives_drops]
    report_df = _publish_stock_reports(
        extract, sites, settings, open_publication(spark, output_dir)
    )
    return report_df.select("report", "product_id", *layouts.TRANSFER_COLUMNS)


def cash_flow_report(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Publish open receivables, payables and orders by due month, and return a row per ledger and bucket."""
    return _publish_cash_flow(
        Extract(spark, source_dir), settings, open_publication(spark, output_dir)
    )


def open_publication(
    spark: SparkSession, output_dir: str | None, *, sheets: bool = False
) -> ReportStore:
    """Return the report store that this module's jobs write to under ``output_dir``."""
    return ReportStore(
        spark, output_folder(spark, output_dir, "reports"), sheets=sheets
    )


def read_published_reports(
    spark: SparkSession, output_dir: str, names: Sequence[str]
) -> DataFrame:
    """Read reports as an external consumer would: resolve each location and read its Parquet files directly.

    Returns ``product_code``, ``label`` and ``amount`` for each row. The last two hold a product's description and
    trailing 30-day sales, or a ledger's name and total balance.
    """

    def read_report(name: str) -> DataFrame:
        location = open_publication(spark, output_dir).locate(name)
        report_df = spark.read.parquet(location.table)
        columns = ["product_code", "description", "t30"]
        if name == CASH_FLOW:
            bucket_amounts = F.array(
                *(or_zero(exact(bucket)) for bucket in report_df.columns[1:])
            )
            balance = F.aggregate(
                bucket_amounts,
                F.lit(0).cast(EXACT_DECIMAL_TYPE),
                lambda acc, x: (acc + x).cast(EXACT_DECIMAL_TYPE),
            )
            columns = [
                F.lit(None).cast("string"),
                "type",
                round_to_cents(balance).cast("double"),
            ]
        return report_df.select(F.lit(name), F.lit(location.as_of), *columns)

    return reduce(DataFrame.union, map(read_report, names)).toDF(
        "report", "as_of", "product_code", "label", "amount"
    )


def _refresh(
    extract: Extract,
    settings: Settings,
    publication: ReportStore,
    names: Sequence[str] | None,
) -> DataFrame:
    extract.tables("warehouses", *OUTLOOK_TABLES, *LEDGER_TABLES)
    sites = [COMPANY, *extract.sites()]
    closed_sites = stock.find_unlisted_sites(extract.products, sites)
    known_names = [*(site.label for site in sites + closed_sites), CASH_FLOW]
    requested_names = known_names if names is None else names
    if not requested_names or set(requested_names) - set(known_names):
        raise UnknownReportError(
            f"can't refresh {list(requested_names)}; the reports are {known_names}"
        )

    tasks = []
    if set(requested_names) - {CASH_FLOW}:
        sites, closed_sites = (
            [site for site in group if site.label in requested_names]
            for group in (sites, closed_sites)
        )
        tasks.append(
            partial(
                _publish_stock_reports,
                extract,
                sites,
                settings,
                publication,
                closed_sites,
            )
        )
    if CASH_FLOW in requested_names:
        tasks.append(partial(_publish_cash_flow, extract, settings, publication))
    run_concurrently(extract.spark, *tasks)
    return publication.status(known_names)


def _publish_stock_reports(
    extract: Extract,
    sites: Sequence[Site],
    settings: Settings,
    publication: ReportStore,
    closed_sites: Sequence[Site] = (),
) -> DataFrame:
    """Compute the rows for all ``sites`` together, publish one report per site, and return the combined rows."""
    report_df, undated_df = _build_stock_report_rows(extract, sites, settings)

    def publish_site_report(site: Site) -> None:
        site_df = layouts.sort_for_report(
            report_df.filter(F.col("report") == site.label)
        )
        columns = layouts.report_columns(site, extract.products.columns)
        publication.publish(site.label, site_df.selectExpr(*columns), settings.as_of)

    publish_tasks = [
        partial(publish_site_report, site) for site in (*sites, *closed_sites)
    ]
    run_concurrently(
        extract.spark,
        *publish_tasks,
        partial(publication.set_aside_for, sites, undated_df),
    )
    return report_df


def _build_stock_report_rows(
    extract: Extract, sites: Sequence[Site], settings: Settings
) -> tuple[DataFrame, DataFrame]:
    """Return the report rows and the history rows to quarantine because of an unparseable date."""
    products_df = extract.products

    def aggregate_history() -> DataFrame:
        history_df = history.clean_history_keep_undated(
            extract.sales_history.filter(matches_any_site(sites)), settings
        )
        return materialize(
            outlook.pivot_recent_months(history_df, settings.as_of, also_by=["undated"])
        )

    def build_positions() -> DataFrame:
        positions_df = outlook.build_positions_with_pace(
            products_df, extract.sold_lines, sites, settings.as_of
        )
        return (
            terms.with_terms(positions_df, extract.po_lines, products_df, settings)
            if COMPANY in sites
            else positions_df
        )

    monthly_sales_df, positions_df = run_concurrently(
        extract.spark, aggregate_history, build_positions
    )
    has_valid_date = F.isnull("undated")
    report_df = outlook.with_outlook(
        positions_df,
        monthly_sales_df.filter(has_valid_date),
        sites,
        products_df,
        settings,
    )
    output_columns = {
        "report",
        "product_id",
        *layouts.RECEIVING_COLUMNS,
        *layouts.COMPANY_COLUMNS,
    }
    return (
        materialize(
            report_df.selectExpr(
                *(name for name in report_df.columns if name in output_columns)
            ),
            partition_by="report",
        ),
        monthly_sales_df.filter(~has_valid_date).select(
            *history.SERIES_KEYS, "warehouse", "undated.*", "row_count"
        ),
    )


def _publish_cash_flow(
    extract: Extract, settings: Settings, publication: ReportStore
) -> DataFrame:
    balances_df = materialize(
        ledgers.by_month(get_open_items(extract, settings), settings)
    )
    report_df = ledgers.cash_flow_sheet(
        balances_df, ledgers.collect_buckets(balances_df, settings)
    )
    publication.publish(CASH_FLOW, report_df, settings.as_of)
    return balances_df
