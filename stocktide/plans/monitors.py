"""Streaming jobs that process all available input and return the contents of their output tables.

When rerun with the same ``output_dir``, a job resumes from its checkpoint and ingests only new files. If
``Settings.stream_interval`` is set, it runs indefinitely.
"""

from datetime import date

from pyspark.sql import DataFrame, SparkSession

from stocktide import streaming
from stocktide.functions.periods import Period, this_month
from stocktide.session import with_shuffle_partitions
from stocktide.settings import DEFAULTS, Settings
from stocktide.sinks import output_folder
from stocktide.sources import Extract


def stream_daily_sales(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Incrementally aggregate invoice lines into daily sales per product code and warehouse."""
    extract = Extract(spark, source_dir)
    output_path = output_folder(spark, output_dir, "daily_sales")
    return _run_monitor(
        streaming.DailySales(spark, output_path, extract.products), extract, settings
    )


def stream_order_intake(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Count the order lines created per site and hour, and how many were created after delivery."""
    spark = with_shuffle_partitions(spark, streaming.OrderIntake.STATE_PARTITIONS)
    extract = Extract(spark, source_dir)
    output_path = output_folder(spark, output_dir, "order_intake")
    return _run_monitor(
        streaming.OrderIntake(spark, output_path, extract.sites()), extract, settings
    )


def stream_history_files(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Ingest CSV sales exports as they arrive and update their monthly totals."""
    extract = Extract(spark, source_dir)
    output_path = output_folder(spark, output_dir, "export_totals")
    return _run_monitor(
        streaming.MonthlyExportTotals(spark, output_path, settings), extract, settings
    )


def stream_sales_windows(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
    *,
    through: date | None = None,
) -> DataFrame:
    """Update trailing sales as invoice lines change. Windows end on ``through``, which defaults to month end."""
    extract = Extract(spark, source_dir)
    output_path = output_folder(spark, output_dir, "live_sales_windows")
    through = through or this_month(settings.as_of).last
    return _run_monitor(
        streaming.LiveSalesWindows(spark, output_path, extract.invoice_lines, through),
        extract,
        settings,
    )


def stream_surge_alerts(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Emit an alert on the day a product's sales at a site surge or stop."""
    extract = Extract(spark, source_dir)
    output_path = output_folder(spark, output_dir, "surge_alerts")
    return _run_monitor(
        streaming.SurgeAlerts(spark, output_path, settings.as_of), extract, settings
    )


def stream_selling_spells(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Sessionize sales per product and site to detect when a product stops selling."""
    extract = Extract(spark, source_dir)
    output_path = output_folder(spark, output_dir, "selling_spells")
    return _run_monitor(streaming.SellingSpells(spark, output_path), extract, settings)


def stream_stock_cover(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Track the latest stock level and months of cover per product and site as readings arrive."""
    extract = Extract(spark, source_dir)
    output_path = output_folder(spark, output_dir, "stock_cover")
    return _run_monitor(
        streaming.StockCover(spark, output_path, extract.invoice_lines, settings.as_of),
        extract,
        settings,
    )


def stream_feed_health(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Compute hourly freshness metrics for each site's stock feed, deduplicating redelivered readings."""
    extract = Extract(spark, source_dir)
    output_path = output_folder(spark, output_dir, "feed_health")
    return _run_monitor(streaming.FeedHealth(spark, output_path), extract, settings)


def stream_unposted_deliveries(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Join the sales and stock reading streams and report deliveries with no subsequent reading."""
    extract = Extract(spark, source_dir)
    output_path = output_folder(spark, output_dir, "unposted_deliveries")
    period = Period(settings.readings_begin, settings.as_of)
    return _run_monitor(
        streaming.UnpostedDeliveries(spark, output_path, extract.sites(), period),
        extract,
        settings,
    )


def stream_receivable_buckets(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Update the receivables row of the cash flow from the invoice changes in CRM responses."""
    extract = Extract(spark, source_dir)
    output_path = output_folder(spark, output_dir, "receivable_buckets")
    return _run_monitor(
        streaming.ReceivableBuckets(spark, output_path, extract.ar_invoices, settings),
        extract,
        settings,
    )


def _run_monitor(
    monitor: streaming.Monitor, extract: Extract, settings: Settings
) -> DataFrame:
    streams = (
        extract.stream(name, settings.stream_batch_bytes) for name in monitor.follows
    )
    monitor.start(*streams, interval=settings.stream_interval).awaitTermination()
    return monitor.result()
