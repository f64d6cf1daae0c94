"""Data quality jobs that validate the source tables before downstream use."""

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.functions.periods import months, trailing_days
from stocktide.operators import credit, history, networks, quality, stock
from stocktide.settings import DEFAULTS, Settings
from stocktide.sinks import Table, output_folder
from stocktide.sources import Extract


def source_quality_audit(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Count the source rows that fail each quality rule, and write those rows out for remediation."""
    extract = Extract(spark, source_dir)
    tables = dict(zip(quality.AUDITED_TABLES, extract.tables(*quality.AUDITED_TABLES)))
    audits = quality.build_source_audits(tables, extract.sites(), settings)
    failures_table = Table(spark, output_folder(spark, output_dir, "quality_failures"))
    failures_table.replace(
        reduce(DataFrame.unionByName, (audit.failures() for audit in audits))
    )
    failed_counts = (
        failures_table.read().groupBy("rule").agg(F.count("*").alias("failed_rows"))
    )
    checked_counts = reduce(
        DataFrame.unionByName, (audit.coverage() for audit in audits)
    )
    return checked_counts.join(failed_counts, "rule", "left").fillna(0, ["failed_rows"])


def crm_response_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """Flag CRM responses that failed, were truncated by the row limit or are duplicates."""
    return quality.audit_responses(Extract(spark, source_dir).crm_responses)


def stock_total_mismatches(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find products whose company-wide stock totals differ from the sum of their sites."""
    return stock.find_total_mismatches(Extract(spark, source_dir).products)


def history_invoice_reconciliation(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the last twelve months of sales history with CRM invoice lines, since the reports use both."""
    extract = Extract(spark, source_dir)
    return quality.reconcile_history_with_invoices(
        history.clean_history(extract.sales_history, settings),
        extract.invoice_lines,
        extract.products,
        months(settings.as_of, -12, -1),
        settings,
    )


def stock_feed_reconciliation(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Reconcile the stock levels used by the reports with each site's latest feed reading."""
    extract = Extract(spark, source_dir)
    return quality.reconcile_stock_with_feed(
        extract.products, extract.stock_updates, extract.sites(), settings.as_of
    )


def unmarked_samples(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute how much of each product's trailing 30-day volume went to sample accounts, which the reports count as sales."""
    extract = Extract(spark, source_dir)
    recent_period = trailing_days(settings.as_of, 30)
    return quality.find_unmarked_samples(
        extract.invoice_lines,
        extract.ar_invoices,
        extract.products,
        recent_period,
        settings,
    )


def duplicate_invoice_lines(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find duplicate invoice lines, which inflate the sales rate."""
    return quality.find_duplicate_lines(Extract(spark, source_dir).invoice_lines)


def duplicate_payables(spark: SparkSession, source_dir: str) -> DataFrame:
    """Find likely duplicate supplier invoices."""
    return credit.find_duplicate_bills(Extract(spark, source_dir).ap_invoices)


def product_identity_groups(spark: SparkSession, source_dir: str) -> DataFrame:
    """Group product records that refer to the same item so their sales and stock can be combined."""
    extract = Extract(spark, source_dir)
    return networks.resolve_product_identities(extract.products, extract.invoice_lines)
