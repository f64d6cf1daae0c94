"""Jobs that report on receivables, payables and cash flow."""

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.operators import credit, ledgers
from stocktide.session import run_concurrently
from stocktide.settings import DEFAULTS, Settings
from stocktide.sinks import Table, materialize, output_folder
from stocktide.sources import Extract
from stocktide.stores.publication import to_folder_name

LEDGER_TABLES = ("ar_invoices", "ap_invoices", "po_lines")


def get_open_items(extract: Extract, settings: Settings) -> DataFrame:
    """Return the open items from the receivable, payable and purchase order ledgers."""
    return ledgers.open_items(*extract.tables(*LEDGER_TABLES), settings)


def payable_balances(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List every open supplier invoice and purchase order line with its USD balance and aging bucket."""
    liabilities = ledgers.with_due_calendar(
        _get_amounts_owed(Extract(spark, source_dir), settings)
    )
    return liabilities.withColumn("bucket", ledgers.summary_bucket(settings)).select(
        "type",
        "item_id",
        "account",
        "due_date",
        "due_year",
        "due_month",
        "balance",
        "bucket",
    )


def open_receivables(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """List the customer invoices that count toward cash flow, labeled as due before, in or after this quarter."""
    return ledgers.open_receivables(
        Extract(spark, source_dir).ar_invoices, settings
    ).select(
        *("invoice_id", "account", "dba", "due_date", "balance"),
        ledgers.due_quarter(settings.as_of).alias("due_quarter"),
        ledgers.summary_bucket(settings).alias("bucket"),
    )


def ledger_by_account(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Aggregate open receivables, payables and purchase orders by account and due month."""
    return ledgers.balances_by_account(
        get_open_items(Extract(spark, source_dir), settings), settings
    )


def account_statement_sheet(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Export each ledger as a CSV sheet with a row per account and a column per due month, and return all three."""
    balances = materialize(ledger_by_account(spark, source_dir, settings))
    folder = output_folder(spark, output_dir, "account_statements")

    def export_ledger(ledger: str) -> None:
        sheet = ledgers.statement_sheet(
            balances.filter(F.col("type") == ledger), settings
        )
        Table(spark, f"{folder}/{to_folder_name(ledger)}", file_format="csv").replace(
            sheet
        )

    run_concurrently(
        spark, *(partial(export_ledger, ledger) for ledger in ledgers.LEDGERS)
    )
    return ledgers.statement_summary(balances, settings)


def customer_margin(spark: SparkSession, source_dir: str) -> DataFrame:
    """Compute revenue, cost of goods sold and margin per customer and quarter."""
    extract = Extract(spark, source_dir)
    return credit.compute_margins(
        extract.ar_invoices, extract.invoice_lines, extract.products, extract.sites()
    )


def net_cash_position(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute receivables minus payables and purchase orders per due month, with a running total."""
    return ledgers.net_position(
        get_open_items(Extract(spark, source_dir), settings), settings
    )


def receivable_aging(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Bucket each customer's open balance by days past due, and rank customers for collection."""
    receivables = ledgers.open_receivables(
        Extract(spark, source_dir).ar_invoices, settings
    )
    return credit.compute_aging(receivables, settings.as_of)


def days_sales_outstanding(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute receivable balances and DSO at the last twelve month ends, to show whether collection is slowing."""
    return credit.month_end_balances(
        Extract(spark, source_dir).ar_invoices, settings.as_of
    )


def currency_exposure(
    spark: SparkSession, source_dir: str, settings: Settings = DEFAULTS
) -> DataFrame:
    """Compute the USD balance owed to each foreign-currency supplier under each exchange rate scenario."""
    liabilities = _get_amounts_owed(Extract(spark, source_dir), settings)
    return credit.currency_exposure(
        liabilities, credit.exchange_rate_scenarios(settings), settings
    )


def _get_amounts_owed(extract: Extract, settings: Settings) -> DataFrame:
    return ledgers.combine_liabilities(extract.ap_invoices, extract.po_lines, settings)
