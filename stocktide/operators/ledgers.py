"""Open receivables, payables and purchase orders, converted to dollars and aggregated by due month."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.numeric import money_sum, safe_divide, round_even
from stocktide.functions.periods import month_start, quarter
from stocktide.settings import Settings

# Ledger status and document type codes.
OPEN = "O"
CLOSED = "C"
VOID = "V"
INVOICE = "IN"

# The three ledgers, in the order they appear in the cash flow report.
RECEIVABLE = "Accounts Receivable"
PAYABLE = "Accounts Payable"
PURCHASE_ORDER = "Purchase Order"
LEDGERS = (RECEIVABLE, PAYABLE, PURCHASE_ORDER)
UNDATED = "undated"


def is_sample_account(settings: Settings) -> Column:
    """Check whether the customer's trade name identifies a sample account; false if the name is null."""
    return F.lower("dba").contains(settings.sample_trade_name.lower()).eqNullSafe(True)


def is_current_booking(settings: Settings) -> Column:
    """Check whether the invoice comes from the current booking system; false if ``external_id`` is null."""
    return (
        F.lower("external_id")
        .startswith(settings.receivable_prefix.lower())
        .eqNullSafe(True)
    )


def open_receivables(ar_invoices: DataFrame, settings: Settings) -> DataFrame:
    """Return the open customer invoices that count toward cash flow, including credits and null balances."""
    return ar_invoices.filter(
        (F.col("status") == OPEN)
        & F.col("due_date").isNotNull()
        & ~F.col("balance").eqNullSafe(0.0)
        & is_current_booking(settings)
        & ~is_sample_account(settings)
    )


def billed(ar_invoices: DataFrame) -> DataFrame:
    """Return open and closed customer invoices that have invoice and due dates, excluding voids and credits."""
    has_valid_status = F.col("status").isin(OPEN, CLOSED)
    return ar_invoices.filter(
        has_valid_status
        & (F.col("total") > 0)
        & F.isnotnull("invoice_date")
        & F.isnotnull("due_date")
    )


def open_payables(ap_invoices: DataFrame) -> DataFrame:
    """Return open supplier invoices, excluding credits and deposits."""
    return ap_invoices.filter(
        (F.col("status") == OPEN) & (F.col("doc_type") == INVOICE)
    )


def open_purchase_orders(po_lines: DataFrame) -> DataFrame:
    """Return open purchase order lines with a positive total."""
    return po_lines.filter((F.col("status") == OPEN) & (F.col("total") > 0))


def is_home_currency(settings: Settings) -> Column:
    """Check whether a document is in the home currency. Any other value, including null, counts as foreign."""
    return F.col("currency").eqNullSafe(settings.home_currency)


def converted_balance(exchange_rate: Column | float) -> Column:
    """Convert the unpaid balance at ``exchange_rate``, rounded to cents; null without a usable ``doc_rate``."""
    return round_even(
        safe_divide(F.col("total") - F.col("amount_paid"), "doc_rate") * exchange_rate,
        2,
    )


def combine_liabilities(
    ap_invoices: DataFrame, po_lines: DataFrame, settings: Settings
) -> DataFrame:
    """Union open payables and purchase order lines, adding ``type``, ``item_id`` and a dollar ``balance``."""
    common_columns = [
        "account",
        "due_date",
        "currency",
        "total",
        "amount_paid",
        "doc_rate",
    ]

    def align_schema(items: DataFrame, ledger: str, id_column: str) -> DataFrame:
        return items.select(
            F.lit(ledger).alias("type"),
            F.col(id_column).alias("item_id"),
            *common_columns,
        )

    bills = align_schema(open_payables(ap_invoices), PAYABLE, "bill_id")
    orders = align_schema(open_purchase_orders(po_lines), PURCHASE_ORDER, "po_line_id")
    unpaid_amount = round_even(F.col("total") - F.col("amount_paid"), 2)
    balance = F.when(is_home_currency(settings), unpaid_amount).otherwise(
        converted_balance(settings.exchange_rate)
    )
    return bills.unionByName(orders).withColumn("balance", balance)


def open_items(
    ar_invoices: DataFrame,
    ap_invoices: DataFrame,
    po_lines: DataFrame,
    settings: Settings,
) -> DataFrame:
    """Union the open items of all three ledgers. Liabilities and receivables both carry a positive sign."""
    columns = ["type", "item_id", "account", "due_date", "balance"]
    receivables = open_receivables(ar_invoices, settings).withColumns(
        {"type": F.lit(RECEIVABLE), "item_id": F.col("invoice_id")}
    )
    return receivables.select(*columns).unionByName(
        combine_liabilities(ap_invoices, po_lines, settings).select(*columns)
    )


def overdue_label(settings: Settings) -> str:
    """Return the label of the overdue bucket, which groups the oldest items."""
    return f"{settings.aging_months}+ Months Ago"


def summary_bucket(settings: Settings) -> Column:
    """Return the due month as yyyy-MM, or the overdue label if undated or due ``aging_months`` or more months ago."""
    is_recent = F.col("due_date") >= month_start(
        settings.as_of, 1 - settings.aging_months
    )
    return F.when(is_recent, F.date_format("due_date", "yyyy-MM")).otherwise(
        overdue_label(settings)
    )


def account_bucket(settings: Settings) -> Column:
    """Return the due month bucket for account statements.

    Compared with ``summary_bucket``, the overdue cutoff is a month earlier and a null due date gives a null bucket.
    """
    is_before_cutoff = F.col("due_date") < month_start(
        settings.as_of, -settings.aging_months
    )
    return F.when(is_before_cutoff, overdue_label(settings)).otherwise(
        F.date_format("due_date", "yyyy-MM")
    )


def due_quarter(as_of: date) -> Column:
    """Classify the due date as ``before``, ``current`` or ``after``, relative to the quarter of ``as_of``."""
    period = quarter(as_of)
    due_date = F.col("due_date")
    return (
        F.when(due_date < period.first, "before")
        .when(due_date > period.last, "after")
        .otherwise("current")
    )


def with_due_calendar(items: DataFrame) -> DataFrame:
    """Add ``due_year`` and ``due_month``."""
    return items.withColumns(
        {"due_year": F.year("due_date"), "due_month": F.month("due_date")}
    )


def _sum_balance() -> Column:
    return money_sum("balance").cast("double").alias("balance")


def by_month(items: DataFrame, settings: Settings) -> DataFrame:
    """Sum balances by ledger and due month bucket."""
    return items.groupBy("type", summary_bucket(settings).alias("bucket")).agg(
        _sum_balance()
    )


def balances_by_account(items: DataFrame, settings: Settings) -> DataFrame:
    """Sum balances by ledger, account and bucket, excluding items with a null account."""
    account_items = items.filter(F.col("account").isNotNull())
    return account_items.groupBy(
        "type", "account", account_bucket(settings).alias("bucket")
    ).agg(_sum_balance())


def collect_buckets(balances: DataFrame, settings: Settings) -> list[str]:
    """Return the overdue bucket, then the distinct months in order. Safe to collect, as there is one row per bucket."""
    buckets = {bucket for (bucket,) in balances.select("bucket").distinct().collect()}
    return [overdue_label(settings), *sorted(buckets - {overdue_label(settings), None})]


def cash_flow_sheet(balances: DataFrame, buckets: Sequence[str]) -> DataFrame:
    """Pivot ``by_month`` output to one column per bucket. All three ledgers get a row; missing values are null."""
    all_ledgers = balances.sparkSession.range(1).select(
        F.explode(F.lit(list(LEDGERS))).alias("type")
    )
    padded_balances = balances.unionByName(all_ledgers, allowMissingColumns=True)
    pivoted = (
        padded_balances.groupBy("type").pivot("bucket", list(buckets)).sum("balance")
    )
    return pivoted.coalesce(1).sortWithinPartitions(
        F.array_position(F.lit(list(LEDGERS)), F.col("type"))
    )


def account_statements(
    balances: DataFrame, keys: Sequence[str], heading: Column, headings: Sequence[str]
) -> DataFrame:
    """Pivot ``balances_by_account`` output to a column for each of ``headings``. Cells with no items are null."""
    totals = (
        balances.withColumn("heading", heading)
        .groupBy(*keys, "heading")
        .agg(_sum_balance())
    )
    return totals.groupBy(*keys).pivot("heading", list(headings)).sum("balance")


def statement_summary(balances: DataFrame, settings: Settings) -> DataFrame:
    """Build account statements for all ledgers with a common set of columns.

    Month columns extend one month past the horizon. Other items go into the overdue, later or undated column.
    """
    offsets = range(-settings.aging_months, settings.horizon + 2)
    bucket = F.col("bucket")
    months = [f"m{month_start(settings.as_of, offset):%Y_%m}" for offset in offsets]
    overdue_heading = f"months_ago_{settings.aging_months}_plus"
    month = F.concat(F.lit("m"), F.translate(bucket, "-", "_"))
    heading = (
        F.when(bucket.isNull(), UNDATED)
        .when(bucket == overdue_label(settings), overdue_heading)
        .when(month.isin(months), month)
        .otherwise("later")
    )
    return account_statements(
        balances,
        ["type", "account"],
        heading,
        [overdue_heading, *months, "later", UNDATED],
    )


def statement_sheet(balances: DataFrame, settings: Settings) -> DataFrame:
    """Build one ledger's statements using only the buckets present: overdue, then each month, then undated."""
    heading = F.coalesce("bucket", F.lit(UNDATED))
    distinct_headings = (
        name for (name,) in balances.select(heading).distinct().collect()
    )
    headings = sorted(
        distinct_headings,
        key=lambda name: (name != overdue_label(settings), name == UNDATED, name),
    )
    return account_statements(balances, ["account"], heading, headings).orderBy(
        "account"
    )


def net_position(items: DataFrame, settings: Settings) -> DataFrame:
    """Compute receivables minus liabilities per bucket, with a running total starting at the overdue bucket."""
    columns = {
        "receivable": RECEIVABLE,
        "payable": PAYABLE,
        "purchase_order": PURCHASE_ORDER,
    }
    sums = [
        money_sum(F.when(F.col("type") == ledger, F.col("balance"))).alias(name)
        for name, ledger in columns.items()
    ]
    # An unpartitioned window is safe here because its input has only one row per month.
    chronological_window = Window.orderBy(
        F.col("bucket") != overdue_label(settings), "bucket"
    )
    return (
        items.groupBy(summary_bucket(settings).alias("bucket"))
        .agg(*sums)
        .withColumn(
            "net", F.col("receivable") - F.col("payable") - F.col("purchase_order")
        )
        .withColumn("running_net", F.sum("net").over(chronological_window))
        .select(
            "bucket",
            *(F.col(name).cast("double") for name in (*columns, "net", "running_net")),
        )
    )
