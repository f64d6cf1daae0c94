"""Credit control: receivables aging, margins, currency exposure and duplicate bill detection."""

from collections.abc import Mapping, Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.dates import trunc_month, trunc_quarter
from stocktide.functions.numeric import (
    exact,
    money_sum,
    safe_divide,
    sum_where,
    round_to_cents,
)
from stocktide.functions.periods import month_start
from stocktide.operators import ledgers, stock
from stocktide.settings import Settings
from stocktide.sinks import materialize
from stocktide.skew import running_totals, salted_lookup
from stocktide.sources.sites import Site, matches_any_site

# Cost column shown in the company report, also used as the fallback when a site has no cost.
DEFAULT_COST_COLUMN = "nj_item_cost"


def compute_aging(receivables: DataFrame, as_of: date) -> DataFrame:
    """Bucket each account's open balance by days overdue and rank accounts by overdue total. Ties share a rank."""
    days_overdue = F.datediff(F.lit(as_of), "due_date")
    overdue_buckets = {
        "late_1_30": days_overdue.between(1, 30),
        "late_31_60": days_overdue.between(31, 60),
        "late_61_90": days_overdue.between(61, 90),
        "late_over_90": days_overdue > 90,
    }
    buckets = {"not_due": days_overdue <= 0, **overdue_buckets}
    accounts = materialize(
        receivables.groupBy("account")
        .agg(
            F.count("*").alias("open_invoices"),
            *(
                money_sum(F.when(in_bucket, F.col("balance"))).alias(name)
                for name, in_bucket in buckets.items()
            ),
            F.min("due_date").alias("oldest_due"),
        )
        .withColumn("late", sum(map(F.col, overdue_buckets)))
    )
    running_counts = running_totals(
        accounts.groupBy("late").count(), [F.desc("late")], {"accounts": F.col("count")}
    )
    ranks = running_counts.select(
        "late", (F.col("accounts_before") + 1).alias("collection_rank")
    )
    return salted_lookup(
        accounts, ranks, ["late"], origin=accounts.select("late")
    ).select(
        "account",
        "open_invoices",
        *(F.col(name).cast("double") for name in buckets),
        "oldest_due",
        "collection_rank",
    )


def month_end_balances(
    ar_invoices: DataFrame, as_of: date, num_months: int = 12
) -> DataFrame:
    """Compute billings, collections and month-end receivables for the last ``num_months`` complete months.

    ``days_outstanding`` is days sales outstanding (DSO), based on that month's billings. The ledger records
    only the final payment date, so an invoice remains fully outstanding until then.
    """
    event_months = [
        trunc_month(f"{event}_date").alias(event)
        for event in ("invoice", "due", "paid")
    ]
    month = F.col("month")
    is_unpaid = F.isnull("paid") | (F.col("paid") > month)
    conditions = {
        "billed": F.col("invoice") == month,
        "collected": ~is_unpaid & (F.greatest("invoice", "paid") == month),
        "outstanding": is_unpaid,
        "overdue": is_unpaid & (F.col("due") <= month),
    }
    return (
        ledgers.billed(ar_invoices)
        .groupBy(*event_months)
        .agg(F.sum(exact("total")).alias("amount"))
        .withColumn(
            "month",
            F.explode(
                F.lit(
                    [month_start(as_of, -offset) for offset in range(1, num_months + 1)]
                )
            ),
        )
        .filter(F.col("invoice") <= month)
        .groupBy(month)
        .agg(
            *(
                round_to_cents(sum_where(cond, "amount")).cast("double").alias(name)
                for name, cond in conditions.items()
            )
        )
        .withColumn(
            "days_outstanding",
            safe_divide("outstanding", "billed") * F.dayofmonth(F.last_day(month)),
        )
    )


def compute_margins(
    ar_invoices: DataFrame, lines: DataFrame, products: DataFrame, sites: Sequence[Site]
) -> DataFrame:
    """Compute revenue, cost of goods sold and margin per account and quarter, including credits and returns.

    Uses the site's item cost, falling back to ``DEFAULT_COST_COLUMN``. An invoice with no lines, or with any
    line whose cost is unknown, is reported as ``uncosted_revenue`` and excluded from the margin.
    """
    site_costs = (
        F.when(
            matches_any_site([site]), stock.stated(site, "item_cost", products.columns)
        )
        for site in sites
    )
    line_cost = exact(
        F.col("cases_sold") * F.coalesce(*site_costs, DEFAULT_COST_COLUMN)
    )
    item_costs = products.select(
        "product_id",
        *(name for name in products.columns if name.endswith("_item_cost")),
    )
    invoice_costs = (
        salted_lookup(
            lines.filter(F.isnotnull("invoice_id")), item_costs, ["product_id"]
        )
        .groupBy("invoice_id")
        .agg(F.when(F.count(line_cost) == F.count("*"), F.sum(line_cost)).alias("cost"))
    )
    has_cost = F.isnotnull("cost")
    total = exact("total")
    revenue = sum_where(has_cost, total)
    cost = sum_where(has_cost, "cost")
    uncosted_revenue = sum_where(~has_cost, total)
    amounts = {
        "revenue": revenue,
        "cost": cost,
        "margin": revenue - cost,
        "uncosted_revenue": uncosted_revenue,
    }
    return (
        ar_invoices.filter(F.col("status").isin(ledgers.OPEN, ledgers.CLOSED))
        .dropna(subset=["total", "invoice_date"])
        .join(invoice_costs, "invoice_id", "left")
        .groupBy("account", trunc_quarter("invoice_date").alias("quarter"))
        .agg(
            F.count("*").alias("invoice_count"),
            *(
                F.bround(amount, 4).cast("double").alias(name)
                for name, amount in amounts.items()
            ),
        )
    )


def exchange_rate_scenarios(
    settings: Settings, rate_delta: float = 0.12
) -> dict[str, float]:
    """Return the configured exchange rate as ``base``, with ``low`` and ``high`` rates offset by ``rate_delta``."""
    rate = settings.exchange_rate
    return {
        "low": round(rate - rate_delta, 10),
        "base": rate,
        "high": round(rate + rate_delta, 10),
    }


def currency_exposure(
    liabilities: DataFrame, scenarios: Mapping[str, float], settings: Settings
) -> DataFrame:
    """Revalue each supplier's foreign currency balance under each rate scenario, with the change from ``base``."""

    def build_scenario_struct(scenario: str) -> Column:
        return F.struct(
            F.lit(scenario).alias("scenario"),
            "item_count",
            "unvalued_count",
            F.col(scenario).cast("double").alias("balance"),
            (F.col(scenario) - F.col("base")).cast("double").alias("change"),
        )

    return (
        liabilities.filter(~ledgers.is_home_currency(settings))
        .groupBy("account")
        .agg(
            F.count("*").alias("item_count"),
            F.count_if(F.col("balance").isNull()).alias("unvalued_count"),
            *(
                money_sum(ledgers.converted_balance(rate)).alias(name)
                for name, rate in scenarios.items()
            ),
        )
        .select("account", F.inline(F.array(*map(build_scenario_struct, scenarios))))
    )


def find_duplicate_bills(ap_invoices: DataFrame, max_days_apart: int = 7) -> DataFrame:
    """Find bills that match an earlier bill on supplier, currency and total, due at most ``max_days_apart`` apart.

    Avoids a pairwise self-join, since a recurring charge may have millions of copies. Instead, each due date
    gets one group of the matching bills due near it, ordered by id. A bill's zero-based position in the group
    for its own due date is its number of earlier matches.
    """
    match_keys = ["account", "currency", "total"]
    bills = (
        ap_invoices.filter(F.col("doc_type") == ledgers.INVOICE)
        .dropna(subset=["account", "total", "due_date"])
        .select("bill_id", *match_keys, "status", F.unix_date("due_date").alias("day"))
    )
    due_date_window = (
        Window.partitionBy(*match_keys)
        .orderBy("day")
        .rangeBetween(-max_days_apart, max_days_apart)
    )
    candidate_days = materialize(
        bills.groupBy(*match_keys, "day")
        .agg(F.count("*").alias("bills"), F.min("bill_id").alias("first_bill_id"))
        .withColumns(
            {
                "bills": F.sum("bills").over(due_date_window),
                "first_bill_id": F.min("first_bill_id").over(due_date_window),
                "days_nearby": F.collect_list("day").over(due_date_window),
            }
        )
        .filter(F.col("bills") > 1)
    )
    candidates = salted_lookup(
        bills, candidate_days, [*match_keys, "day"], "inner", nulls_match=True
    )
    exploded_candidates = candidates.withColumn(
        "list_day", F.explode("days_nearby")
    ).drop("days_nearby", "bills")
    return (
        running_totals(
            exploded_candidates,
            ["bill_id"],
            {"matches": F.lit(1)},
            [*match_keys, "list_day"],
        )
        .filter((F.col("day") == F.col("list_day")) & (F.col("matches_before") > 0))
        .select(
            "bill_id",
            "account",
            "total",
            "status",
            "first_bill_id",
            F.col("matches_before").alias("match_count"),
        )
    )
