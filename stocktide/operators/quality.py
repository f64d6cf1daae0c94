"""Data quality checks for source rows that would be silently dropped from the reports or distort them."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass
from datetime import date
from functools import partial

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions import parsing
from stocktide.functions.dates import start_of_day, trunc_month
from stocktide.functions.numeric import clamp_non_negative, or_zero, sum_where
from stocktide.functions.periods import ONE_DAY, Period
from stocktide.operators import history, ledgers, sales, stock
from stocktide.operators.history import SERIES_KEYS
from stocktide.operators.sales import PRODUCT_WAREHOUSE_KEYS
from stocktide.session import run_concurrently
from stocktide.settings import Settings
from stocktide.sinks import materialize
from stocktide.skew import latest, salted_lookup
from stocktide.sources import crm
from stocktide.sources.sites import Site, matches_any_site

AUDITED_TABLES = (
    "products",
    "invoice_lines",
    "sales_history",
    "ap_invoices",
    "ar_invoices",
    "po_lines",
)


@dataclass(frozen=True)
class Audit:
    """Data quality rules for one table. Each rule is a predicate on ``checked`` that is true for failing rows."""

    table: str
    source: DataFrame
    checked: DataFrame
    rules: Mapping[str, Column]

    def failures(self) -> DataFrame:
        """Return one row per rule violation, with the offending ``record`` as JSON."""
        violated_rules = F.array(
            *(F.when(condition, rule) for rule, condition in self.rules.items())
        )
        return (
            self.checked.withColumn("rule", F.explode(violated_rules))
            .filter(F.col("rule").isNotNull())
            .select(
                F.lit(self.table).alias("table"),
                "rule",
                F.to_json(F.struct(*self.source.columns)).alias("record"),
            )
        )

    def coverage(self) -> DataFrame:
        """Return one row per rule, with the number of ``checked_rows``."""
        row_count_df = self.source.agg(F.count("*").alias("checked_rows"))
        return row_count_df.select(
            F.explode(F.lit(list(self.rules))).alias("rule"), "checked_rows"
        )


def _flag_rows_by_key(rows: DataFrame, offending_keys: DataFrame) -> DataFrame:
    """Add ``flagged``: true if the row matches one of the distinct ``offending_keys``, otherwise null.

    The keys are materialized first. There are usually few enough to avoid shuffling ``rows``.
    """
    return salted_lookup(
        rows,
        materialize(offending_keys).withColumn("flagged", F.lit(True)),
        offending_keys.columns,
    )


def _find_unmatched_keys(rows: DataFrame, products: DataFrame, *keys: str) -> DataFrame:
    return (
        rows.select(*keys)
        .distinct()
        .join(products.select(*keys).distinct(), list(keys), "anti")
    )


def build_source_audits(
    tables: Mapping[str, DataFrame], sites: Sequence[Site], settings: Settings
) -> list[Audit]:
    """Build an ``Audit`` for each table in ``AUDITED_TABLES``."""
    products = tables["products"]
    lines = tables["invoice_lines"]
    sales_history = tables["sales_history"]
    duplicate_codes = (
        products.groupBy("product_code")
        .count()
        .filter(F.col("count") > 1)
        .drop("count")
    )
    flag_tasks = {
        "products": partial(_flag_rows_by_key, products, duplicate_codes),
        "invoice_lines": partial(
            _flag_rows_by_key,
            lines,
            _find_unmatched_keys(lines, products, "product_id"),
        ),
        "sales_history": partial(
            _flag_rows_by_key,
            sales_history,
            _find_unmatched_keys(sales_history, products, *SERIES_KEYS),
        ),
    }
    checked_tables = {
        **tables,
        **dict(
            zip(
                flag_tasks,
                run_concurrently(products.sparkSession, *flag_tasks.values()),
            )
        ),
    }
    is_flagged = F.col("flagged")
    rules = {
        "products": {
            "code_missing": F.isnull("product_code"),
            "code_shared": is_flagged,
        },
        "invoice_lines": {
            "product_unknown": F.isnull("product_id") | is_flagged,
            "site_unknown": ~(
                matches_any_site(sites) | history.is_direct_shipment(settings)
            ).eqNullSafe(True),
            "line_incomplete": F.isnull("delivery_date") | F.isnull("cases_sold"),
        },
        "sales_history": {
            "history_incomplete": ~history.is_complete(sales_history),
            "date_unreadable": F.isnotnull("delivery_date")
            & parsing.export_date("delivery_date").isNull(),
            "family_unknown": is_flagged,
        },
        "ap_invoices": {
            "rate_unusable": ~ledgers.is_home_currency(settings)
            & (or_zero("doc_rate") == 0)
        },
        "ar_invoices": {
            "due_date_missing": (F.col("status") == ledgers.OPEN) & F.isnull("due_date")
        },
        "po_lines": {
            "terms_missing": F.isnull("terms")
            | (F.col("terms") == settings.terms_placeholder)
        },
    }
    return [
        Audit(name, tables[name], checked_tables[name], rules[name])
        for name in AUDITED_TABLES
    ]


def audit_responses(responses: DataFrame) -> DataFrame:
    """Return each CRM response's status, returned and missing record counts, and any earlier response it duplicates."""
    record_count = F.when(F.col("fault").isNull(), F.size("records").cast("bigint"))
    missing_count = F.col("total_size") - record_count
    status = (
        F.when(~F.col("done") | (missing_count > 0), "capped")
        .when(record_count == 0, "empty")
        .otherwise("complete")
    )
    # Response bodies are large, so they are read once and compared by SHA-256 digest.
    audited = materialize(
        crm.parse_responses(responses).select(
            "response_id",
            "object_name",
            F.coalesce("fault", status).alias("status"),
            record_count.alias("record_count"),
            F.when(
                missing_count.isNotNull(), clamp_non_negative(F.ceil(missing_count))
            ).alias("missing_records"),
            F.sha2("body", 256).alias("digest"),
        )
    )
    first_responses = audited.groupBy("object_name", "digest").agg(
        F.min("response_id").alias("first_id")
    )
    return (
        salted_lookup(audited, first_responses, ["object_name", "digest"])
        .withColumn("repeat_of", F.nullif("first_id", "response_id"))
        .drop("digest", "first_id")
    )


def reconcile_history_with_invoices(
    past_sales: DataFrame,
    lines: DataFrame,
    products: DataFrame,
    period: Period,
    settings: Settings,
    *,
    tolerance: float = 0.005,
) -> DataFrame:
    """Return mismatches between the exported history and the invoice lines by family, size and month."""
    month = trunc_month("delivery_date").alias("month")
    exported_sales = past_sales.filter(period.holds("delivery_date")).select(
        *SERIES_KEYS, month, F.col("cases_sold").alias("history_cases")
    )
    invoiced_sales = (
        lines.filter(period.holds("delivery_date") & F.isnotnull("cases_sold"))
        .filter(~history.is_direct_shipment(settings).eqNullSafe(True))
        .groupBy("product_id", month)
        .agg(F.sum("cases_sold").alias("crm_cases"))
        .join(products.select("product_id", *SERIES_KEYS).dropna(), "product_id")
        .drop("product_id")
    )
    finding = (
        F.when(F.isnull("crm_cases"), "history_only")
        .when(F.isnull("history_cases"), "crm_only")
        .when(F.abs("difference") > tolerance, "differs")
    )
    return (
        exported_sales.unionByName(invoiced_sales, allowMissingColumns=True)
        .groupBy(*SERIES_KEYS, "month")
        .agg(
            F.sum("history_cases").alias("history_cases"),
            F.sum("crm_cases").alias("crm_cases"),
        )
        .withColumn("difference", or_zero("history_cases") - or_zero("crm_cases"))
        .withColumn("finding", finding)
        .filter(F.col("finding").isNotNull())
    )


def find_duplicate_lines(lines: DataFrame) -> DataFrame:
    """Find sales lines that are identical except for ``line_id``, with the extra cases the duplicates add."""
    dedup_columns = [name for name in lines.columns if name != "line_id"]
    return (
        sales.filter_positive_sales(lines)
        .groupBy(*dedup_columns)
        .agg(F.min("line_id").alias("first_line_id"), F.count("*").alias("line_count"))
        .filter(F.col("line_count") > 1)
        .withColumn("extra_cases", (F.col("line_count") - 1) * F.col("cases_sold"))
        .select(
            "first_line_id",
            "invoice_id",
            *PRODUCT_WAREHOUSE_KEYS,
            "delivery_date",
            "line_count",
            "extra_cases",
        )
    )


def find_unmarked_samples(
    lines: DataFrame,
    ar_invoices: DataFrame,
    products: DataFrame,
    period: Period,
    settings: Settings,
) -> DataFrame:
    """Find product codes whose sales in ``period`` include cases invoiced to sample accounts."""
    sample_invoices = ar_invoices.filter(ledgers.is_sample_account(settings)).select(
        "invoice_id", F.lit(True).alias("free")
    )
    flagged_sales = salted_lookup(
        sales.filter_sales_in_period(lines, period),
        materialize(sample_invoices),
        ["invoice_id"],
    )
    aggregations = {
        "cases": F.sum("cases_sold"),
        "sample_cases": sum_where(F.col("free"), "cases_sold"),
    }
    return (
        sales.aggregate_by_code(flagged_sales, products, [], aggregations)
        .filter(F.col("sample_cases") > 0)
        .withColumn("sample_share", F.col("sample_cases") / F.col("cases"))
    )


def reconcile_stock_with_feed(
    products: DataFrame, updates: DataFrame, sites: Sequence[Site], as_of: date
) -> DataFrame:
    """Return on-hand stock mismatches between product records and the latest feed readings through ``as_of``.

    Missing values are treated as 0.
    """
    recorded_stock = stock.explode_by_site(products, sites).select(
        *PRODUCT_WAREHOUSE_KEYS, F.col("on_hand").alias("stated")
    )
    eligible_updates = updates.filter(
        matches_any_site(sites)
        & F.isnotnull("on_hand")
        & (F.col("changed_at") < start_of_day(as_of + ONE_DAY))
    )
    latest_readings = latest(
        eligible_updates, PRODUCT_WAREHOUSE_KEYS, ["changed_at", "update_id"]
    ).select(
        *PRODUCT_WAREHOUSE_KEYS,
        F.col("on_hand").alias("last_reading"),
        F.col("changed_at").alias("read_at"),
    )
    return (
        recorded_stock.join(latest_readings, list(PRODUCT_WAREHOUSE_KEYS), "full")
        .withColumn("difference", or_zero("stated") - or_zero("last_reading"))
        .filter(F.col("difference") != 0)
    )
