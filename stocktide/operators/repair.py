"""Repair sales history rows that the reports would drop or misclassify, using invoice and product data."""

from functools import reduce
from operator import and_, or_

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.parsing import evaluate_once, export_date
from stocktide.sinks import materialize
from stocktide.skew import salted_lookup
from stocktide.sources.schemas import SALES_HISTORY

# Columns that should have the same value on every row of an invoice.
_INVOICE_LEVEL_COLUMNS = ("account", "warehouse", "delivery_date")


def repaired(raw_history: DataFrame, products: DataFrame) -> DataFrame:
    """Return all rows, repaired where possible, with a ``status``: intact, repaired, or incomplete if nulls remain.

    Codes are trimmed and upper-cased. Where the match is unambiguous, family names are normalized to the
    product list's spelling, a missing size is imputed from the family, and a missing account, warehouse
    or date is imputed from the invoice.
    """
    row_struct = F.struct(*SALES_HISTORY)
    normalized = (
        raw_history.select(*SALES_HISTORY)
        .withColumn("delivery_date", evaluate_once(export_date("delivery_date")))
        .withColumn("as_read", row_struct)
        .withColumns({name: F.upper(F.trim(name)) for name in ("warehouse", "sample")})
    )
    is_complete = reduce(and_, map(F.isnotnull, SALES_HISTORY))
    status = (
        F.when(~is_complete, "incomplete")
        .when(row_struct == F.col("as_read"), "intact")
        .otherwise("repaired")
    )
    imputed = _impute_from_products(
        _impute_from_invoices(normalized),
        raw_history.select("product_family"),
        products,
    )
    return imputed.select(*SALES_HISTORY, status.alias("status"))


def _unique_value_or_null(column_name: str) -> Column:
    """Aggregate a column to its only distinct non-null value, or null if there isn't exactly one."""
    return F.when(F.min(column_name) == F.max(column_name), F.min(column_name))


def _impute_from_invoices(sales_history: DataFrame) -> DataFrame:
    """Fill null invoice-level columns from other rows of the invoice. Only the few rows with nulls are joined."""
    has_nulls = reduce(or_, map(F.isnull, _INVOICE_LEVEL_COLUMNS))
    unique_values = F.struct(
        *(_unique_value_or_null(name).alias(name) for name in _INVOICE_LEVEL_COLUMNS)
    ).alias("invoice")
    distinct_headers = (
        sales_history.filter(F.isnotnull("invoice_id"))
        .select("invoice_id", *_INVOICE_LEVEL_COLUMNS)
        .distinct()
    )
    invoices = distinct_headers.groupBy("invoice_id").agg(
        unique_values, F.max(has_nulls).alias("has_gap")
    )
    imputed = salted_lookup(
        sales_history.filter(has_nulls),
        materialize(invoices.filter("has_gap")),
        ["invoice_id"],
    )
    imputed = imputed.withColumns(
        {name: F.coalesce(name, f"invoice.{name}") for name in _INVOICE_LEVEL_COLUMNS}
    )
    return sales_history.filter(~has_nulls).unionByName(
        imputed.select(*sales_history.columns)
    )


def _impute_from_products(
    sales_history: DataFrame, families: DataFrame, products: DataFrame
) -> DataFrame:
    """Normalize family names and fill null sizes, using a lookup with one row per distinct spelling in ``families``."""
    normalized_family = F.lower(F.trim("product_family")).alias("folded")
    canonical_spellings = products.groupBy(normalized_family).agg(
        _unique_value_or_null("product_family").alias("spelling")
    )
    family_sizes = products.groupBy(F.col("product_family").alias("family")).agg(
        _unique_value_or_null("size").alias("only_size")
    )
    family_lookup = (
        families.distinct()
        .select("product_family", normalized_family)
        .join(canonical_spellings, "folded", "left")
        .select(
            "product_family", F.coalesce("spelling", "product_family").alias("family")
        )
        .join(family_sizes, "family", "left")
    )
    joined = salted_lookup(
        sales_history, materialize(family_lookup), ["product_family"], origin=families
    )
    return joined.withColumns(
        {"product_family": F.col("family"), "size": F.coalesce("size", "only_size")}
    )
