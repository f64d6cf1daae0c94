"""Payment terms for each product family, derived from purchase orders."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.operators.ledgers import CLOSED
from stocktide.settings import Settings
from stocktide.skew import salted_lookup, with_previous
from stocktide.sources.sites import COMPANY


def filter_eligible_lines(po_lines: DataFrame, settings: Settings) -> DataFrame:
    """Return open order lines for active, stocked products. A null warehouse, status or terms does not exclude a line."""
    return po_lines.filter(
        F.col("active_product")
        & (F.col("total") > 0)
        & ~F.col("warehouse").eqNullSafe(settings.direct_order_warehouse)
        & ~F.col("status").eqNullSafe(CLOSED)
        & ~F.col("terms").eqNullSafe(settings.terms_placeholder)
    )


def distinct_terms(po_lines: DataFrame, settings: Settings) -> DataFrame:
    """Return the distinct family and terms pairs in use. Strings are compared exactly, and nulls are kept."""
    return (
        filter_eligible_lines(po_lines, settings)
        .select("product_family", "terms")
        .distinct()
    )


def latest_terms(po_lines: DataFrame, settings: Settings) -> DataFrame:
    """Return each family's terms from its highest-numbered order, along with its distinct terms count.

    Ties are broken by terms in ascending order. Null order numbers and null terms sort last.
    """
    po_number = F.col("po_number")
    sort_key = F.struct(
        po_number.isNull(), F.bitwise_not(po_number), F.isnull("terms"), "terms"
    )
    return (
        filter_eligible_lines(po_lines, settings)
        .groupBy("product_family", "terms")
        .agg(F.max(po_number).alias("po_number"))
        .groupBy("product_family")
        .agg(
            F.min_by(F.struct(po_number, "terms"), sort_key).alias("order"),
            F.count("*").alias("terms_count"),
        )
        .select("product_family", "order.*", "terms_count")
    )


def with_terms(
    positions: DataFrame, po_lines: DataFrame, products: DataFrame, settings: Settings
) -> DataFrame:
    """Add ``terms`` to the company-level positions of ``products`` using a null-safe join on family.

    With ``terms="all"``, a product gets one row for each of its family's terms.
    """
    get_terms = latest_terms if settings.terms == "latest" else distinct_terms
    terms = get_terms(po_lines, settings).select(
        F.lit(COMPANY.label).alias("report"), "product_family", "terms"
    )
    families = products.select("product_family")
    return salted_lookup(
        positions,
        terms,
        ["report", "product_family"],
        nulls_match=True,
        origin=families,
    )


def find_terms_changes(po_lines: DataFrame, settings: Settings) -> DataFrame:
    """Return orders whose terms differ from the previous order for the same supplier and family.

    Terms are trimmed and lowercased before comparison. An order with several terms uses the minimum value.
    """
    partition_keys = ["account", "product_family"]
    orders = (
        po_lines.filter(
            (F.col("total") > 0) & (F.col("terms") != settings.terms_placeholder)
        )
        .dropna(subset=[*partition_keys, "po_number"])
        .groupBy(*partition_keys, "po_number")
        .agg(F.min(F.lower(F.trim("terms"))).alias("terms"))
    )
    return (
        with_previous(orders, partition_keys, "po_number", ["po_number", "terms"])
        .filter(F.col("terms") != F.col("previous.terms"))
        .select(
            *orders.columns,
            F.col("previous.po_number").alias("previous_po_number"),
            F.col("previous.terms").alias("previous_terms"),
        )
    )
