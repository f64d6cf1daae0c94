"""Stock levels from the product table, which has one wide row per product and a group of columns per site."""

from collections.abc import Sequence
from functools import reduce
from operator import add

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.numeric import exact, or_zero
from stocktide.operators.sales import PRODUCT_WAREHOUSE_KEYS
from stocktide.skew import latest
from stocktide.sources.schemas import STOCK_MEASURES
from stocktide.sources.sites import COMPANY, Site, matches_any_site, build_site_array

COMPANY_PREFIX = "total"
TOTALLED_MEASURES = ("on_hand", "committed", "inv_value")


def filter_active_products(products: DataFrame) -> DataFrame:
    """Return the products that are still active."""
    return products.filter("is_active")


def get_stock_column_name(site: Site, measure: str) -> str:
    """Return the product column name for a site's measure. The column may not exist."""
    return f"{COMPANY_PREFIX if site.is_company else site.label.lower()}_{measure}"


def find_unlisted_sites(products: DataFrame, sites: Sequence[Site]) -> list[Site]:
    """Return sites that still have columns in the product table but are missing from ``sites``."""
    listed_columns = {
        get_stock_column_name(site, "on_hand") for site in (COMPANY, *sites)
    }
    unlisted_columns = [
        name
        for name in products.columns
        if name.endswith("_on_hand") and name not in listed_columns
    ]
    return [
        Site(name.removesuffix("_on_hand").upper(), warehouse="", receives_drops=False)
        for name in unlisted_columns
    ]


def stated(site: Site, measure: str, columns: Sequence[str]) -> Column:
    """Return the product column for a site's measure, or a null literal if it is not in ``columns``."""
    name = get_stock_column_name(site, measure)
    return F.col(name) if name in columns else F.lit(None).cast("double")


def _build_stock_struct(site: Site, columns: Sequence[str]) -> Column:
    measures = {measure: stated(site, measure, columns) for measure in STOCK_MEASURES}
    if site.is_company:
        measures["available"] = measures["on_hand"] - measures["committed"]
    return F.struct(
        F.lit(site.label).alias("report"),
        F.lit(site.warehouse).cast("string").alias("warehouse"),
        F.lit(site.wh_no).cast("bigint").alias("wh_no"),
        F.lit(site.receives_drops).alias("receives_drops"),
        *(value.alias(measure) for measure, value in measures.items()),
    )


def _build_stock_array(products: DataFrame, sites: Sequence[Site]) -> Column:
    columns = products.columns
    return build_site_array(sites, lambda site: _build_stock_struct(site, columns))


def explode_by_site(products: DataFrame, sites: Sequence[Site]) -> DataFrame:
    """Explode each product into one row per site, adding ``report`` (the site label), site attributes and stock.

    Measures are copied as is; company totals are never summed from the sites. The only derived measure
    is the company's ``available``, which is on hand minus committed. No join or shuffle is involved.
    """
    return products.select("*", F.inline(_build_stock_array(products, sites)))


def positions(products: DataFrame, sites: Sequence[Site]) -> DataFrame:
    """Return stock report rows for active products: all company rows, and site rows with stock on hand or on order."""
    is_reportable = (
        F.col("warehouse").isNull() | (F.col("on_hand") > 0) | (F.col("on_order") > 0)
    )
    return explode_by_site(filter_active_products(products), sites).filter(
        is_reportable
    )


def apply_latest_readings(
    products: DataFrame,
    extracted_products: DataFrame,
    updates: DataFrame,
    sites: Sequence[Site],
) -> DataFrame:
    """Update each site's columns from its latest reading in ``updates`` and apply the deltas to the company totals.

    A total on hand reported by the CRM since the extract may already include some of those deltas, so the
    total in ``extracted_products`` is used as the baseline.
    """
    columns = products.columns
    reading_aggs = []
    site_updates = {}
    for site_index, site in enumerate(sites):
        reading_aggs.append(
            F.max(
                F.when(matches_any_site([site]), F.struct("on_hand", "committed"))
            ).alias(f"read_{site_index}")
        )
        on_hand = F.col(f"read_{site_index}.on_hand")
        committed = F.col(f"read_{site_index}.committed")
        measures = {
            "on_hand": on_hand,
            "committed": committed,
            "available": on_hand
            - or_zero(F.coalesce(committed, stated(site, "committed", columns))),
            "inv_value": on_hand * stated(site, "item_cost", columns),
        }
        values_by_column = {
            get_stock_column_name(site, measure): value
            for measure, value in measures.items()
        }
        site_updates.update(
            {
                name: F.coalesce(value, name)
                for name, value in values_by_column.items()
                if name in columns
            }
        )

    total_updates = {}
    for measure in TOTALLED_MEASURES:
        delta = sum(
            or_zero(value) - or_zero(name)
            for name, value in site_updates.items()
            if name.endswith(measure)
        )
        total_column = get_stock_column_name(COMPANY, measure)
        total_updates[total_column] = F.coalesce(
            F.col("extracted" if measure == "on_hand" else total_column) + delta,
            total_column,
        )
    latest_readings = latest(
        updates.filter(matches_any_site(sites) & F.isnotnull("on_hand")),
        PRODUCT_WAREHOUSE_KEYS,
        ["changed_at", "update_id"],
    )
    extracted_totals = extracted_products.select(
        "product_id", F.col("total_on_hand").alias("extracted")
    )
    latest_readings = latest_readings.join(extracted_totals, "product_id", "left")
    readings_by_product = latest_readings.groupBy("product_id").agg(
        F.max("extracted").alias("extracted"), *reading_aggs
    )
    return (
        products.join(readings_by_product, "product_id", "left")
        .withColumns({**site_updates, **total_updates})
        .select(*columns)
    )


def find_total_mismatches(products: DataFrame) -> DataFrame:
    """Return each product and measure whose company total differs from the sum of its sites, to two decimals."""

    def build_comparison(measure: str) -> Column:
        total_column = f"{COMPANY_PREFIX}_{measure}"
        site_columns = [
            name
            for name in products.columns
            if name.endswith(f"_{measure}") and name != total_column
        ]
        site_sum = reduce(add, map(or_zero, site_columns))
        return F.struct(
            F.lit(measure).alias("measure"),
            F.col(total_column).alias("stated"),
            F.round(site_sum, 2).alias("site_sum"),
            F.round(or_zero(total_column) - site_sum, 2).alias("difference"),
        )

    comparisons = products.select(
        "product_id", F.inline(F.array(*map(build_comparison, TOTALLED_MEASURES)))
    )
    return comparisons.filter(F.col("difference") != 0)


def roll_up_stock_value(products: DataFrame, sites: Sequence[Site]) -> DataFrame:
    """Aggregate stock on hand and its value over a site and country cube. ``grain`` labels each grouping set."""
    in_stock_sites = F.filter(
        _build_stock_array(products, sites), lambda stock: stock["on_hand"] > 0
    )
    holdings = products.select(
        "country", F.posexplode(in_stock_sites).alias("holding_no", "stock")
    ).select("country", "holding_no", F.col("stock.report").alias("label"), "stock.*")
    grain = F.get(
        F.lit(["site_country", "site", "country", "all"]), F.grouping_id().cast("int")
    )
    # Across sites, count only each product's first holding to avoid the shuffle of a distinct count.
    product_count = F.when(F.grouping("label") == 0, F.count("*")).otherwise(
        F.count_if(F.col("holding_no") == 0)
    )
    return (
        holdings.cube("label", "country")
        .agg(
            grain.alias("grain"),
            product_count.alias("product_count"),
            *(
                or_zero(F.sum(exact(name))).cast("double").alias(name)
                for name in TOTALLED_MEASURES
            ),
        )
        .select("grain", "label", "country", "product_count", *TOTALLED_MEASURES)
    )
