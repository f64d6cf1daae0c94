"""Relationship analysis: duplicate product records, linked suppliers and co-purchased product families."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.operators import sales
from stocktide.sinks import materialize
from stocktide.skew import connected_components, frequent_pairs, salted_lookup


def resolve_product_identities(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Group product records into connected components linked by a shared code or name.

    A product's names are its description and its invoiced item names, ignoring case and surrounding spaces.
    """
    product_ids = products.select("product_id")
    invoiced_names = (
        lines.select("product_id", "item_name")
        .distinct()
        .join(product_ids, "product_id", "semi")
    )
    names = products.select(
        "product_id", F.col("description").alias("item_name")
    ).unionByName(invoiced_names)
    name_keys = names.select(
        "product_id",
        F.lit("name").alias("kind"),
        F.lower(F.trim("item_name")).alias("text"),
    )
    code_keys = products.select(
        "product_id", F.lit("code").alias("kind"), F.col("product_code").alias("text")
    )
    edges = materialize(
        name_keys.unionByName(code_keys)
        .filter(F.col("text") != "")
        .select("product_id", F.concat_ws(":", "kind", "text").alias("mark"))
    )

    non_root_members = connected_components(
        edges, "product_id", "mark"
    ).withColumnRenamed("component", "group_id")
    group_sizes = non_root_members.groupBy("group_id").agg(
        (F.count("*") + 1).alias("group_size")
    )
    grouped = product_ids.join(non_root_members, "product_id", "left").withColumn(
        "group_id", F.coalesce("group_id", "product_id")
    )
    return salted_lookup(grouped, group_sizes, ["group_id"]).fillna(1, ["group_size"])


def group_linked_suppliers(po_lines: DataFrame) -> DataFrame:
    """Group suppliers into connected components linked by a shared product family."""
    edges = materialize(
        po_lines.filter(F.col("total") > 0)
        .select("account", "product_family")
        .dropna()
        .distinct()
    )
    # Assign each family to its lowest supplier account so that group totals count it only once.
    family_assignments = (
        edges.groupBy("product_family")
        .agg(F.min("account").alias("account"), F.count("*").alias("suppliers"))
        .select("account", "suppliers")
    )
    accounts = materialize(
        edges.select("account")
        .unionByName(family_assignments, allowMissingColumns=True)
        .groupBy("account")
        .agg(
            F.count("suppliers").alias("families"),
            F.count_if(F.col("suppliers") == 1).alias("sole_families"),
        )
        .join(
            connected_components(edges, "account", "product_family"), "account", "left"
        )
        .withColumn("group_account", F.coalesce("component", "account"))
    )
    group_totals = accounts.groupBy("group_account").agg(
        F.count("*").alias("group_suppliers"), F.sum("families").alias("group_families")
    )
    return salted_lookup(accounts, group_totals, ["group_account"]).select(
        "account", "group_account", "group_suppliers", "group_families", "sole_families"
    )


def find_co_purchased_pairs(past_sales: DataFrame, min_invoices: int = 10) -> DataFrame:
    """Return family pairs that co-occur on at least ``min_invoices`` invoices, with their lift."""
    basket_items = materialize(
        sales.filter_positive_sales(past_sales)
        .select("invoice_id", "product_family")
        .toDF("basket", "item")
    )
    lift_denominator = F.col("baskets_a").cast("double") * F.col("baskets_b")
    lift = F.col("baskets").cast("double") * F.col("all_baskets") / lift_denominator
    pairs = (
        frequent_pairs(basket_items, min_invoices)
        .withColumn("lift", lift)
        .drop("all_baskets")
    )
    return pairs.toDF(
        "family_a", "family_b", "invoices_both", "invoices_a", "invoices_b", "lift"
    )
