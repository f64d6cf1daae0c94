"""Exact co-occurrence counts of frequent item pairs, robust to skewed basket sizes.

Pair generation is quadratic in basket size, so one basket containing the whole catalogue would dominate
the job. Three steps avoid that while keeping the counts exact:

* Items in fewer than ``min_baskets`` baskets cannot be part of a frequent pair and are pruned.
* Each item is withheld from pair generation in up to ``min_baskets - 1`` large baskets, largest first. A
  frequent pair is still generated from its smallest shared basket, where neither item can be withheld.
  The withheld baskets are then checked for each candidate pair. This is the prefix filter of Chaudhuri et al.,
  "A Primitive Operator for Similarity Joins in Data Cleaning" (2006).
* The remaining items of a large basket are split into tiles, so no task or row holds the entire basket.

Baskets are much smaller than the pairs they generate, so input size on disk does not predict the memory
needed for aggregation. The number of tasks is therefore derived from the number of pairs.
"""

from functools import partial
from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from stocktide.session import run_concurrently
from stocktide.sinks.workspace import materialize
from stocktide.skew.joins import broadcast_if_small, lookup, salted_lookup

TILE_SIZE = 128
PAIRS_PER_TASK = 1_000_000
_PAIR = ("a", "b")


def frequent_pairs(
    basket_items: DataFrame, min_baskets: int, tile_size: int = TILE_SIZE
) -> DataFrame:
    """Return the pairs ``item_a < item_b`` that co-occur in at least ``min_baskets`` baskets.

    Each row includes the number of baskets containing both items (``baskets``), the number containing
    each item (``baskets_a``, ``baskets_b``) and the total number of baskets (``all_baskets``).

    ``basket_items`` must have non-null ``basket`` and ``item`` columns, may contain duplicates, and is scanned
    several times. Baskets with more than ``tile_size`` rows are treated as large; this doesn't affect the result.
    """
    basket_sizes = basket_items.groupBy("basket").agg(F.count("*").alias("length"))
    frequent_items = (
        basket_items.groupBy("item").count().filter(F.col("count") >= min_baskets)
    )
    # Pairs far outnumber items, so encode items as numeric IDs and decode them only at the end.
    item_ids, large_baskets = run_concurrently(
        basket_items.sparkSession,
        partial(
            materialize,
            frequent_items.select(
                "item", F.monotonically_increasing_id().alias("number")
            ),
        ),
        partial(materialize, basket_sizes.filter(F.col("length") > tile_size)),
    )
    large_baskets = broadcast_if_small(large_baskets)
    encoded_items = salted_lookup(basket_items, item_ids, ["item"]).drop("item")
    small_basket_items = lookup(encoded_items, large_baskets, ["basket"], "anti")
    small_baskets = materialize(
        small_basket_items.groupBy("basket").agg(
            F.collect_set("number").alias("numbers")
        )
    )
    occurrences = small_baskets.select(F.explode("numbers").alias("number"))

    if large_basket_count := large_baskets.count():
        large_basket_items = materialize(
            lookup(
                encoded_items.dropna(), large_baskets, ["basket"], "inner"
            ).distinct()
        )
        counts = _count_pairs_with_large_baskets(
            small_baskets, large_basket_items, min_baskets, tile_size
        )
        occurrences = occurrences.unionByName(large_basket_items.select("number"))
    else:
        counts = _count_pairs_in_slices(
            small_baskets, _count_total_pairs(small_baskets, F.size("numbers"))
        )
    pairs = _decode_item_pairs(
        counts.filter(F.col("baskets") >= min_baskets),
        occurrences.groupBy("number").count(),
        item_ids,
    )
    return pairs.withColumn(
        "all_baskets", F.lit(small_baskets.count() + large_basket_count).cast("bigint")
    )


def _count_total_pairs(baskets: DataFrame, basket_size: Column) -> float:
    return baskets.agg(F.sum(basket_size / 2 * (basket_size - 1))).first()[0] or 0


def _count_pairs_in_slices(tiles: DataFrame, total_pairs: float) -> DataFrame:
    """Count pairs between each row's ``numbers`` and ``other_numbers``, or within ``numbers`` if that is absent.

    Each slice is pre-aggregated, so even a pair that occurs in every basket shuffles only one row per
    slice to the final aggregation.
    """
    num_slices = max(
        ceil(total_pairs / PAIRS_PER_TASK),
        tiles.sparkSession.sparkContext.defaultParallelism,
    )
    key_columns = tiles.drop("numbers", "other_numbers").columns
    sliced = tiles.withColumn(
        "slice", F.pmod(F.hash(*key_columns), F.lit(num_slices))
    ).drop(*key_columns)
    partial_counts = _count(
        _generate_ordered_pairs(sliced.repartitionById(num_slices, "slice"))
    )
    return (
        partial_counts.repartition(num_slices, *_PAIR)
        .groupBy(*_PAIR)
        .agg(F.sum("baskets").alias("baskets"))
    )


def _count(pairs: DataFrame) -> DataFrame:
    return (
        pairs.groupBy("slice", *_PAIR).agg(F.count("*").alias("baskets")).drop("slice")
    )


def _generate_ordered_pairs(tiles: DataFrame) -> DataFrame:
    right_items = (
        F.coalesce("other_numbers", "numbers")
        if "other_numbers" in tiles.columns
        else "numbers"
    )
    pairs = tiles.withColumn("a", F.explode("numbers")).select(
        "slice", "a", F.explode(right_items).alias("b")
    )
    return pairs.filter(F.col("a") < F.col("b"))


def _join_item_attributes(
    pairs: DataFrame, attributes: DataFrame, name: str
) -> DataFrame:
    """Join each item's attribute as ``<name>_a`` and ``<name>_b``. Salted, as one item may be in most pairs."""
    pairs = materialized = materialize(pairs)
    for side in _PAIR:
        pairs = salted_lookup(
            pairs,
            attributes.toDF(side, f"{name}_{side}"),
            [side],
            origin=materialized.select(side),
        )
    return pairs


def _decode_item_pairs(
    counts: DataFrame, reach: DataFrame, item_ids: DataFrame
) -> DataFrame:
    items = item_ids.join(reach, "number").select("number", F.struct("item", "count"))
    first = F.least("about_a", "about_b")
    second = F.greatest("about_a", "about_b")
    return _join_item_attributes(counts, items, "about").select(
        first["item"].alias("item_a"),
        second["item"].alias("item_b"),
        "baskets",
        first["count"].alias("baskets_a"),
        second["count"].alias("baskets_b"),
    )


def _count_pairs_with_large_baskets(
    small_baskets: DataFrame,
    large_basket_items: DataFrame,
    min_baskets: int,
    tile_size: int,
) -> DataFrame:
    largest_first = Window.partitionBy("number").orderBy(F.desc("length"), "basket")
    ranked = large_basket_items.withColumn("rank", F.row_number().over(largest_first))
    withheld = materialize(
        ranked.filter(F.col("rank") < min_baskets).select("basket", "number")
    )
    remaining = large_basket_items.join(withheld, ["basket", "number"], "anti")
    tiles = small_baskets.unionByName(
        _build_tile_pairs(remaining, tile_size), allowMissingColumns=True
    )
    total_pairs = _count_total_pairs(
        small_baskets, F.size("numbers")
    ) + _count_total_pairs(remaining.groupBy("basket").count(), F.col("count"))
    return _add_withheld_counts(
        _count_pairs_in_slices(tiles, total_pairs),
        withheld,
        large_basket_items,
        min_baskets,
    )


def _build_tile_pairs(basket_items: DataFrame, tile_size: int) -> DataFrame:
    """Hash each basket into tiles of about ``tile_size`` items and self-join, with one join key per tile pair."""
    tile_counts = basket_items.groupBy("basket").agg(
        F.ceil(F.count("*") / tile_size).alias("tiles")
    )
    tiles = (
        salted_lookup(basket_items, tile_counts, ["basket"])
        .groupBy("basket", "tiles", F.pmod(F.xxhash64("number"), "tiles").alias("tile"))
        .agg(F.collect_list("number").alias("numbers"))
        .select(
            "basket",
            "tile",
            F.explode(F.sequence(F.lit(0), F.col("tiles") - 1)).alias("other"),
            "numbers",
        )
    )
    right_tiles = tiles.toDF("basket", "other", "tile", "other_numbers")
    return tiles.join(right_tiles, ["basket", "tile", "other"])


def _add_withheld_counts(
    counts: DataFrame,
    withheld: DataFrame,
    large_basket_items: DataFrame,
    min_baskets: int,
) -> DataFrame:
    """Add the baskets that contain both items but were withheld by the prefix filter to the pair counts."""
    withheld_by_item = withheld.groupBy("number").agg(
        F.collect_list("basket").alias("withheld")
    )
    counts = _join_item_attributes(counts, withheld_by_item, "withheld")
    unchecked_baskets = F.array_union(
        *(F.coalesce(f"withheld_{side}", F.array()) for side in _PAIR)
    )
    candidates = counts.select(*_PAIR, "baskets", unchecked_baskets.alias("unchecked"))
    candidates = materialize(
        candidates.filter(F.col("baskets") + F.size("unchecked") >= min_baskets)
    )

    shared_baskets = candidates.select(*_PAIR, F.explode("unchecked").alias("basket"))
    for side in _PAIR:
        shared_baskets = shared_baskets.join(
            large_basket_items.select("basket", F.col("number").alias(side)),
            ["basket", side],
            "semi",
        )
    increments = shared_baskets.select(*_PAIR, F.lit(1).alias("baskets"))
    return (
        candidates.drop("unchecked")
        .unionByName(increments)
        .groupBy(*_PAIR)
        .agg(F.sum("baskets").alias("baskets"))
    )
