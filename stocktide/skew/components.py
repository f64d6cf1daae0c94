"""Connected components by alternating large-star and small-star steps.

Follows Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). The edge count never
increases, and a path of n vertices converges in about log n iterations.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from stocktide.sinks.workspace import repeat_until
from stocktide.skew.joins import salted_lookup


def connected_components(df: DataFrame, vertex_col: str, link_col: str) -> DataFrame:
    """Group vertices that are connected, directly or transitively, by equal values of ``link_col``.

    Returns ``vertex_col`` and ``component``, the smallest vertex in its component. That root vertex has no
    row of its own, so isolated vertices are also omitted. ``df`` is read more than once.
    """
    # Connect vertices that share a value to the smallest of them, which needs only one edge each.
    min_vertices = df.groupBy(link_col).agg(F.min(vertex_col).alias("low"))
    edges = salted_lookup(df, min_vertices, [link_col], "inner").select(
        F.col(vertex_col).alias("high"), "low"
    )
    edges = repeat_until(
        edges.filter(F.col("high") != F.col("low")).distinct(),
        _contract_edges,
        _is_star_forest,
    )
    return edges.select(
        F.col("high").alias(vertex_col), F.col("low").alias("component")
    )


def _contract_edges(edges: DataFrame) -> DataFrame:
    """Run one iteration. Large-star leaves ``high`` unchanged, so small-star counts hot keys in the stored edges."""
    return _small_star(_large_star(edges), edges.select("high"))


def _find_min_neighbours(edges: DataFrame, key_alias: str) -> DataFrame:
    return edges.groupBy(F.col("high").alias(key_alias)).agg(
        F.min("low").alias("smallest")
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Replace each edge's ``low`` vertex with that vertex's smallest neighbour, if it has a smaller one."""
    joined_df = salted_lookup(edges, _find_min_neighbours(edges, "low"), ["low"])
    return joined_df.select("high", F.coalesce("smallest", "low").alias("low"))


def _small_star(edges: DataFrame, high_vertices: DataFrame) -> DataFrame:
    """Connect each vertex and its smaller neighbours to the smallest of them."""
    new_high = F.when(F.col("low") == F.col("smallest"), F.col("high")).otherwise(
        F.col("low")
    )
    joined_df = salted_lookup(
        edges,
        _find_min_neighbours(edges, "high"),
        ["high"],
        "inner",
        origin=high_vertices,
    )
    return joined_df.select(
        new_high.alias("high"), F.col("smallest").alias("low")
    ).distinct()


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every vertex with a smaller neighbour has degree 1."""
    endpoints = edges.select(
        F.posexplode(F.array("low", "high")).alias("points_down", "member")
    )
    degrees = endpoints.groupBy("member").agg(
        F.max("points_down").alias("points_down"), F.count("*").alias("edges")
    )
    return degrees.filter((F.col("points_down") == 1) & (F.col("edges") > 1)).isEmpty()
