"""Allocates each family's expected demand across sites, preserving both family totals and site shares.

This is a matrix scaling problem. Given the site factors, each family's factor follows from its own row, so only
the site factors are unknown. Newton's method converges in a few passes, each aggregating one value per pair of
sites; iterative proportional fitting would take dozens.
"""

from collections.abc import Sequence

import numpy as np
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.numeric import array_sum, clamp_non_negative, sum_where
from stocktide.functions.parsing import evaluate_once
from stocktide.functions.periods import Period
from stocktide.operators import sales
from stocktide.sinks import materialize
from stocktide.sources.sites import Site, matches_any_site, build_site_array

TOLERANCE = 1e-10
MAX_ITERATIONS = 100


def balance(
    past_sales: DataFrame,
    sites: Sequence[Site],
    demand_period: Period,
    share_period: Period,
) -> DataFrame:
    """Allocate each family's cases sold in ``demand_period`` across the sites.

    The ``weight`` of a family and site is 1 plus the family's sales at that site in ``share_period``. Each site's
    total allocation is proportional to its share of the total weight.
    """

    def site_weight(site: Site) -> Column:
        return 1 + clamp_non_negative(
            sum_where(
                matches_any_site([site]) & share_period.holds("delivery_date"),
                "cases_sold",
            )
        )

    families = materialize(
        past_sales.groupBy("product_family")
        .agg(
            sales.sum_cases_in_period(demand_period).alias("target"),
            build_site_array(sites, site_weight).alias("weights"),
        )
        .filter(F.col("target") > 0)
    )
    warehouse_codes = F.lit([site.warehouse for site in sites]).cast("array<string>")
    return _explode_site_shares(
        families, _fit_site_factors(families, len(sites))
    ).select(
        "product_family",
        F.get(warehouse_codes, "site").alias("warehouse"),
        F.get("weights", "site").alias("weight"),
        (F.col("target") * F.col("share")).alias("planned_cases"),
    )


def _explode_site_shares(families: DataFrame, factors: np.ndarray) -> DataFrame:
    """Return one row per family and ``site`` index, with the site's ``share`` and the family's ``shares`` array."""
    scaled_weights = F.zip_with(
        "weights",
        F.lit(factors.tolist()).cast("array<double>"),
        lambda weight, factor: weight * factor,
    )
    return (
        families.withColumn("scaled_total", evaluate_once(array_sum(scaled_weights)))
        .withColumn(
            "shares",
            F.transform(scaled_weights, lambda weight: weight / F.col("scaled_total")),
        )
        .select("*", F.posexplode("shares").alias("site", "share"))
    )


def _fit_site_factors(families: DataFrame, num_sites: int) -> np.ndarray:
    factors = np.ones(num_sites)
    site_weights = (F.sum(F.get("weights", site)) for site in range(num_sites))
    total_demand, *weights = families.select(F.sum("target"), *site_weights).first()
    if total_demand is None or num_sites < 2:
        return factors
    targets = total_demand * np.array(weights) / sum(weights)
    # Factors are only unique up to a common scale, so hold one fixed. The largest site is least sensitive to rounding.
    free_mask = np.arange(num_sites) != targets.argmax()

    for _ in range(MAX_ITERATIONS):
        overlap = _site_overlap_matrix(families, factors)
        planned = overlap.sum(axis=1)
        np.fill_diagonal(overlap, 0)
        jacobian = np.diag(overlap.sum(axis=1)) - overlap
        step = np.zeros(num_sites)
        step[free_mask] = np.linalg.solve(
            jacobian[free_mask][:, free_mask], (targets - planned)[free_mask]
        )
        # Damp large steps so that the method converges from any starting point.
        step_range = np.ptp(step)
        factors = factors * np.exp(
            step * (np.log1p(step_range) / step_range if step_range else 1)
        )
        if np.abs(planned / targets - 1).max() < TOLERANCE:
            return factors
    raise ArithmeticError(
        f"the sites' demand didn't balance in {MAX_ITERATIONS} passes"
    )


def _site_overlap_matrix(families: DataFrame, factors: np.ndarray) -> np.ndarray:
    """Sum ``target * shares[i] * shares[j]`` over all families for each pair of sites (i, j)."""
    planned = F.col("target") * F.col("share")
    sums = [
        F.sum(planned * F.get("shares", other_site))
        for other_site in range(len(factors))
    ]
    return np.array(
        [
            row[1:]
            for row in sorted(
                _explode_site_shares(families, factors)
                .groupBy("site")
                .agg(*sums)
                .collect()
            )
        ]
    )
