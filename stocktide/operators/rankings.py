"""Product rankings by sales volume: ABC classification and top sellers."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from stocktide.functions.periods import ONE_DAY, Period, trailing_days
from stocktide.operators import sales
from stocktide.sinks import materialize
from stocktide.skew import running_totals
from stocktide.sources.sites import Site, matches_any_site


def assign_abc_classes(
    lines: DataFrame,
    products: DataFrame,
    period: Period,
    *,
    a_percent: int = 80,
    b_percent: int = 95
) -> DataFrame:
    """Rank product codes by sales volume and assign ABC classes.

    A code is class A or B if the cumulative share of higher-ranked codes is below that class's threshold.
    """
    volumes = materialize(
        sales.compute_period_totals(lines, products, {"cases": period})
    )
    measures = {"codes": F.lit(1), "cases": F.col("cases")}
    preceding_cases = F.col("cases_before")
    total_cases = F.col("cases_total")
    return running_totals(volumes, [F.desc("cases"), "product_code"], measures).select(
        "product_code",
        "cases",
        (F.col("codes_before") + 1).alias("sales_rank"),
        ((preceding_cases + F.col("cases")) / total_cases).alias("cumulative_share"),
        F.when(preceding_cases * 100 < total_cases * a_percent, "A")
        .when(preceding_cases * 100 < total_cases * b_percent, "B")
        .otherwise("C")
        .alias("abc_class"),
    )


def rank_top_sellers(
    lines: DataFrame,
    products: DataFrame,
    sites: Sequence[Site],
    as_of: date,
    *,
    count: int = 20
) -> DataFrame:
    """Return each site's top sellers of the last 30 days, with their sales share and their rank in the previous 30 days."""
    recent_period = trailing_days(as_of, 30)
    periods = {
        "t30": recent_period,
        "earlier": Period(
            trailing_days(as_of, 60).first, recent_period.first - ONE_DAY
        ),
    }
    totals = materialize(
        sales.compute_period_totals(
            lines.filter(matches_any_site(sites)), products, periods, ["warehouse"]
        )
    )

    # Spark applies the rank limit within each task before the shuffle, so each site's partition stays small.
    rank_window = Window.partitionBy("warehouse").orderBy(F.desc("t30"), "product_code")
    top_sellers = (
        totals.filter(F.col("t30") > 0)
        .withColumn("sales_rank", F.row_number().over(rank_window))
        .filter(F.col("sales_rank") <= count)
    )
    site_totals = totals.groupBy("warehouse").agg(F.sum("t30").alias("site_t30"))
    # A top seller's previous rank can be arbitrarily low, so every code in that period must be ranked.
    previous_ranks = running_totals(
        totals.filter(F.col("earlier") > 0),
        [F.desc("earlier"), "product_code"],
        {"codes": F.lit(1)},
        ["warehouse"],
    ).select(
        "warehouse",
        "product_code",
        (F.col("codes_before") + 1).cast("int").alias("previous_rank"),
    )
    return (
        top_sellers.join(site_totals, "warehouse")
        .join(previous_ranks, ["warehouse", "product_code"], "left")
        .withColumn("share", F.col("t30") / F.col("site_t30"))
        .select(
            "warehouse", "product_code", "sales_rank", "t30", "share", "previous_rank"
        )
    )
