"""Clusters product families by their seasonal sales profiles."""

from functools import partial

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from stocktide.functions.numeric import array_sum
from stocktide.functions.periods import Period
from stocktide.operators import history, sales
from stocktide.session import run_concurrently
from stocktide.sinks import materialize

# K-means can converge to a poor local optimum, so fit once per seed and keep the lowest-cost model.
SEEDS = (1, 2, 3)
MAX_ITERATIONS = 100


def build_seasonal_profiles(
    past_sales: DataFrame, period: Period, *, min_cases: float = 100.0
) -> DataFrame:
    """Build a ``profile`` of sales shares by calendar month for each family that sold at least ``min_cases``."""
    period_sales = sales.filter_sales_in_period(past_sales, period)
    by_month = history.dense_series(
        period_sales, ["product_family"], F.month("delivery_date") - 1, 12
    )
    return (
        by_month.withColumn("cases", array_sum("series"))
        .filter(F.col("cases") >= min_cases)
        .select(
            "product_family",
            "cases",
            F.transform("series", lambda cases: cases / F.col("cases")).alias(
                "profile"
            ),
        )
    )


def with_cluster(family_profiles: DataFrame, num_clusters: int = 5) -> DataFrame:
    """Add each profile's k-means ``cluster``. Clusters are numbered in order of their peak month."""
    profiles = materialize(family_profiles)
    if profiles.isEmpty():
        return profiles.withColumn("cluster", F.lit(0))
    features = profiles.select(array_to_vector("profile").alias("features"))
    fit_tasks = (
        partial(KMeans(k=num_clusters, seed=seed, maxIter=MAX_ITERATIONS).fit, features)
        for seed in SEEDS
    )
    best_model = min(
        run_concurrently(profiles.sparkSession, *fit_tasks),
        key=lambda model: model.summary.trainingCost,
    )
    sorted_centroids = sorted(
        best_model.clusterCenters(),
        key=lambda centroid: (centroid.argmax(), centroid.max()),
    )
    distances = F.array(
        *(_squared_distance(centroid.tolist()) for centroid in sorted_centroids)
    )
    return profiles.withColumn(
        "cluster", (F.array_position(distances, F.array_min(distances)) - 1).cast("int")
    )


def compute_centroids(clustered: DataFrame) -> DataFrame:
    """Return the family count and mean profile of each cluster."""
    mean_profile = F.array(*(F.avg(F.col("profile")[month]) for month in range(12)))
    return clustered.groupBy("cluster").agg(
        F.count("*").alias("families"), mean_profile.alias("profile")
    )


def _squared_distance(centroid: list[float]) -> Column:
    return array_sum(
        F.zip_with(
            "profile",
            F.lit(centroid),
            lambda share, centroid_share: (share - centroid_share) ** 2,
        )
    )
