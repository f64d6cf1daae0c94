"""SCD Type 2 history of stock on hand, updated incrementally as readings are published."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.functions.dates import trunc_month
from stocktide.operators import levels
from stocktide.operators.sales import PRODUCT_WAREHOUSE_KEYS
from stocktide.sinks import Table, materialize
from stocktide.skew import salted_lookup

# Partition for open-ended periods. Its name sorts after every month partition.
_OPEN_PARTITION = "open"


class StockLevelHistory:
    """Stores ``periods`` of constant stock level and the ``readings`` they are derived from.

    Periods are partitioned by end month. A new reading can only affect periods that end at or after its
    timestamp, so a merge typically rewrites only the open partition and the last month or two.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self.readings = Table(spark, f"{base_path}/readings", trunc_month("changed_at"))
        self.periods = Table(
            spark,
            f"{base_path}/periods",
            F.coalesce(trunc_month("valid_to").cast("string"), F.lit(_OPEN_PARTITION)),
        )

    def merge(self, updates: DataFrame) -> None:
        """Merge updates of any age. A late-arriving update can split, shorten or merge adjacent periods."""
        if not self.periods.exists():
            self.readings.replace(levels.readings(updates))
            self.periods.replace(levels.level_periods(self.readings.read()))
        elif earliest_month := _get_earliest_month(updates, "changed_at"):
            # Safe to retry: readings already appended by an interrupted merge are deduplicated downstream.
            self.readings.append(levels.readings(updates))
            self.readings.compact()
            affected_partitions = [
                name for name in self.periods.partitions() if name >= earliest_month
            ]
            revised_periods = self._revised(
                self.periods.read(affected_partitions), updates
            )
            self.periods.replace_partitions(revised_periods, affected_partitions)

    def _revised(self, existing_periods: DataFrame, updates: DataFrame) -> DataFrame:
        """Recompute each updated key's periods, starting with the last one that began before its earliest update."""
        first_updates = updates.groupBy(*PRODUCT_WAREHOUSE_KEYS).agg(
            F.min("changed_at").alias("first_update")
        )
        prior_period_start = F.max(
            F.when(F.col("valid_from") < F.col("first_update"), F.col("valid_from"))
        )
        cutoffs = materialize(
            salted_lookup(
                existing_periods, first_updates, PRODUCT_WAREHOUSE_KEYS, "inner"
            )
            .unionByName(first_updates, allowMissingColumns=True)
            .groupBy(*PRODUCT_WAREHOUSE_KEYS)
            .agg(F.coalesce(prior_period_start, F.min("first_update")).alias("restart"))
        )
        cutoff = F.col("restart")
        unchanged_periods = salted_lookup(
            existing_periods, cutoffs, PRODUCT_WAREHOUSE_KEYS
        ).filter(cutoff.isNull() | (F.col("valid_from") < cutoff))
        first_month = _get_earliest_month(cutoffs, "restart")
        candidate_readings = self.readings.read(
            name for name in self.readings.partitions() if name >= first_month
        )
        affected_readings = salted_lookup(
            candidate_readings, cutoffs, PRODUCT_WAREHOUSE_KEYS, "inner"
        ).filter(F.col("changed_at") >= cutoff)
        return unchanged_periods.drop("restart").unionByName(
            levels.level_periods(levels.readings(affected_readings))
        )


def _get_earliest_month(df: DataFrame, timestamp_col: str) -> str | None:
    return df.select(trunc_month(F.min(timestamp_col)).cast("string")).first()[0]
