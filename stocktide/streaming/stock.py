"""Streaming monitors for the stock update feed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.functions.dates import trunc_month
from stocktide.functions.periods import Period
from stocktide.operators import sales, signals
from stocktide.operators.sales import PRODUCT_WAREHOUSE_KEYS
from stocktide.sinks import Table, key_range, materialize
from stocktide.skew import salted_lookup
from stocktide.sources.schemas import STOCK_UPDATES, to_ddl
from stocktide.sources.sites import Site, matches_any_site
from stocktide.stores.records import RecordTable
from stocktide.streaming.monitor import (
    Monitor,
    is_batch_pending,
    product_range_partition,
)


class StockCover(Monitor):
    """Track the latest stock level per product and site, and how long it will last at the recent sales rate."""

    follows = ("stock_updates",)

    def __init__(
        self, spark: SparkSession, folder: str, lines: DataFrame, as_of: date
    ) -> None:
        super().__init__(spark, folder)
        self._lines = lines
        self._as_of = as_of
        version_cols = ["changed_at", "update_id"]
        schema = to_ddl(STOCK_UPDATES)
        self.levels = RecordTable(
            spark,
            f"{folder}/levels",
            PRODUCT_WAREHOUSE_KEYS,
            version_cols,
            schema,
            partition_by=product_range_partition(),
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(F.isnotnull("on_hand"))

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        self.levels.upsert(self.levels.newest(batch_df))

    def result(self) -> DataFrame:
        return signals.stock_cover(self.levels.read(), self._lines, self._as_of)


class FeedHealth(Monitor):
    """Track stock update counts and publish latency per site and hour.

    Processed update IDs are range-partitioned, so deduplication scans only the range containing each ID.
    """

    follows = ("stock_updates",)
    ID_RANGE_BITS = 16

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        metrics_schema = (
            "update_count bigint, late_count bigint, max_delay_seconds bigint"
        )
        schema = f"warehouse string, hour_start timestamp_ntz, {metrics_schema}"
        self.hours = Table(spark, f"{folder}/hours", trunc_month("hour_start"), schema)
        self.seen = Table(
            spark, f"{folder}/seen", key_range("update_id", self.ID_RANGE_BITS)
        )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.select("update_id", "warehouse", "changed_at", "published_at")

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        new_updates = materialize(self.seen.unseen(batch_df.distinct(), ["update_id"]))
        # Commit the hourly metrics before the IDs, or a replay would drop uncounted updates as duplicates.
        if is_batch_pending(self.hours, batch_id):
            self.hours.merge(
                signals.hourly_health(signals.to_feed_health_metrics(new_updates)),
                signals.hourly_health,
                batch=batch_id,
            )
        self.seen.append(new_updates.select("update_id"))
        self.seen.compact()

    def result(self) -> DataFrame:
        return self.hours.read()


class UnpostedDeliveries(Monitor):
    """Track deliveries with no matching stock update on the same or the next day.

    A stream-stream outer join could no longer match a delivery once the watermark had passed. Instead, each
    delivery is reported immediately and retracted when a matching update arrives, however late.
    """

    follows = ("invoice_lines", "stock_updates")
    _DAY = [*PRODUCT_WAREHOUSE_KEYS, "delivery_date"]

    def __init__(
        self, spark: SparkSession, folder: str, sites: Sequence[Site], period: Period
    ) -> None:
        super().__init__(spark, folder)
        self._sites = sites
        self._period = period
        schema = "line_id bigint, product_id bigint, warehouse string, delivery_date date, cases_sold double"
        self.unposted = Table(
            spark,
            f"{folder}/unposted",
            product_range_partition("delivery_date"),
            schema,
        )
        self.posted_days = Table(
            spark, f"{folder}/posted_days", product_range_partition("delivery_date")
        )

    def prepare(self, lines: DataFrame, updates: DataFrame) -> DataFrame:
        """Union deliveries with the delivery dates covered by stock updates, which have a null ``line_id``."""
        deliveries = sales.filter_complete_sales(lines).filter(
            matches_any_site(self._sites)
            & (F.col("delivery_date") >= self._period.first)
        )
        update_date = F.col("changed_at").cast("date")
        posted_days = updates.select(
            *PRODUCT_WAREHOUSE_KEYS,
            F.explode(F.array(update_date, F.date_sub(update_date, 1))).alias(
                "delivery_date"
            ),
        )
        return deliveries.select("line_id", *self._DAY, "cases_sold").unionByName(
            posted_days, allowMissingColumns=True
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        events = materialize(batch_df)
        if is_batch_pending(self.posted_days, batch_id):
            self.posted_days.append(
                events.filter(F.isnull("line_id")).select(*self._DAY).distinct(),
                batch=batch_id,
            )
            self.posted_days.compact()
        if is_batch_pending(self.unposted, batch_id):
            affected_partitions = self.unposted.partitions_of(events)
            pending_deliveries = events.filter(F.isnotnull("line_id")).unionByName(
                self.unposted.read(affected_partitions)
            )
            unmatched_deliveries = salted_lookup(
                pending_deliveries,
                self.posted_days.read(affected_partitions),
                self._DAY,
                "anti",
            )
            self.unposted.replace_partitions(
                unmatched_deliveries, affected_partitions, batch=batch_id
            )

    def result(self) -> DataFrame:
        return self.unposted.read().filter(self._period.holds("delivery_date"))
