"""Invoice line store, maintained from a change data capture (CDC) feed of inserts, updates and deletes."""

from datetime import date

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.sinks import materialize
from stocktide.sources.schemas import LINE_FIELDS
from stocktide.stores.records import RecordTable

DELETE = "delete"


def changes_to_versions(changes: DataFrame) -> DataFrame:
    """Convert changes to full line versions. Deletes become tombstones so late updates cannot restore a line."""
    return changes.selectExpr(
        *LINE_FIELDS, "changed_at", "change_id", f"op = '{DELETE}' AS deleted"
    )


def exclude_deleted_lines(versions: DataFrame) -> DataFrame:
    """Return the non-deleted lines, each with the ID of its last applied change."""
    return versions.filter(~F.col("deleted")).select(
        *LINE_FIELDS, F.col("change_id").alias("last_change_id")
    )


class InvoiceLineStore:
    """Stores the latest version of each line by ``changed_at``, with ties going to the highest ``change_id``."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.records = RecordTable(
            spark, path, ["line_id"], ["changed_at", "change_id"]
        )

    def start_from(self, lines: DataFrame) -> None:
        """Load a full extract, replacing any previous one. Changes already merged are preserved."""
        null_version_exprs = (
            "CAST(NULL AS timestamp_ntz) AS changed_at",
            "CAST(NULL AS bigint) AS change_id",
        )
        self.records.start_from(
            lines.selectExpr(*LINE_FIELDS, *null_version_exprs, "false AS deleted")
        )

    def apply_daily(self, change_feed: DataFrame) -> list[date]:
        """Merge the change feed one publication day at a time and return the days merged.

        Each day is committed with a checksum of its changes. A day is skipped if its checksum matches the
        stored one, and merged otherwise.
        """
        dated_changes = change_feed.withColumn(
            "day", F.col("published_at").cast("date")
        )
        merged_checksums = self.records.note("checksums_by_day", {})
        checksum_expr = F.sum(
            F.xxhash64(*change_feed.columns).cast("decimal(28,0)")
        ).cast("string")
        feed_checksums = sorted(
            dated_changes.groupBy("day").agg(checksum_expr).collect()
        )
        pending = {
            day: checksum
            for day, checksum in feed_checksums
            if merged_checksums.get(day.isoformat()) != checksum
        }
        if len(pending) > 1:
            # Parquet has no predicate pushdown on timestamp_ntz, so each day would otherwise scan the whole feed.
            dated_changes = materialize(
                dated_changes.filter(F.col("day").isin(*pending)).hint(
                    "rebalance", "day"
                ),
                partition_by="day",
            )
        for day, checksum in pending.items():
            merged_checksums = {**merged_checksums, day.isoformat(): checksum}
            self.records.upsert(
                changes_to_versions(dated_changes.filter(F.col("day") == day)),
                wide=True,
                checksums_by_day=merged_checksums,
            )
        return list(pending)

    def read(self) -> DataFrame:
        """Return the current, non-deleted invoice lines."""
        return exclude_deleted_lines(self.records.read())
