"""Cleaned sales history, partitioned by month."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.functions.dates import trunc_month
from stocktide.operators import history
from stocktide.settings import Settings
from stocktide.sinks import Table

# Table name within the output directory.
CLEAN_HISTORY_TABLE = "history"

_INVALID_REASONS = ("incomplete", "unreadable_date")
_NON_SALE_REASONS = ("sample", "direct_shipment")


class CleanHistory:
    """Sales history with one partition per month of valid sales and one per exclusion reason.

    Using a single table means the raw history is scanned once and all partitions are replaced atomically.
    Samples and direct shipments are only ever counted, so only their exclusion reason is stored.
    """

    def __init__(self, spark: SparkSession, path: str) -> None:
        self._rows = Table(
            spark,
            path,
            F.coalesce("reason", trunc_month("delivery_date").cast("string")),
        )

    def replace(self, raw_history: DataFrame, settings: Settings) -> None:
        """Classify the full raw history and overwrite the table."""
        classified = history.with_exclusion_reason(raw_history, settings)
        is_non_sale = F.col("reason").isin(*_NON_SALE_REASONS)
        masked_cols = (
            F.when(is_non_sale, None).otherwise(classified[f"`{name}`"]).alias(name)
            for name in classified.columns[:-1]
        )
        self._rows.replace(classified.select(*masked_cols, "reason"))

    def sales(self) -> DataFrame:
        """Return the rows that ``history.clean_history`` keeps. A date filter skips the files of other months."""
        return self._rows.read(
            self._rows.partitions() - {*_INVALID_REASONS, *_NON_SALE_REASONS}
        ).drop("date_text", "reason")

    def quarantine(self) -> DataFrame:
        """Return the invalid rows with their original values and rejection ``reason``."""
        return (
            self._rows.read(_INVALID_REASONS)
            .withColumn("delivery_date", F.col("date_text"))
            .drop("date_text")
        )

    def rejections(self) -> DataFrame:
        """Count the excluded rows by reason."""
        return (
            self._rows.read(_INVALID_REASONS + _NON_SALE_REASONS)
            .groupBy("reason")
            .agg(F.count("*").alias("row_count"))
        )
