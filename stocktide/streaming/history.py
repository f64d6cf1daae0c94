"""Streaming job that aggregates CSV sales exports."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.functions.dates import trunc_month
from stocktide.operators import history
from stocktide.settings import Settings
from stocktide.sinks import Table, materialize
from stocktide.sources import exports
from stocktide.stores.exports import ExportStore
from stocktide.streaming.monitor import Monitor, is_batch_pending


class MonthlyExportTotals(Monitor):
    """Aggregates cases by family, size and month as exports arrive. Redelivered files are deduplicated."""

    follows = ("history_csv_lines",)

    def __init__(self, spark: SparkSession, base_path: str, settings: Settings) -> None:
        super().__init__(spark, base_path)
        self._settings = settings
        self.loaded = ExportStore(spark, base_path)
        schema = "product_family string, size double, month date, cases double, line_count bigint, last_file_id bigint"
        self.totals = Table(spark, f"{base_path}/totals", F.col("month"), schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        lines = (
            batch.distinct() if "line_no" in batch.columns else exports.numbered(batch)
        )
        parsed = materialize(exports.parse_lines(lines))
        # Commit the totals first; otherwise a replay would treat this batch's lines as already counted.
        if is_batch_pending(self.totals, batch_id):
            new_sales = self.loaded.sales.unseen(
                exports.get_valid_sales(parsed), exports.LINE_KEY
            )
            increments = history.filter_depletions(new_sales, self._settings).select(
                *history.SERIES_KEYS,
                trunc_month("delivery_date").alias("month"),
                F.col("cases_sold").alias("cases"),
                F.lit(1).alias("line_count"),
                F.col("file_id").alias("last_file_id"),
            )
            self.totals.merge(
                _merge_monthly_totals(increments), _merge_monthly_totals, batch=batch_id
            )
        self.loaded.load(lines, parsed)

    def result(self) -> DataFrame:
        return self.totals.read()


def _merge_monthly_totals(totals: DataFrame) -> DataFrame:
    return totals.groupBy(*history.SERIES_KEYS, "month").agg(
        F.sum("cases").alias("cases"),
        F.sum("line_count").alias("line_count"),
        F.max("last_file_id").alias("last_file_id"),
    )
