"""Stores for sales loaded from CSV exports and for the monthly history that corrected exports restate."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.operators import history
from stocktide.session import run_concurrently
from stocktide.settings import Settings
from stocktide.sinks import Table, key_range, materialize
from stocktide.sources import exports
from stocktide.sources.files import compute_files_fingerprint

log = logging.getLogger(__name__)


class ExportStore:
    """Stores typed ``sales``, a ``quarantine`` of invalid lines, and the files with ``bad_headers``.

    Lines are keyed by file and line number, so reloading all or part of a file is idempotent.
    """

    def __init__(self, spark: SparkSession, base_path: str) -> None:
        self._spark = spark
        self.sales = Table(spark, f"{base_path}/sales", key_range("file_id", bits=0))
        self.quarantine = Table(
            spark, f"{base_path}/quarantine", key_range("file_id", bits=0)
        )
        self.bad_headers = Table(spark, f"{base_path}/bad_headers")

    def load(self, lines: DataFrame, parsed: DataFrame | None = None) -> None:
        """Ingest numbered CSV lines. Pass ``parsed`` if they have already been parsed."""
        if parsed is None:
            parsed = materialize(exports.parse_lines(lines))
        run_concurrently(
            self._spark,
            partial(
                _insert_new_rows,
                self.sales,
                exports.get_valid_sales(parsed),
                exports.LINE_KEY,
            ),
            partial(
                _insert_new_rows,
                self.quarantine,
                exports.get_rejected_lines(parsed),
                exports.LINE_KEY,
            ),
            partial(self._report_headers, lines),
        )

    def read(self) -> DataFrame:
        """Return every loaded line with its status. Typed columns are populated when the status is ``ok``."""
        valid_lines = self.sales.read().withColumn("status", F.lit("ok"))
        all_lines = valid_lines.unionByName(
            self.quarantine.read(), allowMissingColumns=True
        )
        return all_lines.select(*exports.LINE_KEY, "status", *exports.COLUMNS)

    def _report_headers(self, lines: DataFrame) -> None:
        _insert_new_rows(
            self.bad_headers, exports.find_invalid_headers(lines), ("file_id",)
        )
        if not self.bad_headers.read().isEmpty():
            log.warning(
                "Some exports have an unexpected header; see %s", self.bad_headers.path
            )


def _insert_new_rows(table: Table, rows: DataFrame, keys: tuple[str, ...]) -> None:
    table.append(table.unseen(rows, keys))
    table.compact()


class MonthlyHistory:
    """Case totals by family, size, warehouse and month, partitioned by month to allow partial overwrites."""

    KEYS = (*history.SERIES_KEYS, "warehouse")

    def __init__(self, spark: SparkSession, base_path: str, settings: Settings) -> None:
        self._spark = spark
        self._settings = settings
        self.totals = Table(spark, f"{base_path}/totals", F.col("month"))
        self.quarantine = Table(spark, f"{base_path}/quarantine")

    def start_from(self, raw_history: DataFrame) -> None:
        """Load monthly totals from the legacy export, unless its file fingerprint is unchanged."""
        if self.totals.note("extract") != (
            fingerprint := compute_files_fingerprint(raw_history)
        ):
            sales = history.clean_history(raw_history, self._settings)
            self.totals.replace(
                history.monthly_totals(sales, self.KEYS), extract=fingerprint
            )

    def restate(self, lines: DataFrame, first_month: date) -> None:
        """Overwrite all months from ``first_month`` onward with the CSV totals. Months with no sales are cleared."""
        parsed = materialize(exports.parse_lines(lines))
        sales = history.filter_depletions(
            exports.get_valid_sales(parsed), self._settings
        )
        restated_totals = history.monthly_totals(
            sales.filter(F.col("delivery_date") >= first_month), self.KEYS
        )
        stale_partitions = [
            month
            for month in self.totals.partitions()
            if month >= first_month.isoformat()
        ]
        run_concurrently(
            self._spark,
            partial(self.totals.replace_partitions, restated_totals, stale_partitions),
            partial(self.quarantine.replace, exports.get_rejected_lines(parsed)),
        )
