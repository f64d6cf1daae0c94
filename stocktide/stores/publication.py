"""Store for published reports: one table per report, tagged with its as-of date."""

import re
from collections.abc import Sequence
from datetime import date
from functools import reduce
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.functions.numeric import exact, or_zero
from stocktide.operators.layouts import heading
from stocktide.sinks import Table
from stocktide.sources.sites import Site, matches_any_site

CASH_FLOW = "Cash Flow"


class ReportLocation(NamedTuple):
    """A report's as-of date and the directories of its current snapshot: Parquet, and CSV if exported."""

    as_of: date
    table: str
    sheet: str | None


class ReportStore:
    """Stores reports under one base path. Each report is replaced atomically and independently.

    With ``sheets``, every report is also exported as CSV with human-readable headers. Once a report has a
    CSV export, it is kept in sync regardless of ``sheets``.
    """

    def __init__(
        self, spark: SparkSession, base_path: str, *, sheets: bool = False
    ) -> None:
        self._spark = spark
        self._folder = base_path
        self._sheets = sheets
        self.set_aside = Table(spark, f"{base_path}/set-aside/undated_history")

    def table(self, name: str) -> Table:
        """Return a report's table. For example, ``Cash Flow`` is stored in the ``cash_flow`` directory."""
        return Table(self._spark, f"{self._folder}/{to_folder_name(name)}")

    def sheet(self, name: str) -> Table:
        """Return the table that holds a report's CSV export."""
        return Table(
            self._spark,
            f"{self._folder}/as-csv/{to_folder_name(name)}",
            file_format="csv",
        )

    def publish(self, name: str, df: DataFrame, as_of: date) -> None:
        """Overwrite a report. An empty ``df`` publishes an empty report.

        The CSV is written first and its path recorded in the table's commit, so ``locate`` returns a matching pair.
        """
        csv_table = self.sheet(name)
        relative_csv_path = None
        if self._sheets or csv_table.exists():
            csv_table.replace(
                df.toDF(*(heading(column, as_of) for column in df.columns)),
                as_of=as_of.isoformat(),
            )
            relative_csv_path = csv_table.folders()[0].removeprefix(self._folder)
        self.table(name).replace(
            df, name=name, as_of=as_of.isoformat(), sheet=relative_csv_path
        )

    def locate(self, name: str) -> ReportLocation:
        """Return a report's current location. ``name`` must match the published name exactly."""
        paths, metadata = self.table(name).snapshot()
        if metadata.get("name") != name:
            raise FileNotFoundError(
                f"no report named {name!r} has been published in {self._folder}"
            )
        csv_path = metadata["sheet"] and self._folder + metadata["sheet"]
        return ReportLocation(date.fromisoformat(metadata["as_of"]), paths[0], csv_path)

    def set_aside_for(self, sites: Sequence[Site], df: DataFrame) -> None:
        """Replace the quarantined history rows for ``sites``, preserving those of other warehouses."""
        if self.set_aside.exists():
            df = df.unionByName(self.set_aside.read().filter(~matches_any_site(sites)))
        self.set_aside.replace(df)

    def status(self, names: Sequence[str]) -> DataFrame:
        """Return each stored report's as-of date, row count and control total.

        The control total is the sum of all amounts for the cash flow, and of ``t30`` for a stock report.
        """
        return reduce(
            DataFrame.unionByName,
            (self._status(name) for name in names if self.table(name).exists()),
        )

    def _status(self, name: str) -> DataFrame:
        table = self.table(name)
        df = table.read()
        amounts = F.array(
            *(map(exact, df.drop("type").columns if name == CASH_FLOW else ["t30"]))
        )
        return df.select(F.posexplode(amounts).alias("position", "amount")).select(
            F.lit(name).alias("report"),
            F.lit(date.fromisoformat(table.note("as_of"))).alias("as_of"),
            F.count_if(F.col("position") == 0).alias("row_count"),
            or_zero(F.sum("amount")).cast("double").alias("control_total"),
        )


def to_folder_name(report_name: str) -> str:
    """Convert a report or sheet name to a directory name."""
    return re.sub(r"\W", "_", report_name.lower())
