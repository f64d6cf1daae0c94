"""Streaming monitors for invoice lines and their change data capture (CDC) feed."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.functions.dates import trunc_month
from stocktide.functions.numeric import EXACT_DECIMAL_TYPE, exact, or_zero
from stocktide.operators import sales, signals
from stocktide.operators.sales import PRODUCT_WAREHOUSE_KEYS
from stocktide.sinks import Table, materialize
from stocktide.skew import latest
from stocktide.sources.sites import Site, matches_any_site
from stocktide.stores.invoice_lines import InvoiceLineStore, changes_to_versions
from stocktide.stores.records import RecordTable
from stocktide.streaming.monitor import (
    Monitor,
    append_partial_sums,
    is_batch_pending,
    product_range_partition,
    read_sums,
    build_signed_changelog,
    make_sum_aggregator,
)

_PRODUCT_SITE_SCHEMA = "product_id bigint, warehouse string"
_DAY = (*PRODUCT_WAREHOUSE_KEYS, "delivery_date")
_MONTHLY_KEYS = [*PRODUCT_WAREHOUSE_KEYS, "month"]


class _LineMonitor(Monitor):
    """Base class for monitors that consume only positive sales with a delivery date."""

    follows = ("invoice_lines",)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            sales.filter_positive_sales(stream)
            .filter(F.isnotnull("delivery_date"))
            .select(*_DAY, "cases_sold")
        )


class DailySales(_LineMonitor):
    """Aggregate cases sold and line counts by product code, warehouse and delivery date."""

    _KEYS = ("product_code", "warehouse", "delivery_date")

    def __init__(self, spark: SparkSession, folder: str, products: DataFrame) -> None:
        super().__init__(spark, folder)
        self._products = products
        schema = "product_code string, warehouse string, delivery_date date, cases double, line_count bigint"
        self.days = Table(spark, f"{folder}/days", trunc_month("delivery_date"), schema)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self.days, batch_id):
            lines = batch_df.withColumns(
                {"cases": F.col("cases_sold"), "line_count": F.lit(1)}
            )
            agg_exprs = {"cases": F.sum("cases"), "line_count": F.sum("line_count")}
            partial_sums = sales.aggregate_by_code(
                lines, self._products, self._KEYS[1:], agg_exprs, busy_only=True
            )
            append_partial_sums(self.days, partial_sums, self._KEYS, batch_id)

    def result(self) -> DataFrame:
        return read_sums(self.days, self._KEYS)


class OrderIntake(Monitor):
    """Count the order lines entered per site and hour, and how many were entered after their delivery date.

    State is one row per site and hour regardless of data volume, so it fits in Spark's state store, and each
    batch emits only the hours it updated. Every shuffle partition commits its own state store on every batch,
    so the stream should come from a session with only ``STATE_PARTITIONS`` shuffle partitions.
    """

    follows = ("invoice_lines",)
    output_mode = "update"
    STATE_PARTITIONS = 4
    _HOUR = ("warehouse", "hour_start")

    def __init__(self, spark: SparkSession, folder: str, sites: Sequence[Site]) -> None:
        super().__init__(spark, folder)
        self._sites = sites
        schema = "warehouse string, hour_start timestamp_ntz, line_count bigint, cases double, keyed_late bigint"
        self.hours = Table(spark, f"{folder}/hours", trunc_month("hour_start"), schema)

    def prepare(self, stream: DataFrame) -> DataFrame:
        return (
            sales.filter_positive_sales(stream)
            .filter(matches_any_site(self._sites))
            .groupBy(
                "warehouse",
                F.window("created_at", "1 hour")["start"].alias("hour_start"),
            )
            .agg(
                F.count("*").alias("line_count"),
                F.sum("cases_sold").alias("cases"),
                F.count_if(
                    F.col("created_at").cast("date") > F.col("delivery_date")
                ).alias("keyed_late"),
            )
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        # An hour's line count only increases, so the highest count is the latest, even on replay.
        self.hours.merge(batch_df, lambda df: latest(df, self._HOUR, ["line_count"]))

    def result(self) -> DataFrame:
        return self.hours.read()


class SurgeAlerts(_LineMonitor):
    """Flag the days when a product's sales at a site surge or stop, updating alerts when late lines arrive.

    The table also stores future alerts that assume no further sales. A product that stops selling is
    therefore reported as ``as_of`` advances, even if no new lines arrive.
    """

    # A sale affects the following 31 days, which can extend into the next two calendar months.
    _REACH_MONTHS = 2

    def __init__(self, spark: SparkSession, folder: str, as_of: date) -> None:
        super().__init__(spark, folder)
        self._as_of = as_of
        schema = f"""{_PRODUCT_SITE_SCHEMA}, month date, days array<struct<delivery_date:date, cases:double>>,
            alerts array<struct<alert_date:date, alert:string, t7:double, t30:double>>, batch bigint"""
        partition = product_range_partition("month")
        self.months = RecordTable(
            spark,
            f"{folder}/months",
            _MONTHLY_KEYS,
            ["batch"],
            schema,
            partition_by=partition,
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        """Recompute and upsert only the months that each product's new sales can affect."""
        if not is_batch_pending(self.months, batch_id):
            return
        new_sales = materialize(signals.daily_sales(batch_df).drop("line_count"))
        stored_months = self.months.read_some(
            self._months_from(new_sales, -self._REACH_MONTHS)
        )
        daily_sales = materialize(
            make_sum_aggregator(_DAY)(
                new_sales.unionByName(
                    stored_months.select(*PRODUCT_WAREHOUSE_KEYS, F.inline("days"))
                )
            )
        )
        updated_months = (
            self._months_from(new_sales, 0)
            .join(
                _collect_by_product_site(
                    daily_sales, "days", trunc_month("delivery_date").alias("month")
                ),
                _MONTHLY_KEYS,
                "left",
            )
            .join(
                _collect_by_product_site(
                    signals.surge_alerts(daily_sales),
                    "alerts",
                    trunc_month("alert_date").alias("month"),
                ),
                _MONTHLY_KEYS,
                "left",
            )
        )
        self.months.upsert(_with_batch_id(updated_months, batch_id), batch=batch_id)

    def result(self) -> DataFrame:
        return (
            self.months.read()
            .select(*PRODUCT_WAREHOUSE_KEYS, F.inline("alerts"))
            .filter(F.col("alert_date") <= self._as_of)
        )

    def _months_from(self, daily_sales: DataFrame, start_offset: int) -> DataFrame:
        """Return the distinct monthly keys at offsets ``start_offset`` through ``_REACH_MONTHS`` from each sale."""
        offsets = range(start_offset, self._REACH_MONTHS + 1)
        months = F.array(
            *(F.add_months(trunc_month("delivery_date"), offset) for offset in offsets)
        )
        return daily_sales.select(
            *PRODUCT_WAREHOUSE_KEYS, F.explode(months).alias("month")
        ).distinct()


class SellingSpells(_LineMonitor):
    """Sessionize sales by product and site. A late-arriving line can merge two sessions.

    Sessions are over a month apart, so all of a product's sessions fit in one record, rewritten on new sales.
    """

    def __init__(self, spark: SparkSession, folder: str) -> None:
        super().__init__(spark, folder)
        session_type = (
            "struct<first_sale:date, last_sale:date, line_count:bigint, cases:double>"
        )
        schema = f"{_PRODUCT_SITE_SCHEMA}, spells array<{session_type}>, batch bigint"
        self.spells = RecordTable(
            spark,
            f"{folder}/spells",
            PRODUCT_WAREHOUSE_KEYS,
            ["batch"],
            schema,
            partition_by=product_range_partition(),
        )

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        if is_batch_pending(self.spells, batch_id):
            new_sessions = materialize(
                signals.to_daily_sessions(signals.daily_sales(batch_df))
            )
            stored_sessions = self.spells.read_some(new_sessions).select(
                *PRODUCT_WAREHOUSE_KEYS, F.inline("spells")
            )
            merged_sessions = _collect_by_product_site(
                signals.merge_sessions(new_sessions.unionByName(stored_sessions)),
                "spells",
            )
            self.spells.upsert(
                _with_batch_id(merged_sessions, batch_id), batch=batch_id
            )

    def result(self) -> DataFrame:
        return self.spells.read().select(*PRODUCT_WAREHOUSE_KEYS, F.inline("spells"))


class LiveSalesWindows(Monitor):
    """Maintain trailing sales totals through a given date as lines are inserted, updated and deleted.

    Each ``through`` date has its own totals, which are rebuilt from the stored lines if they have missed a
    batch or the extract has changed. This allows the date to change between runs.
    """

    follows = ("invoice_line_changes",)
    WINDOW_DAYS = (7, 30, 120)

    def __init__(
        self,
        spark: SparkSession,
        folder: str,
        extracted_lines: DataFrame,
        through: date,
    ) -> None:
        super().__init__(spark, folder)
        self._periods = sales.get_trailing_periods(through, self.WINDOW_DAYS)
        self.lines = InvoiceLineStore(spark, f"{folder}/lines")
        self.totals = RecordTable(
            spark,
            f"{folder}/totals/{through}",
            PRODUCT_WAREHOUSE_KEYS,
            ["batch"],
            partition_by=product_range_partition(),
        )
        self.lines.start_from(extracted_lines)
        last_batch_id = self.lines.records.note("batch", -1)
        self._extract = self.lines.records.note("extract")
        if (
            self.totals.note("batch", -2) < last_batch_id
            or self.totals.note("extract") != self._extract
        ):
            contributions = self._contributions(
                self.lines.records.read().withColumn("sign", F.lit(1))
            )
            self.totals.replace(
                self._as_totals(contributions, last_batch_id),
                batch=last_batch_id,
                extract=self._extract,
            )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return changes_to_versions(stream)

    def apply(self, batch_df: DataFrame, batch_id: int) -> None:
        changes = materialize(self.lines.records.newest(batch_df))
        # Update the totals first, because the deltas depend on the stored lines from before this batch.
        if is_batch_pending(self.totals, batch_id):
            changelog = build_signed_changelog(
                self.lines.records,
                materialize(self.lines.records.read_some(changes)),
                changes,
            )
            deltas = materialize(
                make_sum_aggregator(PRODUCT_WAREHOUSE_KEYS)(
                    self._contributions(changelog)
                )
            )
            partial_sums = deltas.unionByName(
                self.totals.read_some(deltas).drop("batch")
            )
            self.totals.upsert(
                self._as_totals(partial_sums, batch_id),
                batch=batch_id,
                extract=self._extract,
            )
        self.lines.records.upsert(changes, batch=batch_id)

    def result(self) -> DataFrame:
        active_totals = self.totals.read().filter(F.col("line_count") > 0)
        return active_totals.select(
            *PRODUCT_WAREHOUSE_KEYS,
            *(F.col(name).cast("double") for name in self._periods),
        )

    def _contributions(self, changelog: DataFrame) -> DataFrame:
        """Return each line version's signed contribution to its key's totals. A sign of -1 is a retraction."""
        signed_cases = exact(F.col("cases_sold") * F.col("sign"))
        window_filters = {
            name: period.holds("delivery_date")
            for name, period in self._periods.items()
        }
        return (
            sales.filter_complete_sales(changelog.filter(~F.col("deleted")))
            .filter(window_filters[f"t{max(self.WINDOW_DAYS)}"])
            .select(
                *PRODUCT_WAREHOUSE_KEYS,
                F.col("sign").alias("line_count"),
                *(
                    or_zero(F.when(in_window, signed_cases)).alias(name)
                    for name, in_window in window_filters.items()
                ),
            )
        )

    def _as_totals(self, contributions: DataFrame, batch_id: int) -> DataFrame:
        decimal_cols = {
            name: F.col(name).cast(EXACT_DECIMAL_TYPE) for name in self._periods
        }
        return _with_batch_id(
            make_sum_aggregator(PRODUCT_WAREHOUSE_KEYS)(contributions).withColumns(
                decimal_cols
            ),
            batch_id,
        )


def _collect_by_product_site(
    df: DataFrame, output_col: str, *extra_keys: Column
) -> DataFrame:
    """Collect rows into an array of structs per product and site. Group size must be bounded by the date range."""
    return df.groupBy(*PRODUCT_WAREHOUSE_KEYS, *extra_keys).agg(
        F.collect_list(F.struct(*df.drop(*PRODUCT_WAREHOUSE_KEYS).columns)).alias(
            output_col
        )
    )


def _with_batch_id(df: DataFrame, batch_id: int) -> DataFrame:
    return df.withColumn("batch", F.lit(batch_id).cast("bigint"))
