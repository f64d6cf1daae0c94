"""Streaming job that aggregates receivables from CRM responses with changed customer invoices."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.functions.dates import trunc_month
from stocktide.functions.numeric import exact, round_to_cents
from stocktide.operators import ledgers
from stocktide.settings import Settings
from stocktide.sinks import Table, materialize
from stocktide.sources import crm
from stocktide.stores.crm import CrmMirror
from stocktide.streaming.monitor import (
    Monitor,
    is_batch_pending,
    build_signed_changelog,
    make_sum_aggregator,
)


class ReceivableBuckets(Monitor):
    """Incrementally maintains the receivables row of the cash flow report from ledger changes.

    Totals are stored by due month and bucketed at read time, so they stay valid as the reporting date advances.
    """

    follows = ("crm_responses",)

    def __init__(
        self,
        spark: SparkSession,
        base_path: str,
        extracted_invoices: DataFrame,
        settings: Settings,
    ) -> None:
        super().__init__(spark, base_path)
        self._settings = settings
        self.ledger = CrmMirror(spark, f"{base_path}/ledger", crm.RECEIVABLE)
        self.months = Table(spark, f"{base_path}/months")
        self.ledger.start_from(extracted_invoices)
        records = self.ledger.records
        if self.months.note("extract") != (fingerprint := records.note("extract")):
            monthly_totals = self._by_month(records.read().withColumn("sign", F.lit(1)))
            self.months.replace(
                monthly_totals, extract=fingerprint, batch=records.note("batch", -1)
            )

    def prepare(self, stream: DataFrame) -> DataFrame:
        return stream.filter(F.col("object_name") == crm.RECEIVABLE.name)

    def apply(self, batch: DataFrame, batch_id: int) -> None:
        versions = self.ledger.receive(batch)
        before = materialize(self.ledger.records.read_some(versions))
        # Commit the totals before the upsert, since they depend on the invoices' pre-batch state.
        if is_batch_pending(self.months, batch_id):
            monthly_deltas = self._by_month(
                build_signed_changelog(self.ledger.records, before, versions)
            )
            self.months.replace(
                make_sum_aggregator(["due_date"])(
                    monthly_deltas.unionByName(self.months.read())
                ),
                batch=batch_id,
            )
        self.ledger.upsert(versions, before, batch=batch_id)

    def result(self) -> DataFrame:
        return (
            self.months.read()
            .groupBy(ledgers.summary_bucket(self._settings).alias("bucket"))
            .agg(
                F.sum("open_invoices").alias("open_invoices"),
                round_to_cents(F.sum("balance")).cast("double").alias("balance"),
            )
            .filter(F.col("open_invoices") > 0)
        )

    def _by_month(self, signed_invoices: DataFrame) -> DataFrame:
        return (
            ledgers.open_receivables(signed_invoices, self._settings)
            .groupBy(trunc_month("due_date").alias("due_date"))
            .agg(
                F.sum("sign").alias("open_invoices"),
                F.sum(exact(F.col("balance") * F.col("sign"))).alias("balance"),
            )
        )
