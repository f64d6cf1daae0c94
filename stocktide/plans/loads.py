"""Jobs that ingest raw sources into stored tables and keep those tables up to date."""

import logging
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from stocktide.functions.dates import start_of_day
from stocktide.functions.periods import ONE_DAY
from stocktide.operators import history, repair, stock
from stocktide.session import run_concurrently
from stocktide.settings import DEFAULTS, Settings
from stocktide.sinks import Table, materialize, output_folder
from stocktide.sources import Extract, crm
from stocktide.stores.crm import CrmMirror
from stocktide.stores.exports import ExportStore, MonthlyHistory
from stocktide.stores.history import CLEAN_HISTORY_TABLE, CleanHistory
from stocktide.stores.invoice_lines import InvoiceLineStore

log = logging.getLogger(__name__)


def history_csv_load(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Load CSV sales exports into a typed table, quarantining invalid lines."""
    return _load_exports(Extract(spark, source_dir), output_dir).read()


def history_clean(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Store valid historical sales of managed stock by month, and return them with calendar columns.

    Invalid rows are quarantined, and all excluded rows are counted by reason; see ``CleanHistory``. Set the
    ``cleaned_history`` setting to ``output_dir`` to have downstream jobs read from this table.
    """
    store = CleanHistory(spark, output_folder(spark, output_dir, CLEAN_HISTORY_TABLE))
    store.replace(Extract(spark, source_dir).sales_history, settings)
    log.info("History rows left out: %s", dict(store.rejections().collect()))
    return history.with_calendar(store.sales()).drop("sample")


def history_repair(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Repair misspelled and missing values in the history, store it, and return each row with its outcome."""
    extract = Extract(spark, source_dir)
    table = Table(spark, output_folder(spark, output_dir, "repaired_history"))
    table.replace(repair.repaired(extract.sales_history, extract.products))
    return table.read()


def history_restate(
    spark: SparkSession,
    source_dir: str,
    settings: Settings = DEFAULTS,
    output_dir: str | None = None,
) -> DataFrame:
    """Overwrite the latest months of the stored monthly history with totals from the corrected exports."""
    extract = Extract(spark, source_dir)
    store = MonthlyHistory(
        spark, output_folder(spark, output_dir, "monthly_history"), settings
    )
    store.start_from(extract.sales_history)
    store.restate(extract.history_csv_lines, settings.exports_begin)
    return store.totals.read()


def crm_product_extract(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten CRM product responses and store them as a typed table."""
    return _store_records(spark, source_dir, crm.PRODUCT, output_dir)


def crm_receivable_extract(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Flatten CRM customer invoice responses and store them as a typed table."""
    return _store_records(spark, source_dir, crm.RECEIVABLE, output_dir)


def product_upsert(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Upsert CRM records into the stored product table, and return each product with its merge outcome."""
    extract = Extract(spark, source_dir)
    mirror = _merge_crm_responses(extract, crm.PRODUCT, output_dir)
    return mirror.compared_with(extract.products).select(
        "product_id", *crm.PRODUCT.columns, "country", "outcome"
    )


def invoice_line_merge(
    spark: SparkSession, source_dir: str, output_dir: str | None = None
) -> DataFrame:
    """Apply each day's inserts, updates and deletes to the stored invoice lines."""
    return _merge_invoice_lines(Extract(spark, source_dir), output_dir).read()


def last_change(extract: Extract, settings: Settings) -> date:
    """Return the latest change date across all feeds, or the extract date if that is later."""
    timestamps = (
        extract.invoice_line_changes.select("changed_at")
        .union(extract.stock_updates.select("changed_at"))
        .union(extract.crm_responses.select("fetched_at"))
    )
    return timestamps.select(
        F.greatest(F.max("changed_at").cast("date"), F.lit(settings.as_of))
    ).first()[0]


def apply_incremental_loads(
    extract: Extract, settings: Settings, output_dir: str | None, through: date
) -> Extract:
    """Merge the exports and all feeds into their stored tables, and return the extract as of the end of ``through``."""
    products, receivables, line_store, export_store = run_concurrently(
        extract.spark,
        partial(_merge_crm_responses, extract, crm.PRODUCT, output_dir, through),
        partial(_merge_crm_responses, extract, crm.RECEIVABLE, output_dir, through),
        partial(_merge_invoice_lines, extract, output_dir, through),
        partial(_load_exports, extract, output_dir),
    )
    if any(
        store.records.has_newer(start_of_day(through + ONE_DAY))
        for store in (products, receivables, line_store)
    ):
        raise ValueError(
            f"the tables in {output_dir} already hold changes after {through}"
        )
    updates_since_extract = extract.stock_updates.filter(
        F.col("changed_at") >= start_of_day(settings.as_of + ONE_DAY)
    )
    readings = _filter_changes_through(updates_since_extract, "changed_at", through)
    return extract.replacing(
        # Materialize products because the reports read it repeatedly and would recompute the merge each time.
        products=materialize(
            stock.apply_latest_readings(
                products.records.read(), extract.products, readings, extract.sites()
            )
        ),
        ar_invoices=receivables.records.read(),
        invoice_lines=line_store.read(),
        sales_history=history.apply_corrections(
            extract.sales_history, export_store.sales.read(), settings.exports_begin
        ),
    )


def _filter_changes_through(
    changes: DataFrame, timestamp_col: str, through: date | None
) -> DataFrame:
    return (
        changes.filter(F.col(timestamp_col) < start_of_day(through + ONE_DAY))
        if through
        else changes
    )


def _merge_invoice_lines(
    extract: Extract, output_dir: str | None, through: date | None = None
) -> InvoiceLineStore:
    store = InvoiceLineStore(
        extract.spark, output_folder(extract.spark, output_dir, "invoice_lines")
    )
    store.start_from(extract.invoice_lines)
    store.apply_daily(
        _filter_changes_through(extract.invoice_line_changes, "changed_at", through)
    )
    return store


def _load_exports(extract: Extract, output_dir: str | None) -> ExportStore:
    store = ExportStore(
        extract.spark, output_folder(extract.spark, output_dir, "exports")
    )
    store.load(extract.history_csv_lines)
    return store


def _merge_crm_responses(
    extract: Extract,
    kind: crm.CrmObject,
    output_dir: str | None,
    through: date | None = None,
) -> CrmMirror:
    mirror = CrmMirror(
        extract.spark, output_folder(extract.spark, output_dir, kind.table), kind
    )
    initialize_mirror = partial(mirror.start_from, extract.table(kind.table))
    _, versions = run_concurrently(
        extract.spark, initialize_mirror, partial(mirror.receive, extract.crm_responses)
    )
    mirror.upsert(_filter_changes_through(versions, "modified_at", through), wide=True)
    return mirror


def _store_records(
    spark: SparkSession, source_dir: str, kind: crm.CrmObject, output_dir: str | None
) -> DataFrame:
    folder = output_folder(spark, output_dir, f"crm_{kind.name}_extract")
    records = Table(spark, f"{folder}/records")
    quarantine = Table(spark, f"{folder}/quarantine")
    exploded = materialize(
        crm.clear_valid_raw_payloads(
            crm.explode_records(Extract(spark, source_dir).crm_responses, kind)
        )
    )
    run_concurrently(
        spark,
        partial(records.replace, crm.records(exploded)),
        partial(quarantine.replace, crm.get_rejected_records(exploded)),
    )
    return records.read()
