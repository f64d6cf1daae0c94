"""Tests for jobs that persist tables: quarantining, idempotency and recovery after a failure."""

import random
from collections import Counter
from datetime import date

import pytest
from pyspark.sql import functions as F

from stocktide import DEFAULTS
from stocktide.functions.periods import Period
from stocktide.plans import audits, loads, loads_sql, sales, stock, stock_sql
from stocktide.sinks import Table
from stocktide.sources import Extract, crm
from stocktide.sources.schemas import PRODUCTS
from stocktide.stores.crm import CrmMirror
from stocktide.stores.exports import ExportStore
from stocktide.stores.history import CleanHistory
from stocktide.stores.invoice_lines import InvoiceLineStore
from stocktide.stores.levels import StockLevelHistory
from stocktide.stores.records import RecordTable
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_sql, collect_sorted_tuples
from tests.support.sources import HEADER, add_file, columns, make_source_df


def test_csv_load_is_idempotent(spark, source, tmp_path):
    def make_csv_lines(file_id, *lines):
        return [
            {"file_id": file_id, "line_no": line_no, "line": line}
            for line_no, line in enumerate(lines, 1)
        ]

    sale = "1,C1,Ridge,750,SBC1,9/1/2025,2,N"
    source_dir = source(
        history_csv_lines=make_csv_lines(1, HEADER, sale, sale, "End of report")
    )
    loads.history_csv_load(spark, source_dir, str(tmp_path))
    add_file(source_dir, "history_csv_lines", make_csv_lines(2, "No,Header", sale))
    for _ in range(2):
        loads.history_csv_load(spark, source_dir, str(tmp_path))

    store = ExportStore(spark, f"{tmp_path}/exports")
    assert collect_sorted_tuples(store.sales.read(), "file_id", "line_no") == [
        (1, 2),
        (1, 3),
        (2, 2),
    ]
    assert collect_sorted_tuples(store.quarantine.read()) == [
        (1, 4, "malformed", "End of report")
    ]
    assert collect_sorted_tuples(store.bad_headers.read()) == [(2, "No,Header")]


def test_history_clean_reconciles_row_counts_and_overwrites_on_rerun(
    spark, awkward_dir, tmp_path
):
    for _ in range(2):
        valid_df = loads.history_clean(spark, awkward_dir, DEFAULTS, str(tmp_path))
    store = CleanHistory(spark, f"{tmp_path}/history")
    rejection_counts = dict(store.rejections().collect())
    quarantine_counts = Counter(row.reason for row in store.quarantine().collect())

    assert (
        valid_df.count() + sum(rejection_counts.values())
        == Extract(spark, awkward_dir).sales_history.count()
    )
    assert set(rejection_counts) == {
        "incomplete",
        "unreadable_date",
        "sample",
        "direct_shipment",
    }
    assert quarantine_counts == {
        reason: rejection_counts[reason] for reason in ("incomplete", "unreadable_date")
    }


def test_restatement_preserves_earlier_months_and_recovers_from_failure(
    spark, awkward_dir, tmp_path, stop_at_commit
):
    totals_table = Table(spark, f"{tmp_path}/monthly_history/totals")
    with stop_at_commit(2):
        loads.history_restate(spark, awkward_dir, DEFAULTS, str(tmp_path))
    august_partition_dirs = totals_table.folders(["2025-08-01"])
    for _ in range(2):
        restated_df = loads.history_restate(spark, awkward_dir, DEFAULTS, str(tmp_path))
        assert_matches_sql(restated_df, awkward_dir, loads_sql.HISTORY_RESTATE)
    assert totals_table.folders(["2025-08-01"]) == august_partition_dirs != []
    assert not Table(spark, f"{tmp_path}/monthly_history/quarantine").read().isEmpty()


def test_restatement_drops_months_missing_from_exports(spark, source):
    history = [
        {"delivery_date": day, "cases_sold": 1}
        for day in ("8/31/2025", "9/1/2025", "10/2/2025")
    ]
    assert collect_sorted_tuples(
        loads.history_restate(spark, source(sales_history=history)), "month"
    ) == [(date(2025, 8, 1),)]


def test_invalid_response_bodies_are_quarantined_with_response_ids(
    spark, source, tmp_path
):
    # The truncated body and the error response are synthetic.
    bodies = [
        '{"records":[{"Id":7}]}',
        None,
        '{"records":[{"Id":8}',
        '{"errorCode":"BUSY"}',
    ]
    records_df = loads.crm_product_extract(
        spark, source(crm_responses=[{"body": body} for body in bodies]), str(tmp_path)
    )
    quarantine_df = Table(spark, f"{tmp_path}/crm_product_extract/quarantine").read()
    assert collect_sorted_tuples(records_df, "product_id") == [(7,)]
    assert collect_sorted_tuples(quarantine_df, "response_id", "fault", "raw") == [
        (2, "missing", None),
        (3, "unreadable", bodies[2]),
        (4, "error", bodies[3]),
    ]


def test_crm_upsert_is_order_independent_and_idempotent(spark, awkward_dir, tmp_path):
    extract = Extract(spark, awkward_dir)
    products_df = extract.products
    responses_df = extract.crm_responses
    mirror = CrmMirror(spark, f"{tmp_path}/products", crm.PRODUCT)
    mirror.start_from(products_df)
    for batch_filter in ("response_id > 60", "response_id <= 60", "response_id <= 30"):
        mirror.upsert(mirror.receive(responses_df.filter(batch_filter)))

    merged_df = mirror.compared_with(products_df).select(
        "product_id", *crm.PRODUCT.columns, "country", "outcome"
    )
    assert_matches_sql(merged_df, awkward_dir, loads_sql.PRODUCT_UPSERT)
    assert set(PRODUCTS) < set(mirror.records.read().columns)
    faults = collect_sorted_tuples(
        mirror.quarantine.read(), "fault", "response_id", "record_no"
    )
    assert len(faults) == len(set(faults)) and {
        "unreadable",
        "no_id",
        "no_modified_at",
    } <= {row[0] for row in faults}


def test_invoice_line_merge_resumes_from_first_unapplied_day(
    spark, awkward_dir, tmp_path, stop_at_commit
):
    with stop_at_commit(4):
        loads.invoice_line_merge(spark, awkward_dir, str(tmp_path))
    store = InvoiceLineStore(spark, f"{tmp_path}/invoice_lines")
    changes_df = Extract(spark, awkward_dir).invoice_line_changes
    assert store.apply_daily(changes_df) == [date(2025, 10, 20), date(2025, 10, 21)]
    assert store.apply_daily(changes_df) == []
    assert_matches_sql(store.read(), awkward_dir, loads_sql.INVOICE_LINE_MERGE)


def test_late_changes_are_merged_without_restoring_deleted_lines(
    spark, source, tmp_path
):
    delete = {
        "change_id": 2,
        "op": "delete",
        "changed_at": "2025-10-19T09:00",
        "published_at": "2025-10-19T09:00",
    }
    late_update = {"changed_at": "2025-10-18T12:00", "published_at": "2025-10-19T17:00"}
    source_dir = source(invoice_lines=[{}, {}], invoice_line_changes=[delete])
    loads.invoice_line_merge(spark, source_dir, str(tmp_path))
    add_file(
        source_dir,
        "invoice_line_changes",
        [
            {**late_update, "change_id": 1},
            {**late_update, "change_id": 3, "line_id": 2},
        ],
    )
    assert collect_sorted_tuples(
        loads.invoice_line_merge(spark, source_dir, str(tmp_path)),
        "line_id",
        "last_change_id",
    ) == [(2, 3)]


@pytest.mark.parametrize("stop", [2, 3])
def test_compaction_preserves_records_even_if_interrupted(
    spark, tmp_path, stop_at_commit, stop
):
    table = RecordTable(
        spark, str(tmp_path), ["key"], ["version"], max_recent_batches=1
    )
    table.start_from(columns(spark, key=[1, 2, 3], version=[None, 5, None]))
    table.upsert(columns(spark, key=[1, 1, 2], version=[1, 2, 4]))
    with stop_at_commit(stop):
        table.upsert(columns(spark, key=[4], version=[1]), step="last")
    expected = [(1, 2), (2, 5), (3, None), (4, 1)]
    assert collect_sorted_tuples(table.read()) == expected
    table.settle()
    assert (collect_sorted_tuples(table.read()), table.note("step")) == (
        expected,
        "last",
    )
    assert collect_sorted_tuples(Table(spark, f"{tmp_path}/settled").read()) == expected


def test_stock_level_history_is_independent_of_load_order(
    spark, awkward_dir, tmp_path, stop_at_commit
):
    updates = generate_edge_case_tables()["stock_updates"]
    random.Random(3).shuffle(updates)
    recent = [update for update in updates[900:] if update["changed_at"].month >= 9]
    store = StockLevelHistory(spark, str(tmp_path))
    store.merge(make_source_df(spark, "stock_updates", updates[:900]))
    with stop_at_commit(2):
        store.merge(make_source_df(spark, "stock_updates", recent[:20]))
    for batch in (
        recent[:20],
        [update for update in updates[900:] if update not in recent],
        [],
        recent,
    ):
        store.merge(make_source_df(spark, "stock_updates", batch))
    assert_matches_sql(store.periods.read(), awkward_dir, stock_sql.STOCK_LEVEL_HISTORY)


def test_late_update_splits_validity_period_and_correction_merges_it(
    spark, source, tmp_path
):
    def load_periods():
        history_df = stock.stock_level_history(
            spark, source_dir, DEFAULTS, str(tmp_path)
        )
        return collect_sorted_tuples(
            history_df,
            F.month("valid_from"),
            F.month("valid_to"),
            "on_hand",
            "reading_count",
        )

    levels = {"2025-04-01": 9, "2025-05-01": 5, "2025-08-01": 5}
    on_time_updates = [
        {"changed_at": day, "published_at": day, "on_hand": level}
        for day, level in levels.items()
    ]
    source_dir = source(stock_updates=on_time_updates)
    assert load_periods() == [(4, 5, 9, 1), (5, None, 5, 2)]
    table = Table(spark, f"{tmp_path}/stock_levels/periods")
    may_partition_dirs = table.folders(["2025-05-01"])

    late_update = {"changed_at": "2025-07-01", "published_at": "2025-10-20"}
    add_file(
        source_dir, "stock_updates", [{**late_update, "update_id": 7, "on_hand": 0}]
    )
    assert load_periods() == [(4, 5, 9, 1), (5, 7, 5, 1), (7, 8, 0, 1), (8, None, 5, 1)]
    add_file(
        source_dir, "stock_updates", [{**late_update, "update_id": 8, "on_hand": 5}]
    )
    assert load_periods() == [(4, 5, 9, 1), (5, None, 5, 3)]
    assert table.folders(["2025-05-01"]) == may_partition_dirs != []


def test_partial_backfill_overwrites_only_requested_days(spark, source, tmp_path):
    def run_backfill(lines, days):
        source_dir = source(products=[{}], invoice_lines=lines)
        backfill_df = sales.sales_pace_backfill(
            spark, source_dir, DEFAULTS, str(tmp_path), days=days
        )
        return collect_sorted_tuples(backfill_df, F.dayofmonth("as_of"), "t7")

    late_arriving_line = {
        "delivery_date": "2025-06-27",
        "created_at": "2025-07-02T23:59",
        "cases_sold": 3,
    }
    assert run_backfill(
        [late_arriving_line], Period(date(2025, 7, 1), date(2025, 7, 5))
    ) == [(2, 3), (3, 3), (4, 3), (5, 0)]
    assert run_backfill([], Period(date(2025, 7, 3), date(2025, 7, 4))) == [
        (2, 3),
        (5, 0),
    ]


def test_quality_audit_persists_failed_rows(spark, source, tmp_path):
    source_dir = source(
        ap_invoices=[{}, {"currency": "EUR", "doc_rate": 0}],
        invoice_lines=[{"warehouse": "Attic"}],
    )
    audits.source_quality_audit(spark, source_dir, DEFAULTS, str(tmp_path))
    failures_df = Table(spark, f"{tmp_path}/quality_failures").read()
    assert collect_sorted_tuples(
        failures_df, "table", "rule", F.get_json_object("record", "$.bill_id")
    ) == [
        ("ap_invoices", "rate_unusable", "2"),
        ("invoice_lines", "line_incomplete", None),
        ("invoice_lines", "product_unknown", None),
        ("invoice_lines", "site_unknown", None),
    ]


def test_backfill_window_sums_are_exact_for_fractional_cases(spark, source):
    rng = random.Random(5)
    days = rng.sample(Period(date(2025, 5, 1), date(2025, 9, 30)).days(), 60)
    tenths_by_day = {day: rng.randrange(1, 2000) for day in days}
    lines = [
        {"delivery_date": day, "cases_sold": tenths / 10}
        for day, tenths in tenths_by_day.items()
    ]
    rows = collect_sorted_tuples(
        sales.sales_pace_backfill(spark, source(products=[{}], invoice_lines=lines)),
        "as_of",
        "t7",
        "t30",
    )
    assert len(rows) == 92
    for as_of, *window_sums in rows:
        tenths_by_age = {
            (as_of - day).days: tenths for day, tenths in tenths_by_day.items()
        }
        assert window_sums == [
            sum(tenths for age, tenths in tenths_by_age.items() if 0 <= age <= n) / 10
            for n in (7, 30)
        ]
