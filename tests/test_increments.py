"""A later run takes in everything that is new, and reads and writes only what that touches."""

import json
import os
from pathlib import Path

import pytest

from stocktide import DEFAULTS, catalog
from stocktide.plans import loads, monitors, stock
from stocktide.sinks import Table
from stocktide.stores.records import RecordTable
from tests.support.compare import assert_matches_sql, collect_sorted_tuples
from tests.support.sources import add_file, columns

# Ids this far apart never share a partition.
DISTANT_ID = 1 << 17
JUNE, SEPTEMBER = "2025-06-20", "2025-09-20"
MULTI_PARTITION_LINES = [
    (1, 1, SEPTEMBER),
    (DISTANT_ID, DISTANT_ID, SEPTEMBER),
    (2 * DISTANT_ID, 1, JUNE),
    (3 * DISTANT_ID, DISTANT_ID, JUNE),
]


def line(line_id, product_id, day):
    return {
        "line_id": line_id,
        "product_id": product_id,
        "delivery_date": day,
        "cases_sold": 30,
    }


def make_stock_update(update_id, product_id, day):
    instant = f"{day}T0{update_id % 7}:00"
    return {
        "update_id": update_id,
        "product_id": product_id,
        "changed_at": instant,
        "on_hand": update_id,
    }


def answer(kind, **fields):
    return {
        "object_name": kind,
        "body": json.dumps(
            {"records": [{"ModifiedAt": "2025-10-18T09:00:00", **fields}]}
        ),
    }


NEW_ROWS = {
    "invoice_lines": line(2, 1, SEPTEMBER),
    "invoice_line_changes": {
        **line(1, 1, "2025-10-18"),
        "changed_at": "2025-10-18",
        "published_at": "2025-10-18",
    },
    "stock_updates": make_stock_update(2, 1, SEPTEMBER),
    "crm_responses": answer("receivable", Id=1, Invoice_Status__c="C"),
}


def first_product_range_partitions(*months):
    return {f"2025-{month:02}-01_0" for month in months}


# For each job: the table that gets one more row, and the partitions that may then be read and written.
EXPECTED_PARTITIONS = {
    monitors.stream_daily_sales: ("invoice_lines", set(), {"2025-09-01"}),
    monitors.stream_surge_alerts: (
        "invoice_lines",
        first_product_range_partitions(7, 8, 9, 10, 11),
        first_product_range_partitions(9, 10, 11),
    ),
    monitors.stream_selling_spells: ("invoice_lines", {"0"}, {"0"}),
    monitors.stream_unposted_deliveries: (
        "stock_updates",
        first_product_range_partitions(9),
        first_product_range_partitions(9),
    ),
    monitors.stream_feed_health: (
        "stock_updates",
        {"0", "2025-09-01"},
        {"0", "2025-09-01"},
    ),
    monitors.stream_sales_windows: ("invoice_line_changes", {"0"}, {"0"}),
    monitors.stream_receivable_buckets: ("crm_responses", {"0"}, {"0"}),
    stock.stock_level_history: (
        "stock_updates",
        {"2025-09-01", "open"},
        {"2025-09-01", "open"},
    ),
}


def extract_partition_values(folders):
    return {str(folder).partition("part=")[2] for folder in folders} - {""}


@pytest.mark.parametrize("job", EXPECTED_PARTITIONS, ids=lambda job: job.__name__)
def test_one_more_row_touches_only_its_own_partitions(
    spark, source, tmp_path, monkeypatch, job
):
    table, may_read, may_write = EXPECTED_PARTITIONS[job]
    folder = source(
        products=[{}, {"product_id": DISTANT_ID, "product_code": "P2"}],
        invoice_lines=[line(*each) for each in MULTI_PARTITION_LINES],
        stock_updates=[make_stock_update(*each) for each in MULTI_PARTITION_LINES],
        ar_invoices=[
            {"invoice_id": number, "due_date": day, "balance": 5}
            for number, _, day in MULTI_PARTITION_LINES
        ],
    )
    job(spark, folder, DEFAULTS, str(tmp_path))
    before = set(tmp_path.rglob("part=*"))
    opened = set()
    used = set()
    read, commit = Table.read, Table._commit

    def noting_read(table, partitions=None):
        rows = read(table, partitions)
        opened.update(
            extract_partition_values(Path(path).parent for path in rows.inputFiles())
        )
        return rows

    def noting_commit(*arguments, **options):
        used.update(opened)
        commit(*arguments, **options)

    monkeypatch.setattr(Table, "read", noting_read)
    monkeypatch.setattr(Table, "_commit", noting_commit)
    add_file(folder, table, [NEW_ROWS[table]])
    assert_matches_sql(
        job(spark, folder, DEFAULTS, str(tmp_path)),
        folder,
        catalog.get_reference_sql(job),
    )
    assert (used, extract_partition_values(set(tmp_path.rglob("part=*")) - before)) == (
        may_read,
        may_write,
    )
    assert extract_partition_values(before) > may_read


def test_only_the_partition_that_has_gathered_many_batches_is_folded(spark, tmp_path):
    records = RecordTable(
        spark, str(tmp_path), ["key"], ["version"], max_recent_batches=1
    )
    settled = Table(spark, f"{tmp_path}/settled")
    records.start_from(columns(spark, key=[1, DISTANT_ID], version=[0, 0]))
    first, far = settled.folders()
    records.upsert(columns(spark, key=[1, DISTANT_ID], version=[1, 1]))
    records.upsert(columns(spark, key=[1], version=[2]))
    assert first not in settled.folders() and far in settled.folders()
    assert collect_sorted_tuples(records.read()) == [(1, 2), (DISTANT_ID, 1)]


def test_changes_all_over_a_table_are_not_stored_as_a_file_for_each_partition(
    spark, source, tmp_path
):
    ids = [number * DISTANT_ID for number in range(20)]
    changes = [
        {
            "line_id": line_id,
            "cases_sold": day,
            "changed_at": f"2025-10-{day}",
            "published_at": f"2025-10-{day}",
        }
        for day in (18, 19)
        for line_id in ids
    ]
    folder = source(
        invoice_line_changes=changes,
        crm_responses=[answer("product", Id=number) for number in ids],
    )
    lines = loads.invoice_line_merge(spark, folder, str(tmp_path))
    assert collect_sorted_tuples(lines, "line_id", "cases_sold") == [
        (line_id, 19) for line_id in ids
    ]
    assert len(list(tmp_path.glob("invoice_lines/recent/**/*.parquet"))) == 2
    assert collect_sorted_tuples(
        loads.product_upsert(spark, folder, str(tmp_path)), "product_id"
    ) == [(number,) for number in ids]
    assert len(list(tmp_path.glob("products/records/recent/**/*.parquet"))) == 1


@pytest.mark.parametrize("stop", [2, 3])
def test_wide_batches_are_looked_up_and_folded_with_the_others_even_if_stopped(
    spark, tmp_path, stop_at_commit, stop
):
    records = RecordTable(
        spark, str(tmp_path), ["key"], ["version"], max_recent_batches=1
    )
    settled = Table(spark, f"{tmp_path}/settled")
    records.start_from(
        columns(
            spark, key=[1, 2, DISTANT_ID, 2 * DISTANT_ID], version=[None, None, 5, None]
        )
    )
    untouched = settled.folders()[-1]
    records.upsert(columns(spark, key=[1, DISTANT_ID], version=[2, 4]), wide=True)
    records.upsert(columns(spark, key=[1], version=[1]))
    assert collect_sorted_tuples(records.read_some(columns(spark, key=[1]))) == [(1, 2)]
    assert collect_sorted_tuples(records.read(["0"])) == [(1, 2), (2, None)]

    with stop_at_commit(stop):
        records.upsert(columns(spark, key=[3 * DISTANT_ID], version=[1]), wide=True)
    expected = [
        (1, 2),
        (2, None),
        (DISTANT_ID, 5),
        (2 * DISTANT_ID, None),
        (3 * DISTANT_ID, 1),
    ]
    assert collect_sorted_tuples(records.read()) == expected
    records.settle()
    assert collect_sorted_tuples(settled.read()) == expected
    assert (
        untouched in settled.folders()
        and Table(spark, f"{tmp_path}/recent").folders() == []
    )


def test_a_file_that_lands_late_with_older_stamps_is_merged_too(
    spark, source, tmp_path
):
    def level(day, on_hand):
        instant = f"2025-05-0{day}"
        return {
            "update_id": day,
            "changed_at": instant,
            "published_at": instant,
            "on_hand": on_hand,
        }

    folder = source(stock_updates=[level(1, 5), level(3, 5)])
    stock.stock_level_history(spark, folder, DEFAULTS, str(tmp_path))
    add_file(folder, "stock_updates", [level(2, 0)])
    periods = stock.stock_level_history(spark, folder, DEFAULTS, str(tmp_path))
    assert [
        on_hand
        for _, on_hand in collect_sorted_tuples(periods, "valid_from", "on_hand")
    ] == [5, 0, 5]


def test_another_batch_of_the_same_day_and_size_is_applied(spark, source, tmp_path):
    for number in (1, 2):
        delete = {"change_id": number, "op": "delete", "line_id": number}
        changes = [{**delete, "changed_at": "2025-10-19", "published_at": "2025-10-19"}]
        folder = source(invoice_lines=[{}] * 3, invoice_line_changes=changes)
        lines = loads.invoice_line_merge(spark, folder, str(tmp_path))
    assert collect_sorted_tuples(lines, "line_id") == [(3,)]


def test_a_newer_extract_replaces_the_first_under_the_answers_merged_so_far(
    spark, source, tmp_path
):
    first = source(
        products=[{"country": "Chile"}, {}],
        crm_responses=[answer("product", Id=1, ProductCode="New")],
    )
    loads.product_upsert(spark, first, str(tmp_path))
    merged = loads.product_upsert(
        spark, source(products=[{"country": "Peru"}, {"product_id": 3}]), str(tmp_path)
    )
    assert collect_sorted_tuples(merged, "product_id", "product_code", "country") == [
        (1, "New", "Peru"),
        (3, "P1", None),
    ]


@pytest.mark.parametrize(
    "job",
    [
        loads.history_restate,
        monitors.stream_sales_windows,
        monitors.stream_receivable_buckets,
    ],
    ids=lambda job: job.__name__,
)
def test_totals_follow_an_extract_that_has_grown(spark, source, tmp_path, job):
    folder = source(
        invoice_line_changes=[NEW_ROWS["invoice_line_changes"]],
        crm_responses=[NEW_ROWS["crm_responses"]],
    )
    rows_before = job(spark, folder, DEFAULTS, str(tmp_path)).count()
    add_file(folder, "sales_history", [{"delivery_date": "8/1/2025", "cases_sold": 1}])
    add_file(folder, "invoice_lines", [line(*each) for each in MULTI_PARTITION_LINES])
    add_file(folder, "ar_invoices", [{"due_date": SEPTEMBER, "balance": 5}] * 2)
    totals = job(spark, folder, DEFAULTS, str(tmp_path))
    assert (
        assert_matches_sql(totals, folder, catalog.get_reference_sql(job)) > rows_before
    )
