"""Tests for the tables and CSV exports that a refresh writes to the output directory."""

import csv
from dataclasses import replace
from datetime import date
from pathlib import Path

import pyarrow.parquet as pq
import pytest

from stocktide import DEFAULTS
from stocktide.plans import reports, reports_sql
from stocktide.plans.cash import account_statement_sheet
from stocktide.plans.cash_sql import LEDGER_BY_ACCOUNT
from stocktide.plans.history import (
    monthly_history_matrix,
    monthly_history_matrix_by_warehouse,
)
from stocktide.plans.history_sql import MONTHLY_HISTORY, MONTHLY_HISTORY_BY_WAREHOUSE
from stocktide.plans.loads_sql import on_current_tables
from stocktide.plans.sales import sales_windows
from stocktide.plans.shared_sql import PAST_SALES
from stocktide.plans.stages import cash_flow_sheet, product_index
from stocktide.plans.stages_sql import MANAGED_HISTORY, PRODUCT_INDEX
from stocktide.sinks import Table
from stocktide.sources import SchemaError
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import (
    assert_matches_sql,
    assert_same_rows,
    fetch_sql_rows,
    collect_sorted_tuples,
)
from tests.support.sources import SITES, make_arrow_table

TODAY = DEFAULTS.as_of
YESTERDAY = date(2025, 10, 16)
ALL_REPORTS = ("Global", "NJ", "CA", "IL", "VA", "Cash Flow")


def read_stored_rows(table):
    """Read a table's Parquet files in filename order, as an external consumer would."""
    (data_dir,) = table.folders()
    return [
        row
        for path in sorted(Path(data_dir).glob("*.parquet"))
        for row in pq.read_table(path).to_pylist()
    ]


def sort_nulls_last(values):
    return sorted(values, key=lambda value: (value is None, value))


@pytest.fixture(scope="module")
def published(spark, awkward_dir, tmp_path_factory):
    output_dir = str(tmp_path_factory.mktemp("published"))
    reports.full_refresh(spark, awkward_dir, DEFAULTS, output_dir)
    return reports.open_publication(spark, output_dir)


@pytest.fixture
def yesterdays(spark, awkward_dir, tmp_path):
    """Return an output directory with all reports published as of the previous day."""
    reports.full_refresh(
        spark, awkward_dir, replace(DEFAULTS, as_of=YESTERDAY), str(tmp_path)
    )
    return str(tmp_path)


@pytest.mark.parametrize(
    ("name", "width", "rows", "hidden"),
    [
        ("Global", 38, reports_sql.GLOBAL_REPORT, "product_id"),
        ("NJ", 34, reports_sql.RECEIVING_WAREHOUSE_REPORT, "product_id"),
        (
            "CA",
            33,
            reports_sql.TRANSFER_WAREHOUSE_REPORTS + " AND report = 'CA'",
            "report, product_id",
        ),
        (
            "IL",
            32,
            reports_sql.TRANSFER_WAREHOUSE_REPORTS + " AND report = 'IL'",
            "report, product_id, on_order",
        ),
        (
            "VA",
            32,
            reports_sql.TRANSFER_WAREHOUSE_REPORTS + " AND report = 'VA'",
            "report, product_id, on_order",
        ),
    ],
    ids=ALL_REPORTS[:5],
)
def test_stock_report_has_expected_columns_rows_and_sort_order(
    published, awkward_dir, name, width, rows, hidden
):
    table = published.table(name)
    assert len(table.read().columns) == width
    assert_matches_sql(
        table.read(), awkward_dir, f"SELECT * EXCLUDE ({hidden}) FROM ({rows})"
    )
    descriptions = [row["description"] for row in read_stored_rows(table)]
    assert descriptions == sort_nulls_last(descriptions)


def test_cash_flow_report_has_one_row_per_ledger_and_oldest_bucket_first(
    spark, published, awkward_dir
):
    rows = read_stored_rows(published.table("Cash Flow"))
    type_col, oldest_bucket, *months = rows[0]
    assert (type_col, oldest_bucket, months) == (
        "type",
        "3+ Months Ago",
        sorted(months),
    )
    assert [row["type"] for row in rows] == [
        "Accounts Receivable",
        "Accounts Payable",
        "Purchase Order",
    ]
    cells = [
        (row["type"], bucket, row[bucket])
        for row in rows
        for bucket in (oldest_bucket, *months)
    ]
    non_null_cells = [cell for cell in cells if cell[-1] is not None]
    assert_same_rows(
        non_null_cells, fetch_sql_rows(awkward_dir, reports_sql.CASH_FLOW_REPORT)
    )
    assert [
        row.asDict() for row in cash_flow_sheet(spark, awkward_dir).collect()
    ] == rows


def test_history_rows_with_unparseable_dates_are_quarantined(published, awkward_dir):
    [(invalid_date_count,)] = fetch_sql_rows(
        awkward_dir,
        f"SELECT count(*) - (SELECT count(*) FROM {PAST_SALES}) {MANAGED_HISTORY}",
    )
    quarantined_rows = published.set_aside.read().collect()
    assert sum(row.row_count for row in quarantined_rows) == invalid_date_count
    assert "TBD" in {row.date_text for row in quarantined_rows}


def test_single_site_refresh_preserves_quarantined_rows_of_other_sites(
    spark, awkward_dir, yesterdays
):
    quarantine_table = reports.open_publication(spark, yesterdays).set_aside
    rows_before = collect_sorted_tuples(quarantine_table.read())
    reports.refresh_reports(spark, awkward_dir, DEFAULTS, yesterdays, names=["IL"])
    assert collect_sorted_tuples(quarantine_table.read()) == rows_before


def test_refresh_from_feeds_publishes_applied_changes(
    spark, awkward_dir, source, published, tmp_path
):
    tables = generate_edge_case_tables()
    cutoff = date(2025, 10, 25)
    included_updates = [
        update
        for update in tables["stock_updates"]
        if update["changed_at"].date() <= cutoff
    ]
    reports.refresh_from_feeds(
        spark, awkward_dir, DEFAULTS, str(tmp_path), through=cutoff
    )
    global_df = reports.open_publication(spark, str(tmp_path)).table("Global").read()
    expected_sql = f"SELECT * EXCLUDE (product_id) FROM ({on_current_tables(reports_sql.GLOBAL_REPORT)})"
    assert_matches_sql(
        global_df, source(**{**tables, "stock_updates": included_updates}), expected_sql
    )
    assert collect_sorted_tuples(global_df) != collect_sorted_tuples(
        published.table("Global").read()
    )


def test_refresh_from_feeds_keeps_sales_stock_and_as_of_date_consistent(
    spark, source, tmp_path
):
    timestamps = {"changed_at": "2025-10-25T12:00", "published_at": "2025-10-25T12:00"}
    source_dir = source(
        products=[
            {
                "nj_on_hand": 100,
                "nj_available": 100,
                "nj_item_cost": 2,
                "total_on_hand": 110,
            }
        ],
        invoice_line_changes=[
            {**timestamps, "delivery_date": "2025-10-25", "cases_sold": 97}
        ],
        stock_updates=[{**timestamps, "on_hand": 3}],
    )
    reports.refresh_from_feeds(spark, source_dir, DEFAULTS, str(tmp_path))
    publication = reports.open_publication(spark, str(tmp_path))
    assert publication.locate("NJ").as_of == date(2025, 10, 25)
    site_df = publication.table("NJ").read()
    assert collect_sorted_tuples(site_df, "on_hand", "inv_value", "t7", "run_rate") == [
        (3, 6, 97, 97 / (25 / 31))
    ]
    assert collect_sorted_tuples(
        publication.table("Global").read(), "total_on_hand"
    ) == [(13,)]
    with pytest.raises(ValueError, match="already hold changes after 2025-10-24"):
        reports.refresh_from_feeds(
            spark, source_dir, DEFAULTS, str(tmp_path), through=date(2025, 10, 24)
        )


def test_locate_returns_table_and_csv_from_same_refresh_after_failure(
    spark, source, tmp_path, stop_at_commit
):
    def refresh(products):
        reports.refresh_reports(
            spark,
            source(products=products),
            DEFAULTS,
            str(tmp_path),
            names=["IL"],
            sheets=True,
        )

    def get_row_counts():
        location = publication.locate("IL")
        (csv_path,) = Path(location.sheet).glob("*.csv")
        return (
            pq.read_table(location.table).num_rows,
            len(csv_path.read_text().splitlines()) - 1,
        )

    publication = reports.open_publication(spark, str(tmp_path))
    refresh([{"il_on_hand": 1}] * 2)
    with stop_at_commit(2):
        publication.publish("IL", publication.table("IL").read().limit(1), TODAY)
    assert get_row_counts() == (2, 2)
    refresh([])
    assert get_row_counts() == (0, 0)
    with pytest.raises(FileNotFoundError, match="no report named 'il'"):
        publication.locate("il")


def test_core_refresh_leaves_small_site_reports_unchanged(
    spark, awkward_dir, yesterdays
):
    publication = reports.open_publication(spark, yesterdays)
    dirs_before = {name: publication.table(name).folders() for name in ("IL", "VA")}
    as_of_by_report = dict(
        collect_sorted_tuples(
            reports.core_refresh(spark, awkward_dir, DEFAULTS, yesterdays),
            "report",
            "as_of",
        )
    )
    assert as_of_by_report == {
        name: YESTERDAY if name in dirs_before else TODAY for name in ALL_REPORTS
    }
    assert {
        name: publication.table(name).folders() for name in dirs_before
    } == dirs_before


def test_refresh_with_empty_input_clears_only_requested_report(
    spark, empty_dir, yesterdays
):
    status_df = reports.refresh_reports(
        spark, empty_dir, DEFAULTS, yesterdays, names=["IL"]
    )
    assert collect_sorted_tuples(
        status_df.filter("row_count = 0 OR as_of > '2025-10-16'")
    ) == [("IL", TODAY, 0, 0.0)]
    assert status_df.count() == 6


def test_removed_site_gets_empty_report(spark, source, yesterdays):
    source_dir = source(
        products=[{"nj_on_hand": 1, "va_on_hand": 1}], warehouses=SITES[:1]
    )
    status_df = reports.full_refresh(spark, source_dir, DEFAULTS, yesterdays)
    row_counts = dict(
        collect_sorted_tuples(
            status_df.filter(status_df.as_of == TODAY), "report", "row_count"
        )
    )
    assert row_counts == {
        "Global": 1,
        "NJ": 1,
        "CA": 0,
        "IL": 0,
        "VA": 0,
        "Cash Flow": 3,
    }


def test_unknown_report_name_raises_before_writing(spark, awkward_dir, tmp_path):
    with pytest.raises(reports.UnknownReportError, match="va"):
        reports.refresh_reports(
            spark, awkward_dir, DEFAULTS, str(tmp_path), names=["IL", "va"]
        )
    assert not list(tmp_path.iterdir())


def test_schema_error_in_one_source_prevents_all_report_writes(spark, source, tmp_path):
    source_dir = source(
        ar_invoices=make_arrow_table("ar_invoices", []).drop_columns("balance")
    )
    with pytest.raises(SchemaError, match="balance"):
        reports.full_refresh(spark, source_dir, DEFAULTS, str(tmp_path))
    assert not list(tmp_path.iterdir())


def test_interrupted_refresh_is_atomic_per_report_and_completes_on_rerun(
    spark, awkward_dir, yesterdays, stop_at_commit
):
    publication = reports.open_publication(spark, yesterdays)
    old = collect_sorted_tuples(publication.status(ALL_REPORTS))
    with stop_at_commit(4):
        reports.full_refresh(spark, awkward_dir, DEFAULTS, yesterdays)
    interrupted = collect_sorted_tuples(publication.status(ALL_REPORTS))

    new = collect_sorted_tuples(
        reports.full_refresh(spark, awkward_dir, DEFAULTS, yesterdays)
    )
    assert_same_rows(new, fetch_sql_rows(awkward_dir, reports_sql.FULL_REFRESH))
    assert interrupted not in (old, new) and all(
        row in pair for row, *pair in zip(interrupted, old, new, strict=True)
    )


def test_csv_export_has_month_name_headers_and_stays_in_sync(
    spark, awkward_dir, empty_dir, published, tmp_path
):
    sheet_df = reports.global_report_sheet(spark, awkward_dir, DEFAULTS, str(tmp_path))
    assert_same_rows(sheet_df.collect(), published.table("Global").read().collect())
    with next(tmp_path.rglob("*.csv")).open(encoding="utf-8") as csv_file:
        header = next(csv.reader(csv_file))
    assert header == sheet_df.columns
    assert {
        "Sold in September 2024",
        "Forecast for January 2026",
        "Opening stock for February 2026",
    } < set(header)

    reports.global_report(spark, empty_dir, DEFAULTS, str(tmp_path))
    assert (
        reports.open_publication(spark, str(tmp_path)).sheet("Global").read().isEmpty()
    )


def test_sorted_outputs_stay_sorted_across_files(
    spark, sample_dir, tmp_path, configure
):
    configure({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    sales_windows(spark, sample_dir, DEFAULTS, str(tmp_path))
    names = [
        row["item_name"]
        for row in read_stored_rows(Table(spark, f"{tmp_path}/sales_windows"))
    ]
    assert (
        names == sort_nulls_last(names) and len(list(tmp_path.rglob("*.parquet"))) > 1
    )
    assert list(
        map(tuple, product_index(spark, sample_dir).collect())
    ) == fetch_sql_rows(sample_dir, PRODUCT_INDEX)


@pytest.mark.parametrize("tables", ["awkward_dir", "empty_dir"])
def test_history_matrix_pivots_history_by_month(spark, request, tables):
    source_dir = request.getfixturevalue(tables)
    matrix_df = monthly_history_matrix(spark, source_dir)
    months = matrix_df.columns[2:]
    cells = [
        (*row[:2], date.fromisoformat(f"{month}-01"), row[month])
        for row in matrix_df.collect()
        for month in months
    ]
    assert months == sorted(months)
    assert_same_rows(cells, fetch_sql_rows(source_dir, MONTHLY_HISTORY))


def get_non_empty_cells(df, num_keys):
    """Unpivot a DataFrame into (*keys, column name, value) tuples, skipping null values."""
    rows = df.collect()
    return [
        (*row[:num_keys], name, row[name])
        for row in rows
        for name in df.columns[num_keys:]
        if row[name] is not None
    ]


def test_history_matrix_is_written_for_every_site_even_without_sales(
    spark, source, tmp_path
):
    source_dir = source(
        sales_history=[
            row
            for row in generate_edge_case_tables()["sales_history"]
            if row["warehouse"] != "VAW1"
        ]
    )
    monthly_history_matrix_by_warehouse(spark, source_dir, DEFAULTS, str(tmp_path))
    paths = sorted((tmp_path / "site_history_matrices").iterdir())
    sheet_dfs = [Table(spark, str(path), file_format="csv").read() for path in paths]
    assert [path.name for path in paths] == ["ca", "il", "nj", "va"]
    assert all(df.columns[3:] == sorted(sheet_dfs[0].columns[3:]) for df in sheet_dfs)
    long_form = fetch_sql_rows(source_dir, MONTHLY_HISTORY_BY_WAREHOUSE)
    expected = [(*key, f"{month:%Y-%m}", cases) for *key, month, cases in long_form]
    assert_same_rows(
        (cell for df in sheet_dfs for cell in get_non_empty_cells(df, 3)), expected
    )


def test_each_ledger_statement_contains_only_its_own_buckets(
    spark, awkward_dir, tmp_path
):
    account_statement_sheet(spark, awkward_dir, DEFAULTS, str(tmp_path))
    for ledger in ("accounts_receivable", "accounts_payable", "purchase_order"):
        sheet_df = Table(
            spark, f"{tmp_path}/account_statements/{ledger}", file_format="csv"
        ).read()
        select_list = "account, coalesce(bucket, 'undated'), balance"
        ledger_sql = f"SELECT {select_list} FROM ({LEDGER_BY_ACCOUNT}) WHERE type ILIKE '{ledger}'"
        expected = fetch_sql_rows(awkward_dir, ledger_sql)
        assert_same_rows(get_non_empty_cells(sheet_df, 1), expected)
        assert sheet_df.columns == [
            "account",
            "3+ Months Ago",
            *sorted({row[1] for row in expected} - {"3+ Months Ago"}),
        ]
