"""Tests for the physical plan properties that let jobs scale to very large tables."""

import re

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from stocktide import DEFAULTS, Settings, catalog, streaming
from stocktide.plans import cash, history, loads, sales, stock
from stocktide.skew import latest
from stocktide.skew.joins import MAX_ROWS_PER_KEY
from stocktide.sources import Extract
from stocktide.sources.sites import COMPANY
from tests.support.compare import assert_matches_sql, collect_sorted_tuples

# Jobs that build a single lazy query, so the returned DataFrame's plan covers all their work.
SINGLE_PLAN_JOBS = """
    demand_forecast projected_stock stockout_outlook replenishment_plan transfer_plan dead_stock safety_stock
    stock_value_rollup stock_turnover sales_pace growth_decline_flags run_rate_backtest
    weekly_sales yoy_trend_series seasonal_index sales_anomalies forecast_backtest demand_trend_fit
    smoothed_demand_forecast intermittent_demand_forecast ledger_by_account currency_exposure latest_terms
    terms_changes history_invoice_reconciliation approx_family_buyers approx_order_size_quantiles
""".split()


@pytest.fixture(autouse=True)
def nothing_is_small(configure):
    """Disable automatic broadcast joins so queries are planned as if every table were large."""
    configure(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "2000",
        }
    )


def get_executed_plan(df):
    return df._jdf.queryExecution().executedPlan().toString()


def find_file_scans(df, table):
    return [
        line
        for line in get_executed_plan(df).splitlines()
        if "FileScan" in line and f"{table}.parquet" in line
    ]


def test_all_five_reports_share_one_scan_of_each_fact_table(spark, sample_dir):
    projection_df = stock.projected_stock(spark, sample_dir)
    assert (
        len(find_file_scans(projection_df, "invoice_lines"))
        == len(find_file_scans(projection_df, "sales_history"))
        == 1
    )


def test_sales_windows_push_down_date_filters_and_prune_columns(spark, sample_dir):
    (scan,) = find_file_scans(sales.sales_pace(spark, sample_dir), "invoice_lines")
    assert (
        "GreaterThanOrEqual(delivery_date,2025-06-19), LessThanOrEqual(delivery_date,2025-10-31)"
        in scan
    )
    assert scan.endswith(
        "struct<product_id:bigint,warehouse:string,delivery_date:date,cases_sold:double>"
    )


@pytest.mark.parametrize("name", ["positive_sales", "sales_pace"])
def test_filter_excluding_returns_is_pushed_down(spark, sample_dir, name):
    (scan,) = find_file_scans(
        catalog.discover_jobs()[name](spark, sample_dir), "invoice_lines"
    )
    assert "GreaterThan(cases_sold,0.0)" in scan


def test_single_site_outlook_pushes_down_warehouse_filter(spark, sample_dir):
    extract = Extract(spark, sample_dir)
    illinois_df = stock.build_outlook(extract, DEFAULTS, extract.sites()[2:3])
    for table in ("invoice_lines", "sales_history"):
        assert "EqualTo(warehouse,ILL1)" in find_file_scans(illinois_df, table)[0]


def test_history_filters_are_pushed_down_and_dates_are_parsed_once(spark, sample_dir):
    index_df = history.seasonal_index(spark, sample_dir)
    assert (
        "EqualTo(sample,N), Not(EqualTo(warehouse,DSW))"
        in find_file_scans(index_df, "sales_history")[0]
    )
    assert (
        sum("RLIKE" in line for line in get_executed_plan(index_df).splitlines()) == 1
    )


@pytest.mark.parametrize(
    "name", ["products_with_history", "stock_with_history", "trend_yoy"]
)
def test_history_join_does_not_scan_invoice_lines(spark, sample_dir, name):
    df = catalog.discover_jobs()[name](spark, sample_dir)
    assert (
        len(find_file_scans(df, "sales_history")),
        find_file_scans(df, "invoice_lines"),
    ) == (1, [])


def test_history_is_cleaned_in_one_scan_and_read_with_date_pushdown(
    spark, sample_dir, tmp_path, monkeypatch
):
    written_dfs = []
    original_save = DataFrameWriter.save

    def spy_save(writer, path, **options):
        written_dfs.append(writer._df)
        original_save(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "save", spy_save)
    loads.history_clean(spark, sample_dir, DEFAULTS, str(tmp_path))
    assert [len(find_file_scans(df, "sales_history")) for df in written_dfs] == [1]

    index_df = history.seasonal_index(
        spark, "nowhere", Settings(cleaned_history=str(tmp_path))
    )
    assert "GreaterThanOrEqual(delivery_date,2022-10-01)" in get_executed_plan(
        index_df
    ) and "RLIKE" not in get_executed_plan(index_df)
    assert_matches_sql(
        index_df, sample_dir, catalog.get_reference_sql(history.seasonal_index)
    )


def test_skewed_product_family_uses_salted_joins(spark, source):
    sale = {"delivery_date": "2025-09-20", "cases_sold": 3}
    extract = Extract(
        spark, source(products=[{}], invoice_lines=[sale], sales_history=[sale])
    )
    skewed_df = extract.products.withColumn(
        "product_id", F.explode(F.sequence(F.lit(1), F.lit(MAX_ROWS_PER_KEY + 1)))
    )
    outlook_df = stock.build_outlook(
        extract.replacing(products=skewed_df), DEFAULTS, [COMPANY]
    )
    product_joins = re.findall(
        r"SortMergeJoin .*product_(?:code|family).*", get_executed_plan(outlook_df)
    )
    assert len(product_joins) == 2 and all("_salt" in join for join in product_joins)
    assert collect_sorted_tuples(outlook_df.groupBy("t30", "sales_m1").count()) == [
        (3, 3, MAX_ROWS_PER_KEY + 1)
    ]


def test_cash_flow_pushes_down_status_filter_and_prunes_remarks(spark, sample_dir):
    (scan,) = find_file_scans(cash.ledger_by_account(spark, sample_dir), "po_lines")
    assert "EqualTo(status,O)" in scan and "remarks" not in scan


def test_stock_by_site_needs_no_shuffle(spark, sample_dir):
    assert "Exchange" not in get_executed_plan(
        stock.stock_by_warehouse(spark, sample_dir)
    )


def test_reorder_replay_iterates_only_over_days_with_demand(spark, sample_dir):
    plan = get_executed_plan(stock.reorder_policy_replay(spark, sample_dir))
    assert "aggregate(coalesce(by_day" in plan and "[0,1,2,3," not in plan


def test_latest_drops_old_versions_before_shuffle(spark, sample_dir):
    plan = get_executed_plan(
        latest(
            Extract(spark, sample_dir).invoice_line_changes, ["line_id"], ["changed_at"]
        )
    )
    assert re.search(r"Exchange.*WindowGroupLimit[^\n]*Partial", plan, re.DOTALL)


def test_micro_batches_use_aqe_to_allow_skew_join_splitting(
    spark, awkward_dir, tmp_path
):
    plans = []

    class SellingSpellsSpy(streaming.SellingSpells):
        def apply(self, batch_df, batch_id):
            plans.append(get_executed_plan(batch_df.distinct()))

    SellingSpellsSpy(spark, str(tmp_path)).start(
        Extract(spark, awkward_dir).stream("invoice_lines")
    ).awaitTermination()
    assert plans[0].startswith("AdaptiveSparkPlan")
