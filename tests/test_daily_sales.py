"""Tests that invoice line batches load into the daily sales table with few shuffles, with or without product skew."""

from datetime import date

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql import functions as F

from stocktide import DEFAULTS
from stocktide.operators.sales import HIGH_VOLUME_PRODUCT_ROWS, aggregate_by_code
from stocktide.plans import monitors
from stocktide.sources import Extract
from tests.support.compare import collect_sorted_tuples
from tests.support.shuffles import count_shuffled_rows
from tests.support.sources import add_file

MAY, JUNE = date(2025, 5, 31), date(2025, 6, 1)


@pytest.fixture
def shuffled(monkeypatch, configure):
    """Record the shuffled row count of each table write, with auto-broadcast off to simulate a large products table."""
    configure({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    counts, original_save = [], DataFrameWriter.save

    def counting_save(writer, path, **options):
        counts.append(count_shuffled_rows(writer._df))
        original_save(writer, path, **options)

    monkeypatch.setattr(DataFrameWriter, "save", counting_save)
    return counts


def test_low_volume_products_shuffle_only_for_join_aggregation_and_write(
    spark, source, shuffled
):
    products = [{"product_code": f"P{i}"} for i in range(10)]
    days = [f"2025-{month:02}-01" for month in range(1, 13)]
    lines = [
        {"product_id": product_id, "delivery_date": day}
        for product_id in range(1, 11)
        for day in days
    ]
    assert monitors.stream_daily_sales(
        spark, source(products=products, invoice_lines=lines)
    ).count() == len(lines)
    assert shuffled == [3 * len(lines) + len(products)]


@pytest.mark.parametrize(
    ("threshold", "join"), [("-1", "ShuffledHashJoin"), ("10m", "BroadcastHashJoin")]
)
def test_product_code_lookup_uses_hash_join(spark, source, configure, threshold, join):
    configure({"spark.sql.autoBroadcastJoinThreshold": threshold})
    extract = Extract(spark, source(products=[{}], invoice_lines=[{}]))
    aggregations = {"cases_sold": F.sum("cases_sold")}
    totals_df = aggregate_by_code(
        extract.invoice_lines,
        extract.products,
        ["warehouse"],
        aggregations,
        busy_only=True,
    )
    (inner_join,) = (
        line
        for line in totals_df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .splitlines()
        if "Inner" in line
    )
    assert join in inner_join and "BuildRight" in inner_join


def test_high_volume_product_is_aggregated_before_join(spark, source, shuffled):
    lines = [{"delivery_date": MAY}] * (HIGH_VOLUME_PRODUCT_ROWS + 1)
    daily_sales_df = monitors.stream_daily_sales(
        spark, source(products=[{}], invoice_lines=lines)
    )
    assert collect_sorted_tuples(daily_sales_df) == [
        ("P1", "SBC1", MAY, len(lines), len(lines))
    ]
    assert 0 < sum(shuffled) < 10


@pytest.mark.parametrize(
    "copies", [2, HIGH_VOLUME_PRODUCT_ROWS + 1], ids=["quiet", "busy"]
)
def test_handles_nulls_duplicate_ids_and_shared_codes(spark, source, tmp_path, copies):
    product_codes = [(1, "A"), (2, "A"), (3, "B"), (3, "B"), (4, None), (None, "C")]
    base_line = {"line_id": 1, "delivery_date": MAY, "cases_sold": 0.5}
    included = [{}, {"warehouse": None}, {"product_id": 3, "delivery_date": JUNE}]
    excluded = [
        {"delivery_date": None},
        *({"product_id": product_id} for product_id in (4, 5, None)),
    ]
    excluded += [{"cases_sold": cases} for cases in (None, 0, -1, float("nan"))]
    source_dir = source(
        products=[
            {"product_id": product_id, "product_code": code}
            for product_id, code in product_codes
        ],
        invoice_lines=[base_line | overrides for overrides in included + excluded]
        * copies
        + [base_line | {"product_id": 2}],
    )
    unchanged_rows = [
        ("A", None, MAY, copies / 2, copies),
        ("B", "SBC1", JUNE, copies, 2 * copies),
    ]
    for line_count in (copies + 1, copies + 2):
        daily_sales_df = monitors.stream_daily_sales(
            spark, source_dir, DEFAULTS, str(tmp_path)
        )
        assert collect_sorted_tuples(daily_sales_df) == [
            ("A", "SBC1", MAY, line_count / 2, line_count),
            *unchanged_rows,
        ]
        add_file(source_dir, "invoice_lines", [base_line])
