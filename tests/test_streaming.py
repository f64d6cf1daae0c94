"""The monitors end up with the batch result, however their input arrives and wherever they are stopped."""

import os
import random
import shutil
from contextlib import suppress
from dataclasses import replace
from datetime import date
from pathlib import Path

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from stocktide import DEFAULTS, catalog, streaming
from stocktide.folder import Folder
from stocktide.plans import monitors
from stocktide.sources import Extract
from stocktide.stores.exports import ExportStore
from tests.support.awkward import generate_edge_case_tables
from tests.support.compare import assert_matches_sql, collect_sorted_tuples
from tests.support.sources import HEADER, add_file

STREAMED_TABLES = {
    monitors.stream_daily_sales: ["invoice_lines"],
    monitors.stream_order_intake: ["invoice_lines"],
    monitors.stream_history_files: ["history_csv_lines"],
    monitors.stream_sales_windows: ["invoice_line_changes"],
    monitors.stream_surge_alerts: ["invoice_lines"],
    monitors.stream_selling_spells: ["invoice_lines"],
    monitors.stream_stock_cover: ["stock_updates"],
    monitors.stream_feed_health: ["stock_updates"],
    monitors.stream_unposted_deliveries: ["invoice_lines", "stock_updates"],
    monitors.stream_receivable_buckets: ["crm_responses"],
}


def run_with_crash_after_each_table(monkeypatch, run):
    """Run until done, being killed right after the first commit to each table. Returns the number of stops."""
    stopped_after = set()
    create_text = Folder.create_text

    def commit_then_stop(folder, name, text):
        create_text(folder, name, text)
        if folder.path not in stopped_after:
            stopped_after.add(folder.path)
            raise InterruptedError("stopped for the test")

    with monkeypatch.context() as patch:
        patch.setattr(Folder, "create_text", commit_then_stop)
        for stops in range(5):
            with suppress(StreamingQueryException):
                run()
                return stops
        return run()


@pytest.mark.parametrize("job", STREAMED_TABLES, ids=lambda job: job.__name__)
def test_any_order_batching_and_stop_gives_the_batch_result(
    spark, source, tmp_path, monkeypatch, job
):
    tables, arrivals = generate_edge_case_tables(), {}
    for name in STREAMED_TABLES[job]:
        rows = tables[name]
        random.Random(11).shuffle(rows)
        tables[name], arrivals[name] = rows[: len(rows) // 2], [
            rows[len(rows) // 2 : -8],
            rows[-8:],
        ]
    folder = source(**tables)

    def run():
        return job(spark, folder, output_dir=str(tmp_path))

    def arrive():
        for name, batches in arrivals.items():
            add_file(folder, name, batches.pop(0))

    run()
    arrive()
    assert run_with_crash_after_each_table(monkeypatch, run) > 0
    arrive()
    assert_matches_sql(run(), folder, catalog.get_reference_sql(job))


def test_a_backlog_in_partition_folders_is_worked_off_in_several_batches(
    spark, sample_dir, tmp_path
):
    Extract(spark, sample_dir).stock_updates.write.parquet(
        f"{tmp_path}/stock_updates.parquet", partitionBy="warehouse"
    )
    health = monitors.stream_feed_health(
        spark, str(tmp_path), replace(DEFAULTS, stream_batch_bytes=1), str(tmp_path)
    )
    assert_matches_sql(
        health, sample_dir, catalog.get_reference_sql(monitors.stream_feed_health)
    )
    assert (
        streaming.FeedHealth(spark, f"{tmp_path}/feed_health").hours.note("batch") == 3
    )


def test_a_monitor_can_start_before_the_first_file_has_landed(spark, tmp_path):
    (tmp_path / "stock_updates.parquet").mkdir()
    assert monitors.stream_feed_health(spark, str(tmp_path)).collect() == []


def test_a_running_monitor_takes_in_files_as_they_land(spark, source, tmp_path):
    folder = source(
        products=[{}],
        invoice_lines=[
            {"delivery_date": "2025-01-05"},
            {"delivery_date": "2025-10-01"},
        ],
    )
    extract = Extract(spark, folder)
    monitor = streaming.DailySales(spark, str(tmp_path), extract.products)
    query = monitor.start(
        extract.stream("invoice_lines", max_bytes_per_batch=2**20),
        interval="100 milliseconds",
    )
    try:
        query.processAllAvailable()
        january = monitor.days.folders(["2025-01-01"])
        add_file(
            folder,
            "invoice_lines",
            [{"line_id": 3, "delivery_date": "2025-10-01", "cases_sold": 2.5}],
        )
        query.processAllAvailable()
    finally:
        query.stop()
    assert collect_sorted_tuples(monitor.result(), "cases", "line_count") == [
        (1.0, 1),
        (3.5, 2),
    ]
    assert monitor.days.folders(["2025-01-01"]) == january != []


def test_the_hourly_state_stays_in_a_few_partitions_on_a_large_cluster(
    spark, awkward_dir, tmp_path, configure
):
    configure({"spark.sql.shuffle.partitions": "20000"})
    intake = monitors.stream_order_intake(spark, awkward_dir, DEFAULTS, str(tmp_path))
    stores = list(tmp_path.glob("order_intake/checkpoint/state/0/[0-9]*"))
    assert (
        len(stores) == streaming.OrderIntake.STATE_PARTITIONS and not intake.isEmpty()
    )
    assert spark.conf.get("spark.sql.shuffle.partitions") == "20000"


def test_a_late_line_unites_two_spells_however_old_its_file(spark, source, tmp_path):
    folder = source(
        invoice_lines=[{"delivery_date": "2025-01-31"}, {"delivery_date": "2025-04-01"}]
    )
    assert (
        monitors.stream_selling_spells(spark, folder, DEFAULTS, str(tmp_path)).count()
        == 2
    )
    os.utime(
        add_file(
            folder, "invoice_lines", [{"line_id": 3, "delivery_date": "2025-03-02"}]
        ),
        (1, 1),
    )
    spells = monitors.stream_selling_spells(spark, folder, DEFAULTS, str(tmp_path))
    assert collect_sorted_tuples(spells, "first_sale", "last_sale", "line_count") == [
        (date(2025, 1, 31), date(2025, 4, 1), 3)
    ]


def test_silence_raises_an_alert_as_time_passes_and_a_late_line_withdraws_it(
    spark, source, tmp_path
):
    def alerts(day):
        found = monitors.stream_surge_alerts(
            spark, folder, replace(DEFAULTS, as_of=date(2025, 10, day)), str(tmp_path)
        )
        return collect_sorted_tuples(found, "alert_date", "alert")

    folder = source(invoice_lines=[{"delivery_date": "2025-09-26", "cases_sold": 30}])
    surge = (date(2025, 9, 26), "growth")
    assert alerts(3) == [surge]
    assert alerts(5) == [surge, (date(2025, 10, 4), "decline")]
    add_file(folder, "invoice_lines", [{"line_id": 2, "delivery_date": "2025-09-30"}])
    assert alerts(5) == [surge]


def test_a_late_line_revises_an_alert_two_calendar_months_on(spark, source, tmp_path):
    def march_alerts():
        found = monitors.stream_surge_alerts(spark, folder, DEFAULTS, str(tmp_path))
        return collect_sorted_tuples(
            found.filter("month(alert_date) = 3 AND alert = 'growth'"),
            F.day("alert_date"),
        )

    folder = source(invoice_lines=[{"delivery_date": "2025-03-01", "cases_sold": 20}])
    assert march_alerts() == [(1,)]
    add_file(
        folder,
        "invoice_lines",
        [{"line_id": 2, "delivery_date": "2025-01-31", "cases_sold": 15}],
    )
    assert march_alerts() == [(3,)]


def test_a_line_that_moves_leaves_nothing_behind_and_the_windows_can_be_moved(
    spark, source, tmp_path
):
    def windows(day):
        through = date(2025, 10, day)
        return collect_sorted_tuples(
            monitors.stream_sales_windows(
                spark, folder, DEFAULTS, str(tmp_path), through=through
            )
        )

    sale = {"delivery_date": "2025-10-15", "cases_sold": 0.1}
    folder = source(invoice_lines=[sale])
    assert windows(18) == [(1, "SBC1", 0.1, 0.1, 0.1)]
    moved = {
        **sale,
        "warehouse": "CAW1",
        "changed_at": "2025-10-18",
        "published_at": "2025-10-18",
    }
    add_file(folder, "invoice_line_changes", [moved])
    assert windows(18) == [(1, "CAW1", 0.1, 0.1, 0.1)]
    add_file(
        folder, "invoice_line_changes", [{**moved, "change_id": 2, "cases_sold": 0.3}]
    )
    assert windows(23) == [(1, "CAW1", 0.0, 0.3, 0.3)]
    assert windows(18) == [(1, "CAW1", 0.3, 0.3, 0.3)]


def test_an_export_that_lands_twice_counts_once(spark, source, tmp_path):
    lines = [HEADER, "1,C1,Ridge,750,SBC1,9/1/2025,2,N", "End of report"]
    export = [
        {"file_id": 4, "line_no": number, "line": line}
        for number, line in enumerate(lines, 1)
    ]
    folder = source(history_csv_lines=export * 2)
    monitors.stream_history_files(spark, folder, DEFAULTS, str(tmp_path))
    add_file(folder, "history_csv_lines", export)
    totals = monitors.stream_history_files(spark, folder, DEFAULTS, str(tmp_path))
    assert collect_sorted_tuples(totals, "cases", "line_count", "last_file_id") == [
        (2.0, 1, 4)
    ]
    assert collect_sorted_tuples(
        ExportStore(spark, f"{tmp_path}/export_totals").quarantine.read(), "line"
    ) == [("End of report",)]


def test_csv_files_are_picked_up_as_they_land(spark, tmp_path):
    landing = tmp_path / "history_csv_lines.csv"
    landing.mkdir()
    for week in (36, 37):
        (landing / f"week-{week}.csv").write_text(
            f"{HEADER}\n1,C1,Ridge,750,SBC1,9/1/2025,{week},N\n"
        )
        totals = monitors.stream_history_files(
            spark, str(tmp_path), DEFAULTS, str(tmp_path / "output")
        )
    assert collect_sorted_tuples(totals, "cases", "line_count", "last_file_id") == [
        (73.0, 2, 37)
    ]


def test_a_lost_checkpoint_stops_the_job_and_no_batch_leaves_working_copies(
    spark, source, tmp_path
):
    shared = Path(spark.conf.get("spark.checkpoint.dir"))
    copies = set(shared.glob("scratch-*"))
    folder = source()
    for day in ("2025-01-01", "2025-06-01"):
        add_file(folder, "invoice_lines", [{"delivery_date": day}])
        monitors.stream_selling_spells(
            spark, folder, DEFAULTS, str(tmp_path / "original")
        )
    assert set(shared.glob("scratch-*")) == copies

    shutil.copytree(
        tmp_path / "original",
        tmp_path / "moved",
        ignore=shutil.ignore_patterns("checkpoint"),
    )
    with pytest.raises(StreamingQueryException, match="lost or replaced"):
        monitors.stream_selling_spells(spark, folder, DEFAULTS, str(tmp_path / "moved"))


def test_a_reading_on_the_first_of_a_month_posts_the_last_delivery_of_the_month_before(
    spark, source, tmp_path
):
    def unposted():
        deliveries = monitors.stream_unposted_deliveries(
            spark, folder, DEFAULTS, str(tmp_path)
        )
        return collect_sorted_tuples(deliveries, F.day("delivery_date"))

    folder = source(
        invoice_lines=[{"delivery_date": "2025-08-30"}, {"delivery_date": "2025-08-31"}]
    )
    assert unposted() == [(30,), (31,)]
    add_file(folder, "stock_updates", [{"changed_at": "2025-09-01T23:59"}])
    assert unposted() == [(30,)]


def test_sales_that_have_left_the_window_leave_no_residue_to_hide_an_alert(
    spark, source
):
    sold = {"2025-01-01": 100.1, "2025-01-02": 0.1, "2025-06-01": 20}
    folder = source(
        invoice_lines=[
            {"delivery_date": day, "cases_sold": cases} for day, cases in sold.items()
        ]
    )
    alerts = monitors.stream_surge_alerts(spark, folder).filter("month(alert_date) = 6")
    assert collect_sorted_tuples(alerts, F.day("alert_date"), "alert", "t30") == [
        (1, "growth", 20),
        (9, "decline", 20),
    ]
