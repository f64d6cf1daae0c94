"""Tests for the command-line interface."""

import json

import pyarrow.parquet as pq
import pytest

from stocktide import catalog, cli
from stocktide.sinks import Table


@pytest.fixture(autouse=True)
def shared_session(spark, monkeypatch):
    monkeypatch.setattr(cli, "build_session", lambda master: spark)


def test_list_prints_every_job_with_description(capsys):
    cli.main(["list"])
    descriptions = dict(
        line.split(maxsplit=1) for line in capsys.readouterr().out.splitlines()
    )
    assert (
        list(descriptions) == list(catalog.discover_jobs())
        and "cash flow" in descriptions["full_refresh"]
    )


def test_refresh_publishes_selected_reports_for_as_of_date(
    awkward_dir, tmp_path, capsys
):
    common_args = [
        "--source",
        awkward_dir,
        "--output",
        str(tmp_path),
        "--as-of",
        "2025-06-30",
    ]
    cli.main(["refresh", *common_args, "--only", "VA", "Cash Flow", "--sheets"])
    assert capsys.readouterr().out.count("2025-06-30") == 2
    assert {path.name for path in (tmp_path / "reports" / "as-csv").iterdir()} == {
        "va",
        "cash_flow",
    }

    cli.main(["locate", "--output", str(tmp_path), "Cash Flow"])
    location = json.loads(capsys.readouterr().out)
    assert (location["as_of"], pq.read_table(location["table"]).num_rows) == (
        "2025-06-30",
        3,
    )


def test_run_applies_settings_and_stores_the_result(spark, source, tmp_path):
    common_args = [
        "--source",
        source(ap_invoices=[{"currency": "EUR"}]),
        "--output",
        str(tmp_path),
        "--as-of",
        "2025-06-30",
    ]
    cli.main(["run", "payable_balances", *common_args, "--set", "exchange_rate=1.5"])
    assert (
        Table(spark, f"{tmp_path}/results/payable_balances").read().first().balance
        == 150
    )


def test_run_passes_options_to_the_job(spark, awkward_dir, tmp_path):
    common_args = [
        "--source",
        awkward_dir,
        "--output",
        str(tmp_path),
        "--as-of",
        "2025-10-17",
    ]
    cli.main(
        [
            "run",
            "sales_pace_backfill",
            *common_args,
            "--option",
            "days=2025-07-01/2025-07-02",
        ]
    )
    assert Table(spark, f"{tmp_path}/daily_pace").partitions() == {
        "2025-07-01",
        "2025-07-02",
    }


def test_superseded_lists_old_versions_without_deleting_them(spark, tmp_path, capsys):
    table = Table(spark, f"{tmp_path}/reports/global")
    table.replace(spark.range(1))
    (old_version_dir,) = table.folders()
    table.replace(spark.range(2))
    cli.main(["superseded", "--output", str(tmp_path)])
    assert (
        capsys.readouterr().out.split() == [old_version_dir]
        and spark.read.parquet(old_version_dir).count() == 1
    )


@pytest.mark.parametrize(
    ("arguments", "message"),
    [
        (["refresh", "--only", "va"], "the reports are"),
        (["refresh", "--set", "colour=red"], "'colour' can't be set"),
        (
            ["run", "sales_pace_backfill", "--option", "days=2025-07-02/2025-07-01"],
            "ends before it begins",
        ),
        (
            [
                "run",
                "learned_demand_forecast",
                "--option",
                "period=2025-07-01/2025-07-15",
            ],
            "whole months",
        ),
        (
            [
                "run",
                "cash_receipts_forecast",
                "--option",
                "period=2025-07-01/2025-07-15",
            ],
            "whole weeks",
        ),
        (["refresh", "--set", "horizon=40"], "horizon must be"),
        (["run", "sales_pace", "--source", "nowhere"], "has no table"),
    ],
)
def test_invalid_arguments_exit_with_error_message(
    empty_dir, tmp_path, capsys, arguments, message
):
    command, *extra_args = arguments
    with pytest.raises(SystemExit) as exc_info:
        cli.main(
            [
                command,
                "--source",
                empty_dir,
                "--output",
                str(tmp_path),
                "--as-of",
                "2025-06-30",
                *extra_args,
            ]
        )
    assert exc_info.value.code == 2 and message in capsys.readouterr().err
