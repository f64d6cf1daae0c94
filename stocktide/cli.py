"""Command-line interface: ``stocktide list``, ``refresh``, ``locate``, ``run`` and ``superseded``."""

import argparse
import inspect
import json
from collections.abc import Iterable, Sequence
from datetime import date

from stocktide import catalog
from stocktide.functions.periods import Period
from stocktide.plans import reports
from stocktide.session import build_session
from stocktide.settings import Settings
from stocktide.sinks import Table, output_folder
from stocktide.sinks.table import find_tables

_READERS = {
    int: int,
    float: float,
    date: date.fromisoformat,
    date | None: date.fromisoformat,
    Period | None: Period.fromisoformat,
    Sequence[str]: lambda text: text.split(","),
}


def main(argv: Sequence[str] | None = None) -> None:
    """Run a command. Exit with an error message and status 2 if the arguments or sources are invalid."""
    parser = _build_parser()
    arguments = parser.parse_args(argv)
    try:
        arguments.command(arguments)
    except (FileNotFoundError, ValueError, reports.UnknownReportError) as error:
        parser.exit(2, f"{parser.prog}: {error}\n")


def _list_jobs(_: argparse.Namespace) -> None:
    for name, job in catalog.discover_jobs().items():
        print(f"{name:36} {inspect.getdoc(job).splitlines()[0]}")


def _refresh_reports(arguments: argparse.Namespace) -> None:
    settings = _settings(arguments)
    spark = build_session(arguments.master)
    status = reports.refresh_reports(
        spark,
        arguments.source,
        settings,
        arguments.output,
        names=arguments.only,
        sheets=arguments.sheets,
    )
    status.show(truncate=False)


def _locate_reports(arguments: argparse.Namespace) -> None:
    publication = reports.open_publication(
        build_session(arguments.master), arguments.output
    )
    for name in arguments.reports:
        print(
            json.dumps(
                {"report": name, **publication.locate(name)._asdict()}, default=str
            )
        )


def _run(arguments: argparse.Namespace) -> None:
    job = catalog.discover_jobs()[arguments.job]
    parameters = inspect.signature(job).parameters
    common_kwargs = {"settings": _settings(arguments), "output_dir": arguments.output}
    job_kwargs = {
        name: value for name, value in common_kwargs.items() if name in parameters
    }
    options = _parse_assignments(
        arguments.option, [p for p in parameters.values() if p.kind is p.KEYWORD_ONLY]
    )

    spark = build_session(arguments.master)
    result = job(spark, arguments.source, **job_kwargs, **options)
    if arguments.output and "output_dir" not in job_kwargs:
        table = Table(
            spark, output_folder(spark, arguments.output, f"results/{arguments.job}")
        )
        table.replace(result, as_of=arguments.as_of.isoformat())
        result = table.read()
    result.show(arguments.show, truncate=40)


def _list_superseded(arguments: argparse.Namespace) -> None:
    for table in find_tables(
        build_session(arguments.master), arguments.output.rstrip("/")
    ):
        for folder in table.superseded_folders():
            print(folder)


def _settings(arguments: argparse.Namespace) -> Settings:
    overrides = _parse_assignments(
        arguments.set, inspect.signature(Settings).parameters.values()
    )
    return Settings(**{**overrides, "as_of": arguments.as_of})


def _parse_assignments(
    assignments: Sequence[str], parameters: Iterable[inspect.Parameter]
) -> dict[str, object]:
    """Parse ``NAME=VALUE`` pairs, converting each value to the matching parameter's annotated type."""
    parsers = {
        parameter.name: _READERS.get(parameter.annotation, str)
        for parameter in parameters
    }
    values = {}
    for name, _, text in (assignment.partition("=") for assignment in assignments):
        if name not in parsers:
            raise ValueError(
                f"{name!r} can't be set here; what can: {', '.join(parsers) or 'nothing'}"
            )
        values[name] = parsers[name](text)
    return values


def _build_parser() -> argparse.ArgumentParser:
    common = argparse.ArgumentParser(add_help=False)
    common.add_argument("--source", required=True, help="the folder of source tables")
    common.add_argument(
        "--as-of",
        required=True,
        type=date.fromisoformat,
        help="the reporting date, yyyy-mm-dd",
    )
    common.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="change a setting",
    )

    parser = argparse.ArgumentParser(
        prog="stocktide", description="Stock, demand and cash-flow analytics."
    )
    commands = parser.add_subparsers(required=True)
    commands.add_parser("list", help="list the jobs").set_defaults(command=_list_jobs)

    refresh = commands.add_parser(
        "refresh", parents=[common], help="replace the published reports"
    )
    refresh.add_argument(
        "--output", required=True, help="the folder that the reports are kept in"
    )
    refresh.add_argument(
        "--only", nargs="+", metavar="REPORT", help="replace just these reports"
    )
    refresh.add_argument(
        "--sheets", action="store_true", help="also export them as CSV for spreadsheets"
    )
    refresh.set_defaults(command=_refresh_reports)

    locate = commands.add_parser(
        "locate",
        help="print the date and current folders of published reports, as JSON",
    )
    locate.add_argument("reports", nargs="+", metavar="REPORT")
    locate.add_argument(
        "--output", required=True, help="the folder that the reports are kept in"
    )
    locate.set_defaults(command=_locate_reports)

    run = commands.add_parser("run", parents=[common], help="run one job")
    run.add_argument("job", choices=catalog.discover_jobs(), metavar="JOB")
    run.add_argument(
        "--output",
        help="the folder that the job's tables, or else its result, are kept in",
    )
    run.add_argument(
        "--option",
        action="append",
        default=[],
        metavar="NAME=VALUE",
        help="an option of this job",
    )
    run.add_argument(
        "--show", type=int, default=20, metavar="ROWS", help="how many rows to print"
    )
    run.set_defaults(command=_run)

    superseded = commands.add_parser(
        "superseded", help="list the folders that no stored table uses any more"
    )
    superseded.add_argument(
        "--output", required=True, help="the folder that the tables are kept in"
    )
    superseded.set_defaults(command=_list_superseded)

    for command in (refresh, locate, run, superseded):
        command.add_argument(
            "--master", help="the Spark master, unless spark-submit chose one"
        )
    return parser
