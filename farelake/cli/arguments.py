"""The commands' arguments. Each command's help text is the docstring of its function in ``commands``."""

from argparse import ArgumentParser, ArgumentTypeError
from collections.abc import Callable
from datetime import date

from farelake.cli import commands
from farelake.models.scope import ALL_RIDES, Scope
from farelake.plans.reporting import REPORTS
from farelake.plans.tables import STAGING
from farelake.sources.jdbc import Database
from farelake.streaming.ingest import DEFAULT_LINES_PER_FILE
from farelake.streaming.refresh import REFRESH_INTERVAL

_PATH_ARG_HELP = {
    "csv": "a CSV file or a folder of them",
    "topic": "kafka://host:port/name, or a folder that stands in for the topic",
    "lake": "the lake's root: a folder or an s3a:// bucket",
    "warehouse": "the warehouse's root: a folder or an s3a:// bucket",
    "staged": "a Parquet folder of staging rows that are not merged yet",
    "model": "the folder of a saved model",
}
_TRIGGER_INTERVAL_HELP = "keep running with this trigger interval, such as '30 seconds'; by default, work off the backlog and stop"
_STRICT_HELP = "fail on an unreadable pickup time instead of dropping the event"

AddCommand = Callable[..., ArgumentParser]


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="farelake", description="Cab ride analytics on Spark.")
    parser.add_argument(
        "--conf",
        action="append",
        default=[],
        type=_setting,
        help="a Spark setting as KEY=VALUE",
    )
    parser.add_argument(
        "--s3-endpoint", help="the URL of an S3-compatible store for s3a:// paths"
    )
    parser.add_argument(
        "--schema-prefix",
        default="",
        help="put before raw, silver, gold and live in the catalog",
    )
    parser.add_argument(
        "--debug", action="store_true", help="log the traceback of a failure"
    )
    subparsers = parser.add_subparsers(dest="command", required=True, metavar="command")

    def add(run: Callable, *places: str) -> ArgumentParser:
        command = subparsers.add_parser(
            run.__name__.replace("_", "-"), help=run.__doc__, description=run.__doc__
        )
        command.set_defaults(run=run)
        for place in places:
            command.add_argument(
                f"--{place}", required=True, help=_PATH_ARG_HELP[place]
            )
        return command

    _add_ingestion_commands(add)
    _add_build_commands(add)
    _add_analytics_commands(add)
    return parser


def _add_ingestion_commands(add: AddCommand) -> None:
    publish = add(commands.publish, "csv", "topic")
    publish.add_argument(
        "--rejects",
        required=True,
        help="the Parquet folder for rows with junk in a number field",
    )

    consume = add(commands.consume, "topic", "lake")
    consume.add_argument(
        "--lines-per-file",
        type=int,
        default=DEFAULT_LINES_PER_FILE,
        help="the most in one file",
    )
    consume.add_argument(
        "--date-by-message",
        action="store_true",
        help="file lines under the day they were sent",
    )
    consume.add_argument("--every", help=_TRIGGER_INTERVAL_HELP)

    load = add(commands.load, "lake", "warehouse")
    load.add_argument(
        "--new-files",
        action="store_true",
        help="append the files not loaded yet instead of reloading",
    )

    add(commands.compact, "lake", "warehouse")

    screen = add(commands.screen, "lake", "warehouse")
    screen.add_argument(
        "--prefix",
        default="",
        help="check only the objects under this folder of the lake",
    )
    screen.add_argument(
        "--load", action="store_true", help="then reload staging from the good lines"
    )

    staging = add(commands.export, "warehouse")
    marts = add(commands.export_marts, "warehouse")
    staging.add_argument("--table", default=STAGING.name)
    marts.add_argument("--schema", default="gold")
    for export in (staging, marts):
        export.add_argument("--url", required=True, help="the JDBC URL of the database")
        export.add_argument(
            "--properties",
            help="a JSON file with the user, the password and other settings",
        )
        export.add_argument("--connections", type=int, default=Database.connections)
        export.add_argument("--page-rows", type=int, default=Database.page_rows)


def _add_build_commands(add: AddCommand) -> None:
    add(commands.refresh, "lake", "warehouse").add_argument(
        "--strict", action="store_true", help=_STRICT_HELP
    )
    add(commands.csv_to_marts, "csv", "topic", "lake", "warehouse")
    add(commands.topic_to_marts, "topic", "lake", "warehouse")
    add(commands.compact_facts, "warehouse")
    add(commands.unused, "warehouse")

    watch = add(commands.watch, "lake", "warehouse")
    watch.add_argument(
        "--every",
        default=REFRESH_INTERVAL,
        help="the trigger interval (default: %(default)s)",
    )
    watch.add_argument(
        "--once", action="store_true", help="take the waiting files and stop"
    )

    run = add(commands.run, "warehouse")
    test = add(commands.test, "warehouse")
    for command in (run, test):
        command.add_argument(
            "--select",
            nargs="+",
            default=["*"],
            help="model names or patterns such as 'fact_*'",
        )
    run.add_argument(
        "--vars",
        type=_scope,
        default=ALL_RIDES,
        help="JSON overrides of the date window and the box",
    )
    run.add_argument("--strict", action="store_true", help=_STRICT_HELP)

    live = add(commands.live, "topic", "warehouse")
    live.add_argument("job", choices=commands.STREAMING_JOBS)
    live.add_argument("--every", help=_TRIGGER_INTERVAL_HELP)
    add(commands.latency, "topic", "lake", "warehouse").add_argument(
        "--every", help=_TRIGGER_INTERVAL_HELP
    )


def _add_analytics_commands(add: AddCommand) -> None:
    report = add(commands.report, "warehouse")
    report.add_argument(
        "name", choices=REPORTS, metavar="name", help=", ".join(REPORTS)
    )

    sql = add(commands.sql, "warehouse")
    sql.add_argument("statement")

    forecast = add(commands.forecast, "warehouse")
    forecast.add_argument(
        "--start",
        type=date.fromisoformat,
        required=True,
        help="the first day of the week",
    )

    train = add(commands.train, "warehouse", "model")
    train.add_argument("target", choices=("fare", "duration"))
    train.add_argument(
        "--before",
        type=date.fromisoformat,
        required=True,
        help="learn from rides before this day",
    )

    withdraw = add(commands.withdraw, "warehouse")
    which = withdraw.add_mutually_exclusive_group(required=True)
    which.add_argument("--files", nargs="+", help="the keys of the lake objects")
    which.add_argument(
        "--loaded",
        nargs=2,
        type=date.fromisoformat,
        help="the first and last UTC date of their loads",
    )

    for command in (
        report,
        sql,
        forecast,
        withdraw,
        add(commands.compare_load, "staged", "warehouse"),
        add(commands.predict, "warehouse", "model"),
        add(commands.counts, "warehouse"),
        add(commands.inventory, "lake"),
        add(commands.drift, "lake"),
        add(commands.reconcile, "topic", "lake"),
    ):
        command.add_argument(
            "--output", help="write the whole result to this new Parquet folder"
        )
        command.add_argument(
            "--rows",
            type=int,
            default=50,
            help="how many rows to print without --output",
        )


def _setting(text: str) -> tuple[str, str]:
    key, equals, value = text.partition("=")
    if not equals:
        raise ArgumentTypeError(f"expected KEY=VALUE, not {text!r}")
    return key, value


def _scope(text: str) -> Scope:
    try:
        return Scope.from_json(text)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error
