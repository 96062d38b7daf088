"""Run the lake's jobs, or any named query, from the command line."""

import logging
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime, timedelta, timezone
from inspect import getdoc
from textwrap import indent

from pyspark.sql import SparkSession

from tillhouse import commands
from tillhouse.plans.layers import LAYERS
from tillhouse.registry import discover_queries
from tillhouse.session import build_session
from tillhouse.sources.scratch import cleanup_scratch

Action = Callable[[SparkSession, Namespace], None]


def build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="tillhouse", description=__doc__)
    subcommands = parser.add_subparsers(dest="command", required=True)
    subcommands.add_parser("list", help="Describe the named queries.")

    def add(
        action: Action, *paths: str, optional_paths: Sequence[str] = ()
    ) -> ArgumentParser:
        command = subcommands.add_parser(
            action.__name__, help=action.__doc__, description=action.__doc__
        )
        command.set_defaults(action=action)
        for name in (*paths, *optional_paths):
            command.add_argument(name, required=name in paths, metavar="PATH")
        return command

    def add_job(
        action: Action, *paths: str, optional_paths: Sequence[str] = ()
    ) -> ArgumentParser:
        command = add(action, *paths, optional_paths=optional_paths)
        command.add_argument(
            "--lake", required=True, help="root folder of the published tables"
        )
        command.add_argument(
            "--started-at",
            type=_utc_time,
            default="now",
            help="the run's start (ISO 8601, UTC)",
        )
        return command

    add_job(
        commands.adopt,
        "--lake-customers",
        "--ingest-runs",
        optional_paths=["--customer-extracts"],
    )

    command = _add_source_args(add_job(commands.ingest))
    command.add_argument(
        "--lookback",
        type=_hours,
        metavar="HOURS",
        help="reread this long before the newest change",
    )

    _add_source_args(add_job(commands.sync))
    add_job(commands.repair)
    add_job(commands.restore, "--output").add_argument(
        "--as-of", type=_utc_time, required=True
    )
    _add_source_args(
        add_job(commands.purge, "--raw-customers", "--order-lines", "--output")
    )

    raw_table = {
        "required": True,
        "help": "catalog table of raw deliveries, such as raw.customers",
    }
    add_job(commands.load, "--customer-file-lines").add_argument("--table", **raw_table)

    command = add_job(commands.conform)
    command.add_argument("--table", **raw_table)
    command.add_argument("--delivery", nargs=2, metavar=("YEAR", "MONTH"))
    command.add_argument(
        "--exact-age",
        action="store_true",
        help="count calendar years instead of 365 days",
    )

    command = _add_scoring_args(add_job(commands.curate, "--order-lines", "--products"))
    command.add_argument(
        "--customers",
        metavar="PATH",
        help="processed customers other than the lake's own",
    )
    command.add_argument(
        "--without-anonymous",
        action="store_true",
        help="leave anonymous lines out of the scores",
    )

    command = _add_scoring_args(
        add_job(commands.refresh, "--order-lines", "--products")
    )
    command.add_argument(
        "--load-id", required=True, help="a name for this load, such as its date"
    )

    command = add(commands.changes, "--lake", "--output")
    command.add_argument(
        "--since-version", type=int, help="by default the one before the current"
    )

    command = _add_source_args(
        add_job(commands.run, "--raw-customers", "--order-lines", "--products")
    )
    command.add_argument("--layers", nargs="+", choices=LAYERS, default=LAYERS)

    add(commands.star, "--lake", "--order-lines", "--products")
    add(commands.release, "--lake", "--output")
    add(commands.compact, "--lake", optional_paths=["--order-lines"])

    stream_inputs = [
        "--raw-customers",
        "--customer-extracts",
        "--order-lines",
        "--products",
    ]
    add_job(commands.stream, optional_paths=stream_inputs).add_argument(
        "job", choices=commands.STREAMS
    )

    add(commands.expose, "--root").add_argument(
        "--view", required=True, help="such as curated.customer_360"
    )
    add(commands.export, "--root", "--output")
    add(commands.unused, "--root")

    command = add(commands.query, optional_paths=["--output"])
    command.add_argument("name", choices=discover_queries(), metavar="NAME")
    command.add_argument(
        "--data-dir",
        required=True,
        help="folder with one <table>.parquet per input table",
    )
    return parser


def main(arguments: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(arguments)
    if args.command == "list":
        for name, function in discover_queries().items():
            print(name, indent(getdoc(function), "    "), sep="\n", end="\n\n")
        return
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logging.getLogger("tillhouse").setLevel(logging.INFO)
    with build_session(f"tillhouse {args.command}") as spark:
        try:
            args.action(spark, args)
        finally:
            cleanup_scratch(spark)


def _add_source_args(command: ArgumentParser) -> ArgumentParser:
    command.add_argument("--source", required=True, help="a JDBC URL or a Parquet path")
    command.add_argument(
        "--table", default="customers", help="the table in the database"
    )
    command.add_argument(
        "--connections", type=int, default=8, help="parallel database connections"
    )
    command.add_argument(
        "--sparse-keys",
        action="store_true",
        help="divide the read by remainder, not by key range",
    )
    return command


def _add_scoring_args(command: ArgumentParser) -> ArgumentParser:
    command.add_argument(
        "--one-row-each",
        action="store_true",
        help="break category ties, and refuse repeated keys",
    )
    command.add_argument(
        "--recent-is-best",
        action="store_true",
        help="give the most recent buyers r_score 5",
    )
    return command


def _utc_time(text: str) -> datetime:
    moment = (
        datetime.now(timezone.utc).replace(microsecond=0)
        if text == "now"
        else datetime.fromisoformat(text)
    )
    return (
        moment.astimezone(timezone.utc).replace(tzinfo=None)
        if moment.tzinfo
        else moment
    )


def _hours(text: str) -> timedelta:
    return timedelta(hours=float(text))
