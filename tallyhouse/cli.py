"""The command line: one subcommand per job, for a scheduler or ``spark-submit`` to call."""

from __future__ import annotations

import argparse
import json
import logging
import sys
from collections.abc import Callable, Sequence
from pathlib import Path
from typing import Any

from pyspark.sql import DataFrame, SparkSession

from tallyhouse import commands
from tallyhouse.plans.derive import BadValues
from tallyhouse.plans.loads import LoadRefused
from tallyhouse.plans.projects import DEFAULT_SCHEDULE
from tallyhouse.plans.scorecard import SCORE_SHEET
from tallyhouse.queries import all_queries
from tallyhouse.scratch import scratch_scope
from tallyhouse.session import build_session
from tallyhouse.sources.warehouse import Warehouse

_MAX_DISPLAY_ROWS = 100
_REPORT_STORE_TABLE = "scorecard.report_store"

Command = Callable[..., DataFrame | None]
AddCommand = Callable[[Command], argparse.ArgumentParser]


def _pair(text: str) -> tuple[str, str]:
    name, equals, value = text.partition("=")
    if not equals:
        raise argparse.ArgumentTypeError(f"{text!r} is not NAME=VALUE")
    return name, value


def _named_position(text: str) -> tuple[str, int]:
    name, position = _pair(text)
    if not position.isdecimal():
        raise argparse.ArgumentTypeError(
            f"{position!r} is not a field's position, counted from 0"
        )
    return name, int(position)


def _json_file(path: str) -> Any:
    try:
        return json.loads(Path(path).read_text(encoding="utf-8"))
    except (OSError, ValueError) as error:
        raise argparse.ArgumentTypeError(f"{path}: {error}") from error


def _add_warehouse_commands(add: AddCommand) -> None:
    load = add(commands.load)
    load.add_argument("table", help="a dotted name such as ods.orders")
    load.add_argument(
        "folder", nargs="?", help="by default the table's folder in the stg database"
    )
    how = load.add_mutually_exclusive_group()
    how.add_argument(
        "--partition-by", nargs="+", type=_named_position, metavar="NAME=POSITION"
    )
    how.add_argument(
        "--keys",
        nargs="+",
        type=int,
        metavar="POSITION",
        help="merge on these fields, counted from 0",
    )
    load.add_argument(
        "--on-duplicate", choices=["error", "latest", "keep"], default="error"
    )
    load.add_argument(
        "--latest-by", nargs="+", type=int, default=[], metavar="POSITION"
    )
    load.add_argument(
        "--quoted", action="store_true", help="fields may be wrapped in double quotes"
    )
    load.add_argument(
        "--file-format",
        choices=["parquet", "text"],
        default="parquet",
        help="text is Ctrl-A text",
    )

    refresh = add(commands.refresh)
    refresh.add_argument(
        "feeds",
        type=_json_file,
        help="a JSON file that maps each feed to its load settings",
    )
    refresh.add_argument("folder")

    derive = add(commands.derive)
    derive.add_argument("source")
    derive.add_argument("target")
    derive.add_argument(
        "spec", type=_json_file, help="a JSON file with fields and assignments"
    )
    derive.add_argument("--partition-by", nargs="+", default=["p_date"], metavar="NAME")
    derive.add_argument(
        "--strict",
        action="store_true",
        help="fail on values that do not fit their type",
    )

    sql = add(commands.sql)
    sql.add_argument("statement")
    sql.add_argument(
        "--parameters", nargs="+", type=_pair, default=[], metavar="NAME=VALUE"
    )
    sql.add_argument(
        "--tables",
        nargs="+",
        default=[],
        help="tables to register first, if the catalog is not kept",
    )

    add(commands.describe).add_argument("table")
    add(commands.files).add_argument("folder")


def _add_report_commands(add: AddCommand) -> None:
    scorecard = add(commands.scorecard)
    scorecard.add_argument("folder")
    scorecard.add_argument(
        "groups", help="a Parquet table of (list_no, bottler_group, members)"
    )
    scorecard.add_argument("--sheet", default=SCORE_SHEET)

    browse = add(commands.browse)
    browse.add_argument("key", nargs="*", metavar="CATEGORY [REPORT [SELECTOR]]")

    for command in (scorecard, browse, add(commands.export)):
        command.add_argument("--store", default=_REPORT_STORE_TABLE, metavar="TABLE")

    regroup = add(commands.regroup)
    regroup.add_argument(
        "groups", help="a Parquet table of (list_no, bottler_group, members)"
    )
    regroup.add_argument(
        "--table",
        default="report_store",
        help="the report table's name in the database",
    )


def _add_scheduler_commands(add: AddCommand) -> None:
    jobs = add(commands.jobs)
    jobs.add_argument("question", choices=commands.JOB_GRAPH_QUERIES)
    jobs.add_argument(
        "export", help="a text file of node and link lines, or a folder of them"
    )

    define = add(commands.define)
    define.add_argument(
        "projects",
        help="JSON lines, each with a project, its jobs' children and any commands",
    )
    define.add_argument("folder", help="a new folder for the definitions")
    define.add_argument(
        "--schedule", default=DEFAULT_SCHEDULE, help="when the jobs without parents run"
    )

    summarize, train, dashboard = map(
        add, (commands.summarize, commands.train, commands.dashboard)
    )
    dashboard.add_argument("orders", help="the table of order lines")
    for command in (summarize, train):
        command.add_argument(
            "payload",
            help="JSON text that names a table, its columns, driving items and targets",
        )
    for command in (summarize, train, dashboard):
        command.add_argument("target", help="the table to publish")
    train.add_argument("model_folder", help="a new folder to save the model in")
    train.add_argument(
        "--day",
        default="p_date",
        metavar="NAME",
        help="the partition column that holds the day",
    )


def _add_other_commands(add: AddCommand) -> None:
    edit = add(commands.edit)
    edit.add_argument("requests", help="a Parquet table of edit requests")
    edit.add_argument("--authors", default="records.authors", metavar="TABLE")
    edit.add_argument("--books", default="records.books", metavar="TABLE")
    edit.add_argument(
        "--run-id",
        help="a name for this run; a retry under the same name inserts nothing twice",
    )

    query = add(commands.query)
    query.add_argument("name", choices=all_queries(), metavar="NAME")
    query.add_argument("data_dir", help="a folder with one Parquet table per name")


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        "tallyhouse", description="Load, derive and report on warehouse tables."
    )
    parser.add_argument(
        "--warehouse",
        required=True,
        metavar="FOLDER",
        help="the warehouse's root folder",
    )
    parser.add_argument(
        "--prefix", default="", help="put before each database name in the catalog"
    )
    parser.add_argument(
        "--output",
        metavar="TABLE",
        help="publish the whole result instead of showing its first rows",
    )
    subparsers = parser.add_subparsers(required=True, metavar="COMMAND")

    def add(command: Command) -> argparse.ArgumentParser:
        added = subparsers.add_parser(
            command.__name__, help=command.__doc__, description=command.__doc__
        )
        added.set_defaults(command=command)
        return added

    _add_warehouse_commands(add)
    _add_report_commands(add)
    _add_scheduler_commands(add)
    _add_other_commands(add)
    return parser


def main(arguments: Sequence[str] | None = None) -> int:
    """Run one command. The exit status is 1 if its input was refused or a table it needs does not exist."""
    options = vars(_build_parser().parse_args(arguments))
    command, root, prefix, output = map(
        options.pop, ("command", "warehouse", "prefix", "output")
    )
    logging.basicConfig(format="%(levelname)s %(message)s")
    warehouse = Warehouse(
        SparkSession.getActiveSession() or build_session(), root, prefix
    )
    with scratch_scope(warehouse.spark):
        try:
            result = command(warehouse, **options)
        except (
            LoadRefused,
            BadValues,
            FileNotFoundError,
            commands.CommandError,
        ) as refusal:
            print(f"refused: {refusal}", file=sys.stderr)
            return 1
        if result is not None and output:
            warehouse.table(output).publish(result)
        elif result is not None:
            result.show(_MAX_DISPLAY_ROWS, truncate=False)
    return 0
