"""Command-line interface. See ``python -m adweave --help``."""

from __future__ import annotations

import argparse
import json
import logging.config
from collections.abc import Sequence
from datetime import date, timedelta

from adweave.catalog import QUERIES, parameters, get_query_description
from adweave.job import MODES, JobPaths, repair_late_rows, run_job
from adweave.session import configure, session_builder
from adweave.sinks.publishing import Publisher
from adweave.sinks.result_tables import RESULT_TABLES
from adweave.sinks.scratch import working_copies
from adweave.sinks.tables import Table
from adweave.streaming.runs import StreamOptions


def main(argv: Sequence[str] | None = None) -> None:
    options = _build_parser().parse_args(argv)
    if options.log_config:
        logging.config.fileConfig(options.log_config, disable_existing_loggers=False)
    else:
        logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
        logging.getLogger("adweave").setLevel(logging.INFO)
    options.command(options)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="adweave",
        description="Analytics over bid, impression and conversion feeds.",
        epilog="@FILE reads further arguments from FILE, one per line.",
        fromfile_prefix_chars="@",
    )
    parser.add_argument(
        "--log-config",
        metavar="FILE",
        help="Python logging settings, such as mail for findings",
    )
    commands = parser.add_subparsers(required=True)

    job = commands.add_parser(
        "job", help="build the six result tables from the raw feed folders"
    )
    job.set_defaults(command=_run_job)
    job.add_argument("--mode", required=True, choices=MODES)
    job.add_argument("--impressions", required=True, help="folder of JSON files")
    job.add_argument("--conversions", required=True, help="folder of CSV files")
    job.add_argument("--bids", required=True, help="folder of CSV files")
    _add_path_arguments(job)
    job.add_argument(
        "--lookback-hours",
        type=_parse_hours,
        metavar="HOURS",
        help="oldest bid or conversion that matches (default: no limit)",
    )
    job.add_argument(
        "--run-id", help="batch: repeating a run under its id writes nothing twice"
    )
    job.add_argument(
        "--max-files", type=int, metavar="N", help="streaming: per feed and batch"
    )
    trigger_group = job.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--every",
        type=float,
        default=60,
        metavar="SECONDS",
        help="streaming: look this often",
    )
    trigger_group.add_argument(
        "--once", action="store_true", help="streaming: catch up, then stop"
    )
    trigger_group.add_argument(
        "--final", action="store_true", help="streaming: catch up; no more will come"
    )

    repair = commands.add_parser(
        "repair", help="fold the late rows of a stopped live job in"
    )
    repair.set_defaults(command=_run_repair)
    _add_path_arguments(repair)

    query = commands.add_parser(
        "query", help="run one query on a folder of Parquet tables"
    )
    query.set_defaults(command=_run_query)
    query.add_argument(
        "name", choices=QUERIES, metavar="NAME", help="see the list command"
    )
    query.add_argument("--data", required=True, help="folder of the feed tables")
    query.add_argument(
        "--output", help="write Parquet here instead of showing the first rows"
    )
    query.add_argument(
        "--set",
        action="append",
        default=[],
        metavar="PARAMETER=VALUE",
        help="a further parameter of the query: folder, date, count, hours, or true or false",
    )

    export = commands.add_parser(
        "export", help="copy a table's current rows for other readers"
    )
    export.set_defaults(command=_export_table)
    export.add_argument("table", help="folder of the table")
    export.add_argument("--output", required=True, help="new folder for the copy")
    export.add_argument("--format", default="parquet", help="any that Spark can write")
    export.add_argument("--partition-by", metavar="COLUMN")

    superseded = commands.add_parser(
        "superseded", help="list a table's old versions, to expire"
    )
    superseded.set_defaults(command=_list_superseded)
    superseded.add_argument("table", help="folder of the table")

    commands.add_parser("list", help="list the queries").set_defaults(
        command=_list_queries
    )
    return parser


def _add_path_arguments(parser: argparse.ArgumentParser) -> None:
    parser.add_argument("--output", required=True, help="folder for the tables")
    parser.add_argument(
        "--table",
        action="append",
        default=[],
        type=_parse_table_path,
        metavar="NAME=PATH",
        help="one result table that lies elsewhere",
    )
    parser.add_argument(
        "--checkpoints", help="streaming: progress (default: OUTPUT/checkpoints)"
    )


def _parse_hours(text: str) -> timedelta:
    return timedelta(hours=float(text))


def _parse_table_path(text: str) -> tuple[str, str]:
    name, _, path = text.partition("=")
    if name not in RESULT_TABLES or not path:
        raise argparse.ArgumentTypeError(
            f"expected NAME=PATH with one of {list(RESULT_TABLES)}"
        )
    return name, path


def _run_job(options: argparse.Namespace) -> None:
    paths = JobPaths(
        options.impressions,
        options.conversions,
        options.bids,
        options.output,
        options.checkpoints,
        dict(options.table),
    )
    trigger = (
        None if options.once or options.final else timedelta(seconds=options.every)
    )
    run_job(
        session_builder().getOrCreate(),
        paths,
        options.mode,
        lookback=options.lookback_hours,
        run_id=options.run_id,
        options=StreamOptions(trigger, options.final, options.max_files),
    )


def _run_repair(options: argparse.Namespace) -> None:
    paths = JobPaths(
        "", "", "", options.output, options.checkpoints, dict(options.table)
    )
    repair_late_rows(session_builder().getOrCreate(), paths)


def _run_query(options: argparse.Namespace) -> None:
    defaults = parameters(options.name)
    overrides = dict(setting.partition("=")[::2] for setting in options.set)
    if set(overrides) - set(defaults):
        raise SystemExit(
            f"{options.name} takes only these parameters: {list(defaults)}"
        )
    params = {
        name: _cast_to_default_type(defaults[name], text)
        for name, text in overrides.items()
    }
    spark = session_builder().getOrCreate()
    with working_copies(spark):
        result_df = QUERIES[options.name](spark, options.data, **params)
        if options.output:
            result_df.write.parquet(options.output)
        else:
            result_df.show(truncate=False)


def _cast_to_default_type(default: object, text: str) -> object:
    """Parse ``text`` into a value of the same type as ``default``."""
    if isinstance(default, tuple):
        return tuple(
            _cast_to_default_type(default[0], item) for item in text.split(",")
        )
    parsers = {
        date: date.fromisoformat,
        timedelta: _parse_hours,
        int: int,
        bool: json.loads,
    }
    return parsers.get(type(default), str)(text)


def _export_table(options: argparse.Namespace) -> None:
    df = Table(configure(session_builder().getOrCreate()), options.table).read(
        stamped=True
    )
    Publisher(options.format).publish(df, options.output, options.partition_by)


def _list_superseded(options: argparse.Namespace) -> None:
    for version_dir in Table(
        session_builder().getOrCreate(), options.table
    ).superseded():
        print(version_dir)


def _list_queries(_: argparse.Namespace) -> None:
    for name in QUERIES:
        print(f"{name}: {get_query_description(name)}")
