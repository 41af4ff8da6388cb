"""Command-line interface. Master, memory and other Spark settings come from ``spark-submit`` as usual."""

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame, SparkSession

from shoptrail.jobs import daily, ingest, reports
from shoptrail.jobs.appending import LogAppender
from shoptrail.jobs.deliveries import ActionStore, DailyCategoryCounts, PathConversion
from shoptrail.jobs.progress import logger
from shoptrail.operators.categories import DEFAULT_TOP_N
from shoptrail.operators.paths import MAIN_PATH, parse_path
from shoptrail.queries.catalog import QUERIES
from shoptrail.sources import sinks
from shoptrail.sources.schema import ACTION_SCHEMA, DELIVERY_SCHEMA
from shoptrail.streaming.conversion import PageConversionStream
from shoptrail.streaming.counters import BurstAlertsStream, HourlyClicksStream
from shoptrail.streaming.deliveries import DeliveryUpsertStream
from shoptrail.streaming.orders import UnpaidOrdersStream
from shoptrail.streaming.rankings import (
    TopCategoriesStream,
    TopSessionsStream,
    TrendingCategoriesStream,
)
from shoptrail.streaming.visits import UserVisitsStream

STREAMS = {
    "top-categories": TopCategoriesStream,
    "top-sessions": TopSessionsStream,
    "trending": TrendingCategoriesStream,
    "hourly-clicks": HourlyClicksStream,
    "conversion": PageConversionStream,
    "visits": UserVisitsStream,
    "bursts": BurstAlertsStream,
    "unpaid-orders": UnpaidOrdersStream,
    "deliveries": DeliveryUpsertStream,
}

_CLEAN_CHECKPOINTS_SETTING = "spark.cleaner.referenceTracking.cleanCheckpoints"

Command = Callable[[SparkSession, argparse.Namespace], None]


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(name)s: %(message)s")
    logger.setLevel(logging.INFO)
    spark = (
        SparkSession.builder.appName("shoptrail")
        .config(_CLEAN_CHECKPOINTS_SETTING, "true")
        .getOrCreate()
    )
    try:
        args.command(spark, args)
    except (FileExistsError, FileNotFoundError) as error:
        raise SystemExit(f"shoptrail: {error}") from error


def _run_pipeline(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a log and write the chosen reports; run it again to finish a stopped run."""
    report_dfs = reports.run_reports(
        spark, args.log, args.output, args.reports, _build_report_settings(args)
    )
    if args.print:
        for name, report_df in report_dfs.items():
            sinks.print_report(report_df, reports.REPORTS[name].order)


def _run_report(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write one report from a log, replacing an earlier one."""
    reports.run_report(
        spark,
        args.name,
        args.log,
        args.output,
        _build_report_settings(args),
        show=args.print,
    )


def _run_export(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the top categories of a log to a database table."""
    settings = reports.ReportSettings(categories=args.categories, strict=args.strict)
    reports.export_top_categories(
        spark, args.log, args.url, args.table, dict(args.option), settings
    )


def _run_ingest(spark: SparkSession, args: argparse.Namespace) -> None:
    """Load a log into the typed action table."""
    if args.mode == "new-files":
        ingest.IncrementalLogLoader(spark, args.output).load_new_files(args.log)
    elif args.mode == "clean-files":
        ingest.ingest_clean_files(spark, args.log, args.output)
    else:
        ingest.ingest_log(spark, args.log, args.output, strict=args.mode == "strict")


def _run_daily(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write the top categories of all days, or recompute some days."""
    daily.write_daily_top_categories(
        _read_action_table(spark, args.actions), args.output, args.date, args.categories
    )


def _run_append(spark: SparkSession, args: argparse.Namespace) -> None:
    """Add the new files of a log to a stored action table, under arrival numbers that never change."""
    store = ActionStore(spark, f"{args.output}/actions")
    LogAppender(store, f"{args.output}/quarantine").append(args.log, args.reserved)


def _merge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Merge deliveries into a stored action table, and refresh its daily counts and conversion report."""
    store = ActionStore(spark, f"{args.output}/actions")
    if args.initial:
        store.create(_read_action_table(spark, args.initial))
    store.merge(spark.read.schema(DELIVERY_SCHEMA).parquet(args.deliveries))
    DailyCategoryCounts(store, f"{args.output}/daily_category_counts").refresh()
    PathConversion(store, f"{args.output}/conversion").refresh()


def _run_stream(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep a table current while files arrive; start it again to resume."""
    job = STREAMS[args.name](spark, args.output)
    job.watch(args.input, args.interval, args.max_files).awaitTermination()
    if args.print:
        job.result().show(truncate=False)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run a ready-made query over a folder of Parquet tables."""
    result_df = QUERIES[args.name](spark, args.data)
    if args.output:
        sinks.write_table(result_df, f"{args.output}/{args.name}", args.format)
    else:
        result_df.show(truncate=False)


def _read_action_table(spark: SparkSession, folder: str) -> DataFrame:
    """Read an action store or a Parquet table. Validate columns, as an explicit schema null-fills missing ones."""
    if (store := ActionStore(spark, folder)).version is not None:
        return store.read()
    if missing := set(ACTION_SCHEMA.names) - set(spark.read.parquet(folder).columns):
        raise SystemExit(
            f"shoptrail: {folder} lacks {', '.join(sorted(missing))}; load a log with 'append'"
        )
    return spark.read.schema(ACTION_SCHEMA).parquet(folder)


def _build_report_settings(args: argparse.Namespace) -> reports.ReportSettings:
    return reports.ReportSettings(
        args.categories, args.sessions, args.path, args.strict, args.format
    )


def _parse_length(text: str) -> int:
    if not text.isdecimal() or int(text) < 1:
        raise argparse.ArgumentTypeError(f"{text!r} is not a number from 1 up")
    return int(text)


def _path(text: str) -> tuple[int, ...]:
    try:
        return parse_path(text)
    except ValueError as error:
        raise argparse.ArgumentTypeError(str(error)) from error


# Arguments shared by multiple subcommands.
_ARGUMENTS = {
    "log": {"help": "folder of raw log files"},
    "output": {"help": "folder to write to"},
    "--categories": {
        "type": _parse_length,
        "default": DEFAULT_TOP_N,
        "help": "length of the category list",
    },
    "--sessions": {
        "type": _parse_length,
        "default": DEFAULT_TOP_N,
        "help": "length of each session list",
    },
    "--path": {
        "type": _path,
        "default": MAIN_PATH,
        "help": "page ids joined by commas",
    },
    "--strict": {
        "action": "store_true",
        "help": "stop at a malformed line instead of skipping it",
    },
    "--format": {"choices": sinks.FORMAT_OPTIONS, "default": "parquet"},
    "--print": {"action": "store_true", "help": "also print the result"},
}
_REPORT_ARGUMENTS = (
    "log",
    "output",
    "--categories",
    "--sessions",
    "--path",
    "--strict",
    "--format",
    "--print",
)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(
        prog="shoptrail", description="Clickstream analytics on Spark."
    )
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str,
        command: Command,
        shared_args: Sequence[str],
        choices: Sequence[str] = (),
    ) -> argparse.ArgumentParser:
        subparser = subparsers.add_parser(
            name, help=command.__doc__, description=command.__doc__
        )
        subparser.set_defaults(command=command)
        if choices:
            subparser.add_argument(
                "name", choices=choices, metavar="name", help=", ".join(choices)
            )
        for argument in shared_args:
            subparser.add_argument(argument, **_ARGUMENTS[argument])
        return subparser

    report_names = list(reports.REPORTS)
    add_command("run", _run_pipeline, _REPORT_ARGUMENTS).add_argument(
        "--reports", nargs="+", choices=report_names, default=report_names
    )
    add_command("report", _run_report, _REPORT_ARGUMENTS, report_names)

    export_parser = add_command(
        "export", _run_export, ["log", "--categories", "--strict"]
    )
    export_parser.add_argument("url", help="JDBC address of the database")
    export_parser.add_argument("table")
    export_parser.add_argument(
        "--option",
        nargs=2,
        action="append",
        default=[],
        metavar=("KEY", "VALUE"),
        help="JDBC option",
    )

    add_command("ingest", _run_ingest, ["log", "output"]).add_argument(
        "--mode",
        choices=["quarantine", "strict", "clean-files", "new-files"],
        default="quarantine",
        help="set malformed lines aside, stop at one, refuse their files, or add only the files not yet loaded",
    )

    daily_parser = add_command("daily", _run_daily, ["--categories"])
    daily_parser.add_argument(
        "actions", help="Parquet action table, or the actions folder of a store"
    )
    daily_parser.add_argument("output", **_ARGUMENTS["output"])
    daily_parser.add_argument(
        "--date", type=date.fromisoformat, action="append", help="a day to recompute"
    )

    append_parser = add_command("append", _run_append, ["log", "output"])
    append_parser.add_argument(
        "--reserved",
        type=int,
        help="greatest seq of the deliveries that are not merged yet",
    )

    merge_parser = add_command("merge", _merge, [])
    merge_parser.add_argument("deliveries", help="Parquet table of deliveries")
    merge_parser.add_argument("output", **_ARGUMENTS["output"])
    merge_parser.add_argument(
        "--initial", help="Parquet action table that a new store starts from"
    )

    stream_parser = add_command("stream", _run_stream, ["--print"], list(STREAMS))
    stream_parser.add_argument("input", help="folder in which files arrive")
    stream_parser.add_argument("output", **_ARGUMENTS["output"])
    stream_parser.add_argument(
        "--interval",
        help="such as '1 minute'; without it the stream catches up and stops",
    )
    stream_parser.add_argument("--max-files", type=int, help="most files in one batch")

    query_parser = add_command("query", _run_query, ["--format"], list(QUERIES))
    query_parser.add_argument(
        "data", help="folder with visit_actions.parquet and the other tables"
    )
    query_parser.add_argument(
        "--output", help="folder to write to; without it the first rows are printed"
    )
    return parser
