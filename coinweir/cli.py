"""Load digital-asset feeds into a lake and a warehouse, validate them, and run analytics queries.

The load commands are safe to retry after a failure. They exit with status 3 if a file is rejected
or a specified folder is missing, so that a scheduler can raise an alert.
"""

import argparse
import inspect
import json
import sys
from collections.abc import Callable, Sequence
from datetime import date, datetime
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from coinweir import catalog
from coinweir.plans import collect, loads, migration, publish
from coinweir.plans.feeds import find_feed
from coinweir.plans.status import warehouse_status
from coinweir.quality.files import validate_files
from coinweir.session import build_session
from coinweir.sinks import exports
from coinweir.sinks.archive import write_archive
from coinweir.sinks.lake import Lake
from coinweir.sinks.warehouse import Warehouse, open_warehouse
from coinweir.sources import flows, landing
from coinweir.sources.tables import stream_table
from coinweir.streaming.ingest import run_ingest
from coinweir.streaming.market import IndexMoodJoin, LatestCoinWeights, MoodAlerts
from coinweir.streaming.news import HourlySentiment, NewsBursts, NewsDeduplication

EXIT_REJECTED_FILES = 3
_MAX_DISPLAY_ROWS = 60

_STREAMS = {
    "news-dedup": (NewsDeduplication, "news_articles"),
    "hourly-sentiment": (HourlySentiment, "news_articles"),
    "news-bursts": (NewsBursts, "news_articles"),
    "mood-alerts": (MoodAlerts, "fear_greed_readings"),
    "coin-weights": (LatestCoinWeights, "index_snapshots"),
    "index-mood": (IndexMoodJoin, "index_snapshots", "fear_greed_readings"),
}


def _assignment(text: str) -> tuple[str, str]:
    key, separator, value = text.partition("=")
    if not separator:
        raise argparse.ArgumentTypeError(f"expected NAME=VALUE, got {text!r}")
    return key, value


def _feed_folder(text: str) -> tuple[tuple[str, str], str]:
    name, location = _assignment(text)
    feed, _, folder = name.partition("/")
    if feed not in landing.FEED_NAMES or folder not in ("", *landing.FOLDER_NAMES):
        raise argparse.ArgumentTypeError(
            f"expected a feed, perhaps followed by /history, got {name!r}"
        )
    return (feed, folder or "daily"), location


def _resolve_landing_area(args: argparse.Namespace) -> landing.LandingArea:
    return (landing.resolve_feed_folders(args.raw) if args.raw else {}) | dict(
        args.input
    )


def _open_lake(spark: SparkSession, args: argparse.Namespace) -> Lake:
    return Lake(spark, args.lake, vars(args).get("news_csv"))


def _open_warehouse(spark: SparkSession, args: argparse.Namespace) -> Warehouse:
    options = json.loads(args.jdbc_options.read_text()) if args.jdbc_options else {}
    string_options = {name: str(value) for name, value in options.items()}
    return open_warehouse(spark, args.warehouse, string_options, dict(args.table))


def _report_outcomes(outcomes_df: DataFrame) -> int:
    is_rejected = F.col("status") == "rejected"
    outcomes_df.orderBy(is_rejected.desc(), "path").show(
        _MAX_DISPLAY_ROWS, truncate=False
    )
    return 0 if outcomes_df.where(is_rejected).isEmpty() else EXIT_REJECTED_FILES


def _output_result(result_df: DataFrame, args: argparse.Namespace) -> int:
    if args.save:
        result_df.write.parquet(args.save)
    else:
        result_df.show(_MAX_DISPLAY_ROWS, truncate=40)
    return 0


def daily(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load the latest daily file for each feed."""
    files_df = landing.read_landing(spark, _resolve_landing_area(args))
    return _report_outcomes(
        loads.run_daily(files_df, _open_lake(spark, args), _open_warehouse(spark, args))
    )


def backfill(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load the latest history file for the Fear & Greed, index and news feeds."""
    files_df = landing.read_landing(spark, _resolve_landing_area(args))
    return _report_outcomes(
        loads.run_backfill(
            files_df, _open_lake(spark, args), _open_warehouse(spark, args)
        )
    )


def load(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load all files in one feed's folder to populate a new warehouse."""
    files_df = landing.read_landing(spark, _resolve_landing_area(args))
    feed = find_feed(args.feed, args.folder)
    return _report_outcomes(
        loads.load_all(
            files_df, feed, _open_lake(spark, args), _open_warehouse(spark, args)
        )
    )


def ingest(spark: SparkSession, args: argparse.Namespace) -> int:
    """Load every file that has arrived since the last ingest."""
    return _report_outcomes(
        run_ingest(
            _resolve_landing_area(args),
            _open_lake(spark, args),
            _open_warehouse(spark, args),
            args.every,
        )
    )


def publish_newest(spark: SparkSession, args: argparse.Namespace) -> int:
    """Publish a feed's latest lake snapshot to the warehouse."""
    snapshot_name = publish.run_publish(
        _open_lake(spark, args),
        find_feed(args.feed, args.folder),
        _open_warehouse(spark, args),
    )
    print(
        "The lake holds no snapshot of this feed."
        if snapshot_name is None
        else f"Published {snapshot_name}."
    )
    return 0


def rebuild(spark: SparkSession, args: argparse.Namespace) -> int:
    """Overwrite a feed's warehouse table with data from the lake."""
    publish.run_rebuild(
        _open_lake(spark, args),
        find_feed(args.feed, "daily"),
        _open_warehouse(spark, args),
    )
    return 0


def adopt(spark: SparkSession, args: argparse.Namespace) -> int:
    """Import each feed's pandas-written Parquet files into the lake, one snapshot per file."""
    return _report_outcomes(
        migration.adopt(
            landing.read_files(spark, _resolve_landing_area(args)),
            _open_lake(spark, args),
        )
    )


def migrate(spark: SparkSession, args: argparse.Namespace) -> int:
    """Overwrite all six warehouse tables with data from the lake and profile their columns."""
    lake = _open_lake(spark, args)
    if not any(map(lake.has_snapshots, landing.FEED_NAMES)):
        raise SystemExit(f"The lake at {args.lake} holds no snapshot.")
    return _output_result(
        migration.migrate(lake, _open_warehouse(spark, args)).orderBy(
            "feed", "column_name"
        ),
        args,
    )


def status(spark: SparkSession, args: argparse.Namespace) -> int:
    """Show each table's size, latest timestamp and number of landed files not yet loaded."""
    warehouse_status(
        landing.read_landing(spark, _resolve_landing_area(args)),
        _open_lake(spark, args),
        _open_warehouse(spark, args),
    ).show()
    return 0


def check(spark: SparkSession, args: argparse.Namespace) -> int:
    """Validate all landed files without loading them, and quarantine the rejected ones."""
    validation_df = validate_files(
        landing.filter_feed_files(
            landing.read_landing(spark, _resolve_landing_area(args))
        ),
        _open_lake(spark, args),
    )
    validation_df.groupBy("feed", "folder", "verdict").count().orderBy(
        "feed", "folder", "verdict"
    ).show(60)
    return (
        0
        if validation_df.where("verdict NOT IN ('ok', 'empty')").isEmpty()
        else EXIT_REJECTED_FILES
    )


def archive(spark: SparkSession, args: argparse.Namespace) -> int:
    """Archive the latest valid payload per feed and day as JSON."""
    write_archive(
        landing.filter_daily_files(
            landing.read_landing(spark, _resolve_landing_area(args))
        ),
        args.output,
    )
    return 0


def flow_pages(spark: SparkSession, args: argparse.Namespace) -> int:
    """Extract the fund-flow table from saved web pages and write it as CSV."""
    rows_df = flows.with_signed_amounts(
        flows.table_rows(flows.read_flow_pages(spark, args.source))
    )
    exports.write_ragged_csv(rows_df, args.output)
    return 0


def collect_tables(spark: SparkSession, args: argparse.Namespace) -> int:
    """Refresh the collected tables that queries and streaming jobs read."""
    collect.collect_feeds(
        landing.filter_feed_files(
            landing.read_landing(spark, _resolve_landing_area(args))
        ),
        args.data,
    )
    if args.from_lake:
        collect.collect_lake(Lake(spark, args.from_lake), args.data)
    if args.from_flows:
        collect.collect_flows(spark, args.from_flows, args.data)
    return 0


def stream(spark: SparkSession, args: argparse.Namespace) -> int:
    """Start or resume a streaming job on the collected tables."""
    job_class, *tables = _STREAMS[args.job]
    streams = (stream_table(spark, args.data, table) for table in tables)
    return _output_result(
        job_class(spark, args.state).run(*streams, every=args.every), args
    )


def _parse_query_arguments(
    query: catalog.Query, settings: Sequence[tuple[str, str]]
) -> dict:
    parsers_by_type = {
        int: int,
        float: float,
        date: date.fromisoformat,
        datetime: datetime.fromisoformat,
        str | None: str,
        Sequence[str]: lambda text: text.split(","),
    }
    parsers_by_param = {
        name: parsers_by_type[parameter.annotation]
        for name, parameter in inspect.signature(query).parameters.items()
        if parameter.annotation in parsers_by_type
    }
    unknown_params = [name for name, _ in settings if name not in parsers_by_param]
    if unknown_params:
        raise SystemExit(
            f"{query.__name__} has no parameter {unknown_params[0]}; it takes: {', '.join(parsers_by_param) or 'none'}"
        )
    return {name: parsers_by_param[name](value) for name, value in settings}


def run_query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a named query on a folder of collected tables."""
    query = catalog.get_all_queries()[args.name]
    return _output_result(
        query(spark, args.data, **_parse_query_arguments(query, args.set)), args
    )


def _list_queries() -> int:
    for package in catalog.PACKAGES:
        print(package)
        for name, query in catalog.get_package_queries(package).items():
            print(f"  {name:32}{inspect.getdoc(query).splitlines()[0]}")
    return 0


_ARGUMENTS = {
    "--conf": {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a Spark setting",
    },
    "--raw": {"help": "root that holds the files as <feed>/<daily|history>/*"},
    "--input": {
        "type": _feed_folder,
        "action": "append",
        "default": [],
        "metavar": "FEED[/history]=FOLDER",
        "help": "where one feed's files lie, beside or instead of --raw",
    },
    "--news-csv": {
        "metavar": "FOLDER",
        "help": "keep the rows of the latest news load here, as CSV",
    },
    "--lake": {"required": True, "help": "root of the Parquet lake"},
    "--warehouse": {"required": True, "help": "a jdbc: URL or a folder of tables"},
    "--jdbc-options": {
        "type": Path,
        "metavar": "FILE",
        "help": "JSON object of Spark JDBC options, such as credentials",
    },
    "--table": {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "OURS=YOURS",
        "help": "rename a table",
    },
    "--feed": {"required": True, "choices": landing.FEED_NAMES},
    "--folder": {"default": "daily", "choices": landing.FOLDER_NAMES},
    "--every": {
        "metavar": "INTERVAL",
        "help": "keep running, looking for files every '5 minutes' or the like",
    },
    "--source": {"required": True, "help": "folder to read"},
    "--output": {"required": True, "help": "folder to write"},
    "--from-lake": {
        "metavar": "LAKE",
        "help": "also collect this lake's listing and index rows",
    },
    "--from-flows": {
        "metavar": "FOLDER",
        "help": "also collect the fund-flow files and pages in this folder",
    },
    "job": {"choices": _STREAMS},
    "--state": {
        "required": True,
        "help": "lasting folder for the job's checkpoints and tables",
    },
    "name": {
        "choices": catalog.get_all_queries(),
        "metavar": "NAME",
        "help": "see the list command",
    },
    "--data": {"required": True, "help": "folder holding <table>.parquet"},
    "--set": {
        "type": _assignment,
        "action": "append",
        "default": [],
        "metavar": "NAME=VALUE",
        "help": "a query parameter",
    },
    "--save": {
        "metavar": "FOLDER",
        "help": "write the result to this new Parquet folder instead of showing it",
    },
}

_SOURCE_OPTIONS = ("--raw", "--input")
_TARGET_OPTIONS = ("--lake", "--warehouse", "--jdbc-options", "--table")
_LOAD_OPTIONS = (*_SOURCE_OPTIONS, *_TARGET_OPTIONS, "--news-csv")

_COMMANDS: dict[
    str, tuple[Callable[[SparkSession, argparse.Namespace], int], Sequence[str]]
] = {
    "daily": (daily, _LOAD_OPTIONS),
    "backfill": (backfill, _LOAD_OPTIONS),
    "load": (load, (*_LOAD_OPTIONS, "--feed", "--folder")),
    "ingest": (ingest, (*_LOAD_OPTIONS, "--every")),
    "status": (status, (*_SOURCE_OPTIONS, *_TARGET_OPTIONS)),
    "publish": (publish_newest, ("--feed", "--folder", *_TARGET_OPTIONS)),
    "rebuild": (rebuild, ("--feed", *_TARGET_OPTIONS)),
    "adopt": (adopt, (*_SOURCE_OPTIONS, "--lake")),
    "migrate": (migrate, (*_TARGET_OPTIONS, "--save")),
    "check": (check, (*_SOURCE_OPTIONS, "--lake")),
    "archive": (archive, (*_SOURCE_OPTIONS, "--output")),
    "flow-pages": (flow_pages, ("--source", "--output")),
    "collect": (
        collect_tables,
        (*_SOURCE_OPTIONS, "--data", "--from-lake", "--from-flows"),
    ),
    "stream": (stream, ("job", "--data", "--state", "--every", "--save")),
    "query": (run_query, ("name", "--data", "--set", "--save")),
}


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="coinweir", description=__doc__)
    subparsers = parser.add_subparsers(dest="command", required=True)
    for name, (handler, arguments) in _COMMANDS.items():
        subparser = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        subparser.set_defaults(run=handler)
        for argument in (*arguments, "--conf"):
            subparser.add_argument(argument, **_ARGUMENTS[argument])
    subparsers.add_parser("list", help="List the named queries.")
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit status."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        return _list_queries()
    spark = SparkSession.getActiveSession() or build_session(
        f"coinweir {args.command}", settings=dict(args.conf)
    )
    if "raw" not in args:
        return args.run(spark, args)
    # Check that the folders exist; a mistyped path would otherwise look like a day with no new files.
    existing_folders = landing.find_existing_folders(spark, _resolve_landing_area(args))
    if not existing_folders:
        raise SystemExit(
            "There is no landing area: name at least one feed's folder with --raw or --input."
        )
    missing_folders = [
        location for key, location in args.input if key not in existing_folders
    ]
    for location in missing_folders:
        print(
            f"The folder {location} is missing; going on with the others.",
            file=sys.stderr,
        )
    return args.run(spark, args) or (EXIT_REJECTED_FILES if missing_folders else 0)
