"""The command line: `python -m cohortmail --help`."""

import argparse
import inspect
import json
import logging
from collections.abc import Callable, Sequence
from datetime import UTC, date, datetime, timedelta
from importlib import import_module
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from cohortmail.dates import ZONE, Clock, Days
from cohortmail.operators.eligibility import BRAND, NULL_BOUNCE_POLICIES, Options
from cohortmail.operators.registry import AUDIENCE_JOB, LOAD_JOB, UPSTREAM_STALE
from cohortmail.plans.daily import FAILED, NOT_RUN_YET, DailyJob
from cohortmail.plans.delivery import record_run
from cohortmail.plans.loading import extract_snapshot_if_loaded
from cohortmail.plans.workspace import Workspace
from cohortmail.reports.audiences import compute_change_impact
from cohortmail.segments import get_rules_by_segment
from cohortmail.session import start_session
from cohortmail.sources.catalog import read_catalog_file
from cohortmail.sources.tables import Tables
from cohortmail.sources.warehouse import Warehouse
from cohortmail.streaming.streams import JOB_NAMES, Streams

QUERY_PACKAGES = ("sources", "operators", "plans", "reports", "streaming", "estimates")
HISTORY_DAYS = 365
ROWS_SHOWN = 50

EXIT_SEGMENT_FAILED = 1
EXIT_TRY_LATER = 75


def discover_queries() -> dict[str, Callable[..., DataFrame]]:
    """The public functions of every package's `queries` module."""
    modules = [
        import_module(f"cohortmail.{package}.queries") for package in QUERY_PACKAGES
    ]
    return {
        name: query
        for module in modules
        for name, query in vars(module).items()
        if inspect.isfunction(query)
        and query.__module__ == module.__name__
        and name[0] != "_"
    }


def _load_warehouse(args: argparse.Namespace) -> Warehouse:
    return Warehouse(**json.loads(args.connection.read_text(encoding="utf-8")))


def _workspace(spark: SparkSession, args: argparse.Namespace) -> Workspace:
    def warehouse_registry() -> DataFrame:
        return _load_warehouse(args).read(spark, "run_registry")[0]

    outside = warehouse_registry if getattr(args, "connection", None) else None
    return Workspace(Tables(spark, args.data), args.out, outside)


def _clock(args: argparse.Namespace) -> Clock:
    return Clock(args.now, args.zone)


def _resolve_date_range(args: argparse.Namespace) -> Days:
    last = args.last or _clock(args).today
    return Days(args.first or last - timedelta(HISTORY_DAYS), last)


def _options(args: argparse.Namespace) -> Options:
    return Options(**{name: getattr(args, name) for name in vars(Options())})


def _output_result(result: DataFrame, args: argparse.Namespace) -> int:
    if args.save:
        result.write.parquet(args.save)
    else:
        result.show(ROWS_SHOWN, truncate=60)
    return 0


def _daily(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run the day's job if the gates allow it."""
    workspace = _workspace(spark, args)
    clock = _clock(args)
    job = DailyJob(
        workspace,
        segments=read_catalog_file(spark, args.catalog) if args.catalog else None,
        from_snapshot=args.from_snapshot,
        options=_options(args),
        job=args.job,
        upstream_job=args.upstream_job,
    )
    report = job.retry(clock) if args.retry else job.start(clock, args.test_mode)
    _output_result(report.to_frame().orderBy("segment"), args)
    if report.verdict in (UPSTREAM_STALE, NOT_RUN_YET):
        return EXIT_TRY_LATER
    return (
        EXIT_SEGMENT_FAILED if any(o.status == FAILED for o in report.outcomes) else 0
    )


def _extract(spark: SparkSession, args: argparse.Namespace) -> int:
    """Store the warehouse's tables as today's snapshot, once its own load has run today."""
    workspace = _workspace(spark, args)
    warehouse = _load_warehouse(args)
    is_stored = extract_snapshot_if_loaded(workspace, warehouse, _clock(args), args.job)
    return 0 if is_stored else EXIT_TRY_LATER


def _record(spark: SparkSession, args: argparse.Namespace) -> int:
    """Record in the registry that a job, such as an outside load, has run."""
    record_run(_workspace(spark, args).registry, args.job, _clock(args))
    return 0


def _impact(spark: SparkSession, args: argparse.Namespace) -> int:
    """Count the sends that each segment would gain and lose under another catalog."""
    tables = Tables(spark, args.data)
    proposed = get_rules_by_segment(read_catalog_file(spark, args.catalog))
    return _output_result(
        compute_change_impact(
            tables.sources, tables.rules, proposed, _resolve_date_range(args)
        ),
        args,
    )


def _stream(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run a streaming job on the files in the workspace's inboxes."""
    job = getattr(Streams(_workspace(spark, args), _clock(args)), args.name)()
    if args.every is None:
        return _output_result(job.catch_up(), args)
    job.follow(args.every).awaitTermination()
    return 0


def _query(spark: SparkSession, args: argparse.Namespace) -> int:
    """Run one named query."""
    query = discover_queries()[args.name]
    clock = _clock(args)
    offered = {
        "clock": clock,
        "run_date": clock.today,
        "zone": clock.zone,
        "days": _resolve_date_range(args),
        "options": _options(args),
        "out_dir": args.out,
    }
    wanted = inspect.signature(query).parameters
    if "options" not in wanted and offered["options"] != Options():
        raise SystemExit(f"{args.name} takes no selection options")
    chosen = {name: value for name, value in offered.items() if name in wanted}
    return _output_result(query(spark, args.data, **chosen), args)


def _build_parser() -> argparse.ArgumentParser:
    common, ranged, selecting, showing = (
        argparse.ArgumentParser(add_help=False) for _ in range(4)
    )
    common.add_argument("--data", required=True, help="folder of the input tables")
    common.add_argument(
        "--now",
        type=datetime.fromisoformat,
        default=datetime.now(UTC),
        help="the time to run at, with its offset (default: the present)",
    )
    common.add_argument(
        "--zone", default=ZONE, help="zone of local dates (default: %(default)s)"
    )
    common.add_argument("--master", help="Spark master, unless spark-submit names one")
    ranged.add_argument(
        "--first", type=date.fromisoformat, help="default: a year before --last"
    )
    ranged.add_argument("--last", type=date.fromisoformat, help="default: today")
    selecting.add_argument(
        "--null-bounces", choices=NULL_BOUNCE_POLICIES, default="strict"
    )
    selecting.add_argument("--normalize-bounces", action="store_true")
    selecting.add_argument("--normalize-exclusion", action="store_true")
    selecting.add_argument("--one-per-address", action="store_true")
    selecting.add_argument("--brand", default=BRAND)
    showing.add_argument(
        "--save", help="write the whole result to this new Parquet folder"
    )

    parser = argparse.ArgumentParser(prog="cohortmail")
    commands = parser.add_subparsers(required=True)

    def command(
        action: Callable, *parents: argparse.ArgumentParser
    ) -> argparse.ArgumentParser:
        name = action.__name__.lstrip("_")
        summary = action.__doc__
        added = commands.add_parser(name, parents=[common, *parents], help=summary)
        added.set_defaults(action=action)
        return added

    daily = command(_daily, selecting, showing)
    mode = daily.add_mutually_exclusive_group()
    mode.add_argument(
        "--test-mode", action="store_true", help="run again today, unrecorded"
    )
    mode.add_argument(
        "--retry", action="store_true", help="deliver only today's failed segments"
    )
    daily.add_argument(
        "--connection", type=Path, help="also obey this warehouse's run registry"
    )
    daily.add_argument(
        "--catalog", help="JSON file of segments, instead of the catalog table"
    )
    daily.add_argument(
        "--from-snapshot", action="store_true", help="read today's snapshot"
    )
    daily.add_argument("--job", default=AUDIENCE_JOB)
    daily.add_argument("--upstream-job", default=LOAD_JOB)

    extract = command(_extract)
    record = command(_record)
    extract.add_argument(
        "--connection", type=Path, required=True, help="JSON with url and options"
    )
    for recording in (extract, record):
        recording.add_argument("--job", default=LOAD_JOB)

    stream = command(_stream, showing)
    stream.add_argument("name", choices=JOB_NAMES)
    stream.add_argument(
        "--every", help="keep running, at an interval such as '1 minute'"
    )

    for stateful in (daily, extract, record, stream):
        stateful.add_argument(
            "--out", required=True, help="folder of the stored state and outputs"
        )

    impact = command(_impact, ranged, showing)
    impact.add_argument(
        "--catalog", required=True, help="JSON file of the proposed segments"
    )

    query = command(_query, ranged, selecting, showing)
    query.add_argument(
        "name", choices=discover_queries(), metavar="name", help="one of: %(choices)s"
    )
    query.add_argument(
        "--out", help="folder of the stored state and outputs (default: scratch)"
    )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("cohortmail").setLevel(logging.INFO)
    return args.action(
        SparkSession.getActiveSession() or start_session(args.master), args
    )
