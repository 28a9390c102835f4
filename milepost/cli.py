"""Speed enforcement, accident detection and traffic analysis over highway position reports."""

import argparse
import inspect
from collections.abc import Sequence

from pyspark.sql import SparkSession

from milepost.jobs.loading import load_new_files
from milepost.jobs.reports import write_reports
from milepost.jobs.retention import purge
from milepost.queries.catalog import all_queries
from milepost.session import build_session
from milepost.sources.sinks import write_table
from milepost.streaming.catalog import LIVE_JOBS, build_report_jobs
from milepost.streaming.feed import TableFeed, TextFeed
from milepost.streaming.job import catch_up, finish, start_jobs
from milepost.streaming.monitoring import LateReports


def main(argv: Sequence[str] | None = None) -> None:
    """Parse the command-line arguments and run the selected subcommand."""
    args = _build_parser().parse_args(argv)
    if args.command == "list":
        for name, query in all_queries().items():
            print(f"{name}: {inspect.getdoc(query)}")
    else:
        args.run(build_session(args.master), args)


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="milepost", description=__doc__)
    parser.add_argument(
        "--master", help="Spark master URL, unless spark-submit sets it"
    )
    subparsers = parser.add_subparsers(dest="command", required=True)

    path_args = argparse.ArgumentParser(add_help=False)
    path_args.add_argument("input", help="raw feed files")
    path_args.add_argument("output", help="folder for the results")
    read_args = argparse.ArgumentParser(add_help=False)
    read_args.add_argument(
        "--skip-malformed", action="store_true", help="instead of failing"
    )
    read_args.add_argument(
        "--line-order",
        action="store_true",
        help="take reports as they come, not in event time",
    )

    reports = subparsers.add_parser(
        "reports", parents=[path_args, read_args], help=_reports.__doc__
    )
    reports.add_argument(
        "--parts", action="store_true", help="write folders, not single files"
    )
    reports.set_defaults(run=_reports)

    watch = subparsers.add_parser(
        "watch", parents=[path_args, read_args], help=_run_watch.__doc__
    )
    watch.add_argument(
        "--jobs", nargs="+", choices=LIVE_JOBS, help="instead of the three reports"
    )
    watch.add_argument(
        "--parquet", action="store_true", help="the files hold numbered reports"
    )
    watch.add_argument(
        "--wait",
        type=int,
        help="seconds after which to stop waiting and set late reports aside",
    )
    watch.add_argument("--max-files", type=int, help="files per micro-batch")
    trigger = watch.add_mutually_exclusive_group()
    trigger.add_argument(
        "--every", default="30 seconds", help="how often to look for new files"
    )
    trigger.add_argument(
        "--once", action="store_true", help="work off the files there and stop"
    )
    trigger.add_argument(
        "--final", action="store_true", help="the same, and close what is still open"
    )
    watch.set_defaults(run=_run_watch)

    subparsers.add_parser("load", parents=[path_args], help=_load.__doc__).set_defaults(
        run=_load
    )

    retention = subparsers.add_parser("purge", help=_run_purge.__doc__)
    retention.add_argument("table", help="a report table partitioned by hour")
    retention.add_argument(
        "cutoff", type=int, help="the first second whose reports all stay"
    )
    retention.set_defaults(run=_run_purge)

    query = subparsers.add_parser("query", help=_run_query.__doc__)
    query.add_argument(
        "name", choices=all_queries(), metavar="name", help="see the list command"
    )
    query.add_argument("data", help="folder of input tables")
    query.add_argument(
        "--output", help="folder to store the result in, instead of showing it"
    )
    query.set_defaults(run=_run_query)

    subparsers.add_parser("list", help="Name and describe the queries.")
    return parser


def _reports(spark: SparkSession, args: argparse.Namespace) -> None:
    """Write speed fines, average-speed fines and accident alerts as three CSV files."""
    options = {"single_files": not args.parts, "line_order": args.line_order}
    write_reports(spark, args.input, args.output, args.skip_malformed, **options)


def _run_watch(spark: SparkSession, args: argparse.Namespace) -> None:
    """Keep the three reports, or other live jobs, up to date as files arrive in a folder."""
    if args.parquet:
        feed = TableFeed(spark, args.input, args.max_files)
    else:
        feed = TextFeed(
            spark, args.input, args.output, args.max_files, args.skip_malformed
        )
    if args.jobs:
        jobs = [LIVE_JOBS[name](feed, args.output, args.wait) for name in args.jobs]
    else:
        jobs = build_report_jobs(feed, args.output, args.wait, args.line_order)
    if args.wait is not None:
        jobs.append(LateReports(feed, args.output, args.wait))

    if args.final:
        finish(*jobs)
    elif args.once:
        catch_up(*jobs)
    else:
        start_jobs(*jobs, every=args.every)
        spark.streams.awaitAnyTermination()


def _load(spark: SparkSession, args: argparse.Namespace) -> None:
    """Append a folder's new files to an hourly report table."""
    load_new_files(spark, args.input, args.output)


def _run_purge(spark: SparkSession, args: argparse.Namespace) -> None:
    """Delete a stored table's old reports, except those that a fine or an alert rests on."""
    purge(spark, args.table, args.cutoff)


def _run_query(spark: SparkSession, args: argparse.Namespace) -> None:
    """Run one query on a folder of input tables."""
    query = all_queries()[args.name]
    accepts_output_dir = "output_dir" in inspect.signature(query).parameters
    result = (
        query(spark, args.data, args.output)
        if accepts_output_dir
        else query(spark, args.data)
    )
    if args.output:
        write_table(result, args.output, f"{args.name}.parquet")
    else:
        result.show()
