"""Command-line interface for managing a warehouse and running reports by name."""

from __future__ import annotations

import argparse
import logging
from collections.abc import Callable, Sequence
from datetime import date

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import desc

from remitlake.jobs import get_all_jobs
from remitlake.plans.ingest import run_daily, run_daily_on_bucket
from remitlake.plans.mart import (
    StagingChanges,
    rebuild_range,
    refresh_all,
    refresh_all_per_quote,
    refresh_changed_days,
    refresh_from_last_day,
)
from remitlake.plans.transfer import append_to_database
from remitlake.plans.upkeep import compact, recover_late_rows
from remitlake.schemas import DATASETS
from remitlake.session import build_session
from remitlake.sources.filesystem import Location
from remitlake.sources.jdbc import Database
from remitlake.sources.landing import Bucket, Landing
from remitlake.sources.streams import read_topic
from remitlake.sources.warehouse import Warehouse
from remitlake.streaming.ingest import stage_files, stage_messages
from remitlake.streaming.mart import with_mart_refresh

_FULL_REFRESHES = {"all": refresh_all, "per-quote": refresh_all_per_quote}


def _location(uri: str) -> Location:
    return Location(build_session(), uri)


def _read_staging_tables(warehouse: Warehouse) -> tuple[DataFrame, DataFrame]:
    return warehouse.transactions.read_stored(), warehouse.rates.read()


def _get_docstring_summary(func: Callable) -> str:
    return func.__doc__.splitlines()[0]


def list_jobs(args: argparse.Namespace) -> None:
    """List the jobs available to the run command."""
    for name, func in get_all_jobs().items():
        print(f"{name:32}{_get_docstring_summary(func)}")


def run(args: argparse.Namespace) -> None:
    """Run one job against a snapshot or a warehouse, without changing either."""
    result = get_all_jobs()[args.job](build_session(), args.data)
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(truncate=False)


def recreate(args: argparse.Namespace) -> None:
    """Empty a warehouse and register its tables in the catalog."""
    Warehouse(_location(args.warehouse)).recreate(args.catalog)


def daily(args: argparse.Namespace) -> None:
    """Load all new and modified files, then refresh the affected days in the mart."""
    warehouse = Warehouse(_location(args.warehouse))
    if args.bucket:
        load_log = run_daily_on_bucket(
            warehouse, Bucket(_location(args.bucket), args.rate_files)
        )
    else:
        load_log = run_daily(warehouse, Landing(_location(args.landing)))
    if args.catalog:
        warehouse.update_catalog(args.catalog)
    totals = [
        F.sum(name).alias(name)
        for name in ("lines_read", "rejected", "skipped", "appended")
    ]
    delivery_totals = load_log.groupBy("delivery_date", "dataset").agg(*totals)
    delivery_totals.orderBy(desc("delivery_date"), "dataset").show()


def append(args: argparse.Namespace) -> None:
    """Append delivered rows newer than those already in a SQL database table."""
    warehouse = Warehouse(_location(args.warehouse))
    landing = Landing(_location(args.landing))
    target = warehouse.target(
        args.dataset, DATASETS[args.dataset], args.columns, "database"
    )
    deliveries = [day for day in landing.deliveries(args.dataset) if day >= args.since]
    database = Database.from_session(warehouse.spark)
    append_to_database(database, args.table, target, landing, deliveries)


def compact_tables(args: argparse.Namespace) -> None:
    """Compact both staging tables into a small number of files per day."""
    warehouse = Warehouse(_location(args.warehouse))
    for target in warehouse.targets.values():
        days = args.since and [
            day for day in target.table.days() if day and day >= args.since
        ]
        compact(target, days, args.drop_repeats)
    if args.catalog:
        warehouse.update_catalog(args.catalog)


def refresh(args: argparse.Namespace) -> None:
    """Upsert recomputed metrics into the mart."""
    warehouse = Warehouse(_location(args.warehouse))
    if args.mode == "changed":
        refresh_changed_days(warehouse)
    elif args.mode == "from-last-day":
        base_codes = StagingChanges(warehouse).base_codes
        refresh_from_last_day(
            warehouse.mart, *_read_staging_tables(warehouse), base_codes
        )
    else:
        _FULL_REFRESHES[args.mode](warehouse.mart, *_read_staging_tables(warehouse))


def rebuild(args: argparse.Namespace) -> None:
    """Rebuild a date range of the mart, deleting rows no longer backed by staging data."""
    warehouse = Warehouse(_location(args.warehouse))
    base_codes = StagingChanges(warehouse).base_codes
    rebuild_range(
        warehouse.mart,
        *_read_staging_tables(warehouse),
        args.first_day,
        args.last_day,
        base_codes,
    )


def stream(args: argparse.Namespace) -> None:
    """Stream new files or Kafka messages into staging, refreshing the mart after every batch."""
    warehouse = Warehouse(_location(args.warehouse))
    if args.landing:
        staging = stage_files(
            Landing(_location(args.landing)), warehouse.transactions, warehouse
        )
    else:
        messages = read_topic(
            warehouse.spark, dict(option.split("=", 1) for option in args.kafka)
        )
        staging = stage_messages(
            messages, warehouse.transactions, warehouse.rejected_messages
        )
    trigger = {"processingTime": args.every} if args.every else {"availableNow": True}
    query = with_mart_refresh(staging, warehouse).start(
        _location(args.checkpoint), **trigger
    )
    query.awaitTermination()


def recover(args: argparse.Namespace) -> None:
    """Run the daily job, then backfill skipped late-arriving rows and refresh their days."""
    warehouse = Warehouse(_location(args.warehouse))
    landing = Landing(_location(args.landing))
    run_daily(warehouse, landing)
    deliveries = [
        day for day in landing.deliveries("transactions") if day >= args.since
    ]
    if deliveries:
        recover_late_rows(
            warehouse.transactions, landing.read_checked("transactions", deliveries)
        )
        refresh_changed_days(warehouse)


def build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="remitlake", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, action: Callable, *uri_options: str
    ) -> argparse.ArgumentParser:
        command_parser = subparsers.add_parser(
            name,
            help=_get_docstring_summary(action),
            description=_get_docstring_summary(action),
        )
        command_parser.set_defaults(action=action)
        for option in uri_options:
            command_parser.add_argument(f"--{option}", required=True, metavar="URI")
        return command_parser

    add_command("list", list_jobs)

    subparser = add_command("run", run, "data")
    subparser.add_argument("job", choices=get_all_jobs(), metavar="job")
    subparser.add_argument(
        "--output", metavar="URI", help="a new folder for the result, as Parquet"
    )

    subparser = add_command("recreate", recreate, "warehouse")
    subparser.add_argument(
        "--catalog", default="remitlake", help="prefix of the two databases"
    )

    catalog_help = "prefix of the two databases in which to show the tables"
    subparser = add_command("daily", daily, "warehouse")
    source_group = subparser.add_mutually_exclusive_group(required=True)
    source_group.add_argument(
        "--landing", metavar="URI", help="files under <dataset>/<yyyy-MM-dd>/"
    )
    source_group.add_argument(
        "--bucket", metavar="URI", help="one folder of files rewritten in place"
    )
    subparser.add_argument(
        "--rate-files", nargs="+", default=["currencies_history.csv"]
    )
    subparser.add_argument("--catalog", help=catalog_help)

    subparser = add_command("append", append, "warehouse", "landing")
    subparser.add_argument("dataset", choices=DATASETS)
    subparser.add_argument("table", metavar="[schema.]table")
    subparser.add_argument(
        "--columns", nargs="+", help="the columns that a line's fields bind to"
    )
    subparser.add_argument("--since", type=date.fromisoformat, default=date.min)

    subparser = add_command("compact", compact_tables, "warehouse")
    subparser.add_argument(
        "--since", type=date.fromisoformat, help="first day to compact"
    )
    subparser.add_argument(
        "--drop-repeats", action="store_true", help="keep one of equal rows"
    )
    subparser.add_argument("--catalog", help=catalog_help)

    subparser = add_command("refresh", refresh, "warehouse")
    modes = ["changed", "from-last-day", *_FULL_REFRESHES]
    subparser.add_argument("--mode", choices=modes, default="changed")

    subparser = add_command("rebuild", rebuild, "warehouse")
    subparser.add_argument("first_day", type=date.fromisoformat)
    subparser.add_argument("last_day", type=date.fromisoformat)

    subparser = add_command("stream", stream, "warehouse", "checkpoint")
    source_group = subparser.add_mutually_exclusive_group(required=True)
    source_group.add_argument("--landing", metavar="URI")
    source_group.add_argument(
        "--kafka", nargs="+", metavar="OPTION=VALUE", help="Kafka source options"
    )
    subparser.add_argument(
        "--every", help='keep running, with a batch every "10 minutes", say'
    )

    subparser = add_command("recover", recover, "warehouse", "landing")
    subparser.add_argument(
        "--since",
        type=date.fromisoformat,
        default=date.min,
        help="first delivery to search",
    )
    return parser


def main(argv: Sequence[str] | None = None) -> None:
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("remitlake").setLevel(logging.INFO)
    args.action(args)
