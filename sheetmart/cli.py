"""The command line: ``python -m sheetmart <command>``."""

from __future__ import annotations

import json
import logging
import os
from argparse import ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from sheetmart.mart import batches, exports, incremental, sync
from sheetmart.mart.loading import full_load
from sheetmart.mart.refresh import refresh
from sheetmart.mart.replication import replicate
from sheetmart.mart.tables import Mart
from sheetmart.operators.targets import configured_targets, plan_downloads
from sheetmart.plans import get_all_queries
from sheetmart.session import build_session
from sheetmart.settings import DEFAULTS, Settings
from sheetmart.sources import workbooks
from sheetmart.sources.database import Database
from sheetmart.sources.folders import read_folder_pair, read_site_folders
from sheetmart.sources.portal import extract_resources
from sheetmart.sources.store import TableStore
from sheetmart.streaming import ingest, mart_load, views
from sheetmart.streaming.sources import read_folder_stream

PASSWORD_ENV_VAR = "SHEETMART_DB_PASSWORD"
DEFAULT_DATABASE = "sheetmart"

LOAD_MODES = {
    "full": full_load,
    "slices": incremental.replace_slices,
    "merge": incremental.merge_restatements,
}
# Per streaming job: the table whose schema its input has, and the function that starts it.
STREAMING_JOBS = {
    "workbooks": ("workbook_files", ingest.start_workbook_ingest),
    "links": ("catalog_pages", ingest.start_link_register),
    "facts": ("staged_observations", mart_load.start_mart_load),
    "current-values": ("staged_observations", views.start_current_values),
    "report": ("staged_observations", views.start_live_report),
    "deliveries": ("staged_observations", views.start_delivery_monitor),
}
# What jobs keep beside the five tables, and how each is read. Keyed tables get one row per key.
AUXILIARY_TABLE_READERS = {
    views.CURRENT_VALUES.name: views.CURRENT_VALUES.read,
    views.MONTHLY_TOTALS.name: views.MONTHLY_TOTALS.read,
    views.DAILY_DELIVERIES.name: views.DAILY_DELIVERIES.read,
    ingest.LINK_REGISTRY.name: ingest.link_register,
    ingest.OBSERVATIONS: ingest.ingested_observations,
    ingest.QUARANTINED_FILES: ingest.quarantined_files,
    mart_load.QUARANTINE: mart_load.quarantined_observations,
    batches.QUARANTINE: batches.quarantined_facts,
    batches.BATCH_LOG: batches.batch_log,
    workbooks.SKIPPED_FILES: workbooks.recorded_skips,
    sync.FILE_REGISTER: sync.file_register,
    sync.SYNCED_OBSERVATIONS: sync.synced_observations,
}


def main(argv: Sequence[str] | None = None) -> None:
    args = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(name)s: %(message)s")
    logging.getLogger(__package__).setLevel(logging.INFO)
    args.run(args)


def _get_spark(args: Namespace) -> SparkSession:
    return SparkSession.getActiveSession() or build_session(args.master)


def _open_mart(args: Namespace, database: str | None = None) -> Mart:
    return Mart(_get_spark(args), args.mart, args.settings, args.database or database)


def _open_existing_mart(args: Namespace, database: str | None = None) -> Mart:
    """A mart to read from. A mistyped path must not pass for an empty mart."""
    if not TableStore(_get_spark(args), args.mart).version:
        raise SystemExit(f"there is no mart at {args.mart}")
    return _open_mart(args, database)


def _write_or_show(result: DataFrame, args: Namespace) -> None:
    if args.output:
        result.write.parquet(args.output)
    else:
        result.show(args.rows, truncate=60)


def _plan(args: Namespace) -> None:
    """find the download link of every wanted service and year on stored portal pages"""
    pages = _get_spark(args).read.parquet(args.pages).select("page_id", "site", "html")
    wanted = configured_targets(pages, args.settings)
    _write_or_show(
        plan_downloads(wanted, extract_resources(pages), args.settings), args
    )


def _refresh(args: Namespace) -> None:
    """load raw workbooks into the mart, replacing its facts"""
    mart = _open_mart(args)
    if args.sites:
        files = read_site_folders(mart.spark, args.sites, args.failed_site)
    elif args.folders:
        files = read_folder_pair(
            mart.spark, *args.folders, fetch_ok=not args.fetch_failed
        )
    else:
        files = mart.spark.read.parquet(args.file_table)
    print(refresh(mart, files))


def _sync(args: Namespace) -> None:
    """bring the synced observations in step with the sites' folders"""
    mart = _open_mart(args)
    sync.sync_workbooks(mart, read_site_folders(mart.spark, args.sites), args.settings)
    _write_or_show(sync.file_register(mart).groupBy("change", "outcome").count(), args)


def _load(args: Namespace) -> None:
    """load cleaned observations into the mart"""
    mart = _open_mart(args)
    print(LOAD_MODES[args.mode](mart, mart.spark.read.parquet(args.observations)))


def _append(args: Namespace) -> None:
    """append batches of keyed facts, quarantining the faulty ones"""
    mart = _open_existing_mart(args)
    batches.append_batches(mart, mart.spark.read.parquet(args.facts))
    _write_or_show(batches.batch_log(mart).groupBy("accepted").count(), args)


def _stream(args: Namespace) -> None:
    """run a streaming job over the Parquet files that land in a folder"""
    table, start = STREAMING_JOBS[args.job]
    mart = _open_mart(args)
    options = {"settings": args.settings} if args.job in ("workbooks", "report") else {}
    source = read_folder_stream(mart.spark, args.source, table, args.files_per_batch)
    start(source, mart, interval=args.interval, **options).awaitTermination()


def _report(args: Namespace) -> None:
    """show the variation report"""
    _write_or_show(_open_existing_mart(args, DEFAULT_DATABASE).catalog.report(), args)


def _sql(args: Namespace) -> None:
    """query the mart's tables, its report view and the tables that its jobs keep"""
    mart = _open_existing_mart(args, DEFAULT_DATABASE)
    mart.spark.catalog.setCurrentDatabase(mart.database)
    for name in AUXILIARY_TABLE_READERS.keys() & mart.tables():
        AUXILIARY_TABLE_READERS[name](mart).createOrReplaceTempView(name)
    _write_or_show(mart.spark.sql(args.query), args)


def _export(args: Namespace) -> None:
    """write the mart as one flat or wide data set, by service and year"""
    mart = _open_existing_mart(args)
    target = TableStore(mart.spark, args.target)
    export, name = {
        "flat": (exports.export_flat, exports.FLAT_FACTS),
        "wide": (exports.export_wide, exports.WIDE_SHEETS),
    }[args.layout]
    export(mart.star(), target)
    print(*target.folders(name))


def _replicate(args: Namespace) -> None:
    """copy the mart to a relational database, with its keys and its report view"""
    mart = _open_existing_mart(args)
    login = {"user": args.user, "password": os.environ.get(PASSWORD_ENV_VAR)}
    properties = {key: value for key, value in login.items() if value} | dict(
        args.option
    )
    database = Database(
        mart.spark, args.url, properties, args.connections, dict(args.rename)
    )
    replicate(mart.star(), database, args.settings)


def _compact(args: Namespace) -> None:
    """rewrite tables that many appends have scattered"""
    _open_existing_mart(args).compact()


def _leftovers(args: Namespace) -> None:
    """list the folders that no published table uses any more"""
    for folder in _open_existing_mart(args).leftovers():
        print(folder)


def _query(args: Namespace) -> None:
    """run a ready-made query over a folder of input tables"""
    _write_or_show(get_all_queries()[args.name](_get_spark(args), args.data), args)


def _list(_: Namespace) -> None:
    """list the ready-made queries"""
    for name, query in get_all_queries().items():
        print(f"{name:30} {query.__doc__.splitlines()[0]}")


def _read_settings(path: str) -> Settings:
    values = json.loads(Path(path).read_text(encoding="utf-8"))
    if "services" in values:
        values["services"] = tuple(values["services"].items())
    if "wanted_years" in values:
        wanted = values["wanted_years"].items()
        values["wanted_years"] = tuple(
            (code, tuple(map(str, years))) for code, years in wanted
        )
    if "report_groups" in values:
        values["report_groups"] = tuple(values["report_groups"])
    return Settings(**values)


def _build_parser() -> ArgumentParser:
    parser = ArgumentParser(prog="sheetmart")
    parser.add_argument(
        "--master", help="Spark master; by default that of spark-submit"
    )
    commands = parser.add_subparsers(required=True, metavar="command")

    with_settings = ArgumentParser(add_help=False)
    with_settings.add_argument(
        "--settings",
        type=_read_settings,
        default=DEFAULTS,
        help="JSON file of changed settings",
    )
    on_mart = ArgumentParser(add_help=False, parents=[with_settings])
    on_mart.add_argument("--mart", required=True, help="the mart's root folder")
    on_mart.add_argument(
        "--database", help="catalog database that is to follow the mart"
    )
    with_result = ArgumentParser(add_help=False)
    with_result.add_argument(
        "--output", help="write the result to this new Parquet folder"
    )
    with_result.add_argument(
        "--rows", type=int, default=100, help="rows to show otherwise"
    )

    def command(
        run: Callable[[Namespace], None], *parents: ArgumentParser
    ) -> ArgumentParser:
        name = run.__name__.lstrip("_")
        sub = commands.add_parser(
            name, help=run.__doc__, description=run.__doc__, parents=parents
        )
        sub.set_defaults(run=run)
        return sub

    sub = command(_plan, with_settings, with_result)
    sub.add_argument("pages", help="Parquet table of portal pages")

    sub = command(_refresh, on_mart)
    source = sub.add_mutually_exclusive_group(required=True)
    source.add_argument(
        "--sites", help="root of <site>/download and <site>/manual folders"
    )
    source.add_argument(
        "--folders", nargs=2, metavar=("DOWNLOAD", "MANUAL"), help="a single site"
    )
    source.add_argument("--file-table", help="Parquet table of files and their bytes")
    sub.add_argument("--failed-site", action="append", default=[], help="for --sites")
    sub.add_argument("--fetch-failed", action="store_true", help="for --folders")

    sub = command(_sync, on_mart, with_result)
    sub.add_argument("sites", help="root of <site>/download and <site>/manual folders")

    sub = command(_load, on_mart)
    sub.add_argument("observations", help="Parquet table of observations")
    sub.add_argument(
        "--mode", choices=LOAD_MODES, default="full", help="which stored facts give way"
    )

    command(_append, on_mart, with_result).add_argument(
        "facts", help="Parquet table of batches"
    )

    sub = command(_stream, on_mart)
    sub.add_argument("job", choices=STREAMING_JOBS)
    sub.add_argument("source", help="the folder to watch")
    sub.add_argument(
        "--interval", help="such as '5 minutes'; by default stop when caught up"
    )
    sub.add_argument("--files-per-batch", type=int, default=1000)

    command(_report, on_mart, with_result)
    command(_sql, on_mart, with_result).add_argument("query")

    sub = command(_export, on_mart)
    sub.add_argument("layout", choices=["flat", "wide"])
    sub.add_argument("target", help="root folder of the exports")

    sub = command(_replicate, on_mart)
    sub.add_argument("url", help="JDBC URL")
    sub.add_argument("--user", help=f"the password is read from {PASSWORD_ENV_VAR}")
    sub.add_argument(
        "--option", nargs=2, action="append", default=[], metavar=("KEY", "VALUE")
    )
    sub.add_argument(
        "--rename", nargs=2, action="append", default=[], metavar=("TABLE", "AS")
    )
    sub.add_argument("--connections", type=int, default=8)

    command(_compact, on_mart)
    command(_leftovers, on_mart)

    sub = command(_query, with_result)
    sub.add_argument(
        "name", choices=get_all_queries(), metavar="name", help="see the list command"
    )
    sub.add_argument("--data", required=True, help="folder of <table>.parquet")

    command(_list)
    return parser
