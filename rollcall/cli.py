"""Load school-census releases into a warehouse and run jobs over it."""

from __future__ import annotations

import argparse
import inspect
import logging
import time
from collections.abc import Sequence

from pyspark.sql import SparkSession

from rollcall.jobs import discover_jobs, stores_tables
from rollcall.plans import (
    corrections,
    daily_update,
    deliveries,
    discovery,
    full_run,
    gold,
    indicators,
    layers,
    releases,
    reports,
)
from rollcall.plans.promotion import Promotion
from rollcall.session import build_session
from rollcall.sources.dataset import Dataset
from rollcall.sources.jdbc import URL_SETTING, Database, write_jdbc
from rollcall.sources.warehouse import Warehouse
from rollcall.spec import LOAD_ID

log = logging.getLogger("rollcall")

SUCCESS, FAILURE = 0, 1


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return the process's exit code."""
    options = _build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    log.setLevel(logging.INFO)
    try:
        return options.command(options)
    except Exception:
        log.exception("The command failed")
        return FAILURE


def _run(options: argparse.Namespace) -> int:
    """Rebuild a warehouse from each portal's latest release. Fails if none is usable."""
    view_df = full_run.run_census(
        _get_warehouse(options), _get_usable_releases(options)
    )
    reports.preview(view_df).show(vertical=True, truncate=False)
    return FAILURE if view_df.isEmpty() else SUCCESS


def _update(options: argparse.Namespace) -> int:
    """Add each portal's latest release to a warehouse's history. Fails if none is usable."""
    latest = _get_usable_releases(options)
    promotion, report_df = daily_update.update_from_releases(
        _get_warehouse(options), latest
    )
    report_df.groupBy("table_name", "status").count().orderBy(
        "table_name", "status"
    ).show()
    return SUCCESS if promotion.accepted_loads else FAILURE


def _get_usable_releases(options: argparse.Namespace) -> releases.LatestReleases:
    dataset = Dataset(_get_session(), options.data)
    pages_df = dataset.read("index_pages")
    archives_df = dataset.read("release_zips")
    latest = releases.LatestReleases(pages_df, archives_df, options.fallback)
    latest.require_usable()
    return latest


def _withdraw(options: argparse.Namespace) -> int:
    """Roll back loads from history and restore the rows that they replaced."""
    warehouse = _get_warehouse(options)
    load_ids_df = warehouse.spark.createDataFrame(
        zip(options.load_ids), f"{LOAD_ID} bigint"
    )
    corrections.withdraw(warehouse, load_ids_df, options.source)
    return SUCCESS


def _setup(options: argparse.Namespace) -> int:
    """Declare a warehouse's schemas, tables and indicator view in the catalog."""
    warehouse = _get_warehouse(options)
    layers.set_up_layers(warehouse, options.reset)
    if options.keep_replaced:
        corrections.enable_replaced_row_retention(warehouse)
    log.info("Published %s", gold.publish_indicators(warehouse))
    return SUCCESS


def _load(options: argparse.Namespace) -> int:
    """Load CSV files into history as one load. Fails if the load is rejected."""
    load_id = time.time_ns() // 1000 if options.load_id is None else options.load_id
    return _report_promotion(
        deliveries.load_csv_paths(_get_warehouse(options), options.files, load_id)
    )


def _load_archives(options: argparse.Namespace) -> int:
    """Load the ZIP files that have not been loaded yet, oldest first. Fails if any is skipped."""
    warehouse = _get_warehouse(options)
    archives_df = releases.list_archives(warehouse.spark, *options.paths)
    unloaded_df = releases.filter_unloaded_archives(warehouse, archives_df)
    promotion, failed_df = releases.load_archives(warehouse, unloaded_df)
    if failed_count := failed_df.count():
        log.warning("Left out %d unreadable or incomplete archives", failed_count)
    return _report_promotion(promotion) or (FAILURE if failed_count else SUCCESS)


def _dashboard(options: argparse.Namespace) -> int:
    """Write the dashboard page from a warehouse's current history."""
    warehouse = _get_warehouse(options)
    root_uri = warehouse.folder.uri
    reports.write_dashboard(
        indicators.indicator_table(warehouse.spark, root_uri), root_uri
    )
    return SUCCESS


def _job(options: argparse.Namespace) -> int:
    """Run one job and show its first rows, or write them all to Parquet or to a database."""
    spark = _get_session()
    job = discover_jobs()[options.name]
    job_kwargs = {"warehouse_dir": options.warehouse} if stores_tables(job) else {}
    result_df = job(spark, options.data, **job_kwargs)
    if options.output:
        result_df.write.parquet(options.output)
    elif options.jdbc_table:
        write_jdbc(result_df, Database(spark.conf.get(URL_SETTING)), options.jdbc_table)
    else:
        result_df.show(truncate=False)
    return SUCCESS


def _list_jobs(options: argparse.Namespace) -> int:
    """List the jobs."""
    for name, job in sorted(discover_jobs().items()):
        print(f"{name}\n    {inspect.getdoc(job).splitlines()[0]}")
    return SUCCESS


def _report_promotion(promotion: Promotion) -> int:
    promotion.log_counts()
    promotion.check_quality()
    return FAILURE if promotion.rejected_loads else SUCCESS


def _get_session() -> SparkSession:
    return SparkSession.getActiveSession() or build_session()


def _get_warehouse(options: argparse.Namespace) -> Warehouse:
    return Warehouse(_get_session(), options.warehouse, options.catalog_prefix)


def _parse_table_and_path(argument: str) -> tuple[str, str]:
    table, _, path = argument.partition("=")
    if not path:
        raise argparse.ArgumentTypeError(f"expected TABLE=PATH, not {argument!r}")
    return table, path


def _build_parser() -> argparse.ArgumentParser:
    parser = argparse.ArgumentParser(prog="rollcall", description=__doc__)
    subparsers = parser.add_subparsers(required=True, metavar="command")

    def add_command(
        name: str, handler, needs_warehouse: bool = True
    ) -> argparse.ArgumentParser:
        sub = subparsers.add_parser(
            name, help=handler.__doc__, description=handler.__doc__
        )
        sub.set_defaults(command=handler)
        if needs_warehouse:
            sub.add_argument(
                "--warehouse", required=True, help="folder of the stored tables"
            )
            sub.add_argument(
                "--catalog-prefix", default="", help="put before raw, silver and gold"
            )
        return sub

    for portal_parser in (add_command("run", _run), add_command("update", _update)):
        portal_parser.add_argument(
            "--data", required=True, help="folder of the input tables"
        )
        portal_parser.add_argument(
            "--fallback",
            default=discovery.DEFAULT_URL_TEMPLATE,
            help="address to try for a portal that links no release; default: %(default)s",
        )
    setup = add_command("setup", _setup)
    setup.add_argument("--reset", action="store_true", help="empty the tables")
    setup.add_argument(
        "--keep-replaced", action="store_true", help="let loads be withdrawn later"
    )
    withdraw = add_command("withdraw", _withdraw)
    withdraw.add_argument("load_ids", nargs="+", type=int, metavar="LOAD_ID")
    withdraw.add_argument(
        "--source", required=True, help="the loads' source in the load log"
    )
    load = add_command("load", _load)
    load.add_argument(
        "files", nargs="+", type=_parse_table_and_path, metavar="TABLE=PATH"
    )
    load.add_argument(
        "--load-id", type=int, help="an id is applied only once; default: the time"
    )
    add_command("load-archives", _load_archives).add_argument(
        "paths", nargs="+", metavar="PATH"
    )
    add_command("dashboard", _dashboard)
    job = add_command("job", _job, needs_warehouse=False)
    job.add_argument("name", choices=sorted(discover_jobs()), metavar="NAME")
    job.add_argument(
        "--data", required=True, help="folder of the input tables, or a warehouse"
    )
    job.add_argument("--warehouse", help="where a job that stores tables keeps them")
    target = job.add_mutually_exclusive_group()
    target.add_argument("--output", help="a new folder for the result")
    target.add_argument(
        "--jdbc-table", help=f"a table to refill, in the database at {URL_SETTING}"
    )
    add_command("jobs", _list_jobs, needs_warehouse=False)
    return parser
