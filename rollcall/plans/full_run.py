"""End-to-end pipeline, from crawled pages and downloaded archives to the dashboard."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession

from rollcall.plans.deliveries import load_stored_files
from rollcall.plans.gold import publish_indicators
from rollcall.plans.layers import set_up_layers
from rollcall.plans.releases import ARCHIVE_SOURCE, LatestReleases
from rollcall.plans.reports import write_dashboard
from rollcall.session import checkpoint, run_concurrently
from rollcall.sources.dataset import Dataset
from rollcall.sources.warehouse import Warehouse
from rollcall.spec import LOAD_ID

log = logging.getLogger(__name__)

RELEASES = "audit.releases"
QUALITY_CHECKS = "audit.quality_checks"


def run_census(warehouse: Warehouse, latest_releases: LatestReleases) -> DataFrame:
    """Rebuild the warehouse from each portal's latest release and return the indicators.

    Invalid archives, rejected loads and failed quality checks are logged and recorded in the
    ``audit`` tables without failing the run. Any other failure raises an exception.
    """
    spark = warehouse.spark
    log.info(
        "Setting up empty layers in %s and extracting the releases",
        warehouse.folder.uri,
    )
    extract_dir = warehouse.locate(f"extracted/{warehouse.version + 1}")
    _, (releases, files) = run_concurrently(
        spark,
        lambda: set_up_layers(warehouse, reset=True),
        lambda: latest_releases.extract(extract_dir),
    )

    log.info("Loading raw and silver")
    files = files.withColumnRenamed("archive_id", LOAD_ID)
    promotion = load_stored_files(warehouse, files, ARCHIVE_SOURCE)

    def publish_outputs() -> DataFrame:
        indicators = checkpoint(spark.table(publish_indicators(warehouse)))
        write_dashboard(indicators, warehouse.folder.uri)
        return indicators

    log.info("Checking quality, and publishing the indicators and the dashboard")
    audit_txn = warehouse.begin()
    indicators, *_ = run_concurrently(
        spark,
        publish_outputs,
        promotion.log_counts,
        lambda: audit_txn.overwrite(RELEASES, releases),
        lambda: audit_txn.overwrite(QUALITY_CHECKS, promotion.check_quality()),
    )
    audit_txn.commit()
    return indicators


def census_full_run(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Find, extract, load and validate the latest releases, then publish the view and dashboard."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.for_job(
        spark, "census_full_run", warehouse_dir, in_catalog=True
    )
    latest_releases = LatestReleases(
        dataset.read("index_pages"), dataset.read("release_zips")
    )
    return run_census(warehouse, latest_releases)
