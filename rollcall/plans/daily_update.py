"""Scheduled incremental update: merge each portal's latest release into the existing history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import explode, lit

from rollcall.census import TABLE_NAMES, TABLES
from rollcall.functions.literals import to_named_columns
from rollcall.plans.deliveries import (
    RECEIVED_FILES,
    already_cut,
    promote_raw,
    stage_raw,
)
from rollcall.plans.gold import publish_indicators
from rollcall.plans.layers import set_up_layers, start_history
from rollcall.plans.promotion import Promotion
from rollcall.plans.releases import ARCHIVE_SOURCE, SITE_STATUS, LatestReleases
from rollcall.session import scratch_table, run_concurrently
from rollcall.sources.archives import OK, route_members, unpack_routed
from rollcall.sources.dataset import Dataset
from rollcall.sources.warehouse import Warehouse
from rollcall.spec import LOAD_ID

NATIONAL_URL_TEMPLATE = (
    "https://dados.nacional.example/dados_abertos/microdados_censo_{year}.zip"
)


def update_from_releases(
    warehouse: Warehouse, latest_releases: LatestReleases
) -> tuple[Promotion, DataFrame]:
    """Load new releases, publish the indicator view, and report the outcome per site and table.

    If no release is accepted, raw and silver are unchanged. Quality checks are non-blocking.
    """
    archives = latest_releases.archives.withColumnRenamed("archive_id", LOAD_ID)
    chunks = unpack_routed(archives, TABLES).filter(f"status = '{OK}'").drop("status")
    staging_txn = stage_raw(warehouse, scratch_table(chunks, "table_name"), already_cut)
    promotion = promote_raw(staging_txn, ARCHIVE_SOURCE, only_if_usable=True)
    run_concurrently(warehouse.spark, promotion.log_counts, promotion.check_quality)
    set_up_layers(warehouse)
    publish_indicators(warehouse)

    join_keys = [LOAD_ID, "table_name"]
    grouped_files = staging_txn.read(RECEIVED_FILES).groupBy(join_keys)
    header_checks = grouped_files.agg(
        *to_named_columns(readable="bool_and(readable)", absent="max(absent_columns)")
    )
    members = (
        route_members(archives, TABLES)
        .join(header_checks, join_keys, "left")
        .join(promotion.outcomes(), join_keys, "left")
        .withColumnRenamed(LOAD_ID, "archive_id")
    )
    site_tables = latest_releases.chosen.withColumn(
        "table_name", explode(lit(TABLE_NAMES))
    )
    report_cols = to_named_columns(
        status=f"decode(accepted, true, 'accepted', false, 'rejected', {SITE_STATUS})",
        member="member",
        raw_rows="IF(readable, raw_rows, NULL)",
        absent_columns="IF(readable, array_join(absent, ','), NULL)",
        deleted="nvl(deleted, 0)",
        inserted="nvl(inserted, 0)",
        checks_passed="IF(accepted, doubtful_rows = 0, NULL)",
    )
    report = site_tables.join(members, ["archive_id", "table_name"], "left")
    return promotion, report.select(
        "site", "table_name", "found_by", "archive_id", *report_cols
    )


def daily_release_update(
    spark: SparkSession,
    data_dir: str,
    warehouse_dir: str | None = None,
    fallback_url_template: str = NATIONAL_URL_TEMPLATE,
) -> DataFrame:
    """Merge each portal's latest release into history, and report missing data and row changes.

    Portals with no release link use ``fallback_url_template``. Sites that share an archive report
    the same metrics. An archive loaded by an earlier run causes no deletes or inserts.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.for_job(
        spark, "daily_release_update", warehouse_dir, in_catalog=True
    )
    _, latest_releases = run_concurrently(
        spark,
        lambda: start_history(warehouse, dataset),
        lambda: LatestReleases(
            dataset.read("index_pages"),
            dataset.read("release_zips"),
            fallback_url_template,
        ),
    )
    return update_from_releases(warehouse, latest_releases)[1]
