"""Inspect downloaded release archives, detect new ones and load them."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count

from rollcall.census import COUNT_TABLES, TABLE_NAMES, TABLES
from rollcall.functions.literals import to_named_columns
from rollcall.operators.frames import union_per_table, union_all, repartition_small_scan
from rollcall.operators.joins import Lookup, lookup_join
from rollcall.operators.ordering import with_lag_and_lead
from rollcall.plans.deliveries import (
    already_cut,
    promote_raw,
    read_count_files,
    stage_raw,
)
from rollcall.plans.discovery import DEFAULT_URL_TEMPLATE, choose_releases
from rollcall.plans.layers import LOAD_LOG
from rollcall.plans.promotion import Promotion
from rollcall.session import checkpoint, new_scratch_path, scratch_table
from rollcall.sources import delimited
from rollcall.sources.archives import (
    OK,
    UNREADABLE,
    extract_routed,
    fingerprint,
    route_members,
    unpack_routed,
    unpack_skipped,
)
from rollcall.sources.blobs import list_files, select_with_file_source
from rollcall.sources.dataset import Dataset
from rollcall.sources.warehouse import Warehouse
from rollcall.spec import FETCHED_AT, LOAD_ID

ARCHIVE_SOURCE = "archives"
SITE_STATUS = "nvl(status, IF(url IS NULL, 'no_release', 'not_downloaded'))"


class NoUsableRelease(Exception):
    """No portal has a stored release with all three tables."""


class LatestReleases:
    """Each site's latest release (``chosen``) and the matching ``archives``, which sites may share."""

    def __init__(
        self,
        pages: DataFrame,
        archives: DataFrame,
        fallback: str = DEFAULT_URL_TEMPLATE,
    ):
        selected = Lookup(choose_releases(pages, archives, fallback), ["archive_id"])
        self.chosen = selected.table
        self.archives = repartition_small_scan(
            select_with_file_source(archives, "archive_id"), "archive_id", selected.pick
        )

    def extract(self, output_dir: str) -> tuple[DataFrame, DataFrame]:
        """Extract the archives. Return each site's release with its ``status``, and the files."""
        extracted = checkpoint(extract_routed(self.archives, TABLES, output_dir))
        archive_stats = extracted.groupBy("archive_id", "status").agg(
            *to_named_columns(csv_bytes="sum(n_bytes)")
        )
        releases = self.chosen.join(archive_stats, "archive_id", "left")
        releases = releases.select(
            *self.chosen.columns, *to_named_columns(status=SITE_STATUS), "csv_bytes"
        )
        return releases, extracted.filter(f"status = '{OK}'").drop("status")

    def require_usable(self) -> None:
        """Raise :class:`NoUsableRelease`, listing the missing tables, if no release is complete."""
        n_usable, missing_tables = (
            route_members(self.archives, TABLES)
            .selectExpr(
                f"count_if(status = '{OK}')",
                "collect_set(nvl2(member, NULL, table_name))",
            )
            .first()
        )
        if not n_usable:
            missing = ", ".join(
                name
                for name in TABLE_NAMES
                if name in missing_tables or not missing_tables
            )
            raise NoUsableRelease(
                f"No latest release is usable. Missing tables: {missing}."
            )


def list_archives(spark: SparkSession, *patterns: str) -> DataFrame:
    """List stored ZIP files as a table of archives. A file's id is stable until the file changes."""
    return list_files(spark, *patterns).selectExpr(
        "xxhash64(*) AS archive_id", "path AS url", "modified_at AS fetched_at", "path"
    )


def filter_unloaded_archives(warehouse: Warehouse, archives: DataFrame) -> DataFrame:
    """Exclude previously applied archives so that a daily run does not extract them again."""
    snapshot = warehouse.snapshot()
    if LOAD_LOG not in snapshot:
        return archives
    applied = snapshot.read(LOAD_LOG).filter(f"applied AND source = '{ARCHIVE_SOURCE}'")
    applied_ids = applied.selectExpr(f"{LOAD_ID} AS archive_id").distinct()
    return lookup_join(archives, applied_ids, ["archive_id"], "left_anti")


def load_archives(
    warehouse: Warehouse, archives: DataFrame
) -> tuple[Promotion, DataFrame]:
    """Ingest each complete archive as one load, in download order.

    Return the promotion, and the ``load_id`` and ``status`` of unreadable or incomplete archives.
    """
    loads = archives.withColumnsRenamed(
        {"archive_id": LOAD_ID, "fetched_at": FETCHED_AT}
    )
    unpacked = unpack_routed(
        select_with_file_source(loads, LOAD_ID, FETCHED_AT), TABLES
    )
    unpacked = scratch_table(unpacked, "table_name")
    chunks = unpacked.filter("table_name IS NOT NULL").drop("status")
    promotion = promote_raw(stage_raw(warehouse, chunks, already_cut), ARCHIVE_SOURCE)
    return promotion, unpacked.filter("table_name IS NULL").select(LOAD_ID, "status")


def _read_archives(spark: SparkSession, data_dir: str, *columns: str) -> DataFrame:
    archives = Dataset(spark, data_dir).read("release_zips")
    return repartition_small_scan(
        select_with_file_source(archives, "archive_id", *columns), "archive_id"
    )


def extract_latest_releases(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Extract the three census files of each portal's latest release to ``extracted/``."""
    data = Dataset(spark, data_dir)
    output_dir = f"{warehouse_dir or new_scratch_path(spark, 'extract_latest_releases')}/extracted"
    latest = LatestReleases(data.read("index_pages"), data.read("release_zips"))
    releases, _ = latest.extract(output_dir)
    return releases


def route_archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each stored archive's source member for each table, with its uncompressed size."""
    routes = route_members(_read_archives(spark, data_dir), TABLES)
    return routes.filter("member IS NOT NULL").drop("status")


def missing_archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the tables missing from each stored archive, with the reason."""
    routes = route_members(_read_archives(spark, data_dir, "url"), TABLES)
    reason = to_named_columns(
        reason=f"IF(status = '{UNREADABLE}', status, 'no_member')"
    )
    return routes.filter("member IS NULL").select(
        "archive_id", "table_name", "url", *reason
    )


def skipped_archive_members(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the rows skipped because only a table's first matching member is loaded."""
    files = scratch_table(unpack_skipped(_read_archives(spark, data_dir), TABLES))
    members = files.drop("content")
    records = delimited.read_records(files).filter(delimited.FITS_HEADER)
    flagged = union_all(
        [members, records.selectExpr(*members.columns, "true AS is_row")]
    )
    return flagged.groupBy(*members.columns).agg(count("is_row").alias("lost_rows"))


def scan_zipped_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read class and enrolment rows as strings directly from all stored archives."""
    chunks = unpack_routed(
        _read_archives(spark, data_dir), COUNT_TABLES, only_complete=False
    )
    # A single task must decompress each member, so repartition its chunks to parse them in parallel.
    return read_count_files(
        chunks.drop("status"), lambda df: df.repartition(*df.columns)
    )


def republished_archives(spark: SparkSession, data_dir: str) -> DataFrame:
    """Distinguish revisions from duplicate downloads so that a daily run can skip the duplicates.

    Complete archives are compared by the SHA-256 of their routed members, so changes to member
    names, dates or compression do not count as a revision.
    """
    digests = checkpoint(
        fingerprint(_read_archives(spark, data_dir, "url", "fetched_at"), TABLES)
    )
    first_copy = to_named_columns(
        first_copy_id="min(struct(fetched_at, archive_id)).archive_id"
    )
    change = """CASE WHEN previous IS NULL THEN 'first'
                     WHEN previous.digest = digest THEN 'unchanged' ELSE 'revised' END"""
    with_first_copy = lookup_join(
        digests, digests.groupBy("digest").agg(*first_copy), ["digest"]
    )
    with_neighbors = with_lag_and_lead(
        with_first_copy, ["url"], ["fetched_at", "archive_id"], ["digest"]
    )
    return with_neighbors.select(
        "archive_id", "url", "first_copy_id", *to_named_columns(change=change)
    )


def backfill_archives(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Backfill history from all stored archives in download order and count each one's live rows.

    Unreadable, incomplete or rejected archives are reported without failing the run.
    """
    warehouse = Warehouse.for_job(spark, "backfill_archives", warehouse_dir)
    promotion, failed = load_archives(
        warehouse, _read_archives(spark, data_dir, "fetched_at")
    )
    load_statuses = promotion.tally.groupBy(
        LOAD_ID, *to_named_columns(status="IF(accepted, 'accepted', 'rejected')")
    ).agg(F.sum("raw_rows").alias("raw_rows"))
    snapshot = warehouse.snapshot()
    live_counts = {
        f"live_{spec.name}": f"count_if(table_name = '{spec.name}')" for spec in TABLES
    }
    live_rows = union_per_table(
        TABLES, lambda spec: snapshot.read(spec.silver_table).select(LOAD_ID)
    )
    return (
        union_all([failed, load_statuses])
        .join(
            live_rows.groupBy(LOAD_ID).agg(*to_named_columns(**live_counts)),
            LOAD_ID,
            "left",
        )
        .fillna(0)
        .withColumnRenamed(LOAD_ID, "archive_id")
    )
