"""Streaming monitors for raw data quality and for releases announced on portals."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from rollcall.census import TABLES
from rollcall.functions.literals import to_named_columns
from rollcall.operators.frames import union_per_table, repartition_small_scan
from rollcall.operators.ordering import top_k
from rollcall.plans.discovery import find_candidates
from rollcall.plans.load_audits import VIOLATION_COUNTS, flag_quality_violations
from rollcall.sources.dataset import Dataset
from rollcall.sources.warehouse import Transaction, Warehouse
from rollcall.spec import LOADED_AT, TableSpec
from rollcall.streaming.sink import start_stream

DAILY_QUALITY = "audit.daily_quality"
ANNOUNCED_RELEASES = "audit.announced_releases"

_ANNOUNCEMENT_SCHEMA = "site string, year int, url string, page_id bigint, first_seen timestamp_ntz, pages bigint"


def start_quality_monitor(
    raw_streams: Mapping[TableSpec, DataFrame],
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Keep ``audit.daily_quality`` up to date. The state store holds one row per table and day."""
    day_expr = f"CAST({LOADED_AT} AS date) AS day"
    daily = (
        union_per_table(
            raw_streams,
            lambda spec: flag_quality_violations(raw_streams[spec], spec, day_expr),
        )
        .groupBy("table_name", "day")
        .agg(*to_named_columns(n_rows="count(*)", **VIOLATION_COUNTS))
        .selectExpr("*", f"{' + '.join(VIOLATION_COUNTS)} = 0 AS passed")
    )

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        txn.overwrite(DAILY_QUALITY, batch)

    warehouse.create_if_absent(DAILY_QUALITY, daily.schema)
    return start_stream(
        daily, warehouse, "quality_monitor", process_batch, trigger_interval, "complete"
    )


def start_release_watch(
    pages: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Keep ``audit.announced_releases`` up to date, with one row per site.

    A site's latest release year never decreases, so that row is the only state required.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        first_link_expr = "min(struct(fetched_at AS first_seen, page_id, pos, url))"
        candidates = find_candidates(repartition_small_scan(batch, "page_id"))
        incoming = _aggregate_announcements(
            candidates, first_link_expr, "count(DISTINCT page_id)"
        )
        combined = incoming.unionByName(txn.read(ANNOUNCED_RELEASES))
        merged = _aggregate_announcements(
            combined, "min(struct(first_seen, page_id, url))", "sum(pages)"
        )
        latest_releases = top_k(merged, [desc("year")], 1, by=["site"]).drop("rank")
        txn.overwrite(ANNOUNCED_RELEASES, latest_releases)

    warehouse.create_if_absent(
        ANNOUNCED_RELEASES, StructType.fromDDL(_ANNOUNCEMENT_SCHEMA)
    )
    return start_stream(
        pages, warehouse, "release_watch", process_batch, trigger_interval
    )


def _aggregate_announcements(
    df: DataFrame, first_link_expr: str, page_count_expr: str
) -> DataFrame:
    yearly = df.groupBy("site", "year").agg(
        *to_named_columns(first=first_link_expr, pages=page_count_expr)
    )
    return yearly.select(
        "site", "year", "first.url", "first.page_id", "first.first_seen", "pages"
    )


def stream_quality_monitor(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count quality violations in the raw streams per table and load date."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.for_job(spark, "stream_quality_monitor", warehouse_dir)
    streams = {spec: dataset.stream(f"raw_{spec.name}") for spec in TABLES}
    start_quality_monitor(streams, warehouse).awaitTermination()
    return warehouse.read(DAILY_QUALITY)


def stream_latest_release(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the latest release each portal has ever announced, and when it was first seen."""
    warehouse = Warehouse.for_job(spark, "stream_latest_release", warehouse_dir)
    pages = Dataset(spark, data_dir).stream("index_pages")
    start_release_watch(pages, warehouse).awaitTermination()
    return warehouse.read(ANNOUNCED_RELEASES)
