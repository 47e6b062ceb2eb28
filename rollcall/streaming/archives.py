"""Streaming ingestion of downloaded archives into the raw layer."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rollcall.census import SCHOOL, TABLES
from rollcall.functions.literals import to_named_columns
from rollcall.operators.conform import stamp_loaded_at, utc_now
from rollcall.operators.frames import union_per_table, repartition_small_scan
from rollcall.plans.deliveries import already_cut, read_table_files
from rollcall.plans.layers import stored_schema
from rollcall.session import scratch_table, run_concurrently
from rollcall.sources.archives import unpack_routed
from rollcall.sources.blobs import select_with_file_source
from rollcall.sources.dataset import Dataset
from rollcall.sources.warehouse import Transaction, Warehouse
from rollcall.spec import LOAD_ID, TableSpec
from rollcall.streaming.sink import start_stream

FAILED_ARCHIVES = "audit.failed_archives"


def start_archive_ingest(
    archives: DataFrame, warehouse: Warehouse, trigger_interval: str | None = None
) -> StreamingQuery:
    """Atomically append each complete archive's rows to the three raw tables.

    The archive's id becomes the rows' ``load_id``. Unreadable and incomplete archives are recorded
    in ``audit.failed_archives``.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        repartitioned = repartition_small_scan(batch, "archive_id")
        unpacked = scratch_table(unpack_routed(repartitioned, TABLES), "table_name")
        files = unpacked.selectExpr(f"archive_id AS {LOAD_ID}", "table_name", "content")
        failed = unpacked.filter("table_name IS NULL").select(
            "archive_id", "url", "status"
        )
        raw_dfs = {
            spec.raw_table: read_table_files(files, spec, already_cut)
            for spec in TABLES
        }
        loaded_at = utc_now()
        run_concurrently(
            batch.sparkSession,
            *(
                partial(txn.append, table, stamp_loaded_at(df, loaded_at))
                for table, df in {**raw_dfs, FAILED_ARCHIVES: failed}.items()
            ),
        )

    stream = select_with_file_source(archives, "archive_id", "url")
    return start_stream(
        stream, warehouse, "archive_ingest", process_batch, trigger_interval
    )


def stream_archive_ingest(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Stream archives into the raw layer; count rows and distinct schools per archive and table."""
    warehouse = Warehouse.for_job(spark, "stream_archive_ingest", warehouse_dir)
    archives = Dataset(spark, data_dir).stream("release_zips")
    start_archive_ingest(archives, warehouse).awaitTermination()
    snapshot = warehouse.snapshot()

    def read_ids(spec: TableSpec) -> DataFrame:
        raw_df = snapshot.read(spec.raw_table, if_absent=stored_schema(spec.raw_table))
        return raw_df.selectExpr(f"{LOAD_ID} AS archive_id", SCHOOL)

    counts = to_named_columns(n_rows="count(*)", school_ids=f"count(DISTINCT {SCHOOL})")
    return (
        union_per_table(TABLES, read_ids)
        .groupBy("archive_id", "table_name")
        .agg(*counts)
    )
