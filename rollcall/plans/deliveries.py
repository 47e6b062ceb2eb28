"""Read, validate and load delivered CSV files."""

from __future__ import annotations

import logging
from collections.abc import Callable, Iterable
from functools import partial

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import col

from rollcall.census import (
    COUNT_TABLES,
    ESCOLAS,
    HEADER_ALIASES,
    KEY,
    SCHOOL,
    TABLE_NAMES,
    TABLES,
    get_count_column_renames,
)
from rollcall.functions.literals import literal, literals, to_named_columns
from rollcall.operators.conform import stamp_loaded_at, utc_now
from rollcall.operators.frames import union_per_table, union_all, repartition_small_scan
from rollcall.plans.layers import start_history
from rollcall.plans.promotion import Promotion
from rollcall.session import checkpoint, map_concurrently, run_concurrently
from rollcall.sources import delimited
from rollcall.sources.blobs import list_files
from rollcall.sources.csv_pieces import split_large_files, open_csv_headers, plan_spans
from rollcall.sources.dataset import Dataset
from rollcall.sources.stored_csv import scan_spans
from rollcall.sources.warehouse import Transaction, Warehouse
from rollcall.spec import LOAD_ID, TableSpec

log = logging.getLogger(__name__)

RECEIVED_FILES = "audit.received_files"
DROPPED_RECORDS = "quarantine.csv_records"
IS_KNOWN_TABLE = f"table_name IN ({literals(TABLE_NAMES)})"
TABLE_COLUMNS = "CASE table_name {} END".format(
    " ".join(
        f"WHEN '{spec.name}' THEN array({literals(spec.columns)})" for spec in TABLES
    )
)

# Converts a DataFrame of files into task-sized chunks, held in the ``content`` column.
FileOpener = Callable[[DataFrame], DataFrame]


def open_cells(files: DataFrame) -> DataFrame:
    return split_large_files(files).drop(delimited.RECORDS_BEFORE)


def already_cut(pieces: DataFrame) -> DataFrame:
    return pieces


def read_table_files(
    files: DataFrame, spec: TableSpec, opener: FileOpener = open_cells
) -> DataFrame:
    """Parse the files whose ``table_name`` matches ``spec`` into string columns."""
    return delimited.scan_csv(
        opener(_filter_files_for_table(files, spec)), spec.columns, HEADER_ALIASES
    )


def read_table_spans(spans: DataFrame, spec: TableSpec) -> DataFrame:
    """Like :func:`read_table_files`, but read file spans from storage."""
    return scan_spans(
        _filter_files_for_table(spans, spec), spec.columns, HEADER_ALIASES
    )


def _filter_files_for_table(files: DataFrame, spec: TableSpec) -> DataFrame:
    return files.filter(f"table_name = {literal(spec.name)}").drop("table_name")


def read_count_files(files: DataFrame, opener: FileOpener = open_cells) -> DataFrame:
    """Parse class and enrolment files as strings in one pass, with counts named ``qt_bas`` etc."""
    count_files = files.filter(
        col("table_name").isin([spec.name for spec in COUNT_TABLES])
    )
    columns = [*KEY, *get_count_column_renames(COUNT_TABLES[0]).values()]
    return delimited.scan_csv(
        opener(count_files), columns, HEADER_ALIASES, headed=TABLE_COLUMNS
    )


def stage_raw(
    warehouse: Warehouse, files: DataFrame, opener: FileOpener = open_cells
) -> Transaction:
    """Stage a full overwrite of the raw layer from ``files``. Tables with no files are emptied.

    ``audit.received_files`` records each file's table name (even if unknown), whether it is
    ``readable``, and its ``absent_columns``.
    """
    return _stage(warehouse, partial(read_table_files, files, opener=opener), files)


def _stage(
    warehouse: Warehouse,
    read_table: Callable[[TableSpec], DataFrame],
    file_headers: DataFrame,
) -> Transaction:
    """Stage the raw tables and the file audit table in an uncommitted transaction.

    ``file_headers`` has one row per file, with at least the header in ``content``.
    """
    txn, loaded_at = warehouse.begin(), utc_now()

    def write_raw_table(spec: TableSpec) -> None:
        txn.overwrite(spec.raw_table, stamp_loaded_at(read_table(spec), loaded_at))

    write_file_audit = partial(_record_files, txn, file_headers)
    run_concurrently(
        warehouse.spark,
        *(partial(write_raw_table, spec) for spec in TABLES),
        write_file_audit,
    )
    return txn


def _record_files(change: Transaction, files: DataFrame) -> None:
    normalized_header = delimited.rename_aliases("header", HEADER_ALIASES)
    missing_cols_expr = f"array_except({TABLE_COLUMNS}, {normalized_header})"
    audit_cols = to_named_columns(
        readable="header IS NOT NULL", absent_columns=missing_cols_expr
    )
    file_audit = delimited.with_header(files).select(LOAD_ID, "table_name", *audit_cols)
    is_unknown_table = f"({IS_KNOWN_TABLE}) IS NOT TRUE"
    has_missing_cols = "size(absent_columns) > 0"
    metric_aggs = to_named_columns(
        ignored=f"count_if({is_unknown_table})",
        ignored_name=f"max(IF({is_unknown_table}, table_name, NULL))",
        incomplete=f"count_if({has_missing_cols})",
        lack=f"max(IF({has_missing_cols}, concat_ws(' ', table_name, 'without', absent_columns), NULL))",
    )
    observation = Observation()
    change.overwrite(RECEIVED_FILES, file_audit.observe(observation, *metric_aggs))
    metrics = observation.get
    if metrics["ignored"]:
        message = (
            "Ignored %d files, such as one for the unknown table %r; %s lists them all"
        )
        log.warning(
            message, metrics["ignored"], metrics["ignored_name"], RECEIVED_FILES
        )
    if metrics["incomplete"]:
        message = (
            "Absent columns load as null in %d files, such as %s; %s lists them all"
        )
        log.warning(message, metrics["incomplete"], metrics["lack"], RECEIVED_FILES)


def promote_raw(
    staging_txn: Transaction, source: str, only_if_usable: bool = False
) -> Promotion:
    """Promote the loads staged by :func:`stage_raw` to silver and commit both layers atomically.

    With ``only_if_usable``, the raw layer is also left unchanged unless a load is accepted.
    """
    raw_tables = {spec: staging_txn.read(spec.raw_table) for spec in TABLES}
    files = staging_txn.read(RECEIVED_FILES).filter(IS_KNOWN_TABLE)
    promotion = Promotion(staging_txn.warehouse, raw_tables, source, files=files)
    if promotion.accepted_loads or not only_if_usable:
        promotion.change.include(staging_txn)
    return promotion.run()


def load_csv_paths(
    warehouse: Warehouse, paths: Iterable[tuple[str, str]], load_id: int
) -> Promotion:
    """Ingest files from storage as one load. ``paths`` holds (table name, path or glob) pairs."""
    files = union_all(
        list_files(warehouse.spark, path).selectExpr(
            f"{load_id}L AS {LOAD_ID}",
            f"{literal(table)} AS table_name",
            "path",
            "n_bytes",
        )
        for table, path in paths
    )
    return load_stored_files(warehouse, files, "csv paths")


def load_stored_files(warehouse: Warehouse, files: DataFrame, source: str) -> Promotion:
    """Load the files listed by ``load_id``, ``table_name``, ``path`` and ``n_bytes``."""
    read_table = partial(read_table_spans, plan_spans(files))
    return promote_raw(_stage(warehouse, read_table, open_csv_headers(files)), source)


def _read_csv_files(dataset: Dataset) -> DataFrame:
    return repartition_small_scan(dataset.read("csv_files"), "file_id")


def _read_delivered_files(dataset: Dataset) -> DataFrame:
    return _read_csv_files(dataset).selectExpr(
        f"delivery_id AS {LOAD_ID}", "table_name", "content"
    )


def load_csv_deliveries(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Load all deliveries into the existing history and return load statistics for all rows.

    Each delivery is one load: an unreadable file or an invalid row rejects the entire delivery.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.for_job(spark, "load_csv_deliveries", warehouse_dir)
    _, staging_txn = run_concurrently(
        spark,
        lambda: start_history(warehouse, dataset),
        lambda: stage_raw(warehouse, _read_delivered_files(dataset)),
    )
    return (
        promote_raw(staging_txn, "deliveries")
        .load_stats()
        .withColumnRenamed(LOAD_ID, "delivery_id")
    )


def refresh_raw(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Overwrite the raw layer with all delivered files and return row counts before and after."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.for_job(spark, "refresh_raw", warehouse_dir)
    seed_txn = warehouse.begin()
    missing_specs = [spec for spec in TABLES if spec.raw_table not in seed_txn]
    map_concurrently(
        spark,
        lambda spec: seed_txn.overwrite(spec.raw_table, dataset.raw(spec)),
        missing_specs,
    )
    before = seed_txn.commit()
    files = _read_delivered_files(dataset)
    after = stage_raw(warehouse, files).commit()
    after_cols = to_named_columns(
        rows_after="1", null_school_ids=f"int({SCHOOL} IS NULL)"
    )

    def compute_table_stats(spec: TableSpec) -> DataFrame:
        counters = union_all(
            [
                before.read(spec.raw_table).select(*to_named_columns(rows_before="1")),
                files.filter(f"table_name = '{spec.name}'").select(
                    *to_named_columns(files="1")
                ),
                after.read(spec.raw_table).select(*after_cols),
            ]
        )
        return counters.agg(
            *to_named_columns(
                **{name: f"nvl(sum({name}), 0)" for name in counters.columns}
            )
        )

    return union_per_table(TABLES, compute_table_stats)


def scan_csv(spark: SparkSession, data_dir: str) -> DataFrame:
    """Parse all delivered school files into the school table's columns, as strings."""
    files = _read_csv_files(Dataset(spark, data_dir))
    return read_table_files(files.select("file_id", "table_name", "content"), ESCOLAS)


def skip_bad_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the records kept, padded and skipped when loading each delivered file."""
    files = _read_csv_files(Dataset(spark, data_dir))
    count_aggs = to_named_columns(
        kept=f"count_if({delimited.FITS_HEADER})",
        padded="count_if(size(fields) < header_fields)",
        skipped=f"count_if(NOT {delimited.FITS_HEADER})",
    )
    records = delimited.read_records(open_cells(files.select("file_id", "content")))
    return (
        files.select(
            "file_id", "table_name", *to_named_columns(readable=delimited.HAS_RECORDS)
        )
        .join(records.groupBy("file_id").agg(*count_aggs), "file_id", "left")
        .fillna(0)
    )


def malformed_csv_records(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return the records dropped or padded because their field count differs from the header's.

    Dropped records are also written to ``quarantine.csv_records`` for the data provider to fix.
    """
    files = _read_csv_files(Dataset(spark, data_dir)).select("file_id", "content")
    detail_cols = to_named_columns(
        record_fields="size(fields)",
        action=f"IF({delimited.FITS_HEADER}, 'padded', 'dropped')",
        record_text=f"array_join(fields, {literal(delimited.CENSUS_CSV.separator)})",
    )
    malformed_records = checkpoint(
        delimited.read_records(split_large_files(files))
        .filter("size(fields) != header_fields")
        .select("file_id", "record_no", "header_fields", *detail_cols)
    )
    txn = Warehouse.for_job(spark, "malformed_csv_records", warehouse_dir).begin()
    txn.overwrite(
        DROPPED_RECORDS, malformed_records.filter("action = 'dropped'").drop("action")
    )
    txn.commit()
    return malformed_records


def header_drift(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report missing, extra and duplicate columns in the header of each delivered file."""
    files = Dataset(spark, data_dir).read("csv_files").filter(IS_KNOWN_TABLE)
    headers = delimited.read_headers(files.select("file_id", "table_name", "content"))
    normalized_header = delimited.rename_aliases("header", HEADER_ALIASES)
    # Append the expected columns to the header's columns, marking them with a null position.
    column_occurrences = (
        headers.select("*", *to_named_columns(wanted=TABLE_COLUMNS))
        .selectExpr(
            "*",
            f"posexplode(concat({normalized_header}, wanted)) AS (place, column_name)",
        )
        .selectExpr(
            "file_id",
            "column_name",
            "table_name",
            "IF(place < size(header), place + 1, NULL) AS position",
            "nvl(get(header, place) != column_name, false) AS aliased",
        )
    )
    drift_expr = """CASE WHEN count(position) = 0 THEN 'absent'
                    WHEN count(position) = count(*) THEN 'extra'
                    WHEN count(position) > 1 THEN 'repeated' END"""
    return (
        column_occurrences.groupBy("file_id", "column_name", "table_name")
        .agg(
            *to_named_columns(
                drift=drift_expr, position="min(position)", aliased="bool_or(aliased)"
            )
        )
        .filter("drift IS NOT NULL")
    )
