"""Jobs that load pending raw rows into the silver history tables."""

from __future__ import annotations

import logging
from collections.abc import Mapping, Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count

from rollcall.census import (
    COUNT_TABLES,
    ESCOLAS,
    HEADER_ALIASES,
    SCHOOL,
    TABLES,
    TURMAS,
    YEAR,
    get_count_columns,
    get_count_column_renames,
)
from rollcall.functions.literals import to_named_columns
from rollcall.functions.values import is_invalid_row, typed
from rollcall.operators import replace
from rollcall.operators.conform import (
    cast_typed,
    conform_columns,
    faulty_rows,
    stamp_loaded_at,
    utc_now,
)
from rollcall.operators.frames import union_per_table, union_all
from rollcall.plans.layers import align_to_table_schema, start_history
from rollcall.plans.promotion import Promotion
from rollcall.session import map_concurrently, run_concurrently
from rollcall.sources.dataset import Dataset
from rollcall.sources.warehouse import Snapshot, Warehouse
from rollcall.spec import LOAD_ID, TableSpec

log = logging.getLogger(__name__)

RAW_SOURCE = "raw tables"


def prepare_pending_loads(
    warehouse: Warehouse, data: Dataset, specs: Sequence[TableSpec] = TABLES
) -> Promotion:
    """Validate a dataset's raw loads and return their promotion to silver without running it."""
    initialize_history = partial(start_history, warehouse, data, specs)
    return Promotion(
        warehouse, data.raw_tables, RAW_SOURCE, specs, meanwhile=initialize_history
    )


def load_frames(
    warehouse: Warehouse, source_dfs: Mapping[TableSpec, DataFrame], load_id: int
) -> Promotion:
    """Apply DataFrames from any Spark source as one load, handling header drift as for files."""
    raw_tables = {
        spec: conform_columns(df, spec.columns, HEADER_ALIASES).selectExpr(
            f"{load_id}L AS {LOAD_ID}", "*"
        )
        for spec, df in source_dfs.items()
    }
    return Promotion(warehouse, raw_tables, "frames", list(raw_tables)).run()


def upsert_schools(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the accepted loads into the school history and return the updated table.

    A validation error in a load's count rows also rejects its school rows. ``load_id`` is null for
    rows that predate all loads.
    """
    warehouse = Warehouse.for_job(spark, "upsert_schools", warehouse_dir)
    prepare_pending_loads(warehouse, Dataset(spark, data_dir), [ESCOLAS]).run()
    return warehouse.read(ESCOLAS.silver_table).select(LOAD_ID, *ESCOLAS.columns)


def upsert_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert the accepted loads into class and enrolment history together, and return their union."""
    warehouse = Warehouse.for_job(spark, "upsert_counts", warehouse_dir)
    prepare_pending_loads(warehouse, Dataset(spark, data_dir), COUNT_TABLES).run()
    snapshot = warehouse.snapshot()

    def read_count_table(spec: TableSpec) -> DataFrame:
        silver_df = snapshot.read(spec.silver_table).select(LOAD_ID, *spec.columns)
        return silver_df.withColumnsRenamed(get_count_column_renames(spec))

    return union_per_table(COUNT_TABLES, read_count_table)


def resume_interrupted_load(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Simulate a load interrupted between tables, resume it, and return the control totals.

    The two runs share only the warehouse directory. The second run reuses the staged schools and
    classes, writes only the enrolments, and publishes all three tables.
    """
    warehouse = Warehouse.for_job(spark, "resume_interrupted_load", warehouse_dir)
    interrupted_promotion = prepare_pending_loads(warehouse, Dataset(spark, data_dir))
    map_concurrently(spark, interrupted_promotion.stage, [ESCOLAS, TURMAS])

    reopened_warehouse = Warehouse(spark, warehouse.folder.uri)
    prepare_pending_loads(reopened_warehouse, Dataset(spark, data_dir)).run()
    return compute_yearly_totals(reopened_warehouse.snapshot())


def compute_yearly_totals(snapshot: Snapshot) -> DataFrame:
    """Compute control totals for each silver table and year.

    Schools are deduplicated separately, since a distinct count would shuffle all the other partial
    aggregates with each key.
    """

    def build_aggregation_input(spec: TableSpec) -> DataFrame:
        count_expr = get_count_columns(spec)["bas"] if spec in COUNT_TABLES else "NULL"
        silver_df = snapshot.read(spec.silver_table)
        measures_df = silver_df.select(
            YEAR,
            LOAD_ID,
            *to_named_columns(is_row="true", total=f"bigint({count_expr})"),
        )
        return union_all([measures_df, silver_df.select(YEAR, SCHOOL).distinct()])

    aggregates = to_named_columns(
        n_rows="count(is_row)",
        loaded_rows=f"count({LOAD_ID})",
        schools=f"count({SCHOOL})",
        total="sum(total)",
    )
    return (
        union_per_table(TABLES, build_aggregation_input)
        .groupBy("table_name", YEAR)
        .agg(*aggregates)
    )


def promote_with_quarantine(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Cast raw school rows, quarantining invalid rows instead of rejecting their entire load.

    Valid rows are written to ``typed.escolas`` and returned. Invalid rows are written unmodified,
    with their validation errors, to ``quarantine.escolas``.
    """
    raw_df = Dataset(spark, data_dir).raw(ESCOLAS)
    transaction = Warehouse.for_job(
        spark, "promote_with_quarantine", warehouse_dir
    ).begin()
    valid_df = stamp_loaded_at(cast_typed(raw_df, ESCOLAS, "drop"))
    run_concurrently(
        spark,
        lambda: transaction.overwrite("typed.escolas", valid_df),
        lambda: transaction.overwrite(
            ESCOLAS.quarantine_table, faulty_rows(raw_df, ESCOLAS)
        ),
    )
    return transaction.commit().read("typed.escolas").select(LOAD_ID, *ESCOLAS.columns)


def replace_by_key(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Merge all valid raw rows into history as one batch, and return row counts per table and year.

    Load boundaries are ignored, and invalid rows are dropped individually. Partitions for years
    absent from the batch are not rewritten.
    """
    data = Dataset(spark, data_dir)
    warehouse = Warehouse.for_job(spark, "replace_by_key", warehouse_dir)
    start_history(warehouse, data)
    snapshot_before = warehouse.snapshot()
    loaded_at = utc_now()
    transaction = snapshot_before.begin()
    batches = {
        spec: stamp_loaded_at(cast_typed(raw_df, spec, "drop"), loaded_at)
        for spec, raw_df in data.raw_tables.items()
    }

    def merge_batch(spec: TableSpec) -> None:
        partition_expr = snapshot_before.partition_of(
            *(typed(spec.field(column)) for column in spec.key)
        )
        flagged_df = data.raw(spec).select(
            *to_named_columns(part=partition_expr, faulty=is_invalid_row(spec))
        )
        partition_values, invalid_count = flagged_df.selectExpr(
            "collect_set(part) FILTER (WHERE NOT faulty)", "count_if(faulty)"
        ).first()
        if invalid_count:
            log.warning("Left out %d faulty %s rows", invalid_count, spec.name)
        if partitions := set(map(tuple, partition_values)):
            table = spec.silver_table
            history_df = snapshot_before.read(table, partitions)
            batch_df = align_to_table_schema(batches[spec], table)
            merged_df = replace.replace_by_key(history_df, batch_df, spec.key)
            transaction.overwrite(table, merged_df, spec.key, partitions)

    map_concurrently(spark, merge_batch, TABLES)
    snapshot_after = transaction.commit()

    def tag_rows_by_stage(spec: TableSpec) -> DataFrame:
        stages = {
            "rows_before": snapshot_before.read(spec.silver_table),
            "inserted": batches[spec],
            "rows_after": snapshot_after.read(spec.silver_table),
        }
        return union_all(
            df.selectExpr(YEAR, f"1 AS {name}") for name, df in stages.items()
        )

    deleted_count = to_named_columns(deleted="rows_before + inserted - rows_after")
    return (
        union_per_table(TABLES, tag_rows_by_stage)
        .groupBy("table_name", YEAR)
        .agg(
            *(
                count(name).alias(name)
                for name in ("rows_before", "inserted", "rows_after")
            )
        )
        .select(
            "table_name", YEAR, "rows_before", *deleted_count, "inserted", "rows_after"
        )
    )


def load_stats(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Count the rows that each pending load would read, delete and insert per table (dry run)."""
    warehouse = Warehouse.for_job(spark, "load_stats", warehouse_dir)
    return prepare_pending_loads(warehouse, Dataset(spark, data_dir)).load_stats()
