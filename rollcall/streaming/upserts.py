"""Streaming upserts of raw rows by key.

State is stored in a warehouse table that records each row's load id. No state is held in executor
memory, regardless of how many rows a key has.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit
from pyspark.sql.streaming import StreamingQuery

from rollcall.census import ESCOLAS, FEATURES, IS_ACTIVE, KEY, MATRICULAS, STATE, YEAR
from rollcall.functions.literals import to_named_columns
from rollcall.operators.conform import cast_typed, faulty_rows, stamp_loaded_at
from rollcall.operators.replace import merge_by_version
from rollcall.plans.layers import (
    align_to_table_schema,
    with_null_load_id,
    refresh_by_year,
    start_history,
    stored_schema,
)
from rollcall.session import checkpoint_with_metrics, run_concurrently
from rollcall.sources.dataset import Dataset
from rollcall.sources.warehouse import Transaction, Warehouse
from rollcall.spec import LOAD_ID, SOURCE, TableSpec
from rollcall.streaming.sink import start_stream

STREAM_SOURCE = "stream"
STATE_TOTALS = "gold.state_totals"
_COUNTED_SCHOOLS = "live.counted_schools"


def merge_batch(
    txn: Transaction, table: str, typed_df: DataFrame, version_expr: str = LOAD_ID
) -> None:
    """Upsert into the affected partitions, keeping each key's rows with the highest ``version_expr``."""
    partitions_expr = f"collect_set({txn.partition_of(*KEY)})"
    batch, metrics = checkpoint_with_metrics(typed_df, partitions=partitions_expr)
    if partitions := set(map(tuple, metrics["partitions"])):
        merged = merge_by_version(txn.read(table, partitions), batch, KEY, version_expr)
        txn.overwrite(table, merged, KEY, partitions)


def start_upserts(
    raw_stream: DataFrame,
    warehouse: Warehouse,
    spec: TableSpec,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Upsert valid rows into a silver table, and append invalid rows to its quarantine table."""
    # If a batch job has applied the same load, the streamed rows replace its rows.
    version_expr = f"struct({LOAD_ID}, {SOURCE} <=> '{STREAM_SOURCE}')"

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        valid_df = cast_typed(batch, spec, "drop").withColumn(
            SOURCE, lit(STREAM_SOURCE)
        )
        typed_df = align_to_table_schema(stamp_loaded_at(valid_df), spec.silver_table)
        run_concurrently(
            batch.sparkSession,
            lambda: merge_batch(txn, spec.silver_table, typed_df, version_expr),
            lambda: txn.append(spec.quarantine_table, faulty_rows(batch, spec)),
        )

    warehouse.create_if_absent(
        spec.silver_table, stored_schema(spec.silver_table), spec.key
    )
    return start_stream(
        raw_stream, warehouse, f"upsert_{spec.name}", process_batch, trigger_interval
    )


def start_state_totals(
    history: DataFrame,
    raw_schools: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Keep ``gold.state_totals`` up to date. ``history`` is read only on the first run.

    The stream stores only the school columns needed to compute the totals.
    """

    def refresh_totals(txn: Transaction) -> None:
        refresh_by_year(txn, STATE_TOTALS, [_COUNTED_SCHOOLS], _aggregate_state_totals)

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        merge_batch(
            txn,
            _COUNTED_SCHOOLS,
            _select_state_total_inputs(cast_typed(batch, ESCOLAS, "drop")),
        )
        refresh_totals(txn)

    init_txn = warehouse.begin()
    if _COUNTED_SCHOOLS not in init_txn:
        init_txn.overwrite(
            _COUNTED_SCHOOLS,
            _select_state_total_inputs(with_null_load_id(history)),
            KEY,
        )
        refresh_totals(init_txn)
        init_txn.commit()
    return start_stream(
        raw_schools, warehouse, "state_totals", process_batch, trigger_interval
    )


def _select_state_total_inputs(escolas: DataFrame) -> DataFrame:
    features = {feature: FEATURES[feature] for feature in ("connected", "accessible")}
    return escolas.select(
        LOAD_ID, *KEY, STATE, *to_named_columns(active=IS_ACTIVE, **features)
    )


def _aggregate_state_totals(rows: DataFrame) -> DataFrame:
    totals = to_named_columns(
        schools="count(*)",
        connected_schools="count_if(connected)",
        accessible_schools="count_if(accessible)",
    )
    return (
        rows.filter("active")
        .groupBy(*KEY, STATE)
        .agg(
            *to_named_columns(
                connected="bool_or(connected)", accessible="bool_or(accessible)"
            )
        )
        .groupBy(YEAR, STATE)
        .agg(*totals)
    )


def stream_upsert_enrolments(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Upsert raw enrolment rows, in any arrival order, into the history and return the final table."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.for_job(spark, "stream_upsert_enrolments", warehouse_dir)
    start_history(warehouse, dataset, [MATRICULAS])
    start_upserts(
        dataset.stream("raw_matriculas"), warehouse, MATRICULAS
    ).awaitTermination()
    return warehouse.read(MATRICULAS.silver_table).select(LOAD_ID, *MATRICULAS.columns)


def stream_state_totals(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Return running counts of active, connected and accessible schools per state and year.

    A correction that moves or closes a school removes it from its previous group.
    """
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.for_job(spark, "stream_state_totals", warehouse_dir)
    start_state_totals(
        dataset.escolas, dataset.stream("raw_escolas"), warehouse
    ).awaitTermination()
    return warehouse.read(STATE_TOTALS)
