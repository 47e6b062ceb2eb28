"""Streaming deduplication of resent rows."""

from __future__ import annotations

from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from rollcall.census import TURMAS
from rollcall.operators.conform import cast_typed
from rollcall.sources.dataset import Dataset
from rollcall.sources.warehouse import Transaction, Warehouse
from rollcall.spec import TableSpec
from rollcall.streaming.sink import start_stream


def distinct_table_name(spec: TableSpec) -> str:
    return f"distinct.{spec.name}"


def start_deduplication(
    raw_stream: DataFrame,
    warehouse: Warehouse,
    spec: TableSpec,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append the first occurrence of each typed row to ``distinct.<table>``.

    Invalid rows are dropped. Duplicates can arrive arbitrarily late, so every distinct row stays
    in state; use the RocksDB state store, as :func:`rollcall.session.build_session` does.
    """

    def process_batch(txn: Transaction, batch: DataFrame) -> None:
        txn.append(distinct_table_name(spec), batch)

    typed_df = cast_typed(raw_stream, spec, "drop").select(spec.columns)
    deduplicated = typed_df.mapInArrow(
        _deduplicate_map_side, typed_df.schema
    ).dropDuplicates()
    warehouse.create_if_absent(distinct_table_name(spec), typed_df.schema)
    return start_stream(
        deduplicated,
        warehouse,
        f"distinct_{spec.name}",
        process_batch,
        trigger_interval,
    )


def _deduplicate_map_side(
    batches: Iterator[pa.RecordBatch],
) -> Iterator[pa.RecordBatch]:
    """Deduplicate each Arrow batch, since Spark's streaming deduplication has no map-side step.

    Without this, every copy of a heavily duplicated row would be shuffled to the same task.
    """
    for batch in batches:
        groups = pa.table(batch).group_by(batch.column_names, use_threads=False)
        yield from groups.aggregate([]).to_batches()


def stream_drop_resent_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Deduplicate the raw class stream and return the distinct typed rows."""
    warehouse = Warehouse.for_job(spark, "stream_drop_resent_rows", warehouse_dir)
    raw_stream = Dataset(spark, data_dir).stream("raw_turmas")
    start_deduplication(raw_stream, warehouse, TURMAS).awaitTermination()
    return warehouse.read(distinct_table_name(TURMAS))
