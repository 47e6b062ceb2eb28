"""Streaming interval join of enrolment rows to class rows from the same load.

Two rows match if they share a load id and key and were staged within an hour of each other. Spark's
stream-stream outer join requires a watermark, which drops late rows, and it processes all rows of
a key in one task. Join state is therefore stored in tables, and each micro-batch appends only its
new pairs. A match can arrive arbitrarily late, so unmatched rows are stored in a separate table
and removed from it in the same commit that appends their pairs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, expr, lit
from pyspark.sql.streaming import StreamingQuery

from rollcall.census import KEY, MATRICULAS, TURMAS
from rollcall.functions.literals import to_named_columns
from rollcall.operators.conform import cast_typed
from rollcall.operators.frames import union_all
from rollcall.operators.joins import salted_join
from rollcall.operators.skew import find_hot_keys
from rollcall.plans.schools import HAS_KEY
from rollcall.session import map_concurrently, checkpoint_with_metrics, run_concurrently
from rollcall.sources.dataset import Dataset
from rollcall.sources.warehouse import Transaction, Warehouse
from rollcall.spec import LOAD_ID, LOADED_AT
from rollcall.streaming.sink import start_stream

PAIRS = "pairing.pairs"
UNPAIRED = "pairing.unpaired"

_STREAM_NAME = "pair_counts"
_ENROLMENTS = "pairing.seen_matriculas"
_CLASSES = "pairing.seen_turmas"
_JOIN_KEY = [LOAD_ID, *KEY]
_ENROLMENT_COLUMNS = [*_JOIN_KEY, "qt_mat_bas", "matriculas_at"]
_CLASS_COLUMNS = [*_JOIN_KEY, "qt_tur_bas", "turmas_at"]
_PAIR_COLUMNS = [*_ENROLMENT_COLUMNS, "qt_tur_bas", "turmas_at"]


def start_pairing(
    raw_matriculas: DataFrame,
    raw_turmas: DataFrame,
    warehouse: Warehouse,
    trigger_interval: str | None = None,
) -> StreamingQuery:
    """Append every matched pair to ``pairing.pairs``, and keep ``pairing.unpaired`` up to date."""
    enrolments = cast_typed(raw_matriculas, MATRICULAS, "drop")
    classes = cast_typed(raw_turmas, TURMAS, "drop").filter(HAS_KEY)
    combined = union_all(
        [
            enrolments.withColumnRenamed(LOADED_AT, "matriculas_at").select(
                _ENROLMENT_COLUMNS
            ),
            classes.withColumnRenamed(LOADED_AT, "turmas_at").select(_CLASS_COLUMNS),
        ]
    )
    warehouse.create_if_absent(PAIRS, combined.schema)
    warehouse.create_if_absent(
        UNPAIRED, combined.select(_ENROLMENT_COLUMNS).schema, KEY
    )
    return start_stream(
        combined, warehouse, _STREAM_NAME, _pair_batch, trigger_interval
    )


def _pair_batch(change: Transaction, batch: DataFrame) -> None:
    spark = batch.sparkSession
    batch_id = change.marks[_STREAM_NAME]
    with_batch_id = batch.withColumn("batch_id", lit(batch_id).cast("bigint"))
    incoming, metrics = checkpoint_with_metrics(
        with_batch_id,
        first=f"min({LOAD_ID})",
        last=f"max({LOAD_ID})",
        partitions=f"collect_set({change.partition_of(*KEY)})",
    )

    def update_join_state(
        table: str, columns: list[str], timestamp_col: str
    ) -> DataFrame:
        """Append one side's new rows, and return its stored rows in the batch's load id range."""
        side_df = incoming.filter(f"{timestamp_col} IS NOT NULL")
        change.append(table, side_df.select(*columns, "batch_id"))
        return change.read(table).filter(
            col(LOAD_ID).between(metrics["first"], metrics["last"])
        )

    enrolments, classes = run_concurrently(
        spark,
        lambda: update_join_state(_ENROLMENTS, _ENROLMENT_COLUMNS, "matriculas_at"),
        lambda: update_join_state(_CLASSES, _CLASS_COLUMNS, "turmas_at"),
    )
    # Add the hour bucket to the join key to avoid comparing rows that are far apart in time.
    enrolments = enrolments.withColumn("hour", expr(_hour_bucket("matriculas_at")))
    candidate_hours = f"explode(sequence({_hour_bucket('turmas_at')} - 1, {_hour_bucket('turmas_at')} + 1))"
    classes = classes.withColumn("hour", expr(candidate_hours))
    join_keys = [*_JOIN_KEY, "hour"]
    hot_keys = map_concurrently(
        spark, lambda df: find_hot_keys(df, join_keys), [enrolments, classes]
    )

    def join_batches(enrolment_batch_op: str, class_batch_op: str) -> DataFrame:
        left = enrolments.filter(f"batch_id {enrolment_batch_op} {batch_id}")
        right = classes.filter(f"batch_id {class_batch_op} {batch_id}")
        joined = salted_join(left, right, join_keys, "inner", *hot_keys)
        return joined.filter(
            "abs(matriculas_at - turmas_at) <= INTERVAL 1 HOUR"
        ).select(_PAIR_COLUMNS)

    change.append(PAIRS, join_batches("=", "<=").union(join_batches("<", "=")))
    partitions = set(map(tuple, metrics["partitions"]))
    new_enrolments = incoming.filter("matriculas_at IS NOT NULL").select(
        _ENROLMENT_COLUMNS
    )
    pending = change.read(UNPAIRED, partitions).union(new_enrolments)
    change.overwrite(
        UNPAIRED, _find_unpaired_enrolments(pending, classes), KEY, partitions
    )


def _find_unpaired_enrolments(enrolments: DataFrame, classes: DataFrame) -> DataFrame:
    """Return enrolment rows with no class row within an hour, without materialising the pairs.

    Any class row in the same hour bucket matches. Otherwise, only the latest row of the previous
    bucket and the earliest row of the next bucket need to be checked.
    """
    join_keys = [*_JOIN_KEY, "hour"]
    class_hour = _hour_bucket("turmas_at")
    nearest_aggs = to_named_columns(
        earlier=f"max(turmas_at) FILTER (WHERE {class_hour} <= hour)",
        later=f"min(turmas_at) FILTER (WHERE {class_hour} > hour)",
    )
    enrolments = enrolments.withColumn("hour", expr(_hour_bucket("matriculas_at")))
    candidates = classes.groupBy(*join_keys).agg(*nearest_aggs)
    time_gap = "least(abs(matriculas_at - earlier), later - matriculas_at)"
    joined = salted_join(
        enrolments, candidates, join_keys, "left", find_hot_keys(enrolments, join_keys)
    )
    return joined.filter(f"({time_gap} <= INTERVAL 1 HOUR) IS NOT TRUE").select(
        _ENROLMENT_COLUMNS
    )


def _hour_bucket(timestamp_col: str) -> str:
    """Build SQL for whole hours since 1900; unlike ``timestampdiff``, it ignores the session time zone."""
    return f"(({timestamp_col} - TIMESTAMP_NTZ '1900-01-01') div INTERVAL 1 HOUR)"


def stream_pair_counts(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Left join raw enrolment rows to class rows with the same load and key, staged within an hour."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.for_job(spark, "stream_pair_counts", warehouse_dir)
    streams = dataset.stream("raw_matriculas"), dataset.stream("raw_turmas")
    start_pairing(*streams, warehouse).awaitTermination()
    return union_all(map(warehouse.snapshot().read, (PAIRS, UNPAIRED)))
