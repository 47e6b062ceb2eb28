"""Exactly-once streaming sink for the warehouse."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame
from pyspark.sql.streaming import StreamingQuery

from rollcall.sources.warehouse import Transaction, Warehouse


def start_stream(
    stream: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[Transaction, DataFrame], None],
    trigger_interval: str | None = None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a query that runs ``process_batch`` in one warehouse transaction per micro-batch.

    Spark may replay a batch after a restart. The batch id is stored in ``marks[name]`` and committed
    atomically with the table changes, so a batch that was already committed is not applied again.

    The query stops once it has caught up, unless ``trigger_interval`` is set, e.g. to "5 minutes".
    """

    def commit_once(batch: DataFrame, batch_id: int) -> None:
        txn = warehouse.begin()
        if batch_id <= txn.marks.get(name, -1):
            # Force evaluation: stateful operators save their state only when the batch is computed.
            batch.write.format("noop").mode("append").save()
            return
        txn.marks[name] = batch_id
        process_batch(txn, batch)
        txn.commit()

    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", warehouse.locate(f"_streams/{name}"))
        .trigger(**trigger)
        .foreachBatch(commit_once)
        .start()
    )
