"""Spark session setup, shared scratch storage and reliable checkpointing."""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Callable, Iterable, Mapping
from concurrent.futures import ThreadPoolExecutor
from functools import partial
from typing import Any, TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql.functions import expr

Item = TypeVar("Item")
Result = TypeVar("Result")

RECOMMENDED_SETTINGS = {
    "spark.cleaner.referenceTracking.cleanCheckpoints": "true",
    "spark.python.sql.dataFrameDebugging.enabled": "false",
    # Census data compresses so well that the 1 MB default would coalesce whole years into one task.
    "spark.sql.adaptive.coalescePartitions.minPartitionSize": "64k",
    # One load generates more classes than the default cache size of 100, causing recompilation.
    "spark.sql.codegen.cache.maxEntries": "2000",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
}


def build_session(settings: Mapping[str, str] | None = None) -> SparkSession:
    """Get or create a session with the recommended settings, which do not affect results."""
    merged_settings = {**RECOMMENDED_SETTINGS, **(settings or {})}
    spark = (
        SparkSession.builder.appName("rollcall")
        .config(map=merged_settings)
        .getOrCreate()
    )
    # Spark 4.1 logs a harmless stack trace for every glob pattern that it reads.
    spark._jvm.org.apache.logging.log4j.core.config.Configurator.setLevel(
        "org.apache.spark.sql.execution.streaming.sinks.FileStreamSink", "ERROR"
    )
    return spark


def is_local_mode(spark: SparkSession) -> bool:
    master = spark.sparkContext.master
    return master == "local" or master.startswith("local[")


def get_shared_folder(spark: SparkSession) -> str:
    """The folder that every executor can reach: ``spark.checkpoint.dir``.

    Only a local session without that setting falls back to a temporary folder.
    """
    sc = spark.sparkContext
    checkpoint_dir = sc.getCheckpointDir()
    shared_dir = spark.conf.get("spark.checkpoint.dir", None) or checkpoint_dir
    if not shared_dir:
        if not is_local_mode(spark):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share."
            )
        shared_dir = tempfile.mkdtemp(prefix="rollcall-")
    if not checkpoint_dir:
        sc.setCheckpointDir(shared_dir)
    return shared_dir.rstrip("/")


def new_scratch_path(spark: SparkSession, prefix: str) -> str:
    """Generate a unique scratch path under the shared directory."""
    return f"{get_shared_folder(spark)}/rollcall/{prefix}-{uuid.uuid4().hex[:12]}"


def checkpoint(rows: DataFrame) -> DataFrame:
    """Eagerly checkpoint ``rows`` to the shared directory so the data survives executor loss."""
    get_shared_folder(rows.sparkSession)
    return rows.checkpoint()


def checkpoint_with_metrics(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Checkpoint ``rows`` and evaluate SQL aggregates over them in the same pass."""
    return _store_with_metrics(checkpoint, rows, metrics)


def scratch_table(rows: DataFrame, *split_by: str) -> DataFrame:
    """Materialize ``rows`` as Parquet in the shared directory, partitioned by ``split_by``.

    Unlike :func:`checkpoint`, this allows column and partition pruning, and Spark plans with actual
    file sizes instead of propagating its earlier estimates.
    """
    spark = rows.sparkSession
    path = new_scratch_path(spark, "table")
    rows.write.partitionBy(list(split_by)).parquet(path)
    return spark.read.schema(rows.schema).parquet(path)


def materialize_with_metrics(
    rows: DataFrame, **metrics: str
) -> tuple[DataFrame, dict[str, Any]]:
    """Write a :func:`scratch_table` and evaluate SQL aggregates over it in the same pass."""
    return _store_with_metrics(scratch_table, rows, metrics)


def _store_with_metrics(
    materialize: Callable[[DataFrame], DataFrame],
    rows: DataFrame,
    metrics: Mapping[str, str],
) -> tuple[DataFrame, dict[str, Any]]:
    observation = Observation()
    columns = [expr(f"{metric} AS {name}") for name, metric in metrics.items()]
    return materialize(rows.observe(observation, *columns)), observation.get


def run_concurrently(
    spark: SparkSession, *actions: Callable[[], Result]
) -> list[Result]:
    """Run independent Spark actions concurrently so straggler tasks do not leave cores idle."""
    with ThreadPoolExecutor() as pool:
        futures = [
            pool.submit(inheritable_thread_target(spark)(action)) for action in actions
        ]
        return [future.result() for future in futures]


def map_concurrently(
    spark: SparkSession, action: Callable[[Item], Result], items: Iterable[Item]
) -> list[Result]:
    """Apply ``action`` to each item, such as a table, using :func:`run_concurrently`."""
    return run_concurrently(spark, *(partial(action, item) for item in items))
