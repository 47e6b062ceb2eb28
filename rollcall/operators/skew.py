"""Detect hot keys, which have too many rows for a single task."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, ceil, col, product

from rollcall.session import checkpoint_with_metrics

HOT_KEY_ROWS_SETTING = "spark.rollcall.hotKeyRows"
_DEFAULT_HOT_KEY_ROWS = 2000
_SAMPLES_PER_HOT_KEY = 20
_MIN_HOT_KEY_FRACTION = 1e-6
_HASH_BUCKETS = 1 << 12


def get_hot_key_threshold(spark: SparkSession) -> int:
    return int(spark.conf.get(HOT_KEY_ROWS_SETTING, str(_DEFAULT_HOT_KEY_ROWS)))


def find_hot_keys(df: DataFrame, keys: Sequence[str]) -> DataFrame | None:
    """Return each hot key's ``_hash`` and the number of ``_tasks`` it needs, or None if none exist.

    A key is hot if, based on a sample, it has at least ``spark.rollcall.hotKeyRows`` rows and at
    least a millionth of the rows of all such keys. At most a million keys can qualify, so the
    result is safe to broadcast. The estimate affects only load balancing, never correctness.
    """
    threshold = get_hot_key_threshold(df.sparkSession)
    sample_threshold = min(threshold, _SAMPLES_PER_HOT_KEY)
    sample = df.selectExpr(f"{_hash(keys)} AS _hash").sample(
        sample_threshold / threshold, seed=0
    )
    frequent_keys = (
        sample.groupBy("_hash").count().filter(f"count >= {sample_threshold}")
    )
    frequent_keys, metrics = checkpoint_with_metrics(
        frequent_keys, sampled="sum(count)"
    )
    if not metrics["sampled"]:
        return None
    hot_keys = frequent_keys.filter(
        col("count") >= metrics["sampled"] * _MIN_HOT_KEY_FRACTION
    )
    return hot_keys.selectExpr("_hash", f"ceil(count / {sample_threshold}) AS _tasks")


def estimate_join_hot_keys(
    left: DataFrame | None, right: DataFrame | None
) -> DataFrame | None:
    """Estimate the hot keys of a join's output by multiplying the task counts of both sides."""
    if left is None or right is None:
        return right if left is None else left
    return (
        left.union(right).groupBy("_hash").agg(ceil(product("_tasks")).alias("_tasks"))
    )


def with_salt_count(
    df: DataFrame, keys: Sequence[str], hot_keys: DataFrame, output_column: str
) -> DataFrame:
    """Add the number of salts for each row's key, or null if the key is not hot."""
    max_salts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    salt_counts = hot_keys.selectExpr(
        "_hash", f"CAST(least(_tasks, {max_salts}) AS int) AS {output_column}"
    )
    hashed = df.withColumn("_hash", F.expr(_hash(keys)))
    return hashed.join(broadcast(salt_counts), "_hash", "left").drop("_hash")


def sums_by_key(
    table: str, keys: Sequence[str], by: Sequence[str] = (), **expressions: str
) -> str:
    """Build SQL that sums ``expressions`` per ``keys`` and ``by``, ready for a join on ``keys``.

    Intended for tables with about one row per key, where hash aggregation builds large hash tables
    without reducing the data. Rows are shuffled and sorted once, and the join reuses that
    partitioning and sort order.
    """
    group_columns = ", ".join(dict.fromkeys([*keys, *by]))
    ordered_window = f"PARTITION BY {group_columns} ORDER BY _weight"
    full_window = (
        f"{ordered_window} ROWS BETWEEN UNBOUNDED PRECEDING AND UNBOUNDED FOLLOWING"
    )
    sums = (
        f"sum(_weight * ({expr})) OVER ({full_window}) AS {name}"
        for name, expr in expressions.items()
    )
    return f"""
        SELECT {group_columns}, {", ".join(expressions)} FROM (
            SELECT {group_columns}, {", ".join(sums)}, row_number() OVER ({ordered_window}) AS _place
            FROM (SELECT * FROM ({_collapse_hot_rows(table, keys)}) DISTRIBUTE BY {", ".join(keys)})
        ) WHERE _place = 1"""


def _collapse_hot_rows(table: str, keys: Sequence[str]) -> str:
    """Build SQL that deduplicates the rows of hot keys, with each row's count as ``_weight``.

    Few other rows are shuffled. Rows are counted per key hash bucket, which bounds the size of both
    the aggregation and the broadcast. The counting is part of the query, so a view built on it
    stays up to date as its tables change.
    """
    bucket = f"({_hash(keys)} & {_HASH_BUCKETS - 1})"
    return f"""
        WITH _slots AS (
            SELECT {bucket} AS _slot, count(*) AS size FROM {table} GROUP BY ALL
        ), _hot AS (
            SELECT _slot FROM _slots
            WHERE size > (SELECT 2 * sum(size) / {_HASH_BUCKETS} + {_DEFAULT_HOT_KEY_ROWS} FROM _slots)
        )
        SELECT /*+ BROADCAST(_hot) */ *, 1L AS _weight FROM {table} ANTI JOIN _hot ON _slot = {bucket}
        UNION ALL
        SELECT /*+ BROADCAST(_hot) */ *, count(*) FROM {table} SEMI JOIN _hot ON _slot = {bucket}
        GROUP BY ALL"""


def _hash(keys: Sequence[str]) -> str:
    return f"xxhash64({', '.join(keys)})"
