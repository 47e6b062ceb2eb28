"""Batched writes and parallel reads for JDBC tables.

By default, a table contains only the DataFrame's columns. Tables that Spark will read back can be
written with ``numbered``, which adds a unique ``ROW_ID`` distributed uniformly over the 64-bit
range. It partitions reads evenly regardless of data skew, and identifies duplicates from a task
that committed and was then retried after executor loss.
"""

from __future__ import annotations

from collections.abc import Mapping
from dataclasses import dataclass, field
from itertools import pairwise

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import monotonically_increasing_id, xxhash64

URL_SETTING = "spark.rollcall.jdbc.url"
ROW_ID = "ROW_ID"
BATCH_ROWS = 5000


@dataclass(frozen=True)
class Database:
    """A JDBC URL, options such as ``user`` and ``password``, and a connection limit."""

    url: str
    options: Mapping[str, str] = field(default_factory=dict, repr=False)
    connections: int = 16

    def reader(self, spark: SparkSession):
        options = {"url": self.url, "fetchsize": BATCH_ROWS, **self.options}
        return spark.read.format("jdbc").options(**options)


def write_jdbc(
    df: DataFrame, database: Database, table: str, numbered: bool = False
) -> None:
    """Create or truncate ``table``, then insert ``df`` in batches, one transaction per task.

    With ``numbered``, row order must be deterministic across retries, as it is for file scans.
    """
    if numbered:
        # xxhash64 is a bijection on a single long, so the IDs stay unique.
        df = df.withColumn(ROW_ID, xxhash64(monotonically_increasing_id()))
    df.write.format("jdbc").options(
        url=database.url,
        dbtable=table,
        truncate=True,
        batchsize=BATCH_ROWS,
        numPartitions=database.connections,
        **database.options,
    ).save(mode="overwrite")


def read_jdbc(spark: SparkSession, database: Database, query: str) -> DataFrame:
    """Read a query result over a single connection. Push aggregations down into the query."""
    return database.reader(spark).option("query", query).load()


def count_jdbc_rows(spark: SparkSession, database: Database, table: str) -> int:
    return read_jdbc(spark, database, f"SELECT COUNT(*) AS n FROM {table}").first()[0]


def read_jdbc_table(
    spark: SparkSession, database: Database, table: str, written_rows: int | None = None
) -> DataFrame:
    """Read a table. If it has a ``ROW_ID``, read over all connections and deduplicate on it.

    If the row count equals ``written_rows``, there are no duplicates and the shuffle is skipped.
    """
    unpartitioned_df = database.reader(spark).option("dbtable", table).load()
    if ROW_ID not in unpartitioned_df.columns:
        return unpartitioned_df
    bounds = [
        i * 2**64 // database.connections - 2**63
        for i in range(database.connections + 1)
    ]
    predicates = [
        f'"{ROW_ID}" BETWEEN {low} AND {high - 1}' for low, high in pairwise(bounds)
    ]
    df = database.reader(spark).jdbc(database.url, table, predicates=predicates)
    if written_rows is None or written_rows != count_jdbc_rows(spark, database, table):
        df = df.dropDuplicates([ROW_ID])
    return df.drop(ROW_ID)
