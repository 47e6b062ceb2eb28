"""Atomic multi-table commits on Parquet: write new partitions, then publish one commit file.

Each table is a standard partitioned Parquet directory. Its first partition column, ``write``,
identifies the write that produced the files; history is further partitioned by year and by a hash
``bucket`` of the school. A load must update all its tables atomically, but Parquet has no
transactions, so a small versioned commit file lists the current partitions. Data is never
overwritten or deleted, so a run can safely be interrupted at any point, and existing DataFrames
keep reading their original snapshot.
"""

from __future__ import annotations

import json
import uuid
from bisect import bisect_left
from collections.abc import Callable, Collection, Sequence
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr
from pyspark.sql.types import StructType

from rollcall.functions.literals import is_one_of
from rollcall.operators.frames import union_all, conform_to_schema
from rollcall.session import new_scratch_path
from rollcall.sources import catalog
from rollcall.sources.storage import Folder

BUCKETS_SETTING = "spark.rollcall.keyBuckets"

# A (year, bucket) pair. The year may be null.
Partition = tuple[int | None, int]

_NULL_PARTITION_VALUE = "__HIVE_DEFAULT_PARTITION__"
# Default limit on open output files per task when writing directly from a scan.
_MAX_CONCURRENT_WRITERS = 32


class Snapshot:
    """The tables as of one commit. ``marks`` holds custom metadata stored with the commit."""

    def __init__(self, warehouse: Warehouse, version: int):
        self.warehouse = warehouse
        self.version = version
        manifest = (
            json.loads(warehouse.folder.read_text(_commit_path(version)))
            if version
            else {}
        )
        self.tables: dict[str, dict] = manifest.get("tables", {})
        self.marks: dict[str, Any] = manifest.get("marks", {})
        self.buckets: int = manifest.get("buckets") or warehouse.buckets_if_new

    def __contains__(self, table: str) -> bool:
        return table in self.tables

    def schema(self, table: str) -> StructType:
        return StructType.fromJson(self.tables[table]["schema"])

    def partition_of(self, year_col: str, school_col: str | None = None) -> str:
        """Return SQL for a row's :data:`Partition`. Without ``school_col``, the bucket is 0."""
        bucket = (
            f"int(pmod(xxhash64({school_col}), {self.buckets}))" if school_col else "0"
        )
        return f"named_struct('year', {year_col}, 'bucket', {bucket})"

    def partitions(self, table: str) -> dict[Partition, str]:
        """Return the current write ID for each partition."""
        current = self.tables.get(table, {}).get("current", [])
        return {(year, bucket): write_id for write_id, year, bucket in current}

    def partition_values(self, table: str) -> tuple[list[str], list[list]]:
        """Return the table's partition columns and their values for each current partition."""
        entry = self.tables[table]
        markers = (
            self.warehouse.folder.names(f"{entry['notes']}/*")
            if entry.get("appends")
            else []
        )
        prior_writes = [marker.split(".") for marker in markers]
        prior_writes = [
            [write_id] for seq, write_id in prior_writes if int(seq) < entry["appends"]
        ]
        columns = ["write", entry["by"][0], "bucket"] if entry["by"] else ["write"]
        return columns, prior_writes + entry["current"]

    def read(
        self,
        table: str,
        partitions: Collection[Partition] | None = None,
        if_absent: StructType | None = None,
    ) -> DataFrame:
        """Read the table, optionally restricted to ``partitions``.

        If the table does not exist, return an empty DataFrame with schema ``if_absent``, or raise
        ``KeyError`` if no schema is given.
        """
        is_new = table not in self and if_absent is not None
        schema = if_absent if is_new else self.schema(table)
        columns, current = ([], []) if is_new else self.partition_values(table)
        spark = self.warehouse.spark
        root = self.warehouse.table_root(table)
        if not current:
            return conform_to_schema(spark.range(1).select(), schema).limit(0)
        paths = [
            f"{root}/{_format_partition_path(columns, values)}" for values in current
        ]
        df = spark.read.schema(schema).option("basePath", root).parquet(*paths)
        if partitions is not None:
            df = df.filter(is_one_of(columns[1:], partitions))
        return df.selectExpr(*schema.names)

    def begin(self, resume_as: str | None = None) -> Transaction:
        """Begin a transaction, which can commit only if this is still the latest snapshot."""
        return Transaction(self.warehouse, self.version, resume_as)


class Transaction(Snapshot):
    """Staged writes that are visible only to this transaction until :meth:`commit`.

    With ``resume_as``, each completed table is checkpointed. If the run is interrupted, the next
    transaction with that name recovers those tables, provided nothing was committed in between.
    """

    def __init__(
        self, warehouse: Warehouse, version: int, resume_as: str | None = None
    ):
        super().__init__(warehouse, version)
        self._notes = resume_as and f"_staged/{version}-{resume_as}"
        self.written: set[str] = set()
        for filename in (
            warehouse.folder.names(f"{self._notes}/*.json") if self._notes else ()
        ):
            table = filename.removesuffix(".json")
            self.tables[table] = json.loads(
                warehouse.folder.read_text(f"{self._notes}/{filename}")
            )
            self.written.add(table)

    def remember(self, name: str, value: str) -> str:
        """Return the value checkpointed as ``name``, or else ``value``, saving it if resumable."""
        if not self._notes:
            return value
        checkpoint_path = f"{self._notes}/{name}.txt"
        if not self.warehouse.folder.exists(checkpoint_path):
            self.warehouse.folder.publish_text(checkpoint_path, value)
        return self.warehouse.folder.read_text(checkpoint_path)

    def remember_rows(
        self, name: str, schema: str, build_df: Callable[[], DataFrame]
    ) -> DataFrame:
        """Like :meth:`remember`, for a DataFrame. It is built only if no checkpoint exists."""
        if not self._notes:
            return build_df()
        warehouse = self.warehouse
        checkpoint_path = f"{self._notes}/{name}.rows"
        if not warehouse.folder.exists(checkpoint_path):
            data_dir = f"{self._notes}/{name}-{uuid.uuid4().hex[:8]}"
            build_df().write.parquet(warehouse.locate(data_dir))
            warehouse.folder.publish_text(checkpoint_path, data_dir)
        data_uri = warehouse.locate(warehouse.folder.read_text(checkpoint_path))
        return warehouse.spark.read.schema(schema).parquet(data_uri)

    def overwrite(
        self,
        table: str,
        df: DataFrame,
        by: Sequence[str] = (),
        partitions: Collection[Partition] | None = None,
        carried_over: DataFrame | None = None,
    ) -> None:
        """Overwrite the table, or only the given ``partitions``, with ``df``.

        ``by`` names the year column of a partitioned table, and its school column if it has one.
        ``carried_over`` rows are also written, but without a shuffle. Each of their tasks should
        cover only a few table partitions, as is the case when they are read from the table.
        """
        existing = {} if partitions is None else self.partitions(table)
        retained = [
            [write_id, *part]
            for part, write_id in existing.items()
            if part not in partitions
        ]
        self._set(
            table, df.schema, by, retained + self._write(table, df, by, carried_over)
        )

    def copy_in(self, table: str, source_df: DataFrame, by: Sequence[str]) -> None:
        """:meth:`overwrite` a partitioned table from a plain scan, without shuffling most rows.

        Each task writes the largest years directly, up to its open file limit. Rows for all other
        years are rebalanced first, so that every task does not write small files for them.
        """
        counts_df = source_df.groupBy(by[0]).count().orderBy(desc("count"))
        top_years = dict(counts_df.take(_MAX_CONCURRENT_WRITERS // self.buckets))
        min_rows = sum(top_years.values()) / _MAX_CONCURRENT_WRITERS
        is_large = is_one_of(
            by[:1], [(year,) for year, n in top_years.items() if n >= min_rows]
        )
        self.overwrite(
            table,
            source_df.filter(f"NOT {is_large}"),
            by,
            carried_over=source_df.filter(is_large),
        )

    def append(self, table: str, df: DataFrame) -> None:
        """Append rows to a table that is not partitioned by year.

        The commit lists only the latest write. The previous one is recorded in a separate marker
        file, so commit files do not grow over the lifetime of a stream.
        """
        entry = self.tables.get(table, {})
        marker_dir = entry.get("notes") or f"_appends/{table}-{uuid.uuid4().hex[:8]}"
        num_appends = entry.get("appends", 0)
        if table in self.written:
            raise ValueError(f"{table} was already written in this change.")
        for (write_id,) in entry.get("current", []):
            self.warehouse.folder.write_text(
                f"{marker_dir}/{num_appends}.{write_id}", ""
            )
            num_appends += 1
        new_partitions = self._write(table, df, ())
        self._set(
            table, df.schema, (), new_partitions, notes=marker_dir, appends=num_appends
        )

    def clear(self, table: str, schema: StructType, by: Sequence[str] = ()) -> None:
        self._set(table, schema, by, [])

    def include(self, other: Transaction) -> None:
        """Add the tables fully overwritten by another uncommitted transaction to this one."""
        for table in other.written:
            self.tables[table] = {**other.tables[table], "version": self.version + 1}
        self.written.update(other.written)

    def commit(self) -> Snapshot:
        """Commit all writes atomically; raise ``FileExistsError`` on a conflicting commit."""
        manifest = json.dumps(
            {"tables": self.tables, "marks": self.marks, "buckets": self.buckets}
        )
        self.warehouse.folder.publish_text(_commit_path(self.version + 1), manifest)
        snapshot = self.warehouse.snapshot(self.version + 1)
        catalog.catch_up(snapshot, self.written)
        return snapshot

    def _write(
        self,
        table: str,
        df: DataFrame,
        by: Sequence[str],
        carried_over: DataFrame | None = None,
    ) -> list[list]:
        write_id = f"v{self.version + 1}-{uuid.uuid4().hex[:8]}"
        target = Folder(
            self.warehouse.spark, f"{self.warehouse.table_root(table)}/write={write_id}"
        )
        unshuffled_dfs = [] if carried_over is None else [carried_over]
        if not by:
            union_all([df, *unshuffled_dfs]).write.parquet(target.uri)
            return [[write_id]]
        bucket = expr(f"{self.partition_of(*by)}.bucket")
        columns = (by[0], "bucket")
        rebalanced_df = df.withColumn("bucket", bucket).hint("rebalance", *columns)
        if unshuffled_dfs:
            _enable_concurrent_writers(self.warehouse.spark)
        bucketed_df = union_all(
            [
                rebalanced_df,
                *(part.withColumn("bucket", bucket) for part in unshuffled_dfs),
            ]
        )
        bucketed_df.write.partitionBy(*columns).parquet(target.uri)
        return [
            [write_id, *_parse_partition_values(path)]
            for path in target.names("*/bucket=*", segments=2)
        ]

    def _set(
        self,
        table: str,
        schema: StructType,
        by: Sequence[str],
        current: list[list],
        **extra: Any,
    ) -> None:
        layout = {"schema": schema.jsonValue(), "by": list(by)}
        entry = {**layout, "current": current, "version": self.version + 1, **extra}
        if self._notes:
            self.warehouse.folder.publish_text(
                f"{self._notes}/{table}.json", json.dumps(entry)
            )
        self.tables[table] = entry
        self.written.add(table)


class Warehouse:
    """A single-writer collection of tables named ``layer.table`` under one root folder.

    ``catalog_prefix``, which may be empty, is prepended to new catalog names. Existing catalog
    entries are synced on every commit regardless, and on opening if a crash left them stale.
    """

    def __init__(
        self, spark: SparkSession, root: str, catalog_prefix: str | None = None
    ):
        self.spark = spark
        self.folder = Folder(spark, root)
        self.catalog_prefix = catalog_prefix
        default_buckets = max(2, spark.sparkContext.defaultParallelism // 8)
        self.buckets_if_new = int(spark.conf.get(BUCKETS_SETTING, str(default_buckets)))
        if self.version:
            snapshot = self.snapshot()
            catalog.catch_up(snapshot, snapshot.tables)

    @classmethod
    def for_job(
        cls, spark: SparkSession, job: str, root: str | None, in_catalog: bool = False
    ) -> Warehouse:
        """Open the warehouse at ``root``, or create one in the shared scratch directory.

        Catalog schemas are prefixed with the job name to avoid name collisions.
        """
        return cls(
            spark,
            root or new_scratch_path(spark, job),
            f"{job}_" if in_catalog else None,
        )

    @property
    def version(self) -> int:
        """The latest commit version, found by binary search to avoid listing commit files."""

        def is_uncommitted(version: int) -> bool:
            return not self.folder.exists(_commit_path(version))

        upper_bound = 1
        while not is_uncommitted(upper_bound):
            upper_bound *= 2
        return bisect_left(range(1, upper_bound), True, key=is_uncommitted)

    def snapshot(self, version: int | None = None) -> Snapshot:
        return Snapshot(self, self.version if version is None else version)

    def read(self, table: str) -> DataFrame:
        return self.snapshot().read(table)

    def begin(self) -> Transaction:
        return Transaction(self, self.version)

    def create_if_absent(
        self, table: str, schema: StructType, by: Sequence[str] = ()
    ) -> None:
        txn = self.begin()
        if table not in txn:
            txn.clear(table, schema, by)
            txn.commit()

    def locate(self, relative_path: str) -> str:
        return f"{self.folder.uri}/{relative_path}"

    def table_root(self, table: str) -> str:
        return self.locate(table.replace(".", "/"))

    def catalog_name(self, name: str) -> str:
        if self.catalog_prefix is None:
            raise ValueError("This warehouse was opened without a catalog prefix.")
        return self.catalog_prefix + name


def _enable_concurrent_writers(spark: SparkSession) -> None:
    """Enable concurrent output file writers, unless the session already configures a limit.

    Otherwise each task sorts its rows by partition first, and sorting a full Parquet split spills.
    """
    conf_key = "spark.sql.maxConcurrentOutputFileWriters"
    if spark.conf.get(conf_key, None) is None:
        spark.conf.set(conf_key, _MAX_CONCURRENT_WRITERS)


def _format_partition_path(columns: Sequence[str], values: Sequence) -> str:
    return "/".join(
        f"{c}={_NULL_PARTITION_VALUE if v is None else v}"
        for c, v in zip(columns, values)
    )


def _parse_partition_values(path: str) -> list[int | None]:
    values = (segment.partition("=")[2] for segment in path.split("/"))
    return [None if value == _NULL_PARTITION_VALUE else int(value) for value in values]


def _commit_path(version: int) -> str:
    return f"_commits/{version:010d}.json"
