"""Helpers for unioning, conforming and repartitioning DataFrames."""

from __future__ import annotations

from collections.abc import Callable, Iterable, Sequence
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollcall.functions.literals import literal
from rollcall.session import map_concurrently
from rollcall.spec import TableSpec


def union_all(dfs: Iterable[DataFrame]) -> DataFrame:
    """Union DataFrames by column name, filling missing columns with null."""
    return reduce(lambda acc, df: acc.unionByName(df, allowMissingColumns=True), dfs)


def conform_to_schema(df: DataFrame, schema: StructType) -> DataFrame:
    """Select and cast columns to match ``schema``, filling missing columns with null."""
    sources = {name: name for name in df.columns}
    casts = (
        f"{sources.get(f.name, 'NULL')}::{f.dataType.simpleString()} {f.name}"
        for f in schema
    )
    return df.selectExpr(*casts)


def union_per_table(
    specs: Iterable[TableSpec], build_df: Callable[[TableSpec], DataFrame]
) -> DataFrame:
    """Union the result of ``build_df`` for each table, prepending a ``table_name`` column."""
    return union_all(
        build_df(spec).selectExpr(f"{literal(spec.name)} AS table_name", "*")
        for spec in specs
    )


def union_per_table_in_parallel(
    spark: SparkSession,
    specs: Sequence[TableSpec],
    build_df: Callable[[TableSpec], DataFrame],
) -> DataFrame:
    """Like :func:`union_per_table`, but concurrent, for a ``build_df`` that triggers Spark jobs."""
    dfs_by_spec = dict(
        zip(specs, map_concurrently(spark, build_df, specs), strict=True)
    )
    return union_per_table(specs, lambda spec: dfs_by_spec[spec])


def repartition_small_scan(
    scan_df: DataFrame,
    unique_column: str,
    prefilter: Callable[[DataFrame], DataFrame] | None = None,
) -> DataFrame:
    """Repartition a plain scan only if it would leave at least half the cores idle.

    Input splits are sized by bytes on disk, a poor estimate of the work needed for compressed pages
    and archives. ``prefilter`` is applied before any shuffle.
    """
    parallelism = scan_df.sparkSession.sparkContext.defaultParallelism
    df = prefilter(scan_df) if prefilter else scan_df
    if 2 * scan_df.rdd.getNumPartitions() > parallelism:
        return df
    return df.repartition(parallelism, unique_column)
