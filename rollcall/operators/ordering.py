"""Skew-resistant ranks, running totals and lag/lead for groups of any size.

A regular window sorts an entire group in one task. Here, hot groups are first range-partitioned by
their sort order into evenly sized *slices*. Windows then run within each slice, and results for a
group that spans several slices are combined using one summary row per slice. Other groups are not
split.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    count,
    desc,
    expr,
    lag,
    lead,
    lit,
    row_number,
    spark_partition_id,
    struct,
)

from rollcall.operators.joins import join_on, lookup_join
from rollcall.operators.skew import (
    get_hot_key_threshold,
    find_hot_keys,
    with_salt_count,
)
from rollcall.session import checkpoint

_SLICE = "_slice"


def top_k(
    rows: DataFrame, order_by: Sequence[Column | str], k: int, by: Sequence[str] = ()
) -> DataFrame:
    """Return the top ``k`` rows, overall or per ``by`` group, with a 1-based ``rank``.

    In both cases, each task emits at most its local top ``k`` rows per group.
    """
    if not by:
        rows = rows.orderBy(*order_by).limit(k)
    rank = row_number().over(Window.partitionBy(*by).orderBy(*order_by))
    return rows.withColumn("rank", rank).filter(f"rank <= {k}")


def rank_rows(
    rows: DataFrame,
    order_by: Sequence[Column | str],
    by: Sequence[str] = (),
    name: str = "position",
) -> DataFrame:
    """Add consecutive 1-based row numbers, overall or per ``by`` group."""
    return running_totals(rows, by, order_by, **{name: "1L"})


def rank_by_score(rows: DataFrame, by: Sequence[str], score_column: str) -> DataFrame:
    """Add each row's ``rank`` in its group by descending score, with gaps after ties.

    Only distinct scores are sorted, so this suits low-cardinality scores such as rounded
    percentages.
    """
    rows = checkpoint(rows)
    score_window = Window.partitionBy(*by).orderBy(desc(score_column))
    rank = F.sum("count").over(score_window) - col("count") + 1
    ranks = (
        rows.groupBy(*by, score_column)
        .count()
        .select(*by, score_column, rank.cast("int").alias("rank"))
    )
    return lookup_join(rows, ranks, [*by, score_column], null_safe=True)


def running_totals(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[Column | str], **weights: str
) -> DataFrame:
    """Add an inclusive cumulative sum per group for each named SQL expression in ``weights``."""
    all_rows, sliced = _slice(rows, by, order_by)
    preceding_slices = _across_slices_window(by).rowsBetween(
        Window.unboundedPreceding, -1
    )
    slice_totals = sliced.groupBy(*by, _SLICE).agg(
        *(expr(f"sum({weight}) AS {name}") for name, weight in weights.items())
    )
    slice_offsets = slice_totals.select(
        *by,
        _SLICE,
        *(F.sum(name).over(preceding_slices).alias(f"_{name}") for name in weights),
    )
    running_window = _within_slice_window(by, order_by).rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    totals = {
        name: expr(f"sum(coalesce({weight}, 0))").over(running_window)
        + expr(f"coalesce(_{name}, 0)")
        for name, weight in weights.items()
    }
    return (
        _join_slice_boundaries(all_rows, slice_offsets, by)
        .withColumns(totals)
        .select(*rows.columns, *weights)
    )


def with_lag_and_lead(
    rows: DataFrame,
    by: Sequence[str],
    order_by: Sequence[str],
    value_columns: Sequence[str] = (),
    max_group_size: int | None = None,
) -> DataFrame:
    """Add each row's ``position`` in its group, along with the ``previous`` and ``next`` row.

    Both are structs of the ``order_by`` columns and ``value_columns``, and are null at the group
    boundaries. ``order_by`` sorts ascending with nulls first, and must be unique within a group.
    Hot key detection is skipped if ``max_group_size`` is below the hot key threshold.
    """
    no_hot_keys = max_group_size is not None and max_group_size < get_hot_key_threshold(
        rows.sparkSession
    )
    all_rows, sliced = (
        _as_single_slice(rows) if no_hot_keys else _slice(rows, by, order_by)
    )
    row_struct = struct(*order_by, *value_columns)
    across_slices = _across_slices_window(by)
    within_slice = _within_slice_window(by, order_by)
    slice_stats = sliced.groupBy(*by, _SLICE).agg(
        count("*").alias("size"),
        F.min(row_struct).alias("first"),
        F.max(row_struct).alias("last"),
    )
    boundaries = slice_stats.select(
        *by,
        _SLICE,
        F.sum("size")
        .over(across_slices.rowsBetween(Window.unboundedPreceding, -1))
        .alias("_offset"),
        lag("last").over(across_slices).alias("_before"),
        lead("first").over(across_slices).alias("_after"),
    )
    return _join_slice_boundaries(all_rows, boundaries, by).select(
        *rows.columns,
        (row_number().over(within_slice) + expr("coalesce(_offset, 0)")).alias(
            "position"
        ),
        coalesce(lag(row_struct).over(within_slice), "_before").alias("previous"),
        coalesce(lead(row_struct).over(within_slice), "_after").alias("next"),
    )


def _slice(
    rows: DataFrame, by: Sequence[str], order_by: Sequence[Column | str]
) -> tuple[DataFrame, DataFrame]:
    """Assign slice IDs and return all rows, plus the subset in range-partitioned groups."""

    def range_partition(hot_rows: DataFrame) -> DataFrame:
        # Range boundaries are sampled, so checkpoint to give every consumer the same slices.
        partitioned = hot_rows.repartitionByRange(*by, *order_by)
        return checkpoint(partitioned.withColumn(_SLICE, spark_partition_id()))

    if not by:
        sliced = range_partition(rows)
        return sliced, sliced
    rows = checkpoint(rows)
    hot_keys = find_hot_keys(rows, by)
    if hot_keys is None:
        return _as_single_slice(rows)
    rows = with_salt_count(rows, by, hot_keys, "_heat")
    unsliced = rows.filter("_heat IS NULL").drop("_heat").withColumn(_SLICE, lit(0))
    sliced = range_partition(rows.filter("_heat IS NOT NULL").drop("_heat"))
    return unsliced.union(sliced), sliced


def _as_single_slice(rows: DataFrame) -> tuple[DataFrame, DataFrame]:
    unsliced = rows.withColumn(_SLICE, lit(0))
    return unsliced, unsliced.limit(0)


def _within_slice_window(by: Sequence[str], order_by: Sequence[Column | str]):
    return Window.partitionBy(*by, _SLICE).orderBy(*order_by)


def _across_slices_window(by: Sequence[str]):
    return Window.partitionBy(*by).orderBy(_SLICE)


def _join_slice_boundaries(
    rows: DataFrame, boundaries: DataFrame, by: Sequence[str]
) -> DataFrame:
    # Only the first and last group of a slice can span other slices, so at most two rows per
    # shuffle partition are broadcast, regardless of data size.
    keys = [*by, _SLICE]
    spanning_groups = boundaries.dropna(
        how="all", subset=[c for c in boundaries.columns if c not in keys]
    )
    return join_on(rows, broadcast(spanning_groups), keys, "left", null_safe=True)
