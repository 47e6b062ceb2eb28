"""Upsert rows by key.

Keys need not be unique: a batch replaces all existing rows for a key with all of its own rows for
that key. A key containing a null never matches, so its rows are always appended.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollcall.functions.literals import to_named_columns
from rollcall.operators.joins import lookup_join


def replace_by_key(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], version_expr: str = "0"
) -> DataFrame:
    """Upsert ``batch`` into ``target``, replacing all existing rows for the batch's keys.

    A batch may contain several loads, ordered by the SQL expression ``version_expr``. They are
    applied together, with the same result as applying them sequentially: only the latest load's
    rows are kept for each key.
    """
    versioned_batch = batch.select(
        *target.columns, *to_named_columns(_turn=f"struct({version_expr})")
    )
    combined = target.unionByName(versioned_batch, allowMissingColumns=True)
    return latest_by_key(combined, keys, "_turn").drop("_turn")


def merge_by_version(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], version_expr: str
) -> DataFrame:
    """Merge ``target`` and ``batch``, keeping the rows with the highest version for each key.

    Unlike :func:`replace_by_key`, the result does not depend on how rows are split into batches or
    on the order in which the batches arrive.
    """
    return latest_by_key(
        target.unionByName(batch.select(target.columns)), keys, version_expr
    )


def latest_by_key(df: DataFrame, keys: Sequence[str], version_expr: str) -> DataFrame:
    """Return the rows with the highest version for each key. Null versions sort lowest.

    Only keys are shuffled to find the few with multiple versions, and only those are looked up.
    """
    row_version = f"named_struct('turn', {version_expr})"
    version_ranges = df.groupBy(*keys).agg(
        *to_named_columns(_first=f"min({row_version})", _last=f"max({row_version})")
    )
    multi_version_keys = version_ranges.filter("_first != _last").drop("_first")
    joined = lookup_join(df, multi_version_keys, keys)
    return joined.filter(f"_last IS NULL OR _last = {row_version}").select(df.columns)


def superseded_rows(
    target: DataFrame, batch: DataFrame, keys: Sequence[str], version_expr: str
) -> DataFrame:
    """Return the rows of ``target`` that ``batch`` replaces.

    ``replaced_by`` holds the earliest version of the row's key in the batch.
    """
    first_versions = batch.groupBy(*keys).agg(
        *to_named_columns(replaced_by=f"min({version_expr})")
    )
    return lookup_join(target, first_versions, keys, "inner").select(
        *target.columns, "replaced_by"
    )
