"""Find all string pairs at edit distance 1 without a cross join.

Two strings differ by one substitution if and only if deleting the same position from both makes
them equal, and by one insertion if and only if some deletion from the longer gives the shorter.
Both cases are equi-joins on the strings' deletion variants. Apart from hash collisions, every
joined pair is a true match, regardless of group size or shared prefixes.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame

from rollcall.functions.literals import to_named_columns
from rollcall.session import scratch_table


def find_one_edit_pairs(df: DataFrame, by: Sequence[str], column: str) -> DataFrame:
    """Find pairs of ``column`` values at edit distance 1 within each ``by`` group.

    Returns ``by``, ``<column>_a`` and ``<column>_b``, with each pair in code point order. ``df``
    must be distinct on ``by`` and ``column``. It is read several times, so materialize it first.
    """
    group_prefix = "".join(f"{name}, " for name in by)
    col_a, col_b = f"{column}_a", f"{column}_b"
    # The per-character shuffle carries only hashes; strings are joined back to the few pairs found.
    df = df.select(
        *by, column, *to_named_columns(id=f"xxhash64({group_prefix}{column})")
    )
    # The position after the last character deletes nothing, so it represents the original string.
    variants = df.selectExpr(
        "*", f"explode(sequence(1, length({column}) + 1)) AS place"
    ).select(
        "id",
        *to_named_columns(
            variant=f"xxhash64({group_prefix}overlay({column} PLACING '' FROM place FOR 1))",
            deleted=f"IF(place > length({column}), NULL, place)",
        ),
    )
    shared_variants = scratch_table(
        variants.selectExpr("*", "min(id) OVER (PARTITION BY variant) AS lowest")
        .selectExpr("*", "max(id) OVER (PARTITION BY variant) AS highest")
        .filter("lowest < highest")
        .select(variants.columns)
    )
    other_variants = shared_variants.withColumnRenamed("id", "other")
    substitutions = shared_variants.join(other_variants, ["variant", "deleted"]).filter(
        "id < other"
    )
    insertions = shared_variants.filter("deleted IS NOT NULL").join(
        other_variants.filter("deleted IS NULL"), "variant"
    )
    candidates = substitutions.select("id", "other").union(
        insertions.select("id", "other")
    )
    pairs = candidates.join(df.withColumnRenamed(column, col_a), "id").join(
        df.withColumnsRenamed({column: col_b, "id": "other"}), ["other", *by]
    )
    return (
        pairs.filter(f"levenshtein({col_a}, {col_b}, 1) = 1")
        .selectExpr(
            *by,
            f"least({col_a}, {col_b}) AS {col_a}",
            f"greatest({col_a}, {col_b}) AS {col_b}",
        )
        .distinct()
    )
