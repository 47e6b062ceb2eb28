"""Deterministic stratified sampling with exact sample sizes."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, lit, row_number, shiftright, xxhash64

from rollcall.functions.literals import to_named_columns
from rollcall.operators.joins import lookup_join
from rollcall.session import checkpoint

_BIN_BITS = 12


def stratified_sample(
    df: DataFrame, strata: Sequence[str], one_in: int, seed: int = 0
) -> DataFrame:
    """Sample ``1 / one_in`` of each stratum's distinct rows, rounding the sample size up.

    Adds ``stratum_size`` and ``weight``, the number of rows each sampled row represents. Rows are
    hashed by value and those with the lowest hashes are selected. A 4,096-bin histogram of the
    hashes identifies the bins containing selected rows, so only those are sorted, each
    independently.
    """
    columns = df.columns
    hashed = checkpoint(df.distinct()).withColumn("lot", xxhash64(lit(seed), *columns))
    hashed = hashed.withColumn("bin", shiftright("lot", 64 - _BIN_BITS))
    stratum_window = Window.partitionBy(*strata)
    selected_bins = (
        hashed.groupBy(*strata, "bin")
        .count()
        .select(
            *strata,
            "bin",
            F.sum("count").over(stratum_window).alias("stratum_size"),
            (F.sum("count").over(stratum_window.orderBy("bin")) - col("count")).alias(
                "lower_lots"
            ),
        )
        .withColumn("quota", expr(f"(stratum_size + {one_in - 1}) div {one_in}"))
        .filter("lower_lots < quota")
    )
    rank_in_bin = row_number().over(
        Window.partitionBy(*strata, "bin").orderBy("lot", *columns)
    )
    return (
        lookup_join(hashed, selected_bins, [*strata, "bin"], "inner", null_safe=True)
        .withColumn("place", rank_in_bin)
        .filter("lower_lots + place <= quota")
        .select(
            *columns, "stratum_size", *to_named_columns(weight="stratum_size / quota")
        )
    )
