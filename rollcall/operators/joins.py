"""Skew-resistant joins.

Adaptive query execution (AQE) splits skewed partitions only in some plan shapes, and never on the
right side of a left join. These operators do not rely on it: they broadcast a side whose measured
size is small enough, and otherwise salt the hot keys.
"""

from __future__ import annotations

import re
from collections.abc import Sequence
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import broadcast, expr, lit
from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    DataType,
    MapType,
    StringType,
    StructType,
)

from rollcall.operators.bloom import BloomFilter
from rollcall.operators.skew import (
    estimate_join_hot_keys,
    find_hot_keys,
    with_salt_count,
)
from rollcall.session import checkpoint, map_concurrently, checkpoint_with_metrics


class Lookup:
    """A lookup table with one row per key, materialized once for joins with possibly skewed data.

    It is broadcast if its measured size is within ``spark.sql.autoBroadcastJoinThreshold``. With
    ``null_safe``, null keys match each other, as in ``GROUP BY``. For a table that is already
    materialized, pass an upper bound on its :func:`total_bytes` as ``n_bytes`` to skip the
    checkpoint.
    """

    def __init__(
        self,
        table: DataFrame,
        keys: Sequence[str],
        null_safe: bool = False,
        n_bytes: int | None = None,
    ):
        if n_bytes is None:
            table, metrics = checkpoint_with_metrics(
                table, bytes=total_bytes(table.schema)
            )
            n_bytes = metrics["bytes"]
        self.table = table
        self.keys = list(keys)
        self.null_safe = null_safe
        self.n_bytes = n_bytes
        self.is_small = n_bytes <= _get_broadcast_threshold(table.sparkSession)

    def join(self, df: DataFrame, how: str = "left") -> DataFrame:
        """Join ``df`` to the lookup table: ``left``, ``inner``, ``left_semi`` or ``left_anti``."""
        if self.is_small:
            return join_on(df, broadcast(self.table), self.keys, how, self.null_safe)
        lookup_df = self.table.hint("merge")
        hot_keys = find_hot_keys(df, self.keys)
        return salted_join(
            df, lookup_df, self.keys, how, hot_keys, null_safe=self.null_safe
        )

    def pick(self, df: DataFrame) -> DataFrame:
        """Semi-join large rows, such as files, dropping most unmatched rows before any shuffle.

        This is the only method that allows duplicate keys in the lookup table.
        """
        if not self.is_small:
            key_expr = f"struct({', '.join(self.keys)})"
            df = BloomFilter(self.table, key_expr).sift(df, key_expr)
        return self.join(df, "left_semi")

    def split(
        self, df: DataFrame, other_keys: DataFrame | None = None
    ) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into matched and unmatched rows while shuffling few full rows.

        A large lookup table is joined to the keys only, to find its Bloom filter's false positives.
        Passing ``other_keys`` avoids that join and one scan of ``df``. It must hold the distinct
        keys of ``df`` that are missing from the lookup table; keys containing a null are required
        only with ``null_safe``.
        """
        if self.is_small:
            return self._split_by_join(df)
        candidates, rejected = self._split_by_filter(df)
        if other_keys is None:
            candidate_keys = candidates.select(self.keys).distinct()
            lookup_df = self.table.hint("merge")
            false_positive_keys = join_on(
                candidate_keys, lookup_df, self.keys, "left_anti", self.null_safe
            )
        else:
            false_positive_keys, _ = self._split_by_filter(other_keys.select(self.keys))
        false_positives = Lookup(
            false_positive_keys.withColumn("_mistaken", lit(True)),
            self.keys,
            self.null_safe,
        )
        if not false_positives.n_bytes:
            return candidates, rejected
        unmatched, matched = false_positives._split_by_join(candidates)
        if not false_positives.is_small:
            return matched, unmatched.unionByName(rejected)
        # A single scan finds both the rows the Bloom filter rejects and its false positives.
        flagged = false_positives.join(self._mark_likely(df))
        return matched, flagged.filter("_mistaken OR NOT _likely").select(df.columns)

    @property
    def _key(self) -> str:
        return f"struct({', '.join(self.keys)})"

    @cached_property
    def _filter(self) -> BloomFilter:
        max_keys = self.n_bytes // (8 * len(self.table.columns))
        return BloomFilter.sized_for(self.table, self._key, max_keys)

    def _mark_likely(self, df: DataFrame) -> DataFrame:
        """Add a ``_likely`` flag that is false for rows that definitely do not match."""
        not_null_checks = (
            [] if self.null_safe else [f"{key} IS NOT NULL" for key in self.keys]
        )
        flagged = self._filter.mark(df, self._key, "_likely")
        return flagged.withColumn(
            "_likely", expr(" AND ".join(["_likely", *not_null_checks]))
        )

    def _split_by_filter(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Split ``df`` into possible matches and definite non-matches using the Bloom filter."""
        flagged = self._mark_likely(df)
        return flagged.filter("_likely").drop("_likely"), flagged.filter(
            "NOT _likely"
        ).drop("_likely")

    def _split_by_join(self, df: DataFrame) -> tuple[DataFrame, DataFrame]:
        """Like :meth:`split`, but shuffle all candidate rows if the lookup table is large."""
        if self.is_small:
            return self.join(df, "left_semi"), self.join(df, "left_anti")
        candidates, rejected = self._split_by_filter(df)
        candidates = checkpoint(candidates)
        lookup_df = self.table.hint("merge")
        hot_keys = find_hot_keys(candidates, self.keys)
        matched, unmatched = (
            salted_join(
                candidates,
                lookup_df,
                self.keys,
                how,
                hot_keys,
                null_safe=self.null_safe,
            )
            for how in ("left_semi", "left_anti")
        )
        return matched, unmatched.unionByName(rejected)


def lookup_join(
    df: DataFrame,
    lookup_df: DataFrame,
    keys: Sequence[str],
    how: str = "left",
    null_safe: bool = False,
) -> DataFrame:
    """Join ``df`` to a single-use :class:`Lookup`."""
    return Lookup(lookup_df, keys, null_safe).join(df, how)


def join_facts(
    entities: DataFrame,
    facts: Sequence[DataFrame],
    keys: Sequence[str],
    how: str = "left",
) -> DataFrame:
    """Join each fact table in sequence, ``left`` or ``inner``. Duplicate keys multiply rows.

    Any of the tables may have hot keys.
    """
    spark = entities.sparkSession
    hot_keys, *hot_keys_per_fact = map_concurrently(
        spark, lambda df: find_hot_keys(df, keys), [entities, *facts]
    )
    for fact, fact_hot_keys in zip(facts, hot_keys_per_fact, strict=True):
        entities = salted_join(entities, fact, keys, how, hot_keys, fact_hot_keys)
        hot_keys = estimate_join_hot_keys(hot_keys, fact_hot_keys)
    return entities


def salted_join(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    left_hot_keys: DataFrame | None,
    right_hot_keys: DataFrame | None = None,
    null_safe: bool = False,
) -> DataFrame:
    """Equi-join two DataFrames, salting hot keys and replicating the other side's matching rows.

    The join keys must have the same types on both sides. ``right_hot_keys`` is supported only for
    ``inner`` and ``left`` joins; for ``left``, each of those keys must exist in ``right``.
    """
    salt_columns = []
    if left_hot_keys is not None:
        left = _salt_hot_rows(
            with_salt_count(left, keys, left_hot_keys, "_ways"), "_left_salt"
        )
        right = _replicate_per_salt(
            with_salt_count(right, keys, left_hot_keys, "_ways"), "_left_salt"
        ).drop("_ways")
        salt_columns.append("_left_salt")
    if right_hot_keys is None:
        return join_on(left, right, [*keys, *salt_columns], how, null_safe).drop(
            *salt_columns
        )

    right = _salt_hot_rows(
        with_salt_count(right, keys, right_hot_keys, "_ways"), "_right_salt"
    )
    left = _replicate_per_salt(
        with_salt_count(left, keys, right_hot_keys, "_ways"), "_right_salt"
    )
    salt_columns.append("_right_salt")
    joined = join_on(
        left,
        right.withColumn("_met", lit(True)),
        [*keys, *salt_columns],
        how,
        null_safe,
    )
    # A right-side hot key is known to exist on the right, so unmatched replicas are redundant.
    can_match = (
        "true" if null_safe else " AND ".join(f"{key} IS NOT NULL" for key in keys)
    )
    keep_condition = f"_met OR _ways IS NULL OR (_right_salt = 0 AND NOT ({can_match}))"
    return joined.filter(keep_condition).drop("_met", "_ways", *salt_columns)


def join_on(
    left: DataFrame,
    right: DataFrame,
    keys: Sequence[str],
    how: str,
    null_safe: bool = False,
) -> DataFrame:
    """Join on columns of the same name, keeping one copy of each join key."""
    if not null_safe:
        return left.join(right, list(keys), how)
    key_aliases = {key: f"_other_{key}" for key in keys}
    condition = expr(
        " AND ".join(f"{key} <=> {alias}" for key, alias in key_aliases.items())
    )
    return left.join(right.withColumnsRenamed(key_aliases), condition, how).drop(
        *key_aliases.values()
    )


def total_bytes(schema: StructType, where: str | None = None) -> str:
    """Build a SQL aggregate that estimates the size of these columns in Spark's row format.

    If ``where`` is given, only rows matching that condition are counted.
    """
    row_bytes = " + ".join(
        _estimate_value_bytes(f"`{field.name}`", field.dataType) for field in schema
    )
    if where:
        row_bytes = f"IF({where}, {row_bytes}, 0)"
    return f"coalesce(sum({row_bytes}), 0)"


def _salt_hot_rows(df: DataFrame, salt_column: str) -> DataFrame:
    """Assign each hot key's ``_ways`` salts round-robin, so even duplicate rows are distributed.

    Rows are sorted first so that a retried task assigns the same salts regardless of input order.
    """
    sort_columns = ", ".join(
        f"`{name}`" for name, dtype in df.dtypes if "map<" not in dtype
    )
    sorted_df = df.sortWithinPartitions(
        "_ways", expr(f"IF(_ways > 1, struct({sort_columns}), NULL)")
    )
    row_index = "monotonically_increasing_id() + hash(spark_partition_id())"
    return sorted_df.withColumn(
        salt_column, expr(f"int(pmod({row_index}, nvl(_ways, 1)))")
    ).drop("_ways")


def _replicate_per_salt(df: DataFrame, salt_column: str) -> DataFrame:
    return df.withColumn(salt_column, expr("explode(sequence(0, nvl(_ways, 1) - 1))"))


def _estimate_value_bytes(column: str, data_type: DataType) -> str:
    """Build a SQL expression that estimates the size of a value in Spark's row format."""
    if isinstance(data_type, StructType):
        return " + ".join(
            _estimate_value_bytes(f"{column}.`{f.name}`", f.dataType) for f in data_type
        )
    if isinstance(data_type, ArrayType | MapType):
        return f"8L * coalesce(octet_length(to_json({column})), 1)"
    if isinstance(data_type, StringType | BinaryType):
        return f"8L + coalesce(octet_length({column}), 0)"
    return "8L"


def _get_broadcast_threshold(spark: SparkSession) -> int:
    setting = spark.conf.get("spark.sql.autoBroadcastJoinThreshold").strip().lower()
    number, unit = re.fullmatch(r"(-?\d+)\s*([kmgtp]?)b?", setting).groups()
    return int(number) * 1024 ** ("", "k", "m", "g", "t", "p").index(unit)
