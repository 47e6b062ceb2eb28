"""A Bloom filter from plain SQL, to cut a scan of wide rows down before they are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql.functions import broadcast, expr

from rollcall.functions.literals import to_named_columns
from rollcall.session import checkpoint

_BITS_PER_KEY = 4
_KEYS_PER_WORD = 8
_MAX_WORDS = 1 << 22


class BloomFilter:
    """The values that the SQL expression ``key`` takes in ``rows``. Null is a value like any other.

    The filter is a table of at most ``words`` 64-bit words, which bounds its broadcast whatever the
    data. It errs in about 3% of cases at eight keys per word, and more often beyond. It never
    misses a key, so an exact step behind it makes the result exact.
    """

    def __init__(self, rows: DataFrame, key: str, words: int = _MAX_WORDS):
        self._words = words
        bits = rows.select(
            *to_named_columns(_word=self._word(key), _bits=self._mask(key))
        )
        self._table = checkpoint(
            bits.groupBy("_word").agg(*to_named_columns(_bits="bit_or(_bits)"))
        )

    @classmethod
    def sized_for(cls, rows: DataFrame, key: str, n_keys: int) -> BloomFilter:
        """A filter that is no larger than ``n_keys`` values need."""
        return cls(rows, key, min(n_keys // _KEYS_PER_WORD + 1, _MAX_WORDS))

    def mark(self, rows: DataFrame, key: str, name: str) -> DataFrame:
        """Add the boolean ``name``: whether the filter may hold the row's ``key``."""
        located = rows.withColumn("_word", expr(self._word(key)))
        found = expr(f"coalesce((~_bits & {self._mask(key)}) = 0, false)")
        joined = located.join(broadcast(self._table), "_word", "left")
        return joined.withColumn(name, found).drop("_word", "_bits")

    def sift(self, rows: DataFrame, key: str) -> DataFrame:
        """The rows whose ``key`` the filter may hold."""
        return self.mark(rows, key, "_passes").filter("_passes").drop("_passes")

    def split(self, rows: DataFrame, key: str) -> tuple[DataFrame, DataFrame]:
        """The rows whose ``key`` the filter may hold, and those whose key it surely does not."""
        others = self.mark(rows, key, "_passes").filter("NOT _passes").drop("_passes")
        return self.sift(rows, key), others

    def _word(self, key: str) -> str:
        return (
            f"shiftrightunsigned(xxhash64({key}), {6 * _BITS_PER_KEY}) % {self._words}"
        )

    @staticmethod
    def _mask(key: str) -> str:
        places = (
            f"shiftright(xxhash64({key}), {6 * n}) & 63" for n in range(_BITS_PER_KEY)
        )
        return (
            "("
            + " | ".join(f"shiftleft(1L, CAST({place} AS int))" for place in places)
            + ")"
        )
