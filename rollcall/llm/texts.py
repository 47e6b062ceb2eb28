"""Text processing and word tokenisation helpers for Spark SQL and Arrow UDFs."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from typing import Generic, NamedTuple, TypeVar

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import arrow_udf, expr, struct

# Null text is treated as empty everywhere, and invalid UTF-8 bytes are replaced with U+FFFD.
TEXT = "coalesce(make_valid_utf8(text), '')"

_SLICE_BYTES = 2 << 20

Value = TypeVar("Value")
Rows = TypeVar("Rows", pa.Array, pa.RecordBatch)


def wrap_row_in_struct(docs: DataFrame) -> DataFrame:
    """Select ``doc_id``, ``text`` and the full row as a ``doc`` struct to avoid name collisions."""
    return docs.select("doc_id", "text", struct("*").alias("doc"))


def configure_arrow_batch_size(spark: SparkSession) -> None:
    """Limit Arrow batches sent to Python to the slice size, unless the session sets its own limit.

    Batches of the default size use several hundred megabytes of off-heap executor memory.
    """
    config_key = "spark.sql.execution.arrow.maxBytesPerBatch"
    if spark.conf.get(config_key, None) is None:
        spark.conf.set(config_key, _SLICE_BYTES)


def iter_slices(rows: Rows, values: pa.Array | None = None) -> Iterator[Rows]:
    """Yield slices of whole ``rows``, about 2 MB each as measured on ``values`` (default: rows)."""
    sizes = pc.binary_length(rows if values is None else values).to_numpy()
    slice_ids = (np.cumsum(sizes) - sizes) // _SLICE_BYTES
    starts = np.flatnonzero(np.diff(slice_ids, prepend=-1)).tolist()
    for start, end in zip(starts, [*starts[1:], len(rows)]):
        yield rows[start:end]


def apply_in_batches(
    func: Callable[[pa.Array], pa.Array], column: Column, return_type: str
) -> Column:
    """Apply ``func`` to a string or binary ``column`` as an Arrow UDF, treating nulls as empty.

    ``func`` is called once per slice yielded by :func:`iter_slices`.
    """

    def run(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for batch in batches:
            for batch_slice in iter_slices(batch.fill_null("")):
                # Release unused memory, or both pools would retain their peak allocation.
                pa.default_memory_pool().release_unused()
                pa.system_memory_pool().release_unused()
                yield func(batch_slice)

    # Mark as nondeterministic, or a filter on the result would rerun the UDF in a second process.
    return arrow_udf(run, return_type).asNondeterministic()(column)


def apply_to_text(func: Callable[[pa.Array], pa.Array], return_type: str) -> Column:
    """Apply ``func`` to the ``text`` column using :func:`apply_in_batches`."""
    return apply_in_batches(func, expr(TEXT), return_type)


class BroadcastModel(Generic[Value]):
    """A model of bounded size, broadcast once per executor and deserialised once per process.

    Unlike a plain broadcast, it includes class definitions, so executors do not need Rollcall
    installed.
    """

    def __init__(self, spark: SparkSession, value: Value):
        self._box = spark.sparkContext.broadcast({"pickled": cloudpickle.dumps(value)})

    @property
    def value(self) -> Value:
        payload = self._box.value
        if "value" not in payload:
            payload["value"] = cloudpickle.loads(payload.pop("pickled"))
        return payload["value"]


def to_list(values: pa.Array) -> list:
    """Convert a string or binary array to a list, several times faster than ``to_pylist``."""
    return values.to_numpy(zero_copy_only=False).tolist()


def mix64(values: np.ndarray) -> np.ndarray:
    """Mix the bits of unsigned 64-bit integers with the SplitMix64 finaliser."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


class Words(NamedTuple):
    """Dictionary-encoded words of a batch of texts, split on ASCII whitespace like SQL ``\\S+``.

    Text ``i`` consists of ``distinct[codes[bounds[i]:bounds[i + 1]]]``, so expensive operations run
    once per distinct word and the results are looked up by code.
    """

    distinct: pa.Array
    codes: np.ndarray
    bounds: np.ndarray

    @classmethod
    def of(cls, texts: pa.Array) -> Words:
        word_lists = pc.ascii_split_whitespace(texts)
        encoded = word_lists.flatten().dictionary_encode()
        words = cls(
            encoded.dictionary,
            encoded.indices.to_numpy(),
            word_lists.offsets.to_numpy(),
        )
        return words._without_empty()

    def respelled(self, replacements: pa.Array) -> Words:
        """Replace each distinct word with its entry in ``replacements``, dropping empty results."""
        encoded = replacements.dictionary_encode()
        codes = encoded.indices.to_numpy()[self.codes]
        return Words(encoded.dictionary, codes, self.bounds)._without_empty()

    def bare(self) -> Words:
        """Lowercase the words and strip everything except Unicode letters and marks."""
        lowered = pc.utf8_lower(self.distinct)
        non_alpha_mask = pc.invert(pc.utf8_is_alpha(lowered))
        cleaned = pc.replace_substring_regex(
            lowered.filter(non_alpha_mask), r"[^\pL\pM]+", ""
        )
        return self.respelled(pc.replace_with_mask(lowered, non_alpha_mask, cleaned))

    def _without_empty(self) -> Words:
        empty_indices = np.flatnonzero(
            self.codes == pc.index(self.distinct, "").as_py()
        )
        bounds = self.bounds - np.searchsorted(empty_indices, self.bounds)
        return Words(self.distinct, np.delete(self.codes, empty_indices), bounds)

    @property
    def counts(self) -> np.ndarray:
        """The number of words in each text."""
        return np.diff(self.bounds)

    @property
    def owners(self) -> np.ndarray:
        """The index of the text that each entry of ``codes`` belongs to."""
        return np.repeat(np.arange(len(self.counts)), self.counts)

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash for each entry of ``codes``, stable across processes."""
        word_bytes = to_list(self.distinct.cast(pa.binary()))
        return np.fromiter(map(xxhash.xxh3_64_intdigest, word_bytes), np.uint64)[
            self.codes
        ]

    def by_text(self, values: np.ndarray) -> list[np.ndarray]:
        """Split ``values``, which is aligned with ``codes``, into one array per text."""
        return np.split(values, self.bounds[1:-1])
