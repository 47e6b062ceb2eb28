"""Exact deduplication by progressive candidate filtering, in plain SQL.

Texts are duplicates if they are identical after removing ASCII whitespace; null is treated as
empty. Each group retains the row with the most code points, breaking ties by the smallest
``doc_id`` (nulls last). Exactly one row is retained even when rows are fully identical.

The first scan records only each text's length and prefix hash. Texts with a unique length are ruled
out, then those with a unique length and prefix. The second scan hashes the full content of only the
remaining candidates. It selects them with a Bloom filter, so no text is shuffled for comparison.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import col, expr, struct

from rollcall.functions.literals import to_named_columns
from rollcall.llm.texts import TEXT, wrap_row_in_struct
from rollcall.operators.bloom import BloomFilter
from rollcall.operators.joins import lookup_join
from rollcall.session import scratch_table

NORMALIZED_TEXT = rf"regexp_replace({TEXT}, r'\s+', '')"

_FULL_HASH = f"unhex(sha2({NORMALIZED_TEXT}, 256))"
_ROW_KEY = "xxhash64(doc_id, octet_length(text))"
_PRECEDENCE = f"struct(-length({TEXT}) AS brevity, doc_id IS NULL AS nameless, doc_id)"


def find_exact_duplicates(
    docs: DataFrame, prefix_chars: int = 256, carry: Sequence[str] = ()
) -> DataFrame:
    """Return ``doc_id``, ``keep_id`` (the retained row), ``group_size`` and ``kept`` for each row.

    Columns in ``carry`` are appended and all others are ignored. Empty input gives an empty result.
    """
    input_df = docs.select("doc_id", "text", struct("doc_id", *carry).alias("carried"))
    hashed = mark_duplicate_candidates(input_df, prefix_chars).select(
        "carried",
        *to_named_columns(
            full_hash=f"IF(survives, {_FULL_HASH}, NULL)",
            claim=f"struct({_PRECEDENCE} AS rank, monotonically_increasing_id() AS serial)",
        ),
    )
    hashed = scratch_table(hashed)
    candidates = hashed.filter("full_hash IS NOT NULL")
    groups = candidates.groupBy("full_hash").agg(
        *to_named_columns(winner="min(claim)", size="count(*)")
    )
    unique_docs = hashed.filter("full_hash IS NULL").selectExpr(
        "*", "claim AS winner", "1L AS size"
    )
    return unique_docs.unionByName(
        lookup_join(candidates, groups, ["full_hash"])
    ).select(
        "carried.doc_id",
        *to_named_columns(keep_id="winner.rank.doc_id", group_size="size"),
        *to_named_columns(kept="claim.serial = winner.serial"),
        *(col("carried")[name].alias(name) for name in carry),
    )


def drop_exact_duplicates(docs: DataFrame, prefix_chars: int = 256) -> DataFrame:
    """Return the deduplicated rows with all columns unchanged.

    Each task shuffles one row per candidate group. Non-candidate rows are never shuffled.
    """
    marked = mark_duplicate_candidates(wrap_row_in_struct(docs), prefix_chars)
    groups = marked.filter("survives").groupBy(expr(_FULL_HASH))
    deduplicated = groups.agg(*to_named_columns(doc=f"min_by(doc, {_PRECEDENCE})"))
    return (
        marked.filter("NOT survives")
        .select("doc")
        .union(deduplicated.select("doc"))
        .select("doc.*")
    )


def mark_duplicate_candidates(df: DataFrame, prefix_chars: int) -> DataFrame:
    """Add a ``survives`` flag that is false only for rows guaranteed to have no duplicate."""
    fingerprints = scratch_table(
        df.select(*to_named_columns(row_key=_ROW_KEY, content=NORMALIZED_TEXT)).select(
            "row_key",
            *to_named_columns(
                size="octet_length(content)",
                prefix=f"xxhash64(left(content, {prefix_chars}))",
            ),
        )
    )
    for keys in (["size"], ["size", "prefix"]):
        duplicate_keys = (
            fingerprints.groupBy(*keys).count().filter("count > 1").drop("count")
        )
        fingerprints = lookup_join(fingerprints, duplicate_keys, keys, "left_semi")
    return BloomFilter(fingerprints, "row_key").mark(df, _ROW_KEY, "survives")
