"""Harmonic bin packing of documents into training sequences (Lee and Lee, 1985).

A chunk is in size class k if k chunks of its length fit into a sequence, but k + 1 do not. Each
sequence holds exactly k chunks of one class. A chunk's sequence is therefore computed from its rank
within its class by integer division, with no worker coordination or search for free space.

Standard harmonic packing can leave half a sequence empty. Two refinements prevent that: documents
are split so that each chunk nearly fills its slot (1/k of a sequence), and the partially filled
last sequences of different classes are merged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Row, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr

from rollcall.functions.literals import to_named_columns
from rollcall.llm.bpe import ID_BYTES
from rollcall.operators.ordering import rank_rows
from rollcall.session import scratch_table


def split_into_chunks(
    encoded: DataFrame,
    capacity: int,
    end_id: int,
    slack: float = 1 / 32,
    min_tail: int = 32,
) -> DataFrame:
    """Append ``end_id`` to each row's ``ids`` and split them into chunks sized for packing.

    Returns ``doc_id``, ``start``, ``length``, ``ids`` and ``doc_tokens``. Full-length chunks are
    split off first. While the remainder would leave more than ``slack`` of its sequence empty, the
    largest full slot that leaves ``min_tail`` tokens is split off too. With a ``slack`` of 1, only
    documents longer than ``capacity`` are split. Null or empty ids produce a single chunk
    containing only ``end_id``.
    """
    end_literal = f"X'{end_id.to_bytes(ID_BYTES, 'little').hex()}'"
    remaining = "(doc_tokens - element_at(cuts, -1))"
    slot_size = f"{capacity} div ({capacity} div ({remaining} - {min_tail} + 1) + 1)"
    stop_condition = f"{remaining} < {2 * min_tail} OR {capacity} % {remaining} <= {slack * capacity}"
    # Each split leaves at most half the remainder plus ``min_tail``, so bit_length() steps suffice.
    split_points = f"""aggregate(
        sequence(1, {capacity.bit_length()}),
        sequence(0L, doc_tokens - 1, {capacity}),
        (cuts, step) -> IF({stop_condition}, cuts, cuts || array(element_at(cuts, -1) + {slot_size})),
        cuts -> cuts || array(doc_tokens))"""
    chunk = f"""struct(
        start,
        cuts[n + 1] - start AS length,
        substring(ids, int({ID_BYTES} * start + 1), int({ID_BYTES} * (cuts[n + 1] - start))) AS ids,
        doc_tokens)"""
    chunks = f"transform(slice(cuts, 1, size(cuts) - 1), (start, n) -> {chunk})"
    return (
        encoded.select(
            "doc_id", *to_named_columns(ids=f"concat(nvl(ids, X''), {end_literal})")
        )
        .select("*", *to_named_columns(doc_tokens=f"octet_length(ids) div {ID_BYTES}"))
        .select("*", *to_named_columns(cuts=split_points))
        .selectExpr("doc_id", f"inline({chunks}) AS (start, length, ids, doc_tokens)")
    )


def pack_chunks(chunks: DataFrame, capacity: int) -> DataFrame:
    """Add or replace ``sequence_id`` and ``offset``, both zero-based and without gaps.

    Chunks require ``doc_id``, ``start`` and a ``length`` from 1 to ``capacity``; other columns are
    passed through. Each size class is filled in order of ``doc_id`` (nulls first) and ``start``.
    Duplicate rows are each packed, and empty input returns an empty result. Classes of any size are
    ranked in balanced range partitions. The driver collects only a few numbers for each of the at
    most ``2 * sqrt(capacity)`` classes.
    """
    sort_keys = ["class", "doc_id", "start", "length", "serial"]
    classified = scratch_table(
        chunks.drop("sequence_id", "offset").select(
            *sort_keys[1:-1],
            *to_named_columns(
                serial="monotonically_increasing_id()", piece="struct(*)"
            ),
            expr(f"{capacity} div length AS class"),
        )
    )
    layout, n_full = _compute_class_layout(
        classified.groupBy("class").count().collect()
    )
    if not layout:
        return classified.selectExpr("piece.*", "0L AS sequence_id", "0L AS offset")

    first_position, first_sequence, full_bins = (
        f"{_to_sql_map(layout)}[class][{i}]" for i in range(3)
    )
    binned = rank_rows(classified, sort_keys).select(
        "*", *to_named_columns(bin=f"(position - {first_position}) div class")
    )
    remainders = (
        binned.filter(f"bin = {full_bins}")
        .groupBy("class")
        .agg(*to_named_columns(tokens="sum(length)"))
    )
    assignments = _pack_remainders(remainders.collect(), capacity, n_full)
    remainder_sequence = (
        f"{_to_sql_map(assignments)}[class][0]" if assignments else "NULL"
    )
    sequence_id = f"IF(bin < {full_bins}, {first_sequence} + bin, {remainder_sequence})"
    assigned = binned.select("*", *to_named_columns(sequence_id=sequence_id))
    cumulative_length = F.sum("length").over(
        Window.partitionBy("sequence_id").orderBy("position")
    )
    return assigned.withColumn("offset", cumulative_length - col("length")).select(
        "piece.*", "sequence_id", "offset"
    )


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Return the unpadded ``ids`` and chunk start ``offsets`` for each ``sequence_id``."""
    sorted_chunks = to_named_columns(
        pieces="sort_array(collect_list(struct(offset, ids)))"
    )
    concatenated_ids = (
        "aggregate(pieces.ids, X'', (so_far, ids) -> concat(so_far, ids))"
    )
    sequences = packed.groupBy("sequence_id").agg(*sorted_chunks)
    return sequences.select(
        "sequence_id", *to_named_columns(ids=concatenated_ids, offsets="pieces.offset")
    )


def _compute_class_layout(
    counts: Sequence[Row],
) -> tuple[dict[int, tuple[int, ...]], int]:
    """Return the layout of the size classes and the total number of full sequences.

    The layout maps each class to its first position, first sequence id and full sequence count.
    """
    layout, position, sequence_id = {}, 1, 0
    for k, n_chunks in sorted(counts):
        layout[k] = (position, sequence_id, n_chunks // k)
        position = position + n_chunks
        sequence_id = sequence_id + n_chunks // k
    return layout, sequence_id


def _pack_remainders(
    remainders: Sequence[Row], capacity: int, first_sequence: int
) -> dict[int, tuple[int]]:
    """Assign each size class's leftover chunks to a sequence using first-fit decreasing."""
    free_space: list[int] = []
    assignments = {}
    for k, n_tokens in sorted(
        remainders, key=lambda row: (-row["tokens"], row["class"])
    ):
        bin_index = next(
            (i for i, free in enumerate(free_space) if free >= n_tokens),
            len(free_space),
        )
        if bin_index == len(free_space):
            free_space.append(capacity)
        free_space[bin_index] -= n_tokens
        assignments[k] = (first_sequence + bin_index,)
    return assignments


def _to_sql_map(mapping: dict[int, tuple[int, ...]]) -> str:
    entries = (
        f"{k}L, array({', '.join(f'{n}L' for n in values)})"
        for k, values in mapping.items()
    )
    return f"map({', '.join(entries)})"
