import zlib
from collections import Counter, defaultdict
from itertools import accumulate
from random import Random

import numpy as np
import pyarrow as pa
from pyspark.sql.functions import lit

from rollcall.llm import jobs
from rollcall.llm.packing import assemble_sequences, split_into_chunks, pack_chunks
from tests.helpers import count_rows, read_rows
from tests.llm.corpus import documents


def make_encoded_df(spark, lengths, doc_ids=None):
    token_bytes = [
        None if n is None else np.arange(10, 10 + n, dtype="<u4").tobytes()
        for n in lengths
    ]
    doc_ids = pa.array(range(len(lengths)) if doc_ids is None else doc_ids, pa.int64())
    return spark.createDataFrame(
        pa.table({"doc_id": doc_ids, "ids": pa.array(token_bytes, pa.binary())})
    )


def get_contiguous_lengths(chunks, group_col, offset_col):
    """Return the chunk lengths for each group, asserting that chunks are contiguous from offset 0."""
    groups = defaultdict(list)
    for chunk in sorted(chunks, key=lambda chunk: chunk[offset_col]):
        assert chunk[offset_col] == sum(groups[chunk[group_col]]) and chunk.length > 0
        groups[chunk[group_col]].append(chunk.length)
    return groups


def test_packing_preserves_all_tokens_with_minimal_padding(
    spark, sample_dir, library_tokenizer
):
    rows = read_rows(sample_dir, "documents")
    encodings = library_tokenizer.encode_batch(
        [r["text"] for r in rows], add_special_tokens=False
    )
    tokens_by_doc = {
        row["doc_id"]: np.array([*e.ids, 2], "<u4") for row, e in zip(rows, encodings)
    }
    chunks = jobs.packing_plan(spark, sample_dir).collect()
    for chunk in chunks:
        tokens = tokens_by_doc[chunk.doc_id]
        assert chunk.ids_crc32 == zlib.crc32(
            tokens[chunk.start : chunk.start + chunk.length]
        )
        assert chunk.doc_tokens == len(tokens)
    token_counts = {
        doc_id: sum(lengths)
        for doc_id, lengths in get_contiguous_lengths(chunks, "doc_id", "start").items()
    }
    assert token_counts == {
        doc_id: len(tokens) for doc_id, tokens in tokens_by_doc.items()
    }
    sequence_lengths = list(
        map(sum, get_contiguous_lengths(chunks, "sequence_id", "offset").values())
    )
    assert max(sequence_lengths) <= 4096 and sum(sequence_lengths) > 0.98 * 4096 * len(
        sequence_lengths
    )


def test_packs_fixed_chunk_count_per_size_class_under_skew(spark, as_if_large):
    rng = Random(1)
    lengths = (
        [rng.randrange(700) for _ in range(2000)]
        + [50] * 1500
        + [255, 256, 511, 90_000]
    )
    chunks_df = split_into_chunks(make_encoded_df(spark, lengths), 256, 2, min_tail=4)
    chunks = pack_chunks(chunks_df, 256).collect()
    lengths_by_doc = get_contiguous_lengths(chunks, "doc_id", "start")
    assert [
        sum(lengths_by_doc[doc_id]) - 1 for doc_id in range(len(lengths_by_doc))
    ] == lengths
    sequences = get_contiguous_lengths(chunks, "sequence_id", "offset")
    assert sorted(sequences) == list(range(len(sequences)))
    assert max(map(sum, sequences.values())) <= 256
    mixed_sequences = [
        sizes
        for sizes in sequences.values()
        if {256 // n for n in sizes} != {len(sizes)}
    ]
    remainder_counts = Counter(256 // n for sizes in mixed_sequences for n in sizes)
    assert all(count < size_class for size_class, count in remainder_counts.items())


def test_full_slack_splits_only_oversized_documents(spark):
    chunks_df = split_into_chunks(make_encoded_df(spark, [139, 299]), 256, 2, slack=1)
    assert set(count_rows(chunks_df, "doc_id", "start", "length")) == {
        (0, 0, 140),
        (1, 0, 256),
        (1, 256, 44),
    }


def test_assembles_sequences_with_nulls_duplicates_and_conflicting_columns(spark):
    chunks_df = split_into_chunks(
        make_encoded_df(spark, [None, 0, 2, 2], [None, 1, 2, 2]), 16, end_id=2
    )
    conflicting_columns = dict.fromkeys(
        ["class", "position", "piece", "serial", "bin", "offset"], lit("x")
    )
    packed_df = pack_chunks(chunks_df.withColumns(conflicting_columns), 16)
    assert count_rows(packed_df, "class", "position") == {("x", "x"): 4}
    (sequence,) = assemble_sequences(packed_df).collect()
    assert np.frombuffer(sequence.ids, "<u4").tolist() == [10, 11, 2, 10, 11, 2, 2, 2]
    assert sequence.offsets == list(accumulate([0, 3, 3, 1]))


def test_handles_null_text_and_empty_input(spark, vocabulary):
    plan_df = jobs.plan_sequences(documents(spark, [None, ""]), vocabulary)
    assert count_rows(plan_df, "length", "doc_tokens", "sequence_id") == {(1, 1, 0): 2}
    assert (
        jobs.plan_sequences(documents(spark, []), vocabulary).dtypes == plan_df.dtypes
    )
