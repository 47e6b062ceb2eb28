"""Corpus pipeline tests. The credential and abusive texts are synthetic test data."""

import pyarrow as pa

import corpus_pipeline
from rollcall.session import scratch_table
from tests.helpers import count_rows
from tests.llm.corpus import documents, generate_text


def test_each_stage_processes_previous_stage_output(spark, stored, library_tokenizer):
    clean = {n: generate_text(n, 100) for n in range(120)}
    toxic = {
        n: f"{generate_text(n, 50)} you idiot {generate_text(n + 500, 50)}"
        for n in range(120, 160)
    }
    edge_cases = {
        200: clean[0],
        201: f"{clean[1]} more",
        202: "password=hunter2hunter2 ok",
        203: None,
    }
    texts_by_id = {
        **clean,
        **toxic,
        **edge_cases,
        204: "",
        205: generate_text(205, 30_000),
        None: generate_text(206, 9),
    }
    texts = [*texts_by_id.values(), clean[2]]
    docs_df = documents(spark, texts, [*texts_by_id, 2], n_chars=[0] * len(texts))
    labels = {"doc_id": range(160), "toxic": pa.array([0] * 120 + [1] * 40, pa.int32())}
    data_dir = stored(documents=docs_df, labels=spark.createDataFrame(pa.table(labels)))

    dropped_ids, expected_dtypes = {}, docs_df.dtypes
    *filter_stages, (_, pack_stage) = corpus_pipeline.STAGES
    for name, stage in filter_stages:
        input_df, docs_df = docs_df, scratch_table(stage(spark, docs_df, data_dir))
        dropped_ids[name] = {
            doc_id
            for (doc_id,) in count_rows(input_df, "doc_id")
            - count_rows(docs_df, "doc_id")
        }
        assert docs_df.dtypes == expected_dtypes
    assert dropped_ids == {
        "toxicity": set(toxic),
        "exact_dedup": {2, 200, 204},
        "near_dedup": {201},
        "secret_scan": set(),
    }
    assert count_rows(docs_df.filter("doc_id = 202"), "text", "n_chars") == {
        ("password=[SECRET] ok", 20): 1
    }
    assert set(
        count_rows(pack_stage(spark, docs_df, data_dir), "doc_id", "doc_tokens")
    ) == {
        (row.doc_id, len(library_tokenizer.encode(row.text or "")) + 1)
        for row in docs_df.collect()
    }


def test_empty_corpus_produces_no_sequences(spark, stored):
    labels_df = spark.sql("SELECT 1L AS doc_id, 0 AS toxic LIMIT 0")
    packed_df = corpus_pipeline.run(
        spark, stored(documents=documents(spark, []), labels=labels_df)
    )
    assert packed_df.collect() == [] and packed_df.columns[-2:] == [
        "sequence_id",
        "offset",
    ]
