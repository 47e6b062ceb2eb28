import pyarrow as pa

from rollcall.llm.texts import Words, configure_arrow_batch_size, iter_slices


def test_slices_preserve_text_boundaries_and_order():
    texts = ["", "a" * 4_500_000, "b", *["c" * 500_000] * 9]
    slices = [text_slice.to_pylist() for text_slice in iter_slices(pa.array(texts))]
    assert sum(slices, []) == texts and list(map(len, slices)) == [2, 5, 4, 1]


def test_splits_words_on_ascii_whitespace():
    words = Words.of(pa.array([" a\x0bb\xa0c ", "", "\n", "a"]))
    decoded = [
        words.distinct.take(codes).to_pylist() for codes in words.by_text(words.codes)
    ]
    assert decoded == [["a", "b\xa0c"], [], [], ["a"]]


def test_arrow_batches_stay_under_five_megabytes(spark):
    def get_batch_sizes(batches):
        return (pa.record_batch({"n_bytes": [batch.nbytes]}) for batch in batches)

    configure_arrow_batch_size(spark)
    texts_df = spark.range(0, 200, 1, 1).selectExpr("repeat('x', 100000)")
    assert (
        max(texts_df.mapInArrow(get_batch_sizes, "n_bytes bigint").collect()).n_bytes
        < 5_000_000
    )
