import hashlib
import os

import numpy as np
import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st

from rollcall.llm import jobs
from rollcall.llm.bpe import TextEncoder, Vocabulary, decode_ids, encode_texts
from tests.helpers import count_rows
from tests.llm.corpus import documents, generate_text

EDGE_CASE_STRINGS = [
    *(
        "<|endoftext|>",
        "<|startoftext|>",
        "<|ENDOFTEXT|>",
        "</w>",
        "'S",
        "'ll",
        "e\u0301",
        "ΟΔΟΣ",
    ),
    *("İ", "ẞ", "½", "²", "12", "😀", "한", "하"),
    *("\x1c", "\x85", "\xa0", "\xad", " ", "\0"),
    *(" ", "\n", "a", "aa", "!", "!!", "ha", "the", "ing", "."),
]


@pytest.fixture(scope="module")
def encoder(vocabulary):
    return TextEncoder(vocabulary)


def encode_to_bytes(tokenizer, text):
    return np.array(
        tokenizer.encode(text, add_special_tokens=False).ids, "<u4"
    ).tobytes()


def assert_encodings_match(encoder, tokenizer, texts):
    assert encoder.encode(pa.array(texts)).to_pylist() == [
        encode_to_bytes(tokenizer, t) for t in texts
    ]


@settings(max_examples=300, deadline=None, database=None)
@given(
    st.lists(
        st.lists(st.sampled_from(EDGE_CASE_STRINGS) | st.text(max_size=3)).map("".join),
        min_size=1,
    )
)
def test_encoding_matches_library_for_arbitrary_text(encoder, library_tokenizer, texts):
    assert_encodings_match(encoder, library_tokenizer, texts)


def test_encoding_matches_library_for_latin_and_repeated_characters(
    encoder, library_tokenizer
):
    characters = [
        f"{chr(code)} a{chr(code)}b {chr(code) * 2}!" for code in range(0x300)
    ]
    runs = [unit * n for unit in ("a", "!", "ha", "o", "-", "😂") for n in range(1, 40)]
    assert_encodings_match(encoder, library_tokenizer, characters + runs)


def test_encoding_matches_library_for_shared_prefixes(
    encoder, library_tokenizer, vocabulary
):
    words = [
        token.removesuffix("</w>")
        for token in vocabulary.model["vocab"]
        if token.isascii()
    ]
    assert_encodings_match(encoder, library_tokenizer, [" ".join(words)])


def test_token_digests_match_library(spark, stored, library_tokenizer):
    texts = [
        None,
        "",
        " ",
        "".join(EDGE_CASE_STRINGS),
        generate_text(1, 50_000),
        "ab" * 20_000,
    ]
    rows = jobs.token_digests(
        spark, stored(documents=documents(spark, texts))
    ).collect()
    assert len(rows) == len(texts)
    for row in rows:
        ids = encode_to_bytes(library_tokenizer, texts[row.doc_id] or "")
        decoded = library_tokenizer.decode(
            np.frombuffer(ids, "<u4"), skip_special_tokens=False
        )
        digests = (
            hashlib.sha256(value).hexdigest() for value in (ids, decoded.encode())
        )
        assert row[1:] == (len(ids) // 4, *digests)


def test_readable_decoding_returns_normalised_text(spark, vocabulary):
    docs_df = documents(spark, ["Größe  ÜBER\n😀"] * 2 + [None], [1, 1, None])
    decoded_df = decode_ids(
        encode_texts(docs_df, vocabulary), vocabulary, readable=True
    )
    assert count_rows(decoded_df, "doc_id", "decoded") == {
        (1, "größe über 😀"): 2,
        (None, ""): 1,
    }


def test_handles_null_token_ids_and_empty_input(spark, vocabulary):
    assert (
        decode_ids(spark.sql("SELECT binary(NULL) AS ids"), vocabulary).first().decoded
        == ""
    )
    assert (
        decode_ids(encode_texts(documents(spark, []), vocabulary), vocabulary).collect()
        == []
    )


def test_rejects_unsupported_vocabulary():
    with pytest.raises(ValueError, match="word ends"):
        Vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
