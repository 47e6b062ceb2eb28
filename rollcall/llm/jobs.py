"""Jobs that apply the operators to a directory of ``documents``, ``labels`` and ``pages`` tables.

These jobs report on a corpus. When an operator's output is as large as the corpus (e.g. token IDs),
they return digests instead, which can be used to compare runs.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from rollcall.functions.literals import to_named_columns
from rollcall.llm.bpe import ID_BYTES, Vocabulary, decode_ids, encode_texts
from rollcall.llm.exact_dedup import NORMALIZED_TEXT, find_exact_duplicates
from rollcall.llm.language import fit_language_model, identify_languages
from rollcall.llm.licenses import scan_licenses
from rollcall.llm.near_dedup import find_near_duplicates
from rollcall.llm.packing import assemble_sequences, split_into_chunks, pack_chunks
from rollcall.llm.quality import score_quality
from rollcall.llm.secrets import find_secrets
from rollcall.llm.texts import configure_arrow_batch_size
from rollcall.llm.toxicity import ToxicityModel, fit_toxicity, score_toxicity
from rollcall.llm.urls import UrlRule, classify_urls
from rollcall.operators.frames import conform_to_schema

SCHEMAS = {
    "documents": "doc_id bigint, text string, lang string, source string, n_chars bigint",
    "labels": "doc_id bigint, quality int, toxic int",
    "pages": "page_id bigint, url string, html string",
}

# Hold out a third of the documents from training for model evaluation.
IS_HELD_OUT = "(crc32(CAST(doc_id AS string)) % 3 <=> 1)"
TOXICITY_THRESHOLD = 0.7

VOCABULARY_FILE = "word_bpe_49k.json"
SEQUENCE_TOKENS = 4096
END_OF_DOCUMENT = 2

URL_RULES = (
    UrlRule("allow", "com", "/"),
    UrlRule("block", "example.com", "/en/"),
    UrlRule("allow", "www.example.com", "/en/"),
    UrlRule("block", "net", "/es/"),
    UrlRule("block", "net", "/fr/"),
)


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Read a table, selecting and casting its declared columns. Missing columns are null.

    Every job calls this first, so it also sets the session's Arrow batch size for text data.
    """
    configure_arrow_batch_size(spark)
    raw_df = spark.read.parquet(f"{data_dir}/{name}.parquet")
    return conform_to_schema(raw_df, StructType.fromDDL(SCHEMAS[name]))


def load_vocabulary(tokenizer_dir: str | None = None) -> Vocabulary:
    """Load the vocabulary from ``tokenizer_dir``, defaulting to ``$TOKENIZER_DIR``."""
    return Vocabulary(
        os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], VOCABULARY_FILE)
    )


def secret_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """List each document's secrets as ``kind:start:end``, with counts and a known-kind digest."""

    def count_spans(kind: str) -> str:
        return f"bigint(size(filter(spans, span -> span.kind = '{kind}')))"

    def format_spans(spans: str) -> str:
        return f"array_join(transform({spans}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    known_spans = format_spans("filter(spans, span -> span.kind != 'novel')")
    return find_secrets(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *to_named_columns(
            n_assign=count_spans("assign"),
            n_access=count_spans("access"),
            n_hex=count_spans("hex"),
        ),
        *to_named_columns(
            base_sha256=f"sha2({known_spans}, 256)",
            spans=format_spans("spans"),
            n_novel=count_spans("novel"),
        ),
    )


def quality_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag documents to keep by quality score, rejecting very short or mostly repetitive ones."""
    fails_heuristics = "(n_words < 50 OR 100 * n_repeat_words > 50 * n_words)"
    return score_quality(read_table(spark, data_dir, "documents")).select(
        *"doc_id n_words word_chars n_symbols n_dup_lines n_repeat_words".split(),
        *to_named_columns(
            base_failed=fails_heuristics,
            kept=f"NOT {fails_heuristics} AND quality >= 0.5",
        ),
        "quality",
    )


def train_toxicity(spark: SparkSession, data_dir: str) -> ToxicityModel:
    """Fit the toxicity model to the labelled documents that are not held out."""
    labels = read_table(spark, data_dir, "labels").filter(f"NOT {IS_HELD_OUT}")
    return fit_toxicity(read_table(spark, data_dir, "documents"), labels)


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's toxicity probability and whether it meets the rejection threshold."""
    docs = read_table(spark, data_dir, "documents")
    return score_toxicity(docs, train_toxicity(spark, data_dir)).select(
        "doc_id",
        *to_named_columns(
            held_out=IS_HELD_OUT,
            score="score",
            predicted=f"int(score >= {TOXICITY_THRESHOLD}D)",
        ),
    )


def license_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's licences, their strictest category and the matched sentence IDs."""
    return scan_licenses(read_table(spark, data_dir, "documents")).select(
        "doc_id",
        *to_named_columns(licenses="array_join(licenses, ',')", category="category"),
        *to_named_columns(sentence_ids="array_join(sentence_ids, ',')"),
    )


def token_digests(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Encode and decode each document; return its token count and digests of both results."""
    vocabulary = load_vocabulary(tokenizer_dir)
    encoded = encode_texts(read_table(spark, data_dir, "documents"), vocabulary)
    return decode_ids(encoded, vocabulary).select(
        "doc_id",
        *to_named_columns(n_tokens=f"octet_length(ids) div {ID_BYTES}"),
        *to_named_columns(
            ids_sha256="sha2(ids, 256)", decoded_sha256="sha2(decoded, 256)"
        ),
    )


def url_verdicts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Allow or block each page using :data:`URL_RULES`, falling back to the host link graph."""
    return classify_urls(read_table(spark, data_dir, "pages"), URL_RULES)


def near_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate group (Jaccard >= 0.75 over five-word shingles)."""
    return find_near_duplicates(read_table(spark, data_dir, "documents"))


def language_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's primary language and its full mixture as ``lang:share`` pairs."""
    docs = read_table(spark, data_dir, "documents")
    model = fit_language_model(docs.filter(f"NOT {IS_HELD_OUT}"))
    shares_expr = (
        "transform(languages, part -> format_string('%s:%.3f', part.lang, part.share))"
    )
    return identify_languages(docs, model).select(
        "doc_id",
        *to_named_columns(held_out=IS_HELD_OUT, lang_pred="lang_pred", score="score"),
        *to_named_columns(languages=f"array_join({shares_expr}, ',')"),
    )


def exact_copies(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's exact-duplicate group and a digest of its text without whitespace."""
    docs = read_table(spark, data_dir, "documents")
    hashed = docs.select(
        "doc_id", "text", *to_named_columns(text_sha256=f"sha2({NORMALIZED_TEXT}, 256)")
    )
    return find_exact_duplicates(hashed, carry=["text_sha256"])


def packing_plan(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Return the position of each document chunk in the training sequences."""
    return plan_sequences(
        read_table(spark, data_dir, "documents"), load_vocabulary(tokenizer_dir)
    )


def training_sequences(
    spark: SparkSession, data_dir: str, tokenizer_dir: str | None = None
) -> DataFrame:
    """Build the sequences described by :func:`packing_plan`, as packed token IDs."""
    encoded = encode_texts(
        read_table(spark, data_dir, "documents"), load_vocabulary(tokenizer_dir)
    )
    chunks = split_into_chunks(encoded, SEQUENCE_TOKENS, END_OF_DOCUMENT)
    return assemble_sequences(pack_chunks(chunks, SEQUENCE_TOKENS))


def plan_sequences(docs: DataFrame, vocabulary: Vocabulary) -> DataFrame:
    """Pack ``docs`` into sequences, replacing each chunk's token IDs with a checksum."""
    chunks = split_into_chunks(
        encode_texts(docs, vocabulary), SEQUENCE_TOKENS, END_OF_DOCUMENT
    )
    checksummed = chunks.selectExpr(
        "doc_id", "start", "length", "crc32(ids) AS ids_crc32", "doc_tokens"
    )
    return pack_chunks(checksummed, SEQUENCE_TOKENS)
