"""Helpers for building small test corpora. All text in these tests is synthetic."""

import re
from random import Random

import pyarrow as pa
from pyspark.sql.functions import lit

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """
    doc row_key survives claim full_hash suspect own label fingerprint features probability score
    raw_score prediction masked spans words lines rest ids votes quality result sketch set host path
    rule sequence_id offset _word _bits _hash kept
    """.split()


def documents(spark, texts, ids=None, **columns):
    """Build a documents DataFrame, adding dummy columns to expose column name collisions."""
    ids = range(len(texts)) if ids is None else ids
    data = {
        "doc_id": pa.array(ids, pa.int64()),
        "text": pa.array(texts, pa.string()),
        **columns,
    }
    df = spark.createDataFrame(pa.table(data)).coalesce(3)
    return df.withColumns(
        {name: lit("extra") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def generate_text(
    seed, n_words, syllables="ba de fi go ku la me ni po ru sa te vi wo zu"
):
    rng, syllables = Random(seed), syllables.split()
    words = (rng.choices(syllables, k=rng.randint(2, 3)) for _ in range(n_words))
    return " ".join(map("".join, words))


def split_words(text):
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")
