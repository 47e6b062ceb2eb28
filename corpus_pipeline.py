"""From raw documents to packed training sequences.

Each stage reads the full output of the previous stage and writes its result to Parquet, so it
survives executor loss and the end of the session. All stages but the last preserve their input
columns.

Every stage handles nulls in any column, empty and very long texts, extra columns and empty input.
Null and blank texts count as duplicates of each other, as do repeated rows, so one row per group
is kept. A null text stays null and is packed as an empty document.
"""

from __future__ import annotations

import argparse
import logging

from pyspark.sql import DataFrame, SparkSession

from rollcall.llm import jobs
from rollcall.llm.exact_dedup import drop_exact_duplicates
from rollcall.llm.near_dedup import drop_near_duplicates
from rollcall.llm.secrets import redact_secrets
from rollcall.llm.stages import run_stages
from rollcall.llm.toxicity import drop_toxic
from rollcall.session import build_session, new_scratch_path


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop toxic documents using a classifier trained on the labelled documents in ``sf_dir``."""
    return drop_toxic(docs, jobs.train_toxicity(spark, sf_dir), jobs.TOXICITY_THRESHOLD)


def remove_exact_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Deduplicate texts that differ only in whitespace, keeping the longest, then the lowest id."""
    return drop_exact_duplicates(docs)


def remove_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep the document with the lowest id in each cluster of near-duplicates."""
    return drop_near_duplicates(docs)


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact secrets and update ``n_chars``, without dropping any documents."""
    return redact_secrets(docs, length_column="n_chars")


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Return one row per document segment, with its position in a training sequence."""
    return jobs.plan_sequences(docs, jobs.load_vocabulary())


STAGES = [
    ("toxicity", remove_toxic),
    ("exact_dedup", remove_exact_copies),
    ("near_dedup", remove_near_copies),
    ("secret_scan", mask_secrets),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str, output_dir: str | None = None) -> DataFrame:
    """Run all stages on the ``documents`` table in ``sf_dir`` and return the final output.

    Each stage is checkpointed to ``output_dir``, which defaults to a new shared scratch directory.
    An interrupted run resumes from there after its last completed stage.
    """
    docs = jobs.read_table(spark, sf_dir, "documents")
    return run_stages(
        STAGES, docs, sf_dir, output_dir or new_scratch_path(spark, "corpus")
    )


if __name__ == "__main__":
    parser = argparse.ArgumentParser(description=__doc__.splitlines()[0])
    parser.add_argument("--data", required=True, help="folder of the input tables")
    parser.add_argument(
        "--output", required=True, help="a new folder, or that of a stopped run"
    )
    options = parser.parse_args()
    logging.basicConfig(format="%(asctime)s %(message)s")
    logging.getLogger("rollcall").setLevel(logging.INFO)
    run(build_session(), options.data, options.output)
