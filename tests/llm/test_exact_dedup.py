from collections import Counter

import duckdb

from rollcall.llm import exact_dedup, jobs
from rollcall.llm.exact_dedup import drop_exact_duplicates, find_exact_duplicates
from rollcall.llm.jobs_sql import EXACT_COPIES
from tests.helpers import count_rows
from tests.llm.corpus import documents, generate_text

LONG_TEXT = generate_text(1, 50_000)

# Input id and text, followed by the expected canonical id, group size and whether the row is kept.
ROWS = [
    (1, "ab c", 3, 3, False),
    (3, "a\tb\r\nc", 3, 3, True),
    (4, "a b  c", 3, 3, False),
    (5, "ab\xa0c", 5, 1, True),
    (6, "ABC", 6, 1, True),
    (7, None, 9, 3, False),
    (8, "", 9, 3, False),
    (9, "\x0b", 9, 3, True),
    (10, LONG_TEXT + "x", 10, 1, True),
    (11, LONG_TEXT + "y", 11, 2, True),
    (None, LONG_TEXT + "y", 11, 2, False),
    (12, "twice", 12, 2, True),
    (12, "twice", 12, 2, False),
    (12, "other", 12, 1, True),
    (None, "nameless", None, 1, True),
]


def test_sample_matches_reference_sql(spark, sample_dir):
    with duckdb.connect() as connection:
        connection.execute(
            f"CREATE VIEW documents AS FROM '{sample_dir}/documents.parquet'"
        )
        expected = Counter(connection.sql(EXACT_COPIES).fetchall())
    assert count_rows(jobs.exact_copies(spark, sample_dir)) == expected


def test_deduplicates_edge_cases_and_skewed_group(spark, as_if_large):
    rows = ROWS + [(100 + n, "flood", 100, 40, n == 0) for n in range(40)]
    docs_df = documents(spark, [row[1] for row in rows], [row[0] for row in rows])
    assert count_rows(find_exact_duplicates(docs_df)) == Counter(
        (row[0], *row[2:]) for row in rows
    )
    deduped_df = drop_exact_duplicates(docs_df)
    assert deduped_df.dtypes == docs_df.dtypes
    assert count_rows(deduped_df, "doc_id", "text") == Counter(
        row[:2] for row in rows if row[-1]
    )


def test_only_texts_with_same_length_and_prefix_are_fully_hashed(spark):
    docs_df = documents(spark, ["abcdx", "ab cdy", "zbcdx", "abcdxx"]).select(
        "doc_id", "text"
    )
    marked_df = exact_dedup.mark_duplicate_candidates(docs_df, prefix_chars=4)
    assert set(count_rows(marked_df.filter("survives"), "doc_id")) == {(0,), (1,)}


def test_handles_empty_input(spark):
    empty_df = documents(spark, [])
    assert (
        find_exact_duplicates(empty_df).collect()
        == drop_exact_duplicates(empty_df).collect()
        == []
    )
