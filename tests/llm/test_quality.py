from collections import Counter
from random import Random

import pyarrow as pa
import pytest

from rollcall.llm import jobs
from rollcall.llm.quality import fit_label_model, score_quality
from tests.helpers import count_rows
from tests.llm.corpus import documents, generate_text, split_words


def measures(text):
    words = split_words(text)
    lines = [line for line in (text or "").split("\n") if split_words(line)]
    trigrams = list(zip(words, words[1:], words[2:]))
    trigram_counts = Counter(trigrams)
    n_repeated = len(
        {
            start + n
            for start, trigram in enumerate(trigrams)
            if trigram_counts[trigram] > 1
            for n in range(3)
        }
    )
    n_symbols = sum(character in "#*$%&|<>" for character in text or "")
    base_failed = len(words) < 50 or 2 * n_repeated > len(words)
    return (
        len(words),
        len("".join(words)),
        n_symbols,
        len(lines) - len(set(lines)),
        n_repeated,
        base_failed,
    )


def test_quality_metrics_match_brute_force(spark, stored):
    rng, fragments = Random(1), [*"ab  \n\x0b\xa0😀#|", "ab", "\r\n"]
    texts = ["".join(rng.choices(fragments, k=rng.randrange(80))) for _ in range(300)]
    texts += [
        None,
        "",
        " \n",
        "a a",
        "a a a",
        "a a a a",
        generate_text(1, 60_000),
        "x y " * 60_000,
    ]
    verdicts = jobs.quality_verdicts(
        spark, stored(documents=documents(spark, texts))
    ).collect()
    assert {row.doc_id: row[1:7] for row in verdicts} == dict(
        enumerate(map(measures, texts))
    )
    assert not any(row.kept and row.base_failed for row in verdicts)


def test_label_model_recovers_accuracies_without_labels(spark):
    rng = Random(2)
    positive_accuracies = [0.97, 0.9, 0.8, 0.95, 0.5]
    negative_accuracies = [0.9, 0.6, 0.8, 0.4, 0.5]

    def simulate_votes(true_label):
        accuracies = positive_accuracies if true_label == 1 else negative_accuracies
        votes = [
            true_label if rng.random() < accuracy else -true_label
            for accuracy in accuracies
        ]
        return [vote if rng.random() < 0.8 else 0 for vote in votes]

    vote_matrix = [
        simulate_votes(1 if rng.random() < 0.7 else -1) for _ in range(20_000)
    ]
    model = fit_label_model(spark.createDataFrame(pa.table({"votes": vote_matrix})), 5)
    assert model.parameters == pytest.approx(
        [0.7, *positive_accuracies, *negative_accuracies], abs=0.04
    )


def test_verdicts_match_held_out_labels(spark, sample_dir):
    verdicts_df = (
        jobs.quality_verdicts(spark, sample_dir)
        .filter("NOT base_failed")
        .drop("quality")
    )
    labels_df = jobs.read_table(spark, sample_dir, "labels")
    confusion = count_rows(verdicts_df.join(labels_df, "doc_id"), "quality", "kept")
    assert (
        confusion[1, False] <= 0.01 * confusion[1, True]
        and confusion[0, True] <= 0.05 * confusion[0, False]
    )


def test_single_failed_rule_does_not_reject_document(spark):
    high_quality = [generate_text(seed, 120) for seed in range(60)]
    with_repeated_lines = [
        f"{generate_text(seed, 120)}\nla\nla\nla" for seed in range(60, 72)
    ]
    low_quality = [
        generate_text(seed, 60).upper().replace(" ", "#!! ") for seed in range(12)
    ]
    docs_df = documents(spark, high_quality + with_repeated_lines + low_quality)
    scored_rows = score_quality(docs_df).orderBy("doc_id").collect()
    assert all(-1 in row.votes for row in scored_rows[60:])
    assert [row.quality > 0.5 for row in scored_rows] == [True] * 72 + [False] * 12


def test_handles_null_ids_duplicates_and_empty_input(spark):
    scored_df = score_quality(documents(spark, [None, None, ""], [None, None, 1]))
    assert count_rows(scored_df, "doc_id", "quality") == {(None, 0.0): 2, (1, 0.0): 1}
    assert score_quality(documents(spark, [])).collect() == []
