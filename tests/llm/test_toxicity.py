"""Toxicity classifier tests. The abusive phrases are synthetic test data."""

import numpy as np
import pyarrow as pa
import pytest

from rollcall.llm import jobs
from rollcall.llm.toxicity import drop_toxic, fit_toxicity, score_toxicity
from rollcall.llm.toxicity_features import FEATURES, N_FOLDS, Lexicon
from tests.helpers import count_rows
from tests.llm.corpus import documents, generate_text


def labels(spark, doc_ids, toxic_flags):
    columns = {
        "doc_id": pa.array(doc_ids, pa.int64()),
        "toxic": pa.array(toxic_flags, pa.int32()),
    }
    return spark.createDataFrame(pa.table(columns))


def features(*texts):
    rows = Lexicon(pa.array([], pa.string()), np.zeros((N_FOLDS + 1, 0))).features(
        pa.array(texts)
    )
    return [dict(zip(FEATURES, row)) for row in rows]


@pytest.fixture(scope="module")
def model(spark):
    """Fit a model on clean texts and texts with an invented slur, including 30 near-duplicates."""
    clean = [generate_text(seed, 40) for seed in range(200)]
    toxic = [
        f"{generate_text(seed, 20)} grobnak {generate_text(-seed - 999, 20)}"
        for seed in range(200, 260)
    ]
    near_duplicates = [
        f"{generate_text(seed, 9)} one innocent bystander met a grobnak"
        for seed in range(30)
    ]
    labels_df = labels(spark, range(290), [0] * 200 + [1] * 90)
    return fit_toxicity(
        documents(spark, clean + toxic + near_duplicates), labels_df, n_trees=3
    )


def test_features_capture_targeted_insults_capitals_and_obfuscation():
    near, far, insult_only, obfuscated, empty = features(
        "YOU idiot!",
        "you are not at all an idiot",
        "idiot",
        "what an 1d10t and m.o.r.o.n",
        "",
    )
    assert (near["insult_near_you"], far["insult_near_you"]) == (1, 1 / 6)
    assert insult_only["insult_near_you"] == 0
    assert (
        near["capitals_rate"]
        == near["punctuation_rate"]
        == near["insult_density"]
        == 0.5
    )
    assert (obfuscated["insult_hits"], obfuscated["obfuscation_rate"]) == (2, 0.4)
    assert set(empty.values()) == {0}


def test_near_duplicates_do_not_add_benign_words_to_lexicon(model):
    terms = model.lexicon.value.terms.to_pylist()
    assert "grobnak" in terms and not {"innocent", "bystander"} & set(terms)


def test_scores_and_filters_edge_case_rows(spark, model):
    text_with_toxic_suffix = f"{generate_text(1, 100_000)} GROBNAK!"
    texts = [
        None,
        "",
        generate_text(900, 30),
        generate_text(900, 30),
        text_with_toxic_suffix,
        "a gr0bnak",
    ]
    docs_df = documents(spark, texts, [None, 1, 2, 2, 3, 4])
    scores = score_toxicity(docs_df, model).collect()
    assert [row.score >= 0.7 for row in scores] == [False] * 4 + [True] * 2
    assert all(0 <= row.score <= 1 for row in scores)
    assert count_rows(drop_toxic(docs_df, model, 0.7)) == count_rows(
        docs_df.filter("nvl(doc_id, 0) < 3")
    )
    assert score_toxicity(documents(spark, []), model).collect() == []


@pytest.mark.parametrize(
    ("ids", "verdicts", "score"),
    [([], [], 0.0), ([0, 1, None], [0, None, 1], 0.0), ([0, 0, 9], [0, 1, 0], 1.0)],
)
def test_single_class_labels_produce_constant_score(spark, ids, verdicts, score):
    docs_df = documents(spark, ["one", None])
    scored_df = score_toxicity(
        docs_df, fit_toxicity(docs_df, labels(spark, ids, verdicts))
    )
    assert count_rows(scored_df, "score") == {(score,): 2}


def test_fits_with_one_example_per_class(spark):
    docs_df = documents(spark, ["you idiot", None])
    model = fit_toxicity(docs_df, labels(spark, [0, 1], [1, 0]), n_trees=2)
    assert all(0 <= row.score <= 1 for row in score_toxicity(docs_df, model).collect())


def test_held_out_precision_and_recall(spark, sample_dir):
    held_out_df = jobs.toxicity_scores(spark, sample_dir).filter("held_out")
    labels_df = jobs.read_table(spark, sample_dir, "labels")
    confusion = count_rows(held_out_df.join(labels_df, "doc_id"), "toxic", "predicted")
    assert (
        confusion[1, 1] >= 4 * confusion[1, 0]
        and confusion[1, 1] >= 9 * confusion[0, 1]
        and confusion[1, 1] > 0
    )
