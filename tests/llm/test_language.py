import pyarrow as pa
import pytest

from rollcall.llm import jobs
from rollcall.llm.language import fit_language_model, identify_languages
from tests.helpers import count_rows
from tests.llm.corpus import documents, generate_text

SYLLABLES = {
    "aa": "ka ki ku ta ti tu na",
    "bb": "sch ung ei ver lich ta",
    "cc": "по ст ре на ли",
}


def text(seed, **words):
    return " ".join(
        generate_text(seed, n, SYLLABLES[lang]) for lang, n in words.items()
    )


@pytest.fixture(scope="module")
def training(spark):
    langs = [*SYLLABLES] * 5
    texts = [text(seed, **{lang: 200}) for seed, lang in enumerate(langs)]
    return documents(
        spark, [*texts, text(1, aa=99), None, "12"], lang=[*langs, None, "aa", "dd"]
    )


@pytest.fixture(scope="module")
def model(training):
    return fit_language_model(training)


def test_detects_languages_and_their_proportions(spark, model):
    mixtures = [{"aa": 2}, {"bb": 70, "aa": 30}, {"cc": 50, "aa": 30, "bb": 20}]
    mixtures.append({"aa": 20_000, "bb": 80_000})
    predictions_df = identify_languages(
        documents(spark, [text(9, **m) for m in mixtures]), model
    )
    assert model.languages == tuple(SYLLABLES)
    for row, mixture in zip(
        predictions_df.orderBy("doc_id").collect(), mixtures, strict=True
    ):
        shares = {lang: n / sum(mixture.values()) for lang, n in mixture.items()}
        assert dict(row.languages) == pytest.approx(shares, abs=0.04)
        assert row.score == pytest.approx(shares[row.lang_pred], abs=0.04)
        assert row.lang_pred == max(shares, key=shares.get)


def test_single_foreign_word_does_not_add_a_language(model):
    (result,) = model.identify(pa.array([text(3, aa=2000, bb=1)])).to_pylist()
    assert result["languages"] == [{"lang": "aa", "share": 1.0}]


def test_handles_non_alphabetic_text_duplicate_rows_and_empty_input(spark, model):
    docs_df = documents(spark, [None, "", "12 ?! 😀", "12 ?! 😀"], [None, None, 1, 1])
    actual = count_rows(
        identify_languages(docs_df, model), "doc_id", "lang_pred", "score"
    )
    assert actual == {(None, "und", 0.0): 2, (1, "und", 0.0): 2}
    assert identify_languages(documents(spark, []), model).collect() == []


def test_breaks_ties_alphabetically(spark):
    tied_model = fit_language_model(documents(spark, ["same"] * 2, lang=["zz", "yy"]))
    (result,) = tied_model.identify(pa.array(["same"])).to_pylist()
    assert (result["lang_pred"], result["score"]) == ("yy", 0.5)


def test_fit_accepts_empty_input_and_rejects_too_many_languages(training):
    empty_model = fit_language_model(training.limit(0))
    assert empty_model.identify(pa.array(["word"]))[0]["lang_pred"].as_py() == "und"
    with pytest.raises(ValueError, match="more than 2"):
        fit_language_model(training, max_languages=2)


def test_held_out_accuracy(spark, sample_dir):
    held_out_df = jobs.language_predictions(spark, sample_dir).filter("held_out")
    labelled_df = held_out_df.join(
        jobs.read_table(spark, sample_dir, "documents"), "doc_id"
    )
    assert labelled_df.selectExpr("avg(double(lang = lang_pred))").first()[0] > 0.98
