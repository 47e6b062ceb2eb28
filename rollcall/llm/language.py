"""Language identification for multilingual documents using a mixture model.

Based on Lui, Lau and Baldwin, "Automatic detection and language identification of multilingual
documents", TACL 2014. Each word is assumed to come from one language, with a likelihood given by
its byte n-grams. Expectation-maximisation (EM) estimates a document's mixture weights for a set of
languages. A language is added only if it improves the log-likelihood by more than a penalty.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from rollcall.functions.literals import to_named_columns
from rollcall.llm.texts import (
    TEXT,
    BroadcastModel,
    Words,
    mix64,
    apply_to_text,
    iter_slices,
    to_list,
)

UNDETERMINED = "und"

_MAX_NGRAM_LENGTH = 4
_BUCKETS = 1 << 17
# Probability mass that each language spreads uniformly over all n-grams. Unlike additive smoothing,
# this does not favour languages with little training data.
_UNSEEN_SHARE = 0.01
# Names and loanwords occur in any language, so no single word should rule a language out.
_LOANWORD_ODDS = 1e-4
_MAX_STEPS = 100
_MIN_GAIN = 0.05

_RESULT_SCHEMA = "lang_pred string, score double, languages array<struct<lang: string, share: double>>"
_ARROW_RESULT_TYPE = pa.struct(
    {
        "lang_pred": pa.string(),
        "score": pa.float64(),
        "languages": pa.list_(pa.struct({"lang": pa.string(), "share": pa.float64()})),
    }
)


@dataclass(frozen=True)
class LanguageModel:
    """Per-language log-probabilities of hashed n-grams, using half a megabyte per language.

    Each additional language must improve a document's log-likelihood by ``penalty`` times the log
    of its word count, plus ``penalty_per_word`` for each word.
    """

    languages: tuple[str, ...]
    log_probabilities: np.ndarray
    penalty: float = 1.0
    penalty_per_word: float = 0.02

    def identify(self, texts: pa.Array) -> pa.Array:
        words = Words.of(texts).bare()
        word_scores = self._log_likelihoods(words.distinct)
        letter_mask = pc.match_substring_regex(texts, r"\pL").to_pylist()
        results = [
            (
                self._infer(word_scores, codes)
                if has_letter and self.languages
                else (UNDETERMINED, 0.0, [])
            )
            for has_letter, codes in zip(letter_mask, words.by_text(words.codes))
        ]
        return pa.array(results, _ARROW_RESULT_TYPE)

    def _log_likelihoods(self, words: pa.Array) -> np.ndarray:
        """Return log-likelihoods by word and language, relative to each word's best language."""
        totals = np.zeros((len(self.languages), len(words)))
        for word_indices, buckets in _ngrams(words):
            for total, log_probs in zip(totals, self.log_probabilities):
                total += np.bincount(word_indices, log_probs[buckets], len(words))
        # N-grams of different lengths cover the same bytes, so average over the lengths.
        scores = (totals - totals.max(axis=0, initial=-np.inf)) / _MAX_NGRAM_LENGTH
        return np.maximum(scores, np.log(_LOANWORD_ODDS)).T.copy()

    def _infer(
        self, word_scores: np.ndarray, codes: np.ndarray
    ) -> tuple[str, float, list[tuple]]:
        """Start from the best language and greedily add others while the gain exceeds the penalty.

        Distinct words are weighted by their counts, so memory scales with a text's vocabulary
        rather than its length.
        """
        distinct, counts = np.unique(codes, return_counts=True)
        scores, counts = word_scores[distinct], counts.astype(float)
        n_words = len(codes)
        monolingual_scores = counts @ scores
        likelihoods = np.exp(scores)
        penalty = self.penalty * np.log1p(n_words) + self.penalty_per_word * n_words
        selected, weights, log_likelihood = (
            [int(monolingual_scores.argmax())],
            np.ones(1),
            monolingual_scores.max(),
        )
        while True:
            # Bound each language's gain by assigning it only the words that it fits better.
            current_scores = np.log(likelihoods[:, selected] @ weights)
            max_gain = counts @ np.maximum(scores - current_scores[:, None], 0)
            candidates = [
                lang
                for lang in np.flatnonzero(max_gain > penalty)
                if lang not in selected
            ]
            fits = {
                lang: _fit_mixture_weights(likelihoods[:, [*selected, lang]], counts)
                for lang in candidates
            }
            best = max(fits, key=lambda lang: fits[lang][1], default=None)
            if best is None or fits[best][1] - log_likelihood <= penalty:
                break
            selected, (weights, log_likelihood) = [*selected, best], fits[best]
        ranked = sorted(
            zip(selected, weights.tolist()), key=lambda pair: (-pair[1], pair[0])
        )
        unselected_odds = np.exp(
            np.delete(monolingual_scores, selected) - log_likelihood
        ).sum()
        mixture = [(self.languages[lang], weight) for lang, weight in ranked]
        return mixture[0][0], min(1.0, mixture[0][1] / (1 + unselected_odds)), mixture


def fit_language_model(docs: DataFrame, max_languages: int = 256) -> LanguageModel:
    """Fit a model from n-gram counts over the full text of documents with a non-null ``lang``.

    Each task pre-aggregates its counts, so a dominant language causes no skew. ``max_languages``
    bounds the model size; exceeding it raises ``ValueError``. Languages with no words are omitted.
    """
    labelled = docs.filter("lang IS NOT NULL").select(
        "lang", *to_named_columns(text=TEXT)
    )
    language_rows = labelled.select("lang").distinct().take(max_languages + 1)
    languages = sorted(row.lang for row in language_rows)
    if len(languages) > max_languages:
        raise ValueError(f"The documents have more than {max_languages} languages.")

    def count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = np.zeros((len(languages), _BUCKETS))
        for batch in batches:
            for lang in batch["lang"].unique().to_pylist():
                for texts in iter_slices(
                    batch["text"].filter(pc.equal(batch["lang"], lang))
                ):
                    words = Words.of(texts).bare()
                    word_counts = np.bincount(
                        words.codes, minlength=len(words.distinct)
                    )
                    for word_indices, buckets in _ngrams(words.distinct):
                        bucket_counts = np.bincount(
                            buckets, word_counts[word_indices], _BUCKETS
                        )
                        counts[languages.index(lang)] += bucket_counts
        cells = np.flatnonzero(counts)
        yield pa.record_batch({"cell": cells, "uses": counts.ravel()[cells]})

    partial_counts = labelled.mapInArrow(count_ngrams, "cell bigint, uses double")
    totals = partial_counts.groupBy("cell").agg(F.sum("uses").alias("uses")).toArrow()
    counts = np.zeros((len(languages), _BUCKETS))
    counts.ravel()[totals["cell"].to_numpy()] = totals["uses"].to_numpy()
    has_counts = counts.any(axis=1)
    probabilities = counts[has_counts] / counts[has_counts].sum(axis=1, keepdims=True)
    smoothed = (1 - _UNSEEN_SHARE) * probabilities + _UNSEEN_SHARE / _BUCKETS
    trained_languages = tuple(
        lang for lang, has_words in zip(languages, has_counts) if has_words
    )
    return LanguageModel(trained_languages, np.log(smoothed).astype(np.float32))


def identify_languages(docs: DataFrame, model: LanguageModel) -> DataFrame:
    """Return ``doc_id``, ``lang_pred``, ``score`` and the ``languages`` mixture for each row.

    The score is the primary language's share, reduced if an unselected language fits almost as
    well. Ties go to the first language in sorted order. Texts that are null or contain no letters
    get ``und`` with score 0, as do all texts if the model has no languages. Texts are never
    truncated, duplicate rows are preserved, and other columns are ignored.
    """
    broadcast_model = BroadcastModel(docs.sparkSession, model)
    result = apply_to_text(
        lambda texts: broadcast_model.value.identify(texts), _RESULT_SCHEMA
    )
    return docs.select("doc_id", result.alias("result")).select("doc_id", "result.*")


def _ngrams(words: pa.Array) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """For each n, yield the word indices and hash buckets of the space-padded byte n-grams."""
    padded = b"".join(b" %b " % word for word in to_list(words.cast(pa.binary())))
    byte_values = np.frombuffer(padded, np.uint8)
    word_indices = np.repeat(
        np.arange(len(words)), pc.binary_length(words).to_numpy() + 2
    )
    ngrams = np.ones(len(byte_values) + 1, np.uint64)
    for shift in range(min(_MAX_NGRAM_LENGTH, len(byte_values))):
        ngrams = (ngrams[:-1] << np.uint64(8)) | byte_values[shift:]
        in_word = word_indices[: len(ngrams)] == word_indices[shift:]
        yield word_indices[shift:][in_word], (
            mix64(ngrams[in_word]) & np.uint64(_BUCKETS - 1)
        ).view(np.int64)


def _fit_mixture_weights(
    likelihoods: np.ndarray, word_counts: np.ndarray
) -> tuple[np.ndarray, float]:
    """Run EM on word-by-language ``likelihoods``; return the mixture weights and log-likelihood."""
    n_words = word_counts.sum()
    n_languages = likelihoods.shape[1]
    weights = np.full(n_languages, 1 / n_languages)
    log_likelihood = -np.inf
    for _ in range(_MAX_STEPS):
        mixture_likelihoods = likelihoods @ weights
        prev_log_likelihood = log_likelihood
        log_likelihood = word_counts @ np.log(mixture_likelihoods)
        if log_likelihood - prev_log_likelihood < _MIN_GAIN:
            break
        weights = weights * (word_counts / mixture_likelihoods @ likelihoods) / n_words
    return weights, log_likelihood
