"""Dense text features for toxicity classification, and training of the lexicons they use."""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollcall.functions.literals import to_named_columns
from rollcall.llm.texts import Words, mix64, iter_slices, to_list

_LEXICONS = ("insult", "word", "stem")
_MEASURES = ("hits", "density", "strongest", "near_you")
FEATURES = (
    *(f"{lexicon}_{measure}" for lexicon in _LEXICONS for measure in _MEASURES),
    "second_person_rate",
    "capitals_rate",
    "punctuation_rate",
    "obfuscation_rate",
)

# Common English insults and profanity. Terms in other languages are learned from labelled data.
INSULTS = """
    asshole bastard bitch bullshit crap cretin dickhead disgusting dumb dumbass fuck fucker fucking
    idiot idiots imbecile jackass jerk loser losers moron morons pathetic prick scum scumbag shit
    slut stupid twat wanker whore worthless
    """.split()

# Second-person pronouns in English, German, French, Spanish and Portuguese.
SECOND_PERSON = """
    you your yours youre yourself u ur du dich dir dein deine tu toi vous votre tú usted vosotros
    você vocês
    """.split()

# Maps leetspeak digits and symbols to the letters they resemble.
_LEETSPEAK_TABLE = str.maketrans("013457@$", "oieastas")
_OBFUSCATION_PATTERN = r"\pL[013457@$*]+\pL|^[1@$]\pL{3}|^(?:\pL[.*_-]){3}"

_STEM_CHARS = 5
# Some rare words look toxic by chance, so weights are shrunk: by half at this many contexts.
_SHRINKAGE_CONTEXTS = 10
N_FOLDS = 4


@dataclass(frozen=True)
class Lexicon:
    """Learned words and stems (marked by a trailing hyphen) with their log-odds weights.

    Row ``n`` of ``weights`` is trained with fold ``n`` held out; the last row uses all folds.
    """

    terms: pa.Array
    weights: np.ndarray

    def features(
        self, texts: pa.Array, folds: np.ndarray | int = N_FOLDS
    ) -> np.ndarray:
        """Return one row of :data:`FEATURES` per text, using the weights for that text's fold."""
        raw_words = Words.of(texts)
        is_obfuscated = pc.match_substring_regex(
            raw_words.distinct, _OBFUSCATION_PATTERN
        )
        words = _deobfuscate_words(raw_words, is_obfuscated)
        text_ids = words.owners
        word_counts = np.maximum(raw_words.counts, 1)
        folds = np.broadcast_to(folds, len(texts))

        pronoun_positions = np.flatnonzero(
            _expand_word_flags(pc.is_in(words.distinct, pa.array(SECOND_PERSON)), words)
        )
        insults = Lexicon(pa.array(INSULTS), np.ones((N_FOLDS + 1, len(INSULTS))))
        columns = []
        for lexicon, terms in (
            (insults, words.distinct),
            *((self, t) for t in _extract_terms(words)),
        ):
            term_ids = (
                pc.index_in(terms, lexicon.terms).fill_null(-1).to_numpy()[words.codes]
            )
            positions = np.flatnonzero(term_ids >= 0)
            weights = lexicon.weights[folds[text_ids[positions]], term_ids[positions]]
            hits = np.bincount(text_ids[positions], weights, len(texts))
            max_weights = np.zeros(len(texts))
            np.maximum.at(max_weights, text_ids[positions], weights)
            proximity = np.bincount(
                text_ids[positions],
                weights
                * _inverse_distance_to_nearest(positions, pronoun_positions, text_ids),
                len(texts),
            )
            columns += [hits, hits / word_counts, max_weights, proximity]

        columns.append(
            np.bincount(text_ids[pronoun_positions], minlength=len(texts)) / word_counts
        )
        is_emphatic = pc.match_substring_regex(raw_words.distinct, "[!?]")
        for mask in (pc.utf8_is_upper(raw_words.distinct), is_emphatic, is_obfuscated):
            positions = np.flatnonzero(_expand_word_flags(mask, raw_words))
            columns.append(
                np.diff(np.searchsorted(positions, raw_words.bounds)) / word_counts
            )
        return np.column_stack(columns)


def learn_lexicon(
    examples: DataFrame, max_terms: int, min_contexts: int = 3, min_lift: float = 20.0
) -> Lexicon:
    """Learn the terms that are at least ``min_lift`` times as frequent in toxic as in clean texts.

    A term must also occur in ``min_contexts`` distinct contexts (pairs of neighbouring words) in
    toxic texts. Counting contexts excludes harmless words from a heavily duplicated toxic text.
    Returns the top ``max_terms`` terms, ranked by toxic context count times maximum weight.
    """

    def count_terms(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for cell in batch["cell"].unique().to_pylist():
                for texts in iter_slices(
                    batch["text"].filter(pc.equal(batch["cell"], cell))
                ):
                    yield from _count_term_occurrences(texts, cell)

    def sum_per_fold(first_cell: int) -> str:
        cells = range(first_cell, first_cell + N_FOLDS)
        return (
            f"array({', '.join(f'sum(IF(cell = {cell}, uses, 0))' for cell in cells)})"
        )

    def sum_excluding_fold(counts_col: str, fold: int) -> str:
        return (
            f"({' + '.join(f'{counts_col}[{n}]' for n in range(N_FOLDS) if n != fold)})"
        )

    texts_with_cell = examples.select(
        "text", *to_named_columns(cell=f"{N_FOLDS} * toxic + fold")
    )
    count_aggs = to_named_columns(clean=sum_per_fold(0), toxic=sum_per_fold(N_FOLDS))
    byte_totals = examples.selectExpr(
        *(f"sum(IF(toxic = {t}, octet_length(text), 0))" for t in (0, 1))
    )
    clean_bytes, toxic_bytes = (total or 1 for total in byte_totals.first())

    def build_weight_expr(fold: int) -> str:
        toxic = sum_excluding_fold("toxic", fold)
        clean = sum_excluding_fold("clean", fold)
        lift = f"{toxic} / ({clean} + 1) * {clean_bytes / toxic_bytes}D"
        shrunk_weight = f"ln({lift}) * {toxic} / ({toxic} + {_SHRINKAGE_CONTEXTS})"
        return f"IF({toxic} >= {min_contexts} AND {lift} >= {min_lift}, {shrunk_weight}, 0D)"

    top_terms = (
        texts_with_cell.mapInArrow(
            count_terms, "term string, context bigint, uses bigint, cell bigint"
        )
        .groupBy("term", "context")
        .agg(
            *to_named_columns(
                cell="min(cell)", uses=f"IF(min(cell) < {N_FOLDS}, sum(uses), 1)"
            )
        )
        .groupBy("term")
        .agg(*count_aggs)
        .select(
            "*",
            *to_named_columns(
                weights=f"array({', '.join(map(build_weight_expr, range(N_FOLDS + 1)))})"
            ),
        )
        .filter("array_max(weights) > 0")
        .orderBy(
            expr(f"{sum_excluding_fold('toxic', N_FOLDS)} * array_max(weights)").desc(),
            "term",
        )
        .limit(max_terms)
        .toArrow()
    )
    weights = np.array(top_terms["weights"].to_pylist()).reshape(-1, N_FOLDS + 1)
    return Lexicon(top_terms["term"].combine_chunks(), weights.T)


def _count_term_occurrences(texts: pa.Array, cell: int) -> Iterator[pa.RecordBatch]:
    """Count the occurrences of each term in one ``cell``, a (label, fold) combination.

    Clean texts yield one total per term. Toxic texts yield one row per occurrence, with a hash of
    the neighbouring words as ``context``.
    """
    raw_words = Words.of(texts)
    words = _deobfuscate_words(
        raw_words, pc.match_substring_regex(raw_words.distinct, _OBFUSCATION_PATTERN)
    )
    for word_forms in _extract_terms(words):
        terms, codes, _ = words.respelled(word_forms)
        if cell < N_FOLDS:
            counts = np.bincount(codes, minlength=len(terms))
            contexts = np.full(len(terms), cell)
        else:
            hashes = words.hashes()
            contexts = (mix64(np.roll(hashes, 1)) + np.roll(hashes, -1)).view(np.int64)
            terms = terms.take(codes)
            counts = np.ones(len(codes), np.int64)
        cells = np.full(len(terms), cell)
        yield pa.record_batch(
            {"term": terms, "context": contexts, "uses": counts, "cell": cells}
        )


def _deobfuscate_words(raw_words: Words, is_obfuscated: pa.Array) -> Words:
    """Decode leetspeak in obfuscated words, then normalise all words."""
    decoded = [
        word.translate(_LEETSPEAK_TABLE)
        for word in to_list(raw_words.distinct.filter(is_obfuscated))
    ]
    vocabulary = pc.replace_with_mask(
        raw_words.distinct, is_obfuscated, pa.array(decoded, pa.string())
    )
    return raw_words._replace(distinct=vocabulary).bare()


def _extract_terms(words: Words) -> tuple[pa.Array, pa.Array]:
    """Return the distinct words and their stems."""
    stems = pc.utf8_slice_codeunits(words.distinct, 0, _STEM_CHARS)
    return words.distinct, pc.binary_join_element_wise(stems, "-", "")


def _expand_word_flags(mask: pa.Array, words: Words) -> np.ndarray:
    return mask.to_numpy(zero_copy_only=False)[words.codes]


def _inverse_distance_to_nearest(
    positions: np.ndarray, targets: np.ndarray, text_ids: np.ndarray
) -> np.ndarray:
    """Return each position's inverse distance to the nearest target in its text, or 0 if none."""
    if not len(targets):
        return np.zeros(len(positions))
    next_index = np.searchsorted(targets, positions)
    nearest = targets.take([next_index - 1, next_index], mode="clip")
    return (
        (text_ids[nearest] == text_ids[positions])
        / np.maximum(abs(nearest - positions), 1)
    ).max(axis=0)
