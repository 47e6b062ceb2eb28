"""Document quality by weak supervision, in plain SQL.

No single rule decides. Each votes good or bad, or abstains. Expectation-maximisation then learns,
without labels, how often each rule is right about good and about bad documents (Dawid and Skene,
1979), and a document's votes add up to the probability that it is good.

Texts are read once and never shuffled. Fitting sees the whole corpus, as the number of documents
per pattern of votes.
"""

from __future__ import annotations

import math
from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame

from rollcall.functions.literals import to_named_columns
from rollcall.llm.texts import TEXT
from rollcall.session import scratch_table

# Every estimate starts from its prior value, as if this many cases had shown it.
_PRIOR_PSEUDO_COUNT = 10


@dataclass(frozen=True)
class Rule:
    """SQL conditions over the columns of :func:`measure_texts`. If neither holds, it abstains."""

    name: str
    good: str
    bad: str

    @property
    def vote(self) -> str:
        return f"CASE WHEN {self.bad} THEN -1 WHEN {self.good} THEN 1 ELSE 0 END"


def _max_ratio_rule(name: str, part: str, whole: str, good: float, bad: float) -> Rule:
    return Rule(name, f"{part} < {good} * {whole}", f"{part} > {bad} * {whole}")


RULES = (
    _max_ratio_rule("symbols", "n_symbols", "n_words", 0.02, 0.1),
    _max_ratio_rule("non_letters", "word_chars - n_letters", "word_chars", 0.07, 0.12),
    _max_ratio_rule("capitals", "n_capitals", "n_letters", 0.1, 0.3),
    _max_ratio_rule("exclamations", "n_exclamations", "n_words", 0.05, 0.2),
    _max_ratio_rule("repeated_phrases", "n_repeat_words", "n_words", 0.15, 0.4),
    _max_ratio_rule("repeated_lines", "n_dup_lines", "n_lines", 0.1, 0.35),
    Rule(
        "word_length",
        good="n_words > 0 AND word_chars BETWEEN 3.5 * n_words AND 7.5 * n_words",
        bad="word_chars NOT BETWEEN 3 * n_words AND 10 * n_words",
    ),
    # Vocabulary grows as a power of a text's length, so long texts are held to the same measure.
    Rule(
        "vocabulary",
        good="n_distinct_words > pow(n_words, 0.8)",
        bad="n_distinct_words < pow(n_words, 0.65)",
    ),
)


@dataclass(frozen=True)
class LabelModel:
    """The share of good documents, and each rule's accuracy on good and on bad ones."""

    good_share: float
    on_good: tuple[float, ...]
    on_bad: tuple[float, ...]

    @property
    def posterior(self) -> str:
        """SQL: the probability that a document with these ``votes`` is good."""
        terms = [f"{math.log(self.good_share / (1 - self.good_share))}D"]
        for n, (on_good, on_bad) in enumerate(zip(self.on_good, self.on_bad)):
            praise = math.log(on_good / (1 - on_bad))
            blame = math.log((1 - on_good) / on_bad)
            # A rule that does no better than chance is ignored, never turned round.
            if on_good + on_bad > 1:
                terms.append(f"decode(votes[{n}], 1, {praise}D, -1, {blame}D, 0D)")
        return f"1 / (1 + exp(-({' + '.join(terms)})))"

    @property
    def parameters(self) -> tuple[float, ...]:
        return (self.good_share, *self.on_good, *self.on_bad)


def _build_prior(n_rules: int) -> LabelModel:
    """Most documents are good. A rule seldom blames one, but sees only its own kind of junk."""
    return LabelModel(0.8, (0.98,) * n_rules, (0.25,) * n_rules)


def score_quality(docs: DataFrame, rules: Sequence[Rule] = RULES) -> DataFrame:
    """Per row: the columns of :func:`measure_texts`, the rules' ``votes``, and ``quality``.

    A text without words, null included, has quality 0. Repeated rows are each counted and scored,
    other columns are ignored, and no rows give no rows.
    """
    votes = f"array({', '.join(rule.vote for rule in rules)}) AS votes"
    voted = scratch_table(measure_texts(docs)).selectExpr("*", votes)
    model = fit_label_model(voted.filter("n_words > 0"), len(rules))
    return voted.selectExpr("*", f"IF(n_words > 0, {model.posterior}, 0D) AS quality")


def measure_texts(docs: DataFrame) -> DataFrame:
    """``doc_id`` and counts over each whole text, which take O(n log n) time for n words.

    ``n_dup_lines`` counts the lines with a word that equal an earlier line, and ``n_repeat_words``
    the words that lie in a three-word window which the text has twice or more.
    """
    parts = docs.select("doc_id", *to_named_columns(text=TEXT)).selectExpr(
        "doc_id",
        r"regexp_extract_all(text, r'\S+', 0) AS words",
        r"filter(split(text, '\n'), line -> line RLIKE r'\S') AS lines",
        # Dropping the commonest characters once makes the counts of characters below cheap.
        "regexp_replace(text, '[a-z ]+', '') AS rest",
    )
    counts = {
        "n_words": "size(words)",
        "word_chars": "word_chars",
        "n_symbols": "regexp_count(rest, '[#*$%&|<>]')",
        "n_dup_lines": "size(lines) - size(array_distinct(lines))",
        "n_repeat_words": "size(repeat_positions)",
        "n_lines": "size(lines)",
        "n_distinct_words": "size(array_distinct(words))",
        "n_letters": r"word_chars - regexp_count(rest, r'[^\p{L}\p{M}\s]')",
        "n_capitals": r"regexp_count(rest, r'\p{Lu}')",
        "n_exclamations": "regexp_count(rest, '[!?]')",
    }
    parts = parts.select(
        "*", *to_named_columns(word_chars="length(concat_ws('', words))")
    )
    parts = _with_repeat_positions(parts)
    return parts.selectExpr(
        "doc_id", *(f"bigint({sql}) AS {name}" for name, sql in counts.items())
    )


def _with_repeat_positions(parts: DataFrame) -> DataFrame:
    """Add the positions of the ``words`` that lie in a repeated three-word window.

    Sorting brings equal windows together. All windows are first sorted as numbers, a hash above
    the position, and only those that share their hash are then sorted and compared as words.
    """

    def with_equal_neighbour(values: str, key: str) -> str:
        around = "v", f"get({values}, i - 1)", f"get({values}, i + 1)"
        own, before, after = map(key.format, around)
        return f"filter({values}, (v, i) -> {own} = {before} OR {own} = {after})"

    # The last two windows are padded with nulls, and so equal no other.
    window = "words[at], get(words, at + 1), get(words, at + 2)"
    hashed = f"transform(words, (word, at) -> shiftleft(xxhash64({window}), 32) + at)"
    suspects = with_equal_neighbour("hashed", "shiftright({}, 32)")
    starts = f"transform({suspects}, v -> int(v & {2**32 - 1}))"
    spelled = f"transform({starts}, at -> struct(concat_ws(' ', {window}) AS phrase, at AS start))"
    repeated = with_equal_neighbour("spelled", "{}.phrase")
    covered = f"transform({repeated}, v -> array(v.start, v.start + 1, v.start + 2))"
    return (
        parts.select("*", *to_named_columns(hashed=f"sort_array({hashed})"))
        .select("*", *to_named_columns(spelled=f"sort_array({spelled})"))
        .select(
            "*",
            *to_named_columns(repeat_positions=f"array_distinct(flatten({covered}))"),
        )
    )


def fit_label_model(
    voted: DataFrame, n_rules: int, max_steps: int = 50, tolerance: float = 1e-3
) -> LabelModel:
    """Fit the accuracies to ``votes``, an array of 1, -1 and 0, until none moves by ``tolerance``.

    There are at most 3 ** ``n_rules`` patterns, so a step costs the same for any corpus.
    """
    patterns = scratch_table(voted.groupBy("votes").count().hint("rebalance"))
    model = prior = _build_prior(n_rules)

    def share(weight: str, hit: str, case: str, expected: float) -> str:
        hits, cases = (
            f"nvl(sum(count * {weight} * {part}), 0)" for part in (hit, case)
        )
        return f"({hits} + {expected * _PRIOR_PSEUDO_COUNT}D) / ({cases} + {_PRIOR_PSEUDO_COUNT})"

    def accuracies(weight: str, right: int, expected: Sequence[float]) -> str:
        shares = (
            share(weight, f"int(votes[{n}] = {right})", f"abs(votes[{n}])", accuracy)
            for n, accuracy in enumerate(expected)
        )
        return f"array({', '.join(shares)})"

    estimates = (
        share("1", "good", "1", prior.good_share),
        accuracies("good", 1, prior.on_good),
        accuracies("(1 - good)", -1, prior.on_bad),
    )
    for _ in range(max_steps):
        expected = patterns.selectExpr("*", f"{model.posterior} AS good")
        good_share, on_good, on_bad = expected.selectExpr(*estimates).first()
        before, model = model, LabelModel(good_share, tuple(on_good), tuple(on_bad))
        if (
            max(abs(old - new) for old, new in zip(before.parameters, model.parameters))
            < tolerance
        ):
            break
    return model
