"""Licence detection by sentence matching, in plain SQL and without a shuffle.

Based on German, Manabe and Inoue, "A sentence-matching method for automatic license identification
of source code files", ASE 2010. Sentences containing licence keywords are normalised and mapped to
the IDs of the known sentences they match. Rules are then applied in order to match sequences of
these IDs.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_append,
    array_compact,
    array_contains,
    array_join,
    coalesce,
    col,
    concat,
    expr,
    flatten,
    lit,
    lower,
    regexp_like,
    regexp_replace,
    size,
    split,
    struct,
    transform,
    when,
)

from rollcall.llm import license_catalog as catalog
from rollcall.llm.license_catalog import LicenseRule
from rollcall.llm.texts import TEXT

# End punctuation followed by whitespace (except in "v."), or a line with no letters or digits.
_SENTENCE_END = r"[.!?](?<!\b[vV][.])\s|\n[^\p{L}\p{N}\n]*+\n"

_NORMALISATIONS = (
    (r"licenc", "licens"),
    (r"[^a-z0-9.]|(?<![0-9])[.]|[.](?![0-9])", " "),
    (r"(?:\bversion +|(?:\b|(?<=gpl))v *|(?<=gpl))(?=[0-9])", " "),
    (r" +", " "),
)
_NEGATION_PATTERN = r" (not|never|no longer) (be |been )?(licensed|released|distributed|available) under "


def scan_licenses(
    docs: DataFrame,
    patterns: Mapping[str, str] = catalog.SENTENCES,
    rules: Sequence[LicenseRule] = catalog.RULES,
    keywords: Sequence[str] = catalog.KEYWORDS,
) -> DataFrame:
    """Return ``doc_id``, sorted ``licenses``, strictest ``category`` and ``sentence_ids`` per row.

    The category is ``unknown`` if a text has licence sentences but matches no rule, and ``none`` if
    it has no licence sentences, including null or empty texts. Texts are never truncated,
    duplicate rows are preserved, and other columns are ignored.
    """
    keyword_pattern = _build_keyword_pattern(keywords)
    text = when(col("text").rlike(keyword_pattern), expr(TEXT)).otherwise("")
    candidates = F.filter(
        split(text, _SENTENCE_END), lambda sentence: sentence.rlike(keyword_pattern)
    )
    normalised = transform(candidates, _normalise)
    sentence_ids = flatten(
        transform(normalised, lambda s: _match_sentence_ids(s, patterns))
    )
    sentence_ids_df = docs.select("doc_id", sentence_ids.alias("sentence_ids"))

    matched_df = sentence_ids_df.withColumn(
        "found", _apply_rules(col("sentence_ids"), rules)
    )
    categories_by_priority = [
        when(array_contains("found.category", category), category)
        for category in reversed(catalog.CATEGORIES)
    ]
    default_category = expr("IF(size(sentence_ids) > 0, 'unknown', 'none')")
    return matched_df.select(
        "doc_id",
        expr("sort_array(array_distinct(found.license)) AS licenses"),
        coalesce(*categories_by_priority, default_category).alias("category"),
        "sentence_ids",
    )


def _build_keyword_pattern(keywords: Sequence[str]) -> str:
    """Build a regex with a two-character prefilter to avoid trying every keyword at each position."""
    chars_by_position = ({keyword[n] for keyword in keywords} for n in range(2))
    prefilter = "".join(
        f"[{re.escape(''.join(sorted(characters)))}]"
        for characters in chars_by_position
    )
    return f"(?i){prefilter}(?<=(?={'|'.join(keywords)})..)"


def _normalise(sentence: Column) -> Column:
    sentence = concat(lit(" "), lower(sentence), lit(" "))
    for pattern, replacement in _NORMALISATIONS:
        sentence = regexp_replace(sentence, pattern, replacement)
    return sentence


def _match_sentence_ids(sentence: Column, patterns: Mapping[str, str]) -> Column:
    """Return the IDs that a sentence matches. There can be several, e.g. with dual licensing."""
    matches = (
        when(sentence.rlike(f" ({pattern}) "), name)
        for name, pattern in patterns.items()
    )
    negation_case = when(sentence.rlike(_NEGATION_PATTERN), array(lit("denial")))
    return negation_case.otherwise(array_compact(array(*matches)))


def _apply_rules(sentence_ids: Column, rules: Sequence[LicenseRule]) -> Column:
    """Return the matching rules, applying each to the sentence IDs not consumed by earlier rules."""

    def to_struct(rule: LicenseRule) -> Column:
        sequence = "".join(f"<{re.escape(name)}>" for name in rule.sentences)
        return struct(
            lit(rule.license).alias("license"),
            lit(rule.category).alias("category"),
            lit(f"(<{catalog.PREAMBLE}>)?{sequence}").alias("pattern"),
        )

    def apply_rule(acc: Column, rule: Column) -> Column:
        remaining = regexp_replace(acc["rest"], rule["pattern"], lit("<>")).alias(
            "rest"
        )
        matched_rules = array_append(acc["found"], rule).alias("found")
        is_match = regexp_like(acc["rest"], rule["pattern"])
        return when(is_match, struct(remaining, matched_rules)).otherwise(acc)

    sequence = concat(lit("<"), array_join(sentence_ids, "><"), lit(">"))
    no_matches = array().cast(
        "array<struct<license: string, category: string, pattern: string>>"
    )
    initial_state = struct(sequence.alias("rest"), no_matches.alias("found"))
    matched_rules = aggregate(array(*map(to_struct, rules)), initial_state, apply_rule)[
        "found"
    ]
    return when(size(sentence_ids) > 0, matched_rules).otherwise(no_matches)
