"""Judging URLs by rules and by the company that their hosts keep, in plain SQL.

Rules decide the URLs that they fit, and make seeds of those hosts. Trust then flows along the links
between hosts as a personalised PageRank (Gyöngyi and others, "Combating web spam with TrustRank",
2004), and distrust flows against them (Krishnan and Raj, 2006): a good host vouches for what it
links to, and a host answers for linking to a bad one.
"""

from __future__ import annotations

import string
from collections.abc import Sequence
from typing import NamedTuple

from pyspark.sql import DataFrame

from rollcall.functions.literals import literal, literals, to_named_columns
from rollcall.llm.host_graph import HostGraph
from rollcall.operators.frames import union_all
from rollcall.operators.joins import lookup_join
from rollcall.session import materialize_with_metrics, scratch_table


class UrlRule(NamedTuple):
    """Fits ``host`` and all its subdomains, if the URL's path starts with ``path``."""

    verdict: str
    host: str
    path: str


# Parts of a host name that mark gambling, adult, pill-selling, advertising and spam sites.
BLOCKED_HOST_WORDS = tuple(
    "ads adserver adult bets betting casino escort pills poker porn spam viagra xxx".split()
)

_URL_PATTERN = "://([^/?#]*)([^?#]*)"
# Comments, scripts and styles are matched too, so that the anchors inside them are not.
_ANCHOR_PATTERN = (
    r"(?is)<(?:!--.*?(?:-->|\z)|(script|style)\b.*?(?:</\1|\z)|(a\s[^<>]*+))"
)
_LINKED_HOST_PATTERN = r"""(?i)\shref\s*=\s*["']?\s*(?:https?:)?//([^/?#"'\s]+)"""
_NOFOLLOW_PATTERN = r"""(?i)\srel\s*=\s*["']?[a-z ]*\b(nofollow|ugc|sponsored)\b"""


def classify_urls(
    pages: DataFrame,
    rules: Sequence[UrlRule],
    blocked_words: Sequence[str] = BLOCKED_HOST_WORDS,
    min_distrust: float = 0.01,
    damping: float = 0.85,
) -> DataFrame:
    """Per page: ``page_id``, ``host``, ``path``, ``rule``, ``verdict``, ``trust`` and ``distrust``.

    The longest rule that fits gives the verdict, the first among equally long ones. Without one, a
    page is blocked if its host's distrust reaches ``min_distrust`` and exceeds its trust. A host is
    a blocked seed if rules block most of its pages or its name has one of the ``blocked_words``,
    and otherwise a trusted one if rules allow most of them. Scores are right to within a hundredth
    of ``min_distrust``.

    A URL that is null or lacks ``://`` has an empty host and path, and is allowed. Null HTML has no
    links. Repeated rows are each judged, other columns are ignored, and no rows give no rows.
    """
    parsed = scratch_table(_parse_pages(pages, rules))
    on_hosts = parsed.filter("host != ''")
    links = on_hosts.selectExpr("host AS source", "explode(linked_hosts) AS target")
    tolerance = max(min_distrust / 100, 1e-12)
    scores = propagate_trust(
        _compute_seed_scores(on_hosts, blocked_words), links, damping, tolerance
    )
    by_links = f"IF(distrust >= {min_distrust} AND distrust > trust, 'block', 'allow')"
    return lookup_join(parsed.drop("linked_hosts"), scores, ["host"]).select(
        "page_id",
        "host",
        "path",
        *to_named_columns(
            rule="rule.name", verdict=f"coalesce(rule.verdict, {by_links})"
        ),
        *to_named_columns(trust="nvl(trust, 0D)", distrust="nvl(distrust, 0D)"),
    )


def propagate_trust(
    seeds: DataFrame, links: DataFrame, damping: float = 0.85, tolerance: float = 1e-3
) -> DataFrame:
    """Spread the ``trust`` and ``distrust`` of each seed ``host`` over links (source, target).

    Each score solves ``score = (1 - damping) * seed + damping * inflow``. Scores are not divided by
    the number of seeds, so a threshold means the same on any graph, and what reaches a dead end
    stays there. A step moves only the last step's inflow, until all of that together is at most
    ``tolerance``. So no score lacks more than that, however many seeds there are, and even if many
    small shares meet in one host. Repeated links count once, and links to oneself not at all.
    """
    sown = seeds.selectExpr(
        "stack(2, true, trust, false, distrust) AS (forward, mass)", "host"
    )
    wave, moving = materialize_with_metrics(
        sown.filter("mass > 0"), mass="nvl(sum(mass), 0)"
    )
    waves = [wave]
    with HostGraph(links) as graph:
        while moving["mass"] > tolerance:
            wave, moving = materialize_with_metrics(
                graph.inflow(wave, damping), mass="nvl(sum(mass), 0)"
            )
            waves.append(wave)
    kept = f"{1 - damping}D * mass"
    scores = to_named_columns(
        trust=f"sum(IF(forward, {kept}, 0))", distrust=f"sum(IF(forward, 0, {kept}))"
    )
    return union_all(waves).groupBy("host").agg(*scores)


def _parse_pages(pages: DataFrame, rules: Sequence[UrlRule]) -> DataFrame:
    """Each page's address, rule and linked hosts. The HTML goes no further than this scan."""
    anchors = f"regexp_extract_all(html, {literal(_ANCHOR_PATTERN)}, 2)"
    endorses = f"contains(a, '//') AND a NOT RLIKE {literal(_NOFOLLOW_PATTERN)}"
    endorsing = f"filter({anchors}, a -> {endorses})"
    target = _ascii_lower(f"regexp_extract(a, {literal(_LINKED_HOST_PATTERN)}, 1)")
    located = pages.select(
        "page_id",
        *to_named_columns(
            host=_ascii_lower(
                f"regexp_extract(nvl(url, ''), {literal(_URL_PATTERN)}, 1)"
            ),
            path=f"regexp_extract(nvl(url, ''), {literal(_URL_PATTERN)}, 2)",
            linked_hosts=f"array_except(transform({endorsing}, a -> {target}), array(''))",
        ),
    )
    options = [
        f"IF(endswith('.' || host, {literal('.' + rule.host)})"
        f" AND startswith(path, {literal(rule.path)}),"
        f" struct({literals((rule.host + rule.path, rule.verdict))}), NULL)"
        for rule in sorted(rules, key=lambda rule: -len(rule.host + rule.path))
    ]
    first = f"coalesce({', '.join([*options, 'NULL'])})"
    return located.select(
        "*", *to_named_columns(rule=f"{first}::struct<name: string, verdict: string>")
    )


def _compute_seed_scores(parsed: DataFrame, blocked_words: Sequence[str]) -> DataFrame:
    mostly = {
        v: f"2 * count_if(rule.verdict = '{v}') > count(*)" for v in ("allow", "block")
    }
    ill_named = (
        f"arrays_overlap(split(host, '[^a-z]+'), array({literals(blocked_words)}))"
    )
    weights = to_named_columns(
        trust=f"double({mostly['allow']} AND NOT {ill_named})",
        distrust=f"double({mostly['block']} OR {ill_named})",
    )
    return parsed.groupBy("host").agg(*weights)


def _ascii_lower(value: str) -> str:
    return f"translate({value}, '{string.ascii_uppercase}', '{string.ascii_lowercase}')"
