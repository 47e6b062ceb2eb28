"""Extract links from HTML pages.

Pages are scanned in the JVM with possessive regexes, which never backtrack. Only the extracted
links are sent to Python, to decode HTML's roughly two thousand named character references.
"""

from __future__ import annotations

import html
import re
from collections.abc import Callable
from html.entities import html5

import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    arrow_udf,
    lit,
    posexplode,
    regexp_extract,
    regexp_extract_all,
    split,
)
from pyspark.sql.types import StringType

_VALUE = r"""(?:"[^"]*+"|'[^']*+'|[^\s>]*+)"""
_REST_OF_TAG = rf"(?:[^>=]++|=\s*+{_VALUE})*+(?:>|\z)"
_TAG_NAME_END = r"(?![^\s/>])"
_COMMENT = r"<!--(?:-?>|(?:[^-]++|-(?!->))*+(?:-->|\z))"
_TAG = rf"</?[a-z]{_REST_OF_TAG}|<[!?][^>]*+>?"
_MARKUP = f"{_COMMENT}|{_TAG}"
_SCRIPT_OR_STYLE = "|".join(
    rf"<{name}{_TAG_NAME_END}{_REST_OF_TAG}(?:[^<]++|<(?!/{name}{_TAG_NAME_END}))*+"
    for name in ("script", "style")
)

_HREF = r"href(?![^\s/=>])"
_OTHER_ATTRIBUTES = (
    rf"(?:[\s/]++|(?!{_HREF})[^\s/>][^\s/=>]*+(?:\s*+=\s*+{_VALUE})?+)*+"
)
_UP_TO_HREF = f"<a{_TAG_NAME_END}{_OTHER_ATTRIBUTES}{_HREF}"
_LINK_TAG = f"{_UP_TO_HREF}{_REST_OF_TAG}(?<=>)"
_LINK_BODY = (
    rf"(?:[^<]++|{_COMMENT}|(?!</a{_TAG_NAME_END})(?:{_SCRIPT_OR_STYLE}|{_TAG}|<))*+"
)
_BETWEEN_LINKS = (
    f"(?:[^<]++|{_COMMENT}|{_SCRIPT_OR_STYLE}|(?!{_LINK_TAG})(?:{_TAG}|<))*+"
)

# Each match resumes where the previous one ended. The body is captured in a lookahead rather than
# consumed, because an unclosed link overlaps the links that follow it.
_NEXT_LINK = rf"(?i)\G{_BETWEEN_LINKS}(?=({_LINK_TAG}{_LINK_BODY}))<a{_REST_OF_TAG}"
_HREF_VALUE = rf"""(?i)\A{_UP_TO_HREF}\s*+=\s*+["']?+((?<=")[^"]*+(?=")|(?<=')[^']*+(?=')|[^\s>]*+)"""

_NAMED_REFERENCE = re.compile(r"&([a-zA-Z][a-zA-Z0-9]*)([;=]?)")


def extract_links(pages_df: DataFrame, html_column: str = "html") -> DataFrame:
    """Return one row per ``<a>`` with an ``href``: its ``pos`` in the page, ``href`` and ``text``.

    Links in comments, scripts and styles are ignored. ``text`` concatenates the trimmed text nodes
    up to the next ``</a>``. All other input columns are passed through.
    """
    passthrough = [name for name in pages_df.columns if name != html_column]
    links = regexp_extract_all(html_column, lit(_NEXT_LINK), 1)
    # Mark both UDFs nondeterministic so Spark does not re-evaluate them for downstream filters.
    decode_href = arrow_udf(_decode_hrefs, StringType()).asNondeterministic()
    join_text = arrow_udf(_join_texts, StringType()).asNondeterministic()
    return pages_df.select(*passthrough, posexplode(links).alias("pos", "link")).select(
        *passthrough,
        "pos",
        decode_href(regexp_extract("link", _HREF_VALUE, 1)).alias("href"),
        join_text(split("link", f"(?i){_MARKUP}")).alias("text"),
    )


def _decode_hrefs(hrefs: pa.Array) -> pa.Array:
    return _decode(hrefs, _unescape_attribute)


def _join_texts(stretches: pa.Array) -> pa.Array:
    trimmed = pc.utf8_trim_whitespace(_decode(stretches.values, html.unescape))
    regrouped = type(stretches).from_arrays(stretches.offsets, trimmed)
    return pc.binary_join(regrouped, pa.scalar("", trimmed.type))


def _decode(strings: pa.Array, unescape: Callable[[str], str]) -> pa.Array:
    """Apply ``unescape`` only to strings that contain an ampersand."""
    has_ampersand = pc.match_substring(strings, "&")
    decoded = [unescape(text) for text in strings.filter(has_ampersand).to_pylist()]
    return pc.replace_with_mask(strings, has_ampersand, pa.array(decoded, strings.type))


def _unescape_attribute(value: str) -> str:
    """Unescape an attribute as browsers do, so ``&reg`` in ``?a=1&region=2`` is not decoded."""

    def escape_unknown_entity(match: re.Match) -> str:
        name, suffix = match.groups()
        return match.group() if name + suffix in html5 else f"&amp;{name}{suffix}"

    return html.unescape(_NAMED_REFERENCE.sub(escape_unknown_entity, value))
