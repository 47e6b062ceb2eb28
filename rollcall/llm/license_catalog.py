"""Sentence patterns and matching rules for identifying licences and licence notices.

Patterns are matched against normalised sentences: lower-case words and numbers separated by single
spaces, with "licence" spelled "license", dots kept only inside numbers, and "version" or "v"
removed before a number.
"""

from __future__ import annotations

from typing import NamedTuple


class LicenseRule(NamedTuple):
    """A rule that matches a licence when its sentences occur in the given order."""

    license: str
    category: str
    sentences: tuple[str, ...]


# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "weak_copyleft", "copyleft", "restricted")

_GNU_FAMILIES = {
    "AGPL": ("affero general public license|agpl", "copyleft", ("3.0",)),
    "LGPL": (
        "(lesser|library) general public license|lgpl",
        "weak_copyleft",
        ("2.1", "3.0"),
    ),
    "GPL": ("gnu general public license|gpl", "copyleft", ("2.0", "3.0")),
}
_FSF_SUFFIX_PATTERN = "( as published by the free software foundation( either)?)?"

_CC_TERMS = {
    "NC": "nc|non ?commercial",
    "SA": "sa|share ?alike",
    "ND": "nd|no ?deriv[a-z]*",
}
_CC_CATEGORIES = {
    (): "permissive",
    ("SA",): "copyleft",
    ("ND",): "restricted",
    ("NC",): "restricted",
    ("NC", "SA"): "restricted",
    ("NC", "ND"): "restricted",
}


def _version_pattern(version: str) -> str:
    return version.replace(".0", "(.0)?").replace(".", "[.]")


def _creative_commons_pattern(terms: tuple[str, ...]) -> str:
    return "(cc by|creative commons attribution)" + "".join(
        f" ({_CC_TERMS[t]})" for t in terms
    )


# Pattern and category for licences identified by a single sentence. Specific names precede generic
# ones, which apply only if the sentence has no specific name.
_LICENSE_NAMES = {
    "MIT": (
        "mit license|(under( the)?|identifier) mit|license mit(?= $)",
        "permissive",
    ),
    "Apache-2.0": ("apache( software)?( license)? 2([.]0)?", "permissive"),
    "BSD-3-Clause": ("bsd 3 clause|(3 clause|new|modified|revised) bsd", "permissive"),
    "BSD-2-Clause": ("bsd 2 clause|(2 clause|simplified) bsd", "permissive"),
    "ISC": ("isc license|(license|identifier) isc", "permissive"),
    "BSL-1.0": ("(boost software license|bsl) 1[.]0", "permissive"),
    "MPL-2.0": ("(mozilla public license|mpl) 2([.]0)?", "weak_copyleft"),
    "EPL-1.0": ("(eclipse public license|epl) 1([.]0)?", "weak_copyleft"),
    "EPL-2.0": ("(eclipse public license|epl) 2([.]0)?", "weak_copyleft"),
    "CC0-1.0": ("cc0|creative commons zero", "public_domain"),
    "Unlicense": (
        "(the|identifier) unlicense|free and unencumbered software",
        "public_domain",
    ),
    **{
        f"{family}-{version}": (
            f"({name}){_FSF_SUFFIX_PATTERN} {_version_pattern(version)}",
            category,
        )
        for family, (name, category, versions) in _GNU_FAMILIES.items()
        for version in versions
    },
    **{
        "-".join(("CC-BY", *terms, version)): (
            f"{_creative_commons_pattern(terms)} {_version_pattern(version)}",
            category,
        )
        for terms, category in _CC_CATEGORIES.items()
        for version in ("3.0", "4.0")
    },
    **{
        family: (f"under (the )?(terms of the )?(gnu )?({name})(?!.* [0-9])", category)
        for family, (name, category, _) in _GNU_FAMILIES.items()
    },
    **{
        "-".join(("CC-BY", *terms)): (
            f"{_creative_commons_pattern(terms)}(?! ({'|'.join(_CC_TERMS.values())}|[34]([.]0)?) )",
            category,
        )
        for terms, category in _CC_CATEGORIES.items()
    },
}

# Clauses from full licence texts, matched by their most distinctive phrases.
_CLAUSES = {
    "mit_grant": "permission is hereby granted free of charge to any person obtaining a copy",
    "mit_keep_notice": "copyright notice and this permission notice (.* )?shall be included in all",
    "isc_grant": "permission to use copy modify and (or )?distribute this software for any purpose",
    "bsd_grant": "redistribution and use in source and binary forms with or without modification",
    "bsd_source": "redistributions of source code must retain the above copyright notice",
    "bsd_binary": "redistributions in binary form must reproduce the above copyright notice",
    "bsd_advertising": "all advertising materials mentioning features or use of this software",
    "bsd_no_endorsement": "be used to endorse or promote products derived from this software",
    "zlib_grant": "permission is granted to anyone to use this software for any purpose",
    "zlib_origin": "the origin of this software must not be misrepresented",
    "as_is": "software is provided (by .* )?as is",
    "public_domain": "(released|dedicated|placed) (in|into|to) the public domain",
    "rights_reserved": "all rights reserved",
}

SENTENCES = {
    **_CLAUSES,
    **{f"names_{name}": pattern for name, (pattern, _) in _LICENSE_NAMES.items()},
}

# Every sentence above matches one of these patterns before normalisation, so they must not depend
# on a specific word separator. The first two characters of each pattern must be literals.
KEYWORDS = (
    *"licen right permission redistribut software public commons apache gpl bsd bsl cc0".split(),
    *(f"{word}(?<![a-z]{word})(?![a-z])" for word in ("mpl", "epl", "mit", "isc")),
    "cc[^a-z0-9]++by",
)

_BSD = ("bsd_grant", "bsd_source", "bsd_binary")

# Earlier rules consume the sentences they match, so longer BSD variants must precede shorter ones.
RULES = (
    LicenseRule(
        "BSD-4-Clause", "permissive", (*_BSD, "bsd_advertising", "bsd_no_endorsement")
    ),
    LicenseRule("BSD-3-Clause", "permissive", (*_BSD, "bsd_no_endorsement")),
    LicenseRule("BSD-2-Clause", "permissive", _BSD),
    LicenseRule("MIT", "permissive", ("mit_grant", "mit_keep_notice")),
    LicenseRule("ISC", "permissive", ("isc_grant", "as_is")),
    LicenseRule("Zlib", "permissive", ("zlib_grant", "zlib_origin")),
    *(
        LicenseRule(name, category, (f"names_{name}",))
        for name, (_, category) in _LICENSE_NAMES.items()
    ),
    LicenseRule("Public-Domain", "public_domain", ("public_domain",)),
    LicenseRule("All-Rights-Reserved", "restricted", ("rights_reserved",)),
)

# Directly before a licence, this sentence is part of the copyright line and adds no restriction.
PREAMBLE = "rights_reserved"
