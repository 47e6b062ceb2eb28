"""Predicates on 0/1 flags and labels for category codes. These expressions never return null."""

from __future__ import annotations

from collections.abc import Iterable, Mapping

from rollcall.functions.literals import literal


def any_flag(columns: Iterable[str]) -> str:
    """True if at least one of the flags is 1."""
    return "(" + " OR ".join(f"{column} <=> 1" for column in columns) + ")"


def all_flags(expected: Mapping[str, int]) -> str:
    """True if every flag has its expected value."""
    return (
        "("
        + " AND ".join(f"{column} <=> {value}" for column, value in expected.items())
        + ")"
    )


def decode_codes(column: str, labels: Mapping[int, str], default: str) -> str:
    """Map codes to labels, falling back to ``default`` for unknown and null codes."""
    cases = " ".join(
        f"WHEN {code} THEN {literal(label)}" for code, label in labels.items()
    )
    return f"CASE {column} {cases} ELSE {literal(default)} END"
