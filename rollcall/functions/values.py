"""Missing-value handling, type casting and validation for raw string values."""

from __future__ import annotations

import re
from itertools import groupby

from rollcall.functions.literals import literal, literals
from rollcall.spec import Field, TableSpec

# Null markers that spreadsheets and data tools export. Matching is case- and whitespace-sensitive.
MISSING_TOKENS = (
    "",
    "#N/A",
    "#N/A N/A",
    "#NA",
    "-1.#IND",
    "-1.#QNAN",
    "-NaN",
    "-nan",
    "1.#IND",
    "1.#QNAN",
    "<NA>",
    "N/A",
    "NA",
    "NULL",
    "NaN",
    "None",
    "n/a",
    "nan",
    "null",
)

_MISSING = literals(MISSING_TOKENS)
_INTEGER = literal(r"\A\s*+[+-]?\d++\s*+\z")
_INTEGER_MAX_VALUES = {"smallint": 2**15 - 1, "int": 2**31 - 1, "bigint": 2**63 - 1}


def is_missing(expr: str) -> str:
    return f"({expr} IS NULL OR {expr} IN ({_MISSING}))"


def null_if_missing(expr: str) -> str:
    """Replace missing-value tokens with null."""
    return f"IF({expr} IN ({_MISSING}), NULL, {expr})"


def parse_integer(expr: str, integer_type: str) -> str:
    """Parse ASCII digits with an optional sign and padding; null for any other string."""
    return f"IF({expr} RLIKE {_INTEGER}, try_cast({expr} AS {integer_type}), NULL)"


def typed(field: Field) -> str:
    """Cast an already validated field to its declared type."""
    return f"try_cast({null_if_missing(field.name)} AS {field.type})"


def fault(field: Field) -> str:
    """Build the validation error code for a field, or null if its value is valid.

    The codes are ``missing_key``, ``bad_integer``, ``out_of_range`` and ``too_long``.
    """
    column = field.name
    rules = {
        is_missing(column): (
            "'missing_key'" if field.required else "CAST(NULL AS string)"
        )
    }
    if not field.is_text:
        rules[f"{column} NOT RLIKE {_INTEGER}"] = "'bad_integer'"
        rules[f"try_cast({column} AS {field.type}) IS NULL"] = "'out_of_range'"
    elif field.max_length is not None:
        # The byte length check is cheap and short-circuits the character count for most values.
        limit = field.max_length
        rules[f"octet_length({column}) > {limit} AND length({column}) > {limit}"] = (
            "'too_long'"
        )
    cases = " ".join(
        f"WHEN {condition} THEN {error}" for condition, error in rules.items()
    )
    return f"CASE {cases} END"


def is_invalid_row(spec: TableSpec) -> str:
    """True if :func:`fault` reports an error for any field of a raw row.

    This runs on every row of every load, so all numeric fields are concatenated and validated with
    one regex. A check per column is twice as slow: its generated code is too long for the JIT
    compiler.
    """
    numeric_fields = [field for field in spec.fields if not field.is_text]
    concat_args = "".join(f"coalesce({field.name}, ''), " for field in numeric_fields)
    runs = groupby(map(_valid_number_pattern, numeric_fields))
    full_pattern = "".join(
        f"(?>(?:{pattern});){{{len(list(run))}}}" for pattern, run in runs
    )
    # Fast path: most rows contain only short digit strings, so this alternative is tried first.
    fast_pattern = "".join(
        f"{_short_number_pattern(field)};" for field in numeric_fields
    )
    pattern = literal(rf"\A(?:{fast_pattern}|{full_pattern})\z")
    checks = [f"concat_ws(';', {concat_args}'') NOT RLIKE {pattern}"]
    checks += [f"{fault(field)} IS NOT NULL" for field in spec.fields if field.is_text]
    return "(" + " OR ".join(checks) + ")"


def row_validation_errors(spec: TableSpec) -> str:
    """Build an array with one ``(column_name, value, fault)`` struct per error in a raw row."""
    error_structs = ", ".join(
        f"named_struct('column_name', {literal(field.name)}, "
        f"'value', {null_if_missing(field.name)}, 'fault', {fault(field)})"
        for field in spec.fields
    )
    return f"filter(array({error_structs}), finding -> finding.fault IS NOT NULL)"


def normalize_name(expr: str) -> str:
    """Lowercase, trim and collapse whitespace; null if the result is empty. Accents are kept."""
    whitespace = literal(r"\s+")
    return f"nullif(trim(regexp_replace(lower({expr}), {whitespace}, ' ')), '')"


def _short_number_pattern(field: Field) -> str:
    """Build a regex for digit strings that are too short to overflow the field's type."""
    return rf"\d{{1,{len(str(_INTEGER_MAX_VALUES[field.type])) - 1}}}+"


def _valid_number_pattern(field: Field) -> str:
    """Build a regex for exactly the valid values of a numeric field, most common form first."""
    max_value = _INTEGER_MAX_VALUES[field.type]
    short_pattern = _short_number_pattern(field)
    max_digits = str(max_value)
    # A number of equal length is below the maximum if its first differing digit is lower.
    below_max = [
        rf"{max_digits[:i]}[0-{int(digit) - 1}]\d{{{len(max_digits) - i - 1}}}"
        for i, digit in enumerate(max_digits)
        if digit != "0"
    ]
    in_range = rf"[+-]?0*(?:{'|'.join([short_pattern, *below_max, max_digits])})|-0*{max_value + 1}"
    missing_patterns = [] if field.required else map(re.escape, MISSING_TOKENS)
    return "|".join([short_pattern, rf"\s*+(?:{in_range})\s*+", *missing_patterns])
