"""Parse CSV files by header name, allowing for schema drift between files.

Spark's CSV source binds columns by position, reads paths but not binary columns, and has no mode
that drops long records while padding short ones. In multiline mode it also reads each file in a
single task. This module instead parses each file against its own header with built-in string
functions, so any number of layouts can be read in one pass without a shuffle. Split large files
with :mod:`rollcall.sources.csv_pieces` first; use :mod:`rollcall.sources.stored_csv` to read files
directly from storage.

Records end in LF or CRLF, and empty lines are skipped. A double-quoted field may contain
separators, line breaks and doubled quotes; a quote in the middle of an unquoted field is literal.
All functions pass through the other columns of ``files_df``.
"""

from __future__ import annotations

import re
from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollcall.functions.literals import literal, literals, to_named_columns
from rollcall.functions.values import MISSING_TOKENS

# SQL predicate: the file contains at least a header. Any other file is considered unreadable.
HAS_RECORDS = r"coalesce(CAST(content AS string) RLIKE '[^\r\n]|\r(?!\n)', false)"
# SQL predicate: the record has no more fields than its header. Longer records are malformed.
FITS_HEADER = "size(fields) <= header_fields"
# Optional column on a file chunk: the number of records in the preceding chunks.
RECORDS_BEFORE = "records_before"


@dataclass(frozen=True)
class CsvFormat:
    """A CSV dialect with a single-character ASCII separator and an ASCII-compatible encoding."""

    separator: str = ";"
    encoding: str = "ISO-8859-1"

    @property
    def separator_pattern(self) -> str:
        return rf"\x{ord(self.separator):02x}"

    @property
    def quoted_field(self) -> str:
        return rf'(?<![^{self.separator_pattern}\n])"(?:[^"]++|"")*+"'

    @property
    def record(self) -> str:
        return rf'(?:[^"\r\n]++|{self.quoted_field}|"|\r(?!\n))++'


CENSUS_CSV = CsvFormat()


def normalize_headers(names: str) -> str:
    """Return SQL that trims and lowercases an array of header names."""
    trim_pattern = literal(r"(?U)\A\s+|\s+\z")
    return (
        f"transform({names}, name -> lower(regexp_replace(name, {trim_pattern}, '')))"
    )


def rename_aliases(names: str, aliases: Mapping[str, str]) -> str:
    """Return SQL that maps aliases in an array of normalized header names to canonical names."""
    if not aliases:
        return names
    pairs = literals(name for pair in aliases.items() for name in pair)
    return f"transform({names}, name -> coalesce(try_element_at(map({pairs}), name), name))"


def with_header(files_df: DataFrame, csv: CsvFormat = CENSUS_CSV) -> DataFrame:
    """Replace ``content`` with a ``header`` array of normalized names, or null if unreadable."""
    first_record = f"regexp_extract({_text(csv)}, {literal(csv.record)}, 0)"
    names = f"IF(header != '', {_parse_header_names('header', csv)}, NULL)"
    headers_df = files_df.withColumn("header", expr(first_record)).drop("content")
    return headers_df.withColumn("header", expr(names))


def read_headers(files_df: DataFrame, csv: CsvFormat = CENSUS_CSV) -> DataFrame:
    """Return one row per readable file, with its normalized names in the ``header`` array."""
    return with_header(files_df.filter(HAS_RECORDS), csv)


def read_records(
    files_df: DataFrame, csv: CsvFormat = CENSUS_CSV, **header_exprs: str
) -> DataFrame:
    """Return one row per data record, with ``header_fields``, ``fields`` and ``record_no``.

    Each of ``header_exprs`` adds a column computed from the normalized ``header`` array. These are
    evaluated once per file, not once per record.
    """
    record_offset = RECORDS_BEFORE if RECORDS_BEFORE in files_df.columns else "0L"
    unquoted = f"transform(fields, f -> {_unquote('f')})"
    record_cols = to_named_columns(
        fields=unquoted, record_no=f"{record_offset} + place"
    )
    records_df = _explode_records(files_df, csv, header_exprs)
    return records_df.select(
        *_passthrough_columns(files_df), "header_fields", *header_exprs, *record_cols
    )


def scan_csv(
    files_df: DataFrame,
    columns: Sequence[str],
    aliases: Mapping[str, str] | None = None,
    csv: CsvFormat = CENSUS_CSV,
    headed: str | None = None,
) -> DataFrame:
    """Parse all files and return the requested ``columns`` as strings.

    Records with more fields than their header are skipped. For duplicate header names, the first
    occurrence is used. Missing values and columns absent from a file or a short record are null;
    all other values are unchanged. ``headed`` is a SQL expression giving the source header names
    of ``columns``, for cases where they vary by file.
    """
    header = rename_aliases("header", aliases or {})
    headed = headed or f"array({literals(columns)})"
    indices = f"transform({headed}, c -> int(array_position(names, c)) - 1)"
    indices = f"transform(array({header}), names -> {indices})[0]"
    passthrough = _passthrough_columns(files_df)
    return (
        _explode_records(files_df, csv, {"places": indices})
        # Filter with explode to avoid predicate pushdown, which would split each record twice.
        .selectExpr("*", f"explode(IF({FITS_HEADER}, array(true), array())) AS fits")
        .selectExpr(
            *passthrough,
            *(f"get(fields, places[{i}]) AS {c}" for i, c in enumerate(columns)),
        )
        .selectExpr(
            *passthrough, *(f"{_parse_value(column)} AS {column}" for column in columns)
        )
    )


def _explode_records(
    files_df: DataFrame, csv: CsvFormat, header_exprs: Mapping[str, str]
) -> DataFrame:
    """Return one row per data record, with its position (``place``) and raw ``fields``."""
    passthrough = _passthrough_columns(files_df)
    file_cols = [*passthrough, "header_fields", *header_exprs]
    return (
        files_df.select(*passthrough, *to_named_columns(records=_split_records(csv)))
        .withColumn("header", expr(_parse_header_names("get(records, 0)", csv)))
        .select(
            *passthrough,
            "records",
            *to_named_columns(header_fields="size(header)", **header_exprs),
        )
        .selectExpr(*file_cols, "posexplode_outer(records) AS (place, record)")
        .filter("place > 0")
        .select(
            *file_cols, "place", *to_named_columns(fields=_split_fields("record", csv))
        )
    )


def _passthrough_columns(files_df: DataFrame) -> list[str]:
    return [name for name in files_df.columns if name != "content"]


def _text(csv: CsvFormat) -> str:
    return f"decode(content, {literal(csv.encoding)})"


def _split_records(csv: CsvFormat) -> str:
    """Return SQL that splits a file into records, using a plain split if it has no quotes."""
    return rf"""IF(contains(content, X'22'),
        regexp_extract_all({_text(csv)}, {literal(csv.record)}, 0),
        array_remove(split(replace({_text(csv)}, '\r\n', '\n'), '\n'), ''))"""


def _split_fields(record: str, csv: CsvFormat) -> str:
    """Return SQL for a record's fields, retaining quotes. Uses a plain split if there are none."""
    separator = csv.separator_pattern
    field_pattern = literal(rf"\G((?:{csv.quoted_field})?+[^{separator}]*+){separator}")
    return f"""IF(contains({record}, '"'),
        regexp_extract_all(concat({record}, {literal(csv.separator)}), {field_pattern}, 1),
        split({record}, {literal(re.escape(csv.separator))}))"""


def _unquote(field: str) -> str:
    return f"""IF(startswith({field}, '"') AND endswith({field}, '"'),
        replace(substr({field}, 2, length({field}) - 2), '""', '"'), {field})"""


def _parse_value(field: str) -> str:
    """Return SQL that unquotes a field and converts missing-value tokens to null.

    Single-byte fields take a fast path: most census fields are a single digit, which can be
    neither quoted nor missing.
    """
    null_tokens = literals(
        [*MISSING_TOKENS, *(f'"{token}"' for token in MISSING_TOKENS)]
    )
    value = f"IF({field} IN ({null_tokens}), NULL, {_unquote(field)})"
    return f"IF(octet_length({field}) = 1, {field}, {value})"


def _parse_header_names(record: str, csv: CsvFormat) -> str:
    return normalize_headers(
        f"transform({_split_fields(record, csv)}, f -> {_unquote('f')})"
    )
