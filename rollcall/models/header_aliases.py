"""Schema matching to detect unknown CSV columns that are renamed table columns.

A renamed column is silently loaded as null. Detection uses three signals: the names are similar,
the two columns never appear in the same file, and the value distribution matches historical data.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import broadcast, desc, explode, expr

from rollcall.census import HEADER_ALIASES, TABLES
from rollcall.functions.literals import literals, to_named_columns
from rollcall.functions.values import parse_integer, null_if_missing
from rollcall.operators.frames import union_per_table
from rollcall.operators.ordering import top_k
from rollcall.plans.deliveries import IS_KNOWN_TABLE, TABLE_COLUMNS, open_cells
from rollcall.session import checkpoint
from rollcall.sources import delimited
from rollcall.sources.dataset import Dataset
from rollcall.spec import TableSpec

SUGGEST_FROM_SCORE = 0.65

_HEADER_KEY = ["table_name", "header_name"]
_NAMES = delimited.rename_aliases("header", HEADER_ALIASES)
_ABSENT_COLUMNS = f"array_except({TABLE_COLUMNS}, names)"
_TEXT_BIN = -2


def suggest_header_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the best-matching table column for each unknown header name.

    Candidates are the columns missing from at least one file with that header. ``score`` is the
    geometric mean of ``name_similarity``, ``absent_share`` (the fraction of those files missing the
    column) and ``value_overlap``, so one low value is enough to reject a match. Rows flagged as
    ``suggested`` should be added to the alias list.
    """
    data = Dataset(spark, data_dir)
    files = (
        data.read("csv_files").filter(IS_KNOWN_TABLE).select("table_name", "content")
    )
    candidates = _find_alias_candidates(files)
    # Safe to broadcast: at most 35 histogram bins for each of the 38 table columns.
    history_histograms = broadcast(
        union_per_table(TABLES, lambda spec: _history_histograms(data, spec))
    )
    overlap = (
        "sum(least(share, nvl(history_share, 0D))) FILTER (WHERE share IS NOT NULL)"
    )
    max_name_length = "greatest(length(header_name), length(column_name))"
    name_similarity = f"1 - levenshtein(header_name, column_name) / {max_name_length}"
    score = "cbrt(name_similarity * absent_share * nvl(value_overlap, 0.5D))"
    scored = (
        candidates.join(_unknown_column_histograms(files), _HEADER_KEY, "left")
        .join(history_histograms, ["table_name", "column_name", "shape"], "left")
        .groupBy(*candidates.columns)
        .agg(*to_named_columns(value_overlap=f"round({overlap}, 4)"))
        .withColumn("name_similarity", expr(name_similarity))
        .withColumn("score", expr(score))
    )
    return top_k(scored, [desc("score"), "column_name"], 1, by=_HEADER_KEY).selectExpr(
        *_HEADER_KEY,
        "column_name",
        "files",
        *(
            f"round({name}, 4) AS {name}"
            for name in ("name_similarity", "absent_share")
        ),
        "value_overlap",
        "round(score, 4) AS score",
        f"score >= {SUGGEST_FROM_SCORE} AS suggested",
    )


def _find_alias_candidates(files: DataFrame) -> DataFrame:
    """Pair each unknown header with the columns missing from its files (at most 22 per table)."""
    layouts = checkpoint(
        delimited.read_headers(files)
        .groupBy("table_name", *to_named_columns(names=_NAMES))
        .count()
        .selectExpr(
            "*", f"explode(array_except(names, {TABLE_COLUMNS})) AS header_name"
        )
    )
    missing_columns = layouts.withColumn("column_name", explode(expr(_ABSENT_COLUMNS)))
    return (
        missing_columns.groupBy(*_HEADER_KEY, "column_name")
        .agg(F.sum("count").alias("lacking"))
        .join(
            layouts.groupBy(*_HEADER_KEY).agg(F.sum("count").alias("files")),
            _HEADER_KEY,
        )
        .selectExpr(
            *_HEADER_KEY, "column_name", "files", "lacking / files AS absent_share"
        )
    )


def _magnitude_bin(number: str) -> str:
    """Build a binning expression: -1 for negatives, 0 for zero, then one bin per factor of four."""
    return f"IF({number} > 0, 1 + int(ceil(log2({number}) / 2)), int(sign({number})))"


def _with_shares(counts: DataFrame, by: list[str], output_col: str) -> DataFrame:
    share_expr = (
        f"count / sum(count) OVER (PARTITION BY {', '.join(by)}) AS {output_col}"
    )
    return counts.filter("shape IS NOT NULL").selectExpr(*by, "shape", share_expr)


def _unknown_column_histograms(files: DataFrame) -> DataFrame:
    unknown_columns = f"""filter(
        transform({_NAMES}, (name, place) -> named_struct('header_name', name, 'place', place)),
        column -> NOT array_contains({TABLE_COLUMNS}, column.header_name))"""
    bin_expr = f"nvl({_magnitude_bin('number')}, {_TEXT_BIN})"
    counts = (
        delimited.read_records(open_cells(files), unknown=unknown_columns)
        .selectExpr("table_name", "fields", "inline(unknown)")
        .select(
            *_HEADER_KEY, *to_named_columns(text=null_if_missing("get(fields, place)"))
        )
        .filter("text IS NOT NULL")
        .select(*_HEADER_KEY, *to_named_columns(number=parse_integer("text", "bigint")))
        .groupBy(*_HEADER_KEY, *to_named_columns(shape=bin_expr))
        .count()
    )
    return _with_shares(counts, _HEADER_KEY, "share")


def _history_histograms(data: Dataset, spec: TableSpec) -> DataFrame:
    bin_exprs = ", ".join(
        (
            f"nvl2({field.name}, {_TEXT_BIN}, NULL)"
            if field.is_text
            else _magnitude_bin(field.name)
        )
        for field in spec.fields
    )
    counts = (
        data.silver(spec)
        .selectExpr(f"posexplode(array({bin_exprs})) AS (place, shape)")
        .groupBy("place", "shape")
        .count()
        .selectExpr("*", f"array({literals(spec.columns)})[place] AS column_name")
    )
    return _with_shares(counts, ["column_name"], "history_share")
