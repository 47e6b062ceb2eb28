"""Convert raw string columns to a table's typed schema."""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from datetime import UTC, datetime
from typing import Literal

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from rollcall.functions.literals import literal
from rollcall.functions.values import (
    is_invalid_row,
    row_validation_errors,
    typed,
    null_if_missing,
)
from rollcall.spec import LOADED_AT, TableSpec


def conform_columns(
    df: DataFrame, columns: Sequence[str], aliases: Mapping[str, str] | None = None
) -> DataFrame:
    """Select exactly ``columns``, cast to string, from a DataFrame with an arbitrary header.

    Source names are trimmed, lowercased and mapped through ``aliases`` before matching. If a name
    is duplicated, the first occurrence is used. Missing columns are filled with null.
    """
    header = [name.strip().lower() for name in df.columns]
    header = [(aliases or {}).get(name, name) for name in header]
    sources = {
        name: f"_{header.index(name)}" if name in header else "NULL" for name in columns
    }
    positional_df = df.toDF(*(f"_{index}" for index in range(len(header))))
    return positional_df.selectExpr(
        *(f"CAST({sources[name]} AS string) AS {name}" for name in columns)
    )


def normalize_nulls(df: DataFrame, columns: Sequence[str]) -> DataFrame:
    """Replace missing-value placeholders in ``columns`` with null."""
    return _replace_columns(df, {name: null_if_missing(name) for name in columns})


def enforce_constraints(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Pass raw rows through, failing the job with the errors of the first invalid row."""
    message = f"concat({literal(f'Faulty {spec.name} row: ')}, to_json({row_validation_errors(spec)}))"
    # spark_partition_id() prevents predicate pushdown. Spark would otherwise push the check below a
    # join, where it would fail on rows that the join filters out.
    return df.filter(
        f"IF({is_invalid_row(spec)}, raise_error({message}), spark_partition_id()) >= 0"
    )


def faulty_rows(df: DataFrame, spec: TableSpec) -> DataFrame:
    """Return the raw rows that fail validation, with their errors in a ``faults`` column."""
    return df.filter(is_invalid_row(spec)).withColumn(
        "faults", expr(row_validation_errors(spec))
    )


def cast_typed(
    df: DataFrame,
    spec: TableSpec,
    on_invalid: Literal["raise", "drop", "none"] = "raise",
) -> DataFrame:
    """Cast the data columns to their declared types, leaving other columns unchanged.

    ``on_invalid`` controls how invalid rows are handled: ``raise`` fails the job, ``drop`` filters
    them out, and ``none`` skips validation for input the caller has already validated.
    """
    if on_invalid == "raise":
        df = enforce_constraints(df, spec)
    elif on_invalid == "drop":
        df = df.filter(f"NOT {is_invalid_row(spec)}")
    elif on_invalid != "none":
        raise ValueError(f"Unknown way to treat faults: {on_invalid!r}")
    return _replace_columns(df, {field.name: typed(field) for field in spec.fields})


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def stamp_loaded_at(df: DataFrame, loaded_at: datetime | None = None) -> DataFrame:
    """Set ``_loaded_at`` to a constant timestamp, defaulting to the current UTC time."""
    timestamp = (loaded_at or utc_now()).isoformat(sep=" ")
    return df.withColumn(LOADED_AT, expr(f"TIMESTAMP_NTZ '{timestamp}'"))


def _replace_columns(df: DataFrame, expressions: Mapping[str, str]) -> DataFrame:
    return df.selectExpr(
        *(f"{expressions.get(name, f'`{name}`')} AS `{name}`" for name in df.columns)
    )
