"""Convert Python values to SQL literals, and SQL expressions to aliased columns."""

from __future__ import annotations

from collections.abc import Iterable, Sequence

from pyspark.sql import Column
from pyspark.sql.functions import expr


def literal(value: str | int | None) -> str:
    if isinstance(value, str):
        escaped = value.replace("\\", "\\\\").replace("'", "\\'")
        return f"'{escaped}'"
    return "NULL" if value is None else str(value)


def literals(values: Iterable[str | int]) -> str:
    return ", ".join(map(literal, values))


def is_one_of(
    columns: Sequence[str], rows: Iterable[Sequence[str | int | None]]
) -> str:
    """Build a null-safe, multi-column IN predicate on ``rows``. Values must not contain a slash."""
    key_exprs = ", ".join(f"coalesce(string({column}), '')" for column in columns)
    keys = sorted(
        "/".join("" if value is None else str(value) for value in row) for row in rows
    )
    return f"concat_ws('/', {key_exprs}) IN ({literals(keys)})" if keys else "false"


def to_named_columns(**expressions: str) -> list[Column]:
    """Return one aliased column per keyword argument, for ``select`` and ``agg``."""
    return [
        expr(f"{expression} AS `{name}`") for name, expression in expressions.items()
    ]
