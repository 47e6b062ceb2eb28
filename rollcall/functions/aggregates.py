"""Aggregate expressions for the per-entity metrics in indicator tables.

Pass ``entity_col`` if an entity may have several rows in a group. Omit it if there is already one
row per entity, to avoid a distinct count.
"""

from __future__ import annotations

from rollcall.functions.ratios import percentage, rounded_quotient


def count_entities(entity_col: str | None = None) -> str:
    return f"count(DISTINCT {entity_col})" if entity_col else "count(*)"


def sum_measures(**measures: str) -> dict[str, str]:
    """Build a sum per keyword argument. A group with only nulls sums to null, not zero."""
    return {name: f"sum({measure})" for name, measure in measures.items()}


def percentage_where(match_expr: str, entity_col: str | None = None) -> str:
    """Compute matching rows per 100 entities. ``match_expr`` is a predicate or a match count."""
    return percentage(
        f"coalesce(sum(CAST({match_expr} AS bigint)), 0)", count_entities(entity_col)
    )


def per_entity_mean(measure: str, entity_col: str | None = None) -> str:
    """Compute the mean per entity. Unlike ``avg``, the denominator includes entities with nulls."""
    return rounded_quotient(f"sum({measure})", count_entities(entity_col))


def ratio_of_sums(numerator: str, denominator: str) -> str:
    return rounded_quotient(f"sum({numerator})", f"sum({denominator})")
