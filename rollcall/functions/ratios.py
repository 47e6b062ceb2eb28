"""Ratios rounded to two decimals from their exact value.

Floating point rounds 201/200 to 1.00, because the nearest double is just below the midpoint. These
expressions use integer division instead, and convert to double only at the end.
"""

from __future__ import annotations


def rounded_quotient(numerator: str, denominator: str, factor: int = 1) -> str:
    """Compute ``factor * numerator / denominator`` for two integers, rounded half away from zero.

    The result is null if either is null or the denominator is zero.
    """
    # Truncating to three decimals keeps the digit that determines the rounding.
    scaled = f"CAST({numerator} AS decimal(20, 0)) * {1000 * factor}"
    thousandths = f"{scaled} div nullif({denominator}, 0)"
    return f"(round({thousandths}, -1) / 1000D)"


def percentage(part: str, total: str) -> str:
    return rounded_quotient(part, total, factor=100)


def growth_percent(current: str, previous: str) -> str:
    """Compute the unrounded percentage change; null if ``previous`` is null or zero."""
    return f"(100D * (({current}) - ({previous})) / nullif({previous}, 0))"
