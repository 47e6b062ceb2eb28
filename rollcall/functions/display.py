"""Number formatting for reports. Nulls are formatted as zero."""

from __future__ import annotations


def format_thousands(expr: str) -> str:
    """Format with the Brazilian thousands separator: ``12.345``."""
    return f"translate(format_number(coalesce({expr}, 0), 0), ',', '.')"


def format_one_decimal(expr: str) -> str:
    """Format with exactly one decimal, rounding the binary value half to even: ``20.0``."""
    return f"replace(format_number(CAST(coalesce({expr}, 0) AS double), 1), ',', '')"


def format_trimmed_decimal(expr: str) -> str:
    """Format with at most two decimals and no trailing zeros: ``100``, ``66.67``, ``5.5``."""
    fixed_point = f"CAST(CAST(coalesce({expr}, 0) AS decimal(38, 2)) AS string)"
    return f"trim(TRAILING '.' FROM trim(TRAILING '0' FROM {fixed_point}))"
