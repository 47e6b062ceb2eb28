"""DuckDB SQL fragments for school data, shared by the other ``*_sql`` modules."""

from rollcall.census import ACCESSIBILITY_FLAGS

KEY = "nu_ano_censo, co_entidade"
ACTIVE = "(SELECT * FROM escolas WHERE tp_situacao_funcionamento = 1)"
CLASSES = f"(SELECT {KEY}, sum(qt_tur_bas)::BIGINT AS classes FROM turmas GROUP BY ALL)"
PUPILS = (
    f"(SELECT {KEY}, sum(qt_mat_bas)::BIGINT AS pupils FROM matriculas GROUP BY ALL)"
)

FEATURE_CONDITIONS = {
    "internet": "in_internet = 1",
    "broadband": "in_banda_larga = 1",
    "water": "in_agua_potavel = 1",
    "power": "in_energia_inexistente = 0",
    "accessible": f"1 IN ({', '.join(ACCESSIBILITY_FLAGS)})",
    "connected": "in_internet = 1 AND in_banda_larga = 1 AND in_energia_inexistente = 0",
}


def schools_by(*dimensions: str) -> str:
    """Build a subquery with one row per active school, year and combination of ``dimensions``.

    Each row includes the school's feature flags and its class and pupil totals.
    """
    features = [
        f"coalesce(bool_or({condition}), false) AS {name}"
        for name, condition in FEATURE_CONDITIONS.items()
    ]
    return f"""(
        SELECT * FROM (SELECT {", ".join([KEY, *dimensions, *features])} FROM {ACTIVE} GROUP BY ALL)
        LEFT JOIN {CLASSES} USING ({KEY}) LEFT JOIN {PUPILS} USING ({KEY}))"""


def rounded_ratio(numerator: str, denominator: str) -> str:
    """Build SQL that rounds the exact quotient to two decimals, half away from zero."""
    n = f"({numerator})::HUGEINT"
    d = f"nullif({denominator}, 0)::HUGEINT"
    hundredths = f"(200 * abs({n}) + abs({d})) // (2 * abs({d}))"
    return f"(sign({n}) * sign({d}) * ({hundredths}))::DOUBLE / 100"


def count_where(condition: str) -> str:
    return f"count(*) FILTER (WHERE {condition})"


def union(queries) -> str:
    return "\nUNION ALL\n".join(f"({query})" for query in queries)
