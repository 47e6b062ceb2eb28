"""DuckDB SQL for :mod:`rollcall.plans.quality`."""

from rollcall.census import COUNT_TABLES, TABLE_NAMES
from rollcall.plans.schools_sql import ACTIVE, KEY, count_where, union


def _check_queries(table: str) -> list[str]:
    checks = {
        "row_count": ("true", f"(SELECT count(*) FROM raw_{table})"),
        "school_id_not_null": ("co_entidade IS NULL", "0"),
        "year_in_range": ("nu_ano_censo NOT BETWEEN 2020 AND 2030", "0"),
    }
    return [
        f"""SELECT '{table}' AS table_name, '{name}' AS check_name,
                   {count_where(condition)} AS observed, {expected} AS expected FROM {table}"""
        for name, (condition, expected) in checks.items()
    ]


def quality_report_sql(condition: str) -> str:
    return f"""
        SELECT *, observed = expected AS passed,
               bool_and(observed = expected) OVER (PARTITION BY table_name) AS table_passed,
               bool_and(observed = expected) OVER () AS all_passed
        FROM ({union(check for table in TABLE_NAMES for check in _check_queries(table))})
        WHERE {condition}"""


QUALITY_REPORT = quality_report_sql("true")


def _key_row_count_sql(table: str) -> str:
    same_key = "r.nu_ano_censo = k.nu_ano_censo AND r.co_entidade = k.co_entidade"
    return f"(SELECT count(*) FROM {table} r WHERE {same_key})"


_DUPLICATE_ROW_COUNT = " + ".join(
    f"{_key_row_count_sql(t)} - {_key_row_count_sql(f'(SELECT DISTINCT * EXCLUDE (_loaded_at) FROM {t})')}"
    for t in TABLE_NAMES
)

REPEATED_KEY_AUDIT = f"""
    SELECT * EXCLUDE (active),
           active * greatest(turmas_rows, 1) * greatest(matriculas_rows, 1) AS joined_rows
    FROM (
        SELECT {KEY}, {", ".join(f"{_key_row_count_sql(t)} AS {t}_rows" for t in TABLE_NAMES)},
               {_DUPLICATE_ROW_COUNT} AS exact_copies, {_key_row_count_sql(ACTIVE)} AS active
        FROM ({" UNION ".join(f"SELECT {KEY} FROM {t}" for t in TABLE_NAMES)}) k)
    WHERE escolas_rows > 1 OR turmas_rows > 1 OR matriculas_rows > 1"""

_COVERAGE_CATEGORIES = (
    "null_key_rows",
    "orphan_rows",
    "inactive_rows",
    "used_rows",
    "silent_schools",
)

FACT_COVERAGE = union(f"""
    SELECT '{spec.name}' AS table_name, nu_ano_censo,
           {", ".join(f"{count_where(f'fate = {category!r}')} AS {category}" for category in _COVERAGE_CATEGORIES)}
    FROM (
        SELECT nu_ano_censo,
               CASE WHEN nu_ano_censo IS NULL OR co_entidade IS NULL THEN 'null_key_rows'
                    WHEN {_key_row_count_sql("escolas")} = 0 THEN 'orphan_rows'
                    WHEN {_key_row_count_sql(ACTIVE)} = 0 THEN 'inactive_rows'
                    ELSE 'used_rows' END AS fate
        FROM {spec.name} k
        UNION ALL
        SELECT nu_ano_censo, 'silent_schools'
        FROM (SELECT DISTINCT {KEY} FROM {ACTIVE}) ANTI JOIN {spec.name} USING ({KEY})
        UNION ALL
        SELECT nu_ano_censo, NULL FROM escolas)
    GROUP BY ALL""" for spec in COUNT_TABLES)

_NO_POWER = "in_energia_inexistente = 1"
_RULES = [
    ("escolas", "broadband_without_internet", "in_banda_larga = 1 AND in_internet = 0"),
    ("escolas", "mains_without_power", f"in_energia_rede_publica = 1 AND {_NO_POWER}"),
    *(
        (spec.name, rule, condition)
        for spec in COUNT_TABLES
        for total, *stages in [spec.columns[2:]]
        for rule, condition in {
            "negative_count": " OR ".join(
                f"{column} < 0" for column in (total, *stages)
            ),
            "total_below_stage": " OR ".join(f"{total} < {stage}" for stage in stages),
            "total_above_stages": f"{total} > "
            + " + ".join(f"{s}::BIGINT" for s in stages),
        }.items()
    ),
]

CONSISTENCY_CHECKS = union(
    f"""SELECT '{table}' AS table_name, {KEY}, '{rule}' AS rule, count(*) AS n_rows
        FROM {table} WHERE {condition} GROUP BY ALL"""
    for table, rule, condition in _RULES
)
