"""DuckDB SQL for :mod:`rollcall.plans.reports`."""

from rollcall.plans.indicators import COLUMNS, METRICS
from rollcall.plans.indicators_sql import INDICATOR_TABLE as _GOLD
from rollcall.plans.reports import HEADINGS
from rollcall.plans.schools_sql import union


def _ranked_sql(order_by: str) -> str:
    tie_breakers = ", ".join(f"{column} NULLS LAST" for column in COLUMNS)
    row_number = f"row_number() OVER (ORDER BY {order_by}, {tie_breakers})"
    return f"(SELECT {row_number} AS place, * FROM ({_GOLD}))"


def _display_sql(column: str) -> str:
    if column not in METRICS:
        return f"coalesce({column}::VARCHAR, '0')"
    return rf"regexp_replace(printf('%.2f', coalesce({column}, 0)::DOUBLE), '(\.00|0)$', '')"


DISPLAY_EXPRESSIONS = dict(zip(HEADINGS, map(_display_sql, COLUMNS), strict=True))
BY_SCHOOL_SIZE = _ranked_sql("media_alunos_escola DESC NULLS LAST")
IN_GOLD_ORDER = _ranked_sql("""nu_ano_censo, media_alunos_escola DESC NULLS LAST,
    pct_escolas_conectadas DESC NULLS LAST, pct_com_acessibilidade DESC NULLS LAST""")

INDICATOR_PREVIEW = f"""
    SELECT place::INT AS rank, * EXCLUDE (place) FROM {IN_GOLD_ORDER} WHERE place <= 3"""

ORDER_INDICATORS = f"SELECT place AS position, * EXCLUDE (place) FROM {IN_GOLD_ORDER}"

INDICATOR_REPORT = f"WITH ordered AS MATERIALIZED {IN_GOLD_ORDER} " + union(
    f"SELECT place AS position, '{heading}' AS label, {display} AS display FROM ordered"
    for heading, display in DISPLAY_EXPRESSIONS.items()
)

DASHBOARD_TOP_THREE = f"""
    SELECT place::INT AS rank, nu_ano_censo, coalesce(sg_uf, '0') AS sg_uf,
           ds_dependencia, ds_localizacao,
           coalesce(media_alunos_escola, 0) AS media_alunos_escola,
           replace(printf('%,d', total_escolas), ',', '.') AS escolas_text,
           replace(printf('%,d', coalesce(total_matriculas, 0)), ',', '.') AS matriculas_text,
           printf('%.1f', coalesce(razao_alunos_turma, 0)) AS alunos_turma_text,
           pct_com_acessibilidade, pct_escolas_conectadas
    FROM {BY_SCHOOL_SIZE} WHERE place <= 3"""
