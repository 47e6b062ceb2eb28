"""DuckDB SQL for :mod:`rollcall.plans.indicators`."""

from rollcall.plans.schools_sql import (
    FEATURE_CONDITIONS,
    KEY,
    count_where,
    rounded_ratio,
    schools_by,
)

GROUP = "nu_ano_censo, sg_uf, tp_dependencia, tp_localizacao"
LABELS = """
    coalesce(MAP {1: 'Federal', 2: 'Estadual', 3: 'Municipal', 4: 'Privada'}[tp_dependencia],
             'Não Informado') AS ds_dependencia,
    coalesce(MAP {1: 'Urbana', 2: 'Rural'}[tp_localizacao], 'Não Informado') AS ds_localizacao"""

_PERCENTAGE_FEATURES = {
    "pct_com_internet": "internet",
    "pct_com_banda_larga": "broadband",
    "pct_com_agua_potavel": "water",
    "pct_com_energia": "power",
    "pct_com_acessibilidade": "accessible",
    "pct_escolas_conectadas": "connected",
}


def metrics_sql(conditions: dict[str, str]) -> str:
    percentages_sql = ", ".join(
        f"{rounded_ratio('100 * ' + count_where(conditions[feature]), 'total_escolas')} AS {name}"
        for name, feature in _PERCENTAGE_FEATURES.items()
    )
    return f"""
        count(DISTINCT co_entidade) AS total_escolas,
        sum(classes)::BIGINT AS total_turmas,
        sum(pupils)::BIGINT AS total_matriculas,
        {percentages_sql},
        {rounded_ratio("total_turmas", "total_escolas")} AS media_turmas_escola,
        {rounded_ratio("total_matriculas", "total_escolas")} AS media_alunos_escola,
        {rounded_ratio("total_matriculas", "total_turmas")} AS razao_alunos_turma"""


def joined_rows(prefix: str = "") -> str:
    """Return a subquery that left joins active school rows to their class and enrolment rows."""
    return f"""(
        SELECT *, qt_tur_bas AS classes, qt_mat_bas AS pupils
        FROM {prefix}escolas
        LEFT JOIN (SELECT {KEY}, qt_tur_bas FROM {prefix}turmas) USING ({KEY})
        LEFT JOIN (SELECT {KEY}, qt_mat_bas FROM {prefix}matriculas) USING ({KEY})
        WHERE tp_situacao_funcionamento = 1)"""


def gold(
    prefix: str = "", dimensions_sql: str = f"nu_ano_censo, sg_uf, {LABELS}"
) -> str:
    return f"SELECT {dimensions_sql}, {metrics_sql(FEATURE_CONDITIONS)} FROM {joined_rows(prefix)} GROUP BY {GROUP}"


INDICATOR_TABLE = gold()

INDICATORS_ONCE_PER_SCHOOL = f"""
    SELECT {GROUP}, {metrics_sql({feature: feature for feature in FEATURE_CONDITIONS})}
    FROM {schools_by("sg_uf", "tp_dependencia", "tp_localizacao")} GROUP BY {GROUP}"""

SCHOOL_WIDE_TABLE = f"""
    SELECT {KEY}, no_entidade, sg_uf, co_municipio, {LABELS},
           coalesce({FEATURE_CONDITIONS["accessible"]}, false) AS accessible,
           coalesce({FEATURE_CONDITIONS["connected"]}, false) AS connected,
           qt_tur_bas, qt_mat_bas
    FROM {joined_rows()}"""
