"""DuckDB SQL for :mod:`rollcall.plans.steps`."""

from rollcall.census import COUNT_TABLES, ESCOLAS
from rollcall.plans.indicators_sql import LABELS, metrics_sql, joined_rows
from rollcall.plans.promotion_sql import WITH_LOADS, is_missing, aliased_count_columns
from rollcall.plans.quality_sql import quality_report_sql
from rollcall.plans.reports_sql import (
    BY_SCHOOL_SIZE,
    DISPLAY_EXPRESSIONS,
    IN_GOLD_ORDER,
)
from rollcall.plans.schools_sql import (
    ACTIVE,
    FEATURE_CONDITIONS,
    KEY,
    PUPILS,
    schools_by,
    union,
)

NORMALIZE_NULLS = f"""
    SELECT * REPLACE ({", ".join(f"if({is_missing(c)}, NULL, {c}) AS {c}" for c in ESCOLAS.columns)})
    FROM raw_escolas"""

CAST_TYPED = WITH_LOADS + union(
    f"""SELECT '{spec.name}' AS table_name, load_id, {KEY}, {aliased_count_columns(spec)}, _loaded_at
        FROM sound_{spec.name}"""
    for spec in COUNT_TABLES
)

ENFORCE_CONSTRAINTS = WITH_LOADS + "SELECT * FROM accepted_escolas"

STAMP_LOADED_AT = (
    "SELECT * REPLACE (max(_loaded_at) OVER () AS _loaded_at) FROM raw_escolas"
)

EXPECT_ROW_COUNT = quality_report_sql("check_name = 'row_count'")
EXPECT_NOT_NULL = quality_report_sql("check_name = 'school_id_not_null'")
EXPECT_BETWEEN = quality_report_sql("check_name = 'year_in_range'")

FILTER_ACTIVE = f"SELECT * FROM {ACTIVE}"

DECODE_CODES = f"""
    SELECT tp_dependencia, tp_localizacao, {LABELS}, count(*) AS n_rows FROM escolas GROUP BY ALL"""

ANY_FLAG = f"SELECT {KEY}, accessible FROM {schools_by()}"
ALL_FLAGS = f"SELECT {KEY}, connected FROM {schools_by()}"

JOIN_FACTS = f"""
    SELECT * FROM (SELECT {KEY}, tp_situacao_funcionamento FROM escolas)
    LEFT JOIN (SELECT * EXCLUDE (_loaded_at) FROM turmas) USING ({KEY})
    LEFT JOIN (SELECT * EXCLUDE (_loaded_at) FROM matriculas) USING ({KEY})"""


def _municipality_metrics_sql(columns: str) -> str:
    return f"""
        SELECT nu_ano_censo, co_municipio, {columns}
        FROM (SELECT nu_ano_censo, co_municipio, {metrics_sql(FEATURE_CONDITIONS)}
              FROM {joined_rows()} GROUP BY nu_ano_censo, co_municipio)"""


COUNT_ENTITIES = _municipality_metrics_sql("total_escolas")
SUM_MEASURES = _municipality_metrics_sql("total_turmas, total_matriculas")
SHARE_WHERE = _municipality_metrics_sql("COLUMNS('^pct_')")
PER_ENTITY_MEAN = _municipality_metrics_sql("media_turmas_escola, media_alunos_escola")
RATIO_OF_SUMS = _municipality_metrics_sql("razao_alunos_turma")

TOP_K = f"SELECT place::INT AS rank, * EXCLUDE (place) FROM {BY_SCHOOL_SIZE} WHERE place <= 3"

RANK_ROWS = f"""
    SELECT *, row_number() OVER (
        PARTITION BY nu_ano_censo ORDER BY pupils DESC NULLS LAST, co_entidade) AS position
    FROM {PUPILS} WHERE nu_ano_censo IS NOT NULL AND co_entidade IS NOT NULL"""

_DISPLAY_COLUMNS = ", ".join(
    f'{expr} AS "{heading}"' for heading, expr in DISPLAY_EXPRESSIONS.items()
)

FORMAT_REPORT = f"SELECT place AS position, {_DISPLAY_COLUMNS} FROM {IN_GOLD_ORDER}"
