"""DuckDB SQL for the final results of :mod:`rollcall.streaming.upserts`."""

from rollcall.census import ESCOLAS, MATRICULAS
from rollcall.plans.promotion_sql import WITH_LOADS, upsert_sql
from rollcall.plans.schools_sql import FEATURE_CONDITIONS

STREAM_UPSERT_ENROLMENTS = (
    f"{WITH_LOADS} SELECT * FROM {upsert_sql(MATRICULAS, 'sound_matriculas')}"
)

_SCHOOLS = "count(DISTINCT co_entidade)"

STREAM_STATE_TOTALS = f"""{WITH_LOADS}
    SELECT nu_ano_censo, sg_uf, {_SCHOOLS} AS schools,
           {_SCHOOLS} FILTER (WHERE {FEATURE_CONDITIONS["connected"]}) AS connected_schools,
           {_SCHOOLS} FILTER (WHERE {FEATURE_CONDITIONS["accessible"]}) AS accessible_schools
    FROM {upsert_sql(ESCOLAS, "sound_escolas")} WHERE tp_situacao_funcionamento = 1 GROUP BY ALL"""
