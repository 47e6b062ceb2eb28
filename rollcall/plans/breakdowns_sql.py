"""DuckDB reference queries for :mod:`rollcall.plans.breakdowns`."""

from rollcall.census import EDUCATION_STAGES
from rollcall.plans.schools_sql import (
    ACTIVE,
    KEY,
    count_where,
    rounded_ratio,
    schools_by,
    union,
)


def _cube_level(rolled_up: int) -> str:
    schools = schools_by(
        f"{'NULL::VARCHAR' if rolled_up & 4 else 'sg_uf'} AS state",
        f"{'NULL::SMALLINT' if rolled_up & 2 else 'tp_dependencia'} AS owner",
        f"{'NULL::SMALLINT' if rolled_up & 1 else 'tp_localizacao'} AS location",
    )
    return f"""
        SELECT nu_ano_censo, state AS sg_uf, owner AS tp_dependencia, location AS tp_localizacao,
               {rolled_up} AS rolled_up, count(*) AS schools,
               {count_where("connected")} AS connected_schools,
               {count_where("accessible")} AS accessible_schools,
               sum(classes)::BIGINT AS classes, sum(pupils)::BIGINT AS pupils
        FROM {schools} GROUP BY ALL"""


INDICATOR_CUBE = union(map(_cube_level, range(8)))

MUNICIPALITY_RANKING = f"""
    SELECT *,
           rank() OVER (PARTITION BY nu_ano_censo, sg_uf ORDER BY pct_connected DESC)::INT AS rank
    FROM (
        SELECT nu_ano_censo, sg_uf, co_municipio,
               count(*) AS schools, sum(pupils)::BIGINT AS pupils,
               {rounded_ratio("100 * " + count_where("connected"), "count(*)")} AS pct_connected
        FROM {schools_by("sg_uf", "co_municipio")} WHERE co_municipio IS NOT NULL GROUP BY ALL)"""

STAGE_INDICATORS = union(f"""
    SELECT nu_ano_censo, sg_uf, '{stage}' AS stage, {count_where("p > 0")} AS schools_offering,
           sum(c)::BIGINT AS classes, sum(p)::BIGINT AS pupils,
           {rounded_ratio("sum(p)", "sum(c)")} AS pupils_per_class
    FROM (SELECT DISTINCT {KEY}, sg_uf FROM {ACTIVE})
    LEFT JOIN (SELECT {KEY}, sum(qt_tur_{stage}) AS c FROM turmas GROUP BY ALL) USING ({KEY})
    LEFT JOIN (SELECT {KEY}, sum(qt_mat_{stage}) AS p FROM matriculas GROUP BY ALL) USING ({KEY})
    GROUP BY ALL""" for stage in EDUCATION_STAGES)

INFRASTRUCTURE_GAPS = f"""
    SELECT nu_ano_censo, sg_uf, NOT water AS lacks_water, NOT power AS lacks_power,
           NOT internet AS lacks_internet, NOT accessible AS lacks_access,
           count(*) AS schools, sum(pupils)::BIGINT AS pupils
    FROM {schools_by("sg_uf")} GROUP BY ALL"""

MOST_CROWDED_SCHOOLS = f"""
    SELECT nu_ano_censo, sg_uf,
           row_number() OVER (
               PARTITION BY nu_ano_censo, sg_uf ORDER BY pupils_per_class DESC, co_entidade
           )::INT AS rank,
           co_entidade, classes, pupils, pupils_per_class
    FROM (SELECT *, {rounded_ratio("pupils", "classes")} AS pupils_per_class FROM {schools_by("sg_uf")})
    WHERE classes > 0 AND pupils > 0
    QUALIFY rank <= 3"""

CLASS_SIZE_PERCENTILES = f"""
    WITH sized AS (
        SELECT nu_ano_censo, tp_dependencia, pupils / classes AS size,
               count(*) OVER up_to AS schools_up_to, count(*) OVER everyone AS all_schools,
               sum(pupils) OVER up_to AS pupils_up_to, sum(pupils) OVER everyone AS all_pupils
        FROM {schools_by("tp_dependencia")} WHERE classes > 0 AND pupils > 0
        WINDOW everyone AS (PARTITION BY nu_ano_censo, tp_dependencia),
               up_to AS (PARTITION BY nu_ano_censo, tp_dependencia ORDER BY pupils / classes))
    SELECT nu_ano_censo, tp_dependencia, count(*) AS schools,
           min(size) FILTER (WHERE 10 * schools_up_to >= all_schools) AS p10,
           min(size) FILTER (WHERE 2 * schools_up_to >= all_schools) AS p50,
           min(size) FILTER (WHERE 10 * schools_up_to >= 9 * all_schools) AS p90,
           min(size) FILTER (WHERE 2 * pupils_up_to >= all_pupils) AS pupil_median
    FROM sized GROUP BY ALL"""
