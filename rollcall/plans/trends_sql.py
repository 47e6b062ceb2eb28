"""DuckDB SQL for :mod:`rollcall.plans.trends`."""

from rollcall.plans.schools_sql import (
    ACTIVE,
    FEATURE_CONDITIONS,
    KEY,
    PUPILS,
    count_where,
    schools_by,
    union,
)

_PREVIOUS_YEAR_JOIN_CONDITION = (
    "was.co_entidade = now.co_entidade AND was.nu_ano_censo = now.nu_ano_censo - 1"
)

ENROLMENT_JUMPS = f"""
    SELECT now.nu_ano_censo, now.co_entidade, was.pupils AS previous_pupils, now.pupils,
           if(now.pupils > was.pupils, 'up', 'down') AS direction, now.pupils / was.pupils AS factor
    FROM {PUPILS} now JOIN {PUPILS} was ON {_PREVIOUS_YEAR_JOIN_CONDITION}
    WHERE now.pupils > 0 AND was.pupils > 0
      AND greatest(now.pupils, was.pupils) >= 2 * least(now.pupils, was.pupils)"""

STATE_YEAR_OVER_YEAR = f"""
    WITH schools AS {schools_by("sg_uf")},
    states AS (
        SELECT now.nu_ano_censo, now.sg_uf, count(*) AS schools, sum(now.pupils)::BIGINT AS pupils,
               100 * sum(now.pupils - was.pupils)
                   / nullif(sum(was.pupils + 0 * now.pupils), 0) AS same
        FROM schools now
        LEFT JOIN schools was ON {_PREVIOUS_YEAR_JOIN_CONDITION} AND was.sg_uf IS NOT DISTINCT FROM now.sg_uf
        GROUP BY ALL)
    SELECT now.* EXCLUDE (same), was.schools AS previous_schools, was.pupils AS previous_pupils,
           100 * (now.pupils - was.pupils) / nullif(was.pupils, 0) AS growth_pct,
           now.same AS same_school_growth_pct
    FROM states now LEFT JOIN states was
      ON was.nu_ano_censo = now.nu_ano_censo - 1 AND was.sg_uf IS NOT DISTINCT FROM now.sg_uf"""

_ATTRIBUTES = "co_municipio, tp_dependencia, tp_localizacao, tp_situacao_funcionamento"

SCHOOL_ATTRIBUTE_HISTORY = f"""
    WITH yearly AS (
        SELECT {KEY}, {", ".join(f"min({name}) AS {name}" for name in _ATTRIBUTES.split(", "))}
        FROM escolas GROUP BY {KEY}),
    islands AS (
        SELECT *, nu_ano_censo - row_number() OVER (
            PARTITION BY co_entidade, {_ATTRIBUTES} ORDER BY nu_ano_censo) AS island
        FROM yearly),
    runs AS (
        SELECT co_entidade, min(nu_ano_censo) AS first_year, max(nu_ano_censo) AS last_year,
               {_ATTRIBUTES}
        FROM islands GROUP BY co_entidade, island, {_ATTRIBUTES})
    SELECT co_entidade,
           row_number() OVER (PARTITION BY co_entidade ORDER BY first_year)::INT AS version,
           first_year, last_year, {_ATTRIBUTES},
           last_year = max(last_year) OVER (PARTITION BY co_entidade) AS is_latest
    FROM runs"""

SCHOOL_OPENINGS_CLOSURES = f"""
    WITH active AS (
        SELECT * FROM (SELECT {KEY}, min(sg_uf) AS sg_uf FROM {ACTIVE} GROUP BY ALL)
        LEFT JOIN {PUPILS} USING ({KEY})),
    events AS (
        SELECT {KEY},
               if(nu_ano_censo > (SELECT min(nu_ano_censo) FROM active ever
                                  WHERE ever.co_entidade = now.co_entidade),
                  'reopened', 'opened') AS event,
               sg_uf, pupils
        FROM active now ANTI JOIN active was ON {_PREVIOUS_YEAR_JOIN_CONDITION}
        UNION ALL
        SELECT nu_ano_censo + 1, co_entidade, 'closed', sg_uf, pupils
        FROM active was ANTI JOIN active now ON {_PREVIOUS_YEAR_JOIN_CONDITION})
    SELECT * FROM events
    WHERE nu_ano_censo IN (SELECT nu_ano_censo FROM escolas)
      AND nu_ano_censo - 1 IN (SELECT nu_ano_censo FROM escolas)"""

INFRASTRUCTURE_TRANSITIONS = f"WITH schools AS MATERIALIZED {schools_by()} " + union(
    f"""
    SELECT now.nu_ano_censo, '{feature}' AS feature,
           {count_where(f"now.{feature} > was.{feature}")} AS gained,
           {count_where(f"now.{feature} < was.{feature}")} AS lost,
           {count_where(f"now.{feature} AND was.{feature}")} AS kept,
           {count_where(f"NOT (now.{feature} OR was.{feature})")} AS still_without
    FROM schools now JOIN schools was ON {_PREVIOUS_YEAR_JOIN_CONDITION} GROUP BY ALL"""
    for feature in FEATURE_CONDITIONS
)

CONNECTIVITY_PROJECTION = f"""
    WITH RECURSIVE schools AS (
        SELECT * FROM {schools_by("co_municipio")}
        WHERE co_municipio IS NOT NULL AND nu_ano_censo <= 2024),
    rates AS (
        SELECT now.co_municipio,
               avg(now.connected::INT) FILTER (WHERE NOT was.connected) AS gain,
               avg(1 - now.connected::INT) FILTER (WHERE was.connected) AS loss
        FROM schools now JOIN schools was ON {_PREVIOUS_YEAR_JOIN_CONDITION} AND was.co_municipio = now.co_municipio
        GROUP BY ALL),
    projected AS (
        SELECT co_municipio, 2024 AS year,
               coalesce(gain, 0) AS gain, coalesce(loss, 0) AS loss, share
        FROM (SELECT co_municipio, avg(connected::INT) AS share
              FROM schools WHERE nu_ano_censo = 2024 GROUP BY ALL)
        LEFT JOIN rates USING (co_municipio)
        UNION ALL
        SELECT co_municipio, year + 1, gain, loss, share * (1 - loss) + (1 - share) * gain
        FROM projected WHERE year < 2030)
    SELECT * FROM projected"""
