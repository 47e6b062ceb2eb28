"""DuckDB SQL for :mod:`rollcall.plans.identity`."""

from rollcall.census import ESCOLAS
from rollcall.plans.schools_sql import KEY

_DISTINCT_SCHOOL_NAMES = r"""(
    SELECT DISTINCT co_municipio, co_entidade,
           trim(regexp_replace(lower(no_entidade), '[ \t\n\v\f\r]+', ' ', 'g'), ' ') AS name
    FROM escolas WHERE co_municipio IS NOT NULL AND name != '')"""

DEDUPLICATE_SCHOOLS = f"""
    SELECT *, count(*) OVER (PARTITION BY {KEY}) AS source_rows FROM escolas
    QUALIFY 1 = row_number() OVER (
        PARTITION BY {KEY}
        ORDER BY _loaded_at DESC,
                 {" + ".join(f"({column} IS NULL)::INT" for column in ESCOLAS.columns)},
                 {", ".join(f"{column} NULLS LAST" for column in ESCOLAS.columns)})"""


def _most_frequent(column: str) -> str:
    return f"""(
        SELECT co_municipio, {column} FROM escolas WHERE {column} IS NOT NULL
        GROUP BY co_municipio, {column}
        QUALIFY 1 = row_number() OVER (PARTITION BY co_municipio ORDER BY count(*) DESC, {column})
    )"""


MUNICIPALITY_DIRECTORY = f"""
    SELECT co_municipio, no_municipio, sg_uf, spellings, schools
    FROM (SELECT co_municipio, count(DISTINCT no_municipio) AS spellings,
                 count(DISTINCT co_entidade) AS schools
          FROM escolas WHERE co_municipio IS NOT NULL GROUP BY ALL)
    LEFT JOIN {_most_frequent("no_municipio")} USING (co_municipio)
    LEFT JOIN {_most_frequent("sg_uf")} USING (co_municipio)"""

# DuckDB's edit distance counts bytes (up to four per code point), so it only prefilters candidate
# pairs. The final filter looks for an edit position where the names share both prefix and suffix.
SIMILAR_SCHOOL_NAMES = f"""
    WITH names AS (
        SELECT co_municipio, name, list(co_entidade) AS ids FROM {_DISTINCT_SCHOOL_NAMES} GROUP BY ALL),
    near AS MATERIALIZED (
        SELECT a.co_municipio, a.name AS name_a, b.name AS name_b,
               len(a.ids) AS schools_a, len(b.ids) AS schools_b,
               len(list_intersect(a.ids, b.ids)) AS shared_schools,
               greatest(length(a.name), length(b.name)) AS longer
        FROM names a JOIN names b ON a.co_municipio = b.co_municipio AND a.name < b.name
        WHERE abs(length(a.name) - length(b.name)) <= 1 AND levenshtein(a.name, b.name) <= 4)
    SELECT DISTINCT * EXCLUDE (longer, place)
    FROM (SELECT *, unnest(range(longer)) AS place FROM near)
    WHERE left(name_a, place) = left(name_b, place)
      AND right(name_a, longer - place - 1) = right(name_b, longer - place - 1)"""

SCHOOL_IDENTITY_CLUSTERS = f"""
    WITH RECURSIVE links AS (
        SELECT DISTINCT a.co_entidade AS school, b.co_entidade AS namesake
        FROM {_DISTINCT_SCHOOL_NAMES} a JOIN {_DISTINCT_SCHOOL_NAMES} b USING (co_municipio, name)),
    reach AS (
        SELECT DISTINCT co_entidade, co_entidade AS school FROM escolas
        UNION
        SELECT co_entidade, namesake FROM reach JOIN links USING (school))
    SELECT co_entidade, min(school) AS cluster_id, count(*) AS cluster_size
    FROM reach GROUP BY ALL"""
