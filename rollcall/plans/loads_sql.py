"""DuckDB SQL for :mod:`rollcall.plans.loads`."""

from rollcall.census import COUNT_TABLES, TABLE_NAMES
from rollcall.plans.promotion_sql import WITH_LOADS, aliased_count_columns
from rollcall.plans.schools_sql import KEY, count_where, union

UPSERT_SCHOOLS = WITH_LOADS + "SELECT * FROM new_escolas"

UPSERT_COUNTS = WITH_LOADS + union(
    f"""SELECT '{spec.name}' AS table_name, load_id, {KEY}, {aliased_count_columns(spec)}
        FROM new_{spec.name}"""
    for spec in COUNT_TABLES
)

RESUME_INTERRUPTED_LOAD = WITH_LOADS + union(
    f"""
    SELECT '{table}' AS table_name, nu_ano_censo, count(*) AS n_rows, count(load_id) AS loaded_rows,
           count(DISTINCT co_entidade) AS schools, sum({count_expr})::BIGINT AS total
    FROM new_{table} GROUP BY ALL"""
    for table, count_expr in zip(
        TABLE_NAMES, ("NULL::INT", "qt_tur_bas", "qt_mat_bas"), strict=True
    )
)

PROMOTE_WITH_QUARANTINE = (
    WITH_LOADS + "SELECT * EXCLUDE (_loaded_at) FROM sound_escolas"
)

REPLACE_BY_KEY = WITH_LOADS + union(f"""
    SELECT '{table}' AS table_name, nu_ano_censo,
           {count_where("fate != 'inserted'")} AS rows_before,
           {count_where("fate = 'deleted'")} AS deleted,
           {count_where("fate = 'inserted'")} AS inserted,
           {count_where("fate != 'deleted'")} AS rows_after
    FROM (
        SELECT nu_ano_censo, 'kept' AS fate FROM {table} ANTI JOIN sound_{table} USING ({KEY})
        UNION ALL
        SELECT nu_ano_censo, 'deleted' FROM {table} SEMI JOIN sound_{table} USING ({KEY})
        UNION ALL
        SELECT nu_ano_censo, 'inserted' FROM sound_{table})
    GROUP BY ALL""" for table in TABLE_NAMES)

LOAD_STATS = WITH_LOADS + union(f"""
    SELECT load_id, '{table}' AS table_name, load_id NOT IN (FROM rejected) AS accepted, raw_rows,
           coalesce(deleted, 0) AS deleted, if(load_id IN (FROM rejected), 0, raw_rows) AS inserted
    FROM (SELECT load_id, count(*) AS raw_rows FROM raw_{table} GROUP BY ALL)
    LEFT JOIN (
        SELECT load_id, sum(replaced)::BIGINT AS deleted
        FROM (
            SELECT load_id,
                   lag(count(*)) OVER (PARTITION BY {KEY} ORDER BY load_id NULLS FIRST) AS replaced
            FROM (FROM {table} UNION ALL BY NAME FROM accepted_{table})
            WHERE nu_ano_censo IS NOT NULL AND co_entidade IS NOT NULL GROUP BY {KEY}, load_id)
        GROUP BY ALL) USING (load_id)""" for table in TABLE_NAMES)
