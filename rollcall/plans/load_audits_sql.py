"""DuckDB SQL for :mod:`rollcall.plans.load_audits`."""

from rollcall.census import COUNT_TABLES, TABLE_NAMES, TABLES
from rollcall.plans.promotion_sql import (
    WITH_LOADS,
    fault,
    is_missing,
    aliased_count_columns,
    typed,
)
from rollcall.plans.schools_sql import KEY, count_where, union

LOAD_FAULTS = union(
    f"""
    SELECT '{spec.name}' AS table_name, load_id, '{field.name}' AS column_name,
           if({is_missing(field.name)}, NULL, {field.name}) AS value, {fault(field)} AS fault,
           count(*) AS n_rows
    FROM raw_{spec.name} WHERE fault IS NOT NULL GROUP BY ALL"""
    for spec in TABLES
    for field in spec.fields
)

_QUALITY_GATE_COUNTS = union(
    f"""
    SELECT load_id, '{table}' AS table_name, count(*) AS raw_rows,
           {count_where("accepted")} AS silver_rows,
           {count_where("accepted AND co_entidade IS NULL")} AS null_school_ids,
           {count_where("accepted AND nu_ano_censo NOT BETWEEN 2020 AND 2030")} AS invalid_years
    FROM (SELECT *, load_id NOT IN (FROM rejected) AS accepted FROM typed_{table}) GROUP BY ALL"""
    for table in TABLE_NAMES
)

LOAD_QUALITY_GATE = f"""{WITH_LOADS}
    SELECT *, bool_and(passed) OVER (PARTITION BY load_id) AS load_passed
    FROM (SELECT *, silver_rows = raw_rows AND null_school_ids = 0 AND invalid_years = 0 AS passed
          FROM ({_QUALITY_GATE_COUNTS}))"""

COLUMN_PROFILE = union(f"""
    SELECT '{spec.name}' AS table_name, '{field.name}' AS column_name, count(*) AS n_rows,
           {count_where("is_missing")} AS missing,
           {count_where("NOT is_missing AND value IS NULL")} AS bad,
           count(DISTINCT value) AS distinct_values,
           {"NULL" if field.is_text else "min(value)"}::BIGINT AS min_value,
           {"NULL" if field.is_text else "max(value)"}::BIGINT AS max_value,
           (max(length(written)) FILTER (WHERE NOT is_missing))::INT AS max_length
    FROM (SELECT {field.name} AS written, {is_missing(field.name)} AS is_missing,
                 {typed(field)} AS value
          FROM raw_{spec.name})""" for spec in TABLES for field in spec.fields)

SUPERSEDED_ROWS = WITH_LOADS + union(f"""
    SELECT '{spec.name}' AS table_name, {KEY}, {aliased_count_columns(spec)}, _loaded_at, replaced_by
    FROM {spec.name}
    JOIN (SELECT {KEY}, min(load_id) AS replaced_by FROM accepted_{spec.name} GROUP BY ALL)
    USING ({KEY})""" for spec in COUNT_TABLES)

LOAD_CHANGE_FEED = WITH_LOADS + union(
    f"""
    SELECT '{spec.name}' AS table_name, {KEY}, load_id,
           coalesce(len(was), 0) AS old_rows, len(now) AS new_rows,
           CASE WHEN was IS NULL THEN 'insert' WHEN was = now THEN 'unchanged' ELSE 'update' END
               AS change
    FROM (SELECT {KEY}, load_id, {sorted_rows_expr} AS now FROM new_{spec.name} GROUP BY {KEY}, load_id)
    LEFT JOIN (SELECT {KEY}, {sorted_rows_expr} AS was FROM {spec.name} GROUP BY {KEY}) USING ({KEY})
    WHERE load_id IS NOT NULL AND nu_ano_censo IS NOT NULL AND co_entidade IS NOT NULL"""
    for spec in TABLES
    for sorted_rows_expr in [f"list_sort(list(struct_pack({', '.join(spec.columns)})))"]
)

ENROLMENT_VERSION_HISTORY = f"""{WITH_LOADS}
    SELECT {KEY}, row_number() OVER versions::INT AS version, load_id,
           lead(load_id) OVER versions AS replaced_by, n_rows, pupils,
           pupils - lag(pupils) OVER versions AS pupils_change
    FROM (
        SELECT {KEY}, load_id, count(*) AS n_rows, sum(qt_mat_bas)::BIGINT AS pupils
        FROM (FROM matriculas UNION ALL BY NAME FROM accepted_matriculas)
        SEMI JOIN accepted_matriculas USING ({KEY}) GROUP BY ALL)
    WINDOW versions AS (PARTITION BY {KEY} ORDER BY load_id NULLS FIRST)"""
