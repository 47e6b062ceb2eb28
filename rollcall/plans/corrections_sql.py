"""DuckDB SQL for :mod:`rollcall.plans.corrections`."""

from rollcall.census import TABLE_NAMES, TABLES
from rollcall.plans.indicators_sql import GROUP
from rollcall.plans.promotion_sql import WITH_LOADS, upsert_sql
from rollcall.plans.schools_sql import KEY, count_where, union

_FAILING_LOADS_SQL = union(
    f"""SELECT load_id FROM accepted_{table}
        WHERE co_entidade IS NULL OR nu_ano_censo NOT BETWEEN 2020 AND 2030"""
    for table in TABLE_NAMES
)
_REMAINING_CTES = ", ".join(
    f"remaining_{table} AS (FROM accepted_{table} ANTI JOIN failing USING (load_id))"
    for table in TABLE_NAMES
)

WITHDRAW_LOADS = f"{WITH_LOADS}, failing AS ({_FAILING_LOADS_SQL}), {_REMAINING_CTES}" + union(
    f"""
    SELECT '{spec.name}' AS table_name, nu_ano_censo, load_id,
           {count_where("NOT later")} AS rows_before, {count_where("later")} AS rows_after,
           (sum({total_expr}) FILTER (WHERE later))::BIGINT AS total_after
    FROM (SELECT *, false AS later FROM new_{spec.name}
          UNION ALL SELECT *, true FROM {upsert_sql(spec, f"remaining_{spec.name}")})
    GROUP BY ALL"""
    for spec, total_expr in zip(
        TABLES, ("NULL::INT", "qt_tur_bas", "qt_mat_bas"), strict=True
    )
)

_AFFECTED_KEYS_SQL = union(
    f"SELECT load_id, {KEY} FROM accepted_{table}" for table in TABLE_NAMES
)

# Each table's rows for a load's keys, as of just before (side = -1) and after (side = 1) the load.
_AS_OF_CTES = ", ".join(
    f"""{table}_then AS (
        SELECT moments.*, stored.* EXCLUDE (load_id, _loaded_at, {KEY})
        FROM moments
        JOIN (FROM {table} UNION ALL BY NAME FROM accepted_{table}) stored USING ({KEY})
        WHERE stored.load_id IS NULL OR stored.load_id < moments.load_id
           OR stored.load_id = moments.load_id AND side = 1
        QUALIFY stored.load_id IS NOT DISTINCT FROM
                max(stored.load_id) OVER (PARTITION BY moments.load_id, side, {KEY}))"""
    for table in TABLE_NAMES
)

INDICATOR_RESTATEMENTS = f"""{WITH_LOADS},
    moments AS (SELECT DISTINCT *, unnest([-1, 1]) AS side FROM ({_AFFECTED_KEYS_SQL})),
    {_AS_OF_CTES}
    SELECT load_id, {GROUP},
           sum(side * schools)::BIGINT AS escolas_change,
           sum(side * coalesce(classes, 0))::BIGINT AS turmas_change,
           sum(side * coalesce(pupils, 0))::BIGINT AS matriculas_change
    FROM (
        SELECT load_id, side, {GROUP}, count(DISTINCT co_entidade) AS schools,
               sum(qt_tur_bas) AS classes, sum(qt_mat_bas) AS pupils
        FROM escolas_then
        LEFT JOIN turmas_then USING (load_id, side, {KEY})
        LEFT JOIN matriculas_then USING (load_id, side, {KEY})
        WHERE tp_situacao_funcionamento = 1 GROUP BY ALL)
    GROUP BY ALL
    HAVING escolas_change != 0 OR turmas_change != 0 OR matriculas_change != 0"""
