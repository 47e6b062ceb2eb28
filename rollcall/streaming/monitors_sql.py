"""DuckDB SQL for the final results of :mod:`rollcall.streaming.monitors`."""

from rollcall.census import TABLES, YEAR
from rollcall.plans.promotion_sql import fault, is_missing, typed
from rollcall.plans.schools_sql import count_where, union

STREAM_QUALITY_MONITOR = union(f"""
    SELECT '{spec.name}' AS table_name, _loaded_at::DATE AS day, count(*) AS n_rows,
           count(coalesce({", ".join(map(fault, spec.fields))})) AS faulty_rows,
           {count_where(is_missing("co_entidade"))} AS null_school_ids,
           {count_where(typed(spec.field(YEAR)) + " NOT BETWEEN 2020 AND 2030")} AS invalid_years,
           faulty_rows = 0 AND null_school_ids = 0 AND invalid_years = 0 AS passed
    FROM raw_{spec.name} GROUP BY day""" for spec in TABLES)
