"""DuckDB SQL fragments for raw loads, shared by the other ``*_sql`` modules.

For each table ``T``, :data:`WITH_LOADS` defines these CTEs:

- ``typed_T``: all raw rows, cast where possible, with a ``faulty`` flag
- ``sound_T``: the valid rows
- ``accepted_T``: the rows of loads with no invalid row in any table
- ``new_T``: the history after upserting the accepted loads
"""

from rollcall.census import TABLES
from rollcall.functions.values import MISSING_TOKENS
from rollcall.plans.schools_sql import KEY, union
from rollcall.spec import Field, TableSpec


def is_missing(column: str) -> str:
    return f"coalesce({column} IN {MISSING_TOKENS!r}, true)"


def _is_integer(column: str) -> str:
    return rf"regexp_full_match({column}, '[ \t\n\v\f\r]*[+-]?[0-9]+[ \t\n\v\f\r]*')"


def typed(field: Field) -> str:
    if field.is_text:
        return f"if({is_missing(field.name)}, NULL, {field.name})"
    digits = f"regexp_extract({field.name}, '-?[0-9]+')"
    return f"if({_is_integer(field.name)}, TRY_CAST({digits} AS {field.type}), NULL)"


def fault(field: Field) -> str:
    when_missing = "'missing_key'" if field.required else "NULL"
    if field.is_text:
        value_checks = f"WHEN length({field.name}) > {field.max_length} THEN 'too_long'"
    else:
        value_checks = f"""WHEN NOT {_is_integer(field.name)} THEN 'bad_integer'
                        WHEN {typed(field)} IS NULL THEN 'out_of_range'"""
    return f"CASE WHEN {is_missing(field.name)} THEN {when_missing} {value_checks} END"


def upsert_sql(spec: TableSpec, loads: str) -> str:
    """Build SQL that upserts ``loads`` into history, keeping each key's highest load id."""
    columns = ", ".join(spec.columns)
    return f"""(
        SELECT NULL::BIGINT AS load_id, {columns} FROM {spec.name} ANTI JOIN {loads} USING ({KEY})
        UNION ALL
        SELECT load_id, {columns} FROM {loads}
        QUALIFY load_id = max(load_id) OVER (PARTITION BY {KEY})
             OR nu_ano_censo IS NULL OR co_entidade IS NULL)"""


def aliased_count_columns(spec: TableSpec) -> str:
    return ", ".join(
        f"{column} AS qt_{column.split('_')[-1]}" for column in spec.columns[2:]
    )


def _typed_ctes(spec: TableSpec) -> str:
    return f"""
        typed_{spec.name} AS MATERIALIZED (
            SELECT load_id, {", ".join(f"{typed(f)} AS {f.name}" for f in spec.fields)}, _loaded_at,
                   coalesce({", ".join(map(fault, spec.fields))}) IS NOT NULL AS faulty
            FROM raw_{spec.name}),
        sound_{spec.name} AS (SELECT * EXCLUDE (faulty) FROM typed_{spec.name} WHERE NOT faulty)"""


def _loaded_ctes(spec: TableSpec) -> str:
    return f"""
        accepted_{spec.name} AS (FROM sound_{spec.name} ANTI JOIN rejected USING (load_id)),
        new_{spec.name} AS {upsert_sql(spec, f"accepted_{spec.name}")}"""


WITH_LOADS = f"""
    WITH {", ".join(map(_typed_ctes, TABLES))},
    rejected AS ({union(f"SELECT load_id FROM typed_{spec.name} WHERE faulty" for spec in TABLES)}),
    {", ".join(map(_loaded_ctes, TABLES))}
"""
