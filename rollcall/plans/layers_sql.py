"""DuckDB SQL for :mod:`rollcall.plans.layers`."""

from rollcall.census import TABLES
from rollcall.plans.schools_sql import union

_SPARK_TYPES = """MAP {'VARCHAR': 'string', 'SMALLINT': 'smallint', 'INTEGER': 'int',
                       'BIGINT': 'bigint', 'TIMESTAMP': 'timestamp_ntz'}"""

CREATE_LAYERS = union(
    f"""
    SELECT '{layer}' AS layer, '{spec.name}' AS table_name, '{column}' AS column_name,
           {position} AS position, {_SPARK_TYPES}[typeof(min({column}))] AS data_type,
           count(*) AS n_rows, count({column}) AS non_null_rows
    FROM {prefix}{spec.name}"""
    for layer, prefix in (("raw", "raw_"), ("silver", ""))
    for spec in TABLES
    for position, column in enumerate([*spec.columns, "_loaded_at"], start=1)
)
