"""DuckDB SQL for :mod:`rollcall.plans.gold`."""

from rollcall.plans.indicators import METRICS
from rollcall.plans.indicators_sql import GROUP, gold
from rollcall.plans.promotion_sql import WITH_LOADS

PUBLISH_INDICATOR_VIEW = WITH_LOADS + gold("new_")

_GROUP_JOIN_CONDITION = " AND ".join(
    f"was.{c} IS NOT DISTINCT FROM now.{c}" for c in GROUP.split(", ")
)

REFRESH_MATERIALIZED_INDICATORS = f"""{WITH_LOADS},
    was AS MATERIALIZED ({gold("", GROUP)}),
    rebuilt AS MATERIALIZED ({gold("new_", GROUP)})
    SELECT {GROUP}, change, {", ".join(METRICS)}
    FROM (
        SELECT now.*, if(was.total_escolas IS NULL, 'insert', 'update') AS change
        FROM (FROM rebuilt EXCEPT FROM was) now LEFT JOIN was ON {_GROUP_JOIN_CONDITION}
        UNION ALL BY NAME
        SELECT {GROUP}, 'delete' AS change FROM was ANTI JOIN rebuilt now ON {_GROUP_JOIN_CONDITION})"""
