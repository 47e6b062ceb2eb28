"""DuckDB SQL for the final result of :mod:`rollcall.streaming.resent`."""

from rollcall.plans.promotion_sql import WITH_LOADS

STREAM_DROP_RESENT_ROWS = f"""{WITH_LOADS}
    SELECT DISTINCT * EXCLUDE (load_id, _loaded_at) FROM sound_turmas"""
