"""DuckDB SQL for :mod:`rollcall.plans.export`."""

JDBC_ROUNDTRIP = "SELECT * EXCLUDE (_loaded_at) FROM raw_escolas"
