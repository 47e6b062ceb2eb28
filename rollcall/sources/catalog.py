"""Register warehouse tables in the Spark catalog.

Each is registered as an external partitioned table, ``<name>_files``. ``<name>`` itself is a view
over the current partitions, so it updates atomically and supports partition pruning by year. The
warehouse records its catalog names so that every writer can refresh the views.
"""

from __future__ import annotations

from collections.abc import Collection, Mapping, Sequence
from typing import TYPE_CHECKING

from pyspark.sql import SparkSession

from rollcall.functions.literals import is_one_of, literal
from rollcall.session import map_concurrently

if TYPE_CHECKING:
    from rollcall.sources.warehouse import Transaction, Snapshot

_NAMES = "catalog_names"
_SIGNATURE = "Rollcall table in "


def declare_tables(
    change: Transaction, columns_by_table: Mapping[str, Sequence[str]]
) -> None:
    """Commit ``change`` and re-register its tables, exposing the given columns in each view."""
    warehouse = change.warehouse
    spark = change.warehouse.spark
    entries = {
        warehouse.catalog_name(table): [table, columns]
        for table, columns in columns_by_table.items()
    }
    for name in [*entries, *(f"{name}_files" for name in entries)]:
        if (
            comment := _get_table_comment(spark, name)
        ) is not None and not comment.startswith(_SIGNATURE):
            raise ValueError(
                f"{name} is not a table of this library; choose another prefix."
            )
    change.marks[_NAMES] = {**change.marks.get(_NAMES, {}), **entries}
    snapshot = change.commit()

    def register_table(name: str) -> None:
        table = entries[name][0]
        partition_columns, _ = snapshot.partition_values(table)
        columns = [
            f"{f.name} {f.dataType.simpleString()}" for f in snapshot.schema(table)
        ]
        columns += ["write string", "bucket int"][: len(partition_columns)]
        spark.sql(f"DROP TABLE IF EXISTS {name}_files")
        spark.sql(f"""
            CREATE TABLE {name}_files ({", ".join(columns)}) USING parquet
            PARTITIONED BY ({", ".join(partition_columns)})
            COMMENT {literal(_SIGNATURE + warehouse.folder.uri)}
            LOCATION {literal(warehouse.table_root(table))}""")
        _create_snapshot_view(snapshot, name)

    map_concurrently(spark, register_table, entries)


def catch_up(snapshot: Snapshot, tables: Collection[str]) -> None:
    """Refresh the views of ``tables`` to ``snapshot``, skipping any owned by another warehouse."""
    spark = snapshot.warehouse.spark
    table_by_view = {
        name: t
        for name, (t, _) in snapshot.marks.get(_NAMES, {}).items()
        if t in tables
    }

    def refresh_view(name: str) -> None:
        owner, _, version = (_get_table_comment(spark, name) or "").rpartition(
            " at commit "
        )
        owns_view = owner == _SIGNATURE + snapshot.warehouse.folder.uri
        if owns_view and int(version) < snapshot.tables[table_by_view[name]]["version"]:
            _create_snapshot_view(snapshot, name)

    map_concurrently(spark, refresh_view, table_by_view)


def _create_snapshot_view(snapshot: Snapshot, name: str) -> None:
    spark, (table, view_columns) = (
        snapshot.warehouse.spark,
        snapshot.marks[_NAMES][name],
    )
    partition_columns, partitions = snapshot.partition_values(table)
    if partitions:
        specs = (
            ", ".join(f"{c} = {literal(v)}" for c, v in zip(partition_columns, row))
            for row in partitions
        )
        partition_clauses = " ".join(f"PARTITION ({spec})" for spec in specs)
        spark.sql(f"ALTER TABLE {name}_files ADD IF NOT EXISTS {partition_clauses}")
    comment = (
        f"{_SIGNATURE}{snapshot.warehouse.folder.uri} at commit {snapshot.version}"
    )
    spark.sql(
        f"""
        CREATE OR REPLACE VIEW {name} COMMENT {literal(comment)}
        AS SELECT {", ".join(view_columns)} FROM {name}_files WHERE {is_one_of(partition_columns, partitions)}"""
    )


def _get_table_comment(spark: SparkSession, name: str) -> str | None:
    """Return the comment on a table or view, or None if ``name`` is not in the catalog."""
    if not spark.catalog.tableExists(name):
        return None
    return spark.catalog.getTable(name).description or ""
