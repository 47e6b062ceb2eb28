"""The raw, silver and gold layers of a warehouse, and their tables in Spark's catalog.

Raw holds the current batch as strings, silver holds typed history and gold holds tables derived
from silver. Stored rows also include load lineage columns, which the catalog does not expose.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence
from functools import cache, partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import inline
from pyspark.sql.types import StructType

from rollcall.census import KEY, TABLES, YEAR
from rollcall.functions.literals import is_one_of, literal, to_named_columns
from rollcall.operators.frames import union_all, conform_to_schema
from rollcall.session import map_concurrently, run_concurrently
from rollcall.sources.catalog import declare_tables
from rollcall.sources.dataset import Dataset
from rollcall.sources.warehouse import Transaction, Warehouse
from rollcall.spec import FETCHED_AT, LOAD_ID, LOADED_AT, SOURCE, TableSpec

LAYERS = ("raw", "silver", "gold")
LOAD_LOG = "audit.load_log"

DECLARED_COLUMNS = {
    **{
        spec.raw_table: f"{spec.text_schema}, {LOADED_AT} timestamp_ntz"
        for spec in TABLES
    },
    **{
        spec.silver_table: f"{spec.typed_schema}, {LOADED_AT} timestamp_ntz"
        for spec in TABLES
    },
}
SILVER_TABLES = [spec.silver_table for spec in TABLES]


@cache
def stored_schema(table: str) -> StructType:
    lineage_ddl = (
        f", {SOURCE} string, {FETCHED_AT} timestamp_ntz"
        if table in SILVER_TABLES
        else ""
    )
    return StructType.fromDDL(
        f"{DECLARED_COLUMNS[table]}, {LOAD_ID} bigint{lineage_ddl}"
    )


def align_to_table_schema(df: DataFrame, table: str) -> DataFrame:
    """Align ``df`` to a raw or silver table's stored schema, filling missing columns with nulls."""
    return conform_to_schema(df, stored_schema(table))


def set_up_layers(warehouse: Warehouse, reset: bool = False) -> None:
    """Create the three schemas if they do not exist and re-register the six tables in the catalog.

    Existing data is preserved, so this also attaches a new session to an existing warehouse.
    ``reset`` truncates the tables, along with the load log and the tables of replaced rows.
    """
    transaction = warehouse.begin()
    for table in DECLARED_COLUMNS:
        if reset or table not in transaction:
            transaction.clear(
                table, stored_schema(table), KEY if table in SILVER_TABLES else ()
            )
    for table in (LOAD_LOG, *(spec.replaced_table for spec in TABLES)):
        if reset and table in transaction:
            transaction.clear(table, transaction.schema(table))
    for layer in LAYERS:
        name = warehouse.catalog_name(layer)
        location = literal(warehouse.locate(layer))
        warehouse.spark.sql(f"CREATE SCHEMA IF NOT EXISTS {name} LOCATION {location}")
    catalog_columns = {
        table: StructType.fromDDL(ddl).names for table, ddl in DECLARED_COLUMNS.items()
    }
    declare_tables(transaction, catalog_columns)


def publish_view(warehouse: Warehouse, view: str, query: str) -> str:
    """Create or replace a catalog view, and return its name.

    In ``query``, ``{escolas}``, ``{turmas}`` and ``{matriculas}`` are placeholders for the silver
    tables. The view reflects all subsequent loads.
    """
    tables = {spec.name: warehouse.catalog_name(spec.silver_table) for spec in TABLES}
    name = warehouse.catalog_name(view)
    warehouse.spark.sql(f"CREATE OR REPLACE VIEW {name} AS {query.format(**tables)}")
    return name


def start_history(
    warehouse: Warehouse, data: Dataset, specs: Sequence[TableSpec] = TABLES
) -> None:
    """Initialize any silver tables missing from the warehouse by copying them from ``data``."""
    transaction = warehouse.begin()
    missing_specs = [spec for spec in specs if spec.silver_table not in transaction]
    map_concurrently(
        warehouse.spark, partial(_copy_silver, transaction, data), missing_specs
    )
    if missing_specs:
        transaction.commit()


def _copy_silver(change: Transaction, data: Dataset, spec: TableSpec) -> None:
    change.copy_in(
        spec.silver_table,
        align_to_table_schema(data.silver(spec), spec.silver_table),
        spec.key,
    )


def with_null_load_id(df: DataFrame) -> DataFrame:
    """Set ``load_id`` to null, marking the rows as history that predates all loads."""
    return df.drop(LOAD_ID).selectExpr("*", f"CAST(NULL AS bigint) AS {LOAD_ID}")


def refresh_by_year(
    change: Transaction,
    table: str,
    sources: Sequence[str],
    transform: Callable[..., DataFrame],
) -> str:
    """Incrementally refresh a year-partitioned table by applying ``transform`` to ``sources``.

    Only years whose source partitions changed since the last refresh are recomputed. Returns the
    SQL predicate that selects those years.
    """
    last_refresh = change.warehouse.snapshot(change.marks.get(table, 0))
    changed_years = {
        year
        for source in sources
        for (year, _), _ in change.partitions(source).items()
        ^ last_refresh.partitions(source).items()
    }
    year_predicate = is_one_of([YEAR], zip(changed_years))
    refreshed_df = transform(
        *(change.read(source).filter(year_predicate) for source in sources)
    )
    change.overwrite(table, refreshed_df, [YEAR], {(year, 0) for year in changed_years})
    change.marks[table] = change.version + 1
    return year_predicate


def create_layers(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Reset the layers, import existing raw and silver data, and describe the resulting tables.

    Raw rows are imported as a single batch, so their load ids are not preserved.
    """
    data = Dataset(spark, data_dir)
    raw_tables = data.raw_tables
    warehouse = Warehouse.for_job(
        spark, "create_layers", warehouse_dir, in_catalog=True
    )
    set_up_layers(warehouse, reset=True)
    transaction = warehouse.begin()
    run_concurrently(
        spark,
        *(partial(_copy_silver, transaction, data, spec) for spec in TABLES),
        *(
            partial(
                transaction.overwrite,
                spec.raw_table,
                with_null_load_id(raw_tables[spec]),
            )
            for spec in TABLES
        ),
    )
    transaction.commit()
    return union_all(_describe(warehouse, table) for table in DECLARED_COLUMNS)


def _describe(warehouse: Warehouse, table: str) -> DataFrame:
    df = warehouse.spark.table(warehouse.catalog_name(table))
    layer, table_name = table.split(".")
    column_structs = ", ".join(
        f"""named_struct(
            'layer', '{layer}', 'table_name', '{table_name}', 'column_name', '{column}',
            'position', {position}, 'data_type', '{data_type}',
            'n_rows', count(*), 'non_null_rows', count({column}))"""
        for position, (column, data_type) in enumerate(df.dtypes, start=1)
    )
    return df.agg(*to_named_columns(columns=f"array({column_structs})")).select(
        inline("columns")
    )
