"""Gold layer: the indicators as a view that reflects every load, and as a materialized table."""

from __future__ import annotations

from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import struct

from rollcall.census import YEAR
from rollcall.functions.literals import to_named_columns
from rollcall.operators.frames import union_all
from rollcall.plans.indicators import METRICS, GROUP, build_indicator_query, indicators
from rollcall.plans.layers import (
    SILVER_TABLES,
    publish_view,
    refresh_by_year,
    set_up_layers,
    start_history,
)
from rollcall.plans.loads import prepare_pending_loads
from rollcall.plans.reports import RANKED_BY
from rollcall.sources.dataset import Dataset
from rollcall.sources.warehouse import Warehouse

INDICATOR_VIEW = "gold.indicators"
INDICATOR_TABLE = "gold.stored_indicators"


def publish_indicators(warehouse: Warehouse) -> str:
    """Create or replace the indicator view, and return its catalog name."""
    order_by = ", ".join(f"{metric} DESC NULLS LAST" for metric in RANKED_BY)
    return publish_view(
        warehouse,
        INDICATOR_VIEW,
        f"{build_indicator_query()} ORDER BY {YEAR}, {order_by}",
    )


def refresh_indicators(warehouse: Warehouse) -> DataFrame:
    """Refresh the materialized indicators from silver, and return the groups that changed.

    ``change`` is ``insert``, ``update`` or ``delete``, and the metric columns hold the new values.
    """
    before = warehouse.snapshot()
    txn = before.begin()
    year_filter = refresh_by_year(
        txn, INDICATOR_TABLE, SILVER_TABLES, partial(indicators, by=GROUP)
    )
    new_rows = txn.commit().read(INDICATOR_TABLE).filter(year_filter)
    versions = {
        "old": before.read(INDICATOR_TABLE, if_absent=new_rows.schema).filter(
            year_filter
        ),
        "new": new_rows,
    }

    change_type_expr = "CASE WHEN old IS NULL THEN 'insert' WHEN new IS NULL THEN 'delete' ELSE 'update' END"
    return (
        union_all(
            df.select(*GROUP, struct(*METRICS).alias(version))
            for version, df in versions.items()
        )
        .groupBy(*GROUP)
        .agg(*to_named_columns(old="max(old)", new="max(new)"))
        .filter("NOT old <=> new")
        .select(*GROUP, *to_named_columns(change=change_type_expr), "new.*")
    )


def publish_indicator_view(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Seed history, publish the indicator view, apply the pending loads, and read the view."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.for_job(
        spark, "publish_indicator_view", warehouse_dir, in_catalog=True
    )
    start_history(warehouse, dataset)
    set_up_layers(warehouse)
    view_name = publish_indicators(warehouse)
    prepare_pending_loads(warehouse, dataset).run()
    return spark.table(view_name)


def refresh_materialized_indicators(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Materialize the indicators, apply pending loads, refresh, and return the changed groups."""
    dataset = Dataset(spark, data_dir)
    warehouse = Warehouse.for_job(
        spark, "refresh_materialized_indicators", warehouse_dir
    )
    start_history(warehouse, dataset)
    refresh_indicators(warehouse)
    prepare_pending_loads(warehouse, dataset).run()
    return refresh_indicators(warehouse)
