"""Post-load corrections: report each load's impact on published totals and roll back bad loads."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit, struct

from rollcall.census import (
    COUNT_TABLES,
    ESCOLAS,
    IS_ACTIVE,
    KEY,
    TABLE_NAMES,
    TABLES,
    YEAR,
    get_count_columns,
)
from rollcall.functions.literals import literal, to_named_columns
from rollcall.operators.frames import union_per_table, union_all
from rollcall.operators.joins import Lookup, lookup_join
from rollcall.operators.ordering import running_totals, with_lag_and_lead
from rollcall.plans.indicators import GROUP
from rollcall.plans.layers import stored_schema
from rollcall.plans.load_audits import load_quality_gate
from rollcall.plans.loads import RAW_SOURCE, prepare_pending_loads
from rollcall.plans.promotion import get_accepted_rows
from rollcall.plans.schools import HAS_KEY
from rollcall.session import (
    checkpoint,
    map_concurrently,
    checkpoint_with_metrics,
    scratch_table,
)
from rollcall.sources.dataset import Dataset
from rollcall.sources.warehouse import Snapshot, Warehouse
from rollcall.spec import FETCHED_AT, LOAD_ID, LOADED_AT, SOURCE, TableSpec


def enable_replaced_row_retention(warehouse: Warehouse) -> None:
    """Retain the rows replaced by future batch loads so that those loads can be rolled back."""
    for spec in TABLES:
        warehouse.create_if_absent(
            spec.replaced_table, stored_schema(spec.silver_table)
        )


def withdraw(
    warehouse: Warehouse, load_ids: DataFrame, source: str = RAW_SOURCE
) -> Snapshot:
    """Roll back the given loads of ``source`` from all silver tables in a single commit.

    The loads' rows are deleted, and any key left without rows is restored to its latest replaced
    version. Only rows replaced since :func:`enable_replaced_row_retention` was called can be
    restored. The loads stay in the load log, so later runs do not reapply them.
    """
    txn = warehouse.begin()
    if not all(spec.replaced_table in txn for spec in TABLES):
        raise ValueError(
            "This warehouse does not keep replaced rows, so no load can be withdrawn."
        )
    load_keys = load_ids.select(LOAD_ID, lit(source).alias(SOURCE)).distinct()
    withdrawn_loads = Lookup(load_keys, [LOAD_ID, SOURCE])
    is_same_source = f"{SOURCE} <=> {literal(source)}"
    # History counts as one version regardless of timestamps; other sources sort before this one.
    arrival_time = (
        f"IF({is_same_source}, {FETCHED_AT}, nvl2({LOAD_ID}, {LOADED_AT}, NULL))"
    )
    version_order = (
        f"struct({is_same_source} AS own, {arrival_time} AS came_at, {LOAD_ID})"
    )

    def roll_back_table(spec: TableSpec) -> None:
        table = spec.silver_table
        columns = txn.schema(spec.silver_table).names
        affected_keys = withdrawn_loads.pick(txn.read(table)).select(*KEY).distinct()
        partitions_expr = f"collect_set({txn.partition_of(*KEY)})"
        affected_keys, metrics = checkpoint_with_metrics(
            affected_keys, parts=partitions_expr
        )
        partitions = set(map(tuple, metrics["parts"]))

        prior_versions = withdrawn_loads.join(
            txn.read(spec.replaced_table), "left_anti"
        )
        prior_versions = prior_versions.withColumn("turn", expr(version_order))
        latest = prior_versions.groupBy(*KEY).agg(*to_named_columns(latest="max(turn)"))
        # Checkpoint the join so that it is not recomputed for each of the two writes below.
        prior_versions = checkpoint(
            lookup_join(
                prior_versions, latest.join(affected_keys, list(KEY), "left_semi"), KEY
            )
        )
        restored_rows = prior_versions.filter("turn = latest").select(columns)
        _, unaffected_rows = withdrawn_loads.split(txn.read(table, partitions))
        txn.overwrite(
            table, restored_rows, KEY, partitions, unaffected_rows.select(columns)
        )
        txn.overwrite(
            spec.replaced_table,
            prior_versions.filter("NOT turn <=> latest").select(columns),
        )

    map_concurrently(warehouse.spark, roll_back_table, TABLES)
    return txn.commit()


def withdraw_loads(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Apply accepted loads, roll back those that fail a quality check, and compare row counts.

    Returns one row per table, year and load with rows before or after the rollback. The rollback
    shares only the warehouse directory and the load IDs with the load step.
    """
    warehouse = Warehouse.for_job(spark, "withdraw_loads", warehouse_dir)
    enable_replaced_row_retention(warehouse)
    prepare_pending_loads(warehouse, Dataset(spark, data_dir)).run()
    before = warehouse.snapshot()
    failed_loads = load_quality_gate(spark, data_dir).filter("NOT load_passed")
    after = withdraw(Warehouse(spark, warehouse.folder.uri), failed_loads)

    def union_snapshots(spec: TableSpec) -> DataFrame:
        total_expr = (
            get_count_columns(spec)["bas"] if spec in COUNT_TABLES else "int(NULL)"
        )
        old_rows = before.read(spec.silver_table).select(
            YEAR, LOAD_ID, *to_named_columns(was="1")
        )
        new_rows = after.read(spec.silver_table).select(
            YEAR, LOAD_ID, *to_named_columns(stays="1", total=total_expr)
        )
        return union_all([old_rows, new_rows])

    count_aggs = to_named_columns(
        rows_before="count(was)", rows_after="count(stays)", total_after="sum(total)"
    )
    return (
        union_per_table(TABLES, union_snapshots)
        .groupBy("table_name", YEAR, LOAD_ID)
        .agg(*count_aggs)
    )


def indicator_restatements(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the change in school, class and enrolment totals per accepted load and gold group.

    Deltas are computed without building the gold table. A key's contribution to its groups is
    derived from its row counts and sums, so each load subtracts its keys' previous contributions
    and adds their new ones.
    """
    versions = _build_key_versions(Dataset(spark, data_dir))
    delta_exprs = {"edition": f"count_if(table_name = '{ESCOLAS.name}')"}
    for spec in COUNT_TABLES:
        for measure in ("n", "total"):
            delta = f"{measure} - nvl(previous.{measure}, 0)"
            delta_exprs[f"{spec.name}_{measure}"] = (
                f"sum(IF(table_name = '{spec.name}', {delta}, 0))"
            )
    load_deltas = versions.groupBy(*KEY, LOAD_ID).agg(
        struct(*to_named_columns(**delta_exprs)).alias("step")
    )
    cumulative_totals = running_totals(
        load_deltas, KEY, [LOAD_ID], **{name: f"step.{name}" for name in delta_exprs}
    )

    after_sql = ", ".join(delta_exprs)
    before_sql = ", ".join(f"{name} - step.{name}" for name in delta_exprs)
    signed_totals = cumulative_totals.filter(f"{LOAD_ID} IS NOT NULL").selectExpr(
        *KEY,
        LOAD_ID,
        f"stack(2, 1, {after_sql}, -1, {before_sql}) AS (sign, {after_sql})",
    )
    school_versions = versions.filter(f"table_name = '{ESCOLAS.name}'")
    school_versions = school_versions.select(
        *KEY, "groups", *to_named_columns(edition="position")
    )
    change_aggs = to_named_columns(
        escolas_change="sum(sign)",
        turmas_change="sum(sign * n_active * turmas_total * greatest(matriculas_n, 1))",
        matriculas_change="sum(sign * n_active * matriculas_total * greatest(turmas_n, 1))",
    )
    return (
        lookup_join(
            checkpoint(signed_totals), school_versions, [*KEY, "edition"], "inner"
        )
        .selectExpr("*", "inline(groups)")
        .groupBy(LOAD_ID, *GROUP)
        .agg(*change_aggs)
        .filter(" OR ".join(f"{table}_change != 0" for table in TABLE_NAMES))
    )


def _build_key_versions(dataset: Dataset) -> DataFrame:
    """Build per-table versions of every loaded key, history first, each with its ``previous``.

    A count table version holds its row count ``n`` and summed ``total``. A school version holds
    its active row counts in ``groups``.
    """
    accepted_rows = get_accepted_rows(dataset.raw_tables)
    group_cols = [column for column in GROUP if column != YEAR]

    def aggregate_versions(spec: TableSpec) -> DataFrame:
        rows = union_all([dataset.silver(spec), accepted_rows[spec]]).filter(HAS_KEY)
        if spec is not ESCOLAS:
            total_expr = f"nvl(sum({get_count_columns(spec)['bas']}), 0)"
            return rows.groupBy(*KEY, LOAD_ID).agg(
                *to_named_columns(n="count(*)", total=total_expr)
            )
        active_counts = rows.groupBy(*KEY, LOAD_ID, *group_cols).agg(
            *to_named_columns(n_active=f"count_if({IS_ACTIVE})")
        )
        groups_expr = f"collect_list(struct({', '.join(group_cols)}, n_active)) FILTER (WHERE n_active > 0)"
        return active_counts.groupBy(*KEY, LOAD_ID).agg(
            *to_named_columns(groups=groups_expr)
        )

    versions = scratch_table(union_per_table(TABLES, aggregate_versions))
    affected_keys = versions.filter(f"{LOAD_ID} IS NOT NULL").select(*KEY).distinct()
    versions = lookup_join(versions, affected_keys, KEY, "left_semi")
    return scratch_table(
        with_lag_and_lead(versions, ["table_name", *KEY], [LOAD_ID], ["n", "total"])
    )
