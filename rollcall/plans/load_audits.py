"""Data quality and impact audits for pending loads. These jobs do not modify history."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count

from rollcall.census import (
    COUNT_TABLES,
    KEY,
    MATRICULAS,
    SCHOOL,
    TABLES,
    VALID_YEARS,
    YEAR,
    get_count_column_renames,
)
from rollcall.functions.literals import literals, to_named_columns
from rollcall.functions.values import (
    is_invalid_row,
    is_missing,
    parse_integer,
    row_validation_errors,
    null_if_missing,
)
from rollcall.operators import replace
from rollcall.operators.frames import (
    union_per_table,
    union_per_table_in_parallel,
    union_all,
)
from rollcall.operators.joins import lookup_join
from rollcall.operators.ordering import with_lag_and_lead
from rollcall.plans.promotion import get_accepted_rows, build_key_versions
from rollcall.sources.dataset import Dataset
from rollcall.sources.warehouse import Warehouse
from rollcall.spec import LOAD_ID, TableSpec

SUPERSEDED_ROWS = "audit.superseded_rows"

# Aggregates over the flag columns produced by ``flag_quality_violations``.
VIOLATION_COUNTS = {
    "faulty_rows": "count_if(faulty)",
    "null_school_ids": "count_if(null_school_id)",
    "invalid_years": "count_if(invalid_year)",
}


def flag_quality_violations(
    raw_df: DataFrame, spec: TableSpec, *select_exprs: str
) -> DataFrame:
    """Return ``select_exprs`` and one violation flag per data quality rule for each raw row."""
    min_year, max_year = VALID_YEARS
    return raw_df.selectExpr(
        *select_exprs,
        f"{is_invalid_row(spec)} AS faulty",
        f"{is_missing(SCHOOL)} AS null_school_id",
        f"{parse_integer(YEAR, 'int')} NOT BETWEEN {min_year} AND {max_year} AS invalid_year",
    )


def load_faults(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report the raw values that cause load rejection: type, required-key and limit violations."""
    data = Dataset(spark, data_dir)

    def get_validation_errors(spec: TableSpec) -> DataFrame:
        invalid_df = data.raw(spec).filter(is_invalid_row(spec))
        return invalid_df.selectExpr(LOAD_ID, f"inline({row_validation_errors(spec)})")

    errors_df = union_per_table(TABLES, get_validation_errors)
    return errors_df.groupBy(*errors_df.columns).agg(count("*").alias("n_rows"))


def load_quality_gate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run the row count, school id and year checks on each pending load independently.

    A rejected load would insert nothing, so it fails the row count check and reports no other
    violations.
    """
    data = Dataset(spark, data_dir)
    load_window = f"OVER (PARTITION BY {LOAD_ID})"
    inserted_counts = to_named_columns(
        silver_rows="IF(accepted, raw_rows, 0)",
        null_school_ids="IF(accepted, null_school_ids, 0)",
        invalid_years="IF(accepted, invalid_years, 0)",
    )
    return (
        union_per_table(
            TABLES, lambda spec: flag_quality_violations(data.raw(spec), spec, LOAD_ID)
        )
        .groupBy(LOAD_ID, "table_name")
        .agg(*to_named_columns(raw_rows="count(*)", **VIOLATION_COUNTS))
        .selectExpr("*", f"sum(faulty_rows) {load_window} = 0 AS accepted")
        .select(LOAD_ID, "table_name", "raw_rows", *inserted_counts)
        .selectExpr(
            "*",
            "silver_rows = raw_rows AND null_school_ids + invalid_years = 0 AS passed",
        )
        .selectExpr("*", f"bool_and(passed) {load_window} AS load_passed")
    )


def column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    """Profile each raw column: missing, invalid and distinct counts, range and maximum length.

    Values are counted before parsing, so each distinct string in a column is parsed only once.
    """
    data = Dataset(spark, data_dir)
    column_key = ["table_name", "column_name"]

    def count_column_values(spec: TableSpec) -> DataFrame:
        unpivot_expr = f"posexplode(array({', '.join(spec.columns)})) AS (place, text)"
        value_counts = (
            data.raw(spec).selectExpr(unpivot_expr).groupBy("place", "text").count()
        )
        # Add a zero-count row per column so that an empty table's columns still appear in the profile.
        positions_expr = f"explode(sequence(0, {len(spec.fields) - 1})) AS place"
        return union_all(
            [value_counts, spark.range(1).selectExpr(positions_expr, "0L AS count")]
        ).selectExpr(
            f"array({literals(spec.columns)})[place] AS column_name",
            f"array({literals(field.type for field in spec.fields)})[place] AS type",
            f"{null_if_missing('text')} AS text",
            "count",
        )

    when_clauses = (
        f"WHEN '{t}' THEN {parse_integer('text', t)}"
        for t in ("smallint", "int", "bigint")
    )
    number_expr = f"CASE type {' '.join(when_clauses)} END"
    typed_columns = to_named_columns(
        number=number_expr, word="IF(type = 'string', text, NULL)"
    )
    value_aggregates = to_named_columns(
        n="sum(count)",
        missing="sum(IF(text IS NULL, count, 0))",
        longest="max(length(text))",
    )
    column_aggregates = to_named_columns(
        n_rows="sum(n)",
        missing="sum(missing)",
        bad="sum(IF(number IS NULL AND word IS NULL, n - missing, 0))",
        distinct_values="count(number) + count(word)",
        min_value="min(number)",
        max_value="max(number)",
        max_length="max(longest)",
    )
    value_stats = (
        union_per_table(TABLES, count_column_values)
        .groupBy(*column_key, *typed_columns)
        .agg(*value_aggregates)
    )
    return value_stats.groupBy(*column_key).agg(*column_aggregates)


def superseded_rows(
    spark: SparkSession, data_dir: str, warehouse_dir: str | None = None
) -> DataFrame:
    """Store and return an audit copy of the count rows that the accepted loads will delete."""
    data = Dataset(spark, data_dir)
    accepted_dfs = get_accepted_rows(data.raw_tables, COUNT_TABLES)

    def get_superseded_rows(spec: TableSpec) -> DataFrame:
        superseded_df = replace.superseded_rows(
            data.silver(spec), accepted_dfs[spec], spec.key, LOAD_ID
        )
        return superseded_df.withColumnsRenamed(get_count_column_renames(spec))

    transaction = Warehouse.for_job(spark, "superseded_rows", warehouse_dir).begin()
    transaction.overwrite(
        SUPERSEDED_ROWS,
        union_per_table_in_parallel(spark, COUNT_TABLES, get_superseded_rows),
    )
    return transaction.commit().read(SUPERSEDED_ROWS)


def load_change_feed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Classify each key in the accepted loads as ``insert``, ``update`` or ``unchanged``.

    A key is unchanged if its old and new rows are equal as multisets, ignoring row order.
    """
    data = Dataset(spark, data_dir)
    accepted_dfs = get_accepted_rows(data.raw_tables)
    change_type_expr = "CASE WHEN old_rows = 0 THEN 'insert' WHEN same THEN 'unchanged' ELSE 'update' END"

    def classify_changes(spec: TableSpec) -> DataFrame:
        latest_loads = (
            accepted_dfs[spec].groupBy(*KEY).agg(F.max(LOAD_ID).alias("last_load"))
        )
        return (
            lookup_join(
                union_all([accepted_dfs[spec], data.silver(spec)]),
                latest_loads,
                KEY,
                "inner",
            )
            .filter(f"{LOAD_ID} IS NULL OR {LOAD_ID} = last_load")
            .groupBy(*spec.columns, "last_load")
            .agg(
                *to_named_columns(
                    old=f"count_if({LOAD_ID} IS NULL)", new=f"count({LOAD_ID})"
                )
            )
            .groupBy(*KEY, col("last_load").alias(LOAD_ID))
            .agg(
                *to_named_columns(
                    old_rows="sum(old)", new_rows="sum(new)", same="bool_and(old = new)"
                )
            )
            .select(
                *KEY,
                LOAD_ID,
                "old_rows",
                "new_rows",
                *to_named_columns(change=change_type_expr),
            )
        )

    return union_per_table_in_parallel(spark, TABLES, classify_changes)


def enrolment_version_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return enrolment versions per school and year, from history through each accepted load."""
    data = Dataset(spark, data_dir)
    accepted_df = get_accepted_rows(data.raw_tables, [MATRICULAS])[MATRICULAS]
    versions = build_key_versions(
        data.matriculas, accepted_df, n_rows="count(*)", pupils="sum(qt_mat_bas)"
    )
    return with_lag_and_lead(versions, KEY, [LOAD_ID], ["pupils"]).selectExpr(
        *KEY,
        "int(position) AS version",
        LOAD_ID,
        f"next.{LOAD_ID} AS replaced_by",
        "n_rows",
        "pupils",
        "pupils - previous.pupils AS pupils_change",
    )
