"""Data quality checks on the silver tables: row counts, keys, coverage and consistency."""

from __future__ import annotations

from collections.abc import Callable, Collection, Mapping

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, inline

from rollcall.census import (
    COUNT_TABLES,
    ESCOLAS,
    IS_ACTIVE,
    KEY,
    SCHOOL,
    TABLES,
    VALID_YEARS,
    YEAR,
    get_count_columns,
)
from rollcall.functions.flags import all_flags
from rollcall.functions.literals import to_named_columns
from rollcall.operators import expectations
from rollcall.operators.frames import union_per_table, union_all
from rollcall.plans.schools import HAS_KEY
from rollcall.session import map_concurrently
from rollcall.sources.dataset import Dataset
from rollcall.spec import TableSpec


def check_tables(
    spark: SparkSession,
    read_table: Callable[[TableSpec], DataFrame],
    expected_rows: Mapping[TableSpec, int | None],
    only: Collection[str] | None = None,
) -> DataFrame:
    """Run each table's row count, school id and year checks, or just those named in ``only``."""

    def build_checks(spec: TableSpec) -> list[expectations.Expectation]:
        default_checks = [
            expectations.expect_row_count(expected_rows[spec]),
            expectations.expect_not_null(SCHOOL, "school_id_not_null"),
            expectations.expect_between(YEAR, *VALID_YEARS, "year_in_range"),
        ]
        return [check for check in default_checks if only is None or check.name in only]

    specs = {spec.name: spec for spec in expected_rows}
    checks_by_table = {name: build_checks(spec) for name, spec in specs.items()}
    return expectations.quality_report(
        spark, lambda name: read_table(specs[name]), checks_by_table
    )


def quality_report(
    spark: SparkSession, data_dir: str, only: Collection[str] | None = None
) -> DataFrame:
    """Check that each silver table has its raw row count, non-null school ids and valid years."""
    data = Dataset(spark, data_dir)

    def count_raw_rows(spec: TableSpec) -> int | None:
        if only is not None and "row_count" not in only:
            return None
        return expectations.try_measure(
            spec.raw_table, lambda: data.raw(spec), ["count(*)"]
        )[0]

    expected_rows = dict(zip(TABLES, map_concurrently(spark, count_raw_rows, TABLES)))
    return check_tables(spark, data.silver, expected_rows, only)


def repeated_key_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Report keys that are duplicated in any table, and their fan-out in the gold join."""
    data = Dataset(spark, data_dir)

    def count_duplicates(spec: TableSpec) -> DataFrame:
        active_count = f"IF({IS_ACTIVE}, count, 0)" if spec is ESCOLAS else "0L"
        row_counts = data.silver(spec).filter(HAS_KEY).groupBy(*spec.columns).count()
        return row_counts.selectExpr(
            *KEY,
            f"count AS {spec.name}_rows",
            "count - 1 AS exact_copies",
            f"{active_count} AS active",
        )

    count_columns = [f"{spec.name}_rows" for spec in TABLES]
    sums = {
        name: f"nvl(sum({name}), 0)"
        for name in (*count_columns, "exact_copies", "active")
    }
    joined_rows = "active * greatest(turmas_rows, 1) * greatest(matriculas_rows, 1)"
    return (
        union_all(map(count_duplicates, TABLES))
        .groupBy(*KEY)
        .agg(*to_named_columns(**sums))
        .filter(f"greatest({', '.join(count_columns)}) > 1")
        .select(
            *KEY,
            *count_columns,
            "exact_copies",
            *to_named_columns(joined_rows=joined_rows),
        )
    )


def fact_coverage(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count, per year, the fact rows the indicators use or drop, and active schools with none."""
    data = Dataset(spark, data_dir)

    def select_keys(spec: TableSpec) -> DataFrame:
        active = IS_ACTIVE if spec is ESCOLAS else "NULL"
        return data.silver(spec).selectExpr(*KEY, f"{active} AS active")

    def build_coverage_struct(count_column: str) -> str:
        return f"""named_struct(
            'table_name', '{count_column}',
            'year_occurs', bool_or({count_column} > 0 OR active IS NOT NULL),
            'null_key_rows', sum(IF({HAS_KEY}, 0, {count_column})),
            'orphan_rows', sum(IF({HAS_KEY} AND active IS NULL, {count_column}, 0)),
            'inactive_rows', sum(IF(NOT active, {count_column}, 0)),
            'used_rows', sum(IF(active, {count_column}, 0)),
            'silent_schools', count_if(active AND {count_column} = 0))"""

    # ``active`` is null for keys with no matching school row.
    rows_per_table = {
        spec.name: f"count_if(table_name = '{spec.name}')" for spec in COUNT_TABLES
    }
    metrics = (
        "null_key_rows",
        "orphan_rows",
        "inactive_rows",
        "used_rows",
        "silent_schools",
    )
    return (
        union_per_table(TABLES, select_keys)
        .groupBy(*KEY)
        .agg(*to_named_columns(active="bool_or(active)", **rows_per_table))
        .groupBy(YEAR)
        .agg(
            *to_named_columns(
                tables=f"array({', '.join(map(build_coverage_struct, rows_per_table))})"
            )
        )
        .select(YEAR, inline("tables"))
        .filter("year_occurs")
        .select("table_name", YEAR, *metrics)
    )


def get_consistency_rules(spec: TableSpec) -> dict[str, str]:
    """Map each of a table's consistency rules to the SQL condition that detects a violation."""
    if spec is ESCOLAS:
        conflicting_power_flags = {
            "in_energia_inexistente": 1,
            "in_energia_rede_publica": 1,
        }
        return {
            "broadband_without_internet": all_flags(
                {"in_banda_larga": 1, "in_internet": 0}
            ),
            "mains_without_power": all_flags(conflicting_power_flags),
        }
    total, *stages = get_count_columns(spec).values()
    return {
        "negative_count": f"least({total}, {', '.join(stages)}) < 0",
        "total_below_stage": f"{total} < greatest({', '.join(stages)})",
        "total_above_stages": f"{total} > 0L + {' + '.join(stages)}",
    }


def consistency_checks(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows with inconsistent flags or counts per table, year, school and violated rule."""
    data = Dataset(spark, data_dir)

    def find_violations(spec: TableSpec) -> DataFrame:
        rules = get_consistency_rules(spec)
        stack_args = ", ".join(
            f"'{rule}', {condition}" for rule, condition in rules.items()
        )
        stack_expr = f"stack({len(rules)}, {stack_args}) AS (rule, broken)"
        return data.silver(spec).selectExpr(*KEY, stack_expr).filter("broken")

    violations = union_per_table(TABLES, find_violations)
    return violations.groupBy("table_name", *KEY, "rule").agg(
        count("*").alias("n_rows")
    )
