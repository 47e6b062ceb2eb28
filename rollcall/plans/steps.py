"""Individual loading and reporting steps that can be run in isolation.

Use these to inspect intermediate results when debugging a metric in the gold table.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import count, desc_nulls_last

from rollcall.census import (
    COUNT_TABLES,
    ESCOLAS,
    HEADER_ALIASES,
    KEY,
    LABELS,
    LOCATION,
    MUNICIPALITY,
    ADMIN_TYPE,
    SCHOOL,
    STATUS,
    YEAR,
    get_count_column_renames,
)
from rollcall.functions.literals import to_named_columns
from rollcall.operators import conform, joins, ordering
from rollcall.operators.frames import union_per_table
from rollcall.plans import quality, reports, schools
from rollcall.plans.deliveries import read_count_files
from rollcall.plans.indicators import COLUMNS, indicator_table, indicators
from rollcall.plans.promotion import rejected_loads
from rollcall.sources import delimited
from rollcall.sources.dataset import Dataset
from rollcall.spec import LOADED_AT, TableSpec


def normalize_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the delivered files per table that contain each trimmed, lowercased header name."""
    headers_df = _read_file_headers(spark, data_dir).selectExpr(
        "table_name", "explode(array_distinct(header)) AS column_name"
    )
    return headers_df.groupBy(*headers_df.columns).agg(count("*").alias("files"))


def rename_aliases(spark: SparkSession, data_dir: str) -> DataFrame:
    """List legacy header names in the delivered files, with canonical names and file counts."""
    renamed_expr = delimited.rename_aliases("header", HEADER_ALIASES)
    pairs_expr = f"inline(array_distinct(arrays_zip(header, {renamed_expr}))) AS (former_name, column_name)"
    headers_df = _read_file_headers(spark, data_dir).selectExpr(
        "table_name", pairs_expr
    )
    aliases_df = headers_df.filter("former_name != column_name")
    return aliases_df.groupBy(*headers_df.columns).agg(count("*").alias("files"))


def conform_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all delivered class and enrolment files into their tables' columns, as strings."""
    files_df = Dataset(spark, data_dir).read("csv_files")
    return read_count_files(files_df.select("table_name", "file_id", "content"))


def normalize_nulls(spark: SparkSession, data_dir: str) -> DataFrame:
    """Replace missing-value placeholders in the raw school rows with null."""
    return conform.normalize_nulls(
        Dataset(spark, data_dir).raw(ESCOLAS), ESCOLAS.columns
    )


def cast_typed(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the raw class and enrolment rows to their target types, dropping invalid rows."""
    dataset = Dataset(spark, data_dir)

    def cast_table(spec: TableSpec) -> DataFrame:
        typed_df = conform.cast_typed(dataset.raw(spec), spec, "drop")
        return typed_df.withColumnsRenamed(get_count_column_renames(spec))

    return union_per_table(COUNT_TABLES, cast_table)


def enforce_constraints(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cast the school rows of accepted loads, failing the job on any invalid row."""
    raw_tables = Dataset(spark, data_dir).raw_tables
    return conform.cast_typed(
        rejected_loads(raw_tables).join(raw_tables[ESCOLAS], "left_anti"),
        ESCOLAS,
        "raise",
    )


def stamp_loaded_at(
    spark: SparkSession, data_dir: str, loaded_at: datetime | None = None
) -> DataFrame:
    """Set one load timestamp on all raw school rows, defaulting to the latest staging time."""
    raw_df = Dataset(spark, data_dir).raw(ESCOLAS)
    return conform.stamp_loaded_at(
        raw_df, loaded_at or raw_df.agg(F.max(LOADED_AT)).first()[0]
    )


def expect_row_count(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the row count check on each silver table, which needs just Parquet metadata."""
    return quality.quality_report(spark, data_dir, only=["row_count"])


def expect_not_null(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the school ID not-null check on each silver table."""
    return quality.quality_report(spark, data_dir, only=["school_id_not_null"])


def expect_between(spark: SparkSession, data_dir: str) -> DataFrame:
    """Run only the year range check on each silver table."""
    return quality.quality_report(spark, data_dir, only=["year_in_range"])


def filter_active(spark: SparkSession, data_dir: str) -> DataFrame:
    """Filter to active schools, the only ones included in the indicators."""
    return schools.filter_active(Dataset(spark, data_dir).escolas)


def decode_codes(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count rows by administration type and location code, and add the codes' labels."""
    grouped = Dataset(spark, data_dir).escolas.groupBy(ADMIN_TYPE, LOCATION)
    return grouped.agg(*to_named_columns(**LABELS, n_rows="count(*)"))


def any_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each active school as accessible if it has any of the six accessibility features."""
    schools_df = Dataset(spark, data_dir).escolas
    return schools.aggregate_active_schools(
        schools_df, **schools.build_feature_aggregates("accessible")
    )


def all_flags(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flag each active school as connected if it has internet, broadband and power."""
    schools_df = Dataset(spark, data_dir).escolas
    return schools.aggregate_active_schools(
        schools_df, **schools.build_feature_aggregates("connected")
    )


def join_facts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Join all school rows, regardless of status, to their class and pupil counts by stage."""
    dataset = Dataset(spark, data_dir)
    fact_dfs = [dataset.silver(spec).select(spec.columns) for spec in COUNT_TABLES]
    return joins.join_facts(dataset.escolas.select(*KEY, STATUS), fact_dfs, KEY)


def count_entities(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gold table's distinct school count by year and municipality."""
    return _aggregate_by_municipality(spark, data_dir, "total_escolas")


def sum_measures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gold table's class and pupil totals by year and municipality."""
    return _aggregate_by_municipality(
        spark, data_dir, "total_turmas", "total_matriculas"
    )


def share_where(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gold table's six infrastructure percentages by year and municipality."""
    return _aggregate_by_municipality(
        spark, data_dir, *(c for c in COLUMNS if c.startswith("pct_"))
    )


def per_entity_mean(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gold table's mean classes and pupils per school by year and municipality."""
    return _aggregate_by_municipality(
        spark, data_dir, "media_turmas_escola", "media_alunos_escola"
    )


def ratio_of_sums(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gold table's pupil-to-class ratio by year and municipality."""
    return _aggregate_by_municipality(spark, data_dir, "razao_alunos_turma")


def top_k(spark: SparkSession, data_dir: str, k: int = 3) -> DataFrame:
    """Return the top ``k`` gold rows by pupils per school, without formatting."""
    top_df = ordering.top_k(
        indicator_table(spark, data_dir), reports.school_size_sort_order(), k
    )
    return top_df.select("rank", *COLUMNS)


def rank_rows(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank reporting schools within each year by descending enrolment."""
    pupils_df = schools.sum_pupils_by_key(Dataset(spark, data_dir).matriculas)
    return ordering.rank_rows(pupils_df, [desc_nulls_last("pupils"), SCHOOL], by=[YEAR])


def format_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Format the gold table for display: row position, then string columns with report headings."""
    return reports.format_report(reports.order_indicators(spark, data_dir), "position")


def _read_file_headers(spark: SparkSession, data_dir: str) -> DataFrame:
    return delimited.read_headers(Dataset(spark, data_dir).read("csv_files"))


def _aggregate_by_municipality(
    spark: SparkSession, data_dir: str, *metrics: str
) -> DataFrame:
    dataset = Dataset(spark, data_dir)
    group_columns = [YEAR, MUNICIPALITY]
    return indicators(
        dataset.escolas, dataset.turmas, dataset.matriculas, group_columns
    ).select(*group_columns, *metrics)
