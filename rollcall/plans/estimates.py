"""Approximate statistics that use sketches and sampling to avoid shuffling every key."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import (
    inline,
    lit,
    spark_partition_id,
    theta_sketch_agg,
    theta_sketch_estimate,
    theta_union_agg,
)

from rollcall.census import (
    ESCOLAS,
    MATRICULAS,
    MUNICIPALITY,
    SCHOOL,
    STATE,
    TURMAS,
    YEAR,
    get_count_columns,
)
from rollcall.functions.literals import to_named_columns
from rollcall.operators.frames import union_all
from rollcall.operators.sampling import stratified_sample
from rollcall.plans.schools import filter_active
from rollcall.sources.dataset import Dataset

# 2**14 hashes give a standard error of 0.8%, and exact counts below that many schools.
_THETA_SIZE_LOG2 = 14
# The relative rank error of a quantile is at most 1/2,000.
_QUANTILE_ACCURACY = 2000
# This many counters keeps the frequency error below 0.1% of the row count.
_TRACKED_VALUES = 3000
_SKETCH_MERGE_PARTITIONS = 64


def approx_distinct_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the yearly and cumulative number of distinct active schools per state.

    A theta sketch retains the set of lowest hashes, so row order and duplicates do not affect the
    estimate. The cumulative count comes from the union of the yearly sketches.
    """
    yearly_sketches = (
        filter_active(Dataset(spark, data_dir).escolas)
        .groupBy(STATE, YEAR)
        .agg(theta_sketch_agg(SCHOOL, _THETA_SIZE_LOG2).alias("sketch"))
    )
    cumulative_window = Window.partitionBy(STATE).orderBy(YEAR)
    cumulative_sketch = theta_union_agg("sketch", _THETA_SIZE_LOG2).over(
        cumulative_window
    )
    return yearly_sketches.select(
        STATE,
        YEAR,
        theta_sketch_estimate("sketch").alias("schools"),
        theta_sketch_estimate(cumulative_sketch).alias("schools_to_date"),
    )


def approx_enrolment_quantiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Estimate the median, 90th and 99th percentiles of positive enrolments per year and stage."""
    stage_summaries_sql = ", ".join(
        f"""named_struct(
            'stage', '{stage}',
            'n_values', count_if({column} > 0),
            'q', percentile_approx(
                IF({column} > 0, {column}, NULL), array(0.5, 0.9, 0.99), {_QUANTILE_ACCURACY}))"""
        for stage, column in get_count_columns(MATRICULAS).items()
    )
    return (
        Dataset(spark, data_dir)
        .matriculas.groupBy(YEAR)
        .agg(*to_named_columns(summaries=f"array({stage_summaries_sql})"))
        .select(YEAR, inline("summaries"))
        .filter("n_values > 0")
        .select(
            YEAR,
            "stage",
            "n_values",
            *to_named_columns(p50="q[0]", p90="q[1]", p99="q[2]"),
        )
    )


def approx_heavy_keys(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find skewed municipality and school keys (heavy hitters).

    Includes every value with at least 1% of a column's non-null rows, and none with under 0.5%.
    """
    dataset = Dataset(spark, data_dir)
    monitored_cols = ((ESCOLAS, MUNICIPALITY), (TURMAS, SCHOOL), (MATRICULAS, SCHOOL))
    return union_all(
        _sketch_heavy_hitters(
            dataset.silver(spec), column, source=f"{spec.name}.{column}"
        )
        for spec, column in monitored_cols
    )


def _sketch_heavy_hitters(df: DataFrame, column: str, source: str) -> DataFrame:
    """Sketch each input partition, then merge in two levels so no task receives every sketch."""
    sketch_expr = f"approx_top_k_accumulate(bigint({column}), {_TRACKED_VALUES})"
    # The threshold is midway between 0.5% and 1%, so at most 134 values can reach it.
    top_k_expr = (
        f"approx_top_k_estimate(approx_top_k_combine(sketch, {_TRACKED_VALUES}), 200)"
    )
    return (
        df.filter(f"{column} IS NOT NULL")
        .withColumn("merger", spark_partition_id() % _SKETCH_MERGE_PARTITIONS)
        .groupBy("merger")
        .agg(*to_named_columns(sketch=sketch_expr, n="count(*)"))
        .groupBy(lit(True).alias("has_rows"))
        .agg(*to_named_columns(most_frequent=top_k_expr, n="sum(n)"))
        .selectExpr("n", "inline(most_frequent) AS (value, n_rows)")
        .filter("n_rows >= 0.0075 * n")
        .select(lit(source).alias("source"), "value", "n_rows")
    )


def audit_sample(
    spark: SparkSession, data_dir: str, sampling_interval: int = 50, seed: int = 0
) -> DataFrame:
    """Draw a reproducible sample of active schools, stratified by state and year, with weights."""
    schools = filter_active(Dataset(spark, data_dir).escolas).select(
        YEAR, STATE, SCHOOL
    )
    sample = stratified_sample(schools, [YEAR, STATE], sampling_interval, seed)
    return sample.withColumnRenamed("stratum_size", "stratum_schools")
