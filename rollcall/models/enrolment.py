"""Linear regression models for enrolment forecasting and class count imputation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from rollcall.census import KEY, SCHOOL, VALID_YEARS, YEAR
from rollcall.functions.literals import to_named_columns
from rollcall.operators.joins import lookup_join
from rollcall.plans.schools import sum_pupils_by_key, with_classes
from rollcall.session import checkpoint
from rollcall.sources.dataset import Dataset


def forecast_enrolment(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit a trend and forecast the next year for each school with at least three years of data."""
    min_year, max_year = VALID_YEARS
    enrolments = Dataset(spark, data_dir).matriculas.filter(
        f"{YEAR} BETWEEN {min_year} AND {max_year}"
    )
    regression_aggs = to_named_columns(
        years="int(count(*))",
        slope=f"regr_slope(pupils, {YEAR} - {min_year})",
        forecast_year=f"max({YEAR}) + 1",
        at_first_year=f"regr_intercept(pupils, {YEAR} - {min_year})",
    )
    forecast = to_named_columns(
        forecast=f"greatest(at_first_year + slope * (forecast_year - {min_year}), 0D)"
    )
    return (
        sum_pupils_by_key(enrolments.filter("qt_mat_bas IS NOT NULL"))
        .groupBy(SCHOOL)
        .agg(*regression_aggs)
        .filter("years >= 3")
        .select(SCHOOL, "years", "slope", "forecast_year", *forecast)
    )


def impute_class_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Impute class counts for schools that report pupils but no classes.

    Without imputation, these schools inflate the pupils-per-class ratio. A power law is fitted per
    year by log-log regression on the schools that report both counts.
    """
    data = Dataset(spark, data_dir)
    pupil_counts = sum_pupils_by_key(data.matriculas).filter("pupils > 0")
    schools = checkpoint(with_classes(pupil_counts, data.turmas))
    regression_aggs = to_named_columns(
        training_schools="count(*)",
        slope="IF(min(pupils) < max(pupils), regr_slope(ln(classes), ln(pupils)), NULL)",
        intercept="regr_intercept(ln(classes), ln(pupils))",
    )
    yearly_models = schools.filter("classes > 0").groupBy(YEAR).agg(*regression_aggs)
    return lookup_join(
        schools.filter("nvl(classes, 0) <= 0"), yearly_models, [YEAR]
    ).selectExpr(
        *KEY,
        "pupils",
        "nvl(training_schools, 0) AS training_schools",
        "exp(intercept + slope * ln(pupils)) AS estimated_classes",
    )
