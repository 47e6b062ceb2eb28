"""Aggregate tables to one row per school and year, the grain most analyses start from.

Every table is aggregated by its join key before any join. Map-side partial aggregation handles
skew: even a school with a third of all rows reaches the join as a single row.
"""

from __future__ import annotations

from pyspark.sql import DataFrame

from rollcall.census import FEATURES, IS_ACTIVE, KEY
from rollcall.functions.aggregates import sum_measures
from rollcall.functions.literals import to_named_columns

HAS_KEY = " AND ".join(f"{column} IS NOT NULL" for column in KEY)


def filter_active(escolas: DataFrame) -> DataFrame:
    return escolas.filter(IS_ACTIVE)


def aggregate_active_schools(
    escolas: DataFrame, *dimensions: str, **aggregates: str
) -> DataFrame:
    """Aggregate active school rows to one row per year, school and ``dimensions``."""
    active_df = filter_active(escolas)
    if not aggregates:
        return active_df.select(*KEY, *dimensions).distinct()
    return active_df.groupBy(*KEY, *dimensions).agg(*to_named_columns(**aggregates))


def build_feature_aggregates(*features: str) -> dict[str, str]:
    """Build aggregates for :func:`aggregate_active_schools`: true if any row has the feature."""
    return {feature: f"bool_or({FEATURES[feature]})" for feature in features}


def sum_by_key(counts: DataFrame, **measures: str) -> DataFrame:
    return (
        counts.filter(HAS_KEY)
        .groupBy(*KEY)
        .agg(*to_named_columns(**sum_measures(**measures)))
    )


def sum_classes_by_key(turmas: DataFrame) -> DataFrame:
    return sum_by_key(turmas, classes="qt_tur_bas")


def sum_pupils_by_key(matriculas: DataFrame) -> DataFrame:
    return sum_by_key(matriculas, pupils="qt_mat_bas")


def with_classes(schools: DataFrame, turmas: DataFrame) -> DataFrame:
    return schools.join(sum_classes_by_key(turmas), list(KEY), "left")


def with_pupils(schools: DataFrame, matriculas: DataFrame) -> DataFrame:
    return schools.join(sum_pupils_by_key(matriculas), list(KEY), "left")


def with_counts(
    schools: DataFrame, turmas: DataFrame, matriculas: DataFrame
) -> DataFrame:
    """Left join the ``classes`` and ``pupils`` totals, which are null for schools with no data."""
    return with_pupils(with_classes(schools, turmas), matriculas)
