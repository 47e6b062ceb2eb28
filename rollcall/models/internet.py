"""Imputation of missing internet access flags for schools."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from rollcall.census import IS_RURAL, KEY, ADMIN_TYPE, ADMIN_TYPE_LABELS, STATE, YEAR
from rollcall.functions.literals import literals, to_named_columns
from rollcall.operators.joins import lookup_join
from rollcall.plans.schools import (
    aggregate_active_schools,
    build_feature_aggregates,
    with_pupils,
)
from rollcall.session import checkpoint
from rollcall.sources.dataset import Dataset

# Ordered from most to least predictive.
PREDICTORS = ("rural", "power", "owner", YEAR, STATE, "size_band")


def estimate_hierarchical_rates(
    examples: DataFrame,
    outcome: str,
    predictors: Sequence[str],
    prior_strength: int = 50,
) -> DataFrame:
    """Estimate the ``probability`` of a 0/1 outcome per observed combination of ``predictors``.

    Groups of the first predictor use their unsmoothed rates. Each further predictor subdivides the
    groups, and each subgroup is smoothed towards its parent's rate with a pseudo-count of
    ``prior_strength``, so small groups stay close to their parents. Every estimate lies between the
    parent's rate and the subgroup's own, so no level can increase the squared error. Null outcomes
    are ignored.
    """
    count_aggs = to_named_columns(
        hits=f"nvl(sum({outcome}), 0)", answers=f"count({outcome})"
    )
    groups = (
        examples.groupBy(*predictors)
        .agg(*count_aggs)
        .withColumn("probability", lit(0.5))
    )
    for depth in range(1, len(predictors) + 1):
        window = f"OVER (PARTITION BY {', '.join(predictors[:depth])})"
        pseudo_count = prior_strength if depth > 1 else 0
        positives = f"sum(hits) {window} + {pseudo_count} * probability"
        rate = f"try_divide({positives}, sum(answers) {window} + {pseudo_count})"
        groups = groups.withColumn("probability", expr(f"nvl({rate}, probability)"))
    return groups.select(*predictors, "probability")


def build_school_features(escolas: DataFrame, matriculas: DataFrame) -> DataFrame:
    """Return the ``observed`` internet flag and the predictors for each active school and year."""
    schools = aggregate_active_schools(
        escolas,
        observed="int(max(in_internet) FILTER (WHERE in_internet IN (0, 1)))",
        rural=f"bool_or({IS_RURAL})",
        owner=f"min({ADMIN_TYPE}) FILTER (WHERE {ADMIN_TYPE} IN ({literals(ADMIN_TYPE_LABELS)}))",
        **{STATE: f"min({STATE})"},
        **build_feature_aggregates("power"),
    )
    size_band = expr("IF(pupils > 0, floor(log(4, pupils)), NULL)")
    return (
        with_pupils(schools, matriculas)
        .withColumn("size_band", size_band)
        .drop("pupils")
    )


def impute_internet_flag(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each active school's probability of having internet and its reported value, if any.

    The gold table treats a missing value as no internet access. Summing these probabilities instead
    removes that bias.
    """
    data = Dataset(spark, data_dir)
    schools = checkpoint(build_school_features(data.escolas, data.matriculas))
    rates = estimate_hierarchical_rates(schools, "observed", PREDICTORS)
    return lookup_join(schools, rates, PREDICTORS, null_safe=True).select(
        *KEY, "observed", "probability"
    )
