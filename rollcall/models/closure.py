"""School closure risk prediction."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import array

from rollcall.census import IS_RURAL, ADMIN_TYPE, SCHOOL, YEAR
from rollcall.functions.literals import to_named_columns
from rollcall.plans.schools import (
    aggregate_active_schools,
    build_feature_aggregates,
    with_counts,
)
from rollcall.session import checkpoint, checkpoint_with_metrics
from rollcall.sources.dataset import Dataset

# Bin sizes in steps of about 10%, which leaves a few thousand distinct examples at any scale.
_SIZE = "IF(pupils > 0, round(ln(pupils / 100), 1), 0)"
PREDICTORS = {
    "size": _SIZE,
    "size_above_hundred": f"greatest({_SIZE}, 0)",
    "no_pupils": "nvl(pupils, 0) <= 0",
    "no_classes": "nvl(classes, 0) <= 0",
    "rural": "rural",
    "private": "private",
    "internet": "internet",
}


def fit_logistic(
    examples: DataFrame, outcome: str, predictors: Mapping[str, str]
) -> str:
    """Fit a logistic regression and return the predicted probability as a SQL expression.

    Identical examples are first aggregated into one weighted row to keep solver iterations cheap.
    Empty input gives a constant probability of 0.5.
    """
    features = {
        name: f"double({expression})" for name, expression in predictors.items()
    }
    counts = examples.groupBy(
        *to_named_columns(label=f"double({outcome})", **features)
    ).count()
    weighted_examples, metrics = checkpoint_with_metrics(
        counts, lowest="min(label)", highest="max(label)"
    )
    if metrics["lowest"] == metrics["highest"]:
        return "0.5D" if metrics["lowest"] is None else f"{metrics['lowest']}D"

    training = weighted_examples.select(
        "label", "count", array_to_vector(array(*features)).alias("features")
    )
    model = LogisticRegression(weightCol="count", regParam=1e-4, tol=1e-5).fit(training)
    terms = (
        f"{weight}D * {feature}"
        for weight, feature in zip(model.coefficients, features.values())
    )
    return f"1 / (1 + exp(-({model.intercept}D + {' + '.join(terms)})))"


def closure_risk(spark: SparkSession, data_dir: str, year: int = 2023) -> DataFrame:
    """Predict the ``risk`` that each school active in ``year`` is inactive the following year.

    ``closed`` holds the actual outcome. Training uses only status changes up to ``year``, so it can
    be used to evaluate the model without leakage.
    """
    data = Dataset(spark, data_dir)
    schools = aggregate_active_schools(
        data.escolas.filter(f"{YEAR} <= {year + 1}"),
        rural=f"bool_or({IS_RURAL})",
        private=f"bool_or({ADMIN_TYPE} <=> 4)",
        **build_feature_aggregates("internet"),
    )
    cutoff_filter = f"{YEAR} <= {year}"
    next_active_year = f"lead({YEAR}) OVER (PARTITION BY {SCHOOL} ORDER BY {YEAR})"
    examples = checkpoint(
        with_counts(
            schools,
            data.turmas.filter(cutoff_filter),
            data.matriculas.filter(cutoff_filter),
        )
        .select("*", *to_named_columns(closed=f"NOT {next_active_year} <=> {YEAR} + 1"))
        .filter(cutoff_filter)
    )
    risk_expr = fit_logistic(examples.filter(f"{YEAR} < {year}"), "closed", PREDICTORS)
    return examples.filter(f"{YEAR} = {year}").select(
        SCHOOL, "closed", *to_named_columns(risk=risk_expr)
    )
