"""Per-year census breakdowns that are not available in the gold table.

In every job, a school is counted once per group in which it has an active row, and each stored row
of the count tables is counted once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import desc, expr, inline

from rollcall.census import (
    KEY,
    LOCATION,
    MUNICIPALITY,
    ADMIN_TYPE,
    SCHOOL,
    EDUCATION_STAGES,
    STATE,
    YEAR,
)
from rollcall.functions.aggregates import ratio_of_sums, percentage_where
from rollcall.functions.literals import to_named_columns
from rollcall.functions.ratios import rounded_quotient
from rollcall.operators.joins import lookup_join
from rollcall.operators.ordering import rank_by_score, running_totals, top_k
from rollcall.plans.schools import (
    aggregate_active_schools,
    build_feature_aggregates,
    sum_by_key,
    with_counts,
    with_pupils,
)
from rollcall.session import checkpoint
from rollcall.sources.dataset import Dataset

_ROLLED_UP_BITS = {STATE: 4, ADMIN_TYPE: 2, LOCATION: 1}


def indicator_cube(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute yearly dashboard totals for every combination of state, admin type and location.

    ``rolled_up`` is a bitmask of the rolled-up dimensions (4, 2 and 1, respectively). SQL's
    ``CUBE`` would double-count a school in a subtotal when conflicting rows put it in several
    cells. Only single-cell schools are therefore pre-aggregated before expanding to the eight
    grouping sets; the few multi-cell schools (``straddler``) are expanded individually and
    deduplicated afterwards.
    """
    dataset = Dataset(spark, data_dir)
    features = build_feature_aggregates("connected", "accessible")
    schools = aggregate_active_schools(dataset.escolas, *_ROLLED_UP_BITS, **features)
    multi_cell_school_id = (
        f"IF(count(*) OVER (PARTITION BY {YEAR}, {SCHOOL}) > 1, {SCHOOL}, NULL)"
    )
    metrics = {
        "schools": "count(*)",
        "connected_schools": "count_if(connected)",
        "accessible_schools": "count_if(accessible)",
        "classes": "sum(classes)",
        "pupils": "sum(pupils)",
    }
    dimensions = {
        name: f"IF((rolled_up & {bit}) = 0, {name}, NULL)"
        for name, bit in _ROLLED_UP_BITS.items()
    }
    deduplicated_metrics = {
        name: f"IF(straddler IS NULL, sum({name}), max({name}))" for name in metrics
    }
    return (
        with_counts(schools, dataset.turmas, dataset.matriculas)
        .withColumn("straddler", expr(multi_cell_school_id))
        .groupBy(YEAR, *_ROLLED_UP_BITS, "straddler")
        .agg(*to_named_columns(**metrics))
        .selectExpr("*", "explode(sequence(0, 7)) AS rolled_up")
        .groupBy(YEAR, *to_named_columns(**dimensions), "rolled_up", "straddler")
        .agg(*to_named_columns(**deduplicated_metrics))
        .groupBy(YEAR, *_ROLLED_UP_BITS, "rolled_up")
        .agg(*to_named_columns(**{name: f"sum({name})" for name in metrics}))
    )


def municipality_ranking(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rank municipalities within each state and year by their percentage of connected schools."""
    dataset = Dataset(spark, data_dir)
    schools = aggregate_active_schools(
        dataset.escolas, STATE, MUNICIPALITY, **build_feature_aggregates("connected")
    )
    metrics = to_named_columns(
        schools="count(*)",
        pupils="sum(pupils)",
        pct_connected=percentage_where("connected"),
    )
    municipalities = (
        with_pupils(schools.filter(f"{MUNICIPALITY} IS NOT NULL"), dataset.matriculas)
        .groupBy(YEAR, STATE, MUNICIPALITY)
        .agg(*metrics)
    )
    return rank_by_score(municipalities, [YEAR, STATE], "pct_connected")


def stage_indicators(spark: SparkSession, data_dir: str) -> DataFrame:
    """Aggregate schools, classes, pupils and class size by year, state and education stage."""
    dataset = Dataset(spark, data_dir)
    classes = sum_by_key(
        dataset.turmas, **{f"classes_{s}": f"qt_tur_{s}" for s in EDUCATION_STAGES}
    )
    pupils = sum_by_key(
        dataset.matriculas, **{f"pupils_{s}": f"qt_mat_{s}" for s in EDUCATION_STAGES}
    )
    stage_metrics = ", ".join(
        f"""named_struct(
            'stage', '{stage}',
            'schools_offering', count_if(pupils_{stage} > 0),
            'classes', sum(classes_{stage}),
            'pupils', sum(pupils_{stage}),
            'pupils_per_class', {ratio_of_sums(f"pupils_{stage}", f"classes_{stage}")})"""
        for stage in EDUCATION_STAGES
    )
    return (
        aggregate_active_schools(dataset.escolas, STATE)
        .join(classes, list(KEY), "left")
        .join(pupils, list(KEY), "left")
        .groupBy(YEAR, STATE)
        .agg(*to_named_columns(stages=f"array({stage_metrics})"))
        .select(YEAR, STATE, inline("stages"))
    )


def infrastructure_gaps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count schools and pupils per combination of missing water, power, internet and accessibility.

    A school that gave no answer is treated as lacking the feature.
    """
    dataset = Dataset(spark, data_dir)
    features = build_feature_aggregates("water", "power", "internet", "accessible")
    gap_flags = to_named_columns(
        lacks_water="NOT water",
        lacks_power="NOT power",
        lacks_internet="NOT internet",
        lacks_access="NOT accessible",
    )
    return (
        with_pupils(
            aggregate_active_schools(dataset.escolas, STATE, **features),
            dataset.matriculas,
        )
        .groupBy(YEAR, STATE, *gap_flags)
        .agg(*to_named_columns(schools="count(*)", pupils="sum(pupils)"))
    )


def most_crowded_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the three schools with the most pupils per class in each state and year."""
    schools = _get_schools_with_classes_and_pupils(Dataset(spark, data_dir), STATE)
    schools = schools.withColumn(
        "pupils_per_class", expr(rounded_quotient("pupils", "classes"))
    )
    top_schools = top_k(
        schools, [desc("pupils_per_class"), SCHOOL], 3, by=[YEAR, STATE]
    )
    return top_schools.select(
        YEAR, STATE, "rank", SCHOOL, "classes", "pupils", "pupils_per_class"
    )


def class_size_percentiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute exact percentiles of school class size by year and admin type.

    ``pupil_median`` weights each school by its pupil count, giving the class size of the median
    pupil. All four statistics are observed values, with no interpolation.
    """
    group_columns = [YEAR, ADMIN_TYPE]
    size_counts = checkpoint(
        _get_schools_with_classes_and_pupils(Dataset(spark, data_dir), ADMIN_TYPE)
        .groupBy(*group_columns, *to_named_columns(size="pupils / classes"))
        .agg(*to_named_columns(n_schools="count(*)", n_pupils="sum(pupils)"))
    )
    totals = size_counts.groupBy(*group_columns).agg(
        *to_named_columns(schools="sum(n_schools)", pupils="sum(n_pupils)")
    )
    cumulative_counts = running_totals(
        size_counts,
        group_columns,
        ["size"],
        schools_so_far="n_schools",
        pupils_so_far="n_pupils",
    )
    percentile_conditions = {
        f"p{p}": f"100 * schools_so_far >= {p} * schools" for p in (10, 50, 90)
    }
    percentile_conditions["pupil_median"] = "2 * pupils_so_far >= pupils"
    return (
        lookup_join(cumulative_counts, totals, group_columns, null_safe=True)
        .groupBy(*group_columns, "schools")
        .agg(
            *to_named_columns(
                **{
                    name: f"min(size) FILTER (WHERE {condition})"
                    for name, condition in percentile_conditions.items()
                }
            )
        )
    )


def _get_schools_with_classes_and_pupils(dataset: Dataset, dimension: str) -> DataFrame:
    schools = with_counts(
        aggregate_active_schools(dataset.escolas, dimension),
        dataset.turmas,
        dataset.matriculas,
    )
    return schools.filter("classes > 0 AND pupils > 0")
