"""Year-over-year trends in the school census.

Rows are aggregated to one per school and year before any window function is applied, so each window
partition holds only one school's yearly rows. Only consecutive years are compared.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import col, expr, inline, lag, lead, struct

from rollcall.census import (
    FEATURES,
    KEY,
    LOCATION,
    MUNICIPALITY,
    ADMIN_TYPE,
    SCHOOL,
    STATE,
    STATUS,
    YEAR,
)
from rollcall.functions.literals import to_named_columns
from rollcall.functions.ratios import growth_percent
from rollcall.operators.joins import lookup_join
from rollcall.plans.schools import (
    aggregate_active_schools,
    sum_pupils_by_key,
    build_feature_aggregates,
    with_pupils,
)
from rollcall.sources.dataset import Dataset


def with_previous_year(df: DataFrame, by: Sequence[str], *columns: str) -> DataFrame:
    """Add ``previous_<column>`` with each group's prior-year value, or null if that year is absent."""
    over_clause = f"OVER (PARTITION BY {', '.join(by)} ORDER BY {YEAR})"
    lag_exprs = {
        f"previous_{column}": f"IF(lag({YEAR}) {over_clause} = {YEAR} - 1L, lag({column}) {over_clause}, NULL)"
        for column in columns
    }
    return df.select("*", *to_named_columns(**lag_exprs))


def enrolment_jumps(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find schools whose enrolment at least doubled or halved in a year, often a reporting error."""
    pupils_df = sum_pupils_by_key(Dataset(spark, data_dir).matriculas).filter(
        "pupils > 0"
    )
    return (
        with_previous_year(pupils_df, [SCHOOL], "pupils")
        .filter("pupils >= 2 * previous_pupils OR previous_pupils >= 2 * pupils")
        .selectExpr(
            *KEY,
            "previous_pupils",
            "pupils",
            "IF(pupils > previous_pupils, 'up', 'down') AS direction",
            "pupils / previous_pupils AS factor",
        )
    )


def state_year_over_year(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute total and same-school year-over-year enrolment growth for each state.

    Same-school growth excludes openings, closures and schools that did not report.
    """
    dataset = Dataset(spark, data_dir)
    schools_df = with_pupils(
        aggregate_active_schools(dataset.escolas, STATE), dataset.matriculas
    )
    aggregates = to_named_columns(
        schools="count(*)",
        pupils="sum(pupils)",
        same_now="sum(pupils) FILTER (WHERE previous_pupils IS NOT NULL)",
        same_before="sum(previous_pupils) FILTER (WHERE pupils IS NOT NULL)",
    )
    lagged_df = with_previous_year(schools_df, [SCHOOL, STATE], "pupils")
    states_df = lagged_df.groupBy(YEAR, STATE).agg(*aggregates)
    growth_columns = to_named_columns(
        growth_pct=growth_percent("pupils", "previous_pupils"),
        same_school_growth_pct=growth_percent("same_now", "same_before"),
    )
    return (
        with_previous_year(states_df, [STATE], "schools", "pupils")
        .select("*", *growth_columns)
        .drop("same_now", "same_before")
    )


def school_attribute_history(spark: SparkSession, data_dir: str) -> DataFrame:
    """Build an SCD Type 2 history of school municipality, administration type, location and status.

    A missing year closes the current version. Conflicting values within a year resolve to the
    minimum for each attribute.
    """
    attributes = (MUNICIPALITY, ADMIN_TYPE, LOCATION, STATUS)
    yearly_df = (
        Dataset(spark, data_dir)
        .escolas.groupBy(*KEY)
        .agg(
            struct(
                *to_named_columns(**{name: f"min({name})" for name in attributes})
            ).alias("attributes")
        )
    )
    school_window = Window.partitionBy(SCHOOL)
    change_count = expr("count_if(NOT attributes <=> previous_attributes)")
    return (
        with_previous_year(yearly_df, [SCHOOL], "attributes")
        .withColumn(
            "version", change_count.over(school_window.orderBy(YEAR)).cast("int")
        )
        .groupBy(SCHOOL, "version", "attributes")
        .agg(*to_named_columns(first_year=f"min({YEAR})", last_year=f"max({YEAR})"))
        .withColumn("is_latest", col("version") == F.max("version").over(school_window))
        .select(
            SCHOOL, "version", "first_year", "last_year", "attributes.*", "is_latest"
        )
    )


def school_openings_closures(spark: SparkSession, data_dir: str) -> DataFrame:
    """Detect school openings, closures and reopenings, with the state and affected pupil count.

    An event requires census data for both its year and the previous year, so the boundaries of the
    dataset are not mistaken for mass openings and closures.
    """
    dataset = Dataset(spark, data_dir)
    school_window = Window.partitionBy(SCHOOL).orderBy(YEAR)
    events_expr = f"""stack(2,
        {YEAR} + 0L, CASE WHEN before IS NULL THEN 'opened'
                          WHEN before < {YEAR} - 1L THEN 'reopened' END,
        {YEAR} + 1L, IF(after <=> {YEAR} + 1L, NULL, 'closed')) AS (event_year, event)"""
    events_df = (
        aggregate_active_schools(dataset.escolas, **{STATE: f"min({STATE})"})
        .withColumn("before", lag(YEAR).over(school_window))
        .withColumn("after", lead(YEAR).over(school_window))
        .selectExpr(*KEY, STATE, events_expr)
        .filter("event IS NOT NULL")
    )
    years_df = dataset.escolas.selectExpr(
        f"CAST({YEAR} AS bigint) AS event_year"
    ).distinct()
    comparable_years_df = years_df.intersect(years_df.selectExpr("event_year + 1"))
    events_df = with_pupils(
        lookup_join(events_df, comparable_years_df, ["event_year"], "left_semi"),
        dataset.matriculas,
    )
    return events_df.selectExpr(
        f"CAST(event_year AS int) AS {YEAR}", SCHOOL, "event", STATE, "pupils"
    )


def infrastructure_transitions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count the schools that gained, lost, kept or still lack each feature, by year."""
    schools_df = aggregate_active_schools(
        Dataset(spark, data_dir).escolas, **build_feature_aggregates(*FEATURES)
    )
    transition_structs = ", ".join(
        f"""named_struct(
            'feature', '{feature}',
            'gained', count_if({feature} AND NOT previous_{feature}),
            'lost', count_if(NOT {feature} AND previous_{feature}),
            'kept', count_if({feature} AND previous_{feature}),
            'still_without', count_if(NOT {feature} AND NOT previous_{feature}))"""
        for feature in FEATURES
    )
    return (
        with_previous_year(schools_df, [SCHOOL], YEAR, *FEATURES)
        .filter(f"previous_{YEAR} IS NOT NULL")
        .groupBy(YEAR)
        .agg(*to_named_columns(transitions=f"array({transition_structs})"))
        .select(YEAR, inline("transitions"))
    )


def connectivity_projection(
    spark: SparkSession, data_dir: str, base_year: int = 2024, target_year: int = 2030
) -> DataFrame:
    """Forecast each municipality's share of connected schools through ``target_year``.

    The model is a two-state Markov chain with constant transition rates. ``gain`` and ``loss`` are
    the annual rates at which the municipality's schools gained and lost connectivity through
    ``base_year``.
    """
    history_df = Dataset(spark, data_dir).escolas
    history_df = history_df.filter(
        f"{MUNICIPALITY} IS NOT NULL AND {YEAR} <= {base_year}"
    )
    schools_df = aggregate_active_schools(
        history_df, MUNICIPALITY, **build_feature_aggregates("connected")
    )
    rates = to_named_columns(
        gain="nvl(avg(double(connected)) FILTER (WHERE NOT previous_connected), 0D)",
        loss="nvl(avg(double(NOT connected)) FILTER (WHERE previous_connected), 0D)",
        base_share=f"avg(double(connected)) FILTER (WHERE {YEAR} = {base_year})",
    )
    share_expr = f"""aggregate(array_repeat(0, year - {base_year}), base_share,
                          (share, step) -> share * (1 - loss) + (1 - share) * gain)"""
    return (
        with_previous_year(schools_df, [SCHOOL, MUNICIPALITY], "connected")
        .groupBy(MUNICIPALITY)
        .agg(*rates)
        .filter("base_share IS NOT NULL")
        .selectExpr("*", f"explode(sequence({base_year}, {target_year}, 1)) AS year")
        .select(
            MUNICIPALITY, "year", "gain", "loss", *to_named_columns(share=share_expr)
        )
    )
