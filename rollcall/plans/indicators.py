"""Gold-layer indicators: school, class, enrolment and infrastructure metrics per group of schools."""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession

from rollcall.census import (
    FEATURES,
    IS_ACTIVE,
    KEY,
    LABELS,
    LOCATION,
    MUNICIPALITY,
    ADMIN_TYPE,
    SCHOOL,
    SCHOOL_NAME,
    STATE,
    YEAR,
)
from rollcall.functions.aggregates import (
    count_entities,
    per_entity_mean,
    ratio_of_sums,
    percentage_where,
    sum_measures,
)
from rollcall.functions.literals import to_named_columns
from rollcall.operators.joins import join_facts
from rollcall.operators.skew import sums_by_key
from rollcall.plans.schools import (
    aggregate_active_schools,
    filter_active,
    build_feature_aggregates,
    with_counts,
)
from rollcall.sources.dataset import Dataset

GROUP = (YEAR, STATE, ADMIN_TYPE, LOCATION)

# These aggregates expect one input row per school and group.
METRICS = {
    "total_escolas": count_entities(),
    **sum_measures(total_turmas="classes", total_matriculas="pupils"),
    "pct_com_internet": percentage_where("internet"),
    "pct_com_banda_larga": percentage_where("broadband"),
    "pct_com_agua_potavel": percentage_where("water"),
    "pct_com_energia": percentage_where("power"),
    "pct_com_acessibilidade": percentage_where("accessible"),
    "pct_escolas_conectadas": percentage_where("connected"),
    "media_turmas_escola": per_entity_mean("classes"),
    "media_alunos_escola": per_entity_mean("pupils"),
    "razao_alunos_turma": ratio_of_sums("pupils", "classes"),
}
COLUMNS = (YEAR, STATE, *LABELS, *METRICS)


def _select_list(expressions: Mapping[str, str]) -> str:
    return ", ".join(
        f"{expression} AS {name}" for name, expression in expressions.items()
    )


def build_indicator_query(by: Sequence[str] | None = None) -> str:
    """Build the Spark SQL indicator query over ``{escolas}``, ``{turmas}`` and ``{matriculas}``.

    The metrics are defined on a left join of the three tables, where duplicate keys cause fan-out.
    To avoid materializing those rows, each table is pre-aggregated by key, and every sum is
    weighted by the other two tables' row counts for that key. Rows are partitioned by the join key
    alone, so the join needs no extra shuffle, regardless of the size of the count tables.

    ``by`` lists the school columns to group by and defaults to the gold table's grouping. The
    default groups by code but outputs labels, so several rows may have the same labels.
    """
    # Put the school id first, since sorting is fastest with a high-cardinality leading column.
    join_key = (SCHOOL, YEAR)
    group_columns = by or GROUP
    group_sql = ", ".join(group_columns)
    key_and_group_sql = ", ".join(dict.fromkeys([*join_key, *group_columns]))
    # Pack the feature flags into a bitmask to reduce shuffle size.
    feature_bitmask = " + ".join(
        f"IF({condition}, {1 << bit}, 0)"
        for bit, condition in enumerate(FEATURES.values())
    )
    feature_bits = {
        feature: f"getbit(packed, {bit})" for bit, feature in enumerate(FEATURES)
    }
    count_aggregates = {
        "class_rows": "nullif(count_if(of_classes), 0)",
        "pupil_rows": "nullif(count_if(NOT of_classes), 0)",
        "classes": "sum(IF(of_classes, amount, NULL))",
        "pupils": "sum(IF(of_classes, NULL, amount))",
    }
    weighted_features = {
        name: f"e.{name} * nvl(class_rows, 1) * nvl(pupil_rows, 1)" for name in FEATURES
    }
    dimensions_sql = group_sql if by else f"{YEAR}, {STATE}, {_select_list(LABELS)}"
    return f"""
        WITH active AS (
            SELECT {key_and_group_sql}, {feature_bitmask} AS packed FROM {{escolas}} WHERE {IS_ACTIVE}
        ), counts AS (
            SELECT {SCHOOL}, {YEAR}, true AS of_classes, qt_tur_bas AS amount FROM {{turmas}}
            UNION ALL
            SELECT {SCHOOL}, {YEAR}, false, qt_mat_bas FROM {{matriculas}}
        ), e AS (
            {sums_by_key("active", join_key, group_columns, n="1", **feature_bits)}
        ), c AS (
            SELECT {SCHOOL}, {YEAR}, {_select_list(count_aggregates)} FROM counts GROUP BY ALL
        ), schools AS (
            SELECT {group_sql}, {_select_list(weighted_features)},
                   c.classes * e.n * nvl(pupil_rows, 1) AS classes,
                   c.pupils * e.n * nvl(class_rows, 1) AS pupils
            FROM e LEFT JOIN c USING ({SCHOOL}, {YEAR})
        )
        SELECT {dimensions_sql}, {_select_list(METRICS)} FROM schools GROUP BY {group_sql}"""


def indicators(
    escolas: DataFrame,
    turmas: DataFrame,
    matriculas: DataFrame,
    by: Sequence[str] | None = None,
) -> DataFrame:
    """Run the query from :func:`build_indicator_query` on the three DataFrames."""
    query = build_indicator_query(by)
    return escolas.sparkSession.sql(
        query, escolas=escolas, turmas=turmas, matriculas=matriculas
    )


def indicator_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 16-column gold table of active schools per year, state, owner and location.

    Repeated keys count once per combination of their rows, so a percentage can exceed 100.
    """
    data = Dataset(spark, data_dir)
    return indicators(data.escolas, data.turmas, data.matriculas)


def indicators_once_per_school(spark: SparkSession, data_dir: str) -> DataFrame:
    """Compute the gold metrics, counting each school and each stored count row once per group."""
    data = Dataset(spark, data_dir)
    schools_df = aggregate_active_schools(
        data.escolas, STATE, ADMIN_TYPE, LOCATION, **build_feature_aggregates(*FEATURES)
    )
    return (
        with_counts(schools_df, data.turmas, data.matriculas)
        .groupBy(*GROUP)
        .agg(*to_named_columns(**METRICS))
    )


def school_wide_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the gold table's joined detail rows, with labels, features and counts, for drill-down."""
    data = Dataset(spark, data_dir)
    derived_columns = to_named_columns(
        **LABELS, accessible=FEATURES["accessible"], connected=FEATURES["connected"]
    )
    schools_df = filter_active(data.escolas).select(
        *KEY, SCHOOL_NAME, STATE, MUNICIPALITY, *derived_columns
    )
    count_dfs = [
        data.turmas.select(*KEY, "qt_tur_bas"),
        data.matriculas.select(*KEY, "qt_mat_bas"),
    ]
    return join_facts(schools_df, count_dfs, KEY)
