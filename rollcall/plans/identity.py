"""Entity resolution: school deduplication, canonical municipality names and school id clustering."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import col, count, count_distinct

from rollcall.census import ESCOLAS, KEY, MUNICIPALITY, SCHOOL, SCHOOL_NAME, STATE
from rollcall.functions.literals import to_named_columns
from rollcall.functions.values import normalize_name
from rollcall.operators.components import connected_components
from rollcall.operators.joins import Lookup, join_facts, lookup_join
from rollcall.operators.typos import find_one_edit_pairs
from rollcall.session import checkpoint
from rollcall.sources.dataset import Dataset
from rollcall.spec import LOADED_AT

_NAME_MATCH_KEY = [MUNICIPALITY, "name"]


def deduplicate_schools(spark: SparkSession, data_dir: str) -> DataFrame:
    """Deduplicate by school and year, keeping one unmodified source row per key.

    Keeps the most recently loaded row. Ties are broken by the fewest nulls, then by the lowest
    values in column order.
    """
    value_columns = [name for name in ESCOLAS.columns if name not in KEY]
    # Embed the row in its sort key so that min() selects it with map-side partial aggregation.
    sort_fields = [
        f"TIMESTAMP_NTZ '2000-01-01' - {LOADED_AT} AS age",
        " + ".join(f"int({name} IS NULL)" for name in value_columns) + " AS gaps",
        *(f"{name} IS NULL AS lacks_{name}, {name}" for name in value_columns),
        LOADED_AT,
    ]
    return (
        Dataset(spark, data_dir)
        .escolas.groupBy(*KEY)
        .agg(
            *to_named_columns(
                best=f"min(struct({', '.join(sort_fields)}))", source_rows="count(*)"
            )
        )
        .selectExpr(
            *KEY,
            *(f"best.{name}" for name in (*value_columns, LOADED_AT)),
            "source_rows",
        )
    )


def municipality_directory(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the most frequent name and state in the school rows of each municipality code."""
    schools_df = Dataset(spark, data_dir).escolas.filter(f"{MUNICIPALITY} IS NOT NULL")

    def get_most_frequent(column: str, **extra_aggregates: str) -> DataFrame:
        value_counts = (
            schools_df.filter(f"{column} IS NOT NULL")
            .groupBy(MUNICIPALITY, column)
            .count()
        )
        mode_aggregate = {column: f"min(struct(-count, {column})).{column}"}
        return value_counts.groupBy(MUNICIPALITY).agg(
            *to_named_columns(**mode_aggregate, **extra_aggregates)
        )

    return (
        schools_df.groupBy(MUNICIPALITY)
        .agg(count_distinct(SCHOOL).alias("schools"))
        .join(
            get_most_frequent("no_municipio", spellings="count(*)"),
            MUNICIPALITY,
            "left",
        )
        .join(get_most_frequent(STATE), MUNICIPALITY, "left")
        .fillna({"spellings": 0})
        .select(MUNICIPALITY, "no_municipio", STATE, "spellings", "schools")
    )


def similar_school_names(spark: SparkSession, data_dir: str) -> DataFrame:
    """Find pairs of school names in the same municipality with an edit distance of one.

    ``shared_schools`` counts the schools that appear under both spellings.
    """
    school_names = checkpoint(_distinct_school_names(Dataset(spark, data_dir).escolas))
    name_counts = Lookup(
        school_names.groupBy(*_NAME_MATCH_KEY).agg(count("*").alias("schools")),
        _NAME_MATCH_KEY,
    )
    pairs = find_one_edit_pairs(name_counts.table, [MUNICIPALITY], "name")
    for side in "ab":
        pairs_with_counts = name_counts.join(
            pairs.withColumn("name", col(f"name_{side}"))
        )
        pairs = pairs_with_counts.withColumnRenamed("schools", f"schools_{side}").drop(
            "name"
        )
    pairs = checkpoint(pairs)

    # Join on the less frequent name first to limit fan-out. Otherwise, the schools with a very
    # common name would be repeated for each of its misspellings.
    pair_key = [MUNICIPALITY, "name_a", "name_b"]
    rarer_first_pairs = pairs.selectExpr(
        *pair_key,
        "IF(schools_a <= schools_b, name_a, name_b) AS name",
        "IF(schools_a <= schools_b, name_b, name_a) AS commoner",
    )
    shared_school_counts = (
        join_facts(rarer_first_pairs, [school_names], _NAME_MATCH_KEY, "inner")
        .withColumn("name", col("commoner"))
        .join(school_names, [*_NAME_MATCH_KEY, SCHOOL], "left_semi")
        .groupBy(*pair_key)
        .agg(count("*").alias("shared_schools"))
    )
    return pairs.join(shared_school_counts, pair_key, "left").fillna(
        {"shared_schools": 0}
    )


def school_identity_clusters(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cluster school ids to track schools across id and name changes.

    Ids that ever shared a name in a municipality are linked. Each connected component is a
    cluster, identified by its lowest school id.
    """
    escolas = Dataset(spark, data_dir).escolas
    school_names = checkpoint(_distinct_school_names(escolas))
    # Linking each school to the lowest id with the same name connects them all with one edge each.
    shared_names = (
        school_names.groupBy(*_NAME_MATCH_KEY)
        .agg(*to_named_columns(lowest=f"min({SCHOOL})", schools="count(*)"))
        .filter("schools > 1")
    )
    edges = lookup_join(school_names, shared_names, _NAME_MATCH_KEY, "inner").select(
        SCHOOL, "lowest"
    )
    clusters = connected_components(edges).withColumnRenamed("node", SCHOOL)
    return (
        escolas.select(SCHOOL)
        .distinct()
        .join(clusters, SCHOOL, "left")
        .select(
            SCHOOL,
            *to_named_columns(
                cluster_id=f"nvl(component, {SCHOOL})", cluster_size="nvl(size, 1)"
            ),
        )
    )


def _distinct_school_names(escolas: DataFrame) -> DataFrame:
    """Return distinct (municipality, normalized ``name``, school) rows with a municipality and name."""
    # The generator blocks predicate pushdown of the name filter, which would normalize every row twice.
    name_expr = f"explode(array({normalize_name(SCHOOL_NAME)})) AS name"
    return (
        escolas.selectExpr(MUNICIPALITY, name_expr, SCHOOL)
        .dropna(subset=_NAME_MATCH_KEY)
        .distinct()
    )
