"""Test the generic operators' large-table code paths against brute-force references."""

import math
from collections import Counter
from itertools import combinations, product
from random import Random

import pyarrow as pa
import pytest
from pyspark.sql.functions import desc, spark_partition_id

from rollcall.operators import joins, ordering
from rollcall.operators.bloom import BloomFilter
from rollcall.operators.components import connected_components
from rollcall.operators.replace import merge_by_version, replace_by_key
from rollcall.operators.sampling import stratified_sample
from rollcall.operators.skew import find_hot_keys, with_salt_count
from rollcall.operators.typos import find_one_edit_pairs
from tests.helpers import LARGE_DATA_SETTINGS, count_rows, get_physical_plan, settings


def make_df(spark, columns, rows):
    return spark.createDataFrame(pa.table(dict(zip(columns.split(), zip(*rows)))))


def largest_task_share(df):
    sizes = [row["count"] for row in df.groupBy(spark_partition_id()).count().collect()]
    return max(sizes) / sum(sizes)


@pytest.mark.parametrize("how", ["left", "inner"])
def test_join_salted_on_both_sides_matches_unsalted_join(spark, as_if_large, how):
    left_keys = [1] * 9 + [2, 3, 5] + [4] * 6 + [6] * 7 + [None] * 8
    right_keys = [1] * 8 + [2] * 7 + [3, 4] + [7] * 5 + [None] * 8
    left_df = make_df(spark, "a k", enumerate(left_keys))
    right_df = make_df(spark, "b k", enumerate(right_keys))
    joined_df = joins.join_facts(left_df, [right_df], ["k"], how)
    assert "_left_salt" in get_physical_plan(
        joined_df
    ) and "_right_salt" in get_physical_plan(joined_df)
    assert count_rows(joined_df) == count_rows(left_df.join(right_df, "k", how))


def test_lookup_join_rebalances_duplicate_rows_from_single_partition(spark):
    skewed_df = spark.range(0, 400_000, 1, 1).selectExpr("IF(id % 2 = 0, 7, id) AS k")
    lookup_df = spark.range(400_000).selectExpr("id AS k", "-id AS v")
    skew_settings = {
        "spark.sql.shuffle.partitions": "32",
        "spark.rollcall.hotKeyRows": "1000",
    }
    with settings(spark, {**LARGE_DATA_SETTINGS, **skew_settings}):
        assert largest_task_share(skewed_df.join(lookup_df, "k")) > 0.5
        assert (
            largest_task_share(joins.lookup_join(skewed_df, lookup_df, ["k"], "inner"))
            < 0.15
        )


def test_salted_join_partitioning_is_deterministic_across_task_retries(
    spark, as_if_large
):
    rows = [(1, value % 7) for value in range(60)]
    lookup_df = spark.range(2).toDF("k")

    def get_partition_assignments(ordered_rows):
        input_df = make_df(spark, "k v", ordered_rows).coalesce(1)
        joined_df = joins.salted_join(
            input_df, lookup_df, ["k"], "inner", find_hot_keys(input_df, ["k"])
        )
        return count_rows(joined_df, "v", spark_partition_id())

    assert get_partition_assignments(rows) == get_partition_assignments(
        Random(1).sample(rows, len(rows))
    )


def test_thousands_of_hot_keys_are_all_salted(spark, as_if_large):
    df = spark.range(2500 * 8).selectExpr("id % 2500 AS k")
    salt_counts_df = with_salt_count(df, ["k"], find_hot_keys(df, ["k"]), "ways")
    assert count_rows(salt_counts_df, "ways") == {(2,): 2500 * 8}


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys_df = spark.range(2000).selectExpr("nullif(id * 10, 50) AS k")
    df = spark.range(20_000).selectExpr("nullif(id, 3) AS k")
    expected_keys = set(count_rows(keys_df))
    assert expected_keys <= set(
        count_rows(BloomFilter(keys_df, "k", words=1).sift(df, "k"))
    )
    candidate_keys = set(count_rows(BloomFilter(keys_df, "k", words=250).sift(df, "k")))
    assert (
        expected_keys <= candidate_keys
        and len(candidate_keys - expected_keys) < 0.06 * 18_000
    )


def test_lookup_is_broadcast_only_if_measured_size_is_within_threshold(spark):
    narrow_df = spark.range(100).selectExpr("id AS k", "'x' AS v")
    wide_df = spark.range(100).selectExpr("id AS k", "repeat('x', 1000) AS v")
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "10KB"}):
        assert "BroadcastHashJoin" in get_physical_plan(
            joins.lookup_join(narrow_df.drop("v"), narrow_df, ["k"])
        )
        assert "Broadcast" not in get_physical_plan(
            joins.lookup_join(narrow_df.drop("v"), wide_df, ["k"])
        )


def test_sliced_windows_match_native_window_functions(spark):
    df = spark.range(300).selectExpr(
        "CASE WHEN id % 2 = 0 THEN 5 WHEN id % 3 > 0 THEN id % 11 END AS g",
        "id * 7 % 300 AS t",
        "nullif(id % 5, 0) AS w",
    )
    over = "OVER (PARTITION BY g ORDER BY t)"
    two_hot_key_settings = {
        "spark.sql.shuffle.partitions": "9",
        "spark.rollcall.hotKeyRows": "40",
    }
    with settings(spark, {**LARGE_DATA_SETTINGS, **two_hot_key_settings}):
        totals_df = ordering.running_totals(df, ["g"], ["t"], total="w")
        lag_lead_df = ordering.with_lag_and_lead(df, ["g"], ["t"], ["w"])
        ranked_df = ordering.rank_rows(df, [desc("t")])
    assert count_rows(totals_df) == count_rows(
        df.selectExpr("*", f"sum(nvl(w, 0)) {over}")
    )
    native_exprs = [
        f"row_number() {over}",
        f"lag(struct(t, w)) {over}",
        f"lead(struct(t, w)) {over}",
    ]
    assert count_rows(lag_lead_df) == count_rows(df.selectExpr("*", *native_exprs))
    assert count_rows(ranked_df) == count_rows(df.selectExpr("*", "300 - t"))


def test_replace_by_key_preserves_duplicates_and_never_matches_null_keys(spark):
    existing = [
        (2023, 1, 1),
        (2024, 1, 10),
        (2024, 1, 11),
        (2024, 2, 20),
        (2024, None, 30),
    ]
    updates = [(2024, 1, 12), (2024, 3, 40), (2024, 3, 40), (2024, None, 31)]
    merged_df = replace_by_key(
        make_df(spark, "y k n", existing), make_df(spark, "y k n", updates), ["y", "k"]
    )
    assert count_rows(merged_df) == Counter(
        [(2023, 1, 1), (2024, 2, 20), (2024, None, 30), *updates]
    )


def test_merge_by_version_is_independent_of_batching(spark):
    rng = Random(3)
    history = [(key, None, 0) for key in (1, 2, 9, None)]
    rows = [
        (rng.choice([1, 2, 3, 4, None]), rng.randrange(4), n % 7) for n in range(45)
    ]
    target_df = spark.createDataFrame(history, "k bigint, turn bigint, v bigint")
    for start in (0, 15, 30):
        batch_df = make_df(spark, "k turn v", rows[start : start + 15])
        target_df = merge_by_version(target_df, batch_df, ["k"], "turn")
    latest_versions = {
        key: max(version for k, version, _ in rows if k == key) for key in (1, 2, 3, 4)
    }
    expected_rows = [
        row for row in history + rows if latest_versions.get(row[0], row[1]) == row[1]
    ]
    assert count_rows(target_df) == Counter(expected_rows)


def test_connected_components_handles_long_chain_star_and_cycles(spark, as_if_large):
    chain = Random(5).sample(range(-200, 200), 400)
    star_edges = [(1500, leaf) for leaf in range(1000, 1100)]
    edges = [
        *zip(chain, chain[1:]),
        *star_edges,
        *star_edges,
        (2000, 2000),
        (3001, 3000),
        (3000, 3001),
    ]
    with settings(spark, {"spark.sql.execution.arrow.maxRecordsPerBatch": "40"}):
        actual = count_rows(
            connected_components(make_df(spark, "x y", edges), chunk_edges=40)
        )
    components = [chain, [1500, *range(1000, 1100)], [3000, 3001]]
    assert actual == Counter(
        (node, min(nodes), len(nodes)) for nodes in components for node in nodes
    )


def test_finds_all_one_edit_pairs_within_each_group(spark):
    words = [
        "".join(word) for size in range(5) for word in product("aé😀", repeat=size)
    ]
    groups = {1: words[::2], 2: words[::3]}

    def is_one_edit_apart(a, b):
        if len(a) == len(b):
            return sum(x != y for x, y in zip(a, b)) == 1
        shorter, longer = sorted((a, b), key=len)
        return any(longer[:i] + longer[i + 1 :] == shorter for i in range(len(longer)))

    words_df = make_df(
        spark, "g word", [(g, word) for g, group in groups.items() for word in group]
    )
    assert count_rows(find_one_edit_pairs(words_df, ["g"], "word")) == Counter(
        (g, a, b)
        for g in groups
        for a, b in combinations(sorted(groups[g]), 2)
        if is_one_edit_apart(a, b)
    )


def test_stratified_sample_is_exact_uniform_and_deterministic(spark):
    sizes = {"a": 30_000, "b": 51, "c": 50, None: 1}
    population_df = make_df(
        spark,
        "s unit",
        [(s, unit) for s, size in sizes.items() for unit in range(size)],
    )
    sample = count_rows(stratified_sample(population_df, ["s"], one_in=50))

    sample_counts = Counter((s, size, weight) for s, _, size, weight in sample)
    quotas = {s: math.ceil(size / 50) for s, size in sizes.items()}
    assert sample_counts == {
        (s, size, size / quotas[s]): quotas[s] for s, size in sizes.items()
    }
    tertile_counts = Counter(unit // 10_000 for s, unit, *_ in sample if s == "a")
    assert all(160 < count < 240 for count in tertile_counts.values())
    duplicated_df = population_df.union(population_df.filter("unit < 500")).repartition(
        5
    )
    assert count_rows(stratified_sample(duplicated_df, ["s"], one_in=50)) == sample
