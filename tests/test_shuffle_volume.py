"""Test that small updates to a large history shuffle little data, even without broadcast joins."""

import pytest

from rollcall.census import KEY, TABLES, TURMAS
from rollcall.operators.joins import Lookup
from rollcall.plans import corrections, gold, loads
from rollcall.plans.indicators import indicator_table
from rollcall.plans.indicators_sql import INDICATOR_TABLE
from rollcall.plans.layers import align_to_table_schema, set_up_layers, start_history
from rollcall.sources.dataset import Dataset
from rollcall.sources.warehouse import Warehouse
from tests.helpers import (
    assert_matches_sql,
    count_rows,
    classes,
    pupils,
    raw,
    school,
    settings,
    measure_shuffle_bytes,
    write_dataset,
)

NUM_SCHOOLS = 60_000


@pytest.fixture(scope="module")
def data(spark, tmp_path_factory):
    """One class per school. Load 1 updates 10 schools to two; load 2 updates 5 of those to three."""
    updates = [(1, n) for n in range(10)] + [(2, n) for n in range(5)]
    folder = write_dataset(
        tmp_path_factory.mktemp("long_history"),
        escolas=[school(2024, n) for n in range(20)],
        turmas=[
            classes(2024, n, 1, qt_tur_inf=n * n % 9973) for n in range(NUM_SCHOOLS)
        ],
        raw_turmas=[
            raw(load_id, classes(2024, n, load_id + 1)) for load_id, n in updates
        ],
    )
    return Dataset(spark, folder)


@pytest.fixture
def history_bytes(spark, data, warehouse, as_if_large):
    """Write the history with one full shuffle and return the shuffle size in bytes."""

    def write_history():
        transaction = warehouse.begin()
        for spec in TABLES:
            table = spec.silver_table
            transaction.overwrite(
                table, align_to_table_schema(data.silver(spec), table), spec.key
            )
        transaction.commit()

    return measure_shuffle_bytes(spark, write_history)


def test_load_and_withdrawal_do_not_shuffle_unaffected_rows(
    spark, data, warehouse, history_bytes
):
    def load_and_withdraw():
        corrections.enable_replaced_row_retention(warehouse)
        loads.prepare_pending_loads(warehouse, data).run()
        corrections.withdraw(warehouse, spark.range(2, 3).toDF("load_id"))

    assert measure_shuffle_bytes(spark, load_and_withdraw) < history_bytes / 2
    assert count_rows(warehouse.read("silver.turmas"), "qt_tur_bas") == {
        (1,): NUM_SCHOOLS - 10,
        (2,): 10,
    }
    assert count_rows(warehouse.read("replaced.turmas"), "qt_tur_bas") == {(1,): 10}


def run_job(job, data, warehouse):
    """Run the job and return its collected rows and shuffle size in bytes."""
    spark = data.spark
    folders = (data.folder, warehouse.folder.uri)
    rows = []
    return rows, measure_shuffle_bytes(
        spark, lambda: rows.extend(job(spark, *folders).collect())
    )


@pytest.fixture
def indicator_bytes(spark, data, as_if_large):
    return measure_shuffle_bytes(spark, indicator_table(spark, data.folder).collect)


def test_refresh_shuffles_little_beyond_two_indicator_builds(
    data, warehouse, history_bytes, indicator_bytes
):
    rows, shuffle_bytes = run_job(gold.refresh_materialized_indicators, data, warehouse)
    assert [(row.change, row.total_turmas) for row in rows] == [("update", 35)]
    assert shuffle_bytes < 2 * indicator_bytes + history_bytes / 2


def test_view_shuffles_little_beyond_one_indicator_build(
    data, warehouse, history_bytes, indicator_bytes
):
    rows, shuffle_bytes = run_job(gold.publish_indicator_view, data, warehouse)
    assert [(row.total_escolas, row.total_turmas) for row in rows] == [(20, 35)]
    assert shuffle_bytes < indicator_bytes + history_bytes / 2


def test_restart_shuffles_little_beyond_yearly_totals(
    spark, data, warehouse, history_bytes
):
    rows, shuffle_bytes = run_job(loads.resume_interrupted_load, data, warehouse)
    assert sorted(map(tuple, rows)) == [
        ("escolas", 2024, 20, 0, 20, None),
        ("turmas", 2024, NUM_SCHOOLS, 10, NUM_SCHOOLS, NUM_SCHOOLS + 15),
    ]
    totals_bytes = measure_shuffle_bytes(
        spark, loads.compute_yearly_totals(warehouse.snapshot()).collect
    )
    assert shuffle_bytes < totals_bytes + history_bytes / 2


@pytest.fixture
def new_warehouse(spark, tmp_path):
    return Warehouse(spark, str(tmp_path / "new"))


def test_first_refresh_writes_history_without_shuffle(
    data, new_warehouse, history_bytes, indicator_bytes
):
    rows, shuffle_bytes = run_job(
        gold.refresh_materialized_indicators, data, new_warehouse
    )
    assert [(row.change, row.total_turmas) for row in rows] == [("update", 35)]
    assert shuffle_bytes < 2 * indicator_bytes + history_bytes / 2


def test_rejected_load_does_not_trigger_shuffle_of_accepted_loads(
    spark, tmp_path, as_if_large
):
    valid_rows = [
        raw(1, classes(2025, n, 1, qt_tur_inf=n * n % 9973)) for n in range(NUM_SCHOOLS)
    ]
    # Synthetic test value, intentionally non-numeric.
    invalid_row = raw(2, classes(2025, 0, "many"))

    def measure_load_shuffle(name, rows):
        data = Dataset(spark, write_dataset(tmp_path / name, raw_turmas=rows))
        warehouse = Warehouse(spark, str(tmp_path / name / "warehouse"))
        shuffle_bytes = measure_shuffle_bytes(
            spark, loads.prepare_pending_loads(warehouse, data, [TURMAS]).run
        )
        assert count_rows(warehouse.read("silver.turmas"), "load_id", "qt_tur_bas") == {
            (1, 1): NUM_SCHOOLS
        }
        return shuffle_bytes

    assert measure_load_shuffle(
        "mixed", [*valid_rows, invalid_row]
    ) < 1.1 * measure_load_shuffle("sound", valid_rows)


def test_first_view_publish_writes_history_without_shuffle(
    data, new_warehouse, history_bytes, indicator_bytes
):
    rows, shuffle_bytes = run_job(gold.publish_indicator_view, data, new_warehouse)
    assert [(row.total_escolas, row.total_turmas) for row in rows] == [(20, 35)]
    assert shuffle_bytes < indicator_bytes + history_bytes / 2


def test_control_totals_shuffle_little_beyond_distinct_keys(
    spark, tmp_path, warehouse, as_if_large
):
    counts = [n * n % 9973 for n in range(NUM_SCHOOLS)]
    history = [classes(2024, n, count) for n, count in enumerate(counts)]
    history += [classes(2024, 0, 5), classes(2024, None, 2), classes(None, None, None)]
    data = Dataset(spark, write_dataset(tmp_path, turmas=history))
    rows, shuffle_bytes = run_job(loads.resume_interrupted_load, data, warehouse)
    assert sorted(map(tuple, rows), key=str) == [
        ("turmas", 2024, NUM_SCHOOLS + 2, 0, NUM_SCHOOLS, sum(counts) + 7),
        ("turmas", None, 1, 0, 0, None),
    ]
    key_bytes = measure_shuffle_bytes(
        spark, warehouse.read("silver.turmas").select(*KEY).distinct().count
    )
    assert shuffle_bytes < 1.1 * key_bytes


def test_view_shuffle_does_not_grow_when_counts_exceed_broadcast_threshold(
    spark, tmp_path, as_if_large
):
    school_ids = range(NUM_SCHOOLS)
    folder = write_dataset(
        tmp_path,
        escolas=[school(2024, n, in_internet=n % 2) for n in school_ids],
        turmas=[classes(2024, n, 2) for n in school_ids],
        matriculas=[pupils(2024, n, 50) for n in school_ids],
    )
    warehouse = Warehouse(spark, str(tmp_path / "warehouse"), "outgrown_")
    start_history(warehouse, Dataset(spark, folder))
    set_up_layers(warehouse)
    view = gold.publish_indicators(warehouse)

    def query_view():
        metrics = count_rows(
            spark.table(view), "total_escolas", "pct_com_internet", "razao_alunos_turma"
        )
        assert metrics == {(NUM_SCHOOLS, 50, 25): 1}

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": "100m"}):
        shuffle_bytes_with_broadcast = measure_shuffle_bytes(spark, query_view)
    assert (
        measure_shuffle_bytes(spark, query_view) < 1.05 * shuffle_bytes_with_broadcast
    )


def test_heavily_duplicated_school_is_aggregated_before_shuffle(
    spark, tmp_path, as_if_large
):
    def make_duplicates(school_id):
        values = (n * n % 9973 for n in range(NUM_SCHOOLS))
        return [
            school(2024, school_id, tp_localizacao=n % 3, in_internet=n % 2)
            for n in values
        ]

    folder = write_dataset(
        tmp_path,
        files=2,
        escolas=[
            *make_duplicates(1),
            *make_duplicates(2)[:9],
            *make_duplicates(3)[:2],
            school(2024, 4),
        ],
        turmas=[classes(2024, *row) for row in [(1, 2), (1, 3), (2, None), (None, 7)]],
        matriculas=[pupils(2024, *row) for row in [(1, 40), (2, 5), (2, 6), (3, 8)]],
    )
    assert_matches_sql(indicator_table(spark, folder), folder, INDICATOR_TABLE)
    assert (
        measure_shuffle_bytes(spark, indicator_table(spark, folder).collect)
        < NUM_SCHOOLS / 4
    )


@pytest.mark.parametrize("null_safe", [False, True])
@pytest.mark.parametrize("broadcast_limit", ["-1", "16k"])
def test_large_lookup_split_does_not_shuffle_wide_rows(
    spark, as_if_large, null_safe, broadcast_limit
):
    ids, text_bytes = range(20_000), 128
    df = spark.range(len(ids)).selectExpr(
        "id", "IF(id < 50, NULL, id) AS k", "sha2(string(id), 512) AS text"
    )
    split_ids = []

    def split_and_collect():
        even_keys_df = df.filter("id % 2 = 0").select("k").distinct()
        for split_df in Lookup(even_keys_df, ["k"], null_safe).split(df):
            split_ids.append(sorted(row.id for row in split_df.collect()))

    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        shuffle_bytes = measure_shuffle_bytes(spark, split_and_collect)
    matching_ids = {n for n in ids if (null_safe if n < 50 else n % 2 == 0)}
    assert split_ids == [sorted(matching_ids), sorted(set(ids) - matching_ids)]
    assert shuffle_bytes < len(matching_ids) * text_bytes / 2
