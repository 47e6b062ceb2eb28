"""Test that loads and withdrawals limit table scans and that the optimizations handle edge cases."""

import pytest

from rollcall.census import TURMAS
from rollcall.operators.joins import Lookup
from rollcall.plans import corrections, gold, loads
from rollcall.plans.layers import LOAD_LOG, start_history
from rollcall.sources.dataset import Dataset
from rollcall.sources.warehouse import Warehouse
from tests.expected import assert_matches_reference
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    count_rows,
    classes,
    raw,
    count_scanned_rows,
    school,
    settings,
    write_dataset,
)

NUM_SCHOOLS = 20_000


@pytest.fixture(params=["-1", "16k", "10m"])
def any_broadcast_limit(spark, request):
    """Set the threshold to broadcast nothing, only Bloom filter false positives, or every lookup."""
    with settings(
        spark,
        {**LARGE_DATA_SETTINGS, "spark.sql.autoBroadcastJoinThreshold": request.param},
    ):
        yield


@pytest.fixture(scope="module")
def corrected(spark, tmp_path_factory):
    """One class per school. Load 1 updates 200 schools to two; load 2 updates 100 of those to three."""
    updates = [(1, n) for n in range(200)] + [(2, n) for n in range(100)]
    folder = write_dataset(
        tmp_path_factory.mktemp("corrected"),
        turmas=[classes(2024, n, 1) for n in range(NUM_SCHOOLS)],
        raw_turmas=[
            raw(load_id, classes(2024, n, load_id + 1)) for load_id, n in updates
        ],
    )
    return Dataset(spark, folder)


@pytest.fixture(scope="module")
def odd_dir(tmp_path_factory):
    """Null keys, duplicate rows, an empty table and a rejected load. Load 2 fails a quality check."""
    null_key_rows = [classes(None, n, 7) for n in range(300)] + [
        classes(2024, None, 7)
    ] * 2
    rows_by_load = {
        1: [classes(2024, n, 2) for n in range(0, 300, 2)] * 2,
        2: [classes(2024, n, None) for n in range(0, 600, 3)] + null_key_rows,
        # Synthetic test value, intentionally non-numeric.
        3: [classes(2024, 1, "many")],
        4: [classes(2024, n, 4) for n in range(0, 600, 5)] + [classes(2025, 1, 4)],
    }
    return write_dataset(
        tmp_path_factory.mktemp("odd"),
        files=2,
        escolas=[
            school(2024, n % 500, tp_localizacao=n % 3 or None) for n in range(600)
        ],
        turmas=[classes(2024, n % 400, 1) for n in range(500)] + null_key_rows,
        raw_turmas=[
            raw(load_id, row) for load_id, rows in rows_by_load.items() for row in rows
        ],
    )


@pytest.mark.parametrize(
    "job",
    [
        corrections.withdraw_loads,
        gold.refresh_materialized_indicators,
        loads.resume_interrupted_load,
    ],
)
def test_edge_case_results_match_sql_reference(
    spark, odd_dir, any_broadcast_limit, job
):
    assert_matches_reference(job(spark, odd_dir), job.__name__, odd_dir)


def test_load_scans_history_twice(spark, corrected, warehouse, any_broadcast_limit):
    start_history(warehouse, corrected)
    corrections.enable_replaced_row_retention(warehouse)
    rows_scanned = count_scanned_rows(
        spark, loads.prepare_pending_loads(warehouse, corrected).run
    )
    silver_counts = count_rows(warehouse.read("silver.turmas"), "qt_tur_bas")
    assert silver_counts == {(1,): NUM_SCHOOLS - 200, (2,): 100, (3,): 100}
    assert count_rows(warehouse.read("replaced.turmas"), "qt_tur_bas") == {
        (1,): 200,
        (2,): 100,
    }
    assert NUM_SCHOOLS < rows_scanned < 2.5 * NUM_SCHOOLS


def test_withdrawal_joins_replaced_rows_once(spark, tmp_path, warehouse):
    history = [classes(2024, 1, 1)] * NUM_SCHOOLS
    raw_rows = [raw(1, classes(2024, 1, 2))]
    data = Dataset(
        spark, write_dataset(tmp_path / "data", turmas=history, raw_turmas=raw_rows)
    )
    corrections.enable_replaced_row_retention(warehouse)
    loads.prepare_pending_loads(warehouse, data).run()
    load_ids_df = spark.range(1, 2).toDF("load_id")
    rows_scanned = count_scanned_rows(
        spark, lambda: corrections.withdraw(warehouse, load_ids_df)
    )
    assert count_rows(warehouse.read("silver.turmas"), "qt_tur_bas") == {
        (1,): NUM_SCHOOLS
    }
    assert warehouse.read("replaced.turmas").isEmpty()
    assert NUM_SCHOOLS < rows_scanned < 2.5 * NUM_SCHOOLS


@pytest.mark.parametrize(("broadcast_limit", "passes"), [("-1", 5), ("64k", 4)])
def test_large_merge_limits_raw_table_scans(
    spark, tmp_path, warehouse, broadcast_limit, passes
):
    raw_rows = [
        raw(load_id, classes(2024, n, load_id))
        for load_id in (1, 2)
        for n in range(NUM_SCHOOLS)
    ]
    folder = write_dataset(
        tmp_path / "data", turmas=[classes(2024, 0, 0)], raw_turmas=raw_rows
    )
    data = Dataset(spark, folder)
    with settings(spark, {"spark.sql.autoBroadcastJoinThreshold": broadcast_limit}):
        rows_scanned = count_scanned_rows(
            spark, lambda: loads.prepare_pending_loads(warehouse, data).run()
        )
    assert count_rows(warehouse.read("silver.turmas"), "qt_tur_bas") == {
        (2,): NUM_SCHOOLS
    }
    assert len(raw_rows) < rows_scanned < (passes + 0.5) * len(raw_rows)


@pytest.mark.parametrize("null_safe", [False, True])
def test_split_by_known_keys_preserves_nulls_and_duplicates(
    spark, any_broadcast_limit, null_safe
):
    keys_df = spark.range(8000).selectExpr("id", "IF(id % 3 = 0, NULL, 1) AS k")
    df = keys_df.union(keys_df)
    other_keys_df = keys_df.filter("id % 2 = 1")
    lookup = Lookup(keys_df.filter("id % 2 = 0"), ["id", "k"], null_safe)
    matched_df, unmatched_df = lookup.split(
        df, other_keys_df if null_safe else other_keys_df.dropna()
    )
    matching_ids = {n for n in range(0, 8000, 2) if null_safe or n % 3}
    assert count_rows(matched_df, "id") == {(n,): 2 for n in matching_ids}
    assert count_rows(unmatched_df, "id") == {
        (n,): 2 for n in set(range(8000)) - matching_ids
    }
    assert matched_df.columns == unmatched_df.columns == df.columns


def test_restart_logs_staged_table_without_scanning_history(
    spark, corrected, warehouse
):
    loads.prepare_pending_loads(warehouse, corrected).stage(TURMAS)
    reopened = Warehouse(spark, warehouse.folder.uri)
    rows_scanned = count_scanned_rows(
        spark, lambda: loads.prepare_pending_loads(reopened, corrected).run()
    )
    log_entries = count_rows(reopened.read(LOAD_LOG), "load_id", "deleted", "inserted")
    assert log_entries == {(1, 200, 200): 1, (2, 100, 100): 1}
    assert 0 < rows_scanned < NUM_SCHOOLS / 10
