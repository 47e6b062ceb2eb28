"""Tests for the warehouse state written by the load jobs, beyond their returned rows."""

from collections import Counter
from pathlib import Path

import pytest

from rollcall.census import MATRICULAS, TABLES, TURMAS
from rollcall.operators.conform import conform_columns
from rollcall.plans import deliveries, gold, load_audits, loads
from rollcall.plans.indicators import GROUP, indicators
from rollcall.plans.layers import LOAD_LOG, SILVER_TABLES, start_history
from rollcall.plans.promotion import Promotion
from rollcall.sources.dataset import Dataset
from rollcall.sources.warehouse import Transaction
from tests import brute_force
from tests.helpers import (
    NOON,
    count_rows,
    classes,
    pupils,
    raw,
    read_rows,
    get_changed_partitions,
    school,
    write_dataset,
)


@pytest.fixture(scope="module")
def pending_dir(tmp_path_factory):
    """Two years of history, a valid load 1 for 2024, and a load 2 with one invalid enrolment."""
    return write_dataset(
        tmp_path_factory.mktemp("pending"),
        escolas=[school(2023, 1), school(2024, 1), school(2024, 2)],
        turmas=[classes(2023, 1, 5), classes(2024, 1, 5)],
        matriculas=[pupils(2023, 1, 50), pupils(2024, 1, 50)],
        raw_escolas=[
            raw(1, school(2024, " 01", sg_uf="QR")),
            raw(2, school(2024, 2, sg_uf="KD")),
        ],
        raw_turmas=[raw(1, classes(2024, 1, 6)), raw(1, classes(2024, None, 7))],
        raw_matriculas=[raw(1, pupils(2024, 1, 60)), raw(2, pupils(2024, 2, "1.0"))],
    )


def silver(warehouse):
    return [count_rows(warehouse.read(spec.silver_table)) for spec in TABLES]


def test_inserted_rows_are_timestamped_and_rejected_loads_logged(
    spark, pending_dir, warehouse, caplog
):
    loads.upsert_schools(spark, pending_dir, warehouse.folder.uri)
    rows = warehouse.read("silver.escolas").collect()
    assert Counter((row.load_id, row._loaded_at == NOON) for row in rows) == {
        (None, True): 2,
        (1, False): 1,
    }
    rejected_df = warehouse.read(LOAD_LOG).filter("NOT accepted")
    assert set(count_rows(rejected_df, "load_id", "table_name", "faulty_rows")) == {
        (2, "escolas", 0),
        (2, "matriculas", 1),
    }
    assert "Rejected 1 loads" in caplog.text


def test_loads_are_applied_once_per_table_across_runs(spark, pending_dir, warehouse):
    loads.upsert_schools(spark, pending_dir, warehouse.folder.uri)
    counts_df = loads.upsert_counts(spark, pending_dir, warehouse.folder.uri)
    assert count_rows(counts_df.filter("load_id = 1"), "qt_bas") == {
        (6,): 1,
        (7,): 1,
        (60,): 1,
    }
    before = silver(warehouse)
    loads.prepare_pending_loads(warehouse, Dataset(spark, pending_dir)).run()
    assert silver(warehouse) == before


def test_failure_between_tables_commits_nothing_and_restart_resumes(
    spark, pending_dir, warehouse, monkeypatch
):
    data = Dataset(spark, pending_dir)
    overwrite = Transaction.overwrite
    start_history(warehouse, data)
    before = silver(warehouse)
    written_tables = []
    failing_tables = {MATRICULAS.silver_table}

    def flaky_overwrite(transaction, table, *args):
        if table in failing_tables:
            raise OSError("storage went away")
        written_tables.append(table)
        overwrite(transaction, table, *args)

    monkeypatch.setattr(Transaction, "overwrite", flaky_overwrite)
    with pytest.raises(OSError):
        loads.prepare_pending_loads(warehouse, data).run()
    assert len(written_tables) == 2 and silver(warehouse) == before

    failing_tables.clear()
    promotion = loads.prepare_pending_loads(warehouse, data).run()
    assert written_tables[2:] == [MATRICULAS.silver_table]
    inserted_dfs = [
        warehouse.read(spec.silver_table).filter("load_id = 1") for spec in TABLES
    ]
    timestamp_counts = [count_rows(df, "_loaded_at") for df in inserted_dfs]
    assert timestamp_counts == [{(promotion.loaded_at,): n} for n in (1, 2, 1)]


def test_staged_table_is_not_reused_after_load_is_corrected(spark, warehouse):
    def make_promotion(count):
        df = spark.sql(
            f"SELECT 2024 AS nu_ano_censo, 1 AS co_entidade, {count} AS qt_tur_bas"
        )
        raw_df = conform_columns(df, TURMAS.columns).selectExpr("1L AS load_id", "*")
        return Promotion(warehouse, {TURMAS: raw_df}, "test", [TURMAS])

    make_promotion(5).stage(TURMAS)
    make_promotion(6).run()
    assert count_rows(warehouse.read(TURMAS.silver_table), "qt_tur_bas") == {(6,): 1}


def test_merge_does_not_rewrite_partitions_of_other_years(
    spark, pending_dir, warehouse, caplog
):
    start_history(warehouse, Dataset(spark, pending_dir))
    before = warehouse.snapshot()
    loads.replace_by_key(spark, pending_dir, warehouse.folder.uri)
    assert {
        year
        for year, _ in get_changed_partitions(
            before, warehouse.snapshot(), *SILVER_TABLES
        )
    } == {2024}
    assert "Left out 1 faulty matriculas rows" in caplog.text


def test_gold_refresh_recomputes_changed_years_and_matches_rebuild(
    spark, pending_dir, warehouse
):
    start_history(warehouse, Dataset(spark, pending_dir))
    gold.refresh_indicators(warehouse)
    before = warehouse.snapshot()
    correction_df = spark.sql(
        "SELECT 2024 AS ` NU_ANO_CENSO`, '1' AS co_entidade, 9 AS qt_tur_bas"
    )
    loads.load_frames(warehouse, {TURMAS: correction_df}, load_id=5)

    changes_df = gold.refresh_indicators(warehouse)
    assert count_rows(changes_df, "nu_ano_censo", "change", "total_turmas") == {
        (2024, "update", 9): 1
    }
    assert get_changed_partitions(
        before, warehouse.snapshot(), gold.INDICATOR_TABLE
    ) == {(2024, 0)}
    rebuilt_df = indicators(
        *(warehouse.read(spec.silver_table) for spec in TABLES), by=GROUP
    )
    assert count_rows(warehouse.read(gold.INDICATOR_TABLE)) == count_rows(rebuilt_df)
    assert gold.refresh_indicators(warehouse).isEmpty()


def test_batched_deliveries_match_sequential_loading(
    spark, awkward_dir, warehouse, caplog
):
    deliveries.load_csv_deliveries(spark, awkward_dir, warehouse.folder.uri)
    expected, outcomes = brute_force.apply_all_deliveries(awkward_dir)
    assert {accepted for accepted, *_ in outcomes.values()} == {True, False}
    for spec in TABLES:
        columns = [*spec.columns, "load_id"]
        expected_counts = Counter(
            tuple(map(row.get, columns)) for row in expected[spec.name]
        )
        assert (
            count_rows(warehouse.read(spec.silver_table), *columns) == expected_counts
        )
    assert "unknown table 'docentes'" in caplog.text


def test_raw_refresh_without_files_empties_tables_and_preserves_input(
    spark, pending_dir, warehouse
):
    input_paths = sorted(Path(pending_dir).rglob("*"))
    deliveries.refresh_raw(spark, pending_dir, warehouse.folder.uri)
    assert all(warehouse.read(spec.raw_table).isEmpty() for spec in TABLES)
    assert sorted(Path(pending_dir).rglob("*")) == input_paths


def test_typed_and_quarantined_rows_reconcile_with_input(spark, awkward_dir, warehouse):
    typed_df = loads.promote_with_quarantine(spark, awkward_dir, warehouse.folder.uri)
    quarantined_rows = [
        row.asDict() for row in warehouse.read("quarantine.escolas").collect()
    ]
    input_rows = read_rows(awkward_dir, "raw_escolas")
    assert quarantined_rows and typed_df.count() + len(quarantined_rows) == len(
        input_rows
    )
    assert all(row.pop("faults") and row in input_rows for row in quarantined_rows)
    assert len(count_rows(warehouse.read("typed.escolas"), "_loaded_at")) == 1


def test_dropped_records_and_superseded_rows_are_stored(
    spark, awkward_dir, pending_dir, warehouse
):
    malformed_df = deliveries.malformed_csv_records(
        spark, awkward_dir, warehouse.folder.uri
    )
    dropped = count_rows(malformed_df.filter("action = 'dropped'").drop("action"))
    assert dropped and count_rows(warehouse.read(deliveries.DROPPED_RECORDS)) == dropped

    load_audits.superseded_rows(spark, pending_dir, warehouse.folder.uri)
    superseded_df = warehouse.read(load_audits.SUPERSEDED_ROWS)
    assert count_rows(superseded_df, "qt_bas", "replaced_by") == {(5, 1): 1, (50, 1): 1}


def test_first_load_rewrites_only_affected_year_and_logs_deletions(
    spark, pending_dir, warehouse, caplog
):
    promotion = loads.prepare_pending_loads(
        warehouse, Dataset(spark, pending_dir)
    ).run()
    changed = get_changed_partitions(
        promotion.before, warehouse.snapshot(), *SILVER_TABLES
    )
    assert {year for year, _ in changed} == {2024}
    log_entries = count_rows(
        warehouse.read(LOAD_LOG).filter("applied"), "table_name", "deleted", "inserted"
    )
    assert set(log_entries) == {
        ("escolas", 1, 1),
        ("turmas", 1, 2),
        ("matriculas", 1, 1),
    }
    with caplog.at_level("INFO", "rollcall"):
        promotion.log_counts()
    assert "turmas: 2 new rows read, 1 deleted, 2 inserted" in caplog.text


def test_all_unknown_tables_and_missing_columns_are_recorded(
    spark, tmp_path, warehouse, caplog
):
    header = ";".join(TURMAS.columns[:-1]).encode()
    unknown_tables = [None, *(f"other{n}" for n in range(24))]
    files = [
        {"delivery_id": 1, "table_name": n, "content": header}
        for n in [*unknown_tables, "turmas"]
    ]
    folder = write_dataset(tmp_path / "data", csv_files=files)
    deliveries.load_csv_deliveries(spark, folder, warehouse.folder.uri)
    received_files = warehouse.read(deliveries.RECEIVED_FILES).collect()
    missing_columns = {row.table_name: row.absent_columns for row in received_files}
    assert missing_columns == {
        **dict.fromkeys(unknown_tables),
        "turmas": ["qt_tur_eja"],
    }
    assert (
        "Ignored 25 files" in caplog.text and "turmas without qt_tur_eja" in caplog.text
    )
