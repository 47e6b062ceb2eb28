"""Tests for repeated runs and multiple writers sharing one warehouse."""

from rollcall.plans import corrections, deliveries, gold, loads
from rollcall.plans.layers import SILVER_TABLES
from rollcall.sources.dataset import Dataset
from rollcall.sources.warehouse import BUCKETS_SETTING
from rollcall.streaming import pairs, upserts
from tests.expected import assert_matches_reference
from tests.helpers import (
    add_parquet_file,
    count_rows,
    classes,
    pupils,
    raw,
    get_changed_partitions,
    school,
    settings,
    write_dataset,
)


def test_late_arriving_loads_and_rows_match_single_run(
    spark, tmp_path, warehouse, caplog
):
    folder = write_dataset(
        tmp_path / "data",
        escolas=[school(2024, 1), school(2024, 2)],
        raw_escolas=[raw(9, school(2024, 1, sg_uf="AA"))],
        raw_turmas=[raw(9, classes(2024, 1, 9)), raw(9, classes(None, 1, 3))],
    )
    loads.prepare_pending_loads(warehouse, Dataset(spark, folder)).run()
    add_parquet_file(
        folder, "raw_escolas", [raw(5, school(2024, n, sg_uf="BB")) for n in (1, 2)]
    )
    late_rows = [raw(9, classes(2024, 1, 8)), raw(9, classes(None, 1, 3))]
    add_parquet_file(folder, "raw_turmas", [raw(5, classes(2024, 1, 5)), *late_rows])

    for job in (loads.upsert_schools, loads.upsert_counts):
        assert_matches_reference(
            job(spark, folder, warehouse.folder.uri), job.__name__, folder
        )
    assert "whose turmas rows have changed" in caplog.text


def test_late_delivery_does_not_overwrite_higher_delivery_id(
    spark, tmp_path, warehouse
):
    folder = write_dataset(tmp_path / "data")
    for delivery_id, csv_rows in {9: "2024;1;9", 5: "2024;1;5\n2024;2;5"}.items():
        content = f"nu_ano_censo;co_entidade;qt_tur_bas\n{csv_rows}".encode()
        file = {"delivery_id": delivery_id, "table_name": "turmas", "content": content}
        add_parquet_file(folder, "csv_files", [file])
        deliveries.load_csv_deliveries(spark, folder, warehouse.folder.uri)
    assert set(
        count_rows(warehouse.read("silver.turmas"), "co_entidade", "load_id")
    ) == {(1, 9), (2, 5)}


def test_view_reflects_batch_and_streaming_upserts(spark, tmp_path, warehouse):
    history = [pupils(2024, school_id, 50) for school_id in range(40)] + [
        pupils(2042, 1, 1)
    ]
    folder = write_dataset(
        tmp_path / "data", escolas=[school(2024, 1)], matriculas=history
    )
    warehouse_uri = warehouse.folder.uri

    def read_total_enrolments():
        return (
            spark.table("publish_indicator_view_gold.indicators")
            .first()
            .total_matriculas
        )

    with settings(spark, {BUCKETS_SETTING: "4"}):
        gold.publish_indicator_view(spark, folder, warehouse_uri)
    add_parquet_file(folder, "raw_matriculas", [raw(1, pupils(2024, 1, 999))])
    loads.upsert_counts(spark, folder, warehouse_uri)
    assert read_total_enrolments() == 999
    upserts.stream_upsert_enrolments(spark, folder, warehouse_uri)
    assert read_total_enrolments() == 999

    before = warehouse.snapshot()
    add_parquet_file(
        folder,
        "raw_matriculas",
        [raw(2, pupils(2024, 1, 7)), raw(2, pupils(None, 1, 7))],
    )
    upserts.stream_upsert_enrolments(spark, folder, warehouse_uri)
    assert read_total_enrolments() == 7
    assert len(before.partitions("silver.matriculas")) == 5
    changed_years = [
        year
        for year, _ in get_changed_partitions(
            before, warehouse.snapshot(), *SILVER_TABLES
        )
    ]
    assert sorted(changed_years, key=str) == [2024, None]


def test_late_join_match_replaces_unmatched_row(spark, tmp_path, warehouse):
    folder = write_dataset(
        tmp_path / "data", raw_matriculas=[raw(1, pupils(2024, 1, 60))]
    )

    def run_stream_join():
        joined_df = pairs.stream_pair_counts(spark, folder, warehouse.folder.uri)
        return count_rows(joined_df, "qt_mat_bas", "qt_tur_bas")

    assert run_stream_join() == {(60, None): 1}
    add_parquet_file(folder, "raw_turmas", [raw(1, classes(2024, 1, 6))])
    assert run_stream_join() == {(60, 6): 1}


def test_loads_can_be_withdrawn_in_any_order_and_are_not_reapplied(
    spark, tmp_path, warehouse
):
    raw_rows = [raw(load_id, classes(2024, 1, load_id)) for load_id in (1, 2, 3)]
    folder = write_dataset(
        tmp_path / "data", turmas=[classes(2024, 1, 0)] * 2, raw_turmas=raw_rows
    )
    corrections.enable_replaced_row_retention(warehouse)
    loads.prepare_pending_loads(warehouse, Dataset(spark, folder)).run()

    def withdraw_and_count_rows(*load_ids):
        corrections.withdraw(
            warehouse, spark.range(9).toDF("load_id").filter(f"load_id IN {load_ids}")
        )
        return count_rows(warehouse.read("silver.turmas"), "qt_tur_bas")

    assert withdraw_and_count_rows(1, 3) == {(2,): 1}
    assert withdraw_and_count_rows(2, 3) == {(0,): 2}
    loads.prepare_pending_loads(warehouse, Dataset(spark, folder)).run()
    assert count_rows(warehouse.read("silver.turmas"), "qt_tur_bas") == {(0,): 2}
