"""Tests for streaming jobs with out-of-order input and restarts between batches."""

from pathlib import Path

import pytest

from rollcall.plans.promotion_sql import WITH_LOADS
from rollcall.session import map_concurrently
from rollcall.sources.warehouse import Warehouse
from rollcall.streaming import archives, pairs
from tests import awkward, brute_force
from tests.expected import JOBS, assert_matches_reference
from tests.helpers import add_parquet_file, count_rows, run_sql, settings, write_dataset

STREAMED_TABLES = (
    "raw_escolas",
    "raw_turmas",
    "raw_matriculas",
    "release_zips",
    "index_pages",
)
STREAM_JOBS = [name for name in JOBS if name.startswith("stream_")]
NUM_BATCHES = 3


def uncommit_last_batch(root):
    """Simulate a crash after the last batch is written to the sink but before its checkpoint commit."""
    (commits_dir,) = Path(root).glob("_streams/*/commits")
    last_batch_id = max(int(file.name) for file in commits_dir.glob("[0-9]*"))
    for file in [
        commits_dir / str(last_batch_id),
        *commits_dir.glob(f".{last_batch_id}.crc"),
    ]:
        file.unlink()


@pytest.fixture(scope="module")
def restarted(spark, tmp_path_factory):
    """Run every stream after each input batch, replaying the previous micro-batch on restart."""
    base_dir = tmp_path_factory.mktemp("streams")
    tables = awkward.tables(seed=2)
    static_tables = {
        name: rows for name, rows in tables.items() if name not in STREAMED_TABLES
    }
    data_dir = write_dataset(base_dir / "data", **static_tables)

    def run_and_uncommit(name):
        JOBS[name](spark, data_dir, str(base_dir / name))
        uncommit_last_batch(base_dir / name)

    with settings(spark, {"spark.sql.shuffle.partitions": "2"}):
        for batch_index in range(NUM_BATCHES):
            for name in STREAMED_TABLES:
                add_parquet_file(data_dir, name, tables[name][batch_index::NUM_BATCHES])
            map_concurrently(spark, run_and_uncommit, STREAM_JOBS)
    return base_dir


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_restarted_stream_matches_uninterrupted_run(spark, restarted, name):
    data_dir = str(restarted / "data")
    assert_matches_reference(
        JOBS[name](spark, data_dir, str(restarted / name)), name, data_dir
    )


def test_invalid_rows_are_quarantined_once(spark, restarted):
    warehouse = Warehouse(spark, str(restarted / "stream_upsert_enrolments"))
    invalid_rows = run_sql(
        restarted / "data", f"{WITH_LOADS} FROM typed_matriculas WHERE faulty"
    )
    assert warehouse.read("quarantine.matriculas").count() == len(invalid_rows) > 0


def test_failed_archives_are_recorded_once(spark, restarted):
    warehouse = Warehouse(spark, str(restarted / "stream_archive_ingest"))
    downloaded = brute_force.archives(restarted / "data")
    failed = [archive for archive in downloaded if archive.status != "ok"]
    recorded = count_rows(
        warehouse.read(archives.FAILED_ARCHIVES), "archive_id", "status"
    )
    assert failed and recorded == {
        (archive.id, archive.status): 1 for archive in failed
    }


def test_rerun_without_new_input_does_not_duplicate_unmatched_rows(spark, restarted):
    args = spark, str(restarted / "data"), str(restarted / "stream_pair_counts")
    pairs.stream_pair_counts(*args)
    assert_matches_reference(
        pairs.stream_pair_counts(*args), "stream_pair_counts", restarted / "data"
    )
