import re
import uuid
from types import SimpleNamespace

import pytest

from rollcall import session
from rollcall.census import KEY
from rollcall.plans.gold import publish_indicators
from rollcall.plans.layers import align_to_table_schema, set_up_layers
from rollcall.sources import catalog
from rollcall.sources.warehouse import BUCKETS_SETTING, Warehouse
from tests.helpers import (
    count_rows,
    get_physical_plan,
    get_changed_partitions,
    settings,
)


def years(spark, *values):
    return spark.range(1).selectExpr(
        f"explode(array({', '.join(values)})) AS year", "id"
    )


def test_writes_become_visible_atomically_on_commit(spark, warehouse):
    txn = warehouse.begin()
    txn.overwrite("a.one", spark.range(1))
    txn.append("a.two", spark.range(2))
    assert txn.read("a.two").count() == 2
    assert warehouse.snapshot().tables == {}
    txn.commit()
    assert (warehouse.read("a.one").count(), warehouse.read("a.two").count()) == (1, 2)


def test_reads_are_snapshot_isolated_and_conflicting_commit_fails(spark, warehouse):
    first_txn = warehouse.begin()
    second_txn = warehouse.begin()
    first_txn.overwrite("a.t", spark.range(1))
    second_txn.overwrite("a.t", spark.range(2))
    snapshot_df = first_txn.commit().read("a.t")
    with pytest.raises(FileExistsError):
        second_txn.commit()
    third_txn = warehouse.begin()
    third_txn.overwrite("a.t", spark.range(3))
    third_txn.commit()
    assert (snapshot_df.count(), warehouse.read("a.t").count()) == (1, 3)


def test_checkpointed_rows_are_reused_only_when_resuming_same_transaction(
    spark, warehouse
):
    def count_checkpointed_rows(resume_key, n_rows):
        txn = warehouse.snapshot().begin(resume_as=resume_key)
        return txn.remember_rows(
            "ids", "id bigint", lambda: spark.range(n_rows)
        ).count()

    assert [count_checkpointed_rows("one", 2), count_checkpointed_rows("one", 3)] == [
        2,
        2,
    ]
    assert [
        count_checkpointed_rows("other", 0),
        count_checkpointed_rows("other", 3),
    ] == [0, 0]
    assert [count_checkpointed_rows(None, 2), count_checkpointed_rows(None, 3)] == [
        2,
        3,
    ]
    assert warehouse.snapshot().begin(resume_as="one").commit().tables == {}
    assert count_checkpointed_rows("one", 3) == 3


def test_year_partitions_are_read_and_overwritten_independently(spark, warehouse):
    txn = warehouse.begin()
    txn.overwrite("a.t", years(spark, "2023", "2024", "-24", "2042", "NULL"), ["year"])
    before = txn.commit()
    assert count_rows(before.read("a.t", {(None, 0), (-24, 0)}), "year") == {
        (-24,): 1,
        (None,): 1,
    }

    txn = warehouse.begin()
    txn.overwrite("a.t", years(spark, "2024", "2024"), ["year"], {(2024, 0), (None, 0)})
    after = txn.commit()
    assert count_rows(after.read("a.t"), "year") == {
        (2023,): 1,
        (2024,): 2,
        (-24,): 1,
        (2042,): 1,
    }
    assert get_changed_partitions(before, after, "a.t") == {(2024, 0), (None, 0)}


@pytest.mark.parametrize("buckets", [2, 33])
def test_copy_in_preserves_rows_and_coalesces_small_year_partitions(
    spark, tmp_path, buckets
):
    year_expr = "CASE WHEN id % 100 = 0 THEN 1900 WHEN id % 3 > 0 THEN 2024 END AS year"
    source_df = spark.range(1200, numPartitions=4).selectExpr(
        year_expr, "id % 2 AS school"
    )
    with settings(spark, {BUCKETS_SETTING: buckets}):
        txn = Warehouse(spark, str(tmp_path)).begin()
    txn.copy_in("a.t", source_df, ["year", "school"])
    stored_df = txn.commit().read("a.t")
    assert count_rows(stored_df) == count_rows(source_df)
    assert sum("year=1900" in file for file in stored_df.inputFiles()) == 1


def test_appends_keep_commit_size_constant_and_uncommitted_rows_invisible(
    spark, warehouse
):
    for n in range(9):
        warehouse.begin().append("a.t", spark.range(-1, 0, numPartitions=1))
        txn = warehouse.begin()
        txn.append("a.t", spark.range(n, n + 1, numPartitions=1))
        txn.commit()
    commits = warehouse.folder.names("_commits/*.json", segments=2)
    assert len({len(warehouse.folder.read_text(commit)) for commit in commits}) == 1
    assert warehouse.version == len(commits) == 9
    assert count_rows(warehouse.read("a.t")) == count_rows(spark.range(9))
    assert count_rows(warehouse.snapshot(4).read("a.t")) == count_rows(spark.range(4))


def test_catalog_recovers_after_crash_and_prunes_year_partitions(
    spark, tmp_path, monkeypatch
):
    warehouse = Warehouse(spark, str(tmp_path), f"t{uuid.uuid4().hex}_")
    set_up_layers(warehouse)
    view = publish_indicators(warehouse)
    columns = (
        "year AS nu_ano_censo",
        "1L AS co_entidade",
        "1S AS tp_situacao_funcionamento",
    )
    schools_df = years(spark, "2023", "2024", "NULL").selectExpr(*columns)
    txn = warehouse.begin()
    txn.overwrite(
        "silver.escolas", align_to_table_schema(schools_df, "silver.escolas"), KEY
    )
    with monkeypatch.context() as patch:
        patch.setattr(catalog, "catch_up", lambda *args: None)
        txn.commit()
    assert spark.table(view).isEmpty()

    Warehouse(spark, str(tmp_path))
    assert set(count_rows(spark.table(view), "nu_ano_censo")) == {
        (2023,),
        (2024,),
        (None,),
    }
    plan = get_physical_plan(spark.table(view).filter("nu_ano_censo = 2024"))
    assert re.search(r"PartitionFilters: \[[^\]]*nu_ano_censo", plan)
    assert "InMemoryFileIndex(1 paths)" in plan


def test_set_up_layers_does_not_overwrite_unrelated_table(spark, tmp_path):
    prefix = f"t{uuid.uuid4().hex}_"
    spark.sql(f"CREATE SCHEMA {prefix}silver")
    spark.range(3).write.saveAsTable(f"{prefix}silver.turmas")
    with pytest.raises(ValueError, match="choose another prefix"):
        set_up_layers(Warehouse(spark, str(tmp_path), prefix), reset=True)
    assert spark.table(f"{prefix}silver.turmas").count() == 3


def test_scratch_data_uses_configured_checkpoint_dir(spark):
    checkpoint_dir = spark.conf.get("spark.checkpoint.dir")
    assert all(
        checkpoint_dir in file
        for file in session.scratch_table(spark.range(1)).inputFiles()
    )
    assert checkpoint_dir in spark.sparkContext.getCheckpointDir()


def test_get_shared_folder_raises_on_cluster_without_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        session.get_shared_folder(SimpleNamespace(sparkContext=context, conf={}))
