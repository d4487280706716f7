"""Tests for scratch storage, materialized intermediates and concurrent Spark actions."""

from types import SimpleNamespace

import pytest
from pyspark import TaskContext
from pyspark.sql.functions import uuid

from starmart import runtime
from starmart.sources import storage
from starmart.sources.catalog import Warehouse
from tests.support import collect_rows


def test_materialize_writes_to_configured_shared_folder(spark):
    materialized_df = runtime.materialize(spark.range(5).select(uuid().alias("token")))
    shared_folder = spark.conf.get(runtime.SHARED_FOLDER_SETTING)
    assert materialized_df.inputFiles() and all(
        shared_folder in path for path in materialized_df.inputFiles()
    )
    assert sorted(collect_rows(materialized_df)) == sorted(
        collect_rows(materialized_df.select("token"))
    )


@pytest.mark.parametrize("master", ["yarn", "local-cluster[2,1,1024]"])
def test_cluster_does_not_fall_back_to_local_folder(master):
    session = SimpleNamespace(
        conf={},
        sparkContext=SimpleNamespace(master=master, getCheckpointDir=lambda: None),
    )
    with pytest.raises(RuntimeError, match=runtime.SHARED_FOLDER_SETTING):
        runtime.get_shared_folder(session)


def test_scratch_scope_removes_only_its_own_folders(spark):
    unscoped_folder = runtime.create_scratch_folder(spark, "outside")
    with runtime.scratch_scope():
        scoped_folders = runtime.run_concurrently(
            spark, lambda label: runtime.create_scratch_folder(spark, label), ["a", "b"]
        )
        assert all(storage.exists(spark, folder) for folder in scoped_folders)
    assert storage.exists(spark, unscoped_folder)
    assert not any(storage.exists(spark, folder) for folder in scoped_folders)


def test_iteration_state_keeps_only_latest_checkpoint(spark):
    with runtime.scratch_scope():
        state = runtime.IterationState()
        first_df = state.store(spark.range(3))
        second_df = state.store(first_df.where("id > 0"))
        assert [
            storage.exists(spark, df.inputFiles()[0]) for df in (first_df, second_df)
        ] == [False, True]
        assert second_df.count() == 2
    assert not storage.exists(spark, second_df.inputFiles()[0])


def test_scratch_scope_drops_databases_on_failure(spark):
    with pytest.raises(KeyError), runtime.scratch_scope():
        warehouse = Warehouse.scratch(spark)
        warehouse.declare("numbers", spark.range(1).schema)
        raise KeyError
    assert not spark.catalog.databaseExists(warehouse.database)


def test_task_retries_do_not_duplicate_writes_or_counts(spark, tmp_path):
    def fail_first_attempt(batches):
        yield from batches
        if TaskContext.get().attemptNumber() == 0:
            raise RuntimeError("failure made up for the test")

    df = spark.range(100_000, numPartitions=2).mapInArrow(
        fail_first_attempt, "id bigint"
    )
    path = str(tmp_path / "rows")
    assert (
        runtime.write_and_count(df, lambda output_df: output_df.write.parquet(path))
        == 100_000
    )
    assert spark.read.parquet(path).count() == 100_000


def test_temporary_folder_rejects_existing_path(spark, tmp_path):
    with pytest.raises(FileExistsError):
        storage.TemporaryFolder(spark, str(tmp_path.parent), tmp_path.name)


def test_run_concurrently_preserves_order_and_propagates_errors(spark):
    assert runtime.run_concurrently(
        spark, lambda size: spark.range(size).count(), [3, 1, 2]
    ) == [3, 1, 2]
    with pytest.raises(ZeroDivisionError):
        runtime.run_concurrently(spark, lambda x: 1 / x, [1, 0])
