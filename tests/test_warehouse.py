import threading
from unittest import mock

import pytest
from pyspark.errors import PySparkException
from pyspark.sql.functions import lit, raise_error

from reelwright import runtime
from reelwright.sources.formats import JSON
from reelwright.sources.tables import open_job, open_tables
from reelwright.sources.warehouse import ConcurrentPublishError, Warehouse
from tests.builders import write_tables
from tests.support import (
    list_scratch_folders,
    get_file_mtimes,
    collect_rows,
    read_stored_documents,
)


def test_failed_publish_commits_no_tables(spark, target):
    Warehouse(spark, target).publish({"a": spark.range(1), "b": spark.range(1)})
    failing_df = spark.range(5).filter(raise_error("broken on purpose").isNull())
    with pytest.raises(PySparkException, match="broken on purpose"):
        Warehouse(spark, target).publish({"a": spark.range(5), "b": failing_df})
    assert {name: df.count() for name, df in open_tables(spark, target).items()} == {
        "a": 1,
        "b": 1,
    }


def test_table_can_be_overwritten_by_query_over_itself(spark, target):
    warehouse = Warehouse(spark, target)
    first_snapshot = warehouse.publish({"numbers": spark.range(4)})
    initial_mtimes = get_file_mtimes(target)
    second_snapshot = warehouse.publish(
        {"numbers": first_snapshot["numbers"].filter("id > 2")}
    )
    assert (first_snapshot["numbers"].count(), second_snapshot["numbers"].count()) == (
        4,
        1,
    )
    assert (
        Warehouse(spark, target).snapshot(first_snapshot.version)["numbers"].count()
        == 4
    )
    assert initial_mtimes.items() <= get_file_mtimes(target).items()


def test_superseded_folders_are_unreferenced_by_current_snapshot(spark, target):
    warehouse = Warehouse(spark, target)
    first_snapshot = warehouse.publish({"a b": spark.range(1), "a_b": spark.range(1)})
    warehouse.publish({"a b": spark.range(2)}, append={"a_b": spark.range(2)})
    assert warehouse.superseded_folders() == first_snapshot.paths(
        first_snapshot.stored["a b"]
    )


def test_source_without_tables_raises(spark, tmp_path):
    with pytest.raises(FileNotFoundError):
        open_tables(spark, tmp_path / "misspelt")


def test_json_append_merges_schemas_and_preserves_document_fields(spark, target):
    warehouse = Warehouse(spark, target)
    initial_df = spark.range(1).withColumn("a", lit(None).cast("int"))
    warehouse.publish({"things": initial_df}, file_format=JSON)
    snapshot = warehouse.publish(
        append={"things": spark.range(1, 2).withColumn("b", lit("x"))}
    )
    assert read_stored_documents(snapshot, "things") == [
        {"id": 0, "a": None},
        {"id": 1, "b": "x"},
    ]
    assert sorted(collect_rows(snapshot["things"])) == [(0, None, None), (1, None, "x")]


def test_append_rejects_column_type_change(spark, target):
    warehouse = Warehouse(spark, target)
    warehouse.publish({"things": spark.range(1)})
    with pytest.raises(TypeError, match="column id"):
        warehouse.publish(append={"things": spark.range(1).selectExpr("'x' AS id")})


def test_concurrent_publish_rejects_stale_writer(spark, target):
    first_writer = Warehouse(spark, target)
    stale_writer = Warehouse(spark, target)
    first_writer.publish({"numbers": spark.range(1)})
    with pytest.raises(ConcurrentPublishError):
        stale_writer.publish({"numbers": spark.range(2)})
    assert open_tables(spark, target)["numbers"].count() == 1


def test_in_place_update_from_stale_snapshot_is_rejected(spark, target):
    Warehouse(spark, target).publish({"numbers": spark.range(1)})
    db, warehouse = open_job(spark, target, target)
    Warehouse(spark, target).publish({"numbers": spark.range(2)})
    with pytest.raises(ConcurrentPublishError):
        warehouse.publish({"numbers": db["numbers"]})


def test_published_tables_shadow_parquet_tables_in_same_folder(spark, tmp_path):
    folder = write_tables(tmp_path, actor=[{}, {}], film=[{}])
    db, warehouse = open_job(spark, folder, folder)
    warehouse.publish({"actor": db["actor"].filter("actor_id = 2")})
    updated_db = open_tables(spark, folder)
    assert (
        db["actor"].count(),
        updated_db["actor"].count(),
        updated_db["film"].count(),
    ) == (2, 1, 1)


def test_table_name_cannot_cause_path_traversal(spark, tmp_path, target):
    snapshot = Warehouse(spark, target).publish({"../outside": spark.range(1)})
    assert snapshot["../outside"].count() == 1
    assert [path.name for path in tmp_path.iterdir()] == ["target"]


def test_warehouse_without_target_uses_shared_folder(spark):
    assert Warehouse(spark).root.startswith(runtime.get_shared_folder(spark))


def test_shared_folder_requires_checkpoint_dir_on_cluster():
    cluster_session = mock.Mock()
    cluster_session.sparkContext.master = "yarn"
    cluster_session.sparkContext.getCheckpointDir.return_value = None
    cluster_session.conf.get.return_value = None
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        runtime.get_shared_folder(cluster_session)


def test_concurrent_actions_overlap_and_inherit_local_properties(spark):
    sc = spark.sparkContext
    start_barrier = threading.Barrier(3, timeout=30)

    def get_owner_property(_):
        start_barrier.wait()
        return sc.getLocalProperty("owner")

    sc.setLocalProperty("owner", "nightly")
    try:
        assert runtime.run_concurrently(
            spark, get_owner_property, "abc"
        ) == dict.fromkeys("abc", "nightly")
    finally:
        sc.setLocalProperty("owner", None)


def test_scratch_tables_are_deleted_when_owner_or_scope_exits(spark):
    initial_folders = list_scratch_folders(spark)
    df = spark.range(3)
    with runtime.scratch_scope():
        with runtime.Scratch() as scratch:
            retained_df = scratch.keep(scratch.table(scratch.table(df)))
            scratch.release(df)
        runtime.run_concurrently(
            spark, lambda _: runtime.scratch_table(retained_df), range(2)
        )
        assert (
            retained_df.count()
            == len(list_scratch_folders(spark) - initial_folders)
            == 3
        )
    assert list_scratch_folders(spark) == initial_folders
