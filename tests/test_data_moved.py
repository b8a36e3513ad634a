"""Tests that jobs keep write and shuffle volume close to the minimum."""

from pathlib import Path

import pytest
from pyspark.sql import DataFrame, SparkSession

from reelwright.jobs import purges
from reelwright.operators import comparison, joins
from reelwright.operators.frames import create_summary_df
from reelwright.operators.updates import upsert
from reelwright.sources.formats import JSON
from reelwright.sources.warehouse import Warehouse
from tests.support import assert_same_rows, get_executed_plan, collect_rows
from tests.task_loads import measure_task_loads


def part_file_suffixes(folder: str) -> set[str]:
    return {file.suffix for file in Path(folder).rglob("part-*")}


def test_large_partition_is_written_to_multiple_files(spark, target):
    df = spark.range(250_001, numPartitions=1)
    snapshot = Warehouse(spark, target).publish({"things": df}, file_format=JSON)
    assert len(snapshot["things"].inputFiles()) == 2
    assert snapshot.recount(snapshot.stored["things"]) == 250_001


def test_uncompressed_and_gzipped_json_are_read_as_one_collection(
    spark, target, settings
):
    warehouse = Warehouse(spark, target)
    warehouse.publish({"things": spark.range(1)}, file_format=JSON)
    settings({"spark.hadoop.mapreduce.output.fileoutputformat.compress": "false"})
    snapshot = warehouse.publish(append={"things": spark.range(1, 2)})
    assert part_file_suffixes(target) == {".gz", ".json"}
    assert sorted(collect_rows(snapshot["things"])) == [(0,), (1,)]


def test_key_bitmap_splits_off_unmatched_rows_without_shuffle(spark):
    candidates_df, unmatched_df = joins.split_by_key_bitmap(
        spark.range(5000), spark.range(0, 5000, 100), "id"
    )
    assert sorted(collect_rows(candidates_df)) == [
        (id_,) for id_ in range(0, 5000, 100)
    ]
    assert unmatched_df.count() == 4950
    assert "hashpartitioning(id" not in get_executed_plan(unmatched_df)


@pytest.mark.parametrize("key_type", ["bigint", "int"])
def test_upsert_handles_hash_collisions_and_mismatched_key_types(
    spark, monkeypatch, key_type
):
    monkeypatch.setattr(joins, "_BITMAP_WORDS", 1)
    old_rows = [(id_, "old") for id_ in [*range(200), None, 0, 1]]
    new_rows = [(id_, "new") for id_ in range(0, 300, 10)]
    existing_df = create_summary_df(spark, old_rows, "id bigint, value string")
    merged_df = upsert(
        existing_df,
        create_summary_df(spark, new_rows, f"id {key_type}, value string"),
        ["id"],
    )
    unchanged_rows = [row for row in old_rows if row[0] not in dict(new_rows)]
    assert_same_rows(
        merged_df,
        create_summary_df(spark, unchanged_rows + new_rows, "id bigint, value string"),
    )


def test_count_changes_detects_strings_moved_between_columns_or_set_to_null(spark):
    schema = "id int, a string, b string"
    before = [(1, "x", None), (2, "", "y"), (3, "ab", "c"), (4, None, "z")]
    after = [(1, None, "x"), (2, None, "y"), (3, "a", "bc"), (4, None, "z")]
    versions = (create_summary_df(spark, rows, schema) for rows in (before, after))
    assert collect_rows(comparison.count_changes(*versions, ["id"])) == [(0, 3)]


def test_purge_keeps_rewritten_collections_compressed(spark, tables, target):
    db = tables(
        film=[{"length": 30}, {}], inventory=[{}], rental=[{}, {"inventory_id": 2}]
    )
    collections = {name: db[name] for name in ("film", "inventory", "rental")}
    Warehouse(spark, target).publish(collections, file_format=JSON)
    assert collect_rows(
        purges.purge_short_films(spark, target, target), "rows_after"
    ) == [(1,), (1,)]
    assert part_file_suffixes(target) == {".gz"}


def purge_one_film_in_ten(spark: SparkSession, target: Path, _name: str) -> DataFrame:
    db = {
        "film": spark.range(100).selectExpr("id film_id", "if(id < 10, 30, 90) length"),
        "inventory": spark.range(1000).selectExpr(
            "id inventory_id", "id % 100 film_id"
        ),
        "rental": spark.range(50_000).selectExpr(
            "id rental_id", "id % 1000 inventory_id"
        ),
    }
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    return purges.purge_short_films(spark, db, target)


def test_purge_does_not_shuffle_retained_rentals(tmp_path):
    stages = measure_task_loads(
        purge_one_film_in_ten, tmp_path / "target", ["purge"], tmp_path
    )["purge"]
    assert 5_000 <= sum(row_count for tasks in stages for row_count, _ in tasks) < 7_000


def test_purge_handles_hash_collisions_and_duplicate_or_null_keys(
    spark, monkeypatch, target
):
    monkeypatch.setattr(joins, "_BITMAP_WORDS", 1)
    schema = "rental_id bigint, inventory_id bigint"
    rentals = list(enumerate([*range(200), None])) * 2
    inventory = [
        (inventory_id, 1) for inventory_id in [*range(0, 200, 10), 0, None]
    ] + [(1, 2), (2, None)]
    db = {
        "film": create_summary_df(
            spark, [(1, 30), (2, None)], "film_id bigint, length int"
        ),
        "inventory": create_summary_df(
            spark, inventory, "inventory_id bigint, film_id bigint"
        ),
        "rental": create_summary_df(spark, rentals, schema),
    }
    purges.purge_short_films(spark, db, target)
    expected = [
        (id_, inventory_id)
        for id_, inventory_id in rentals
        if inventory_id is None or inventory_id % 10
    ]
    stored_df = Warehouse(spark, target).current["rental"]
    assert_same_rows(stored_df, create_summary_df(spark, expected, schema))
