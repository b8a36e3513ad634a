"""Tests for cascading key updates, restricted deletes and column defaults across tables."""

from datetime import date, datetime

import pytest

from reelwright.defaults import RUN_TIME
from reelwright.jobs.appends import append_related_rows
from reelwright.jobs.deletes import restricted_bulk_delete
from reelwright.jobs.renumbering import (
    KeyConflictError,
    refuse_clashes,
    renumber_database,
)
from reelwright.operators.frames import create_summary_df
from reelwright.sources.tables import open_tables
from reelwright.sources.warehouse import Warehouse
from tests.builders import write_tables
from tests.support import get_executed_plan, collect_rows, stopped_before_commit

ID_CHANGES_SCHEMA = "table_name string, old_id bigint, new_id bigint"
ORIGINAL_LAST_UPDATE = datetime(2024, 1, 1)


def test_id_swaps_cascade_exactly_once_across_interruption_and_reruns(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        film=[{}, {}],
        inventory=[{"film_id": 1}, {"film_id": 2}, {"film_id": 9}],
        rental=[{"inventory_id": 1, "staff_id": 1}],
        staff=[{}, {}],
        store=[{"manager_staff_id": 2}],
        payment=[{"staff_id": 2}],
    )
    film_id_changes = [("film", 1, 2), ("film", 2, 1), ("film", 2, 1), ("film", 9, 8)]
    changes_df = create_summary_df(
        spark,
        [*film_id_changes, ("inventory", 1, 5), ("staff", 2, 7), ("store", 1, 4)],
        ID_CHANGES_SCHEMA,
    )
    with stopped_before_commit(lambda tables, progress: True):
        renumber_database(spark, folder, folder, changes=changes_df)
    for _ in range(2):
        assert sorted(
            collect_rows(renumber_database(spark, folder, folder, changes=changes_df))
        ) == [
            ("film", "1,1", "2,1", RUN_TIME),
            ("film", "2,1", "1,1", RUN_TIME),
            ("inventory", "1,1,1", "5,2,1", RUN_TIME),
            ("inventory", "2,2,1", "2,1,1", RUN_TIME),
            ("inventory", "3,9,1", "3,9,1", ORIGINAL_LAST_UPDATE),
            ("payment", "1,1,2,1", "1,1,7,1", None),
            ("rental", "1,1,1,1", "1,5,1,1", RUN_TIME),
            ("staff", "1,1,1", "1,1,1", ORIGINAL_LAST_UPDATE),
            ("staff", "2,1,1", "7,1,1", RUN_TIME),
            ("store", "1,2,1", "4,7,1", RUN_TIME),
        ]
    assert Warehouse(spark, folder).current.version == 1


@pytest.mark.parametrize(
    "changes",
    [
        [("film", 1, 2)],
        [("film", 1, 5), ("film", 2, 5)],
        [("film", 1, 5), ("film", 1, 6)],
        [("film", 1, None)],
        [("film", 1, 9)],
        [("staff", 1, 5)],
    ],
)
def test_renumbering_rejects_key_conflicts_and_staff_with_rentals(
    spark, tables, target, changes
):
    db = tables(film=[{}, {}], inventory=[{"film_id": 9}], staff=[{}], rental=[{}])
    with pytest.raises(KeyConflictError):
        renumber_database(
            spark,
            db,
            target,
            changes=create_summary_df(spark, changes, ID_CHANGES_SCHEMA),
        )
    assert not Warehouse(spark, target).current


def test_id_permutation_is_validated_without_reading_tables(spark):
    refuse_clashes(
        {},
        "film",
        create_summary_df(spark, [("film", 1, 2), ("film", 2, 1)], ID_CHANGES_SCHEMA),
    )


def test_ids_are_concatenated_only_after_final_shuffle(spark, tables, settings):
    settings({"spark.sql.autoBroadcastJoinThreshold": "-1"})
    changes_df = create_summary_df(spark, [("rental", 1, 2)], ID_CHANGES_SCHEMA)
    result_df = renumber_database(spark, tables(rental=[{}]), changes=changes_df)
    rentals_df = result_df.filter("table_name = 'rental'")
    assert collect_rows(rentals_df) == [("rental", "1,1,1,1", "2,1,1,1", RUN_TIME)]
    assert "concat_ws" not in get_executed_plan(rentals_df).split("Exchange", 1)[1]


def test_parent_delete_is_blocked_only_by_remaining_child_rows(spark, tmp_path):
    folder = write_tables(
        tmp_path,
        film=[{}, {}],
        film_actor=[{"actor_id": 1, "film_id": 1}, {"actor_id": 1, "film_id": 2}],
        inventory=[{"film_id": 1}, {"film_id": 2}],
        rental=[{"inventory_id": 2}, {"inventory_id": 2}],
        store=[{}],
    )
    request_rows = [
        (name, row_id, None)
        for name in ("film", "inventory", "store")
        for row_id in (1, 1, 2, 3)
    ]
    request_schema = "table_name string, row_id bigint, second_id bigint"
    request_df = create_summary_df(
        spark, [*request_rows, ("film_actor", 1, 1)], request_schema
    )
    blocked_rows = [
        ("film", 2, None, False, 2, ("film_actor", "inventory")),
        ("inventory", 2, None, False, 2, ("rental",)),
    ]
    deleted_rows = [
        (name, 1, None, True, 0, ()) for name in ("film", "inventory", "store")
    ]
    for expected in (
        [*blocked_rows, *deleted_rows, ("film_actor", 1, 1, True, 0, ())],
        blocked_rows,
    ):
        result_df = restricted_bulk_delete(spark, folder, folder, request=request_df)
        assert sorted(collect_rows(result_df)) == sorted(expected)
        assert collect_rows(open_tables(spark, folder)["film_actor"], "film_id") == [
            (2,)
        ]
    with pytest.raises(ValueError, match="whole keys"):
        restricted_bulk_delete(spark, folder, request=request_df.drop("second_id"))


def test_append_assigns_ids_defaults_and_foreign_keys_idempotently(
    spark, tables, tmp_path
):
    folder = write_tables(tmp_path, renter=[{"customer_id": 40}])
    incoming_tables = tables(
        renter=[{"customer_id": 900}, {"customer_id": 41}],
        rental=[
            {"rental_id": 8, "customer_id": 900},
            {"rental_id": 7, "customer_id": 555},
        ],
        payment=[{"payment_id": 3, "customer_id": 40, "rental_id": 8}],
    )
    deliveries = {
        name: incoming_tables[name].drop(
            "activebool", "create_date", "last_update", "email"
        )
        for name in ("renter", "rental", "payment")
    }
    for _ in range(2):
        appended_df = append_related_rows(spark, folder, folder, deliveries=deliveries)
        assert sorted(collect_rows(appended_df)) == [
            ("payment", 1, 3, 40, 2, None, None, None),
            ("rental", 1, 7, 555, 1, None, None, RUN_TIME),
            ("rental", 2, 8, 42, 2, None, None, RUN_TIME),
            ("renter", 41, 41, 41, None, True, date(2025, 2, 15), RUN_TIME),
            ("renter", 42, 900, 42, None, True, date(2025, 2, 15), RUN_TIME),
        ]
    assert open_tables(spark, folder)["renter"].count() == 3


def test_append_rejects_missing_columns_and_duplicate_keys(spark, tables):
    db = tables(actor=[{}])
    for invalid_df, error_pattern in (
        (db["actor"].drop("last_name"), "last_name"),
        (db["actor"].union(db["actor"]), "unique"),
    ):
        with pytest.raises(ValueError, match=error_pattern):
            append_related_rows(spark, db, deliveries={"actor": invalid_df})
