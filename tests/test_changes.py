"""Tests for jobs that modify stored tables. All secrets and hashes are synthetic test data."""

import hashlib
import re

import pytest

from reelwright.jobs import corrections, credentials, keys, orphans, purges, stores
from reelwright.jobs.renumbering import KeyConflictError
from reelwright.operators.frames import create_summary_df
from reelwright.sources.formats import JSON
from reelwright.sources.tables import open_tables
from reelwright.sources.warehouse import Warehouse
from tests.support import (
    assert_same_rows,
    get_file_mtimes,
    collect_rows,
    read_stored_documents,
)


def test_rotation_assigns_new_stable_hash_to_each_staff_member(
    spark, awkward_folder, target
):
    rotated_df = credentials.rotate_credentials(spark, awkward_folder, target)
    hashes = dict(collect_rows(rotated_df, "staff_id", "password"))
    assert dict(collect_rows(rotated_df, "staff_id", "password")) == hashes
    assert all(re.fullmatch("[0-9a-f]{64}", value) for value in hashes.values())
    assert set(collect_rows(rotated_df, "changed")) == {(True,)}

    rerun_df = credentials.rotate_credentials(spark, awkward_folder)
    assert len(set(collect_rows(rotated_df.union(rerun_df), "password"))) == 2 * len(
        hashes
    )

    before_df, after_df = (
        open_tables(spark, folder)["staff"] for folder in (awkward_folder, target)
    )
    assert_same_rows(after_df.drop("password"), before_df.drop("password"))
    old_passwords = dict(collect_rows(before_df, "staff_id", "password"))
    assert dict(collect_rows(rotated_df, "staff_id", "old_password")) == old_passwords


def test_supplied_secrets_are_stored_only_as_hashes(spark, tables, target):
    staff = tables(staff=[{"password": "old"}, {"password": ""}, {}])["staff"]
    Warehouse(spark, target).publish({"staff": staff}, file_format=JSON)
    secret = " пароль made-up "
    secrets = create_summary_df(
        spark, [(1, secret), (1, secret), (9, secret)], "staff_id long, secret string"
    )
    for _ in range(2):
        result = credentials.set_supplied_passwords(
            spark, target, target, secrets=secrets
        )
        assert sorted(collect_rows(result, "staff_id", "password", "matched")) == [
            (1, hashlib.sha256(secret.encode()).hexdigest(), True),
            (2, "", False),
            (3, None, False),
        ]
    assert not any(
        secret.encode() in path.read_bytes() for path in get_file_mtimes(target)
    )


@pytest.mark.parametrize("rows", [[(1, "a"), (1, "b")], [(1, None)]])
def test_rejects_conflicting_or_null_secrets(spark, tables, target, rows):
    secrets = create_summary_df(spark, rows, "staff_id long, secret string")
    with pytest.raises(ValueError, match="exactly one secret"):
        credentials.set_supplied_passwords(
            spark, tables(staff=[{}]), target, secrets=secrets
        )
    assert not get_file_mtimes(target)


@pytest.mark.parametrize(
    ("ids", "expected"), [([], 1), ([1, 2], 3), ([1, 3], 4), ([1, 9], 3)]
)
def test_insert_store_assigns_unused_id_and_writes_only_supplied_fields(
    spark, tables, target, ids, expected
):
    stores.insert_store(spark, tables(store=[{"store_id": n} for n in ids]), target)
    documents = read_stored_documents(Warehouse(spark, target).current, "store")
    assert documents[-1] == {"store_id": expected, **stores.NEW_STORE._asdict()}
    assert all(len(document) == 4 for document in documents[:-1])


def test_open_store_is_idempotent_per_address(spark, tables, target):
    db = tables(store=[{}], inventory=[{}, {}])
    assert stores.check_transfer(db, stores.NEW_STORE.address).status == "not found"

    stores.open_store_and_transfer(spark, db, target)
    stores.open_store_and_transfer(spark, target, target)
    assert stores.check_transfer(
        open_tables(spark, target), stores.NEW_STORE.address
    ) == (2, 2)

    stores.open_store_and_transfer(
        spark, target, target, store=stores.NewStore("2 Quay", "c", "c", "0")
    )
    stored = open_tables(spark, target)
    assert stored["store"].count() == 3
    assert stores.check_transfer(stored, stores.NEW_STORE.address).status == "empty"
    assert stores.check_transfer(stored, "2 Quay").status == "transferred"


def test_update_reads_original_values_and_rejects_primary_key_changes(spark, tables):
    db = tables(payment=[{"customer_id": 5, "staff_id": 6}, {}])
    assignments = {"customer_id": "staff_id", "staff_id": "customer_id"}
    updated_df = corrections.update_table(
        spark, db, table="payment", values=assignments, where="staff_id > 1"
    )
    assert sorted(collect_rows(updated_df, "customer_id", "staff_id")) == [
        (1, 1),
        (6, 5),
    ]
    with pytest.raises(ValueError, match="primary key"):
        corrections.update_table(spark, db, table="payment", values={"payment_id": "1"})


@pytest.mark.parametrize(
    "purge", [purges.purge_short_films, purges.purge_short_films_cascade]
)
def test_purge_preserves_remaining_rows_and_is_idempotent(spark, tables, target, purge):
    db = tables(
        film=[{"length": 59}, {"length": 60}, {"length": None}],
        inventory=[{"film_id": n} for n in (1, 2, 3, 9)],
        rental=[{"inventory_id": n} for n in (1, 2, 3, 4, 9)],
    )
    purge(spark, db, target)
    purged = {**db, **open_tables(spark, target)}
    assert Warehouse(spark, target).current.version == 1
    assert_same_rows(purged["film"], db["film"].filter("film_id > 1"))
    assert_same_rows(purged["rental"], db["rental"].filter("rental_id > 1"))
    assert set(collect_rows(purge(spark, purged, target), "rows_deleted")) == {(0,)}


def test_restricted_delete_removes_only_unreferenced_films(spark, tables, target):
    db = tables(
        film=[{"length": 10}] * 4 + [{}],
        inventory=[{}],
        film_actor=[{"film_id": 2}],
        film_category=[{"film_id": 3}],
    )
    purges.restricted_film_delete(spark, db, target)
    assert_same_rows(
        open_tables(spark, target)["film"], db["film"].filter("film_id != 4")
    )


@pytest.fixture
def accounts(tables):
    """Build tables with customers 1 to 3 and an orphaned rental for missing customer 7."""
    rentals = [{"customer_id": n} for n in (1, 2, 7)]
    return tables(renter=[{}, {}, {}], rental=rentals, payment=[{"customer_id": 2}])


def test_swaps_customer_ids_atomically_across_tables(spark, accounts, target):
    changes = create_summary_df(
        spark, [(1, 2), (2, 1), (2, 1)], "old_id long, new_id long"
    )
    result = keys.propagate_key_changes(spark, accounts, target, changes=changes)
    assert sorted(collect_rows(result)) == [
        ("payment", 1, 2, 1),
        ("rental", 1, 1, 2),
        ("rental", 2, 2, 1),
        ("rental", 3, 7, 7),
        ("renter", 1, 1, 2),
        ("renter", 2, 2, 1),
        ("renter", 3, 3, 3),
    ]
    snapshot = Warehouse(spark, target).current
    assert snapshot.version == 1
    for table in snapshot:
        assert_same_rows(
            snapshot[table].drop("customer_id"), accounts[table].drop("customer_id")
        )


@pytest.mark.parametrize(
    "pairs",
    [[(1, 3)], [(1, 9), (2, 9)], [(1, 8), (1, 9)], [(1, 7)], [(1, None)]],
    ids=[
        "id that stays",
        "one id for two",
        "two ids for one",
        "id of an orphan",
        "null",
    ],
)
def test_rejects_conflicting_key_changes(spark, accounts, target, pairs):
    changes = create_summary_df(spark, pairs, "old_id long, new_id long")
    with pytest.raises(KeyConflictError):
        keys.propagate_key_changes(spark, accounts, target, changes=changes)
    assert not get_file_mtimes(target)


def test_merge_reassigns_rentals_and_archives_duplicate_accounts(
    spark, accounts, target
):
    keys.merge_duplicate_customers(spark, accounts, target)
    keys.merge_duplicate_customers(spark, target, target)
    stored = open_tables(spark, target)
    assert collect_rows(stored["renter"], "customer_id") == [(1,)]
    assert sorted(collect_rows(stored["rental"], "customer_id")) == [(1,), (1,), (7,)]
    closed_accounts = collect_rows(
        stored["closed_accounts"], "customer_id", "kept_customer_id"
    )
    assert sorted(closed_accounts) == [(2, 1), (3, 1)]


def test_orphan_removal_cascades_through_stores_and_managers(spark, tables, target):
    """Store n's manager works at store n - 1, and store 0 is missing. Stores 20 and 21 are valid."""
    store_by_staff = {n: n - 1 for n in range(1, 12)} | {20: 21, 21: 20}
    db = tables(
        address=[{}],
        film=[{}],
        store=[{"store_id": n, "manager_staff_id": n} for n in store_by_staff],
        staff=[
            {"staff_id": n, "store_id": store_id}
            for n, store_id in store_by_staff.items()
        ],
        renter=[{"store_id": 20}],
        inventory=[{"store_id": 11}, {"store_id": 20}],
        rental=[{"inventory_id": n, "staff_id": 20} for n in (1, 2)],
        payment=[{"rental_id": 1, "staff_id": 20}, {"rental_id": 1, "staff_id": 2}],
    )
    summary = {
        name: tuple(counts)
        for name, *counts in collect_rows(
            orphans.remove_orphans_until_valid(spark, db, target)
        )
    }
    assert summary["staff"] == (13, 1, 2, 21)
    assert summary["store"] == (13, 0, 2, 22)
    assert summary["rental"] == (2, 0, 1, 24)

    stored = open_tables(spark, target)
    assert_same_rows(stored["rental"], db["rental"].filter("rental_id = 2"))
    assert sorted(collect_rows(stored["payment_orphans"], "payment_id", "wave")) == [
        (1, 25),
        (2, 4),
    ]

    rerun_df = orphans.remove_orphans_until_valid(spark, target, target)
    assert set(collect_rows(rerun_df, "last_round")) == {(0,)}
    assert_same_rows(
        open_tables(spark, target)["payment_orphans"], stored["payment_orphans"]
    )
