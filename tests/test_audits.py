import random
from datetime import datetime, timedelta

from reelwright.plans import audits, overlaps, people
from reelwright.schema import TABLES
from tests.support import collect_rows


def test_counts_nulls_per_required_column(spark, tables):
    db = tables(
        store=[{}, {"manager_staff_id": None, "address_id": None}],
        film=[{"rating": None}],
    )
    audit_rows = collect_rows(audits.audit_required_values(spark, db))
    required_columns = [
        (table, f.name)
        for table, schema in TABLES.items()
        for f in schema
        if not f.nullable
    ]
    assert sorted(row[:2] for row in audit_rows) == sorted(required_columns)
    assert {row for row in audit_rows if row[3]} == {
        ("store", "manager_staff_id", 2, 1),
        ("store", "address_id", 2, 1),
    }


def test_counts_orphans_only_when_direct_parent_is_missing(spark, tables):
    db = tables(
        rental=[{"inventory_id": n} for n in (1, 8, 8, 9, None)],
        inventory=[{"film_id": 7}],
    )
    audit = {
        row[:2]: row[3:] for row in collect_rows(audits.audit_foreign_keys(spark, db))
    }
    assert audit["rental", "inventory_id"] == (5, 3, 2)
    assert audit["inventory", "film_id"] == (1, 1, 1)


def test_unique_key_audit_runs_without_dump_and_ignores_nulls(spark, tables):
    db = tables(store=[{}] * 3 + [{"manager_staff_id": None}] * 2)
    del db["dump_lines"]
    audit = {
        row[:2]: row[2:] for row in collect_rows(audits.audit_unique_keys(spark, db))
    }
    assert audit["store", "store_id"] == (5, 0, 0)
    assert audit["store", "manager_staff_id"] == (5, 1, 2)


def test_overlaps_match_brute_force_with_skewed_inventory_id(spark, tables, settings):
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})
    rng = random.Random(11)
    rentals = []
    for rental_id in range(600):
        day = rng.randrange(300)
        rental_date = datetime(2024, 1, 1) + timedelta(days=day)
        is_open = day > 280 and rng.random() < 0.2
        return_date = (
            None
            if is_open
            else rental_date + timedelta(days=rng.choice([-1, 0, 1, 2, 3, 25]))
        )
        rentals.append(
            (rental_date, rental_id, rng.choice([0, rng.randrange(20)]), return_date)
        )
    rentals.sort()

    expected = set()
    for index, (rental_date, rental_id, inventory_id, _) in enumerate(rentals):
        overlapping_ids = [
            prior_id
            for _, prior_id, item_id, end in rentals[:index]
            if item_id == inventory_id and (end is None or end > rental_date)
        ]
        if overlapping_ids:
            expected.add(
                (
                    rental_id,
                    inventory_id,
                    rental_date,
                    len(overlapping_ids),
                    overlapping_ids[0],
                )
            )

    columns = ("rental_date", "rental_id", "inventory_id", "return_date")
    db = tables(rental=[dict(zip(columns, rental, strict=True)) for rental in rentals])
    assert sorted(
        collect_rows(overlaps.audit_overlapping_rentals(spark, db))
    ) == sorted(expected)


def test_links_duplicate_customers_transitively_by_email_and_name(spark, tables):
    # The email addresses are synthetic test data.
    db = tables(
        renter=[
            {"first_name": "Ida", "email": ""},
            {"first_name": " IDA ", "email": "one@example.test"},
            {"first_name": "Uma", "email": " ONE@example.test"},
            {"first_name": "Ída", "email": " "},
            {"first_name": "Ida", "address_id": 2},
        ]
    )
    linked = sorted(collect_rows(people.link_duplicate_customers(spark, db)))
    assert linked == [(1, 1, 3), (2, 1, 3), (3, 1, 3), (4, 4, 1), (5, 5, 1)]
