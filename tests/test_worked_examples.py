"""Tests with hand-computed expected results for queries otherwise only compared against SQL."""

from datetime import date, datetime
from decimal import Decimal

from reelwright.defaults import RUN_TIME
from reelwright.jobs import documents, merges, updates
from reelwright.plans import audits, billing, deliveries, short_films, views
from tests.builders import make_dump_file_rows, format_dump_line
from tests.support import collect_rows


def test_run_updates_reports_change_counts(spark, tables):
    db = tables(
        staff=[{}, {"password": "0" * 40}], store=[{"store_id": 2}], inventory=[{}] * 3
    )
    assert collect_rows(updates.run_updates(spark, db)) == [
        (2, 1, 2, 3, 2, 3, "transferred")
    ]


def test_customer_update_applies_latest_export_and_ignores_unmatched_ids(spark, tables):
    def make_export_rows(file_name, day, **fields):
        lines = [format_dump_line("renter", **fields)]
        return make_dump_file_rows(
            "renter", lines, file_name, exported_at=f"2025-01-{day}T00:00+00:00"
        )

    lines = [
        *make_export_rows("a.dat", 20, first_name="Late"),
        *make_export_rows("b.dat", 10, first_name="Early"),
        *make_export_rows("c.dat", 30, customer_id=9),
    ]
    updated_df = merges.update_customers_with_stamp(
        spark, tables(renter=[{}, {}], dump_lines=lines)
    )
    assert sorted(
        collect_rows(updated_df, "customer_id", "first_name", "last_update", "updated")
    ) == [
        (1, "Late", RUN_TIME, True),
        (2, "x", None, False),
    ]


def test_reconciliation_classifies_payments_as_same_altered_or_new(spark, tables):
    changes = [{}, {"staff_id": 4, "amount": "0.50"}, {"payment_id": 2}]
    lines = make_dump_file_rows(
        "payment", [format_dump_line("payment", **change) for change in changes]
    )
    reconciled_df = deliveries.reconcile_payment_dump(
        spark, tables(payment=[{}], dump_lines=lines)
    )
    assert [row[2:] for row in sorted(collect_rows(reconciled_df))] == [
        (1, "same", (), 0),
        (1, "altered", ("staff_id", "amount"), Decimal("-1.50")),
        (2, "new", (), 2),
    ]


def test_manifest_reports_duplicated_files_truncated_files_and_missing_lines(
    spark, tables
):
    complete_lines = ["1", "2", "\\.", "", ""]
    export_metadata = {"exported_at": "2025-01-01T01:00+02:00"}
    lines = [
        *make_dump_file_rows("film", complete_lines, "doubled.dat", **export_metadata)
        * 2,
        *make_dump_file_rows("film", complete_lines[:1], "cut.dat"),
        *make_dump_file_rows("film", complete_lines, "gapped.dat")[1:],
    ]
    assert sorted(
        collect_rows(deliveries.dump_file_manifest(spark, tables(dump_lines=lines)))
    ) == [
        ("cut.dat", "film", datetime(2025, 1, 1), 1, 0, False),
        ("doubled.dat", "film", datetime(2024, 12, 31, 23), 2, 5, True),
        ("gapped.dat", "film", datetime(2025, 1, 1), 1, 0, False),
    ]


def test_statement_balance_carries_forward_over_inactive_month(spark, tables):
    rental_two_days_late = {
        "rental_date": "2024-01-31",
        "return_date": "2024-02-05 23:00",
    }
    payment = {"amount": "1.50", "payment_date": "2024-03-01"}
    db = tables(
        film=[{}], inventory=[{}], rental=[rental_two_days_late], payment=[payment]
    )
    assert sorted(collect_rows(billing.monthly_statements(spark, db))) == [
        (1, date(2024, 1, 31), 4, 0, 4),
        (1, date(2024, 3, 31), 0, Decimal("1.50"), Decimal("2.50")),
    ]


def test_audits_detect_payment_mismatches_and_duplicate_payments(spark, tables):
    payment_rows = [
        {"rental_id": 1},
        {"rental_id": 3, "amount": "0.00"},
        *[{"rental_id": 4}] * 3,
    ]
    db = tables(film=[{}], inventory=[{}], rental=[{}] * 4, payment=payment_rows)
    assert sorted(collect_rows(billing.audit_rental_payments(spark, db))) == [
        (2, 1, 2, 0, "unpaid", 0),
        (3, 1, 2, 0, "underpaid", 0),
        (4, 1, 2, 6, "overpaid", 2),
    ]
    duplicates_df = audits.audit_double_bookings(spark, db)
    assert sorted(collect_rows(duplicates_df, "payment_id", "first_payment_id")) == [
        (4, 3),
        (5, 3),
    ]


def test_domain_audit_accepts_boundary_values_and_counts_violations(spark, tables):
    films = [
        {"release_year": 1901, "rating": "pg"},
        {"release_year": 2156, "rating": "R"},
        {},
    ]
    db = tables(
        film=films, actor=[{"first_name": "é" * 45, "last_name": "x" * 45 + "!"}]
    )
    violations_df = audits.audit_domains(spark, db).filter("violations > 0")
    assert sorted(
        collect_rows(
            violations_df, "table_name", "column_name", "null_rows", "violations"
        )
    ) == [
        ("actor", "last_name", 0, 1),
        ("film", "rating", 1, 1),
        ("film", "release_year", 1, 1),
    ]


def test_purge_orphans_only_rows_dependent_on_short_films(spark, tables):
    db = tables(
        film=[{"length": 59}, {"length": 60}],
        inventory=[{"inventory_id": 5}, {"film_id": 2}],
        film_actor=[{"actor_id": 6}],
        film_category=[{"category_id": 7}, {"film_id": 2}],
        rental=[{"inventory_id": 5}, {"inventory_id": 2}],
        payment=[{"payment_id": 8}, {"rental_id": 2}],
    )
    assert sorted(collect_rows(short_films.orphans_after_purge(spark, db))) == [
        ("film_actor", 1, 6, None),
        ("film_category", 1, 7, None),
        ("inventory", 1, 5, None),
        ("payment", 1, 8, 2),
    ]


def test_nested_film_arrays_are_sorted_without_join_fanout(spark, tables):
    db = tables(
        film=[{}, {}],
        actor=[{"first_name": "Zoe"}, {"first_name": "Al"}],
        film_actor=[{"actor_id": actor_id} for actor_id in (9, 2, 1)],
        film_category=[
            {"film_id": 1, "category_id": category_id} for category_id in (4, 3)
        ],
        inventory=[{}],
    )
    zoe, al = (1, "Zoe", "x"), (2, "Al", "x")
    assert sorted(collect_rows(documents.nest_film_documents(spark, db))) == [
        (1, "x", (zoe, al, (9, None, None)), ((3, "x"), (4, "x")), ((1, 1),)),
        (2, "x", (), (), ()),
    ]
    pages_df = documents.nest_film_casts(spark, db, page_size=1)
    assert sorted(collect_rows(pages_df)) == [
        (1, "x", 1, (al,)),
        (1, "x", 2, (zoe,)),
        (2, "x", 1, ()),
    ]
    assert collect_rows(views.film_list(spark, db), "actors") == [
        ("Al x, Al x, Zoe x, Zoe x",)
    ]
