"""Tests for report and view semantics, using small inputs with explicit expected results."""

from datetime import date
from decimal import Decimal

from reelwright.plans import control_reports, reports, sales, views
from tests.support import collect_rows


def test_film_counts_by_distinct_title_and_by_distinct_id(spark, tables):
    db = tables(
        film=[{"title": "Vault"}, {"title": "Vault"}],
        inventory=[{"film_id": 1}, {"film_id": 1}, {"film_id": 2}, {"film_id": 9}],
    )
    assert collect_rows(reports.films_per_location(spark, db)) == [(1, 1)]
    assert collect_rows(control_reports.distinct_films_per_store(spark, db)) == [(1, 3)]


def test_unmatched_top_spender_counts_toward_limit_only_in_standard_report(
    spark, tables
):
    db = tables(
        payment=[{"customer_id": n, "amount": f"{10 - n}.00"} for n in (1, 2, 3)],
        renter=[{"customer_id": 2}, {"customer_id": 3}],
        store=[{}],
    )
    standard_df = reports.top_customers_by_spending(spark, db, limit=2)
    control_df = control_reports.top_spenders_with_store(spark, db, limit=2)
    assert collect_rows(standard_df, "customer_id") == [(2,)]
    assert collect_rows(control_df, "customer_id") == [(2,), (3,)]


def test_top_actors_keeps_unmatched_actors_and_groups_by_id(spark, tables):
    db = tables(
        actor=[{}, {}],
        film_actor=[
            {"actor_id": 7},
            {"actor_id": 7, "film_id": 2},
            {"actor_id": 2},
            {"actor_id": 1},
        ],
    )
    expected = [(7, None, None, 2), (1, "x", "x", 1), (2, "x", "x", 1)]
    assert collect_rows(reports.top_actors(spark, db)) == expected
    assert collect_rows(control_reports.top_known_actors(spark, db)) == expected[1:]


def test_same_name_categories_merge_only_when_grouped_by_name(spark, tables):
    db = tables(
        film=[{}],
        film_category=[
            {"film_id": 1, "category_id": n, "category_name": "Heist"} for n in (1, 2)
        ],
        inventory=[{}],
        rental=[{}],
    )
    assert collect_rows(reports.top_categories(spark, db)) == [("Heist", 2)]
    by_id_df = control_reports.top_categories_by_id(spark, db)
    assert collect_rows(by_id_df) == [(1, "Heist", 1), (2, "Heist", 1)]


def test_customer_view_paginates_by_id_and_uses_activebool(spark, tables):
    renter_rows = [
        {"customer_id": n, "activebool": n == 5, "active": 1} for n in (9, 5, 1, 3)
    ]
    page_df = reports.customer_view(
        spark, tables(renter=renter_rows, address=[{}]), offset=1, limit=2
    )
    assert collect_rows(page_df, "id", "notes") == [(3, ""), (5, "active")]


def test_filmography_and_cast_formatting(spark, tables):
    db = tables(
        actor=[{"first_name": "zORA mEI", "last_name": "kVELL"}, {}],
        film=[{"title": "B"}, {"title": "A"}, {"title": "C"}, {"title": "Uncast"}],
        film_actor=[{"actor_id": 1, "film_id": n} for n in (1, 2, 3)],
        film_category=[
            {"category_name": "Fable"},
            {"category_name": "Fable"},
            {"category_id": 2, "category_name": "Heist"},
            {"category_name": "Fable"},
        ],
    )
    filmographies = dict(
        collect_rows(views.actor_info(spark, db), "actor_id", "film_info")
    )
    assert filmographies == {1: "Fable: A, B, Heist: C", 2: None}
    for view, expected_cast in (
        (views.film_list, "zORA mEI kVELL"),
        (views.film_list_capitalized, "Zora meiKvell"),
    ):
        assert sorted(collect_rows(view(spark, db), "fid", "actors")) == [
            (n, expected_cast) for n in (1, 2, 3)
        ]


def test_sales_are_attributed_to_inventory_store(spark, tables):
    db = tables(
        address=[{"city": "Lund", "country": "Norland"}],
        store=[{}, {"manager_staff_id": 2}],
        staff=[{}, {"first_name": "Ida", "last_name": "Rok"}],
        inventory=[{"store_id": 2}],
        rental=[{}],
        payment=[
            {"payment_date": "2024-02-10"},
            {"payment_date": "2024-02-11", "rental_id": 9},
        ],
    )
    assert collect_rows(views.sales_by_store(spark, db)) == [
        (2, "Lund,Norland", "Ida Rok", Decimal(2))
    ]
    monthly_sales = collect_rows(
        sales.monthly_sales_by_country(spark, db), "country", "month_end", "payments"
    )
    assert set(monthly_sales) == {
        ("Norland", date(2024, 2, 29), 1),
        (None, date(2024, 2, 29), 1),
    }


def test_rental_with_multiple_payments_is_counted_once(spark, tables):
    db = tables(
        film=[{}], inventory=[{}], rental=[{}], payment=[{}, {}, {"amount": "-0.50"}]
    )
    assert collect_rows(sales.top_films_per_store(spark, db)) == [
        (1, 1, 1, "x", 1, Decimal("3.50"))
    ]
