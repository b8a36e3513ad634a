"""Tests that the SQL functions return the same results as their equivalent DataFrame queries."""

from datetime import date

import pytest
from pyspark.errors import PySparkException

from reelwright.plans import billing, catalog, control_reports, stock
from reelwright.sources.tables import open_tables
from tests.support import assert_same_rows, get_executed_plan

ROUTINE_QUERIES = {
    stock.inventory_in_stock: """
        SELECT inventory_id, film_id, store_id, inventory_in_stock(inventory_id) AS in_stock
        FROM inventory""",
    stock.inventory_held_by_customer: """
        SELECT inventory_id, inventory_held_by_customer(inventory_id) AS customer_id
        FROM inventory""",
    stock.film_in_stock: """
        SELECT inventory_id, film_id, store_id
        FROM (SELECT DISTINCT film_id, store_id FROM inventory),
             LATERAL film_in_stock(film_id, store_id)""",
    stock.film_not_in_stock: """
        SELECT inventory_id, film_id, store_id
        FROM (SELECT DISTINCT film_id, store_id FROM inventory),
             LATERAL film_not_in_stock(film_id, store_id)""",
    billing.rewards_report: "SELECT * FROM rewards_report(2, 8.97)",
    control_reports.top_categories_by_id: """
        SELECT category_id, name AS category, view_count
        FROM category JOIN (
            SELECT category_id, count(*) AS view_count
            FROM rental JOIN inventory USING (inventory_id) JOIN film_category USING (film_id)
            WHERE film_id IN (SELECT film_id FROM film)
            GROUP BY ALL
        ) USING (category_id)
        ORDER BY 3 DESC, 1 LIMIT 3""",
}


@pytest.fixture(scope="module")
def db(spark, awkward_folder):
    tables = open_tables(spark, awkward_folder)
    catalog.register_catalog(spark, tables)
    return tables


@pytest.mark.parametrize("query", ROUTINE_QUERIES, ids=lambda query: query.__name__)
def test_sql_function_matches_query_without_nested_loop_join(spark, db, query):
    result_df = spark.sql(ROUTINE_QUERIES[query])
    assert_same_rows(result_df, query(spark, db))
    assert "NestedLoop" not in get_executed_plan(result_df)


def test_customer_balance_function_matches_query(spark, db):
    select_clause = (
        "SELECT customer_id, get_customer_balance(customer_id, '2024-07-01') AS balance"
    )
    result_df = catalog.run_sql(spark, db, query=f"{select_clause} FROM customer")
    assert_same_rows(
        result_df, billing.customer_balance(spark, db).select(result_df.columns)
    )


def test_rewards_report_accepts_date_and_rejects_zero_minimum(spark, db):
    result_df = spark.sql("SELECT * FROM rewards_report(2, 8.97, DATE '2024-06-30')")
    assert_same_rows(
        result_df, billing.rewards_report(spark, db, report_date=date(2024, 6, 30))
    )
    with pytest.raises(PySparkException, match="minimum is zero"):
        spark.sql("SELECT * FROM rewards_report(0, 8.97)").collect()
