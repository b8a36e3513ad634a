"""Spark SQL access to the tables, views, and stock and billing routines."""

from datetime import date, datetime
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col

from reelwright import defaults
from reelwright.functions.fees import late_fee
from reelwright.functions.money import amount_or_zero
from reelwright.operators.frames import union_all
from reelwright.plans import billing, stock
from reelwright.plans.views import VIEWS
from reelwright.schema import TABLES
from reelwright.sources.tables import Source, Tables, open_tables

# SQL UDFs built on the library's queries. Spark decorrelates per-row calls into a single join.
# get_customer_balance joins its arguments as a row; otherwise Spark would cross join the ledger
# with every requested date.
_ROUTINE_DEFINITIONS = (
    """inventory_in_stock(copy BIGINT) RETURNS BOOLEAN
       RETURN SELECT count_if(NOT in_stock) = 0 FROM copy_status WHERE inventory_id = copy""",
    """inventory_held_by_customer(copy BIGINT) RETURNS BIGINT
       RETURN SELECT max(customer_id) FROM copy_holder WHERE inventory_id = copy""",
    """film_in_stock(film BIGINT, store BIGINT) RETURNS TABLE
       RETURN SELECT inventory_id FROM copy_status
              WHERE in_stock AND film_id = film AND store_id = store""",
    """film_not_in_stock(film BIGINT, store BIGINT) RETURNS TABLE
       RETURN SELECT inventory_id FROM copy_status
              WHERE NOT in_stock AND film_id = film AND store_id = store""",
    """get_customer_balance(account BIGINT, as_of TIMESTAMP_NTZ) RETURNS DECIMAL(18, 2)
       RETURN SELECT coalesce(sum(owed), 0)
              FROM ledger JOIN (SELECT account AS customer_id, as_of AS until) USING (customer_id)
              WHERE booked_at <= until""",
    f"""rewards_report(
            min_purchases INT, min_amount DECIMAL(18, 2),
            report_date DATE DEFAULT '{defaults.REWARDS_DATE}'
        ) RETURNS TABLE
        RETURN SELECT renter.* FROM renter JOIN monthly_payments USING (customer_id)
               WHERE assert_true(min_purchases * min_amount <> 0, 'A minimum is zero') IS NULL
                 AND month_start = trunc(add_months(report_date, -3), 'month')
                 AND purchases > min_purchases AND total_paid > min_amount""",
)
_ROUTINE_TABLES = ("film", "inventory", "payment", "rental", "renter")

_ROUTINE_CALL_QUERIES = (
    """SELECT 'inventory_in_stock' AS routine, inventory_id AS id,
              inventory_in_stock(inventory_id) AS in_stock
       FROM inventory""",
    """SELECT 'inventory_held_by_customer' AS routine, inventory_id AS id,
              inventory_held_by_customer(inventory_id) AS holder_id
       FROM inventory""",
    *(
        f"""SELECT '{routine}' AS routine, inventory_id AS id, film_id, store_id
            FROM (SELECT DISTINCT film_id, store_id FROM inventory),
                 LATERAL {routine}(film_id, store_id)"""
        for routine in ("film_in_stock", "film_not_in_stock")
    ),
    """SELECT 'get_customer_balance' AS routine, customer_id AS id,
              get_customer_balance(customer_id, {as_of}) AS balance
       FROM renter""",
    """SELECT 'rewards_report' AS routine, customer_id AS id
       FROM rewards_report({min_purchases}, {min_amount}, {report_date})""",
)


def run_stored_routines(
    spark: SparkSession,
    source: Source,
    *,
    as_of: datetime = defaults.MID_YEAR_CUTOFF,
    report_date: date = defaults.REWARDS_DATE,
    min_purchases: int = defaults.REWARD_MIN_PURCHASES,
    min_amount: Decimal = defaults.REWARD_MIN_AMOUNT,
) -> DataFrame:
    """Register the six stock and billing SQL functions and run each for all copies or customers.

    Returns one row per ``routine`` and ``id``. Columns that belong to other routines are null.
    """
    db = open_tables(spark, source)
    register_catalog(spark, {name: db[name] for name in _ROUTINE_TABLES})
    query_params = {
        "as_of": str(as_of),
        "report_date": str(report_date),
        "min_purchases": min_purchases,
        "min_amount": str(min_amount),
    }
    results = union_all(
        spark.sql(query, **query_params) for query in _ROUTINE_CALL_QUERIES
    )
    return results.select(
        "routine", "id", "film_id", "store_id", "in_stock", "holder_id", "balance"
    )


def run_sql(spark: SparkSession, source: Source, *, query: str) -> DataFrame:
    """Run a Spark SQL query against the tables, views and routines from ``register_catalog``."""
    register_catalog(spark, open_tables(spark, source))
    return spark.sql(query)


def register_catalog(spark: SparkSession, db: Tables) -> None:
    """Register each table in ``db`` as a temporary view.

    The six SQL functions are registered if the tables they read are present. A complete rental
    database also gets the seven views, plus ``customer``, ``category``, ``city`` and ``country``
    for compatibility with SQL written against the fully normalised schema.
    """
    _create_views(db)
    if set(TABLES) <= set(db):
        derived_views = {
            name: view.build(spark, db) for name, view in VIEWS.items()
        } | _build_normalized_tables(db)
        _create_views(
            {name: df for name, df in derived_views.items() if name not in db}
        )
    if set(_ROUTINE_TABLES) <= set(db):
        _create_views(_build_routine_views(spark, db))
        for routine in _ROUTINE_DEFINITIONS:
            spark.sql(f"CREATE OR REPLACE TEMPORARY FUNCTION {routine}")


def _create_views(tables: Tables) -> None:
    for name, df in tables.items():
        df.createOrReplaceTempView(f"`{name}`")


def _build_normalized_tables(db: Tables) -> dict[str, DataFrame]:
    by_category = db["film_category"].groupBy("category_id")
    by_city, by_country = (
        db["address"].groupBy(key) for key in ("city_id", "country_id")
    )
    return {
        "customer": db["renter"],
        "category": by_category.agg(F.min("category_name").alias("name")),
        "city": by_city.agg(
            F.min("city").alias("city"), F.min("country_id").alias("country_id")
        ),
        "country": by_country.agg(F.min("country").alias("country")),
    }


def _build_routine_views(spark: SparkSession, db: Tables) -> dict[str, DataFrame]:
    amount_owed = amount_or_zero(
        col("rental_rate") + late_fee(col("days_late"))
    ) - amount_or_zero("amount")
    return {
        "copy_status": stock.inventory_in_stock(spark, db),
        "copy_holder": stock.inventory_held_by_customer(spark, db),
        "ledger": billing.ledger(db).withColumn("owed", amount_owed),
        "monthly_payments": billing.monthly_payments(db["payment"]),
    }
