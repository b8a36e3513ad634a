"""Run a set of reports, publish each one, and union their rows as ``id, label, value``."""

from collections import ChainMap
from collections.abc import Callable, Mapping
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import col, row_number, when

from reelwright.jobs.migration import normalized, store_collections
from reelwright.operators.frames import union_all
from reelwright.operators.running import number_rows
from reelwright.plans import control_reports as control
from reelwright.plans import reports, trade
from reelwright.plans.views import customer_list
from reelwright.runtime import run_concurrently, scratch_scope, scratch_table
from reelwright.schema import TABLES
from reelwright.sources.tables import Source, Tables, open_job
from reelwright.sources.warehouse import Location, Warehouse


class Report(NamedTuple):
    """A report builder and the SQL expressions for the id, label and value of its rows."""

    build: Callable[[SparkSession, Source], DataFrame]
    id: str = "NULL"
    label: str = "NULL"
    value: str = "NULL"

    @property
    def name(self) -> str:
        return self.build.__name__


_FULL_NAME_EXPR = "first_name || ' ' || last_name"

STANDARD_REPORTS = {
    "A": Report(reports.total_films, label="counted", value="total"),
    "B": Report(reports.films_per_location, "store_id", value="films_per_store"),
    "C": Report(reports.top_actors, "actor_id", _FULL_NAME_EXPR, "film_count"),
    "D": Report(
        reports.revenue_per_staff, "staff_id", _FULL_NAME_EXPR, "total_revenue"
    ),
    "E": Report(
        reports.top_customers_by_rentals, "customer_id", _FULL_NAME_EXPR, "rental_count"
    ),
    "F": Report(
        reports.top_customers_by_spending, "customer_id", _FULL_NAME_EXPR, "total_spent"
    ),
    "G": Report(reports.most_watched_movies, "film_id", "title", "total_rentals"),
    "H": Report(reports.top_categories, label="category", value="total_rentals"),
    "I": Report(reports.customer_view, "id", "name"),
}
_REPORTS_RANKED_BY_VALUE = tuple("CDEFGH")

# These return one row per store or staff member; the others return at most ten rows.
_UNBOUNDED_REPORTS = tuple("BD")

# Reading one field of a document costs as much as parsing all of it, so the columns that several
# standard reports need from the large collections are materialized once.
_SHARED_COLUMNS_BY_TABLE = {
    "inventory": ["inventory_id", "film_id", "store_id"],
    "payment": ["customer_id", "staff_id", "amount"],
    "rental": ["inventory_id", "customer_id"],
}

CONTROL_REPORTS = {
    "a": Report(control.film_count, "0", value="total_films"),
    "b": Report(control.distinct_films_per_store, "store_id", value="films_per_store"),
    "c": Report(control.top_known_actors, "actor_id", _FULL_NAME_EXPR, "film_count"),
    "d": Report(
        control.revenue_per_known_staff, "staff_id", _FULL_NAME_EXPR, "revenue"
    ),
    "e": Report(control.top_customer_ids, "customer_id", value="rental_count"),
    "f": Report(
        control.top_spenders_with_store, "customer_id", _FULL_NAME_EXPR, "total_spent"
    ),
    "g": Report(control.film_view_counts, "film_id", "title", "view_count"),
    "h": Report(control.top_categories_by_id, "category_id", "category", "view_count"),
    "j": Report(control.password_hashes, "staff_id", "password"),
    "k": Report(control.copies_per_store, "store_id", value="total_films"),
    "l": Report(control.short_film_count, "0", value="short_films"),
    "m": Report(control.short_film_rentals, "0", value="total_short_film_rentals"),
}


def run_reports(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Run the nine standard reports on the target's collections, migrating any that are missing.

    Returns the rows of all reports, each with its ``position`` in that report's sort order.
    """
    db, warehouse = open_job(spark, source, target)
    required_tables = normalized(db, [name for name in TABLES if name != "store"])
    store_collections(
        warehouse, {**required_tables, "customer_list": customer_list(spark, db)}
    )

    published = _publish_standard_reports(warehouse)
    published["A"] = (
        published["A"].toDF("films", "inventory").unpivot([], None, "counted", "total")
    )
    rank_value = when(col("report").isin(*_REPORTS_RANKED_BY_VALUE), col("value"))
    order = [rank_value.desc(), "id", "label"]
    bounded = {
        letter: report
        for letter, report in STANDARD_REPORTS.items()
        if letter not in _UNBOUNDED_REPORTS
    }
    position = row_number().over(Window.partitionBy("report").orderBy(order))

    def number_report_rows(letter: str) -> DataFrame:
        return number_rows(
            _union_report_rows(published, {letter: STANDARD_REPORTS[letter]}),
            order,
            "position",
        )

    unbounded_dfs = run_concurrently(spark, number_report_rows, _UNBOUNDED_REPORTS)
    numbered = union_all(
        [
            *unbounded_dfs.values(),
            _union_report_rows(published, bounded).withColumn("position", position),
        ]
    )
    return numbered.select("report", "position", "id", "label", "value")


@scratch_scope()
def run_sql_reports(
    spark: SparkSession, source: Source, target: Location | None = None
) -> DataFrame:
    """Run the twelve control reports on the source tables and return the union of their rows."""
    db, warehouse = open_job(spark, source, target)
    # Three of the reports share this aggregation; Spark reuses the cached plan automatically.
    rental_counts = trade.count_rentals_per_film(db).persist()
    try:
        return _union_report_rows(
            _publish_reports(warehouse, db, CONTROL_REPORTS), CONTROL_REPORTS
        )
    finally:
        rental_counts.unpersist()


def get_report_warehouse(warehouse: Warehouse) -> Warehouse:
    """Return the nested warehouse that stores reports separately from the data tables."""
    return Warehouse(warehouse.spark, f"{warehouse.root}/_reports")


@scratch_scope()
def _publish_standard_reports(warehouse: Warehouse) -> dict[str, DataFrame]:
    """Publish the standard reports from a warehouse's collections and return them by letter."""
    collections = warehouse.current
    parsed = run_concurrently(
        warehouse.spark,
        lambda name: scratch_table(
            collections[name].select(_SHARED_COLUMNS_BY_TABLE[name])
        ),
        _SHARED_COLUMNS_BY_TABLE,
    )
    return _publish_reports(warehouse, ChainMap(parsed, collections), STANDARD_REPORTS)


def _publish_reports(
    warehouse: Warehouse, db: Tables, reports_by_letter: Mapping[str, Report]
) -> dict[str, DataFrame]:
    """Publish the reports in one commit, each as a separate table with its own schema."""
    spark = warehouse.spark
    report_warehouse = get_report_warehouse(warehouse)
    builders = {report.name: report.build for report in reports_by_letter.values()}
    published = report_warehouse.commit(
        run_concurrently(
            spark,
            lambda name: report_warehouse.write(name, builders[name](spark, db)),
            builders,
        )
    )
    return {
        letter: published[report.name] for letter, report in reports_by_letter.items()
    }


def _union_report_rows(
    report_dfs: Tables, reports_by_letter: Mapping[str, Report]
) -> DataFrame:
    return union_all(
        report_dfs[letter].selectExpr(
            f"'{letter}' AS report",
            f"CAST({report.id} AS bigint) AS id",
            f"CAST({report.label} AS string) AS label",
            f"CAST({report.value} AS decimal(18,2)) AS value",
        )
        for letter, report in reports_by_letter.items()
    )
