"""Data skew tests: tasks stay balanced when each skewed column has one key on a third of rows."""

from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import pyarrow.parquet as pq
import pytest
from pyspark.sql import DataFrame, SparkSession

from reelwright.cli import discover_commands
from reelwright.sources.tables import SCHEMAS
from tests.task_loads import max_task_share, measure_task_loads

QUERIES = """
    approx_store_reach audit_foreign_keys audit_overlapping_rentals audit_rental_payments
    daily_copies_on_loan derive_stemmed_search_vector film_view_counts films_per_location
    merge_duplicate_customers monthly_sales_by_country monthly_statements nest_actor_films
    nest_customer_rentals nest_film_casts nest_film_copies predict_late_returns
    purge_short_films_cascade recommend_films sales_by_store stream_daily_store_sales
    top_categories top_films_per_store
""".split()

# These queries split their own hot keys, so they run with AQE skew join handling disabled.
UNMITIGATED_QUERIES = {
    "derive_stemmed_search_vector",
    "nest_customer_rentals",
    "recommend_films",
}

HOT_COLUMNS = {
    "film_actor": ["actor_id", "film_id"],
    "inventory": ["film_id", "store_id"],
    "payment": ["customer_id", "rental_id", "staff_id"],
    "rental": ["customer_id", "inventory_id", "staff_id"],
    "renter": ["email", "store_id"],
}
FILES_PER_TABLE = 16


@pytest.fixture(scope="module")
def shuffle_reads(data_dir, tmp_path_factory):
    tables_dir = tmp_path_factory.mktemp("hot")
    event_log_dir = tmp_path_factory.mktemp("events")
    write_skewed_tables(data_dir / "sf0.1", tables_dir)
    return measure_task_loads(
        build, tables_dir, [*QUERIES, "plain window"], event_log_dir
    )


def write_skewed_tables(source: Path, target: Path) -> None:
    rng = np.random.default_rng(1)
    for name in SCHEMAS:
        table = pq.read_table(source / f"{name}.parquet")
        for column in HOT_COLUMNS.get(name, []):
            is_hot = pa.array(rng.random(len(table)) < 1 / 3)
            values = pc.if_else(is_hot, pc.max(table[column]), table[column])
            table = table.set_column(table.column_names.index(column), column, values)
        if name == "film_actor":
            table = table.group_by(["actor_id", "film_id"]).aggregate(
                [("last_update", "max")]
            )
            table = table.rename_columns(SCHEMAS[name].names)
        folder = target / f"{name}.parquet"
        folder.mkdir()
        for part, row_indices in enumerate(
            np.array_split(np.arange(len(table)), FILES_PER_TABLE)
        ):
            pq.write_table(table.take(row_indices), folder / f"{part}.parquet")


def build(spark: SparkSession, tables: Path, name: str) -> DataFrame:
    spark.conf.set(
        "spark.sql.adaptive.skewJoin.enabled", name not in UNMITIGATED_QUERIES
    )
    if name in QUERIES:
        return discover_commands()[name](spark, tables)
    rentals_df = spark.read.parquet(str(tables / "rental.parquet"))
    return rentals_df.selectExpr(
        "row_number() OVER (PARTITION BY customer_id ORDER BY rental_id)"
    )


@pytest.mark.parametrize("name", QUERIES)
def test_each_task_reads_under_one_fifth_of_stage_shuffle_input(shuffle_reads, name):
    assert max_task_share(shuffle_reads[name]) < 1 / 5


def test_max_task_share_detects_skew_in_plain_window(shuffle_reads):
    assert max_task_share(shuffle_reads["plain window"]) > 1 / 3
