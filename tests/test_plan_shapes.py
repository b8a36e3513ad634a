"""Tests for the physical plan properties that queries need to scale to large tables."""

import inspect
import re

import pytest

from reelwright.cli import discover_commands
from reelwright.plans import billing, reports, stock, trade
from reelwright.schema import TABLES
from reelwright.sources.tables import open_tables
from tests.support import get_executed_plan

QUERIES = {
    name: query
    for name, query in discover_commands().items()
    if ".plans." in query.__module__
    and "query" not in inspect.signature(query).parameters
}


@pytest.fixture
def no_broadcasts(settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.maxMetadataStringLength": "999",
        }
    )


@pytest.mark.parametrize("name", QUERIES)
def test_plan_has_no_forced_broadcast_cross_join_python_udf_or_global_window(
    spark, awkward_folder, no_broadcasts, name
):
    plan = get_executed_plan(QUERIES[name](spark, awkward_folder))
    assert not re.search("Broadcast|CartesianProduct|Python", plan)
    assert not re.search(r"windowspecdefinition\(\S+ (ASC|DESC)", plan)


@pytest.mark.parametrize(
    ("query", "expected"),
    [
        (reports.top_categories, "ReadSchema: struct<inventory_id:bigint>"),
        (stock.inventory_in_stock, "PushedFilters: [IsNull(return_date)"),
        (billing.overdue_charges, "IsNull(return_date)"),
        (billing.rewards_report, "GreaterThanOrEqual(payment_date,2024-10-01T00:00)"),
        (billing.customer_balance, "LessThanOrEqual(rental_date,2024-07-01T00:00)"),
    ],
)
def test_scan_uses_predicate_pushdown_and_column_pruning(
    spark, awkward_folder, no_broadcasts, query, expected
):
    assert expected in get_executed_plan(query(spark, awkward_folder))


def test_bucketed_payment_rental_join_avoids_shuffle(
    spark, awkward_folder, no_broadcasts, tmp_path
):
    db = dict(open_tables(spark, awkward_folder))
    assert "hashpartitioning(rental_id" in get_executed_plan(
        trade.sum_sales_per_copy(db)
    )
    for name in ("payment", "rental"):
        writer = (
            db[name].write.bucketBy(4, "rental_id").option("path", str(tmp_path / name))
        )
        writer.saveAsTable(f"bucketed_{name}")
        db[name] = spark.table(f"bucketed_{name}")
    assert "hashpartitioning(rental_id" not in get_executed_plan(
        trade.sum_sales_per_copy(db)
    )
