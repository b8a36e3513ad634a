"""Tests that compare approximate aggregates with exact values computed in plain Python."""

import bisect
from collections import defaultdict

import pytest

from reelwright.plans import estimates, trade
from reelwright.sources.tables import open_tables
from tests.support import assert_same_rows, collect_rows


@pytest.fixture(params=["large", "awkward", "empty"])
def db(request, spark, data_dir):
    is_large = request.param == "large"
    folder = (
        data_dir / "sf0.1"
        if is_large
        else request.getfixturevalue(f"{request.param}_folder")
    )
    return open_tables(spark, folder)


def test_store_reach_is_close_to_exact_distinct_counts(spark, db):
    rentals_by_store = defaultdict(list)
    rentals_df = db["rental"].join(trade.copies(db), "inventory_id")
    for store_id, *rental in collect_rows(
        rentals_df, "store_id", "customer_id", "film_id"
    ):
        rentals_by_store[store_id].append(rental)

    reach = collect_rows(estimates.approx_store_reach(spark, db))
    assert {row[0]: row[1] for row in reach} == {
        store: len(rows) for store, rows in rentals_by_store.items()
    }
    for store_id, _, *approx_counts in reach:
        for approx_count, values in zip(
            approx_counts, zip(*rentals_by_store[store_id], strict=True), strict=True
        ):
            assert approx_count == pytest.approx(len(set(values)), rel=0.03)


def test_store_reach_is_independent_of_partitioning(spark, tables):
    ids_df = spark.range(150_000).selectExpr(
        "id % 3 + 1 AS inventory_id", "xxhash64(id) AS shuffled"
    )
    rentals_df = ids_df.selectExpr(
        "*", "pmod(shuffled, bigint(pow(45, inventory_id))) AS customer_id"
    )
    db = tables(inventory=[{"store_id": n} for n in (1, 2, 3)])
    expected_df, *result_dfs = (
        estimates.approx_store_reach(spark, {**db, "rental": partitioned_df})
        for partitioned_df in (
            rentals_df.coalesce(1),
            rentals_df.orderBy("shuffled"),
            rentals_df.repartition(60),
        )
    )
    for result_df in result_dfs:
        assert_same_rows(result_df, expected_df)


def test_rental_time_quantiles_are_observed_values_within_rank_tolerance(spark, db):
    durations = defaultdict(list)
    rentals_df = trade.get_rentals_with_terms(db).filter("return_date >= rental_date")
    for period, rental_date, return_date in collect_rows(
        rentals_df, "rental_duration", "rental_date", "return_date"
    ):
        durations[period].append(int((return_date - rental_date).total_seconds()))

    quantiles = collect_rows(estimates.approx_rental_time_quantiles(spark, db))
    assert {row[0]: row[1] for row in quantiles} == {
        key: len(rows) for key, rows in durations.items()
    }
    for period, count, *approx_values in quantiles:
        sorted_durations = sorted(durations[period])
        tolerance = 0.001 * count + 1
        assert approx_values == sorted(approx_values)
        for quantile, approx_value in zip((0.5, 0.9, 0.99), approx_values, strict=True):
            min_rank = bisect.bisect_left(sorted_durations, approx_value) + 1
            max_rank = bisect.bisect_right(sorted_durations, approx_value)
            assert min_rank <= max_rank
            assert min_rank - tolerance <= quantile * count <= max_rank + tolerance
