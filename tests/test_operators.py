"""Tests for the generic operators against brute-force implementations in plain Python."""

import itertools
import random
from collections import defaultdict

import pytest
from pyspark.sql import functions as F
from pyspark.sql.functions import col, desc, lit, spark_partition_id, when

from reelwright.operators import (
    comparison,
    graph,
    joins,
    nesting,
    ranking,
    running,
    skew,
    updates,
)
from reelwright.operators.frames import create_summary_df
from reelwright.runtime import scratch_table
from tests.support import assert_same_rows, get_executed_plan, collect_rows


@pytest.fixture
def many_slices(settings):
    """Stop AQE from coalescing a test's small partitions into one."""
    settings({"spark.sql.adaptive.coalescePartitions.enabled": "false"})


@pytest.fixture
def events():
    """Return skewed ``(id, group, at, value)`` rows: a third in group 0, a fifth in group 1."""
    rng = random.Random(3)
    groups = [0] * 20 + [1] * 12 + list(range(2, 30))
    values = [None, *range(-5, 50)]
    return [
        (n, rng.choice(groups), rng.randrange(20), rng.choice(values))
        for n in range(900)
    ]


@pytest.fixture
def event_rows(spark, events):
    return create_summary_df(spark, events, "id long, group long, at int, value int")


def test_row_numbers_are_consecutive_across_partitions(event_rows, events, many_slices):
    numbered_df = running.number_rows(
        event_rows, [desc("at"), "id"], "number", start=2**40
    )
    sorted_events = sorted(events, key=lambda event: (-event[2], event[0]))
    expected = {
        event[0]: number for number, event in enumerate(sorted_events, start=2**40)
    }
    assert dict(collect_rows(numbered_df, "id", "number")) == expected


def test_find_hot_keys_returns_keys_above_even_share(event_rows):
    assert sorted(skew.find_hot_keys(event_rows, "group")) == [0, 1]
    assert skew.find_hot_keys(event_rows, "id") == {}


@pytest.mark.parametrize("lowest_group", [0, 2], ids=["hot groups", "no hot group"])
def test_running_aggregates_span_partitions(
    event_rows, events, many_slices, lowest_group
):
    result_df = running.with_running_aggregates(
        event_rows.filter(col("group") >= lowest_group),
        "group",
        ["at", "id"],
        total=running.preceding_sum(col("value")),
        low=running.preceding_min(col("value")),
    )
    expected = set()
    preceding_values = defaultdict(list)
    for event_id, group, _, value in sorted(
        events, key=lambda event: (event[2], event[0])
    ):
        if group >= lowest_group:
            expected.add(
                (
                    event_id,
                    sum(preceding_values[group]),
                    min(preceding_values[group], default=None),
                )
            )
        preceding_values[group] += [] if value is None else [value]
    assert set(collect_rows(result_df, "id", "total", "low")) == expected


def test_paginated_nesting_includes_each_child_once_in_order(
    spark, event_rows, events, many_slices
):
    parents_df = create_summary_df(spark, [(0,), (5,), (99,)], "group long")
    pages_df = nesting.nest_children_paginated(
        parents_df,
        event_rows,
        "group",
        ["id"],
        "children",
        order=["at", "id"],
        page_size=7,
    )
    expected = [(99, 1, ())]
    for group in (0, 5):
        children = [
            (n,) for _, n in sorted((at, n) for n, g, at, _ in events if g == group)
        ]
        offsets = range(0, len(children), 7)
        expected += [
            (group, offset // 7 + 1, tuple(children[offset : offset + 7]))
            for offset in offsets
        ]
    assert sorted(collect_rows(pages_df)) == sorted(expected)


def test_top_k_breaks_ties_by_lowest_key(spark):
    tied_df = spark.range(100).repartition(8).withColumn("score", col("id") % 2)
    assert collect_rows(ranking.top_k(tied_df, "score", "id", 3), "id") == [
        (1,),
        (3,),
        (5,),
    ]


def test_top_k_per_group_applies_partial_limit_before_shuffle(event_rows):
    top_k_df = ranking.top_k_per_group(event_rows, "group", "at", "id", 2)
    assert "Partial" in next(
        line
        for line in reversed(get_executed_plan(top_k_df).splitlines())
        if "WindowGroupLimit" in line
    )


def test_lookup_join_allows_aqe_skew_handling(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.shuffle.partitions": "32",
            "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "10k",
            "spark.sql.adaptive.advisoryPartitionSizeInBytes": "10k",
        }
    )
    join_key = when(col("id") % 3 == 0, 0).otherwise(col("id"))
    skewed_df = spark.range(0, 90_000, numPartitions=8).withColumn("key", join_key)
    joined_df = joins.lookup_join(skewed_df, skewed_df.groupBy("key").count(), "key")
    assert "skew=true" in get_executed_plan(
        joined_df.agg(F.sum(col("id") * col("count")))
    )


def test_salted_join_matches_plain_join_and_balances_partitions(spark, settings):
    settings(
        {
            "spark.sql.autoBroadcastJoinThreshold": "-1",
            "spark.sql.adaptive.enabled": "false",
        }
    )
    skewed_df = spark.range(30_000).selectExpr(
        "id", "if(id % 3 = 0, 7, nullif(id % 1000, 1)) AS key"
    )
    lookup_df = spark.range(900).selectExpr("int(id) AS key", "string(id) AS name")
    joined_df = skew.salted_join(skewed_df, lookup_df, "key", "left")
    assert_same_rows(joined_df, skewed_df.join(lookup_df, "key", "left"))
    partition_sizes_df = joined_df.groupBy(spark_partition_id()).agg(F.count("name"))
    assert max(size for _, size in partition_sizes_df.collect()) < 30_000 / 5


def test_fingerprint_ignores_row_order_but_detects_value_changes(spark):
    def fingerprint(*rows):
        return comparison.compute_fingerprint(
            create_summary_df(spark, rows, "a int, b int, c array<int>")
        )

    first, second = (1, None, [None, 2]), (2, 2, [])
    assert fingerprint(first, second) == fingerprint(second, first)
    variants = [(None, 1, [None, 2]), (1, None, [2, None]), (1, None, [2]), second]
    assert len({fingerprint(row, second) for row in [first, *variants]}) == 5


@pytest.mark.parametrize(("count", "broadcast"), [(10, True), (50_000, False)])
def test_scratch_table_is_broadcast_only_below_threshold(
    spark, settings, count, broadcast
):
    settings({"spark.sql.autoBroadcastJoinThreshold": "20k"})
    df = spark.range(100_000)
    unmatched_df = joins.anti_join(
        df, scratch_table(df.filter(col("id") < count)), "id"
    )
    assert (
        "BroadcastHashJoin" in get_executed_plan(unmatched_df.groupBy().count())
    ) == broadcast
    assert unmatched_df.count() == 100_000 - count


def test_update_by_key_writes_nulls_and_does_not_insert(spark):
    df = create_summary_df(
        spark, [(1, "a", "x"), (2, "b", "y")], "id int, name string, note string"
    )
    changes_df = create_summary_df(spark, [(1, None), (3, "c")], "id int, name string")
    assert sorted(collect_rows(updates.update_by_key(df, changes_df, "id"))) == [
        (1, None, "x"),
        (2, "b", "y"),
    ]


def test_update_rows_skips_rows_where_condition_is_null(spark):
    df = create_summary_df(spark, [(1, 10), (2, None), (3, 30)], "id int, size int")
    updated_df = updates.update_rows(df, {"id": lit(0)}, col("size") < 20)
    assert collect_rows(updated_df) == [(0, 10), (2, None), (3, 30)]


def test_count_changes_treats_nulls_as_equal(spark):
    before_df = create_summary_df(
        spark, [(1, None), (2, None), (3, "a"), (4, "a")], "id int, name string"
    )
    after_df = create_summary_df(
        spark, [(1, None), (2, "b"), (3, None), (5, "a")], "id int, name string"
    )
    assert collect_rows(comparison.count_changes(before_df, after_df, ["id"])) == [
        (1, 2)
    ]


def test_connected_components_on_chain_star_and_random_graphs(spark):
    rng = random.Random(5)
    pairs = [
        *itertools.pairwise(range(300)),
        *itertools.pairwise(rng.sample(range(1_000, 1_300), 300)),
        *((2_100, leaf) for leaf in range(2_000, 2_100)),
        *(rng.sample(range(3_000, 3_300), 2) for _ in range(200)),
    ]
    edges_df = create_summary_df(
        spark, [(max(pair), min(pair)) for pair in pairs], "node long, lower long"
    )

    components = {node: {node} for pair in pairs for node in pair}
    for src, dst in pairs:
        merged = components[src] | components[dst]
        components.update(dict.fromkeys(merged, merged))
    expected = [
        (node, min(component))
        for node, component in components.items()
        if node != min(component)
    ]
    assert sorted(collect_rows(graph.connected_components(edges_df))) == sorted(
        expected
    )


@pytest.mark.parametrize(
    "harmless_repeats", [0, 100], ids=["large levels", "small levels"]
)
def test_hop_distances_has_no_depth_limit(spark, monkeypatch, harmless_repeats):
    monkeypatch.setattr(graph, "_HARMLESS_REPEATS", harmless_repeats)
    chain_edges = [(node + offset, node) for node in range(40) for offset in (0, 1)]
    hub_edges = [(node, 100) for node in (3, 50, 51, 52)]
    disconnected_edges = [(60, 200), (61, 200)]
    edges_df = create_summary_df(
        spark, chain_edges + hub_edges + disconnected_edges, "actor long, film long"
    )
    distances_df = graph.hop_distances(
        edges_df, "actor", "film", edges_df.filter("actor = 0")
    )
    expected = [*((node, node) for node in range(41)), (50, 4), (51, 4), (52, 4)]
    assert sorted(collect_rows(distances_df)) == expected
