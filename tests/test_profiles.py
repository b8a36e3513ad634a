"""Tests for column profiling with exact value counts."""

import re

from reelwright.operators.comparison import profile_columns
from reelwright.operators.frames import create_summary_df
from tests.support import get_executed_plan, collect_rows


def test_profile_of_wide_table_shuffles_on_at_most_two_columns(spark):
    profile_df = profile_columns(
        spark.range(20).selectExpr(*(f"id % {n} c{n}" for n in range(1, 13)))
    )
    assert sorted(collect_rows(profile_df, "position", "distinct_values")) == [
        (n, n) for n in range(1, 13)
    ]
    shuffle_keys = re.findall(
        r"hashpartitioning\((.*?)\)", get_executed_plan(profile_df)
    )
    assert max(keys.count("#") for keys in shuffle_keys) == 2


def test_profile_handles_nulls_arrays_maps_and_empty_tables(spark):
    df = spark.range(4).selectExpr(
        "if(id = 0, NULL, repeat('é', int(id % 2))) AS text",
        "array(id % 2, NULL) AS list",
        "map('k', id % 3) AS pairs",
        "CAST(NULL AS date) AS day",
    )
    assert sorted(collect_rows(profile_columns(df))) == [
        ("day", 4, "date", 4, 4, 0, 0),
        ("list", 2, "array", 4, 0, 2, 8),
        ("pairs", 3, "map", 4, 0, 3, 0),
        ("text", 1, "string", 4, 1, 2, 2),
    ]
    assert [row[3:] for row in collect_rows(profile_columns(df.limit(0)))] == [
        (0, 0, 0, 0)
    ] * 4


def test_distinct_count_is_exact_across_full_bigint_range(spark):
    numbers = [*range(-130, 130), -(2**63), 2**63 - 1, 2**40, 63, None]
    df = create_summary_df(spark, [(number,) for number in numbers], "id bigint")
    assert collect_rows(profile_columns(df)) == [("id", 1, "long", 265, 1, 263, 0)]
