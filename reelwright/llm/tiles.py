"""Splits groups that need all-pairs comparison into tiles of bounded size.

A group too large for one task is hash-partitioned into segments, and a tile is one segment or a
pair of segments. A task compares a tile in memory and emits only counts and spanning links, so a
group's pairs are never materialised as rows. Members that need not be compared with each other
share a ``lump`` value and get their own segments. No tile compares a lump with itself, so the cost
of a group of exact duplicates is linear in its size.

``members`` has the columns ``group``, ``id``, ``weight`` and ``lump`` (null for most rows).
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    ceil,
    col,
    collect_list,
    concat_ws,
    explode_outer,
    get,
    greatest,
    least,
    lit,
    pmod,
    sequence,
    size,
    struct,
    when,
    xxhash64,
)

from reelwright.operators.joins import lookup_join


def find_oversized_groups(members: DataFrame, capacity: int) -> DataFrame:
    """Return the groups whose total weight exceeds ``capacity``, with a segment count per lump."""
    part = struct("lump", ceil(col("weight") / capacity).alias("segments"))
    return (
        members.groupBy("group", "lump")
        .agg(F.sum("weight").alias("weight"))
        .groupBy("group")
        .agg(collect_list(part).alias("parts"), F.sum("weight").alias("weight"))
        .filter(col("weight") > capacity)
        .select("group", "parts")
    )


def assign_to_tiles(members: DataFrame, oversized_groups: DataFrame) -> DataFrame:
    """Replicate each member to every ``tile`` it belongs to, with its ``side`` in that tile.

    Any two members of a group are paired in exactly one tile, unless they share a lump. Members
    are paired when their sides sum to 0: a tile has either side 0 only, or sides -1 and 1.
    """
    is_unsplit = col("parts").isNull()
    own_part = get(
        F.filter("parts", lambda part: part["lump"].eqNullSafe(col("lump"))), 0
    )
    own_segment = _build_segment_key(
        col("lump"), pmod(xxhash64("id"), own_part["segments"])
    )
    parts_to_compare = F.filter(
        "parts", lambda part: ~(part["lump"] == col("lump")).eqNullSafe(True)
    )
    other_segment = _build_segment_key(col("part.lump"), col("number"))
    side = (
        when(col("own") < other_segment, -1)
        .when(col("own") > other_segment, 1)
        .otherwise(0)
    )
    tile = build_tile_key(
        concat_ws(" ", least("own", other_segment), greatest("own", other_segment))
    )
    return (
        lookup_join(members, oversized_groups, "group", "left")
        .filter(is_unsplit | (size(parts_to_compare) > 0))
        .select(
            *members.columns,
            when(~is_unsplit, own_segment).alias("own"),
            explode_outer(parts_to_compare).alias("part"),
        )
        .withColumn("number", explode_outer(sequence(lit(0), col("part.segments") - 1)))
        .select(*members.columns, tile, side.alias("side"))
    )


def build_tile_key(name: Column) -> Column:
    """Combine ``group`` and the tile name into a single struct key.

    If ``group`` were a separate key column, Spark could keep all of a group's tiles in one task.
    """
    return struct("group", name.alias("name")).alias("tile")


def _build_segment_key(lump: Column, segment_index: Column) -> Column:
    return concat_ws("/", lump, segment_index)
