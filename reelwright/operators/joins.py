"""Many-to-one joins where the join key may be heavily skewed.

Adaptive query execution (AQE) splits a skewed join partition and replicates the matching rows of
the other side to each split. This works out of the box for a join of two materialized tables. No
join here forces a table to be broadcast: Spark only broadcasts a side it has found to be small.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    bit_get,
    broadcast,
    col,
    count,
    expr,
    lit,
    pmod,
    shiftright,
    xxhash64,
    zeroifnull,
)

# Number of 64-bit words in the ``split_by_key_bitmap`` bitmap: 4 MB regardless of the key count.
_BITMAP_WORDS = 2**19


def lookup_join(
    rows: DataFrame, lookup: DataFrame, on: str | Sequence[str], how: str = "inner"
) -> DataFrame:
    """Join ``rows`` to a smaller lookup table that was just grouped or joined on the same key.

    Spark would otherwise run the join in the lookup table's stage, where it cannot split a skewed
    partition. Rebalancing the lookup table moves the join into its own stage.
    """
    return rows.join(
        lookup.hint("rebalance"), on if isinstance(on, str) else list(on), how
    )


def prefiltered_left_join(
    small_df: DataFrame, large_df: DataFrame, on: str
) -> DataFrame:
    """Left-join ``small_df`` to ``large_df``, which is not shuffled if ``small_df`` is broadcast.

    Spark cannot broadcast the preserved side of an outer join, so a semi join filters ``large_df``
    first.
    """
    return small_df.join(large_df.join(small_df, on, "left_semi"), on, "left")


def flag_matches(rows: DataFrame, keys: DataFrame, on: str, flag_col: str) -> DataFrame:
    """Add a boolean column indicating whether a row's key is in ``keys``, which must be unique."""
    joined = rows.join(keys.select(on, lit(True).alias(flag_col)), on, "left")
    return joined.select(*rows.columns, col(flag_col).isNotNull().alias(flag_col))


def anti_join(rows: DataFrame, keys: DataFrame, *on: str) -> DataFrame:
    """Return the rows whose key is not in ``keys``, preserving column order."""
    return rows.join(keys, list(on), "left_anti").select(rows.columns)


def split_by_key_bitmap(
    rows: DataFrame, keys: DataFrame, *on: str
) -> tuple[DataFrame, DataFrame]:
    """Split ``rows``, without shuffling them, into possible matches of ``keys`` and non-matches.

    Rows are probed against a bitmap of the key hashes, so the possible matches still need an exact
    join. The false positive rate is 3% at a million keys and about 25% at ten million.
    """
    if rows.select(*on).dtypes != keys.select(*on).dtypes:
        # Equal values of different types have different hashes.
        return rows, rows.limit(0)
    key_hash = xxhash64(*on)
    index_cols = {
        "_word": pmod(shiftright(key_hash, 6), lit(_BITMAP_WORDS)),
        "_bit": pmod(key_hash, lit(64)).cast("int"),
    }
    bits = expr("bit_or(shiftleft(1L, _bit))").alias("_bits")
    bitmap = keys.withColumns(index_cols).groupBy("_word").agg(bits)
    probed = rows.withColumns(index_cols).join(broadcast(bitmap), "_word", "left")
    is_set = bit_get(zeroifnull("_bits"), "_bit") == 1
    return probed.filter(is_set).drop(*index_cols, "_bits"), probed.filter(
        ~is_set
    ).drop(*index_cols, "_bits")


def filter_by_key_range(table: DataFrame, keys: DataFrame, on: str) -> DataFrame:
    """Filter ``table`` to the rows whose key is between the minimum and maximum of ``keys``.

    The predicate is pushed down to the scan, which skips most files when the keys belong to
    recently added rows.
    """
    return table.filter(col(on).between(*keys.agg(F.min(on), F.max(on)).first()))


def repeats(rows: DataFrame, key: str, first: str) -> DataFrame:
    """Return the rows that duplicate an earlier row in every column except ``key``.

    Column ``first`` holds the lowest key of the duplicate group. Each duplicate is paired with
    that row only, so a group never produces more rows than it contains.
    """
    dedup_cols = [column for column in rows.columns if column != key]
    groups = rows.groupBy(dedup_cols).agg(
        F.min(key).alias(first), count("*").alias("_rows")
    )
    duplicates = lookup_join(rows, groups.filter(col("_rows") > 1), dedup_cols)
    return duplicates.filter(col(key) != col(first)).select(key, first, *dedup_cols)
