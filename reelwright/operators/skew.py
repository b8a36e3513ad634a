"""Hot key detection and salted joins for skewed data."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    count,
    explode,
    lit,
    map_from_arrays,
    pmod,
    sequence,
)

from reelwright.runtime import get_shuffle_partitions

# Salt buckets per partition's worth of a hot key's rows. Small buckets spread more evenly.
_SALTS_PER_PARTITION = 8


def find_hot_keys(df: DataFrame, key: str) -> dict:
    """Map each key that would fill more than one shuffle partition to the number it would fill.

    There are always fewer hot keys than partitions.
    """
    key_counts = df.groupBy(key).agg(count("*").alias("_rows"))
    rows_per_partition = key_counts.agg(
        F.sum("_rows") / get_shuffle_partitions(df.sparkSession)
    ).scalar()
    skew_ratios = key_counts.select(
        key, (col("_rows") / rows_per_partition).alias("_fills")
    )
    return dict(skew_ratios.filter(col("_fills") > 1).dropna().collect())


def salted_join(
    df: DataFrame,
    lookup: DataFrame,
    on: str,
    how: str = "inner",
    hot_keys: dict | None = None,
) -> DataFrame:
    """Inner- or left-join ``df`` to a lookup table with few rows per key, salting the hot keys.

    This costs an extra scan of the key column unless ``hot_keys`` from ``find_hot_keys`` is given.
    Unlike adaptive query execution, it does not depend on the cluster configuration.
    """
    hot_keys = find_hot_keys(df, on) if hot_keys is None else hot_keys
    if not hot_keys:
        return df.join(lookup, on, how)
    salt_counts = [
        round(skew_ratio * _SALTS_PER_PARTITION) for skew_ratio in hot_keys.values()
    ]
    keys = array(*(lit(key).cast(df.schema[on].dataType) for key in hot_keys))
    num_salts = coalesce(map_from_arrays(keys, lit(salt_counts))[col(on)], lit(1))
    salted = df.withColumn("_salt", pmod(F.hash(*df.columns), num_salts))
    replicated = lookup.withColumn("_salt", explode(sequence(lit(0), num_salts - 1)))
    return salted.join(replicated, [on, "_salt"], how).drop("_salt")
