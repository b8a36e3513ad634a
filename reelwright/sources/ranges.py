"""Range partitioning of warehouse tables by an integer key, for cheap lookups of a few keys.

Ids have gaps, so range boundaries are taken from quantiles. A table's folder has one partition
directory per range, plus a small file that stores the boundaries.
"""

import json
import math

from pyspark.ml.feature import Bucketizer
from pyspark.sql import DataFrame
from pyspark.sql.functions import col, lit

from reelwright import files
from reelwright.sources.formats import read_folders
from reelwright.sources.warehouse import Snapshot, StoredTable, Warehouse

ROWS_PER_RANGE = 4_000_000

_BOUNDARIES_FILE = "_cuts.json"
_RANGE_COLUMN = "key_range"


def write_range_partitioned(
    warehouse: Warehouse, name: str, rows: DataFrame, key: str
) -> StoredTable:
    """Like ``Warehouse.write``, but partitioned so ``read_matching_ranges`` can skip most files."""
    num_ranges = math.ceil(rows.count() / ROWS_PER_RANGE)
    boundaries = []
    if num_ranges > 1:
        probabilities = [i / num_ranges for i in range(1, num_ranges)]
        boundaries = sorted(
            set(rows.approxQuantile(key, probabilities, 0.1 / num_ranges))
        )
    partitioned_df = _with_range_partition(rows, key, boundaries).hint(
        "rebalance", _RANGE_COLUMN
    )
    stored_table = warehouse.write(name, partitioned_df, partition_by=[_RANGE_COLUMN])
    for folder in warehouse.current.paths(stored_table):
        files.create_atomically(
            warehouse.spark, f"{folder}/{_BOUNDARIES_FILE}", json.dumps(boundaries)
        )
    return stored_table


def read_matching_ranges(
    snapshot: Snapshot, name: str, keys: DataFrame, key: str
) -> DataFrame:
    """Read the partitions that may contain ``keys``. Folders without ranges are read in full."""
    spark = snapshot.spark
    table = snapshot.stored[name]
    paths_to_read = []
    for folder in snapshot.paths(table):
        boundaries_path = f"{folder}/{_BOUNDARIES_FILE}"
        boundaries = files.exists(spark, boundaries_path) and json.loads(
            files.read_text(spark, boundaries_path)
        )
        if not boundaries:
            paths_to_read.append(folder)
            continue
        # Collects at most one row per range, regardless of the number of keys.
        matching_ranges = (
            _with_range_partition(keys, key, boundaries)
            .select(_RANGE_COLUMN)
            .distinct()
            .collect()
        )
        partition_paths = (
            f"{folder}/{_RANGE_COLUMN}={range_id}" for (range_id,) in matching_ranges
        )
        paths_to_read += [path for path in partition_paths if files.exists(spark, path)]
    return read_folders(spark, paths_to_read, table.schema, table.file_format)


def _with_range_partition(
    rows: DataFrame, key: str, boundaries: list[float]
) -> DataFrame:
    """Add the range partition column. Keys are compared as doubles on both write and lookup."""
    if not boundaries:
        return rows.withColumn(_RANGE_COLUMN, lit(0))
    bucketizer = Bucketizer(
        splits=[-math.inf, *boundaries, math.inf], inputCol=key, outputCol=_RANGE_COLUMN
    )
    return bucketizer.transform(rows).withColumn(
        _RANGE_COLUMN, col(_RANGE_COLUMN).cast("int")
    )
