"""Top-k ranking by a measure. Ties are broken by lowest key, so results are deterministic."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql.functions import asc, col, desc, row_number


def desc_with_tiebreaker(measure: str, key: str) -> list[Column]:
    return [desc(measure), asc(key)]


def top_k(rows: DataFrame, measure: str, key: str, k: int) -> DataFrame:
    """Return the top ``k`` rows by ``measure``. Each task emits only its local top ``k``."""
    return rows.orderBy(desc_with_tiebreaker(measure, key)).limit(k)


def top_k_per_group(
    rows: DataFrame, group_col: str, measure: str, key: str, k: int
) -> DataFrame:
    """Return the top ``k`` rows by ``measure`` in each group, with their 1-based ``position``.

    Spark also applies the limit before the shuffle, so a hot group receives ``k`` rows per task.
    """
    window = Window.partitionBy(group_col).orderBy(desc_with_tiebreaker(measure, key))
    return rows.withColumn("position", row_number().over(window)).filter(
        col("position") <= k
    )
