"""Column helpers that are safe for arbitrary user-supplied column names."""

import string
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, struct, translate


def ascii_lower(text: Column) -> Column:
    """Lowercase ASCII letters only."""
    return translate(text, string.ascii_uppercase, string.ascii_lowercase)


def column(name: str) -> Column:
    """Reference a column by its literal name, escaping any dots or backticks."""
    return col("`" + name.replace("`", "``") + "`")


def columns_except(df: DataFrame, names: Iterable[str]) -> list[str]:
    """Return the columns of ``df`` not in ``names``, ignoring case as Spark does."""
    excluded = {name.lower() for name in names}
    return [name for name in df.columns if name.lower() not in excluded]


def exclude_ids(df: DataFrame, ids: DataFrame, id_column: str) -> DataFrame:
    """Return the rows whose id is not in ``ids``, using a null-safe anti join."""
    wrapped = df.select(struct("*").alias("row"), column(id_column).alias("id"))
    excluded_ids = ids.select(column(id_column).alias("unwanted"))
    filtered = wrapped.join(
        excluded_ids, col("id").eqNullSafe(col("unwanted")), "left_anti"
    )
    return filtered.select("row.*")
