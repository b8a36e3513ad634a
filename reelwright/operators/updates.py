"""Update, insert and upsert operations that return a new DataFrame without modifying the input."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit, max_by, struct, when
from pyspark.sql.types import StructType

from reelwright.operators.joins import split_by_key_bitmap, anti_join


def latest_per_key(
    df: DataFrame, key_cols: Sequence[str], version_cols: Sequence[str]
) -> DataFrame:
    """Return the latest row for each key, ordered by ``version_cols`` with nulls sorting lowest.

    This uses an aggregation, so each task shuffles only one version of a key.
    """
    value_cols = [column for column in df.columns if column not in key_cols]
    latest = max_by(struct(*value_cols), struct(*version_cols)).alias("_latest")
    return (
        df.groupBy(*key_cols)
        .agg(latest)
        .select(*key_cols, "_latest.*")
        .select(df.columns)
    )


def update_rows(
    table: DataFrame, values: Mapping[str, Column], where: Column | None = None
) -> DataFrame:
    """Set ``values`` in the rows matching ``where`` (default: all), preserving column types."""
    condition = lit(True) if where is None else where
    return table.withColumns(
        {
            name: when(condition, value.cast(table.schema[name].dataType)).otherwise(
                col(name)
            )
            for name, value in values.items()
        }
    )


def update_by_key(table: DataFrame, changes: DataFrame, key: str) -> DataFrame:
    """Update each row with the values, including nulls, of the matching row in ``changes``.

    ``changes`` must have one row per key. Columns missing from ``changes`` are left unchanged, and
    keys missing from ``table`` are not inserted.
    """
    update_cols = [column for column in changes.columns if column != key]
    joined = table.join(
        changes.select(key, struct(*update_cols).alias("_change")), key, "left"
    )
    values = {column: col("_change")[column] for column in update_cols}
    return update_rows(joined, values, col("_change").isNotNull()).select(table.columns)


def upsert(table: DataFrame, changes: DataFrame, key_cols: Sequence[str]) -> DataFrame:
    """Upsert ``changes``, which must have one row per key, into ``table``.

    Only the rows that may be replaced are shuffled.
    """
    candidates, unchanged = split_by_key_bitmap(table, changes, *key_cols)
    return unchanged.union(anti_join(candidates, changes, *key_cols)).unionByName(
        changes
    )


def apply_schema_defaults(
    df: DataFrame, schema: StructType, defaults: Mapping[str, object]
) -> DataFrame:
    """Conform new rows to ``schema``, keeping any extra columns at the end.

    Missing columns are filled with their default, or else null. A missing non-nullable column
    without a default raises ``ValueError``.
    """
    exprs = {name: lit(value) for name, value in defaults.items()}
    exprs |= {column: col(column) for column in df.columns}
    if missing := [
        field.name for field in schema if not (field.nullable or field.name in exprs)
    ]:
        raise ValueError(
            f"Required columns without a default are omitted: {', '.join(missing)}"
        )
    return df.select(
        *(exprs.get(f.name, lit(None)).cast(f.dataType).alias(f.name) for f in schema),
        *(column for column in df.columns if column not in schema.names),
    )
