"""Type and null conversions required by document stores, applied to every column of a type."""

from collections.abc import Callable, Mapping
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import coalesce, col, when
from pyspark.sql.types import (
    DataType,
    DateType,
    StructType,
    TimestampNTZType,
    TimestampType,
)

from reelwright.functions.dates import utc_wall_time, timestamp_ntz_literal

_PLACEHOLDER_METADATA_KEY = "null_stored_as"


def dates_to_timestamps(df: DataFrame) -> DataFrame:
    """Cast every date column to a timestamp at midnight."""
    return _convert_columns_of_type(
        df, DateType(), lambda column: column.cast("timestamp_ntz")
    )


def strip_time_zones(df: DataFrame) -> DataFrame:
    """Convert every time-zone-aware timestamp column to UTC wall-clock time."""
    return _convert_columns_of_type(df, TimestampType(), utc_wall_time)


def fill_missing_timestamps(df: DataFrame, placeholder: datetime) -> DataFrame:
    """Replace null timestamps with ``placeholder`` and record it in the column metadata."""
    timestamp_cols = [
        field.name for field in df.schema if field.dataType == TimestampNTZType()
    ]
    return fill_null_placeholders(df, dict.fromkeys(timestamp_cols, placeholder))


def get_null_placeholders(schema: StructType) -> dict[str, datetime]:
    """Return the placeholder timestamp that represents null for each column that has one."""
    fields = [field for field in schema if _PLACEHOLDER_METADATA_KEY in field.metadata]
    return {
        field.name: datetime.fromisoformat(field.metadata[_PLACEHOLDER_METADATA_KEY])
        for field in fields
    }


def fill_null_placeholders(
    df: DataFrame, placeholders: Mapping[str, datetime]
) -> DataFrame:
    """Replace nulls with each column's placeholder and record it in the column metadata.

    Columns that are missing from ``df`` are ignored.
    """
    for name in placeholders.keys() & df.columns:
        filled = df.withColumn(
            name, coalesce(f"`{name}`", timestamp_ntz_literal(placeholders[name]))
        )
        df = filled.withMetadata(
            name, {_PLACEHOLDER_METADATA_KEY: placeholders[name].isoformat()}
        )
    return df


def restore_nulls(df: DataFrame) -> DataFrame:
    """Convert the placeholders recorded in the column metadata back to nulls."""
    for name, placeholder in get_null_placeholders(df.schema).items():
        value = col(f"`{name}`")
        df = df.withColumn(
            name, when(value != timestamp_ntz_literal(placeholder), value)
        )
    return df


def _convert_columns_of_type(
    df: DataFrame, data_type: DataType, convert: Callable[[Column], Column]
) -> DataFrame:
    matching_cols = [field.name for field in df.schema if field.dataType == data_type]
    return df.withColumns({name: convert(col(f"`{name}`")) for name in matching_cols})
