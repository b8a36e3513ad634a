"""Table profiling, fingerprinting and change detection between two versions of a table."""

import itertools
import operator
from collections.abc import Sequence
from decimal import Decimal
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_join,
    array_size,
    bit_count,
    col,
    count,
    count_if,
    expr,
    inline,
    isnull,
    length,
    lit,
    sha2,
    shiftright,
    struct,
    to_json,
    transform,
    unhex,
    when,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import ArrayType, DataType, IntegralType, StringType, StructField

from reelwright.operators.frames import create_summary_df

_LENGTH_FUNCTIONS = {"string": length, "binary": length, "array": array_size}


def count_changes(
    before: DataFrame, after: DataFrame, key_cols: Sequence[str]
) -> DataFrame:
    """Return a single row counting the rows of ``before`` that ``after`` removes or changes.

    Rows are joined on ``key_cols`` and compared on the columns of ``before``; nulls compare equal.
    Each row's string columns are shuffled and compared as a single SHA-256 digest.
    """
    string_cols = [
        field.name for field in before.schema if field.dataType == StringType()
    ]
    string_cols = [name for name in string_cols if (name, "string") in after.dtypes]
    values = [col(name) for name in before.columns if name not in string_cols]
    if string_cols:
        digests = array_join(
            array(*(sha2(name, 256) for name in string_cols)), ",", "null"
        )
        values.append(unhex(sha2(digests, 256)).alias("_texts"))
    row_struct = struct(*values)
    joined = before.select(*key_cols, row_struct.alias("_before")).join(
        after.select(*key_cols, row_struct.alias("_after")), list(key_cols), "left"
    )
    return joined.agg(
        count_if(col("_after").isNull()).alias("rows_removed"),
        count_if(col("_before") != col("_after")).alias("rows_changed"),
    )


def profile_columns(df: DataFrame) -> DataFrame:
    """Return one row per column with its name, 1-based ``position``, ``type`` and exact counts.

    ``total_length`` sums string characters, binary bytes or array elements.
    Values are unpivoted into one slot column per data type, so the width of the shuffled rows does
    not depend on the column count. Up to 64 consecutive integers share a row as a 64-bit bitmap.
    """
    values, bit_positions = zip(
        *(
            _bitmap_bucket_and_position(df[i], field.dataType)
            for i, field in enumerate(df.schema)
        )
    )
    types = [field.dataType for field in df.select(*values).schema]
    slots = {
        f"slot_{index}": dtype
        for index, dtype in enumerate(types)
        if dtype not in types[:index]
    }

    def build_unpivot_struct(index: int, field: StructField) -> Column:
        length_fn = _LENGTH_FUNCTIONS.get(field.dataType.typeName())
        return struct(
            lit(index + 1).alias("position"),
            *(
                (values[index] if dtype == types[index] else lit(None)).alias(slot)
                for slot, dtype in slots.items()
            ),
            bit_positions[index].alias("bit"),
            (length_fn(df[index]) if length_fn else lit(0)).alias("length"),
        )

    is_null = reduce(operator.and_, map(isnull, slots))
    stats = (
        df.select(
            inline(
                array(*itertools.starmap(build_unpivot_struct, enumerate(df.schema)))
            )
        )
        .groupBy("position", *slots)
        .agg(
            count("*").alias("uses"),
            expr("bit_or(shiftleft(1L, bit))").alias("bits"),
            F.sum("length").alias("length"),
        )
        .groupBy("position")
        .agg(
            F.sum("uses").alias("row_count"),
            F.sum(when(is_null, col("uses"))).alias("null_count"),
            F.sum(when(~is_null, bit_count("bits"))).alias("distinct_values"),
            F.sum("length").alias("total_length"),
        )
    )
    schema_df = create_summary_df(
        df.sparkSession,
        [
            (field.name, i, field.dataType.typeName())
            for i, field in enumerate(df.schema, start=1)
        ],
        "column_name string, position int, type string",
    )
    counts = [zeroifnull(name).alias(name) for name in stats.columns[1:]]
    return schema_df.join(stats, "position", "left").select(*schema_df.columns, *counts)


def compute_fingerprint(df: DataFrame) -> tuple[int, Decimal]:
    """Return the row count and an order-independent checksum, without shuffling the rows.

    Spark's hash ignores nulls, so null positions, including those inside arrays, are hashed too.
    """
    values = [df[index] for index in range(len(df.columns))]
    array_cols = [f.name for f in df.schema if isinstance(f.dataType, ArrayType)]
    null_flags = [value.isNull() for value in values] + [
        transform(name, isnull) for name in array_cols
    ]
    checksum = F.sum(xxhash64(*values, *null_flags).cast("decimal(28,0)"))
    return tuple(df.agg(count("*"), zeroifnull(checksum)).first())


def _bitmap_bucket_and_position(
    value: Column, dtype: DataType
) -> tuple[Column, Column]:
    """Return a grouping key and a bit position (0-63) that together uniquely identify a value."""
    if isinstance(dtype, IntegralType):
        return shiftright(value.cast("long"), 6), value.bitwiseAND(63).cast("int")
    return to_json(value) if "map<" in dtype.simpleString() else value, lit(0)
