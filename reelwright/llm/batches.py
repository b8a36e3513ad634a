"""Helpers for adding columns by running vectorised Python over size-bounded chunks of text."""

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import array, arrow_udf, inline, make_valid_utf8
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from reelwright.llm.columns import column, columns_except

CHUNK_BYTES = 1 << 20

# Minimum size counted for each text, which also caps the number of rows per chunk.
_MIN_ROW_BYTES = 1 << 11


def iter_chunks(texts: pa.Array) -> Iterator[pa.Array]:
    """Yield consecutive slices of about ``CHUNK_BYTES`` without splitting any text."""
    sizes = np.maximum(pc.binary_length(texts).fill_null(0).to_numpy(), _MIN_ROW_BYTES)
    chunk_ids = (np.cumsum(sizes, dtype=np.int64) - sizes) // CHUNK_BYTES
    boundaries = np.flatnonzero(np.diff(chunk_ids, prepend=-1, append=-1))
    for start, end in zip(boundaries, boundaries[1:]):
        yield texts[start:end]


def with_arrow_columns(
    df: DataFrame, text: Column, compute: Callable[[pa.Array], dict], schema_ddl: str
) -> DataFrame:
    """Add the columns in ``schema_ddl``, which ``compute`` returns by name for each text chunk.

    Only the text is serialised to Python. Columns of ``df`` with the same names are replaced.
    """
    schema = StructType.fromDDL(schema_ddl)
    arrow_schema = to_arrow_schema(schema)

    @arrow_udf(schema)
    def compute_udf(texts: pa.Array) -> pa.Array:
        batches = [
            pa.record_batch(compute(chunk), arrow_schema)
            for chunk in iter_chunks(texts)
        ]
        return pa.concat_batches(batches).to_struct_array()

    # Wrap the UDF in a generator so it is evaluated once, even if the caller filters on its result.
    new_columns = inline(array(compute_udf(make_valid_utf8(text.cast("string")))))
    return df.select(*map(column, columns_except(df, schema.names)), new_columns)


def to_list_array(
    values: np.ndarray | pa.Array, row_indices: np.ndarray, num_rows: int
) -> pa.ListArray:
    """Group ``values`` into ``num_rows`` lists by ``row_indices``, which must be ascending."""
    offsets = np.searchsorted(row_indices, np.arange(num_rows + 1)).astype(np.int32)
    return pa.ListArray.from_arrays(offsets, values)


def binary_to_matrix(rows: pa.ChunkedArray, dtype: type) -> np.ndarray:
    """Decode equal-length binary values into a matrix with one row per value."""
    return np.frombuffer(b"".join(rows.to_numpy()), dtype).reshape(len(rows), -1)


def concat_ranges(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Concatenate ``range(start, start + length)`` for each start and length."""
    return np.arange(lengths.sum()) + np.repeat(
        starts - (np.cumsum(lengths) - lengths), lengths
    )
