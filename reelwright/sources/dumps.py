r"""Parsing of text dumps: headerless, tab-separated files terminated by the end marker ``\.``.

Files can arrive late, duplicated, truncated or corrupt, so decoding never raises. Each data line
becomes either a typed row or a rejected line with a reason. Spark's CSV reader is unsuitable: it
neither distinguishes empty strings from nulls nor reports which field is invalid.
"""

import logging
import os
from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_size,
    coalesce,
    col,
    count,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    regexp_replace,
    replace,
    size,
    split,
    struct,
    url_decode,
    when,
)
from pyspark.sql.types import StructType

from reelwright import files
from reelwright.functions.dump_fields import NULL_MARKER, parse_field
from reelwright.operators.frames import create_summary_df
from reelwright.runtime import scratch_table
from reelwright.schema import DUMP_LAYOUTS, DUMP_LINES_SCHEMA
from reelwright.sources.warehouse import Location

_log = logging.getLogger(__name__)

END_MARKER = "\\."

LINE_KEY = ("file_name", "line_no")


def read_dump_files(
    spark: SparkSession,
    folder: Location,
    table_by_file: Mapping[str, str] | None = None,
) -> DataFrame:
    """Recursively read all files in a folder, compressed or not, as ``dump_lines``.

    ``table_by_file`` maps file names to tables. Other files are assumed to be named ``<table>.dat``
    or ``<table>_<number>.dat``, so lines from an unrelated file are rejected as ``unknown_table``.
    Files that yield no lines are logged in a warning. Large uncompressed files are read in parallel
    blocks, and line numbers are computed from per-block offsets. A file's modification time is
    used as its export time.
    """
    file_names = files.list_files(spark, os.fspath(folder))
    if len(set(file_names)) < len(file_names):
        raise ValueError(f"Several files below {folder} share a name")
    text_df = spark.read.text(os.fspath(folder), lineSep="\n", recursiveFileLookup=True)
    file_name = url_decode(replace(col("_metadata.file_name"), lit("+"), lit("%2B")))
    lines_df = scratch_table(
        text_df.select(
            file_name.alias("file_name"),
            col("_metadata.file_modification_time").alias("exported_at"),
            col("_metadata.file_block_start").alias("block"),
            monotonically_increasing_id().alias("serial"),
            regexp_replace("value", r"\r\z", "").alias("raw_line"),
        ),
        compression="zstd",
    )
    table_lookup_df = create_summary_df(
        spark, (table_by_file or {}).items(), "file_name string, listed string"
    )
    inferred_table = regexp_replace(
        "file_name", r"(_[0-9]+)?\.dat(\.(gz|bz2|zst))?\z", ""
    )
    running_line_count = F.sum("lines").over(
        Window.partitionBy("file_name").orderBy("block")
    )
    blocks_df = scratch_table(
        lines_df.groupBy("file_name", "block")
        .agg(count("*").alias("lines"), F.max("serial").alias("last"))
        .join(table_lookup_df, "file_name", "left")
        .select(
            "file_name",
            "block",
            coalesce("listed", inferred_table).alias("table_name"),
            (running_line_count - col("last")).alias("shift"),
        )
    )
    loaded_files = {
        name for (name,) in blocks_df.select("file_name").distinct().collect()
    }
    if skipped_files := sorted(set(file_names) - loaded_files):
        _log.warning(
            "Empty, or hidden from Spark by their names: %s", ", ".join(skipped_files)
        )
    joined_df = lines_df.join(blocks_df, ["file_name", "block"])
    return joined_df.withColumn("line_no", col("serial") + col("shift")).select(
        DUMP_LINES_SCHEMA.names
    )


def is_data_line() -> Column:
    return ~col("raw_line").isin("", END_MARKER)


def decode(
    lines_df: DataFrame,
    table: str | None = None,
    schema: StructType | None = None,
    *,
    may_repeat: bool = True,
) -> DataFrame:
    """Deduplicate and parse the data lines of one table, or of all tables, in a single pass.

    Adds one struct column per table schema, named after the table. Only invalid lines retain
    ``raw_line`` and get a ``reason``. Pass the result to ``get_valid_rows`` and
    ``get_rejected_lines``. Setting ``may_repeat`` to false skips deduplication and its shuffle.
    """
    schemas = DUMP_LAYOUTS
    if table is not None:
        schemas = {table: schema or DUMP_LAYOUTS[table]}
        lines_df = lines_df.filter(col("table_name") == table)

    parsed_structs = {}
    column_name_cases = []
    invalid_index_cases = []
    for name, table_schema in schemas.items():
        matches_table = col("table_name") == name
        parsed_structs[name] = when(matches_table, _parse_row(table_schema))
        column_name_cases.append(when(matches_table, lit(table_schema.names)))
        invalid_index_cases.append(
            when(matches_table, _first_invalid_field_index(name, table_schema))
        )

    column_names = coalesce(*column_name_cases)
    field_count_matches = size("_fields") == array_size(column_names)
    reason = (
        when(column_names.isNull(), "unknown_table")
        .when(~field_count_matches, "field_count")
        .when(get("_fields", "_faulty") == NULL_MARKER, "missing_value")
        .when(col("_faulty").isNotNull(), "bad_value")
    )
    data_lines_df = lines_df.filter(is_data_line())
    return (
        (data_lines_df.distinct() if may_repeat else data_lines_df)
        .withColumn("_fields", split("raw_line", "\t"))
        .withColumns(parsed_structs)
        # Explode a one-element array so Spark doesn't inline the parsing into downstream filters.
        .withColumn(
            "_faulty",
            explode(array(when(field_count_matches, coalesce(*invalid_index_cases)))),
        )
        .withColumns({"reason": reason, "column_name": get(column_names, "_faulty")})
        .withColumn("raw_line", when(col("reason").isNotNull(), col("raw_line")))
        .drop("_fields", "_faulty")
    )


def get_valid_rows(decoded_df: DataFrame, table: str) -> DataFrame:
    """Return a table's typed rows, preceded by ``file_name``, ``line_no`` and ``exported_at``."""
    valid_df = decoded_df.filter((col("table_name") == table) & col("reason").isNull())
    return valid_df.select(*LINE_KEY, "exported_at", f"{table}.*")


def get_typed_rows(decoded_df: DataFrame, table: str) -> DataFrame:
    """Return the result of ``get_valid_rows`` without the file metadata columns."""
    return get_valid_rows(decoded_df, table).drop(*LINE_KEY, "exported_at")


def get_rejected_lines(decoded_df: DataFrame) -> DataFrame:
    """Return rejected lines with the reason and, for field errors, the first invalid column."""
    rejected_df = decoded_df.filter(col("reason").isNotNull())
    return rejected_df.select(
        *LINE_KEY, "table_name", "reason", "column_name", "raw_line"
    )


def _parse_row(schema: StructType) -> Column:
    return struct(
        [
            parse_field(get("_fields", index), field.dataType).alias(field.name)
            for index, field in enumerate(schema)
        ]
    )


def _first_invalid_field_index(table: str, schema: StructType) -> Column:
    """Return the index of the first field that fails to parse or is null but not nullable."""
    parsed_row, invalid_indexes = col(table), []
    for index, field in enumerate(schema):
        is_invalid = parsed_row[field.name].isNull()
        if field.nullable:
            is_invalid &= get("_fields", index) != NULL_MARKER
        invalid_indexes.append(when(is_invalid, index))
    return coalesce(*invalid_indexes)
