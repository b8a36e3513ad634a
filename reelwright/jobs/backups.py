"""Back up and restore a database as a directory of numbered text dump files and a load script."""

import heapq
import itertools
import logging
import math
from collections import defaultdict
from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    coalesce,
    col,
    concat,
    concat_ws,
    explode,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    spark_partition_id,
    when,
)
from pyspark.sql.types import StringType, StructField, StructType

from reelwright import files
from reelwright.functions.dump_fields import format_field
from reelwright.jobs.reporting import get_report_warehouse
from reelwright.jobs.restore import QUARANTINE
from reelwright.operators.frames import create_summary_df, union_all
from reelwright.operators.updates import apply_schema_defaults
from reelwright.runtime import run_concurrently, scratch_scope
from reelwright.schema import PRIMARY_KEYS, TABLES
from reelwright.sources import dumps
from reelwright.sources.load_scripts import (
    LOAD_SCRIPT,
    CopyStatement,
    parse_load_script,
)
from reelwright.sources.tables import Source, profile_tables, open_tables
from reelwright.sources.warehouse import Location, StoredTable, Warehouse

_logger = logging.getLogger(__name__)

ROWS_PER_FILE = 2_000_000


class DuplicateKeyError(ValueError):
    """Raised when the dump files contain duplicate primary keys for a table."""


def dump_database(
    spark: SparkSession,
    source: Source,
    folder: Location,
    *,
    compressed: Sequence[str] = (),
    rows_per_file: int = ROWS_PER_FILE,
) -> DataFrame:
    """Export every table to a new directory as numbered dump files and return the file manifest.

    Tables listed in ``compressed`` are gzipped. The load script is written last, so an interrupted
    dump cannot be mistaken for a complete one.
    """
    if files.list_names(spark, str(folder)):
        raise FileExistsError(f"{folder} is not empty")
    db = open_tables(spark, source)
    staging_dir = files.TemporaryDirectory(spark, str(folder))

    def write_table(table: str) -> list[str]:
        path = f"{staging_dir.path}/{table}"
        compression = "gzip" if table in compressed else "none"
        _assign_lines_to_files(db[table], rows_per_file).write.partitionBy("file").text(
            path, compression
        )
        return files.glob_paths(spark, f"{path}/file=*/part-*")

    statements = []
    file_numbers = itertools.count(1001)
    for table, paths in run_concurrently(spark, write_table, db).items():
        for path in paths:
            name = f"{next(file_numbers)}.dat" + ".gz" * (table in compressed)
            files.rename(spark, path, f"{folder}/{name}")
            statements.append(CopyStatement(table, tuple(db[table].columns), name))
    staging_dir.remove()
    files.create_atomically(
        spark, f"{folder}/{LOAD_SCRIPT}", "".join(f"{stmt}\n" for stmt in statements)
    )
    manifest = [(stmt.table, stmt.file_name) for stmt in statements]
    return create_summary_df(spark, manifest, "table_name string, file_name string")


@scratch_scope()
def restore_database_from_files(
    spark: SparkSession,
    source: Location,
    target: Location | None = None,
    *,
    script: str = LOAD_SCRIPT,
    schemas: Mapping[str, str] | None = None,
) -> DataFrame:
    """Restore the tables listed in the load ``script`` in ``source`` and profile their columns.

    Column types come from the rental schema, or from the table's DDL in ``schemas``; undeclared
    columns are loaded as strings. Malformed lines are written to the ``quarantine`` report. Files
    that are ``unlisted``, ``missing`` or ``broken off`` (truncated) are logged and flagged in the
    ``dump_files`` report. Existing tables with the same names are replaced atomically, and only if
    there are no duplicate primary keys.
    """
    warehouse = Warehouse(spark, target)
    table_schemas = {
        **TABLES,
        **{name: StructType.fromDDL(ddl) for name, ddl in (schemas or {}).items()},
    }
    statements = parse_load_script(files.read_text(spark, f"{source}/{script}"))
    if not statements:
        raise ValueError(f"{script} loads no file")
    lines_df = dumps.read_dump_files(
        spark, source, {stmt.file_name: stmt.table for stmt in statements}
    )
    files_by_layout = defaultdict(list)
    for stmt in statements:
        files_by_layout[stmt.table, stmt.columns].append(stmt.file_name)

    line_counts = {}

    def decode_layout(layout: tuple[str, tuple[str, ...]]) -> DataFrame:
        table, columns = layout
        known_fields = {field.name: field for field in table_schemas.get(table, [])}
        fields = [
            known_fields.get(column, StructField(column, StringType()))
            for column in columns
        ]
        layout_lines_df = lines_df.filter(
            col("file_name").isin(files_by_layout[layout])
        )
        line_counts[layout] = layout_lines_df.filter(dumps.is_data_line()).count()
        return dumps.decode(
            layout_lines_df, table, StructType(fields), may_repeat=False
        )

    def write_table(table: str) -> StoredTable:
        layout_dfs = [
            apply_schema_defaults(
                dumps.get_typed_rows(df, table),
                table_schemas.get(table, StructType()),
                {},
            )
            for (name, _), df in decoded.items()
            if name == table
        ]
        stored_table = warehouse.write(table, union_all(layout_dfs))
        _validate_unique_keys(table, warehouse.current.read(stored_table))
        return stored_table

    def get_quarantined_lines(layout: tuple[str, tuple[str, ...]]) -> DataFrame:
        """Return rejected lines, decoding again only if the table has fewer rows than lines."""
        table = layout[0]
        rejected_df = dumps.get_rejected_lines(decoded[layout])
        expected_count = sum(
            count for (name, _), count in line_counts.items() if name == table
        )
        return (
            rejected_df
            if written[table].rows < expected_count
            else rejected_df.limit(0)
        )

    decoded = run_concurrently(spark, decode_layout, files_by_layout)
    written = run_concurrently(
        spark, write_table, sorted({stmt.table for stmt in statements})
    )
    existing_files = [
        name for name in files.list_files(spark, str(source)) if name != script
    ]
    reports = {
        QUARANTINE: union_all(map(get_quarantined_lines, decoded)),
        "dump_files": _get_file_states(lines_df, statements, existing_files),
    }
    if (
        rejected_count := get_report_warehouse(warehouse)
        .publish(reports)
        .stored[QUARANTINE]
        .rows
    ):
        _logger.warning("%d damaged lines were set aside", rejected_count)
    return profile_tables(warehouse.commit(written), written).drop("position", "type")


def _assign_lines_to_files(df: DataFrame, rows_per_file: int) -> DataFrame:
    """Return ``file, line`` rows, with each file's lines contiguous and followed by the trailer.

    Each task distributes its rows round-robin over its own files, so the lines are not shuffled.
    """
    trailer = lit([dumps.END_MARKER, "", ""])
    num_files = math.ceil(df.count() / rows_per_file)
    if not num_files:
        single_file_df = df.sparkSession.range(1, numPartitions=1)
        return single_file_df.select(
            col("id").alias("file"), explode(trailer).alias("line")
        )

    fields = (
        format_field(df[index], field.dataType) for index, field in enumerate(df.schema)
    )
    lines_df = df.select(concat_ws("\t", *fields).alias("line")).coalesce(num_files)
    lines_df = lines_df.withColumn("task", spark_partition_id())
    files_per_task = _allocate_files_to_tasks(
        dict(lines_df.groupBy("task").count().collect()), num_files
    )
    task_file_count = coalesce(get(lit(files_per_task), "task"), lit(1))
    # The lower 33 bits of the id are the row number within the partition.
    numbered_df = lines_df.withColumn("number", monotonically_increasing_id() % 2**33)
    # Attach the trailer to each file's first line; the sort then moves it after all data lines.
    line_with_trailer = when(
        col("number") < task_file_count, concat(array("line"), trailer)
    )
    exploded_df = numbered_df.select(
        concat_ws("-", "task", col("number") % task_file_count).alias("file"),
        posexplode(line_with_trailer.otherwise(array("line"))).alias("order", "line"),
    )
    return exploded_df.sortWithinPartitions("file", "order").drop("order")


def _allocate_files_to_tasks(
    row_counts: Mapping[int, int], num_files: int
) -> list[int]:
    """Allocate one file per task, then each remaining file to the task with most rows per file."""
    files_per_task = [1] * (max(row_counts) + 1)
    heap = sorted((-row_count, task) for task, row_count in row_counts.items())
    for _ in range(num_files - len(row_counts)):
        task = heap[0][1]
        files_per_task[task] += 1
        heapq.heapreplace(heap, (-row_counts[task] / files_per_task[task], task))
    return files_per_task


def _validate_unique_keys(table: str, df: DataFrame) -> None:
    primary_key = PRIMARY_KEYS.get(table)
    if primary_key and (
        duplicate := df.groupBy(*primary_key).count().filter("count > 1").first()
    ):
        raise DuplicateKeyError(f"A key of {table} repeats: {duplicate.asDict()}")


def _get_file_states(
    lines_df: DataFrame, statements: list[CopyStatement], existing_files: list[str]
) -> DataFrame:
    """Return ``file_name, table_name, state`` for every file in the load script or directory."""
    complete_df = (
        lines_df.filter(col("raw_line") == dumps.END_MARKER)
        .select("file_name")
        .distinct()
    )
    table_by_file = {stmt.file_name: stmt.table for stmt in statements}
    states = {
        **dict.fromkeys(table_by_file, "missing"),
        **dict.fromkeys(existing_files, "broken off"),
        **{name: "whole" for (name,) in complete_df.collect()},
        **{name: "unlisted" for name in existing_files if name not in table_by_file},
    }
    for name, state in states.items():
        if state != "whole":
            _logger.warning("The dump file %s is %s", name, state)
    rows = [(name, table_by_file.get(name), state) for name, state in states.items()]
    return create_summary_df(
        lines_df.sparkSession, rows, "file_name string, table_name string, state string"
    )
