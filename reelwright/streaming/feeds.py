"""Helpers for reading tables as file streams and processing all available data."""

import math
from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import DataStreamWriter

from reelwright import files
from reelwright.runtime import scratch_scope
from reelwright.sources.tables import ParquetFolder
from reelwright.sources.warehouse import Location, Warehouse

# Split a backlog into roughly this many micro-batches, so a failure loses only part of the work.
BACKLOG_BATCHES = 3
MAX_CHUNKS_PER_BATCH = 2_000
MAX_ROWS_PER_CHUNK = 200_000

# Without watermarks, state grows with every new key, so keep it on disk instead of on the heap.
_ROCKSDB_STATE_CONF = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
    "spark.sql.streaming.stateStore.rocksdb.trackTotalNumberOfRows": "false",
}


def read_feed(warehouse: Warehouse, source: Location, table: str) -> DataFrame:
    """Read ``<source>/<table>.parquet``, a single file or a growing directory, as a stream.

    Spark never splits a file across micro-batches, however large it is. Each new file is therefore
    first staged in the warehouse, exactly once, as chunks with a bounded row count.
    """
    spark = warehouse.spark
    chunks_path = f"{warehouse.root}/_feeds/{table}"
    tables = ParquetFolder(spark, source)
    schema = tables[table].schema
    _check_file_not_rewritten(warehouse, tables.path(table), table)
    rows_per_chunk = min(
        math.ceil(tables[table].count() / BACKLOG_BATCHES), MAX_ROWS_PER_CHUNK
    )
    # By default, Spark ignores files that are more than a week older than the newest file.
    source_reader = spark.readStream.schema(schema).option("maxFileAge", "36500d")
    # Use a glob pattern so the path can be either a single file or a directory.
    source_df = source_reader.parquet(tables.path(f"{{{table}}}"))
    chunk_writer = source_df.writeStream.options(
        path=chunks_path, maxRecordsPerFile=rows_per_chunk
    )
    _run_streaming_query(
        chunk_writer.format("parquet"), spark, f"{chunks_path}_progress"
    )

    target_chunks_per_batch = math.ceil(
        files.count_files(spark, chunks_path) / BACKLOG_BATCHES
    )
    chunks_per_batch = min(max(target_chunks_per_batch, 1), MAX_CHUNKS_PER_BATCH)
    chunk_reader = spark.readStream.schema(schema).option(
        "maxFilesPerTrigger", chunks_per_batch
    )
    return chunk_reader.parquet(chunks_path)


def process_available_batches(
    stream_df: DataFrame,
    warehouse: Warehouse,
    name: str,
    process_batch: Callable[[DataFrame, int], None],
) -> None:
    """Call ``process_batch`` on each micro-batch's new or updated rows until no files remain.

    The checkpoint is stored under ``name`` in the warehouse. After a restart, the last batch may
    be replayed with the same batch ID. A batch's scratch tables are dropped once it is processed.
    """
    writer = stream_df.writeStream.outputMode("update").foreachBatch(
        scratch_scope()(process_batch)
    )
    _run_streaming_query(writer, warehouse.spark, f"{warehouse.root}/_streams/{name}")


def _run_streaming_query(
    writer: DataStreamWriter, spark: SparkSession, checkpoint_path: str
) -> None:
    with _temporary_conf_defaults(spark, _ROCKSDB_STATE_CONF):
        query = writer.trigger(availableNow=True).start(
            checkpointLocation=checkpoint_path
        )
    try:
        query.awaitTermination()
    finally:
        query.stop()


def _check_file_not_rewritten(warehouse: Warehouse, path: str, table: str) -> None:
    """Raise if a single-file feed has been modified since it was first read.

    A stream reads each file only once, so it would silently skip the new content.
    """
    spark = warehouse.spark
    if files.is_directory(spark, path):
        return
    feeds = Warehouse(spark, f"{warehouse.root}/_feeds")
    modified_at = files.get_modification_time(spark, path)
    if table not in feeds.current.progress:
        feeds.publish(progress={table: modified_at})
    if feeds.current.progress[table] != modified_at:
        raise ValueError(f"{path} was rewritten; a growing feed must be a directory")


@contextmanager
def _temporary_conf_defaults(
    spark: SparkSession, settings: dict[str, str]
) -> Iterator[None]:
    """Temporarily apply any ``settings`` that are not already set on the session.

    A streaming query copies the session config on start, so they can be unset right afterwards.
    """
    unset_keys = [key for key in settings if spark.conf.get(key, None) is None]
    for key in unset_keys:
        spark.conf.set(key, settings[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)
