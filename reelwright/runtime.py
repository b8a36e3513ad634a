"""Runtime utilities for jobs: shared scratch storage and concurrent Spark actions."""

import tempfile
from collections.abc import Callable, Iterable, Iterator, Sequence
from concurrent.futures import ThreadPoolExecutor
from contextlib import contextmanager
from contextvars import ContextVar, copy_context
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql.functions import count, count_if

from reelwright import files

_Key = TypeVar("_Key")
_Result = TypeVar("_Result")

MAX_CONCURRENT_ACTIONS = 20

_scratch_scope: ContextVar["Scratch | None"] = ContextVar("scratch_scope", default=None)


def get_shared_folder(spark: SparkSession) -> str:
    """This application's folder under ``spark.checkpoint.dir``, which every executor can reach.

    Only a local session may leave the setting out; it then gets a temporary folder.
    """
    sc = spark.sparkContext
    if sc.getCheckpointDir() is None:
        configured_dir = spark.conf.get("spark.checkpoint.dir", None)
        if not configured_dir and not sc.master.startswith("local"):
            raise RuntimeError(
                "Set spark.checkpoint.dir to a folder that all executors share"
            )
        sc.setCheckpointDir(configured_dir or tempfile.mkdtemp(prefix="reelwright-"))
    return sc.getCheckpointDir()


def create_scratch_folder(spark: SparkSession) -> str:
    """Create a temporary folder in shared storage that is deleted when the application exits."""
    return files.TemporaryDirectory(spark, get_shared_folder(spark)).path


def get_shuffle_partitions(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def scratch_table(
    rows: DataFrame, partition_by: Sequence[str] = (), compression: str | None = None
) -> DataFrame:
    """Materialise ``rows`` in shared storage, so that the result survives executor loss.

    The table is deleted when the innermost ``scratch_scope`` exits, or at application exit if there
    is none. Using Parquet rather than a checkpoint gives Spark accurate size statistics and column
    pruning. ``compression`` overrides the session's Parquet codec.
    """
    return (_scratch_scope.get() or Scratch()).table(rows, partition_by, compression)


@contextmanager
def scratch_scope() -> Iterator[None]:
    """On exit, delete every ``scratch_table`` created in this block or decorated job."""
    with Scratch() as scratch:
        token = _scratch_scope.set(scratch)
        try:
            yield
        finally:
            _scratch_scope.reset(token)


class Scratch:
    """Manages intermediate tables, deleting each on ``release`` or when the ``with`` block exits.

    DataFrames used after the block must not depend on a table unless it was passed to ``keep``.
    """

    def __init__(self) -> None:
        self._folders: dict[DataFrame, files.TemporaryDirectory] = {}

    def table(
        self,
        rows: DataFrame,
        partition_by: Sequence[str] = (),
        compression: str | None = None,
    ) -> DataFrame:
        """Materialise ``rows`` like ``scratch_table``, with this instance owning the table."""
        spark = rows.sparkSession
        folder = files.TemporaryDirectory(spark, get_shared_folder(spark))
        rows.write.partitionBy(*partition_by).parquet(
            f"{folder.path}/rows", compression=compression
        )
        materialized_df = spark.read.schema(rows.schema).parquet(f"{folder.path}/rows")
        self._folders[materialized_df] = folder
        return materialized_df

    def release(self, table: DataFrame) -> None:
        """Delete ``table`` immediately if this instance owns it."""
        if table in self._folders:
            self._folders.pop(table).remove()

    def keep(self, table: DataFrame) -> DataFrame:
        """Transfer ownership of ``table`` so that it has the lifetime of a ``scratch_table``."""
        (_scratch_scope.get() or Scratch())._folders[table] = self._folders.pop(table)
        return table

    def __enter__(self) -> "Scratch":
        return self

    def __exit__(self, *_exc_info: object) -> None:
        for table in list(self._folders):
            self.release(table)


def write_and_count(
    write_fn: Callable[[DataFrame], _Result],
    rows: DataFrame,
    where: Column | None = None,
) -> tuple[_Result, int]:
    """Call ``write_fn`` on ``rows`` and count them, or those matching ``where``, in one pass."""
    observation = Observation()
    count_expr = count("*") if where is None else count_if(where)
    return (
        write_fn(rows.observe(observation, count_expr.alias("rows"))),
        observation.get["rows"],
    )


def run_concurrently(
    spark: SparkSession,
    action: Callable[[_Key], _Result],
    keys: Iterable[_Key],
    max_workers: int = MAX_CONCURRENT_ACTIONS,
) -> dict[_Key, _Result]:
    """Run ``action`` per key on up to ``max_workers`` threads, so small tables use idle cores.

    On failure, pending actions are cancelled and the error is raised once running ones finish.
    """
    keys = list(keys)
    if min(max_workers, len(keys)) <= 1:
        return {key: action(key) for key in keys}
    pool = ThreadPoolExecutor(max_workers)
    try:
        futures = {
            key: pool.submit(
                copy_context().run, inheritable_thread_target(spark)(action), key
            )
            for key in keys
        }
        return {key: future.result() for key, future in futures.items()}
    finally:
        pool.shutdown(cancel_futures=True)
