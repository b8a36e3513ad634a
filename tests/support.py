"""Test helpers for comparing results, inspecting plans and files, and simulating job crashes."""

import gzip
import json
from collections import Counter
from collections.abc import Callable, Iterator
from contextlib import contextmanager
from pathlib import Path
from unittest import mock

import duckdb
import pyarrow as pa
import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import from_arrow_schema

from reelwright.files import list_names
from reelwright.runtime import get_shared_folder
from reelwright.sources.warehouse import Snapshot, Warehouse


def run_sql(folder: str | Path, sql: str) -> pa.Table:
    """Run DuckDB SQL over the tables in ``folder``."""
    with duckdb.connect() as connection:
        for path in Path(folder).glob("*.parquet"):
            files = path / "*.parquet" if path.is_dir() else path
            connection.read_parquet(str(files)).create_view(path.stem)
        return pa.table(connection.sql(sql))


def collect_rows(result: DataFrame | pa.Table, *columns: str) -> list[tuple]:
    """Collect rows as tuples, preserving order and converting arrays and structs to tuples."""
    table = result if isinstance(result, pa.Table) else result.toArrow()
    return [
        _to_hashable(row)
        for row in table.select(columns or table.column_names).to_pylist()
    ]


def assert_same_rows(
    actual: DataFrame, expected: DataFrame | pa.Table, *, ordered=False
) -> None:
    """Assert that both results have the same column names, data types and rows."""
    if isinstance(expected, pa.Table):
        expected_schema = from_arrow_schema(expected.schema, prefer_timestamp_ntz=True)
    else:
        expected_schema = expected.schema
    assert actual.schema.simpleString() == expected_schema.simpleString()

    actual_rows = collect_rows(actual)
    expected_rows = collect_rows(expected)
    unexpected = Counter(actual_rows) - Counter(expected_rows)
    missing = Counter(expected_rows) - Counter(actual_rows)
    assert not unexpected and not missing, (
        f"{unexpected.total()} unexpected rows, such as {list(unexpected)[:3]}; "
        f"{missing.total()} missing rows, such as {list(missing)[:3]}"
    )
    assert not ordered or actual_rows == expected_rows, "the rows are in another order"


def get_executed_plan(df: DataFrame) -> str:
    """Execute ``df`` and return the final physical plan chosen by adaptive query execution."""
    df.collect()
    return (
        df._jdf.queryExecution()
        .executedPlan()
        .toString()
        .split("== Initial Plan ==")[0]
    )


def read_stored_documents(snapshot: Snapshot, name: str) -> list[dict]:
    """Read a collection's JSON documents without using Spark."""
    return [
        json.loads(line)
        for folder in snapshot.paths(snapshot.stored[name])
        for file in Path(folder).glob("part-*")
        for line in gzip.decompress(file.read_bytes()).splitlines()
    ]


def get_file_mtimes(folder: str | Path) -> dict[Path, int]:
    """Return the modification time of every file under ``folder``."""
    return {
        path: path.stat().st_mtime_ns
        for path in Path(folder).rglob("*")
        if path.is_file()
    }


def list_scratch_folders(spark: SparkSession) -> set[str]:
    """Return the names of the folders that hold this application's intermediate data."""
    return set(list_names(spark, get_shared_folder(spark)))


class SimulatedCrash(Exception):
    """Raised to simulate a job being killed."""


@contextmanager
def stopped_before_commit(should_stop: Callable[[dict, dict], bool]) -> Iterator[None]:
    """Inject and expect a crash after the matching tables are written but before they commit."""
    original_commit = Warehouse.commit

    def commit_or_crash(warehouse, tables, progress=None):
        if should_stop(tables, progress or {}):
            raise SimulatedCrash("stopped by the test")
        return original_commit(warehouse, tables, progress)

    with mock.patch.object(Warehouse, "commit", commit_or_crash):
        with pytest.raises(
            (SimulatedCrash, StreamingQueryException), match="stopped by the test"
        ):
            yield


def _to_hashable(value):
    if isinstance(value, dict):
        return tuple(map(_to_hashable, value.values()))
    return tuple(map(_to_hashable, value)) if isinstance(value, list) else value
