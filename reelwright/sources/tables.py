"""Resolves the ``source`` argument of a query or job to DataFrames keyed by table name."""

import os
from collections import ChainMap
from collections.abc import Iterable, Iterator, Mapping
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import count, lit
from pyspark.sql.types import StructType

from reelwright import files
from reelwright.operators.comparison import profile_columns
from reelwright.operators.frames import union_all
from reelwright.schema import DUMP_LINES_SCHEMA, TABLES
from reelwright.sources.warehouse import Location, Snapshot, Warehouse

Tables = Mapping[str, DataFrame]
Source = Location | Tables

SCHEMAS = {**TABLES, "dump_lines": DUMP_LINES_SCHEMA}


class ParquetFolder(Mapping[str, DataFrame]):
    """Maps table names to the ``<table>.parquet`` files or directories in a folder.

    Columns declared in ``schemas`` use their declared types and are null if missing from the data.
    Undeclared columns are preserved.
    """

    def __init__(
        self,
        spark: SparkSession,
        folder: Location,
        schemas: Mapping[str, StructType] = SCHEMAS,
    ):
        self._spark = spark
        self._folder = os.fspath(folder)
        self._schemas = schemas
        self._opened: dict[str, DataFrame] = {}

    def path(self, name: str) -> str:
        return f"{self._folder}/{name}.parquet"

    @cached_property
    def _names(self) -> list[str]:
        entries = sorted(files.list_names(self._spark, self._folder))
        return [
            entry.removesuffix(".parquet")
            for entry in entries
            if entry.endswith(".parquet")
        ]

    def __getitem__(self, name: str) -> DataFrame:
        """Return the table's DataFrame, memoised because opening a table lists all its files."""
        if name not in self:
            raise KeyError(f"{self._folder} has no table {name}")
        if name not in self._opened:
            self._opened[name] = self._read(self.path(name), self._schemas.get(name))
        return self._opened[name]

    def _read(self, path: str, declared_schema: StructType | None) -> DataFrame:
        if declared_schema and self._plainly_has_only(path, declared_schema.names):
            return self._spark.read.schema(declared_schema).parquet(path)
        inferred_df = self._spark.read.parquet(path, mergeSchema=True)
        if not declared_schema:
            return inferred_df
        extra_fields = [
            field
            for field in inferred_df.schema
            if field.name.lower() not in declared_schema.names
        ]
        return self._spark.read.schema(
            StructType([*declared_schema, *extra_fields])
        ).parquet(path)

    def _plainly_has_only(self, path: str, columns: list[str]) -> bool:
        """Return whether columns other than ``columns`` can be ruled out without a Spark job."""
        if files.is_directory(self._spark, path):
            return files.count_files(self._spark, path) == 0
        return set(files.read_parquet_columns(self._spark, path)) <= set(columns)

    def __contains__(self, name: object) -> bool:
        return name in self._names

    def __iter__(self) -> Iterator[str]:
        return iter(self._names)

    def __len__(self) -> int:
        return len(self._names)


def open_tables(
    spark: SparkSession, source: Source, schemas: Mapping[str, StructType] = SCHEMAS
) -> Tables:
    """Open the tables of a warehouse, a folder of Parquet tables or a mapping of DataFrames.

    Tables that jobs have published to a Parquet folder take precedence over the originals.
    Null placeholders in a collection are read as nulls.
    """
    if isinstance(source, Snapshot):
        return source.as_tables()
    if isinstance(source, Mapping):
        return source
    published_tables = Warehouse(spark, source).current.as_tables()
    tables = ChainMap(published_tables, ParquetFolder(spark, source, schemas))
    if not tables:
        raise FileNotFoundError(
            f"{source} holds neither a warehouse nor any Parquet table"
        )
    return tables


def open_job(
    spark: SparkSession, source: Source, target: Location | None
) -> tuple[Tables, Warehouse]:
    """Open a job's source tables and target warehouse.

    The target is opened first to prevent lost updates: if source and target are the same warehouse
    and another job publishes to it afterwards, this job fails instead of overwriting that work.
    """
    warehouse = Warehouse(spark, target)
    return open_tables(spark, source), warehouse


def union_with_existing(db: Tables, name: str, df: DataFrame) -> DataFrame:
    """Union the existing table ``name`` with ``df``, or return ``df`` if there is no such table."""
    return db[name].unionByName(df) if name in db else df


def get_row_count(db: Tables, name: str) -> int:
    """Return a table's row count, from the manifest if available, since JSON is slow to count."""
    if isinstance(db, ChainMap):
        return get_row_count(next(layer for layer in db.maps if name in layer), name)
    return db.stored[name].rows if isinstance(db, Snapshot) else db[name].count()


def count_table_rows(
    db: Tables, table_names: Iterable[str], count_column: str = "row_count"
) -> DataFrame:
    """Return ``table_name`` and the row count for each of the given tables."""
    return union_all(
        db[name].agg(lit(name).alias("table_name"), count("*").alias(count_column))
        for name in table_names
    )


def profile_tables(db: Tables, table_names: Iterable[str]) -> DataFrame:
    """Return ``table_name`` and the ``profile_columns`` output for each of the given tables."""
    return union_all(
        profile_columns(db[name]).select(lit(name).alias("table_name"), "*")
        for name in table_names
    )
