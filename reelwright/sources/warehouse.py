"""A file-based table store with atomic commits.

Plain files have no transactions, so data is never overwritten. Spark writes each new version of
a table to its own folder. Once all writes of a commit have succeeded, a small manifest listing
those folders is atomically renamed into place. Readers resolve tables only through manifests, so
they never see a partial commit or the files of an interrupted write::

    <root>/<table>/<random id>/part-*
    <root>/_manifests/<version>.json
"""

import dataclasses
import json
import os
import re
import threading
import uuid
from collections.abc import Iterator, Mapping, Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from reelwright import files
from reelwright.operators.normalize import (
    get_null_placeholders,
    fill_null_placeholders,
    restore_nulls,
)
from reelwright.runtime import run_concurrently, create_scratch_folder, write_and_count
from reelwright.sources.formats import PARQUET, count_rows, read_folders, write_folder

Location = str | os.PathLike

_MANIFEST_NAME_PATTERN = re.compile(r"(\d+)\.json")


class ConcurrentPublishError(RuntimeError):
    """Raised when another job has published to the warehouse since this job opened it."""


@dataclass(frozen=True)
class StoredTable:
    """The manifest entry for one table. An empty table has a schema but no folders."""

    file_format: str
    fields: list[dict]
    folders: list[str]
    rows: int

    @property
    def schema(self) -> StructType:
        return StructType.fromJson({"fields": self.fields})

    def followed_by(self, other: "StoredTable") -> "StoredTable":
        """Return this table with ``other`` appended, adding any new columns to the schema."""
        column_types = {column["name"]: column["type"] for column in self.fields}
        for column in other.fields:
            if column_types.get(column["name"], column["type"]) != column["type"]:
                raise TypeError(
                    f"Appended rows give column {column['name']} another type"
                )
        new_fields = [
            column for column in other.fields if column["name"] not in column_types
        ]
        return StoredTable(
            self.file_format,
            self.fields + new_fields,
            self.folders + other.folders,
            self.rows + other.rows,
        )


@dataclass(frozen=True, eq=False)
class Snapshot(Mapping[str, DataFrame]):
    """The tables of one published version. ``progress`` holds each job's last committed step."""

    spark: SparkSession
    root: str
    version: int = 0
    stored: dict[str, StoredTable] = field(default_factory=dict)
    progress: dict[str, int] = field(default_factory=dict)
    restores_nulls: bool = False
    _opened: dict[str, DataFrame] = field(default_factory=dict, init=False, repr=False)

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            self._opened[name] = self.read(self.stored[name])
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in self.stored

    def __iter__(self) -> Iterator[str]:
        return iter(self.stored)

    def __len__(self) -> int:
        return len(self.stored)

    def read(self, table: StoredTable) -> DataFrame:
        """Read a table's data files, whether or not they have been committed."""
        df = read_folders(
            self.spark, self.paths(table), table.schema, table.file_format
        )
        return restore_nulls(df) if self.restores_nulls else df

    def as_tables(self) -> "Snapshot":
        """Return a view of this snapshot for queries, with placeholders converted back to nulls."""
        return Snapshot(
            self.spark, self.root, self.version, self.stored, self.progress, True
        )

    def recount(self, table: StoredTable) -> int:
        """Count the rows in the data files, ignoring the row count in the manifest."""
        return count_rows(self.spark, self.paths(table), table.file_format)

    def paths(self, table: StoredTable) -> list[str]:
        return [f"{self.root}/{folder}" for folder in table.folders]

    def has_reached(self, job: str, step: int) -> bool:
        return job in self.progress and self.progress[job] >= step


class Warehouse:
    """Publishes tables under ``root``, or under a scratch folder for a dry run if it is omitted."""

    def __init__(self, spark: SparkSession, root: Location | None = None):
        self.spark = spark
        self.root = create_scratch_folder(spark) if root is None else os.fspath(root)
        self._lock = threading.Lock()
        self.current = self.snapshot(self._latest_version())

    def snapshot(self, version: int) -> Snapshot:
        """Load the snapshot at ``version``. Version 0 is the empty warehouse."""
        if version == 0:
            return Snapshot(self.spark, self.root)
        manifest = json.loads(files.read_text(self.spark, self._manifest_path(version)))
        tables = {
            name: StoredTable(**entry) for name, entry in manifest["tables"].items()
        }
        return Snapshot(self.spark, self.root, version, tables, manifest["progress"])

    def publish(
        self,
        replace: Mapping[str, DataFrame] | None = None,
        *,
        append: Mapping[str, DataFrame] | None = None,
        progress: Mapping[str, int] | None = None,
        file_format: str = PARQUET,
    ) -> Snapshot:
        """Apply table replacements, then appends, and record progress in one atomic commit.

        ``file_format`` applies only to new tables; existing tables keep their format. Replacing a
        table with itself is a no-op, so an in-place append writes only the new rows.
        """
        replace = {
            name: df
            for name, df in (replace or {}).items()
            if not self._holds(name, df)
        }
        append = append or {}
        writes = [*replace.items(), *append.items()]
        written = run_concurrently(
            self.spark,
            lambda index: self.write(*writes[index], file_format),
            range(len(writes)),
        )
        tables = {name: written[index] for index, name in enumerate(replace)}
        for index, name in enumerate(append, start=len(replace)):
            existing = tables.get(name) or self.current.stored.get(name)
            tables[name] = (
                existing.followed_by(written[index]) if existing else written[index]
            )
        return self.commit(tables, progress)

    def declare(
        self, name: str, schema: StructType, file_format: str = PARQUET
    ) -> None:
        """Create an empty table if it does not already exist."""
        if name not in self.current:
            self.commit({name: StoredTable(file_format, _fields(schema), [], 0)})

    def write(
        self,
        name: str,
        df: DataFrame,
        file_format: str = PARQUET,
        partition_by: Sequence[str] = (),
    ) -> StoredTable:
        """Stage data files for table ``name``. Readers do not see them until they are committed.

        An existing table keeps its file format and null placeholders. The ``partition_by`` columns
        only determine the directory layout and are excluded from the table schema.
        """
        if existing := self.current.stored.get(name):
            file_format = existing.file_format
            df = fill_null_placeholders(df, get_null_placeholders(existing.schema))
        folder = f"{_safe_folder_name(name)}/{uuid.uuid4().hex}"
        path = f"{self.root}/{folder}"
        _, row_count = write_and_count(
            lambda counted_df: write_folder(
                counted_df, path, file_format, partition_by
            ),
            df,
        )
        fields = _fields(df.drop(*partition_by).schema)
        return StoredTable(
            file_format, fields, [folder] if row_count else [], row_count
        )

    def compact(self, name: str) -> None:
        """Compact a table's newest folders into one.

        Compaction starts at the first folder that is no larger than all later folders combined.
        This limits write amplification: a folder is only merged into one at least twice its size.
        """
        table = self.current.stored[name]
        sizes = [files.size(self.spark, path) for path in self.current.paths(table)]
        candidates = [
            index for index, size in enumerate(sizes) if size <= sum(sizes[index + 1 :])
        ]
        if candidates:
            older = table.folders[: candidates[0]]
            newer = table.folders[candidates[0] :]
            merged = self.write(
                name, self.current.read(dataclasses.replace(table, folders=newer))
            )
            self.commit(
                {name: dataclasses.replace(table, folders=older + merged.folders)}
            )

    def commit(
        self,
        tables: Mapping[str, StoredTable],
        progress: Mapping[str, int] | None = None,
    ) -> Snapshot:
        """Atomically commit staged tables as the next version."""
        with self._lock:
            next_snapshot = Snapshot(
                self.spark,
                self.root,
                self.current.version + 1,
                {**self.current.stored, **tables},
                {**self.current.progress, **(progress or {})},
            )
            manifest = {
                "tables": {
                    name: asdict(table) for name, table in next_snapshot.stored.items()
                },
                "progress": next_snapshot.progress,
            }
            path = self._manifest_path(next_snapshot.version)
            try:
                files.create_atomically(self.spark, path, json.dumps(manifest))
            except FileExistsError as exc:
                raise ConcurrentPublishError(
                    f"{self.root} changed; start the job again"
                ) from exc
            self.current = next_snapshot
            return next_snapshot

    def superseded_folders(self) -> list[str]:
        """List the unreferenced folders left by earlier versions and interrupted writes.

        They are safe to delete when no job is writing and their last readers have finished.
        """
        return [
            f"{self.root}/{folder}"
            for name, table in self.current.stored.items()
            for write_id in files.list_names(
                self.spark, f"{self.root}/{_safe_folder_name(name)}"
            )
            if (folder := f"{_safe_folder_name(name)}/{write_id}") not in table.folders
        ]

    def _holds(self, name: str, df: DataFrame) -> bool:
        table_df = self.current.as_tables().get(name)
        return (
            table_df is not None
            and df.columns == table_df.columns
            and df.sameSemantics(table_df)
        )

    def _latest_version(self) -> int:
        """Find the latest version by exponential search, which relies on consecutive versions."""
        if not files.exists(self.spark, self._manifest_path(1)):
            names = files.list_names(self.spark, f"{self.root}/_manifests")
            return max(
                (int(m[1]) for m in map(_MANIFEST_NAME_PATTERN.fullmatch, names) if m),
                default=0,
            )
        version, step = 1, 1
        while step:
            if files.exists(self.spark, self._manifest_path(version + step)):
                version, step = version + step, step * 2
            else:
                step //= 2
        return version

    def _manifest_path(self, version: int) -> str:
        return f"{self.root}/_manifests/{version:08d}.json"


def _safe_folder_name(table_name: str) -> str:
    """Escape a table name into a path-safe, collision-free folder name."""
    return re.sub(r"[^a-z0-9_]", lambda match: f"-{ord(match[0]):x}-", table_name)


def _fields(schema: StructType) -> list[dict]:
    return schema.toNullable().jsonValue()["fields"]
