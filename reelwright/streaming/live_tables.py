"""Merge-on-read warehouse tables for streaming upserts.

Rewriting a large table for every micro-batch would cost far more than the batch itself. Instead,
each batch appends its rows to ``<name>_changes``, which readers merge with ``<name>_base``. The
changes are compacted into the base table once enough have accumulated.
"""

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import col, lit

from reelwright.operators.joins import anti_join
from reelwright.operators.updates import latest_per_key
from reelwright.runtime import scratch_table
from reelwright.sources.ranges import read_matching_ranges, write_range_partitioned
from reelwright.sources.tables import Tables
from reelwright.sources.warehouse import Snapshot, Warehouse
from reelwright.streaming.feeds import process_available_batches

# Changes are compacted after this many batches. They are merged into the base table if they have
# reached the threshold fraction of its row count; otherwise they are only deduplicated by key.
BATCHES_BETWEEN_FOLDS = 20
COMPACTION_THRESHOLD = 0.1


@dataclass(frozen=True)
class LiveTable:
    """A table with one row per ``key``. Read it with ``read(open_tables(spark, target))``.

    Set ``in_ranges`` if batches look up rows by key. The table is then range-partitioned on its
    first key column, which must be an integer.
    """

    name: str
    key: tuple[str, ...]
    in_ranges: bool = False

    @property
    def base(self) -> str:
        return f"{self.name}_base"

    @property
    def changes(self) -> str:
        return f"{self.name}_changes"

    def read(self, tables: Tables) -> DataFrame:
        """Return the current row for each key."""
        base_df = tables[self.base]
        if self.changes not in tables:
            return base_df
        upserts_df = (
            self._latest_changes(tables)
            .filter(~col("_removed"))
            .select(base_df.columns)
        )
        return anti_join(base_df, tables[self.changes], *self.key).unionByName(
            upserts_df
        )

    def read_keys(self, snapshot: Snapshot, keys: DataFrame) -> DataFrame:
        """Return the current rows for ``keys``, scanning only the matching range partitions."""
        names = [name for name in (self.base, self.changes) if name in snapshot]
        pruned = {
            name: read_matching_ranges(snapshot, name, keys, self.key[0])
            for name in names
        }
        join_keys = list(self.key)
        return self.read(
            {name: df.join(keys, join_keys, "left_semi") for name, df in pruned.items()}
        )

    def replace(self, warehouse: Warehouse, tables: Tables) -> None:
        """Publish new versions of the base table, the changes table, or both."""
        if self.in_ranges:
            key = self.key[0]
            warehouse.commit(
                {
                    name: write_range_partitioned(warehouse, name, tables[name], key)
                    for name in tables
                }
            )
        else:
            warehouse.publish(tables)

    def follow(
        self,
        warehouse: Warehouse,
        aggregate_df: DataFrame,
        *,
        enrich: Callable[[DataFrame], DataFrame] = lambda rows: rows,
        remove: Column | None = None,
    ) -> DataFrame:
        """Upsert a streaming aggregate's updated rows after each batch and return the table.

        ``enrich`` joins the rows to static tables. Spark commits streaming state only if a batch
        is fully evaluated, so each batch is materialized before a join or the replay check can
        short-circuit it.
        """

        def process_batch(batch_df: DataFrame, batch_id: int) -> None:
            self.upsert(
                warehouse, enrich(scratch_table(batch_df)), batch_id, remove=remove
            )

        warehouse.declare(self.base, enrich(aggregate_df).schema)
        process_available_batches(aggregate_df, warehouse, self.name, process_batch)
        return self.read(warehouse.current)

    def upsert(
        self,
        warehouse: Warehouse,
        rows: DataFrame,
        batch_id: int,
        *,
        remove: Column | None = None,
    ) -> None:
        """Upsert a batch with one row per key, deleting the keys of rows that match ``remove``.

        The rows and the batch ID are committed atomically, so replaying a batch is idempotent.
        """
        if warehouse.current.has_reached(self.name, batch_id):
            return
        warehouse.declare(self.base, rows.schema)
        is_removed = lit(False) if remove is None else remove
        changes_df = rows.withColumns(
            {"_batch": lit(batch_id).cast("long"), "_removed": is_removed}
        )
        snapshot = warehouse.publish(
            append={self.changes: changes_df}, progress={self.name: batch_id}
        )
        if len(snapshot.stored[self.changes].folders) >= BATCHES_BETWEEN_FOLDS:
            self.replace(warehouse, self._tidied(snapshot))

    def _latest_changes(self, tables: Tables) -> DataFrame:
        return latest_per_key(tables[self.changes], self.key, ["_batch"])

    def _tidied(self, snapshot: Snapshot) -> dict[str, DataFrame]:
        if (
            snapshot.stored[self.changes].rows
            < COMPACTION_THRESHOLD * snapshot.stored[self.base].rows
        ):
            return {self.changes: self._latest_changes(snapshot)}
        return {
            self.base: self.read(snapshot),
            self.changes: snapshot[self.changes].limit(0),
        }
