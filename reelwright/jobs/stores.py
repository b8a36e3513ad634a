"""Open a new store and transfer inventory to it."""

import logging
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, lit

from reelwright.operators.frames import create_summary_df
from reelwright.operators.updates import update_rows
from reelwright.sources.formats import JSON
from reelwright.sources.tables import Source, Tables, open_job
from reelwright.sources.warehouse import Location, Snapshot, Warehouse

_logger = logging.getLogger(__name__)


class NewStore(NamedTuple):
    """A store with inline address fields and no address row or manager yet."""

    address: str
    city: str
    country: str
    phone: str


# Default store to open when the caller does not specify one.
NEW_STORE = NewStore(
    "123 New Location Street", "Fictional City", "Fictionland", "123-456-7890"
)


class TransferStatus(NamedTuple):
    """The store id and inventory count found for an address."""

    store_id: int | None
    copies: int

    @property
    def status(self) -> str:
        if self.store_id is None:
            return "not found"
        return "transferred" if self.copies else "empty"


def insert_store(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    store: NewStore = NEW_STORE,
) -> DataFrame:
    """Append a store document with its own schema and return all stores with the schemas merged."""
    db, warehouse = open_job(spark, source, target)
    _, rows_to_append = _prepare_store_insert(db["store"], store)
    snapshot = warehouse.publish(
        {"store": db["store"]}, append=rows_to_append, file_format=JSON
    )
    return snapshot["store"]


def open_store_and_transfer(
    spark: SparkSession,
    source: Source,
    target: Location | None = None,
    *,
    store: NewStore = NEW_STORE,
) -> DataFrame:
    """Open a store, transfer all inventory to it and return each copy's old and new store id.

    Copies on loan are transferred too. Existing stores remain, with their customers and staff.
    """
    db, warehouse = open_job(spark, source, target)
    snapshot = publish_transfer(warehouse, db, store)
    check_transfer(snapshot, store.address)
    old_inventory = db["inventory"].select(
        "inventory_id", col("store_id").alias("old_store_id")
    )
    return (
        snapshot["inventory"]
        .join(old_inventory, "inventory_id")
        .select("inventory_id", "film_id", "old_store_id", "store_id", "last_update")
    )


def publish_transfer(
    warehouse: Warehouse, db: Tables, store: NewStore, **other_tables: DataFrame
) -> Snapshot:
    """Publish the new store, the transferred inventory and ``other_tables`` in a single commit."""
    store_id, rows_to_append = _prepare_store_insert(db["store"], store)
    new_inventory = update_rows(db["inventory"], {"store_id": lit(store_id)})
    return warehouse.publish(
        {"store": db["store"], "inventory": new_inventory, **other_tables},
        append=rows_to_append,
    )


def check_transfer(db: Tables, address: str) -> TransferStatus:
    """Look up a store by address and count its inventory."""
    store_id = _find_store_id(db["store"], address)
    transfer = TransferStatus(
        store_id, db["inventory"].filter(col("store_id") == store_id).count()
    )
    level = logging.INFO if transfer.copies else logging.WARNING
    _logger.log(
        level, "Store at %s: %s, %d copies", address, transfer.status, transfer.copies
    )
    return transfer


def _prepare_store_insert(
    stores: DataFrame, store: NewStore
) -> tuple[int, dict[str, DataFrame]]:
    """Return the store id and the rows to append (none if the address already exists)."""
    store_id = _find_store_id(stores, store.address)
    if store_id is not None:
        return store_id, {}
    store_id = _get_next_store_id(stores)
    schema = (
        "store_id bigint, address string, city string, country string, phone string"
    )
    return store_id, {
        "store": create_summary_df(stores.sparkSession, [(store_id, *store)], schema)
    }


def _find_store_id(stores: DataFrame, address: str) -> int | None:
    if "address" not in stores.columns:
        return None
    return stores.filter(col("address") == address).agg(F.min("store_id")).first()[0]


def _get_next_store_id(stores: DataFrame) -> int:
    """Return the store count plus 1, or the max id plus 1 if that is taken because of id gaps."""
    count, max_id = stores.agg(F.count("*"), F.max("store_id")).first()
    return (
        count + 1
        if stores.filter(col("store_id") == count + 1).isEmpty()
        else max_id + 1
    )
