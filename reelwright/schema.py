"""Rental database schema: tables, keys, foreign keys, value constraints and column defaults."""

from decimal import Decimal
from typing import NamedTuple

from pyspark.sql.types import (
    ArrayType,
    BinaryType,
    BooleanType,
    DataType,
    DateType,
    DecimalType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
    TimestampNTZType,
    TimestampType,
)

_ID = LongType()
_INT = IntegerType()
_TEXT = StringType()
_TIMESTAMP_NTZ = TimestampNTZType()


def _required(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=False)


def _optional(name: str, data_type: DataType) -> StructField:
    return StructField(name, data_type, nullable=True)


def _table(*fields: StructField) -> StructType:
    return StructType(list(fields))


TABLES: dict[str, StructType] = {
    "actor": _table(
        _required("actor_id", _ID),
        _required("first_name", _TEXT),
        _required("last_name", _TEXT),
        _required("last_update", _TIMESTAMP_NTZ),
    ),
    "address": _table(
        _required("address_id", _ID),
        _required("address", _TEXT),
        _optional("address2", _TEXT),
        _required("district", _TEXT),
        _required("city_id", _ID),
        _optional("postal_code", _TEXT),
        _required("phone", _TEXT),
        _required("last_update", _TIMESTAMP_NTZ),
        _required("city", _TEXT),
        _required("country_id", _ID),
        _required("country", _TEXT),
    ),
    "film": _table(
        _required("film_id", _ID),
        _required("title", _TEXT),
        _optional("description", _TEXT),
        _optional("release_year", _INT),
        _required("language_id", _ID),
        _required("rental_duration", _INT),
        _required("rental_rate", DecimalType(4, 2)),
        _optional("length", _INT),
        _required("replacement_cost", DecimalType(5, 2)),
        _optional("rating", _TEXT),
        _required("last_update", _TIMESTAMP_NTZ),
        _optional("special_features", ArrayType(_TEXT)),
    ),
    "film_actor": _table(
        _required("actor_id", _ID),
        _required("film_id", _ID),
        _required("last_update", _TIMESTAMP_NTZ),
    ),
    "film_category": _table(
        _required("film_id", _ID),
        _required("category_id", _ID),
        _required("last_update", _TIMESTAMP_NTZ),
        _required("category_name", _TEXT),
    ),
    "inventory": _table(
        _required("inventory_id", _ID),
        _required("film_id", _ID),
        _required("store_id", _ID),
        _required("last_update", _TIMESTAMP_NTZ),
    ),
    "payment": _table(
        _required("payment_id", _ID),
        _required("customer_id", _ID),
        _required("staff_id", _ID),
        _required("rental_id", _ID),
        _required("amount", DecimalType(5, 2)),
        _required("payment_date", _TIMESTAMP_NTZ),
    ),
    "rental": _table(
        _required("rental_id", _ID),
        _required("rental_date", _TIMESTAMP_NTZ),
        _required("inventory_id", _ID),
        _required("customer_id", _ID),
        _optional("return_date", _TIMESTAMP_NTZ),
        _required("staff_id", _ID),
        _required("last_update", _TIMESTAMP_NTZ),
    ),
    "renter": _table(
        _required("customer_id", _ID),
        _required("store_id", _ID),
        _required("first_name", _TEXT),
        _required("last_name", _TEXT),
        _optional("email", _TEXT),
        _required("address_id", _ID),
        _required("activebool", BooleanType()),
        _required("create_date", DateType()),
        _optional("last_update", _TIMESTAMP_NTZ),
        _optional("active", _INT),
    ),
    "staff": _table(
        _required("staff_id", _ID),
        _required("first_name", _TEXT),
        _required("last_name", _TEXT),
        _required("address_id", _ID),
        _optional("email", _TEXT),
        _required("store_id", _ID),
        _required("active", BooleanType()),
        _required("username", _TEXT),
        _optional("password", _TEXT),
        _required("last_update", _TIMESTAMP_NTZ),
        _optional("picture", BinaryType()),
    ),
    "store": _table(
        _required("store_id", _ID),
        _required("manager_staff_id", _ID),
        _required("address_id", _ID),
        _required("last_update", _TIMESTAMP_NTZ),
    ),
}

# One row per line of a text dump file; `table_name` selects the line's schema in `DUMP_LAYOUTS`.
DUMP_LINES_SCHEMA = _table(
    _required("file_name", _TEXT),
    _required("line_no", _ID),
    _required("table_name", _TEXT),
    _required("exported_at", TimestampType()),
    _required("raw_line", _TEXT),
)

# Dump line schemas, in field order. `new_film` lines are films that have no id yet.
DUMP_LAYOUTS: dict[str, StructType] = {
    "film": TABLES["film"],
    "new_film": _table(
        *(
            TABLES["film"][column]
            for column in (
                "title",
                "description",
                "release_year",
                "language_id",
                "length",
            )
        )
    ),
    "payment": TABLES["payment"],
    "rental": TABLES["rental"],
    "renter": TABLES["renter"],
    "staff": TABLES["staff"],
}

PRIMARY_KEYS: dict[str, tuple[str, ...]] = {
    **{name: (schema.names[0],) for name, schema in TABLES.items()},
    "film_actor": ("actor_id", "film_id"),
    "film_category": ("film_id", "category_id"),
}

# The id column of each table with a single-column primary key.
SURROGATE_KEYS = {name: key[0] for name, key in PRIMARY_KEYS.items() if len(key) == 1}

UNIQUE_KEYS: tuple[tuple[str, tuple[str, ...]], ...] = (
    *PRIMARY_KEYS.items(),
    ("rental", ("rental_date", "inventory_id", "customer_id")),
    ("store", ("manager_staff_id",)),
)

# Payments that match on these columns are duplicates of the same transaction.
PAYMENT_DEDUP_KEY = ("customer_id", "staff_id", "rental_id", "amount", "payment_date")


class ForeignKey(NamedTuple):
    """A foreign key from ``child.column`` to the primary key of ``parent``.

    An ``enforced`` key prevents deleting a referenced parent row. It also prevents updating that
    row's id, unless ``cascades`` is set, in which case the update propagates to the child rows.
    """

    child: str
    column: str
    parent: str
    enforced: bool = True
    cascades: bool = True

    @property
    def parent_key(self) -> str:
        return PRIMARY_KEYS[self.parent][0]


FOREIGN_KEYS = (
    ForeignKey("film_actor", "actor_id", "actor"),
    ForeignKey("film_actor", "film_id", "film"),
    ForeignKey("film_category", "film_id", "film"),
    ForeignKey("inventory", "film_id", "film"),
    ForeignKey("inventory", "store_id", "store", enforced=False, cascades=False),
    ForeignKey("payment", "customer_id", "renter"),
    ForeignKey("payment", "rental_id", "rental"),
    ForeignKey("payment", "staff_id", "staff"),
    ForeignKey("rental", "customer_id", "renter"),
    ForeignKey("rental", "inventory_id", "inventory"),
    ForeignKey("rental", "staff_id", "staff", cascades=False),
    ForeignKey("renter", "address_id", "address"),
    ForeignKey("renter", "store_id", "store", enforced=False, cascades=False),
    ForeignKey("staff", "address_id", "address"),
    ForeignKey("staff", "store_id", "store", enforced=False, cascades=False),
    ForeignKey("store", "address_id", "address"),
    ForeignKey("store", "manager_staff_id", "staff"),
)

# Maximum length, in characters, of each text column in the relational database.
MAX_LENGTHS: dict[str, dict[str, int]] = {
    "actor": {"first_name": 45, "last_name": 45},
    "address": {
        "address": 50,
        "address2": 50,
        "district": 20,
        "postal_code": 10,
        "phone": 20,
        "city": 50,
        "country": 50,
    },
    "film": {"title": 255},
    "film_category": {"category_name": 25},
    "renter": {"first_name": 45, "last_name": 45, "email": 50},
    "staff": {
        "first_name": 45,
        "last_name": 45,
        "email": 50,
        "username": 16,
        "password": 40,
    },
}

# Allowed film ratings and the inclusive range of valid release years.
RATINGS = ("G", "PG", "PG-13", "R", "NC-17")
RELEASE_YEAR_RANGE = (1901, 2155)

# Default values for columns omitted on insert, excluding date columns.
COLUMN_DEFAULTS = {
    "film": {
        "rental_duration": 3,
        "rental_rate": Decimal("4.99"),
        "replacement_cost": Decimal("19.99"),
        "rating": "G",
    },
    "renter": {"activebool": True},
    "staff": {"active": True},
}
