"""Builders for small test tables, from rows that specify only the relevant columns."""

import uuid
from datetime import date, datetime, timezone
from decimal import Decimal
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema

from reelwright.schema import DUMP_LAYOUTS
from reelwright.sources.tables import SCHEMAS

# Default values for non-nullable columns that a test omits.
_DEFAULTS_BY_TYPE = {
    "long": 1,
    "integer": 3,
    "string": "x",
    "boolean": True,
    "decimal": Decimal("2.00"),
    "date": date(2024, 1, 1),
    "timestamp_ntz": datetime(2024, 1, 1),
    "timestamp": datetime(2025, 1, 1, tzinfo=timezone.utc),
}
_PARSERS_BY_TYPE = {
    "decimal": Decimal,
    "date": date.fromisoformat,
    "timestamp_ntz": datetime.fromisoformat,
    "timestamp": datetime.fromisoformat,
}
_DUMP_ESCAPES = str.maketrans(
    {
        "\\": r"\\",
        "\t": r"\t",
        "\n": r"\n",
        "\r": r"\r",
        "\b": r"\b",
        "\f": r"\f",
        "\v": r"\v",
    }
)


def fill_row_defaults(schema, row: dict, default_id: int = 1) -> dict:
    """Fill in missing columns, using ``default_id`` for a leading ID column.

    Dates, timestamps and decimals may be given as strings.
    """
    assert set(row) <= set(schema.names), f"unknown columns in {row}"
    filled_row = {}
    for field in schema:
        type_name = field.dataType.typeName()
        is_id = field is schema[0] and type_name == "long"
        value = row.get(
            field.name,
            (
                default_id
                if is_id
                else None if field.nullable else _DEFAULTS_BY_TYPE[type_name]
            ),
        )
        parse = _PARSERS_BY_TYPE.get(type_name) if isinstance(value, str) else None
        filled_row[field.name] = parse(value) if parse else value
    return filled_row


def make_arrow_table(name: str, rows: list[dict]) -> pa.Table:
    schema = SCHEMAS[name]
    filled_rows = [
        fill_row_defaults(schema, row, row_id)
        for row_id, row in enumerate(rows, start=1)
    ]
    return pa.Table.from_pylist(filled_rows, to_arrow_schema(schema.toNullable()))


def make_tables(spark: SparkSession, **rows: list[dict]) -> dict[str, DataFrame]:
    """Create a DataFrame for every table. Unspecified tables are empty."""
    return {
        name: spark.createDataFrame(
            make_arrow_table(name, rows.get(name, [])), schema.toNullable()
        )
        for name, schema in SCHEMAS.items()
    }


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write every table as a single Parquet file. Unspecified tables are empty."""
    folder.mkdir(exist_ok=True)
    for name in SCHEMAS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def append_feed_files(folder: Path, **rows: list[dict]) -> str:
    """Simulate a feed by adding one Parquet file to each given table's directory."""
    for name, table_rows in rows.items():
        directory = folder / f"{name}.parquet"
        directory.mkdir(parents=True, exist_ok=True)
        pq.write_table(
            make_arrow_table(name, table_rows),
            directory / f"{uuid.uuid4().hex}.parquet",
        )
    return str(folder)


def format_dump_line(table: str, raw: dict | None = None, **row) -> str:
    """Format a row as a dump line. Fields in ``raw`` are inserted verbatim to simulate bad data."""
    values = fill_row_defaults(DUMP_LAYOUTS[table], row)
    return "\t".join(
        (raw or {}).get(name, format_dump_field(value))
        for name, value in values.items()
    )


def make_dump_file_rows(
    table: str, lines: list[str], name: str | None = None, **columns
) -> list[dict]:
    """Build the ``dump_lines`` rows for one file."""
    metadata = {"file_name": name or f"{table}.dat", "table_name": table, **columns}
    return [
        {**metadata, "line_no": n, "raw_line": line}
        for n, line in enumerate(lines, start=1)
    ]


def format_dump_field(value) -> str:
    if value is None:
        return r"\N"
    if isinstance(value, bool):
        return "t" if value else "f"
    if isinstance(value, bytes):
        value = rf"\x{value.hex()}"
    if isinstance(value, list):
        value = "{" + ",".join(map(_format_array_element, value)) + "}"
    return str(value).translate(_DUMP_ESCAPES)


def _format_array_element(text: str | None) -> str:
    if text is None:
        return "NULL"
    if text and text != "NULL" and not set(text) & set(' ,{}"\\'):
        return text
    return '"' + text.replace("\\", "\\\\").replace('"', '\\"') + '"'
