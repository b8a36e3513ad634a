"""Parsing of a database dump's load script, which maps each dump file to its table and columns."""

import posixpath
import re
from typing import NamedTuple

LOAD_SCRIPT = "load.sql"

_COPY_PATTERN = re.compile(
    r"^\s*COPY\s+([^(]+?)\s*\(([^)]*)\)\s+FROM\s+'([^']*)'\s*;", re.I | re.M
)


class CopyStatement(NamedTuple):
    """A ``COPY table (columns) FROM 'file';`` statement."""

    table: str
    columns: tuple[str, ...]
    file_name: str

    def __str__(self) -> str:
        return f"COPY {self.table} ({', '.join(self.columns)}) FROM '{self.file_name}';"


def parse_load_script(script: str) -> list[CopyStatement]:
    """Parse ``COPY ... FROM`` statements, stripping schema qualifiers, quotes and directories."""
    statements = [
        CopyStatement(
            _unqualified_name(table),
            tuple(map(_unqualified_name, columns.split(","))),
            posixpath.basename(path),
        )
        for table, columns, path in _COPY_PATTERN.findall(script)
    ]
    if len({statement.file_name for statement in statements}) < len(statements):
        raise ValueError("The load script names a file twice")
    return statements


def _unqualified_name(name: str) -> str:
    return name.split(".")[-1].strip().strip('"')
