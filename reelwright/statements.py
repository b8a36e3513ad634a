"""Independent reference implementations of the queries, in plain DuckDB SQL.

Each statement is stored in the ``sql`` folder of its query's package and named after the query.
Statements can include each other: ``${plans/film_list}`` expands to that statement as a subquery.
"""

import re
from importlib import resources

_INCLUDE_PATTERN = re.compile(r"\$\{([\w/]+)\}")


def load_statement(name: str) -> str:
    """Load the SQL for ``<package>/<query>`` and expand its includes.

    The statement expects a view for each table, with the same name as the table.
    """
    package, query = name.split("/")
    file = resources.files(f"reelwright.{package}") / "sql" / f"{query}.sql"
    return _INCLUDE_PATTERN.sub(
        lambda match: f"(\n{load_statement(match[1])})", file.read_text("utf-8")
    )
