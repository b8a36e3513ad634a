"""Export stored tables to an external system, such as a document database."""

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from reelwright.sources.tables import Source, open_tables, count_table_rows


def export_collections(
    spark: SparkSession,
    source: Source,
    *,
    connector: str,
    options: Mapping[str, str],
    append: bool = False,
) -> DataFrame:
    """Write every non-empty table through a Spark connector and return row counts per table.

    ``{table}`` in an option value is replaced with the table name, as in ``collection={table}``.
    Fails if the destination exists, unless ``append`` is set. Unlike a warehouse publish, the
    export is not atomic: an interrupted run leaves partial output, so use a fresh destination.
    Missing values are exported as nulls, even where a collection stores a placeholder.
    """
    if not any("{table}" in value for value in options.values()):
        raise ValueError("Put {table} in an option, or all tables go to the same place")
    db = open_tables(spark, source)
    for name, df in db.items():
        if not df.isEmpty():
            table_options = {
                key: value.replace("{table}", name) for key, value in options.items()
            }
            writer = df.write.format(connector).options(**table_options)
            writer.mode("append" if append else "errorifexists").save()
    return count_table_rows(db, db)
