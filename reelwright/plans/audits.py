"""Data quality audits for constraints enforced by relational databases but not document stores."""

from collections import defaultdict

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    array_max,
    col,
    count,
    count_if,
    inline,
    isnull,
    length,
    lit,
    struct,
    when,
    zeroifnull,
)

from reelwright import schema
from reelwright.operators.frames import union_all
from reelwright.operators.joins import lookup_join, repeats
from reelwright.plans.views import VIEWS
from reelwright.runtime import scratch_table
from reelwright.sources import dumps
from reelwright.sources.tables import (
    SCHEMAS,
    Source,
    Tables,
    open_tables,
    count_table_rows,
)


def discover_tables(spark: SparkSession, source: Source) -> DataFrame:
    """List every table or collection in the source with its row count and a ``declared`` flag."""
    db = open_tables(spark, source)
    return count_table_rows(db, db).withColumn(
        "declared", col("table_name").isin(*SCHEMAS, *VIEWS)
    )


def audit_unique_keys(spark: SparkSession, source: Source) -> DataFrame:
    """For each primary and unique key, count the duplicates once the dump rows are appended.

    A source without dump lines is checked as is.
    """
    db = open_tables(spark, source)
    tables = {name: db[name] for name in schema.TABLES}
    if "dump_lines" in db:
        decoded = scratch_table(dumps.decode(db["dump_lines"]))
        for name in tables.keys() & schema.DUMP_LAYOUTS.keys():
            tables[name] = union_all(
                [tables[name], dumps.get_valid_rows(decoded, name)]
            )
    return union_all(
        _count_duplicates(tables[name], name, key) for name, key in schema.UNIQUE_KEYS
    )


def audit_foreign_keys(spark: SparkSession, source: Source) -> DataFrame:
    """For each foreign key, count the orphan rows and the distinct missing parent keys."""
    db = open_tables(spark, source)
    keys_by_parent = defaultdict(list)
    for key in schema.FOREIGN_KEYS:
        keys_by_parent[key.parent].append(key)
    return union_all(_count_orphans(db, keys) for keys in keys_by_parent.values())


def audit_domains(spark: SparkSession, source: Source) -> DataFrame:
    """Count violations of each length limit, the allowed ratings and the release year range."""
    db = open_tables(spark, source)
    return union_all(
        _count_per_column(
            db[table],
            table,
            {
                column: {"null_rows": col(column).isNull(), "violations": ~is_allowed}
                for column, is_allowed in rules.items()
            },
        )
        for table, rules in _domain_rules().items()
    )


def audit_required_values(spark: SparkSession, source: Source) -> DataFrame:
    """Count the nulls in each non-nullable column."""
    db = open_tables(spark, source)
    return union_all(
        _count_per_column(
            db[table],
            table,
            {
                field.name: {"null_rows": col(field.name).isNull()}
                for field in fields
                if not field.nullable
            },
        )
        for table, fields in schema.TABLES.items()
    )


def audit_credentials(spark: SparkSession, source: Source) -> DataFrame:
    """Report each staff member's password hash, if any, and how many others share it."""
    staff = open_tables(spark, source)["staff"]
    shared_passwords = staff.groupBy("password").count().filter(col("count") > 1)
    return lookup_join(staff, shared_passwords, "password", "left").select(
        "staff_id",
        "first_name",
        "last_name",
        "password",
        col("password").isNotNull().alias("has_password"),
        zeroifnull(col("count") - 1).alias("shared_with"),
    )


def audit_double_bookings(spark: SparkSession, source: Source) -> DataFrame:
    """Return the payments that duplicate an earlier one under a new id, inflating revenue."""
    payments = open_tables(spark, source)["payment"].select(
        "payment_id", *schema.PAYMENT_DEDUP_KEY
    )
    return repeats(payments, "payment_id", "first_payment_id")


def _count_duplicates(
    df: DataFrame, table: str, key_cols: tuple[str, ...]
) -> DataFrame:
    """Return one row of duplicate counts for a key. As in SQL, keys with a null never conflict."""
    has_null = array_max(array(*map(isnull, key_cols)))
    duplicate_count = when(~has_null, col("count") - 1)
    return (
        df.groupBy(*key_cols)
        .count()
        .agg(
            lit(table).alias("table_name"),
            lit(",".join(key_cols)).alias("key_columns"),
            zeroifnull(F.sum("count")).alias("rows_checked"),
            count_if(duplicate_count > 0).alias("duplicate_keys"),
            zeroifnull(F.sum(duplicate_count)).alias("surplus_rows"),
        )
    )


def _count_orphans(db: Tables, foreign_keys: list[schema.ForeignKey]) -> DataFrame:
    """Return one row of orphan counts per foreign key. All must reference the same parent table.

    The parent ids and all referencing values are unioned and counted by id. This takes one shuffle
    and no join, and partial aggregation reduces a hot key to one row per task before the shuffle.
    """
    id_sources = [
        (foreign_keys[0].parent, foreign_keys[0].parent_key),
        *((key.child, key.column) for key in foreign_keys),
    ]
    ids = union_all(
        db[table].select(col(column).alias("id"), lit(index).alias("holder"))
        for index, (table, column) in enumerate(id_sources)
    )
    counts = [count_if(col("holder") == index) for index in range(len(id_sources))]
    counts_by_id = ids.groupBy("id").agg(array(*counts).alias("rows"))

    is_parent_missing = (col("rows")[0] == 0) & col("id").isNotNull()
    metrics = []
    for index, key in enumerate(foreign_keys, start=1):
        child_count = col("rows")[index]
        metrics.append(
            struct(
                lit(key.child).alias("child_table"),
                lit(key.column).alias("child_column"),
                lit(key.parent).alias("parent_table"),
                zeroifnull(F.sum(child_count)).alias("child_rows"),
                zeroifnull(F.sum(when(is_parent_missing, child_count))).alias(
                    "orphan_rows"
                ),
                count_if(is_parent_missing & (child_count > 0)).alias("missing_keys"),
            )
        )
    return _aggregate_to_rows(counts_by_id, metrics)


def _domain_rules() -> dict[str, dict[str, Column]]:
    """Return the condition that valid values must satisfy, keyed by table and column."""
    rules = {
        table: {column: length(column) <= limit for column, limit in limits.items()}
        for table, limits in schema.MAX_LENGTHS.items()
    }
    rules["film"]["rating"] = col("rating").isin(*schema.RATINGS)
    rules["film"]["release_year"] = col("release_year").between(
        *schema.RELEASE_YEAR_RANGE
    )
    return rules


def _count_per_column(
    df: DataFrame, table: str, conditions: dict[str, dict[str, Column]]
) -> DataFrame:
    """Return one row per column counting the rows that match each condition, in a single scan."""
    metrics = [
        struct(
            lit(table).alias("table_name"),
            lit(column).alias("column_name"),
            count("*").alias("rows_checked"),
            *(
                count_if(condition).alias(name)
                for name, condition in column_conditions.items()
            ),
        )
        for column, column_conditions in conditions.items()
    ]
    return _aggregate_to_rows(df, metrics)


def _aggregate_to_rows(df: DataFrame, metrics: list[Column]) -> DataFrame:
    """Evaluate structs of aggregates in a single pass over ``df``, returning one row per struct."""
    return df.agg(array(*metrics).alias("findings")).select(inline("findings"))
