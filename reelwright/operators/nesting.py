"""Nest child rows as arrays of structs in their parent row, for document collections."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    explode,
    lit,
    sequence,
    sort_array,
    struct,
)

from reelwright.operators.running import Order, number_rows_per_group


def nest_children(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    fields: Sequence[str],
    output_col: str,
) -> DataFrame:
    """Add each parent's children as a sorted array of structs, empty if it has none.

    The array must fit in one row; use ``nest_children_paginated`` if the child count is unbounded.
    """
    nested = children.groupBy(key).agg(
        sort_array(collect_list(struct(*fields))).alias(output_col)
    )
    return parents.join(nested, key, "left").withColumn(
        output_col, coalesce(output_col, array())
    )


def nest_children_paginated(
    parents: DataFrame,
    children: DataFrame,
    key: str,
    fields: Sequence[str],
    output_col: str,
    *,
    order: Order,
    page_size: int,
) -> DataFrame:
    """Return one row per parent and ``page`` of ordered children, at least one per parent.

    No task holds more than one page of a parent in memory, regardless of its number of children.
    """
    if page_size < 1:
        raise ValueError("page_size must be at least 1")
    numbered = number_rows_per_group(children, key, order, "_number")
    page = ceil(col("_number") / page_size).cast("int")
    entries = collect_list(struct("_number", struct(*fields).alias("child")))
    pages = numbered.groupBy(key, page.alias("page")).agg(
        sort_array(entries).getField("child").alias(output_col)
    )
    # Joining on the key alone would shuffle all of a parent's pages back into a single task.
    page_counts = children.groupBy(key).agg(
        ceil(count("*") / page_size).cast("int").alias("_pages")
    )
    parent_pages = parents.join(page_counts, key, "left").withColumn(
        "page", explode(sequence(lit(1), coalesce("_pages", lit(1))))
    )
    return parent_pages.join(pages, [key, "page"], "left").select(
        *parents.columns, "page", coalesce(output_col, array()).alias(output_col)
    )
