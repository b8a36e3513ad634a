"""Measures the recall of the vector similarity index against a brute-force search."""

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, explode, lit, pmod, sequence, size

from reelwright.llm.columns import column
from reelwright.llm.embeddings import (
    COSINE_THRESHOLD,
    to_unit_matrix,
    select_valid_vectors,
)


def measure_link_recall(
    vectors: DataFrame,
    groups: DataFrame,
    *,
    cosine: float = COSINE_THRESHOLD,
    every: int = 100,
    block_rows: int = 2_048,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> float:
    """Return the fraction of true links counted in ``groups``, or 1 if there are no true links.

    ``groups`` is the output of ``group_similar_embeddings``. Vectors whose id is divisible by
    ``every`` are compared with all others. Each task compares a block of about ``block_rows`` rows
    from each side.
    """
    valid_vectors = select_valid_vectors(vectors, id_column, vector_column).withColumn(
        "size", size("vector")
    )
    queries = valid_vectors.filter(col("id") % every == 0)
    block_counts = {
        name: max(1, math.ceil(df.count() / block_rows))
        for name, df in (("query_block", queries), ("block", valid_vectors))
    }

    def group_by_block_pair(df: DataFrame, block_column: str, other_column: str):
        assigned = df.withColumn(
            block_column, pmod(F.hash("id"), lit(block_counts[block_column]))
        )
        replicated = assigned.withColumn(
            other_column, explode(sequence(lit(0), lit(block_counts[other_column] - 1)))
        )
        return replicated.groupBy("size", *block_counts)

    def count_links(left: pa.Table, right: pa.Table) -> pa.Table:
        num_links = 0
        if len(left) and len(right):
            is_similar = (
                to_unit_matrix(left["vector"]) @ to_unit_matrix(right["vector"]).T
                >= cosine
            )
            num_links = np.sum(
                is_similar & (left["id"].to_numpy()[:, None] != right["id"].to_numpy())
            )
        return pa.table({"links": [num_links]})

    cogrouped = group_by_block_pair(queries, "query_block", "block").cogroup(
        group_by_block_pair(valid_vectors, "block", "query_block")
    )
    num_true = (
        cogrouped.applyInArrow(count_links, "links long").agg(F.sum("links")).first()[0]
    )
    num_found = (
        groups.filter(column(id_column) % every == 0)
        .distinct()
        .agg(F.sum("n_links"))
        .first()[0]
    )
    return num_found / num_true if num_true else 1.0
