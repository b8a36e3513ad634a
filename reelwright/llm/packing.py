"""Builds length-bucketed training batches that minimise padding.

Documents are split into sequences of at most ``max_length`` tokens. Dynamic programming over the
sequence length histogram selects the bucket lengths that minimise total padding. Each bucket is
then split into batches of as many padded sequences as fit within the token budget.
"""

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_repeat,
    array_sort,
    call_function,
    col,
    collect_list,
    concat,
    format_string,
    get,
    lit,
    monotonically_increasing_id,
    posexplode,
    raise_error,
    size,
    struct,
    when,
    xxhash64,
)

from reelwright.llm.batches import with_arrow_columns
from reelwright.llm.columns import column
from reelwright.llm.tokens import Tokenizer
from reelwright.operators.running import number_rows
from reelwright.runtime import scratch_table

MAX_LENGTH = 2_048
NUM_BUCKETS = 16
TOKEN_BUDGET = 65_536


def plan_batches(
    docs: DataFrame,
    tokenizer: Tokenizer,
    *,
    max_length: int = MAX_LENGTH,
    buckets: int = NUM_BUCKETS,
    token_budget: int = TOKEN_BUDGET,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return one row per sequence with its tokens, document offset and batch assignment.

    The columns are the id, ``text_hash``, ``piece`` (0-based), ``token_start``, ``n_tokens``,
    ``bucket``, ``padded_length``, ``batch_id``, ``slot`` and ``token_ids``. Long documents are
    split into several pieces, not truncated. Only the last batch of a bucket can be partial.
    Sequences are ordered by hash within their bucket, so the plan does not depend on the order or
    partitioning of ``docs``.

    A null or empty text produces one row with no tokens and a null bucket and batch assignment.
    Rows with null or duplicate ids are still packed. Other input columns are ignored.
    """
    if not 0 < max_length <= token_budget or buckets < 1:
        raise ValueError(
            "There must be a bucket, and the longest sequence must fit the budget"
        )

    def encode_and_split(texts: pa.Array) -> dict:
        pieces = [
            [
                tokens[start : start + max_length]
                for start in range(0, len(tokens) or 1, max_length)
            ]
            for tokens in map(tokenizer.encode, texts.to_pylist())
        ]
        return {"pieces": pieces}

    encoded = with_arrow_columns(
        _texts(docs, id_column, text_column),
        col("text"),
        encode_and_split,
        "pieces array<array<int>>",
    )
    sequences = scratch_table(
        encoded.select(
            "id", "text_hash", posexplode("pieces").alias("piece", "token_ids")
        )
        .withColumn("n_tokens", size("token_ids"))
        .withColumn("piece", col("piece").cast("long"))
        .withColumn("serial", monotonically_increasing_id())
    )
    histogram = np.zeros(max_length + 1, np.int64)
    for length, count in sequences.groupBy("n_tokens").count().collect():
        histogram[length] = count
    bounds = find_optimal_bucket_lengths(histogram, buckets)
    bucket = size(
        F.filter(_long_array_literal(bounds), lambda bound: bound < col("n_tokens"))
    )
    bucketed = sequences.withColumn("bucket", when(col("n_tokens") > 0, bucket))
    key_columns = ["id", "text_hash", "piece"]
    sort_keys = ["bucket", xxhash64(*key_columns), *key_columns]
    # Rejoin the tokens with a shuffle hash join so they are shuffled once and never sorted.
    numbered = (
        number_rows(bucketed.drop("token_ids"), sort_keys, "number", 0)
        .hint("shuffle_hash")
        .join(sequences.select("serial", "token_ids"), "serial")
    )

    row_offsets = np.cumsum(histogram)[[0, *bounds]]
    batch_sizes = token_budget // bounds
    batch_offsets = np.cumsum([0, *-(-np.diff(row_offsets) // batch_sizes)])
    rank = col("number") - _lookup_by_bucket(row_offsets)
    batch_id = _lookup_by_bucket(batch_offsets) + call_function(
        "div", rank, _lookup_by_bucket(batch_sizes)
    )
    return numbered.select(
        col("id").alias(id_column),
        "text_hash",
        "piece",
        (col("piece") * max_length).alias("token_start"),
        "n_tokens",
        "bucket",
        _lookup_by_bucket(bounds).cast("int").alias("padded_length"),
        batch_id.alias("batch_id"),
        (rank % _lookup_by_bucket(batch_sizes)).cast("int").alias("slot"),
        "token_ids",
    )


def gather_batches(plan: DataFrame, pad_id: int) -> DataFrame:
    """Aggregate a ``plan_batches`` plan into rows of ``batch_id``, ``lengths`` and ``input_ids``.

    ``input_ids`` holds one token list per slot, padded with ``pad_id``, and ``lengths`` holds the
    unpadded length of each. No batch exceeds the plan's token budget.
    """
    padding = array_repeat(lit(pad_id), col("padded_length") - col("n_tokens"))
    sorted_slots = array_sort(collect_list(struct("slot", "n_tokens", "tokens")))
    return (
        plan.filter(col("batch_id").isNotNull())
        .select(
            "batch_id", "slot", "n_tokens", concat("token_ids", padding).alias("tokens")
        )
        .groupBy("batch_id")
        .agg(
            sorted_slots["n_tokens"].alias("lengths"),
            sorted_slots["tokens"].alias("input_ids"),
        )
    )


def fill_batches(
    docs: DataFrame,
    plan: DataFrame,
    tokenizer: Tokenizer,
    pad_id: int,
    *,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Build batches like ``gather_batches`` from a plan stored without its ``token_ids``.

    ``docs`` must contain the exact texts used for planning; a missing or changed one fails the job.
    """

    def encode(texts: pa.Array) -> dict:
        return {"tokens": [tokenizer.encode(text) for text in texts.to_pylist()]}

    slots = plan.filter(col("batch_id").isNotNull()).withColumnRenamed(id_column, "id")
    texts = _texts(docs, id_column, text_column).distinct()
    encoded = with_arrow_columns(texts, col("text"), encode, "tokens array<int>").drop(
        "text"
    )
    join_condition = slots["id"].eqNullSafe(encoded["id"]) & (
        slots["text_hash"] == encoded["text_hash"]
    )
    error_message = format_string(
        "The planned text of document %s is missing or changed", slots["id"]
    )
    token_ids = when(col("tokens").isNull(), raise_error(error_message)).otherwise(
        F.slice("tokens", (col("token_start") + 1).cast("int"), "n_tokens")
    )
    plan_with_tokens = slots.join(encoded, join_condition, "left").withColumn(
        "token_ids", token_ids
    )
    return gather_batches(plan_with_tokens, pad_id)


def find_optimal_bucket_lengths(histogram: np.ndarray, buckets: int) -> np.ndarray:
    """Return at most ``buckets`` ascending bucket lengths that minimise total padding.

    ``histogram[n]`` counts the sequences of ``n`` tokens, each of which is padded to the smallest
    bucket length that fits it. Ties favour shorter lengths. Empty sequences are ignored.
    """
    lengths = np.concatenate([[0], np.flatnonzero(histogram[1:]) + 1])
    cum_counts = np.cumsum(histogram[lengths]) - histogram[0]
    costs, backpointers = lengths * cum_counts, []
    for _ in range(min(buckets, len(lengths) - 1) - 1):
        costs, prev_ends = _compute_next_bucket_costs(costs, lengths, cum_counts)
        backpointers.append(prev_ends)
    ends = [len(lengths) - 1]
    for prev_ends in reversed(backpointers):
        ends.append(prev_ends[ends[-1]])
    return np.setdiff1d(lengths[ends], [0])


def _compute_next_bucket_costs(
    costs: np.ndarray, lengths: np.ndarray, cum_counts: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Add one bucket; return the minimum padded token count and previous bucket end per length.

    The optimal previous end is non-decreasing in the length, so divide and conquer finds them all
    in ``O(n log n)``.
    """
    new_costs = np.zeros_like(costs)
    prev_ends = np.zeros_like(costs)
    stack = [(1, len(costs) - 1, 0, len(costs) - 2)]
    while stack:
        low, high, opt_low, opt_high = stack.pop()
        if low <= high:
            mid = (low + high) // 2
            candidates = slice(opt_low, min(opt_high, mid - 1) + 1)
            totals = costs[candidates] + lengths[mid] * (
                cum_counts[mid] - cum_counts[candidates]
            )
            new_costs[mid], prev_ends[mid] = totals.min(), opt_low + totals.argmin()
            stack += [
                (low, mid - 1, opt_low, prev_ends[mid]),
                (mid + 1, high, prev_ends[mid], opt_high),
            ]
    return new_costs, prev_ends


def _texts(docs: DataFrame, id_column: str, text_column: str) -> DataFrame:
    text = column(text_column).cast("string")
    return docs.select(
        column(id_column).alias("id"),
        text.alias("text"),
        xxhash64(text).alias("text_hash"),
    )


def _long_array_literal(values: np.ndarray) -> Column:
    return lit(values.tolist()).cast("array<long>")


def _lookup_by_bucket(values: np.ndarray) -> Column:
    return get(_long_array_literal(values), col("bucket"))
