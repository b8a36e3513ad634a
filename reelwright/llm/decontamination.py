"""Detect documents that contain much of a benchmark item, even if fragmented or reordered.

A *seed* is an n-gram of ``min_match`` terms. A fixed-size Bloom filter, built from the benchmark's
seeds, reduces each document to the fragments that could be part of a match, so document text is
never shuffled. A join on seeds then yields the document-item pairs that could reach the coverage
threshold, and greedy string tiling computes their actual coverage.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark import Broadcast
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array_distinct,
    bit_or,
    broadcast,
    call_function,
    col,
    count,
    count_distinct,
    explode,
    lead,
    least,
    lit,
    monotonically_increasing_id,
    posexplode,
    shiftright,
    shiftrightunsigned,
    size,
    struct,
    when,
    zeroifnull,
)

from reelwright.llm.batches import to_list_array, with_arrow_columns
from reelwright.llm.columns import column, exclude_ids
from reelwright.llm.tiling import find_greedy_tiles
from reelwright.llm.words import rolling_hashes, split_terms
from reelwright.operators.joins import lookup_join
from reelwright.operators.skew import salted_join
from reelwright.runtime import Scratch, scratch_table

MIN_MATCH = 4
MIN_COVERAGE = 0.5

# Benchmarks with up to this many terms are broadcast; larger ones use salted shuffle joins.
MAX_BROADCAST_TERMS = 1_000_000

# The Bloom filter has 2**27 bits (16 MB), giving a 2% false positive rate at ten million seeds.
_BLOOM_WORD_INDEX_BITS = 21

# A seed in more items than this is treated as template text, like "which of the following".
_TEMPLATE_ITEM_THRESHOLD = 16

_TILES_DDL = "array<struct<item_start: int, doc_start: int, length: int>>"
_TILE_ARROW_TYPE = pa.struct(
    [(name, pa.int32()) for name in ("item_start", "doc_start", "length")]
)


def find_benchmark_matches(
    docs: DataFrame,
    benchmark: DataFrame,
    *,
    min_match: int = MIN_MATCH,
    min_coverage: float = MIN_COVERAGE,
    broadcast_terms: int = MAX_BROADCAST_TERMS,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return a row per document and benchmark item with coverage of at least ``min_coverage``.

    ``benchmark`` has the columns ``item_id, text``. Terms are case-insensitive alphanumeric tokens.
    The output has the document id, ``item_id``, ``coverage`` (the fraction of the item's terms
    covered by tiles) and ``tiles``: shared sequences of at least ``min_match`` terms, with their
    zero-based start positions in the item and the document.

    On either side, null or empty texts and those under ``min_match`` terms never match. Duplicate
    rows count once. Ids are only passed through, so they may be null or non-unique. Other columns
    are ignored.
    """
    if min_match < 1 or not 0 < min_coverage <= 1:
        raise ValueError("A match needs a term, and the coverage must be in (0, 1]")
    spark = docs.sparkSession
    matcher = _SeedMatcher(min_match)
    texts = docs.select(
        column(id_column).alias("id"), column(text_column).alias("text")
    )
    entries = benchmark.select("item_id", "text").distinct()
    entries = with_arrow_columns(
        entries, col("text"), matcher.of_items, _SeedMatcher.ITEMS
    )

    with Scratch() as scratch:
        items = scratch.table(_assign_surrogate_ids(entries, "item"))
        can_broadcast = (
            items.agg(F.sum(size("item_terms"))).first()[0] or 0
        ) <= broadcast_terms

        def join_benchmark(
            df: DataFrame, benchmark_df: DataFrame, join_key: str
        ) -> DataFrame:
            if can_broadcast:
                return df.join(broadcast(benchmark_df), join_key)
            return salted_join(df, benchmark_df, join_key)

        bloom = spark.sparkContext.broadcast(_build_bloom_filter(items))
        prefiltered = with_arrow_columns(
            texts,
            col("text"),
            lambda chunk: matcher.of_docs(chunk, bloom),
            _SeedMatcher.FRAGMENTS,
        )
        fragments = scratch.table(_assign_surrogate_ids(prefiltered, "doc"))
        bloom.destroy()

        seeds = fragments.select("doc", explode(array_distinct("seeds")).alias("seed"))
        candidate_pairs = (
            join_benchmark(
                seeds, _build_seed_index(items, min_match, min_coverage), "seed"
            )
            .groupBy("doc", "item", "size", "granted")
            .agg(F.sum("reach").alias("reach"))
            .filter((col("reach") + col("granted")) / col("size") >= min_coverage)
            .select("doc", "item")
        )
        pair_terms = join_benchmark(
            candidate_pairs.join(fragments.drop("seeds"), "doc"),
            items.drop("seeds"),
            "item",
        )
        schema = pair_terms.select(
            "id",
            "item_id",
            lit(0.0).alias("coverage"),
            lit(None).cast(_TILES_DDL).alias("tiles"),
        ).schema
        tiled = pair_terms.mapInArrow(matcher.tile, schema.toNullable())
        matches = tiled.filter(col("coverage") >= min_coverage).distinct()
        return scratch_table(matches.withColumnRenamed("id", id_column))


def flag_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, id_column: str = "doc_id", **options
) -> DataFrame:
    """Return each row's id with a summary of its ``find_benchmark_matches`` results.

    ``options`` are forwarded to that function. ``contaminated`` is true if there is any match, and
    ``n_items`` is the match count. ``item_id`` and ``coverage`` describe the best match, with ties
    broken by smallest item id, and are null if there is none. Rows with the same id, including
    null, get the same result.
    """
    matches = find_benchmark_matches(docs, benchmark, id_column=id_column, **options)
    best_match = F.min(struct((-col("coverage")).alias("rank"), "item_id"))
    summary = matches.groupBy(column(id_column).alias("matched")).agg(
        count("*").alias("n_items"),
        best_match["item_id"].alias("item_id"),
        F.max("coverage").alias("coverage"),
    )
    ids = docs.select(column(id_column).alias("id"))
    return ids.join(summary, col("id").eqNullSafe(col("matched")), "left").select(
        col("id").alias(id_column),
        col("n_items").isNotNull().alias("contaminated"),
        zeroifnull("n_items").alias("n_items"),
        "item_id",
        "coverage",
    )


def drop_contaminated(
    docs: DataFrame, benchmark: DataFrame, *, id_column: str = "doc_id", **options
) -> DataFrame:
    """Return the rows of ``docs``, unchanged, that ``flag_contaminated`` would not flag."""
    matches = find_benchmark_matches(docs, benchmark, id_column=id_column, **options)
    return exclude_ids(docs, matches, id_column)


def _assign_surrogate_ids(df: DataFrame, id_column: str) -> DataFrame:
    """Keep the rows that have seeds, drop their text and add a surrogate id.

    The ids are non-deterministic, so materialise the result before using it.
    """
    with_seeds = df.filter(size("seeds") > 0).drop("text")
    return with_seeds.withColumn(id_column, monotonically_increasing_id())


def _build_bloom_filter(items: DataFrame) -> np.ndarray:
    """Build a Bloom filter of 64-bit words in which each seed sets two bits.

    At most one row per word is collected to the driver.
    """
    seed = col("seed")
    first_mask, second_mask = (
        call_function("shiftleft", lit(1).cast("long"), bits.bitwiseAND(63).cast("int"))
        for bits in (seed, shiftright(seed, 6))
    )
    nonzero_words = (
        items.select(explode("seeds").alias("seed"))
        .groupBy(shiftrightunsigned(seed, 64 - _BLOOM_WORD_INDEX_BITS).alias("word"))
        .agg(bit_or(first_mask.bitwiseOR(second_mask)).alias("bits"))
        .toArrow()
    )
    words = np.zeros(1 << _BLOOM_WORD_INDEX_BITS, np.int64)
    words[nonzero_words["word"].to_numpy()] = nonzero_words["bits"].to_numpy()
    return words.view(np.uint64)


def _bloom_might_contain(seeds: np.ndarray, bloom: np.ndarray) -> np.ndarray:
    words = bloom[seeds >> (64 - _BLOOM_WORD_INDEX_BITS)]
    return ((words >> (seeds & 63)) & (words >> ((seeds >> 6) & 63)) & 1) == 1


def _build_seed_index(
    items: DataFrame, min_match: int, min_coverage: float
) -> DataFrame:
    """Build an inverted index from ``seed`` to ``item``.

    ``size`` is the item's term count, and ``reach`` is an upper bound on the terms the seed covers.

    Template seeds would pair a document with every item. They are excluded from an item if their
    combined coverage is below ``min_coverage``; the terms they cover are then assumed to match and
    are counted in ``granted``.
    """
    seed_positions = items.select(
        "item",
        size("item_terms").alias("size"),
        posexplode("seeds").alias("start", "seed"),
    )
    template_seeds = (
        seed_positions.groupBy("seed")
        .agg((count_distinct("item") > _TEMPLATE_ITEM_THRESHOLD).alias("template"))
        .filter("template")
    )
    next_start = lead("start").over(
        Window.partitionBy("item", "template").orderBy("start")
    )
    seed_span = when(col("template"), least(next_start - col("start"), lit(min_match)))
    template_terms = F.sum("covers").over(Window.partitionBy("item"))
    return (
        lookup_join(seed_positions, template_seeds, "seed", "left")
        .repartition("item")
        .withColumn("covers", seed_span)
        .withColumn(
            "granted",
            when(template_terms / col("size") < min_coverage, template_terms).otherwise(
                0
            ),
        )
        .filter(col("template").isNull() | (col("granted") == 0))
        .groupBy("seed", "item", "size", "granted")
        .agg((count("*") * min_match).alias("reach"))
    )


@dataclass(frozen=True)
class _SeedMatcher:
    """Executor-side seed extraction and greedy string tiling."""

    min_match: int

    ITEMS = "item_terms array<long>, seeds array<long>"
    FRAGMENTS = "terms array<long>, places array<int>, seeds array<long>"

    def of_items(self, texts: pa.Array) -> dict:
        tokens = split_terms(texts)
        terms, (seed_rows, starts) = tokens.hashes(), tokens.windows(self.min_match)
        seeds = rolling_hashes(terms, starts, self.min_match)
        return {
            "item_terms": to_list_array(
                terms.view(np.int64), tokens.owners(), len(texts)
            ),
            "seeds": to_list_array(seeds.view(np.int64), seed_rows, len(texts)),
        }

    def of_docs(self, texts: pa.Array, bloom: Broadcast) -> dict:
        """Return the seeds that pass the Bloom filter, their terms and the terms' positions."""
        tokens = split_terms(texts)
        terms, (seed_rows, starts) = tokens.hashes(), tokens.windows(self.min_match)
        seeds = rolling_hashes(terms, starts, self.min_match)
        is_hit = _bloom_might_contain(seeds, bloom.value)
        term_indices = np.unique(starts[is_hit, None] + np.arange(self.min_match))
        term_rows = np.searchsorted(tokens.offsets, term_indices, side="right") - 1
        positions = (term_indices - tokens.offsets[term_rows]).astype(np.int32)
        return {
            "terms": to_list_array(
                terms[term_indices].view(np.int64), term_rows, len(texts)
            ),
            "places": to_list_array(positions, term_rows, len(texts)),
            "seeds": to_list_array(
                seeds[is_hit].view(np.int64), seed_rows[is_hit], len(texts)
            ),
        }

    def tile(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            inputs = zip(batch["item_terms"], batch["terms"], batch["places"])
            tiles = [
                self._tiles(*(field.values.to_numpy() for field in row))
                for row in inputs
            ]
            covered_terms = np.array(
                [sum(length for *_, length in row_tiles) for row_tiles in tiles]
            )
            coverage = covered_terms / batch["item_terms"].value_lengths().to_numpy()
            yield (
                batch.select(["id", "item_id"])
                .append_column("coverage", pa.array(coverage))
                .append_column("tiles", pa.array(tiles, pa.list_(_TILE_ARROW_TYPE)))
            )

    def _tiles(
        self, item_terms: np.ndarray, doc_terms: np.ndarray, positions: np.ndarray
    ) -> list[tuple]:
        """Find the tiles, inserting a masked sentinel between fragments so no tile spans a gap."""
        gaps = np.flatnonzero(np.diff(positions) > 1) + 1
        doc_terms, positions = np.insert(doc_terms, gaps, 0), np.insert(
            positions, gaps, -1
        )
        tiles = find_greedy_tiles(
            item_terms.view(np.uint64),
            doc_terms.view(np.uint64),
            self.min_match,
            positions >= 0,
        )
        return [
            (start, int(positions[doc_idx]), length)
            for start, doc_idx, length in sorted(tiles)
        ]
