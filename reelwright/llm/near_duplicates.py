"""Group near-duplicate documents by the similarity of their word shingles, using HyperMinHash.

1. Sketch every document and deduplicate documents with identical shingle sets.
2. Treat documents that share an LSH band as candidates. Their buckets are merged into candidate
   groups, so each text is shuffled to a few tasks instead of one per band.
3. Within each group, estimate similarities, verify likely pairs against the full shingle sets, and
   emit only enough edges to span each connected component.
4. Split groups too large for one task into overlapping tiles, which connects most of a large
   component in linear time. Prune members with too many unique shingles to be similar to any other.
   Then compare all pairs that are still unconnected, tile by tile, so that no candidate pair is
   skipped.
"""

from dataclasses import dataclass
from fractions import Fraction

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    ceil,
    coalesce,
    col,
    collect_list,
    count,
    exists,
    explode,
    first,
    get,
    greatest,
    lit,
    make_valid_utf8,
    octet_length,
    pmod,
    struct,
    when,
    xxhash64,
    zeroifnull,
)

from reelwright.llm import hyperminhash
from reelwright.llm.batches import (
    to_list_array,
    binary_to_matrix,
    concat_ranges,
    with_arrow_columns,
)
from reelwright.llm.columns import column, exclude_ids
from reelwright.llm.components import find_connected_components
from reelwright.llm.tiles import find_oversized_groups, assign_to_tiles, build_tile_key
from reelwright.llm.words import unique_counts_per_text, rolling_hashes, split_words
from reelwright.operators.joins import lookup_join, repeats
from reelwright.runtime import Scratch, scratch_table, get_shuffle_partitions

SHINGLE_WORDS = 5
SIMILARITY_THRESHOLD = 0.8
SEGMENT_BYTES = 4 << 20

# Minimum weight of a document in bytes, which also caps the number of documents per segment.
_MIN_DOC_WEIGHT = 4 << 10

# Segments shrink to the average workload per shuffle partition, but not below this size.
_MIN_SEGMENT_BYTES = 32 * _MIN_DOC_WEIGHT


def group_near_duplicates(
    docs: DataFrame,
    *,
    similarity: float = SIMILARITY_THRESHOLD,
    shingle_words: int = SHINGLE_WORDS,
    segment_bytes: int = SEGMENT_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Return each document's integer id with ``n_shingles``, ``component_id`` and ``kept``.

    Text is split on ASCII whitespace, with A to Z lower-cased. A document's shingle set holds a
    64-bit hash of every ``shingle_words`` consecutive words, or of all its words if it has fewer.
    Two documents are connected if their sets have a Jaccard similarity of at least ``similarity``;
    the false-negative rate at the threshold is below 1 in 100,000. ``component_id`` is the smallest
    id in the connected component, and ``kept`` is true for that document.

    Null and blank texts have no shingles and match nothing. Rows with the same id count as one
    document with the edges of all its texts; each row is returned, but duplicates are compared once.
    A row with a null id matches nothing and is kept. Other columns are ignored. A task holds about
    twice ``segment_bytes`` of text, or the two longest documents.
    """
    if not 0 < similarity <= 1 or shingle_words < 1:
        raise ValueError("The similarity must be in (0, 1], and a shingle needs a word")
    matcher = _Matcher(Fraction(similarity).limit_denominator(1_000_000), shingle_words)
    texts_df = docs.select(
        column(id_column).cast("long").alias("id"),
        make_valid_utf8(column(text_column).cast("string")).alias("text"),
    ).withColumn("version", xxhash64("text"))
    weight = greatest(octet_length("text"), lit(_MIN_DOC_WEIGHT))
    sketched_texts_df = with_arrow_columns(
        texts_df, col("text"), matcher.sketch, _Matcher.SKETCH
    )

    with Scratch() as scratch:
        sketches_df = scratch.table(
            sketched_texts_df.withColumn("weight", weight).drop("text")
        )
        valid_df = sketches_df.filter(col("id").isNotNull() & col("digest").isNotNull())
        exact_duplicates_df = repeats(valid_df.select("id", "digest"), "id", "other")
        edges_df = _find_verified_edges(
            valid_df, texts_df, matcher, segment_bytes, scratch
        )
        components_df = find_connected_components(
            edges_df.union(exact_duplicates_df.select("id", "other")), scratch
        )
        return scratch_table(
            sketches_df.join(components_df, "id", "left").select(
                col("id").alias(id_column),
                "n_shingles",
                coalesce("component", "id").alias("component_id"),
                col("component").isNull().alias("kept"),
            )
        )


def drop_near_duplicates(
    docs: DataFrame, *, id_column: str = "doc_id", **options
) -> DataFrame:
    """Return the rows of ``docs`` that ``group_near_duplicates``, given ``options``, marks as kept."""
    groups_df = group_near_duplicates(docs, id_column=id_column, **options)
    duplicate_ids_df = scratch_table(
        groups_df.filter(~col("kept")).select(column(id_column))
    )
    return exclude_ids(docs, duplicate_ids_df, id_column)


def _find_verified_edges(
    sketches_df: DataFrame,
    texts_df: DataFrame,
    matcher: "_Matcher",
    segment_bytes: int,
    scratch: Scratch,
) -> DataFrame:
    """Return ``id, other`` edges spanning the components formed by similar, non-identical sets."""
    members_df = scratch.table(_build_candidate_groups(sketches_df, scratch))
    members_df = members_df.withColumn("lump", lit(None).cast("long"))
    candidates_df = scratch.table(
        _join_texts(sketches_df.join(members_df, "id", "left_semi"), texts_df)
    )

    def find_tile_edges(tiles_df: DataFrame) -> DataFrame:
        tile_docs_df = tiles_df.select("tile", "side", "id", "label").join(
            candidates_df, "id"
        )
        return tile_docs_df.groupBy("tile").applyInArrow(
            lambda tile: matcher.link(tile), "id long, other long"
        )

    total_weight = members_df.agg(zeroifnull(F.sum("weight"))).first()[0]
    weight_per_partition = total_weight // get_shuffle_partitions(
        members_df.sparkSession
    )
    capacity = min(segment_bytes, max(weight_per_partition, _MIN_SEGMENT_BYTES))
    oversized_groups_df = scratch.table(find_oversized_groups(members_df, capacity))
    edges_df = find_tile_edges(
        _split_into_overlapping_tiles(members_df, oversized_groups_df)
    )
    if oversized_groups_df.isEmpty():
        return edges_df

    components_df = find_connected_components(edges_df, scratch)
    oversized_members_df = lookup_join(
        members_df, oversized_groups_df, "group", "left_semi"
    )
    labelled_df = scratch.table(
        _prune_by_overlap_bound(oversized_members_df, candidates_df, matcher, scratch)
        .join(components_df, "id", "left")
        .select("group", "id", "weight", coalesce("component", "id").alias("label"))
    )
    large_components_df = (
        labelled_df.groupBy("group", "label")
        .agg(F.sum("weight").alias("weight"))
        .filter(col("weight") > capacity / 2)
        .select("group", "label", col("label").alias("lump"))
    )
    remaining_df = scratch.table(
        lookup_join(labelled_df, large_components_df, ["group", "label"], "left")
    )
    additional_edges_df = find_tile_edges(
        assign_to_tiles(remaining_df, find_oversized_groups(remaining_df, capacity))
    )
    return additional_edges_df.union(components_df)


def _join_texts(sketches_df: DataFrame, texts_df: DataFrame) -> DataFrame:
    """Join each sketch to its text, deduplicating both sides first to avoid join fan-out."""
    join_keys = ["id", "version"]
    deduplicated_df = sketches_df.select(
        *join_keys, "n_shingles", "registers"
    ).dropDuplicates(join_keys)
    return deduplicated_df.join(texts_df.dropDuplicates(join_keys), join_keys)


def _build_candidate_groups(sketches_df: DataFrame, scratch: Scratch) -> DataFrame:
    """Return ``group, id, weight`` rows such that documents sharing a band also share a group.

    Identical shingle sets are represented by their smallest id. Each bucket is assigned to the
    smallest id that shares any bucket with its leader (the bucket's own smallest id).
    """
    representatives_df = sketches_df.groupBy("digest").agg(
        F.min("id").alias("id"),
        F.max("weight").alias("weight"),
        first("bands").alias("bands"),
    )
    bands_df = representatives_df.select("id", "weight", explode("bands").alias("band"))
    buckets_df = bands_df.groupBy("band").agg(
        F.min("id").alias("leader"), F.max("id").alias("last")
    )
    shared_buckets_df = buckets_df.filter(col("leader") != col("last"))
    leader_members_df = scratch.table(
        lookup_join(bands_df, shared_buckets_df, "band")
        .groupBy("leader", "id")
        .agg(F.max("weight").alias("weight"))
    )
    leader_groups_df = (
        leader_members_df.groupBy("id")
        .agg(F.min("leader").alias("group"))
        .toDF("leader", "group")
    )
    return (
        lookup_join(leader_members_df, leader_groups_df, "leader")
        .groupBy("group", "id")
        .agg(F.max("weight").alias("weight"))
    )


def _split_into_overlapping_tiles(
    members_df: DataFrame, oversized_groups_df: DataFrame
) -> DataFrame:
    """Assign one tile per group; hash-partition oversized groups twice, with different salts."""
    num_segments = get("parts", 0)["segments"]
    salted_segment_ids = [
        pmod(xxhash64("id", lit(salt)), num_segments) * 2 + salt for salt in (0, 1)
    ]
    segment_id = explode(
        when(num_segments.isNull(), lit([0])).otherwise(array(*salted_segment_ids))
    )
    return (
        lookup_join(members_df, oversized_groups_df, "group", "left")
        .withColumn("piece", segment_id)
        .select(
            build_tile_key(col("piece")),
            lit(0).alias("side"),
            "id",
            col("id").alias("label"),
        )
    )


def _prune_by_overlap_bound(
    members_df: DataFrame,
    candidates_df: DataFrame,
    matcher: "_Matcher",
    scratch: Scratch,
) -> DataFrame:
    """Drop members that an exact overlap bound shows cannot match anything in their group.

    A set's overlap is limited to shingles that also occur in another member, which bounds the size
    of the ``largest`` set it can be similar to. Two sets must each be within the other's bound.
    """
    texts_df = candidates_df.join(members_df, "id", "left_semi")
    unique_shingle_counts_df = (
        with_arrow_columns(
            texts_df, col("text"), matcher.shingles, "shingles array<long>"
        )
        .select("id", "version", explode("shingles").alias("shingle"))
        .groupBy("shingle")
        .agg(
            count("*").alias("sets"),
            F.min("id").alias("id"),
            F.min("version").alias("version"),
        )
        .filter(col("sets") == 1)
        .groupBy("id", "version")
        .agg(count("*").alias("own"))
    )
    size = col("n_shingles")
    max_match_size = col("largest")
    size_bound = (
        ceil((size - zeroifnull("own")) * float(1 + 1 / matcher.similarity)) - size
    )
    bounds_df = texts_df.join(
        unique_shingle_counts_df, ["id", "version"], "left"
    ).withColumn("largest", size_bound)
    member_bounds_df = scratch.table(
        members_df.join(bounds_df.select("id", size, max_match_size), "id")
    )
    bounds_by_size_df = member_bounds_df.groupBy("group", size).agg(
        F.max(max_match_size).alias("largest")
    )
    group_bounds_df = bounds_by_size_df.groupBy("group").agg(
        collect_list(struct(size, max_match_size)).alias("sizes")
    )
    has_compatible_size = exists(
        "sizes",
        lambda other: (other["n_shingles"] <= max_match_size)
        & (size <= other["largest"]),
    )
    return (
        lookup_join(member_bounds_df, group_bounds_df, "group")
        .filter(has_compatible_size)
        .select(members_df.columns)
    )


@dataclass(frozen=True)
class _Matcher:
    """Executor-side logic for sketching texts and matching the documents within a tile."""

    similarity: Fraction
    shingle_words: int

    SKETCH = "n_shingles long, digest binary, registers binary, bands array<long>"

    def sketch(self, texts: pa.Array) -> dict:
        shingles, text_indices = self._sets(texts)
        registers = hyperminhash.sketch(shingles, text_indices, len(texts))
        band_keys = hyperminhash.compute_band_keys(
            registers, hyperminhash.choose_band_width(float(self.similarity))
        )
        sizes = np.bincount(text_indices, minlength=len(texts))
        shingle_sets = np.split(shingles, np.cumsum(sizes)[:-1])
        return {
            "n_shingles": sizes,
            "digest": [
                xxhash.xxh3_128_digest(shingle_set) if len(shingle_set) else None
                for shingle_set in shingle_sets
            ],
            "registers": [row.tobytes() for row in registers],
            "bands": to_list_array(
                band_keys.ravel(),
                np.arange(band_keys.size) // band_keys.shape[1],
                len(texts),
            ),
        }

    def shingles(self, texts: pa.Array) -> dict:
        shingles, text_indices = self._sets(texts)
        return {
            "shingles": to_list_array(shingles.view(np.int64), text_indices, len(texts))
        }

    def link(self, tile: pa.Table) -> pa.Table:
        """Return edges from each ``label`` to the smallest one reachable through verified matches."""
        labels = tile["label"].to_numpy().copy()
        sides = tile["side"].to_numpy()
        sizes = tile["n_shingles"].to_numpy()
        registers = binary_to_matrix(tile["registers"], np.uint16)
        leading_zero_probs = hyperminhash.leading_zero_probabilities(sizes)
        shingle_sets = None
        for query_index in range(len(tile) - 1):
            later_rows = slice(query_index + 1, None)
            is_candidate = (sides[later_rows] == -sides[query_index]) & (
                labels[later_rows] != labels[query_index]
            )
            candidate_indices = query_index + 1 + np.flatnonzero(is_candidate)
            estimates, num_used_buckets = hyperminhash.estimate_jaccard(
                registers, leading_zero_probs, query_index, candidate_indices
            )
            candidate_indices = candidate_indices[
                hyperminhash.may_reach_threshold(
                    estimates, num_used_buckets, float(self.similarity)
                )
            ]
            if not len(candidate_indices):
                continue
            shingle_sets = shingle_sets or _PackedSets(
                self._sets(tile["text"].combine_chunks())[0], sizes
            )
            intersection_sizes = shingle_sets.overlaps(query_index, candidate_indices)
            union_sizes = (
                sizes[query_index] + sizes[candidate_indices] - intersection_sizes
            )
            is_similar = (
                intersection_sizes * self.similarity.denominator
                >= union_sizes * self.similarity.numerator
            )
            if is_similar.any():
                labels_to_merge = labels[[query_index, *candidate_indices[is_similar]]]
                labels[np.isin(labels, labels_to_merge)] = labels_to_merge.min()
        edges = pa.table({"id": tile["label"], "other": labels})
        return edges.filter(labels != tile["label"].to_numpy())

    def _sets(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return each text's distinct shingle hashes, sorted, and the text index of each hash."""
        words = split_words(pc.ascii_lower(texts))
        shingle_lengths = np.minimum(words.counts(), self.shingle_words)
        shingle_counts = np.where(
            shingle_lengths > 0, words.counts() - shingle_lengths + 1, 0
        )
        text_indices = np.repeat(np.arange(len(texts)), shingle_counts)
        hashes = rolling_hashes(
            words.hashes(),
            concat_ranges(words.offsets[:-1], shingle_counts),
            shingle_lengths[text_indices],
        )
        return unique_counts_per_text(hashes, text_indices)[:2]


class _PackedSets:
    """Dictionary-encoded sets stored in one flat array, for fast one-to-many intersection counts."""

    def __init__(self, elements: np.ndarray, sizes: np.ndarray):
        encoded = pa.array(elements).dictionary_encode()
        self._numbers = encoded.indices.to_numpy()
        self._marks = np.zeros(len(encoded.dictionary), bool)
        self._sizes = sizes
        self._starts = np.cumsum(sizes) - sizes

    def overlaps(self, query_index: int, candidate_indices: np.ndarray) -> np.ndarray:
        """Return the size of the query set's intersection with each candidate set."""
        query_elements = self._numbers[
            self._starts[query_index] : self._starts[query_index]
            + self._sizes[query_index]
        ]
        sizes = self._sizes[candidate_indices]
        self._marks[query_elements] = True
        is_shared = self._marks[
            self._numbers[concat_ranges(self._starts[candidate_indices], sizes)]
        ]
        self._marks[query_elements] = False
        return np.add.reduceat(is_shared, np.cumsum(sizes) - sizes, dtype=np.int64)
