"""Group embeddings by cosine similarity, using binary codes and Hamming-space hash tables.

1. Iterative quantisation is fitted on a bounded sample, and every vector is encoded.
2. Only the codes are indexed. Two vectors are a candidate pair if they share a key and their full
   codes are within the Hamming radius. A pair counts only in the first table where it collides.
3. Vectors with a candidate are joined back in, and pairs are verified by exact cosine similarity.
   Each task emits an edge count per vector and enough edges to span each component.

A large cluster of near-duplicates would need a quadratic number of comparisons. Such clusters are
detected in the sample, and each gets a pivot. Vectors within half the threshold angle of a pivot
form a *clique*: by the triangle inequality all pairs are linked, so they are counted instead of
compared.
"""

import math
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    broadcast,
    coalesce,
    col,
    desc,
    exists,
    forall,
    lit,
    pmod,
    posexplode,
    size,
    struct,
    xxhash64,
    zeroifnull,
)

from reelwright.llm.batches import to_list_array, binary_to_matrix
from reelwright.llm.columns import column
from reelwright.llm.components import find_connected_components, label_local_components
from reelwright.llm.quantisation import (
    Quantiser,
    fit_quantiser,
    compute_table_keys,
    unit,
)
from reelwright.llm.tiles import find_oversized_groups, assign_to_tiles
from reelwright.runtime import Scratch, scratch_table

COSINE_THRESHOLD = 0.9
TARGET_RECALL = 0.99
SAMPLE_ROWS = 8_192
SEGMENT_ROWS = 768

# Key length is chosen to give about this many vectors per bucket, subject to _MIN_KEY_BITS.
_BUCKET_ROWS = 128
_MIN_KEY_BITS = 6

_MAX_PIVOTS = 256
_MIN_PIVOT_ROWS = 8

_INDEXED_SCHEMA = "id long, size int, lump long, code binary, keys array<long>"


def group_similar_embeddings(
    vectors: DataFrame,
    *,
    cosine: float = COSINE_THRESHOLD,
    recall: float = TARGET_RECALL,
    sample_rows: int = SAMPLE_ROWS,
    segment_rows: int = SEGMENT_ROWS,
    id_column: str = "vec_id",
    vector_column: str = "embedding",
) -> DataFrame:
    """Return each row's integer id with ``n_links``, ``component_id`` and ``kept``.

    Two vectors are linked if the index retrieves the pair and their double-precision cosine
    similarity is at least ``cosine``. The index is fitted on at most ``sample_rows`` vectors but
    contains all vectors. It achieves ``recall`` for pairs exactly at the threshold, and higher
    recall for closer pairs. ``component_id`` is the smallest id in the connected component, and
    ``kept`` marks that vector.

    Vectors that are null, empty or zero, contain a null or non-finite element or have a null id are
    never linked, nor are vectors of different dimensions. Rows with the same id are deduplicated to
    their minimum vector, and all get its result. Other columns are ignored. Each task compares
    blocks of about ``segment_rows`` by ``segment_rows`` vectors at a time.
    """
    if not 0 < cosine <= 1 or not 0 < recall < 1:
        raise ValueError("The cosine must be in (0, 1] and the recall in (0, 1)")
    with Scratch() as scratch:
        valid_df = scratch.table(
            select_valid_vectors(vectors, id_column, vector_column)
        )
        index = _fit_index(valid_df, cosine, recall, sample_rows)
        indexed = scratch.table(valid_df.mapInArrow(index.encode, _INDEXED_SCHEMA))

        members = indexed.select("*", posexplode("keys").alias("table", "key")).select(
            struct("table", "key", "size").alias("group"), "id", "lump", "code"
        )
        members = members.withColumn("weight", lit(1))
        tiles = assign_to_tiles(
            members, find_oversized_groups(members, segment_rows)
        ).drop("weight")
        searcher = _BucketSearcher(
            index.quantiser.key_bits, index.quantiser.radius, cosine
        )
        candidates = tiles.groupBy("tile").applyInArrow(
            lambda t: searcher.retrieve(t), tiles.schema
        )
        verified_edges = (
            candidates.join(valid_df, "id")
            .groupBy("tile")
            .applyInArrow(
                lambda t: searcher.rerank(t), "id long, other long, n_links long"
            )
        )

        clique_members = indexed.filter(col("lump").isNotNull())
        cliques = clique_members.groupBy("lump").agg(
            F.min("id").alias("other"), (F.count("*") - 1).alias("n_links")
        )
        clique_edges = clique_members.join(broadcast(cliques), "lump").select(
            verified_edges.columns
        )
        edges = scratch.table(verified_edges.union(clique_edges))
        degrees = edges.groupBy("id").agg(F.sum("n_links").alias("n_links"))
        components = find_connected_components(
            edges.filter(col("id") != col("other")), scratch
        )
        return scratch_table(
            vectors.select(column(id_column).cast("long").alias("id"))
            .join(degrees, "id", "left")
            .join(components, "id", "left")
            .select(
                col("id").alias(id_column),
                zeroifnull("n_links").alias("n_links"),
                coalesce("component", "id").alias("component_id"),
                col("component").isNull().alias("kept"),
            )
        )


def select_valid_vectors(
    vectors: DataFrame, id_column: str, vector_column: str
) -> DataFrame:
    """Return one ``id, vector`` row per non-null id that has a finite, non-zero vector."""
    df = vectors.select(
        column(id_column).cast("long").alias("id"),
        column(vector_column).alias("vector"),
    )
    is_finite = forall("vector", lambda value: F.abs(value.cast("double")) < math.inf)
    is_valid = is_finite & exists("vector", lambda value: value != 0)
    valid_df = df.filter(col("id").isNotNull() & is_valid)
    return valid_df.groupBy("id").agg(F.min("vector").alias("vector"))


def to_unit_matrix(vectors: pa.Array | pa.ChunkedArray) -> np.ndarray:
    """Convert equal-length lists to a double-precision matrix of unit vectors."""
    values = pc.list_flatten(vectors).cast(pa.float64()).to_numpy()
    return unit(values.reshape(len(vectors), -1))


@dataclass(frozen=True)
class _EmbeddingIndex:
    quantiser: Quantiser
    pivots: np.ndarray
    clique_cosine: float

    def encode(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            dims = batch["vector"].value_lengths()
            for dim in dims.unique():
                yield self._encode(batch.filter(pc.equal(dims, dim)))

    def _encode(self, batch: pa.RecordBatch) -> pa.RecordBatch:
        """Compute the codes, hash keys and clique ids for vectors of a single dimension.

        Vectors whose dimension differs from the index's are zero-padded and summed blockwise to
        match it, and are never assigned to a clique.
        """
        vectors = to_unit_matrix(batch["vector"])
        index_dim = len(self.quantiser.centre)
        num_rows, dim = vectors.shape
        padded = np.pad(vectors, [(0, 0), (0, -dim % index_dim)])
        projected = unit(padded.reshape(num_rows, -1, index_dim).sum(axis=1))
        bits = self.quantiser.encode(projected)
        keys = compute_table_keys(bits, self.quantiser.tables, self.quantiser.key_bits)
        similarities = np.column_stack(
            [np.full(num_rows, self.clique_cosine), projected @ self.pivots.T]
        )
        clique_ids = similarities.argmax(axis=1) * (dim == index_dim)
        return pa.record_batch(
            {
                "id": batch["id"],
                "size": np.full(num_rows, dim, np.int32),
                "lump": pa.array(clique_ids, mask=clique_ids == 0),
                "code": [row.tobytes() for row in np.packbits(bits, axis=1)],
                "keys": to_list_array(
                    keys.ravel(), np.arange(keys.size) // keys.shape[1], num_rows
                ),
            }
        )


def _fit_index(
    valid_df: DataFrame, cosine: float, recall: float, sample_rows: int
) -> _EmbeddingIndex:
    """Fit on a sample of the most common dimension, or on one basis vector if that is empty."""
    dim_counts = valid_df.groupBy(size("vector").alias("size")).count()
    dim, count = dim_counts.orderBy(desc("count"), "size").first() or (1, 0)
    # Downsample first, or every task would send a full sample to the task that applies the limit.
    is_sampled = pmod(xxhash64("id"), lit(max(count, 1))) < sample_rows
    downsampled = valid_df.filter((size("vector") == dim) & is_sampled)
    collected = (
        downsampled.orderBy(xxhash64("id")).limit(sample_rows).toArrow()["vector"]
    )
    sample = to_unit_matrix(collected) if len(collected) else np.eye(1, dim)

    # The epsilon prevents rounding errors from admitting a pair just below the threshold.
    clique_cosine = math.cos(math.acos(cosine) / 2) + 1e-9
    pivots, unclustered = _select_pivots(sample, clique_cosine)
    key_bits = max(_MIN_KEY_BITS, (count // _BUCKET_ROWS).bit_length())
    quantiser = fit_quantiser(
        np.vstack([unclustered, pivots]), cosine, key_bits, recall
    )
    return _EmbeddingIndex(quantiser, pivots, clique_cosine)


def _select_pivots(sample: np.ndarray, cosine: float) -> tuple[np.ndarray, np.ndarray]:
    """Return the centroids of the densest clusters in ``sample`` and the unclustered vectors."""
    blocks = np.array_split(sample, len(sample) // 256 + 1)
    density = np.concatenate(
        [(block @ sample.T >= cosine).sum(axis=1) for block in blocks]
    )
    unassigned = np.ones(len(sample), bool)
    pivots = []
    for seed in np.argsort(-density, kind="stable"):
        if density[seed] < _MIN_PIVOT_ROWS or len(pivots) == _MAX_PIVOTS:
            break
        if unassigned[seed]:
            neighbours = unassigned & (sample @ sample[seed] >= cosine)
            pivots.append(unit(sample[neighbours].sum(axis=0, keepdims=True))[0])
            unassigned &= sample @ pivots[-1] < cosine
    return np.reshape(pivots, (-1, sample.shape[1])), sample[unassigned]


@dataclass(frozen=True)
class _BucketSearcher:
    """Executor-side candidate retrieval and reranking for one tile of a hash table bucket."""

    key_bits: int
    radius: int
    cosine: float

    def retrieve(self, tile: pa.Table) -> pa.Table:
        return tile.filter(self._candidates(tile).any(axis=1))

    def rerank(self, tile: pa.Table) -> pa.Table:
        tile = tile.sort_by("id")
        ids = tile["id"].to_numpy()
        vectors = to_unit_matrix(tile["vector"])
        adjacency = np.triu(
            self._candidates(tile) & (vectors @ vectors.T >= self.cosine)
        )
        degrees = adjacency.sum(axis=0) + adjacency.sum(axis=1)
        roots = ids[label_local_components(len(ids), *np.nonzero(adjacency))]
        return pa.table({"id": ids, "other": roots, "n_links": degrees}).filter(
            degrees > 0
        )

    def _candidates(self, tile: pa.Table) -> np.ndarray:
        """Return a boolean matrix of the candidate pairs in a tile.

        A pair must be on opposite sides of the tile (or both on side 0), be within the Hamming
        radius, and share neither a clique nor a key in an earlier table.
        """
        bits = np.unpackbits(binary_to_matrix(tile["code"], np.uint8), axis=1)
        signs = bits.astype(np.float32) * 2 - 1
        is_candidate = signs @ signs.T >= bits.shape[1] - 2 * self.radius
        np.fill_diagonal(is_candidate, False)
        sides = tile["side"].to_numpy()
        clique_ids = tile["lump"].fill_null(0).to_numpy()
        is_candidate &= (sides[:, None] == -sides) & (
            (clique_ids[:, None] != clique_ids) | (clique_ids == 0)
        )
        for keys in compute_table_keys(
            bits, tile["group"][0]["table"].as_py(), self.key_bits
        ).T:
            is_candidate &= keys[:, None] != keys
        return is_candidate
