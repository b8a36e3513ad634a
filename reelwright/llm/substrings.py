"""Removes passages that occur in an earlier document, using a count-min sketch as a prefilter.

Most word windows in a corpus occur once, and grouping them all would shuffle many times the corpus
size. Instead, documents are hash-partitioned into bounded-size blocks, which are read three times:

1. Each block counts its windows in a local sketch. The sketches are merged to find the candidates:
   windows estimated to occur at least twice. The sketch never underestimates.
2. Only the candidates are grouped exactly, by a SHA-256 digest of their words, to find the first
   document that contains each.
3. Each block removes the windows that occur in an earlier document.

A sketch of the whole corpus is too large for one machine, so it is never broadcast. It is split
into bounded-size shards, and a window's hash selects a shard and the counters within it. A block
sends each shard its part of the sketch in sparse form, at four bytes per window. In both shuffles,
windows are deduplicated within each block first, so a common passage does not cause task skew.
"""

import hashlib
import math
import re
from collections.abc import Callable
from dataclasses import dataclass
from itertools import compress

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    coalesce,
    col,
    lit,
    octet_length,
    pmod,
    struct,
    xxhash64,
    zeroifnull,
)
from pyspark.sql.types import StructType

from reelwright.llm.columns import column, columns_except
from reelwright.llm.words import rolling_hashes, splitmix64, split_words

WINDOW_WORDS = 50
BLOCK_BYTES = 4 << 20

# A shard needs far less memory per window than a block; fewer shards give larger shuffle records.
_BLOCKS_PER_SHARD = 4

# Sketch rows, and counters per row for each entry: a 1% false positive rate on unique windows.
_SKETCH_DEPTH = 3
_SKETCH_WIDTH_PER_ENTRY = 4

# A window's 128-bit digest and ``doc``, its document. Blocks send only their first occurrence.
_OCCURRENCE_DTYPE = np.dtype([("high", "u8"), ("low", "u8"), ("doc", "i8")])
_MAX_ID_SENTINEL = np.iinfo(np.int64).max

_SHARD_BATCH_SCHEMA = "shard int, block int, first int, records binary"
_SHARD_RESULT_SCHEMA = "block int, numbers binary"
_RESULT_SCHEMA = (
    "n_words long, n_removed long, removed array<struct<start: long, end: long>>"
)
_SPAN_ARROW_TYPE = pa.struct([("start", pa.int64()), ("end", pa.int64())])


def remove_repeated_passages(
    docs: DataFrame,
    *,
    window: int = WINDOW_WORDS,
    block_bytes: int = BLOCK_BYTES,
    id_column: str = "doc_id",
    text_column: str = "text",
) -> DataFrame:
    """Remove each run of ``window`` words that also occurs in a document with a smaller integer id.

    Words are split on ASCII whitespace and compared without normalisation. Windows are matched
    against the original input, not the deduplicated text. Every row is returned with its text
    deduplicated and with ``n_words``, ``n_removed`` and ``removed``, the spans of removed words
    (0-based, end exclusive). These overwrite existing columns of the same names. Retained words
    keep their trailing whitespace.

    Texts with nothing to remove, including null, empty and short ones, are unchanged. Repeats
    within one document, or between rows with the same id, are retained. Null ids sort last.
    A task needs memory of about 25 times ``block_bytes`` or the longest text, whichever is larger;
    larger blocks produce fewer, larger shuffle records.
    """
    if window < 1:
        raise ValueError("A window needs at least one word")
    text = column(text_column).cast("string")
    total_bytes = docs.agg(F.sum(zeroifnull(octet_length(text)) + 100)).first()[0]
    num_blocks = math.ceil((total_bytes or 1) / block_bytes)
    passes = _DedupPasses(window, math.ceil(num_blocks / _BLOCKS_PER_SHARD))

    added_fields = StructType.fromDDL(_RESULT_SCHEMA)
    passthrough_columns = columns_except(docs, [text_column, *added_fields.names])
    blocks = docs.select(
        pmod(xxhash64(column(id_column), text), lit(num_blocks))
        .cast("int")
        .alias("block"),
        coalesce(column(id_column).cast("long"), lit(_MAX_ID_SENTINEL)).alias("doc"),
        text.alias("text"),
        struct(*map(column, passthrough_columns)).alias("row"),
    )

    # Spark shuffles the blocks once and reuses that exchange for all three passes.
    def cogroup_with_blocks(df: DataFrame):
        return blocks.groupBy("block").cogroup(df.groupBy("block"))

    sketches = blocks.groupBy("block").applyInArrow(
        lambda rows: passes.sketch(rows), _SHARD_BATCH_SCHEMA
    )
    candidates = _evaluate_shards(sketches, np.uint32, _estimate_repeated)
    occurrences = cogroup_with_blocks(candidates).applyInArrow(
        lambda a, b: passes.claim(a, b), _SHARD_BATCH_SCHEMA
    )
    duplicates = _evaluate_shards(occurrences, _OCCURRENCE_DTYPE, _is_later_occurrence)
    shard_results = candidates.withColumn("exact", lit(False)).union(
        duplicates.withColumn("exact", lit(True))
    )
    schema = StructType([blocks.schema["row"], blocks.schema["text"], *added_fields])
    deduped = cogroup_with_blocks(shard_results).applyInArrow(
        lambda a, b: passes.cut(a, b), schema
    )
    return deduped.select(
        *(
            (col("row")[name] if name in passthrough_columns else col("text")).alias(
                name
            )
            for name in columns_except(docs, added_fields.names)
        ),
        *added_fields.names,
    )


def drop_repeated_passages(
    docs: DataFrame, *, id_column: str = "doc_id", text_column: str = "text", **options
) -> DataFrame:
    """Apply ``remove_repeated_passages``, keeping the input columns and dropping emptied rows."""
    other_columns = struct(*map(column, columns_except(docs, [text_column])))
    nested = docs.select(
        column(id_column).alias("doc_id"),
        column(text_column).alias("text"),
        other_columns.alias("others"),
    )
    deduped = remove_repeated_passages(nested, **options)
    retained = deduped.filter(
        (col("n_removed") == 0) | (col("n_removed") < col("n_words"))
    )
    flattened = retained.select("others.*", col("text").alias(text_column))
    return flattened.select(*map(column, docs.columns))


@dataclass(frozen=True)
class _DedupPasses:
    """Per-block logic for each of the three deduplication passes."""

    window: int
    shards: int

    def sketch(self, rows: pa.Table) -> pa.Table:
        """Emit an entry per key: 31 bits within its shard, then a repeated-in-this-block bit."""
        block = _BlockWindows(rows, self.window, self.shards)
        entries = (block.keys << 1).astype(np.uint32) | (block.key_counts > 1)
        return _build_shard_batches(rows, block.keys >> 31, entries)

    def claim(self, rows: pa.Table, candidates: pa.Table) -> pa.Table:
        block = _BlockWindows(rows, self.window, self.shards)
        first_occurrences, _ = _find_first_occurrences(
            block.claims(block.windows_with(_numbers(candidates)))
        )
        return _build_shard_batches(
            rows,
            ((first_occurrences["high"] >> 32) * self.shards) >> 32,
            first_occurrences,
        )

    def cut(self, rows: pa.Table, shard_results: pa.Table) -> pa.Table:
        block = _BlockWindows(rows, self.window, self.shards)
        windows = block.windows_with(
            _numbers(shard_results.filter(pc.invert(shard_results["exact"])))
        )
        occurrences = block.claims(windows)
        first_occurrences, inverse = _find_first_occurrences(occurrences)
        seen_earlier = np.zeros(len(first_occurrences), bool)
        seen_earlier[_numbers(shard_results.filter(shard_results["exact"]))] = True
        is_duplicate = seen_earlier[inverse] | (
            occurrences["doc"] > first_occurrences["doc"][inverse]
        )

        coverage_deltas = np.zeros(len(block.words.strings) + 1, np.int32)
        coverage_deltas[block.starts[windows[is_duplicate]]] += 1
        coverage_deltas[block.starts[windows[is_duplicate]] + self.window] -= 1
        removal_masks = np.split(
            np.cumsum(coverage_deltas[:-1]) > 0, block.words.offsets[1:-1]
        )
        texts = rows["text"].cast(pa.large_binary()).to_numpy()
        deduped_texts = pa.array(map(_remove_words, texts, removal_masks), pa.binary())
        return pa.table(
            {
                "row": rows["row"],
                "text": deduped_texts.view(pa.string()).cast(rows["text"].type),
                "n_words": block.words.counts(),
                "n_removed": [np.count_nonzero(mask) for mask in removal_masks],
                "removed": pa.array(
                    map(_mask_to_spans, removal_masks), pa.list_(_SPAN_ARROW_TYPE)
                ),
            }
        )


class _BlockWindows:
    """The word windows of a block's documents and their distinct sketch keys, sorted ascending."""

    def __init__(self, rows: pa.Table, window: int, num_shards: int):
        self._window = window
        self._docs = rows["doc"].to_numpy()
        self.words = split_words(rows["text"].combine_chunks())
        self._owners, self.starts = self.words.windows(window)
        keys = rolling_hashes(self.words.hashes(), self.starts, window) % (
            num_shards << 31
        )
        self.keys, self._key_of, self.key_counts = np.unique(
            keys, return_inverse=True, return_counts=True
        )

    def windows_with(self, key_indices: np.ndarray) -> np.ndarray:
        key_mask = np.zeros(len(self.keys), bool)
        key_mask[key_indices] = True
        return np.flatnonzero(key_mask[self._key_of])

    def claims(self, windows: np.ndarray) -> np.ndarray:
        """Return an occurrence record (digest and document id) for each of the given windows."""
        strings = self.words.strings.cast(pa.binary())
        joined = pc.binary_join(
            pa.ListArray.from_arrays([0, len(strings)], strings), b" "
        )
        text = joined[0].as_py()
        byte_offsets = np.concatenate(
            [[0], np.cumsum(pc.binary_length(strings).to_numpy() + 1)]
        )
        starts = self.starts[windows]
        spans = zip(
            memoryview(byte_offsets[starts]),
            memoryview(byte_offsets[starts + self._window] - 1),
        )
        digests = np.fromiter(
            (hashlib.sha256(text[begin:end]).digest() for begin, end in spans),
            "S16",
            len(windows),
        ).view(np.uint64)
        fields = [digests[0::2], digests[1::2], self._docs[self._owners[windows]]]
        return np.rec.fromarrays(fields, dtype=_OCCURRENCE_DTYPE).view(np.ndarray)


def _estimate_repeated(entries: np.ndarray) -> np.ndarray:
    """Merge a shard's entries into a count-min sketch and flag those estimated to repeat."""
    keys, counts = entries >> 1, (entries & 1) + 1
    is_repeated = np.ones(len(entries), bool)
    for row in range(_SKETCH_DEPTH):
        counters = np.zeros(_SKETCH_WIDTH_PER_ENTRY * len(entries), np.uint32)
        cells = (splitmix64(keys + np.uint64(row << 32)) % len(counters)).view(np.int64)
        np.add.at(counters, cells, counts)
        is_repeated &= counters[cells] >= 2
    return is_repeated


def _find_first_occurrences(claims: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the lowest-id occurrence per digest, sorted by digest, and the inverse indices."""
    order = np.lexsort((claims["doc"], claims["low"], claims["high"]))
    high = claims["high"][order]
    low = claims["low"][order]
    is_first = np.ones(len(claims), bool)
    is_first[1:] = (high[1:] != high[:-1]) | (low[1:] != low[:-1])
    inverse = np.empty(len(claims), np.intp)
    inverse[order] = np.cumsum(is_first) - 1
    return claims[order[is_first]], inverse


def _is_later_occurrence(claims: np.ndarray) -> np.ndarray:
    first_occurrences, inverse = _find_first_occurrences(claims)
    return claims["doc"] > first_occurrences["doc"][inverse]


def _build_shard_batches(
    rows: pa.Table, shard_ids: np.ndarray, records: np.ndarray
) -> pa.Table:
    """Pack a block's shard-sorted records into one row per shard, with its offset in ``first``."""
    unique_shards, offsets, sizes = np.unique(
        shard_ids, return_index=True, return_counts=True
    )
    packed = [
        records[offset : offset + size].tobytes()
        for offset, size in zip(offsets, sizes)
    ]
    return pa.table(
        {
            "shard": unique_shards.astype(np.int32),
            "block": pa.repeat(rows["block"][0], len(unique_shards)),
            "first": offsets.astype(np.int32),
            "records": pa.array(packed, pa.binary()),
        }
    )


def _evaluate_shards(
    shard_batches: DataFrame,
    record_dtype: np.dtype,
    predicate: Callable[[np.ndarray], np.ndarray],
) -> DataFrame:
    """Apply ``predicate`` to all records of each shard; return the matching indices per block."""

    def evaluate_shard(shard: pa.Table) -> pa.Table:
        batches = [
            np.frombuffer(records, record_dtype)
            for records in shard["records"].to_numpy()
        ]
        masks = np.split(
            predicate(np.concatenate(batches)), np.cumsum(list(map(len, batches)))[:-1]
        )
        indices = [
            (np.flatnonzero(mask) + offset).astype(np.int32).tobytes() or None
            for mask, offset in zip(masks, shard["first"].to_numpy())
        ]
        results = {"block": shard["block"], "numbers": pa.array(indices, pa.binary())}
        return pa.table(results).drop_null()

    return shard_batches.groupBy("shard").applyInArrow(
        evaluate_shard, _SHARD_RESULT_SCHEMA
    )


def _numbers(shard_results: pa.Table) -> np.ndarray:
    return np.frombuffer(b"".join(shard_results["numbers"].to_numpy()), np.int32)


def _remove_words(text: bytes | None, gone: np.ndarray) -> bytes | None:
    if not gone.any():
        return text
    return b"".join(compress(re.findall(rb"\S+\s*", text), (~gone).tolist())).rstrip()


def _mask_to_spans(gone: np.ndarray) -> list[tuple[int, int]]:
    if not gone.any():
        return []
    edges = np.flatnonzero(np.diff(gone, prepend=False, append=False)).tolist()
    return list(zip(edges[0::2], edges[1::2]))
