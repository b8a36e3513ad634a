"""HyperMinHash sketches (Yu and Weber, 2017) and LSH band keys for sets of 64-bit hashes.

The top bits of a hash select one of ``NUM_BUCKETS`` buckets. Each bucket stores its minimum hash as
a 16-bit floating-point register: the leading-zero count plus one, followed by the ``MANTISSA_BITS``
bits after the first set bit. An empty bucket stores 0.
"""

import numpy as np

from reelwright.llm.words import splitmix64

BUCKET_BITS = 8
NUM_BUCKETS = 1 << BUCKET_BITS
MANTISSA_BITS = 10

# Number of hash bits used for ordering within a bucket; a double represents them exactly.
_VALUE_BITS = 53

# Maximum probability that a pair exactly at the similarity threshold shares no band.
_MAX_FALSE_NEGATIVE_RATE = 1e-5

# A pair is verified unless its estimate is this many standard errors below the threshold.
_MARGIN_STANDARD_ERRORS = 5.5

# For each bucket, the order in which other buckets are probed for a value when it is empty.
_DENSIFICATION_PROBE_ORDER = np.argsort(
    splitmix64(np.arange(NUM_BUCKETS**2, dtype=np.uint64)).reshape(
        NUM_BUCKETS, NUM_BUCKETS
    )
).astype(np.uint8)


def sketch(hashes: np.ndarray, set_indices: np.ndarray, num_sets: int) -> np.ndarray:
    """Return one row of registers per set; ``set_indices`` maps each hash to its set."""
    empty_sentinel = 1 << _VALUE_BITS
    flat_indices = set_indices * NUM_BUCKETS + (hashes >> (64 - BUCKET_BITS)).astype(
        np.intp
    )
    minima = np.full(num_sets * NUM_BUCKETS, empty_sentinel, np.uint64)
    np.minimum.at(minima, flat_indices, (hashes & (empty_sentinel - 1)) | 1)
    fractions, exponents = np.frexp(minima / empty_sentinel)
    mantissas = ((2 * fractions - 1) * (1 << MANTISSA_BITS)).astype(np.int32)
    return (
        (((1 - exponents) << MANTISSA_BITS) | mantissas)
        .astype(np.uint16)
        .reshape(-1, NUM_BUCKETS)
    )


def choose_band_width(threshold: float) -> int:
    """Return the largest band width that meets the false-negative target at ``threshold``."""
    widths = range(1, NUM_BUCKETS + 1)
    valid_widths = [
        width
        for width in widths
        if (1 - threshold**width) ** (NUM_BUCKETS // width) <= _MAX_FALSE_NEGATIVE_RATE
    ]
    return max(valid_widths, default=1)


def compute_band_keys(registers: np.ndarray, width: int) -> np.ndarray:
    """Return each sketch's LSH keys, hashing each band of ``width`` registers with its position."""
    num_bands = NUM_BUCKETS // width
    position_salts = np.arange(NUM_BUCKETS, dtype=np.uint64) << 16
    register_hashes = splitmix64(_densify(registers) + position_salts)[
        :, : num_bands * width
    ]
    return register_hashes.reshape(-1, num_bands, width).sum(axis=2).view(np.int64)


def leading_zero_probabilities(set_sizes: np.ndarray) -> np.ndarray:
    """Return the probability of each leading-zero count in a bucket, for each set size."""
    bounds = 0.5 ** np.arange(_VALUE_BITS) / NUM_BUCKETS
    return np.diff(np.exp(np.outer(set_sizes, np.log1p(-bounds))))


def estimate_jaccard(
    registers: np.ndarray,
    leading_zero_probs: np.ndarray,
    query_index: int,
    candidate_indices: np.ndarray,
) -> tuple[np.ndarray, np.ndarray]:
    """Return the query's estimated Jaccard similarity to each candidate and the bucket count used.

    Different hashes can compress to the same register value. The expected number of collisions,
    derived from the sets' ``leading_zero_probabilities``, is subtracted from the match count.
    """
    is_nonempty = registers[query_index] != 0
    candidate_registers = registers[candidate_indices]
    matches = np.count_nonzero(
        (candidate_registers == registers[query_index]) & is_nonempty, axis=1
    )
    num_used_buckets = np.count_nonzero(
        (candidate_registers != 0) | is_nonempty, axis=1
    )
    expected_collisions = (
        (leading_zero_probs[candidate_indices] @ leading_zero_probs[query_index])
        * NUM_BUCKETS
        / (1 << MANTISSA_BITS)
    )
    return (matches - expected_collisions) / num_used_buckets, num_used_buckets


def may_reach_threshold(
    estimates: np.ndarray, num_used_buckets: np.ndarray, threshold: float
) -> np.ndarray:
    """Return whether each estimate could reach ``threshold``, allowing for estimation error."""
    standard_error = np.sqrt(threshold * (1 - threshold) / num_used_buckets)
    return (
        estimates
        >= threshold - _MARGIN_STANDARD_ERRORS * standard_error - 1 / num_used_buckets
    )


def _densify(registers: np.ndarray) -> np.ndarray:
    """Fill empty buckets from others (Shrivastava, 2017) so short texts do not all share bands."""
    dense = registers.copy()
    rows, buckets = np.nonzero((registers == 0) & registers.any(axis=1, keepdims=True))
    for probe_buckets in _DENSIFICATION_PROBE_ORDER.T:
        if not len(rows):
            break
        dense[rows, buckets] = probed_values = registers[rows, probe_buckets[buckets]]
        rows = rows[probed_values == 0]
        buckets = buckets[probed_values == 0]
    return dense
