"""Binary codes for unit vectors by iterative quantisation (Gong and Lazebnik, 2011).

Each code is split into substrings, each used as the key of one hash table (multi-index hashing,
Norouzi et al., 2012). A rotation yields at most one bit per dimension, so long codes need several.
"""

from dataclasses import dataclass

import numpy as np

_MAX_AXES = 64
_NUM_ITERATIONS = 30
_MAX_TABLES = 256

# Fraction of pairs at the cosine threshold whose full codes must be within the Hamming radius.
_RADIUS_QUANTILE = 0.999

# Number of pairs used to measure recall; drawn with replacement, so the sample can be smaller.
_NUM_TRIAL_PAIRS = 4_000


@dataclass(frozen=True)
class Quantiser:
    """Encodes vectors as binary codes holding ``tables`` hash keys of ``key_bits`` bits each.

    ``radius`` is the maximum Hamming distance allowed between the codes of similar vectors.
    """

    centre: np.ndarray
    projection: np.ndarray
    key_bits: int
    tables: int
    radius: int

    def encode(self, vectors: np.ndarray) -> np.ndarray:
        """Return one row of bits per unit vector."""
        return (vectors - self.centre) @ self.projection > 0


def compute_table_keys(bits: np.ndarray, num_tables: int, key_bits: int) -> np.ndarray:
    """Return each code's integer key in each of the first ``num_tables`` hash tables."""
    substrings = bits[:, : num_tables * key_bits].reshape(
        len(bits), num_tables, key_bits
    )
    return substrings @ (1 << np.arange(key_bits))


def fit_quantiser(
    sample: np.ndarray, cosine: float, key_bits: int, target_recall: float
) -> Quantiser:
    """Fit enough hash tables for ``target_recall`` of the pairs at ``cosine`` to share a key.

    Recall is measured empirically because centring changes angles and rotations may be correlated.
    If ``_MAX_TABLES`` tables miss the target, keys are shortened; a zero-bit key always meets it.
    """
    rng = np.random.default_rng(0)
    centre = sample.mean(axis=0) * len(sample) / (len(sample) + sample.shape[1])
    centred = sample - centre
    axes = np.linalg.eigh(centred.T @ centred).eigenvectors[:, -_MAX_AXES:]
    reduced = centred @ axes
    anchors, neighbours = _generate_pairs_at_cosine(cosine, sample, rng)

    projection = np.zeros((len(centre), 0))
    bit_diffs = np.zeros((len(anchors), 0), bool)
    for num_bits in range(key_bits, 0, -1):
        shares_key = np.zeros(len(anchors), bool)
        for end in range(num_bits, num_bits * _MAX_TABLES + 1, num_bits):
            while projection.shape[1] < end:
                new_axes = axes @ learn_rotation(reduced, rng)
                new_diffs = ((anchors - centre) @ new_axes > 0) != (
                    (neighbours - centre) @ new_axes > 0
                )
                projection = np.hstack([projection, new_axes])
                bit_diffs = np.hstack([bit_diffs, new_diffs])
            shares_key |= ~bit_diffs[:, end - num_bits : end].any(axis=1)
            if shares_key.mean() >= target_recall:
                radius = np.quantile(
                    bit_diffs.sum(axis=1), _RADIUS_QUANTILE, method="higher"
                )
                return Quantiser(
                    centre, projection, num_bits, end // num_bits, int(radius)
                )
    return Quantiser(centre, axes, 0, 1, axes.shape[1])


def learn_rotation(points: np.ndarray, rng: np.random.Generator) -> np.ndarray:
    """Learn a rotation that aligns centred ``points`` with the vertices of the binary hypercube."""
    rotation = np.linalg.qr(rng.standard_normal((points.shape[1],) * 2)).Q
    for _ in range(_NUM_ITERATIONS):
        codes = np.where(points @ rotation > 0, 1.0, -1.0)
        u, _, vt = np.linalg.svd(points.T @ codes)
        rotation = u @ vt
    return rotation


def unit(vectors: np.ndarray) -> np.ndarray:
    """L2-normalise each row without overflow; zero rows stay zero."""
    max_abs = np.abs(vectors).max(axis=1, keepdims=True)
    scaled = vectors / np.where(max_abs > 0, max_abs, 1)
    return scaled / np.maximum(np.linalg.norm(scaled, axis=1, keepdims=True), 1)


def _generate_pairs_at_cosine(
    cosine: float, sample: np.ndarray, rng: np.random.Generator
) -> tuple[np.ndarray, np.ndarray]:
    """Pair sampled vectors with copies rotated towards other samples to the given ``cosine``."""
    anchors, targets = (
        sample[rng.integers(len(sample), size=_NUM_TRIAL_PAIRS)] for _ in range(2)
    )
    targets = targets + rng.normal(scale=1e-3, size=targets.shape)
    orthogonal = unit(
        targets - anchors * (targets * anchors).sum(axis=1, keepdims=True)
    )
    return anchors, cosine * anchors + np.sqrt(1 - cosine**2) * orthogonal
