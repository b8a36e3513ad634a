"""Vectorised word tokenization and n-gram hashing for batches of texts."""

from typing import NamedTuple

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

from reelwright.llm.batches import concat_ranges

# An odd base for Karp-Rabin hashes modulo 2**64, and its modular inverse.
_HASH_BASE = 0x9E3779B97F4A7C15
_HASH_BASE_INVERSE = pow(_HASH_BASE, -1, 1 << 64)

_ASCII_NON_ALNUM_TO_SPACE = bytes(
    code if code > 127 or chr(code).isalnum() else ord(" ") for code in range(256)
)


class TokenizedTexts(NamedTuple):
    """The flattened words of a batch of texts; text ``i`` spans ``offsets[i]:offsets[i + 1]``."""

    strings: pa.Array
    offsets: np.ndarray

    def counts(self) -> np.ndarray:
        return np.diff(self.offsets)

    def owners(self) -> np.ndarray:
        """Return the index of the text that each word belongs to."""
        return np.repeat(np.arange(len(self.offsets) - 1), self.counts())

    def hashes(self) -> np.ndarray:
        """Return a 64-bit hash of each word. Each distinct word is hashed only once in Python."""
        encoded = self.strings.dictionary_encode()
        return hash_strings(encoded.dictionary)[encoded.indices.to_numpy()]

    def windows(self, size: int) -> tuple[np.ndarray, np.ndarray]:
        """Return the text index and start position of every ``size``-word window within a text."""
        n_windows = np.maximum(self.counts() - size + 1, 0)
        return np.repeat(np.arange(len(n_windows)), n_windows), concat_ranges(
            self.offsets[:-1], n_windows
        )


def split_words(texts: pa.Array) -> TokenizedTexts:
    """Split texts on ASCII whitespace without normalising them. Null texts yield no words."""
    token_lists = pc.ascii_split_whitespace(texts.fill_null(""))
    tokens = token_lists.flatten()
    is_word = pc.binary_length(tokens).to_numpy() > 0
    cumulative_counts = np.concatenate([[0], np.cumsum(is_word)])
    return TokenizedTexts(
        tokens.filter(is_word), cumulative_counts[token_lists.offsets.to_numpy()]
    )


def split_terms(texts: pa.Array) -> TokenizedTexts:
    """Split texts into lowercase alphanumeric tokens, ignoring case and punctuation."""
    return split_words(normalize_terms(texts))


def normalize_terms(texts: pa.Array) -> pa.Array:
    """Lowercase texts and replace every character except letters, marks and digits with a space."""
    lowered = pc.utf8_lower(texts.fill_null(""))
    cleaned = pc.replace_substring_regex(lowered, r"[^\x00-\x7F\p{L}\p{M}\p{N}]", " ")
    validity, offsets, data = cleaned.buffers()
    translated_data = pa.py_buffer(
        data.to_pybytes().translate(_ASCII_NON_ALNUM_TO_SPACE)
    )
    return pa.Array.from_buffers(
        cleaned.type, len(cleaned), [validity, offsets, translated_data]
    )


def hash_strings(strings: pa.Array) -> np.ndarray:
    values = strings.cast(pa.large_binary()).to_numpy(zero_copy_only=False)
    return np.fromiter(map(xxhash.xxh3_64_intdigest, values), np.uint64, len(values))


def rolling_hashes(
    hashes: np.ndarray, starts: np.ndarray, lengths: np.ndarray | int
) -> np.ndarray:
    """Compute the Karp-Rabin hash of each window of word hashes, in constant time per window."""
    prefix_sums = np.zeros(len(hashes) + 1, np.uint64)
    np.cumsum(hashes * _powers(_HASH_BASE, len(hashes)), out=prefix_sums[1:])
    window_sums = prefix_sums[starts + lengths] - prefix_sums[starts]
    window_sums *= _powers(_HASH_BASE_INVERSE, len(hashes))[starts]
    return splitmix64(window_sums)


def splitmix64(values: np.ndarray) -> np.ndarray:
    """Apply the SplitMix64 finaliser, a bijection where each output bit depends on all input bits."""
    values = (values ^ (values >> 30)) * 0xBF58476D1CE4E5B9
    values = (values ^ (values >> 27)) * 0x94D049BB133111EB
    return values ^ (values >> 31)


def unique_counts_per_text(
    values: np.ndarray, text_indices: np.ndarray
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Return each text's sorted unique values, with their text indices and counts.

    ``text_indices`` must be sorted in ascending order.
    """
    values = values.copy()
    boundaries = np.flatnonzero(np.diff(text_indices, prepend=-1, append=-1))
    for start, end in zip(boundaries, boundaries[1:]):
        values[start:end].sort()
    is_first = np.ones(len(values), bool)
    is_first[1:] = (values[1:] != values[:-1]) | (text_indices[1:] != text_indices[:-1])
    first_indices = np.flatnonzero(is_first)
    return (
        values[first_indices],
        text_indices[first_indices],
        np.diff(first_indices, append=len(values)),
    )


def _powers(base: int, count: int) -> np.ndarray:
    return np.cumprod(np.full(count, base, np.uint64))
