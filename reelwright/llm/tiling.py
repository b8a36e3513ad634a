"""Greedy string tiling with running Karp-Rabin matching (Wise, 1993)."""

from collections import defaultdict, deque
from typing import NamedTuple

import numpy as np

from reelwright.llm.words import rolling_hashes


class Tile(NamedTuple):
    pattern_start: int
    text_start: int
    length: int


def find_greedy_tiles(
    pattern: np.ndarray,
    text: np.ndarray,
    min_match: int,
    text_mask: np.ndarray | None = None,
) -> list[Tile]:
    """Cover ``pattern`` with the longest non-overlapping token runs that also occur in ``text``.

    Both are arrays of token hashes, and no token of either is used twice. Tiles have at least
    ``min_match`` tokens and may appear in any order. Length ties are broken by position in the
    pattern, then in the text. If given, ``text_mask`` selects the text tokens that tiles may use.

    Enumerating and extending every short match is quadratic on repetitive text, so each pass
    instead binary searches for the longest length at which unmarked n-grams still share a hash.
    """
    pattern_unmarked = np.ones(len(pattern), bool)
    text_unmarked = np.ones(len(text), bool) if text_mask is None else text_mask.copy()
    tiles = []
    max_length = min(len(pattern), len(text))

    def has_match(length: int) -> bool:
        hashes = _hash_unmarked_ngrams(pattern, pattern_unmarked, length)[1]
        return bool(hashes) and not set(hashes).isdisjoint(
            _hash_unmarked_ngrams(text, text_unmarked, length)[1]
        )

    while max_length >= min_match and has_match(min_match):
        length = max_length if has_match(max_length) else min_match
        while length < max_length:
            mid = (length + max_length + 1) // 2
            length, max_length = (
                (mid, max_length) if has_match(mid) else (length, mid - 1)
            )

        starts_by_hash = defaultdict(deque)
        for text_start, key in zip(*_hash_unmarked_ngrams(text, text_unmarked, length)):
            starts_by_hash[key].append(text_start)
        for pattern_start, key in zip(
            *_hash_unmarked_ngrams(pattern, pattern_unmarked, length)
        ):
            pattern_span = slice(pattern_start, pattern_start + length)
            while starts_by_hash[key] and pattern_unmarked[pattern_span].all():
                text_span = slice(
                    text_start := starts_by_hash[key].popleft(), text_start + length
                )
                if text_unmarked[text_span].all() and np.array_equal(
                    pattern[pattern_span], text[text_span]
                ):
                    pattern_unmarked[pattern_span] = text_unmarked[text_span] = False
                    tiles.append(Tile(pattern_start, text_start, length))
        max_length = length - 1
    return tiles


def _hash_unmarked_ngrams(
    tokens: np.ndarray, unmarked: np.ndarray, length: int
) -> tuple[list[int], list[int]]:
    """Return the start offsets and hashes of all n-grams of ``length`` unmarked tokens."""
    prefix_sums = np.concatenate([[0], np.cumsum(unmarked)])
    starts = np.flatnonzero(prefix_sums[length:] - prefix_sums[:-length] == length)
    return starts.tolist(), rolling_hashes(tokens, starts, length).tolist()
