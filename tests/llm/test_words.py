import numpy as np
import pyarrow as pa
from hypothesis import given
from hypothesis import strategies as st

from reelwright.llm import batches
from reelwright.llm.words import rolling_hashes, split_terms, split_words
from tests.llm.support import words_of

TEXTS = st.lists(
    st.none() | st.text(" \t\n\x0b\x0c\r\x1c\x85\xa0aBé😀", max_size=30), min_size=1
)


def to_word_lists(words):
    strings = words.strings.to_pylist()
    return [strings[start:end] for start, end in zip(words.offsets, words.offsets[1:])]


@given(TEXTS)
def test_splits_words_on_ascii_whitespace_only(texts):
    sliced = pa.array(["left out", *texts], pa.string())[1:]
    assert to_word_lists(split_words(sliced)) == list(map(words_of, texts))


def test_terms_ignore_case_and_punctuation_in_any_script():
    texts = pa.array(["left out", "¿QUÉ—pasa?  It's 4.5", None, "«Да»…"])[1:]
    assert to_word_lists(split_terms(texts)) == [
        ["qué", "pasa", "it", "s", "4", "5"],
        [],
        ["да"],
    ]
    assert to_word_lists(split_terms(pa.array([None], pa.string()))) == [[]]


@given(TEXTS, st.integers(1, 4))
def test_rolling_hashes_are_equal_iff_ngrams_are_equal(texts, window_size):
    words = split_words(pa.array(texts, pa.string()))
    _, starts = words.windows(window_size)
    hashes = rolling_hashes(words.hashes(), starts, window_size).tolist()
    ngrams = [
        ngram
        for tokens in to_word_lists(words)
        for ngram in zip(*(tokens[offset:] for offset in range(window_size)))
    ]
    assert len(ngrams) == len(hashes)
    assert len(set(ngrams)) == len(set(hashes)) == len(set(zip(ngrams, hashes)))


def test_chunks_preserve_texts_and_are_size_bounded():
    texts = ["a" * 3_000_000, None, *["b" * 5_000] * 900, ""]
    chunks = list(batches.iter_chunks(pa.array(texts)))
    assert sum((chunk.to_pylist() for chunk in chunks), []) == texts
    assert np.max([chunk.nbytes for chunk in chunks[1:]]) < 1.1 * batches.CHUNK_BYTES
