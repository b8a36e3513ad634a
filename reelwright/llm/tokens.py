"""Tokenizer for a public byte-level BPE vocabulary, loaded once and serialised with its tasks."""

import base64
import os
import re
from dataclasses import dataclass
from functools import cached_property

import tiktoken

DEFAULT_VOCABULARY = "byte_bpe_50k.tiktoken"

# Pre-tokenization pattern used by GPT-2-style byte-level BPE vocabularies.
SPLIT_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)

# The pre-tokenizer overflows its stack on very long runs, so texts are encoded in chunks. Where
# possible, a chunk ends between a word and a space, which is already a token boundary.
_TEXT_CHUNK_PATTERN = re.compile(r".{1,100000}(?:\Z|(?<=\S)(?= ))|.{100000}", re.DOTALL)


@dataclass
class Tokenizer:
    """BPE tokenizer. ``ranks`` holds a rank file's contents: a base64 token and its id per line."""

    ranks: bytes
    pattern: str = SPLIT_PATTERN

    @classmethod
    def load(cls, path: str | None = None) -> "Tokenizer":
        """Load a rank file, defaulting to ``DEFAULT_VOCABULARY`` in ``$TOKENIZER_DIR``."""
        path = path or os.path.join(os.environ["TOKENIZER_DIR"], DEFAULT_VOCABULARY)
        with open(path, "rb") as file:
            return cls(file.read())

    @cached_property
    def encoding(self) -> tiktoken.Encoding:
        pairs = map(bytes.split, self.ranks.splitlines())
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        return tiktoken.Encoding(
            "bpe", pat_str=self.pattern, mergeable_ranks=ranks, special_tokens={}
        )

    def encode(self, text: str | None) -> list[int]:
        tokens = []
        for chunk in _TEXT_CHUNK_PATTERN.findall(text or ""):
            tokens += self.encoding.encode_ordinary(chunk)
        return tokens

    def __getstate__(self) -> dict:
        return {"ranks": self.ranks, "pattern": self.pattern}
