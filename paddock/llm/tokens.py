"""Byte-level BPE ids of texts, fast on long runs of prose.

A token never reaches from a printed character into the white space after it, so
a text may be encoded word by word at its spaces and the ids joined. Frequent
words are encoded once per Python worker and looked up afterwards.
"""

from __future__ import annotations

import base64
import functools
import os
from pathlib import Path

import numpy as np
import tiktoken

#: Ids are kept as little-endian unsigned 32-bit numbers.
ID_BYTES = 4
#: How the vocabulary's texts are split before merging.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Words remembered by one Python worker (about 100 MB); others are encoded each time.
REMEMBERED_WORDS = 400_000
#: Longer words are not worth remembering.
REMEMBERED_CHARS = 40


def rank_file(folder: str | None = None) -> str:
    """The vocabulary file in ``folder``, by default the one that TOKENIZER_DIR names."""
    return str(Path(folder or os.environ["TOKENIZER_DIR"]) / "byte_bpe_50k.tiktoken")


class Encoder(dict):
    """Ids of texts as bytes; itself the map from a word, after a space, to its ids."""

    def __init__(self, path: str) -> None:
        super().__init__()
        pairs = (line.split() for line in Path(path).read_bytes().splitlines() if line)
        ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        self.encoding = tiktoken.Encoding(
            Path(path).stem, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={}
        )

    def whole(self, text: str) -> bytes:
        # lone surrogates cannot be encoded; they count as the replacement character
        return np.asarray(self.encoding.encode_ordinary(text), "<u4").tobytes()

    def __missing__(self, word: str) -> bytes | None:
        # white space right before the next space would make one token of both
        ids = None if not word or word[-1].isspace() else self.whole(" " + word)
        if len(self) < REMEMBERED_WORDS and len(word) <= REMEMBERED_CHARS:
            self[word] = ids
        return ids

    def ids(self, text: str) -> bytes:
        first, *words = text.split(" ")
        if not words or first[-1:].isspace():
            return self.whole(text)
        last = self.whole(" " + words.pop())
        parts = [self[word] for word in words]
        return self.whole(text) if None in parts else b"".join([self.whole(first), *parts, last])

    def count(self, text: str) -> int:
        return len(self.ids(text)) // ID_BYTES


@functools.cache
def encoder(path: str) -> Encoder:
    """One encoder for each Python worker and vocabulary."""
    return Encoder(path)
