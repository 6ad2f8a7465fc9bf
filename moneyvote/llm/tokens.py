"""Token ids of whole texts, fast enough for a corpus.

The tokenizer file is the authority. Most text consists of words seen before, so a
text is cut before single spaces, where this vocabulary never joins anything, and
each piece is looked up in a bounded cache of earlier pieces. Pieces that touch
other white space or a special token send the whole text to the tokenizer itself.
"""

from __future__ import annotations

import base64
import os
from functools import lru_cache

import numpy as np
import tiktoken
from tokenizers import Tokenizer

TOKENIZER = "byte_bpe_50k"
# How the vocabulary splits text before merging bytes; part of its public format.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
CACHED_PIECES = 300_000


class _NotPlain(Exception):
    """A piece that can't be tokenized apart from its neighbours."""


class _Pieces(dict):
    """Packed ids of pieces by their text, filled on demand and emptied when full."""

    def __init__(self, encoding: tiktoken.Encoding, lead: str):
        super().__init__()
        self.encoding, self.lead = encoding, lead

    def __missing__(self, piece: str) -> bytes:
        if piece != piece.strip() or not piece or "<|" in piece:
            raise _NotPlain
        if len(self) >= CACHED_PIECES:
            self.clear()
        ids = np.array(self.encoding.encode_ordinary(self.lead + piece), "<u4").tobytes()
        self[piece] = ids
        return ids


class TokenIds:
    """Ids of texts by the tokenizer in ``folder``, packed as little-endian 32-bit numbers."""

    def __init__(self, folder: str):
        self.tokenizer = Tokenizer.from_file(os.path.join(folder, f"{TOKENIZER}.json"))
        with open(os.path.join(folder, f"{TOKENIZER}.tiktoken"), "rb") as file:
            ranks = {base64.b64decode(a): int(b) for a, b in map(bytes.split, file)}
        encoding = tiktoken.Encoding(TOKENIZER, pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.first, self.later = _Pieces(encoding, ""), _Pieces(encoding, " ")

    def packed(self, text: str) -> bytes:
        if not text:
            return b""
        first, *later = text.split(" ")
        try:
            return self.first[first] + b"".join(map(self.later.__getitem__, later))
        except _NotPlain:
            return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, "<u4").tobytes()


@lru_cache(maxsize=1)
def token_ids(folder: str) -> TokenIds:
    """One tokenizer per worker process."""
    os.environ.setdefault("TOKENIZERS_PARALLELISM", "false")
    return TokenIds(folder)
