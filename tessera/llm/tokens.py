"""Token ids of a published byte-level BPE vocabulary, one text at a time.

The vocabulary folder holds ``byte_bpe_50k.json``; a token's id is also the rank of its
merge. Words repeat, so ids are remembered per piece of
text between single spaces. That is exact where such a piece neither starts nor
ends with white space; other texts, and those naming a special token, are encoded
whole.
"""

from __future__ import annotations

import json
import os
from array import array
from functools import lru_cache

import tiktoken
from tokenizers import Tokenizer

SPLIT = (r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+")
END_OF_TEXT = "<|endoftext|>"


def merge_ranks(path: str) -> dict[bytes, int]:
    """The bytes of every token in a vocabulary file, with its id; special tokens are left out.

    The file writes each byte as one character: printable ones of Latin-1 as they are, the
    others as the characters from 256 on.
    """
    with open(path, encoding="utf-8") as file:
        whole = json.load(file)
    plain = [b for b in range(256) if 33 <= b <= 126 or 161 <= b != 173]
    other = [b for b in range(256) if b not in plain]
    byte_of = {chr(b): b for b in plain} | {chr(256 + i): b for i, b in enumerate(other)}
    special = {t["content"] for t in whole["added_tokens"]}
    return {bytes(map(byte_of.get, token)): rank for token, rank in whole["model"]["vocab"].items()
            if token not in special}


class TextEncoder(dict):
    """Remembers the ids of pieces with a leading space, as little-endian 32-bit integers."""

    def __init__(self, folder: str, remembered: int = 300_000):
        super().__init__()
        self.folder, self.remembered, self._whole = folder, remembered, None
        ranks = merge_ranks(os.path.join(folder, "byte_bpe_50k.json"))
        self._bpe = tiktoken.Encoding("byte_bpe_50k", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})

    def __missing__(self, piece: str) -> bytes | None:
        safe = piece and not piece[0].isspace() and not piece[-1].isspace()
        ids = array("I", self._bpe.encode_ordinary(" " + piece)).tobytes() if safe else None
        if len(self) >= self.remembered:
            self.clear()
        if len(piece) < 100:
            self[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        """The ids of ``text``, four bytes each; no special tokens are added."""
        if not text:
            return b""
        if END_OF_TEXT not in text:
            first, *rest = text.split(" ")
            if first and not first[-1].isspace():
                ids = [self[piece] for piece in rest]
                if None not in ids:
                    return array("I", self._bpe.encode_ordinary(first)).tobytes() + b"".join(ids)
        if self._whole is None:
            self._whole = Tokenizer.from_file(os.path.join(self.folder, "byte_bpe_50k.json"))
        return array("I", self._whole.encode(text, add_special_tokens=False).ids).tobytes()


@lru_cache(maxsize=1)
def encoder(folder: str) -> TextEncoder:
    """The encoder of this Python worker."""
    return TextEncoder(folder)
