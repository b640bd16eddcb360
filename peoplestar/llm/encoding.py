"""Token ids of whole texts, with a cache of words that lasts as long as the worker.

Byte-pair encoders treat each word with the space before it on its own, so the
ids of a text are those of its words in order. Frequent words are encoded once
per worker instead of once per occurrence.
"""

from __future__ import annotations

import functools
import re
import struct

import numpy as np

#: White space that a split at single spaces would tear apart; such texts are encoded as a whole.
_JOINED_GAP = re.compile(r"\s (?:\s|$)")
_SPACE = re.compile(r"(?= )")
#: Longer pieces hardly ever come back (text without spaces, encoded data), so they aren't kept.
_KEPT_LENGTH = 32


def _byte_letters() -> dict[int, int]:
    """The printable letter that byte-level vocabularies write for each byte: the byte's own
    Latin-1 character where that is visible, else the next one from U+0100 on."""
    visible = {*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)}
    hidden = [b for b in range(256) if b not in visible]
    return {b: 0x100 + i for i, b in enumerate(hidden)}


class Encoder:
    """Encodes texts to little-endian unsigned 32-bit ids (``bytes``) with a byte-level BPE file."""

    def __init__(self, tokenizer_file: str, cached_words: int = 1_500_000):
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_file(tokenizer_file)
        self.model = self.tokenizer.model
        self.letters = _byte_letters()
        self.cached_words = cached_words
        self.cache: dict[str, bytes] = {}

    def _encode(self, text: str) -> bytes:
        return np.array(self.tokenizer.encode(text, add_special_tokens=False).ids, dtype="<u4").tobytes()

    def _piece(self, piece: str) -> bytes:
        """Ids of a word with the space before it. Plain words, with or without a comma or full
        stop, need the merges only; all else takes the tokenizer's whole way."""
        word = piece[1:]
        if piece[:1] == " " and word.isalpha():
            symbols = piece.encode().decode("latin-1").translate(self.letters)
            ids = [t.id for t in self.model.tokenize(symbols)]
            return struct.pack(f"<{len(ids)}I", *ids)
        if piece[:1] == " " and word[-1:] in (",", ".") and word[:-1].isalpha():
            return self._known(piece[:-1]) + self._known(word[-1])
        return self._encode(piece)

    def _known(self, piece: str) -> bytes:
        ids = self.cache.get(piece)
        if ids is None:
            ids = self._piece(piece)
            if len(piece) <= _KEPT_LENGTH:
                self.cache[piece] = ids
        return ids

    def encode(self, text: str) -> bytes:
        if _JOINED_GAP.search(text):
            return self._encode(text)
        if len(self.cache) > self.cached_words:
            self.cache.clear()
        first, *rest = text.replace(" ", "\0 ").split("\0") if "\0" not in text else _SPACE.split(text)
        return self._encode(first) + b"".join(map(self._known, rest))


@functools.lru_cache(maxsize=2)
def encoder(tokenizer_file: str) -> Encoder:
    """The worker's encoder for a file."""
    return Encoder(tokenizer_file)
