"""Tokenizers from public vocabulary files, safe for texts of any length."""

from __future__ import annotations

import base64
import re
from collections.abc import Iterator

import numpy as np

#: How the rank files' tokenizer splits a text before it merges bytes.
SPLIT = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: The pattern matcher gives up on about a million white-space characters in a row. U+001C to U+001F are none to it.
_LONG_GAP = re.compile(r"[^\S\x1c-\x1f]{100000,}")
#: A place that no token of the tokenizers here crosses.
_BEFORE_WORD = re.compile(r"(?<=\S)(?= \S)")
#: White-space characters by the numbers that their UTF-8 bytes make.
_SPACES = [int.from_bytes(chr(k).encode()) for k in range(0x3001) if chr(k).isspace()]


def before_words(text: str, size: int = 1 << 20) -> Iterator[str]:
    """``text`` in pieces of at least ``size`` characters that end before a word, if it is longer than that."""
    start = 0
    while len(text) - start > size and (cut := _BEFORE_WORD.search(text, start + size)):
        yield text[start : cut.start()]
        start = cut.start()
    yield text[start:]


def after_space(data: np.ndarray, at: np.ndarray) -> np.ndarray:
    """Whether a white-space character ends before each of the places ``at`` in the UTF-8 bytes ``data``."""
    last = data[at - 1].astype(np.int64)
    found = np.isin(last, [k for k in _SPACES if k < 0x80])
    wide = np.flatnonzero(last >= 0x80)
    two = data[at[wide] - 2].astype(np.int64) << 8 | last[wide]
    found[wide] = np.isin(two, _SPACES) | np.isin(data[at[wide] - 3].astype(np.int64) << 16 | two, _SPACES)
    return found


def word_starts(data: np.ndarray) -> np.ndarray:
    """Where words begin in the UTF-8 bytes ``data``. All places where ``before_words`` may cut are among them."""
    at = np.flatnonzero((data[1:-1] == 32) & (data[2:] > 32)) + 1
    return at[~after_space(data, at)]


class ByteRanks:
    """A byte-level tokenizer from a rank file."""

    def __init__(self, data: bytes) -> None:
        import tiktoken

        ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, data.splitlines())}
        self.tokens = sorted(ranks, key=ranks.__getitem__)
        self._words = tiktoken.Encoding("words", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={})
        self._whole = tiktoken.Encoding("whole", pat_str=r"(?s).+", mergeable_ranks=ranks, special_tokens={})

    @staticmethod
    def read(path: str) -> bytes:
        with open(path, "rb") as file:
            return file.read()

    def encode(self, text: str) -> list[int]:
        ids, start = [], 0
        for gap in _LONG_GAP.finditer(text) if len(text) >= 100_000 else ():
            # Before a word, the last white-space character of a gap belongs to what follows.
            end = gap.end() - (gap.end() < len(text))
            ids += self._words.encode_ordinary(text[start : gap.start()]) + self._whole.encode_ordinary(text[gap.start() : end])
            start = end
        return ids + self._words.encode_ordinary(text[start:])


class Pieces:
    """A tokenizer of word pieces from a model file, for texts that begin with a blank."""

    read = staticmethod(ByteRanks.read)

    def __init__(self, data: bytes) -> None:
        import sentencepiece

        self._model = sentencepiece.SentencePieceProcessor(model_proto=data)
        ids = range(self._model.get_piece_size())
        self.tokens = [
            bytes([int(piece[3:5], 16)]) if self._model.is_byte(k) else piece.replace("▁", " ").encode()
            for k, piece in zip(ids, map(self._model.id_to_piece, ids))
        ]
        #: Whether a token can hold the end of a word and the blank after it.
        self.cross_words = any(re.search(rb"[^ ] ", token) for token in self.tokens)

    def encode(self, text: str) -> list[int]:
        return self._model.encode(text[1:])  # the model adds the blank
