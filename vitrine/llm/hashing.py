"""Vectorised word and shingle hashes over raw UTF-8 text.

A text is handled as an array of bytes: words are found by looking up separator
bytes, and each word's hash is a difference of running sums, so no Python object is
made per word. Separators are ASCII, which keeps multi-byte characters whole.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa

_BASE = 0x9E3779B97F4A7C15
_CHUNK = 1 << 20
_U = np.uint64

#: ASCII white space: blank, and tab to carriage return.
SPACES = np.zeros(256, bool)
SPACES[[0x20, *range(0x09, 0x0E)]] = True
#: Everything but ASCII letters, digits and the bytes of non-ASCII characters.
NON_WORD = np.ones(256, bool)
NON_WORD[[*range(0x30, 0x3A), *range(0x41, 0x5B), *range(0x61, 0x7B), *range(0x80, 0x100)]] = False
#: The value of each byte in a hash: one more than itself, with A-Z as a-z.
_VALUE = np.arange(1, 257, dtype=_U)
_VALUE[0x41:0x5B] += _U(32)


def _powers(base: int, n: int) -> np.ndarray:
    steps = np.full(n, base, _U)
    steps[0] = 1
    return np.multiply.accumulate(steps)


class _Tables:
    """Powers of the base and of its inverse modulo 2**64, grown to the longest chunk seen."""

    up = _powers(_BASE, 1 << 16)
    down = _powers(pow(_BASE, -1, 1 << 64), 1 << 16)

    @classmethod
    def upto(cls, n: int) -> tuple[np.ndarray, np.ndarray]:
        if n > len(cls.up):
            size = 1 << int(n - 1).bit_length()
            cls.up, cls.down = _powers(_BASE, size), _powers(pow(_BASE, -1, 1 << 64), size)
        return cls.up, cls.down


def mix(h: np.ndarray) -> np.ndarray:
    """A bijective scrambling of 64-bit integers, in place."""
    h ^= h >> _U(33)
    h *= _U(0xFF51AFD7ED558CCD)
    h ^= h >> _U(29)
    h *= _U(0xC4CEB9FE1A85EC53)
    h ^= h >> _U(32)
    return h


def distinct(h: np.ndarray) -> np.ndarray:
    """The distinct values, sorted."""
    h = np.sort(h)
    return h[np.concatenate([[True], h[1:] != h[:-1]])] if len(h) else h


def _chunks(data: np.ndarray, separators: np.ndarray) -> Iterator[np.ndarray]:
    """Pieces of about a megabyte that end between words."""
    start = 0
    while len(data) - start > _CHUNK:
        end = start + _CHUNK
        while end < len(data):
            gap = np.flatnonzero(separators[data[end : end + _CHUNK]])
            if len(gap):
                end += int(gap[0])
                break
            end = min(len(data), end + _CHUNK)
        yield data[start:end]
        start = end
    yield data[start:]


def _words(data: np.ndarray, separators: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, Callable]]:
    """Starts and ends of the words in each piece of a text, and a function that hashes such spans."""
    for piece in _chunks(data, separators):
        gap = np.ones(len(piece) + 2, bool)
        np.take(separators, piece, out=gap[1:-1], mode="clip")
        edges = np.flatnonzero(gap[1:] != gap[:-1])
        up, down = _Tables.upto(len(piece) + 1)
        sums = np.zeros(len(piece) + 1, _U)
        values = np.take(_VALUE, piece, out=sums[1:], mode="clip")
        values *= up[: len(piece)]
        np.cumsum(values, out=values)
        yield edges[::2], edges[1::2], lambda a, b: mix((sums[b] - sums[a]) * down[a])


def word_hashes(data: np.ndarray, separators: np.ndarray = SPACES) -> tuple[np.ndarray, np.ndarray]:
    """64-bit hashes and byte lengths of the words of a text, in order; A-Z count as a-z."""
    parts = [(hashed(starts, ends), ends - starts) for starts, ends, hashed in _words(data, separators)]
    return np.concatenate([h for h, _ in parts]), np.concatenate([n for _, n in parts])


def word_and_stem_hashes(data: np.ndarray, separators: np.ndarray, stems: tuple[int, ...]) -> list[np.ndarray]:
    """Hashes of the words, then of the first bytes of the words for each size in ``stems``."""
    parts = []
    for starts, ends, hashed in _words(data, separators):
        cut = [hashed(starts, np.minimum(ends, starts + k)) + _U(k) for k in stems]
        parts.append([hashed(starts, ends), *cut])
    return [np.concatenate(column) for column in zip(*parts)]


def combine(words: np.ndarray, n: int, gaps: tuple[int, ...] | None = None) -> np.ndarray:
    """Hashes of each run of ``n`` words, or of the words at the offsets ``gaps``."""
    offsets = gaps or tuple(range(n))
    size = max(0, len(words) - offsets[-1])
    h = np.full(size, len(offsets), _U)
    for k in offsets:
        h *= _U(0xD6E8FEB86659FD93)
        h += words[k : k + size]
    return mix(h)


def texts(column: pa.Array) -> Iterator[np.ndarray]:
    """The UTF-8 bytes of each text in an Arrow string column, without copying; null is empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    wide = pa.types.is_large_string(column.type)
    _, offsets, data = column.buffers()
    where = np.frombuffer(offsets, np.int64 if wide else np.int32)[column.offset : column.offset + len(column) + 1]
    whole = np.frombuffer(data, np.uint8) if data is not None else np.zeros(0, np.uint8)
    null = column.is_null().to_numpy(zero_copy_only=False)
    for i in range(len(column)):
        yield whole[:0] if null[i] else whole[where[i] : where[i + 1]]
