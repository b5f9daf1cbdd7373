"""Runs of repeated words: stretches in which the same few words follow each other again and again.

A run has a period: words that many places apart are identical. For each power of two
``size``, the text is cut into blocks of ``size`` words, and an exact convolution of every
block with the words after it finds the distances from ``size`` up to twice that at which
the block occurs again. Any long enough run with such a period holds several whole blocks in a
row that recur at the same distance; these are the seeds that are then extended word by word.
"""

from __future__ import annotations

import functools
from collections.abc import Iterator
from fractions import Fraction

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: A run repeats its period at least this many times and has at least this many words.
REPEATS, SHORTEST = 4, 6
#: 15 * 2**27 + 1, a prime with roots of unity for transforms of up to 2**27 words, and a generator.
PRIME, GENERATOR = np.uint64(2013265921), 31
#: Numbers that one transform handles at a time.
_PIECE = 1 << 20

_RUN = "struct<start: bigint, length: bigint, period: bigint>"
_FOUND = f"runs array<{_RUN}>, strongest {_RUN}, collapsed string"
_RUN_TYPE = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])


@functools.cache
def _roots(half: int, inverse: bool = False) -> np.ndarray:
    """The first ``half`` powers of a root of unity of order ``2 * half``."""
    prime = int(PRIME)
    step = pow(GENERATOR, (prime - 1) // (2 * half), prime)
    step = pow(step, -1, prime) if inverse else step
    powers = np.ones(1, np.uint64)
    while len(powers) < half:
        powers = np.concatenate([powers, powers * np.uint64(pow(step, len(powers), prime)) % PRIME])
    return powers


def _transform(rows: np.ndarray) -> np.ndarray:
    """The number-theoretic transform of each row, in place and in bit-reversed order."""
    half = rows.shape[1] // 2
    while half:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        differ = (low + (PRIME - high)) * _roots(half) % PRIME
        low += high
        low %= PRIME
        high[:] = differ
        half //= 2
    return rows


def _restore(rows: np.ndarray) -> np.ndarray:
    """The inverse of ``_transform``, in place."""
    size, half = rows.shape[1], 1
    while half < size:
        pairs = rows.reshape(len(rows), -1, 2, half)
        low, high = pairs[:, :, 0], pairs[:, :, 1]
        turned = high * _roots(half, inverse=True) % PRIME
        high[:] = (low + (PRIME - turned)) % PRIME
        low += turned
        low %= PRIME
        half *= 2
    rows *= np.uint64(pow(size, -1, int(PRIME)))
    rows %= PRIME
    return rows


def squared_differences(blocks: np.ndarray, windows: np.ndarray) -> np.ndarray:
    """The sum of squared differences of each block to its window at each shift, modulo the prime.

    Windows are twice as long as blocks; shifts go from 0 up to the length of a block. Zero
    means no mismatch, but for a sum that happens to be a multiple of the prime.
    """
    size = blocks.shape[1]
    flipped = np.zeros_like(windows)
    flipped[:, :size] = blocks[:, ::-1]
    products = _restore(_transform(flipped) * _transform(windows.copy()) % PRIME)[:, size - 1 : 2 * size - 1]
    squares = np.zeros((len(windows), 2 * size + 1), np.uint64)
    np.cumsum(windows * windows % PRIME, axis=1, out=squares[:, 1:])
    there = squares[:, size : 2 * size] - squares[:, :size]
    here = (blocks * blocks % PRIME).sum(axis=1, keepdims=True)
    return (here + there + np.uint64(2) * (PRIME - products)) % PRIME


def _recurring(words: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """(start, distance) of each block that occurs again ``size`` to ``2 * size - 1`` words on."""
    at, distance = [starts[:0]], [starts[:0]]
    for k in range(0, len(starts), step := max(1, _PIECE // size)):
        some = starts[k : k + step]
        text = words[some[:, None] + np.arange(3 * size)]
        block, shift = np.nonzero(squared_differences(text[:, :size], text[:, size:]) == 0)
        at.append(some[block])
        distance.append(shift + size)
    return np.concatenate(at), np.concatenate(distance)


def _extend(words: np.ndarray, n: int, size: int, at: np.ndarray, distance: np.ndarray) -> np.ndarray:
    """Runs (start, end, period) around blocks in a row that recur at the same distance."""
    order = np.lexsort((at, distance))
    at, distance = at[order], distance[order]
    breaks = (np.diff(at) != size) | (np.diff(distance) != 0)
    start, end = at[np.append(True, breaks)[: len(at)]], at[np.append(breaks, True)[: len(at)]] + size
    period = distance[np.append(True, breaks)[: len(at)]]
    # The words that equal those one period on reach less than one block beyond the seeds.
    long = end - start + 2 * (size - 1) >= (REPEATS - 1) * period
    start, end, period = start[long], end[long], period[long]
    start, end = np.maximum(start - size, 0), np.minimum(end + size, n - period)
    width = end - start + 1  # with one place more, which never matches
    place = np.arange(width.sum()) + np.repeat(start - np.cumsum(width) + width, width)
    step = np.repeat(period, width)
    same = (words[place] == words[place + step]) & (place < np.repeat(end, width))
    edges = np.flatnonzero(np.diff(same, prepend=False))
    begin, stop = edges[::2], edges[1::2]
    runs = np.stack([place[begin], place[stop] + step[begin], step[begin]], axis=1)
    length = runs[:, 1] - runs[:, 0]
    return runs[(length >= REPEATS * runs[:, 2]) & (length >= SHORTEST)]


def find_runs(words: np.ndarray) -> np.ndarray:
    """All runs of a sequence of positive numbers, as rows (start, length, period) by start, then period."""
    n = len(words)
    order = np.argsort(words, kind="stable")
    gap = np.full(n, n)  # how far on each word occurs again
    again = np.flatnonzero(words[order][1:] == words[order][:-1])
    gap[order[again]] = order[again + 1] - order[again]
    runs = np.zeros((0, 3), np.int64)
    padded = np.concatenate([words, np.zeros(n + 2, np.int64)]).astype(np.uint64)  # no word is 0
    size = 1
    while REPEATS * size <= n:
        # In a run, every word occurs again within one period, and so does that of the next block or the one before.
        near = np.concatenate([[False], gap < 2 * size, [False]])
        starts = np.flatnonzero(near[1:-1] & (near[2:] | near[:-2])) * size
        reach = np.maximum.accumulate(runs[:, 1]) if len(runs) else runs[:, 1]

        def inside(start: np.ndarray, end: np.ndarray) -> np.ndarray:
            """Whether a stretch lies in a known run, where longer periods are multiples of that run's."""
            known = np.searchsorted(runs[:, 0], start, side="right") - 1
            return (known >= 0) & (reach[known] >= end) if len(runs) else np.zeros(len(start), bool)

        starts = starts[~inside(starts, starts + 3 * size)]
        if len(starts):
            at, distance = _recurring(padded, starts, size)
            new = ~inside(at, at + distance + size)
            runs = np.concatenate([runs, _extend(padded, n, size, at[new], distance[new])])
            runs = runs[np.lexsort((runs[:, 2], runs[:, 1], runs[:, 0]))]
            # Of one stretch, the smallest period counts.
            runs = runs[(np.diff(runs[:, :2], axis=0, prepend=-1) != 0).any(axis=1)]
        gap = np.maximum(gap[: len(gap) // 2 * 2 : 2], gap[1::2])
        size *= 2
    runs = runs[np.lexsort((runs[:, 2], runs[:, 0]))]
    return np.stack([runs[:, 0], runs[:, 1] - runs[:, 0], runs[:, 2]], axis=1)


def _collapse(text: bytes | None) -> tuple[list[dict], dict | None, bytes]:
    """Runs of a text, the one with most repeats, and its words without those after a run's first period."""
    words = (text or b"").split()
    number: dict[bytes, int] = {}
    runs = find_runs(np.array([number.setdefault(w, len(number) + 1) for w in words], np.int64))
    if not len(runs):
        return [], None, b" ".join(words)
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, runs[:, 0] + runs[:, 2], 1)
    np.add.at(change, runs[:, 0] + runs[:, 1], -1)
    kept = np.cumsum(change)[:-1] == 0
    listed = [dict(zip(("start", "length", "period"), r)) for r in runs.tolist()]
    strongest = max(listed, key=lambda r: (Fraction(r["length"], r["period"]), -r["start"], -r["period"]))
    return listed, strongest, b" ".join(w for w, k in zip(words, kept) if k)


def collapse_repeats(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Runs of repeated words in every text, and the text with each run cut to one period.

    Gives one row per input row, repeated rows too: ``id_col``; ``runs``, an array of (start,
    length, period) in words, counted from 0, by start, then period; ``strongest``, the run with the
    most repeats (ties: the first, then the shorter period), null without runs; and
    ``collapsed``, the words that are left, joined by blanks. Words are runs of anything but
    ASCII white space. A run has at least ``REPEATS`` periods and ``SHORTEST`` words, and its
    period is the smallest one. A null, empty or blank text has no runs and an empty
    ``collapsed``. Other columns are not read.
    """
    rows = docs.select(F.col(id_col), F.col(text_col).alias("text"))

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = [_collapse(x.as_py()) for x in batch.column(1).cast(pa.binary())]
            runs, strongest, collapsed = zip(*found) if found else ((), (), ())
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(runs, pa.list_(_RUN_TYPE)), pa.array(strongest, _RUN_TYPE),
                 pa.array(collapsed, pa.binary()).cast(pa.string())],
                names=[id_col, "runs", "strongest", "collapsed"],
            )

    return rows.mapInArrow(read, f"`{id_col}` {rows.schema[0].dataType.simpleString()}, {_FOUND}")
