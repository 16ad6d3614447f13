"""Periodic runs of words: passages that repeat one phrase at least four times on end.

Block convolution: words are cut into blocks at dyadic scales.  For each block the sum of squared
differences to every place in the window after it is computed at once, by a number-theoretic transform
in exact integers; a sum of zero is an occurrence of the block.  Its distance is the seed
of a run, which is then extended word by word in both directions.

A scale with blocks of ``b`` words looks for the periods from (2b - 1) / 3 to (4b - 1) / 3: any run of four
such periods holds a whole block and its next occurrence, so none is missed.  Blocks with a word that does
not come back within the window are left out before the transform.
"""

from __future__ import annotations

from functools import lru_cache

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ledgerloom.llm.scratch import release_memory

REPEATS = 4             # periods in the shortest run
SHORTEST = 6            # words in the shortest run
CHUNK = 1 << 16         # numbers that are transformed together, about

PRIME, ROOT = 15 * 2 ** 27 + 1, 31      # supports transforms of up to 2^27 words
_P = np.uint64(PRIME)

Run = tuple[int, int, int]              # start, length, period


def _mod(x: np.ndarray) -> np.ndarray:
    return x - x // _P * _P


@lru_cache(maxsize=64)
def _powers(size: int, inverse: bool) -> np.ndarray:
    """Powers of a root of unity of order 2 * ``size``."""
    root, out = pow(ROOT, (PRIME - 1) // (2 * size), PRIME), np.ones(1, np.uint64)
    root = pow(root, -1, PRIME) if inverse else root
    while len(out) < size:
        out = np.concatenate([out, _mod(out * np.uint64(pow(root, len(out), PRIME)))])
    return out


def _forward(x: np.ndarray) -> np.ndarray:
    """Transform of each row; the results are in bit-reversed order."""
    rows, half = len(x), x.shape[1] // 2
    while half:
        x = x.reshape(rows, -1, 2, half)
        total = x[:, :, 0] + x[:, :, 1]
        other = _mod((x[:, :, 0] + _P - x[:, :, 1]) * _powers(half, False))
        x = np.stack([np.minimum(total, total - _P), other], axis=2)  # below zero wraps around
        half //= 2
    return x.reshape(rows, -1)


def _backward(x: np.ndarray) -> np.ndarray:
    """The rows that ``_forward`` made these of."""
    rows, size, half = len(x), x.shape[1], 1
    while half < size:
        x = x.reshape(rows, -1, 2, half)
        other = _mod(x[:, :, 1] * _powers(half, True))
        total, rest = x[:, :, 0] + other, x[:, :, 0] + _P - other
        x = np.stack([np.minimum(total, total - _P), np.minimum(rest, rest - _P)], axis=2)
        half *= 2
    return _mod(x.reshape(rows, -1) * np.uint64(pow(size, -1, PRIME)))


def occurrences(blocks: np.ndarray, windows: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(row, place) wherever a row's block may occur in its window: all sums of squared differences that
    are zero modulo ``PRIME``.  A window is at most twice as long as a block."""
    rows, size = blocks.shape
    places = windows.shape[1] - size + 1
    both = np.zeros((2, rows, 2 * size), np.uint64)
    both[0, :, :size], both[1, :, :windows.shape[1]] = blocks[:, ::-1], windows
    one, other = _forward(both.reshape(2 * rows, -1)).reshape(both.shape)
    # What wraps around lands before the places wanted.
    products = _backward(_mod(one * other))[:, size - 1:size - 1 + places]
    squares = np.cumsum(_mod(windows * windows), axis=1, dtype=np.uint64)
    ahead = squares[:, size - 1:].copy()
    ahead[:, 1:] -= squares[:, :places - 1]
    own = _mod(blocks * blocks).sum(axis=1, dtype=np.uint64)[:, None]
    return np.nonzero(_mod(ahead + own) == _mod(2 * products))


def _extent(words: np.ndarray, at: int, size: int, distance: int) -> tuple[int, int] | None:
    """The longest stretch around a block in which words ``distance`` apart are equal; None if the block differs."""
    if not np.array_equal(words[at:at + size], words[at + distance:at + distance + size]):
        return None
    end, last, step = at + size, len(words) - distance, 64
    while end < last:
        upto = min(end + step, last)
        differ = words[end:upto] != words[end + distance:upto + distance]
        if differ.any():
            end += int(differ.argmax())
            break
        end, step = upto, 4 * step
    start, step = at, 64
    while start > 0:
        back = max(0, start - step)
        differ = words[back:start] != words[back + distance:start + distance]
        if differ.any():
            start -= int(differ[::-1].argmax())
            break
        start, step = back, 4 * step
    return start, end + distance


def runs_of(words: np.ndarray) -> list[Run]:
    """All runs in a text given as word numbers (from 1, equal words alike), by start and period.

    A run is a stretch with smallest period p of at least ``REPEATS`` p and ``SHORTEST`` words
    that no neighbouring word extends.
    """
    n = len(words)
    order = np.argsort(words, kind="stable")
    again = np.full(n, n, np.int64)  # distance to the word's next occurrence
    same = words[order[1:]] == words[order[:-1]]
    again[order[:-1][same]] = (order[1:] - order[:-1])[same]
    found: dict[tuple[int, int], int] = {}
    ends, periods = None, None  # of a known run at each word
    size, farthest = 1, again
    while REPEATS * (first := -(-(4 * size - 1) // 3)) <= n:
        size *= 2
        farthest = np.maximum(farthest[:len(farthest) // 2 * 2:2], farthest[1::2])
        last = -(-(4 * size - 1) // 3) - 1
        starts = np.flatnonzero(farthest <= last) * size
        if not len(starts):
            continue
        padded = np.concatenate([words, np.zeros(last + size, words.dtype)]).astype(np.uint64)
        seeds = []
        for i in range(0, len(starts), step := max(1, CHUNK // (2 * size))):
            part = starts[i:i + step, None]
            row, place = occurrences(padded[part + np.arange(size)], padded[part + np.arange(first, last + size)])
            at, distance = part[row, 0], place + first
            if ends is not None:  # a multiple of a known run's period says nothing new inside that run
                new = (ends[at] < at + distance + size) | (distance % periods[at] != 0)
                at, distance = at[new], distance[new]
            seeds.append(np.column_stack([distance, at]))
        seeds = np.concatenate(seeds)
        known = 0, 0  # distance and end of the last stretch
        for distance, at in seeds[np.lexsort((seeds[:, 1], seeds[:, 0]))].tolist():
            if distance == known[0] and at + distance + size <= known[1]:
                continue
            if stretch := _extent(words, at, size, distance):
                known = distance, stretch[1]
                if stretch[1] - stretch[0] >= max(SHORTEST, REPEATS * distance) and stretch not in found:
                    found[stretch] = distance
                    if ends is None:
                        ends, periods = np.zeros(n, np.int64), np.ones(n, np.int64)
                    ends[slice(*stretch)], periods[slice(*stretch)] = stretch[1], distance
    return sorted((a, b - a, p) for (a, b), p in found.items())


def collapsed(text: str) -> tuple[list[Run], str]:
    """A text's runs, and its words without those that any run repeats after its first period."""
    words = text.encode("utf-8", "replace").split()  # at ASCII white space only
    numbers: dict[bytes, int] = {}
    runs = runs_of(np.fromiter(map(numbers.setdefault, words, range(1, len(words) + 1)), np.int64, len(words))) if len(words) >= SHORTEST else []
    if runs:
        kept = np.ones(len(words), bool)
        for start, length, period in runs:
            kept[start + period:start + length] = False
        words = [words[i] for i in np.flatnonzero(kept).tolist()]
    return runs, b" ".join(words).decode()


def find_periodic_runs(docs: DataFrame) -> DataFrame:
    """``docs`` with ``runs`` (start, length and period in words, by start and period) and ``collapsed``,
    the words that are left when every run keeps its first period only, joined by single spaces.

    A NULL or empty text has no runs and collapses to an empty one.  Repeated rows are kept; columns named like
    the new ones are replaced.
    """
    kind = pa.list_(pa.struct([(name, pa.int64()) for name in ("start", "length", "period")]))

    @F.arrow_udf("runs array<struct<start: long, length: long, period: long>>, collapsed string")
    def search(texts: pa.Array) -> pa.Array:
        runs, left = [], []
        for text in texts:
            found, rest = collapsed(text.as_py() or "")
            runs.append([dict(zip(("start", "length", "period"), r)) for r in found])
            left.append(rest)
        out = pa.StructArray.from_arrays([pa.array(runs, kind), pa.array(left, pa.string())], ["runs", "collapsed"])
        del runs, left
        release_memory()
        return out

    return docs.withColumn("_found", search("text")).withColumns({"runs": F.col("_found.runs"), "collapsed": F.col("_found.collapsed")}).drop("_found")
