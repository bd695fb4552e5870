"""Words and word n-grams of Arrow text columns, hashed with whole-array steps.

A batch is handled in pieces of about a megabyte, so memory stays small however
many rows a batch has; a longer text makes a piece of its own.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

PIECE_BYTES = 1 << 20
BASE = 0x9E3779B97F4A7C15  # odd, so it has an inverse modulo 2 ** 64
BASE_INVERSE = pow(BASE, -1, 1 << 64)

#: Each byte with A-Z lower-cased.
FOLD = np.array([b + 32 if 65 <= b <= 90 else b for b in range(256)], np.uint8)
#: Bytes of words that white space separates.
VISIBLE = np.array([b not in b" \t\n\v\f\r" for b in range(256)])
#: Bytes of words made of ASCII letters and digits and all other characters above ASCII.
ALPHANUMERIC = np.array([b >= 128 or chr(b).isalnum() for b in range(256)])


class _Powers:
    """Powers of a number modulo 2 ** 64, extended as longer texts come."""

    def __init__(self, base: int):
        self.base, self.known = np.uint64(base), np.ones(1, np.uint64)

    def __call__(self, n: int) -> np.ndarray:
        if len(self.known) < n:
            steps = np.full(max(n, 2 * PIECE_BYTES), self.base)
            steps[0] = 1
            self.known = np.multiply.accumulate(steps)
        return self.known[:n]


POWERS, INVERSES = _Powers(BASE), _Powers(BASE_INVERSE)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread a hash over all of its 64 bits."""
    h = (h ^ (h >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    h = (h ^ (h >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return h ^ (h >> np.uint64(31))


def prefix_hashes(data: np.ndarray) -> np.ndarray:
    """Running hashes from which ``span_hashes`` reads that of any span."""
    sums = np.zeros(len(data) + 1, np.uint64)
    np.cumsum((data.astype(np.uint64) + np.uint64(1)) * POWERS(len(data)), out=sums[1:])
    return sums


def span_hashes(prefix: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of the spans from ``starts`` to ``ends``; equal bytes hash alike."""
    return mix((prefix[ends] - prefix[starts]) * INVERSES(len(prefix))[starts])


@dataclass
class Piece:
    """Texts of consecutive rows: their bytes, one after another."""

    first_row: int
    data: np.ndarray
    offsets: np.ndarray  # of each text, and the end of the last

    def __len__(self) -> int:
        return len(self.offsets) - 1


def pieces(column: pa.Array) -> Iterator[Piece]:
    """The texts of a column as UTF-8 bytes; a null text has none."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    if not len(column):
        return
    offsets = np.frombuffer(column.buffers()[1], np.int64)[column.offset :][: len(column) + 1]
    buffer = column.buffers()[2]
    data = np.frombuffer(buffer, np.uint8) if buffer else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + PIECE_BYTES, "right")) - 1
        end = min(max(end, row + 1), len(column))
        own = offsets[row : end + 1]
        yield Piece(row, data[own[0] : own[-1]], own - own[0])
        row = end


class Words:
    """The words of a piece: where they are, their rows and hashes."""

    def __init__(self, piece: Piece, characters: np.ndarray):
        self.folded = FOLD[piece.data]
        inside = np.zeros(len(piece.data) + 1, bool)
        inside[:-1] = characters[piece.data]
        before = np.zeros_like(inside)
        before[1:] = inside[:-1]
        edge = np.zeros_like(inside)
        edge[piece.offsets] = True
        self.starts = np.flatnonzero(inside & (~before | edge))
        self.ends = np.flatnonzero(before & (~inside | edge))
        #: Index of each row's first word, and the number of all words.
        self.first = np.searchsorted(self.starts, piece.offsets)
        self.counts = np.diff(self.first)

    @cached_property
    def row(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.counts)), self.counts)

    @cached_property
    def hashes(self) -> np.ndarray:
        return span_hashes(prefix_hashes(self.folded), self.starts, self.ends)

    def ngrams(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        """Hashes of all runs of ``n`` words that begin at each word, and
        whether the run lies within one text."""
        size = len(self.starts) - n + 1
        if size <= 0:
            return np.zeros(0, np.uint64), np.zeros(0, bool)
        return combine(self.hashes, n), self.row[:size] == self.row[n - 1 :]


def combine(hashes: np.ndarray, n: int, starts: np.ndarray | None = None) -> np.ndarray:
    """One hash for the ``n`` consecutive hashes from each of ``starts``, or
    from everywhere; it depends on their order."""
    size = max(0, len(hashes) - n + 1)
    total = np.zeros(size if starts is None else len(starts), np.uint64)
    for i in range(n):
        part = hashes[i : i + size] if starts is None else hashes[starts + i]
        total = total * np.uint64(BASE) + part
    return mix(total)


def find(known: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each value stands in a sorted array, and whether it is there."""
    if not len(known):
        return np.zeros(len(values), np.int64), np.zeros(len(values), bool)
    at = np.minimum(np.searchsorted(known, values), len(known) - 1)
    return at, known[at] == values
