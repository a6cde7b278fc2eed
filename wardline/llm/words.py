"""Words, windows and their hashes over the UTF-8 bytes of Arrow text columns.

Every function works on whole Arrow buffers with numpy, so no Python object is made per text or
word.  Texts are taken in slices of about ``SLICE_BYTES``, which bounds the memory of a task; a longer
text is a slice of its own.  Hashes are 64 bits wide: polynomial sums, then mixed.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

SLICE_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15
_powers = np.ones(1, np.uint64)
_inverses = np.ones(1, np.uint64)


def byte_classes(word: bytes, lower: bool = False) -> np.ndarray:
    """A table from byte to byte that is 0 outside words; ``lower`` folds A-Z."""
    table = np.zeros(256, np.uint8)
    table[list(word)] = list(word)
    if lower:
        table[ord("A"):ord("Z") + 1] = np.arange(ord("a"), ord("z") + 1)
    return table


# Words as runs of anything but ASCII white space. A zero byte in a word must not look like a separator, so it is 1.
SPACED = byte_classes(bytes(b for b in range(256) if b != 0x20 and not 0x09 <= b <= 0x0D))
SPACED[0] = 1
# Words as runs of ASCII letters in lower case, digits and all characters beyond ASCII.
ALPHANUMERIC = byte_classes(b"0123456789abcdefghijklmnopqrstuvwxyz" + bytes(range(0x80, 0x100)), lower=True)


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole hash."""
    h = (h ^ (h >> np.uint64(32))) * np.uint64(0xD6E8FEB86659FD93)
    h = (h ^ (h >> np.uint64(29))) * np.uint64(0xBF58476D1CE4E5B9)
    return h ^ (h >> np.uint64(32))


def _power_tables(n: int) -> tuple[np.ndarray, np.ndarray]:
    global _powers, _inverses
    if len(_powers) < n:
        size = max(n, SLICE_BYTES + 1)
        inverse = pow(_BASE, -1, 1 << 64)
        tables = []
        for base in (_BASE, inverse):
            table = np.full(size, base, np.uint64)
            table[0] = 1
            tables.append(np.multiply.accumulate(table))
        _powers, _inverses = tables
    return _powers[:n], _inverses[:n]


class RollingHash:
    """Hashes of any byte range of ``data`` in constant time."""

    def __init__(self, data: np.ndarray):
        powers, self._inverse = _power_tables(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, np.uint64)
        np.cumsum((data.astype(np.uint64) + np.uint64(1)) * powers[:-1], out=self._sums[1:])

    def ranges(self, start: np.ndarray, end: np.ndarray) -> np.ndarray:
        return mix((self._sums[end] - self._sums[start]) * self._inverse[start])

    def windows(self, width: int) -> np.ndarray:
        """The hash of every ``width`` consecutive bytes."""
        n = len(self._sums) - width
        return mix((self._sums[width:] - self._sums[:n]) * self._inverse[:n]) if n > 0 else np.zeros(0, np.uint64)


@dataclass
class Slice:
    """Some consecutive texts of a column: rows ``first`` on, text i being data[offsets[i]:offsets[i + 1]]."""

    first: int
    data: np.ndarray
    offsets: np.ndarray

    def __len__(self) -> int:
        return len(self.offsets) - 1


def slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[Slice]:
    """The texts of an Arrow column in slices; a null is an empty text."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_binary()), b"")
    if not len(column):
        return
    _, offsets, data = column.buffers()
    offsets = np.frombuffer(offsets, np.int64)[column.offset:column.offset + len(column) + 1]
    data = np.frombuffer(data, np.uint8) if data else np.zeros(0, np.uint8)
    row = 0
    while row < len(column):
        end = int(np.searchsorted(offsets, offsets[row] + limit, "right")) - 1
        end = min(max(end, row + 1), len(column))
        yield Slice(row, data[offsets[row]:offsets[end]], offsets[row:end + 1] - offsets[row])
        row = end


@dataclass
class Words:
    """The words of a slice: word i is data[start[i]:end[i]]; text t has the words bounds[t] to bounds[t + 1]."""

    start: np.ndarray
    end: np.ndarray
    bounds: np.ndarray

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.bounds)

    @property
    def text(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.bounds) - 1), self.counts)


def find_words(part: Slice, mapped: np.ndarray, breaks: np.ndarray | None = None) -> Words:
    """Runs of bytes that are not 0 in ``mapped``; none reaches from one text into the next.

    ``breaks`` may name further bytes at which a new word starts.
    """
    inside = mapped != 0
    full = part.offsets[:-1] < part.offsets[1:]
    first, last = part.offsets[:-1][full], part.offsets[1:][full] - 1
    start, end = inside.copy(), inside.copy()
    start[1:] &= ~inside[:-1]
    end[:-1] &= ~inside[1:]
    start[first], end[last] = inside[first], inside[last]
    if breaks is not None:
        start |= breaks
        end[:-1] |= breaks[1:]
    start = np.flatnonzero(start)
    return Words(start, np.flatnonzero(end) + 1, np.searchsorted(start, part.offsets))


def shingles(hashes: np.ndarray, words: Words, width: int) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of every ``width`` consecutive words of a text, and the bounds of each text's among them.

    A text of fewer words, but not none, has one shingle of all its words.
    """
    counts = words.counts
    total = np.maximum(counts - width + 1, np.minimum(counts, 1))
    bounds = np.concatenate([[0], np.cumsum(total)])
    first = np.repeat(words.bounds[:-1] - bounds[:-1], total) + np.arange(bounds[-1])
    last = np.repeat(words.bounds[1:], total)
    out = np.zeros(len(first), np.uint64)
    for k in range(width):
        at = first + k
        inside = at < last
        word = hashes[np.minimum(at, len(hashes) - 1)] if len(hashes) else out
        out = out * np.uint64(_BASE) + np.where(inside, word, np.uint64(0))
    return mix(out), bounds


class WordTable:
    """Values of words, computed once per distinct word and kept by hash in a table of fixed size.

    A word that meets another in its place replaces it; this costs time, never a result.
    """

    def __init__(self, compute: Callable[[list[bytes]], np.ndarray], width: int, dtype: type, bits: int = 20):
        self._compute, self._shift = compute, np.uint64(64 - bits)
        self._keys = np.zeros(1 << bits, np.uint64)
        self._values = np.zeros((1 << bits, width), dtype)

    def values(self, data: np.ndarray, words: Words, hashes: np.ndarray) -> np.ndarray:
        """One row of values per word."""
        place = hashes >> self._shift
        out = self._values[place]
        missing = np.flatnonzero(self._keys[place] != hashes)
        if len(missing):
            new, at, back = np.unique(hashes[missing], return_index=True, return_inverse=True)
            some = missing[at]
            text = data.tobytes()
            values = self._compute([text[a:b] for a, b in zip(words.start[some].tolist(), words.end[some].tolist())])
            self._keys[new >> self._shift] = new
            self._values[new >> self._shift] = values
            # where two new words share a place, the later one has it: its value must match its key
            order = np.unique((new >> self._shift)[::-1], return_index=True)[1]
            last = len(new) - 1 - order
            self._keys[new[last] >> self._shift] = new[last]
            self._values[new[last] >> self._shift] = values[last]
            out[missing] = values[back]
        return out


def sums(values: np.ndarray, bounds: np.ndarray) -> np.ndarray:
    """Sums of consecutive runs of ``values``, given by their bounds; empty runs give 0."""
    total = np.concatenate([np.zeros((1, *values.shape[1:]), values.dtype), np.cumsum(values, axis=0)])
    return total[bounds[1:]] - total[bounds[:-1]]
