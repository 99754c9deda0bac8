"""Hashes of words and word n-grams of whole Arrow batches, computed with numpy.

A word is a run of bytes other than space, tab, line feed, vertical tab, form feed and
carriage return. Hashes are 64-bit, the same in every process and on every machine.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

_P = 0x9E3779B97F4A7C15  # odd multipliers of the polynomial hashes
_Q = 0xD6E8FEB86659FD93
_MASK = (1 << 64) - 1
_SPACE = np.zeros(256, bool)
_SPACE[[0x20, 0x09, 0x0A, 0x0B, 0x0C, 0x0D]] = True
_PLAIN = _SPACE.copy()  # also ASCII punctuation and control characters
_PLAIN[[i for i in range(128) if not chr(i).isalnum()]] = True
_LOWER = np.arange(256, dtype=np.uint8)
_LOWER[ord("A"): ord("Z") + 1] += 32
_CHUNK = 1 << 20  # bytes hashed at a time
_powers: dict[int, np.ndarray] = {}


def mix(x: np.ndarray) -> np.ndarray:
    """Spread the bits of 64-bit values (a bijection)."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _power(base: int, n: int) -> np.ndarray:
    """``base ** 0 .. base ** (n - 1)`` modulo 2**64."""
    known = _powers.get(base)
    if known is None or len(known) < n:
        factors = np.full(max(n, _CHUNK + 64), base, np.uint64)
        factors[0] = 1
        known = np.cumprod(factors)
        if n <= 4 * _CHUNK:
            _powers[base] = known
    return known[:n]


def _spans(values: np.ndarray, starts: np.ndarray, ends: np.ndarray, base: int) -> np.ndarray:
    """Polynomial hash of ``values[start:end]`` for each span, not mixed."""
    sums = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * _power(base, len(values)), out=sums[1:])
    inverse = pow(base, -1, 1 << 64)
    return (sums[ends] - sums[starts]) * _power(inverse, len(values) + 1)[starts]


def word_places(
    column: pa.Array, lower: bool = False, plain: bool = False
) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """``(raw, starts, ends, offsets)``: the texts' bytes, where each word starts and ends in
    them, and which word each text begins with, the total last. See :class:`Words`."""
    column = pc.fill_null(column.cast(pa.large_string()), "")
    first = column.offset
    bounds = np.frombuffer(column.buffers()[1], np.int64)[first: first + len(column) + 1]
    data = column.buffers()[2]
    raw = np.frombuffer(data, np.uint8)[bounds[0]: bounds[-1]] if data else np.zeros(0, np.uint8)
    bounds = bounds - bounds[0]
    if lower:
        raw = _LOWER[raw]
    inside = ~(_PLAIN if plain else _SPACE)[raw]
    before = np.zeros(len(raw), bool)
    before[1:] = inside[:-1]
    cuts = bounds[bounds < len(raw)]
    before[cuts] = False
    starts = np.flatnonzero(inside & ~before)
    last = np.ones(len(raw), bool)
    last[:-1] = ~inside[1:]
    last[cuts[cuts > 0] - 1] = True
    ends = np.flatnonzero(inside & last) + 1
    return raw, starts, ends, np.searchsorted(starts, bounds)


class Words:
    """The words of a column of texts.

    ``hashes`` has one value per word and ``offsets`` where each text's words begin, with
    the total at the end. A null text has no words. ``lower`` lower-cases A-Z; with ``plain``,
    ASCII punctuation separates words as white space does.
    """

    def __init__(self, column: pa.Array, lower: bool = False, plain: bool = False):
        raw, starts, ends, self.offsets = word_places(column, lower, plain)
        self.hashes = np.empty(len(starts), np.uint64)
        at = 0
        while at < len(starts):
            to = max(at + 1, int(np.searchsorted(ends, starts[at] + _CHUNK, "right")))
            low, high = starts[at], ends[to - 1]
            values = raw[low:high].astype(np.uint64) + np.uint64(1)
            self.hashes[at:to] = mix(_spans(values, starts[at:to] - low, ends[at:to] - low, _P))
            at = to

    def __len__(self) -> int:
        return len(self.offsets) - 1

    def windows(self, size: int) -> np.ndarray:
        """Hash of the ``size`` words starting at each word. Windows that would run past
        the last word of the column are left out; those that run past their text are not
        meaningful and callers skip them."""
        count = len(self.hashes) - size + 1
        if count <= 0:
            return np.zeros(0, np.uint64)
        out, factor = np.zeros(count, np.uint64), 1
        for k in range(size):
            out += self.hashes[k: k + count] * np.uint64(factor)
            factor = factor * _Q & _MASK
        return mix(out)

    def shingle_sets(self, size: int = 5) -> Iterator[np.ndarray]:
        """Each text's sorted distinct ``size``-word shingles; a text with fewer words has
        its whole sequence as one, a text without words has none."""
        grams = self.windows(size)
        for start, end in zip(self.offsets[:-1], self.offsets[1:]):
            if end - start >= size:
                yield np.unique(grams[start: end - size + 1])
            else:
                yield self.whole(start, end)

    def whole(self, start: int, end: int) -> np.ndarray:
        """One hash for the words ``start`` to ``end``; none if there are no words."""
        if end <= start:
            return np.zeros(0, np.uint64)
        value = int(end - start)
        for h in self.hashes[start:end]:
            value = (value * _P + int(h)) & _MASK
        return mix(np.array([value], np.uint64))
