"""Word and shingle hashes of whole Arrow batches, computed with array operations.

A word is a maximal run of bytes other than ASCII white space. Its hash is a
Rabin-Karp polynomial over its bytes modulo 2**64, taken from running sums, so
a batch costs a few array passes and no loop over its words.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 1 << 18
_BASE = 0x9E3779B97F4A7C15 | 1
_STEP = 0xC2B2AE3D27D4EB4F | 1
_SPACE = np.zeros(256, bool)
_SPACE[[9, 10, 11, 12, 13, 32]] = True


class Words(NamedTuple):
    """The words of consecutive rows: rows[i]:rows[i + 1] are the words of row i.

    For each length asked for, `beginnings` has which words are that long and the hashes of their first letters.
    """

    first_row: int
    hashes: np.ndarray
    rows: np.ndarray
    beginnings: tuple[tuple[np.ndarray, np.ndarray], ...] = ()

    def row_of_word(self) -> np.ndarray:
        return np.repeat(np.arange(len(self.rows) - 1), np.diff(self.rows))


def mix(x: np.ndarray) -> np.ndarray:
    """Spread every bit of 64-bit values over all others (the splitmix64 finaliser)."""
    x = (x ^ (x >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


def _powers(base: int, n: int) -> np.ndarray:
    out = np.full(n, base, np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


class _PowerTable:
    """Powers of an odd base and of its inverse; tables beyond the usual chunk size are not kept."""

    def __init__(self, base: int) -> None:
        self.base, self.inverse = base, pow(base, -1, 1 << 64)
        self.kept = None

    def get(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if self.kept is None:
            self.kept = (_powers(self.base, CHUNK_BYTES + 1), _powers(self.inverse, CHUNK_BYTES + 1))
        if n <= len(self.kept[0]):
            return self.kept[0][:n], self.kept[1][:n]
        return _powers(self.base, n), _powers(self.inverse, n)


_BYTES, _ITEMS = _PowerTable(_BASE), _PowerTable(_STEP)


def _running(values: np.ndarray, powers: np.ndarray) -> np.ndarray:
    out = np.zeros(len(values) + 1, np.uint64)
    np.cumsum(values * powers, out=out[1:])
    return out


def word_hashes(texts: pa.Array, beginnings: Sequence[int] = ()) -> Iterator[Words]:
    """Hashes of all words of a string array, in chunks of about CHUNK_BYTES; null texts have none.

    `beginnings` are the numbers of letters for which words are hashed by their first letters too.
    """
    if pa.types.is_large_string(texts.type):
        kind, cast = np.int64, texts
    else:
        kind, cast = np.int32, texts.cast(pa.string())
    if cast.null_count:
        cast = cast.fill_null("")
    n = len(cast)
    if not n:
        return
    _, offsets, data = cast.buffers()
    at = np.frombuffer(offsets, kind)[cast.offset: cast.offset + n + 1].astype(np.int64)
    raw = np.frombuffer(data, np.uint8) if data is not None else np.empty(0, np.uint8)
    row = 0
    while row < n:
        stop = int(np.searchsorted(at, at[row] + CHUNK_BYTES, "right")) - 1
        stop = min(max(stop, row + 1), n)
        bounds = at[row: stop + 1] - at[row]
        yield _words(raw[at[row]: at[stop]], bounds, row, beginnings)
        row = stop


def _words(data: np.ndarray, bounds: np.ndarray, first_row: int, beginnings: Sequence[int]) -> Words:
    size = len(data)
    if not size:
        none = np.empty(0, np.uint64)
        return Words(first_row, none, np.zeros(len(bounds), np.int64), ((none.astype(np.int64), none),) * len(beginnings))
    letter = ~_SPACE[data]
    before, after = np.zeros(size, bool), np.zeros(size, bool)
    before[1:], after[:-1] = letter[:-1], letter[1:]
    before[bounds[:-1][bounds[:-1] < size]] = False
    after[bounds[1:][bounds[1:] > 0] - 1] = False
    starts, ends = np.flatnonzero(letter & ~before), np.flatnonzero(letter & ~after) + 1
    up, down = _BYTES.get(size)
    sums = _running(data.astype(np.uint64) + np.uint64(1), up)
    hashes = mix((sums[ends] - sums[starts]) * down[starts])
    begun = []
    if beginnings:
        letters = np.append(np.flatnonzero((data & 0xC0) != 0x80), size)  # first bytes of UTF-8 characters
        first = np.searchsorted(letters, starts)
        for length in beginnings:
            stops = letters[np.minimum(first + length, len(letters) - 1)]
            long = np.flatnonzero((first + length < len(letters)) & (stops <= ends))
            begun.append((long, mix((sums[stops[long]] - sums[starts[long]]) * down[starts[long]] + np.uint64(length))))
    return Words(first_row, hashes, np.searchsorted(starts, bounds), tuple(begun))


def shingle_hashes(hashes: np.ndarray, size: int) -> np.ndarray:
    """Hash of each run of `size` consecutive items; runs may cross row bounds (see `whole_runs`)."""
    n = len(hashes)
    if n < size:
        return np.empty(0, np.uint64)
    up, down = _ITEMS.get(n)
    sums = _running(hashes, up)
    return mix((sums[size:] - sums[:-size]) * down[: n - size + 1])


def whole_runs(rows: np.ndarray, size: int) -> np.ndarray:
    """Which runs of `size` items lie inside one row: a flag per run of `shingle_hashes`."""
    n = int(rows[-1])
    if n < size:
        return np.empty(0, bool)
    row = np.repeat(np.arange(len(rows) - 1), np.diff(rows))
    return row[: n - size + 1] == row[size - 1:]


def sliding_min(values: np.ndarray, size: int) -> np.ndarray:
    """Minimum of each run of `size` consecutive values."""
    width = 1
    while width * 2 <= size:
        values = np.minimum(values[:-width], values[width:])
        width *= 2
    rest = size - width
    return np.minimum(values[:-rest], values[rest:]) if rest else values
