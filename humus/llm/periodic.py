"""Stretches of text that repeat a unit over and over, and texts with each of them cut down to its first unit.

A run is a stretch of words that repeats with a period: words that far apart are
equal, at least four periods long, and as long as possible. Periods are sought
octave by octave, from 2**k up to 2**(k + 1) words. For each octave a document is
cut into overlapping tiles whose length grows with the period, so that even a
text of millions of words is solved piece by piece.

In a tile, a run of the octave covers a boundary, one of the places 2**k words
apart, together with the 2**k words behind it, and these words come again one
period later. So each boundary is compared with the octave's periods at once.
Where they agree, the Z-values at the boundary, how far the text goes on to
agree with itself in both directions, give the ends of the fragment.

Fragments of one document and period are then brought together and stitched
where they overlap.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import lru_cache
from math import isqrt

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from humus.llm.storage import write_and_read
from humus.llm.words import mix, shingle_hashes, word_hashes

LEAST_REPEATS = 4
LEAST_WORDS = 6
TILE = 8192  # words of the tiles for all octaves that fit four times
WIDE_TILE = 16  # length of the longer octaves' tiles, in octave widths
OVERLAP = 4  # of neighbouring tiles, in octave widths: a fragment that ends in it is found from both sides
_PRIMES = np.array([[2147483647], [2147483629]])
_BASES = np.array([[1103515245], [1597334677]])


@lru_cache(maxsize=4)
def _powers(size: int) -> np.ndarray:
    """The first `size` powers of both bases, each modulo its prime."""
    out = np.ones((2, 1), np.int64)
    while out.shape[1] < size:
        out = np.hstack([out, out * (out[:, -1:] * _BASES % _PRIMES) % _PRIMES])
    return out


class Prefixes:
    """Compares stretches of a sequence of codes by hashes modulo two primes."""

    def __init__(self, codes: np.ndarray) -> None:
        self.size = len(codes)
        self.powers = _powers(1 << self.size.bit_length())
        self.sums = np.zeros((2, self.size + 1), np.int64)
        small = (codes >> np.uint64(1)).astype(np.int64) % _PRIMES
        np.cumsum(small * self.powers[:, : self.size] % _PRIMES, axis=1, out=self.sums[:, 1:])

    def same(self, x: np.ndarray, y: np.ndarray, length: np.ndarray | int) -> np.ndarray:
        """Whether the stretches of `length` codes from `x` and from `y` are equal; x < y."""
        left = (self.sums[:, x + length] - self.sums[:, x]) % _PRIMES * self.powers[:, y - x] % _PRIMES
        return (left == (self.sums[:, y + length] - self.sums[:, y]) % _PRIMES).all(axis=0)

    def agreement(self, x: np.ndarray, y: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """How many codes before `x` and `y` are equal, and how many from them on."""
        before, after = np.zeros(len(x), np.int64), np.zeros(len(x), np.int64)
        step = 1 << self.size.bit_length()
        while step:
            at = np.flatnonzero(x - before >= step)
            before[at] += step * self.same(x[at] - before[at] - step, y[at] - before[at] - step, step)
            at = np.flatnonzero(y + after + step <= self.size)
            after[at] += step * self.same(x[at] + after[at], y[at] + after[at], step)
            step >>= 1
        return before, after


@lru_cache(maxsize=32)
def _least_factors(size: int) -> np.ndarray:
    """The least prime factor of each number below `size`."""
    least = np.arange(size)
    for k in range(2, isqrt(size) + 1):
        if least[k] == k:
            np.minimum(least[k * k:: k], k, out=least[k * k:: k])
    return least


def solve(codes: np.ndarray, widths: list[int]) -> np.ndarray:
    """Rows (start, stop, period): the codes from start up to stop come again `period` later, and no smaller period does it.

    `widths` are the smallest periods of the octaves to search.
    """
    found, prefixes = [np.empty((0, 3), np.int64)], None
    for width in widths:
        windows = shingle_hashes(codes, width)
        if len(windows) <= width:
            break
        again = np.flatnonzero(windows[width:] == np.repeat(windows[::width], width)[: len(windows) - width])
        if not len(again):
            continue
        prefixes = prefixes or Prefixes(codes)
        again = again[prefixes.same(again // width * width, again + width, width)]
        again = again[~np.isin(again - width, again, assume_unique=True)]  # the boundary before found the same fragment
        x, y = again // width * width, again + width
        before, after = prefixes.agreement(x, y)
        start, stop, period = x - before, x + after, y - x
        factors, rest, own = _least_factors(2 * width), period.copy(), np.ones(len(x), bool)
        while (rest > 1).any():
            at = np.flatnonzero((rest > 1) & own)
            smaller = period[at] // factors[rest[at]]
            own[at] = ~prefixes.same(start[at], start[at] + smaller, period[at])
            rest = np.where(own, rest // np.maximum(factors[rest], 1), 1)
        found.append(np.unique(np.column_stack([start, stop, period])[own], axis=0))
    return np.concatenate(found)


def cut(first: np.ndarray, last: np.ndarray, length: int, overlap: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Tiles of `length` over each stretch first..last: number of the stretch, start and end."""
    step = length - overlap
    n = np.maximum(-((length + first - last) // step), 0) + 1
    of = np.repeat(np.arange(len(n)), n)
    start = first[of] + (np.arange(len(of)) - np.repeat(np.cumsum(n) - n, n)) * step
    return of, start, np.minimum(start + length, last[of])


def fragments(hashes: np.ndarray, rows: np.ndarray) -> np.ndarray:
    """Rows (row, start, stop, period) for texts whose words are hashes[rows[i]: rows[i + 1]]; places count from a text's start.

    A fragment that ends where its tile ends may go on in the next tile; others are long enough to be runs.
    """
    sizes = np.diff(rows)
    longest = int(sizes.max(initial=0)) // LEAST_REPEATS
    widths = [1 << k for k in range(longest.bit_length())]
    shared = [w for w in widths if w * LEAST_REPEATS <= TILE]
    passes = [(np.flatnonzero(sizes >= LEAST_WORDS), TILE, TILE // WIDE_TILE * OVERLAP, shared)]
    passes += [(np.flatnonzero((sizes > TILE) & (sizes >= LEAST_REPEATS * w)), WIDE_TILE * w, OVERLAP * w, [w])
               for w in widths if w * WIDE_TILE > TILE]
    out = [np.empty((0, 4), np.int64)]
    for chosen, length, overlap, octaves in passes:
        if not len(chosen):
            continue
        of, start, end = cut(rows[chosen], rows[chosen + 1], length, overlap)
        begin = np.cumsum(end - start + 1) - (end - start + 1)
        place = np.arange(begin[-1] + end[-1] - start[-1] + 1)
        codes = hashes[np.minimum(place + np.repeat(start - begin, end - start + 1), len(hashes) - 1)]
        # What ends a tile equals nothing: counted from the top, as words of one letter are mixed from small numbers.
        codes[begin + end - start] = mix(~np.arange(len(begin), dtype=np.uint64))
        got = solve(codes, octaves)
        tile = np.searchsorted(begin, got[:, 0], "right") - 1
        row = chosen[of[tile]]
        low, high = (got[:, :2] + (start - begin)[tile][:, None]).T
        period = got[:, 2]
        goes_on = ((low == start[tile]) & (low > rows[row])) | ((high + period == end[tile]) & (end[tile] < rows[row + 1]))
        kept = goes_on | (high - low + period >= np.maximum(LEAST_REPEATS * period, LEAST_WORDS))
        out.append(np.column_stack([row, low - rows[row], high - rows[row], period])[kept])
    return np.concatenate(out)


_FRAGMENTS = "array<struct<start:bigint,stop:bigint,period:bigint>>"


def _search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Each row's words joined by one space, their number and the fragments of runs."""
    for batch in batches:
        for words in word_hashes(batch.column("text")):
            n = len(words.rows) - 1
            got = fragments(words.hashes, words.rows)
            got = got[np.argsort(got[:, 0], kind="stable")]
            part = batch.slice(words.first_row, n)
            texts = [b" ".join((x.as_py() or b"").split()) for x in part.column("text").cast(pa.binary())]
            lists = pa.ListArray.from_arrays(
                pa.array(np.searchsorted(got[:, 0], np.arange(n + 1)).astype(np.int32)),
                pa.StructArray.from_arrays([pa.array(got[:, k]) for k in (1, 2, 3)], ["start", "stop", "period"]))
            yield pa.RecordBatch.from_arrays(
                [part.column("doc_id"), pa.array(texts, pa.binary()).cast(pa.string()), pa.array(np.diff(words.rows)), lists],
                ["doc_id", "text", "n_words", "fragments"])


def _collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Drop the words that a run holds after its first period."""
    for batch in batches:
        texts = []
        for text, runs in zip(batch.column("text").to_pylist(), batch.column("runs")):
            words = text.split(" ") if text else []
            edges = np.zeros(len(words) + 1, np.int64)
            start, length, period = (runs.values.field(k).to_numpy() for k in range(3))
            np.add.at(edges, start + period, 1)
            np.add.at(edges, start + length, -1)
            texts.append(" ".join([words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]))
        yield batch.set_column(batch.schema.get_field_index("text"), "text", pa.array(texts, pa.string()))


def stitch(pieces: DataFrame) -> DataFrame:
    """(row, runs): the runs that fragments (row, start, stop, period) add up to, by start and then period."""
    same = Window.partitionBy("row", "period").orderBy("start", "stop")
    reach = F.max("stop").over(same.rowsBetween(Window.unboundedPreceding, -1))
    island = F.sum(F.when(F.col("start") <= F.col("reach"), 0).otherwise(1)).over(same)
    whole = pieces.withColumn("reach", reach).withColumn("island", island).groupBy("row", "period", "island").agg(
        F.min("start").alias("start"), (F.max("stop") - F.min("start") + F.col("period")).alias("length"))
    long = F.col("length") >= F.greatest(LEAST_REPEATS * F.col("period"), F.lit(LEAST_WORDS))
    return whole.where(long).groupBy("row").agg(F.array_sort(F.collect_list(F.struct("start", "length", "period"))).alias("runs"))


def collapse_runs(docs: DataFrame) -> DataFrame:
    """(doc_id, n_words, runs, text) for every row of `docs`.

    runs has the start, length and period of each run, in words. text has the words that are left, joined by one
    space, when every run keeps its first period only. Null texts have no words; repeated rows, equal doc_ids and
    rows without doc_id are judged each by itself; an empty table gives an empty result.
    """
    found = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        _search, f"doc_id long, text string, n_words long, fragments {_FRAGMENTS}")
    found = write_and_read(found.withColumn("row", F.monotonically_increasing_id()), "periodic-fragments")
    plain = found.where("size(fragments) = 0").select("doc_id", "n_words", F.array().cast(
        "array<struct<start:bigint,length:bigint,period:bigint>>").alias("runs"), "text")
    some = found.where("size(fragments) > 0")
    runs = stitch(some.select("row", F.inline("fragments")))
    joined = some.drop("fragments").join(runs, "row", "left").select(
        "doc_id", "n_words", F.coalesce("runs", F.array().cast(plain.schema["runs"].dataType)).alias("runs"), "text")
    return plain.union(joined.mapInArrow(_collapse, joined.schema))
