"""Documents that hold items of a benchmark, found by containment search.

A short item inside a long document has a tiny Jaccard with it. So documents
are cut into overlapping windows, and items are partitioned by their number of
five-word shingles: items of up to m shingles are searched in windows of 2 m,
which start every m shingles, so that each item lies whole in one window. The
number of MinHash functions makes a window that holds 80 % of an item share a
minimum with it in all but one of a thousand cases. Hits are verified by the
exact share of the item's shingles that the text around the window holds.
Upper and lower case count as equal.
"""

from __future__ import annotations

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from humus.llm.words import mix, shingle_hashes, whole_runs, word_hashes

SHINGLE_WORDS = 5
CONTAINMENT = 0.8
MISSED = 0.001
ITEMS_AT_ONCE = 20_000  # bounds what each task holds; more items are searched in further blocks
_SLOTS = 1 << 18


def _functions() -> tuple[np.ndarray, np.ndarray]:
    """Seeds and odd factors of the hash functions; as many as the emptiest window of a partition needs."""
    least = CONTAINMENT * 0.5 / (2 + 0.5 * (1 - CONTAINMENT))
    count = math.ceil(math.log(MISSED) / math.log(1 - least))
    seeds = mix(np.arange(1, 2 * count + 1, dtype=np.uint64) * np.uint64(0x9E3779B97F4A7C15))
    return seeds[:count], seeds[count:] | np.uint64(1)


class ItemIndex:
    """The shingles and minima of a block of items, by size partition."""

    def __init__(self, items: list[tuple[int, str]]) -> None:
        self.ids, self.shingles = [], []
        for item_id, text in items:
            for words in word_hashes(pa.array([text], pa.string())):
                found = np.unique(shingle_hashes(words.hashes, SHINGLE_WORDS))
                if len(found):
                    self.ids.append(item_id)
                    self.shingles.append(found)
        sizes = np.array([1 << (len(x) - 1).bit_length() for x in self.shingles], np.int64)
        self.functions = list(zip(*_functions()))
        self.parts = []
        for m in np.unique(sizes):
            members = np.flatnonzero(sizes == m)
            tables = []
            for seed, factor in self.functions:
                lows = np.array([((self.shingles[i] ^ seed) * factor).min() for i in members], np.uint64)
                order = np.argsort(lows)
                slots = np.zeros(_SLOTS, bool)
                slots[lows & np.uint64(_SLOTS - 1)] = True
                tables.append((np.packbits(slots), lows[order], members[order]))
            self.parts.append((int(m), tables))

    def search(self, texts: pa.Array) -> Iterator[tuple[int, int, int]]:
        """(row, item, shingles found) of every item that a text holds."""
        for words in word_hashes(texts):
            shingles = shingle_hashes(words.hashes, SHINGLE_WORDS)
            crossing = ~whole_runs(words.rows, SHINGLE_WORDS)
            if len(shingles):
                for row, item, count in self._search_rows(shingles, crossing, words.rows):
                    yield words.first_row + row, item, count

    def _search_rows(self, shingles, crossing, rows) -> Iterator[tuple[int, int, int]]:
        lengths = np.maximum(np.minimum(rows[1:], len(shingles)) - rows[:-1], 0)
        blocks = {}
        for m, _ in self.parts:
            per_row = -(-lengths // m)
            row = np.repeat(np.arange(len(lengths)), per_row)
            start = rows[row] + m * (np.arange(len(row)) - np.repeat(np.cumsum(per_row) - per_row, per_row))
            blocks[m] = row, start, np.append(row[1:] == row[:-1], False) if len(row) else np.empty(0, bool)
        hits: set[tuple[int, int, int]] = set()
        for k, (seed, factor) in enumerate(self.functions):
            values = (shingles ^ seed) * factor
            values[crossing] = np.uint64(0xFFFFFFFFFFFFFFFF)
            for m, tables in self.parts:
                row, start, followed = blocks[m]
                slots, lows, members = tables[k]
                slots = np.unpackbits(slots).view(bool)
                least = np.minimum.reduceat(values, start)
                least[:-1] = np.where(followed[:-1], np.minimum(least[:-1], least[1:]), least[:-1])
                at = np.flatnonzero(slots[least & np.uint64(_SLOTS - 1)])
                lo, hi = np.searchsorted(lows, least[at]), np.searchsorted(lows, least[at], "right")
                for i, a, b in zip(at[hi > lo], lo[hi > lo], hi[hi > lo]):
                    hits.update((int(row[i]), int(members[j]), int(start[i])) for j in range(a, b))
        best: dict[tuple[int, int], int] = {}
        for row, item, start in hits:
            wanted = self.shingles[item]
            m = 1 << (len(wanted) - 1).bit_length()
            a, b = max(start - m, rows[row]), min(start + 3 * m, rows[row + 1] - SHINGLE_WORDS + 1)
            count = int(np.isin(wanted, shingles[a:b]).sum())
            if count >= CONTAINMENT * len(wanted) - 1e-9:
                best[row, item] = max(count, best.get((row, item), 0))
        for (row, item), count in sorted(best.items()):
            yield row, item, count


def _one_case() -> Column:
    """The text in capitals; in lower case, a capitalised ß would stay apart as ss."""
    return F.upper("text").alias("text")


def _indexes(benchmark: DataFrame) -> Iterator[ItemIndex]:
    block = []
    for item in benchmark.select("item_id", _one_case()).where("text IS NOT NULL").toLocalIterator():
        block.append((item[0], item[1]))
        if len(block) == ITEMS_AT_ONCE:
            yield ItemIndex(block)
            block = []
    yield ItemIndex(block)


def find_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """(doc_id, item_id, containment): each benchmark item that a document holds to at least 80 %.

    Null and empty texts hold nothing; items of fewer than five words have no
    shingle and are never found. Repeated rows give repeated results.
    """
    found = None
    for index in _indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)

        def run(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            index = shared.value
            for batch in batches:
                rows = list(index.search(batch.column(1)))
                yield pa.RecordBatch.from_arrays(
                    [batch.column(0).take(pa.array([r[0] for r in rows], pa.int64())),
                     pa.array([index.ids[r[1]] for r in rows], pa.int64()),
                     pa.array([r[2] / len(index.shingles[r[1]]) for r in rows], pa.float64())],
                    ["doc_id", "item_id", "containment"])

        part = docs.select(F.col("doc_id").cast("long").alias("doc_id"), _one_case()).mapInArrow(
            run, "doc_id long, item_id long, containment double")
        found = part if found is None else found.union(part)
    return found


def without_benchmark_items(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """The rows of `docs` that hold no benchmark item, with all their columns."""
    for index in _indexes(benchmark):
        shared = docs.sparkSession.sparkContext.broadcast(index)
        width = len(docs.columns)

        def run(batches: Iterator[pa.RecordBatch], shared=shared, width=width) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                clean = np.ones(len(batch), bool)
                clean[[row for row, _, _ in shared.value.search(batch.column(width))]] = False
                yield batch.select(list(range(width))).filter(pa.array(clean))

        docs = docs.select("*", _one_case().alias("text in one case")).mapInArrow(run, docs.schema)
    return docs
