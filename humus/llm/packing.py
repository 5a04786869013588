"""Tokenise documents and pack the pieces into as few fixed-size sequences as possible.

Packing follows minimum bin slack: each sequence takes the longest piece left
and the combination of other lengths that fills it best, found by subset sums
over a bitset. Only how many pieces have each length matters for this, so the
driver plans on a table of at most one row per length, and one combination is
used as often as its lengths last. Pieces then look up their place in the plan.
"""

from __future__ import annotations

import json
import os
import string
from array import array
from collections.abc import Iterator
from operator import attrgetter

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from tokenizers import Tokenizer
from tokenizers.models import BPE

from humus.llm.storage import write_and_read

SEQUENCE_TOKENS = 4096
END_ID = 1
TOKENIZER_FILE = "word_bpe_49k.json"
CACHED_WORDS = 800_000
_TOKEN_ID = attrgetter("id")
_PUNCTUATION = string.punctuation.replace("'", "")


def _byte_letters() -> dict[int, str]:
    """The letter that byte-level vocabularies write for each byte."""
    plain = [*range(33, 127), *range(161, 173), *range(174, 256)]
    rest = [b for b in range(256) if b not in plain]
    return {b: chr(b) for b in plain} | {b: chr(256 + i) for i, b in enumerate(rest)}


class WordEncoder(dict):
    """Token ids of white-space separated words, as little-endian 32-bit integers, remembered by word.

    Only for tokenizers that never join text across white space. Plain words go
    to the merge table directly; everything else through the whole tokenizer.
    """

    def __init__(self, tokenizer: str) -> None:
        self.whole = Tokenizer.from_str(tokenizer)
        model = json.loads(tokenizer)["model"]
        self.merges = BPE(vocab=model["vocab"], merges=[tuple(x) for x in model["merges"]], cache_capacity=0,
                          end_of_word_suffix=model["end_of_word_suffix"])  # this dict is the cache
        self.letters = _byte_letters()
        self.tails = {"": b""}

    def __missing__(self, word: bytes) -> bytes:
        if len(self) >= CACHED_WORDS:
            self.clear()
        text = word.decode("utf-8", "replace")
        body = text.rstrip(_PUNCTUATION)
        if body.isalpha() and max(body) < "İ":  # case and composition are simple up to here
            tail = text[len(body):]
            if tail not in self.tails:
                self.tails = self.tails if len(self.tails) < 10_000 else {"": b""}
                self.tails[tail] = self._ids(tail)
            spelled = body.lower().encode().decode("latin-1").translate(self.letters)
            ids = array("I", map(_TOKEN_ID, self.merges.tokenize(spelled))).tobytes() + self.tails[tail]
        else:
            ids = self._ids(text)
        self[word] = ids
        return ids

    def _ids(self, text: str) -> bytes:
        return array("I", self.whole.encode(text, add_special_tokens=False).ids).tobytes()


_encoders: dict[int, WordEncoder] = {}


def token_pieces(docs: DataFrame, tokenizer_dir: str | None = None, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """(doc_id, piece, start, length, ids): each document's tokens and an end token, cut every `size` tokens.

    ids holds little-endian unsigned 32-bit integers. Null and empty texts give the end token alone.
    """
    path = os.path.join(tokenizer_dir or os.environ["TOKENIZER_DIR"], TOKENIZER_FILE)
    with open(path, encoding="utf-8") as file:
        shared = docs.sparkSession.sparkContext.broadcast(file.read())

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        key = hash(shared.value)
        if key not in _encoders:
            _encoders[key] = WordEncoder(shared.value)
        encode = _encoders[key].__getitem__
        for batch in batches:
            for at in range(0, len(batch), 500):
                part = batch.slice(at, 500)
                rows = []
                for doc_id, text in zip(part.column(0).to_pylist(), part.column(1).cast(pa.binary())):
                    ids = b"".join(map(encode, (text.as_py() or b"").split())) + END_ID.to_bytes(4, "little")
                    rows += [(doc_id, k // size, k, min(size, len(ids) // 4 - k), ids[4 * k: 4 * (k + size)])
                             for k in range(0, len(ids) // 4, size)]
                columns = zip(*rows)
                yield pa.RecordBatch.from_arrays(
                    [pa.array(x, kind) for x, kind in
                     zip(columns, (pa.int64(), pa.int32(), pa.int64(), pa.int64(), pa.binary()))],
                    ["doc_id", "piece", "start", "length", "ids"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").mapInArrow(
        run, "doc_id long, piece int, start long, length long, ids binary")


def fullest_combination(left: list[tuple[int, int]], room: int) -> dict[int, int]:
    """How many pieces of each length fill `room` best, given (length, pieces left) in falling order."""
    sums, steps, mask = 1, [], (1 << (room + 1)) - 1
    for length, count in left:
        count, take = min(count, room // length), 1
        while count:
            take = min(take, count)
            steps.append((length, take, sums))
            sums |= (sums << (length * take)) & mask
            count, take = count - take, take * 2
        if sums >> room & 1:
            break
    filled, chosen = sums.bit_length() - 1, {}
    for length, take, before in reversed(steps):
        if not before >> filled & 1:
            filled -= length * take
            chosen[length] = chosen.get(length, 0) + take
    return chosen


def plan_sequences(counts: dict[int, int], size: int) -> np.ndarray:
    """Where the pieces of each length go: rows of (length, first, each, sequence, offset).

    Pieces `first`, `first + 1`, ... of a length fill sequences from `sequence` on,
    `each` of them side by side from `offset`, until the length's next row begins.
    """
    left = dict(sorted(counts.items(), reverse=True))
    used, rows, sequence = dict.fromkeys(left, 0), [], 0
    while left:
        longest = next(iter(left))
        left[longest] -= 1
        chosen = fullest_combination([x for x in left.items() if x[1] and x[0] <= size - longest], size - longest)
        left[longest] += 1
        chosen[longest] = chosen.get(longest, 0) + 1
        times = min(left[length] // each for length, each in chosen.items())
        offset = 0
        for length, each in sorted(chosen.items(), reverse=True):
            rows.append((length, used[length], each, sequence, offset))
            used[length] += each * times
            offset += length * each
            left[length] -= each * times
            if not left[length]:
                del left[length]
        sequence += times
    return np.array(sorted(rows), np.int64).reshape(-1, 5)


def _number(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Add the task and each piece's number among the task's pieces of its length."""
    part, seen = TaskContext.get().partitionId(), {}
    for batch in batches:
        lengths = batch.column("length").to_numpy()
        order = np.argsort(lengths, kind="stable")
        values, first, count = np.unique(lengths[order], return_index=True, return_counts=True)
        nth = np.empty(len(lengths), np.int64)
        nth[order] = np.arange(len(lengths)) - np.repeat(first, count) + np.repeat(
            [seen.get(v, 0) for v in values.tolist()], count)
        for v, n in zip(values.tolist(), count.tolist()):
            seen[v] = seen.get(v, 0) + n
        yield pa.RecordBatch.from_arrays(
            [*batch.columns, pa.array(np.full(len(lengths), part, np.int32)), pa.array(nth)],
            [*batch.schema.names, "_part", "_nth"])


def pack_pieces(pieces: DataFrame, size: int = SEQUENCE_TOKENS) -> DataFrame:
    """`pieces` with sequence_id and offset; `length` is 1 to `size`, other columns are carried along.

    A sequence's pieces follow each other without gaps from offset 0. An empty table stays empty.
    """
    columns = pieces.columns
    fields = ", ".join(f"`{name}` {kind}" for name, kind in pieces.dtypes)
    numbered = write_and_read(pieces.mapInArrow(_number, f"{fields}, _part int, _nth long"), "packing-pieces")
    counts = numbered.groupBy("length", "_part").count()
    earlier = Window.partitionBy("length").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = counts.select("length", "_part", F.coalesce(F.sum("count").over(earlier), F.lit(0)).alias("_before"))
    plan = plan_sequences({r[0]: r[1] for r in counts.groupBy("length").sum("count").collect()}, size)
    shared = pieces.sparkSession.sparkContext.broadcast(plan)

    def place(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        plan = shared.value
        keys = (plan[:, 0] << 48) + plan[:, 1]
        for batch in batches:
            length = batch.column("length").to_numpy()
            rank = batch.column("_nth").to_numpy()
            run = plan[np.searchsorted(keys, (length << 48) + rank, "right") - 1]
            turn, beside = np.divmod(rank - run[:, 1], run[:, 2])
            yield pa.RecordBatch.from_arrays(
                [*(batch.column(name) for name in columns), pa.array(run[:, 3] + turn),
                 pa.array(run[:, 4] + beside * length)], [*columns, "sequence_id", "offset"])

    ranked = numbered.join(before, ["length", "_part"]).select(
        *columns, (F.col("_nth") + F.col("_before")).alias("_nth"))
    return ranked.mapInArrow(place, f"{fields}, sequence_id long, offset long")


def packed_documents(docs: DataFrame, tokenizer_dir: str | None = None) -> DataFrame:
    """The sequence and offset of every piece of every document, with a checksum of its token ids."""
    pieces = token_pieces(docs, tokenizer_dir)
    return pack_pieces(pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))).select(
        "doc_id", "piece", "start", "length", "ids_crc32", "sequence_id", "offset")
