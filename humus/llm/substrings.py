"""Removal of word passages that also occur in an earlier document.

Every window of `window` consecutive words gets a Rabin-Karp hash. A window
repeats when the same words also start in a document with a smaller id; the
words that repeated windows cover are removed, as maximal intervals.

Two windows of equal words have equal smallest inner shingles, their anchor.
So anchors, about one for twenty words, are grouped over the whole corpus
first, and only windows whose anchor occurs in several documents are hashed
and grouped in full. This finds exactly what grouping every window would.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from humus.llm.storage import write_and_read
from humus.llm.words import shingle_hashes, sliding_min, whole_runs, word_hashes

WINDOW = 50
ANCHOR_WORDS = 10


def _anchors(words, window: int) -> tuple[np.ndarray, np.ndarray]:
    """The anchor of each window and whether the window lies in one text."""
    inner = min(ANCHOR_WORDS, window)
    if len(words.hashes) < window:
        return np.empty(0, np.uint64), np.empty(0, bool)
    return sliding_min(shingle_hashes(words.hashes, inner), window - inner + 1), whole_runs(words.rows, window)


def _emit_anchors(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            for words in word_hashes(batch.column(1)):
                anchor, whole = _anchors(words, window)
                row = words.row_of_word()[: len(anchor)]
                new = whole.copy()
                new[1:] &= (anchor[1:] != anchor[:-1]) | (row[1:] != row[:-1]) | ~whole[:-1]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(anchor[new].view(np.int64)), pa.array(ids[words.first_row + row[new]])], ["anchor", "doc"])
    return run


def _text_key(text: bytes) -> int:
    """Tells rows that share a doc_id but not a text apart; fills the upper half of a place."""
    return zlib.crc32(text) << 31


def _emit_windows(window: int):
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            ids = batch.column(0).to_numpy(zero_copy_only=False)
            keys = np.array([_text_key(x.as_buffer()) for x in batch.column(1).cast(pa.binary())], np.int64)
            shared = batch.column(2)
            for words in word_hashes(batch.column(1)):
                anchor, whole = _anchors(words, window)
                wanted = shared.slice(words.first_row, len(words.rows) - 1).flatten().to_numpy().view(np.uint64)
                if not len(wanted) or not len(anchor):
                    continue
                wanted = np.sort(wanted)
                at = np.searchsorted(wanted, anchor)
                at[at == len(wanted)] = 0
                found = np.flatnonzero(whole & (wanted[at] == anchor))
                row = words.row_of_word()[found]
                full = shingle_hashes(words.hashes, window)[found]
                place = keys[words.first_row + row] + found - words.rows[row]
                yield pa.RecordBatch.from_arrays(
                    [pa.array(full.view(np.int64)), pa.array(ids[words.first_row + row]), pa.array(place)],
                    ["hash", "doc", "place"])
    return run


def _cut(window: int, keep_spacing: bool = False):
    """Give each row its text without repeated windows; with `keep_spacing`, texts that lose nothing stay as they are."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            texts, n_words, n_removed = [], [], []
            for cell, places in zip(batch.column("text").cast(pa.binary()), batch.column("places")):
                text = cell.as_py() or b""
                words = text.split()
                n_words.append(len(words))
                if places.is_valid:
                    places = places.values.to_numpy()
                    starts = places[places >> 31 == zlib.crc32(text)] & 0x7FFFFFFF
                    edges = np.zeros(len(words) + 1, np.int64)
                    np.add.at(edges, starts, 1)
                    np.add.at(edges, starts + window, -1)
                    words = [words[i] for i in np.flatnonzero(np.cumsum(edges[:-1]) == 0)]
                n_removed.append(n_words[-1] - len(words))
                texts.append(cell.as_py() if keep_spacing and not n_removed[-1] else b" ".join(words))
            yield pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(texts, pa.binary()).cast(pa.string()),
                 pa.array(n_words, pa.int64()), pa.array(n_removed, pa.int64())],
                [batch.schema.names[0], "kept_text", "n_words", "n_removed"])
    return run


def repeated_windows(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """(doc, places): per document, the places of its windows that also start in an earlier document."""
    texts = docs.select(F.col("doc_id").cast("long").alias("doc"), "text").where("doc IS NOT NULL AND text IS NOT NULL")
    anchors = texts.mapInArrow(_emit_anchors(window), "anchor long, doc long")
    anchors = write_and_read(anchors, "passage-anchors")
    shared = (anchors.groupBy("anchor").agg(F.min("doc").alias("lo"), F.max("doc").alias("hi"))
              .where("lo < hi").select("anchor"))
    per_doc = anchors.join(shared, "anchor").groupBy("doc").agg(F.collect_set("anchor").alias("anchors"))
    windows = texts.join(per_doc, "doc").select("doc", "text", "anchors").mapInArrow(
        _emit_windows(window), "hash long, doc long, place long")
    windows = write_and_read(windows, "passage-windows")
    first = windows.groupBy("hash").agg(F.min("doc").alias("lo"), F.max("doc").alias("hi")).where("lo < hi")
    return (windows.join(first.select("hash", "lo"), "hash").where("doc > lo")
            .groupBy("doc").agg(F.collect_set("place").alias("places")))


def remove_repeated_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """Each document's doc_id with kept_text, n_words and n_removed.

    kept_text joins the words left by one space. Null texts have no words, texts
    shorter than a window lose none, and rows that share one doc_id count as one
    document, so they never repeat each other. A row without doc_id is compared
    with nothing and keeps its words.
    """
    found = repeated_windows(docs, window)
    joined = docs.select(F.col("doc_id").cast("long").alias("doc_id"), "text").join(
        found, F.col("doc_id") == F.col("doc"), "left").select("doc_id", "text", "places")
    return joined.mapInArrow(_cut(window), "doc_id long, kept_text string, n_words long, n_removed long")


def with_unique_passages(docs: DataFrame, window: int = WINDOW) -> DataFrame:
    """`docs` without repeated passages. Texts that lose no word keep their white space; n_chars, if there, is renewed."""
    others = [name for name in docs.columns if name != "text"]
    rows = docs.select(F.struct(*[F.col(f"`{name}`") for name in others]).alias("row"), F.col("doc_id").cast("long").alias("id"), "text")
    joined = rows.join(repeated_windows(docs, window), F.col("id") == F.col("doc"), "left").select("row", "text", "places")
    kept = StructType([joined.schema["row"], *(StructField(name, kind) for name, kind in (
        ("kept_text", StringType()), ("n_words", LongType()), ("n_removed", LongType())))])
    cut = joined.mapInArrow(_cut(window, True), kept)
    new = {"text": F.col("kept_text"), "n_chars": F.when(F.col("n_removed") > 0, F.length("kept_text")).otherwise(
        F.col("row")["n_chars"])} if "n_chars" in others else {"text": F.col("kept_text")}
    return cut.select(*[new.get(name, F.col("row")[name]).cast(docs.schema[name].dataType).alias(name) for name in docs.columns])
