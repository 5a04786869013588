"""Toxicity of documents from a chain of linear classifiers.

The labels are predicted one after another; each later model also sees the
probabilities of the earlier ones. In training these come from models that did
not see the document (out-of-fold predictions), so that a later model learns
how far an earlier one can be trusted on new text.

The models read which words a text has, and which word beginnings it keeps
using, hashed into a fixed number of slots. Beginnings tie together words that
differ only in their endings, each of which may be too rare to learn from.
They are fitted on the driver from a bounded sample of labelled documents; all
documents are scored in their own partitions, without a shuffle.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from humus.llm.words import word_hashes

TRAINING_ROWS = 10_000  # labelled documents that the models are fitted on at most
FOLDS = 3
SLOTS = 1 << 18
LEAST_ROWS = 4
STEPS = 80
DEVIATIONS = 4  # of a word's count in positive rows from chance; some hundred thousand words are tried
PENALTY = 1e-4
BEGINNINGS = range(4, 9)  # letters
BEGINNING_SHARE = 0.01  # of a text's words, and two words at least; from here on a beginning counts
_MARKS = ".,;:!?\"'()[]{}&%$#*|<>/\\-_=+~`"


class Rows(NamedTuple):
    """Sparse 0/1 inputs: slots[starts[i]:starts[i + 1]] are the slots of row i."""

    slots: np.ndarray
    starts: np.ndarray

    def take(self, rows: np.ndarray) -> Rows:
        sizes = np.diff(self.starts)[rows]
        ends = np.cumsum(sizes)
        at = np.arange(ends[-1] if len(ends) else 0) + np.repeat(self.starts[rows] - ends + sizes, sizes)
        return Rows(self.slots[at], np.append(0, ends))


    def common(self, least: int) -> Rows:
        """Without slots that fewer than `least` rows have; from so few a model only learns the rows by heart."""
        kept = np.bincount(self.slots, minlength=SLOTS)[self.slots] >= least
        return Rows(self.slots[kept], np.append(0, np.cumsum(kept))[self.starts])


class LinearModel(NamedTuple):
    weights: np.ndarray
    earlier: np.ndarray  # weights of the earlier categories' probabilities
    bias: float

    def predict(self, rows: Rows, earlier: np.ndarray) -> np.ndarray:
        row = np.repeat(np.arange(len(rows.starts) - 1), np.diff(rows.starts))
        total = np.bincount(row, self.weights[rows.slots], len(rows.starts) - 1)
        return 1 / (1 + np.exp(-np.clip(total + earlier @ self.earlier + self.bias, -30, 30)))


def fit(rows: Rows, earlier: np.ndarray, label: np.ndarray) -> LinearModel:
    """Logistic regression with an L2 penalty, by Adam steps, on the slots that depend on the label."""
    n = len(label)
    row = np.repeat(np.arange(n), np.diff(rows.starts))
    seen = np.bincount(rows.slots, minlength=SLOTS) * label.mean()
    surplus = np.bincount(rows.slots, label[row], SLOTS) - seen
    telling = (np.abs(surplus) >= DEVIATIONS * np.sqrt(seen * (1 - label.mean()) + 0.1))[rows.slots]
    rows, row = Rows(rows.slots[telling], np.append(0, np.cumsum(telling))[rows.starts]), row[telling]
    width = earlier.shape[1]
    values = np.zeros(SLOTS + width + 1)
    share = np.clip(label.mean(), 1e-3, 1 - 1e-3)
    values[-1] = np.log(share / (1 - share))
    first, second = np.zeros_like(values), np.zeros_like(values)
    for step in range(1, STEPS + 1):
        model = LinearModel(values[:SLOTS], values[SLOTS: SLOTS + width], values[-1])
        error = (model.predict(rows, earlier) - label) / n
        slope = np.concatenate([np.bincount(rows.slots, error[row], SLOTS), earlier.T @ error, [error.sum()]])
        slope[:-1] += PENALTY * values[:-1]
        first, second = 0.9 * first + 0.1 * slope, 0.99 * second + 0.01 * slope**2
        values = values - 0.1 * (first / (1 - 0.9**step)) / (np.sqrt(second / (1 - 0.99**step)) + 1e-8)
    return LinearModel(values[:SLOTS].astype(np.float32), values[SLOTS: SLOTS + width], values[-1])


def best_threshold(scores: np.ndarray, label: np.ndarray) -> float:
    """The score from which on F1 is highest, halfway to the next lower one; above 1 if no row is positive."""
    if not label.any():
        return 1.1
    order = np.argsort(-scores, kind="stable")
    hits = np.cumsum(label[order])
    f1 = 2 * hits / (np.arange(1, len(label) + 1) + label.sum())
    ranked, last = np.append(scores[order], 0), np.argmax(f1)
    return float(ranked[last: last + 2].mean())


def train_chain(rows: Rows, labels: np.ndarray) -> list[tuple[LinearModel, float]]:
    """A model and a threshold for each column of `labels`, in order."""
    rows = rows.common(LEAST_ROWS)
    fold = np.arange(len(labels)) % FOLDS
    earlier, chain = np.zeros((len(labels), 0)), []
    for label in labels.T.astype(float):
        held_out = np.zeros(len(label))
        for k in range(FOLDS):
            train, test = np.flatnonzero(fold != k), np.flatnonzero(fold == k)
            if len(train) and len(test):
                held_out[test] = fit(rows.take(train), earlier[train], label[train]).predict(rows.take(test), earlier[test])
        chain.append((fit(rows, earlier, label), best_threshold(held_out, label)))
        earlier = np.column_stack([earlier, held_out])
    return chain


def word_slots(texts: pa.Array) -> Iterator[tuple[int, Rows]]:
    """First row and inputs of chunks of `texts`; a word or beginning counts once for a text."""
    for words in word_hashes(texts, BEGINNINGS):
        n = len(words.rows) - 1
        row = words.row_of_word()
        keys = [row * SLOTS + (words.hashes & np.uint64(SLOTS - 1)).astype(np.int64)]
        least = np.maximum(BEGINNING_SHARE * np.diff(words.rows), 2)
        for long, hashes in words.beginnings:
            found, count = np.unique(row[long] << 40 | (hashes >> np.uint64(24)).astype(np.int64), return_counts=True)
            found = found[count >= least[found >> 40]]
            keys.append((found >> 40) * SLOTS + (found & SLOTS - 1))
        keys = np.unique(np.concatenate(keys))
        yield words.first_row, Rows(keys % SLOTS, np.searchsorted(keys, np.arange(n + 1) * SLOTS))


def _plain() -> Column:
    """The text in lower case with punctuation as white space."""
    return F.lower(F.translate(F.coalesce("text", F.lit("")), _MARKS, " " * len(_MARKS)))


def _slot_lists(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for first, rows in word_slots(batch.column("text")):
            lists = pa.ListArray.from_arrays(pa.array(rows.starts.astype(np.int32)), pa.array(rows.slots.astype(np.int32)))
            yield pa.RecordBatch.from_arrays(
                [lists, batch.column("labels").slice(first, len(lists))], ["slots", "labels"])


def toxic_documents(docs: DataFrame, labels: DataFrame) -> DataFrame:
    """(doc_id, p_junk, p_toxic, toxic) for every row of `docs`.

    Of the labelled documents, the TRAINING_ROWS with the smallest hash of doc_id
    train the chain, first for low quality, then for toxicity. Labels that are null
    are left out; without any label nothing is toxic. Null texts have no words.
    """
    known = (labels.dropna(subset=["doc_id", "quality", "toxic"]).groupBy("doc_id")
             .agg(F.array((1 - F.min("quality")).cast("int"), F.max("toxic").cast("int")).alias("labels"))
             .orderBy(F.xxhash64("doc_id")).limit(TRAINING_ROWS))
    sample = docs.join(known, "doc_id").select(_plain().alias("text"), "labels").mapInArrow(
        _slot_lists, "slots array<int>, labels array<int>").toArrow().combine_chunks()
    if sample.num_rows:
        slots = sample.column("slots").combine_chunks()
        sizes = slots.value_lengths().to_numpy()
        rows = Rows(slots.flatten().to_numpy(), np.append(0, np.cumsum(sizes)))
        chain = train_chain(rows, sample.column("labels").combine_chunks().flatten().to_numpy().reshape(-1, 2))
    else:
        chain = [(LinearModel(np.zeros(SLOTS, np.float32), np.zeros(k), -30.0), 1.1) for k in range(2)]
    shared = docs.sparkSession.sparkContext.broadcast(chain)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for first, rows in word_slots(batch.column("text")):
                found = np.zeros((len(rows.starts) - 1, 0))
                for model, _ in shared.value:
                    found = np.column_stack([found, model.predict(rows, found)])
                yield pa.RecordBatch.from_arrays(
                    [batch.column("doc_id").slice(first, len(found)), pa.array(found[:, 0]), pa.array(found[:, 1]),
                     pa.array(found[:, 1] >= shared.value[1][1])], ["doc_id", "p_junk", "p_toxic", "toxic"])

    return docs.select(F.col("doc_id").cast("long").alias("doc_id"), _plain().alias("text")).mapInArrow(
        score, "doc_id long, p_junk double, p_toxic double, toxic boolean")
